"""Ranked search against scores of all documents.  All texts are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tripmart.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lowered(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], count: int) -> list[tuple]:
    held = [(i, Counter(lowered(text))) for i, text in docs]
    held = [(i, terms) for i, terms in held if terms]
    n_docs, n_terms = len(held), sum(terms.total() for _, terms in held)
    df = Counter(term for _, terms in held for term in terms)
    rows = []
    for item, text in items:
        scores = []
        for i, terms in held:
            slope = 10 + 90 * terms.total() * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * slope))
                for t in set(lowered(text)) if t in terms
            )
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        rows += [(item, rank, i, -score) for rank, (score, _, _, i) in enumerate(sorted(scores)[:count], 1)]
    return rows


def made_up(rng, size: int, longest: int) -> str:
    return " ".join(f"w{n}" for n in np.minimum(rng.zipf(1.4, rng.integers(1, longest)), 400))


@pytest.mark.parametrize("seed, segment_rows, block_bytes", [(1, 10_000, 16 << 20), (2, 25, 16 << 20), (3, 60, 200)])
def test_search_equals_scores_of_all_documents(spark, monkeypatch, seed, segment_rows, block_bytes):
    monkeypatch.setattr(lexical_search, "ITEM_BYTES_AT_ONCE", block_bytes)
    rng = np.random.default_rng(seed)
    docs = [(i, made_up(rng, i, 60)) for i in range(900)]
    docs += [(1000 + i, docs[3][1]) for i in range(200)]  # copies tie with each other
    docs += [(2000, None), (2001, ""), (2002, "?!"), (2003, "W1, w2-W3 été ÉTÉ"), (None, docs[3][1]), (5, docs[3][1]), (2004, "w7 " * 40_000)]
    items = [(i, made_up(rng, i, 25)) for i in range(20)] + [(20, docs[3][1]), (21, None), (22, "unseen"), (22, "w1 W1 été"), (23, "")]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", segment_rows)
    try:
        found = lexical_search.search_documents(
            spark.createDataFrame([(*doc, "x", 1) for doc in docs], "doc_id long, text string, item_id string, score long").repartition(3),
            spark.createDataFrame([(*item, 0) for item in items], "item_id long, text string, doc_id long"), 10,
        ).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert Counter(map(tuple, found)) == Counter(plain_search(docs, items, 10))


def test_joint_maxima_skip_more_than_single_ones():
    # Two heavy terms never meet, so no document reaches the sum of their maxima.
    single, joint = np.array([90, 80, 10]), np.array([0, 85])
    assert lexical_search.remaining_bounds(single, joint) == [100, 85, 10, 0]
    assert lexical_search.remaining_bounds(single, np.array([170, 90])) == [180, 90, 10, 0]
    first, second, third = (np.array([0, 1]), np.array([90, 60])), (np.array([2]), np.array([80])), (np.array([0, 2]), np.array([10, 5]))
    found, scores = lexical_search.search_segment([first, second, third], [100, 85, 10, 0], 4, 1, 0)
    assert found.tolist() == [0] and scores.tolist() == [100]


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), items, 10).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0), 10).count() == 0
    assert lexical_search.search_documents(docs, items, 10).count() == 1
