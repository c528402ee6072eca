"""Tokenizer alignment against a plain comparison of all tokens.  All texts are made up for the tests."""

from __future__ import annotations

from collections import Counter
from functools import lru_cache
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm import alignment, jobs

PARTS = ["Don't", "word.", "▁", "é", "é", "3½", "<|endoftext|>", "<s>", "<0x41>", "x\x1cy", "\n", "\r\n", " ", "  ", "\x85", "'s", "日本語", "\x00"]
MORE = [None, "", " ", "a b", "a b", "the same words again", "the same words", "▁ odd", "word " * 30_000, "word " * 30_000, *(["copied text"] * 60)]


@lru_cache(maxsize=1)
def aligner() -> alignment.Aligner:
    return alignment.Aligner(jobs.tokenizer_file(jobs.BYTE_TOKENIZER_FILE).decode(), jobs.tokenizer_file(jobs.PIECE_TOKENIZER_FILE))


def plain_alignment(text: str) -> tuple[int, int, str, Counter]:
    """Numbers of tokens, written groups and links, from tokens of the whole text compared one by one."""
    tools = aligner()
    ids = tools.first.encode(" " + text, add_special_tokens=False).ids, tools.second.encode(text)
    places = []
    for table, side in zip((tools.first_bytes, tools.second_bytes), ids, strict=True):
        if b"".join(table[i] for i in side) != (" " + text).encode():
            return 0, 0, "", Counter()
        at = [sum(len(table[i]) for i in side[:n]) for n in range(len(side) + 1)] if len(side) < 500 else []
        places.append(list(zip(at, at[1:], side, strict=False)))
    a, b = places
    links = Counter((i, j) for s, e, i in a for u, v, j in b if s < v and u < e)
    groups, start = [], 0
    for cut in sorted({e for _, e, _ in a} & {e for _, e, _ in b}):
        groups.append("|".join(",".join(str(i) for s, _, i in side if start <= s < cut) for side in places))
        start = cut
    return len(a), len(b), ";".join(groups), links


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS) | st.text(max_size=4), max_size=8), min_size=1, max_size=3), st.sampled_from(["", " ", "\n"]))
def test_aligned_texts_equal_plain_comparison(lists, between):
    texts = [between.join(parts).encode("utf-8", "ignore").decode() for parts in lists]
    measures, groups, owner, pairs = aligner().align(texts)
    for i, text in enumerate(texts):
        a, b, written, links = plain_alignment(text)
        assert measures[:, i].tolist() == [a, b, written.count("|"), links.total()] and groups[i].decode() == written
        assert {(x, y): n for x, y, n in pairs[:, owner == i].T.tolist()} == links


@pytest.mark.parametrize("frequent_pairs", [0, 40, alignment.FREQUENT_PAIRS])
def test_counts_over_the_corpus(spark, frequent_pairs):
    docs = spark.createDataFrame([(i % 70, text, "x", i) for i, text in enumerate(MORE)], "doc_id long, text string, key string, copies long")
    definitions = jobs.tokenizer_file(jobs.BYTE_TOKENIZER_FILE).decode(), jobs.tokenizer_file(jobs.PIECE_TOKENIZER_FILE)
    found = alignment.align_tokenizers(docs, *definitions, frequent_pairs=frequent_pairs).collect()
    short = [text if text and len(text) < 1000 else "" for text in MORE]
    links = [plain_alignment(text)[3] if text else Counter() for text in short]
    long_ids = aligner().align(["word " * 30_000])[3].T.tolist()
    links = [Counter({(a, b): n for a, b, n in long_ids}) if text and len(text) > 1000 else own for text, own in zip(MORE, links, strict=True)]
    counts = Counter(pair for own in links for pair in own)
    highest = {a: max(n for (other, _), n in counts.items() if other == a) for a, _ in counts}
    want = Counter()
    for i, own in enumerate(links):
        best = sum(n for pair, n in own.items() if counts[pair] == highest[pair[0]])
        want[i % 70, own.total(), best, sum(n * counts[pair] for pair, n in own.items())] += 1
    assert Counter((r["doc_id"], r["n_links"], r["n_best"], r["count_sum"]) for r in found) == want
    odd = next(r for r in found if r["doc_id"] == 7)
    assert odd["groups_sha256"] == "" and odd["n_a"] == 0
    known = next(r for r in found if r["doc_id"] == 5)
    assert known["groups_sha256"] == sha256(plain_alignment(MORE[5])[2].encode()).hexdigest()
    assert alignment.align_tokenizers(docs.limit(0), *definitions).count() == 0
