"""Ranked search for the documents that share the weightiest terms with given items.

Documents are indexed in segments of a few thousand.  A segment lists, for each
term, the documents that hold it and what the term adds to their scores (its
impact), and for pairs of terms the highest joint impact among the documents
that hold both.  A search goes through an item's terms from the weightiest on.
What the remaining terms can still add is bounded by the cheapest combination of
single and joint maxima; once that cannot lift an unseen document into the
result, only documents already found are looked up further, and those fall out
as soon as they cannot reach it either.  The bounds never cut a true result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.components import stored
from tripmart.llm.texts import WORD_BYTES, column, values

ITEM_BYTES_AT_ONCE = 16 << 20  # texts of the items that are searched for in one pass

# Letters, digits and all bytes of other alphabets, ASCII letters in lower case; the rest separates terms.
_TERM_BYTES = bytes((byte + 32 if 65 <= byte <= 90 else byte) if WORD_BYTES[byte] else 32 for byte in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included; a null text has none."""
    return (text or "").encode("utf-8").translate(_TERM_BYTES).split()


@dataclass(frozen=True)
class Search:
    """A block of items: their terms by falling weight, and the weight of each term."""

    items: list[np.ndarray]
    weights: np.ndarray
    n_docs: int
    n_terms: int

    def pairs(self) -> list[tuple[int, int]]:
        """Every two terms that follow each other in an item."""
        return sorted(set(chain.from_iterable(pairwise(item.tolist()) for item in self.items)))

    def impacts(self, term: np.ndarray, count: np.ndarray, length: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document of the given length that holds it ``count`` times."""
        slope = 10 + 90 * length * self.n_docs // self.n_terms
        return self.weights[term] * (1_000_000_000 * count // (1_000 * count + 8 * slope))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Documents with terms: id, length (terms with repeats), and which of the vocabulary they hold how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            rows, lengths, found, counts, ends = [], [], [], [], [0]
            for row, text in enumerate(values(batch, "text")):
                words = terms(text)
                if words:
                    held = Counter(map(known.get, words))
                    held.pop(None, None)
                    rows.append(row)
                    lengths.append(len(words))
                    found += held.keys()
                    counts += held.values()
                    ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, counts)]
            ids = column(batch, "id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(lengths, pa.int64()), *lists], ["id", "length", "terms", "counts"])

    schema = f"id {id_type}, length long, terms array<int>, counts array<int>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(count, schema)


def _highest(starts: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """The highest impact in each list; zero for an empty one."""
    filled = np.flatnonzero(np.diff(starts))
    out = np.zeros(len(starts) - 1, dtype=np.int64)
    if len(filled):
        out[filled] = np.maximum.reduceat(impacts, starts[filled])
    return out


def index_segments(counted: DataFrame, search: Search) -> DataFrame:
    """One row per segment of documents, with the lists of all terms and the joint maxima of pairs.

    ``starts`` says where each term's list begins in ``docs`` (places in ``ids``)
    and ``impacts``.  ``reached`` holds, per item, a score that some document of
    the segment is sure to reach.
    """
    shared = counted.sparkSession.sparkContext.broadcast(search)
    id_type = counted.schema["id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, pairs = shared.value, shared.value.pairs()
        number = {pair: i for i, pair in enumerate(pairs)}
        for batch in batches:
            held, counts = column(batch, "terms"), column(batch, "counts")
            doc = np.repeat(np.arange(batch.num_rows), pc.list_value_length(held).to_numpy())
            term = held.flatten().to_numpy().astype(np.int64)
            order = np.argsort(term, kind="stable")
            length = column(batch, "length").to_numpy()[doc]
            impacts = search.impacts(term, counts.flatten().to_numpy().astype(np.int64), length)[order]
            doc, starts = doc[order], np.searchsorted(term[order], np.arange(len(search.weights) + 1))
            single, joint, of_doc = _highest(starts, impacts), np.zeros(len(pairs), dtype=np.int64), np.zeros(batch.num_rows, dtype=np.int64)
            loaded = -1
            for i, (a, b) in enumerate(pairs):
                if a != loaded:  # pairs are sorted, so a term's impacts are spread over the documents once
                    of_doc[:] = 0
                    of_doc[doc[starts[a] : starts[a + 1]]] = impacts[starts[a] : starts[a + 1]]
                    loaded = a
                both = of_doc[doc[starts[b] : starts[b + 1]]]
                joint[i] = np.where(both > 0, both + impacts[starts[b] : starts[b + 1]], 0).max(initial=0)
            reached = [max([0, *single[item], *(joint[number[pair]] for pair in pairwise(item.tolist()))]) for item in search.items]
            row = [column(batch, "id"), *map(pa.array, (starts, doc, impacts, joint, np.array(reached, dtype=np.int64)))]
            lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in row]
            yield pa.RecordBatch.from_arrays(lists, ["ids", "starts", "docs", "impacts", "joint", "reached"])

    schema = f"ids array<{id_type}>, starts array<long>, docs array<long>, impacts array<long>, joint array<long>, reached array<long>"
    return counted.mapInArrow(index, schema)


def remaining_bounds(single: np.ndarray, joint: np.ndarray) -> list[int]:
    """For each position of an item's terms, the most that the terms from there on can add to a document.

    ``joint`` bounds documents that hold two neighbours; one that holds only one
    of them gets no more than its single maximum.  Bounds of neighbours and of
    single terms combine to the lowest total.
    """
    bounds = [0, 0]
    for at in range(len(single) - 1, -1, -1):
        alone = single[at] + bounds[0]
        if at + 1 < len(single):
            alone = min(alone, max(joint[at], single[at], single[at + 1]) + bounds[1])
        bounds = [int(alone), *bounds]
    return bounds[:-1]


def search_segment(lists: list[tuple[np.ndarray, np.ndarray]], bounds: list[int], size: int, count: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a segment that may be among the ``count`` best of an item, with their scores.

    ``lists`` holds the documents and impacts of the item's terms.  All scores of
    at least ``floor`` that can be among the best are returned in full.
    """
    scores, at = np.zeros(size, dtype=np.int64), 0
    while at < len(lists) and bounds[at] >= max(floor, 1):
        docs, impacts = lists[at]
        scores[docs] += impacts
        at += 1
        if size > count:  # what count documents have reached already is a floor too
            floor = max(floor, int(np.partition(scores, size - count)[size - count]))
    found = np.flatnonzero(scores)
    while True:
        found = found[scores[found] + bounds[at] >= floor]
        if at == len(lists) or not len(found):
            return found, scores[found]
        docs, impacts = lists[at]
        if len(docs):
            place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores[found] += np.where(docs[place] == found, impacts[place], 0)
        at += 1


def _search_segments(segments: DataFrame, search: Search, count: int, floors: dict[int, int]) -> DataFrame:
    """The ``count`` best documents of each segment for each item: item, id, score."""
    shared = segments.sparkSession.sparkContext.broadcast((search, floors))
    id_type = segments.schema["ids"].dataType.elementType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search, floors = shared.value
        number = {pair: i for i, pair in enumerate(search.pairs())}
        for batch in batches:
            for row in range(batch.num_rows):
                ids, starts, docs, impacts, joint = (column(batch, name)[row].values for name in ("ids", "starts", "docs", "impacts", "joint"))
                starts, docs, impacts, joint = (x.to_numpy() for x in (starts, docs, impacts, joint))
                by_id = np.empty(len(ids), dtype=np.int64)
                by_id[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
                single, found, scores, owners = _highest(starts, impacts), [], [], []
                for i, item in enumerate(search.items):
                    bounds = remaining_bounds(single[item], joint[[number[pair] for pair in pairwise(item.tolist())]])
                    lists = [(docs[starts[t] : starts[t + 1]], impacts[starts[t] : starts[t + 1]]) for t in item]
                    doc, score = search_segment(lists, bounds, len(ids), count, floors.get(i, 0))
                    best = np.lexsort([by_id[doc], -score])[:count]
                    found.append(doc[best])
                    scores.append(score[best])
                    owners.append(np.full(len(best), i))
                found, scores, owners = map(np.concatenate, (found, scores, owners))
                yield pa.RecordBatch.from_arrays([pa.array(owners), ids.take(pa.array(found)), pa.array(scores)], ["item", "id", "score"])

    return segments.mapInArrow(find, f"item long, id {id_type}, score long")


def _ranked(rows: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _search_block(docs: DataFrame, texts: list[str | None], count: int, id_col: str, text_col: str) -> DataFrame:
    item_terms = [sorted(set(terms(text))) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set(chain.from_iterable(item_terms))))}
    counted = stored(count_terms(docs, vocabulary, id_col, text_col), "term-counts")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per term of the items
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for held in holders.tolist()], dtype=np.int64)
    by_weight = [sorted((vocabulary[term] for term in own), key=lambda t: (-weights[t], t)) for own in item_terms]
    search = Search([np.array(own, dtype=np.int64) for own in by_weight], weights, n_docs, n_terms)
    segments = stored(index_segments(counted, search), "segments")
    # Each segment has a document that reaches the score named there, so the count-th highest of these is a floor.
    reached = segments.select(F.posexplode("reached").alias("item", "score")).withColumn("id", F.lit(0))
    floors = {row["item"]: row["score"] for row in _ranked(reached, count).where(F.col("rank") == count).collect()}
    return _ranked(_search_segments(segments, search, count, floors), count)


def search_documents(
    docs: DataFrame, items: DataFrame, count: int, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """The ``count`` documents with the highest scores for each item: item, rank (from 1), id and score.

    A score sums, over the distinct terms of the item, the term's weight (more
    for terms that few documents hold) times a share that grows with the term's
    occurrences and falls with the document's length, in whole numbers.  Scores of
    zero are left out, so items without terms give no rows; equal scores rank by
    ascending id, null last.  Rows with an equal id, of documents or items, count
    each on their own.  Items are searched for in blocks, each a pass over the documents.
    """
    spark, found = docs.sparkSession, None
    size = items.agg(F.coalesce(F.sum(F.octet_length(item_text_col)), F.lit(0))).first()[0]
    blocks = 1 + size // ITEM_BYTES_AT_ONCE
    place = F.pmod(F.xxhash64(item_text_col), F.lit(blocks))
    for block in range(blocks):
        rows = items.where(place == block).select(item_col, item_text_col).collect()
        names = spark.createDataFrame([(i, row[0]) for i, row in enumerate(rows)], f"item long, name {items.schema[item_col].dataType.simpleString()}")
        best = _search_block(docs, [row[1] for row in rows], count, id_col, text_col).join(F.broadcast(names), "item")
        best = best.select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")
        found = best if found is None else found.unionByName(best)
    return found
