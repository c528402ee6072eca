"""Near duplicates by SimHash fingerprints.

A fingerprint has 64 bits; each is set if it is set in more than half of the
hashes of the text's word shingles.  Near copies differ in few bits.

To find all pairs within a few bits without comparing all fingerprints, the
64 bits are cut into blocks.  A pair that differs in at most d bits agrees in
all but d blocks, so it meets under at least one choice of the other blocks.
Fingerprints are joined on each choice, and those that meet are compared bit
by bit.  Equal fingerprints count once, and a bucket yields one link fewer
than the fingerprints it ties together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components, stored
from tripmart.llm.texts import column, values
from tripmart.operators.joins import spread_join

BITS = 64
SEED = 42
BLOCKS = 6
FINE_BLOCKS = 16
COMPARED_AT_ONCE = 8_192

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of the shingles of a UTF-8 text, as a signed 64-bit number.

    A text of fewer words is one shingle; one without words has fingerprint zero.
    """
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8", count=count)
    set_bits = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, 4096):
        bits = np.unpackbits(hashes[start : start + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, bits) of every document; a null text has no words."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint((text or "").encode("utf-8"), shingle_words) for text in values(batch, "text")]
            yield pa.RecordBatch.from_arrays([column(batch, "id"), pa.array(bits, pa.int64())], ["id", "bits"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, f"id {id_type}, bits long")


def _masks(blocks: int, kept: int) -> list[int]:
    """Signed bit masks of every choice of ``kept`` among ``blocks`` nearly equal blocks of the 64 bits."""
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(parts, kept)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _keys(bits: Column, masks: list[int]) -> Column:
    return F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), bits.bitwiseAND(F.lit(m)).alias("shared")) for i, m in enumerate(masks)]))


def bucket_links(values: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect the values of a bucket exactly as all its close pairs would."""
    unsigned, parent = values.view(np.uint64), np.arange(len(values))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for i in range(len(values) - 1):
        for j in np.flatnonzero(np.bitwise_count(unsigned[i + 1 :] ^ unsigned[i]) <= distance) + i + 1:
            a, b = root(i), root(int(j))
            if a != b:
                parent[max(a, b)] = min(a, b)
                yield int(values[i]), int(values[j])


def fingerprint_links(distinct: DataFrame, distance: int, bucket_size: int = COMPARED_AT_ONCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``distance`` bits of each other.

    Buckets of up to ``bucket_size`` fingerprints are compared in one task.  The
    fingerprints of larger ones are dealt again by finer blocks, where no bucket
    can hold more than 2 ** (4 * distance) different values.
    """
    if not 0 <= distance < BLOCKS:
        raise ValueError(f"distance must be from 0 to {BLOCKS - 1}")
    keyed = distinct.select("bits", _keys(F.col("bits"), _masks(BLOCKS, BLOCKS - distance)).alias("key")).select("bits", "key.*")
    sizes = keyed.groupBy("choice", "shared").agg(F.count("*").alias("size")).where("size > 1")
    met = stored(keyed.join(sizes, ["choice", "shared"]), "buckets")
    fine = met.where(F.col("size") > bucket_size).select("bits").distinct()
    fine = fine.select("bits", _keys(F.col("bits"), _masks(FINE_BLOCKS, FINE_BLOCKS - distance)).alias("key")).select("bits", "key.*")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for values in column(batch, "members") for link in bucket_links(values.values.to_numpy(), distance)]
            a, b = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    links = [
        part.groupBy("choice", "shared").agg(F.collect_list("bits").alias("members")).where(F.size("members") > 1)
        .select("members").mapInArrow(compare, "a long, b long")
        for part in (met.where(F.col("size") <= bucket_size), fine)
    ]
    return links[0].union(links[1])


def simhash_components(
    docs: DataFrame, shingle_words: int, distance: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: id, bits (its fingerprint) and component_id.

    ``component_id`` is the smallest id reachable over pairs of fingerprints
    that differ in at most ``distance`` bits, the document's own included.
    Rows with an equal id are documents of their own; a null id never names a
    component unless all its members are null.
    """
    marked = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    copies = stored(marked.groupBy("bits").agg(F.min("id").alias("least_id")), "copies")
    groups = stored(connected_components(fingerprint_links(copies.select("bits"), distance)), "groups")
    least = groups.join(copies, groups["node"] == copies["bits"]).groupBy("component").agg(F.min("least_id").alias("least_id"))
    named = groups.join(least, "component").select(F.col("node").alias("bits"), F.col("least_id").alias("group_id"))
    of_bits = copies.join(named, "bits", "left").select(F.col("bits").alias("own_bits"), F.coalesce("group_id", "least_id").alias("component_id"))
    return spread_join(marked, of_bits, "bits", "own_bits").select(F.col("id").alias(id_col), "bits", "component_id")


def hexadecimal(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))
