"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order.
Near vectors share many of them; how many at least is measured on pairs made at
the wanted cosine.  Each pivot has an inverted list of vectors that it describes.
As two vectors must share several pivots, they meet in the list of one of their
less common ones, so a vector stands in the lists of those only.

In the lists, shared pivots are counted first, without any vector at hand.  Only
vectors with enough in common are then fetched and compared in double precision.

Pivots are a bounded sample of the vectors, thinned so that no two lie close
together; all vectors are indexed.  Directions are taken from the sample's centre,
so pivots stay many where all vectors lean one way.  Equal vectors are indexed once.
A long list is split into blocks, and pairs of blocks are compared in separate tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import connected_components, stored
from tripmart.llm.texts import column
from tripmart.operators.joins import spread_join

MAX_PIVOTS = 16_384
PIVOTS_PER_ROOT = 4  # pivots for the square root of the number of vectors
PIVOT_COSINE = 0.7
DESCRIBED_BY = (12, 24, 48)  # pivots per vector: the first number that leaves near vectors enough in common
ENOUGH_SHARED = 4
MISSED_SHARE = 0.01  # of the pairs at the wanted cosine, judged by the sample
LIST_BLOCK = 1_024


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # first, so that squares neither overflow nor vanish
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _rows(values: pa.Array, dims: int) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, key, unit): unit vectors in double precision; the key is the same for equal ones.

    Vectors that are null, empty or zero, or hold null or non-finite components, have neither.
    """
    id_type = vectors.schema[id_col].dataType.simpleString()

    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in column(batch, "vector"):
                x = np.array([np.nan if v is None else v for v in value.as_py() or ()], dtype=np.float64)
                units.append(_unit(x[None])[0] if len(x) and np.isfinite(x).all() and x.any() else None)
            keys = [None if u is None else blake2b((u + 0.0).tobytes(), digest_size=16).digest() for u in units]
            yield pa.RecordBatch.from_arrays([column(batch, "id"), pa.array(keys, pa.binary()), pa.array(units, pa.list_(pa.float64()))], ["id", "key", "unit"])

    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    return rows.mapInArrow(prepare, f"id {id_type}, key binary, unit array<double>")


class Pivots(NamedTuple):
    """Reference directions seen from a centre, the less common ones first, and how vectors are described by them."""

    centre: np.ndarray
    points: np.ndarray
    described_by: int
    least_shared: int

    def nearest(self, units: np.ndarray) -> np.ndarray:
        """The numbers of each vector's nearest pivots, nearest first."""
        close = _seen_from(self.centre, units) @ self.points.T
        return np.argsort(-close, axis=1, kind="stable")[:, : self.described_by]


def _seen_from(centre: np.ndarray, units: np.ndarray) -> np.ndarray:
    moved = units - centre
    return moved / np.maximum(np.linalg.norm(moved, axis=1, keepdims=True), 1e-12)


def _thinned(points: np.ndarray) -> np.ndarray:
    kept = np.zeros((0, points.shape[1]))
    for part in np.array_split(points, len(points) // 256 + 1):
        part = part[(part @ kept.T).max(axis=1, initial=-1) < PIVOT_COSINE]
        close = np.tril(part @ part.T >= PIVOT_COSINE, -1)
        chosen: list[int] = []
        for i in range(len(part)):
            if not close[i, chosen].any():
                chosen.append(i)
        kept = np.vstack([kept, part[chosen]])
    return kept


def fit_pivots(sample: np.ndarray, cosine: float, seed: int) -> Pivots:
    """Pivots from a sample of unit vectors, and what vectors at the given cosine have in common."""
    rng = np.random.default_rng(seed)
    centre = sample.mean(axis=0) if len(sample) > 1 else np.zeros(sample.shape[1])
    points = _thinned(_seen_from(centre, sample))
    tried = sample[:512]
    aside = rng.normal(size=tried.shape)
    aside -= (aside * tried).sum(axis=1, keepdims=True) * tried
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    near = cosine * tried + math.sqrt(max(0.0, 1 - cosine**2)) * aside
    for described_by in DESCRIBED_BY:
        pivots = Pivots(centre, points, min(described_by, len(points)), 1)
        one, other = pivots.nearest(tried), pivots.nearest(near)
        shared = (one[:, :, None] == other[:, None, :]).any(axis=2).sum(axis=1)
        least = int(np.quantile(shared, MISSED_SHARE, method="lower"))
        if least >= min(ENOUGH_SHARED, len(points)):
            break
    # Common pivots come last, so that the lists in which vectors meet are short.
    order = np.argsort(np.bincount(one.ravel(), minlength=len(points)), kind="stable")
    return Pivots(centre, points[order], pivots.described_by, max(1, least))


def choose_pivots(distinct: DataFrame, count: int, cosine: float, seed: int) -> dict[int, Pivots]:
    """By vector length, pivots from a seeded sample of at most ``MAX_PIVOTS`` vectors."""
    wanted = min(MAX_PIVOTS, max(32, PIVOTS_PER_ROOT * math.isqrt(count)))
    share = min(1.0, wanted / max(count, 1))
    rank = F.pmod(F.xxhash64(F.lit(seed), "key"), F.lit(1 << 40))
    rows = distinct.where(rank < int(share * (1 << 40)) + 1).select("unit", rank.alias("rank")).orderBy("rank").limit(MAX_PIVOTS).collect()
    samples: dict[int, list[list[float]]] = {}
    for row in rows:
        samples.setdefault(len(row["unit"]), []).append(row["unit"])
    return {dims: fit_pivots(np.array(units), cosine, seed) for dims, units in samples.items()}


def describe(distinct: DataFrame, pivots: dict[int, Pivots]) -> DataFrame:
    """(row, dims, pivots, lists): each vector's nearest pivots, and those in whose lists it stands.

    Vectors of a length that the sample missed are all described by one pivot.
    """
    shared = distinct.sparkSession.sparkContext.broadcast(pivots)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, found, lists = column(batch, "unit"), np.empty(len(batch), dtype=object), np.empty(len(batch), dtype=object)
            sizes = units.value_lengths().to_numpy()
            for dims in np.unique(sizes):
                rows = np.flatnonzero(sizes == dims)
                known = shared.value.get(int(dims)) or Pivots(np.zeros(dims), np.ones((1, dims)), 1, 1)
                for part in np.array_split(rows, len(rows) // 2048 + 1):
                    near = np.sort(known.nearest(_rows(units.take(pa.array(part)), dims)), axis=1)
                    for row, numbers in zip(part, near, strict=True):
                        found[row], lists[row] = numbers, numbers[: len(numbers) - known.least_shared + 1]
            described = [pa.array(list(x), pa.list_(pa.int32())) for x in (found, lists)]
            yield pa.RecordBatch.from_arrays([column(batch, "row"), pa.array(sizes, pa.int32()), *described], ["row", "dims", "pivots", "lists"])

    return distinct.select("row", "unit").mapInArrow(nearest, "row long, dims int, pivots array<int>, lists array<int>")


def sharing_pairs(one: np.ndarray, other: np.ndarray, pivot: int, least: int) -> np.ndarray:
    """Which pairs share ``least`` pivots and have ``pivot`` as the first of them, so that each pair counts in one list."""
    names = np.intersect1d(one, other)
    marks = []
    for described in (one, other):
        place = np.minimum(np.searchsorted(names, described), len(names) - 1)
        held = np.zeros((len(described), len(names)), dtype=np.float32)
        rows, slots = np.nonzero(names[place] == described)
        held[rows, place[rows, slots]] = 1
        marks.append(held)
    earlier = int(np.searchsorted(names, pivot))
    return (marks[0] @ marks[1].T >= least) & (marks[0][:, :earlier] @ marks[1][:, :earlier].T == 0)


def _candidates(table: pa.Table, pivots: dict[int, Pivots]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two sets of places in a list's table, and which of their pairs have enough pivots in common."""
    blocks, described = table["block"].to_numpy(), table["pivots"].combine_chunks()
    low, high = table["low"][0].as_py(), table["high"][0].as_py()
    one, other = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
    known = pivots.get(table["dims"][0].as_py())
    if not len(one) or not len(other):
        return one, other, np.zeros((len(one), len(other)), dtype=bool)
    described = _rows(described, len(described[0]))
    pairs = sharing_pairs(described[one], described[other], table["pivot"][0].as_py(), known.least_shared if known else 1)
    if low == high:
        np.fill_diagonal(pairs, False)
    return one, other, pairs


def _list_links(rows: np.ndarray, copies: np.ndarray, one: np.ndarray, other: np.ndarray, near: np.ndarray) -> pa.Table:
    """For each linked vector of a list, its links there (copies counted) and the smallest row it hangs together with."""
    links, root, before = np.zeros(len(rows), dtype=np.int64), rows.copy(), None
    sides = [(one, other, near)] + [(other, one, near.T)] * (not np.array_equal(one, other))
    for own, others, linked in sides:
        links[own] += linked @ copies[others]
    while before is None or (root != before).any():
        before = root.copy()
        for own, others, linked in sides:
            reached = np.where(linked, root[others][None], np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
            root[own] = np.minimum(root[own], reached)
    return pa.table({"row": rows[links > 0], "links": links[links > 0], "root": root[links > 0]})


_LIST = ["dims", "pivot", "low", "high"]


def near_vectors(vectors: DataFrame, cosine: float, seed: int = 11, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector: id, n_links, component_id, kept.

    ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the smallest id reachable over links.  Vectors that
    are null, zero or not finite, and vectors of different lengths, never link.
    Ids are whole numbers; rows of equal id count as vectors of their own.
    """
    units = stored(unit_vectors(vectors.withColumn(id_col, F.col(id_col).cast("long")), id_col, vector_col), "units")
    distinct = units.where("key is not null").groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("unit").alias("unit"))
    distinct = stored(distinct.withColumn("row", F.monotonically_increasing_id()), "distinct")
    pivots = choose_pivots(distinct, distinct.count(), cosine, seed)
    shared = vectors.sparkSession.sparkContext.broadcast({dims: known._replace(points=None, centre=None) for dims, known in pivots.items()})

    entries = stored(describe(distinct, pivots), "described").select("row", "dims", "pivots", F.explode("lists").alias("pivot"))
    sizes = entries.groupBy("dims", "pivot").agg(F.ceil(F.count("*") / LIST_BLOCK).cast("int").alias("parts"))  # a row per pivot
    dealt = entries.join(F.broadcast(sizes), ["dims", "pivot"]).withColumn("block", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    # The pair (i, i) compares the rows of a block with each other, (i, j) those of two blocks.
    dealt = dealt.select("row", "pivots", "dims", "pivot", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def with_candidates(table: pa.Table) -> pa.Table:
        one, other, pairs = _candidates(table, shared.value)
        return table.take(pa.array(np.union1d(one[pairs.any(axis=1)], other[pairs.any(axis=0)])))

    def compare(table: pa.Table) -> pa.Table:
        one, other, pairs = _candidates(table, shared.value)
        units = _rows(table["unit"].combine_chunks(), table["dims"][0].as_py())
        near = pairs & (units[one] @ units[other].T >= cosine)
        return _list_links(table["row"].to_numpy(), table["copies"].to_numpy(), one, other, near)

    members = stored(dealt.groupBy(*_LIST).applyInArrow(with_candidates, dealt._jdf.schema().toDDL()), "candidates")
    fetched = members.join(distinct.select("row", "copies", "unit"), "row")
    links = stored(fetched.groupBy(*_LIST).applyInArrow(compare, "row long, links long, root long"), "list-links")
    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    groups = stored(connected_components(links.select(F.col("row").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "row"), "groups")
    least = groups.join(distinct, "row").groupBy("component").agg(F.min("id").alias("component_id"))
    named = distinct.select("key", "row", "id", "copies").join(counts, "row", "left").join(spread_join(groups, least.withColumnRenamed("component", "name"), "component", "name"), "row", "left")
    named = named.select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    out = spread_join(units.select("id", "key"), named.withColumnRenamed("key", "named_key"), "key", "named_key", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
