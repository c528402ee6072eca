"""Joins to lookup tables: broadcast after a size check, or by a shuffle that spreads hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.settings import BROADCAST_MAX_ROWS

# A join key with more than one in this many rows is dealt over several tasks.
HOT_KEY_SHARE = 1_000


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``dim`` holds at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return dim.limit(max_rows + 1).count() <= max_rows


def lookup_side(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None) -> DataFrame:
    """``dim`` marked for broadcast when it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap however
    large the input is.  A larger side is joined by a shuffle join, which AQE
    may still turn into a broadcast at run time.  When the caller already
    knows the row count (``known_rows``), no job runs.
    """
    small = known_rows <= max_rows if known_rows is not None else fits_broadcast(dim, max_rows)
    return F.broadcast(dim) if small else dim


def spread_join(rows: DataFrame, lookup: DataFrame, row_key: str, lookup_key: str, how: str = "inner") -> DataFrame:
    """Join ``rows`` to a lookup too large for a broadcast, dealing hot keys over many tasks.

    A key is hot when it holds more than one in ``HOT_KEY_SHARE`` rows, so there
    are fewer hot keys than that.  Rows of a hot key are dealt by a hash of the
    whole row, and the lookup's rows of that key are repeated for each part; all
    other keys meet in one place.  ``how`` is "inner" or "left"; NULL keys match
    nothing and are dealt alike.  Only the key column is read to find the hot keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"cannot spread a {how} join")
    spark = rows.sparkSession
    counts = rows.groupBy(F.col(row_key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    share = F.ceil(F.col("_n") * HOT_KEY_SHARE / F.col("_total")).cast("int")
    found = counts.crossJoin(F.broadcast(total)).select("_hot_key", share.alias("_parts")).filter("_parts > 1")
    hot = F.broadcast(spark.createDataFrame(found.collect(), found.schema))
    part = F.pmod(F.xxhash64(*[F.col(_quoted(c)) for c in rows.columns]), F.coalesce("_parts", F.lit(1)))
    dealt = rows.join(hot, F.col(row_key).eqNullSafe(F.col("_hot_key")), "left").select(*[_quoted(c) for c in rows.columns], part.alias("_part"))
    copies = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1))
    repeated = lookup.join(hot, F.col(lookup_key) == F.col("_hot_key"), "left").select(*[_quoted(c) for c in lookup.columns], copies.alias("_copy"))
    met = (dealt[row_key] == repeated[lookup_key]) & (dealt["_part"] == repeated["_copy"])
    return dealt.join(repeated, met, how).drop("_part", "_copy")


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
