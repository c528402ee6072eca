"""Live split and marts over a stream of trip rows.

Aggregating queries keep running totals in Spark's checkpointed state store
and emit, per micro-batch, the groups whose totals changed (update mode).
Each batch's updates are written to their own ``batch=<id>`` folder, which a
replayed batch overwrites; the current mart is, per key, the row of the
latest batch.  Totals are absolute, so a replay can never double count.  Now and
then a batch's folder holds all groups instead of the changed ones, and readers
start from the last such folder, so a long-lived mart stays as quick to read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.money import to_cents
from tripmart.functions.timefields import pickup_hour
from tripmart.functions.validity import trip_validity
from tripmart.operators.dimensions import dim_vendors, dim_zones
from tripmart.operators.fact import fact_trips
from tripmart.operators.marts import REVENUE_KEYS, revenue_from_partials, vendor_from_partials, vendor_partials
from tripmart.operators.staging import quarantined_trips, stage_trips, valid_trips
from tripmart.schemas import RAW_SCHEMA, STAGED_COLUMNS
from tripmart.sources import storage

# Trips arrive in monthly files in no strict order, so a window stays open for several months.
MONTHLY_FILES_LATENESS_DAYS = 120

# Every so many batches, a batch's folder holds all groups.
WHOLE_EVERY = 100

WINDOW_KEYS = ["pu_borough", "window_start", "window_end"]


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def run_to_completion(query_builder, checkpoint: str) -> None:
    """Run a streaming write over everything available now, then stop."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _latest(updates: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest batch."""
    value_columns = [c for c in updates.columns if c not in keys and c != "batch"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*value_columns), F.col("batch")).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in value_columns])


def _updates_since_whole(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame | None:
    """The batches from the last whole one on, up to but without ``before``; None if there is none."""
    ids = [int(name.removeprefix("batch=")) for name in storage.folders_under(spark, folder)] if storage.exists(spark, folder) else []
    ids = [i for i in ids if before is None or i < before]
    if not ids:
        return None
    whole = [i for i in ids if i % WHOLE_EVERY == 0 and storage.exists(spark, f"{folder}/batch={i}/_SUCCESS")]
    return spark.read.parquet(folder).filter(F.col("batch").between(max(whole, default=0), max(ids)))


def latest_per_key(spark: SparkSession, folder: str, keys: list[str], schema: str) -> DataFrame:
    """Current values: per key, the row written by the latest batch."""
    updates = _updates_since_whole(spark, folder)
    return spark.createDataFrame([], schema) if updates is None else _latest(updates, keys)


# -- split ---------------------------------------------------------------

def stream_split(staged: DataFrame, as_of: dt.date, output: str, checkpoint: str) -> None:
    """Route arriving staged trips to ``output/valid`` and ``output/quarantined``.

    Trips with an undecided (NULL) validity go to neither.  Each batch writes
    both outputs under its batch id, so a replay rewrites rather than
    repeats.
    """

    def route(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(valid_trips(batch, as_of), f"{output}/valid", batch_id)
        _write_batch(quarantined_trips(batch, as_of), f"{output}/quarantined", batch_id)
        batch.unpersist()

    run_to_completion(staged.writeStream.foreachBatch(route), checkpoint)


def read_split(spark: SparkSession, output: str) -> DataFrame:
    """Both outputs of :func:`stream_split`, with a ``split`` column."""
    empty = stage_trips(spark.createDataFrame([], RAW_SCHEMA))
    result = empty.select(*STAGED_COLUMNS, F.lit("valid").alias("split"))
    for split in ("valid", "quarantined"):
        folder = f"{output}/{split}"
        if storage.exists(spark, folder):
            result = result.unionByName(spark.read.parquet(folder).select(*STAGED_COLUMNS, F.lit(split).alias("split")))
    return result


# -- aggregates ------------------------------------------------------------

def _stream_updates(aggregated: DataFrame, keys: list[str], folder: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = _updates_since_whole(batch.sparkSession, folder, batch_id) if batch_id % WHOLE_EVERY == 0 else None
        if earlier is not None:
            batch = _latest(earlier.unionByName(batch.withColumn("batch", F.lit(batch_id))), keys)
        _write_batch(batch, folder, batch_id)

    run_to_completion(aggregated.writeStream.outputMode("update").foreachBatch(write), checkpoint)


def stream_revenue(staged: DataFrame, zone_lookup: DataFrame, as_of: dt.date, folder: str, checkpoint: str) -> None:
    """Keep per borough and hour the running trip count and revenue cents."""
    fact = fact_trips(valid_trips(staged, as_of), dim_zones(zone_lookup))
    totals = fact.groupBy("pu_borough", pickup_hour("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trip_count"), F.sum(to_cents("total_amount")).alias("revenue_cents")
    )
    _stream_updates(totals, REVENUE_KEYS, folder, checkpoint)


def read_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The revenue mart from the latest per-group totals."""
    current = latest_per_key(
        spark, folder, REVENUE_KEYS,
        "pu_borough string, pickup_hour int, trip_count bigint, revenue_cents bigint",
    )
    return revenue_from_partials(current)


def stream_vendor_sums(staged: DataFrame, zone_lookup: DataFrame, as_of: dt.date, folder: str, checkpoint: str) -> None:
    """Keep per vendor the running sums behind the vendor mart's two means."""
    fact = fact_trips(valid_trips(staged, as_of), dim_zones(zone_lookup))
    _stream_updates(vendor_partials(fact), ["vendor_id"], folder, checkpoint)


def read_vendor_performance(spark: SparkSession, folder: str, vendor_lookup: DataFrame) -> DataFrame:
    """The vendor mart from the latest per-vendor sums."""
    current = latest_per_key(
        spark, folder, ["vendor_id"],
        "vendor_id bigint, minutes_sum bigint, minutes_n bigint, tip_pct_sum decimal(38,12), tip_pct_n bigint",
    )
    return vendor_from_partials(current, dim_vendors(vendor_lookup))


def stream_layer_counts(staged: DataFrame, as_of: dt.date, folder: str, checkpoint: str) -> None:
    """Keep running counts of staged, valid and quarantined trips."""
    valid = trip_validity(as_of)
    counts = staged.groupBy(F.lit("all").alias("scope")).agg(
        F.count(F.lit(1)).alias("staging_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(~valid).alias("quarantined_rows"),
    )
    _stream_updates(counts, ["scope"], folder, checkpoint)


def read_layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The latest running counts as one row (zeros before any batch)."""
    current = latest_per_key(
        spark, folder, ["scope"], "scope string, staging_rows bigint, valid_rows bigint, quarantined_rows bigint"
    )
    one_row = spark.range(1).select(F.lit("all").alias("scope")).join(current, "scope", "left")
    return one_row.select(
        F.coalesce("staging_rows", F.lit(0)).cast("long").alias("staging_rows"),
        F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows"),
        (F.coalesce("valid_rows", F.lit(0)) + F.coalesce("quarantined_rows", F.lit(0))).cast("long").alias("combined_rows"),
    )


def stream_hourly_pickups(staged: DataFrame, zone_lookup: DataFrame, as_of: dt.date, folder: str, checkpoint: str) -> None:
    """Keep per pickup borough and hour of the calendar the running trip count and latest pickup.

    Monthly files arrive in no strict order, and single pickups lie far ahead
    of the rest, so the totals keep every window open: a trip counts in
    whichever batch it arrives.  The state holds one row per borough and hour.
    """
    fact = fact_trips(valid_trips(staged, as_of), dim_zones(zone_lookup))
    windows = fact.groupBy(F.window("pickup_datetime", "1 hour"), "pu_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.max("pickup_datetime").alias("latest_pickup")
    )
    totals = windows.select(
        "pu_borough", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "trips", "latest_pickup"
    )
    _stream_updates(totals, WINDOW_KEYS, folder, checkpoint)


def read_hourly_pickups(spark: SparkSession, folder: str, lateness_days: int = MONTHLY_FILES_LATENESS_DAYS) -> DataFrame:
    """The latest trip count of every window, and whether the window is closed.

    A window is closed once the watermark (latest pickup of all windows minus
    ``lateness_days``) has passed its end: few trips are still to come.  Those
    that do come are counted all the same.
    """
    current = latest_per_key(
        spark, folder, WINDOW_KEYS,
        "pu_borough string, window_start timestamp_ntz, window_end timestamp_ntz, trips bigint, latest_pickup timestamp_ntz",
    )
    watermark = current.agg(F.timestamp_add("DAY", F.lit(-lateness_days), F.max("latest_pickup")).alias("watermark"))
    return current.crossJoin(F.broadcast(watermark)).select(
        "pu_borough", "window_start", "window_end", "trips", (F.col("window_end") <= F.col("watermark")).alias("closed")
    )
