"""Audit reports over staging, the split and the fact.

Reports leave the valid set and the marts unchanged.  Each is one scan of its
input followed by an aggregate with map-side combining; lookups are joined by
size-checked broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.files import file_end_date, file_start_date
from tripmart.functions.money import sum_cents
from tripmart.functions.validity import quarantine_reason, split_status, trip_validity
from tripmart.operators.joins import lookup_side
from tripmart.operators.quality import with_zone_matches
from tripmart.schemas import STAGING_RENAMES, SOURCE_FILE

QUARANTINE_REASONS = ["reversed", "too_old", "too_far_ahead"]

# The staged columns that carry the 20 source fields of a trip record.
SOURCE_FIELD_COLUMNS = [dst for src, dst in STAGING_RENAMES if src not in ("_ingested_at", SOURCE_FILE)]


def quarantine_breakdown(staging: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Quarantined trips per cause, with their share of all staged trips.

    Staging and the quarantine are tagged and unioned so that one aggregate
    yields the total and the per-cause counts; causes without trips are
    absent.
    """
    tagged = staging.select(F.lit(None).cast("string").alias("_reason")).unionByName(
        quarantined.select(quarantine_reason().alias("_reason"))
    )
    wide = tagged.agg(
        F.count_if(F.col("_reason").isNull()).alias("_staged"),
        *[F.count_if(F.col("_reason") == r).alias(r) for r in QUARANTINE_REASONS],
    )
    long = wide.unpivot(["_staged"], QUARANTINE_REASONS, "reason", "row_count")
    return long.filter(F.col("row_count") > 0).select(
        "reason",
        F.col("row_count").cast("long").alias("row_count"),
        (F.lit(100.0) * F.col("row_count") / F.col("_staged")).alias("pct"),
    )


def quarantine_by_file(quarantined: DataFrame) -> DataFrame:
    """Quarantined trips per source file and cause."""
    return (
        quarantined.groupBy("source_file", quarantine_reason().alias("reason"))
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def file_month_mismatch(staging: DataFrame, as_of: dt.date) -> DataFrame:
    """Trips whose pickup lies outside their file's month, with their validity."""
    start = F.col("file_start_date").cast("timestamp_ntz")
    end = F.col("file_end_date").cast("timestamp_ntz")
    pickup = F.col("pickup_datetime")
    return staging.filter((pickup < start) | (pickup >= end)).select(
        "source_file",
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "file_start_date",
        "file_end_date",
        trip_validity(as_of).alias("is_valid"),
    )


def fare_anomalies(staging: DataFrame) -> DataFrame:
    """Trips with a negative fare, or a non-zero fare over zero distance."""
    negative = F.col("fare_amount") < 0
    zero_distance = (F.col("trip_distance") == 0) & (F.col("fare_amount") != 0)
    return staging.filter(negative | zero_distance).select(
        "source_file",
        "vendor_id",
        "pickup_datetime",
        "trip_distance",
        "fare_amount",
        negative.alias("negative_fare"),
        zero_distance.alias("zero_distance_fare"),
    )


def vendor_metric_profile(fact: DataFrame) -> DataFrame:
    """Per vendor id in the fact: trips, zero-length trips, zero tips, mean fare."""
    return fact.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("dropoff_datetime") == F.col("pickup_datetime")).cast("long").alias("zero_duration"),
        F.count_if(F.col("tip_amount") == 0).cast("long").alias("zero_tip"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def unmatched_zone_trips(valid: DataFrame, zone_seed: DataFrame) -> DataFrame:
    """Per role and zone id: valid trips that the zone joins drop.

    One pass over the trips: each is flagged for both roles against the
    broadcast zone ids, and only failing roles are emitted.
    """
    ids = lookup_side(zone_seed.select(F.col("LocationID").cast("long").alias("_key")).distinct())
    pu_ids = ids.select(F.col("_key").alias("_pu_key"))
    do_ids = ids.select(F.col("_key").alias("_do_key"))
    flagged = valid.select("pu_location_id", "do_location_id")
    flagged = flagged.join(pu_ids, flagged["pu_location_id"] == pu_ids["_pu_key"], "left")
    flagged = flagged.join(do_ids, flagged["do_location_id"] == do_ids["_do_key"], "left")
    failures = F.array(
        F.when(F.col("_pu_key").isNull(), F.struct(F.lit("pickup").alias("role"), F.col("pu_location_id").alias("location_id"))),
        F.when(F.col("_do_key").isNull(), F.struct(F.lit("dropoff").alias("role"), F.col("do_location_id").alias("location_id"))),
    )
    exploded = flagged.filter(F.col("_pu_key").isNull() | F.col("_do_key").isNull()).select(
        F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f")
    )
    return exploded.groupBy(F.col("f.role").alias("role"), F.col("f.location_id").alias("location_id")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def unknown_vendor_trips(fact: DataFrame, vendor_seed: DataFrame) -> DataFrame:
    """Per vendor id missing from the lookup (NULL included): trips and revenue."""
    ids = lookup_side(vendor_seed.select(F.col("vendor_id").cast("long").alias("_vendor_key")).distinct())
    unknown = fact.join(ids, fact["vendor_id"] == ids["_vendor_key"], "left_anti")
    return unknown.groupBy("vendor_id").agg(
        F.count(F.lit(1)).alias("trips"), sum_cents("total_amount").alias("total_revenue")
    )


def late_trips_by_file(staging: DataFrame) -> DataFrame:
    """Per file with a known month: pickups before and after it, and the pickup range.

    File months start on the first of a month, so a pickup lies before (or
    at or after) a bound exactly when its own month does.  Trips are
    therefore first reduced to one row per file and pickup month, and the
    file's month bounds -- parsed from its name -- are derived per group
    rather than per trip.
    """
    pickup = F.col("pickup_datetime")
    buckets = staging.groupBy("source_file", F.trunc(pickup.cast("date"), "month").alias("_month")).agg(
        F.count(pickup).alias("_n"), F.min(pickup).alias("_first"), F.max(pickup).alias("_last")
    )
    bounded = buckets.select(
        "*",
        file_start_date("source_file").alias("file_start_date"),
        file_end_date("source_file").alias("_end"),
    ).filter(F.col("file_start_date").isNotNull())
    return bounded.groupBy("source_file", "file_start_date").agg(
        F.sum(F.when(F.col("_month") < F.col("file_start_date"), F.col("_n")).otherwise(0)).cast("long").alias("before_rows"),
        F.sum(F.when(F.col("_month") >= F.col("_end"), F.col("_n")).otherwise(0)).cast("long").alias("after_rows"),
        F.min("_first").alias("earliest_pickup"),
        F.max("_last").alias("latest_pickup"),
    )


def duplicate_trip_rows(staging: DataFrame) -> DataFrame:
    """Per file with repeated rows: total, distinct and duplicate rows, repeated groups.

    Rows are the same when the file and all 20 source fields are equal, NULL
    matching NULL (grouping semantics).  The first aggregate runs on the full
    row with map-side combining; the second collapses to one row per file.
    """
    copies = staging.groupBy("source_file", *SOURCE_FIELD_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = copies.groupBy("source_file").agg(
        F.sum("_copies").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_copies") > 1).cast("long").alias("repeated_groups"),
    )
    return per_file.filter(F.col("total_rows") > F.col("distinct_rows")).select(
        "source_file",
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
        "repeated_groups",
    )


def validity_as_of_shift(staging: DataFrame, as_of_a: dt.date, as_of_b: dt.date) -> DataFrame:
    """Trips per pair of split statuses at two as-of dates."""
    return staging.groupBy(
        split_status(trip_validity(as_of_a)).alias("status_a"),
        split_status(trip_validity(as_of_b)).alias("status_b"),
    ).agg(F.count(F.lit(1)).alias("trips"))


def load_audit_by_file(staging: DataFrame, zone_seed: DataFrame, as_of: dt.date) -> DataFrame:
    """Per source file: staged, valid, quarantined, undecided and fact rows.

    Fact rows are counted without building the fact: each valid trip
    contributes the product of its pickup and dropoff zone matches, which is
    exactly its number of fact rows (0 when a zone is unknown).
    """
    rows = with_zone_matches(
        staging.select("source_file", "pu_location_id", "do_location_id", trip_validity(as_of).alias("_valid")),
        zone_seed,
    )
    fact_n = F.when(F.col("_valid"), F.coalesce(F.col("_pu_n") * F.col("_do_n"), F.lit(0))).otherwise(F.lit(0))
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("staged_rows"),
        F.count_if(F.col("_valid")).cast("long").alias("valid_rows"),
        F.count_if(~F.col("_valid")).cast("long").alias("quarantined_rows"),
        F.count_if(F.col("_valid").isNull()).cast("long").alias("undecided_rows"),
        F.sum(fact_n).cast("long").alias("fact_rows"),
    )


def quarantine_trend_by_month(quarantined: DataFrame) -> DataFrame:
    """Quarantined trips per pickup month and cause, to see whether bad rows cluster in time."""
    return quarantined.groupBy(
        F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("pickup_month"),
        quarantine_reason().alias("reason"),
    ).agg(F.count(F.lit(1)).alias("row_count"))
