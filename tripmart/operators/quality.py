"""Data tests: each returns a DataFrame of findings.

A test passes when its findings are empty (or all zero).  Counts are taken in
single aggregate passes; no test collects rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import lookup_side
from tripmart.schemas import REQUIRED_STAGING_COLUMNS, REQUIRED_VALID_COLUMNS


def row_count(relation: DataFrame) -> DataFrame:
    """Ungrouped count: exactly one row, 0 for an empty relation."""
    return relation.agg(F.count(F.lit(1)).alias("cnt"))


def null_counts(relation: DataFrame, name: str, columns: list[str]) -> DataFrame:
    """One row per column: (relation, column_name, failures), zeros included."""
    wide = relation.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    return wide.unpivot([], columns, "column_name", "failures").select(
        F.lit(name).alias("relation"), "column_name", F.col("failures").cast("long").alias("failures")
    )


def check_not_null(staging: DataFrame, valid: DataFrame) -> DataFrame:
    """NULL counts of the required staging columns and of valid trip times."""
    return null_counts(staging, "staging", REQUIRED_STAGING_COLUMNS).unionByName(
        null_counts(valid, "valid", REQUIRED_VALID_COLUMNS)
    )


def layer_counts(staging: DataFrame, valid: DataFrame, quarantined: DataFrame) -> DataFrame:
    """One row: rows of each layer as produced, and valid + quarantined.

    The three relations are tagged and unioned so that one aggregate counts
    the actual outputs of all three.
    """
    tagged = (
        staging.select(F.lit(0).alias("_layer"))
        .unionByName(valid.select(F.lit(1).alias("_layer")))
        .unionByName(quarantined.select(F.lit(2).alias("_layer")))
    )
    counts = tagged.agg(
        F.count_if(F.col("_layer") == 0).alias("staging_rows"),
        F.count_if(F.col("_layer") == 1).alias("valid_rows"),
        F.count_if(F.col("_layer") == 2).alias("quarantined_rows"),
    )
    return counts.select(
        F.col("staging_rows").cast("long").alias("staging_rows"),
        F.col("valid_rows").cast("long").alias("valid_rows"),
        F.col("quarantined_rows").cast("long").alias("quarantined_rows"),
        (F.col("valid_rows") + F.col("quarantined_rows")).cast("long").alias("combined_rows"),
    )


def check_partition(staging: DataFrame, valid: DataFrame, quarantined: DataFrame) -> DataFrame:
    """The layer counts when valid + quarantined differs from staging, else empty."""
    counts = layer_counts(staging, valid, quarantined)
    return counts.filter(F.col("staging_rows") != F.col("combined_rows"))


def check_unique_dimension_keys(zone_seed: DataFrame, vendor_seed: DataFrame) -> DataFrame:
    """Zone or vendor ids held by more than one lookup row, with their copies."""

    def repeated(df: DataFrame, key: str, name: str) -> DataFrame:
        return (
            df.groupBy(F.col(key).cast("long").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(name).alias("dimension"), "key_value", "copies")
        )

    return repeated(zone_seed, "LocationID", "zones").unionByName(repeated(vendor_seed, "vendor_id", "vendors"))


def zone_key_counts(zone_seed: DataFrame) -> DataFrame:
    """How many lookup rows hold each zone id (``_key``, ``_n``), broadcast-ready."""
    return lookup_side(
        zone_seed.groupBy(F.col("LocationID").cast("long").alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    )


def with_zone_matches(valid: DataFrame, zone_seed: DataFrame) -> DataFrame:
    """Valid trips with the number of lookup rows matching each zone id.

    ``_pu_n`` and ``_do_n`` are NULL when the id is NULL or unknown.  A trip
    yields ``_pu_n * _do_n`` fact rows, so counts of the fact follow from one
    pass over the valid trips without building the fact.
    """
    counts = zone_key_counts(zone_seed)
    pu = counts.select(F.col("_key").alias("_pu_key"), F.col("_n").alias("_pu_n"))
    do = counts.select(F.col("_key").alias("_do_key"), F.col("_n").alias("_do_n"))
    rows = valid.join(pu, valid["pu_location_id"] == pu["_pu_key"], "left")
    return rows.join(do, rows["do_location_id"] == do["_do_key"], "left")


def check_join_conservation(valid: DataFrame, fact: DataFrame, zone_seed: DataFrame) -> DataFrame:
    """One row: valid rows, fact rows, and valid trips with an unmatched zone id.

    Both relations are counted as they are, so a fact that loses or repeats
    trips shows.
    """
    matched = with_zone_matches(valid.select("pu_location_id", "do_location_id"), zone_seed)
    unmatched = F.col("_pu_n").isNull() | F.col("_do_n").isNull()
    tagged = matched.select(F.lit(False).alias("_is_fact"), unmatched.alias("_unmatched")).union(
        fact.select(F.lit(True), F.lit(False))
    )
    return tagged.agg(
        F.count_if(~F.col("_is_fact")).cast("long").alias("valid_rows"),
        F.count_if("_is_fact").cast("long").alias("fact_rows"),
        F.count_if("_unmatched").cast("long").alias("unmatched_rows"),
    )
