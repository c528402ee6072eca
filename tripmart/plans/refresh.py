"""Gated, incremental refreshes of the published models.

:func:`refresh_marts` loads new landing files, brings the models up to date with
the raw table, tests them, and publishes dimensions, fact and marts
together only when every test passes.  Each published build records the
files it covers, so a run with nothing new does nothing, while a run after
a failed build repairs it.

:func:`upsert_revenue_mart` keeps the revenue mart current by merging the
contribution of newly loaded files into the stored mart.  The stored mart
keeps revenue in exact cents, and the list of files it covers changes in the
same switch, so merging is exact and merging a file twice is impossible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.dimensions import dim_zones
from tripmart.operators.fact import fact_trips
from tripmart.operators.joins import lookup_side
from tripmart.operators.marts import merge_revenue_partials, revenue_from_partials, revenue_partials
from tripmart.operators.staging import stage_trips, valid_trips
from tripmart.plans.incremental import COVERED, TABLES, build_incrementally
from tripmart.plans.publish import publish_split_views, publish_staging_view, stored_path, stored_table, switch_tables, write_version
from tripmart.schemas import SOURCE_FILE
from tripmart.settings import FILE_LIST_MAX_ROWS
from tripmart.sources.loader import LandingSource, load_incremental
from tripmart.sources.raw_store import RawStore

REFRESH_SCHEMA = "relation string, row_count bigint, published boolean"


def refresh_marts(
    spark: SparkSession,
    landing: LandingSource,
    store: RawStore,
    zone_lookup: DataFrame,
    vendor_lookup: DataFrame,
    as_of: dt.date,
    load_time: dt.datetime,
    warehouse: str,
    table_prefix: str = "",
) -> DataFrame:
    """Load, build, test and publish; one row per relation, or none when idle.

    The five tables and the list of files they cover change together in the
    warehouse folder; the session knows them as ``table_prefix + name``.  Only what
    changed since the published build is read and written.
    """
    loaded = load_incremental(landing, store, load_time)
    files = store.file_states()
    covered = stored_table(spark, warehouse, COVERED)
    if not loaded.files and covered is not None and files.join(covered, ["source_file", "load"], "left_anti").isEmpty():
        return spark.createDataFrame([], REFRESH_SCHEMA)
    build = build_incrementally(spark, store.raw(), files, zone_lookup, vendor_lookup, as_of, warehouse, table_prefix)
    names = [table_prefix + name for name in ("stg_trips", "int_trips_valid", "int_trips_quarantined")]
    publish_staging_view(store, names[0])
    publish_split_views(spark, *names, as_of)
    rows = [("raw_new", loaded.row_count, None)]
    rows += [(name, count, build.published if name in TABLES else None) for name, count in build.rows.items()]
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


# -- incremental revenue mart ---------------------------------------------------

def revenue_delta(raw_rows: DataFrame, zone_lookup: DataFrame, as_of: dt.date) -> DataFrame:
    """Partial revenue mart (cents) of some raw rows."""
    staged = stage_trips(raw_rows)
    return revenue_partials(fact_trips(valid_trips(staged, as_of), dim_zones(zone_lookup)))


def upsert_revenue_mart(
    spark: SparkSession,
    name: str,
    warehouse: str,
    raw_rows: DataFrame,
    zone_lookup: DataFrame,
    as_of: dt.date,
    raw_files: DataFrame | None = None,
) -> DataFrame:
    """Merge the revenue of files not yet covered into the stored mart ``name``.

    Rows of files the mart already covers are ignored.  ``raw_files`` names the
    files of ``raw_rows`` (``source_file``) where the caller knows them, which
    saves a second pass over the rows.  The merged mart and
    its extended file list are written as a new version and swapped in
    together; the result is the mart as read back.
    """
    mart_path = stored_path(spark, warehouse, name)
    if mart_path is not None:
        stored = spark.read.parquet(mart_path)
        covered = spark.read.parquet(stored_path(spark, warehouse, f"{name}_files"))
    else:
        stored = spark.createDataFrame([], "pu_borough string, pickup_hour int, trip_count bigint, revenue_cents bigint")
        covered = spark.createDataFrame([], "source_file string")
    covered_keys = lookup_side(covered, FILE_LIST_MAX_ROWS)
    new_rows = raw_rows.join(covered_keys, raw_rows[SOURCE_FILE] == covered_keys["source_file"], "left_anti")
    new_files = raw_files if raw_files is not None else new_rows.select(F.col(SOURCE_FILE).alias("source_file")).distinct()
    delta = revenue_delta(new_rows, zone_lookup, as_of)
    merged = merge_revenue_partials(stored.unionByName(delta))
    files = covered.unionByName(new_files).distinct()
    versions = {name: write_version(merged, warehouse, name), f"{name}_files": write_version(files, warehouse, f"{name}_files")}
    switch_tables(spark, warehouse, versions)
    return stored_revenue_mart(spark, name, warehouse)


def stored_revenue_mart(spark: SparkSession, name: str, warehouse: str) -> DataFrame:
    """The revenue mart ``name`` of a warehouse folder in its published columns."""
    return revenue_from_partials(spark.read.parquet(stored_path(spark, warehouse, name)))
