"""Jobs of the raw loads.  Each writes a fresh raw store under the shared
checkpoint root and returns what it reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.settings import new_work_dir, run_load_time
from tripmart.sources.catalog import TableFolder
from tripmart.sources.landing import list_landing
from tripmart.sources.loader import TableLanding, load_incremental, reload_all, reload_files as reload_named
from tripmart.sources.raw_store import RawStore

# Corrected months this job reloads: the March 2024 reissue and the
# month-13 backfill export.
CORRECTED_FILE_TAGS = ("cab_trips_2024-03", "cab_trips_2024-13")


def _store_with_history(spark: SparkSession, tables: TableFolder, label: str) -> RawStore:
    store = RawStore(spark, new_work_dir(spark, label))
    store.seed_history(tables.load_history())
    return store


def load_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the rows of listed files not loaded before; return the appended rows."""
    tables = TableFolder(spark, tables_dir)
    store = _store_with_history(spark, tables, "load-raw")
    return load_incremental(TableLanding(tables), store, run_load_time(spark)).rows


def reload_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discard raw and its history and replay every listed file; return the new raw."""
    tables = TableFolder(spark, tables_dir)
    store = _store_with_history(spark, tables, "reload-raw")
    return reload_all(TableLanding(tables), store, run_load_time(spark))


def reload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the listed files of the corrected months; return their new raw rows."""
    tables = TableFolder(spark, tables_dir)
    store = _store_with_history(spark, tables, "reload-files")
    listed = list_landing(tables.landing_listing()).select("path")
    match = F.lit(False)
    for tag in CORRECTED_FILE_TAGS:
        match = match | F.col("path").contains(tag)
    paths = [r["path"] for r in listed.filter(match).collect()]
    return reload_named(TableLanding(tables), store, paths, run_load_time(spark))
