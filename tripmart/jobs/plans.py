"""Jobs of the composed plans: publishing, the gated build, refreshes and
the monthly run.  Each works in a fresh folder under the shared checkpoint
root, starting from the raw table the folder's load history describes."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.jobs import common
from tripmart.operators.marts import revenue_by_borough_hour as revenue_mart
from tripmart.plans import build, cycle, figures, incremental, monthly, publish, refresh, retention
from tripmart.settings import new_work_dir, run_as_of, run_load_time
from tripmart.sources.catalog import TableFolder
from tripmart.sources.loader import TableLanding, history_rows, load_incremental, restore_from_history
from tripmart.sources.raw_store import RawStore

# The day on which the clean-up job runs.
CLEAN_UP_ON = dt.date(2024, 3, 1)


def _run_prefix(label: str) -> str:
    """Catalog names of one job run, so runs in one session never share tables."""
    return f"{label}_{uuid.uuid4().hex[:8]}_"


def _restored_store(spark: SparkSession, tables: TableFolder, location: str) -> RawStore:
    store = RawStore(spark, f"{location}/store")
    restore_from_history(TableLanding(tables), store, tables.load_history())
    return store


def publish_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips exposed as the view ``stg_trips``, which follows the trip tables' files."""
    return publish.publish_folder_view(TableFolder(spark, tables_dir), run_load_time(spark), "stg_trips")


def publish_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue mart stored as a table of this run and read back."""
    location = new_work_dir(spark, "publish")
    name = _run_prefix("publish") + "revenue_by_borough_hour"
    return publish.publish_table(revenue_mart(common.fact(spark, tables_dir)), name, location)


def build_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full gated model build over every trip row; one row per node."""
    tables = TableFolder(spark, tables_dir)
    report = build.build_models(
        spark,
        tables.raw(run_load_time(spark)),
        tables.zone_lookup(),
        tables.vendor_lookup(),
        run_as_of(spark),
        new_work_dir(spark, "build"),
        publish_gated=False,
        table_prefix=_run_prefix("build"),
    )
    return report.frame(spark)


def refresh_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load new landing files, then build, test and publish the models."""
    tables = TableFolder(spark, tables_dir)
    location = new_work_dir(spark, "refresh")
    store = _restored_store(spark, tables, location)
    return refresh.refresh_marts(
        spark,
        TableLanding(tables),
        store,
        tables.zone_lookup(),
        tables.vendor_lookup(),
        run_as_of(spark),
        run_load_time(spark),
        f"{location}/warehouse",
        _run_prefix("refresh"),
    )


def revenue_mart_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the revenue of newly loaded files into the stored revenue mart."""
    tables = TableFolder(spark, tables_dir)
    location = new_work_dir(spark, "upsert")
    landing = TableLanding(tables)
    store = RawStore(spark, f"{location}/store")
    store.seed_history(tables.load_history())
    warehouse = f"{location}/warehouse"
    as_of = run_as_of(spark)
    name = _run_prefix("upsert") + "revenue_mart"
    # The stored mart starts as the mart of the files loaded before.
    previous = history_rows(landing, tables.load_history())
    refresh.upsert_revenue_mart(spark, name, warehouse, previous, tables.zone_lookup(), as_of)
    loaded = load_incremental(landing, store, run_load_time(spark))
    return refresh.upsert_revenue_mart(spark, name, warehouse, loaded.rows, tables.zone_lookup(), as_of, loaded.source_files())


def expire_old_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish a build on every run date up to ``CLEAN_UP_ON``, clean up on that day, and read what is left."""
    tables = TableFolder(spark, tables_dir)
    location = new_work_dir(spark, "retention")
    warehouse, raw = f"{location}/warehouse", tables.raw(run_load_time(spark))
    raw.select(F.col("_source_file").alias("source_file"), F.lit("once").alias("load")).distinct().write.parquet(f"{location}/files")
    files = spark.read.parquet(f"{location}/files")
    days = tables.scheduled_runs().filter(F.col("run_date") <= CLEAN_UP_ON).select("run_date").distinct().orderBy("run_date")
    for (day,) in days.collect():
        incremental.build_incrementally(
            spark, raw, files, tables.zone_lookup(), tables.vendor_lookup(), day, warehouse,
            _run_prefix("retention"), gated=False, since=dt.datetime.combine(day, dt.time()),
        )
    today, rows = dt.datetime.combine(CLEAN_UP_ON, dt.time()), []
    retention.expire_builds(spark, warehouse, today)
    for build in retention.builds(spark, warehouse, today):
        for name in incremental.TABLES:
            count = None if build.expired else publish.read_version(spark, warehouse, build.holds[name]).count()
            rows.append((build.since.date(), name, build.until and build.until.date(), build.expired, count))
    return spark.createDataFrame(rows, "published_on date, relation string, superseded_on date, removed boolean, row_count bigint")


def monthly_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run of the as-of date: due month, landing, load and gated build."""
    tables = TableFolder(spark, tables_dir)
    location = new_work_dir(spark, "monthly")
    store = _restored_store(spark, tables, location)
    return monthly.monthly_run(
        spark,
        run_as_of(spark),
        TableLanding(tables),
        tables.source_releases(),
        store,
        tables.zone_lookup(),
        tables.vendor_lookup(),
        f"{location}/warehouse",
        run_load_time(spark),
        tables.release_trips(),
        f"{location}/landing",
        table_prefix=_run_prefix("monthly"),
    )


def replay_monthly_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole monthly cycle of every scheduled run, from an empty warehouse."""
    tables = TableFolder(spark, tables_dir)
    location = new_work_dir(spark, "cycle")
    return cycle.replay_monthly_cycle(
        spark,
        tables.scheduled_runs(),
        tables.source_releases(),
        tables.release_trips(),
        f"{location}/landing",
        RawStore(spark, f"{location}/store"),
        tables.zone_lookup(),
        tables.vendor_lookup(),
        f"{location}/warehouse",
        table_prefix=_run_prefix("cycle"),
    )


def revenue_figure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revenue figure that the publisher's releases led to, with the time for which it stood."""
    tables = TableFolder(spark, tables_dir)
    return figures.take_in_releases(
        spark, tables.source_releases(), tables.release_trips(), tables.zone_lookup(), new_work_dir(spark, "figures")
    )
