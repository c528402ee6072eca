"""The monthly cycle, run for every scheduled run in order.

Each run lands its due month, loads it, rebuilds and tests the models and
publishes them when they pass; its log row shows what readers of the published
fact see afterwards.  Everything is kept in the landing folder, the raw store
and the warehouse folder, so a stopped replay can start again from the top: it
lands and loads nothing twice and finishes what was left open.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.files import python_month_file_key
from tripmart.functions.money import sum_cents
from tripmart.plans.landing import fetched_releases
from tripmart.plans.publish import stored_table
from tripmart.plans.refresh import refresh_marts
from tripmart.settings import LAG_MONTHS, OVERDUE_AFTER_DAYS
from tripmart.sources import storage
from tripmart.sources.landing import due_files
from tripmart.sources.loader import FolderLanding
from tripmart.sources.publisher import months_due
from tripmart.sources.raw_store import RawStore

CYCLE_SCHEMA = (
    "run_id bigint, run_date date, year int, month int, status string, loaded_rows bigint, "
    "published boolean, fact_rows bigint, total_revenue double"
)


def published_figures(spark: SparkSession, warehouse: str) -> tuple[int, float | None]:
    """Rows and total revenue of the published fact; no rows before the first build."""
    fact = stored_table(spark, warehouse, "fact")
    if fact is None:
        return 0, None
    return tuple(fact.agg(F.count(F.lit(1)), sum_cents("total_amount")).first())


def releases_to_land(runs: DataFrame, releases: DataFrame, lag: int = LAG_MONTHS) -> DataFrame:
    """Per run: its due month and the newest release of it published while the run would wait, if any."""
    due = months_due(runs, lag)
    deadline = F.date_add("run_date", OVERDUE_AFTER_DAYS).cast("timestamp_ntz")
    in_time = due.join(releases, ["year", "month"]).filter(F.col("published_at") < deadline)
    newest = in_time.groupBy("run_id").agg(
        F.max_by(F.struct("release_id", "file_name"), F.struct("published_at", "release_id")).alias("release")
    )
    return due.join(newest, "run_id", "left")


def _landed_as(landing: FolderLanding, month: tuple[int, int]) -> str:
    return f"{landing.root_uri}/{python_month_file_key(*month)}"


def replay_monthly_cycle(
    spark: SparkSession,
    runs: DataFrame,
    releases: DataFrame,
    publisher: str | DataFrame,
    landing_root: str,
    store: RawStore,
    zone_lookup: DataFrame,
    vendor_lookup: DataFrame,
    warehouse: str,
    lag: int = LAG_MONTHS,
    table_prefix: str = "",
) -> DataFrame:
    """Land, load, build, test and publish for each run; one log row per run.

    The driver walks through the runs, a few a month, because each depends on
    what the ones before it stored; the work inside a run is distributed.  The
    releases to land are fetched in one pass over the publisher's trips, and each
    lands when its run comes.
    """
    storage.make_folder(spark, landing_root)
    landing = FolderLanding(spark, landing_root)
    log = []
    figures = published_figures(spark, warehouse)
    planned = releases_to_land(runs, releases, lag).orderBy("run_date", "run_id").collect()
    landed = {month for month in {(run["year"], run["month"]) for run in planned} if storage.exists(spark, _landed_as(landing, month))}
    wanted: dict[tuple[int, int], Row] = {}
    for run in planned:
        month = (run["year"], run["month"])
        if run["release"] and month not in landed:
            wanted.setdefault(month, run["release"])
    with fetched_releases(spark, publisher, list(wanted.values()), landing_root) as land:
        for run in planned:
            month = (run["year"], run["month"])
            if storage.exists(spark, _landed_as(landing, month)):
                status = "skipped"
            else:
                status = land(run["release"], *month) if run["release"] else "failed"
            loaded, published = 0, None
            if status == "landed" or not due_files(landing.listing(), store.history()).isEmpty():
                load_time = dt.datetime.combine(run["run_date"], dt.time())
                report = refresh_marts(
                    spark, landing, store, zone_lookup, vendor_lookup, run["run_date"], load_time, warehouse, table_prefix
                )
                outcome = {row["relation"]: row for row in report.collect()}
                loaded, published = outcome["raw_new"]["row_count"], outcome["fact"]["published"]
                if published:
                    figures = published_figures(spark, warehouse)
            log.append((run["run_id"], run["run_date"], run["year"], run["month"], status, loaded, published, *figures))
    return spark.createDataFrame(log, CYCLE_SCHEMA)
