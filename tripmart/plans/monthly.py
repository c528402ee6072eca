"""The scheduled monthly run as one Spark application.

Pick the month due three months before the run date, ask the calendar whether
the publisher has released it, is still awaited or is overdue, land it once,
load every new file and run the gated refresh.  Each step's outcome is one
row, so the run log is itself a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timefields import date_literal
from tripmart.plans.landing import ingest_month_status
from tripmart.plans.refresh import refresh_marts
from tripmart.settings import LAG_MONTHS
from tripmart.sources.loader import FolderLanding, LandingSource, load_incremental
from tripmart.sources.publisher import source_availability
from tripmart.sources.raw_store import RawStore

RUN_LOG_SCHEMA = "step string, status string, row_count bigint"


def monthly_run(
    spark: SparkSession,
    run_date: dt.date,
    landing: LandingSource,
    releases: DataFrame,
    store: RawStore,
    zone_lookup: DataFrame,
    vendor_lookup: DataFrame,
    warehouse: str,
    load_time: dt.datetime,
    publisher: str | DataFrame | None = None,
    landing_root: str | None = None,
    today: dt.date | None = None,
    lag: int = LAG_MONTHS,
    table_prefix: str = "",
) -> DataFrame:
    """Run one scheduled month: due month, availability, landing, load and build.

    ``today`` is the day on which the publisher is asked, the run date unless
    given; a scheduler repeats the run while the log says 'waiting'.  Without a
    publisher nothing is copied, and the log says so.
    """
    today = today or run_date
    run = spark.range(1).select(F.lit(0).cast("long").alias("run_id"), date_literal(run_date).alias("run_date"))
    due = source_availability(run, releases, today, lag).first()
    log = [
        (f"due_month {due['year']:04d}-{due['month']:02d}", "chosen", None),
        ("source_availability", due["status"], None),
    ]
    landed = "not_attempted"
    if due["status"] == "available" and publisher is not None and landing_root is not None:
        landed = ingest_month_status(
            spark, due["year"], due["month"], landing.listing(), releases, today, publisher, landing_root
        ).first()["status"]
    log.append(("land_month", landed, None))
    if landed == "landed":
        loaded = load_incremental(FolderLanding(spark, landing_root), store, load_time)
        log.append(("load_month", "loaded", loaded.row_count))
    report = refresh_marts(
        spark, landing, store, zone_lookup, vendor_lookup, run_date, load_time, warehouse, table_prefix
    )
    for row in report.collect():
        status = "view" if row["published"] is None else ("published" if row["published"] else "not_published")
        log.append((f"refresh {row['relation']}", status, row["row_count"]))
    if not any(step.startswith("refresh") for step, _, _ in log):
        log.append(("refresh", "nothing_new", None))
    return spark.createDataFrame(log, RUN_LOG_SCHEMA)
