"""The publisher's calendar: which month a run is due to fetch, whether the
publisher has released it, and whether the landing zone already holds it.

Runs, releases and listings are DataFrames; every decision is a join or a
window over them, so a backfill over many runs is one job, not a loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.files import month_file_key, month_prefix, month_start
from tripmart.functions.timefields import date_literal
from tripmart.settings import DATASET, LAG_MONTHS, LANDING_ROOT_PREFIX, OVERDUE_AFTER_DAYS


def due_month(run_date: F.Column, lag: int = LAG_MONTHS) -> tuple[F.Column, F.Column]:
    """Year and month ``lag`` calendar months before the run date's month."""
    due = F.add_months(F.trunc(run_date, "month"), -lag)
    return F.year(due).alias("year"), F.month(due).alias("month")


def months_due(runs: DataFrame, lag: int = LAG_MONTHS) -> DataFrame:
    """Per run: the month of data it is due to fetch."""
    year, month = due_month(F.col("run_date"), lag)
    return runs.select("run_id", "run_date", year, month)


def published_months(releases: DataFrame, as_of: dt.date | F.Column) -> DataFrame:
    """Distinct (year, month) with a release published on or before ``as_of``.

    Any release row counts, reissues included; a NULL ``published_at`` means
    not published.
    """
    bound = date_literal(as_of) if isinstance(as_of, dt.date) else as_of
    return (
        releases.filter(F.col("published_at").isNotNull() & (F.col("published_at").cast("date") <= bound))
        .select("year", "month")
        .distinct()
    )


def landed_months(listing: DataFrame, dataset: str = DATASET) -> DataFrame:
    """Distinct (year, month) with any object under ``raw/<dataset>/YYYY/MM/``.

    The month is read from the path with an anchored pattern, so the test is
    an equality join rather than a prefix scan per month.  Objects elsewhere
    (``_tmp/``, other folders) do not count.
    """
    pattern = "^" + LANDING_ROOT_PREFIX + dataset + r"/(\d{4})/(\d{2})/"
    return (
        listing.filter(F.col("path").rlike(pattern))
        .select(
            F.regexp_extract("path", pattern, 1).cast("int").alias("year"),
            F.regexp_extract("path", pattern, 2).cast("int").alias("month"),
        )
        .distinct()
    )


def _flag(df: DataFrame, months: DataFrame, name: str) -> DataFrame:
    flagged = months.select("year", "month", F.lit(True).alias(name))
    return df.join(flagged, ["year", "month"], "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def source_availability(
    runs: DataFrame, releases: DataFrame, as_of: dt.date, lag: int = LAG_MONTHS, overdue_days: int = OVERDUE_AFTER_DAYS
) -> DataFrame:
    """Per run: 'available', 'overdue' after ``overdue_days`` days, or 'waiting'."""
    due = _flag(months_due(runs, lag), published_months(releases, as_of), "_published")
    overdue = F.datediff(date_literal(as_of), F.col("run_date")) >= overdue_days
    status = F.when(F.col("_published"), F.lit("available")).when(overdue, F.lit("overdue")).otherwise(F.lit("waiting"))
    return due.select("run_id", "run_date", "year", "month", status.alias("status"))


def months_to_land(runs: DataFrame, listing: DataFrame, lag: int = LAG_MONTHS, dataset: str = DATASET) -> DataFrame:
    """Distinct due months with nothing yet under their landing prefix."""
    due = months_due(runs, lag).select("year", "month").distinct()
    return due.join(landed_months(listing, dataset), ["year", "month"], "left_anti")


def partition_path(months: DataFrame, dataset: str = DATASET) -> DataFrame:
    """Per distinct month: its zero-padded landing prefix and file key."""
    distinct = months.select("year", "month").distinct()
    return distinct.select(
        "year",
        "month",
        month_prefix("year", "month", dataset).alias("prefix"),
        month_file_key("year", "month", dataset).alias("file_key"),
    )


def release_delay_by_month(releases: DataFrame) -> DataFrame:
    """Per released month: release rows, first publication and days after month end."""
    per_month = (
        releases.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("releases"), F.min("published_at").alias("first_published_at"))
        .filter(F.col("first_published_at").isNotNull())
    )
    next_month = F.add_months(month_start("year", "month"), 1)
    return per_month.select(
        "year",
        "month",
        "releases",
        "first_published_at",
        F.datediff(F.col("first_published_at").cast("date"), next_month).alias("delay_days"),
    )


def landing_status(
    months: DataFrame, listing: DataFrame, releases: DataFrame, as_of: dt.date, dataset: str = DATASET
) -> DataFrame:
    """Per (year, month): 'skipped' if landed, 'landed' if published by ``as_of``, else 'failed'."""
    flagged = _flag(months.select("year", "month").distinct(), landed_months(listing, dataset), "_present")
    flagged = _flag(flagged, published_months(releases, as_of), "_published")
    status = (
        F.when(F.col("_present"), F.lit("skipped"))
        .when(F.col("_published"), F.lit("landed"))
        .otherwise(F.lit("failed"))
    )
    return flagged.select("year", "month", status.alias("status"))


def due_landing_status(
    runs: DataFrame, listing: DataFrame, releases: DataFrame, as_of: dt.date, lag: int = LAG_MONTHS, dataset: str = DATASET
) -> DataFrame:
    """Landing status of each distinct due month of runs dated on or before ``as_of``."""
    due = months_due(runs.filter(F.col("run_date") <= date_literal(as_of)), lag)
    return landing_status(due, listing, releases, as_of, dataset)


def backfill_runs(
    runs: DataFrame,
    listing: DataFrame,
    releases: DataFrame,
    lag: int = LAG_MONTHS,
    wait_days: int = OVERDUE_AFTER_DAYS,
    dataset: str = DATASET,
) -> DataFrame:
    """Replay the runs in order (run_date, then run_id), carrying landing state forward.

    A run lands its due month when the month is absent from the initial
    listing and from every earlier run of the replay, and a release was
    published before ``run_date + wait_days`` at midnight; it skips a present
    month and fails otherwise.  "Landed by an earlier run" is a running
    maximum over the runs of the same due month, ordered like the replay, so
    the sequential replay becomes one window over a small per-month group.
    """
    due = months_due(runs, lag)
    present = landed_months(listing, dataset).select("year", "month", F.lit(True).alias("_present"))
    windows = releases.filter(F.col("published_at").isNotNull()).groupBy("year", "month").agg(
        F.min("published_at").alias("_first_published")
    )
    rows = due.join(present, ["year", "month"], "left").join(windows, ["year", "month"], "left")
    deadline = F.date_add(F.col("run_date"), wait_days).cast("timestamp_ntz")
    lands_if_absent = F.coalesce(F.col("_first_published") < deadline, F.lit(False))
    order = Window.partitionBy("year", "month").orderBy("run_date", "run_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier_landed = F.coalesce(F.max(lands_if_absent.cast("int")).over(order), F.lit(0)) == 1
    status = (
        F.when(F.coalesce(F.col("_present"), F.lit(False)) | earlier_landed, F.lit("skipped"))
        .when(lands_if_absent, F.lit("landed"))
        .otherwise(F.lit("failed"))
    )
    return rows.select("run_id", "run_date", "year", "month", status.alias("status"))
