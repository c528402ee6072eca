"""Land publisher files into the landing zone, once per month.

A month already present under its prefix is skipped without reading the
source.  A due, published month is copied through a ``_tmp/`` key and renamed
to ``raw/<dataset>/YYYY/MM/<dataset>_YYYY-MM.parquet`` only when the copy is
complete, so a failed copy never leaves anything under the month's prefix.
The copy goes through Spark (read, then write), keeping values and types
rather than bytes.  The publisher is either a folder of its files, named as in the
release catalogue, or a table of trips that carry their ``release_id``.  A month is one object under its fixed key, as it is at the
publisher, so landing it again never looks like a new file to the loader.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.files import python_month_file_key
from tripmart.settings import DATASET, LAG_MONTHS, OVERDUE_AFTER_DAYS, TEMP_PREFIX
from tripmart.sources import storage
from tripmart.sources.publisher import backfill_runs, due_landing_status, landing_status

log = logging.getLogger(__name__)

STATUS_SCHEMA = "year int, month int, status string"


def _release_trips(spark: SparkSession, publisher: str | DataFrame, release: Row) -> DataFrame:
    """The trips of one release, from the publisher's folder or its table of trips."""
    if isinstance(publisher, DataFrame):
        return publisher.filter(F.col("release_id") == release["release_id"]).drop("release_id")
    return spark.read.parquet(f"{publisher.rstrip('/')}/{release['file_name']}")


def copy_release(
    spark: SparkSession, publisher: str | DataFrame, release: Row, landing_root: str, year: int, month: int, dataset: str = DATASET
) -> str:
    """Copy one release into the landing zone as one object; 'landed' or 'failed'.

    The source is read in parallel.  As a month is one object, one task writes it;
    that task holds a row group at a time, so only its run time grows with the month.
    """
    root = landing_root.rstrip("/")
    tmp = storage.note_made(f"{root}/{TEMP_PREFIX}copy-{uuid.uuid4().hex}")
    final = f"{root}/{python_month_file_key(year, month, dataset)}"
    try:
        _release_trips(spark, publisher, release).repartition(1).write.mode("errorifexists").parquet(tmp)
        (part,) = (name for name in storage.files_under(spark, tmp) if name.startswith("part-"))
        storage.rename(spark, f"{tmp}/{part}", final)
        return "landed"
    except (PySparkException, Py4JError, OSError, ValueError):
        log.exception("could not land %s as %s", release, final)
        return "failed"
    finally:
        storage.remove_created(spark, tmp)


@contextmanager
def fetched_releases(
    spark: SparkSession, publisher: str | DataFrame, releases: list[Row], landing_root: str, dataset: str = DATASET
) -> Iterator[Callable[[Row, int, int], str]]:
    """Fetch releases ahead; gives a function that lands one of them as its month: 'landed' or 'failed'.

    A publisher's table of trips is read once for all releases, and the write splits
    it by release.  Where that fails, or a release has no trips or was not fetched, it is copied alone.
    What never landed is removed at the end.
    """
    root = landing_root.rstrip("/")
    tmp = storage.note_made(f"{root}/{TEMP_PREFIX}copies-{uuid.uuid4().hex}")
    split = isinstance(publisher, DataFrame) and len(releases) > 1
    try:
        if split:
            ids = [release["release_id"] for release in releases]
            trips = publisher.filter(F.col("release_id").isin(ids)).repartition(4 * len(ids), "release_id")
            trips.write.partitionBy("release_id").parquet(tmp)
    except (PySparkException, Py4JError):
        log.exception("could not copy %d months at once", len(releases))
        split = False

    def land(release: Row, year: int, month: int) -> str:
        folder = f"{tmp}/release_id={release['release_id']}" if release else tmp
        if not split or not storage.exists(spark, folder):
            return copy_release(spark, publisher, release, landing_root, year, month, dataset)
        try:
            (part,) = (name for name in storage.files_under(spark, folder) if name.startswith("part-"))
            storage.rename(spark, f"{folder}/{part}", f"{root}/{python_month_file_key(year, month, dataset)}")
            return "landed"
        except (Py4JError, OSError, ValueError):
            log.exception("could not land %s", release)
            return "failed"

    try:
        yield land
    finally:
        storage.remove_created(spark, tmp)


def copy_releases(
    spark: SparkSession, publisher: str | DataFrame, releases: dict[tuple[int, int], Row], landing_root: str, dataset: str = DATASET
) -> dict[tuple[int, int], str]:
    """Copy the release of each month; every month lands or fails on its own."""
    with fetched_releases(spark, publisher, list(releases.values()), landing_root, dataset) as land:
        return {(year, month): land(release, year, month) for (year, month), release in releases.items()}


def _perform(
    spark: SparkSession,
    statuses: DataFrame,
    releases: DataFrame,
    publisher: str | DataFrame | None,
    landing_root: str | None,
    dataset: str,
) -> DataFrame:
    """Carry out the copies behind 'landed' decisions; a failed copy is 'failed'.

    ``statuses`` has a ``deadline`` date per month: the newest release
    published by then is copied.
    The months to copy are collected: they are calendar months, a few dozen
    at most.
    """
    if publisher is None or landing_root is None:
        return statuses.drop("deadline")
    due = statuses.select("year", "month", "deadline").join(releases.select("year", "month", "release_id", "file_name", "published_at"), ["year", "month"])
    latest = (
        due.filter(F.to_date("published_at") <= F.col("deadline"))
        .groupBy("year", "month")
        .agg(F.max_by(F.struct("release_id", "file_name"), F.struct("published_at", "release_id")).alias("release"))
    )
    rows = statuses.join(latest, ["year", "month"], "left").collect()
    due = {(row["year"], row["month"]): row["release"] for row in rows if row["status"] == "landed"}
    copied = copy_releases(spark, publisher, due, landing_root, dataset)
    result = [(row["year"], row["month"], copied.get((row["year"], row["month"]), row["status"])) for row in rows]
    return spark.createDataFrame(result, STATUS_SCHEMA)


def land_months(
    spark: SparkSession,
    runs: DataFrame,
    listing: DataFrame,
    releases: DataFrame,
    as_of: dt.date,
    publisher: str | DataFrame | None = None,
    landing_root: str | None = None,
    lag: int = LAG_MONTHS,
    dataset: str = DATASET,
) -> DataFrame:
    """Land each due month of runs up to ``as_of``: skipped, landed or failed."""
    statuses = due_landing_status(runs, listing, releases, as_of, lag, dataset)
    return _perform(spark, statuses.withColumn("deadline", F.lit(as_of)), releases, publisher, landing_root, dataset)


def ingest_month_status(
    spark: SparkSession,
    year: int,
    month: int,
    listing: DataFrame,
    releases: DataFrame,
    as_of: dt.date,
    publisher: str | DataFrame | None = None,
    landing_root: str | None = None,
    dataset: str = DATASET,
) -> DataFrame:
    """Land one requested month; a month outside 1-12 is rejected before any work."""
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be 1-12, got {month}")
    months = spark.createDataFrame([(int(year), int(month))], "year int, month int")
    statuses = landing_status(months, listing, releases, as_of, dataset)
    return _perform(spark, statuses.withColumn("deadline", F.lit(as_of)), releases, publisher, landing_root, dataset)


def backfill(
    spark: SparkSession,
    runs: DataFrame,
    listing: DataFrame,
    releases: DataFrame,
    publisher: str | DataFrame | None = None,
    landing_root: str | None = None,
    lag: int = LAG_MONTHS,
    dataset: str = DATASET,
) -> DataFrame:
    """Replay the runs in order and land each month the replay lands.

    Decisions come from :func:`tripmart.sources.publisher.backfill_runs`;
    with a publisher the months decided 'landed' are copied, and a
    failed copy turns that run's status into 'failed'.
    """
    statuses = backfill_runs(runs, listing, releases, lag, wait_days=OVERDUE_AFTER_DAYS, dataset=dataset)
    if publisher is None or landing_root is None:
        return statuses
    landed = statuses.filter(F.col("status") == "landed").groupBy("year", "month", "status").agg(
        F.date_add(F.min("run_date"), OVERDUE_AFTER_DAYS - 1).alias("deadline")
    )
    copied = _perform(spark, landed, releases, publisher, landing_root, dataset).select(
        "year", "month", F.col("status").alias("_copy_status")
    )
    joined = statuses.join(copied, ["year", "month"], "left")
    status = F.when(F.col("status") == "landed", F.col("_copy_status")).otherwise(F.col("status"))
    return joined.select("run_id", "run_date", "year", "month", status.alias("status"))
