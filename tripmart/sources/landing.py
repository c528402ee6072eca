"""The landing zone: listings, leftovers and what is waiting to be loaded.

A listing is a DataFrame of ``(path, length, modified)`` with paths relative
to the landing root.  :func:`list_folder` builds one from a real folder with
Spark's binary-file source, never reading file contents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timefields import date_literal, days_between, ntz_from_instant
from tripmart.schemas import LOADED
from tripmart.settings import LANDING_ROOT_PREFIX, TEMP_PREFIX


def list_folder(spark: SparkSession, root_uri: str) -> DataFrame:
    """List every file under ``root_uri`` as ``(path, length, modified)``.

    ``root_uri`` is a qualified folder URI (``file:/...``, ``s3a://...``).
    Only metadata columns are selected, so no file content is read.  Hidden
    folders (``_tmp/``, names starting with ``_`` or ``.``) are skipped by the
    file source itself.  ``modified`` is the UTC wall clock.
    """
    root = root_uri.rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.when(F.col("path").startswith(root), F.expr(f"substring(path, {len(root) + 1})"))
        .otherwise(F.col("path"))
        .alias("path"),
        F.col("length"),
        ntz_from_instant(F.col("modificationTime")).alias("modified"),
    )


def list_landing(listing: DataFrame, root_prefix: str = LANDING_ROOT_PREFIX) -> DataFrame:
    """Trip files a load may read: paths under the root prefix ending in ``.parquet``.

    Leftovers of failed copies (``_tmp/``), marker files and notes drop out.
    Both tests are case-sensitive.
    """
    return listing.filter(F.col("path").startswith(root_prefix) & F.col("path").endswith(".parquet")).select(
        "path", "length", "modified"
    )


def stale_temp_objects(listing: DataFrame, as_of: dt.date, temp_prefix: str = TEMP_PREFIX) -> DataFrame:
    """Leftovers of failed landing copies, with their age in days at ``as_of``."""
    return listing.filter(F.col("path").startswith(temp_prefix)).select(
        "path",
        "length",
        "modified",
        days_between(F.col("modified"), date_literal(as_of)).alias("age_days"),
    )


def loaded_files(history: DataFrame) -> DataFrame:
    """Distinct file keys the history records as successfully loaded."""
    return history.filter(F.col("status") == LOADED).select("file_path").distinct()


def due_files(listing: DataFrame, history: DataFrame, root_prefix: str = LANDING_ROOT_PREFIX) -> DataFrame:
    """Listed trip files with no successful load in the history (``path``)."""
    listed = list_landing(listing, root_prefix).select("path").distinct()
    done = loaded_files(history)
    return listed.join(done, listed["path"] == done["file_path"], "left_anti")


def pending_loads(listing: DataFrame, history: DataFrame, root_prefix: str = LANDING_ROOT_PREFIX) -> DataFrame:
    """Files waiting to be loaded, and loaded files that have left landing.

    'pending': listed with no successful load (failed attempts included);
    'missing_from_landing': loaded but no longer listed.  ``times_loaded``
    counts the successful loads.  Paths compare exactly.
    """
    listed = list_landing(listing, root_prefix).select(F.col("path").alias("file_path")).distinct()
    loads = (
        history.filter(F.col("status") == LOADED)
        .groupBy("file_path")
        .agg(F.count(F.lit(1)).alias("times_loaded"))
    )
    joined = listed.withColumn("_listed", F.lit(True)).join(loads, "file_path", "full_outer")
    return joined.filter(F.col("_listed").isNull() | F.col("times_loaded").isNull()).select(
        "file_path",
        F.when(F.col("_listed").isNull(), F.lit("missing_from_landing")).otherwise(F.lit("pending")).alias("state"),
        F.coalesce(F.col("times_loaded"), F.lit(0)).cast("long").alias("times_loaded"),
    )


def stale_files(listing: DataFrame, history: DataFrame, root_prefix: str = LANDING_ROOT_PREFIX) -> DataFrame:
    """Listed trip files rewritten in landing after their last successful load: what to reload.

    A reload stamps a later load time, after which the file is no longer stale.
    """
    loads = history.filter(F.col("status") == LOADED).groupBy("file_path").agg(F.max("loaded_at").alias("last_loaded_at"))
    listed = list_landing(listing, root_prefix).select(F.col("path").alias("file_path"), "modified")
    return listed.join(loads, "file_path").filter("modified > last_loaded_at").select("file_path", "modified", "last_loaded_at")


def load_latency(listing: DataFrame, history: DataFrame, root_prefix: str = LANDING_ROOT_PREFIX) -> DataFrame:
    """Per listed trip file with a successful load: when it landed, first and last
    load, and whole days from landing to the first load.

    A negative latency means the object was rewritten in landing after it
    was loaded (a re-copy or a correction), which a reload should follow.
    """
    loads = (
        history.filter(F.col("status") == LOADED)
        .groupBy("file_path")
        .agg(F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"))
    )
    listed = list_landing(listing, root_prefix)
    joined = listed.join(loads, listed["path"] == loads["file_path"], "inner")
    return joined.select(
        "path",
        "modified",
        "first_loaded_at",
        "last_loaded_at",
        days_between(F.col("modified"), F.col("first_loaded_at")).alias("latency_days"),
    )
