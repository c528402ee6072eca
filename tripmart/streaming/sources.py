"""Streaming inputs: trip rows by layout and landing listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timefields import ntz_from_instant
from tripmart.operators.staging import stage_trips
from tripmart.schemas import LISTING_SCHEMA
from tripmart.sources import storage
from tripmart.sources.catalog import TRIP_LAYOUT_TABLES
from tripmart.sources.layouts import attach_lineage, conform_schema

# Fixed schema of Spark's binary-file source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Trip files taken per micro-batch, so a backlog is processed in bounded batches.
TRIP_FILES_PER_TRIGGER = 64

# Files of any age are picked up: backfills often carry old modification times.
MAX_FILE_AGE = "36500d"

# Objects of a landing folder listed per micro-batch.
OBJECTS_PER_TRIGGER = 10_000


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``tables_dir`` as they arrive.

    A table is one file or a folder of part files; a file stream watches a
    folder, so a single file is picked out of the folder it lies in.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def batch_time() -> Column:
    """The micro-batch's timestamp as a zone-less UTC wall clock."""
    return ntz_from_instant(F.current_timestamp())


def stream_staged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip rows of every layout table, conformed, stamped and staged as they arrive.

    ``ingested_at`` is the time of the micro-batch that took the row.
    """
    layouts = [stream_table(spark, tables_dir, name, TRIP_FILES_PER_TRIGGER) for name in TRIP_LAYOUT_TABLES]
    return stage_trips(attach_lineage(conform_schema(layouts), batch_time()))


def stream_folder_listing(spark: SparkSession, root_uri: str) -> DataFrame:
    """Stream the objects arriving under a landing folder as ``(path, length, modified)``.

    Only metadata columns are selected, so file contents are never read.
    """
    root = root_uri.rstrip("/") + "/"
    files = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", MAX_FILE_AGE)
        .option("maxFilesPerTrigger", OBJECTS_PER_TRIGGER)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return files.select(
        F.when(F.col("path").startswith(root), F.expr(f"substring(path, {len(root) + 1})")).otherwise(F.col("path")).alias("path"),
        "length",
        ntz_from_instant(F.col("modificationTime")).alias("modified"),
    )


def stream_listing_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream a landing listing kept as a table of ``(path, length, modified)`` rows."""
    listing = stream_table(spark, tables_dir, "landing_objects")
    return listing.select(*[F.col(f.name).cast(f.dataType) for f in LISTING_SCHEMA.fields])
