"""Jobs that expose the scalar functions on the staged trips and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.files import file_end_date, file_month, file_start_date, file_year
from tripmart.functions.money import tip_percentage as tip_pct
from tripmart.functions.timefields import epoch_micros_to_ntz, minute_boundaries, validity_horizon as horizon
from tripmart.functions.timefields import pickup_hour as hour_of
from tripmart.jobs import common
from tripmart.sources.catalog import TableFolder


def file_year_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year and month of each source file, from its name; NULL for odd names."""
    files = common.staged(spark, tables_dir).select("source_file").distinct()
    return files.select("source_file", file_year("source_file").alias("file_year"), file_month("source_file").alias("file_month"))


def file_month_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source file's month as a half-open date range."""
    files = common.staged(spark, tables_dir).select("source_file").distinct()
    return files.select(
        "source_file",
        file_start_date("source_file").alias("file_start_date"),
        file_end_date("source_file").alias("file_end_date"),
    )


def validity_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exclusive upper bound of plausible pickups for each run date as as-of."""
    runs = TableFolder(spark, tables_dir).scheduled_runs().select("run_date").distinct()
    return runs.select("run_date", horizon(F.col("run_date")).alias("horizon"))


def pickup_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall-clock hour of each staged pickup."""
    return common.staged(spark, tables_dir).select("pickup_datetime", hour_of("pickup_datetime").alias("pickup_hour"))


def trip_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute boundaries crossed by each staged trip."""
    return common.staged(spark, tables_dir).select(
        "pickup_datetime",
        "dropoff_datetime",
        minute_boundaries("pickup_datetime", "dropoff_datetime").alias("trip_minutes"),
    )


def tip_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip as a percentage of the fare for each staged trip."""
    return common.staged(spark, tables_dir).select(
        "tip_amount", "fare_amount", tip_pct("tip_amount", "fare_amount").alias("tip_percentage")
    )


def decode_epoch_micros(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer pickup and dropoff times of the older layout read as epoch microseconds."""
    older = TableFolder(spark, tables_dir).table("trip_records_v1")
    return older.select(
        F.col("tpep_pickup_datetime").cast("long").alias("pickup_micros"),
        epoch_micros_to_ntz("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("tpep_dropoff_datetime").cast("long").alias("dropoff_micros"),
        epoch_micros_to_ntz("tpep_dropoff_datetime").alias("dropoff_datetime"),
    )
