"""Jobs of the landing zone, the publisher calendar and the load inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import RAW_FIELD_NAMES
from tripmart.operators import overlaps
from tripmart.plans import landing as copies
from tripmart.sources.corrections import reissued_trips
from tripmart.settings import REQUESTED_MONTH, new_work_dir, run_as_of, run_load_time
from tripmart.sources import landing, publisher, seeds
from tripmart.sources.catalog import TableFolder
from tripmart.sources.layouts import FILE_PATH, attach_lineage as stamp, conform_schema as conform, layout_report, scan_layouts


def months_due(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month each scheduled run is due to fetch."""
    return publisher.months_due(TableFolder(spark, tables_dir).scheduled_runs())


def source_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each run's due month is available, waiting or overdue."""
    tables = TableFolder(spark, tables_dir)
    return publisher.source_availability(tables.scheduled_runs(), tables.source_releases(), run_as_of(spark))


def months_to_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Due months with nothing yet under their landing prefix."""
    tables = TableFolder(spark, tables_dir)
    return publisher.months_to_land(tables.scheduled_runs(), tables.landing_listing())


def partition_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing prefix and file key of every month in the release catalogue."""
    return publisher.partition_path(TableFolder(spark, tables_dir).source_releases())


def release_delay_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each month's end to its first publication."""
    return publisher.release_delay_by_month(TableFolder(spark, tables_dir).source_releases())


def land_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land each due month of runs up to the as-of date into a fresh landing folder."""
    tables = TableFolder(spark, tables_dir)
    return copies.land_months(
        spark, tables.scheduled_runs(), tables.landing_listing(), tables.source_releases(), run_as_of(spark),
        tables.release_trips(), new_work_dir(spark, "landing"),
    )


def ingest_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the requested month into a fresh landing folder."""
    tables = TableFolder(spark, tables_dir)
    return copies.ingest_month_status(
        spark, *REQUESTED_MONTH, tables.landing_listing(), tables.source_releases(), run_as_of(spark),
        tables.release_trips(), new_work_dir(spark, "landing"),
    )


def backfill_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every scheduled run in order, landing each month the replay still lacks."""
    tables = TableFolder(spark, tables_dir)
    return copies.backfill(
        spark, tables.scheduled_runs(), tables.landing_listing(), tables.source_releases(),
        tables.release_trips(), new_work_dir(spark, "landing"),
    )


def stale_temp_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leftovers of failed landing copies with their age."""
    return landing.stale_temp_objects(TableFolder(spark, tables_dir).landing_listing(), run_as_of(spark))


def list_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip files of the landing zone that a load may read."""
    return landing.list_landing(TableFolder(spark, tables_dir).landing_listing())


def pending_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files waiting to be loaded and loaded files missing from landing."""
    tables = TableFolder(spark, tables_dir)
    return landing.pending_loads(tables.landing_listing(), tables.load_history())


def file_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Physical layout of every trip file."""
    return layout_report(TableFolder(spark, tables_dir).trip_layouts())


def scan_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trip rows as one relation before types are reconciled."""
    return scan_layouts(TableFolder(spark, tables_dir).trip_layouts())


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trip rows in the fixed raw schema, with their file key."""
    return conform(TableFolder(spark, tables_dir).trip_layouts())


def attach_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed trip rows stamped with their file and the load time."""
    return stamp(conform(TableFolder(spark, tables_dir).trip_layouts()), run_load_time(spark)).select(
        *RAW_FIELD_NAMES, "_ingested_at", "_source_file"
    )


def load_seed_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with its declared column types."""
    return seeds.zone_seed(TableFolder(spark, tables_dir).zone_lookup())


def load_seed_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor lookup with its declared column types."""
    return seeds.vendor_seed(TableFolder(spark, tables_dir).vendor_lookup())


def stale_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded files that changed in landing since their last successful load."""
    tables = TableFolder(spark, tables_dir)
    return landing.stale_files(tables.landing_listing(), tables.load_history())


def release_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trips each reissued month withdrew, added or corrected."""
    tables = TableFolder(spark, tables_dir)
    return reissued_trips(tables.source_releases(), tables.release_trips())


def file_load_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each listed file's landing to its first successful load."""
    tables = TableFolder(spark, tables_dir)
    return landing.load_latency(tables.landing_listing(), tables.load_history())


def overlapping_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip files and publisher releases that hold the same trips under different names."""
    tables = TableFolder(spark, tables_dir)
    releases = tables.release_trips().withColumn(FILE_PATH, F.col("release_id").cast("string"))
    return overlaps.overlapping_deliveries(conform([*tables.trip_layouts(), releases]), FILE_PATH)
