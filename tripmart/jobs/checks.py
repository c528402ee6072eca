"""Jobs of the data tests and audit reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs import common
from tripmart.operators import dictionary, drift, marts, quality, reports
from tripmart.settings import run_as_of
from tripmart.sources.catalog import TableFolder

# Second as-of date of the split comparison: far enough ahead that every
# pickup up to the end of 2030 counts as plausible.
SHIFTED_AS_OF = dt.date(2031, 1, 1)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of staged trips, as one row."""
    return quality.row_count(common.staged(spark, tables_dir))


def layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of staging, valid and quarantined trips, and valid + quarantined."""
    tables = TableFolder(spark, tables_dir)
    return quality.layer_counts(
        common.staged(spark, tables_dir, tables),
        common.valid(spark, tables_dir, tables),
        common.quarantined(spark, tables_dir, tables),
    )


def check_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The layer counts when the split is not a partition of staging, else no row."""
    tables = TableFolder(spark, tables_dir)
    return quality.check_partition(
        common.staged(spark, tables_dir, tables),
        common.valid(spark, tables_dir, tables),
        common.quarantined(spark, tables_dir, tables),
    )


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of required staging columns and valid trip times (nine rows)."""
    tables = TableFolder(spark, tables_dir)
    return quality.check_not_null(common.staged(spark, tables_dir, tables), common.valid(spark, tables_dir, tables))


def check_unique_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zone or vendor ids that appear more than once in their lookup."""
    tables = TableFolder(spark, tables_dir)
    return quality.check_unique_dimension_keys(tables.zone_lookup(), tables.vendor_lookup())


def check_join_conservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows, fact rows and valid trips lost to unmatched zone ids."""
    tables = TableFolder(spark, tables_dir)
    valid, fact = common.valid(spark, tables_dir, tables), common.fact(spark, tables_dir, tables)
    return quality.check_join_conservation(valid, fact, tables.zone_lookup())


def quarantine_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined trips by cause with their share of staged trips."""
    tables = TableFolder(spark, tables_dir)
    return reports.quarantine_breakdown(
        common.staged(spark, tables_dir, tables), common.quarantined(spark, tables_dir, tables)
    )


def quarantine_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined trips per source file and cause."""
    return reports.quarantine_by_file(common.quarantined(spark, tables_dir))


def file_month_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips filed outside their file's month, with their validity."""
    return reports.file_month_mismatch(common.staged(spark, tables_dir), run_as_of(spark))


def fare_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with a negative fare or a non-zero fare over zero distance."""
    return reports.fare_anomalies(common.staged(spark, tables_dir))


def vendor_metric_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vendor in the fact: trips, zero-length trips, zero tips and mean fare."""
    return reports.vendor_metric_profile(common.fact(spark, tables_dir))


def unmatched_zone_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips lost to unknown or NULL zone ids, per role and id."""
    return reports.unmatched_zone_trips(common.valid(spark, tables_dir), TableFolder(spark, tables_dir).zone_lookup())


def unknown_vendor_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact trips of vendors missing from the vendor lookup, per vendor id."""
    return reports.unknown_vendor_trips(common.fact(spark, tables_dir), TableFolder(spark, tables_dir).vendor_lookup())


def late_trips_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: pickups before and after its month, and the pickup range."""
    return reports.late_trips_by_file(common.staged(spark, tables_dir))


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated trip rows per source file."""
    return reports.duplicate_trip_rows(common.staged(spark, tables_dir))


def validity_as_of_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the split moves between the run's as-of date and a later one."""
    return reports.validity_as_of_shift(common.staged(spark, tables_dir), run_as_of(spark), SHIFTED_AS_OF)


def load_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: staged, valid, quarantined, undecided and fact rows."""
    return reports.load_audit_by_file(
        common.staged(spark, tables_dir), TableFolder(spark, tables_dir).zone_lookup(), run_as_of(spark)
    )


def quarantine_trend_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined trips per pickup month and cause."""
    return reports.quarantine_trend_by_month(common.quarantined(spark, tables_dir))


def month_value_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's trip values moved from the month before."""
    return drift.month_value_drift(common.staged(spark, tables_dir))


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of the five published tables with its meaning, gaps and distinct values."""
    tables = TableFolder(spark, tables_dir)
    fact, vendors = common.fact(spark, tables_dir, tables), common.vendors(spark, tables_dir, tables)
    return dictionary.data_dictionary({
        "dim_zones": common.zones(spark, tables_dir, tables),
        "dim_vendors": vendors,
        "fact": fact,
        "revenue_by_borough_hour": marts.revenue_by_borough_hour(fact),
        "vendor_performance": marts.vendor_performance(fact, vendors),
    })
