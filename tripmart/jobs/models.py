"""Jobs of the model layers: staging, split, dimensions, fact and marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.jobs import common
from tripmart.operators import activity, approx, forecast, marts
from tripmart.operators.staging import trip_validity_report
from tripmart.settings import run_as_of
from tripmart.sources.catalog import TableFolder

# The month that the forecast job looks ahead to.
FORECAST_MONTH = dt.date(2025, 6, 1)


def stage_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw trip row as 24 typed, renamed columns with the file's month bounds."""
    return common.staged(spark, tables_dir)


def trip_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three-valued plausibility rule of every staged trip."""
    return trip_validity_report(common.staged(spark, tables_dir), run_as_of(spark))


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips that pass the plausibility rule."""
    return common.valid(spark, tables_dir)


def quarantined_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips that fail the plausibility rule, kept for audit."""
    return common.quarantined(spark, tables_dir)


def dim_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension."""
    return common.zones(spark, tables_dir)


def dim_vendors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor dimension."""
    return common.vendors(spark, tables_dir)


def fact_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid trips joined to the zone dimension as pickup and dropoff zone."""
    return common.fact(spark, tables_dir)


def trips_with_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact trips with vendor names; unknown vendors drop out."""
    return common.fact_with_vendor(spark, tables_dir)


def revenue_by_borough_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip count and revenue per pickup borough and pickup hour."""
    return marts.revenue_by_borough_hour(common.fact(spark, tables_dir))


def revenue_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue mart ordered by borough, then hour."""
    return marts.revenue_sorted(revenue_by_borough_hour(spark, tables_dir))


def vendor_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip minutes and mean tip percentage per known vendor."""
    tables = TableFolder(spark, tables_dir)
    return marts.vendor_performance(common.fact(spark, tables_dir, tables), common.vendors(spark, tables_dir, tables))


def approx_revenue_by_borough_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate of the revenue mart from a 5% uniform sample of fact trips."""
    return approx.approx_revenue_by_borough_hour(common.valid(spark, tables_dir), common.zones(spark, tables_dir), fraction=0.05)


def approx_trip_minutes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 trip minutes per known vendor."""
    return approx.approx_trip_minutes_quantiles(common.fact_with_vendor(spark, tables_dir))


def zone_pair_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per pickup and dropoff borough pair."""
    return marts.revenue_by_borough_pair(common.fact(spark, tables_dir))


def vendor_month_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean minutes and mean tip percentage per known vendor and pickup month."""
    return marts.vendor_month_trend(common.fact_with_vendor(spark, tables_dir))


def payment_mix_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and recorded tips per pickup borough and payment type."""
    return marts.payment_mix_by_borough(common.fact(spark, tables_dir))


def zone_revenue_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest-revenue pickup zones per borough and pickup month."""
    return marts.top_zones_by_revenue(common.fact(spark, tables_dir), k=5)


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most trips each vendor had under way at once on every day."""
    return activity.peak_trips_under_way(common.fact(spark, tables_dir))


def forecast_hourly_pickups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected and actual pickups of every zone and hour of ``FORECAST_MONTH``."""
    tables = TableFolder(spark, tables_dir)
    return forecast.forecast_hourly_pickups(common.fact(spark, tables_dir, tables), common.zones(spark, tables_dir, tables), FORECAST_MONTH)
