"""Model jobs against their reference SQL, on every table set."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows
from tripmart.jobs import models, models_sql

TABLE_SETS = ["sf0.001", "odd", "sf0.01"]

CASES = [
    ("stage_trips", models.stage_trips, models_sql.STAGE_TRIPS_SQL),
    ("trip_validity", models.trip_validity, models_sql.TRIP_VALIDITY_SQL),
    ("valid_trips", models.valid_trips, models_sql.VALID_TRIPS_SQL),
    ("quarantined_trips", models.quarantined_trips, models_sql.QUARANTINED_TRIPS_SQL),
    ("dim_zones", models.dim_zones, models_sql.DIM_ZONES_SQL),
    ("dim_vendors", models.dim_vendors, models_sql.DIM_VENDORS_SQL),
    ("fact_trips", models.fact_trips, models_sql.FACT_TRIPS_SQL),
    ("trips_with_vendor", models.trips_with_vendor, models_sql.TRIPS_WITH_VENDOR_SQL),
    ("revenue_by_borough_hour", models.revenue_by_borough_hour, models_sql.REVENUE_BY_BOROUGH_HOUR_SQL),
    ("vendor_performance", models.vendor_performance, models_sql.VENDOR_PERFORMANCE_SQL),
    ("zone_pair_revenue", models.zone_pair_revenue, models_sql.ZONE_PAIR_REVENUE_SQL),
    ("vendor_month_trend", models.vendor_month_trend, models_sql.VENDOR_MONTH_TREND_SQL),
    ("payment_mix_by_borough", models.payment_mix_by_borough, models_sql.PAYMENT_MIX_BY_BOROUGH_SQL),
    ("peak_trips_under_way", models.peak_trips_under_way, models_sql.PEAK_TRIPS_UNDER_WAY_SQL),
    ("zone_revenue_top", models.zone_revenue_top, models_sql.ZONE_REVENUE_TOP_SQL),
]


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_model_matches_reference_sql(spark, data_root, table_set, name, job, sql):
    tables_dir = os.path.join(data_root, table_set)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("table_set", TABLE_SETS)
def test_revenue_sorted_order(spark, data_root, table_set):
    tables_dir = os.path.join(data_root, table_set)
    assert_same_rows(models.revenue_sorted(spark, tables_dir), tables_dir, models_sql.REVENUE_SORTED_SQL, ordered=True)
