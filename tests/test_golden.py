"""The split, fact and marts on hand-made trips with known answers."""

from __future__ import annotations

import pytest

from tests import golden
from tripmart.operators import marts, quality, reports
from tripmart.operators.dimensions import dim_vendors, dim_zones
from tripmart.operators.fact import fact_trips, trips_with_vendor
from tripmart.operators.staging import quarantined_trips, stage_trips, valid_trips


@pytest.fixture(scope="module")
def layers(spark):
    staged = stage_trips(golden.raw_trips(spark))
    valid = valid_trips(staged, golden.AS_OF)
    quarantined = quarantined_trips(staged, golden.AS_OF)
    fact = fact_trips(valid, dim_zones(golden.zone_lookup(spark)))
    return staged, valid, quarantined, fact


def _numbers(df, column):
    return sorted(r[column] for r in df.collect())


def test_split(layers):
    staged, valid, quarantined, fact = layers
    valid_pickups = {str(r["pickup_datetime"]) for r in valid.collect()}
    assert len(valid_pickups) == 10
    assert "2026-09-01 00:00:00" not in valid_pickups
    assert "2020-01-01 00:00:00" in valid_pickups
    assert quarantined.count() == 4
    assert fact.count() == 9


def test_checks(layers, spark):
    staged, valid, quarantined, fact = layers
    nulls = {(r["relation"], r["column_name"]): r["failures"] for r in quality.check_not_null(staged, valid).collect()}
    assert len(nulls) == 9
    assert nulls[("staging", "dropoff_datetime")] == 2
    assert nulls[("valid", "dropoff_datetime")] == 0
    assert [tuple(r) for r in quality.check_partition(staged, valid, quarantined).collect()] == [(15, 10, 4, 14)]


def test_checks_pass_without_null_rows(spark):
    staged = stage_trips(golden.raw_trips(spark, golden.TRIPS[:13]))
    valid = valid_trips(staged, golden.AS_OF)
    quarantined = quarantined_trips(staged, golden.AS_OF)
    assert quality.check_partition(staged, valid, quarantined).count() == 0
    assert all(r["failures"] == 0 for r in quality.check_not_null(staged, valid).collect())


def test_reports(layers):
    staged, valid, quarantined, fact = layers
    breakdown = {r["reason"]: r["row_count"] for r in reports.quarantine_breakdown(staged, quarantined).collect()}
    assert breakdown == {"reversed": 1, "too_old": 2, "too_far_ahead": 1}
    mismatched = reports.file_month_mismatch(staged, golden.AS_OF).count()
    assert mismatched == 5
    anomalies = reports.fare_anomalies(staged).collect()
    assert sorted((r["negative_fare"], r["zero_distance_fare"]) for r in anomalies) == [(False, True), (True, False)]


def test_revenue_mart(layers):
    fact = layers[3]
    rows = [tuple(r) for r in marts.revenue_sorted(marts.revenue_by_borough_hour(fact)).collect()]
    assert rows == [
        ("Manhattan", 0, 1, 10.0),
        ("Manhattan", 8, 3, 72.5),
        ("N/A", 12, 1, 3.5),
        ("Queens", 23, 3, 17.5),
        ("Unknown", 12, 1, 26.0),
    ]


def test_vendor_mart(layers, spark):
    fact = layers[3]
    rows = marts.vendor_performance(fact, dim_vendors(golden.vendor_lookup(spark))).collect()
    got = {r["vendor_id"]: (round(r["avg_trip_minutes"], 6), r["avg_tip_percentage"]) for r in rows}
    assert got == {1: (7.0, 10.0), 2: (13.333333, 15.0), 6: (30.0, 0.0), 7: (0.0, 25.0)}
    enriched = trips_with_vendor(fact, dim_vendors(golden.vendor_lookup(spark)))
    assert enriched.count() == 8


def test_fact_counts_follow_zone_multiplicity(spark):
    # Zone 4 listed twice: made up to show how repeated lookup keys multiply fact rows.
    zones = golden.zone_lookup(spark).unionByName(golden.zone_lookup(spark).filter("LocationID = 4"))
    staged = stage_trips(golden.raw_trips(spark))
    valid = valid_trips(staged, golden.AS_OF)
    fact = fact_trips(valid, dim_zones(zones))
    row = quality.check_join_conservation(valid, fact, zones).collect()[0]
    assert quality.check_join_conservation(valid, fact.limit(3), zones).collect()[0]["fact_rows"] == 3  # a fact that lost trips shows
    assert row["fact_rows"] == fact.count() > 9
    assert row["unmatched_rows"] == 1 and row["valid_rows"] == 10
    audit = reports.load_audit_by_file(staged, zones, golden.AS_OF)
    assert sum(r["fact_rows"] for r in audit.collect()) == fact.count()
    dupes = {(r["dimension"], r["key_value"]): r["copies"] for r in quality.check_unique_dimension_keys(zones, golden.vendor_lookup(spark)).collect()}
    assert dupes == {("zones", 4): 2}
