"""Clean-up of superseded builds, and what NaN amounts do to sums."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests import golden
from tripmart.jobs import plans
from tripmart.operators.dimensions import dim_zones
from tripmart.operators.fact import fact_trips
from tripmart.operators.marts import revenue_by_borough_hour, vendor_month_trend, vendor_performance
from tripmart.operators.staging import stage_trips, valid_trips
from tripmart.plans import retention
from tripmart.plans.publish import read_version, switch_tables, write_version
from tripmart.sources import storage


def test_only_builds_superseded_long_ago_are_removed(spark, scratch):
    days = [dt.datetime(2024, 1, day) for day in (1, 2, 20)]
    shared = write_version(spark.range(1), scratch, "shared")
    for rows, day in enumerate(days, 1):
        switch_tables(spark, scratch, {"expire_test": write_version(spark.range(rows), scratch, "expire_test"), "expire_shared": shared}, since=day)
    now = dt.datetime(2024, 2, 1)
    assert [b.expired for b in retention.builds(spark, scratch, now)] == [True, False, False]
    removed, left = retention.expire_builds(spark, scratch, now)
    assert len(removed) == 1 and removed[0].startswith("expire_test/") and left == []
    assert retention.expire_builds(spark, scratch, now) == ([], [])
    kept = [build.holds for build in retention.builds(spark, scratch, now) if not build.expired]
    assert [read_version(spark, scratch, holds["expire_test"]).count() for holds in kept] == [2, 3]
    assert spark.table("expire_shared").count() == 1


def test_folders_of_other_applications_are_left(spark, scratch, monkeypatch):
    for rows in (1, 2):
        switch_tables(spark, scratch, {"foreign_test": write_version(spark.range(rows), scratch, "foreign_test")}, since=dt.datetime(2024, 1, rows))
    monkeypatch.setattr(storage, "_made", set())
    removed, left = retention.expire_builds(spark, scratch, dt.datetime(2025, 1, 1))
    assert removed == [] and len(left) == 1 and os.path.isdir(os.path.join(scratch, left[0]))
    with pytest.raises(ValueError):
        storage.remove_created(spark, scratch)


def test_clean_up_job(spark, data_root):
    rows = plans.expire_old_builds(spark, os.path.join(data_root, "odd")).collect()
    current = [r for r in rows if r["superseded_on"] is None]
    assert len(current) == 5 and len({r["published_on"] for r in current}) == 1
    for row in rows:
        old = row["superseded_on"] is not None and row["superseded_on"] <= dt.date(2024, 1, 31)
        assert row["removed"] == old and (row["row_count"] is None) == old
    assert any(r["removed"] for r in rows)


def test_a_nan_amount_counts_as_missing(spark):
    raw, broken = golden.raw_trips(spark), F.col("tpep_pickup_datetime") == "2024-01-15 08:10:00"
    nan = raw.withColumn("total_amount", F.when(broken, float("nan")).otherwise(F.col("total_amount"))).withColumn(
        "fare_amount", F.when(broken, float("nan")).otherwise(F.col("fare_amount")))
    missing = raw.withColumn("total_amount", F.when(~broken, F.col("total_amount"))).withColumn("fare_amount", F.when(~broken, F.col("fare_amount")))
    zones, vendors = dim_zones(golden.zone_lookup(spark)), golden.vendor_lookup(spark)

    def marts(rows, parts):
        fact = fact_trips(valid_trips(stage_trips(rows), golden.AS_OF), zones).repartition(parts)
        named = fact.join(vendors, "vendor_id")
        return [sorted(map(str, df.collect())) for df in (revenue_by_borough_hour(fact), vendor_performance(fact, vendors), vendor_month_trend(named))]

    assert marts(nan, 7) == marts(missing, 1)
