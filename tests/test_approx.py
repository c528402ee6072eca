"""Approximate marts against exact, brute-force answers."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripmart.functions.timefields import minute_boundaries
from tripmart.jobs import common
from tripmart.operators import approx, marts


def test_quantiles_within_rank_error(spark, data_root):
    trips = common.fact_with_vendor(spark, os.path.join(data_root, "sf0.01"))
    got = {r["vendor_id"]: r for r in approx.approx_trip_minutes_quantiles(trips).collect()}
    minutes = trips.select("vendor_id", minute_boundaries("pickup_datetime", "dropoff_datetime").alias("m"))
    by_vendor = {}
    for row in minutes.collect():
        by_vendor.setdefault(row["vendor_id"], []).append(row["m"])
    assert got.keys() == by_vendor.keys()
    for vendor, values in by_vendor.items():
        values.sort()
        n = len(values)
        for q, column in [(0.5, "p50_minutes"), (0.9, "p90_minutes"), (0.99, "p99_minutes")]:
            answer = got[vendor][column]
            ranks = [i + 1 for i, v in enumerate(values) if v == answer]
            assert ranks, (vendor, column)
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_full_sample_is_exact_and_groups_are_a_subset(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    fact, valid, zones = common.fact(spark, tables_dir), common.valid(spark, tables_dir), common.zones(spark, tables_dir)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in marts.revenue_by_borough_hour(fact).collect()}
    full = {(r[0], r[1]): (r[2], r[3]) for r in approx.approx_revenue_by_borough_hour(valid, zones, fraction=1.0).collect()}
    assert full.keys() == exact.keys()
    for key, (count, revenue) in exact.items():
        assert full[key][0] == count and abs(full[key][1] - revenue) < 1e-6
    sampled = approx.approx_revenue_by_borough_hour(valid, zones, fraction=0.05)
    assert set((r[0], r[1]) for r in sampled.collect()) <= exact.keys()
    total = sampled.agg(F.sum("est_trip_count")).collect()[0][0]
    assert abs(total - fact.count()) < 0.2 * fact.count()
