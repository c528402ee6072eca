"""Joins to lookups too large for a broadcast: same rows, with hot keys dealt over many tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import golden
from tripmart.operators import fact, joins
from tripmart.operators.dimensions import dim_zones
from tripmart.operators.staging import stage_trips, valid_trips


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_plain_join(spark, how):
    rows = [(7, i) for i in range(900)] + [(None, i) for i in range(300)] + [(i, i) for i in range(60)] * 2
    left = spark.createDataFrame(rows, "k long, v long")
    lookup = spark.createDataFrame([(i, f"name {i}") for i in range(40)] + [(7, "again"), (None, "never")], "id long, name string")
    spread = joins.spread_join(left, lookup, "k", "id", how)
    assert _rows(spread) == _rows(left.join(lookup, left["k"] == lookup["id"], how))
    assert joins.spread_join(left.limit(0), lookup, "k", "id", how).count() == 0


def test_rows_of_a_hot_key_reach_many_tasks(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(20_000).select(F.when(F.col("id") % 10 < 7, 142).otherwise(F.col("id")).alias("zone"), "id")
        joined = joins.spread_join(rows, spark.range(20_000).select(F.col("id").alias("key")), "zone", "key")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 20_000 and len(sizes) == 8 and max(sizes) < 2 * 20_000 / 8


def test_fact_is_equal_with_lookups_beyond_the_broadcast_limit(spark, monkeypatch):
    valid, zones = valid_trips(stage_trips(golden.raw_trips(spark)), golden.AS_OF), dim_zones(golden.zone_lookup(spark))
    vendors = spark.createDataFrame([(1, "one"), (2, "two")], "vendor_id long, vendor_name string")
    want = [_rows(df) for df in (fact.fact_trips(valid, zones), fact.trips_with_vendor(fact.fact_trips(valid, zones), vendors))]
    monkeypatch.setattr(fact, "fits_broadcast", lambda lookup: False)
    large = fact.fact_trips(valid, zones)
    assert [_rows(large), _rows(fact.trips_with_vendor(large, vendors))] == want and want[0]
