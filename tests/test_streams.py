"""Streaming queries equal their batch counterparts and survive restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tripmart.jobs import common
from tripmart.operators import marts, quality
from tripmart.settings import run_as_of
from tripmart.sources.catalog import TableFolder
from tripmart.streaming import marts as live
from tripmart.streaming import sources
from tripmart.streaming.sources import stream_staged_trips


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "odd")


def test_stream_revenue_equals_batch_and_restarts_cleanly(spark, tables_dir, scratch):
    zones = TableFolder(spark, tables_dir).zone_lookup()
    as_of = run_as_of(spark)
    updates, checkpoint = f"{scratch}/updates", f"{scratch}/checkpoint"
    live.stream_revenue(stream_staged_trips(spark, tables_dir), zones, as_of, updates, checkpoint)
    batch = marts.revenue_by_borough_hour(common.fact(spark, tables_dir))
    assert _rows(live.read_revenue(spark, updates)) == _rows(batch)
    live.stream_revenue(stream_staged_trips(spark, tables_dir), zones, as_of, updates, checkpoint)
    assert _rows(live.read_revenue(spark, updates)) == _rows(batch)


def test_stream_vendor_mart_equals_batch(spark, tables_dir, scratch):
    tables = TableFolder(spark, tables_dir)
    live.stream_vendor_sums(stream_staged_trips(spark, tables_dir), tables.zone_lookup(), run_as_of(spark), f"{scratch}/u", f"{scratch}/c")
    streamed = {r["vendor_id"]: r for r in live.read_vendor_performance(spark, f"{scratch}/u", tables.vendor_lookup()).collect()}
    batch = {r["vendor_id"]: r for r in marts.vendor_performance(common.fact(spark, tables_dir), common.vendors(spark, tables_dir)).collect()}
    assert streamed.keys() == batch.keys()
    for key, row in batch.items():
        assert streamed[key]["avg_trip_minutes"] == pytest.approx(row["avg_trip_minutes"], rel=1e-12)
        assert streamed[key]["avg_tip_percentage"] == row["avg_tip_percentage"]


def test_vendor_means_do_not_depend_on_partitioning(spark, tables_dir):
    fact, vendors = common.fact(spark, tables_dir), common.vendors(spark, tables_dir)
    assert _rows(marts.vendor_performance(fact.repartition(7), vendors)) == _rows(marts.vendor_performance(fact.coalesce(1), vendors))


def test_streams_read_every_part_file(spark, tables_dir, scratch):
    tables = TableFolder(spark, tables_dir)
    for name in ("trip_records", "trip_records_v1", "zone_lookup"):
        spark.read.parquet(f"{tables_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    live.stream_layer_counts(stream_staged_trips(spark, scratch), run_as_of(spark), f"{scratch}/u", f"{scratch}/c")
    assert live.read_layer_counts(spark, f"{scratch}/u").first()["staging_rows"] == common.staged(spark, tables_dir).count()
    live.stream_hourly_pickups(stream_staged_trips(spark, scratch), tables.zone_lookup(), run_as_of(spark), f"{scratch}/o", f"{scratch}/c2")
    whole = marts.revenue_by_borough_hour(common.fact(spark, tables_dir)).agg({"trip_count": "sum"}).first()[0]
    assert live.read_hourly_pickups(spark, f"{scratch}/o").agg({"trips": "sum"}).first()[0] == whole > 0


def test_split_of_an_empty_stream_is_empty(spark, scratch):
    assert live.read_split(spark, f"{scratch}/nothing").count() == 0


def test_stream_layer_counts_and_split(spark, tables_dir, scratch):
    as_of = run_as_of(spark)
    live.stream_layer_counts(stream_staged_trips(spark, tables_dir), as_of, f"{scratch}/u", f"{scratch}/c")
    batch = quality.layer_counts(common.staged(spark, tables_dir), common.valid(spark, tables_dir), common.quarantined(spark, tables_dir))
    assert _rows(live.read_layer_counts(spark, f"{scratch}/u")) == _rows(batch)
    live.stream_split(stream_staged_trips(spark, tables_dir), as_of, f"{scratch}/out", f"{scratch}/c2")
    live.stream_split(stream_staged_trips(spark, tables_dir), as_of, f"{scratch}/out", f"{scratch}/c2")
    split = live.read_split(spark, f"{scratch}/out")
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    row = batch.collect()[0]
    assert counts == {"valid": row["valid_rows"], "quarantined": row["quarantined_rows"]}


def _hourly_trips(spark, tables_dir):
    """Trips per borough and hour, counted without Spark's windows."""
    pickups = common.fact(spark, tables_dir).select("pu_borough", "pickup_datetime").collect()
    return Counter((r["pu_borough"], r["pickup_datetime"].replace(minute=0, second=0, microsecond=0)) for r in pickups)


def test_hourly_windows_are_whole_when_the_newest_trips_come_first(spark, tables_dir, scratch, monkeypatch):
    monkeypatch.setattr(sources, "TRIP_FILES_PER_TRIGGER", 1)
    monkeypatch.setattr(live, "WHOLE_EVERY", 2)
    for name in ("trip_records", "trip_records_v1"):
        trips = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        quarter = F.ntile(4).over(Window.orderBy(F.col("tpep_pickup_datetime").desc()))
        parts = trips.withColumn("_quarter", quarter).persist()
        for i in range(1, 5):
            parts.where(F.col("_quarter") == i).drop("_quarter").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        parts.unpersist()
    zones = TableFolder(spark, tables_dir).zone_lookup()
    live.stream_hourly_pickups(stream_staged_trips(spark, scratch), zones, run_as_of(spark), f"{scratch}/u", f"{scratch}/c")
    assert spark.read.parquet(f"{scratch}/u").select("batch").distinct().count() == 4
    sizes = {r["batch"]: r["count"] for r in spark.read.parquet(f"{scratch}/u").groupBy("batch").count().collect()}
    assert sizes[2] > sizes[0] and live._updates_since_whole(spark, f"{scratch}/u").select("batch").distinct().count() == 2
    windows = live.read_hourly_pickups(spark, f"{scratch}/u").collect()
    expected = _hourly_trips(spark, tables_dir)
    assert len(windows) == len(expected)
    assert {(r["pu_borough"], r["window_start"]): r["trips"] for r in windows} == expected


def test_windows_close_behind_the_watermark(spark, tables_dir, scratch):
    zones = TableFolder(spark, tables_dir).zone_lookup()
    live.stream_hourly_pickups(stream_staged_trips(spark, tables_dir), zones, run_as_of(spark), f"{scratch}/u", f"{scratch}/c")
    # With a watermark wider than the data no window closes, yet all are there.
    wide = live.read_hourly_pickups(spark, f"{scratch}/u", lateness_days=100_000).collect()
    assert not any(r["closed"] for r in wide) and sum(r["trips"] for r in wide) == common.fact(spark, tables_dir).count()
    watermark = common.fact(spark, tables_dir).agg(F.max("pickup_datetime")).first()[0] - dt.timedelta(days=120)
    windows = live.read_hourly_pickups(spark, f"{scratch}/u").collect()
    assert {r["closed"] for r in windows} == {True, False}
    assert all(r["closed"] == (r["window_end"] <= watermark) for r in windows)
    assert live.read_hourly_pickups(spark, f"{scratch}/nothing").count() == 0
