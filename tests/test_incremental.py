"""Incremental builds equal builds from nothing, and read only what changed."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests import golden
from tests.test_plan_shapes import _formatted_plan
from tripmart.plans import incremental
from tripmart.plans.publish import open_tables, stored_path, stored_table
from tripmart.plans.refresh import refresh_marts
from tripmart.sources.loader import FolderLanding, reload_files
from tripmart.sources.raw_store import RawStore


def _rows(df):
    return sorted(map(str, map(tuple, df.select(sorted(df.columns)).collect())))


def _files(raw, load="1"):
    return raw.select(F.col("_source_file").alias("source_file")).distinct().withColumn("load", F.lit(load))


def _build(spark, raw, files, as_of, warehouse, zones=None):
    zones = zones or golden.zone_lookup(spark)
    return incremental.build_incrementally(spark, raw, files, zones, golden.vendor_lookup(spark), as_of, warehouse, "incremental_test_", gated=False)


def test_builds_after_loads_reloads_and_later_dates_equal_builds_from_nothing(spark, scratch):
    raw, zones = golden.raw_trips(spark), golden.zone_lookup(spark)
    january, rest = raw.filter("_source_file like '%2024-01%'"), raw.filter("_source_file not like '%2024-01%'")
    corrected = january.limit(5).withColumn("total_amount", F.lit(99.5))
    other_zones = zones.withColumn("Borough", F.upper("Borough"))
    early = dt.date(2026, 7, 1)
    steps = [
        (january, _files(january), early, zones),
        (raw, _files(raw), early, zones),  # one more file
        (raw, _files(raw), golden.AS_OF, zones),  # a trip of September 2026 is let in
        (corrected.union(rest), _files(january, "2").union(_files(rest)), golden.AS_OF, zones),  # loaded again
        (rest, _files(rest), dt.date(2026, 9, 1), zones),  # a file left
        (rest, _files(rest), early, zones),  # back to an earlier date
        (rest, _files(rest), early, other_zones),
    ]
    for number, (rows, files, as_of, lookup) in enumerate(steps):
        done = _build(spark, rows, files, as_of, f"{scratch}/kept", lookup)
        fresh = _build(spark, rows, files, as_of, f"{scratch}/fresh-{number}", lookup)
        assert (done.rows, done.failures) == (fresh.rows, fresh.failures)
        for name in incremental.TABLES:
            assert _rows(stored_table(spark, f"{scratch}/kept", name)) == _rows(stored_table(spark, f"{scratch}/fresh-{number}", name)), (number, name)
    assert open_tables(spark, f"{scratch}/kept")["fact"].count() == done.rows["fact"]


def test_only_changed_files_reach_the_new_piece(spark, scratch, monkeypatch):
    raw = golden.raw_trips(spark)
    january = raw.filter("_source_file like '%2024-01%'")
    _build(spark, january, _files(january), golden.AS_OF, scratch)
    _build(spark, raw, _files(raw), golden.AS_OF, scratch)
    piece = spark.read.parquet(stored_path(spark, scratch, "fact"))
    assert {r[0] for r in piece.select("source_file").distinct().collect()} == {"cab_trips/2025/01/cab_trips_2025-01_000.parquet"}
    monkeypatch.setattr(incremental, "MAX_PIECES", 2)
    _build(spark, raw, _files(raw), golden.AS_OF, scratch)
    assert spark.read.parquet(stored_path(spark, scratch, "fact")).count() == stored_table(spark, scratch, "fact").count()


def test_refresh_follows_a_landing_folder(spark, scratch):
    landing_root, warehouse = f"{scratch}/landing", f"{scratch}/warehouse"
    complete = golden.raw_trips(spark, golden.TRIPS[:9])

    def deliver(rows, month):
        folder = f"{landing_root}/raw/cab_trips/2024/{month:02d}/cab_trips_2024-{month:02d}.parquet"
        rows.drop("_source_file", "_ingested_at").coalesce(1).write.mode("overwrite").parquet(folder)

    def refresh(as_of):
        landing = FolderLanding(spark, landing_root)
        report = refresh_marts(
            spark, landing, store, golden.zone_lookup(spark), golden.vendor_lookup(spark), as_of, golden.LOAD_TIME, warehouse, "follow_test_",
        )
        return {r["relation"]: r["row_count"] for r in report.collect()}

    store = RawStore(spark, f"{scratch}/store")
    deliver(complete, 1)
    assert refresh(golden.AS_OF)["staging"] == 9
    deliver(complete.limit(3), 2)
    second = refresh(golden.AS_OF)
    assert (second["raw_new"], second["staging"], spark.table("follow_test_stg_trips").count()) == (3, 12, 12)
    assert spark.table("follow_test_int_trips_valid").count() == second["valid"]
    assert refresh(golden.AS_OF) == {}
    loaded = [r["path"] for r in FolderLanding(spark, landing_root).listing().collect() if "2024-02" in r["path"]]
    reload_files(FolderLanding(spark, landing_root), store, loaded, golden.LOAD_TIME + dt.timedelta(days=1))
    assert refresh(golden.AS_OF)["fact"] == second["fact"]
    plan = _formatted_plan(store.raw().filter(F.col("_source_file").isin([loaded[0].removeprefix("raw/")])))
    assert "PartitionFilters" in plan and os.path.isdir(warehouse)
