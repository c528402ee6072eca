"""Publishing, the gated build, refreshes and the incremental revenue mart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import golden
from tripmart.operators.marts import revenue_by_borough_hour
from tripmart.operators.dimensions import dim_zones
from tripmart.operators.fact import fact_trips
from tripmart.operators.staging import stage_trips, valid_trips
from tripmart.plans.build import build_models
from tripmart.plans.publish import open_tables, publish_table, publish_view, stored_path, switch_tables, write_version
from tripmart.plans.refresh import refresh_marts, upsert_revenue_mart
from tripmart.sources.catalog import TableFolder
from tripmart.sources.loader import TableLanding
from tripmart.sources.raw_store import RawStore


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_publish_view_is_evaluated_on_read(spark):
    base = spark.range(3)
    view = publish_view(base.filter(F.col("id") > 0), "tripmart_test_view")
    assert view.count() == 2
    publish_view(base, "tripmart_test_view")
    assert spark.table("tripmart_test_view").count() == 3


def test_failed_table_write_keeps_previous_table(spark, scratch):
    publish_table(spark.range(4), "tripmart_test_table", scratch)
    bad = spark.range(2).select(F.lit("not a number").cast("int").alias("id"))
    with pytest.raises(Exception):
        publish_table(bad, "tripmart_test_table", scratch)
    assert spark.table("tripmart_test_table").count() == 4
    publish_table(spark.range(7), "tripmart_test_table", scratch)
    assert spark.table("tripmart_test_table").count() == 7


def test_a_new_application_finds_what_an_earlier_one_published(spark, scratch):
    raw, zones = golden.raw_trips(spark), golden.zone_lookup(spark)
    first = raw.filter(F.col("_source_file").contains("2024-01"))
    upsert_revenue_mart(spark, "lasting_mart", scratch, first, zones, golden.AS_OF)
    # A session of its own catalog names stands for the next application.
    spark.sql("DROP TABLE lasting_mart")
    spark.sql("DROP TABLE lasting_mart_files")
    merged = upsert_revenue_mart(spark, "lasting_mart", scratch, raw, zones, golden.AS_OF)
    full = revenue_by_borough_hour(fact_trips(valid_trips(stage_trips(raw), golden.AS_OF), dim_zones(zones)))
    assert _rows(merged) == _rows(full)
    spark.sql("DROP TABLE lasting_mart")
    assert open_tables(spark, scratch)["lasting_mart"].count() == full.count()


def test_tables_switch_together(spark, scratch):
    paths = {name: write_version(spark.range(3), scratch, name) for name in ("switch_a", "switch_b")}
    assert stored_path(spark, scratch, "switch_a") is None
    switch_tables(spark, scratch, paths)
    switch_tables(spark, scratch, {"switch_b": write_version(spark.range(5), scratch, "switch_b")})
    assert stored_path(spark, scratch, "switch_a") == paths["switch_a"]
    assert {name: df.count() for name, df in open_tables(spark, scratch).items()} == {"switch_a": 3, "switch_b": 5}


def test_build_skips_downstream_of_failed_tests(spark, scratch):
    report = build_models(
        spark, golden.raw_trips(spark), golden.zone_lookup(spark), golden.vendor_lookup(spark),
        golden.AS_OF, scratch, publish_gated=False, table_prefix="gold_fail_",
    )
    nodes = {node: (status, rows) for node, _, status, rows in report.nodes}
    assert nodes["not_null_staging_dropoff_datetime"] == ("fail", 2)
    assert nodes["valid"] == ("skipped", None)
    assert nodes["fact"] == ("skipped", None)
    assert nodes["dim_zones"] == ("built", 6)
    assert not spark.catalog.tableExists("gold_fail_fact")


def test_build_publishes_when_tests_pass(spark, scratch):
    raw = golden.raw_trips(spark).filter(F.col("tpep_dropoff_datetime").isNotNull())
    report = build_models(
        spark, raw, golden.zone_lookup(spark), golden.vendor_lookup(spark),
        golden.AS_OF, scratch, publish_gated=True, table_prefix="gold_ok_",
    )
    assert report.passed()
    nodes = {node: (status, rows) for node, _, status, rows in report.nodes}
    assert nodes["partition"] == ("pass", 0)
    assert nodes["fact"] == ("built", 9)
    assert spark.table("gold_ok_revenue_by_borough_hour").count() == 5


def test_refresh_is_gated_and_idle_when_nothing_is_new(spark, data_root, scratch):
    tables = TableFolder(spark, os.path.join(data_root, "sf0.001"))
    store = RawStore(spark, os.path.join(scratch, "store"))

    class CleanLanding(TableLanding):
        """Landing whose trips all have both times, so every test passes."""

        def layouts(self, files=None, known_rows=None, registry=None):
            return [
                df.filter(F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()
                          & F.col("VendorID").isNotNull() & F.col("trip_distance").isNotNull()
                          & F.col("payment_type").isNotNull() & F.col("fare_amount").isNotNull()
                          & F.col("total_amount").isNotNull())
                for df in super().layouts(files, known_rows)
            ]

    landing = CleanLanding(tables)
    first = {r["relation"]: (r["row_count"], r["published"]) for r in refresh_marts(
        spark, landing, store, tables.zone_lookup(), tables.vendor_lookup(), golden.AS_OF,
        golden.LOAD_TIME, os.path.join(scratch, "wh"), "refresh_test_",
    ).collect()}
    assert first["fact"][1] is True and first["staging"][1] is None
    assert first["raw_new"][0] == first["staging"][0] > 0
    second = refresh_marts(
        spark, landing, store, tables.zone_lookup(), tables.vendor_lookup(), golden.AS_OF,
        golden.LOAD_TIME, os.path.join(scratch, "wh"), "refresh_test_",
    )
    assert second.count() == 0


def test_refresh_does_not_publish_when_tests_fail(spark, data_root, scratch):
    tables = TableFolder(spark, os.path.join(data_root, "odd"))
    store = RawStore(spark, os.path.join(scratch, "store"))
    result = {r["relation"]: r["published"] for r in refresh_marts(
        spark, TableLanding(tables), store, tables.zone_lookup(), tables.vendor_lookup(), golden.AS_OF,
        golden.LOAD_TIME, os.path.join(scratch, "wh"), "refresh_fail_",
    ).collect()}
    assert result["fact"] is False and not spark.catalog.tableExists("refresh_fail_fact")


def test_revenue_upsert_equals_rebuild_and_is_idempotent(spark, scratch):
    raw = golden.raw_trips(spark)
    zones = golden.zone_lookup(spark)
    first_files = raw.filter(F.col("_source_file").contains("2024-01"))
    later_files = raw.filter(~F.col("_source_file").contains("2024-01"))
    upsert_revenue_mart(spark, "upsert_test", scratch, first_files, zones, golden.AS_OF)
    merged = upsert_revenue_mart(spark, "upsert_test", scratch, later_files, zones, golden.AS_OF)
    full = revenue_by_borough_hour(fact_trips(valid_trips(stage_trips(raw), golden.AS_OF), dim_zones(zones)))
    assert _rows(merged) == _rows(full)
    again = upsert_revenue_mart(spark, "upsert_test", scratch, raw, zones, golden.AS_OF)
    assert _rows(again) == _rows(full)
