"""Landing, calendar and load jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.oracle import assert_same_rows
from tripmart.jobs import landing, landing_sql, loads
from tripmart.sources.corrections import reissued_trips

TABLE_SETS = ["odd", "sf0.01"]

CASES = [
    ("months_due", landing.months_due, landing_sql.MONTHS_DUE_SQL),
    ("source_availability", landing.source_availability, landing_sql.SOURCE_AVAILABILITY_SQL),
    ("months_to_land", landing.months_to_land, landing_sql.MONTHS_TO_LAND_SQL),
    ("partition_path", landing.partition_path, landing_sql.PARTITION_PATH_SQL),
    ("release_delay_by_month", landing.release_delay_by_month, landing_sql.RELEASE_DELAY_BY_MONTH_SQL),
    ("land_months", landing.land_months, landing_sql.LAND_MONTHS_SQL),
    ("ingest_month", landing.ingest_month, landing_sql.INGEST_MONTH_SQL),
    ("overlapping_deliveries", landing.overlapping_deliveries, landing_sql.OVERLAPPING_DELIVERIES_SQL),
    ("backfill_runs", landing.backfill_runs, landing_sql.BACKFILL_RUNS_SQL),
    ("stale_temp_objects", landing.stale_temp_objects, landing_sql.STALE_TEMP_OBJECTS_SQL),
    ("list_landing", landing.list_landing, landing_sql.LIST_LANDING_SQL),
    ("pending_loads", landing.pending_loads, landing_sql.PENDING_LOADS_SQL),
    ("file_schema_drift", landing.file_schema_drift, landing_sql.FILE_SCHEMA_DRIFT_SQL),
    ("file_load_latency", landing.file_load_latency, landing_sql.FILE_LOAD_LATENCY_SQL),
    ("stale_loaded_files", landing.stale_loaded_files, landing_sql.STALE_LOADED_FILES_SQL),
    ("load_seed_zones", landing.load_seed_zones, landing_sql.LOAD_SEED_ZONES_SQL),
    ("load_seed_vendors", landing.load_seed_vendors, landing_sql.LOAD_SEED_VENDORS_SQL),
    ("conform_schema", landing.conform_schema, landing_sql.CONFORM_SCHEMA_SQL),
    ("attach_lineage", landing.attach_lineage, landing_sql.ATTACH_LINEAGE_SQL),
    ("load_raw", loads.load_raw, landing_sql.LOAD_RAW_SQL),
    ("reload_raw", loads.reload_raw, landing_sql.RELOAD_RAW_SQL),
    ("reload_files", loads.reload_files, landing_sql.RELOAD_FILES_SQL),
]


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, table_set, name, job, sql):
    tables_dir = os.path.join(data_root, table_set)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_scan_landing_keeps_every_row(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    scanned = landing.scan_landing(spark, tables_dir)
    conformed = landing.conform_schema(spark, tables_dir)
    assert scanned.count() == conformed.count()
    assert {r["layout"] for r in scanned.select("layout").distinct().collect()} == {"layout_0", "layout_1"}
    types = scanned.selectExpr("layout", "schema_of_variant_agg(record) OVER (PARTITION BY layout) AS types").distinct().collect()
    types = {r["layout"]: r["types"] for r in types}
    assert "tpep_pickup_datetime: BIGINT" in types["layout_0"] and "tpep_pickup_datetime: TIMESTAMP_NTZ" in types["layout_1"]
    fares = scanned.selectExpr("sum(variant_get(record, '$.fare_amount', 'decimal(18,2)'))").first()[0]
    assert fares == conformed.selectExpr("sum(CAST(fare_amount AS DECIMAL(18,2)))").first()[0]


def test_release_corrections_match_counted_copies(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = [tuple(r) for r in landing.release_corrections(spark, folder).collect()]
    trips = spark.read.parquet(f"{folder}/release_trips.parquet")
    sizes = {r["release_id"]: r["count"] for r in trips.groupBy("release_id").count().collect()}
    change = {}
    for row in rows:
        assert row[-2] != row[-1] and min(row[-2:]) >= 0
        change[row[:2]] = change.get(row[:2], 0) + row[-1] - row[-2]
    assert change and len({row[:-2] for row in rows}) == len(rows)
    assert all(total == sizes.get(new, 0) - sizes.get(old, 0) for (new, old), total in change.items())


def test_corrections_of_a_made_up_reissue(spark):
    at = [dt.datetime(2025, 1, day) for day in (1, 2)]
    releases = spark.createDataFrame([(7, 2024, 5, at[0]), (3, 2024, 5, at[1]), (9, 2024, 6, at[0]), (10, 2024, 6, None)], "release_id long, year int, month int, published_at timestamp_ntz")
    trips = spark.createDataFrame([(7, 1.0, None), (7, 1.0, None), (7, 2.0, "a"), (7, 0.0, "z"), (3, 1.0, None), (3, 2.0, "b"), (3, -0.0, "z"), (9, 5.0, "x")], "release_id long, fare double, flag string")
    found = {tuple(r) for r in reissued_trips(releases, trips).collect()}
    assert found == {(3, 7, 1.0, None, 2, 1), (3, 7, 2.0, "a", 1, 0), (3, 7, 2.0, "b", 0, 1)}
