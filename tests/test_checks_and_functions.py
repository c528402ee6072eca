"""Function, data-test and report jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same_rows
from tripmart.jobs import checks, checks_sql, functions, functions_sql, models
from tripmart.operators import dictionary
from tripmart.operators.dictionary import describe_columns

TABLE_SETS = ["odd", "sf0.01"]

CASES = [
    ("file_year_month", functions.file_year_month, functions_sql.FILE_YEAR_MONTH_SQL),
    ("file_month_bounds", functions.file_month_bounds, functions_sql.FILE_MONTH_BOUNDS_SQL),
    ("validity_horizon", functions.validity_horizon, functions_sql.VALIDITY_HORIZON_SQL),
    ("pickup_hour", functions.pickup_hour, functions_sql.PICKUP_HOUR_SQL),
    ("trip_minutes", functions.trip_minutes, functions_sql.TRIP_MINUTES_SQL),
    ("tip_percentage", functions.tip_percentage, functions_sql.TIP_PERCENTAGE_SQL),
    ("decode_epoch_micros", functions.decode_epoch_micros, functions_sql.DECODE_EPOCH_MICROS_SQL),
    ("row_count", checks.row_count, checks_sql.ROW_COUNT_SQL),
    ("layer_counts", checks.layer_counts, checks_sql.LAYER_COUNTS_SQL),
    ("check_partition", checks.check_partition, checks_sql.CHECK_PARTITION_SQL),
    ("check_not_null", checks.check_not_null, checks_sql.CHECK_NOT_NULL_SQL),
    ("check_unique_dimension_keys", checks.check_unique_dimension_keys, checks_sql.CHECK_UNIQUE_DIMENSION_KEYS_SQL),
    ("check_join_conservation", checks.check_join_conservation, checks_sql.CHECK_JOIN_CONSERVATION_SQL),
    ("quarantine_breakdown", checks.quarantine_breakdown, checks_sql.QUARANTINE_BREAKDOWN_SQL),
    ("quarantine_by_file", checks.quarantine_by_file, checks_sql.QUARANTINE_BY_FILE_SQL),
    ("quarantine_trend_by_month", checks.quarantine_trend_by_month, checks_sql.QUARANTINE_TREND_BY_MONTH_SQL),
    ("file_month_mismatch", checks.file_month_mismatch, checks_sql.FILE_MONTH_MISMATCH_SQL),
    ("fare_anomalies", checks.fare_anomalies, checks_sql.FARE_ANOMALIES_SQL),
    ("vendor_metric_profile", checks.vendor_metric_profile, checks_sql.VENDOR_METRIC_PROFILE_SQL),
    ("unmatched_zone_trips", checks.unmatched_zone_trips, checks_sql.UNMATCHED_ZONE_TRIPS_SQL),
    ("unknown_vendor_trips", checks.unknown_vendor_trips, checks_sql.UNKNOWN_VENDOR_TRIPS_SQL),
    ("late_trips_by_file", checks.late_trips_by_file, checks_sql.LATE_TRIPS_BY_FILE_SQL),
    ("duplicate_trip_rows", checks.duplicate_trip_rows, checks_sql.DUPLICATE_TRIP_ROWS_SQL),
    ("validity_as_of_shift", checks.validity_as_of_shift, checks_sql.VALIDITY_AS_OF_SHIFT_SQL),
    ("month_value_drift", checks.month_value_drift, checks_sql.MONTH_VALUE_DRIFT_SQL),
    ("load_audit_by_file", checks.load_audit_by_file, checks_sql.LOAD_AUDIT_BY_FILE_SQL),
]


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, table_set, name, job, sql):
    tables_dir = os.path.join(data_root, table_set)
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_data_dictionary_counts_gaps_and_distinct_values(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    rows = {(r["relation"], r["column_name"]): r for r in checks.data_dictionary(spark, tables_dir).collect()}
    fact = models.fact_trips(spark, tables_dir).toPandas()
    assert len(rows) == 42 and all(r["description"] for r in rows.values())
    for position, column in enumerate(fact.columns, start=1):
        row = rows["fact", column]
        assert (row["position"], row["row_count"], row["null_count"]) == (position, len(fact), fact[column].isna().sum())
        assert row["distinct_count"] == fact[column].nunique()


def test_dictionary_of_an_empty_relation_keeps_its_columns(spark):
    empty = spark.createDataFrame([], "vendor_id bigint, vendor_name string")
    rows = [(r["column_name"], r["row_count"], r["null_count"], r["distinct_count"]) for r in describe_columns(empty, "none").collect()]
    assert rows == [("vendor_id", 0, 0, 0), ("vendor_name", 0, 0, 0)]


def test_dictionary_counts_in_parts_and_never_repeats_rows_per_column(spark, monkeypatch):
    monkeypatch.setattr(dictionary, "ROWS_AT_ONCE", 2)
    monkeypatch.setattr(dictionary, "VALUES_PER_TASK", 5)
    fares = [0.0, -0.0, float("nan"), float("nan"), None, 2.5, 2.5]
    rows = [(i % 3, fare, None if i == 4 else "N/A" if i % 2 else "n/a") for i, fare in enumerate(fares)]
    found = describe_columns(spark.createDataFrame(rows, "vendor_id bigint, fare_amount double, zone string").repartition(2), "made up")
    assert [(r["row_count"], r["null_count"], r["distinct_count"]) for r in found.orderBy("position").collect()] == [(7, 0, 3), (7, 1, 3), (7, 1, 2)]
    assert "Expand" not in found._jdf.queryExecution().executedPlan().toString()
