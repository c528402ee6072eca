"""Plan, stream and approximate jobs over table folders."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from tests.oracle import assert_same_rows
from tripmart.jobs import loads, models, models_sql, plans, plans_sql, streams

CASES = [
    ("publish_view", plans.publish_view, plans_sql.PUBLISH_VIEW_SQL),
    ("publish_table", plans.publish_table, plans_sql.PUBLISH_TABLE_SQL),
    ("revenue_mart_upsert", plans.revenue_mart_upsert, plans_sql.REVENUE_MART_UPSERT_SQL),
    ("stream_revenue_by_borough_hour", streams.stream_revenue_by_borough_hour, models_sql.REVENUE_BY_BOROUGH_HOUR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, name, job, sql):
    tables_dir = os.path.join(data_root, "odd")
    assert_same_rows(job(spark, tables_dir), tables_dir, sql)


def test_build_models_reports_every_node(spark, data_root):
    nodes = {r["node"]: r for r in plans.build_models(spark, os.path.join(data_root, "odd")).collect()}
    assert len(nodes) == 18
    assert nodes["dim_zones"]["status"] == "built"
    failed = [n for n, r in nodes.items() if r["kind"] == "test" and r["status"] == "fail"]
    if failed:
        assert nodes["fact"]["status"] == "skipped" and nodes["fact"]["rows"] is None


def test_refresh_and_monthly_run(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    refreshed = {r["relation"]: r for r in plans.refresh_marts(spark, tables_dir).collect()}
    assert set(refreshed) == {
        "raw_new", "staging", "valid", "quarantined", "dim_zones", "dim_vendors", "fact",
        "revenue_by_borough_hour", "vendor_performance",
    }
    staged = models.stage_trips(spark, tables_dir).count()
    assert refreshed["staging"]["row_count"] == staged
    assert refreshed["staging"]["published"] is None
    log = [r["step"] for r in plans.monthly_run(spark, tables_dir).collect()]
    assert log[0].startswith("due_month") and "refresh fact" in log


def test_stream_jobs_match_batch(spark, data_root):
    tables_dir = os.path.join(data_root, "odd")
    split = streams.stream_split_trips(spark, tables_dir)
    assert split.count() == models.valid_trips(spark, tables_dir).count() + models.quarantined_trips(spark, tables_dir).count()
    loaded = streams.stream_load_raw(spark, tables_dir)
    batch = loads.load_raw(spark, tables_dir)
    columns = [c for c in batch.columns if c != "_ingested_at"]
    assert Counter(map(tuple, loaded.select(columns).collect())) == Counter(map(tuple, batch.select(columns).collect()))
