"""Physical plans: lookups broadcast, scans pruned, no Python in the hot path."""

from __future__ import annotations

import io
import os
import re
from contextlib import redirect_stdout

from tripmart.jobs import checks, models


def _formatted_plan(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<.*>)", plan)


def test_revenue_plan_broadcasts_lookups_and_prunes_columns(spark, data_root):
    plan = _formatted_plan(models.revenue_by_borough_hour(spark, os.path.join(data_root, "sf0.001")))
    assert len(re.findall(r"BroadcastHashJoin Inner", plan)) == 2
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    trip_scans = [s for s in _read_schemas(plan) if "total_amount" in s]
    assert len(trip_scans) == 2
    for schema in trip_scans:
        assert "fare_amount" not in schema and "file_path" not in schema and "tip_amount" not in schema


def test_reports_have_no_python_udfs(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for job in (checks.duplicate_trip_rows, checks.load_audit_by_file, checks.unmatched_zone_trips, models.vendor_performance):
        plan = _formatted_plan(job(spark, tables))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
        assert "SortMergeJoin" not in plan
