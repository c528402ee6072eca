"""Compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "trip_records_v1",
    "trip_records",
    "zone_lookup",
    "vendor_lookup",
    "landing_objects",
    "load_history",
    "source_releases",
    "release_trips",
    "scheduled_runs",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "as_integer_ratio") and not isinstance(value, (int, bool)):
        return float(f"{float(value):.9g}")
    return value


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert equal columns and equal rows (as multisets unless ``ordered``)."""
    columns, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == list(columns), (spark_df.columns, columns)
    actual = normalise(tuple(r) for r in spark_df.collect())
    expected = normalise(expected)
    if ordered:
        assert actual == expected
    else:
        missing = Counter(expected) - Counter(actual)
        extra = Counter(actual) - Counter(expected)
        assert not missing and not extra, (
            f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
            f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
        )
    return len(actual)
