"""Loads from a real landing folder: drift, repeat runs, aborts, reloads, streams.

The trip files are made up for the tests: a few rows per file in the two
layouts the loader must reconcile.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tripmart.functions.timefields import ntz_literal
from tripmart.operators.staging import stage_trips
from tripmart.plans.publish import publish_staging_view
from tripmart.sources import registry, storage
from tripmart.sources.landing import list_landing
from tripmart.sources.loader import FolderLanding, load_incremental, reload_all, reload_files
from tripmart.sources.raw_store import RawStore
from tripmart.streaming.load import stream_load
from tripmart.streaming.sources import stream_folder_listing

LOAD_TIME = dt.datetime(2026, 8, 1, 6, 0, 0)
MICROS = 1704067200123456  # 2024-01-01 00:00:00.123456


def _older_layout(n: int, base: int = MICROS) -> pa.Table:
    return pa.table(
        {
            "VendorID": pa.array([1] * n, pa.int32()),
            "tpep_pickup_datetime": pa.array([base + i for i in range(n)], pa.int64()),
            "tpep_dropoff_datetime": pa.array([base + 60_000_000 + i for i in range(n)], pa.int64()),
            "passenger_count": pa.array([1] * n, pa.int64()),
            "trip_distance": pa.array([1.5] * n, pa.float64()),
            "RatecodeID": pa.array([1] * n, pa.int64()),
            "store_and_fwd_flag": pa.array(["N"] * n),
            "PULocationID": pa.array([4] * n, pa.int32()),
            "DOLocationID": pa.array([132] * n, pa.int32()),
            "payment_type": pa.array([1] * n, pa.int64()),
            "fare_amount": pa.array([10.0] * n),
            "extra": pa.array([0.0] * n),
            "mta_tax": pa.array([0.5] * n),
            "tip_amount": pa.array([2.0] * n),
            "tolls_amount": pa.array([0.0] * n),
            "improvement_surcharge": pa.array([1.0] * n),
            "total_amount": pa.array([13.5] * n),
            "congestion_surcharge": pa.array([None] * n, pa.float64()),
            "airport_fee": pa.array([0.0] * n),
        }
    )


def _current_layout(n: int, payment=None) -> pa.Table:
    start = dt.datetime(2025, 1, 5, 8, 0, 0)
    return pa.table(
        {
            "VendorID": pa.array([2] * n, pa.int64()),
            "tpep_pickup_datetime": pa.array([start] * n, pa.timestamp("us")),
            "tpep_dropoff_datetime": pa.array([start + dt.timedelta(minutes=9)] * n, pa.timestamp("us")),
            "passenger_count": pa.array([2.0] * n),
            "trip_distance": pa.array([3.0] * n),
            "RatecodeID": pa.array([1.0] * n),
            "store_and_fwd_flag": pa.array([None] * n, pa.string()),
            "PULocationID": pa.array([132] * n, pa.int64()),
            "DOLocationID": pa.array([4] * n, pa.int64()),
            "payment_type": payment if payment is not None else pa.array([2.0] * n),
            "fare_amount": pa.array([20.0] * n),
            "extra": pa.array([0.0] * n),
            "mta_tax": pa.array([0.5] * n),
            "tip_amount": pa.array([0.0] * n),
            "tolls_amount": pa.array([0.0] * n),
            "improvement_surcharge": pa.array([1.0] * n),
            "total_amount": pa.array([21.5] * n),
            "congestion_surcharge": pa.array([2.5] * n),
            "Airport_fee": pa.array([0.0] * n),
            "cbd_congestion_fee": pa.array([0.75] * n),
            "unlisted_extra_field": pa.array(["x"] * n),
        }
    )


def _put(root: str, key: str, table: pa.Table) -> None:
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(table, path)


@pytest.fixture
def landing_root(scratch):
    root = os.path.join(scratch, "landing")
    _put(root, "raw/cab_trips/2024/01/cab_trips_2024-01_000.parquet", _older_layout(3))
    _put(root, "raw/cab_trips/2025/01/cab_trips_2025-01_000.parquet", _current_layout(2))
    _put(root, "_tmp/cab_trips_2025-02_000_leftover.parquet", _current_layout(5))
    with open(os.path.join(root, "raw/cab_trips/2024/01/notes.txt"), "w") as handle:
        handle.write("made up for the test\n")
    return root


def test_listing_reads_no_contents_and_keeps_trip_files(spark, landing_root):
    landing = FolderLanding(spark, landing_root)
    paths = sorted(r["path"] for r in list_landing(landing.listing()).collect())
    assert paths == [
        "raw/cab_trips/2024/01/cab_trips_2024-01_000.parquet",
        "raw/cab_trips/2025/01/cab_trips_2025-01_000.parquet",
    ]


def test_drifting_files_load_once(spark, landing_root, scratch):
    landing = FolderLanding(spark, landing_root)
    store = RawStore(spark, os.path.join(scratch, "store"))
    first = load_incremental(landing, store, LOAD_TIME)
    assert len(first.files) == 2
    rows = sorted(first.rows.collect(), key=lambda r: (r["_source_file"], r["tpep_pickup_datetime"]))
    by_file = {}
    for row in rows:
        by_file.setdefault(row["_source_file"], row)
    older = by_file["cab_trips/2024/01/cab_trips_2024-01_000.parquet"]
    assert older["tpep_pickup_datetime"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert older["cbd_congestion_fee"] is None and older["payment_type"] == 1.0
    current = by_file["cab_trips/2025/01/cab_trips_2025-01_000.parquet"]
    assert current["cbd_congestion_fee"] == 0.75 and current["VendorID"] == 2
    assert store.raw().count() == 5
    second = load_incremental(landing, store, LOAD_TIME)
    assert second.files == [] and store.raw().count() == 5


def test_uncastable_value_aborts_whole_load(spark, landing_root, scratch):
    landing = FolderLanding(spark, landing_root)
    store = RawStore(spark, os.path.join(scratch, "store"))
    load_incremental(landing, store, LOAD_TIME)
    before = sorted(tuple(r) for r in store.raw().collect())
    history_before = store.history().count()
    _put(landing_root, "raw/cab_trips/2025/02/cab_trips_2025-02_000.parquet", _current_layout(2))
    # A value that is not a number in a numeric field: made up to break the cast.
    _put(landing_root, "raw/cab_trips/2025/03/cab_trips_2025-03_000.parquet", _current_layout(2, pa.array(["cash", "2"])))
    with pytest.raises(Exception):
        load_incremental(landing, store, LOAD_TIME)
    assert sorted(tuple(r) for r in store.raw().collect()) == before
    assert store.history().count() == history_before


def test_reload_files_touches_only_named_files(spark, landing_root, scratch):
    landing = FolderLanding(spark, landing_root)
    store = RawStore(spark, os.path.join(scratch, "store"))
    load_incremental(landing, store, LOAD_TIME)
    _put(landing_root, "raw/cab_trips/2024/01/cab_trips_2024-01_000.parquet", _older_layout(4))
    later = dt.datetime(2026, 9, 1)
    key = "raw/cab_trips/2024/01/cab_trips_2024-01_000.parquet"
    reloaded = reload_files(landing, store, [key], later)
    assert reloaded.count() == 4
    raw = store.raw()
    assert raw.count() == 6
    assert raw.filter(raw["_ingested_at"] == ntz_literal(later)).count() == 4
    again = reload_files(landing, store, [key], later)
    assert again.count() == 4 and store.raw().count() == 6


def test_reload_of_a_file_reissued_without_rows(spark, landing_root, scratch):
    landing, store = FolderLanding(spark, landing_root), RawStore(spark, os.path.join(scratch, "store"))
    load_incremental(landing, store, LOAD_TIME)
    key = "raw/cab_trips/2024/01/cab_trips_2024-01_000.parquet"
    before = store.raw().count()
    old = store.raw().filter("_source_file like '%2024-01_000%'").count()
    _put(landing_root, key, _older_layout(0))
    assert old > 0 and reload_files(landing, store, [key], dt.datetime(2026, 9, 1)).count() == 0
    assert store.raw().count() == before - old
    _put(landing_root, key, _older_layout(2))
    assert reload_files(landing, store, [key], dt.datetime(2026, 10, 1)).count() == 2
    assert store.raw().count() == before - old + 2


def test_reading_back_a_load_scans_only_its_files(spark, landing_root, scratch):
    landing, store = FolderLanding(spark, landing_root), RawStore(spark, os.path.join(scratch, "store"))
    load_incremental(landing, store, LOAD_TIME)
    _put(landing_root, "raw/cab_trips/2024/03/cab_trips_2024-03_000.parquet", _older_layout(3))
    rows = load_incremental(landing, store, dt.datetime(2026, 9, 1)).rows
    assert rows.count() == 3
    assert re.search(r"PartitionFilters: \[[^\]]*2024-03_000", rows._jdf.queryExecution().toString())


def test_reload_all_replays_landing(spark, landing_root, scratch):
    landing = FolderLanding(spark, landing_root)
    store = RawStore(spark, os.path.join(scratch, "store"))
    load_incremental(landing, store, LOAD_TIME)
    assert reload_all(landing, store, LOAD_TIME).count() == 5
    assert store.loaded_files().count() == 2


def test_staging_view_follows_loads_and_reloads(spark, landing_root, scratch):
    landing, store = FolderLanding(spark, landing_root), RawStore(spark, os.path.join(scratch, "store"))
    view = "tripmart_following_view"
    assert publish_staging_view(store, view).count() == 0
    load_incremental(landing, store, LOAD_TIME)
    assert spark.table(view).count() == 5
    key = "raw/cab_trips/2024/01/cab_trips_2024-01_000.parquet"
    _put(landing_root, key, _older_layout(4))
    _put(landing_root, "raw/cab_trips/2024/03/cab_trips_2024-03_000.parquet", _older_layout(3))
    load_incremental(landing, store, LOAD_TIME)
    assert spark.table(view).count() == 8
    reload_files(landing, store, [key], dt.datetime(2026, 9, 1))
    staged = stage_trips(store.raw())
    assert spark.table(view).dtypes == staged.dtypes
    assert Counter(map(tuple, spark.table(view).collect())) == Counter(map(tuple, staged.collect())) and staged.count() == 9
    _put(landing_root, key, _older_layout(1))
    reload_all(landing, store, LOAD_TIME)
    assert spark.table(view).count() == 6


def test_stream_load_survives_restart_and_takes_old_backfills(spark, landing_root, scratch):
    landing = FolderLanding(spark, landing_root)
    store = RawStore(spark, os.path.join(scratch, "store"))
    checkpoint = os.path.join(scratch, "checkpoint")
    stream_load(stream_folder_listing(spark, landing.root_uri), landing, store, checkpoint)
    assert store.raw().count() == 5
    backfill = "raw/cab_trips/2024/02/cab_trips_2024-02_000.parquet"
    _put(landing_root, backfill, _older_layout(2))
    old = dt.datetime(2001, 1, 1).timestamp()
    os.utime(os.path.join(landing_root, backfill), (old, old))
    stream_load(stream_folder_listing(spark, landing.root_uri), landing, store, checkpoint)
    assert store.raw().count() == 7
    stream_load(stream_folder_listing(spark, landing.root_uri), landing, store, checkpoint)
    assert store.raw().count() == 7
    batch_store = RawStore(spark, os.path.join(scratch, "batch"))
    load_incremental(landing, batch_store, LOAD_TIME)
    columns = [c for c in batch_store.raw().columns if c != "_ingested_at"]
    assert Counter(map(tuple, store.raw().select(columns).collect())) == Counter(
        map(tuple, batch_store.raw().select(columns).collect())
    )


def test_uncastable_text_fails_even_without_ansi(spark, landing_root, scratch):
    # A code written as text that is not a number: made up to break the load.
    _put(landing_root, "raw/cab_trips/2025/03/cab_trips_2025-03_000.parquet", _current_layout(2, pa.array(["cash", "2"])))
    landing = FolderLanding(spark, landing_root)
    store = RawStore(spark, os.path.join(scratch, "store"))
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            load_incremental(landing, store, LOAD_TIME)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert store.raw().count() == 0 and store.history().count() == 0


def test_footers_are_read_once_per_file_and_spread_over_tasks(spark, landing_root, scratch, monkeypatch):
    monkeypatch.setattr(registry, "FOOTERS_PER_TASK", 1)
    landing, store = FolderLanding(spark, landing_root), RawStore(spark, os.path.join(scratch, "store"))
    read = []
    monkeypatch.setattr(registry, "read_footers", lambda files, count, real=registry.read_footers: read.append(count) or real(files, count))
    load_incremental(landing, store, LOAD_TIME)
    assert landing.layouts(None, None, store.layouts) and read == [2]
    assert len(os.listdir(os.path.join(scratch, "store/layouts"))) >= 2  # one part file a task
    rewritten = "raw/cab_trips/2025/01/cab_trips_2025-01_000.parquet"
    _put(landing_root, rewritten, _older_layout(4))
    assert reload_files(landing, store, [rewritten], LOAD_TIME).count() == 4 and read == [2, 1]


def test_stream_load_admits_a_backlog_in_parts_across_a_restart(spark, landing_root, scratch, monkeypatch):
    for month in range(2, 7):
        _put(landing_root, f"raw/cab_trips/2024/{month:02d}/cab_trips_2024-{month:02d}_000.parquet", _older_layout(month))
    landing, store = FolderLanding(spark, landing_root), RawStore(spark, os.path.join(scratch, "store"))
    write, sizes = store.write_files, []

    def write_twice(rows, replaced=None):
        if len(sizes) == 2:
            raise RuntimeError("made up: stopped between two loads")
        sizes.append(write(rows, replaced))

    monkeypatch.setattr(store, "write_files", write_twice)
    with pytest.raises(Exception):
        stream_load(stream_folder_listing(spark, landing.root_uri), landing, store, f"{scratch}/checkpoint", files_per_load=3)
        stream_load(stream_folder_listing(spark, landing.root_uri), landing, store, f"{scratch}/checkpoint", files_per_load=3)
    assert len(sizes) == 2 and store.loaded_files().count() == 6
    monkeypatch.setattr(store, "write_files", write)
    stream_load(stream_folder_listing(spark, landing.root_uri), landing, store, f"{scratch}/checkpoint", files_per_load=3)
    assert store.raw().count() == 3 + 2 + sum(range(2, 7)) and store.history().count() == 7


def test_hadoop_addresses_are_translated_for_arrow(scratch):
    assert storage.arrow_uri("s3a://bucket/a/b.parquet") == storage.arrow_uri("s3n://bucket/a/b.parquet") == "s3://bucket/a/b.parquet"
    assert storage.arrow_uri("hdfs://host/a") == "hdfs://host/a"
    system, path = storage.arrow_path(f"file:{scratch}")
    assert system.type_name == "local" and path == scratch
