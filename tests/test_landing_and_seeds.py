"""Landing months from a publisher folder, seed CSVs, and zone-free times."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tripmart.functions.timefields import epoch_micros_to_ntz, minute_boundaries
from tripmart.plans import landing as landing_plans
from tripmart.plans.landing import backfill, ingest_month_status, land_months
from tripmart.schemas import VENDOR_SEED_SCHEMA, ZONE_SEED_SCHEMA
from tripmart.sources import storage
from tripmart.sources.catalog import TableFolder
from tripmart.sources.landing import list_folder
from tripmart.sources.seeds import read_seed_csv
from tripmart.sources.storage import qualify

AS_OF = dt.date(2026, 8, 1)


def _releases(spark):
    # A made-up release catalogue: 2024-05 published, 2024-06 published, 2024-07 not yet.
    rows = [
        (1, 2024, 5, "cab_trips_2024-05.parquet", "u", dt.datetime(2024, 7, 10), 10),
        (2, 2024, 6, "cab_trips_2024-06.parquet", "u", dt.datetime(2024, 8, 12), 10),
        (3, 2024, 7, "cab_trips_2024-07.parquet", "u", None, None),
    ]
    return spark.createDataFrame(
        rows, "release_id long, year int, month int, file_name string, url string, published_at timestamp_ntz, size_bytes long"
    )


def _runs(spark):
    rows = [(1, dt.date(2024, 8, 1)), (2, dt.date(2024, 9, 1)), (3, dt.date(2024, 10, 1))]
    return spark.createDataFrame(rows, "run_id long, run_date date")


def test_land_months_copies_once_and_failed_copy_leaves_nothing(spark, scratch):
    publisher = os.path.join(scratch, "publisher")
    landing_root = os.path.join(scratch, "landing")
    os.makedirs(publisher)
    pq.write_table(pa.table({"VendorID": pa.array([1, 2], pa.int32()), "fare_amount": [5.0, 6.0]}),
                   os.path.join(publisher, "cab_trips_2024-05.parquet"))
    # 2024-06 is published but its file is missing at the publisher: the copy fails.
    os.makedirs(os.path.join(landing_root, "raw/cab_trips/2024/01"))

    def listing():
        return list_folder(spark, qualify(spark, landing_root))

    first = {(r["year"], r["month"]): r["status"] for r in land_months(
        spark, _runs(spark), listing(), _releases(spark), AS_OF, publisher, landing_root).collect()}
    assert first == {(2024, 5): "landed", (2024, 6): "failed", (2024, 7): "failed"}
    landed = spark.read.parquet(os.path.join(landing_root, "raw/cab_trips/2024/05/cab_trips_2024-05.parquet"))
    assert landed.count() == 2 and dict(landed.dtypes)["VendorID"] == "int"
    assert not os.path.exists(os.path.join(landing_root, "raw/cab_trips/2024/06"))
    assert not [p for p in os.listdir(os.path.join(landing_root, "_tmp"))]
    second = {(r["year"], r["month"]): r["status"] for r in land_months(
        spark, _runs(spark), listing(), _releases(spark), AS_OF, publisher, landing_root).collect()}
    assert second[(2024, 5)] == "skipped"


def test_a_month_landed_again_keeps_its_key_and_the_release_of_its_day(spark, scratch):
    # A made-up month with a reissue published after the run.
    publisher, landing_root = os.path.join(scratch, "publisher"), os.path.join(scratch, "landing")
    os.makedirs(publisher)
    os.makedirs(landing_root)
    for name, fares in (("first.parquet", [5.0]), ("reissue.parquet", [5.0, 6.0])):
        pq.write_table(pa.table({"fare_amount": fares}), os.path.join(publisher, name))
    releases = spark.createDataFrame(
        [(1, 2024, 5, "first.parquet", "u", dt.datetime(2024, 7, 10), 10), (2, 2024, 5, "reissue.parquet", "u", dt.datetime(2025, 5, 1), 10)],
        _releases(spark).schema,
    )
    listings = []
    for attempt in range(2):
        listing = list_folder(spark, qualify(spark, landing_root))
        assert ingest_month_status(spark, 2024, 5, listing, releases, dt.date(2024, 9, 1), publisher, landing_root).first()["status"] == "landed"
        landed = os.path.join(landing_root, "raw/cab_trips/2024/05/cab_trips_2024-05.parquet")
        assert pq.read_table(landed).num_rows == 1
        listings.append([r["path"] for r in list_folder(spark, qualify(spark, landing_root)).collect()])
        os.rename(landed, os.path.join(scratch, f"removed-{attempt}.parquet"))
    assert listings[0] == listings[1] == ["raw/cab_trips/2024/05/cab_trips_2024-05.parquet"]


def test_ingest_month_rejects_bad_month_before_any_work(spark):
    with pytest.raises(ValueError):
        ingest_month_status(spark, 2024, 13, None, None, AS_OF)


def test_seed_csv_keeps_text_and_fails_on_bad_rows(spark, scratch):
    path = os.path.join(scratch, "zones.csv")
    with open(path, "w", newline="") as handle:
        handle.write('"LocationID","Borough","Zone","service_zone"\r\n')
        handle.write('264,"Unknown","N/A","N/A"\r\n')
        handle.write('265,"N/A","Outside of NYC","N/A"\r\n')
        handle.write('57,"Queens","Corona / Café","Boro Zone"\r\n')
    rows = sorted(tuple(r) for r in read_seed_csv(spark, path, ZONE_SEED_SCHEMA).collect())
    assert rows[1] == (264, "Unknown", "N/A", "N/A") and rows[2][1] == "N/A" and rows[0][2] == "Corona / Café"
    bad = os.path.join(scratch, "vendors.csv")
    with open(bad, "w") as handle:
        handle.write("vendor_id,vendor_name\n1,One\nseven,Seven\n")
    with pytest.raises(Exception):
        read_seed_csv(spark, bad, VENDOR_SEED_SCHEMA).collect()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_time_fields_ignore_session_zone(spark, zone):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(
            epoch_micros_to_ntz(F.lit(1704067200123456)).alias("t"),
            minute_boundaries(F.lit("2024-03-10 01:50:00").cast("timestamp_ntz"),
                              F.lit("2024-03-10 02:20:00").cast("timestamp_ntz")).alias("m"),
            minute_boundaries(F.lit("2024-01-15 08:59:50").cast("timestamp_ntz"),
                              F.lit("2024-01-15 09:00:10").cast("timestamp_ntz")).alias("b"),
        ).collect()[0]
        assert row["t"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
        assert row["m"] == 30 and row["b"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize("year,month,status", [(2024, 6, "skipped"), (2025, 9, "landed"), (2026, 6, "failed")])
def test_ingest_month_statuses_on_tables(spark, data_root, year, month, status):
    tables = TableFolder(spark, os.path.join(data_root, "sf0.01"))
    row = ingest_month_status(spark, year, month, tables.landing_listing(), tables.source_releases(), AS_OF).collect()
    assert [tuple(r) for r in row] == [(year, month, status)]


def test_backfill_lands_each_month_once(spark, scratch):
    publisher = os.path.join(scratch, "publisher")
    landing_root = os.path.join(scratch, "landing")
    os.makedirs(publisher)
    os.makedirs(landing_root)
    pq.write_table(pa.table({"fare_amount": [5.0]}), os.path.join(publisher, "cab_trips_2024-05.parquet"))
    # Two runs due for 2024-05 (made up): the first lands it, the second finds it present.
    runs = spark.createDataFrame(
        [(1, dt.date(2024, 8, 1)), (2, dt.date(2024, 8, 20)), (3, dt.date(2024, 9, 1))], "run_id long, run_date date"
    )
    listing = list_folder(spark, qualify(spark, landing_root))
    result = {r["run_id"]: r["status"] for r in backfill(spark, runs, listing, _releases(spark), publisher, landing_root).collect()}
    assert result == {1: "landed", 2: "skipped", 3: "failed"}
    assert os.path.isfile(os.path.join(landing_root, "raw/cab_trips/2024/05/cab_trips_2024-05.parquet"))


def test_many_months_land_in_one_pass_and_each_on_its_own(spark, scratch, monkeypatch):
    # Made-up releases of four months; one has no trips, and one cannot be placed.
    trips = spark.createDataFrame([(1, 5.0, "a"), (1, 5.0, "a"), (2, 6.0, None), (4, 7.0, "c"), (9, 1.0, "other")], "release_id long, fare double, flag string")
    releases = {(2024, month): Row(release_id=month, file_name="unused") for month in (1, 2, 3, 4)}
    root = os.path.join(scratch, "landing")
    alone = []
    monkeypatch.setattr(landing_plans, "copy_release", lambda *args, real=landing_plans.copy_release: alone.append(args[2]["release_id"]) or real(*args))
    rename = storage.rename

    def failing(session, source, target):
        if "2024-04" in target:
            raise OSError("made up: this month cannot be placed")
        rename(session, source, target)

    monkeypatch.setattr(storage, "rename", failing)
    assert landing_plans.copy_releases(spark, trips, releases, root) == {(2024, 1): "landed", (2024, 2): "landed", (2024, 3): "landed", (2024, 4): "failed"}
    assert alone == [3]  # only the month without trips needed a pass of its own
    landed = {m: spark.read.parquet(f"{root}/raw/cab_trips/2024/{m:02d}/cab_trips_2024-{m:02d}.parquet") for m in (1, 2, 3)}
    assert [sorted(map(tuple, df.collect())) for df in landed.values()] == [[(5.0, "a")] * 2, [(6.0, None)], []]
    assert all(df.columns == ["fare", "flag"] for df in landed.values())
    assert os.listdir(os.path.join(root, "_tmp")) == [] and not os.path.exists(f"{root}/raw/cab_trips/2024/04/cab_trips_2024-04.parquet")
