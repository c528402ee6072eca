"""The monthly cycle over a made-up publisher: two months, one of them reissued."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests import golden
from tripmart.plans.cycle import replay_monthly_cycle
from tripmart.plans.publish import read_version, relative_folder, stored_path, write_version
from tripmart.schemas import RAW_FIELD_NAMES
from tripmart.sources.raw_store import RawStore


def test_cycle_logs_what_readers_see_and_repeats_nothing(spark, scratch):
    good = golden.raw_trips(spark, golden.TRIPS[:4]).select(*RAW_FIELD_NAMES)
    # A trip without a dropoff time, made up to fail the data tests.
    bad = golden.raw_trips(spark, golden.TRIPS[13:14]).select(*RAW_FIELD_NAMES)
    trips = good.limit(1).withColumn("release_id", F.lit(1)).unionByName(good.withColumn("release_id", F.lit(2)))
    trips = trips.unionByName(good.withColumn("release_id", F.lit(3)).limit(2)).unionByName(bad.withColumn("release_id", F.lit(4)))
    releases = spark.createDataFrame(
        [(1, 2024, 1, dt.datetime(2024, 3, 20)), (2, 2024, 1, dt.datetime(2024, 4, 14, 23, 59)), (3, 2024, 1, dt.datetime(2024, 4, 15)),
         (4, 2024, 2, dt.datetime(2024, 5, 1)), (5, 2024, 3, None)],
        "release_id long, year int, month int, published_at timestamp_ntz",
    ).withColumn("file_name", F.lit("unused"))
    days = [dt.date(2024, 4, 1), dt.date(2024, 4, 1), dt.date(2024, 5, 1), dt.date(2024, 6, 1)]
    runs = spark.createDataFrame(list(enumerate(days)), "run_id long, run_date date")

    def replay():
        store = RawStore(spark, os.path.join(scratch, "store"))
        log = replay_monthly_cycle(
            spark, runs, releases, trips, os.path.join(scratch, "landing"), store, golden.zone_lookup(spark),
            golden.vendor_lookup(spark), os.path.join(scratch, "warehouse"), table_prefix="cycle_test_",
        )
        return store, [tuple(row)[4:] for row in log.collect()]

    store, log = replay()
    assert log == [
        ("landed", 4, True, 4, 53.0), ("skipped", 0, None, 4, 53.0), ("landed", 1, False, 4, 53.0), ("failed", 0, None, 4, 53.0),
    ]
    fact = stored_path(spark, os.path.join(scratch, "warehouse"), "fact")
    assert os.path.isfile(os.path.join(scratch, "landing/raw/cab_trips/2024/01/cab_trips_2024-01.parquet"))
    store, log = replay()
    assert [row[0] for row in log] == ["skipped", "skipped", "skipped", "failed"] and store.raw().count() == 5
    assert stored_path(spark, os.path.join(scratch, "warehouse"), "fact") == fact


def test_pieces_that_leave_out_the_same_files_are_read_together(spark, scratch):
    pieces = []
    for i, files in enumerate([[], [], ["a"], []]):
        piece = spark.createDataFrame([("a", i), ("b", i)], "source_file string, n int")
        pieces.append({"folder": relative_folder(spark, scratch, write_version(piece, scratch, "fact")), "without": files})
    fact = read_version(spark, scratch, pieces)
    assert sorted(map(tuple, fact.collect())) == [("a", 0), ("a", 1), ("a", 3), ("b", 0), ("b", 1), ("b", 2), ("b", 3)]
    assert fact._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2
