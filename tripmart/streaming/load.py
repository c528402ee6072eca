"""Streaming load: each newly listed landing file is loaded exactly once.

The landing listing arrives as a stream.  Each micro-batch keeps the trip
files it lists that the load history has not seen, and loads them through the
same writer and abort rule as the batch load: rows replace their file's raw
partition, then the history records the file.  A replayed batch either finds
its files recorded (and skips them) or rewrites the same partitions, so a
restart loads no file twice and skips none.  Files with old modification
times and files that arrived while the query was stopped are picked up.

A backlog is admitted in loads of a set number of files, each recorded before the
next begins, so a stop in between costs at most one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.timefields import ntz_from_instant
from tripmart.schemas import LOADED
from tripmart.sources.landing import list_landing
from tripmart.sources.layouts import attach_lineage, conform_schema
from tripmart.sources.loader import LandingSource
from tripmart.sources.raw_store import RawStore
from tripmart.streaming.marts import run_to_completion

FILES_PER_LOAD = 1_000


def stream_load(
    listing_stream: DataFrame, landing: LandingSource, store: RawStore, checkpoint: str, files_per_load: int = FILES_PER_LOAD
) -> None:
    """Load every trip file of the listing stream not yet loaded, at most ``files_per_load`` at a time."""
    spark = landing.spark

    def load(paths: list[str]) -> None:
        files = spark.createDataFrame([(p,) for p in paths], "path string")
        loaded_at = spark.range(1).select(ntz_from_instant(F.current_timestamp()).alias("t")).collect()[0]["t"]
        rows = attach_lineage(conform_schema(landing.layouts(files, len(paths), store.layouts)), loaded_at)
        store.write_files(rows)
        store.record(files, loaded_at, LOADED)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        listed = list_landing(batch).select("path").distinct()
        done = store.loaded_files()
        due = listed.join(done, listed["path"] == done["file_path"], "left_anti")
        paths = sorted(r["path"] for r in due.collect())
        for start in range(0, len(paths), files_per_load):
            load(paths[start : start + files_per_load])

    run_to_completion(listing_stream.writeStream.foreachBatch(load_batch), checkpoint)
