"""The raw table and its load history.

The raw table is Parquet partitioned by ``_source_file``: every landing file
owns one partition.  Loads write with dynamic partition overwrite, so

* a load replaces exactly the partitions of the files it writes, and a rerun
  after a failed or stopped load rewrites its files instead of duplicating
  them;
* a failed write (an uncastable value under ANSI casts) leaves every existing
  partition untouched;
* reloading named files touches no other file.  One marker row without a load
  time goes with each reloaded file, so a file reissued without any trips
  replaces its partition too; readers never see markers.

A full reload builds a new raw table and history in a folder of their own and
then switches the store's pointer to it, so raw is never missing or mixed.

The load history is a small Parquet table of ``(file_path, loaded_at,
status)`` rows appended after each successful write; a file is loaded when it
has a ``LOADED`` row.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.files import strip_root
from tripmart.functions.timefields import ntz_literal
from tripmart.schemas import INGESTED_AT, LOAD_HISTORY_SCHEMA, LOADED, RAW_COLUMNS, RAW_SCHEMA, SOURCE_FILE
from tripmart.sources import pointer, storage
from tripmart.sources.registry import LayoutRegistry


class RawStore:
    """Raw table plus load history under one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.layouts = LayoutRegistry(spark, f"{self.location}/layouts")
        self._views: set[str] = set()

    def _folder(self) -> str:
        """The folder that holds the current raw table and history."""
        return f"{self.location}/{pointer.current(self.spark, self.location).get('store', 'first')}"

    @property
    def raw_path(self) -> str:
        return f"{self._folder()}/raw"

    @property
    def history_path(self) -> str:
        return f"{self._folder()}/load_history"

    # -- reading ----------------------------------------------------------
    def raw(self) -> DataFrame:
        """All raw rows, in raw column order; empty before the first load."""
        path = self.raw_path
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], RAW_SCHEMA)
        return self.spark.read.schema(RAW_SCHEMA).parquet(path).filter(F.col(INGESTED_AT).isNotNull()).select(*RAW_COLUMNS)

    def expose(self, name: str) -> None:
        """Register a view of the raw rows that lists the stored files anew on every read.

        The view is kept as SQL text, not as a plan with a fixed file list, so
        it shows later loads; a full reload through this store redefines it.
        """
        path = self.raw_path
        if not storage.exists(self.spark, path):  # a marker alone gives the view its columns
            self.write_files(self.spark.createDataFrame([], RAW_SCHEMA), replaced=["none"])
        columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in RAW_SCHEMA)
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT {columns} FROM parquet.`{path}` WHERE `{INGESTED_AT}` IS NOT NULL"
        )
        self._views.add(name)

    def history(self) -> DataFrame:
        path = self.history_path
        if not storage.exists(self.spark, path):
            return self.spark.createDataFrame([], LOAD_HISTORY_SCHEMA)
        return self.spark.read.schema(LOAD_HISTORY_SCHEMA).parquet(path)

    def loaded_files(self) -> DataFrame:
        return self.history().filter(F.col("status") == LOADED).select("file_path").distinct()

    def file_states(self) -> DataFrame:
        """Every loaded file as raw rows name it (source_file), with a text that changes when it is loaded again."""
        loads = self.history().filter(F.col("status") == LOADED).groupBy(strip_root("file_path").alias("source_file"))
        state = F.concat_ws(" ", F.lit(self._folder().rsplit("/", 1)[-1]), F.max("loaded_at"), F.count(F.lit(1)))
        return loads.agg(state.alias("load"))

    # -- writing ----------------------------------------------------------
    def write_files(self, rows: DataFrame, replaced: list[str] | None = None) -> int:
        """Write raw rows, replacing the partitions of the files they belong to.

        Rows arrive clustered by file (each input split belongs to one file),
        so tasks write few partitions each and no shuffle is needed.  The files
        named in ``replaced`` lose their earlier rows even when they give none
        now.  Returns the number of rows written, observed during the write itself.
        """
        rows = rows.select(*RAW_COLUMNS)
        if replaced:
            nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA if f.name != SOURCE_FILE]
            names = self.spark.createDataFrame([(name,) for name in replaced], f"{SOURCE_FILE} string")
            rows = rows.unionByName(names.select(*nothing, SOURCE_FILE))
        written = Observation("raw_rows_written")
        (
            rows.observe(written, F.count(INGESTED_AT).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SOURCE_FILE)
            .parquet(self.raw_path)
        )
        return int(written.get["rows"])

    def record(self, files: DataFrame, loaded_at: dt.datetime, status: str = LOADED) -> None:
        """Append one history row per file key in ``files.path``."""
        rows = files.select(
            F.col("path").alias("file_path"),
            ntz_literal(loaded_at).alias("loaded_at"),
            F.lit(status).alias("status"),
        )
        rows.write.mode("append").parquet(self.history_path)

    def seed_history(self, history: DataFrame) -> None:
        """Start the load history from an existing one (e.g. a migrated store)."""
        history.select("file_path", F.col("loaded_at").cast("timestamp_ntz"), "status").write.mode(
            "overwrite"
        ).parquet(self.history_path)

    def replace_with(self, raw_rows: DataFrame, history_rows: DataFrame) -> None:
        """Build a new raw table and history beside the current ones, then switch to them.

        A failed rebuild leaves the current ones in use.  Nothing is moved or
        removed: the previous layers stay in their folder for recovery.
        """
        folder = f"reload-{uuid.uuid4().hex[:12]}"
        raw_rows.select(*RAW_COLUMNS).write.partitionBy(SOURCE_FILE).parquet(f"{self.location}/{folder}/raw")
        history_rows.select("file_path", "loaded_at", "status").write.parquet(f"{self.location}/{folder}/load_history")
        pointer.switch(self.spark, self.location, {"store": folder})
        for name in self._views:
            self.expose(name)
