"""Incremental, repeatable loads from the landing zone into the raw table.

A landing source offers a listing and the source rows of named files, one
DataFrame per file layout.  Two sources are provided:

* :class:`FolderLanding` -- a real landing folder; files are grouped by their
  Parquet footer schema (read once per file, inside tasks) and each group is read in one
  scan, with the file key taken from ``_metadata.file_path``;
* :class:`TableLanding` -- a folder of tables where each trip table is one
  layout and each row names its file in ``file_path``.

:func:`load_incremental` appends the rows of listed files that the load
history has not seen, writes them through the raw store's partition-per-file
writer and then records them in the history.  Any uncastable value fails the
write and leaves raw and history unchanged; a rerun takes exactly the files
still missing.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.joins import lookup_side
from tripmart.schemas import LOADED, SOURCE_FILE
from tripmart.settings import FILE_LIST_MAX_ROWS, LANDING_ROOT_PREFIX
from tripmart.sources import storage
from tripmart.sources.catalog import TableFolder
from tripmart.sources.landing import due_files, list_folder, list_landing
from tripmart.sources.layouts import FILE_PATH, attach_lineage, conform_schema
from tripmart.sources.raw_store import RawStore
from tripmart.sources.registry import LayoutRegistry, read_footers


class LandingSource(Protocol):
    spark: SparkSession

    def listing(self) -> DataFrame: ...

    def layouts(
        self, files: DataFrame | None = None, known_rows: int | None = None, registry: LayoutRegistry | None = None
    ) -> list[DataFrame]: ...


class TableLanding:
    """Landing zone given as tables: a listing table and one trip table per layout."""

    def __init__(self, tables: TableFolder):
        self.tables = tables
        self.spark = tables.spark

    def listing(self) -> DataFrame:
        return self.tables.landing_listing()

    def layouts(
        self, files: DataFrame | None = None, known_rows: int | None = None, registry: LayoutRegistry | None = None
    ) -> list[DataFrame]:
        return self.tables.rows_of_files(files, known_rows)


class FolderLanding:
    """A real landing folder of Parquet trip files."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root_uri = storage.qualify(spark, root).rstrip("/")

    def listing(self) -> DataFrame:
        return list_folder(self.spark, self.root_uri)

    def _uri(self, path: F.Column) -> F.Column:
        return F.concat(F.lit(self.root_uri + "/"), path)

    def layouts(
        self, files: DataFrame | None = None, known_rows: int | None = None, registry: LayoutRegistry | None = None
    ) -> list[DataFrame]:
        """One DataFrame per distinct footer schema among ``files`` (all trip files if None).

        With a registry, only the footers of files it does not know are read.
        """
        listed = list_landing(self.listing())
        if files is not None:
            listed = listed.join(lookup_side(files.select("path").distinct(), FILE_LIST_MAX_ROWS, known_rows), "path", "left_semi")
        keyed = listed.withColumn("uri", self._uri(F.col("path")))
        if registry is not None:
            prints = registry.layouts(keyed)
        else:
            prints = read_footers(keyed, known_rows if known_rows is not None else keyed.count())
        # File keys are metadata the driver needs to name the files it reads,
        # as Spark's own file index does; rows never come back.
        groups: dict[str, list[str]] = {}
        for row in prints.collect():
            groups.setdefault(row["fingerprint"], []).append(row["path"])
        root_path = self.root_uri.split(":", 1)[1].lstrip("/") + "/"
        layouts = []
        for fingerprint in sorted(groups):
            paths = sorted(groups[fingerprint])
            df = self.spark.read.parquet(*[f"{self.root_uri}/{p}" for p in paths])
            location = F.col("_metadata.file_path")
            relative = F.expr(
                f"substring(_metadata.file_path, instr(_metadata.file_path, '{root_path}') + {len(root_path)})"
            )
            layouts.append(df.withColumn(FILE_PATH, F.when(location.isNotNull(), relative)))
        return layouts


@dataclass
class LoadResult:
    files: list[str]
    rows: DataFrame
    row_count: int = 0

    def source_files(self) -> DataFrame:
        """The loaded files as raw rows name them (``source_file``)."""
        names = [(path.removeprefix(LANDING_ROOT_PREFIX),) for path in self.files]
        return self.rows.sparkSession.createDataFrame(names, "source_file string")


def _files_frame(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in paths], "path string")


def rows_of_store_files(store: RawStore, paths: list[str]) -> DataFrame:
    """Raw rows of the given landing files as stored now.

    The names stand in the plan as constants, so only these files' partitions are scanned.
    """
    return store.raw().filter(F.col(SOURCE_FILE).isin([path.removeprefix(LANDING_ROOT_PREFIX) for path in paths]))


def load_incremental(landing: LandingSource, store: RawStore, load_time: dt.datetime) -> LoadResult:
    """Append the rows of listed files with no successful load; record them.

    The due file keys are collected on the driver -- they are file names, as
    in Spark's own file index -- and drive both the partition overwrite and
    the history.  Rows never pass through the driver.
    """
    spark = landing.spark
    due = due_files(landing.listing(), store.history())
    paths = sorted(r["path"] for r in due.collect())
    if not paths:
        return LoadResult([], spark.createDataFrame([], store.raw().schema))
    files = _files_frame(spark, paths)
    rows = attach_lineage(conform_schema(landing.layouts(files, len(paths), store.layouts)), load_time)
    written = store.write_files(rows)
    store.record(files, load_time, LOADED)
    return LoadResult(paths, rows_of_store_files(store, paths), written)


def reload_all(landing: LandingSource, store: RawStore, load_time: dt.datetime) -> DataFrame:
    """Discard raw and its history and replay every listed trip file.

    The new raw table and history are built beside the current ones and
    swapped in only when complete.
    """
    spark = landing.spark
    files = list_landing(landing.listing()).select("path").distinct()
    paths = sorted(r["path"] for r in files.collect())
    frame = _files_frame(spark, paths)
    rows = attach_lineage(conform_schema(landing.layouts(frame, len(paths), store.layouts)), load_time)
    history = frame.select(
        F.col("path").alias("file_path"),
        F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz").alias("loaded_at"),
        F.lit(LOADED).alias("status"),
    )
    store.replace_with(rows, history)
    return store.raw()


def reload_files(landing: LandingSource, store: RawStore, paths: list[str], load_time: dt.datetime) -> DataFrame:
    """Replace the raw rows of the named (and still listed) files only.

    Dynamic partition overwrite rewrites exactly those files' partitions, also
    of files that no longer hold any rows.
    History gains one ``LOADED`` row per reloaded file.  Returns the reloaded files' rows.
    """
    spark = landing.spark
    named = _files_frame(spark, sorted(set(paths)))
    listed = list_landing(landing.listing()).select("path")
    files = named.join(listed, "path", "left_semi")
    keep = sorted(r["path"] for r in files.collect())
    if not keep:
        return spark.createDataFrame([], store.raw().schema)
    frame = _files_frame(spark, keep)
    rows = attach_lineage(conform_schema(landing.layouts(frame, len(keep), store.layouts)), load_time)
    store.write_files(rows, replaced=[path.removeprefix(LANDING_ROOT_PREFIX) for path in keep])
    store.record(frame, load_time, LOADED)
    return rows_of_store_files(store, keep)


def history_rows(landing: LandingSource, history: DataFrame) -> DataFrame:
    """Raw rows of every listed file with a successful load, stamped with its latest load time.

    These are the rows a raw table kept according to its load history.
    """
    loads = (
        history.filter(F.col("status") == LOADED)
        .groupBy("file_path")
        .agg(F.max("loaded_at").alias("_loaded_at"))
    )
    listed = list_landing(landing.listing()).select("path")
    files = lookup_side(
        listed.join(loads, listed["path"] == loads["file_path"], "inner").select("path", "_loaded_at"),
        FILE_LIST_MAX_ROWS,
    )
    conformed = conform_schema(landing.layouts(files.select("path")))
    stamped = conformed.join(files, conformed[FILE_PATH] == files["path"], "inner")
    return attach_lineage(stamped.drop("path"), F.col("_loaded_at"))


def restore_from_history(landing: LandingSource, store: RawStore, history: DataFrame) -> None:
    """Rebuild the raw table a load history describes, and adopt that history.

    Used to recover a lost raw table, or to start a store from an existing
    history.
    """
    store.write_files(history_rows(landing, history))
    store.seed_history(history)
