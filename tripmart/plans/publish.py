"""Publish relations under names.

Views are registered, not stored: reading the name re-evaluates the query over
the files stored at that moment, so later loads show up without a rebuild.
Tables are written as new versions beside the current ones; then the warehouse
folder's pointer names all new versions at once.  Readers find complete builds
only, a failed write leaves the previous build in place, and a new application
opens the tables an earlier one published with :func:`open_tables`.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.validity import trip_validity_sql
from tripmart.operators.staging import staged_columns_sql
from tripmart.sources import pointer, storage
from tripmart.sources.catalog import TableFolder
from tripmart.sources.raw_store import RawStore


def at_once(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps that do not depend on each other side by side, and return their results in order.

    Small writes and counts take mostly planning, which then overlaps.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [step.result() for step in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def publish_view(df: DataFrame, name: str = "stg_trips") -> DataFrame:
    """Register ``df`` as a temporary view, replacing any previous definition."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _text_view(spark: SparkSession, name: str, query: str) -> None:
    """Register a view kept as SQL text: its files are listed anew on every read."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_quoted(name)} AS {query}")


def publish_staging_view(store: RawStore, name: str = "stg_trips") -> DataFrame:
    """Register the staged trips of whatever the raw store holds when the view is read."""
    raw_name = f"{name}_raw"
    store.expose(raw_name)
    _text_view(store.spark, name, f"SELECT {', '.join(staged_columns_sql())} FROM {_quoted(raw_name)}")
    return store.spark.table(name)


def publish_split_views(spark: SparkSession, staging: str, valid: str, quarantined: str, as_of: dt.date) -> None:
    """Register the valid and the quarantined trips of a staging view, as of a date, under two names."""
    rule = trip_validity_sql(as_of)
    _text_view(spark, valid, f"SELECT * FROM {_quoted(staging)} WHERE {rule}")
    _text_view(spark, quarantined, f"SELECT * FROM {_quoted(staging)} WHERE NOT {rule}")


def publish_folder_view(tables: TableFolder, load_time: dt.datetime, name: str = "stg_trips") -> DataFrame:
    """Register the staged trips of a folder of trip tables, whatever files these hold when the view is read."""
    layouts = [f"SELECT {', '.join(columns)} FROM parquet.`{path}`" for path, columns in tables.raw_columns_sql(load_time)]
    _text_view(tables.spark, name, f"SELECT {', '.join(staged_columns_sql())} FROM ({' UNION ALL '.join(layouts)})")
    return tables.spark.table(name)


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def new_version_path(location: str, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{location.rstrip('/')}/{name}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, location: str, name: str) -> str:
    """Write ``df`` as a new, not yet visible version of table ``name``."""
    path = storage.note_made(storage.qualify(df.sparkSession, new_version_path(location, name)))
    df.write.mode("errorifexists").parquet(path)
    return path


def read_version(spark: SparkSession, location: str, version: str | list[dict]) -> DataFrame:
    """A stored table: one folder, or pieces of which each leaves out the files that later ones replace.

    Pieces that leave out the same files are read together.
    """
    base = storage.qualify(spark, location).rstrip("/")
    if isinstance(version, str):
        return spark.read.parquet(f"{base}/{version}")
    folders: dict[tuple[str, ...], list[str]] = {}
    for piece in version:
        folders.setdefault(tuple(piece["without"]), []).append(f"{base}/{piece['folder']}")
    pieces = [(spark.read.parquet(*paths), files) for files, paths in folders.items()]
    return reduce(DataFrame.unionByName, [df.filter(~F.col("source_file").isin(*files)) if files else df for df, files in pieces])


def point_table(spark: SparkSession, name: str, location: str, version: str | list[dict]) -> None:
    """Make ``name`` read a complete version: a catalog table, or a view where it lies in pieces."""
    if not isinstance(version, str):
        read_version(spark, location, version).createOrReplaceTempView(name)
        return
    path = f"{storage.qualify(spark, location).rstrip('/')}/{version}"
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {_quoted(name)}")
    else:
        spark.catalog.createTable(name, path=path, source="parquet")


def relative_folder(spark: SparkSession, location: str, path: str) -> str:
    return path.removeprefix(storage.qualify(spark, location).rstrip("/") + "/")


def switch_tables(
    spark: SparkSession, location: str, versions: dict[str, str | list[dict]], prefix: str = "", since: dt.datetime | None = None
) -> None:
    """Make complete versions the current tables of a warehouse folder, all at once."""
    versions = {name: relative_folder(spark, location, v) if isinstance(v, str) else v for name, v in versions.items()}
    pointer.switch(spark, location, versions, since)
    at_once(spark, *[partial(point_table, spark, prefix + name, location, version) for name, version in versions.items()])


def stored_path(spark: SparkSession, location: str, name: str) -> str | None:
    """The folder of the current version of a warehouse table, or None; the newest one if it lies in pieces."""
    version = pointer.current(spark, location).get(name)
    folder = version if version is None or isinstance(version, str) else version[-1]["folder"]
    return f"{storage.qualify(spark, location).rstrip('/')}/{folder}" if folder else None


def stored_table(spark: SparkSession, location: str, name: str) -> DataFrame | None:
    """The current version of a warehouse table, or None before the first."""
    version = pointer.current(spark, location).get(name)
    return None if version is None else read_version(spark, location, version)


def open_tables(spark: SparkSession, location: str, prefix: str = "") -> dict[str, DataFrame]:
    """Register the current tables of a warehouse folder in this session and return them."""
    state = pointer.current(spark, location)
    for name, version in state.items():
        point_table(spark, prefix + name, location, version)
    return {name: spark.table(prefix + name) for name in state}


def publish_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Store ``df`` under ``name``, replacing the previous build; return the table."""
    spark = df.sparkSession
    switch_tables(spark, location, {name: write_version(df, location, name)})
    return spark.table(name)
