"""A folder of Parquet tables as the pipeline's inputs.

The folder holds the trip rows as they sit in the landing zone -- one table
per file layout, each row carrying the landing key of its file in
``file_path`` -- plus the lookups, the landing listing, the load history, the
publisher's release catalogue and the scheduled runs.  ``TableFolder`` reads
them lazily and derives the pipeline's relations from them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.joins import lookup_side
from tripmart.settings import FILE_LIST_MAX_ROWS
from tripmart.sources.layouts import FILE_PATH, attach_lineage, conform_schema, conformed_columns_sql, lineage_columns_sql

# Trip tables of the folder, one per file layout: the older 2024 layout and the current one.
TRIP_LAYOUT_TABLES = ("trip_records_v1", "trip_records")


class TableFolder:
    """Lazy access to the tables of one folder (``<root>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """The table ``name``, read once per folder object.

        Every relation derived from one ``TableFolder`` therefore sees the same
        file listing, and the listing and schema are resolved once.
        """
        if name not in self._tables:
            self._tables[name] = self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return self._tables[name]

    # -- landing zone -----------------------------------------------------
    def trip_layouts(self) -> list[DataFrame]:
        """Source rows, one DataFrame per file layout, each with ``file_path``."""
        return [self.table(name) for name in TRIP_LAYOUT_TABLES]

    def landing_listing(self) -> DataFrame:
        """Objects of the landing zone: path, length, modified."""
        return self.table("landing_objects").select("path", "length", F.col("modified").cast("timestamp_ntz").alias("modified"))

    def load_history(self) -> DataFrame:
        return self.table("load_history").select(
            "file_path", F.col("loaded_at").cast("timestamp_ntz").alias("loaded_at"), "status"
        )

    def rows_of_files(self, files: DataFrame | None = None, known_rows: int | None = None) -> list[DataFrame]:
        """Source rows of the files listed in ``files`` (a ``path`` column).

        A left-semi join keeps the rows of the named files without
        duplicating them; ``None`` means every file.  The file list is
        broadcast after a size check, so trip rows are never shuffled to
        select files.
        """
        layouts = self.trip_layouts()
        if files is None:
            return layouts
        keys = lookup_side(
            files.select(F.col("path").alias("_file_key")).distinct(), FILE_LIST_MAX_ROWS, known_rows
        )
        return [
            df.join(keys, df[FILE_PATH] == keys["_file_key"], "left_semi")
            for df in layouts
        ]

    def conformed(self, files: DataFrame | None = None) -> DataFrame:
        return conform_schema(self.rows_of_files(files))

    def raw(self, load_time: dt.datetime, files: DataFrame | None = None) -> DataFrame:
        """Raw rows (20 typed fields plus lineage) of the given files, or all."""
        return attach_lineage(self.conformed(files), load_time)

    def raw_columns_sql(self, load_time: dt.datetime) -> list[tuple[str, list[str]]]:
        """Per trip table, its path and the SQL of its raw columns, for views kept as text."""
        lineage = lineage_columns_sql(load_time)
        columns = [conformed_columns_sql(self.table(name).schema, keep=()) for name in TRIP_LAYOUT_TABLES]
        return [(f"{self.root}/{name}.parquet", own + lineage) for name, own in zip(TRIP_LAYOUT_TABLES, columns, strict=True)]

    # -- lookups and calendars ---------------------------------------------
    def zone_lookup(self) -> DataFrame:
        return self.table("zone_lookup")

    def vendor_lookup(self) -> DataFrame:
        return self.table("vendor_lookup")

    def source_releases(self) -> DataFrame:
        return self.table("source_releases").select(
            "release_id",
            "year",
            "month",
            "file_name",
            "url",
            F.col("published_at").cast("timestamp_ntz").alias("published_at"),
            "size_bytes",
        )

    def release_trips(self) -> DataFrame:
        """The trips in the publisher's files, each with its ``release_id``."""
        return self.table("release_trips")

    def scheduled_runs(self) -> DataFrame:
        return self.table("scheduled_runs").select(
            "run_id", "run_date", "trigger", F.col("requested_at").cast("timestamp_ntz").alias("requested_at")
        )
