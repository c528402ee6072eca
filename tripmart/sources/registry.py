"""The layouts of landing files, remembered from load to load.

A file's layout is told by a fingerprint of its Parquet footer.  Footers are read
once: the registry keeps each with the file's length and modification time, so a
file rewritten in landing is inspected anew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources import storage

FOOTERS_PER_TASK = 50
REGISTRY_SCHEMA = "path string, length bigint, modified timestamp_ntz, fingerprint string"


def _fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fingerprint of each Parquet file, read from its footer only."""
    import pyarrow.parquet as pq

    for batch in batches:
        prints = []
        for uri in batch["uri"]:
            fs, path = storage.arrow_path(uri)
            prints.append("|".join(f"{f.name.lower()}:{f.type}" for f in pq.read_schema(path, filesystem=fs)))
        yield batch[["path", "length", "modified"]].assign(fingerprint=prints)


def read_footers(files: DataFrame, count: int) -> DataFrame:
    """Fingerprints of ``count`` files (path, length, modified, uri), a few footers a task."""
    dealt = files.repartition(max(1, math.ceil(count / FOOTERS_PER_TASK)))
    return dealt.mapInPandas(_fingerprints, REGISTRY_SCHEMA)


class LayoutRegistry:
    """Known layouts under one folder, kept beside a raw store's load history."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def known(self) -> DataFrame:
        if not storage.exists(self.spark, self.location):
            return self.spark.createDataFrame([], REGISTRY_SCHEMA)
        return self.spark.read.schema(REGISTRY_SCHEMA).parquet(self.location)

    def layouts(self, files: DataFrame) -> DataFrame:
        """Path and fingerprint of ``files`` (path, length, modified, uri), inspecting only those not yet known."""
        keys = ["path", "length", "modified"]
        unknown = files.join(self.known(), keys, "left_anti")
        count = unknown.count()
        if count:
            read_footers(unknown, count).write.mode("append").parquet(self.location)
        return files.join(self.known(), keys).select("path", "fingerprint").distinct()
