"""The zone and vendor lookups, loaded with their declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import VENDOR_SEED_SCHEMA, ZONE_SEED_SCHEMA


def read_seed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a quoted CSV seed with a header and declared types.

    ``FAILFAST`` makes a row that does not fit the types fail the load.  Only
    empty fields are NULL: texts such as 'N/A' and 'Unknown' stay text.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .schema(schema)
        .csv(path)
    )


def typed_seed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast a lookup to its declared types by column name, ignoring case.

    Casts follow ANSI rules, so a value that does not fit fails the job; a
    missing column fails immediately.
    """
    index = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in index]
    if missing:
        raise ValueError(f"lookup lacks declared columns: {missing}")
    return df.select(*[F.col(index[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def zone_seed(df: DataFrame) -> DataFrame:
    return typed_seed(df, ZONE_SEED_SCHEMA)


def vendor_seed(df: DataFrame) -> DataFrame:
    return typed_seed(df, VENDOR_SEED_SCHEMA)
