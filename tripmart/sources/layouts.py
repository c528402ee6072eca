"""Reconcile drifting trip file layouts into the fixed raw schema.

Trip files drift: codes are INT64 in some files and DOUBLE in others, ids are
INT32 or INT64, timestamps are zone-less timestamps or plain epoch
microseconds, the airport fee changes its spelling and a congestion fee
appears in 2025.  Spark cannot read such files in one scan, so files are read
in groups that share a layout (one DataFrame per group) and each group is
conformed by name before the groups are unioned.  The plan grows with the
number of distinct layouts, not with the number of files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions.files import strip_root_sql
from tripmart.functions.timefields import NTZ_EPOCH_SQL
from tripmart.schemas import (
    INGESTED_AT,
    RAW_FIELD_NAMES,
    RAW_FIELDS,
    SOURCE_FILE,
    TIMESTAMP_FIELDS,
)
from tripmart.settings import LANDING_ROOT_PREFIX

FILE_PATH = "file_path"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _field_index(schema: T.StructType) -> dict[str, T.StructField]:
    """Fields by lower-case name; the first spelling wins."""
    index: dict[str, T.StructField] = {}
    for field in schema.fields:
        index.setdefault(field.name.lower(), field)
    return index


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _conform_field_sql(index: dict[str, T.StructField], name: str, target: T.DataType) -> str:
    """SQL for one raw field of a layout, cast to its raw type.

    Expressions are built as SQL text and handed to ``selectExpr`` in one
    call, which keeps plan construction cheap on the driver.
    """
    out = _quoted(name)
    type_sql = target.simpleString()
    source = index.get(name.lower())
    if source is None:
        return f"CAST(NULL AS {type_sql}) AS {out}"
    column = _quoted(source.name)
    if name in TIMESTAMP_FIELDS and isinstance(source.dataType, _INTEGRAL):
        # Integer timestamps are epoch microseconds, added to a zone-less epoch.
        return f"timestampadd(MICROSECOND, CAST({column} AS BIGINT), {NTZ_EPOCH_SQL}) AS {out}"
    if isinstance(source.dataType, T.TimestampType) and isinstance(target, T.TimestampNTZType):
        # A zone-adjusted instant keeps its UTC wall clock, in every session zone.
        return f"timestampadd(MICROSECOND, unix_micros({column}), {NTZ_EPOCH_SQL}) AS {out}"
    if isinstance(source.dataType, T.StringType) and not isinstance(target, T.StringType):
        # Text in a typed field must parse; a value that does not fails the
        # job whatever the session's ANSI setting.
        parsed = f"try_cast({column} AS {type_sql})"
        message = f"concat('uncastable value in {name}: ', {column})"
        return f"CASE WHEN {column} IS NOT NULL AND {parsed} IS NULL THEN raise_error({message}) ELSE {parsed} END AS {out}"
    if source.dataType == target:
        return f"{column} AS {out}"
    return f"CAST({column} AS {type_sql}) AS {out}"


def conform_layout(df: DataFrame, keep: tuple[str, ...] = (FILE_PATH,)) -> DataFrame:
    """Pick the 20 raw fields of one layout by name, ignoring case, and cast them.

    Absent fields become NULL and fields outside the 20 are dropped; the
    columns named in ``keep`` pass through.  Casts follow the session's ANSI
    setting, so an uncastable value fails the job instead of becoming NULL.
    """
    return df.selectExpr(*conformed_columns_sql(df.schema, keep))


def conformed_columns_sql(schema: T.StructType, keep: tuple[str, ...] = (FILE_PATH,)) -> list[str]:
    """SQL of the columns that :func:`conform_layout` selects from rows of the given schema."""
    index = _field_index(schema)
    expressions = [_conform_field_sql(index, name, dtype) for name, dtype in RAW_FIELDS]
    for name in keep:
        field = index.get(name.lower())
        source = _quoted(field.name) if field else "CAST(NULL AS STRING)"
        expressions.append(f"{source} AS {_quoted(name)}")
    return expressions


def conform_schema(layouts: list[DataFrame], keep: tuple[str, ...] = (FILE_PATH,)) -> DataFrame:
    """Conform every layout and union them into one relation of raw rows."""
    if not layouts:
        raise ValueError("conform_schema needs at least one layout")
    conformed = [conform_layout(df, keep) for df in layouts]
    result = conformed[0]
    for df in conformed[1:]:
        result = result.unionByName(df)
    return result


def scan_layouts(layouts: list[DataFrame]) -> DataFrame:
    """Rows of every layout as they are: file_path, layout (a tag) and record.

    The layouts share no typed schema, so a row's fields lie in one variant value.
    It keeps their names and types; ``variant_get(record, '$.fare_amount', 'double')``
    reads a field without parsing text.
    """
    frames = []
    for number, df in enumerate(layouts):
        fields = ", ".join(_quoted(c) for c in df.columns if c != FILE_PATH)
        frames.append(df.selectExpr(f"{_quoted(FILE_PATH)} AS file_path", f"'layout_{number}' AS layout", f"to_variant_object(struct({fields})) AS record"))
    return reduce(DataFrame.unionByName, frames)


def attach_lineage(
    conformed: DataFrame,
    load_time: dt.datetime | Column,
    root_prefix: str = LANDING_ROOT_PREFIX,
) -> DataFrame:
    """Stamp each row with its file (relative to the landing root) and the load time.

    ``_ingested_at`` is one value for every row of the load, or the given
    column (a batch time, a per-file load time).
    """
    fields = [_quoted(n) for n in RAW_FIELD_NAMES]
    if isinstance(load_time, Column):
        stamped = conformed.withColumn(INGESTED_AT, load_time.cast("timestamp_ntz"))
        return stamped.selectExpr(*fields, _quoted(INGESTED_AT), _source_file_sql(root_prefix))
    return conformed.selectExpr(*fields, *lineage_columns_sql(load_time, root_prefix))


def _source_file_sql(root_prefix: str) -> str:
    return f"{strip_root_sql(_quoted(FILE_PATH), root_prefix)} AS {_quoted(SOURCE_FILE)}"


def lineage_columns_sql(load_time: dt.datetime, root_prefix: str = LANDING_ROOT_PREFIX) -> list[str]:
    """SQL of the load time and the source file of a conformed row."""
    return [f"TIMESTAMP_NTZ '{load_time.isoformat(sep=' ')}' AS {_quoted(INGESTED_AT)}", _source_file_sql(root_prefix)]


def describe_layout(schema: T.StructType) -> dict[str, object]:
    """Physical layout of a trip file, as the few facts that make layouts differ."""
    index = _field_index(schema)

    def type_name(field_name: str) -> str | None:
        field = index.get(field_name.lower())
        return field.dataType.simpleString() if field else None

    pickup = type_name("tpep_pickup_datetime")
    fee = index.get("airport_fee")
    return {
        "timestamp_type": "bigint" if pickup in ("int", "bigint") else pickup,
        "code_type": type_name("payment_type"),
        "id_type": type_name("VendorID"),
        "airport_fee_name": fee.name if fee else None,
        "has_cbd_fee": "cbd_congestion_fee" in index,
    }


def layout_report(layouts: list[DataFrame], path_column: str = FILE_PATH) -> DataFrame:
    """One row per distinct file of each layout with that layout's description."""
    frames = []
    for df in layouts:
        info = describe_layout(df.schema)
        frames.append(
            df.select(F.col(path_column).alias("file_path"))
            .distinct()
            .select(
                "file_path",
                F.lit(info["timestamp_type"]).cast("string").alias("timestamp_type"),
                F.lit(info["code_type"]).cast("string").alias("code_type"),
                F.lit(info["id_type"]).cast("string").alias("id_type"),
                F.lit(info["airport_fee_name"]).cast("string").alias("airport_fee_name"),
                F.lit(info["has_cbd_fee"]).cast("boolean").alias("has_cbd_fee"),
            )
        )
    result = frames[0]
    for df in frames[1:]:
        result = result.unionByName(df)
    return result
