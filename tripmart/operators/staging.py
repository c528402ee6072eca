"""Staging and the validity split.

Staging renames the raw fields, keeps the lineage and adds the file's month
bounds; it drops nothing.  The split evaluates the plausibility rule on read,
so valid and quarantined trips follow the as-of date they are given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.files import file_end_date_sql, file_start_date_sql
from tripmart.functions.validity import trip_validity
from tripmart.schemas import SOURCE_FILE, STAGING_RENAMES
from tripmart.settings import DATASET


def staged_columns_sql(dataset: str = DATASET) -> list[str]:
    """SQL of the 24 staged columns over a raw row."""
    renamed = [f"`{src}` AS `{dst}`" for src, dst in STAGING_RENAMES]
    bounds = [
        f"{file_start_date_sql(SOURCE_FILE, dataset)} AS file_start_date",
        f"{file_end_date_sql(SOURCE_FILE, dataset)} AS file_end_date",
    ]
    return renamed + bounds


def stage_trips(raw: DataFrame, dataset: str = DATASET) -> DataFrame:
    """24 staged columns: 22 renamed raw columns plus the file's month bounds."""
    return raw.selectExpr(*staged_columns_sql(dataset))


def with_validity(staged: DataFrame, as_of: dt.date, name: str = "is_valid") -> DataFrame:
    """Staged trips with their three-valued validity as a column."""
    return staged.withColumn(name, trip_validity(as_of))


def trip_validity_report(staged: DataFrame, as_of: dt.date) -> DataFrame:
    """Per staged trip: source file, pickup, dropoff and the three-valued rule."""
    return staged.select(
        "source_file", "pickup_datetime", "dropoff_datetime", trip_validity(as_of).alias("is_valid")
    )


def valid_trips(staged: DataFrame, as_of: dt.date) -> DataFrame:
    """Staged trips the rule accepts (a NULL result is not accepted)."""
    return staged.filter(trip_validity(as_of))


def quarantined_trips(staged: DataFrame, as_of: dt.date) -> DataFrame:
    """Staged trips the whole rule rejects, kept for audit."""
    return staged.filter(~trip_validity(as_of))
