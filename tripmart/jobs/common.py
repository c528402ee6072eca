"""Shared inputs of the jobs: staged trips, the split and the fact.

Each helper takes the folder path and, optionally, a ``TableFolder`` already
opened on it, so that the relations of one job share one read of each table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.dimensions import dim_vendors, dim_zones
from tripmart.operators.fact import fact_trips, trips_with_vendor
from tripmart.operators.staging import quarantined_trips, stage_trips, valid_trips
from tripmart.settings import run_as_of, run_load_time
from tripmart.sources.catalog import TableFolder


def folder(spark: SparkSession, tables_dir: str, tables: TableFolder | None = None) -> TableFolder:
    return tables if tables is not None else TableFolder(spark, tables_dir)


def staged(spark: SparkSession, tables_dir: str, tables: TableFolder | None = None) -> DataFrame:
    """Every trip row of the folder, conformed, stamped and staged."""
    return stage_trips(folder(spark, tables_dir, tables).raw(run_load_time(spark)))


def valid(spark: SparkSession, tables_dir: str, tables: TableFolder | None = None) -> DataFrame:
    return valid_trips(staged(spark, tables_dir, tables), run_as_of(spark))


def quarantined(spark: SparkSession, tables_dir: str, tables: TableFolder | None = None) -> DataFrame:
    return quarantined_trips(staged(spark, tables_dir, tables), run_as_of(spark))


def zones(spark: SparkSession, tables_dir: str, tables: TableFolder | None = None) -> DataFrame:
    return dim_zones(folder(spark, tables_dir, tables).zone_lookup())


def vendors(spark: SparkSession, tables_dir: str, tables: TableFolder | None = None) -> DataFrame:
    return dim_vendors(folder(spark, tables_dir, tables).vendor_lookup())


def fact(spark: SparkSession, tables_dir: str, tables: TableFolder | None = None) -> DataFrame:
    tables = folder(spark, tables_dir, tables)
    return fact_trips(valid(spark, tables_dir, tables), zones(spark, tables_dir, tables))


def fact_with_vendor(spark: SparkSession, tables_dir: str, tables: TableFolder | None = None) -> DataFrame:
    tables = folder(spark, tables_dir, tables)
    return trips_with_vendor(fact(spark, tables_dir, tables), vendors(spark, tables_dir, tables))
