"""The history of revenue figures against full rebuilds at every moment."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tripmart.operators.dimensions import dim_zones
from tripmart.operators.fact import fact_trips
from tripmart.operators.marts import revenue_by_borough_hour
from tripmart.operators.staging import stage_trips, valid_trips
from tripmart.plans import figures
from tripmart.settings import PINNED_LOAD_TIME
from tripmart.sources import pointer
from tripmart.sources.catalog import TableFolder
from tripmart.sources.layouts import attach_lineage, conform_schema


def _rows(df):
    return sorted(df.collect(), key=str)


def _rebuilt(tables, trips, releases, moment):
    """The revenue mart over the latest release of each month at a moment."""
    latest = {}
    for r in sorted((r for r in releases if r["published_at"] and r["published_at"] <= moment), key=lambda r: (r["published_at"], r["release_id"])):
        latest[r["year"], r["month"]] = r["release_id"]
    raw = attach_lineage(conform_schema([trips.filter(F.col("release_id").isin(list(latest.values())))]), PINNED_LOAD_TIME)
    return _rows(revenue_by_borough_hour(fact_trips(valid_trips(stage_trips(raw), moment.date()), dim_zones(tables.zone_lookup()))))


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
def test_figures_of_a_moment_equal_a_rebuild(spark, data_root, scratch, table_set):
    tables = TableFolder(spark, os.path.join(data_root, table_set))
    trips, releases = tables.release_trips(), tables.source_releases().collect()
    history = figures.take_in_releases(spark, tables.source_releases(), trips, tables.zone_lookup(), f"{scratch}/warehouse").cache()
    moments = sorted({r["published_at"] for r in releases if r["published_at"]})
    assert history.count() > 0
    for moment in [*moments[::12], *moments[-2:]]:
        standing = history.filter((F.col("valid_from") <= F.lit(moment.isoformat()).cast("timestamp_ntz")) & (
            F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment.isoformat()).cast("timestamp_ntz"))))
        assert _rows(standing.select("pu_borough", "pickup_hour", "trip_count", "total_revenue")) == _rebuilt(tables, trips, releases, moment)


def test_releases_taken_in_one_by_one_give_the_same_history(spark, data_root, scratch):
    tables = TableFolder(spark, os.path.join(data_root, "odd"))
    releases, trips, zones = tables.source_releases(), tables.release_trips(), tables.zone_lookup()
    at_once = figures.take_in_releases(spark, releases, trips, zones, f"{scratch}/once")
    middle = F.lit("2024-09-01").cast("timestamp_ntz")
    late_first = [releases.filter(F.col("published_at") >= middle), releases, releases]
    for known in late_first:
        in_parts = figures.take_in_releases(spark, known, trips, zones, f"{scratch}/parts")
    assert _rows(in_parts) == _rows(at_once)
    assert len(pointer.history(spark, f"{scratch}/parts")) == 2  # the repeated run stored nothing
    fields = sorted(c for c in trips.columns if c != "release_id")
    one, other = (figures.held_trips(spark, f"{scratch}/{name}").select(fields) for name in ("once", "parts"))
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_no_published_release_gives_no_history(spark, data_root, scratch):
    tables = TableFolder(spark, os.path.join(data_root, "odd"))
    none = tables.source_releases().limit(0)
    assert figures.take_in_releases(spark, none, tables.release_trips(), tables.zone_lookup(), f"{scratch}/none").isEmpty()
    assert figures.held_trips(spark, f"{scratch}/none") is None
