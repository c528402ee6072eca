"""Builds of the published models that touch only what changed.

A build is the union of what single source files contribute.  The fact is stored
in pieces: each build writes the trips of files that are new or were loaded again
as one more piece, and the older pieces leave these files out.  A later as-of date
lets in trips that lay too far ahead; those are found by their pickup time, which
Parquet prunes on, and join the new piece.  Counts, revenue sums and vendor sums are
kept per file, so data tests and marts follow from small tables.

The result equals a build from nothing.  One is made where there is no build yet,
the zones changed, the as-of date moved back, or the pieces have become many.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.timefields import validity_horizon
from tripmart.operators.dimensions import dim_vendors, dim_zones
from tripmart.operators.fact import fact_trips
from tripmart.operators.joins import lookup_side
from tripmart.operators.marts import (
    merge_revenue_partials, merge_vendor_partials, revenue_from_partials, revenue_partials, vendor_from_partials, vendor_partials,
)
from tripmart.operators.staging import quarantined_trips, stage_trips, valid_trips
from tripmart.plans.publish import at_once, read_version, relative_folder, switch_tables, write_version
from tripmart.schemas import REQUIRED_STAGING_COLUMNS, REQUIRED_VALID_COLUMNS, SOURCE_FILE
from tripmart.settings import FILE_LIST_MAX_ROWS
from tripmart.sources import pointer, storage

TABLES = ["dim_zones", "dim_vendors", "fact", "revenue_by_borough_hour", "vendor_performance"]
COVERED = "build_files"  # the files behind the build, as they were loaded, and its as-of date
COUNTS, REVENUE, VENDORS = "file_counts", "file_revenue", "file_vendors"

# Beyond this many pieces, or files that older pieces leave out, the fact is written anew.
MAX_PIECES = 12
MAX_REPLACED = 1_000


@dataclass
class Build:
    """Row counts of all relations, failures of the data tests, and whether the tables were published."""

    rows: dict[str, int]
    failures: dict[str, int]
    published: bool


def file_counts(staging: DataFrame, valid: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Rows and required but missing values of the three relations as they are, per source file."""
    layers = {"staging": (staging, REQUIRED_STAGING_COLUMNS), "valid": (valid, REQUIRED_VALID_COLUMNS), "quarantined": (quarantined, [])}
    columns = [f"{name}_{c}" for name, (_, required) in layers.items() for c in ("rows", *required)]
    parts = []
    for name, (df, required) in layers.items():
        own = {f"{name}_rows": F.lit(1)} | {f"{name}_{c}": F.col(c).isNull().cast("int") for c in required}
        parts.append(df.select("source_file", *[own.get(c, F.lit(0)).alias(c) for c in columns]))
    return parts[0].union(parts[1]).union(parts[2]).groupBy("source_file").agg(*[F.sum(c).alias(c) for c in columns])


def _changes(before: DataFrame, files: DataFrame) -> tuple[list[str], list[str]]:
    """Files that are new or were loaded again, and all files whose earlier rows no longer count.

    The names are collected, as Spark's own file index does with those of the files it reads.
    """
    old, new = before.select("source_file", F.col("load").alias("old")), files.select("source_file", F.col("load").alias("new"))
    rows = old.join(new, "source_file", "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).collect()
    return sorted(r["source_file"] for r in rows if r["new"] is not None), sorted(r["source_file"] for r in rows if r["old"] is not None)


def _same_rows(one: DataFrame, other: DataFrame) -> bool:
    both = one.withColumn("_times", F.lit(1)).unionByName(other.withColumn("_times", F.lit(-1)))
    return both.groupBy(*one.columns).agg(F.sum("_times").alias("_times")).filter("_times <> 0").isEmpty()


def build_incrementally(
    spark: SparkSession,
    raw: DataFrame,
    files: DataFrame,
    zone_lookup: DataFrame,
    vendor_lookup: DataFrame,
    as_of: dt.date,
    warehouse: str,
    table_prefix: str = "",
    gated: bool = True,
    since: dt.datetime | None = None,
) -> Build:
    """Bring the published tables up to date with the raw rows, as of a date.

    ``files`` names every file of ``raw`` (source_file) with a text that changes
    when the file is loaded again (load).  All five tables switch together; with
    ``gated`` only when every data test passes.
    """
    state = pointer.current(spark, warehouse)
    stored = {name: read_version(spark, warehouse, state[name]) for name in (COVERED, COUNTS, REVENUE, VENDORS, "dim_zones") if name in state}
    last = stored[COVERED].select(F.max("as_of")).first()[0] if stored else None
    zones, pieces = dim_zones(zone_lookup), state.get("fact", [])
    replaced_before = sum(len(piece["without"]) for piece in pieces)
    anew = last is None or as_of < last or len(pieces) >= MAX_PIECES or replaced_before > MAX_REPLACED or not _same_rows(zones, stored["dim_zones"])

    if anew:
        pieces, replaced, staging, moved = [], [], stage_trips(raw), None
    else:
        changed, replaced = _changes(stored[COVERED], files)
        staging = stage_trips(raw.filter(F.col(SOURCE_FILE).isin(changed)))
        ahead = F.col("tpep_pickup_datetime")
        ahead = (ahead >= validity_horizon(last)) & (ahead < validity_horizon(as_of))
        moved = stage_trips(raw.filter(ahead & ~F.col(SOURCE_FILE).isin(changed))) if as_of > last else None

    valid, quarantined = valid_trips(staging, as_of), quarantined_trips(staging, as_of)
    counts, entering = file_counts(staging, valid, quarantined), valid
    if moved is not None:  # these rows were counted before, all of them in quarantine
        entering = valid.unionByName(valid_trips(moved, as_of))
        own = file_counts(moved, valid_trips(moved, as_of), quarantined_trips(moved, as_of))
        known = {"quarantined_rows": F.col("quarantined_rows") - F.col("staging_rows")}
        known |= {c: F.lit(0).cast("long").alias(c) for c in own.columns if c.startswith("staging_")}
        counts = counts.unionByName(own.select(*[known.get(c, F.col(c)).alias(c) for c in own.columns]))

    written = []

    def write(**tables: DataFrame) -> dict[str, str]:
        """Write tables side by side; returns their folders by name."""
        paths = at_once(spark, *[partial(write_version, df, warehouse, name) for name, df in tables.items()])
        written.extend(paths)
        return {name: relative_folder(spark, warehouse, path) for name, path in zip(tables, paths, strict=True)}

    def kept(name: str, new: DataFrame) -> DataFrame:
        """The stored rows of unchanged files, and the new ones."""
        if anew:
            return new
        gone = lookup_side(spark.createDataFrame([(f,) for f in replaced], "source_file string"), FILE_LIST_MAX_ROWS, len(replaced))
        return stored[name].join(gone, "source_file", "left_anti").unionByName(new)

    pieces = [{"folder": p["folder"], "without": sorted({*p["without"], *replaced})} for p in pieces]
    covered = files.select("source_file", "load", F.lit(as_of.isoformat()).cast("date").alias("as_of"))
    versions = write(**{
        "fact": fact_trips(entering, zones), COVERED: covered, COUNTS: kept(COUNTS, counts), "dim_zones": zones, "dim_vendors": dim_vendors(vendor_lookup),
    })
    piece = read_version(spark, warehouse, versions["fact"])
    versions["fact"] = [*pieces, {"folder": versions["fact"], "without": []}]
    versions |= write(**{
        REVENUE: kept(REVENUE, revenue_partials(piece, "source_file")), VENDORS: kept(VENDORS, vendor_partials(piece, "source_file")),
    })
    revenue = merge_revenue_partials(read_version(spark, warehouse, versions[REVENUE]))
    vendors = merge_vendor_partials(read_version(spark, warehouse, versions[VENDORS]))
    known_vendors = read_version(spark, warehouse, versions["dim_vendors"])
    versions |= write(revenue_by_borough_hour=revenue_from_partials(revenue), vendor_performance=vendor_from_partials(vendors, known_vendors))

    totals = read_version(spark, warehouse, versions[COUNTS]).drop("source_file")
    totals, trips, *sizes = at_once(
        spark,
        totals.agg(*[F.sum(c).alias(c) for c in totals.columns]).first,
        revenue.agg(F.coalesce(F.sum("trip_count"), F.lit(0))).first,
        *[read_version(spark, warehouse, versions[name]).count for name in TABLES if name != "fact"],
    )
    totals = {name: n or 0 for name, n in totals.asDict().items()}
    rows = {layer: totals.pop(f"{layer}_rows") for layer in ("staging", "valid", "quarantined")}
    failures = totals | {"partition": int(rows["staging"] != rows["valid"] + rows["quarantined"])}
    sizes = iter(sizes)
    rows |= {name: trips[0] if name == "fact" else next(sizes) for name in TABLES}
    published = not gated or not any(failures.values())
    if published:
        switch_tables(spark, warehouse, versions, table_prefix, since)
    else:
        for path in written:  # a refused build leaves nothing behind
            storage.remove_created(spark, path)
    return Build(rows, failures, published)
