"""The history of every revenue figure, as the publisher's releases came out.

A release counts from its publication and replaces its month's earlier one.  Its
trips are stored once and reduced to sums per borough and hour.  History and
current mart follow from these sums, so taking in a release reads its own trips
and no others, and a release that turns up late corrects the history after it.
All that is stored changes in one switch; a stopped or repeated run adds nothing twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.money import cents_to_dollars
from tripmart.functions.timefields import validity_horizon
from tripmart.operators.dimensions import dim_zones
from tripmart.operators.fact import fact_trips
from tripmart.operators.joins import lookup_side
from tripmart.operators.marts import REVENUE_KEYS, revenue_partials
from tripmart.operators.staging import stage_trips, valid_trips
from tripmart.plans.publish import new_version_path, read_version, relative_folder, write_version
from tripmart.settings import FILE_LIST_MAX_ROWS
from tripmart.sources import pointer, storage
from tripmart.sources.layouts import FILE_PATH, attach_lineage, conform_schema

HISTORY_SCHEMA = (
    "pu_borough string, pickup_hour int, valid_from timestamp_ntz, valid_to timestamp_ntz, trip_count bigint, total_revenue double"
)
RELEASES, SUMS, HISTORY, MART, TRIPS = "releases", "release_revenue", "revenue_history", "revenue_by_borough_hour", "trips"

# As of this day no pickup lies too far ahead; when a trip really starts to count is decided per moment.
END_OF_TIME = dt.date(9998, 12, 1)


def release_revenue(trips: DataFrame, releases: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trip count and cents per release, borough and hour.

    Trips too far ahead to count at their release's publication are kept apart by
    the day of their pickup (``ahead_day``), as a later moment may let them in.
    """
    named = trips.withColumn(FILE_PATH, F.col("release_id").cast("string"))
    staged = stage_trips(attach_lineage(conform_schema([named]), dt.datetime(1970, 1, 1)))
    published = lookup_side(releases.select("release_id", F.col("release_id").cast("string").alias("source_file"), "published_at"), FILE_LIST_MAX_ROWS)
    fact = fact_trips(valid_trips(staged, END_OF_TIME), dim_zones(zone_lookup)).join(published, "source_file")
    ahead = F.col("pickup_datetime") >= validity_horizon(F.col("published_at"))
    return revenue_partials(fact.withColumn("ahead_day", F.when(ahead, F.col("pickup_datetime").cast("date"))), "release_id", "ahead_day")


def figure_history(sums: DataFrame, releases: DataFrame) -> DataFrame:
    """Per borough and hour, every longest period over which both figures stayed the same.

    Every sum enters the figures at one moment and leaves them when its month is
    reissued; running totals of these changes are the figures.  All inputs are
    sums per release, however many trips there are.
    """
    in_order = Window.partitionBy("year", "month").orderBy("published_at", "release_id")
    held = releases.select("release_id", "published_at", F.lead("published_at").over(in_order).alias("replaced_at"))
    moments = lookup_side(releases.select("published_at").distinct().select(F.col("published_at").alias("moment")), FILE_LIST_MAX_ROWS)
    days = sums.select("ahead_day").where("ahead_day IS NOT NULL").distinct()
    let_in = days.join(moments, validity_horizon(F.col("moment")) > F.col("ahead_day")).groupBy("ahead_day").agg(F.min("moment").alias("let_in_at"))
    counted = sums.join(held, "release_id").join(let_in, "ahead_day", "left").filter("ahead_day IS NULL OR let_in_at IS NOT NULL")
    enters = F.greatest("published_at", "let_in_at")  # skips the NULL of trips that count at once
    counted = counted.withColumn("enters", enters).filter("replaced_at IS NULL OR enters < replaced_at")

    steps = F.array(F.struct(F.col("enters").alias("moment"), F.lit(1).alias("sign")), F.struct(F.col("replaced_at").alias("moment"), F.lit(-1).alias("sign")))
    figures = {"trips": F.col("trip_count"), "cents": F.coalesce("revenue_cents", F.lit(0)), "amounts": F.col("revenue_cents").isNotNull().cast("int")}
    changes = counted.select("*", F.inline(steps)).filter("moment IS NOT NULL").groupBy(*REVENUE_KEYS, "moment").agg(
        *[F.sum(F.col("sign") * value).alias(name) for name, value in figures.items()]
    )
    group = Window.partitionBy(*REVENUE_KEYS).orderBy("moment")
    totals = changes.select(*REVENUE_KEYS, "moment", *[F.sum(name).over(group).alias(name) for name in figures])
    stands = F.struct(F.col("trips"), F.when(F.col("amounts") > 0, F.col("cents")).alias("cents"))
    changed = totals.select(*REVENUE_KEYS, "moment", stands.alias("now")).withColumn("before", F.lag("now").over(group)).filter("NOT now <=> before")
    return changed.withColumn("valid_to", F.lead("moment").over(group)).filter("now.trips > 0").select(
        "pu_borough", F.col("pickup_hour").cast("int").alias("pickup_hour"), F.col("moment").alias("valid_from"), "valid_to",
        F.col("now.trips").alias("trip_count"), cents_to_dollars("now.cents").alias("total_revenue"),
    )


def take_in_releases(spark: SparkSession, releases: DataFrame, trips: DataFrame, zone_lookup: DataFrame, warehouse: str) -> DataFrame:
    """Bring trips, revenue mart and history of a warehouse folder up to date; returns the history.

    ``releases`` is the publisher's catalogue; those without a publication time
    wait.  ``trips`` carry their ``release_id``.  Boroughs are those of the zones at
    the time a release is taken in.
    """
    state = pointer.current(spark, warehouse)
    published = releases.filter("published_at IS NOT NULL").select("release_id", "year", "month", "published_at")
    new = published.join(read_version(spark, warehouse, state[RELEASES]), "release_id", "left_anti") if state else published
    new = new.collect()  # a few each month
    if not new:
        return read_version(spark, warehouse, state[HISTORY]) if state else spark.createDataFrame([], HISTORY_SCHEMA)

    added, arriving = spark.createDataFrame(new, published.schema), trips.filter(F.col("release_id").isin([r["release_id"] for r in new]))
    folder = storage.note_made(storage.qualify(spark, new_version_path(warehouse, TRIPS)))
    arriving.write.partitionBy("release_id").parquet(folder)
    arrived = spark.read.schema(arriving.schema).parquet(folder)

    def write(name: str, df: DataFrame, grows: bool = False) -> DataFrame:
        if grows and state:
            df = read_version(spark, warehouse, state[name]).unionByName(df)
        versions[name] = relative_folder(spark, warehouse, write_version(df, warehouse, name))
        return read_version(spark, warehouse, versions[name])

    versions: dict[str, str | dict[str, str]] = {}
    known = write(RELEASES, added, grows=True)
    history = write(HISTORY, figure_history(write(SUMS, release_revenue(arrived, added, zone_lookup), grows=True), known))
    write(MART, history.filter("valid_to IS NULL").select(*REVENUE_KEYS, "trip_count", "total_revenue"))

    # A reissue takes its own month's place; the other months keep their trips.
    latest = known.groupBy("year", "month").agg(F.max_by("release_id", F.struct("published_at", "release_id")).alias("release_id"))
    holders = {r["release_id"]: f"{r['year']}-{r['month']:02d}" for r in latest.collect()}
    own = {holders[r["release_id"]]: f"{relative_folder(spark, warehouse, folder)}/release_id={r['release_id']}" for r in new if r["release_id"] in holders}
    versions[TRIPS] = state.get(TRIPS, {}) | own
    pointer.switch(spark, warehouse, versions)
    return history


def held_trips(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """The trips that count now, those of each month's latest release; None before the first."""
    folders = pointer.current(spark, warehouse).get(TRIPS, {}).values()
    base = storage.qualify(spark, warehouse).rstrip("/")
    paths = [f"{base}/{folder}" for folder in folders if storage.exists(spark, f"{base}/{folder}")]  # a release can be empty
    return spark.read.parquet(*paths) if paths else None
