"""Jobs of the streaming queries.  Each streams the folder's tables through
a checkpointed query until everything available is processed, then returns
the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.settings import new_work_dir, run_as_of
from tripmart.sources.catalog import TableFolder
from tripmart.sources.loader import TableLanding
from tripmart.sources.raw_store import RawStore
from tripmart.streaming import marts as live
from tripmart.streaming.load import stream_load
from tripmart.streaming.sources import stream_listing_table, stream_staged_trips


def stream_load_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landing listing and load each new trip file once; return the loaded rows."""
    tables = TableFolder(spark, tables_dir)
    location = new_work_dir(spark, "stream-load")
    store = RawStore(spark, f"{location}/store")
    store.seed_history(tables.load_history())
    stream_load(stream_listing_table(spark, tables_dir), TableLanding(tables), store, f"{location}/checkpoint")
    return store.raw()


def stream_split_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream trip rows into valid and quarantined outputs; return both with a split tag."""
    location = new_work_dir(spark, "stream-split")
    live.stream_split(stream_staged_trips(spark, tables_dir), run_as_of(spark), f"{location}/out", f"{location}/checkpoint")
    return live.read_split(spark, f"{location}/out")


def stream_revenue_by_borough_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revenue mart kept current over a stream of trip rows."""
    location = new_work_dir(spark, "stream-revenue")
    zones = TableFolder(spark, tables_dir).zone_lookup()
    live.stream_revenue(stream_staged_trips(spark, tables_dir), zones, run_as_of(spark), f"{location}/updates", f"{location}/checkpoint")
    return live.read_revenue(spark, f"{location}/updates")


def stream_vendor_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vendor mart kept current over a stream of trip rows."""
    tables = TableFolder(spark, tables_dir)
    location = new_work_dir(spark, "stream-vendor")
    live.stream_vendor_sums(stream_staged_trips(spark, tables_dir), tables.zone_lookup(), run_as_of(spark), f"{location}/updates", f"{location}/checkpoint")
    return live.read_vendor_performance(spark, f"{location}/updates", tables.vendor_lookup())


def stream_layer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running staged, valid and quarantined counts over a stream of trip rows."""
    location = new_work_dir(spark, "stream-counts")
    live.stream_layer_counts(stream_staged_trips(spark, tables_dir), run_as_of(spark), f"{location}/updates", f"{location}/checkpoint")
    return live.read_layer_counts(spark, f"{location}/updates")


def stream_hourly_pickups_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly pickups per borough over a stream of trip rows; windows behind the watermark are marked closed."""
    location = new_work_dir(spark, "stream-hourly")
    zones = TableFolder(spark, tables_dir).zone_lookup()
    live.stream_hourly_pickups(stream_staged_trips(spark, tables_dir), zones, run_as_of(spark), f"{location}/updates", f"{location}/checkpoint")
    return live.read_hourly_pickups(spark, f"{location}/updates")
