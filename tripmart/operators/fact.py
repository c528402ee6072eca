"""The trip fact and its vendor enrichment.

Both are inner equi-joins against small lookups, so they run as broadcast
hash joins after a bounded size check: the trips are never shuffled and a
hot zone or vendor costs nothing extra.  Lookups too large for that are joined
by a shuffle that deals a hot zone's or vendor's trips over many tasks.  Inner joins drop trips whose id is
NULL or unknown; duplicate lookup keys would repeat trips, which the data
test on dimension keys reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import fits_broadcast, spread_join
from tripmart.schemas import FACT_COLUMNS, STAGED_COLUMNS


def fact_trips(valid: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips with pickup and dropoff borough and zone (28 columns)."""
    small = fits_broadcast(zones)
    pickup = zones.select(
        F.col("location_id").alias("_pu_key"),
        F.col("borough").alias("pu_borough"),
        F.col("zone").alias("pu_zone"),
    )
    dropoff = zones.select(
        F.col("location_id").alias("_do_key"),
        F.col("borough").alias("do_borough"),
        F.col("zone").alias("do_zone"),
    )
    if small:
        joined = valid.join(F.broadcast(pickup), valid["pu_location_id"] == pickup["_pu_key"], "inner")
        joined = joined.join(F.broadcast(dropoff), joined["do_location_id"] == dropoff["_do_key"], "inner")
    else:
        joined = spread_join(spread_join(valid, pickup, "pu_location_id", "_pu_key"), dropoff, "do_location_id", "_do_key")
    return joined.select(*STAGED_COLUMNS, "pu_borough", "pu_zone", "do_borough", "do_zone")


def trips_with_vendor(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Fact trips with their vendor's name; unknown and NULL vendors drop out."""
    side = vendors.select(F.col("vendor_id").alias("_vendor_key"), "vendor_name")
    if fits_broadcast(side):
        joined = fact.join(F.broadcast(side), fact["vendor_id"] == side["_vendor_key"], "inner")
    else:
        joined = spread_join(fact, side, "vendor_id", "_vendor_key")
    return joined.select(*FACT_COLUMNS, "vendor_name")
