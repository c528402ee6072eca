"""Deliveries that hold the same trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def overlapping_deliveries(trips: DataFrame, delivery_col: str) -> DataFrame:
    """Per pair of deliveries with a trip in common: rows of each, and the trips both hold.

    Two trips are the same when all columns but ``delivery_col`` are equal, NULLs
    and NaNs included; a trip that both hold several times counts as often as
    the one with fewer copies holds it.

    Copies are counted before the exchange.  Trips held by the same deliveries in
    the same numbers are then added up, and only those sums are compared pair by
    pair, so a trip that every delivery holds costs one list, not one per trip.
    """
    fields = [c for c in trips.columns if c != delivery_col]
    copies = trips.groupBy(*fields, F.col(delivery_col).alias("delivery")).agg(F.count(F.lit(1)).alias("copies"))
    holders = F.array_sort(F.collect_list(F.struct("delivery", "copies"))).alias("holders")
    alike = copies.groupBy(*fields).agg(holders).filter(F.size("holders") > 1).groupBy("holders").agg(F.count(F.lit(1)).alias("trips"))
    pairs = (
        alike.select("*", F.explode("holders").alias("a")).select("trips", "a", F.explode("holders").alias("b"))
        .filter("a.delivery < b.delivery")
        .groupBy(F.col("a.delivery").alias("delivery_a"), F.col("b.delivery").alias("delivery_b"))
        .agg(F.sum(F.col("trips") * F.least("a.copies", "b.copies")).alias("shared_trips"))
    )
    sizes = trips.groupBy(delivery_col).agg(F.count(F.lit(1)).alias("n"))
    size_of = lambda side: sizes.select(F.col(delivery_col).alias(f"delivery_{side}"), F.col("n").alias(f"trips_{side}"))
    return pairs.join(size_of("a"), "delivery_a").join(size_of("b"), "delivery_b").select("delivery_a", "delivery_b", "trips_a", "trips_b", "shared_trips")
