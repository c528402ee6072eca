"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_trips_under_way(fact: DataFrame) -> DataFrame:
    """Per vendor and day: the most trips under way at one moment, and the first such moment.

    A trip is under way from its pickup up to, but not at, its dropoff, on every
    day that it touches; days without one are absent, and trips without a vendor
    are a group of their own.  Trips become changes of the number under way,
    summed per moment before the exchange.  What a vendor carries into a day
    comes from the days' net changes, so no task sees more than one day's moments
    or one vendor's days, however many trips the vendor has.
    """
    ends = [(F.col("pickup_datetime"), 1), (F.col("dropoff_datetime"), -1)]
    ends = F.array(*[F.struct(at.alias("at"), F.lit(step).cast("long").alias("step")) for at, step in ends])
    changes = (
        fact.filter("dropoff_datetime > pickup_datetime")
        .select("vendor_id", F.inline(ends))
        .groupBy("vendor_id", "at").agg(F.sum("step").alias("step"))
    )
    in_order = Window.partitionBy("vendor_id").orderBy("day")
    days = changes.groupBy("vendor_id", F.col("at").cast("date").alias("day")).agg(F.sum("step").alias("net")).select(
        "vendor_id", "day", "net", F.sum("net").over(in_order).alias("left_over"), F.lead("day").over(in_order).alias("next_day")
    )
    # Each day starts with what the days before left over; so do the days without a change in between.
    until = F.when(F.col("left_over") > 0, F.date_sub("next_day", 1)).otherwise(F.col("day"))
    starts = days.select("*", F.explode(F.sequence("day", until)).alias("start")).select(
        "vendor_id", F.col("start").cast("timestamp_ntz").alias("at"),
        F.when(F.col("start") == F.col("day"), F.col("left_over") - F.col("net")).otherwise(F.col("left_over")).alias("step"),
    )
    moments = changes.unionByName(starts).withColumn("day", F.col("at").cast("date"))
    so_far = F.sum("step").over(Window.partitionBy("vendor_id", "day").orderBy("at"))  # equal moments count together
    return (
        moments.select("vendor_id", "day", "at", so_far.alias("trips"))
        .groupBy("vendor_id", "day")
        .agg(F.max("trips").alias("peak_trips"), F.min_by("at", F.struct(-F.col("trips"), "at")).alias("peak_at"))
        .filter("peak_trips > 0")
    )
