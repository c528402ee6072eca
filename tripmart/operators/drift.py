"""How the values of each month's trips differ from the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.timefields import minute_boundaries


def month_value_drift(staged: DataFrame) -> DataFrame:
    """Per month and numeric measure: empty shares and the distance to the month before.

    The distance is the largest gap between the two months' cumulative
    distributions (the two-sample Kolmogorov-Smirnov statistic), NULL when a
    month has no value.  Trips are first counted per month, measure and value,
    which combines repeated amounts before the exchange; the running totals
    then pass over distinct values instead of trips.
    """
    measures = [name for name, kind in staged.dtypes if kind == "double"]
    minutes = minute_boundaries("pickup_datetime", "dropoff_datetime").cast("double").alias("trip_minutes")
    trips = staged.filter("file_start_date IS NOT NULL").select("file_start_date", *measures, minutes)
    counts = (
        trips.unpivot("file_start_date", [*measures, "trip_minutes"], "measure", "value")
        .groupBy("file_start_date", "measure", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Calendar months: few, whatever the number of trips.
    months = trips.select("file_start_date").distinct()
    pairs = months.select("file_start_date", F.lag("file_start_date").over(Window.orderBy("file_start_date")).alias("previous_start_date"))
    sides = pairs.filter("previous_start_date IS NOT NULL").select(
        F.struct("file_start_date", "previous_start_date").alias("pair"),
        F.explode(F.array("file_start_date", "previous_start_date")).alias("held"),
    )
    is_new = F.col("held") == F.col("pair.file_start_date")
    both = (
        counts.join(F.broadcast(sides), counts["file_start_date"] == sides["held"])
        .groupBy("pair", "measure", "value")
        .agg(F.sum(F.when(is_new, F.col("n")).otherwise(0)).alias("new"), F.sum(F.when(is_new, 0).otherwise(F.col("n"))).alias("old"))
    )
    filled = F.col("value").isNotNull()
    totals = both.groupBy("pair", "measure").agg(
        *[F.sum(side).alias(f"{side}_rows") for side in ("new", "old")],
        *[F.sum(F.when(filled, F.col(side)).otherwise(0)).alias(f"{side}_filled") for side in ("new", "old")],
    )
    up_to = Window.partitionBy("pair", "measure").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    running = both.filter(filled).select("pair", "measure", *[F.sum(side).over(up_to).alias(f"{side}_up_to") for side in ("new", "old")])
    share = lambda side: F.try_divide(F.col(f"{side}_up_to"), F.col(f"{side}_filled"))
    gaps = running.join(F.broadcast(totals), ["pair", "measure"]).groupBy("pair", "measure").agg(F.max(F.abs(share("new") - share("old"))).alias("distance"))
    empty = lambda side: (F.col(f"{side}_rows") - F.col(f"{side}_filled")) / F.col(f"{side}_rows")
    return totals.join(gaps, ["pair", "measure"], "left").select(
        "pair.file_start_date", "measure", "pair.previous_start_date",
        empty("new").alias("null_share"), empty("old").alias("previous_null_share"), "distance",
    )
