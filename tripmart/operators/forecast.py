"""Expected pickups per zone and hour of a month, from the weeks before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.timefields import date_literal, days_between, ntz_literal

HISTORY_WEEKS = 8
# The weight, in trips, of what a zone's size and the hour of the week suggest against the zone's own count in that hour.
PRIOR_TRIPS = 5.0


def forecast_hourly_pickups(fact: DataFrame, zones: DataFrame, month: dt.date) -> DataFrame:
    """Per zone and hour of the month: pickups, those a week before the month, and the forecast.

    ``month`` is the month's first day.  The forecast learns from the trips of
    the ``HISTORY_WEEKS`` before it alone.  A zone's total times the city's
    profile over the hours of the week gives a first expectation; the zone's own
    count in that hour of the week corrects it, the more the more trips there
    are (the mean of a gamma-Poisson model).  Zones without earlier trips get 0.

    Trips are counted per zone and hour before the exchange; all that follows
    works on zones times hours.
    """
    next_month = (month.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    pickup = F.col("pickup_datetime")
    known = (pickup >= ntz_literal(month - dt.timedelta(weeks=HISTORY_WEEKS))) & (pickup < ntz_literal(next_month))
    counts = fact.filter(known).groupBy(
        F.col("pu_location_id").alias("location_id"), days_between(date_literal(month), pickup).alias("day"), F.hour(pickup).alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))

    slot = F.pmod("day", F.lit(7)) * 24 + F.col("hour")  # hour of the week that starts as the month does
    before = counts.filter("day < 0").withColumn("slot", slot)
    own = before.groupBy("location_id", "slot").agg(
        F.sum("trips").alias("seen"), F.sum(F.when(F.col("day") >= -7, F.col("trips"))).alias("last_week")
    )
    sizes = before.groupBy("location_id").agg(F.sum("trips").alias("zone_trips"))
    everywhere = Window.partitionBy()  # over the 168 hours of a week
    profile = before.groupBy("slot").agg(F.sum("trips").alias("slot_trips"), F.min("day").alias("first_day")).select(
        "slot", (F.col("slot_trips") / F.sum("slot_trips").over(everywhere)).alias("slot_share"),
        (-F.min("first_day").over(everywhere) / 7).alias("weeks"),
    )

    hours = (next_month - month).days * 24
    grid = zones.select("location_id", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("n")).select(
        "location_id", F.timestamp_add("HOUR", F.col("n"), ntz_literal(month)).alias("hour_start"),
        F.floor(F.col("n") / 24).cast("int").alias("day"), (F.col("n") % 24).alias("hour"), (F.col("n") % 168).alias("slot"),
    )
    joined = (
        grid.join(counts, ["location_id", "day", "hour"], "left")
        .join(own, ["location_id", "slot"], "left").join(sizes, "location_id", "left").join(F.broadcast(profile), "slot", "left")
    )
    expected = F.col("zone_trips") * F.col("slot_share")
    seen = F.coalesce("seen", F.lit(0))
    forecast = expected / F.col("weeks") * (seen + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)
    return joined.select(
        "location_id", "hour_start", F.coalesce("trips", F.lit(0)).alias("pickups"),
        F.coalesce("last_week", F.lit(0)).alias("last_week"), F.coalesce(forecast, F.lit(0.0)).alias("forecast"),
    )
