"""The two business marts.

Revenue by pickup borough and hour, and vendor trip time and tipping.  Both
aggregate to a handful of groups, so Spark's partial (map-side) aggregation
collapses each task's rows before the shuffle; a borough or vendor holding a
large share of the trips adds no skew.  Money is summed in whole cents as
exact integers, so results do not depend on partitioning or arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.money import cents_to_dollars, exact_tip_percentage, to_cents
from tripmart.functions.timefields import minute_boundaries, pickup_hour
from tripmart.operators.joins import lookup_side

REVENUE_KEYS = ["pu_borough", "pickup_hour"]


def revenue_partials(fact: DataFrame, *by: str) -> DataFrame:
    """Per borough and hour, and the columns ``by``: trip count and exact revenue in cents.

    The cents column is additive, so partial results of separate loads or
    stream batches merge exactly.
    """
    return fact.groupBy(
        *by, F.col("pu_borough"), pickup_hour(F.col("pickup_datetime")).alias("pickup_hour")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(to_cents(F.col("total_amount"))).alias("revenue_cents"),
    )


def merge_revenue_partials(partials: DataFrame) -> DataFrame:
    """Add up partial results that share a borough and hour."""
    return partials.groupBy(*REVENUE_KEYS).agg(
        F.sum("trip_count").cast("long").alias("trip_count"),
        F.sum("revenue_cents").alias("revenue_cents"),
    )


def revenue_from_partials(partials: DataFrame) -> DataFrame:
    """Mart columns from (merged) partial results."""
    return partials.select(
        "pu_borough",
        F.col("pickup_hour").cast("int").alias("pickup_hour"),
        F.col("trip_count").cast("long").alias("trip_count"),
        cents_to_dollars(F.col("revenue_cents")).alias("total_revenue"),
    )


def revenue_by_borough_hour(fact: DataFrame) -> DataFrame:
    """Trip count and revenue per pickup borough and wall-clock pickup hour.

    Groups without trips are absent; 'N/A' and 'Unknown' are ordinary
    boroughs; revenue is NULL when every amount of a group is NULL.
    """
    return revenue_from_partials(revenue_partials(fact))


def revenue_sorted(mart: DataFrame) -> DataFrame:
    """The revenue mart by borough (binary order, NULL last), then hour."""
    return mart.orderBy(F.asc_nulls_last("pu_borough"), F.asc("pickup_hour"))


def vendor_partials(fact: DataFrame, *by: str) -> DataFrame:
    """Per vendor id, and the columns ``by``: additive sums behind the vendor mart's two means.

    ``minutes_sum / minutes_n`` is the mean of minute boundaries crossed;
    ``tip_pct_sum / tip_pct_n`` is the mean of per-trip tip percentages over
    trips with a non-zero fare (a mean of ratios, not a ratio of sums).
    Percentages are summed as decimals, so the mean does not depend on the
    order or partitioning of the trips.
    """
    minutes = minute_boundaries(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    tip_pct = exact_tip_percentage("tip_amount", "fare_amount")
    return fact.groupBy(*by, "vendor_id").agg(
        F.sum(minutes).alias("minutes_sum"),
        F.count(minutes).alias("minutes_n"),
        F.sum(tip_pct).alias("tip_pct_sum"),
        F.count(tip_pct).alias("tip_pct_n"),
    )


def merge_vendor_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("vendor_id").agg(
        F.sum("minutes_sum").alias("minutes_sum"),
        F.sum("minutes_n").alias("minutes_n"),
        F.sum("tip_pct_sum").alias("tip_pct_sum"),
        F.sum("tip_pct_n").alias("tip_pct_n"),
    )


def vendor_from_partials(partials: DataFrame, vendors: DataFrame) -> DataFrame:
    """Join per-vendor sums to the vendor dimension and take the means.

    Aggregating before the join keeps the join to a few rows; unknown and
    NULL vendors drop out here, as in the trip-level inner join.
    """
    side = lookup_side(vendors.select(F.col("vendor_id").alias("_vendor_key"), "vendor_name"))
    joined = partials.join(side, partials["vendor_id"] == side["_vendor_key"], "inner")
    return joined.select(
        F.col("vendor_id").cast("long").alias("vendor_id"),
        "vendor_name",
        F.try_divide(F.col("minutes_sum").cast("double"), F.col("minutes_n")).alias("avg_trip_minutes"),
        F.try_divide(F.col("tip_pct_sum").cast("double"), F.col("tip_pct_n")).alias("avg_tip_percentage"),
    )


def vendor_performance(fact: DataFrame, vendors: DataFrame) -> DataFrame:
    """Per known vendor with trips: mean trip minutes and mean tip percentage."""
    return vendor_from_partials(vendor_partials(fact), vendors)


def revenue_by_borough_pair(fact: DataFrame) -> DataFrame:
    """Trip count and revenue per pickup and dropoff borough pair.

    Shows the flows between boroughs behind the revenue mart; groups without
    trips are absent and revenue is summed in exact cents.
    """
    return fact.groupBy("pu_borough", "do_borough").agg(
        F.count(F.lit(1)).alias("trip_count"),
        cents_to_dollars(F.sum(to_cents(F.col("total_amount")))).alias("total_revenue"),
    )


def vendor_month_trend(trips: DataFrame) -> DataFrame:
    """Per vendor and pickup month: trips, mean trip minutes, mean tip percentage.

    Follows the vendor mart month by month, so a vendor whose durations or
    tips turn degenerate shows when it started.  ``trips`` are fact trips
    with vendor names; the month is the first day of the pickup's month.
    """
    minutes = minute_boundaries(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    tip_pct = exact_tip_percentage("tip_amount", "fare_amount")
    return trips.groupBy(
        "vendor_id", "vendor_name", F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("pickup_month")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(minutes).alias("avg_trip_minutes"),
        F.try_divide(F.sum(tip_pct).cast("double"), F.count(tip_pct)).alias("avg_tip_percentage"),
    )


def payment_mix_by_borough(fact: DataFrame) -> DataFrame:
    """Trips, revenue and recorded tips per pickup borough and payment type.

    Tips are recorded for card trips only, so the mix tells how much of the
    vendor mart's tip percentage rests on card payments.
    """
    return fact.groupBy("pu_borough", "payment_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        cents_to_dollars(F.sum(to_cents(F.col("total_amount")))).alias("total_revenue"),
        cents_to_dollars(F.sum(to_cents(F.col("tip_amount")))).alias("tip_revenue"),
    )


def top_zones_by_revenue(fact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue pickup zones per borough and pickup month.

    Trips are first reduced to one row per zone and month (map-side
    combined), so the ranking window only sees those small groups.  Ties on
    revenue are broken by the lower zone id.
    """
    per_zone = fact.groupBy(
        "pu_borough",
        F.trunc(F.col("pickup_datetime").cast("date"), "month").alias("pickup_month"),
        F.col("pu_location_id").alias("location_id"),
        F.col("pu_zone").alias("zone"),
    ).agg(F.count(F.lit(1)).alias("trip_count"), F.sum(to_cents(F.col("total_amount"))).alias("_cents"))
    order = Window.partitionBy("pu_borough", "pickup_month").orderBy(
        F.desc_nulls_last("_cents"), F.asc("location_id"), F.asc("zone")
    )
    ranked = per_zone.withColumn("revenue_rank", F.row_number().over(order)).filter(F.col("revenue_rank") <= k)
    return ranked.select(
        "pu_borough",
        "pickup_month",
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        "location_id",
        "zone",
        "trip_count",
        cents_to_dollars(F.col("_cents")).alias("total_revenue"),
    )
