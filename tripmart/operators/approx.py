"""Approximate marts: sampled revenue and duration quantiles.

Both run as ordinary aggregations: the sample is a per-row Bernoulli filter
applied inside the scan's tasks, and the quantiles come from Spark's
mergeable quantile sketch (``percentile_approx``), combined map-side before
the shuffle, so a vendor holding most trips does not concentrate work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.money import to_cents
from tripmart.functions.timefields import minute_boundaries, pickup_hour
from tripmart.operators.fact import fact_trips

QUANTILES = [0.5, 0.9, 0.99]


def approx_revenue_by_borough_hour(valid: DataFrame, zones: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Estimate the revenue mart from a uniform sample of valid trips.

    Each trip is kept independently with probability ``fraction`` before it is
    joined to its zones; counts and revenue of the kept trips are scaled by
    ``1 / fraction``.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    sample = fact_trips(valid.sample(withReplacement=False, fraction=fraction, seed=seed), zones)
    grouped = sample.groupBy("pu_borough", pickup_hour("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("_kept"), F.sum(to_cents("total_amount")).alias("_cents")
    )
    return grouped.select(
        "pu_borough",
        "pickup_hour",
        (F.col("_kept") / F.lit(fraction)).alias("est_trip_count"),
        (F.col("_cents") / F.lit(100.0) / F.lit(fraction)).alias("est_total_revenue"),
    )


def approx_trip_minutes_quantiles(trips: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile trip minutes per vendor.

    ``accuracy`` bounds the rank error at ``n / accuracy`` per vendor.
    """
    minutes = minute_boundaries("pickup_datetime", "dropoff_datetime")
    grouped = trips.groupBy("vendor_id").agg(
        F.percentile_approx(minutes, QUANTILES, accuracy).alias("_q")
    )
    return grouped.select(
        "vendor_id",
        F.col("_q")[0].cast("long").alias("p50_minutes"),
        F.col("_q")[1].cast("long").alias("p90_minutes"),
        F.col("_q")[2].cast("long").alias("p99_minutes"),
    )
