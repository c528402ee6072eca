"""Zone and vendor dimensions from their lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dim_zones(zone_seed: DataFrame) -> DataFrame:
    """One row per zone: location_id, borough, zone, service_zone, unchanged."""
    return zone_seed.select(
        F.col("LocationID").cast("long").alias("location_id"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
        F.col("service_zone").alias("service_zone"),
    )


def dim_vendors(vendor_seed: DataFrame) -> DataFrame:
    """One row per vendor: vendor_id, vendor_name."""
    return vendor_seed.select(F.col("vendor_id").cast("long").alias("vendor_id"), F.col("vendor_name"))
