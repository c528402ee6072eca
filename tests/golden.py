"""Fifteen hand-made trips covering the edge cases of the split and marts.

The trips and vendor names are made up for the tests, so that each row exercises
one rule; the zones are a few of the city's public taxi zones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import RAW_FIELD_NAMES, RAW_SCHEMA

AS_OF = dt.date(2026, 8, 1)
LOAD_TIME = dt.datetime(2026, 8, 1, 6, 0, 0)

# (file month, vendor, pickup, dropoff, pu, do, miles, fare, tip, total)
TRIPS = [
    ("2024-01", 1, "2024-01-15 08:10:00", "2024-01-15 08:25:00", 4, 132, 10.0, 40.0, 8.0, 50.0),
    ("2024-01", 1, "2024-01-15 08:59:50", "2024-01-15 09:00:10", 4, 4, 0.1, 10.0, 1.0, 12.5),
    ("2024-01", 2, "2024-01-31 23:50:00", "2024-02-01 00:10:00", 132, 4, 5.0, 0.0, 2.0, 2.0),
    ("2024-01", 2, "2024-01-20 23:00:00", "2024-01-20 23:10:00", 132, 265, 2.0, -10.0, 0.0, -11.5),
    ("2024-01", 7, "2024-01-10 12:00:00", "2024-01-10 12:00:00", 264, 264, 0.0, 20.0, 5.0, 26.0),
    ("2024-01", 6, "2024-01-11 12:00:00", "2024-01-11 12:30:00", 265, 4, 3.0, 3.5, 0.0, 3.5),
    ("2024-01", 2, "2023-12-31 23:55:00", "2024-01-01 00:05:00", 132, 4, 4.0, 20.0, 6.0, 27.0),
    ("2024-01", 2, "2024-01-05 10:00:00", "2024-01-05 09:59:59", 4, 4, 1.0, 5.0, 0.0, 5.0),
    ("2024-01", 2, "2009-01-01 00:10:00", "2009-01-01 00:20:00", 4, 4, 1.0, 5.0, 0.0, 5.0),
    ("2024-01", 1, "2020-01-01 00:00:00", "2020-01-01 00:05:00", 4, 4, 1.0, 10.0, 0.0, 10.0),
    ("2025-01", 1, "2026-09-01 00:00:00", "2026-09-01 00:05:00", 4, 4, 1.0, 10.0, 0.0, 10.0),
    ("2025-01", 5, "2025-01-06 08:00:00", "2025-01-06 08:10:00", 4, 4, 1.0, 10.0, 0.0, 10.0),
    ("2025-01", 2, "2025-01-07 09:00:00", "2025-01-07 09:10:00", 999, 4, 1.0, 10.0, 0.0, 10.0),
    ("2025-01", 2, "2025-01-08 09:00:00", None, 4, 4, 1.0, 10.0, 0.0, 10.0),
    ("2025-01", 2, "2009-01-01 00:00:00", None, 4, 4, 1.0, 10.0, 0.0, 10.0),
]

# A few public taxi zones, and four vendors with made-up names.
ZONES = [
    (4, "Manhattan", "Alphabet City", "Yellow Zone"),
    (56, "Queens", "Corona", "Boro Zone"),
    (57, "Queens", "Corona", "Boro Zone"),
    (132, "Queens", "JFK Airport", "Airports"),
    (264, "Unknown", "N/A", "N/A"),
    (265, "N/A", "Outside of NYC", "N/A"),
]
VENDORS = [(1, "Vendor One LLC"), (2, "Vendor Two LLC"), (6, "Vendor Six Inc"), (7, "Vendor Seven")]


def _ts(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def raw_trips(spark: SparkSession, rows: list[tuple] = TRIPS) -> DataFrame:
    """The trips as raw rows, with payment type 1 and other fields NULL."""
    records = []
    for month, vendor, pickup, dropoff, pu, do, miles, fare, tip, total in rows:
        values = dict.fromkeys(RAW_FIELD_NAMES)
        values.update(
            VendorID=vendor,
            tpep_pickup_datetime=_ts(pickup),
            tpep_dropoff_datetime=_ts(dropoff),
            trip_distance=miles,
            PULocationID=pu,
            DOLocationID=do,
            payment_type=1.0,
            fare_amount=fare,
            tip_amount=tip,
            total_amount=total,
        )
        year, mon = month.split("-")
        source = f"cab_trips/{year}/{mon}/cab_trips_{month}_000.parquet"
        records.append(tuple(values[n] for n in RAW_FIELD_NAMES) + (LOAD_TIME, source))
    return spark.createDataFrame(records, RAW_SCHEMA)


def zone_lookup(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(ZONES, "LocationID long, Borough string, Zone string, service_zone string")


def vendor_lookup(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VENDORS, "vendor_id long, vendor_name string")
