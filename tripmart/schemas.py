"""Fixed schemas of the raw table, the staged trips and the lookups.

The raw schema is fixed on write: whatever a landing file holds, the load
picks these 20 fields by name (ignoring case) and casts them to these types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 source fields of a trip record, in raw-table order, with their raw types.
RAW_FIELDS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.LongType()),
    ("tpep_pickup_datetime", T.TimestampNTZType()),
    ("tpep_dropoff_datetime", T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.LongType()),
    ("DOLocationID", T.LongType()),
    ("payment_type", T.DoubleType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("Airport_fee", T.DoubleType()),
    ("cbd_congestion_fee", T.DoubleType()),
]

RAW_FIELD_NAMES: list[str] = [name for name, _ in RAW_FIELDS]

# Timestamp fields: integers in older layouts are epoch microseconds.
TIMESTAMP_FIELDS = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

# Lineage columns the load adds to every raw row.
SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingested_at"

RAW_COLUMNS: list[str] = RAW_FIELD_NAMES + [INGESTED_AT, SOURCE_FILE]

RAW_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in RAW_FIELDS]
    + [
        T.StructField(INGESTED_AT, T.TimestampNTZType(), True),
        T.StructField(SOURCE_FILE, T.StringType(), True),
    ]
)

# Raw column -> staged column, in staged order (the 22 renamed columns).
STAGING_RENAMES: list[tuple[str, str]] = [
    ("VendorID", "vendor_id"),
    ("tpep_pickup_datetime", "pickup_datetime"),
    ("tpep_dropoff_datetime", "dropoff_datetime"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("RatecodeID", "rate_code_id"),
    ("store_and_fwd_flag", "store_and_fwd_flag"),
    ("PULocationID", "pu_location_id"),
    ("DOLocationID", "do_location_id"),
    ("payment_type", "payment_type"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra_charges"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("improvement_surcharge", "improvement_surcharge"),
    ("total_amount", "total_amount"),
    ("congestion_surcharge", "congestion_surcharge"),
    ("Airport_fee", "airport_fee"),
    ("cbd_congestion_fee", "cbd_congestion_fee"),
    (INGESTED_AT, "ingested_at"),
    (SOURCE_FILE, "source_file"),
]

STAGED_COLUMNS: list[str] = [new for _, new in STAGING_RENAMES] + [
    "file_start_date",
    "file_end_date",
]

FACT_COLUMNS: list[str] = STAGED_COLUMNS + ["pu_borough", "pu_zone", "do_borough", "do_zone"]

# The staging columns a data test requires to be filled.
REQUIRED_STAGING_COLUMNS: list[str] = [
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "trip_distance",
    "payment_type",
    "fare_amount",
    "total_amount",
]
REQUIRED_VALID_COLUMNS: list[str] = ["pickup_datetime", "dropoff_datetime"]

# Declared column types of the two lookups.
ZONE_SEED_SCHEMA = T.StructType(
    [
        T.StructField("LocationID", T.LongType(), True),
        T.StructField("Borough", T.StringType(), True),
        T.StructField("Zone", T.StringType(), True),
        T.StructField("service_zone", T.StringType(), True),
    ]
)
VENDOR_SEED_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.LongType(), True),
        T.StructField("vendor_name", T.StringType(), True),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("length", T.LongType(), True),
        T.StructField("modified", T.TimestampNTZType(), True),
    ]
)

LOAD_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
        T.StructField("status", T.StringType(), True),
    ]
)

LOADED = "LOADED"
LOAD_FAILED = "LOAD_FAILED"
