"""Reference SQL (DuckDB dialect) of the scalar-function jobs.

Run over the input tables registered as views under their own names; the
test suite compares each with its Spark job.
"""

from __future__ import annotations

from tripmart.jobs.models_sql import MODEL_LAYERS_SQL, TRIP_MINUTES_EXPR_SQL

FILE_YEAR_MONTH_SQL = MODEL_LAYERS_SQL + r"""
SELECT source_file,
  CASE WHEN regexp_matches(source_file, 'cab_trips_(\d{4})-(\d{2})')
    THEN CAST(regexp_extract(source_file, 'cab_trips_(\d{4})-(\d{2})', 1) AS INTEGER) END AS file_year,
  CASE WHEN regexp_matches(source_file, 'cab_trips_(\d{4})-(\d{2})')
    THEN CAST(regexp_extract(source_file, 'cab_trips_(\d{4})-(\d{2})', 2) AS INTEGER) END AS file_month
FROM (SELECT DISTINCT source_file FROM stg) files
"""

FILE_MONTH_BOUNDS_SQL = MODEL_LAYERS_SQL + """
SELECT DISTINCT source_file, file_start_date, file_end_date FROM stg
"""

VALIDITY_HORIZON_SQL = """
SELECT DISTINCT run_date, CAST(run_date + INTERVAL 1 MONTH AS TIMESTAMP) AS horizon FROM scheduled_runs
"""

PICKUP_HOUR_SQL = MODEL_LAYERS_SQL + """
SELECT pickup_datetime, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour FROM stg
"""

TRIP_MINUTES_SQL = MODEL_LAYERS_SQL + f"""
SELECT pickup_datetime, dropoff_datetime, {TRIP_MINUTES_EXPR_SQL} AS trip_minutes FROM stg
"""

TIP_PERCENTAGE_SQL = MODEL_LAYERS_SQL + """
SELECT tip_amount, fare_amount, CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount * 100 END AS tip_percentage
FROM stg
"""

DECODE_EPOCH_MICROS_SQL = """
SELECT CAST(tpep_pickup_datetime AS BIGINT) AS pickup_micros, make_timestamp(tpep_pickup_datetime) AS pickup_datetime,
  CAST(tpep_dropoff_datetime AS BIGINT) AS dropoff_micros, make_timestamp(tpep_dropoff_datetime) AS dropoff_datetime
FROM trip_records_v1
"""
