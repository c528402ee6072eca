"""Reference SQL (DuckDB dialect) stating what the model jobs return.

Each constant is a self-contained query over the input tables registered as
views under their own names (``trip_records``, ``trip_records_v1``,
``zone_lookup``, ...).  The test suite runs them in DuckDB and compares the
results with the Spark jobs, row for row.  They use the same pinned as-of date
and load time as the jobs.
"""

from __future__ import annotations

# Both trip layouts conformed to the raw schema and staged (24 columns).
STAGED_TRIPS_SQL = r"""
SELECT
  VendorID AS vendor_id,
  tpep_pickup_datetime AS pickup_datetime,
  tpep_dropoff_datetime AS dropoff_datetime,
  passenger_count,
  trip_distance,
  RatecodeID AS rate_code_id,
  store_and_fwd_flag,
  PULocationID AS pu_location_id,
  DOLocationID AS do_location_id,
  payment_type,
  fare_amount,
  extra AS extra_charges,
  mta_tax,
  tip_amount,
  tolls_amount,
  improvement_surcharge,
  total_amount,
  congestion_surcharge,
  Airport_fee AS airport_fee,
  cbd_congestion_fee,
  TIMESTAMP '2026-08-01 06:00:00' AS ingested_at,
  source_file,
  file_start_date,
  CAST(file_start_date + INTERVAL 1 MONTH AS DATE) AS file_end_date
FROM (
  SELECT *,
    CASE WHEN regexp_matches(source_file, 'cab_trips_(\d{4})-(\d{2})')
      THEN CAST(make_date(CAST(regexp_extract(source_file, 'cab_trips_(\d{4})-(\d{2})', 1) AS INTEGER), 1, 1)
                + to_months(CAST(regexp_extract(source_file, 'cab_trips_(\d{4})-(\d{2})', 2) AS INTEGER) - 1) AS DATE)
    END AS file_start_date
  FROM (
    SELECT *, CASE WHEN starts_with(file_path, 'raw/') THEN substr(file_path, 5) ELSE file_path END AS source_file
    FROM (
      SELECT CAST(VendorID AS BIGINT) AS VendorID,
        make_timestamp(tpep_pickup_datetime) AS tpep_pickup_datetime,
        make_timestamp(tpep_dropoff_datetime) AS tpep_dropoff_datetime,
        CAST(passenger_count AS DOUBLE) AS passenger_count, trip_distance,
        CAST(RatecodeID AS DOUBLE) AS RatecodeID, store_and_fwd_flag,
        CAST(PULocationID AS BIGINT) AS PULocationID, CAST(DOLocationID AS BIGINT) AS DOLocationID,
        CAST(payment_type AS DOUBLE) AS payment_type, fare_amount, extra, mta_tax, tip_amount,
        tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
        airport_fee AS Airport_fee, CAST(NULL AS DOUBLE) AS cbd_congestion_fee, file_path
      FROM trip_records_v1
      UNION ALL
      SELECT CAST(VendorID AS BIGINT), CAST(tpep_pickup_datetime AS TIMESTAMP),
        CAST(tpep_dropoff_datetime AS TIMESTAMP), CAST(passenger_count AS DOUBLE), trip_distance,
        CAST(RatecodeID AS DOUBLE), store_and_fwd_flag, CAST(PULocationID AS BIGINT),
        CAST(DOLocationID AS BIGINT), CAST(payment_type AS DOUBLE), fare_amount, extra, mta_tax,
        tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
        Airport_fee, cbd_congestion_fee, file_path
      FROM trip_records
    ) conformed
  ) with_file
) with_month
"""

# The plausibility rule at the pinned as-of date, three-valued.
VALIDITY_SQL = (
    "(dropoff_datetime >= pickup_datetime AND pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00'"
    " AND pickup_datetime < CAST(DATE '2026-08-01' + INTERVAL 1 MONTH AS TIMESTAMP))"
)

# Common layers: staging, the split, the zone dimension, the fact and its vendor enrichment.
MODEL_LAYERS_SQL = f"""
WITH stg AS ({STAGED_TRIPS_SQL}),
valid AS (SELECT * FROM stg WHERE {VALIDITY_SQL}),
quarantined AS (SELECT * FROM stg WHERE NOT {VALIDITY_SQL}),
zones AS (SELECT CAST(LocationID AS BIGINT) AS location_id, Borough AS borough, Zone AS zone, service_zone FROM zone_lookup),
fact AS (
  SELECT v.*, pz.borough AS pu_borough, pz.zone AS pu_zone, dz.borough AS do_borough, dz.zone AS do_zone
  FROM valid v
  JOIN zones pz ON v.pu_location_id = pz.location_id
  JOIN zones dz ON v.do_location_id = dz.location_id
),
fact_vendor AS (
  SELECT f.*, vl.vendor_name FROM fact f JOIN vendor_lookup vl ON f.vendor_id = CAST(vl.vendor_id AS BIGINT)
)
"""

STAGE_TRIPS_SQL = MODEL_LAYERS_SQL + "SELECT * FROM stg"

TRIP_VALIDITY_SQL = MODEL_LAYERS_SQL + f"""
SELECT source_file, pickup_datetime, dropoff_datetime, {VALIDITY_SQL} AS is_valid FROM stg
"""

VALID_TRIPS_SQL = MODEL_LAYERS_SQL + "SELECT * FROM valid"

QUARANTINED_TRIPS_SQL = MODEL_LAYERS_SQL + "SELECT * FROM quarantined"

DIM_ZONES_SQL = MODEL_LAYERS_SQL + "SELECT * FROM zones"

DIM_VENDORS_SQL = "SELECT CAST(vendor_id AS BIGINT) AS vendor_id, vendor_name FROM vendor_lookup"

FACT_TRIPS_SQL = MODEL_LAYERS_SQL + "SELECT * FROM fact"

TRIPS_WITH_VENDOR_SQL = MODEL_LAYERS_SQL + "SELECT * FROM fact_vendor"

REVENUE_BY_BOROUGH_HOUR_SQL = MODEL_LAYERS_SQL + """
SELECT pu_borough, CAST(hour(pickup_datetime) AS INTEGER) AS pickup_hour, count(*) AS trip_count,
  CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue
FROM fact GROUP BY 1, 2
"""

REVENUE_SORTED_SQL = REVENUE_BY_BOROUGH_HOUR_SQL + " ORDER BY pu_borough COLLATE \"binary\" ASC NULLS LAST, pickup_hour"

# Minute boundaries crossed: difference of the times truncated to the minute.
TRIP_MINUTES_EXPR_SQL = "date_diff('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime))"

VENDOR_PERFORMANCE_SQL = MODEL_LAYERS_SQL + f"""
SELECT vendor_id, vendor_name,
  avg({TRIP_MINUTES_EXPR_SQL}) AS avg_trip_minutes,
  avg(CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount * 100 END) AS avg_tip_percentage
FROM fact_vendor GROUP BY 1, 2
"""

ZONE_PAIR_REVENUE_SQL = MODEL_LAYERS_SQL + """
SELECT pu_borough, do_borough, count(*) AS trip_count,
  CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue
FROM fact GROUP BY 1, 2
"""

VENDOR_MONTH_TREND_SQL = MODEL_LAYERS_SQL + f"""
SELECT vendor_id, vendor_name, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
  count(*) AS trips,
  avg({TRIP_MINUTES_EXPR_SQL}) AS avg_trip_minutes,
  avg(CASE WHEN fare_amount <> 0 THEN tip_amount / fare_amount * 100 END) AS avg_tip_percentage
FROM fact_vendor GROUP BY 1, 2, 3
"""

PAYMENT_MIX_BY_BOROUGH_SQL = MODEL_LAYERS_SQL + """
SELECT pu_borough, payment_type, count(*) AS trip_count,
  CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue,
  CAST(sum(CAST(tip_amount AS DECIMAL(18, 2))) AS DOUBLE) AS tip_revenue
FROM fact GROUP BY 1, 2
"""

ZONE_REVENUE_TOP_SQL = MODEL_LAYERS_SQL + """
, per_zone AS (
  SELECT pu_borough, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
    pu_location_id AS location_id, pu_zone AS zone, count(*) AS trip_count,
    sum(CAST(round(total_amount * 100) AS BIGINT)) AS cents
  FROM fact GROUP BY 1, 2, 3, 4
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pu_borough, pickup_month
                               ORDER BY cents DESC NULLS LAST, location_id, zone) AS revenue_rank
  FROM per_zone
)
SELECT pu_borough, pickup_month, CAST(revenue_rank AS INTEGER) AS revenue_rank, location_id, zone, trip_count,
  CAST(cents AS DOUBLE) / 100 AS total_revenue
FROM ranked WHERE revenue_rank <= 5
"""

# Counts, for every pickup and every midnight that a trip spans, the trips under way then.
PEAK_TRIPS_UNDER_WAY_SQL = MODEL_LAYERS_SQL + """,
moving AS (
  SELECT coalesce(vendor_id, -1) AS vendor, pickup_datetime AS p, dropoff_datetime AS d,
    unnest(generate_series(date_trunc('day', pickup_datetime), dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day
  FROM fact WHERE dropoff_datetime > pickup_datetime
),
moments AS (SELECT DISTINCT vendor, day, greatest(p, day) AS moment FROM moving),
under_way AS (
  SELECT m.vendor, m.day, m.moment, count(*) AS trips
  FROM moments m JOIN moving t ON m.vendor = t.vendor AND m.day = t.day AND t.p <= m.moment AND m.moment < t.d
  GROUP BY ALL
)
SELECT nullif(vendor, -1) AS vendor_id, CAST(day AS DATE) AS day, max(trips) AS peak_trips,
  arg_min(moment, row(-trips, moment)) AS peak_at
FROM under_way GROUP BY vendor, day
"""
