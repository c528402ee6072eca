"""Reference SQL (DuckDB dialect) of the data-test and report jobs.

Run over the input tables registered as views under their own names; the
test suite compares each with its Spark job.
"""

from __future__ import annotations

from tripmart.jobs.models_sql import MODEL_LAYERS_SQL, VALIDITY_SQL

# Cause of a quarantined trip, in precedence order.
REASON_SQL = (
    "CASE WHEN dropoff_datetime < pickup_datetime THEN 'reversed'"
    " WHEN pickup_datetime < TIMESTAMP '2020-01-01 00:00:00' THEN 'too_old' ELSE 'too_far_ahead' END"
)

ROW_COUNT_SQL = MODEL_LAYERS_SQL + "SELECT count(*) AS cnt FROM stg"

LAYER_COUNTS_SQL = MODEL_LAYERS_SQL + """
SELECT s.n AS staging_rows, v.n AS valid_rows, q.n AS quarantined_rows, v.n + q.n AS combined_rows
FROM (SELECT count(*) AS n FROM stg) s, (SELECT count(*) AS n FROM valid) v, (SELECT count(*) AS n FROM quarantined) q
"""

CHECK_PARTITION_SQL = f"SELECT * FROM ({LAYER_COUNTS_SQL}) c WHERE staging_rows <> combined_rows"

CHECK_NOT_NULL_SQL = MODEL_LAYERS_SQL + """
SELECT 'staging' AS relation, 'vendor_id' AS column_name, count(*) FILTER (WHERE vendor_id IS NULL) AS failures FROM stg
UNION ALL SELECT 'staging', 'pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM stg
UNION ALL SELECT 'staging', 'dropoff_datetime', count(*) FILTER (WHERE dropoff_datetime IS NULL) FROM stg
UNION ALL SELECT 'staging', 'trip_distance', count(*) FILTER (WHERE trip_distance IS NULL) FROM stg
UNION ALL SELECT 'staging', 'payment_type', count(*) FILTER (WHERE payment_type IS NULL) FROM stg
UNION ALL SELECT 'staging', 'fare_amount', count(*) FILTER (WHERE fare_amount IS NULL) FROM stg
UNION ALL SELECT 'staging', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM stg
UNION ALL SELECT 'valid', 'pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM valid
UNION ALL SELECT 'valid', 'dropoff_datetime', count(*) FILTER (WHERE dropoff_datetime IS NULL) FROM valid
"""

CHECK_UNIQUE_DIMENSION_KEYS_SQL = """
SELECT 'zones' AS dimension, CAST(LocationID AS BIGINT) AS key_value, count(*) AS copies
FROM zone_lookup GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'vendors', CAST(vendor_id AS BIGINT), count(*) FROM vendor_lookup GROUP BY 2 HAVING count(*) > 1
"""

CHECK_JOIN_CONSERVATION_SQL = MODEL_LAYERS_SQL + """
SELECT (SELECT count(*) FROM valid) AS valid_rows, (SELECT count(*) FROM fact) AS fact_rows,
  (SELECT count(*) FROM valid v
   WHERE v.pu_location_id IS NULL OR v.do_location_id IS NULL
      OR v.pu_location_id NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
      OR v.do_location_id NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)) AS unmatched_rows
"""

QUARANTINE_BREAKDOWN_SQL = MODEL_LAYERS_SQL + f"""
SELECT {REASON_SQL} AS reason, count(*) AS row_count, 100.0 * count(*) / (SELECT count(*) FROM stg) AS pct
FROM quarantined GROUP BY 1
"""

QUARANTINE_BY_FILE_SQL = MODEL_LAYERS_SQL + f"""
SELECT source_file, {REASON_SQL} AS reason, count(*) AS row_count FROM quarantined GROUP BY 1, 2
"""

FILE_MONTH_MISMATCH_SQL = MODEL_LAYERS_SQL + f"""
SELECT source_file, vendor_id, pickup_datetime, dropoff_datetime, file_start_date, file_end_date,
  {VALIDITY_SQL} AS is_valid
FROM stg
WHERE pickup_datetime < CAST(file_start_date AS TIMESTAMP) OR pickup_datetime >= CAST(file_end_date AS TIMESTAMP)
"""

FARE_ANOMALIES_SQL = MODEL_LAYERS_SQL + """
SELECT source_file, vendor_id, pickup_datetime, trip_distance, fare_amount,
  fare_amount < 0 AS negative_fare, (trip_distance = 0 AND fare_amount <> 0) AS zero_distance_fare
FROM stg
WHERE fare_amount < 0 OR (trip_distance = 0 AND fare_amount <> 0)
"""

VENDOR_METRIC_PROFILE_SQL = MODEL_LAYERS_SQL + """
SELECT vendor_id, count(*) AS trips,
  count(*) FILTER (WHERE dropoff_datetime = pickup_datetime) AS zero_duration,
  count(*) FILTER (WHERE tip_amount = 0) AS zero_tip,
  avg(fare_amount) AS avg_fare
FROM fact GROUP BY 1
"""

UNMATCHED_ZONE_TRIPS_SQL = MODEL_LAYERS_SQL + """
SELECT 'pickup' AS role, pu_location_id AS location_id, count(*) AS trips FROM valid
WHERE pu_location_id IS NULL OR pu_location_id NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'dropoff', do_location_id, count(*) FROM valid
WHERE do_location_id IS NULL OR do_location_id NOT IN (SELECT LocationID FROM zone_lookup WHERE LocationID IS NOT NULL)
GROUP BY 2
"""

UNKNOWN_VENDOR_TRIPS_SQL = MODEL_LAYERS_SQL + """
SELECT vendor_id, count(*) AS trips, CAST(sum(CAST(total_amount AS DECIMAL(18, 2))) AS DOUBLE) AS total_revenue
FROM fact
WHERE vendor_id IS NULL OR vendor_id NOT IN (SELECT vendor_id FROM vendor_lookup WHERE vendor_id IS NOT NULL)
GROUP BY 1
"""

LATE_TRIPS_BY_FILE_SQL = MODEL_LAYERS_SQL + """
SELECT source_file, file_start_date,
  count(*) FILTER (WHERE pickup_datetime < CAST(file_start_date AS TIMESTAMP)) AS before_rows,
  count(*) FILTER (WHERE pickup_datetime >= CAST(file_end_date AS TIMESTAMP)) AS after_rows,
  min(pickup_datetime) AS earliest_pickup, max(pickup_datetime) AS latest_pickup
FROM stg WHERE file_start_date IS NOT NULL GROUP BY 1, 2
"""

DUPLICATE_TRIP_ROWS_SQL = MODEL_LAYERS_SQL + """
, copies AS (
  SELECT source_file, count(*) AS c FROM stg
  GROUP BY source_file, vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance,
    rate_code_id, store_and_fwd_flag, pu_location_id, do_location_id, payment_type, fare_amount,
    extra_charges, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
    congestion_surcharge, airport_fee, cbd_congestion_fee
)
SELECT source_file, sum(c)::BIGINT AS total_rows, count(*) AS distinct_rows,
  (sum(c) - count(*))::BIGINT AS duplicate_rows, count(*) FILTER (WHERE c > 1) AS repeated_groups
FROM copies GROUP BY 1 HAVING sum(c) > count(*)
"""

_STATUS_A = f"CASE WHEN {VALIDITY_SQL} THEN 'valid' WHEN NOT {VALIDITY_SQL} THEN 'quarantined' ELSE 'undecided' END"
_STATUS_B = _STATUS_A.replace("DATE '2026-08-01'", "DATE '2031-01-01'")

VALIDITY_AS_OF_SHIFT_SQL = MODEL_LAYERS_SQL + f"""
SELECT {_STATUS_A} AS status_a, {_STATUS_B} AS status_b, count(*) AS trips FROM stg GROUP BY 1, 2
"""

LOAD_AUDIT_BY_FILE_SQL = MODEL_LAYERS_SQL + f"""
SELECT s.source_file, s.staged_rows, s.valid_rows, s.quarantined_rows, s.undecided_rows,
  coalesce(f.fact_rows, 0) AS fact_rows
FROM (
  SELECT source_file, count(*) AS staged_rows,
    count(*) FILTER (WHERE {VALIDITY_SQL}) AS valid_rows,
    count(*) FILTER (WHERE NOT {VALIDITY_SQL}) AS quarantined_rows,
    count(*) FILTER (WHERE {VALIDITY_SQL} IS NULL) AS undecided_rows
  FROM stg GROUP BY 1
) s
LEFT JOIN (SELECT source_file, count(*) AS fact_rows FROM fact GROUP BY 1) f
  ON s.source_file IS NOT DISTINCT FROM f.source_file
"""

QUARANTINE_TREND_BY_MONTH_SQL = MODEL_LAYERS_SQL + f"""
SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month, {REASON_SQL} AS reason, count(*) AS row_count
FROM quarantined GROUP BY 1, 2
"""

DRIFT_MEASURES = (
    "passenger_count", "trip_distance", "rate_code_id", "payment_type", "fare_amount", "extra_charges", "mta_tax", "tip_amount",
    "tolls_amount", "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee", "cbd_congestion_fee", "trip_minutes",
)

MONTH_VALUE_DRIFT_SQL = MODEL_LAYERS_SQL + f"""
, wide AS (SELECT *, date_diff('minute', pickup_datetime, dropoff_datetime) AS trip_minutes FROM stg WHERE file_start_date IS NOT NULL),
long AS ({" UNION ALL ".join(f"SELECT file_start_date AS m, '{name}' AS measure, CAST({name} AS DOUBLE) AS v FROM wide" for name in DRIFT_MEASURES)}),
pairs AS (SELECT m, lag(m) OVER (ORDER BY m) AS p FROM (SELECT DISTINCT m FROM long)),
counts AS (SELECT m, measure, v, count(*) AS n FROM long GROUP BY ALL),
totals AS (SELECT m, measure, count(*) AS n_all, count(v) AS n_filled FROM long GROUP BY ALL),
steps AS (
  SELECT pairs.m, measure, v, sum(CASE WHEN c.m = pairs.m THEN n ELSE 0 END) AS new, sum(CASE WHEN c.m = p THEN n ELSE 0 END) AS old
  FROM pairs JOIN counts c ON c.m = pairs.m OR c.m = p WHERE p IS NOT NULL AND v IS NOT NULL GROUP BY ALL
),
shares AS (SELECT m, measure, sum(new) OVER w AS new, sum(old) OVER w AS old FROM steps WINDOW w AS (PARTITION BY m, measure ORDER BY v))
SELECT a.m AS file_start_date, a.measure, b.m AS previous_start_date, (a.n_all - a.n_filled) / a.n_all AS null_share,
  (b.n_all - b.n_filled) / b.n_all AS previous_null_share,
  CASE WHEN a.n_filled > 0 AND b.n_filled > 0 THEN max(abs(new / a.n_filled - old / b.n_filled)) END AS distance
FROM pairs JOIN totals a ON a.m = pairs.m JOIN totals b ON b.m = pairs.p AND b.measure = a.measure
LEFT JOIN shares s ON s.m = a.m AND s.measure = a.measure
GROUP BY a.m, a.measure, b.m, a.n_all, a.n_filled, b.n_all, b.n_filled
"""
