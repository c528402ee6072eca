"""Reference SQL (DuckDB dialect) of the landing, calendar and load jobs.

Run over the input tables registered as views under their own names; the
test suite compares each with its Spark job.
"""

from __future__ import annotations

from tripmart.schemas import RAW_FIELD_NAMES

DUE_SQL = """
SELECT run_id, run_date,
  CAST(year(date_trunc('month', run_date) - INTERVAL 3 MONTH) AS INTEGER) AS year,
  CAST(month(date_trunc('month', run_date) - INTERVAL 3 MONTH) AS INTEGER) AS month
FROM scheduled_runs
"""

LANDED_SQL = r"""
SELECT DISTINCT CAST(regexp_extract(path, '^raw/cab_trips/(\d{4})/(\d{2})/', 1) AS INTEGER) AS year,
  CAST(regexp_extract(path, '^raw/cab_trips/(\d{4})/(\d{2})/', 2) AS INTEGER) AS month
FROM landing_objects WHERE regexp_matches(path, '^raw/cab_trips/(\d{4})/(\d{2})/')
"""

PUBLISHED_SQL = """
SELECT DISTINCT year, month FROM source_releases
WHERE published_at IS NOT NULL AND CAST(published_at AS DATE) <= DATE '2026-08-01'
"""

MONTHS_DUE_SQL = DUE_SQL

SOURCE_AVAILABILITY_SQL = f"""
SELECT d.run_id, d.run_date, d.year, d.month,
  CASE WHEN p.year IS NOT NULL THEN 'available'
       WHEN date_diff('day', d.run_date, DATE '2026-08-01') >= 14 THEN 'overdue'
       ELSE 'waiting' END AS status
FROM ({DUE_SQL}) d LEFT JOIN ({PUBLISHED_SQL}) p ON d.year = p.year AND d.month = p.month
"""

MONTHS_TO_LAND_SQL = f"""
SELECT DISTINCT d.year, d.month FROM ({DUE_SQL}) d
WHERE NOT EXISTS (
  SELECT 1 FROM landing_objects
  WHERE starts_with(path, 'raw/cab_trips/' || lpad(CAST(d.year AS VARCHAR), 4, '0') || '/' || lpad(CAST(d.month AS VARCHAR), 2, '0') || '/'))
"""

PARTITION_PATH_SQL = """
SELECT year, month,
  'raw/cab_trips/' || lpad(CAST(year AS VARCHAR), 4, '0') || '/' || lpad(CAST(month AS VARCHAR), 2, '0') || '/' AS prefix,
  'raw/cab_trips/' || lpad(CAST(year AS VARCHAR), 4, '0') || '/' || lpad(CAST(month AS VARCHAR), 2, '0') || '/'
    || 'cab_trips_' || lpad(CAST(year AS VARCHAR), 4, '0') || '-' || lpad(CAST(month AS VARCHAR), 2, '0') || '.parquet' AS file_key
FROM (SELECT DISTINCT year, month FROM source_releases) m
"""

RELEASE_DELAY_BY_MONTH_SQL = """
SELECT year, month, count(*) AS releases, min(published_at) AS first_published_at,
  CAST(date_diff('day', CAST(make_date(year, month, 1) + INTERVAL 1 MONTH AS DATE), CAST(min(published_at) AS DATE)) AS INTEGER) AS delay_days
FROM source_releases GROUP BY 1, 2 HAVING min(published_at) IS NOT NULL
"""

LAND_MONTHS_SQL = f"""
SELECT d.year, d.month,
  CASE WHEN l.year IS NOT NULL THEN 'skipped' WHEN p.year IS NOT NULL THEN 'landed' ELSE 'failed' END AS status
FROM (SELECT DISTINCT year, month FROM ({DUE_SQL}) x WHERE run_date <= DATE '2026-08-01') d
LEFT JOIN ({LANDED_SQL}) l ON d.year = l.year AND d.month = l.month
LEFT JOIN ({PUBLISHED_SQL}) p ON d.year = p.year AND d.month = p.month
"""

INGEST_MONTH_SQL = f"""
SELECT d.year, d.month,
  CASE WHEN l.year IS NOT NULL THEN 'skipped' WHEN p.year IS NOT NULL THEN 'landed' ELSE 'failed' END AS status
FROM (SELECT 2025 AS year, 9 AS month) d
LEFT JOIN ({LANDED_SQL}) l ON d.year = l.year AND d.month = l.month
LEFT JOIN ({PUBLISHED_SQL}) p ON d.year = p.year AND d.month = p.month
"""

BACKFILL_RUNS_SQL = f"""
WITH d AS ({DUE_SQL}),
r AS (
  SELECT d.*, l.year IS NOT NULL AS present,
    EXISTS (SELECT 1 FROM source_releases s WHERE s.year = d.year AND s.month = d.month
            AND s.published_at < CAST(d.run_date + INTERVAL 14 DAY AS TIMESTAMP)) AS ok
  FROM d LEFT JOIN ({LANDED_SQL}) l ON d.year = l.year AND d.month = l.month
)
SELECT run_id, run_date, year, month,
  CASE WHEN present OR coalesce(bool_or(ok) OVER (PARTITION BY year, month ORDER BY run_date, run_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) THEN 'skipped'
       WHEN ok THEN 'landed' ELSE 'failed' END AS status
FROM r
"""

STALE_TEMP_OBJECTS_SQL = """
SELECT path, length, modified, CAST(date_diff('day', CAST(modified AS DATE), DATE '2026-08-01') AS INTEGER) AS age_days
FROM landing_objects WHERE starts_with(path, '_tmp/')
"""

LIST_LANDING_SQL = """
SELECT path, length, modified FROM landing_objects WHERE starts_with(path, 'raw/') AND ends_with(path, '.parquet')
"""

PENDING_LOADS_SQL = f"""
WITH listed AS (SELECT DISTINCT path FROM ({LIST_LANDING_SQL}) x),
loads AS (SELECT file_path, count(*) AS n FROM load_history WHERE status = 'LOADED' GROUP BY 1)
SELECT path AS file_path, 'pending' AS state, CAST(0 AS BIGINT) AS times_loaded FROM listed
WHERE path NOT IN (SELECT file_path FROM loads)
UNION ALL
SELECT file_path, 'missing_from_landing', n FROM loads WHERE file_path NOT IN (SELECT path FROM listed)
"""

FILE_SCHEMA_DRIFT_SQL = """
SELECT DISTINCT file_path, 'bigint' AS timestamp_type, 'bigint' AS code_type, 'int' AS id_type,
  'airport_fee' AS airport_fee_name, false AS has_cbd_fee FROM trip_records_v1
UNION ALL
SELECT DISTINCT file_path, 'timestamp_ntz', 'double', 'bigint', 'Airport_fee', true FROM trip_records
"""

LOAD_SEED_ZONES_SQL = """
SELECT CAST(LocationID AS BIGINT) AS LocationID, Borough, Zone, service_zone FROM zone_lookup
"""

LOAD_SEED_VENDORS_SQL = "SELECT CAST(vendor_id AS BIGINT) AS vendor_id, vendor_name FROM vendor_lookup"

# The conformed raw rows of both layouts, with their file key.
CONFORM_SCHEMA_SQL = """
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
SELECT CAST(VendorID AS BIGINT), CAST(tpep_pickup_datetime AS TIMESTAMP), CAST(tpep_dropoff_datetime AS TIMESTAMP),
  CAST(passenger_count AS DOUBLE), trip_distance, CAST(RatecodeID AS DOUBLE), store_and_fwd_flag,
  CAST(PULocationID AS BIGINT), CAST(DOLocationID AS BIGINT), CAST(payment_type AS DOUBLE), fare_amount, extra,
  mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee,
  cbd_congestion_fee, file_path
FROM trip_records
"""

ATTACH_LINEAGE_SQL = f"""
SELECT * EXCLUDE (file_path), TIMESTAMP '2026-08-01 06:00:00' AS _ingested_at,
  CASE WHEN starts_with(file_path, 'raw/') THEN substr(file_path, 5) ELSE file_path END AS _source_file
FROM ({CONFORM_SCHEMA_SQL}) c
"""

LOAD_RAW_SQL = f"""
SELECT * EXCLUDE (file_path), TIMESTAMP '2026-08-01 06:00:00' AS _ingested_at,
  CASE WHEN starts_with(file_path, 'raw/') THEN substr(file_path, 5) ELSE file_path END AS _source_file
FROM ({CONFORM_SCHEMA_SQL}) c
WHERE file_path IN (SELECT path FROM ({LIST_LANDING_SQL}) l)
  AND file_path NOT IN (SELECT file_path FROM load_history WHERE status = 'LOADED')
"""

RELOAD_RAW_SQL = f"""
SELECT * EXCLUDE (file_path), TIMESTAMP '2026-08-01 06:00:00' AS _ingested_at,
  CASE WHEN starts_with(file_path, 'raw/') THEN substr(file_path, 5) ELSE file_path END AS _source_file
FROM ({CONFORM_SCHEMA_SQL}) c
WHERE file_path IN (SELECT path FROM ({LIST_LANDING_SQL}) l)
"""

RELOAD_FILES_SQL = f"""
SELECT * FROM ({RELOAD_RAW_SQL}) r
WHERE contains(_source_file, 'cab_trips_2024-03') OR contains(_source_file, 'cab_trips_2024-13')
"""

STALE_LOADED_FILES_SQL = f"""
SELECT l.path AS file_path, l.modified, h.last_loaded_at
FROM ({LIST_LANDING_SQL}) l
JOIN (SELECT file_path, max(loaded_at) AS last_loaded_at
      FROM load_history WHERE status = 'LOADED' GROUP BY 1) h ON l.path = h.file_path
WHERE l.modified > h.last_loaded_at
"""

FILE_LOAD_LATENCY_SQL = f"""
SELECT l.path, l.modified, h.first_loaded_at, h.last_loaded_at,
  CAST(date_diff('day', CAST(l.modified AS DATE), CAST(h.first_loaded_at AS DATE)) AS INTEGER) AS latency_days
FROM ({LIST_LANDING_SQL}) l
JOIN (SELECT file_path, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
      FROM load_history WHERE status = 'LOADED' GROUP BY 1) h ON l.path = h.file_path
"""

OVERLAPPING_DELIVERIES_SQL = f"""
WITH rows AS (
  SELECT * RENAME (file_path AS delivery) FROM ({CONFORM_SCHEMA_SQL}) c
  UNION ALL BY NAME
  SELECT * EXCLUDE (release_id), CAST(release_id AS VARCHAR) AS delivery FROM release_trips
),
sizes AS (SELECT delivery, count(*) AS n FROM rows GROUP BY 1),
copies AS (SELECT delivery, row({', '.join(RAW_FIELD_NAMES)}) AS trip, count(*) AS n FROM rows GROUP BY ALL)
SELECT a.delivery AS delivery_a, b.delivery AS delivery_b, any_value(sa.n) AS trips_a, any_value(sb.n) AS trips_b,
  CAST(sum(least(a.n, b.n)) AS BIGINT) AS shared_trips
FROM copies a JOIN copies b ON a.trip IS NOT DISTINCT FROM b.trip AND a.delivery < b.delivery
JOIN sizes sa ON sa.delivery = a.delivery JOIN sizes sb ON sb.delivery = b.delivery
GROUP BY 1, 2
"""
