"""Reference SQL (DuckDB dialect) of the plan jobs whose results are fixed.

Run over the input tables registered as views under their own names; the
test suite compares each with its Spark job.
"""

from __future__ import annotations

from tripmart.jobs.checks_sql import LAYER_COUNTS_SQL
from tripmart.jobs.models_sql import (
    MODEL_LAYERS_SQL,
    REVENUE_BY_BOROUGH_HOUR_SQL,
    STAGE_TRIPS_SQL,
    VENDOR_PERFORMANCE_SQL,
)

PUBLISH_VIEW_SQL = STAGE_TRIPS_SQL

PUBLISH_TABLE_SQL = REVENUE_BY_BOROUGH_HOUR_SQL

# The revenue mart over the trip files listed in landing: what merging newly
# loaded files into the mart of the previously loaded ones must give.
_LISTED_ONLY = (
    ") conformed WHERE file_path IN (SELECT path FROM landing_objects"
    " WHERE starts_with(path, 'raw/') AND ends_with(path, '.parquet'))"
)
REVENUE_MART_UPSERT_SQL = REVENUE_BY_BOROUGH_HOUR_SQL.replace(MODEL_LAYERS_SQL, MODEL_LAYERS_SQL.replace(") conformed", _LISTED_ONLY))

# Streamed marts and counts end equal to their batch counterparts.
STREAM_REVENUE_BY_BOROUGH_HOUR_SQL = REVENUE_BY_BOROUGH_HOUR_SQL

STREAM_VENDOR_PERFORMANCE_SQL = VENDOR_PERFORMANCE_SQL

STREAM_LAYER_COUNTS_SQL = LAYER_COUNTS_SQL
