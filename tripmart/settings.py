"""Run parameters and the shared scratch location.

Defaults mirror the pipeline's conventions: the dataset name in file keys,
the landing root prefix, the first plausible pickup, the three-month
publishing lag and the fourteen days a run waits for the publisher.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

DATASET = "cab_trips"
LANDING_ROOT_PREFIX = "raw/"
TEMP_PREFIX = "_tmp/"
VALID_FROM = dt.datetime(2020, 1, 1)
LAG_MONTHS = 3
OVERDUE_AFTER_DAYS = 14

# Jobs over a folder of tables evaluate the split as of this pinned run date
# and stamp loads with this pinned load time, so that reruns reproduce their
# results.  The session settings ``tripmart.as_of`` (YYYY-MM-DD) and
# ``tripmart.load_time`` (YYYY-MM-DD HH:MM:SS) override them.
PINNED_AS_OF = dt.date(2026, 8, 1)
PINNED_LOAD_TIME = dt.datetime(2026, 8, 1, 6, 0, 0)

# The month that the job landing a single month asks for.
REQUESTED_MONTH = (2025, 9)

# Lookups larger than this are never broadcast.
BROADCAST_MAX_ROWS = 100_000

# File lists (landing keys) larger than this are joined by shuffle instead of
# broadcast; a million keys of ~100 bytes stay far below executor memory.
FILE_LIST_MAX_ROWS = 1_000_000


def run_as_of(spark: SparkSession) -> dt.date:
    """The as-of date of a job: the session setting, else the pinned date."""
    value = spark.conf.get("tripmart.as_of", None)
    return dt.date.fromisoformat(value) if value else PINNED_AS_OF


def run_load_time(spark: SparkSession) -> dt.datetime:
    """The load time of a job: the session setting, else the pinned time."""
    value = spark.conf.get("tripmart.load_time", None)
    return dt.datetime.fromisoformat(value) if value else PINNED_LOAD_TIME


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or a directory already set on the
    context).  Only when neither is set in a local session, as in tests,
    is a fresh local folder created and registered; on a cluster, executors
    would each write to a disk of their own, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tripmart-{label}-{uuid.uuid4().hex[:12]}"


