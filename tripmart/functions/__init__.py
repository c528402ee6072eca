"""Column expressions shared by every layer: built-in Spark functions only."""

from tripmart.functions.files import (
    file_end_date,
    file_month,
    file_start_date,
    file_year,
    month_file_key,
    month_prefix,
    month_start,
    strip_root,
)
from tripmart.functions.money import sum_cents, tip_percentage, to_cents
from tripmart.functions.timefields import (
    days_between,
    epoch_micros_to_ntz,
    minute_boundaries,
    pickup_hour,
    validity_horizon,
)
from tripmart.functions.validity import (
    is_quarantined,
    is_valid,
    quarantine_reason,
    split_status,
    trip_validity,
)

__all__ = [
    "days_between",
    "epoch_micros_to_ntz",
    "file_end_date",
    "file_month",
    "file_start_date",
    "file_year",
    "is_quarantined",
    "is_valid",
    "minute_boundaries",
    "month_file_key",
    "month_prefix",
    "month_start",
    "pickup_hour",
    "quarantine_reason",
    "split_status",
    "strip_root",
    "sum_cents",
    "tip_percentage",
    "to_cents",
    "trip_validity",
    "validity_horizon",
]
