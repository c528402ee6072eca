"""Zone-less time arithmetic.

Trip times are wall-clock values without a zone (``timestamp_ntz``).  Every
expression here works on the written fields, so results never depend on the
session time zone or on daylight-saving shifts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The zone-less epoch as SQL text.
NTZ_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, built from text so no zone applies."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: dt.date) -> Column:
    """A date literal built from text."""
    return F.lit(value.isoformat()).cast("date")


def ntz_epoch() -> Column:
    return ntz_literal("1970-01-01 00:00:00")


def ntz_from_instant(ts: Column) -> Column:
    """The UTC wall clock of a zone-adjusted timestamp, in every session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), ntz_epoch())


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros_to_ntz(micros: Column | str) -> Column:
    """Read an integer as epoch microseconds, as a zone-less timestamp.

    1704067200123456 becomes 2024-01-01 00:00:00.123456 in every session
    zone; NULL stays NULL.
    """
    return F.timestamp_add("MICROSECOND", _col(micros).cast("long"), ntz_epoch())


def validity_horizon(as_of: Column | dt.date | str) -> Column:
    """Exclusive upper bound of plausible pickups: midnight of as_of + 1 month.

    A day past the next month's end clamps to its last day, so 2024-01-31
    gives 2024-02-29 00:00:00.
    """
    if isinstance(as_of, dt.datetime):
        day = date_literal(as_of.date())
    elif isinstance(as_of, dt.date):
        day = date_literal(as_of)
    else:
        day = _col(as_of).cast("date")
    return F.add_months(day, 1).cast("timestamp_ntz")


def pickup_hour(ts: Column | str) -> Column:
    """Hour of day, 0-23, of the written zone-less time."""
    return F.hour(_col(ts))


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minutes between the two times after truncating each to the minute.

    Computed from the written date, hour and minute fields: 08:59:50 to
    09:00:10 is 1, 08:00:00 to 08:00:59 is 0, reversed trips are negative.
    """
    s, e = _col(start), _col(end)
    days = F.datediff(e.cast("date"), s.cast("date")).cast("long")
    return (
        days * F.lit(1440)
        + (F.hour(e) - F.hour(s)).cast("long") * F.lit(60)
        + (F.minute(e) - F.minute(s)).cast("long")
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))
