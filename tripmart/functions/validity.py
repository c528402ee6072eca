"""The plausibility rule that splits staged trips.

A trip is valid when its dropoff is not before its pickup and its pickup lies
in ``[2020-01-01, as_of + 1 month)``.  The rule keeps SQL's three-valued
logic: it is false when any part is false and NULL when a part is unknown,
so a NULL pickup is neither valid nor quarantined.  The quarantine is the
negation of the whole rule, never of a single part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.timefields import ntz_literal
from tripmart.settings import VALID_FROM


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_validity_sql(
    as_of: dt.date, pickup: str = "pickup_datetime", dropoff: str = "dropoff_datetime", valid_from: dt.datetime = VALID_FROM
) -> str:
    """The rule as SQL text over columns of the given names, for views kept as text."""
    horizon = f"CAST(add_months(DATE '{as_of:%Y-%m-%d}', 1) AS TIMESTAMP_NTZ)"
    return f"(`{dropoff}` >= `{pickup}` AND `{pickup}` >= TIMESTAMP_NTZ '{valid_from.isoformat(sep=' ')}' AND `{pickup}` < {horizon})"


def trip_validity(as_of: dt.date, **columns) -> Column:
    """Three-valued validity of a trip, evaluated as of ``as_of``."""
    return F.expr(trip_validity_sql(as_of, **columns))


def is_valid(as_of: dt.date, **kwargs) -> Column:
    """True only for trips the rule accepts."""
    return F.coalesce(trip_validity(as_of, **kwargs), F.lit(False))


def is_quarantined(as_of: dt.date, **kwargs) -> Column:
    """True only for trips the whole rule rejects."""
    return F.coalesce(~trip_validity(as_of, **kwargs), F.lit(False))


def split_status(validity: Column) -> Column:
    """'valid', 'quarantined' or 'undecided' for true, false or NULL."""
    return (
        F.when(validity, F.lit("valid"))
        .when(~validity, F.lit("quarantined"))
        .otherwise(F.lit("undecided"))
    )


def quarantine_reason(
    pickup: Column | str = "pickup_datetime",
    dropoff: Column | str = "dropoff_datetime",
    valid_from: dt.datetime = VALID_FROM,
) -> Column:
    """Cause of a quarantined trip: reversed, then too old, then too far ahead.

    Apply to quarantined trips only.  A NULL dropoff is not reversed.
    """
    p, d = _col(pickup), _col(dropoff)
    lower = ntz_literal(valid_from)
    return (
        F.when(F.coalesce(d < p, F.lit(False)), F.lit("reversed"))
        .when(F.coalesce(p < lower, F.lit(False)), F.lit("too_old"))
        .otherwise(F.lit("too_far_ahead"))
    )
