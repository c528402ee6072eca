"""Money arithmetic.

Amounts are dollars with cents held as doubles.  Sums are taken in whole
cents as exact integers, so they do not depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(amount: Column | str) -> Column:
    """The amount as a whole number of cents; NULL and NaN, which is no amount either, give NULL."""
    return F.round(without_nan(amount) * F.lit(100)).cast("long")


def without_nan(value: Column | str) -> Column:
    """The value, or NULL where it is NaN, so that one broken row cannot spoil a sum."""
    return F.nanvl(_col(value).cast("double"), F.lit(None).cast("double"))


def sum_cents(amount: Column | str) -> Column:
    """Exact sum of the non-NULL amounts, as dollars; NULL if all are NULL."""
    return (F.sum(to_cents(amount)) / F.lit(100)).cast("double")


def cents_to_dollars(cents: Column | str) -> Column:
    """A sum of cents back to dollars as a double."""
    return (_col(cents) / F.lit(100)).cast("double")


def tip_percentage(tip: Column | str, fare: Column | str) -> Column:
    """Tip as a percentage of the fare; NULL for a zero or NULL fare."""
    return F.try_divide(_col(tip), _col(fare)) * F.lit(100)


def exact_tip_percentage(tip: Column | str, fare: Column | str) -> Column:
    """The percentage as a decimal, whose sums do not depend on the order of the trips; NULL for NaN."""
    return without_nan(tip_percentage(tip, fare)).cast("decimal(28,12)")
