"""Exact monetary arithmetic. Amounts stay decimals and are rounded half away from zero (HALF_UP)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when
from pyspark.sql.types import DataType

from apportion.model import LIMITS, MONEY, MONEY_TOTAL

CENT = Decimal("0.01")


def share_of(amount: Column, percent: Column) -> Column:
    """Return the given percentage of ``amount``, rounded once to cents."""
    return F.round(amount * percent * CENT, 2)


def to_cents(amount: Column | str) -> Column:
    """Convert a stored amount or percentage to an integer number of hundredths."""
    return (_to_column(amount) * 100).cast("long")


def from_cents(cents: Column) -> Column:
    return (cents.cast("decimal(14,0)") * CENT).cast(MONEY)


def integer_divide(dividend: Column, divisor: int | Decimal) -> Column:
    """Return the integer quotient of a non-negative ``dividend`` by ``divisor``. Unlike ``/``, this is exact."""
    return call_function("div", dividend, lit(divisor))


def coalesce_to_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TOTAL``, replacing null with 0."""
    return coalesce(_to_column(amount), lit(0)).cast(MONEY_TOTAL)


def total(amount: Column | str) -> Column:
    """Sum ``amount`` as ``MONEY_TOTAL``, returning 0 for empty or all-null input."""
    return coalesce_to_zero(F.sum(amount))


def percent_of(part: Column, amount: Column) -> Column:
    """Return ``part`` as a percentage of a single stored amount, to two decimal places, or 0 if the amount is 0.

    Downcasting ``part`` gives the quotient a scale of 15. With a 12-digit divisor, that is enough to
    distinguish an exact rounding tie from a value just below it.
    """
    return coalesce_to_zero(
        F.round(try_divide(part.cast("decimal(18,2)") * 100, amount), 2)
    )


def prorate(amount: Column, part: Column, whole: Column) -> Column:
    """Compute ``amount * part / whole`` for non-negative totals, rounded once to cents.

    Uses integer cents because decimal division loses too much scale at the precision used for totals.
    """
    amount, part, whole = (
        (value * 100).cast("decimal(24,0)") for value in (amount, part, whole)
    )
    dividend = amount * part * 2 + whole
    divisor = whole * 2
    return ((dividend - dividend % divisor) / divisor * CENT).cast(MONEY_TOTAL)


def safe_divide(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is 0."""
    return try_divide(_to_column(part).cast("double"), _to_column(whole).cast("double"))


def balance_status(actual: Column, expected: Column | int, zero_status: str) -> Column:
    """Return ``zero_status`` if ``actual`` is 0, else ``under``, ``over`` or ``balanced``, with no tolerance."""
    return (
        when(actual == 0, zero_status)
        .when(actual < expected, "under")
        .when(actual > expected, "over")
        .otherwise("balanced")
    )


def allocation_status() -> Column:
    """Derive an entry's allocation status from ``allocated_total`` and ``amount_usd``."""
    return balance_status(col("allocated_total"), col("amount_usd"), "unallocated")


def coverage_status() -> Column:
    """Derive a rule set's coverage status from ``total_percent``."""
    return balance_status(col("total_percent"), 100, "uncovered")


def is_within_limits(value: Column, data_type: DataType) -> Column:
    """Check whether an amount or percentage is in the valid range for its type. Null input returns null."""
    return value.between(*LIMITS[data_type])


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
