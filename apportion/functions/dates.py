"""Date, month and date range helpers, all independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    month,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400

# Month filter for a read or write, given as month start dates; None means all months.
Months = Collection[date] | None


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``start`` to ``end``.

    The range is empty if ``start`` is after ``end`` or either bound is None.
    """

    start: date | None
    end: date | None

    def __post_init__(self) -> None:
        for bound in (self.start, self.end):
            if bound is not None and type(bound) is not date:
                raise TypeError(f"a range is bounded by dates, not by {bound!r}")

    def __str__(self) -> str:
        return f"{self.start} to {self.end}"

    @property
    def is_empty(self) -> bool:
        return self.start is None or self.end is None or self.start > self.end

    def months(self) -> set[date]:
        """Return the first day of every month that overlaps the range."""
        if self.is_empty:
            return set()
        start_index, end_index = (
            day.year * 12 + day.month - 1 for day in (self.start, self.end)
        )
        return {
            date(index // 12, index % 12 + 1, 1)
            for index in range(start_index, end_index + 1)
        }

    def contains(self, day: str) -> Column:
        return (
            lit(False)
            if self.is_empty
            else col(day).between(day_literal(self.start), day_literal(self.end))
        )

    def overlaps(self, start: str, end: str) -> Column:
        """Check whether the period between two date columns overlaps this range. A null ``end`` is open-ended."""
        if self.is_empty:
            return lit(False)
        return (col(start) <= day_literal(self.end)) & (
            col(end).isNull() | (col(end) >= day_literal(self.start))
        )


def day_literal(day: date) -> Column:
    """Build a date literal by casting a string, since ``lit`` fails on dates before the year 1000."""
    return lit(day.isoformat()).cast("date")


def within(day: str, start: str, end: str) -> Column:
    """Check whether ``day`` is between ``start`` and ``end``, inclusive. A null ``end`` is open-ended."""
    return (col(day) >= col(start)) & (col(end).isNull() | (col(day) <= col(end)))


def month_start(day: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return trunc(day, "month")


def in_months(day: str, months: Collection[date]) -> Column:
    """Check whether ``day`` falls in one of ``months``, adding a range filter to allow predicate pushdown."""
    if not months:
        return lit(False)
    range_filter = col(day).between(
        day_literal(min(months)), last_day(day_literal(max(months)))
    )
    return range_filter & month_start(day).isin(list(map(day_literal, months)))


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(day) * 12 + month(day) - 1


def utc_midnight(day: Column) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
