"""Strict parsing of date and number strings in feeds.

A plain cast is too permissive: it accepts ``2025`` as a date, ``1e3`` as a number, and tabs around either.
These parsers ignore only leading and trailing spaces and otherwise require an exact format match.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, trim, when
from pyspark.sql.types import DataType

from apportion.model import DATE, Feed

DATE_PATTERN = r"\A *(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *\z"
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def try_parse(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as a date or as a decimal rounded to the type's scale, returning null on failure."""
    return when(
        text.rlike(DATE_PATTERN if data_type == DATE else NUMBER_PATTERN),
        trim(text).try_cast(data_type),
    )


def conversion_error(text: Column, parsed: Column, data_type: DataType) -> Column:
    """Return ``bad_date``, ``bad_number`` or ``overflow`` if non-null ``text`` failed to parse, otherwise null."""
    if data_type == DATE:
        error_code = lit("bad_date")
    else:
        error_code = when(text.rlike(NUMBER_PATTERN), "overflow").otherwise(
            "bad_number"
        )
    return when(text.isNotNull() & parsed.isNull(), error_code)


def parse_feed_column(feed: Feed, col_name: str) -> Column:
    """Return a feed column as its target data type, parsing it if needed."""
    return (
        try_parse(col(col_name), feed.converted[col_name])
        if col_name in feed.converted
        else col(col_name)
    )
