"""Tests for money functions, parsing and date ranges, using exact Python arithmetic as the reference."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from apportion import DateRange
from apportion.functions.money import percent_of, prorate, share_of
from apportion.functions.parsing import conversion_error, try_parse
from apportion.model import DATE, MONEY, MONEY_TOTAL, PERCENT, TEXT
from apportion.sources.tables import create_local_df
from tests.builders import days
from tests.support import values

few_examples = settings(max_examples=8, deadline=None, database=None)


def decimal_strategy(low: int, high: int):
    return st.integers(low, high).map(lambda unscaled: Decimal(unscaled).scaleb(-2))


def batch_strategy(*column_strategies):
    return st.lists(st.tuples(*column_strategies), min_size=40, max_size=80)


def round_to_cents(value: Fraction) -> Decimal:
    return Decimal(floor(value * 100 + Fraction(1, 2))).scaleb(-2)


def evaluate(spark, function, data_types, rows):
    columns = {f"c{index}": data_type for index, data_type in enumerate(data_types)}
    return [
        row[0]
        for row in create_local_df(spark, columns, rows)
        .select(function(*map(col, columns)))
        .collect()
    ]


@pytest.mark.parametrize(
    ("amount", "percent", "expected"),
    [
        ("0.01", "50", "0.01"),
        ("0.05", "50", "0.03"),
        ("0.10", "33.34", "0.03"),
        ("0.29", "50", "0.15"),
        ("0.70", "45", "0.32"),
        ("9999999999.99", "100", "9999999999.99"),
    ],
)
def test_share_of_rounds_half_up_without_float_error(spark, amount, percent, expected):
    assert evaluate(
        spark, share_of, [MONEY, PERCENT], [(Decimal(amount), Decimal(percent))]
    ) == [Decimal(expected)]


@few_examples
@given(batch_strategy(decimal_strategy(0, 10**12 - 1), decimal_strategy(1, 10_000)))
def test_share_of_matches_exact_arithmetic(spark, rows):
    expected = [
        round_to_cents(Fraction(amount) * Fraction(percent) / 100)
        for amount, percent in rows
    ]
    assert evaluate(spark, share_of, [MONEY, PERCENT], rows) == expected


@few_examples
@given(batch_strategy(decimal_strategy(0, 10**15), decimal_strategy(0, 10**12 - 1)))
def test_percent_of_avoids_double_rounding(spark, rows):
    rows = [*rows, (Decimal("9999499999.99"), Decimal("9999999999.99"))]
    expected = [
        round_to_cents(Fraction(part) * 100 / Fraction(amount)) if amount else 0
        for part, amount in rows
    ]
    assert expected[-1] == Decimal("99.99")
    assert evaluate(spark, percent_of, [MONEY_TOTAL, MONEY], rows) == expected


@few_examples
@given(
    batch_strategy(
        decimal_strategy(0, 10**18),
        decimal_strategy(0, 10**18),
        decimal_strategy(1, 10**18),
    )
)
def test_prorate_is_exact_for_large_totals(spark, rows):
    rows = [(amount, part, part + remainder) for amount, part, remainder in rows]
    expected = [
        round_to_cents(Fraction(amount) * Fraction(part) / Fraction(total))
        for amount, part, total in rows
    ]
    assert evaluate(spark, prorate, [MONEY_TOTAL] * 3, rows) == expected


# The malformed strings are synthetic test data.
@pytest.mark.parametrize(
    ("kind", "text", "value", "error"),
    [
        (DATE, " 2024-02-29 ", "2024-02-29", None),
        (DATE, "0001-01-01", "0001-01-01", None),
        (DATE, "1582-10-10", "1582-10-10", None),
        (DATE, None, None, None),
        *[
            (DATE, text, None, "bad_date")
            for text in ("", "2025", "2025-8-1", "2025-08-01\n")
        ],
        *[(DATE, text, None, "bad_date") for text in ("2025-02-29", "0000-01-01")],
        (MONEY, "+007.005", "7.01", None),
        (MONEY, "-0.004", "0.00", None),
        (MONEY, "-0.005", "-0.01", None),
        (MONEY, "0.004" + "9" * 50, "0.00", None),
        (MONEY, "9999999999.994", "9999999999.99", None),
        (MONEY, "9999999999.995", None, "overflow"),
        (PERCENT, "-999.995", None, "overflow"),
        *[
            (MONEY, text, None, "bad_number")
            for text in ("", "NaN", "1e3", "1,000", ".5", "5.", "\t5", "\u0665")
        ],
    ],
)
def test_parses_feed_text_and_reports_conversion_errors(
    spark, kind, text, value, error
):
    parsed_df = create_local_df(spark, {"text": TEXT}, [(text,)]).withColumn(
        "value", try_parse(col("text"), kind)
    )
    validated_df = parsed_df.withColumn(
        "error", conversion_error(col("text"), col("value"), kind)
    )
    assert values(validated_df, "value", "error") == [(value, error)]


def test_date_range_months():
    assert days("2024-11-30", "2025-01-01").months() == {
        date(2024, 11, 1),
        date(2024, 12, 1),
        date(2025, 1, 1),
    }
    assert days("2025-01-20", "2025-01-10").months() == set()
    assert DateRange(date(2025, 1, 1), None).months() == set()


@pytest.mark.parametrize("bound", ["2025-01-01", datetime(2025, 1, 1)])
def test_date_range_rejects_non_date_bounds(bound):
    with pytest.raises(TypeError):
        DateRange(bound, None)
