"""Audit analytics on expense amounts: quantiles, anomaly detection and sampling."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    greatest,
    left,
    lit,
    percentile_approx,
    when,
)

from apportion.functions.dates import month_start
from apportion.functions.money import total, integer_divide
from apportion.model import MONEY_TOTAL
from apportion.operators.joins import skew_safe_join
from apportion.operators.ordering import with_running_totals

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# First-digit probabilities under Benford's law, and the chi-square critical value at p = 0.001.
BENFORD_PROBABILITIES = {digit: math.log10(1 + 1 / digit) for digit in range(1, 10)}
CHI_SQUARE_THRESHOLD = 26.124


def amount_outliers(
    entries: DataFrame, iqr_multiplier: int = 3, min_entries: int = 8
) -> DataFrame:
    """Return expenses that are high outliers for their center and category.

    An outlier is more than ``iqr_multiplier`` interquartile ranges above the upper quartile. Quartiles are exact:
    the values at ranks ceil(n/4) and ceil(3n/4) of n sorted amounts. Groups with fewer than ``min_entries``
    entries are skipped.
    """
    group_cols = ["center_id", "category"]
    amount_counts = entries.groupBy(*group_cols, "amount_usd").count()
    ranked = with_running_totals(
        amount_counts, group_cols, ["amount_usd"], {"last_place": col("count")}
    )
    group_sizes = (
        entries.groupBy(*group_cols)
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= min_entries)
    )

    def quartile(number: int) -> Column:
        return F.min(
            when(col("last_place") * 4 >= col("size") * number, col("amount_usd"))
        )

    quartiles = (
        skew_safe_join(ranked, group_sizes, group_cols)
        .groupBy(*group_cols)
        .agg(quartile(1).alias("lower_quartile"), quartile(3).alias("upper_quartile"))
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    is_outlier = col("amount_usd") > q3 + (q3 - q1) * iqr_multiplier
    return skew_safe_join(entries, quartiles, group_cols, where=is_outlier).select(
        col("id").alias("cost_entry_id"), *group_cols, "amount_usd", q1, q3
    )


def monetary_unit_sample(
    entries: DataFrame,
    first_point: Decimal = Decimal("7500.00"),
    interval: Decimal = Decimal("25000.00"),
) -> DataFrame:
    """Select a deterministic audit sample in which every dollar has the same chance of selection.

    Amounts are accumulated in id order, with a sampling point at ``first_point`` and then every
    ``interval``. ``hit_count`` is the number of sampling points within an expense's cumulative range.
    """
    if interval <= 0:
        raise ValueError("the interval must be positive")

    def count_points_up_to(position: Column) -> Column:
        return when(position < first_point, 0).otherwise(
            integer_divide(position - first_point, interval) + 1
        )

    sums = {"cumulative_amount": col("amount_usd")}
    cumulative_amount = col("cumulative_amount")
    hits = count_points_up_to(cumulative_amount) - count_points_up_to(
        cumulative_amount - col("amount_usd")
    )
    return (
        with_running_totals(
            entries.select(col("id").alias("cost_entry_id"), "amount_usd"),
            [],
            ["cost_entry_id"],
            sums,
        )
        .select(
            "cost_entry_id",
            "amount_usd",
            col("cumulative_amount").cast(MONEY_TOTAL),
            hits.alias("hit_count"),
        )
        .filter(col("hit_count") > 0)
    )


def approx_amount_quantiles(entries: DataFrame, accuracy: int = 500) -> DataFrame:
    """Estimate amount quantiles per category and month, with a relative rank error of at most ``1 / accuracy``.

    Each task shuffles about ``accuracy`` amounts per group, so a much higher value would barely shrink a hot group.
    """
    estimates = percentile_approx("amount_usd", list(QUANTILES.values()), accuracy)
    return (
        entries.groupBy("category", month_start("incurred_on").alias("month"))
        .agg(F.count("*").alias("entry_count"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("estimates")
    )


def find_split_purchases(
    entries: DataFrame, limit: Decimal = Decimal("1000.00")
) -> DataFrame:
    """Find same-day payments from a center to a vendor that are each below ``limit`` but total ``limit`` or more.

    Splitting a purchase is a common way to bypass an approval limit. Zero amounts are ignored.
    """
    return (
        entries.filter((col("amount_usd") > 0) & (col("amount_usd") < limit))
        .groupBy("center_id", "vendor", "incurred_on")
        .agg(
            F.count("*").alias("entry_count"),
            total("amount_usd").alias("total_spend"),
            F.max("amount_usd").alias("largest_amount"),
            F.min("id").alias("first_entry_id"),
        )
        .filter(col("total_spend") >= limit)
    )


def first_digit_test(entries: DataFrame, min_amounts: int = 110) -> DataFrame:
    """Run a chi-square test per center against Benford's law, which fabricated amounts tend to violate.

    Uses distinct amounts of 10.00 or more, so recurring charges and duplicates do not bias the result. Centers with
    fewer than ``min_amounts`` are excluded; the default gives an expected count of five for the digit 9.
    ``overused_digit`` is the digit that most exceeds its expected count, with ties broken by lowest digit.
    """
    amounts = (
        entries.filter(col("amount_usd") >= 10)
        .select("center_id", "amount_usd")
        .distinct()
    )
    first_digit = left(col("amount_usd").cast("string"), lit(1))
    count = F.count("*")
    excess = {
        digit: count_if(first_digit == str(digit)) - count * prob
        for digit, prob in BENFORD_PROBABILITIES.items()
    }
    chi_square = sum(
        excess[digit] ** 2 / (count * prob)
        for digit, prob in BENFORD_PROBABILITIES.items()
    )
    overused_digit = array_position(
        array(*excess.values()), greatest(*excess.values())
    ).cast("int")
    return (
        amounts.groupBy("center_id")
        .agg(
            count.alias("amount_count"),
            chi_square.alias("chi_square"),
            overused_digit.alias("overused_digit"),
        )
        .filter(col("amount_count") >= min_amounts)
        .withColumn("is_suspect", col("chi_square") > CHI_SQUARE_THRESHOLD)
    )
