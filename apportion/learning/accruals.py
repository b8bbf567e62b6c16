"""Estimate month-end accruals for spend that has been incurred but not yet loaded."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, last_day, lit, size, when

from apportion.functions.dates import day_literal, month_index, month_start, utc_date
from apportion.functions.money import coalesce_to_zero, total


def late_spend_accruals(entries_df: DataFrame, close_date: date) -> DataFrame:
    """Return ``loaded_spend`` and the estimated ``accrual`` per center and month, as of ``close_date``'s month end.

    Uses the chain ladder method. Development factors are estimated from how entry counts for earlier months grew
    with each month of lag, and each month's loaded spend is scaled by its remaining factors. Using counts keeps
    mistyped amounts from distorting the factors. Entries loaded before their incurred month have a lag of 0.

    ``loaded_later`` is the spend loaded after the close. It is for evaluation only and does not affect the estimate.
    """
    incurred_month = month_index("incurred_on")
    lag = greatest(month_index(utc_date("created_at")) - incurred_month, lit(0))
    df = entries_df.filter(col("incurred_on") <= last_day(day_literal(close_date)))
    df = df.withColumns(
        {"age": month_index(day_literal(close_date)) - incurred_month, "lag": lag}
    )
    is_loaded = col("lag") <= col("age")

    # Safe to collect: one row per pair of calendar months.
    triangle = {
        (age, lag): count
        for age, lag, count in df.filter(is_loaded)
        .groupBy("age", "lag")
        .count()
        .collect()
    }
    factors = _cumulative_development_factors(triangle)
    num_remaining_lags = size(
        F.filter(lit([0, *factors]), lambda lag: lag > col("age"))
    )
    accrual_rate = lit([1.0, *factors.values()])[num_remaining_lags] - 1
    return (
        df.groupBy("center_id", month_start("incurred_on").alias("month"), "age")
        .agg(
            total(when(is_loaded, col("amount_usd"))).alias("loaded_spend"),
            total(when(~is_loaded, col("amount_usd"))).alias("loaded_later"),
        )
        .withColumn("accrual", coalesce_to_zero(col("loaded_spend") * accrual_rate))
        .select("center_id", "month", "loaded_spend", "accrual", "loaded_later")
    )


def _cumulative_development_factors(
    triangle: Mapping[tuple[int, int], int],
) -> dict[int, float]:
    """Map each observed nonzero lag, longest first, to the product of the factors for that lag and all longer ones."""
    cumulative, factors = 1.0, {}
    for current_lag in sorted({lag for _, lag in triangle if lag}, reverse=True):
        prior_count = sum(
            count for (age, lag), count in triangle.items() if lag < current_lag <= age
        )
        incremental_count = sum(
            count for (_, lag), count in triangle.items() if lag == current_lag
        )
        factors[current_lag] = cumulative = cumulative * (
            1 + incremental_count / prior_count if prior_count else 1
        )
    return factors
