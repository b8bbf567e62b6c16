"""Forecast each center's monthly spend."""

from __future__ import annotations

from collections.abc import Mapping
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    create_map,
    explode,
    floor,
    greatest,
    least,
    lit,
    make_date,
    sort_array,
    struct,
)

from apportion.functions.dates import month_index
from apportion.functions.money import coalesce_to_zero
from apportion.operators.totals import center_month_spend

# Months below this fraction of the typical entry count are outliers and are excluded from seasonality and trend.
OUTLIER_SHARE = 0.1

# Damping factor for last year's seasonal deviation, which is partly noise.
SEASONAL_WEIGHT = 0.5


def forecast_center_spend(
    entries_df: DataFrame, horizon: int = 3, held_out: int = 0
) -> DataFrame:
    """Return each center's ``forecast_spend`` for the next ``horizon`` months, with its ``actual_spend`` to date.

    For backtesting, the latest ``held_out`` months are excluded from training and the forecast starts
    at the first holdout month.

    A single center has too few entries to estimate seasonality or trend, so both come from monthly entry counts
    across all centers. A center's level is the interquartile mean of its monthly spend per unit of that activity,
    including months with no spend, which makes it robust to mistyped amounts. Months are weighted by activity,
    so an entry with a mistyped year does not make all centers appear inactive since that year.
    """
    # Safe to collect: one row per calendar month.
    activity = dict(entries_df.groupBy(month_index("incurred_on")).count().collect())
    start_month = max(activity, default=0) + 1 - held_out
    history = {
        month: count for month, count in activity.items() if month < start_month
    } or {start_month - 1: 1}
    forecast = {
        month: _forecast_activity(history, month)
        for month in range(start_month, start_month + horizon)
    }

    spend_df = center_month_spend(entries_df).withColumn("number", month_index("month"))
    weight = _map_lookup(history, "number")
    rates = collect_list(
        struct((col("total_spend") / weight).alias("value"), weight.alias("weight"))
    )
    return (
        spend_df.filter(col("number") < start_month)
        .groupBy("center_id")
        .agg(sort_array(rates, asc=False).alias("rates"))
        .select(
            "center_id",
            _weighted_interquartile_mean("rates", sum(history.values())).alias("level"),
        )
        .withColumn("number", explode(lit(list(forecast))))
        .join(spend_df, ["center_id", "number"], "left")
        .select(
            "center_id",
            make_date(floor(col("number") / 12), col("number") % 12 + 1, lit(1)).alias(
                "month"
            ),
            coalesce_to_zero("total_spend").alias("actual_spend"),
            (col("level") * _map_lookup(forecast, "number")).alias("forecast_spend"),
        )
    )


def _forecast_activity(history: Mapping[int, int], target_month: int) -> float:
    """Blend the trailing 12-month average with a seasonal naive forecast scaled by year-over-year growth."""
    typical_count = fmean(history.values(), weights=history.values())
    history = {
        month: count
        for month, count in history.items()
        if count >= OUTLIER_SHARE * typical_count
    }
    trailing_months = sorted(history)[-12:]
    trailing_avg = fmean(history[month] for month in trailing_months)
    yoy_months = [month for month in trailing_months if history.get(month - 12)]
    if not yoy_months or not history.get(target_month - 12):
        return trailing_avg
    yoy_growth = sum(history[month] for month in yoy_months) / sum(
        history[month - 12] for month in yoy_months
    )
    return (
        trailing_avg
        + (history[target_month - 12] * yoy_growth - trailing_avg) * SEASONAL_WEIGHT
    )


def _map_lookup(values: Mapping[int, float], key: str) -> Column:
    return create_map(
        *(
            lit(item)
            for month, value in values.items()
            for item in (month, float(value))
        )
    )[col(key)]


def _weighted_interquartile_mean(sorted_col: str, total_weight: float) -> Column:
    """Return the weighted interquartile mean of a descending array, assigning any missing weight to the value 0."""

    def accumulate(acc: Column, x: Column) -> Column:
        cum_weight = acc["reached"] + x["weight"]
        overlap = least(cum_weight, lit(0.75 * total_weight)) - greatest(
            acc["reached"], lit(total_weight / 4)
        )
        weighted_sum = acc["sum"] + x["value"] * greatest(overlap, lit(0.0))
        return struct(cum_weight.alias("reached"), weighted_sum.alias("sum"))

    initial_value = struct(lit(0.0).alias("reached"), lit(0.0).alias("sum"))
    return aggregate(sorted_col, initial_value, accumulate)["sum"] / (total_weight / 2)
