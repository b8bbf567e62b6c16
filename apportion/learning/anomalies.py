"""Rank expenses by anomaly score for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    desc,
    floor,
    greatest,
    lit,
    log2,
    signum,
    struct,
    weekday,
    when,
    xxhash64,
)

from apportion.functions.dates import utc_date
from apportion.model import RULE_METHOD
from apportion.operators.joins import skew_safe_join
from apportion.operators.ordering import with_running_totals
from apportion.scratch import materialize


def entry_anomaly_scores(entries_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Score and rank every expense on four signals, reporting the highest-scoring one as ``main_reason``.

    - ``amount``: order of magnitude, compared within the category;
    - ``vendor``: vendor, compared within the category;
    - ``timing``: load delay and whether it was incurred on a weekend, compared across all expenses;
    - ``by_hand``: whether it was manually allocated and, if so, over-allocated, compared within the center.

    Scores are in bits: 10 means that 1 in 1024 expenses in the peer group is at least as rare. The four scores
    share a scale, so ``anomaly_score`` is their unweighted sum. Rank 1 is the most anomalous.
    """
    allocation_totals_df = ledger_df.groupBy("cost_entry_id").agg(
        bool_or(col("method") != RULE_METHOD).alias("by_hand"),
        F.sum("allocated_amount").alias("allocated"),
    )
    joined_df = entries_df.withColumnRenamed("id", "cost_entry_id").join(
        allocation_totals_df, "cost_entry_id", "left"
    )
    signals = _anomaly_signals()
    join_keys = {name: (f"{name}_peers", f"{name}_trait") for name in signals}
    features = [
        expr.alias(key)
        for name in signals
        for key, expr in zip(join_keys[name], signals[name], strict=True)
    ]
    features_df = materialize(
        joined_df.select("cost_entry_id", "amount_usd", *features)
    )

    df = features_df
    for name, key in join_keys.items():
        df = skew_safe_join(
            df,
            _compute_rarity_scores(features_df, *key).toDF(*key, f"{name}_score"),
            key,
        ).drop(*key)

    scores = {name: col(f"{name}_score") for name in signals}
    reasons = [
        struct(score.alias("score"), lit(name).alias("name"))
        for name, score in scores.items()
    ]
    df = df.withColumns(
        {
            "anomaly_score": sum(scores.values()),
            "main_reason": greatest(*reasons)["name"],
        }
    )
    return with_running_totals(
        df, [], [desc("anomaly_score"), "cost_entry_id"], {"anomaly_rank": lit(1)}
    )


def _anomaly_signals() -> dict[str, tuple[Column, Column]]:
    """Return the peer group key and feature expression for each signal."""
    load_delay_days = datediff(utc_date("created_at"), "incurred_on")
    is_weekend = weekday("incurred_on") >= 5
    is_overallocated = col("allocated") > col("amount_usd")
    return {
        "amount": (xxhash64("category"), _magnitude_bucket(col("amount_usd"))),
        "vendor": (xxhash64("category"), xxhash64("vendor")),
        "timing": (
            lit(0),
            _magnitude_bucket(load_delay_days) * 2 + is_weekend.cast("int"),
        ),
        "by_hand": (
            col("center_id"),
            when(col("by_hand"), 1 + is_overallocated.cast("int")).otherwise(0),
        ),
    }


def _magnitude_bucket(value: Column) -> Column:
    """Bucket ``value`` on a signed log2 scale."""
    return (signum(value) * floor(log2(F.abs(value) + 1))).cast("int")


def _compute_rarity_scores(
    df: DataFrame, group_col: str, feature_col: str
) -> DataFrame:
    """Score each feature value as -log2 of the fraction of its group's rows whose value is at least as rare.

    Each window partition holds only a group's distinct frequencies: fewer than sqrt(2n) for a group of n rows.
    """
    counts_df = materialize(df.groupBy(group_col, feature_col).count())
    window = Window.partitionBy(group_col)
    score = log2(
        F.sum("rows").over(window) / F.sum("rows").over(window.orderBy("count"))
    )
    frequencies_df = (
        counts_df.groupBy(group_col, "count")
        .agg(F.sum("count").alias("rows"))
        .withColumn("bits", score)
    )
    return skew_safe_join(counts_df, frequencies_df, [group_col, "count"]).select(
        group_col, feature_col, "bits"
    )
