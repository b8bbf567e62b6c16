"""Estimate allocation rule percentages for centers from historical allocations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from apportion.functions.money import safe_divide
from apportion.model import RULE_METHOD
from apportion.operators.joins import skew_safe_join, with_entry
from apportion.scratch import materialize

# Number of fitting iterations chained into one query plan before the result is materialized.
ITERATIONS_PER_PLAN = 2


def fit_rule_percents(
    entries: DataFrame, ledger: DataFrame, rules: DataFrame
) -> DataFrame:
    """Fit the per-cohort percentages that best reproduce the manual allocations of centers with no rules.

    Each percentage is the least-squares slope (no intercept) of allocated amount against entry amount, over the
    center's positive entries that have a manual allocation. A missing row for a cohort counts as 0.
    """
    manual_allocations = ledger.filter(col("method") != RULE_METHOD)
    centers_with_rules = rules.select("center_id").distinct()
    eligible_entries = skew_safe_join(
        entries.filter(col("amount_usd") > 0),
        centers_with_rules,
        ["center_id"],
        "left_anti",
    )
    amount = col("amount_usd")
    center_stats = (
        eligible_entries.join(
            manual_allocations.select(col("cost_entry_id").alias("id")).distinct(), "id"
        )
        .groupBy("center_id")
        .agg(F.sum(amount * amount).alias("squares"), count("*").alias("entry_count"))
    )
    center_cohort_stats = (
        with_entry(manual_allocations, eligible_entries, "center_id", "amount_usd")
        .groupBy("center_id", "cohort_id")
        .agg(
            F.sum(amount * col("allocated_amount")).alias("products"),
            count("*").alias("support_count"),
        )
    )
    percent = safe_divide("products", "squares") * 100
    return skew_safe_join(center_cohort_stats, center_stats, ["center_id"]).select(
        "center_id",
        "cohort_id",
        percent.alias("fitted_percent"),
        "entry_count",
        "support_count",
    )


def rebalance_shares(
    ledger: DataFrame, entries: DataFrame, num_iterations: int = 10
) -> DataFrame:
    """Propose percentages that fully allocate each center and keep each cohort near its current overall share.

    Runs iterative proportional fitting on the center-by-cohort allocation matrix: each iteration scales every
    cohort to its current total, then every center to its spend. The matrix cells are materialized once; an
    iteration computes only one scaling factor per cohort and one per center.
    """
    if num_iterations < 1:
        raise ValueError("at least one pass is needed")
    spend = (
        entries.groupBy("center_id")
        .agg(F.sum("amount_usd").alias("spend"))
        .filter(col("spend") > 0)
    )
    charges = (
        with_entry(ledger, entries, "center_id")
        .groupBy("center_id", "cohort_id")
        .agg(F.sum("allocated_amount").alias("charged"))
        .filter(col("charged") > 0)
    )
    charges = skew_safe_join(charges, spend, ["center_id"])
    targets = charges.groupBy("cohort_id").agg(F.sum("charged").alias("target"))
    cells = materialize(
        skew_safe_join(charges, targets, ["cohort_id"]).select(
            "center_id",
            "cohort_id",
            safe_divide("charged", "spend").alias("of_center"),
            safe_divide("charged", "target").alias("of_cohort"),
        )
    )

    def compute_factors(dimension: str, scaled_cells: DataFrame) -> DataFrame:
        """Compute the factor per center or cohort that makes its scaled cells sum to its target total."""
        factor = 1 / F.sum(col(f"of_{dimension}") * col("factor"))
        return scaled_cells.groupBy(f"{dimension}_id").agg(factor.alias("factor"))

    cohort_factors = compute_factors("cohort", cells.withColumn("factor", lit(1.0)))
    for iteration in range(1, num_iterations):
        center_factors = compute_factors(
            "center", skew_safe_join(cells, cohort_factors, ["cohort_id"])
        )
        cohort_factors = compute_factors(
            "cohort", skew_safe_join(cells, center_factors, ["center_id"])
        )
        if iteration % ITERATIONS_PER_PLAN == 0:
            cohort_factors = materialize(cohort_factors)

    scaled = skew_safe_join(cells, cohort_factors, ["cohort_id"])
    center_factors = compute_factors("center", scaled).withColumnRenamed(
        "factor", "center_factor"
    )
    percent = (col("of_center") * col("factor") * col("center_factor") * 100).alias(
        "proposed_percent"
    )
    return skew_safe_join(scaled, center_factors, ["center_id"]).select(
        "center_id", "cohort_id", percent
    )
