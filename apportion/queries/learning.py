"""Machine learning queries, using holdout data so that predictions can be evaluated against actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from apportion.learning import (
    accruals,
    anomalies,
    categories,
    cohorts,
    forecast,
    segments,
    shares,
)
from apportion.queries.common import ALLOCATIONS_WITH_ENTRIES, DEFAULT_PERIOD
from apportion.scratch import materialize
from apportion.sources.workspace import Workspace


def is_held_out() -> Column:
    """Return a predicate selecting a deterministic 20% holdout set; the other entries are used for training."""
    return col("id") % 5 == 0


def predict_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual and predicted category of each held-out expense."""
    entries_df = Workspace(spark, folder).entries
    return categories.predict_category(
        entries_df.filter(~is_held_out()), entries_df.filter(is_held_out())
    )


def suggest_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the primary cohort of each unallocated or held-out expense, alongside the actual one, if any."""
    tables = Workspace(spark, folder)
    entries_df = tables.entries.drop("description", "created_at")
    labelled_df = materialize(
        entries_df.join(cohorts.get_primary_cohorts(tables.ledger), "id", "left")
    )
    is_training = col("cohort_id").isNotNull() & ~is_held_out()
    return cohorts.suggest_cohorts(
        labelled_df.filter(is_training), labelled_df.filter(~is_training)
    ).select(
        col("id").alias("cost_entry_id"),
        col("cohort_id").alias("actual_cohort_id"),
        "suggested_cohort_id",
    )


def forecast_center_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each center's forecast and actual spend for the latest three months, training on earlier months."""
    return forecast.forecast_center_spend(
        Workspace(spark, folder).entries, horizon=3, held_out=3
    )


def center_spend_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster centers into eight segments by spending pattern."""
    return segments.center_spend_segments(Workspace(spark, folder).entries)


def entry_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all expenses by an anomaly score based on amount, vendor, timing and manual allocations."""
    tables = Workspace(spark, folder)
    return anomalies.entry_anomaly_scores(tables.entries, tables.ledger)


def fit_rule_percents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rule percentages from manual allocations for centers that have no rules."""
    tables = Workspace(spark, folder)
    return shares.fit_rule_percents(tables.entries, tables.ledger, tables.rules)


FIT_RULE_PERCENTS_SQL = f"""
    WITH by_hand AS (
        SELECT *, amount_usd::DECIMAL(19, 2) AS x FROM {ALLOCATIONS_WITH_ENTRIES}
        WHERE method <> 'rule' AND amount_usd > 0 AND center_id NOT IN (SELECT center_id FROM allocation_rules)),
    centers AS (
        SELECT center_id, sum(x * x) AS squares, count(*) AS entry_count
        FROM (SELECT DISTINCT center_id, cost_entry_id, x FROM by_hand) GROUP BY center_id)
    SELECT center_id, cohort_id, sum(x * allocated_amount)::DOUBLE / squares::DOUBLE * 100 AS fitted_percent,
           entry_count, count(*) AS support_count
    FROM by_hand JOIN centers USING (center_id) GROUP BY center_id, cohort_id, squares, entry_count"""


def rebalance_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Propose percentages that fully allocate every center while roughly preserving each cohort's overall share."""
    tables = Workspace(spark, folder)
    return shares.rebalance_shares(tables.ledger, tables.entries)


REBALANCE_SHARES_SQL = f"""
    WITH RECURSIVE cells AS (
        SELECT center_id, cohort_id, spend::DOUBLE AS spend, sum(allocated_amount)::DOUBLE AS value
        FROM {ALLOCATIONS_WITH_ENTRIES}
        JOIN (SELECT center_id, sum(amount_usd) AS spend FROM cost_entries GROUP BY ALL) USING (center_id)
        WHERE spend > 0 GROUP BY ALL HAVING value > 0),
    fitted AS (
        SELECT 0 AS pass, center_id, cohort_id, spend, sum(value) OVER (PARTITION BY cohort_id) AS target, value
        FROM cells
        UNION ALL
        SELECT pass + 1, center_id, cohort_id, spend, target, scaled * spend / sum(scaled) OVER (PARTITION BY center_id)
        FROM (SELECT *, value * target / sum(value) OVER (PARTITION BY cohort_id) AS scaled
              FROM fitted WHERE pass < 10))
    SELECT center_id, cohort_id, 100 * value / spend AS proposed_percent FROM fitted WHERE pass = 10"""


def late_spend_accruals(
    spark: SparkSession, folder: str, close_date: date = DEFAULT_PERIOD.end
) -> DataFrame:
    """Estimate each center's month-end accrual for late-arriving expenses, alongside the actual amount."""
    return accruals.late_spend_accruals(Workspace(spark, folder).entries, close_date)
