"""Queries for analyzing vendors and expense amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apportion.operators import amounts, vendors
from apportion.plans import summaries
from apportion.queries.common import (
    ALLOCATIONS_WITH_ENTRIES,
    MONTH,
    sql_normalize_name,
    sql_total,
)
from apportion.sources.workspace import Workspace


def cohort_top_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's top five vendors by allocated cost."""
    tables = Workspace(spark, folder)
    return vendors.cohort_top_vendors(tables.ledger, tables.entries)


COHORT_TOP_VENDORS_SQL = f"""
    SELECT cohort_id, (row_number() OVER (PARTITION BY cohort_id ORDER BY sum(allocated_amount) DESC, vendor))::INT
               AS vendor_rank,
           vendor, {sql_total("allocated_amount")} AS allocated_total, count(*) AS entry_count
    FROM {ALLOCATIONS_WITH_ENTRIES} GROUP BY cohort_id, vendor QUALIFY vendor_rank <= 5"""


def vendor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all vendors by spend and assign ABC tiers by cumulative share of the total."""
    return vendors.vendor_concentration(Workspace(spark, folder).entries)


VENDOR_CONCENTRATION_SQL = f"""
    SELECT *, CASE WHEN cumulative_spend - total_spend < sum(total_spend) OVER () * 0.80 THEN 'A'
                   WHEN cumulative_spend - total_spend < sum(total_spend) OVER () * 0.95 THEN 'B' ELSE 'C' END AS tier
    FROM (SELECT vendor, row_number() OVER ranked AS vendor_rank, total_spend,
                 (sum(total_spend) OVER ranked)::DECIMAL(22, 2) AS cumulative_spend
          FROM (SELECT vendor, {sql_total("amount_usd")} AS total_spend FROM cost_entries GROUP BY vendor)
          WINDOW ranked AS (ORDER BY total_spend DESC, vendor))"""


def recurring_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Find charges with the same center, vendor and amount in at least three consecutive months."""
    return vendors.recurring_charges(Workspace(spark, folder).entries)


RECURRING_CHARGES_SQL = f"""
    SELECT center_id, vendor, amount_usd, min(month) AS first_month, max(month) AS last_month,
           count(DISTINCT month) AS month_count, count(*) AS entry_count, {sql_total("amount_usd")} AS total_spend
    FROM (SELECT *, {MONTH} AS month,
                 month - to_months(dense_rank() OVER (PARTITION BY center_id, vendor, amount_usd ORDER BY month)) AS run
          FROM cost_entries WHERE amount_usd > 0)
    GROUP BY center_id, vendor, amount_usd, run HAVING month_count >= 3"""


def vendor_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Map each spelling of a vendor name to its canonical vendor."""
    return vendors.vendor_name_clusters(Workspace(spark, folder).entries)


VENDOR_NAME_CLUSTERS_SQL = f"""
    WITH RECURSIVE spellings AS (
        SELECT vendor, {sql_normalize_name("vendor")} AS form, count(*) AS uses, sum(amount_usd) AS spend
        FROM cost_entries GROUP BY vendor),
    forms AS (SELECT DISTINCT form FROM spellings),
    cuts AS (
        SELECT form, place, left(form, place - 1) || substr(form, place + 1) AS rest
        FROM (SELECT form, unnest(generate_series(1, length(form))) AS place FROM forms)),
    shorter AS (SELECT form, rest FROM cuts WHERE rest IN (FROM forms)),
    links (form, other) AS (
        SELECT a.form, b.form FROM cuts a JOIN cuts b USING (place, rest)
        UNION SELECT form, rest FROM shorter UNION SELECT rest, form FROM shorter),
    reach (form, other) AS (
        SELECT form, form FROM forms
        UNION SELECT r.form, l.other FROM reach r JOIN links l ON l.form = r.other)
    SELECT vendor, first(vendor) OVER (payee ORDER BY uses DESC, vendor) AS canonical_vendor,
           count(*) OVER payee AS spelling_count, (sum(spend) OVER payee)::DECIMAL(22, 2) AS cluster_spend
    FROM spellings JOIN (SELECT form, min(other) AS root FROM reach GROUP BY form) USING (form)
    WINDOW payee AS (PARTITION BY root)"""


def approx_distinct_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each program's distinct vendor count, per month and overall, from stored sketches."""
    store = Workspace(spark, folder).trial_store()
    summaries.sketch_vendors(store)
    return vendors.estimate_distinct_vendors(
        store.snapshot().read(summaries.VENDOR_SKETCHES)
    )


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of amounts per category and month."""
    return amounts.approx_amount_quantiles(Workspace(spark, folder).entries)


def amount_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find expenses that are high outliers for their center and category, based on the interquartile range."""
    return amounts.amount_outliers(Workspace(spark, folder).entries)


AMOUNT_OUTLIERS_SQL = """
    SELECT id AS cost_entry_id, center_id, category, amount_usd,
           sorted[(len(sorted) + 3) // 4] AS lower_quartile, sorted[(3 * len(sorted) + 3) // 4] AS upper_quartile
    FROM cost_entries JOIN (
        SELECT center_id, category, list(amount_usd ORDER BY amount_usd) AS sorted FROM cost_entries GROUP BY ALL
    ) USING (center_id, category)
    WHERE len(sorted) >= 8 AND amount_usd > upper_quartile + 3 * (upper_quartile - lower_quartile)"""


def monetary_unit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible audit sample of expenses in which every dollar is equally likely to be selected."""
    return amounts.monetary_unit_sample(Workspace(spark, folder).entries)


MONETARY_UNIT_SAMPLE_SQL = """
    WITH laid_out AS (
        SELECT id AS cost_entry_id, amount_usd,
               (sum(amount_usd) OVER (ORDER BY id))::DECIMAL(22, 2) AS cumulative_amount
        FROM cost_entries),
    points AS (SELECT unnest(generate_series(7500, ceil(sum(amount_usd))::BIGINT, 25000)) AS point FROM cost_entries)
    SELECT laid_out.*, count(*) AS hit_count
    FROM laid_out JOIN points ON point > cumulative_amount - amount_usd AND point <= cumulative_amount GROUP BY ALL"""


def split_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a center paid a vendor 1,000.00 or more in payments each below that approval limit."""
    return amounts.find_split_purchases(Workspace(spark, folder).entries)


SPLIT_PURCHASES_SQL = f"""
    SELECT center_id, vendor, incurred_on, count(*) AS entry_count, {sql_total("amount_usd")} AS total_spend,
           max(amount_usd) AS largest_amount, min(id) AS first_entry_id
    FROM cost_entries WHERE amount_usd BETWEEN 0.01 AND 999.99 GROUP BY ALL HAVING sum(amount_usd) >= 1000"""


def first_digit_test(spark: SparkSession, folder: str) -> DataFrame:
    """Flag centers where the leading digits of amounts deviate from Benford's law."""
    return amounts.first_digit_test(Workspace(spark, folder).entries)


FIRST_DIGIT_TEST_SQL = """
    WITH digits AS (
        SELECT center_id, digit, count(*) AS amounts, count(*) * log10(1 + 1 / digit) AS expected,
               count(*) FILTER (amount_usd::VARCHAR LIKE digit || '%') - expected AS excess
        FROM (SELECT DISTINCT center_id, amount_usd FROM cost_entries WHERE amount_usd >= 10), range(1, 10) t(digit)
        GROUP BY center_id, digit)
    SELECT center_id, amounts AS amount_count, sum(excess * excess / expected) AS chi_square,
           first(digit ORDER BY excess DESC, digit)::INTEGER AS overused_digit, chi_square > 26.124 AS is_suspect
    FROM digits WHERE amounts >= 110 GROUP BY center_id, amounts"""
