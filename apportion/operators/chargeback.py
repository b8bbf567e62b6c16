"""Cohort chargeback reports for finance: statements, journals and rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from apportion.functions.dates import month_index
from apportion.functions.money import safe_divide, coalesce_to_zero, prorate, total
from apportion.model import MONEY_TOTAL
from apportion.operators.joins import (
    skew_safe_join,
    union_all,
    with_center_name,
    with_cohort,
    with_entry,
    with_entry_repartitioned,
)
from apportion.operators.ordering import with_running_totals
from apportion.operators.totals import (
    center_month_spend,
    cohort_month_totals,
    cohort_month_totals_by,
)
from apportion.scratch import materialize
from apportion.session import estimate_partition_count


def cohort_statements(
    ledger: DataFrame, entries: DataFrame, centers: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return each cohort's charges with line numbers and a running total, ordered by date and entry id."""
    charges = with_entry(
        ledger.select("cost_entry_id", "cohort_id", "allocated_amount"),
        entries,
        "incurred_on",
        "center_id",
        "vendor",
    ).drop("month")
    sums = {"line_no": lit(1), "running_total": col("allocated_amount")}
    lines = with_running_totals(
        charges, ["cohort_id"], ["incurred_on", "cost_entry_id"], sums
    )
    return with_center_name(with_cohort(lines, cohorts, "cohort_code"), centers).select(
        "cohort_code",
        "line_no",
        "cost_entry_id",
        "incurred_on",
        "cost_center",
        "vendor",
        "allocated_amount",
        col("running_total").cast(MONEY_TOTAL),
    )


def cohort_running_totals(monthly_ledger: DataFrame) -> DataFrame:
    """Return each cohort's monthly cost, changes and running totals, zero-filled from its first month to its last.

    Window partitions hold one row per calendar month, regardless of how many ledger rows a cohort has.
    """
    cohort_window = Window.partitionBy("cohort_id").orderBy("month")
    months_to_next = coalesce(
        month_index(lead("month").over(cohort_window)) - month_index("month"), lit(1)
    )
    amount = col("allocated_total")
    gap_filled = (
        cohort_month_totals(monthly_ledger)
        .withColumn("months_to_next", months_to_next)
        .withColumn("step", explode(sequence(lit(0), col("months_to_next") - 1)))
        .select(
            "cohort_id",
            add_months("month", col("step")).alias("month"),
            coalesce_to_zero(when(col("step") == 0, amount)).alias("allocated_total"),
        )
    )
    metrics = {
        "month_change": amount - F.lag(amount).over(cohort_window),
        "prior_year_total": F.lag(amount, 12).over(cohort_window),
        "year_to_date": F.sum(amount).over(
            Window.partitionBy("cohort_id", F.year("month")).orderBy("month")
        ),
        "life_to_date": F.sum(amount).over(cohort_window),
    }
    return gap_filled.withColumns(
        {name: metric.cast(MONEY_TOTAL) for name, metric in metrics.items()}
    )


def cohort_cost_drivers(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Break down each cohort's month-over-month cost change by driver, up to the latest month with entries.

    ``spend_effect`` is the change with the cohort's share of each center's spend held constant, rounded per center.
    ``share_effect`` is the residual, including the full change for centers with no spend in the previous month.
    """

    def sum_with_previous_month(
        rows: DataFrame, amount_col: str, *keys: str
    ) -> DataFrame:
        """Sum ``amount_col`` by keys and month, for the current (suffix ``_0``) and previous (``_1``) month."""
        month_offset = col("later")
        return (
            rows.withColumn("later", explode(lit([0, 1])))
            .groupBy(*keys, add_months("month", month_offset).alias("month"))
            .agg(
                *(
                    total(when(month_offset == lag, col(amount_col))).alias(
                        f"{amount_col}_{lag}"
                    )
                    for lag in (0, 1)
                )
            )
        )

    spend = materialize(center_month_spend(entries))
    num_partitions = estimate_partition_count(ledger.sparkSession, ledger.count())
    charges = with_entry_repartitioned(
        ledger, entries, num_partitions, "center_id"
    ).withColumnRenamed("allocated_amount", "cost")
    costs = sum_with_previous_month(charges, "cost", "center_id", "cohort_id")
    costs = costs.filter(col("month") <= spend.agg(F.max("month")).scalar())
    current_spend = col("total_spend_0")
    previous_spend = col("total_spend_1")
    abs_effect = when(
        previous_spend > 0,
        prorate(col("cost_1"), F.abs(current_spend - previous_spend), previous_spend),
    )
    return (
        skew_safe_join(
            costs,
            sum_with_previous_month(spend, "total_spend", "center_id"),
            ["center_id", "month"],
        )
        .groupBy("cohort_id", "month")
        .agg(
            total("cost_1").alias("previous_total"),
            total("cost_0").alias("allocated_total"),
            total(
                when(current_spend < previous_spend, -abs_effect).otherwise(abs_effect)
            ).alias("spend_effect"),
        )
        .withColumn(
            "share_effect",
            coalesce_to_zero(
                col("allocated_total") - col("previous_total") - col("spend_effect")
            ),
        )
    )


def center_cohort_chargeback(
    ledger: DataFrame, entries: DataFrame, centers: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Return yearly charges per center and cohort, with their share of the center's spend and the cohort's cost."""
    year = F.year("incurred_on").alias("year")
    charges = (
        with_entry(ledger, entries, "center_id", year)
        .groupBy("year", "center_id", "cohort_id")
        .agg(total("allocated_amount").alias("allocated_total"))
    )
    spend = entries.groupBy("center_id", year).agg(
        F.sum("amount_usd").alias("center_spend")
    )
    cost = charges.groupBy("cohort_id", "year").agg(
        F.sum("allocated_total").alias("cohort_cost")
    )
    charges = skew_safe_join(
        charges, with_center_name(spend, centers), ["center_id", "year"]
    )
    charges = skew_safe_join(
        charges, with_cohort(cost, cohorts, "cohort_code"), ["cohort_id", "year"]
    )
    return charges.select(
        "year",
        "cost_center",
        "cohort_code",
        "allocated_total",
        safe_divide("allocated_total", "center_spend").alias("share_of_center"),
        safe_divide("allocated_total", "cohort_cost").alias("share_of_cohort"),
    )


def program_region_rollup(
    ledger: DataFrame, entries: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Aggregate allocated cost and exact entry and cohort counts by program, region and year; null means all.

    A plain cube with two distinct counts would expand each ledger row 24 times. Instead, amounts and cohort counts
    come from one row per cohort and year. Each entry belongs to a single year, so entry counts are additive
    across years. Rows are repartitioned by entry into bounded partitions, so the counts are additive across those too.
    """
    dimensions = ["program_name", "region", "year"]
    year = F.year("incurred_on").alias("year")
    # Each row expands into four grouping sets: program, region, both and neither.
    num_partitions = estimate_partition_count(ledger.sparkSession, 4 * ledger.count())
    charges = with_entry_repartitioned(ledger, entries, num_partitions, year)

    cohort_years = charges.groupBy("cohort_id", "year").agg(
        F.sum("allocated_amount").alias("amount")
    )
    amounts = (
        with_cohort(cohort_years, cohorts, "program_name", "region")
        .cube(*dimensions)
        .agg(
            total("amount").alias("allocated_total"),
            count_distinct("cohort_id").alias("cohort_count"),
        )
    )

    entry_counts = (
        with_entry_repartitioned(
            with_cohort(ledger, cohorts, "program_name", "region"),
            entries,
            num_partitions,
            year,
        )
        .select("cost_entry_id", *dimensions)
        .transform(_with_rollup_rows, "program_name")
        .transform(_with_rollup_rows, "region")
        .distinct()
        .groupBy(*dimensions)
        .agg(count("*").alias("entry_count"))
        .transform(_with_rollup_rows, "year")
        .groupBy(struct(*dimensions).alias("cell"))
        .agg(F.sum("entry_count").alias("entry_count"))
    )
    return amounts.join(entry_counts, struct(*dimensions) == col("cell")).select(
        *dimensions, "allocated_total", "entry_count", "cohort_count"
    )


def spread_unallocated_spend(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Compute fully loaded monthly cohort costs.

    Each center's unallocated monthly spend is prorated across cohorts by their allocated
    amounts. Nothing is prorated for a center that has no allocations or is over-allocated.
    """
    center_month_key = ["center_id", "month"]
    cohort_totals = materialize(cohort_month_totals_by(ledger, entries, "center_id"))
    remainders = (
        cohort_totals.groupBy(*center_month_key)
        .agg(total("allocated_total").alias("center_allocated"))
        .join(center_month_spend(entries), center_month_key)
        .withColumn("remainder", col("total_spend") - col("center_allocated"))
        .filter((col("remainder") > 0) & (col("center_allocated") > 0))
    )
    prorated_amount = prorate(
        col("remainder"), col("allocated_total"), col("center_allocated")
    )
    return (
        skew_safe_join(cohort_totals, remainders, center_month_key, "left")
        .groupBy("cohort_id", "month")
        .agg(
            total("allocated_total").alias("allocated_total"),
            total(prorated_amount).alias("spread_total"),
        )
        .withColumn(
            "loaded_total",
            coalesce_to_zero(col("allocated_total") + col("spread_total")),
        )
    )


def journal_lines(
    ledger: DataFrame, entries: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Build one general ledger journal per center and month. Debits are positive and zero lines are omitted.

    Spend is credited to ``center`` and debited to each ``cohort:<code>``; the remainder is posted to ``suspense``.
    """
    journal_key = ["center_id", "month"]
    debits = cohort_month_totals_by(ledger, entries, "center_id").withColumnRenamed(
        "allocated_total", "amount"
    )
    debits = materialize(debits)
    center_credits = center_month_spend(entries).select(
        *journal_key, (-col("total_spend")).alias("amount")
    )
    postings = debits.select(*center_credits.columns).union(center_credits)
    suspense = postings.groupBy(*journal_key).agg(total(-col("amount")).alias("amount"))
    accounts = [
        center_credits.withColumn("account", lit("center")),
        with_cohort(debits, cohorts, "cohort_code").withColumn(
            "account", concat(lit("cohort:"), "cohort_code")
        ),
        suspense.withColumn("account", lit("suspense")),
    ]
    return union_all(
        lines.select(*journal_key, "account", "amount") for lines in accounts
    ).filter(col("amount") != 0)


def unbalanced_journals(lines: DataFrame) -> DataFrame:
    """Return the centers and months whose lines do not sum to 0, e.g. when a charge references a missing cohort."""
    return (
        lines.groupBy("center_id", "month")
        .agg(total("amount").alias("imbalance"))
        .filter(col("imbalance") != 0)
    )


def _with_rollup_rows(rows: DataFrame, dimension: str) -> DataFrame:
    """Emit each row twice: once with its ``dimension`` value and once with null for the rollup total."""
    return rows.withColumn(dimension, explode(array(dimension, lit(None))))
