"""Test the physical plan properties that determine whether a job scales on a cluster."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from apportion import Store, TableFolder, session
from apportion.functions.dates import in_months
from apportion.operators import allocation, amounts, duplicates, reports, vendors
from apportion.operators.joins import skew_safe_join
from apportion.plans.runs import compact
from apportion.queries.allocation import allocation_run_counts
from apportion.queries.reports import cohort_monthly
from apportion.sources.catalog import CatalogTables
from tests.builders import days
from tests.support import (
    LARGE_TABLE_CONF,
    get_final_plan,
    get_physical_plan,
    settings,
    values,
)

AGGRESSIVE_SKEW_JOIN_CONF = LARGE_TABLE_CONF | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "2500",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


@pytest.fixture
def tables(spark, small_folder):
    return TableFolder(spark, small_folder)


@pytest.fixture
def hot_entries(spark):
    """Return skewed cost entries in which every third row is a duplicate expense in center 0."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id",
        "if(id % 3 = 0, 0, id % 500) AS center_id",
        "DATE '2025-08-15' AS incurred_on",
        "'vendor' AS vendor",
        "'travel' AS category",
        "cast(if(id % 99 = 0, 9000, 10) AS DECIMAL(12, 2)) AS amount_usd",
        "string(NULL) AS description",
    )


@pytest.mark.parametrize("job", ["shares", "gaps", "outliers", "duplicates"])
def test_aqe_splits_skewed_partitions_across_tasks(spark, tables, hot_entries, job):
    build_query = {
        "shares": lambda: allocation.due_shares(hot_entries, tables.rules),
        "gaps": lambda: reports.allocation_gaps(
            hot_entries, tables.centers, tables.ledger
        ),
        "outliers": lambda: amounts.amount_outliers(hot_entries),
        "duplicates": lambda: duplicates.duplicate_entries(hot_entries, tables.ledger),
    }[job]
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        assert "skew=true" in get_final_plan(build_query())


def test_skew_is_detected_with_thousands_of_shuffle_partitions(
    spark, tables, hot_entries
):
    with settings(spark, {**AGGRESSIVE_SKEW_JOIN_CONF, **MANY_PARTITIONS_CONF}):
        assert "skew=true" in get_final_plan(
            allocation.match_rules(hot_entries, tables.rules)
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_keys_are_salted_when_aqe_is_disabled(spark, hot_entries, how):
    centers = spark.range(0, 500, 2).selectExpr("int(id) AS center_id")
    expected_ids = values(hot_entries.join(centers, "center_id", how), "id")
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_df = skew_safe_join(hot_entries, centers, ["center_id"], how).withColumn(
            "task", spark_partition_id()
        )
        rows = values(joined_df, "id", "task")
    assert [id for id, _ in rows] == expected_ids
    assert (
        max(Counter(partition_id for _, partition_id in rows).values()) < len(rows) / 3
    )


def test_hot_keys_are_salted_with_thousands_of_partitions_in_externally_created_session(
    spark, tables, hot_entries, monkeypatch
):
    # This config cannot be unset once Spark has started, so point the library at a key that is never set.
    monkeypatch.setattr(session, "KEEP_LARGE_BLOCK_SIZES", "spark.never.set")
    with settings(spark, MANY_PARTITIONS_CONF):
        assert re.search(
            r"hashpartitioning\(.*_salt",
            get_physical_plan(allocation.match_rules(hot_entries, tables.rules)),
        )


def test_entry_allocations_report_scans_each_table_once(spark, tables):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_final_plan(reports.REPORTS["entry_allocations"](tables))
    assert (
        plan.count("FileScan"),
        plan.count("SortMergeJoin"),
        plan.count("ReusedExchange"),
    ) == (4, 3, 0)


def test_backfill_month_filter_is_pushed_down(tables):
    plan = get_final_plan(
        tables.entries.filter(in_months("incurred_on", [date(2024, 2, 1)])).select("id")
    )
    assert "GreaterThanOrEqual(incurred_on,2024-02-01)" in plan


def test_rule_matching_pushes_down_date_range_and_prunes_columns(tables):
    plan = get_final_plan(
        allocation.match_rules(
            tables.entries, tables.rules, days("2025-08-01", "2025-10-31")
        )
    )
    assert "GreaterThanOrEqual(incurred_on,2025-08-01)" in plan
    assert "LessThanOrEqual(effective_start,2025-10-31)" in plan
    assert "description" not in plan and "rationale" not in plan


def test_store_prunes_month_partitions_and_cohort_report_skips_entries_scan(
    spark, tables, tmp_path
):
    store = Store.adopt(tables, str(tmp_path))
    compact(store)
    preview_df = allocation_run_counts(
        spark, store.location, days("2025-08-10", "2025-09-10")
    )
    assert set(
        re.findall(r"for_month=([0-9-]+)", " ".join(preview_df.inputFiles()))
    ) == {"2025-08-01", "2025-09-01"}

    report_df = cohort_monthly(spark, store.location)
    assert not any("/cost_entries/" in path for path in report_df.inputFiles())
    assert values(report_df) == values(cohort_monthly(spark, tables.location))


def test_rule_overlaps_are_resolved_without_shuffling_matches(spark, tables):
    with settings(spark, LARGE_TABLE_CONF):
        plan = get_final_plan(allocation.due_shares(tables.entries, tables.rules))
    assert not re.search(r"hashpartitioning\([^)]*cost_entry_id", plan)


def test_top_vendors_applies_partial_group_limit_before_shuffle(tables):
    plan = get_final_plan(vendors.cohort_top_vendors(tables.ledger, tables.entries))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_bucketed_copy_joins_entries_and_ledger_without_shuffle(
    spark, tables, tmp_path
):
    spark.sql(f"CREATE DATABASE reporting LOCATION '{tmp_path}'")
    bucketed_tables = CatalogTables.bucketed_copy(tables, "reporting", buckets=4)
    with settings(spark, LARGE_TABLE_CONF):
        for name in ("cohort_monthly", "allocation_gaps", "center_allocation_balance"):
            report_df = reports.REPORTS[name](bucketed_tables)
            assert not re.search(
                r"Exchange hashpartitioning\((cost_entry_)?id#",
                get_final_plan(report_df),
            )
            assert values(report_df) == values(reports.REPORTS[name](tables))
