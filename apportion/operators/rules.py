"""Coverage and overlap analysis of allocation rules over time, independent of cost entries.

A rule is active from ``effective_start`` to ``effective_end``, inclusive. A null end is open-ended,
and a rule that ends before it starts is never active.

The windows here run over interval boundary dates, or over the rules of one center and cohort, whose
start dates are unique. Partition size is therefore bounded by the date range, not by data volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    log2,
    nullif,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
)

from apportion.functions.money import coverage_status
from apportion.model import PERCENT_TOTAL
from apportion.operators.joins import skew_safe_join, with_cohort

CENTER_COHORT_KEY = ("center_id", "cohort_id")

# Sentinel end for open-ended rules, greater than any valid epoch day.
OPEN_END_DAY = 2**32
# Epoch day of the maximum supported date. A rule may end on it, but no period starts after it.
MAX_EPOCH_DAY = (date.max - date(1970, 1, 1)).days


def has_valid_effective_range() -> Column:
    return col("effective_end").isNull() | (
        col("effective_end") >= col("effective_start")
    )


def rule_coverage_timeline(rules: DataFrame) -> DataFrame:
    """Return, per center, the periods over which the rule count and total percentage are constant.

    Periods are contiguous from the center's first rule onward: gaps are reported as ``uncovered``, and the
    last period is open-ended. A rule that ends on ``date.max`` is treated as open-ended.
    """
    return _compute_coverage_periods(rules, ["center_id"]).withColumn(
        "status", coverage_status()
    )


def find_conflict_periods(rules: DataFrame) -> DataFrame:
    """Return the periods in which a center and cohort have multiple active rules, with their ``rule_count``."""
    return (
        _compute_coverage_periods(rules, CENTER_COHORT_KEY)
        .filter(col("rule_count") > 1)
        .drop("total_percent")
    )


def rules_outside_cohort_dates(rules: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return the rules that can charge a cohort outside its date range, which allocation does not prevent.

    ``trimmed_start`` and ``trimmed_end`` give the intersection of the two ranges; both are null if it is empty.
    """
    starts_early = col("effective_start") < col("start_date")
    ends_late = coalesce(
        col("effective_end") > col("end_date"), col("end_date").isNotNull()
    )
    overlap_start = greatest("effective_start", "start_date")
    overlap_end = least("effective_end", "end_date")
    has_overlap = overlap_end.isNull() | (overlap_start <= overlap_end)
    return (
        with_cohort(
            rules.filter(has_valid_effective_range()),
            cohorts,
            "cohort_code",
            "start_date",
            "end_date",
        )
        .filter(starts_early | ends_late)
        .select(
            col("id").alias("rule_id"),
            "cohort_code",
            starts_early.alias("starts_early"),
            ends_late.alias("ends_late"),
            when(has_overlap, overlap_start).alias("trimmed_start"),
            when(has_overlap, overlap_end).alias("trimmed_end"),
        )
    )


def rule_overlaps(rules: DataFrame) -> DataFrame:
    """Return each pair of overlapping rules for the same center and cohort, with the overlap's date range.

    When rules are ranked by start date, the later rules that overlap a given rule have consecutive ranks.
    A running count of starts gives that rank range, so only overlapping pairs are generated.
    """
    boundaries = _to_day_intervals(rules).select(
        "*", posexplode(array("stop", "first")).alias("is_start", "day")
    )
    running_start_count = F.sum("is_start").over(
        Window.partitionBy(*CENTER_COHORT_KEY).orderBy("day", "is_start", "id")
    )
    ranked_rules = (
        boundaries.withColumn("starts", running_start_count)
        .groupBy(*CENTER_COHORT_KEY, "id", "first", "stop")
        .agg(F.min("starts").alias("place"), F.max("starts").alias("last_place"))
    )
    earlier_rules = ranked_rules.filter(col("last_place") > col("place")).select(
        *CENTER_COHORT_KEY,
        col("id").alias("earlier_id"),
        col("stop").alias("earlier_stop"),
        explode(sequence(col("place") + 1, "last_place")).alias("place"),
    )
    # Hint a sort-merge join: the optimizer cannot estimate the exploded row count and might broadcast it.
    return skew_safe_join(
        earlier_rules.hint("merge"), ranked_rules, [*CENTER_COHORT_KEY, "place"]
    ).select(
        least("id", "earlier_id").alias("rule_id"),
        greatest("id", "earlier_id").alias("other_rule_id"),
        *CENTER_COHORT_KEY,
        _epoch_day_to_date(col("first")).alias("overlap_start"),
        _to_inclusive_end_date(least("stop", "earlier_stop")).alias("overlap_end"),
    )


def flatten_rule_overlaps(rules: DataFrame) -> DataFrame:
    """Split the rules into non-overlapping periods per center and cohort.

    Where rules overlap, the lowest id takes precedence, so a rule yields one row per contiguous period in
    which it applies. Most rules have no overlaps and pass through unchanged.
    """
    start_window = Window.partitionBy(*CENTER_COHORT_KEY).orderBy("first", "id")
    overlaps_previous = F.max("stop").over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    ) > col("first")
    overlaps_next = lead("first").over(start_window) < col("stop")
    intervals = _to_day_intervals(rules).withColumn(
        "contested", coalesce(overlaps_previous | overlaps_next, lit(False))
    )

    non_overlapping = intervals.filter(~col("contested")).drop("contested")
    return non_overlapping.unionByName(
        _resolve_overlapping_intervals(intervals.filter("contested"))
    ).select(
        col("id").alias("rule_id"),
        _epoch_day_to_date(col("first")).alias("effective_start"),
        _to_inclusive_end_date(col("stop")).alias("effective_end"),
        *CENTER_COHORT_KEY,
        "percent",
    )


def _resolve_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Split overlapping intervals into disjoint periods, each assigned to the active rule with the lowest id."""
    day_window = Window.partitionBy(*CENTER_COHORT_KEY).orderBy("day")
    return (
        _select_rule_at_boundaries(intervals)
        .withColumn(
            "changes", ~col("winner").eqNullSafe(lag("winner").over(day_window))
        )
        .filter("changes")
        .withColumn("stop", coalesce(lead("day").over(day_window), lit(OPEN_END_DAY)))
        .filter(col("winner").isNotNull() & (col("day") <= MAX_EPOCH_DAY))
        .select(
            *CENTER_COHORT_KEY,
            "winner.id",
            "winner.percent",
            col("day").alias("first"),
            "stop",
        )
    )


def _select_rule_at_boundaries(intervals: DataFrame) -> DataFrame:
    """Return the active rule with the lowest id, if any, at each interval boundary.

    Testing every rule against every boundary would be quadratic. Instead, as in a segment tree, days are
    grouped into aligned blocks of 1, 2, 4, ... days. At each level, a rule is assigned to the first and last
    blocks it fully covers; together, these blocks cover its interval. Each boundary then looks up the block
    that contains it at each level. The work per rule is logarithmic in the number of days.
    """
    key_window = Window.partitionBy(*CENTER_COHORT_KEY)
    finite_stop = nullif("stop", lit(OPEN_END_DAY))
    upper_bound = F.max(coalesce(finite_stop, "first")).over(key_window) + 1
    levels = intervals.withColumns(
        {
            "horizon": upper_bound,
            "length": upper_bound - F.min("first").over(key_window),
        }
    ).withColumn("level", explode(sequence(lit(0), ceil(log2("length")).cast("int"))))

    def get_block_index(day: Column) -> Column:
        return call_function("shiftright", day, col("level"))

    first_full_block = get_block_index(col("first") - 1) + 1
    last_full_block = get_block_index(least("stop", "horizon")) - 1
    rule = when(first_full_block <= last_full_block, struct("id", "percent"))
    block_assignments = [
        struct(block.alias("block"), lit(None).alias("day"), rule.alias("claim"))
        for block in (first_full_block, last_full_block)
    ]
    boundary_lookups = [
        struct(
            get_block_index(day).alias("block"),
            day.alias("day"),
            lit(None).alias("claim"),
        )
        for day in (col("first"), finite_stop)
    ]
    return (
        levels.select(
            *CENTER_COHORT_KEY,
            "level",
            inline(array(*block_assignments, *boundary_lookups)),
        )
        .withColumn(
            "claim",
            F.min("claim").over(
                Window.partitionBy(*CENTER_COHORT_KEY, "level", "block")
            ),
        )
        .filter(col("day").isNotNull())
        .groupBy(*CENTER_COHORT_KEY, "day")
        .agg(F.min("claim").alias("winner"))
    )


def _compute_coverage_periods(rules: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute running totals with a sweep line, adding each rule at its start and subtracting it after its end."""
    boundary_events = array(
        struct(col("first").alias("day"), lit(1).alias("sign")),
        struct(col("stop").alias("day"), lit(-1).alias("sign")),
    )
    day_window = Window.partitionBy(*group_by).orderBy("day")
    return (
        _to_day_intervals(rules)
        .select(*group_by, "percent", inline(boundary_events))
        .filter(col("day") <= MAX_EPOCH_DAY)
        .groupBy(*group_by, "day")
        .agg(
            F.sum(col("percent") * col("sign")).alias("percent_change"),
            F.sum("sign").alias("count_change"),
        )
        .filter((col("percent_change") != 0) | (col("count_change") != 0))
        .select(
            *group_by,
            _epoch_day_to_date(col("day")).alias("valid_from"),
            _epoch_day_to_date(lead("day").over(day_window) - 1).alias("valid_to"),
            F.sum("percent_change")
            .over(day_window)
            .cast(PERCENT_TOTAL)
            .alias("total_percent"),
            F.sum("count_change").over(day_window).alias("rule_count"),
        )
    )


def _to_day_intervals(rules: DataFrame) -> DataFrame:
    """Convert rules with a valid date range to half-open epoch-day intervals, ``[first, stop)``."""
    return rules.filter(has_valid_effective_range()).select(
        *CENTER_COHORT_KEY,
        "id",
        "percent",
        unix_date("effective_start").cast("long").alias("first"),
        coalesce(unix_date("effective_end").cast("long") + 1, lit(OPEN_END_DAY)).alias(
            "stop"
        ),
    )


def _epoch_day_to_date(day: Column) -> Column:
    return date_from_unix_date(day.cast("int"))


def _to_inclusive_end_date(stop: Column) -> Column:
    return when(stop < OPEN_END_DAY, _epoch_day_to_date(stop - 1))
