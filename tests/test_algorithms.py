"""Test the distributed algorithms against brute-force reference implementations."""

from collections import Counter
from datetime import date, timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, desc

from apportion.model import ID
from apportion.operators import rules as rule_periods
from apportion.operators.graph import connected_components
from apportion.operators.joins import skew_safe_join
from apportion.operators.ordering import with_running_totals
from apportion.operators.vendors import vendor_name_clusters
from apportion.sources.tables import create_local_df
from tests.builders import entry, rule
from tests.support import LARGE_TABLE_CONF, settings, values

CALENDAR = [str(date(1969, 11, 1) + timedelta(days=offset)) for offset in range(130)]


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture
def tangled_rules():
    """Generate up to 60 possibly overlapping rules per center and cohort, dated before and after the Unix epoch."""
    rng = Random(5)
    ids = iter(rng.sample(range(10_000), 1000))
    return [
        rule(
            next(ids),
            cohort_id,
            rng.choice(["25", "50"]),
            CALENDAR[start_index],
            end,
            center_id,
        )
        for center_id in range(6)
        for cohort_id, n_rules in enumerate([1, 2, 3, 8, 60])
        for start_index in rng.sample(range(1, 90), n_rules)
        for end in [
            (
                None
                if rng.random() < 0.1
                else CALENDAR[start_index + rng.choice([-1, 0, 0, 1, 2, 7, 31])]
            )
        ]
    ]


def days_in_range(start, end):
    return {day for day in CALENDAR if start <= day and (end is None or day <= end)}


def effective_days(row):
    return days_in_range(row["effective_start"], row["effective_end"])


def groups_of(edges, nodes):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def group_by_label(pairs):
    return {
        frozenset(node for node, label in pairs if label == target)
        for target in {label for _, label in pairs}
    }


def test_flatten_rule_overlaps_prefers_lowest_id_and_merges_adjacent_days(
    tables_of, tangled_rules
):
    expected = {}
    for row in sorted(tangled_rules, key=lambda row: -row["id"]):
        expected |= {
            (row["center_id"], row["cohort_id"], day): row["id"]
            for day in effective_days(row)
        }

    intervals = values(
        rule_periods.flatten_rule_overlaps(
            tables_of(allocation_rules=tangled_rules).rules
        )
    )
    actual = [
        ((*key, day), rule_id)
        for rule_id, start, end, *key, _ in intervals
        for day in days_in_range(start, end)
    ]
    assert sorted(actual) == sorted(expected.items())
    for rule_id, start, _, *key, _ in intervals:
        assert expected.get((*key, CALENDAR[CALENDAR.index(start) - 1])) != rule_id


def test_rule_overlaps_returns_pairs_with_intersecting_date_ranges(
    tables_of, tangled_rules
):
    expected = {
        (min(a["id"], b["id"]), max(a["id"], b["id"])): effective_days(a)
        & effective_days(b)
        for a, b in combinations(tangled_rules, 2)
        if (a["center_id"], a["cohort_id"]) == (b["center_id"], b["cohort_id"])
        and effective_days(a) & effective_days(b)
    }
    overlaps = values(
        rule_periods.rule_overlaps(tables_of(allocation_rules=tangled_rules).rules)
    )
    assert len(overlaps) == len(expected)
    assert {
        (low_id, high_id): days_in_range(start, end)
        for low_id, high_id, _, _, start, end in overlaps
    } == expected


def test_coverage_timeline_sums_rule_percentages_per_day(tables_of, tangled_rules):
    expected = Counter()
    for row in tangled_rules:
        expected.update(
            {
                (row["center_id"], day): float(row["percent"])
                for day in effective_days(row)
            }
        )
    actual = Counter()
    timeline = rule_periods.rule_coverage_timeline(
        tables_of(allocation_rules=tangled_rules).rules
    )
    for center_id, start, end, percent, *_ in values(timeline):
        actual.update(
            {(center_id, day): float(percent) for day in days_in_range(start, end)}
        )
    assert actual == expected


@pytest.mark.parametrize("group_by", [["key"], []])
def test_running_totals_accumulate_across_partitions(spark, group_by):
    rng = Random(3)
    rows = [
        (rng.choice([None, None, 1, 1, 1, number]), number, rng.randint(-9, 9))
        for number in range(600)
    ]
    totals, expected = Counter(), {}
    for key, number, value in reversed(rows):
        group = key if group_by else None
        totals[group] += value
        expected[number] = totals[group]

    df = create_local_df(spark, {"key": ID, "number": ID, "value": ID}, rows)
    result_df = with_running_totals(
        df, group_by, [desc("number")], {"total": col("value")}
    )
    assert values(result_df, "number", "total") == sorted(expected.items())


@pytest.mark.parametrize("links_per_task", [0, 300, 10_000])
def test_connected_components_on_chain_star_and_random_edges(spark, links_per_task):
    rng = Random(4)
    edges = [(node, node + 1) for node in range(500)] + [
        (1000, leaf) for leaf in range(1001, 1200)
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
    edges_df = create_local_df(spark, {"a": ID, "b": ID}, [*edges, (7, 7), (1, 0)])
    components = groups_of(edges, {node for edge in edges for node in edge})
    expected = sorted(
        (node, min(component)) for component in components for node in component
    )
    assert (
        values(connected_components(edges_df, links_per_task), "node", "component")
        == expected
    )


def test_vendor_clusters_match_brute_force_edit_distance(tables_of):
    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
        positions = range(len(longer)) if len(longer) == len(shorter) + 1 else []
        return any(longer[:i] + longer[i + 1 :] == shorter for i in positions)

    rng = Random(6)
    names = {
        "".join(rng.choices("ab\U0001f600\xe9", k=rng.randint(0, 8)))
        for _ in range(250)
    }
    names |= {"q" * 60_000 + "a", "q" * 60_000 + "b", "q" * 60_000 + "cd"}
    edges = [
        pair
        for pair in combinations(sorted(names, key=len), 2)
        if is_one_edit_apart(*pair)
    ]
    entries = tables_of(
        cost_entries=[
            entry(entry_id, vendor=name) for entry_id, name in enumerate(names)
        ]
    ).entries
    clusters = values(vendor_name_clusters(entries), "vendor", "canonical_vendor")
    assert group_by_label(clusters) == groups_of(edges, names)


def test_skew_safe_join_matches_int_and_long_keys(spark):
    int_df = spark.range(3).select(col("id").cast("int"))
    long_df = spark.range(1, 2).union(spark.range(2**40, 2**40 + 1))
    assert (
        values(skew_safe_join(int_df, long_df, ["id"]))
        == values(skew_safe_join(long_df, int_df, ["id"]))
        == [1]
    )
