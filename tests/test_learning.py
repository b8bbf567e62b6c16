"""Compare models with simple baselines on held-out data, and approximate aggregates with exact results."""

import math
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from apportion import TableFolder
from apportion.learning import anomalies, categories, forecast, segments, shares
from apportion.learning.segments import center_spend_segments
from apportion.queries import learning, spend
from apportion.queries.common import ALLOCATIONS_WITH_ENTRIES, COHORT_DETAILS, MONTH
from tests.builders import entry, share
from tests.support import run_sql, to_tuples, values


@pytest.fixture(params=["medium_folder", "awkward_folder"])
def any_folder(request):
    return request.getfixturevalue(request.param)


def query_rows(statement, folder):
    return to_tuples(run_sql(statement, folder))


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def most_common(items):
    return min(Counter(items).items(), key=lambda pair: (-pair[1], pair[0]))[0]


def test_category_accuracy_matches_or_beats_vendor_baseline(spark, any_folder):
    entries = query_rows("SELECT id, vendor, category FROM cost_entries", any_folder)
    training = [(vendor, category) for id, vendor, category in entries if id % 5]
    mode_by_vendor = {
        vendor: most_common(labels) for vendor, labels in group_by_key(training).items()
    }
    global_mode = most_common(category for _, category in training)
    held_out = [row for row in entries if row[0] % 5 == 0]

    predictions = values(learning.predict_category(spark, any_folder))
    assert [(id, category) for id, category, _ in predictions] == sorted(
        (id, category) for id, _, category in held_out
    )
    assert {prediction for *_, prediction in predictions} <= {
        category for _, category in training
    }
    baseline_correct = sum(
        mode_by_vendor.get(vendor, global_mode) == category
        for _, vendor, category in held_out
    )
    assert (
        sum(prediction == category for _, category, prediction in predictions)
        >= baseline_correct
    )


def test_category_prediction_uses_full_description_and_falls_back_to_majority_class(
    tables_of,
):
    examples = [("Books", "novels")] * 4 + [("Travel", "flights")] * 6
    training = [
        entry(id, category=category, description=word)
        for id, (category, word) in enumerate(examples)
    ]
    unseen = [
        entry(1, vendor="?", description="and " * 6000 + "novels"),
        entry(2, amount="0.00", vendor="?"),
    ]
    predictions_df = categories.predict_category(
        *(tables_of(cost_entries=rows).entries for rows in (training, unseen))
    )
    assert values(predictions_df, "cost_entry_id", "predicted_category") == [
        (1, "Books"),
        (2, "Travel"),
    ]


def test_cohort_suggestion_accuracy_matches_or_beats_center_mode_baseline(
    spark, any_folder
):
    label_sql = """SELECT first(cohort_id ORDER BY allocated_amount DESC, cohort_id)
               FROM allocations WHERE cost_entry_id = e.id"""
    entries = query_rows(
        f"SELECT id, center_id, ({label_sql}) FROM cost_entries e ORDER BY id",
        any_folder,
    )
    train_labels = group_by_key(
        (center_id, label)
        for id, center_id, label in entries
        if id % 5 and label is not None
    )
    center_modes = {
        center_id: most_common(labels) for center_id, labels in train_labels.items()
    }
    test_rows = [
        (id, center_id, label)
        for id, center_id, label in entries
        if id % 5 == 0 or label is None
    ]

    suggestions = values(learning.suggest_cohorts(spark, any_folder))
    assert [(id, label) for id, label, _ in suggestions] == [
        (id, label) for id, _, label in test_rows
    ]
    for (_, center_id, _), (*_, prediction) in zip(test_rows, suggestions, strict=True):
        assert prediction in train_labels.get(center_id, [None])
    baseline_correct = sum(
        label is not None and center_modes.get(center_id) == label
        for _, center_id, label in test_rows
    )
    assert (
        sum(
            label is not None and prediction == label
            for _, label, prediction in suggestions
        )
        >= baseline_correct
    )


# The small dataset has only 20 centers, so sampling noise outweighs the difference between model and baseline.
@pytest.mark.parametrize(
    ("tables", "error_ratio"), [("medium_folder", 1.0), ("small_folder", 1.1)]
)
def test_forecast_error_is_bounded_by_monthly_average_baseline(
    spark, request, tables, error_ratio
):
    folder = request.getfixturevalue(tables)
    totals = query_rows(
        f"SELECT center_id, {MONTH}, sum(amount_usd) FROM cost_entries GROUP BY ALL",
        folder,
    )
    actuals = {(center_id, month): amount for center_id, month, amount in totals}
    months = sorted({month for _, month in actuals})
    history = group_by_key(
        (center_id, float(amount))
        for (center_id, month), amount in actuals.items()
        if month < months[-3]
    )

    rows = learning.forecast_center_spend(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == [
        (center_id, month, actuals.get((center_id, month), 0))
        for center_id in sorted(history)
        for month in months[-3:]
    ]
    baseline_error = sum(
        abs(sum(history[row.center_id]) / (len(months) - 3) - float(row.actual_spend))
        for row in rows
    )
    assert (
        sum(abs(row.forecast_spend - float(row.actual_spend)) for row in rows)
        <= baseline_error * error_ratio
    )


def test_held_out_months_do_not_leak_into_forecast(spark, awkward_folder):
    def get_forecasts(entries):
        return values(
            forecast.forecast_center_spend(entries, held_out=3),
            "center_id",
            "month",
            "forecast_spend",
        )

    entries = TableFolder(spark, awkward_folder).entries
    perturbed_amount = when(col("incurred_on") >= "2025-10-01", 1).otherwise(
        col("amount_usd")
    )
    assert get_forecasts(entries) == get_forecasts(
        entries.withColumn("amount_usd", perturbed_amount)
    )
    assert all(0 <= amount < math.inf for *_, amount in get_forecasts(entries))


def test_forecast_of_constant_spend_is_robust_to_amount_outlier(tables_of):
    rows = [
        entry(month, f"2025-{month:02}-15", "10000.00" if month == 9 else "100.00")
        for month in range(6, 12)
    ]
    forecast_df = forecast.forecast_center_spend(
        tables_of(cost_entries=rows).entries, horizon=2
    )
    assert values(forecast_df, "month", "forecast_spend") == [
        ("2025-12-01", 100.0),
        ("2026-01-01", 100.0),
    ]


def test_forecast_uses_oldest_months_of_long_history(tables_of):
    rows = [
        entry(n, f"{2020 + n // 12}-{1 + n % 12:02}-15", "100.00" if n < 36 else "0.00")
        for n in range(72)
    ]
    forecast_df = forecast.forecast_center_spend(
        tables_of(cost_entries=rows).entries, horizon=1
    )
    assert values(forecast_df, "forecast_spend") == [pytest.approx(50)]


@pytest.mark.parametrize("day", ["2015-03-03", "2023-11-11"])
def test_forecast_is_robust_to_isolated_old_entry(spark, small_folder, tables_of, day):
    entries = TableFolder(spark, small_folder).entries
    outlier_df = tables_of(
        cost_entries=[entry(-1, day, center_id=entries.first().center_id)]
    ).entries
    baseline_total, total_with_outlier = (
        sum(values(forecast.forecast_center_spend(df, held_out=3), "forecast_spend"))
        for df in (entries, entries.union(outlier_df))
    )
    assert total_with_outlier == pytest.approx(baseline_total, rel=0.01)


def test_segment_assignments_converge_to_nearest_centroid(tables_of):
    # The cluster boundary starts at one end of this range of cost centers and shifts slightly on each iteration.
    percents = {center_id: 49 + center_id for center_id in range(52)}
    pairs = [
        (center_id, "ab"[i >= percent])
        for center_id, percent in percents.items()
        for i in range(100)
    ]
    rows = [
        entry(id, center_id=center_id, category=category)
        for id, (center_id, category) in enumerate(pairs)
    ]
    result = values(
        center_spend_segments(tables_of(cost_entries=rows).entries, segments=2),
        "segment",
        "center_id",
    )
    means = {
        key: np.mean(group)
        for key, group in group_by_key(
            (segment, percents[id]) for segment, id in result
        ).items()
    }
    assert all(
        abs(percents[id] - means[segment]) <= abs(percents[id] - means[1 - segment])
        for segment, id in result
    )


def test_segment_inertia_does_not_exceed_dominant_category_baseline(spark, any_folder):
    by_center = group_by_key(
        query_rows("SELECT center_id, category FROM cost_entries", any_folder)
    )
    names = sorted({category for labels in by_center.values() for category in labels})
    profiles = {
        center_id: [labels.count(name) / len(labels) for name in names]
        for center_id, labels in by_center.items()
    }

    def compute_inertia(assignments):
        groups = group_by_key(
            (assignments[center_id], profile) for center_id, profile in profiles.items()
        )
        return sum(
            np.var(group, axis=0).sum() * len(group) for group in groups.values()
        )

    modes = {center_id: most_common(labels) for center_id, labels in by_center.items()}
    top_modes = sorted(
        set(modes.values()), key=lambda name: (-list(modes.values()).count(name), name)
    )[:7]
    rows = values(learning.center_spend_segments(spark, any_folder))
    assert [row[:2] for row in rows] == sorted(
        (center_id, len(labels)) for center_id, labels in by_center.items()
    )
    assert {segment for *_, segment in rows} <= set(range(8))
    baseline = compute_inertia(
        {
            center_id: mode if mode in top_modes else None
            for center_id, mode in modes.items()
        }
    )
    assert (
        compute_inertia({center_id: segment for center_id, _, segment in rows})
        <= baseline + 1e-9
    )


def test_equal_profiles_share_a_segment(tables_of):
    category_mixes = {1: "ab", 2: "aabb", 3: "ccc", 4: "c", 5: "abc", 6: "cbacba"}
    pairs = [
        (center_id, category)
        for center_id, mix in category_mixes.items()
        for category in mix
    ]
    rows = [
        entry(id, center_id=center_id, category=category)
        for id, (center_id, category) in enumerate(pairs)
    ]
    segment = dict(
        values(
            segments.center_spend_segments(tables_of(cost_entries=rows).entries),
            "center_id",
            "segment",
        )
    )
    assert (
        segment[1] == segment[2] != segment[3] == segment[4]
        and segment[5] == segment[6]
    )


def test_fitted_percents_recover_constant_allocation_split(tables_of):
    tables = tables_of(
        cost_entries=[entry(1, amount="100.00"), entry(2, amount="10.00")],
        allocations=[
            share(id, *row, "manual")
            for id, row in enumerate(
                [(1, 1, "60"), (1, 2, "40"), (2, 1, "6"), (2, 2, "4")]
            )
        ],
    )
    fitted_df = shares.fit_rule_percents(tables.entries, tables.ledger, tables.rules)
    assert values(fitted_df, "cohort_id", "fitted_percent") == [
        (1, pytest.approx(60)),
        (2, pytest.approx(40)),
    ]


def test_injected_anomalies_rank_highest_with_expected_reasons(tables_of):
    rng = Random(8)

    def make_entry(id, **overrides):
        row = entry(
            id, "2025-08-13", f"{rng.randint(70, 400)}.00", vendor=rng.choice("abcde")
        )
        return row | {"created_at": "2025-08-14 09:00:00"} | overrides

    injected = [
        make_entry(-1, amount_usd="90000.00"),
        make_entry(-2, vendor="new"),
        make_entry(-3, created_at="2026-06-01 00:00:00"),
        make_entry(-4),
    ]
    multi_anomaly = make_entry(
        -5, amount_usd="0.01", vendor="other", incurred_on="2025-08-16"
    )
    tables = tables_of(
        cost_entries=[*map(make_entry, range(300)), *injected, multi_anomaly],
        allocations=[share(1, -4, 1, "999.00", "manual")],
    )
    scores_df = anomalies.entry_anomaly_scores(tables.entries, tables.ledger)
    ranked = values(scores_df, "anomaly_rank", "cost_entry_id", "main_reason")
    assert [rank for rank, *_ in ranked] == list(range(1, 306))
    assert ranked[0][1] == -5
    assert {row[1:] for row in ranked[1:5]} == {
        (-1, "amount"),
        (-2, "vendor"),
        (-3, "timing"),
        (-4, "by_hand"),
    }


def test_all_edge_case_entries_get_finite_anomaly_scores(spark, awkward_folder):
    ranked = values(
        learning.entry_anomaly_scores(spark, awkward_folder),
        "anomaly_rank",
        "anomaly_score",
    )
    scores = [score for _, score in ranked if 0 <= score < math.inf]
    assert len(scores) == 600
    assert scores == sorted(scores, reverse=True)


def test_approx_distinct_vendor_counts_are_within_tolerance(spark, any_folder):
    exact = query_rows(
        f"""SELECT program_name, month::VARCHAR, count(DISTINCT vendor)
            FROM {ALLOCATIONS_WITH_ENTRIES} JOIN {COHORT_DETAILS} USING (cohort_id)
            GROUP BY program_name, ROLLUP (month) ORDER BY ALL NULLS FIRST""",
        any_folder,
    )
    estimates = values(spend.approx_distinct_vendors(spark, any_folder))
    assert estimates == [
        (*key, pytest.approx(count, rel=0.03)) for *key, count in exact
    ]


def test_approx_amount_quantile_rank_error_is_within_half_a_percent(spark, any_folder):
    exact = query_rows(
        f"SELECT category, {MONTH}, list(amount_usd ORDER BY amount_usd) FROM cost_entries GROUP BY ALL",
        any_folder,
    )
    estimates = {
        row[:2]: row[2:]
        for row in spend.approx_amount_quantiles(spark, any_folder).collect()
    }
    assert len(estimates) == len(exact)
    for category, month, amounts in exact:
        count, *quantiles = estimates[category, month]
        assert count == len(amounts)
        for rank, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(math.floor((rank - 0.005) * count), 1)
            high = min(math.ceil((rank + 0.005) * count), count)
            assert amounts[low - 1] <= estimate <= amounts[high - 1]
