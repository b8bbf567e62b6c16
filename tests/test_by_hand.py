"""Small test cases with hand-computed expected results, covering the boundary conditions of each query.

Every case uses centers 1 to 3 and cohorts 1 to 3 unless it overrides them.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from apportion.operators.amounts import monetary_unit_sample
from apportion.queries import catalog
from tests.builders import (
    center,
    cohort,
    cohort_line,
    entry,
    entry_line,
    instant,
    rule,
    rule_line,
    share,
    share_line,
    write_tables,
)
from tests.support import values

JULY, AUGUST, SEPTEMBER, OCTOBER = (f"2025-{month:02}-01" for month in range(7, 11))
DAY = "2025-08-15"
DIMENSION_TABLES = {
    "cost_centers": [center(id) for id in (1, 2, 3)],
    "program_cohorts": [cohort(id) for id in (1, 2, 3)],
}
CASES: dict[str, tuple[dict, list]] = {}


def register_cases(tables: dict, **expected_by_query: list) -> None:
    CASES.update(
        {
            name: (DIMENSION_TABLES | tables, rows)
            for name, rows in expected_by_query.items()
        }
    )


def ledger(*rows: tuple) -> list[dict]:
    return [share(id, *row) for id, row in enumerate(rows)]


def rule_edit(edit_id, rule_id, edit_kind, percent, edited_at):
    return {
        "edit_id": edit_id,
        "rule_id": rule_id,
        "edit_kind": edit_kind,
        "percent": percent,
        "edited_at": edited_at,
    }


register_cases(
    {
        "incoming_centers": [{"line_id": 1}] * 2
        + [{"line_id": 2, "name": "", "owner": " "}],
        "incoming_cohorts": [
            cohort_line(3, "new", start=None),
            cohort_line(4, "new", start="soon"),
        ],
        "incoming_entries": [
            entry_line(5, DAY, None),
            entry_line(6, DAY, "-0.004"),
            entry_line(7, None, " -0.005 "),
        ],
        "incoming_rules": [
            rule_line(id, "C1", text)
            for id, text in enumerate("0.004 0.005 100.005 1000".split(), 8)
        ],
        "incoming_allocations": [share_line(12, None, 1, "-0.01")] * 2,
    },
    check_not_null=[
        ("incoming_allocations", "cost_entry_id", 12),
        ("incoming_centers", "name", 1),
        ("incoming_centers", "owner", 1),
        ("incoming_cohorts", "start_date", 3),
        ("incoming_entries", "amount_usd", 5),
        ("incoming_entries", "incurred_on", 7),
    ],
    check_ranges=[
        ("incoming_allocations", "allocated_amount", 12, "-0.01"),
        ("incoming_entries", "amount_usd", 7, "-0.01"),
        ("incoming_rules", "percent", 8, "0.00"),
        ("incoming_rules", "percent", 10, "100.01"),
    ],
)

register_cases(
    {
        "allocation_rules": [rule(1, 1, "50")],
        "incoming_centers": [
            {"line_id": id, "name": name}
            for id, name in enumerate(["center 1", "new", "new", None, None])
        ],
        "incoming_entries": [entry_line(5, center_name="new")] * 2
        + [entry_line(6, center_name=None)],
        "incoming_rules": [
            rule_line(7, "C1", "bad", " 2025-01-01 "),
            rule_line(8, "C1", "5"),
            *(rule_line(id, "c1", "5", "2025-02-30") for id in (9, 10)),
        ],
        "incoming_allocations": [share_line(11, 99, 1, "1.00")],
    },
    check_unique=[
        ("incoming_centers", "key_repeated", 2),
        ("incoming_centers", "key_stored", 0),
        ("incoming_entries", "redelivered", 5),
        ("incoming_rules", "key_repeated", 8),
        ("incoming_rules", "key_stored", 7),
        ("incoming_rules", "key_stored", 8),
    ],
    check_foreign_keys=[
        ("incoming_allocations", "cost_entry_id", 11),
        ("incoming_entries", "center_name", 5),
        ("incoming_rules", "cohort_code", 9),
        ("incoming_rules", "cohort_code", 10),
    ],
    unresolved_names=[
        ("incoming_entries", "center_name", "new", 1, 0, None),
        ("incoming_rules", "cohort_code", "c1", 2, 1, "C1"),
    ],
)

# Rules 1 and 2 overlap from the day after the period ends. Rule 3 is effective for one day, rule 4 has a reversed
# date range, and rule 5 matches no entries.
register_cases(
    {
        "cost_entries": [
            entry(1, "2025-07-31"),
            entry(2, AUGUST),
            entry(3, "2025-10-31", "0.01"),
            entry(4, "2025-11-01", "0"),
        ],
        "allocation_rules": [
            rule(1, 1, "50", AUGUST),
            rule(2, 1, "50", "2025-11-01"),
            rule(3, 2, "25", AUGUST, AUGUST),
            rule(4, 3, "10", "2025-10-31", AUGUST),
            rule(5, 3, "100", center_id=2),
        ],
        "allocations": ledger(
            (1, 1, "7.00"), (2, 1, "45.00"), (2, 3, "5.00", "Rule"), (4, 1, "0.00")
        ),
        "incoming_rules": [
            rule_line(1, "C1", "80", JULY),
            rule_line(2, "C1", "99", JULY),
            rule_line(3, "C2", "1", AUGUST),
        ],
    },
    match_rules=[
        (2, 1, 1, AUGUST, "100.00", "50.00"),
        (2, 3, 2, AUGUST, "100.00", "25.00"),
        (3, 1, 1, "2025-10-31", "0.01", "50.00"),
    ],
    allocation_conflicts=[(4, 1, 2)],
    allocation_run_counts=[("apply", 0, 2, False), ("recalculate", 2, 3, False)],
    projected_cohort_monthly=[
        ("C1", "program", JULY, "7.00"),
        ("C1", "program", AUGUST, "45.00"),
        ("C1", "program", OCTOBER, "0.01"),
        ("C1", "program", "2025-11-01", "0.00"),
        ("C2", "program", AUGUST, "25.00"),
        ("C3", "program", AUGUST, "5.00"),
    ],
    rule_usage=[
        (1, 3, "2025-11-01", 3, "50.01", "active"),
        (2, 1, "2025-11-01", 0, "0.00", "overruled"),
        (3, 1, AUGUST, 1, "25.00", "active"),
        (4, 0, None, 0, "0.00", "reversed"),
        (5, 0, None, 0, "0.00", "unused"),
    ],
    ledger_drift=[
        (1, 1, "7.00", None, "-7.00", "unsupported"),
        (2, 1, "45.00", "50.00", "5.00", "stale"),
        (2, 2, None, "25.00", "25.00", "missing"),
        (2, 3, "5.00", None, "-5.00", "by_hand"),
        (3, 1, None, "0.01", "0.01", "missing"),
    ],
    recalculation_impact=[
        ("C1", AUGUST, "45.00", "0.00", "50.00", "5.00"),
        ("C1", OCTOBER, "0.00", "0.00", "0.01", "0.01"),
        ("C2", AUGUST, "0.00", "0.00", "25.00", "25.00"),
        ("C3", AUGUST, "5.00", "5.00", "0.00", "-5.00"),
    ],
    proposed_rules_impact=[("C1", JULY, "0.00", "80.00", "80.00")],
    allocation_pools=[(1, 1, 2, 3), (2, 1, 2, 3), (3, 3, 1, 0)],
    stream_cohort_monthly=[
        ("C1", AUGUST, "50.00", 1),
        ("C1", OCTOBER, "0.01", 1),
        ("C1", "2025-11-01", "0.00", 1),
        ("C2", AUGUST, "25.00", 1),
    ],
)

register_cases(
    {
        "cost_entries": [
            entry(1, amount="0.10"),
            entry(2, amount="0.01", center_id=2),
            entry(3, center_id=3),
        ],
        "allocation_rules": [
            *(
                rule(id, id, percent)
                for id, percent in enumerate(["33.33", "33.33", "33.34"], start=1)
            ),
            *(rule(3 + id, id, "50", center_id=2) for id in (2, 3)),
        ],
    },
    cent_conserving_shares=[
        (1, 1, "33.33", "0.03"),
        (1, 2, "33.33", "0.03"),
        (1, 3, "33.34", "0.04"),
        (2, 2, "50.00", "0.01"),
        (2, 3, "50.00", "0.00"),
    ],
)

register_cases(
    {
        "allocation_rules": [
            rule(1, 1, "60", AUGUST, "9999-12-31"),
            rule(2, 1, "40", JULY),
        ]
    },
    rule_coverage_timeline=[
        (1, JULY, "2025-07-31", "40.00", 1, "under"),
        (1, AUGUST, None, "100.00", 2, "balanced"),
    ],
    flatten_rule_overlaps=[
        (1, AUGUST, "9999-12-31", 1, 1, "60.00"),
        (2, JULY, "2025-07-31", 1, 1, "40.00"),
    ],
)

register_cases(
    {
        "allocation_rules": [rule(id, id, "50", end=OCTOBER) for id in (1, 2, 3)],
        "rule_edits": [
            rule_edit(9, 1, "delete", None, JULY),
            *[rule_edit(2, 1, "update", "100", AUGUST)] * 2,
            rule_edit(3, 2, "update", "1", JULY),
            rule_edit(4, 2, "delete", None, JULY),
            rule_edit(5, 3, "update", "0", JULY),
            rule_edit(6, 3, "DELETE", None, JULY),
        ],
    },
    merge_rule_edits=[
        (1, 1, 1, "100.00", "2025-01-01", None, True),
        (3, 1, 3, "50.00", "2025-01-01", OCTOBER, False),
    ],
    rule_history=[
        (1, 0, "50.00", OCTOBER, False, None, instant(JULY)),
        (1, 1, None, None, True, instant(JULY), instant(AUGUST)),
        (1, 2, "100.00", None, False, instant(AUGUST), None),
        (2, 0, "50.00", OCTOBER, False, None, instant(JULY)),
        (2, 1, "1.00", None, False, instant(JULY), instant(JULY)),
        (2, 2, None, None, True, instant(JULY), None),
        (3, 0, "50.00", OCTOBER, False, None, None),
    ],
)

# In August center 1 spends 200.00 and allocates 150.00; in October it spends 50.00 and over-allocates by one cent.
register_cases(
    {
        "program_cohorts": [
            cohort(1, start_date=DAY, end_date="2025-09-30"),
            cohort(2, start_date=SEPTEMBER, end_date=JULY),
        ],
        "cost_entries": [
            entry(1),
            entry(2, "2025-08-14", category="Travel"),
            entry(3, OCTOBER, "50.00"),
            entry(4, amount="0.00", center_id=2),
        ],
        "allocations": ledger(
            (1, 1, "100.00"), (2, 2, "50.00"), (3, 1, "50.01"), (4, 2, "0.00")
        ),
    },
    allocation_gaps=[
        (
            1,
            DAY,
            "vendor",
            "travel",
            "100.00",
            "center 1",
            "100.00",
            "0.00",
            "balanced",
        ),
        (
            2,
            "2025-08-14",
            "vendor",
            "Travel",
            "100.00",
            "center 1",
            "50.00",
            "50.00",
            "under",
        ),
        (3, OCTOBER, "vendor", "travel", "50.00", "center 1", "50.01", "-0.01", "over"),
        (4, DAY, "vendor", "travel", "0.00", "center 2", "0.00", "0.00", "unallocated"),
    ],
    cohort_category_monthly=[
        ("C1", "program", "travel", AUGUST, "100.00"),
        ("C1", "program", "travel", OCTOBER, "50.01"),
        ("C2", "program", "Travel", AUGUST, "50.00"),
        ("C2", "program", "travel", AUGUST, "0.00"),
    ],
    charges_outside_cohort_dates=[
        (2, "C2", "2025-08-14", "50.00", "before_start", 18),
        (3, "C1", OCTOBER, "50.01", "after_end", 1),
        (4, "C2", DAY, "0.00", "before_start", 17),
    ],
    cohort_statements=[
        ("C1", 1, 1, DAY, "center 1", "vendor", "100.00", "100.00"),
        ("C1", 2, 3, OCTOBER, "center 1", "vendor", "50.01", "150.01"),
        ("C2", 1, 2, "2025-08-14", "center 1", "vendor", "50.00", "50.00"),
        ("C2", 2, 4, DAY, "center 2", "vendor", "0.00", "50.00"),
    ],
    center_cohort_chargeback=[
        (2025, "center 1", "C1", "150.01", pytest.approx(0.60004), 1.0),
        (2025, "center 1", "C2", "50.00", 0.2, 1.0),
        (2025, "center 2", "C2", "0.00", None, 0.0),
    ],
    spread_unallocated_spend=[
        (1, AUGUST, "100.00", "33.33", "133.33"),
        (1, OCTOBER, "50.01", "0.00", "50.01"),
        (2, AUGUST, "50.00", "16.67", "66.67"),
    ],
    program_region_rollup=[
        (program, region, year, "200.01", 4, 2)
        for program in (None, "program")
        for region in (None, "north")
        for year in (None, 2025)
    ],
)

register_cases(
    {
        "cost_entries": [entry(1, "2024-12-31"), entry(2, "2025-12-01")],
        "allocations": ledger((1, 1, "10.00"), (2, 1, "3.00")),
    },
    cohort_running_totals=[
        (1, "2024-12-01", "10.00", None, None, "10.00", "10.00"),
        (1, "2025-01-01", "0.00", "-10.00", None, "0.00", "10.00"),
        *(
            (1, f"2025-{month:02}-01", "0.00", "0.00", None, "0.00", "10.00")
            for month in range(2, 12)
        ),
        (1, "2025-12-01", "3.00", "3.00", "10.00", "3.00", "13.00"),
    ],
)

# Center 1's spend halves and then drops to zero. Center 2's spend starts from zero.
register_cases(
    {
        "cost_entries": [
            entry(1, JULY),
            entry(2, AUGUST, "50"),
            entry(3, AUGUST, "0", 2),
            entry(4, SEPTEMBER, "9", 2),
        ],
        "allocations": ledger(
            (1, 1, "0.01"), (2, 1, "20.00"), (3, 2, "4.00"), (4, 2, "9.00")
        ),
    },
    cohort_cost_drivers=[
        (1, JULY, "0.00", "0.01", "0.00", "0.01"),
        (1, AUGUST, "0.01", "20.00", "-0.01", "20.00"),
        (1, SEPTEMBER, "20.00", "0.00", "-20.00", "0.00"),
        (2, AUGUST, "0.00", "4.00", "0.00", "4.00"),
        (2, SEPTEMBER, "4.00", "9.00", "0.00", "5.00"),
    ],
)

register_cases(
    {
        "cost_entries": [
            entry(1, "2025-10-31"),
            entry(2, OCTOBER),
            entry(3, "2025-09-30"),
            entry(4, SEPTEMBER),
            entry(5, "2025-08-02", center_id=2),
            entry(6, AUGUST, center_id=2),
            entry(7, created_at="2025-09-11 00:00:00"),
            entry(8, created_at="2025-09-10 23:59:59.999999"),
        ],
        "allocation_rules": [rule(1, 1, "100", OCTOBER)],
        "allocations": [
            share(1, 1, 1, "0.00"),
            share(2, 7, 1, "1.00", created_at="2025-09-11 00:00:00"),
            share(3, 8, 1, "2.00", created_at="2025-09-11 00:00:00"),
            share(4, 7, 2, "4.00", created_at="2025-09-10 23:59:59.999999"),
            share(5, 8, 2, "8.00", created_at="2026-01-01 00:00:00"),
        ],
    },
    unallocated_aging=[
        (1, "no_rule_in_force", "31-60", 2, "200.00", SEPTEMBER),
        (1, "not_applied", "0-30", 1, "100.00", OCTOBER),
        (2, "no_rules", "61-90", 1, "100.00", "2025-08-02"),
        (2, "no_rules", "91+", 1, "100.00", AUGUST),
    ],
    late_entry_restatements=[
        (1, AUGUST, "0.00", "1.00", "2.00", "3.00"),
        (2, AUGUST, "4.00", "0.00", "8.00", "12.00"),
    ],
)

# Entry 5 was loaded first. It is dated seven days after entries 1 to 3 and eight days before entry 6.
register_cases(
    {
        "cost_entries": [
            entry(1),
            entry(2),
            entry(3, description=""),
            entry(4, vendor="Vendor"),
            entry(5, "2025-08-22", created_at="2024-01-01 00:00:00"),
            entry(6, "2025-08-30"),
            *(entry(id, amount="0.00") for id in (7, 8)),
        ],
        "allocations": ledger((1, 1, "9.00"), (2, 1, "3.00"), (2, 2, "4.00")),
        "incoming_entries": [
            *[entry_line(1, f" {DAY}", "99.995")] * 2,
            entry_line(2, description=""),
            entry_line(3, None),
        ],
    },
    duplicate_entries=[(2, 1, 2, "100.00", "7.00"), (8, 7, 2, "0.00", "0.00")],
    feed_reload_check=[(1, 1, 2, 1), (2, 1, 1, 3)],
    possible_double_payments=[
        (id, 1, "vendor", "100.00", DAY, id, 5) for id in (1, 2, 3)
    ],
    stream_duplicate_alerts=[(1, 1, 5), (2, 2, 5), (3, 3, 5)],
)

SPEND = {"f": "80.00", "e": "15.00", "a": "2.50", "B": "2.50", "c": "0.00", "d": "0.00"}
register_cases(
    {
        "cost_entries": [
            entry(id, amount=amount, vendor=name)
            for id, (name, amount) in enumerate(SPEND.items())
        ],
        "allocations": ledger(
            *((id, 1, amount) for id, amount in enumerate(SPEND.values()))
        ),
    },
    cohort_top_vendors=[
        (1, rank, name, SPEND[name], 1) for rank, name in enumerate("feBac", start=1)
    ],
    vendor_concentration=[
        ("B", 3, "2.50", "97.50", "C"),
        ("a", 4, "2.50", "100.00", "C"),
        ("c", 5, "0.00", "100.00", "C"),
        ("d", 6, "0.00", "100.00", "C"),
        ("e", 2, "15.00", "95.00", "B"),
        ("f", 1, "80.00", "80.00", "A"),
    ],
)

MONTHS = [
    "2024-11-30",
    "2024-12-01",
    "2024-12-31",
    "2025-01-01",
    "2025-03-01",
    "2025-04-01",
]
register_cases(
    {
        "cost_entries": [
            entry(id, day, "5.00" if id < 6 else "0.00")
            for id, day in enumerate(MONTHS * 2)
        ]
    },
    recurring_charges=[
        (1, "vendor", "5.00", "2024-11-01", "2025-01-01", 3, 4, "20.00")
    ],
)

# With eight amounts, Q1 and Q3 are the second and sixth values, so the outlier threshold is 6 + 3 * 4.
# Center 2 is one entry short of the minimum sample size.
AMOUNTS = ["0", "2", "3", "4", "5", "6", "18.00", "18.01"]
register_cases(
    {
        "cost_entries": [
            entry(id, DAY, amount, 1 + id // 8)
            for id, amount in enumerate([*AMOUNTS, *"1111119"])
        ]
    },
    amount_outliers=[(7, 1, "travel", "18.01", "2.00", "6.00")],
)

SAMPLING_ENTRIES = [
    entry(id, amount=amount)
    for id, amount in enumerate(["7499.99", "0.01", "0", "24999.99", "25000.01"])
]
register_cases(
    {"cost_entries": SAMPLING_ENTRIES},
    monetary_unit_sample=[(1, "0.01", "7500.00", 1), (4, "25000.01", "57500.00", 2)],
)

# Only center 1 charges cohort 2. Both centers and both cohorts have a target total of 200.00, which requires the
# (center 1, cohort 1) cell to converge to zero: after n iterations it is 1 / (2n + 1) of the center's spend.
register_cases(
    {
        "cost_entries": [
            entry(1, amount="200.00"),
            entry(2, amount="200.00", center_id=2),
            entry(3, DAY, "0", 3),
        ],
        "allocations": ledger(
            (1, 1, "10.00"),
            (2, 1, "10.00"),
            (1, 2, "20.00"),
            (2, 2, "0.00"),
            (3, 3, "5.00"),
        ),
    },
    rebalance_shares=[
        (1, 1, pytest.approx(100 / 21)),
        (1, 2, pytest.approx(2000 / 21)),
        (2, 1, pytest.approx(100)),
    ],
)

SPLIT_CHARGES = [
    ("999.99", "vendor"),
    ("0.01", "vendor"),
    ("1000.00", "vendor"),
    ("0", "vendor"),
    ("999.99", "Vendor"),
]
register_cases(
    {
        "cost_entries": [
            entry(id, amount=amount, vendor=name)
            for id, (amount, name) in enumerate(SPLIT_CHARGES)
        ]
    },
    split_purchases=[(1, "vendor", DAY, 2, "1000.00", "999.99", 0)],
)

# Center 1 has 110 distinct amounts with leading digit 9, each appearing twice. Center 2 has only 109 distinct amounts.
register_cases(
    {
        "cost_entries": [
            entry(id, DAY, f"{9000 + id % 110}", 1 + id // 220) for id in range(329)
        ]
    },
    first_digit_test=[(1, 110, pytest.approx(110 / math.log10(10 / 9) - 110), 9, True)],
)

# By the end of October, late arrivals have raised August's entry count from 2 to 3 to 4, and September's from 2 to 3.
LOADS = [(AUGUST, month) for month in (JULY, AUGUST, SEPTEMBER, OCTOBER)]
LOADS += [(SEPTEMBER, month) for month in (SEPTEMBER, SEPTEMBER, "2025-10-31 23:59:59")]
LOADS += [(OCTOBER, OCTOBER), (OCTOBER, "2025-11-01"), ("2025-11-01", OCTOBER)]
register_cases(
    {
        "cost_entries": [
            entry(id, day, created_at=loaded_at)
            for id, (day, loaded_at) in enumerate(LOADS)
        ]
    },
    late_spend_accruals=[
        (1, AUGUST, "400.00", "0.00", "0.00"),
        (1, SEPTEMBER, "300.00", "100.00", "0.00"),
        (1, OCTOBER, "100.00", "100.00", "100.00"),
    ],
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because queries on tiny tables are latency-bound."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    folders = {
        name: write_tables(tmp_path_factory.mktemp(name), **CASES[name][0])
        for name in names
    }
    queries = catalog()
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda n: values(queries[n](spark.newSession(), folders[n])), name
            )
            for name in names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == CASES[name][1]


def test_sample_start_offset_can_exceed_interval(tables_of):
    sample_df = monetary_unit_sample(
        tables_of(cost_entries=SAMPLING_ENTRIES).entries, interval=Decimal("5000.00")
    )
    assert values(sample_df, "cost_entry_id", "hit_count") == [(1, 1), (3, 4), (4, 6)]
