"""Generators for small edge-case tables that still satisfy their constraints.

Values are sampled from short lists, so ties, duplicates and boundary cases are common. The first center, cohort,
vendor and edited rule are hot keys. All text, including the malformed text, is synthetic.
"""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from tests.builders import center, cohort, entry, instant, rule, share

TEXTS = [None, "", " ", "NULL", "null", "x" * 20_000]
TEXTS += ['say "hi", twice', "back\\slash\\", "tab\t", "a\nb", "a\r\nb\r", "日本語"]
# These two strings sort in opposite orders by code point and by UTF-16 code unit.
UNICODE_SORT_CASES = ["\U0001f393", "\uff5e"]
CENTER_NAMES = [
    "Outreach",
    "outreach",
    "Outreach ",
    "Caf\xe9",
    "Cafe\u0301",
    " ",
    "Labs",
    "Library",
    *UNICODE_SORT_CASES,
]
COHORT_CODES = [
    "A/1",
    "a/1",
    " A/1",
    "B,2",
    'C"3',
    "D\n4",
    "\xc9/5",
    "E\u0301/5",
    "F6",
    "G7",
    "H8",
    *UNICODE_SORT_CASES,
]
VENDORS = [
    *(
        "Acme Co",
        "acme  co ",
        "Acme Cp",
        "Acme Cpp",
        "Acm Cpp",
        "cAme Co",
        "Caf\xe9 Lune",
        "CAFE\u0301 LUNE",
    ),
    *(
        "Cafe Lune",
        "",
        " ",
        "z",
        "\U0001f600 Toys",
        "\U0001f601 Toys",
        "\uff5e Toys",
        "Acme\tCo",
        "Unlike Any",
    ),
]
CATEGORIES = ["Travel", "Travel", "Travel", "travel", "Travel ", "Books", ""]
AMOUNTS = [
    "0.00",
    "0.01",
    "0.05",
    "0.10",
    "0.29",
    "0.70",
    *["100.00"] * 3,
    "333.33",
    "7500.00",
    "25000.00",
]
PERCENTS = ["0.01", "33.33", "33.34", "45.00", "50.00", "50.00", "99.99", "100.00"]
DAYS = [
    *(
        "2024-01-31",
        "2024-02-29",
        "2024-08-01",
        "2024-12-31",
        "2025-01-01",
        "2025-05-20",
        "2025-06-30",
        "2025-07-31",
    ),
    *(
        "2025-08-01",
        "2025-08-08",
        "2025-08-09",
        "2025-09-15",
        "2025-10-01",
        "2025-10-02",
        "2025-10-31",
        "2025-11-01",
    ),
    *("2025-11-30", "2025-12-01", "2025-12-31"),
]
TIMESTAMPS = [
    *(
        "2024-01-01 00:00:00",
        "2025-06-30 23:59:59.999999",
        "2025-07-01 00:00:00",
        "2025-07-10 23:59:59.999999",
    ),
    *(
        "2025-07-11 00:00:00",
        "2025-07-11 00:00:00.000001",
        "2025-09-11 00:00:00",
        "2025-10-30 12:00:00",
    ),
    *(
        "2025-11-09 12:00:00",
        "2026-01-01 23:59:59.999999",
        "2026-01-02 00:00:00",
        "2026-01-12 00:00:00",
    ),
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2025",
        "2025-8-1",
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-30",
    ),
    *(
        " 2025-08-01 ",
        "\t2025-08-01",
        "2025-08-01\n",
        "2025-08-01T00:00",
        "01/08/2025",
        "\u0662025-08-01",
        "infinity",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "NaN",
        "1e2",
        "$5",
        "1,000",
        ".5",
        "5.",
        "+5",
        " 7.5 ",
        "7.5\n",
        "\xa07",
        "\u0665",
    ),
    *("-1", "-0.004", "-0.005"),
    *(
        "0",
        "0.004",
        "0.005",
        "100.004",
        "100.005",
        "999.994",
        "999.995",
        "9999999999.994",
        "9999999999.995",
    ),
    *("-9999999999.995", "9" * 60, "0" * 60 + "1", "0.004" + "9" * 60),
]
EDIT_KINDS = ["update"] * 6 + ["delete"] * 2 + ["UPDATE", "", None]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    tables = _generate_stored_tables(rng)
    return (
        tables
        | _generate_feeds(rng, tables)
        | _generate_edit_logs(rng, tables)
        | _generate_backup(rng, tables)
    )


def _generate_stored_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice
    center_ids = _generate_ids(rng, len(CENTER_NAMES))
    cohort_ids = _generate_ids(rng, len(COHORT_CODES))
    entries = [
        entry(
            entry_id,
            choice(DAYS),
            choice(AMOUNTS),
            _choose_skewed(rng, center_ids[:-1]),
            vendor=_choose_skewed(rng, VENDORS),
            category=choice(CATEGORIES),
            description=_choose_skewed(rng, TEXTS),
            created_at=choice(TIMESTAMPS),
        )
        for entry_id in _generate_ids(rng, 600)
    ]
    entries[0]["amount_usd"] = "9999999999.99"

    rule_keys = dict.fromkeys(
        (
            _choose_skewed(rng, center_ids[:-3]),
            _choose_skewed(rng, cohort_ids),
            choice(DAYS),
        )
        for _ in range(90)
    )
    allocation_keys = dict.fromkeys(
        (_choose_skewed(rng, entries[:450])["id"], _choose_skewed(rng, cohort_ids[:-1]))
        for _ in range(1100)
    )
    return {
        "cost_centers": [
            center(center_id, name, notes=choice(TEXTS))
            for center_id, name in zip(center_ids, CENTER_NAMES, strict=True)
        ],
        "program_cohorts": [
            cohort(
                cohort_id,
                code,
                program_name=choice(["Arts", "arts", ""]),
                region=choice(["North", "north ", ""]),
                start_date=choice(DAYS),
                end_date=choice([None, *DAYS]),
            )
            for cohort_id, code in zip(cohort_ids, COHORT_CODES, strict=True)
        ],
        "cost_entries": entries,
        "allocation_rules": [
            rule(
                rule_id,
                cohort_id,
                choice(PERCENTS),
                start,
                _choose_end_date(rng, start),
                center_id,
                rationale=choice(TEXTS),
            )
            for rule_id, (center_id, cohort_id, start) in zip(
                _generate_ids(rng, len(rule_keys)), rule_keys, strict=True
            )
        ],
        "allocations": [
            share(
                allocation_id,
                *key,
                choice(AMOUNTS),
                choice(["rule", "rule", "Rule", "manual", ""]),
                created_at=choice(TIMESTAMPS),
            )
            for allocation_id, key in zip(
                _generate_ids(rng, len(allocation_keys)), allocation_keys, strict=True
            )
        ],
    }


def _generate_feeds(
    rng: Random, tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    names = [*CENTER_NAMES, "New", "new", "", "Nowhere", None]
    codes = [*COHORT_CODES, "N/1", "n/1", "", "Nowhere", None]
    dates = DAYS * 3 + EDGE_CASE_DATES
    words = ["one", "two", "", None]
    return {
        "incoming_centers": _generate_log_rows(
            rng, "line_id", 60, name=[*names[:-2], None], owner=words, notes=TEXTS
        ),
        "incoming_cohorts": _generate_log_rows(
            rng,
            "line_id",
            120,
            cohort_code=[*codes[:-2], None],
            program_name=words,
            region=words,
            start_date=dates,
            end_date=[None] * 30 + dates,
        ),
        "incoming_entries": _generate_log_rows(
            rng,
            "line_id",
            500,
            batch_id=list(range(200)),
            center_name=names[:1] * 10 + names,
            incurred_on=dates,
            vendor=VENDORS[:1] * 20 + [*VENDORS, None],
            category=CATEGORIES * 2 + [None],
            amount_usd=AMOUNTS * 6 + EDGE_CASE_NUMBERS,
            description=[None] * 10 + TEXTS,
            sent_at=TIMESTAMPS,
        ),
        "incoming_rules": _generate_log_rows(
            rng,
            "line_id",
            500,
            center_name=names[:1] * 10 + names,
            cohort_code=codes[:1] * 10 + codes,
            percent=PERCENTS * 6 + EDGE_CASE_NUMBERS,
            effective_start=dates,
            effective_end=[None] * 30 + dates,
            rationale=TEXTS,
        ),
        "incoming_allocations": _generate_log_rows(
            rng,
            "line_id",
            300,
            cost_entry_id=_get_foreign_key_candidates(tables["cost_entries"][:25]),
            cohort_id=_get_foreign_key_candidates(tables["program_cohorts"]),
            allocated_amount=[*AMOUNTS, "-0.01", None],
            method=["manual", "rule", "", None],
        ),
    }


def _generate_edit_logs(
    rng: Random, tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    rule_ids = _get_foreign_key_candidates(tables["allocation_rules"][::4])
    timestamps = [instant(text) for text in TIMESTAMPS]
    return {
        "rule_edits": _generate_log_rows(
            rng,
            "edit_id",
            90,
            rule_id=rule_ids[:1] * 10 + rule_ids,
            edit_kind=EDIT_KINDS,
            percent=[*PERCENTS, "0.00", "100.01", "-5.00", None],
            effective_end=[None] * 5 + DAYS,
            edited_at=timestamps,
        ),
        "entry_edits": _generate_log_rows(
            rng,
            "edit_id",
            200,
            cost_entry_id=_get_foreign_key_candidates(tables["cost_entries"][::8]),
            edit_kind=EDIT_KINDS,
            center_id=_get_foreign_key_candidates(tables["cost_centers"]),
            incurred_on=[*DAYS, "2023-03-03", None],
            amount_usd=[*AMOUNTS, "-0.01", None],
            edited_at=timestamps,
        ),
    }


def _generate_backup(
    rng: Random, tables: dict[str, list[dict]]
) -> dict[str, list[dict]]:
    """Generate a ledger backup with some missing rows, modified values, swapped IDs and orphaned rows."""
    rows = [dict(row) for row in tables["allocations"] if rng.random() < 0.9]
    for row, next_row in zip(rows[::7], rows[1::7], strict=False):
        row["id"], next_row["id"] = next_row["id"], row["id"]
        row["allocated_amount"], next_row["method"] = (
            rng.choice(AMOUNTS),
            next_row["method"].upper(),
        )
    for i, row in enumerate(tables["cost_entries"][:40]):
        rows += [
            share(10**6 + i, row["id"], -999, "0.00"),
            share(-(10**6) - i, -999, i, "1.00"),
        ]
    return {"allocations_backup": rows}


def _generate_ids(rng: Random, count: int) -> list[int]:
    """Generate unique IDs in random order, mixing small values that overlap across tables with values over 32 bits."""
    return rng.sample([*range(-2, count), *range(2**40, 2**40 + count // 2)], count)


def _choose_skewed(rng: Random, options: list):
    return options[0] if rng.random() < 1 / 3 else rng.choice(options)


def _choose_end_date(rng: Random, start: str) -> str | None:
    day_before_boundary = str(date.fromisoformat(rng.choice(DAYS)) - timedelta(days=1))
    return rng.choice(
        [
            None,
            start,
            rng.choice(DAYS),
            max(start, *rng.sample(DAYS, 2)),
            day_before_boundary,
        ]
    )


def _get_foreign_key_candidates(rows: list[dict]) -> list[int | None]:
    return [*(row["id"] for row in rows), -999, None]


def _generate_log_rows(
    rng: Random, id_column: str, count: int, **column_choices: list
) -> list[dict]:
    """Generate shuffled rows with a random value per column, plus 10% duplicates to simulate redelivery."""
    rows = [
        {id_column: row_id}
        | {name: rng.choice(options) for name, options in column_choices.items()}
        for row_id in _generate_ids(rng, count)
    ]
    rows += rng.choices(rows, k=count // 10)
    rng.shuffle(rows)
    return rows
