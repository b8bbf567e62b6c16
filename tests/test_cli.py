"""End-to-end CLI tests, from store setup to report export."""

import json

import pytest

from apportion import Store
from apportion.cli import URL_VARIABLE, main
from apportion.model import ENTRY_FEED
from tests.builders import (
    LOADED_AT,
    center,
    cohort,
    cohort_line,
    entry,
    entry_line,
    rule,
    rule_line,
    share_line,
    write_rows,
)
from tests.support import values

AUGUST = ("2025-08-01", "2025-08-31")


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments, status=0):
        assert main([str(argument) for argument in arguments]) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


@pytest.mark.parametrize(
    "arguments",
    [
        [],
        ["setup"],
        ["setup", " "],
        ["export", "store"],
        ["apply", "store", "2025-08-01"],
        ["apply", "store", "2025-08-01", "20250831"],
        ["apply", "store", "2025-02-30", "2025-08-31"],
        ["query", "no_such_report", "folder"],
    ],
)
def test_rejects_missing_or_malformed_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_month_end_workflow_on_new_store(spark, run, tables_of, tmp_path):
    store_path = tmp_path / "store"
    feeds_path = tables_of(
        incoming_centers=[{"line_id": 1, "name": "center 1", "owner": "finance"}],
        incoming_cohorts=[cohort_line(1, "C1")],
        incoming_entries=[entry_line(1), entry_line(2, amount="oops")],
        incoming_rules=[rule_line(1, "C1", "62.5")],
    ).location

    assert (
        json.loads(run("setup", store_path, "--feeds", feeds_path))["cost_entries"][
            "rejected"
        ]
        == 1
    )
    assert "recalculate" in run("preview", store_path, *AUGUST)
    assert json.loads(run("apply", store_path, *AUGUST)) == {"inserted_count": 1}
    assert json.loads(run("recalculate", store_path, *AUGUST)) == {
        "deleted_count": 1,
        "inserted_count": 1,
    }
    assert json.loads(run("audit", store_path)) == {"violations": 0}
    assert "62.50" in run(
        "sql", store_path, "SELECT allocated_total FROM v_cohort_monthly"
    )
    assert "37.50" in run("export", store_path, tmp_path / "reports")
    assert "cost_center,month,total_spend" in run(
        "export", store_path, tmp_path / "reports", "--format", "csv"
    )
    assert not list((tmp_path / "reports").glob("[!_]*/*.parquet"))
    assert "added" in run("changes", store_path, "--since", "1")

    run("query", "gap_breakdown", store_path, "--save", tmp_path / "gaps", "--csv")
    assert values(
        spark.read.csv(str(tmp_path / "gaps"), header=True), "coverage_gap"
    ) == ["37.50"]
    version = Store(spark, str(store_path)).snapshot().version
    run("query", "recalculate_allocations", store_path)
    assert Store(spark, str(store_path)).snapshot().version == version


def test_maintenance_commands_on_imported_tables(run, tables_of, tmp_path):
    store_path = tmp_path / "store"
    tables_path = tables_of(
        cost_centers=[center(1)],
        program_cohorts=[cohort(1)],
        cost_entries=[entry(1), entry(2)],
        allocation_rules=[rule(1, 1, "50")],
        incoming_allocations=[share_line(1, 1, 1, "5.00")],
        rule_edits=[
            {
                "edit_id": 1,
                "rule_id": 1,
                "edit_kind": "update",
                "percent": "70",
                "edited_at": LOADED_AT,
            }
        ],
        entry_edits=[
            {
                "edit_id": 1,
                "cost_entry_id": 2,
                "edit_kind": "delete",
                "edited_at": LOADED_AT,
            }
        ],
    ).location
    write_rows(
        tmp_path / "landing" / ENTRY_FEED.name / "1.parquet",
        ENTRY_FEED,
        [entry_line(1)],
    )

    run("adopt", store_path, tables_path)
    assert json.loads(run("backfill", store_path, "first")) == {
        "months": ["2025-08-01"]
    }
    assert json.loads(run("post", store_path, tables_path)) == {"posted_count": 1}
    assert json.loads(run("edit-entries", store_path, tables_path)) == {
        "deleted_count": 1,
        "inserted_count": 0,
    }
    run("stream", "load-entries", store_path, tmp_path / "landing")
    run("compact", store_path)
    assert "|1 " in run("sql", store_path, "SELECT count(*) FROM seen_entry_lines")
    assert any(
        "seen_entry_lines" in folder
        for folder in json.loads(run("unused", store_path))["folders"]
    )
    assert json.loads(run("edit-rules", store_path, tables_path)) == {
        "deleted_count": 1,
        "inserted_count": 2,
    }
    assert json.loads(run("clear", store_path, *AUGUST)) == {"deleted_count": 2}


def test_failed_commands_print_error_and_exit_nonzero(
    run, store_of, tmp_path, monkeypatch
):
    monkeypatch.delenv(URL_VARIABLE, raising=False)
    overlapping_rules = [rule(1, 1, "50"), rule(2, 1, "50", "2025-02-01")]
    store_path = store_of(
        cost_entries=[entry(1)], allocation_rules=overlapping_rules
    ).location
    assert "several rules" in run("recalculate", store_path, *AUGUST, status=1)
    assert "cost_entries fail foreign_key" in run("audit", store_path, status=1)
    assert "no store" in run("apply", tmp_path / "nowhere", *AUGUST, status=1)
    assert "nope" in run("sql", store_path, "SELECT nope FROM cost_entries", status=1)
    assert "takes no period" in run(
        "query", "rule_usage", store_path, "--start", AUGUST[0], status=1
    )
    assert URL_VARIABLE in run("publish", store_path, status=1)
