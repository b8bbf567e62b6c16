"""Tests for report exports, journal exports and CSV I/O."""

import csv

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from apportion import TableFolder
from apportion.errors import ExportPathError, UnbalancedJournalError
from apportion.model import CENTER_FEED
from apportion.operators.reports import standard_reports
from apportion.plans import exports
from apportion.queries.reports import COHORT_CATEGORY_MONTHLY_SQL
from apportion.sources.csv_files import read_csv, write_csv
from tests.awkward import TEXTS
from tests.builders import center, cohort, entry, share
from tests.support import LARGE_TABLE_CONF, run_sql, settings, to_tuples, values

DIMENSION_TABLES = {"cost_centers": [center(1)], "program_cohorts": [cohort(1)]}


def test_export_preserves_sort_order_across_files(spark, awkward_folder, tmp_path):
    with settings(spark, LARGE_TABLE_CONF):
        exports.export_reports(TableFolder(spark, awkward_folder), str(tmp_path))
    files = sorted((tmp_path / "cohort_category_monthly").glob("*.parquet"))
    assert len(files) > 1
    exported_table = pa.concat_tables(map(pq.read_table, files))
    assert to_tuples(exported_table) == to_tuples(
        run_sql(COHORT_CATEGORY_MONTHLY_SQL, awkward_folder)
    )


def test_export_overwrites_previous_export_atomically(
    spark, tables_of, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "reports")
    first, second = (
        tables_of(**DIMENSION_TABLES, cost_entries=[entry(1, amount=amount)])
        for amount in ("1.00", "2.00")
    )
    exports.export_reports(first, output_dir)

    failing_df = spark.range(1).selectExpr(
        "int(raise_error('made up for the test')) AS allocation_gap"
    )
    monkeypatch.setattr(
        exports,
        "standard_reports",
        lambda t: standard_reports(t) | {"allocation_gaps": failing_df},
    )
    with pytest.raises(Exception, match="made up for the test"):
        exports.export_reports(second, output_dir)
    assert values(
        exports.read_report(spark, output_dir, "center_monthly"), "total_spend"
    ) == ["1.00"]

    monkeypatch.undo()
    exports.export_reports(second, output_dir)
    assert values(
        spark.read.parquet(f"{output_dir}/center_monthly"), "total_spend"
    ) == ["2.00"]
    assert pq.read_table(f"{output_dir}/center_monthly")["total_spend"].to_pylist() == [
        2
    ]
    (superseded_dir,) = (tmp_path / "reports" / exports.SUPERSEDED).iterdir()
    assert pq.read_table(superseded_dir / "center_monthly")[
        "total_spend"
    ].to_pylist() == [1]
    assert {path.name for path in (tmp_path / "reports").iterdir()} == {
        *exports.CONTROL_COLUMNS,
        exports.SUPERSEDED,
    }


def test_export_does_not_overwrite_unrelated_files(tables_of, tmp_path):
    (tmp_path / "rule_coverage").mkdir()
    (tmp_path / "rule_coverage" / "notes.txt").write_text("mine")
    with pytest.raises(ExportPathError, match="rule_coverage"):
        exports.export_reports(tables_of(), str(tmp_path))
    with pytest.raises(ExportPathError, match="required"):
        exports.export_reports_csv(tables_of(), "")
    assert (tmp_path / "rule_coverage" / "notes.txt").exists() and not (
        tmp_path / "center_monthly"
    ).exists()


def test_csv_reports_are_compatible_with_standard_readers(tables_of, tmp_path):
    entries = [
        entry(1, amount="0.50", vendor=' "A", é\U0001f600\n', category=""),
        entry(2, "2025-09-01", "9999999999.99", vendor="a\rb", description=None),
    ]
    tables = tables_of(
        **DIMENSION_TABLES, cost_entries=entries, allocations=[share(1, 1, 1, "1.00")]
    )
    summary = {
        row[0]: row[1:]
        for row in values(exports.export_reports_csv(tables, str(tmp_path)))
    }

    def read_text(report):
        return "".join(
            file.read_bytes().decode()
            for file in sorted((tmp_path / report).glob("*.csv"))
        )

    assert (
        '1,2025-08-15," ""A"", é\U0001f600\n","",0.50,center 1,1.00,-0.50,over\n'
        in read_text("allocation_gaps")
    )
    assert read_text("unallocated_entries").endswith(
        '2,2025-09-01,"a\rb",travel,9999999999.99,center 1,\n'
    )
    assert [
        row["month"] for row in csv.DictReader(read_text("center_monthly").splitlines())
    ] == ["2025-09-01", "2025-08-01"]
    assert summary["unallocated_entries"][1:] == (1, 1, 1 + 10 + 3 + 6 + 13 + 8)
    assert summary["rule_coverage"] == (read_text("rule_coverage").strip(), 0, 0, 0)


def test_journal_is_partitioned_by_month_with_remainder_in_suspense_account(
    tables_of, tmp_path
):
    tables = tables_of(
        **DIMENSION_TABLES,
        cost_entries=[entry(1)],
        allocations=[share(1, 1, 1, "115.00")],
    )
    exports.export_journal(tables, str(tmp_path / "journal"))
    (file,) = (tmp_path / "journal" / "month=2025-08-01").glob("*.csv")
    header, *lines = file.read_text().splitlines()
    assert header == "center_id,account,amount"
    assert sorted(lines) == [
        "1,center,-100.00",
        "1,cohort:C1,115.00",
        "1,suspense,-15.00",
    ]


def test_unbalanced_journal_is_not_written(tables_of, tmp_path):
    unknown_cohort_tables = tables_of(
        **DIMENSION_TABLES,
        cost_entries=[entry(1)],
        allocations=[share(1, 1, 99, "40.00")],
    )
    with pytest.raises(UnbalancedJournalError):
        exports.export_journal(unknown_cohort_tables, str(tmp_path / "journal"))
    assert not (tmp_path / "journal").exists()


def test_csv_round_trip_preserves_special_characters_in_any_column(
    spark, tables_of, tmp_path
):
    # Synthetic strings that exercise CSV parsing edge cases.
    texts = [*TEXTS, '"', '""', '\\"', ' "a" ', ",", "#", "\\N", "a\nNAME,owner\nb"]
    texts += [
        "\r",
        "\n",
        "\n\r",
        "a\rb",
        "\x00",
        "a\x00b",
        "\N{BYTE ORDER MARK}",
        "\N{LINE SEPARATOR}\x85",
    ]
    rows = [
        {"line_id": line_id, "name": text, "owner": text, "notes": text}
        for line_id, text in enumerate(texts)
    ]
    feed_df = tables_of(incoming_centers=rows).read(CENTER_FEED)
    write_csv(feed_df, str(tmp_path / "incoming_centers.csv"), rows_per_file=2)
    assert values(TableFolder(spark, str(tmp_path)).read(CENTER_FEED)) == values(
        feed_df
    )


def test_read_csv_handles_spreadsheet_bom_and_crlf(spark, tmp_path):
    (tmp_path / "upload.csv").write_bytes(
        '\ufeffline_id,name,owner,notes\r\n1,a,"",\r\n2,b,c,"d\ne"\r\n'.encode()
    )
    assert values(read_csv(spark, CENTER_FEED, str(tmp_path))) == [
        (1, "a", "", None),
        (2, "b", "c", "d\ne"),
    ]


# Synthetic files whose headers deliberately do not match the schema.
@pytest.mark.parametrize(
    "content",
    [
        "line_id,owner,name,notes\n1,a,b,c\n",
        "line_id,name,owner\n1,a,b\n",
        "LINE_ID,NAME,OWNER,NOTES\n1,a,b,c\n",
        '\ufeff"line_id","Name",owner,notes\r\n1,a,b,c\r\n',
        "line_id,name,owner,notes,more\n1,a,b,c,d\n",
        "line_id,name,owner,remarks\n1,a,b,c\n",
    ],
)
def test_read_csv_rejects_mismatched_header(spark, tmp_path, content):
    (tmp_path / "good.csv").write_text("line_id,name,owner,notes\n1,a,b,c\n")
    (tmp_path / "other.csv").write_text(content)
    with pytest.raises(Exception, match="other.csv"):
        read_csv(spark, CENTER_FEED, str(tmp_path)).select("line_id").collect()


def test_read_csv_fails_on_malformed_record(spark, tmp_path):
    (tmp_path / "upload.csv").write_text("line_id,name,owner,notes\none,a,b,c\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, CENTER_FEED, str(tmp_path)).collect()
