"""Short ways to write down rows. All names and figures are made up for the tests."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DecimalType

from apportion import DateRange
from apportion.model import (
    DATE,
    ENTRY_EDITS,
    FEEDS,
    INSTANT,
    LEDGER_BACKUP,
    RULE_EDITS,
    STORED_TABLES,
    Table,
)

ALL_TABLES = (*STORED_TABLES, *FEEDS, RULE_EDITS, ENTRY_EDITS, LEDGER_BACKUP)
LOADED_AT = "2025-01-01 00:00:00"


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def days(start: str, end: str) -> DateRange:
    return DateRange(date.fromisoformat(start), date.fromisoformat(end))


def center(id, name=None, **other):
    return {
        "id": id,
        "name": name or f"center {id}",
        "owner": "finance",
        "created_at": LOADED_AT,
    } | other


def cohort(id, code=None, **other):
    row = {
        "id": id,
        "cohort_code": code or f"C{id}",
        "program_name": "program",
        "region": "north",
    }
    return row | {"start_date": "2025-01-01", "created_at": LOADED_AT} | other


def entry(id, day="2025-08-15", amount="100.00", center_id=1, **other):
    row = {"id": id, "center_id": center_id, "incurred_on": day, "amount_usd": amount}
    return (
        row
        | {"vendor": "vendor", "category": "travel", "created_at": LOADED_AT}
        | other
    )


def rule(id, cohort_id, percent, start="2025-01-01", end=None, center_id=1, **other):
    row = {"id": id, "center_id": center_id, "cohort_id": cohort_id, "percent": percent}
    return (
        row
        | {"effective_start": start, "effective_end": end, "created_at": LOADED_AT}
        | other
    )


def share(id, entry_id, cohort_id, amount, method="rule", **other):
    row = {
        "id": id,
        "cost_entry_id": entry_id,
        "cohort_id": cohort_id,
        "allocated_amount": amount,
    }
    return row | {"method": method, "created_at": LOADED_AT} | other


def cohort_line(line_id, code, start="2025-01-01", end=None):
    row = {
        "line_id": line_id,
        "cohort_code": code,
        "program_name": "program",
        "region": "north",
    }
    return row | {"start_date": start, "end_date": end}


def share_line(line_id, entry_id, cohort_id, amount):
    row = {"line_id": line_id, "cost_entry_id": entry_id, "cohort_id": cohort_id}
    return row | {"allocated_amount": amount, "method": "posted"}


def entry_line(
    line_id, day="2025-08-15", amount="100.00", center_name="center 1", **other
):
    row = {
        "line_id": line_id,
        "batch_id": 1,
        "center_name": center_name,
        "incurred_on": day,
        "amount_usd": amount,
    }
    return (
        row | {"vendor": "vendor", "category": "travel", "sent_at": LOADED_AT} | other
    )


def rule_line(
    line_id, code, percent, start="2025-01-01", end=None, center_name="center 1"
):
    row = {
        "line_id": line_id,
        "center_name": center_name,
        "cohort_code": code,
        "percent": percent,
    }
    return row | {"effective_start": start, "effective_end": end}


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to one Parquet file. Dates, timestamps and decimals may be strings; missing values become null."""
    assert all(row.keys() <= table.columns.keys() for row in rows)
    typed_rows = [
        {
            name: _cast_value(row.get(name), data_type)
            for name, data_type in table.columns.items()
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(typed_rows, to_arrow_schema(table.schema)), path
    )


def write_tables(folder: Path, **rows: list[dict]) -> str:
    for table in ALL_TABLES:
        write_rows(folder / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def _cast_value(value, data_type: DataType):
    if not isinstance(value, str):
        return value
    if isinstance(data_type, DecimalType):
        return Decimal(value)
    return {DATE: date.fromisoformat, INSTANT: instant}.get(data_type, str)(value)
