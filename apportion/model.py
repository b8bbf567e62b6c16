"""Table definitions, input feeds and constraints for the cost model.

Cost centers incur entries. Effective-dated rules split each entry across cohorts, and the shares are stored in
the ledger, ``allocations``. Parquet does not enforce constraints, so they are declared once here
and used by the loaders and checks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
TEXT = StringType()
DATE = DateType()
INSTANT = TimestampType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
PERCENT = DecimalType(5, 2)
PERCENT_TOTAL = DecimalType(15, 2)

# Inclusive (min, max) bounds for stored amounts and percentages.
LIMITS = {
    MONEY: (Decimal("0.00"), Decimal("9999999999.99")),
    PERCENT: (Decimal("0.01"), Decimal("100.00")),
}

# The method value for rule-generated ledger rows. Any other value marks a manual allocation.
RULE_METHOD = "rule"


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``column`` to ``parent_column``; the matching parent's id is stored as ``id_column``."""

    column: str
    parent: Table
    parent_column: str
    id_column: str

    @classmethod
    def by_id(cls, column: str, parent: Table) -> ForeignKey:
        return cls(column, parent, "id", column)


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, columns and constraints.

    ``key`` and ``id`` are each unique. Only columns in ``optional`` are nullable. A table with
    ``month_from`` is partitioned by the month of that date column. Files are sorted by ``sorted_by``,
    so lookups on that column can skip most files using Parquet statistics.
    """

    name: str
    columns: Mapping[str, DataType]
    optional: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    month_from: str | None = None
    sorted_by: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]


@dataclass(frozen=True, eq=False, kw_only=True)
class Feed(Table):
    """A staging table of raw input lines to be loaded into ``target``."""

    target: Table

    @property
    def stored_types(self) -> dict[str, DataType]:
        """The target data type of each feed column that also exists in the target table."""
        return {
            name: self.target.columns[name]
            for name in self.columns
            if name in self.target.columns
        }

    @property
    def converted(self) -> dict[str, DataType]:
        """The columns that arrive as strings and are stored as dates or numbers."""
        return {
            name: data_type
            for name, data_type in self.stored_types.items()
            if data_type != self.columns[name]
        }


def quarantine_of(source: Table) -> Table:
    """Return the quarantine table for ``source``, which stores rejected lines or edits with a reason."""
    return Table(f"quarantined_{source.name}", {**source.columns, "reason": TEXT})


CENTERS = Table(
    "cost_centers",
    {"id": ID, "name": TEXT, "owner": TEXT, "notes": TEXT, "created_at": INSTANT},
    optional=("notes",),
    key=("name",),
)
COHORTS = Table(
    "program_cohorts",
    {
        "id": ID,
        "cohort_code": TEXT,
        "program_name": TEXT,
        "region": TEXT,
        "start_date": DATE,
        "end_date": DATE,
        "created_at": INSTANT,
    },
    optional=("end_date",),
    key=("cohort_code",),
)
ENTRIES = Table(
    "cost_entries",
    {
        "id": ID,
        "center_id": ID,
        "incurred_on": DATE,
        "vendor": TEXT,
        "category": TEXT,
        "amount_usd": MONEY,
        "description": TEXT,
        "created_at": INSTANT,
    },
    optional=("description",),
    foreign_keys=(ForeignKey.by_id("center_id", CENTERS),),
    month_from="incurred_on",
)
RULES = Table(
    "allocation_rules",
    {
        "id": ID,
        "center_id": ID,
        "cohort_id": ID,
        "percent": PERCENT,
        "effective_start": DATE,
        "effective_end": DATE,
        "rationale": TEXT,
        "created_at": INSTANT,
    },
    optional=("effective_end", "rationale"),
    key=("center_id", "cohort_id", "effective_start"),
    foreign_keys=(
        ForeignKey.by_id("center_id", CENTERS),
        ForeignKey.by_id("cohort_id", COHORTS),
    ),
)
LEDGER = Table(
    "allocations",
    {
        "id": ID,
        "cost_entry_id": ID,
        "cohort_id": ID,
        "allocated_amount": MONEY,
        "method": TEXT,
        "created_at": INSTANT,
    },
    key=("cost_entry_id", "cohort_id"),
    foreign_keys=(
        ForeignKey.by_id("cost_entry_id", ENTRIES),
        ForeignKey.by_id("cohort_id", COHORTS),
    ),
)
STORED_TABLES = (CENTERS, COHORTS, ENTRIES, RULES, LEDGER)

# Physical layout of the ledger: partitioned by the month in which each row's entry was incurred.
MONTHLY_LEDGER = replace(
    LEDGER,
    columns={**LEDGER.columns, "month": DATE},
    month_from="month",
    sorted_by="cost_entry_id",
)

# A ledger snapshot. It has no foreign keys because its entries and cohorts may no longer exist.
LEDGER_BACKUP = replace(LEDGER, name="allocations_backup", foreign_keys=())

# Physical layout of the entries: rows loaded from a stream record their source feed line.
ENTRIES_WITH_LINEAGE = replace(ENTRIES, columns={**ENTRIES.columns, "line_id": ID})

_CENTER_BY_NAME = ForeignKey("center_name", CENTERS, "name", "center_id")
_COHORT_BY_CODE = ForeignKey("cohort_code", COHORTS, "cohort_code", "cohort_id")

CENTER_FEED = Feed(
    "incoming_centers",
    {"line_id": ID, "name": TEXT, "owner": TEXT, "notes": TEXT},
    optional=CENTERS.optional,
    key=CENTERS.key,
    target=CENTERS,
)
COHORT_FEED = Feed(
    "incoming_cohorts",
    {
        "line_id": ID,
        "cohort_code": TEXT,
        "program_name": TEXT,
        "region": TEXT,
        "start_date": TEXT,
        "end_date": TEXT,
    },
    optional=COHORTS.optional,
    key=COHORTS.key,
    target=COHORTS,
)
ENTRY_FEED = Feed(
    "incoming_entries",
    {
        "line_id": ID,
        "batch_id": ID,
        "center_name": TEXT,
        "incurred_on": TEXT,
        "vendor": TEXT,
        "category": TEXT,
        "amount_usd": TEXT,
        "description": TEXT,
        "sent_at": INSTANT,
    },
    optional=ENTRIES.optional,
    foreign_keys=(_CENTER_BY_NAME,),
    target=ENTRIES,
)
RULE_FEED = Feed(
    "incoming_rules",
    {
        "line_id": ID,
        "center_name": TEXT,
        "cohort_code": TEXT,
        "percent": TEXT,
        "effective_start": TEXT,
        "effective_end": TEXT,
        "rationale": TEXT,
    },
    optional=RULES.optional,
    key=("center_name", "cohort_code", "effective_start"),
    foreign_keys=(_CENTER_BY_NAME, _COHORT_BY_CODE),
    target=RULES,
)
ALLOCATION_FEED = Feed(
    "incoming_allocations",
    {
        "line_id": ID,
        "cost_entry_id": ID,
        "cohort_id": ID,
        "allocated_amount": MONEY,
        "method": TEXT,
    },
    key=LEDGER.key,
    foreign_keys=LEDGER.foreign_keys,
    target=LEDGER,
)

# In load order: each feed may reference rows inserted by an earlier one.
SETUP_FEEDS = (CENTER_FEED, COHORT_FEED, ENTRY_FEED, RULE_FEED)
FEEDS = (*SETUP_FEEDS, ALLOCATION_FEED)

RULE_EDITS = Table(
    "rule_edits",
    {
        "edit_id": ID,
        "rule_id": ID,
        "edit_kind": TEXT,
        "percent": PERCENT,
        "effective_end": DATE,
        "edited_at": INSTANT,
    },
)
ENTRY_EDITS = Table(
    "entry_edits",
    {
        "edit_id": ID,
        "cost_entry_id": ID,
        "edit_kind": TEXT,
        "center_id": ID,
        "incurred_on": DATE,
        "amount_usd": MONEY,
        "edited_at": INSTANT,
    },
)
