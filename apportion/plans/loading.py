"""Jobs that load feeds into a store."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from apportion.concurrency import run_concurrently
from apportion.errors import RejectedLinesError
from apportion.model import (
    ENTRIES,
    ENTRY_FEED,
    RULES,
    SETUP_FEEDS,
    Feed,
    Table,
    quarantine_of,
)
from apportion.operators.joins import skew_safe_join
from apportion.operators.loading import (
    REJECTED,
    UNRESOLVED,
    VALID,
    compute_batch_outcomes,
    get_new_rows,
    validate_feed,
    get_invalid_rows,
    get_valid_rows,
)
from apportion.scratch import materialize
from apportion.sources.store import Store, Transaction
from apportion.sources.tables import TableSource


class LoadCounts(NamedTuple):
    """Line counts by outcome for a feed load. The last four fields sum to ``received``."""

    received: int
    unresolved: int
    rejected: int
    skipped: int
    inserted: int


def quarantine(txn: Transaction, source: Table, validated: DataFrame) -> None:
    """Append invalid lines or edits to the quarantine table as received, so they can be fixed upstream."""
    txn.append(quarantine_of(source), get_invalid_rows(validated).hint("rebalance"))


def load_feed(
    txn: Transaction, feed: Feed, lines: DataFrame, strict: bool = False
) -> LoadCounts:
    """Insert a feed's new rows into its target table, leaving existing rows unchanged.

    Lines that are invalid or reference an unknown center or cohort are quarantined with a reason.
    If ``strict``, an invalid line fails the load before any write to the store; an unresolved reference never does.
    """
    validated = materialize(validate_feed(lines, feed, txn))
    rejected = validated.filter(col("verdict") == REJECTED)
    if strict and (rejected_count := rejected.count()):
        first = rejected.orderBy("line_id").first()
        raise RejectedLinesError(
            f"{feed.name} has {rejected_count} invalid lines; line {first.line_id} has {first.reason}"
        )

    def count_and_quarantine() -> Counter[str]:
        counts = Counter(dict(validated.groupBy("verdict").count().collect()))
        if counts[REJECTED] or counts[UNRESOLVED]:
            quarantine(txn, feed, validated)
        return counts

    new_rows = get_new_rows(validated, feed, txn.read(feed.target))
    if feed.target is RULES:
        # The lowest id takes precedence among overlapping rules, so ids must be assigned in line order.
        new_rows = new_rows.orderBy("line_id")
    inserted, status_counts = run_concurrently(
        txn.spark, partial(txn.insert, feed.target, new_rows), count_and_quarantine
    )
    return LoadCounts(
        status_counts.total(),
        status_counts[UNRESOLVED],
        status_counts[REJECTED],
        status_counts[VALID] - inserted,
        inserted,
    )


def load_feeds(
    store: Store,
    source: TableSource,
    feeds: Sequence[Feed] = SETUP_FEEDS,
    strict: bool = False,
    run: str | None = None,
) -> dict[str, LoadCounts]:
    """Load feeds in order, one transaction each, stopping at the first failure. Return counts per table.

    Expenses have no natural key, so reloading their feed creates duplicates. Pass a ``run`` name to make
    the load idempotent: a restart with the same name skips the feeds that the run has already loaded.
    """
    counts = {}
    for feed in feeds:
        checkpoint_key = f"load.{run}.{feed.name}"
        if saved_counts := store.snapshot().marks.get(checkpoint_key):
            counts[feed.target.name] = LoadCounts(*saved_counts)
            continue
        with store.transaction() as txn:
            counts[feed.target.name] = load_feed(txn, feed, source.read(feed), strict)
            if run is not None:
                txn.marks[checkpoint_key] = counts[feed.target.name]
    return counts


def load_entry_batches(store: Store, lines: DataFrame) -> DataFrame:
    """Load each batch of expenses atomically and return the outcome per batch.

    Lines that cause a batch to be rejected are quarantined for the sender to review.
    """
    with store.transaction() as txn:
        validated = materialize(validate_feed(lines, ENTRY_FEED, txn))
        outcomes = materialize(compute_batch_outcomes(validated))
        rejected_batches = outcomes.filter(col("outcome") == "refused").select(
            "batch_id"
        )
        accepted_rows = skew_safe_join(
            validated, rejected_batches, ["batch_id"], "left_anti"
        )
        quarantine(txn, ENTRY_FEED, validated)
        txn.insert(ENTRIES, get_valid_rows(accepted_rows, ENTRY_FEED))
    return outcomes
