"""Alerts that are raised as rows arrive, and corrected if rows arrive out of order."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
)

from apportion.functions.choosing import any_of
from apportion.functions.dates import DateRange, month_start, utc_date
from apportion.model import COUNT, DATE, ENTRIES, ID, INSTANT, MONEY, Table
from apportion.operators.duplicates import (
    PAYMENT_KEY,
    possible_double_payments,
    find_duplicate_payment_candidates,
)
from apportion.operators.joins import skew_safe_join
from apportion.plans.summaries import upsert
from apportion.scratch import materialize
from apportion.sources.store import ScanBounds, Snapshot, Store, Transaction
from apportion.streaming.runtime import StreamJob

_DEADLINE = {
    "cost_entry_id": ID,
    "center_id": ID,
    "amount_usd": MONEY,
    "due_at": INSTANT,
    "due_on": DATE,
}
AWAITED_ENTRIES = Table("awaited_entries", _DEADLINE)
OVERDUE_ALERTS = Table(
    "overdue_alerts",
    _DEADLINE,
    key=("cost_entry_id",),
    month_from="due_on",
    sorted_by="cost_entry_id",
)
FIRST_POSTINGS = Table(
    "first_postings",
    {"cost_entry_id": ID, "posted_at": INSTANT},
    sorted_by="cost_entry_id",
)

SEEN_PAYMENTS = Table(
    "seen_payments",
    {
        name: ENTRIES.columns[name]
        for name in ("id", *PAYMENT_KEY, "incurred_on", "created_at")
    },
    month_from="incurred_on",
    sorted_by="incurred_on",
)
DUPLICATE_ALERTS = Table(
    "duplicate_alerts",
    {
        "cost_entry_id": ID,
        "incurred_on": DATE,
        "match_count": COUNT,
        "first_match_id": ID,
    },
    key=("cost_entry_id",),
    month_from="incurred_on",
    sorted_by="cost_entry_id",
)


def overdue_entries(
    entries: DataFrame,
    ledger: DataFrame,
    store: Store,
    grace: timedelta = timedelta(hours=240),
) -> StreamJob:
    """Maintain :data:`OVERDUE_ALERTS` for expenses with no ledger row within ``grace`` of being loaded.

    The event-time clock is the maximum ``created_at`` seen on either stream. An expense stays in
    :data:`AWAITED_ENTRIES` until the clock passes its ``due_at``. If one stream lags and an on-time ledger row
    arrives after the alert, the alert is retracted, whereas a watermark would have dropped the row.

    Only pending expenses are carried between batches, and Spark keeps no streaming state. An expense that arrives
    after its ledger rows is matched against the :data:`FIRST_POSTINGS` log, which is read by id range.
    """
    loaded_at = unix_micros("created_at")
    due_at = timestamp_micros(loaded_at + grace // timedelta(microseconds=1)).alias(
        "due_at"
    )
    expenses_df = entries.select(
        col("id").alias("cost_entry_id"),
        "center_id",
        "amount_usd",
        due_at,
        "created_at",
    )
    events_df = expenses_df.unionByName(
        ledger.select("cost_entry_id", "created_at"), allowMissingColumns=True
    )

    def join_on_time_postings(
        deadlines_df: DataFrame, postings_df: DataFrame, how: str
    ) -> DataFrame:
        return skew_safe_join(
            deadlines_df,
            postings_df,
            ["cost_entry_id"],
            how,
            col("posted_at") <= col("due_at"),
        )

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        mark_key = f"{OVERDUE_ALERTS.name}.clock"
        previous_event_time = txn.marks.get(mark_key)
        (current_event_time,) = batch_df.agg(
            greatest(F.max(loaded_at), lit(previous_event_time))
        ).first()
        txn.marks[mark_key] = current_event_time

        postings = batch_df.filter(col("due_at").isNull()).groupBy("cost_entry_id")
        postings = txn.append(
            FIRST_POSTINGS, postings.agg(F.min("created_at").alias("posted_at"))
        )
        # Only late-arriving postings, older than the previous batch's event time, can retract an alert.
        late_bounds = ScanBounds.of(
            postings.filter(unix_micros("posted_at") < lit(previous_event_time)),
            "cost_entry_id",
        )
        if late_bounds.lowest is not None:
            retracted_df = join_on_time_postings(
                late_bounds.read(txn, OVERDUE_ALERTS, "cost_entry_id"),
                postings,
                "left_semi",
            )
            txn.delete(
                OVERDUE_ALERTS,
                retracted_df.select("cost_entry_id"),
                where=late_bounds.covers("cost_entry_id"),
            )

        new_df = (
            batch_df.dropna(subset="due_at")
            .withColumn("due_on", utc_date("due_at"))
            .select(*_DEADLINE)
        )
        stored_postings_df = ScanBounds.of(new_df, "cost_entry_id").read(
            txn, FIRST_POSTINGS, "cost_entry_id"
        )
        pending_df = join_on_time_postings(
            txn.read(AWAITED_ENTRIES), postings, "left_anti"
        )
        pending_df = materialize(
            pending_df.union(
                join_on_time_postings(new_df, stored_postings_df, "left_anti")
            ).distinct()
        )
        is_overdue = unix_micros("due_at") < lit(current_event_time)
        upsert(txn, OVERDUE_ALERTS, pending_df.filter(is_overdue))
        txn.replace(AWAITED_ENTRIES, pending_df.filter(~is_overdue))

    return StreamJob("overdue_entries", events_df, store, merge_batch)


def duplicate_alerts(entries: DataFrame, store: Store, days: int = 7) -> StreamJob:
    """Maintain :data:`DUPLICATE_ALERTS` for expenses that appear to duplicate an earlier payment.

    Payment history is retained in the store indefinitely. A batch can affect the alerts of matching payments within
    ``days`` of its own, and those depend on payments within ``2 * days``, so only that window is reprocessed.
    Most payments have no match and cannot raise or change an alert, so they are filtered out first.
    """

    def merge_batch(txn: Transaction, batch_df: DataFrame) -> None:
        history_df = read_payments_in_window(txn, batch_df, 2 * days).withColumn(
            "is_new", lit(False)
        )
        new_df = txn.append(SEEN_PAYMENTS, batch_df).withColumn("is_new", lit(True))
        candidates_df = materialize(
            find_duplicate_payment_candidates(new_df.unionByName(history_df))
        )
        new_keys_df = (
            candidates_df.filter("is_new")
            .select(*PAYMENT_KEY, col("incurred_on").alias("day"))
            .distinct()
        )

        def filter_to_window(df: DataFrame, window_days: int) -> DataFrame:
            in_window = F.abs(datediff("incurred_on", "day")) <= window_days
            return skew_safe_join(
                df, new_keys_df, PAYMENT_KEY, "left_semi", where=in_window
            )

        window_df = materialize(filter_to_window(candidates_df, 2 * days))
        upsert(
            txn,
            DUPLICATE_ALERTS,
            filter_to_window(possible_double_payments(window_df, days), days),
        )

    payments_df = entries.filter(col("amount_usd") > 0).select(*SEEN_PAYMENTS.columns)
    return StreamJob("duplicate_alerts", payments_df, store, merge_batch)


def read_payments_in_window(
    snapshot: Snapshot, batch_df: DataFrame, days: int
) -> DataFrame:
    """Read a superset of the stored payments within ``days`` of the batch's dates, pruned by month and date range."""
    offsets = explode(sequence(lit(-days), lit(days))).alias("step")
    dates_df = batch_df.select("incurred_on").distinct().select("incurred_on", offsets)
    dates_df = dates_df.select(date_add("incurred_on", "step").alias("day"))
    dates_df = dates_df.filter(DateRange(date.min, date.max).contains("day"))
    month_bounds = (
        dates_df.groupBy(month_start("day")).agg(F.min("day"), F.max("day")).collect()
    )
    date_filters = [
        DateRange(first, last).contains("incurred_on")
        for _, first, last in month_bounds
    ]
    return snapshot.read(SEEN_PAYMENTS, {month for month, _, _ in month_bounds}).filter(
        any_of(date_filters)
    )
