"""Exactly-once loading of lines into a set of stored tables.

The record of applied loads is committed atomically with the tables, so a run interrupted at any point
is safe to retry.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.errors import StoreError
from tillbook.functions.scalars import month_start
from tillbook.operators.joins import join_on, broadcast_if_small
from tillbook.storage.versions import Change, Version

# Merges a DataFrame of new rows into the tables of a Change.
Merge = Callable[[Change, DataFrame], None]

HISTORY_LOAD = "history"
APPLIED_DELIVERIES = "applied_deliveries"

_DELIVERY_KEYS = ["batch_id", "delivered_at"]


def _content_fingerprint(lines: DataFrame) -> Column:
    """Build an order-independent fingerprint aggregate from the row count and a checksum."""
    checksum = F.pmod(
        F.sum(F.xxhash64(*lines.columns).cast("decimal(20)")), F.lit(2**63 - 1)
    ).cast("long")
    return F.format_string(
        "%d lines of checksum %x", F.count("*"), F.coalesce(checksum, F.lit(0))
    ).alias("content")


def _load_mismatch_error(load_id: str, expected: str, actual: str) -> StoreError:
    return StoreError(
        f"The load {load_id!r} was merged with {expected}, but now has {actual}."
    )


def apply_load(
    merge: Merge, lines: DataFrame, destination: str, load_id: str
) -> Version:
    """Merge a load atomically, skipping it if it has already been applied.

    Raise ``StoreError`` if ``load_id`` was applied with different content, as skipping it would lose the changes.
    """
    (fingerprint,) = lines.agg(_content_fingerprint(lines)).first()
    with Change(lines.sparkSession, destination) as change:
        if load_id not in change.marks:
            merge(change, lines)
            change.marks[load_id] = fingerprint
        if change.marks[load_id] != fingerprint:
            raise _load_mismatch_error(load_id, change.marks[load_id], fingerprint)
    return change


def _find_pending_deliveries(deliveries: DataFrame, version: Version) -> DataFrame:
    """Return the batch ID, timestamp and fingerprint of each delivery that has not been merged."""
    fingerprints = deliveries.groupBy(*_DELIVERY_KEYS).agg(
        _content_fingerprint(deliveries)
    )
    if APPLIED_DELIVERIES not in version:
        return broadcast_if_small(fingerprints)
    applied = version.read(APPLIED_DELIVERIES)
    pending = broadcast_if_small(
        join_on(fingerprints, applied, fingerprints.columns, "anti")
    )
    if conflict := join_on(
        pending, applied.withColumnRenamed("content", "merged"), _DELIVERY_KEYS
    ).first():
        raise _load_mismatch_error(
            f"batch {conflict.batch_id} of {conflict.delivered_at}",
            conflict.merged,
            conflict.content,
        )
    return pending


def apply_monthly_loads(
    merge: Merge, deliveries: DataFrame, destination: str
) -> Version:
    """Merge pending deliveries as one load per calendar month of ``delivered_at``, oldest first.

    Deliveries are keyed by batch ID and timestamp, so late or backdated ones are still merged exactly once.
    Raise ``StoreError`` if a delivery's content has changed since it was merged.
    """
    pending = _find_pending_deliveries(
        deliveries, Version(deliveries.sparkSession, destination)
    )
    month_bounds = pending.groupBy(month_start("delivered_at")).agg(
        F.min("delivered_at"), F.max("delivered_at")
    )
    for _, start, end in sorted(month_bounds.collect()):
        # Filter on the stored column so predicate pushdown can skip the other months.
        month_filter = (
            f"delivered_at BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        )
        with Change(deliveries.sparkSession, destination) as change:
            merge(
                change,
                join_on(
                    deliveries.filter(month_filter),
                    pending.select(*_DELIVERY_KEYS),
                    _DELIVERY_KEYS,
                    "semi",
                ),
            )
            change.append(APPLIED_DELIVERIES, pending.filter(month_filter))
    return Version(deliveries.sparkSession, destination)
