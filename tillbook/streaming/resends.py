"""Deduplicate lines across deliveries, preserving duplicates within a single delivery.

Duplicate lines share a month, so the output table is partitioned by month and serves as the deduplication state.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_on, broadcast_if_small, bloom_prefilter
from tillbook.schema import LINE_COLUMNS
from tillbook.storage.versions import Change, month_partition_expr
from tillbook.storage.workspace import checkpoint

DEDUPLICATED_LINES = "kept_lines"


def _delivery_sort_key() -> Column:
    return F.struct("delivered_at", "batch_id")


def _find_resent_lines(deliveries_df: DataFrame) -> DataFrame:
    """Return lines that appear in multiple deliveries, with the earliest delivery's sort key as ``first``."""
    delivery_ranges_df = deliveries_df.groupBy(*LINE_COLUMNS).agg(
        F.min(_delivery_sort_key()).alias("first"),
        F.max(_delivery_sort_key()).alias("last"),
    )
    return delivery_ranges_df.filter(F.col("first") < F.col("last")).drop("last")


def _drop_resent_lines(deliveries_df: DataFrame, resent_df: DataFrame) -> DataFrame:
    is_first_delivery = F.col("first").isNull() | (
        F.col("first") == _delivery_sort_key()
    )
    return (
        join_on(deliveries_df, resent_df, LINE_COLUMNS, "left")
        .filter(is_first_delivery)
        .drop("first")
    )


def keep_first_deliveries(change: Change, arrivals: DataFrame) -> None:
    """Append incoming lines that do not appear in an earlier delivery.

    If deliveries are processed out of order, the earlier delivery's lines replace the stored duplicates.
    """
    if DEDUPLICATED_LINES in change:
        existing_df = change.read(
            DEDUPLICATED_LINES, change.partitions_of(DEDUPLICATED_LINES, arrivals)
        )
        candidate_duplicates_df = checkpoint(
            bloom_prefilter(existing_df, arrivals, LINE_COLUMNS).distinct()
        )
        resent_df = broadcast_if_small(
            _find_resent_lines(arrivals.unionByName(candidate_duplicates_df))
        )
        superseded_df = join_on(
            candidate_duplicates_df, resent_df, LINE_COLUMNS
        ).filter(F.col("first") < _delivery_sort_key())
        if affected_partitions := change.partitions_of(
            DEDUPLICATED_LINES, superseded_df
        ):
            change.rewrite(
                DEDUPLICATED_LINES,
                _drop_resent_lines(
                    change.read(DEDUPLICATED_LINES, affected_partitions), resent_df
                ),
                affected_partitions,
            )
    else:
        resent_df = broadcast_if_small(_find_resent_lines(arrivals))
    change.append(
        DEDUPLICATED_LINES,
        _drop_resent_lines(arrivals, resent_df),
        month_partition_expr("invoice_timestamp"),
    )
