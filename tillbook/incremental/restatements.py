"""Batch restatements, which overwrite a stored batch with a later delivery of the same batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_on, broadcast_if_small
from tillbook.storage.versions import Change, Version

BATCH_LINES = "batch_lines"
APPLIED_RESTATEMENTS = "applied_restatements"

# Partition by batch so that a restatement rewrites only that batch's files.
_BATCH_PARTITIONING = "batch_id"


def store_batches(change: Change, deliveries: DataFrame) -> None:
    """Append delivered lines, skipping batches that have already been restated."""
    if APPLIED_RESTATEMENTS in change:
        deliveries = join_on(
            deliveries,
            change.read(APPLIED_RESTATEMENTS).select("batch_id"),
            ["batch_id"],
            "left_anti",
        )
    change.append(BATCH_LINES, deliveries, _BATCH_PARTITIONING)


def apply_restatements(restated: DataFrame, destination: str) -> Version:
    """Atomically overwrite each restated batch with its latest restatement.

    The timestamp of each applied restatement is recorded, so duplicate or stale restatements
    are ignored.
    """
    with Change(restated.sparkSession, destination) as change:
        latest = restated.groupBy("batch_id").agg(
            F.max("delivered_at").alias("delivered_at")
        )
        if APPLIED_RESTATEMENTS in change:
            applied = change.read(APPLIED_RESTATEMENTS).withColumnRenamed(
                "delivered_at", "applied_at"
            )
            is_newer = F.col("applied_at").isNull() | (
                F.col("delivered_at") > F.col("applied_at")
            )
            latest = (
                latest.join(applied, "batch_id", "left")
                .filter(is_newer)
                .drop("applied_at")
            )
        latest = broadcast_if_small(latest)
        replacements = join_on(restated, latest, latest.columns, "left_semi")
        change.upsert(BATCH_LINES, replacements, ["batch_id"], _BATCH_PARTITIONING)
        change.upsert(APPLIED_RESTATEMENTS, latest, ["batch_id"])
    return change
