"""Running aggregates over groups of any size.

A standard window sorts each group in a single task. This module range-partitions the rows, evaluates the window
within each partition, and combines the result with the group's carry-over from preceding partitions.
Only a partition's first group can start in an earlier one, so the broadcast has at most one row per partition.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_on
from tillbook.storage.workspace import checkpoint

_RANGE_ID_COLUMN = "_range"


class RunningAggregate(NamedTuple):
    """A cumulative aggregate over a group. ``combine`` merges two partial results, either of which may be null."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    include_current: bool


def running_sum(value: Column | str, include_current: bool = True) -> RunningAggregate:
    """Define a cumulative sum, which is null until the window contains a non-null value."""
    return RunningAggregate(
        value,
        F.sum,
        lambda left, right: F.coalesce(left + right, left, right),
        include_current,
    )


def running_max(value: Column | str, include_current: bool = True) -> RunningAggregate:
    """Define a cumulative maximum, ignoring nulls. For structs that start with the sort key, this is the latest."""
    return RunningAggregate(value, F.max, F.greatest, include_current)


def row_position() -> RunningAggregate:
    """Define a 1-based row number within each group."""
    return running_sum(F.lit(1))


def with_running(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates grouped by ``keys``, or over the whole DataFrame if ``keys`` is empty.

    ``order`` must be unique within each group, because tied rows cannot be split across range partitions. The
    DataFrame is checkpointed eagerly so that both passes over it see the same partition boundaries.
    """
    partitioned = checkpoint(
        frame.repartitionByRange(*keys, *order).withColumn(
            _RANGE_ID_COLUMN, F.spark_partition_id()
        )
    )
    num_partitions = partitioned.rdd.getNumPartitions()
    local_window = Window.partitionBy(_RANGE_ID_COLUMN, *keys).orderBy(*order)
    local_aggregates = {
        name: spec.aggregate(spec.value).over(
            local_window.rowsBetween(
                Window.unboundedPreceding, 0 if spec.include_current else -1
            )
        )
        for name, spec in columns.items()
    }
    # Hash partitioning on the range id would assign several ranges to some tasks and none to others.
    local_results = partitioned.repartitionById(
        max(num_partitions, 1), _RANGE_ID_COLUMN
    ).withColumns(local_aggregates)
    if num_partitions <= 1:
        return local_results.drop(_RANGE_ID_COLUMN)
    joined = join_on(
        local_results,
        F.broadcast(_compute_carry_over(partitioned, keys, columns)),
        [_RANGE_ID_COLUMN, *keys],
        "left",
    )
    return joined.select(
        *frame.columns,
        *(
            spec.combine(F.col(f"_carry_{name}"), F.col(name)).alias(name)
            for name, spec in columns.items()
        ),
    )


def _filter_boundary_groups(partitioned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep all rows of groups that come first in any partition. Only these groups can span partitions."""
    if not keys:
        return partitioned
    boundary_keys = (
        partitioned.groupBy(_RANGE_ID_COLUMN)
        .agg(F.min(F.struct(*keys)).alias("leader"))
        .select("leader.*")
    )
    return join_on(partitioned, F.broadcast(boundary_keys), keys, "left_semi")


def _compute_carry_over(
    partitioned: DataFrame, keys: Sequence[str], columns: dict[str, RunningAggregate]
) -> DataFrame:
    """For each group that continues into a partition, compute its aggregates over the preceding partitions."""
    partial_aggregates = (
        _filter_boundary_groups(partitioned, keys)
        .groupBy(_RANGE_ID_COLUMN, *keys)
        .agg(
            *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
        )
    )
    group_window = Window.partitionBy(*keys).orderBy(_RANGE_ID_COLUMN)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    return partial_aggregates.select(
        _RANGE_ID_COLUMN,
        *keys,
        (F.row_number().over(group_window) > 1).alias("_continues"),
        *(
            spec.aggregate(name).over(preceding_window).alias(f"_carry_{name}")
            for name, spec in columns.items()
        ),
    ).filter("_continues")
