"""Incremental state whose I/O scales with the size of the load rather than the size of the table.

State is sorted by key so that Parquet statistics can skip files and pages containing none of a load's
keys. Changed rows are appended as revisions instead of being rewritten in place.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.joins import join_on
from tillbook.storage.versions import Change, Version

# Limit the key ranges per filter, since rows that are not skipped are tested against each range.
MAX_RANGES = 48
# Compact revisions into the base table at this threshold to bound read amplification.
MAX_REVISIONS = 16

# Suffix lengths to strip when grouping keys by prefix. The shortest that fits within MAX_RANGES is used.
_IGNORED_CHARACTERS = (0, 1, 2, 3, 4, 6, 9, 14, 1 << 30)


def _any_of(conditions: Sequence[Column]) -> Column:
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def build_key_range_filter(
    incoming: DataFrame, key: str, group_columns: Sequence[str] = ()
) -> Column:
    """Build a pushdown filter matching all non-null string keys in ``incoming``, with few false positives.

    Adjacent keys, such as a week's invoice numbers, share one narrow range. ``group_columns`` lists
    low-cardinality columns that are matched exactly.
    """
    suffix_length = F.explode(F.lit(list(_IGNORED_CHARACTERS))).alias("ignored")
    prefix = F.left(key, F.length(key) - F.col("ignored")).alias("stem")
    groups = (
        incoming.select(*group_columns, key)
        .distinct()
        .select("*", suffix_length)
        .groupBy("ignored", *group_columns, prefix)
    )
    key_ranges = groups.agg(F.min(key).alias("low"), F.max(key).alias("high")).orderBy(
        F.desc("ignored")
    )
    ranges_by_suffix_length = defaultdict(list)
    for row in key_ranges.take(len(_IGNORED_CHARACTERS) * MAX_RANGES + 1):
        ranges_by_suffix_length[row.ignored].append(row)
    if not ranges_by_suffix_length:
        return F.lit(False)
    selected_ranges, *finer_levels = ranges_by_suffix_length.values()
    for candidate_ranges in finer_levels:
        if len(candidate_ranges) > MAX_RANGES:
            break
        selected_ranges = candidate_ranges
    return _any_of(
        [
            reduce(
                and_,
                (F.col(name) == row[name] for name in group_columns),
                F.col(key).between(row.low, row.high),
            )
            for row in selected_ranges
        ]
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table unique on ``keys``, stored as a base plus revisions. The first key must be a string column."""

    name: str
    keys: tuple[str, ...]

    @property
    def revisions(self) -> str:
        return f"{self.name}_revisions"

    def read(self, version: Version) -> DataFrame:
        """Return the latest row for each key. Filters on key columns are pushed down to the scans."""
        base = version.read(self.name)
        if self.revisions not in version:
            return base
        revision_window = Window.partitionBy(*self.keys).orderBy(F.desc("revision"))
        ranked = version.read(self.revisions).withColumn(
            "revision", F.row_number().over(revision_window)
        )
        latest = ranked.filter("revision = 1").drop("revision")
        return join_on(
            base, version.read(self.revisions).select(*self.keys), self.keys, "anti"
        ).unionByName(latest)

    def rows_for(self, version: Version, lookup_keys: DataFrame) -> DataFrame:
        """Return the latest rows whose first key is in ``lookup_keys``, a result of ``broadcast_if_small``."""
        return join_on(
            self.read(version).filter(
                build_key_range_filter(lookup_keys, self.keys[0])
            ),
            lookup_keys,
            self.keys[:1],
            "semi",
        )

    def revise(self, change: Change, rows: DataFrame) -> None:
        """Upsert ``rows``, writing only those rows unless compaction is due. Call at most once per change."""
        if self.name not in change:
            change.create(self.name, rows.orderBy(*self.keys))
            return
        if (
            self.revisions in change
            and len(change.folders(self.revisions)) >= MAX_REVISIONS
        ):
            change.create(self.name, self.read(change).orderBy(*self.keys))
            del change.tables[self.revisions]
        revision_rows = rows.to(change.read(self.name).schema).withColumn(
            "revision", F.lit(change.number + 1)
        )
        change.append(self.revisions, revision_rows.sortWithinPartitions(*self.keys))
