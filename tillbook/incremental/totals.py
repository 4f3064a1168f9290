"""Reports maintained as incremental aggregates.

Sums, minimums and maximums merge directly. Exact distinct counts do not, so a state table tracks the values
already counted and each load adds only unseen ones. That table is sorted by value, so a load of recent
invoices can skip the older ones.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.incremental.state import MergeOnReadTable, build_key_range_filter
from tillbook.operators.joins import broadcast_if_small, union_all, unseen
from tillbook.operators.partitioning import estimate_task_count
from tillbook.plans import models, reports
from tillbook.storage.versions import Change, Version

Transform = Callable[[DataFrame], DataFrame]


def _identity(frame: DataFrame) -> DataFrame:
    return frame


@dataclass(frozen=True)
class RunningTotals:
    """An aggregate table with one row per ``keys``, and the rules for merging new lines into it.

    ``summarize`` aggregates the line model to that grain. Metrics are summed unless ``combine`` specifies
    another aggregate. ``distinct_counts`` are tracked separately. ``before_storing`` adds derived columns, and
    ``after_reading`` hides internal merge state. A load overwrites a small table in full, or only the affected
    ``month_key`` partitions. With ``many_keys``, it appends revisions for the affected keys instead.
    """

    table: str
    keys: tuple[str, ...]
    summarize: Transform
    combine: Mapping[str, Callable[[str], Column]] = field(default_factory=dict)
    distinct_counts: tuple[str, ...] = ()
    before_storing: Transform = _identity
    after_reading: Transform = _identity
    month_key: str | None = None
    many_keys: bool = False

    def read(self, version: Version) -> DataFrame:
        """Read the report as of the given version."""
        return self.after_reading(MergeOnReadTable(self.table, self.keys).read(version))

    def merge(
        self, change: Change, transactions: DataFrame, summary: DataFrame | None = None
    ) -> None:
        """Merge lines into the table, creating it if needed. Pass a precomputed ``summary`` to skip ``summarize``."""
        affected_partitions = (
            change.partitions_of(self.table, transactions)
            if self.table in change
            else None
        )
        partials = self.summarize(transactions) if summary is None else summary
        if self.distinct_counts:
            partials = union_all(
                [
                    partials,
                    self._count_new_values(change, transactions, affected_partitions),
                ]
            )
        if self.many_keys:
            table = MergeOnReadTable(self.table, self.keys)
            if affected_partitions:
                keys = (
                    (transactions if summary is None else summary)
                    .select(*self.keys)
                    .distinct()
                )
                stored = table.rows_for(change, broadcast_if_small(keys))
                partials = partials.unionByName(stored.select(*partials.columns))
            table.revise(change, self._fold(partials))
        elif affected_partitions is None:
            change.create(self.table, self._fold(partials), self.month_key)
        else:
            stored = change.read(self.table, affected_partitions).select(
                *partials.columns
            )
            change.rewrite(
                self.table,
                self._fold(stored.unionByName(partials)),
                affected_partitions,
            )

    def _fold(self, partials: DataFrame) -> DataFrame:
        """Combine partial aggregates into one row per key."""
        metrics = [column for column in partials.columns if column not in self.keys]
        aggs = [
            self.combine.get(column, measures.total)(column).alias(column)
            for column in metrics
        ]
        return self.before_storing(partials.groupBy(*self.keys).agg(*aggs))

    def _count_new_values(
        self,
        change: Change,
        transactions: DataFrame,
        affected_partitions: set[str] | None,
    ) -> DataFrame:
        state_table = f"{self.table}_counted"
        sort_keys = ["measure", "value", *self.keys]
        values = models.unpivot_distinct_measures(
            transactions, self.keys, self.distinct_counts
        )
        if state_table in change:
            seen_values = change.read(
                state_table, affected_partitions if self.month_key else None
            )
            new_values = unseen(
                values,
                seen_values.filter(
                    build_key_range_filter(values, "value", ["measure"])
                ),
                values.columns,
            )
            sorted_values = new_values.sortWithinPartitions(*sort_keys)
        elif self.many_keys:
            num_partitions = estimate_task_count(transactions)
            sorted_values = union_all(
                self._first_values(transactions, measure, num_partitions)
                for measure in self.distinct_counts
            )
        else:
            # The initial load is the largest, so it is worth a shuffle to give each file its own key range.
            new_values = (
                values.distinct()
                if self.month_key
                else values.distinct().repartitionByRange(*sort_keys)
            )
            sorted_values = new_values.sortWithinPartitions(*sort_keys)
        appended = change.append(state_table, sorted_values, self.month_key)
        return appended.groupBy(*self.keys).agg(
            *measures.value_counts(self.distinct_counts)
        )

    def _first_values(
        self, transactions: DataFrame, measure: str, num_partitions: int
    ) -> DataFrame:
        """Return a measure's distinct values, range-partitioned and sorted, using one shuffle and one sort.

        High-cardinality keys yield few duplicates, so map-side deduplication would hold whole splits in memory.
        """
        sort_keys = ["value", *self.keys]
        values = models.unpivot_distinct_measures(transactions, self.keys, [measure])
        partitioned = values.select(*sort_keys).repartitionByRange(
            num_partitions, *sort_keys
        )
        # Aggregating a string forces a sort-based aggregation, and the output needs that sort anyway.
        deduplicated = partitioned.groupBy(*sort_keys).agg(
            F.max(F.lit(measure)).alias("measure")
        )
        return deduplicated.sortWithinPartitions(*sort_keys).select(*values.columns)


def _sales_by(key: str) -> Transform:
    def summarize(transactions: DataFrame) -> DataFrame:
        aggs = (
            measures.gross_sales(),
            measures.cancellation_value(),
            measures.net_recorded_value(),
        )
        return transactions.groupBy(key).agg(*aggs)

    return summarize


def _product_sums(transactions: DataFrame) -> DataFrame:
    return reports.product_totals(models.aggregate_product_entries(transactions))


def _headline_sums(documents: DataFrame) -> DataFrame:
    return documents.agg(
        *reports.headline_coverage(),
        measures.gross_sales(),
        measures.net_recorded_value(),
    )


# KPI totals require ``models.aggregate_documents`` output; monthly and country totals also accept the line model.
KPI_TOTALS = RunningTotals(
    "kpi_totals",
    keys=(),
    summarize=_headline_sums,
    combine={"first_transaction_date": F.min, "last_transaction_date": F.max},
    distinct_counts=tuple(measures.DISTINCT_COUNTS),
    before_storing=reports.kpi_layout,
)
MONTHLY_TOTALS = RunningTotals(
    "monthly_totals",
    keys=("transaction_month",),
    summarize=_sales_by("transaction_month"),
    distinct_counts=tuple(measures.DISTINCT_COUNTS),
    month_key="transaction_month",
)
# Store adjustment-only stock codes too, since their adjustments count once the product is first traded.
PRODUCT_TOTALS = RunningTotals(
    "product_totals",
    keys=("stock_code",),
    summarize=_product_sums,
    combine={"dated_description": F.max},
    distinct_counts=("completed_orders", "known_customers"),
    after_reading=reports.product_layout,
    many_keys=True,
)
COUNTRY_TOTALS = RunningTotals(
    "country_totals",
    keys=("country",),
    summarize=_sales_by("country"),
    distinct_counts=tuple(measures.DISTINCT_COUNTS),
    before_storing=reports.country_layout,
)
QUALITY_TOTALS = RunningTotals(
    "quality_totals",
    keys=(),
    summarize=reports.data_quality_summary,
    combine={"earliest_timestamp": F.min, "latest_timestamp": F.max},
)
