"""Incremental maintenance of new/repeat order labels with late-arriving data.

"New" is relative to the loaded data: an earlier order can arrive at any time and relabel a customer's
history. Each load therefore reprocesses all orders of the affected customers only.

When orders are only intermediate state for a report, each load appends partial order aggregates without
rewriting stored orders. The partial aggregates are then combined for the affected customers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.functions.scalars import money
from tillbook.incremental.state import MergeOnReadTable, build_key_range_filter
from tillbook.operators.joins import join_on, broadcast_if_small, union_all
from tillbook.plans import models, reports
from tillbook.storage.versions import Change
from tillbook.storage.workspace import checkpoint

ORDER_MODEL = MergeOnReadTable("customer_orders", ("customer_id", "invoice"))
ORDER_PARTS = "order_parts"
CUSTOMER_REPORT = "customer_monthly"
CUSTOMER_TOTALS = "customer_totals"
CUSTOMER_SPLIT = MergeOnReadTable("customer_new_repeat", ("customer_id",))

_CUSTOMER_KEYS = ["customer_id"]
_ORDER_KEYS = ["customer_id", "invoice"]


def _combine_order_parts(parts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Combine partial aggregates from different loads into one row per order."""
    return parts.groupBy(*_ORDER_KEYS).agg(
        F.min("order_timestamp").alias("order_timestamp"),
        F.min("order_month").alias("order_month"),
        F.sum("order_value").alias("order_value"),
        *extra_aggs,
    )


def _label_orders(orders: DataFrame) -> DataFrame:
    return models.label_new_repeat(models.number_customer_orders(orders))


def merge_customer_orders(change: Change, transactions: DataFrame) -> None:
    """Merge lines into the order model: renumber affected customers' orders and upsert new or changed rows."""
    if ORDER_MODEL.name not in change:
        ORDER_MODEL.revise(change, models.customer_orders(transactions))
        return
    incoming = models.known_orders(transactions)
    existing = checkpoint(
        ORDER_MODEL.rows_for(
            change, broadcast_if_small(incoming.select("customer_id").distinct())
        )
    )
    renumbered = _label_orders(
        checkpoint(_combine_order_parts(union_all([existing, incoming])))
    )
    ORDER_MODEL.revise(change, join_on(renumbered, existing, existing.columns, "anti"))


def with_change_type(current: DataFrame, original: DataFrame) -> DataFrame:
    """Add ``change_type`` (inserted, updated or kept) by comparing each order with an earlier snapshot."""
    values = F.struct(
        *(column for column in current.columns if column not in _ORDER_KEYS)
    )
    before = F.col("before")
    change_type = (
        F.when(before.isNull(), "inserted")
        .when(before != values, "updated")
        .otherwise("kept")
    )
    joined = current.join(
        original.select(*_ORDER_KEYS, values.alias("before")), _ORDER_KEYS, "left"
    )
    return joined.withColumn("change_type", change_type).drop("before")


def _append_order_parts(
    change: Change, parts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Append partial order aggregates and return the (existing, incoming) rows for the affected customers."""
    stored = change.read(ORDER_PARTS) if ORDER_PARTS in change else None
    incoming = change.append(ORDER_PARTS, parts.orderBy(*_ORDER_KEYS))
    if stored is None:
        return incoming.limit(0), incoming
    customer_ids = broadcast_if_small(incoming.select("customer_id").distinct())
    return (
        join_on(
            stored.filter(build_key_range_filter(customer_ids, "customer_id")),
            customer_ids,
            _CUSTOMER_KEYS,
            "semi",
        ),
        incoming,
    )


def new_repeat_by_customer(orders: DataFrame) -> DataFrame:
    """Return each customer's first order, with the count and value of their repeat orders."""
    customers = orders.groupBy("customer_id").agg(
        measures.first_order().alias("first"),
        F.count("*").alias("orders"),
        F.sum("order_value").alias("sales"),
    )
    return customers.select(
        "customer_id",
        F.col("first.invoice").alias("first_invoice"),
        F.col("first.order_timestamp").alias("first_order_timestamp"),
        F.col("first.order_value").alias("new_customer_sales"),
        (F.col("orders") - 1).alias("repeat_customer_orders"),
        money(F.col("sales") - F.col("first.order_value")).alias(
            "repeat_customer_sales"
        ),
    )


def merge_customer_split(change: Change, transactions: DataFrame) -> None:
    """Merge lines into the stored orders and upsert new/repeat metrics for the affected customers."""
    existing, incoming = _append_order_parts(change, models.known_orders(transactions))
    CUSTOMER_SPLIT.revise(
        change, new_repeat_by_customer(_combine_order_parts(existing.union(incoming)))
    )


def merge_customer_totals(change: Change, orders: DataFrame) -> None:
    """Merge a load's orders into the monthly metrics of the customer report.

    All metrics are additive across customers, so the affected customers' previous contributions are retracted
    and their updated ones added. A month is dropped if all its orders move to earlier months.
    """
    existing, incoming = _append_order_parts(change, orders)
    if CUSTOMER_TOTALS not in change:
        change.create(CUSTOMER_TOTALS, reports.customer_totals(incoming))
        return
    stored = change.read(CUSTOMER_TOTALS)
    month_key, *metrics = stored.columns
    before, after = (
        reports.customer_totals(_combine_order_parts(parts))
        for parts in (existing, existing.union(incoming))
    )
    retracted = before.selectExpr(
        month_key, *(f"-{metric} AS {metric}" for metric in metrics)
    )
    sums = [F.sum(metric).alias(metric) for metric in metrics]
    monthly_totals = union_all([stored, retracted, after]).groupBy(month_key).agg(*sums)
    change.create(
        CUSTOMER_TOTALS, monthly_totals.filter(F.col("known_customer_orders") > 0)
    )


def _count_relabelled_orders(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count, per month, the existing orders that the incoming rows relabel from new to repeat."""
    parts = union_all(
        [existing.withColumn("earlier_timestamp", F.col("order_timestamp")), incoming]
    )
    orders = _combine_order_parts(
        parts, F.min("earlier_timestamp").alias("earlier_timestamp")
    )
    existing_order = F.when(
        F.col("earlier_timestamp").isNotNull(),
        F.struct("earlier_timestamp", "invoice", "order_month"),
    )
    return (
        orders.groupBy("customer_id")
        .agg(
            F.min(existing_order).alias("was_first"),
            measures.first_order().alias("is_first"),
        )
        .filter(F.col("was_first.invoice") != F.col("is_first.invoice"))
        .groupBy("was_first.order_month")
        .agg(F.count("*").alias("relabelled_orders"))
    )


def restate_customer_monthly(change: Change, transactions: DataFrame) -> None:
    """Merge lines into the stored orders and fully refresh the customer report.

    ``relabelled_orders`` counts each month's orders that changed from new to repeat in this load.
    """
    relabelled = _count_relabelled_orders(
        *_append_order_parts(change, models.known_orders(transactions))
    )
    monthly_totals = reports.customer_totals(
        _combine_order_parts(change.read(ORDER_PARTS))
    )
    change.create(
        CUSTOMER_REPORT,
        monthly_totals.join(relabelled, "order_month", "left").fillna(0),
    )
