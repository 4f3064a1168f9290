"""Flag sales where the same customer cancels the product within a week, regardless of arrival order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.predicates import has_customer, is_adjustment
from tillbook.functions.scalars import transaction_date
from tillbook.operators.joins import join_on, broadcast_if_small, bloom_prefilter
from tillbook.storage.versions import Change, month_partition_expr
from tillbook.storage.workspace import checkpoint

EVENTS = "trade_events"
MATCHES = "quick_cancellations"
WINDOW_DAYS = 7
# Target number of sales per salt bucket for each customer, product and day.
SALES_PER_PART = 100

_PURCHASE_KEY = ["customer_id", "stock_code"]
_EVENT_COLUMNS = [*_PURCHASE_KEY, "invoice", "invoice_timestamp", "is_cancelled"]


def _select_join_side(events: DataFrame, prefix: str) -> DataFrame:
    return events.selectExpr(
        *_PURCHASE_KEY,
        f"invoice AS {prefix}_invoice",
        f"invoice_timestamp AS {prefix}_timestamp",
    )


def _find_skewed_days(events: DataFrame) -> DataFrame:
    """Return the skewed (customer, product, day) keys, with their number of salt buckets in ``parts``."""
    sales_by_day = events.filter(~F.col("is_cancelled")).groupBy(
        *_PURCHASE_KEY, transaction_date("invoice_timestamp").alias("day")
    )
    return broadcast_if_small(
        sales_by_day.agg(F.ceil(F.count("*") / SALES_PER_PART).alias("parts")).filter(
            "parts > 1"
        )
    )


def _match_cancellations(
    sale_events: DataFrame, cancellation_events: DataFrame, skewed_days: DataFrame
) -> DataFrame:
    """Match the sales in ``sale_events`` to the cancellations in ``cancellation_events``.

    Each cancellation is replicated across all candidate sale days and all salt buckets of a skewed day. This
    spreads a hot key's matches across tasks, which adaptive query execution would not do because it only sees
    input sizes. Candidate pairs discarded by the range filter are less than a day outside the window.
    """
    sale_time = F.col("sale_timestamp")
    cancellation_time = F.col("cancellation_timestamp")
    cancellation_date = transaction_date(cancellation_time)
    join_keys = [*_PURCHASE_KEY, "day"]
    num_buckets = F.coalesce("parts", F.lit(1))

    def add_salted_key(events: DataFrame, day: Column, salt: Column) -> DataFrame:
        return (
            join_on(events.withColumn("day", day), skewed_days, join_keys, "left")
            .withColumn("part", salt)
            .drop("parts")
        )

    sales = add_salted_key(
        _select_join_side(sale_events.filter(~F.col("is_cancelled")), "sale"),
        transaction_date(sale_time),
        F.pmod(F.xxhash64("sale_invoice", sale_time), num_buckets),
    )
    cancellations = add_salted_key(
        _select_join_side(cancellation_events.filter("is_cancelled"), "cancellation"),
        F.explode(
            F.sequence(F.date_sub(cancellation_date, WINDOW_DAYS), cancellation_date)
        ),
        F.explode(F.sequence(F.lit(0), num_buckets - 1)),
    )
    in_window = cancellation_time.between(
        sale_time, sale_time + F.make_dt_interval(F.lit(WINDOW_DAYS))
    )
    return (
        join_on(sales, cancellations, [*join_keys, "part"])
        .filter(in_window)
        .drop("day", "part")
    )


def _read_candidate_events(change: Change, events: DataFrame) -> DataFrame:
    """Read the stored events that could be duplicates of, or matches for, the incoming ``events``."""
    day = transaction_date("invoice_timestamp")
    window_bounds = F.explode(
        F.array(F.date_sub(day, WINDOW_DAYS), F.date_add(day, WINDOW_DAYS))
    )
    months = change.partitions_of(
        EVENTS, events.select(window_bounds.alias("invoice_timestamp"))
    )
    return checkpoint(
        bloom_prefilter(change.read(EVENTS, months), events, _PURCHASE_KEY)
    )


def record_quick_cancellations(change: Change, transactions: DataFrame) -> None:
    """Append deduplicated new events and only the matches that involve them, so each match is written once."""
    events = transactions.filter(has_customer() & ~is_adjustment()).select(
        *_EVENT_COLUMNS
    )
    existing_events = (
        _read_candidate_events(change, events) if EVENTS in change else events.limit(0)
    )
    deduplicated_events = join_on(
        events.distinct(), existing_events, _EVENT_COLUMNS, "left_anti"
    )
    new_events = change.append(
        EVENTS, deduplicated_events, month_partition_expr("invoice_timestamp")
    )
    all_events = new_events.unionByName(existing_events)
    skewed_days = _find_skewed_days(all_events)
    change.append(
        MATCHES,
        _match_cancellations(new_events, all_events, skewed_days).unionByName(
            _match_cancellations(existing_events, new_events, skewed_days)
        ),
    )
