"""Predict the probability that a customer cancels one of an order's products within 30 days."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.functions.predicates import has_customer, is_cancellation, is_sale
from tillbook.functions.scalars import default_if_null, transaction_date
from tillbook.learning.classifier import classifier_quality, fit_probability
from tillbook.learning.evaluation import Evaluation
from tillbook.operators.joins import join_on, bloom_prefilter
from tillbook.plans import models
from tillbook.storage.workspace import checkpoint, checkpoint_all

OUTCOME_DAYS = 30
SCORED_DAYS = 90
RECENT_DAYS = 90

# Pseudo-counts that smooth the rates of new customers. Observed history quickly outweighs them.
PRIOR_COUNTS = {
    "sold_lines": 50,
    "cancelled_lines": 1,
    "buying_days": 4,
    "cancelling_days": 0.6,
}

_ORDER_KEYS = ["customer_id", "invoice"]
_PURCHASE_KEYS = ["customer_id", "stock_code"]


def _time_bucket(timestamp: str) -> Column:
    """Bucket timestamps by ``OUTCOME_DAYS``, so an outcome window always ends in the next bucket."""
    return F.floor(F.unix_date(transaction_date(timestamp)) / OUTCOME_DAYS)


def _bucket_cancellations(transactions: DataFrame) -> DataFrame:
    """Find the last cancellation in each time bucket and the first in the next, per customer and product."""
    timestamp = F.col("invoice_timestamp")
    bucket = _time_bucket("invoice_timestamp")
    return (
        transactions.filter(F.col("is_cancelled") & has_customer())
        .withColumn("block", F.explode(F.array(bucket - 1, bucket)))
        .groupBy(*_PURCHASE_KEYS, "block")
        .agg(
            F.max(F.when(F.col("block") == bucket, timestamp)).alias("last_within"),
            F.min(F.when(F.col("block") < bucket, timestamp)).alias("first_beyond"),
        )
    )


def _find_cancelled_orders(
    transactions: DataFrame, orders: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Find orders with a cancellation in the outcome window. Each product joins one bucket, avoiding fan-out."""
    sales = models.filter_known_sales(transactions).select(*_ORDER_KEYS, "stock_code")
    products = bloom_prefilter(sales, buckets, _PURCHASE_KEYS).distinct()
    ordered_at = F.col("order_timestamp")
    order_products = join_on(
        products,
        orders.select(
            *_ORDER_KEYS, ordered_at, _time_bucket("order_timestamp").alias("block")
        ),
        _ORDER_KEYS,
    )
    window_end = ordered_at + F.make_dt_interval(F.lit(OUTCOME_DAYS))
    in_window = (F.col("last_within") > ordered_at) | (
        F.col("first_beyond") <= window_end
    )
    return (
        join_on(order_products, buckets, [*_PURCHASE_KEYS, "block"])
        .filter(in_window)
        .select(*_ORDER_KEYS)
        .distinct()
    )


def _build_customer_history(documents: DataFrame) -> DataFrame:
    """Compute point-in-time purchase and cancellation counts per customer and active day, excluding that day."""
    daily_counts = documents.groupBy(
        "customer_id", F.col("transaction_date").alias("order_date")
    ).agg(
        measures.total("line_count", is_sale()).alias("sold"),
        measures.total("line_count", is_cancellation()).alias("cancelled"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        F.unix_date("order_date")
    )

    def sum_preceding_days(
        value: Column, start_offset: int = Window.unboundedPreceding
    ) -> Column:
        return default_if_null(
            F.sum(value.cast("long")).over(
                customer_window.rangeBetween(start_offset, -1)
            ),
            0,
        )

    return daily_counts.select(
        "customer_id",
        "order_date",
        sum_preceding_days(F.col("sold")).alias("sold_lines"),
        sum_preceding_days(F.col("sold") > 0).alias("buying_days"),
        sum_preceding_days(F.col("cancelled")).alias("cancelled_lines"),
        sum_preceding_days(F.col("cancelled") > 0).alias("cancelling_days"),
        sum_preceding_days(F.col("cancelled"), -RECENT_DAYS).alias(
            "recently_cancelled_lines"
        ),
    )


def _build_examples(transactions: DataFrame) -> DataFrame:
    """Build one example per order, with its age in days, point-in-time customer history and label."""
    documents, buckets = checkpoint_all(
        models.aggregate_documents(transactions, "transaction_date"),
        _bucket_cancellations(transactions),
    )
    customer_documents = documents.filter(has_customer())
    as_of_date = models.latest_date(documents)
    orders = (
        customer_documents.filter(is_sale())
        .groupBy(*_ORDER_KEYS)
        .agg(
            F.min("invoice_timestamp").alias("order_timestamp"),
            *measures.reporting_period("transaction_date", "order_date", "last_date"),
            F.sum("line_count").alias("lines"),
        )
    )
    cancelled_orders = _find_cancelled_orders(transactions, orders, buckets).withColumn(
        "cancelled_later", F.lit(True)
    )
    labelled = orders.join(cancelled_orders, _ORDER_KEYS, "left").fillna(False)
    age_columns = {
        "age": F.datediff(as_of_date, "order_date"),
        "last_line_age": F.datediff(as_of_date, "last_date"),
    }
    return join_on(
        labelled,
        _build_customer_history(customer_documents),
        ["customer_id", "order_date"],
    ).withColumns(age_columns)


def _smoothed_rate(events: str, trials: str) -> Column:
    return (F.col(events) + PRIOR_COUNTS[events]) / (
        F.col(trials) + PRIOR_COUNTS[trials]
    )


def _build_features() -> list[Column]:
    return [
        F.log("lines"),
        F.log(_smoothed_rate("cancelling_days", "buying_days")),
        F.log(_smoothed_rate("cancelled_lines", "sold_lines")),
        F.log1p("recently_cancelled_lines"),
        F.log1p("buying_days"),
    ]


def cancellation_risk_model(transactions: DataFrame) -> Evaluation:
    """Score a holdout of the latest 90 days of orders with known outcomes. The baseline ranks by line count.

    To avoid leakage, training uses only orders whose last line and 30-day outcome window precede the holdout.
    """
    examples = checkpoint(_build_examples(transactions))
    cutoff_age = OUTCOME_DAYS + SCORED_DAYS
    training = examples.filter(
        (F.col("age") >= cutoff_age + OUTCOME_DAYS)
        & (F.col("last_line_age") >= cutoff_age)
    )
    exposure = F.col("lines") * _smoothed_rate("cancelled_lines", "sold_lines")
    model = fit_probability(
        training, _build_features(), "cancelled_later", prior_odds=exposure
    )
    scored = examples.filter(
        F.col("age").between(OUTCOME_DAYS, cutoff_age - 1)
    ).withColumn("probability", model.probability)
    metrics = classifier_quality(
        scored, "cancelled_later", F.col("lines"), model.method
    )
    return Evaluation(
        scored.select(*_ORDER_KEYS, "cancelled_later", "probability"), metrics
    )
