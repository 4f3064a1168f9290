"""Invoice anomaly scoring based on each line's deviation from product and customer baselines.

Each line is compared with the other sale lines in its group on a log scale, so a 100x error scores the same
for cheap and expensive products, and an outlier cannot mask itself by inflating its own baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions import measures
from tillbook.functions.predicates import has_customer, is_sale
from tillbook.functions.scalars import default_if_null
from tillbook.operators.joins import lookup_join, union_all
from tillbook.operators.running import row_position, with_running
from tillbook.plans import models
from tillbook.storage.workspace import checkpoint

# Prior standard deviation of each anomaly feature, on a log scale.
PRIOR_SPREADS = {
    "price_for_product": 0.3,
    "quantity_for_product": 1.0,
    "amount_for_customer": 1.2,
}
# The prior's weight in pseudo-observations, and the standard deviation floor as a fraction of the prior.
PRIOR_LINES = 5
MIN_SPREAD = 0.5

_PRODUCT_FEATURES = {
    "price_for_product": "unit_price",
    "quantity_for_product": "quantity",
}
_CUSTOMER_FEATURE = "amount_for_customer"


def _log_magnitude(column: str) -> Column:
    """Return the log of the absolute value, or null for zero, where the log is undefined."""
    return F.log(F.abs(F.col(column).cast("double")))


def _moments(value: Column) -> Column:
    """Aggregate the count, sum and sum of squares: additive statistics for computing mean and variance."""
    return F.struct(
        F.count(value).alias("lines"),
        F.sum(value).alias("sum"),
        F.sum(value * value).alias("squares"),
    )


def _leave_one_out_z_score(value: Column, feature: str) -> Column:
    """Return the absolute z-score against the group's other sales. The ``feature`` column holds the moments."""
    moments = F.col(feature)
    prior_stddev = PRIOR_SPREADS[feature]
    self_weight = is_sale().cast("int")
    other_count = moments["lines"] - self_weight
    mean = F.try_divide(moments["sum"] - self_weight * value, other_count)
    squared_deviations = (
        moments["squares"] - self_weight * value * value - other_count * mean * mean
    )
    variance = (squared_deviations + PRIOR_LINES * prior_stddev**2) / (
        other_count + PRIOR_LINES
    )
    return F.abs(value - mean) / F.sqrt(
        F.greatest(variance, F.lit((MIN_SPREAD * prior_stddev) ** 2))
    )


def _product_z_scores(transactions: DataFrame) -> DataFrame:
    """Compute each line's price and quantity z-scores relative to its product."""
    values = {
        feature: _log_magnitude(column) for feature, column in _PRODUCT_FEATURES.items()
    }
    products = models.filter_sales(transactions).groupBy("stock_code")
    product_stats = products.agg(
        *(_moments(value).alias(feature) for feature, value in values.items())
    )
    z_scores = [
        _leave_one_out_z_score(value, feature).alias(feature)
        for feature, value in values.items()
    ]
    return lookup_join(transactions, product_stats, ["stock_code"]).select(
        "invoice", *z_scores
    )


def _customer_z_scores(transactions: DataFrame) -> DataFrame:
    """Compute each document's line count, value and maximum amount z-score relative to its customer.

    The maximum occurs at the smallest or largest amount, so the join is per document rather than per line.
    """
    log_amount = _log_magnitude("line_amount")
    aggs = (
        _moments(log_amount).alias("moments"),
        F.min(log_amount).alias("least"),
        F.max(log_amount).alias("greatest"),
    )
    documents = checkpoint(
        models.aggregate_lines(transactions, ["invoice", "customer_id"], *aggs)
    )
    moments = F.struct(
        *(
            F.sum(f"moments.{field}").alias(field)
            for field in ("lines", "sum", "squares")
        )
    )
    customer_stats = (
        documents.filter(is_sale() & has_customer())
        .groupBy("customer_id")
        .agg(moments.alias(_CUSTOMER_FEATURE))
    )
    z_score = F.greatest(
        *(
            _leave_one_out_z_score(F.col(extreme), _CUSTOMER_FEATURE)
            for extreme in ("least", "greatest")
        )
    )
    joined = lookup_join(documents, customer_stats, ["customer_id"], "left")
    return joined.select(
        "invoice", z_score.alias(_CUSTOMER_FEATURE), "line_count", "line_amount"
    )


def unusual_invoice_scores(transactions: DataFrame) -> DataFrame:
    """Rank all invoices by descending anomaly score, with the maximum z-score per feature and ``main_reason``.

    Baselines are estimated from sales, and lines of every class are scored by magnitude. Long invoices are more
    likely to contain an outlier by chance, so ``score`` subtracts the expected maximum for the line count.
    """
    features = list(PRIOR_SPREADS)
    z_scores = union_all(
        [_product_z_scores(transactions), _customer_z_scores(transactions)]
    )
    invoices = z_scores.groupBy("invoice").agg(
        *(
            F.round(default_if_null(F.max(feature), 0.0), 4).alias(feature)
            for feature in features
        ),
        F.sum("line_count").alias("row_count"),
        measures.net_recorded_value(),
    )
    top_feature = F.greatest(
        *(
            F.struct(F.col(name).alias("deviation"), F.lit(name).alias("aspect"))
            for name in features
        )
    )
    expected_max_z = F.sqrt(2 * F.log(F.col("row_count") * len(features)))
    score = F.round(
        F.greatest(top_feature["deviation"] - expected_max_z, F.lit(0.0)), 4
    )
    scored = invoices.withColumns(
        {"score": score, "main_reason": F.when(score > 0, top_feature["aspect"])}
    )
    ranked = with_running(
        scored, [], [F.desc("score"), "invoice"], sort_position=row_position()
    )
    output_columns = [
        "score",
        "main_reason",
        *features,
        "row_count",
        "net_recorded_value",
    ]
    return ranked.select("invoice", "sort_position", *output_columns)
