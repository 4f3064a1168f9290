"""Recommend products that each customer has not yet purchased.

Association rules are mined from training orders and applied to each customer's purchase history to score
candidates. Popular products are the fallback when the rules produce too few recommendations.
Internally, products are keyed by popularity rank, which is compact and also serves as a tie-breaker.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.analysis.baskets import products_bought_together
from tillbook.functions.predicates import has_customer
from tillbook.functions.scalars import safe_ratio
from tillbook.learning.evaluation import Evaluation
from tillbook.operators.joins import fits_broadcast, join_on, broadcast_if_small
from tillbook.operators.partitioning import estimate_task_count
from tillbook.operators.ranking import top_per_group
from tillbook.operators.running import row_position, with_running
from tillbook.plans import models
from tillbook.storage.workspace import checkpoint

HELD_OUT_DAYS = 90
# Added to a product's order count to shrink the confidence of low-support rules.
RULE_SHRINKAGE = 10
# Size of the initial popularity shortlist for fallbacks, as a multiple of the recommendation count.
_SHORTLIST_FACTOR = 5
# Rough estimate, used only to choose the partition count.
_CANDIDATES_PER_PURCHASE = 4
_RULES_TYPE = "array<struct<offered_rank: long, strength: double>>"


def _aggregate_purchases(sales: DataFrame) -> DataFrame:
    """Count training lines and flag holdout purchases for each customer and product."""
    return sales.groupBy("customer_id", "stock_code").agg(
        F.count_if("is_earlier").alias("earlier_lines"),
        F.bool_or(~F.col("is_earlier")).alias("bought_later"),
    )


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank the products sold in the training period by their number of identified buyers."""
    buyer_counts = (
        purchases.filter("earlier_lines > 0")
        .groupBy("stock_code")
        .agg(F.count("customer_id").alias("buyers"))
    )
    return with_running(
        buyer_counts,
        [],
        [F.desc("buyers"), "stock_code"],
        popularity_rank=row_position(),
    ).drop("buyers")


def _mine_association_rules(
    training_sales: DataFrame,
    catalogue: DataFrame,
    min_orders: int,
    min_strength: float,
) -> DataFrame:
    """Return the ``rules`` for each ``stock_code``, each with the consequent's ``offered_rank`` and a ``strength``."""
    rules = products_bought_together(training_sales, min_orders).selectExpr(
        "stack(2, code_a, code_b, orders_a, code_b, code_a, orders_b) AS (stock_code, offered, orders)",
        "pair_orders",
    )
    strength = F.col("pair_orders") / (F.col("orders") + RULE_SHRINKAGE)
    strong_rules = rules.filter(strength >= min_strength).select(
        "stock_code", "offered", strength.alias("strength")
    )
    ranked_rules = join_on(
        strong_rules, catalogue.toDF("offered", "offered_rank"), ["offered"]
    )
    return ranked_rules.groupBy("stock_code").agg(
        F.collect_list(F.struct("offered_rank", "strength")).alias("rules")
    )


def _enrich_purchases(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Join product ranks and rules to purchases, partitioning by customer to avoid a shuffle during scoring.

    Each customer has at most one row per product, regardless of purchase volume.
    """
    num_partitions = estimate_task_count(purchases, _CANDIDATES_PER_PURCHASE)
    if fits_broadcast(products):
        return join_on(
            purchases.repartition(num_partitions, "customer_id"),
            F.broadcast(products),
            ["stock_code"],
        )
    return join_on(purchases, products, ["stock_code"]).repartition(
        num_partitions, "customer_id"
    )


def _fallback_depth(count: int) -> Column:
    """Return how many top products are needed to leave ``count`` unpurchased ones, set on one row per customer.

    The shortlist is enough for most customers. For those who have purchased nearly all of it, the depth is
    ``count`` plus the number of products they have purchased.
    """
    customer_window = Window.partitionBy("customer_id")
    shortlist_size = _SHORTLIST_FACTOR * count
    purchased_rank = F.when(F.col("earlier_lines") > 0, F.col("popularity_rank"))
    shortlist_depth = (
        F.count_if(purchased_rank <= shortlist_size).over(customer_window) + count
    )
    depth = F.when(shortlist_depth <= shortlist_size, shortlist_depth).otherwise(
        F.count(purchased_rank).over(customer_window) + count
    )
    return F.when(purchased_rank == F.min(purchased_rank).over(customer_window), depth)


def _generate_candidates(ranked_purchases: DataFrame, count: int) -> DataFrame:
    """Generate candidate products per customer, each with a ``score`` and a holdout purchase flag.

    Candidates come only from rules and zero-strength fallbacks. Each purchase also emits its own product with a
    null strength, which flags an existing candidate without creating a new one.
    """
    depth = F.col("depth")
    strength = F.col("strength")
    purchase_marker = F.array(F.struct("popularity_rank", F.lit(None)))
    rule_candidates = F.when(F.col("earlier_lines") > 0, F.col("rules"))
    fallback_candidates = F.arrays_zip(
        F.sequence(F.lit(1), depth), F.array_repeat(F.lit(0.0), depth.cast("int"))
    )
    entries = F.concat(
        *(
            F.coalesce(part.cast(_RULES_TYPE), F.array())
            for part in (purchase_marker, rule_candidates, fallback_candidates)
        )
    )
    return (
        ranked_purchases.withColumn("depth", _fallback_depth(count))
        .select("customer_id", "earlier_lines", "bought_later", F.inline(entries))
        .groupBy("customer_id", F.col("offered_rank").alias("popularity_rank"))
        .agg(
            # Round so that ties do not depend on floating-point summation order across tasks.
            F.round(F.sum(F.col("earlier_lines") * strength), 6).alias("score"),
            F.bool_or(strength == 0).alias("is_filler"),
            F.bool_or(strength.isNull() & (F.col("earlier_lines") > 0)).alias(
                "is_owned"
            ),
            F.bool_or(strength.isNull() & F.col("bought_later")).alias("bought_later"),
        )
        .filter("score IS NOT NULL AND NOT is_owned")
    )


def _select_top_candidates(candidates: DataFrame, count: int) -> DataFrame:
    """Select each customer's top candidates by score, plus top fallbacks by popularity flagged ``is_baseline``."""
    baseline_flags = F.when(F.col("is_filler"), F.lit([False, True])).otherwise(
        F.lit([False])
    )
    flagged_candidates = candidates.withColumn("is_baseline", F.explode(baseline_flags))
    order_by = [F.when(~F.col("is_baseline"), F.col("score")).desc(), "popularity_rank"]
    top_candidates = top_per_group(
        flagged_candidates, ["customer_id", "is_baseline"], order_by, count
    )
    return top_candidates.select(
        "customer_id", "is_baseline", "sort_position", "popularity_rank", "bought_later"
    )


def product_recommendations(
    transactions: DataFrame,
    count: int = 10,
    min_rule_orders: int = 5,
    min_rule_strength: float = 0.15,
) -> Evaluation:
    """Recommend ``count`` products to each customer seen before the 90-day holdout, and evaluate on the holdout.

    A rule needs support of at least ``min_rule_orders`` baskets and smoothed confidence of at least
    ``min_rule_strength``. The number of rules per product is therefore bounded by its mean basket size divided by
    ``min_rule_strength``. Lower thresholds admit rarer rules at the cost of runtime and noise.

    The baseline recommends the most popular products, by buyer count, that the customer has not purchased.
    """
    is_training = (
        F.datediff(models.latest_date(transactions), "transaction_date")
        >= HELD_OUT_DAYS
    )
    sales = models.filter_sales(transactions).withColumn("is_earlier", is_training)
    purchases = checkpoint(_aggregate_purchases(sales))
    catalogue = broadcast_if_small(_rank_products_by_popularity(purchases))
    rules = _mine_association_rules(
        sales.filter("is_earlier"), catalogue, min_rule_orders, min_rule_strength
    )
    products = checkpoint(join_on(catalogue, rules, ["stock_code"], "left"))
    top_candidates = checkpoint(
        _select_top_candidates(
            _generate_candidates(
                _enrich_purchases(purchases.filter(has_customer()), products), count
            ),
            count,
        )
    )

    recommendations = join_on(
        top_candidates.filter("NOT is_baseline"), catalogue, ["popularity_rank"]
    )
    hit_rate = safe_ratio(F.count_if("bought_later"), F.count("*")).alias("hit_rate")
    metrics = recommendations.agg(
        F.count("*").alias("offers"), F.count_if("bought_later").alias("hits"), hit_rate
    )
    return Evaluation(
        recommendations.select(
            "customer_id",
            F.col("sort_position").cast("int"),
            "stock_code",
            "bought_later",
        ),
        metrics.withColumn(
            "baseline_hit_rate",
            top_candidates.filter("is_baseline").agg(hit_rate).scalar(),
        ),
    )
