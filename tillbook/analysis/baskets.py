"""Market basket analysis. A basket is the set of distinct stock codes on an invoice's sale lines."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.scalars import safe_ratio
from tillbook.operators.graphs import weighted_pagerank
from tillbook.operators.itemsets import frequent_itemsets
from tillbook.plans import models


def _select_basket_items(transactions: DataFrame) -> DataFrame:
    return (
        models.filter_sales(transactions)
        .select("invoice", "stock_code")
        .toDF("basket", "item")
    )


def _count_baskets(basket_items: DataFrame) -> DataFrame:
    return basket_items.agg(F.count_distinct("basket"))


def products_bought_together(
    transactions: DataFrame, min_orders: int = 10
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` baskets, with confidence and lift."""
    basket_items = _select_basket_items(transactions)
    item_a = F.col("members")[0]
    item_b = F.col("members")[1]
    pairs = frequent_itemsets(basket_items, min_orders, max_size=2).select(
        item_a["item"].alias("code_a"),
        item_b["item"].alias("code_b"),
        F.col("support").alias("pair_orders"),
        item_a["support"].alias("orders_a"),
        item_b["support"].alias("orders_b"),
    )
    lift_numerator = (
        F.col("pair_orders").cast("double") * _count_baskets(basket_items).scalar()
    )
    return pairs.withColumns(
        {
            "confidence_a_to_b": safe_ratio("pair_orders", "orders_a"),
            "confidence_b_to_a": safe_ratio("pair_orders", "orders_b"),
            "lift": safe_ratio(
                lift_numerator, F.col("orders_a").cast("double") * F.col("orders_b")
            ),
        }
    )


def frequent_product_sets(
    transactions: DataFrame,
    min_baskets: int = 20,
    min_support: Fraction = Fraction(2, 1000),
    max_size: int = 4,
) -> DataFrame:
    """Find bundle candidates: frequent itemsets that meet both the minimum basket count and support ratio."""
    basket_items = _select_basket_items(transactions)
    (num_baskets,) = _count_baskets(basket_items).first()
    return frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(num_baskets * min_support)), max_size
    ).select(
        F.col("members.item").alias("stock_codes"),
        F.size("members").alias("set_size"),
        F.col("support").alias("basket_count"),
        safe_ratio("support", F.lit(num_baskets)).alias("support"),
    )


def product_copurchase_rank(
    transactions: DataFrame,
    min_orders: int = 10,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighting edges by shared basket count."""
    edges = products_bought_together(transactions, min_orders).select(
        "code_a", "code_b", "pair_orders"
    )
    ranks = weighted_pagerank(
        edges.toDF("source", "target", "weight"), iterations, damping
    )
    return ranks.toDF("stock_code", "neighbours", "score")
