"""Tests that compare the generic operators with brute-force implementations on skewed input."""

import random
import statistics
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from tests.by_hand import pagerank
from tests.comparison import assert_same_rows, executed_plan, collect_rows
from tillbook.operators import graphs, joins, ranking
from tillbook.operators.asof import asof_join
from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.running import (
    row_position,
    running_max,
    running_sum,
    with_running,
)
from tillbook.session import create_literal_df


@pytest.fixture
def rng():
    return random.Random(7)


def skewed_key(rng):
    return rng.choice(["hot", "hot", "hot", None, f"k{rng.randrange(9)}"])


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_span_range_partitions(spark, as_if_large, rng, keys):
    rows = [
        (skewed_key(rng), time, rng.choice([None, rng.randrange(-9, time + 1)]))
        for time in range(300)
    ]
    result_df = with_running(
        create_literal_df(spark, rows, "key string, time long, value long"),
        keys,
        ["time"],
        position=row_position(),
        total=running_sum("value"),
        record=running_max("value", include_current=False),
    )
    expected = []
    for key, time, value in rows:
        window = [
            row_value
            for row_key, _, row_value in rows[: time + 1]
            if row_key == key or not keys
        ]
        non_null, preceding = (
            [x for x in values if x is not None] for values in (window, window[:-1])
        )
        expected.append(
            (
                key,
                time,
                value,
                len(window),
                sum(non_null) if non_null else None,
                max(preceding, default=None),
            )
        )
    assert_same_rows(result_df, expected)


def test_row_numbering_distributes_hot_key_across_partitions(
    spark, configure, as_if_large
):
    configure({"spark.sql.shuffle.partitions": "16"})
    skewed_df = spark.range(20_000).withColumn("key", F.lit("hot"))
    numbered_df = with_running(skewed_df, ["key"], ["id"], position=row_position())
    partition_stats_df = numbered_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.bool_and(F.col("position") == F.col("id") + 1)
    )
    assert all(
        is_correct and row_count < 6_000
        for _, row_count, is_correct in partition_stats_df.collect()
    )


def test_lower_medians_and_quantile_bands(spark, as_if_large, rng):
    rows = [(skewed_key(rng), rng.randrange(-20, 20)) for _ in range(201)]
    df = create_literal_df(spark, rows, "key string, value long")
    groups = {key: [value for other, value in rows if other == key] for key, _ in rows}
    expected_medians = [
        (key, statistics.median_low(values), len(values))
        for key, values in groups.items()
    ]
    assert_same_rows(ranking.lower_medians(df, ["key"], "value"), expected_medians)

    expected_bands = [
        (key, value, 1 + 5 * sum(other < value for _, other in rows) // len(rows))
        for key, value in rows
    ]
    assert_same_rows(
        ranking.with_quantile_bands(df, {"band": F.col("value")}, 5), expected_bands
    )


def test_asof_join(spark, as_if_large, rng):
    left_rows = [(skewed_key(rng), rng.randrange(60)) for _ in range(150)]
    events = [
        (skewed_key(rng), rng.randrange(10, 50), rng.choice("xyz")) for _ in range(60)
    ]
    result_df = asof_join(
        create_literal_df(spark, left_rows, "key string, time long"),
        create_literal_df(spark, events, "key string, time long, label string"),
        ["key"],
        "time",
        "event",
    )
    expected = [
        (
            key,
            time,
            max(
                (
                    event[1:]
                    for event in events
                    if key and event[0] == key and event[1] <= time
                ),
                default=None,
            ),
        )
        for key, time in left_rows
    ]
    assert_same_rows(result_df, expected)


def test_lookup_join_broadcasts_only_below_size_limit(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            joins.BROADCAST_LIMIT_SETTING: "5000",
        }
    )
    facts_df = spark.range(50)
    narrow_df, wide_df = (
        spark.range(10).withColumn("texts", F.array(F.lit("x" * width)))
        for width in (10, 1000)
    )
    assert "BroadcastHashJoin" in executed_plan(
        joins.lookup_join(facts_df, narrow_df, ["id"])
    )
    assert "Broadcast" not in executed_plan(
        joins.lookup_join(facts_df, wide_df, ["id"])
    )


def test_skew_join_applies_even_before_aggregation_on_join_key(
    spark, configure, as_if_large
):
    partition_size = "1k"
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_size,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size,
        }
    )
    facts_df = spark.range(0, 40_000, numPartitions=8).select(
        F.expr("IF(id % 10 = 0, id % 100, 0) AS key"), "id"
    )
    lookup_df = spark.range(100).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("weight")
    )
    totals_df = (
        joins.lookup_join(facts_df, lookup_df, ["key"])
        .groupBy("key")
        .agg(F.sum(F.col("id") * F.col("weight")))
    )
    assert "skew=true" in executed_plan(totals_df)


@pytest.mark.parametrize(("limit", "most_passed"), [("32000", 1_100), ("-1", 50_000)])
def test_bloom_prefilter_has_no_false_negatives_at_any_size_limit(
    spark, configure, limit, most_passed
):
    configure({joins.BROADCAST_LIMIT_SETTING: limit})
    matching_ids = range(0, 50_000, 50)
    passed_ids = (
        joins.bloom_prefilter(spark.range(50_000), spark.range(0, 50_000, 50), ["id"])
        .toArrow()["id"]
        .to_pylist()
    )
    assert (
        set(matching_ids) <= set(passed_ids)
        and len(set(passed_ids)) == len(passed_ids) <= most_passed
    )


def test_unseen_uses_null_safe_equality(spark):
    incoming_rows = [("a", None), (None, "a"), ("b", "b")]
    existing_rows = [("a", None), ("c", "c")]
    dfs = [
        create_literal_df(spark, rows, "one string, two string")
        for rows in (incoming_rows, existing_rows)
    ]
    assert_same_rows(joins.unseen(*dfs, ["one", "two"]), incoming_rows[1:])


@pytest.mark.parametrize(
    "shaping",
    [{}, {"outsized_items": 3}, {"outsized_items": 6, "baskets_per_shard": 15}],
)
def test_itemsets_are_independent_of_partitioning_options(
    spark, configure, monkeypatch, rng, shaping
):
    monkeypatch.setattr("tillbook.operators.itemsets._BLOCK_ITEMS", 3)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    items = [chr(code) for code in range(ord("a"), ord("o"))]
    baskets = [
        set(rng.choices(items, range(14, 0, -1), k=rng.randrange(1, 8)))
        for _ in range(120)
    ] + [set(items)] * 3
    basket_items = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    support_counts = Counter(
        subset
        for basket in baskets
        for size in (2, 3, 4)
        for subset in combinations(sorted(basket), size)
    )

    itemsets_df = frequent_itemsets(
        create_literal_df(spark, basket_items, "basket string, item string"),
        5,
        4,
        **shaping,
    )
    expected = [
        (list(subset), count) for subset, count in support_counts.items() if count >= 5
    ]
    assert_same_rows(itemsets_df.select("members.item", "support"), expected)


def test_full_catalogue_basket_avoids_pair_explosion(spark):
    """Enumerating the item pairs in the one large basket would produce five billion rows."""
    items_df = spark.range(100_000).select(F.col("id").alias("item"))
    two_item_baskets_df = items_df.withColumn(
        "basket", F.expr("CAST(item DIV 2 AS STRING)")
    )
    basket_items_df = two_item_baskets_df.union(
        items_df.withColumn("basket", F.lit("everything"))
    )
    assert collect_rows(
        frequent_itemsets(basket_items_df, 2, 2).groupBy("support").count()
    ) == [(2, 50_000)]


def test_more_large_baskets_than_min_support_avoid_pair_explosion(spark):
    """Enumerating the item pairs in 100 baskets of 8,000 items would produce three billion rows."""
    items_df = spark.range(800_000).select(F.col("id").alias("item"))
    basket_items_df = items_df.withColumn(
        "basket", F.expr("explode(array(item DIV 2, -1 - item DIV 8000))")
    )
    assert collect_rows(
        frequent_itemsets(basket_items_df, 2, 2).groupBy("support").count()
    ) == [(2, 400_000)]


def test_connected_components_of_long_chain_star_and_cycle(spark, rng):
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle + cycle[:2]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert_same_rows(
        graphs.connected_components(
            create_literal_df(spark, edges, "source long, target long")
        ),
        expected,
    )


def test_pagerank_with_a_sharded_hub(spark, as_if_large, rng):
    pairs = {(0, node) for node in range(1, 30)} | {
        tuple(sorted(rng.sample(range(1, 40), 2))) for _ in range(30)
    }
    edges = [(*pair, rng.randrange(1, 9)) for pair in pairs]
    edges_df = create_literal_df(spark, edges, "source long, target long, weight long")
    assert_same_rows(
        graphs.weighted_pagerank(edges_df, 7, 0.85, edges_per_shard=4),
        pagerank(edges, 7),
    )
