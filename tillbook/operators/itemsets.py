"""Exact frequent itemset mining using projection instead of self-joins.

Items are ordered by ascending support. For each item, a basket is projected to a suffix array of the items that
follow it. A task counts the items in these suffixes and emits only counts that could be frequent, so a basket is
never exploded into one row per pair. Larger itemsets are found by projecting again on each frequent itemset. This
is the tree projection algorithm of Agarwal, Aggarwal and Prasad (2001).

Skew is handled in three ways. The baskets of very common items are salted into shards. Each item defers its
largest oversized baskets; it defers fewer than the minimum support, so every frequent itemset still appears in a
projected basket, and deferred baskets are only checked against those candidates. Finally, an oversized basket that
must be projected is split across tasks, each handling one block of its items.
"""

from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_on, lookup_join, broadcast_if_small, union_all
from tillbook.operators.running import row_position, with_running
from tillbook.session import register_pickle_by_value
from tillbook.storage.workspace import checkpoint

register_pickle_by_value(__name__)

# Number of prefix items per block when an oversized basket is split across tasks.
_BLOCK_ITEMS = 128

# In addition to its prefix, each projected row carries its shard and the minimum count that shard should emit.
_ROUTING_COLUMNS = ("shard", "floor")


def frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    outsized_items: int = 1_000,
    baskets_per_shard: int = 1_000_000,
) -> DataFrame:
    """Return the itemsets of size 2 to ``max_size`` that appear in at least ``min_support`` baskets.

    ``basket_items`` has the columns ``basket`` and ``item``; duplicate rows are ignored. The result has each
    itemset's ``support`` and its ``members``, sorted by item, as structs of ``item`` and that item's ``support``.
    ``outsized_items`` and ``baskets_per_shard`` only tune performance and do not affect the result.
    """
    distinct_basket_items = checkpoint(basket_items.distinct())
    items = broadcast_if_small(_frequent_items(distinct_basket_items, min_support))
    entries = join_on(distinct_basket_items, items, ["item"]).drop("item")
    oversized_baskets = broadcast_if_small(
        distinct_basket_items.groupBy("basket")
        .count()
        .filter(F.col("count") > outsized_items)
    )
    oversized_entries = (
        None
        if oversized_baskets.isEmpty()
        else _get_oversized_entries(entries, oversized_baskets, min_support)
    )
    baskets = _collect_basket_arrays(
        _with_routing(entries, oversized_entries, min_support, baskets_per_shard)
    )
    if oversized_entries is not None:
        projections = _project_in_blocks(checkpoint(baskets), outsized_items)
    else:
        projections = _project_by_item(checkpoint(baskets) if max_size > 2 else baskets)

    levels = []
    for size in range(2, max_size + 1):
        id_cols = [f"id_{position}" for position in range(size)]
        prefix_cols = id_cols[:-1]
        extension_col = id_cols[-1]
        counts = _count_extensions(projections, prefix_cols, extension_col)
        if oversized_entries is not None:
            counts = _add_deferred_support(
                checkpoint(counts), id_cols, oversized_entries, min_support
            )
        itemsets = _decode_item_ids(
            counts.filter(F.col("baskets") >= min_support), id_cols, items
        )
        if size < max_size:
            itemsets = checkpoint(itemsets)
            projections = _project_by_itemset(
                projections, itemsets, prefix_cols, extension_col
            )
        levels.append(itemsets.select("members", "support"))
    return union_all(levels)


def _frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the frequent items, with ids assigned in ascending order of support."""
    supports = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    return supports.orderBy("support", "item").withColumn(
        "id", F.monotonically_increasing_id()
    )


def _get_oversized_entries(
    entries: DataFrame, oversized_baskets: DataFrame, min_support: int
) -> DataFrame:
    """Return each ``basket`` and item ``id`` of the oversized baskets, with ``held`` set if the item defers it."""
    sized_entries = join_on(
        entries.select("basket", "id"), oversized_baskets, ["basket"]
    )
    ranked = with_running(
        sized_entries, ["id"], [F.desc("count"), "basket"], position=row_position()
    )
    return checkpoint(
        ranked.select("basket", "id", (F.col("position") < min_support).alias("held"))
    )


def _count_deferred_baskets(oversized_entries: DataFrame, id_col: str) -> DataFrame:
    return (
        oversized_entries.filter("held")
        .groupBy(F.col("id").alias(id_col))
        .agg(F.count("*").alias("held_baskets"))
    )


def _with_routing(
    entries: DataFrame,
    oversized_entries: DataFrame | None,
    min_support: int,
    baskets_per_shard: int,
) -> DataFrame:
    """Add each item's shard count (``shards``) and minimum count to emit (``floors``, zero for deferred baskets).

    The minimum count is ``min_support`` minus the item's number of deferred baskets. For an item with several
    shards it is 1, because a shard cannot prune without knowing the other shards' counts.
    """
    num_shards = F.ceil(F.col("support") / baskets_per_shard)
    min_count = F.lit(min_support)
    is_deferred = F.lit(False)
    if oversized_entries is not None:
        entries = lookup_join(
            entries, _count_deferred_baskets(oversized_entries, "id"), ["id"], "left"
        )
        entries = lookup_join(entries, oversized_entries, ["basket", "id"], "left")
        min_count = min_count - F.coalesce("held_baskets", F.lit(0))
        is_deferred = F.col("held")
    emit_threshold = (
        F.when(is_deferred, 0).when(num_shards > 1, 1).otherwise(min_count).cast("long")
    )
    return entries.withColumns({"shards": num_shards, "floors": emit_threshold})


def _collect_basket_arrays(entries: DataFrame) -> DataFrame:
    """Collect each basket's frequent item ids into ``rest``, a sorted array bounded by the catalogue size."""
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("id", "shards", "floors"))
    ).alias("entries")
    baskets = entries.groupBy("basket").agg(sorted_entries)
    return baskets.selectExpr(
        "xxhash64(basket) AS salt",
        "entries.id AS rest",
        "entries.shards",
        "entries.floors",
    )


def _explode_suffixes(df: DataFrame, id_col: str) -> DataFrame:
    """Explode all but the last element of ``rest`` into ``id_col``, leaving the elements after it in ``rest``."""
    heads = F.posexplode(
        F.slice("rest", 1, F.greatest(F.size("rest") - 1, F.lit(0)))
    ).alias("position", id_col)
    return df.select("*", heads).withColumn(
        "rest", F.slice("rest", F.col("position") + 2, F.size("rest"))
    )


def _project_by_item(baskets: DataFrame) -> DataFrame:
    """Project each basket on items with a positive ``floor``. Others are filtered out before suffixes are sliced."""
    shard = F.pmod("salt", F.get("shards", "position"))
    emit_threshold = F.get("floors", "position")
    return (
        _explode_suffixes(baskets, "id_0")
        .filter(emit_threshold > 0)
        .select(shard.alias("shard"), emit_threshold.alias("floor"), "id_0", "rest")
    )


def _project_in_blocks(baskets: DataFrame, outsized_items: int) -> DataFrame:
    """Split oversized baskets across tasks as one row per block of items, then apply ``_project_by_item``."""
    size, start = F.size("rest"), F.col("start")
    block_starts = baskets.filter(size > outsized_items).withColumn(
        "start", F.explode(F.sequence(F.lit(1), size, F.lit(_BLOCK_ITEMS)))
    )
    shard_counts, emit_thresholds = (
        F.slice(name, start, _BLOCK_ITEMS) for name in ("shards", "floors")
    )
    blocks = block_starts.filter(F.array_max(emit_thresholds) > 0).select(
        "salt", F.slice("rest", start, size), shard_counts, emit_thresholds
    )
    return _project_by_item(
        baskets.filter(size <= outsized_items).union(blocks.hint("rebalance"))
    )


def _project_by_itemset(
    projections: DataFrame, itemsets: DataFrame, prefix_cols: list[str], newest: str
) -> DataFrame:
    """Prune each suffix to the frequent extensions of its prefix, then extend the prefix by one item."""
    extensions = itemsets.groupBy(*prefix_cols).agg(
        F.collect_list(newest).alias("extensions")
    )
    with_extensions = lookup_join(
        projections, extensions.filter(F.size("extensions") > 1), prefix_cols
    )
    pruned = with_extensions.withColumn("rest", F.array_intersect("rest", "extensions"))
    return _explode_suffixes(pruned, newest).select(
        *_ROUTING_COLUMNS, *prefix_cols, newest, "rest"
    )


def _count_extensions(
    projections: DataFrame, prefix_cols: list[str], newest: str
) -> DataFrame:
    """Count the projected baskets per prefix and extension item. ``newest`` names the extension column."""
    group_cols = [*prefix_cols, *_ROUTING_COLUMNS]
    schema = ", ".join(f"{column} long" for column in (*group_cols, newest, "baskets"))
    sorted_projections = projections.repartition(*group_cols).sortWithinPartitions(
        *group_cols
    )
    partial_counts = sorted_projections.mapInArrow(
        partial(_count_sorted_groups, group_cols, newest), schema
    )
    return partial_counts.groupBy(*prefix_cols, newest).agg(
        F.sum("baskets").alias("baskets")
    )


def _count_sorted_groups(
    group: list[str], newest: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count suffix items per group in sorted batches. Only the last group's counts are buffered between batches."""
    schema = pa.schema(dict.fromkeys([*group, newest, "baskets"], pa.int64()))
    meets_threshold = pc.field("baskets") >= pc.field("floor")
    pending_counts = schema.empty_table()
    for batch in batches:
        items = pc.list_flatten(batch["rest"])
        group_keys = batch.select(group).take(pc.list_parent_indices(batch["rest"]))
        occurrences = pa.table(
            [*group_keys.columns, items, pa.repeat(1, len(items))], schema=schema
        )
        grouped = pa.concat_tables([pending_counts, occurrences]).group_by(
            [*group, newest], use_threads=False
        )
        counts = grouped.aggregate([("baskets", "sum")]).rename_columns(schema.names)
        is_last_group = reduce(
            pc.and_, (pc.equal(counts[column], batch[column][-1]) for column in group)
        )
        pending_counts = counts.filter(is_last_group)
        yield from counts.filter(pc.invert(is_last_group)).filter(
            meets_threshold
        ).to_batches()
    yield from pending_counts.filter(meets_threshold).to_batches()


def _add_deferred_support(
    counts: DataFrame,
    id_cols: list[str],
    oversized_entries: DataFrame,
    min_support: int,
) -> DataFrame:
    """For itemsets that could be frequent, add the support from baskets deferred by their first item."""
    with_deferred_counts = lookup_join(
        counts, _count_deferred_baskets(oversized_entries, id_cols[0]), id_cols[:1]
    )
    candidates = with_deferred_counts.filter(
        F.col("baskets") + F.col("held_baskets") >= min_support
    ).select(*id_cols)
    occurrences = join_on(
        candidates,
        oversized_entries.filter("held").select(
            "basket", F.col("id").alias(id_cols[0])
        ),
        id_cols[:1],
    )
    for column in id_cols[1:]:
        occurrences = join_on(
            occurrences,
            oversized_entries.select("basket", F.col("id").alias(column)),
            ["basket", column],
            "semi",
        )
    return (
        counts.union(occurrences.select(*id_cols, F.lit(1)))
        .groupBy(*id_cols)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _decode_item_ids(
    counts: DataFrame, id_cols: list[str], items: DataFrame
) -> DataFrame:
    """Map item ids back to the original items."""
    for column in id_cols:
        item_lookup = items.select(
            F.col("id").alias(column),
            F.struct("item", "support").alias(f"{column}_item"),
        )
        counts = join_on(counts, item_lookup, [column])
    members = F.sort_array(F.array(*(f"{column}_item" for column in id_cols)))
    return counts.select(
        *id_cols, members.alias("members"), F.col("baskets").alias("support")
    )
