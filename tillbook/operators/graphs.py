"""Connected components and PageRank over an edge list with columns ``source`` and ``target``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import fits_broadcast, join_on
from tillbook.storage.workspace import Store, checkpoint, checkpoint_as_table

_ITERATIONS_PER_CHECKPOINT = 5


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    other_cols = [
        column for column in edges.columns if column not in ("source", "target")
    ]
    return edges.select(
        F.stack(F.lit(2), "source", "target", "target", "source").alias(
            "source", "target"
        ),
        *other_cols,
    )


def connected_components(
    edges: DataFrame, store: Store = checkpoint_as_table
) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting the minimum nodes themselves.

    Alternates the large-star and small-star steps of Kiveris et al. (2014) until every component is a star.
    The iteration count is logarithmic in path length, and the edge count never grows.
    ``store`` materialises the edges between iterations.
    """
    oriented_edges = edges.select(
        F.greatest("source", "target").alias("source"),
        F.least("source", "target").alias("target"),
    )
    current_edges = store(
        oriented_edges.filter(F.col("source") != F.col("target")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = store(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    by_node = _symmetrise_edges(edges).groupBy("source")
    degrees = by_node.agg(
        F.count("*").alias("links"),
        F.bool_or(F.col("target") < F.col("source")).alias("points_down"),
    )
    return degrees.filter(F.col("points_down") & (F.col("links") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("source").alias("target")).agg(
        F.min("target").alias("least")
    )
    return join_on(edges, min_neighbours, ["target"], "left").select(
        "source", F.coalesce("least", "target").alias("target")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("source").agg(F.min("target").alias("least"))
    new_source = F.when(F.col("target") == F.col("least"), F.col("source")).otherwise(
        F.col("target")
    )
    return (
        join_on(edges, min_neighbours, ["source"])
        .select(new_source.alias("source"), F.col("least").alias("target"))
        .distinct()
    )


def weighted_pagerank(
    edges: DataFrame, iterations: int, damping: float, edges_per_shard: int = 1_000_000
) -> DataFrame:
    """Return the ``degree`` and PageRank ``score`` of each ``node`` in an undirected graph weighted by ``weight``.

    Edges are partitioned once, so iterations only exchange scores. If the measured node table fits the broadcast
    limit, edges are partitioned by target and iterations need no shuffle. Otherwise they are partitioned by source,
    and the edges of high-degree nodes are salted into shards, with the node's score replicated to each shard.
    """
    directed_edges = _symmetrise_edges(checkpoint(edges))
    nodes = checkpoint(
        directed_edges.groupBy("source").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("strength")
        )
    )
    node_count, edge_count = nodes.agg(F.count("*"), F.sum("degree")).first()
    if not node_count:
        return nodes.select(
            F.col("source").alias("node"), "degree", F.lit(0.0).alias("score")
        )
    join_hint, partition_cols = (
        ("broadcast", ["target"])
        if fits_broadcast(nodes)
        else ("shuffle_hash", ["source", "shard"])
    )
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edge_count // edges_per_shard,
    )

    num_shards = F.ceil(F.col("degree") / edges_per_shard)
    target_degrees = nodes.select(
        F.col("source").alias("target"), F.col("degree").alias("target_degree")
    )
    transitions = (
        join_on(
            join_on(directed_edges, nodes.hint(join_hint), ["source"]),
            target_degrees.hint(join_hint),
            ["target"],
        )
        .withColumns(
            {
                "shard": F.pmod(F.xxhash64("target"), num_shards),
                "share": F.col("weight") / F.col("strength"),
            }
        )
        .select("source", "shard", "target", "target_degree", "share")
        .repartition(num_partitions, *partition_cols)
        .persist()
    )
    shard_ids = F.explode(F.sequence(F.lit(0), num_shards - 1)).alias("shard")
    next_score = (1 - damping) / node_count + damping * F.sum(
        F.col("score") * F.col("share")
    )
    try:
        # Materialise the cache so that its partitioning is final and the iterations can reuse it.
        transitions.count()
        scores = nodes.select("source", "degree", F.lit(1 / node_count).alias("score"))
        for iteration in range(1, iterations + 1):
            replicated_scores = scores.select("source", shard_ids, "score").hint(
                join_hint
            )
            contributions = transitions.join(
                replicated_scores, ["source", "shard"]
            ).groupBy("target", "target_degree")
            scores = contributions.agg(next_score).toDF("source", "degree", "score")
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
        return scores.withColumnRenamed("source", "node")
    finally:
        transitions.unpersist()
