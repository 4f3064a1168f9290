"""Detect near-duplicate embeddings using binary codes for candidate retrieval and full vectors for reranking.

The Hamming tables index only the codes. Full vectors are joined back only in buckets where their code has a candidate
match, then reranked by exact cosine similarity. Each pair is evaluated only in the first table that retrieves it, so
links are counted without materialising the full edge list. Exact duplicates are indexed once, and large buckets are
split into tiles of bounded size rather than truncated. Codes are unreliable for vectors near the mean (the core), so
these vectors also share a table in which every pair is reranked.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import label_components
from tillbook.llm.kernels import flatten_bytes, split_values, with_kernel_columns
from tillbook.llm.quantisation import (
    CODE_WORDS,
    NO_BALL,
    Balls,
    HammingIndex,
    Quantiser,
    plan_search,
    normalise_vectors,
)
from tillbook.llm.sampling import draw_rows
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import join_on, lookup_join
from tillbook.storage.workspace import checkpoint_as_table, scratch_tables

THRESHOLD = 0.9
# Upper bound on the average number of rows on each side of a tile.
TILE_ROWS = 1024

_CORE_TABLE = -1
_TILE_KEYS = ["table", "bucket", "low", "high"]
_EDGE_SCHEMA = "source long, target long, links long"


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return all_finite & F.exists(vector, lambda value: value != 0)


def _encode(vectors: pa.Array, quantiser: Quantiser, balls: Balls, core: float) -> list:
    unit_vectors = normalise_vectors(vectors, len(quantiser.mean))
    codes = split_values(
        quantiser.codes(unit_vectors).ravel(),
        np.arange(len(unit_vectors) + 1) * CODE_WORDS,
    )
    ball_ids = np.where(
        np.diff(flatten_bytes(vectors)) == unit_vectors.shape[1],
        balls.assign(unit_vectors),
        NO_BALL,
    )
    return [codes, ball_ids, quantiser.offsets(unit_vectors) < core]


def _assign_buckets(nodes: DataFrame, index: HammingIndex) -> DataFrame:
    """Assign each node to a bucket in every Hamming table. The core table has one bucket per vector length."""
    node_columns = ["node", "code", "ball", "central"]
    masks_sql = ", ".join(
        f"array({', '.join(f'{word}L' for word in mask)})"
        for mask in index.masks.tolist()
    )
    table_entries = nodes.select(
        *node_columns, "dimensions", F.posexplode(F.expr(f"array({masks_sql})"))
    )
    bucket_key = [
        F.col("code")[word].bitwiseAND(F.col("col")[word]) for word in range(CODE_WORDS)
    ]
    bucket = F.xxhash64("dimensions", *bucket_key).alias("bucket")
    core_entries = nodes.filter("central").select(
        F.lit(_CORE_TABLE), F.xxhash64("dimensions"), *node_columns
    )
    return table_entries.select(
        F.col("pos").alias("table"), bucket, *node_columns
    ).union(core_entries)


def _split_buckets_into_tiles(entries: DataFrame) -> DataFrame:
    """Hash-partition large buckets and replicate each entry to one tile per partition it must be compared with.

    A bucket's largest ball gets dedicated partitions, which are compared with the rest but not with each other.
    """
    ball_counts = entries.groupBy("table", "bucket", "ball").count()
    count_and_ball = F.when(F.col("ball") != NO_BALL, F.struct("count", "ball"))
    bucket_sizes = ball_counts.groupBy("table", "bucket").agg(
        F.sum("count").alias("rows"), F.max(count_and_ball).alias("crowd")
    )
    largest_ball_size = F.coalesce("crowd.count", F.lit(0))
    large_buckets = bucket_sizes.filter(F.col("rows") > TILE_ROWS).select(
        "table",
        "bucket",
        F.col("crowd.ball").alias("crowd"),
        F.ceil((F.col("rows") - largest_ball_size) / TILE_ROWS).alias("loose_parts"),
        F.ceil(largest_ball_size / TILE_ROWS).alias("crowd_parts"),
    )
    planned_entries = lookup_join(
        entries, large_buckets, ["table", "bucket"], "left"
    ).fillna({"loose_parts": 1, "crowd_parts": 0})
    in_largest_ball = F.col("ball").eqNullSafe(F.col("crowd"))
    num_other_partitions = F.col("loose_parts")
    node_hash = F.xxhash64("node")
    partition = F.when(
        in_largest_ball, num_other_partitions + F.pmod(node_hash, "crowd_parts")
    ).otherwise(F.pmod(node_hash, num_other_partitions))
    paired_partitions = F.sequence(
        F.lit(0),
        F.when(in_largest_ball, num_other_partitions).otherwise(
            num_other_partitions + F.col("crowd_parts")
        )
        - 1,
    )
    replicated_entries = (
        planned_entries.filter(num_other_partitions > 0)
        .withColumn("part", partition)
        .withColumn("partner", F.explode(paired_partitions))
    )
    tile_coordinates = [
        F.least("part", "partner").alias("low"),
        F.greatest("part", "partner").alias("high"),
    ]
    return replicated_entries.select(
        "table", "bucket", *tile_coordinates, "part", "node", "code", "ball", "central"
    )


def _find_candidate_pairs(
    tile: pa.Table, index: HammingIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile's row index pairs first retrieved by this table, excluding pairs within the same ball."""
    table_id, _, low, high = (tile[name][0].as_py() for name in _TILE_KEYS)
    codes = tile["code"].combine_chunks().flatten().to_numpy().reshape(-1, CODE_WORDS)
    partitions, ball_ids, is_core = (
        tile[name].to_numpy() for name in ("part", "ball", "central")
    )
    left = np.flatnonzero(partitions == low)
    right = np.flatnonzero(partitions == high)
    is_candidate = (ball_ids[left, None] != ball_ids[right]) | (
        ball_ids[right] == NO_BALL
    )
    if table_id != _CORE_TABLE:
        is_candidate &= index.near(codes[left], codes[right]) & ~(
            is_core[left, None] & is_core[right]
        )
    rows, columns = np.divmod(
        np.flatnonzero(np.triu(is_candidate, 1) if low == high else is_candidate),
        max(len(right), 1),
    )
    left, right = left[rows], right[columns]
    if table_id == _CORE_TABLE:
        return left, right
    is_first_match = index.first_met(codes[left] ^ codes[right], table_id)
    return left[is_first_match], right[is_first_match]


def _filter_candidate_rows(tile: pa.Table, index: HammingIndex) -> pa.Table:
    return tile.filter(
        np.bincount(
            np.concatenate(_find_candidate_pairs(tile, index)), minlength=len(tile)
        )
        > 0
    )


def _rerank(tile: pa.Table, index: HammingIndex, threshold: float) -> pa.Table:
    """Verify candidates by cosine similarity and return each linked node's component root and link count in the tile."""
    left, right = _find_candidate_pairs(tile, index)
    unit_vectors = normalise_vectors(tile["vector"].combine_chunks())
    is_match = (unit_vectors @ unit_vectors.T)[left, right] >= threshold
    left, right = left[is_match], right[is_match]
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copy_counts[right], len(tile)) + np.bincount(
        right, copy_counts[left], len(tile)
    )
    roots = nodes[label_components(len(tile), left, right)]
    return pa.table(
        {"source": nodes, "target": roots, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)


def _build_edges(nodes: DataFrame, index: HammingIndex, threshold: float) -> DataFrame:
    """Build a reduced edge list with the same connected components as the full similarity graph.

    Summing ``links`` per ``source`` gives that node's number of links to other nodes.
    """
    tiles = _split_buckets_into_tiles(_assign_buckets(nodes, index))
    candidates = tiles.groupBy(*_TILE_KEYS).applyInArrow(
        lambda tile: _filter_candidate_rows(tile, index), tiles.schema.toNullable()
    )
    candidate_tiles = join_on(
        candidates, nodes.select("node", "copies", "vector"), ["node"]
    ).groupBy(*_TILE_KEYS)
    verified_edges = candidate_tiles.applyInArrow(
        lambda tile: _rerank(tile, index, threshold), _EDGE_SCHEMA
    )
    ball_members = nodes.filter(F.col("ball") != NO_BALL).select(
        "ball", "node", "copies"
    )
    ball_stats = ball_members.groupBy("ball").agg(
        F.min("node").alias("target"), F.sum("copies").alias("weight")
    )
    return verified_edges.union(
        ball_members.join(F.broadcast(ball_stats), "ball").select(
            "node", "target", F.expr("weight - copies")
        )
    )


def _components_by_digest(
    nodes: DataFrame, links: DataFrame, components: DataFrame
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``digest``."""
    degrees = links.groupBy(F.col("source").alias("node")).agg(
        F.sum("links").alias("links")
    )
    nodes_with_degrees = nodes.select("node", "digest", "id", "copies").join(
        degrees, "node", "left"
    )
    labelled_nodes = nodes_with_degrees.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    component_ids = labelled_nodes.groupBy("component").agg(
        F.min("id").alias("component_id")
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return join_on(labelled_nodes, component_ids, ["component"]).select(
        "digest", n_links.alias("n_links"), "component_id"
    )


def embedding_components(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = 0.98,
    sample_rows: int = 8_000,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns each row's id, ``n_links``, ``component_id`` (the smallest id in its component) and ``kept`` (whether the
    row has that id).

    Two vectors are linked only if their cosine similarity is at least ``threshold``. The tables are sized to reach
    ``recall`` for pairs exactly at the threshold, with higher recall for more similar pairs. The quantiser is fitted
    and the tables are tuned on at most ``sample_rows`` distinct vectors, but all vectors are indexed.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, have no links. Vectors of
    different lengths are never linked. Rows with duplicate or null ids still count as separate vectors, but a row
    with a null id is never kept. Other columns are ignored. Empty input produces an empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    digest = F.when(
        _is_valid_vector(F.col(vector_column)),
        F.struct(F.xxhash64(vector_column), F.xxhash64(F.lit(1), vector_column)),
    )
    hashed_vectors = embeddings.select(
        F.col(id_column).alias("id"),
        F.col(vector_column).alias("vector"),
        digest.alias("digest"),
    )
    aggregations = [
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("vector").alias("vector"),
    ]
    with scratch_tables(embeddings.sparkSession) as materialise:
        distinct_vectors = materialise(
            hashed_vectors.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(*aggregations)
        )
        sample = normalise_vectors(
            draw_rows(distinct_vectors.select("vector"), "vector", sample_rows)
            .toArrow()[0]
            .combine_chunks()
        )
        balls = Balls.find(sample, threshold)
        quantiser = Quantiser.fit(
            np.vstack([sample[balls.assign(sample) == NO_BALL], balls.centres])
        )
        core, index = plan_search(
            sample, distinct_vectors.count(), quantiser, balls, threshold, recall
        )

        encode = partial(_encode, quantiser=quantiser, balls=balls, core=core)
        encoded_vectors = with_kernel_columns(
            distinct_vectors,
            [F.col("vector")],
            encode,
            "code array<long>, ball long, central boolean",
        )
        nodes = materialise(
            encoded_vectors.withColumns(
                {
                    "node": F.monotonically_increasing_id(),
                    "dimensions": F.size("vector"),
                }
            )
        )
        links = materialise(_build_edges(nodes, index, threshold))
        components = _components_by_digest(
            nodes, links, connected_components(links, materialise)
        )
        result = join_on(
            hashed_vectors.drop("vector"), components, ["digest"], "left"
        ).select(
            "id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
            F.coalesce(
                F.col("id") == F.coalesce("component_id", "id"), F.lit(False)
            ).alias("kept"),
        )
        return checkpoint_as_table(result).withColumnRenamed("id", id_column)
