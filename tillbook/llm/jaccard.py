"""An exact Jaccard self-join over word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

Similar sets are partitioned into groups of bounded size, each stored with the union of its members' shingles. A set's
overlap with the union is an upper bound on its overlap with any member, so it is compared with the members only if
that bound meets the threshold. Candidate group pairs come from prefix filtering on the matrix's sparsest columns: two
matching sets must share a shingle that is among the rarest few of both.

Only connected components are returned. Each group therefore emits a spanning forest instead of all matching pairs,
and large clusters of near-duplicates are connected up front in linear time, then never compared with themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.arrays import label_components
from tillbook.llm.kernels import flatten_bytes
from tillbook.llm.shingles import rank_shingles
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import join_on, lookup_join, broadcast_if_small, union_all
from tillbook.storage.workspace import Store, checkpoint_as_table, scratch_tables

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Maximum average shingles per group. Each set counts as at least _LEAST_VOLUME shingles, which bounds the member count.
GROUP_VOLUME, _LEAST_VOLUME = 1 << 15, 1 << 7
# Minimum number of connected sets in a large cluster.
CROWD_SIZE = 64


def _blocking_key(seed: int) -> Column:
    """Build a key that similar sets tend to share from the minimum and maximum hash of a set's shingles.

    The rarest 10% of shingles are excluded, because that is where a near-duplicate's edits appear.
    """
    common_shingles = F.expr(
        "slice(shingles, INT(size(shingles) / 10) + 1, size(shingles))"
    )
    hashes = F.transform(
        common_shingles, lambda shingle: F.xxhash64(shingle, F.lit(seed))
    )
    return F.xxhash64(F.array_min(hashes), F.array_max(hashes))


def _group_by_blocking_key(sets: DataFrame, how: str) -> DataFrame:
    """Group sets by the blocking key ``family``, salting oversized keys. An inner join keeps only the salted keys."""
    volume = F.sum(F.greatest(F.size("shingles"), F.lit(_LEAST_VOLUME)))
    skewed_keys = (
        sets.groupBy("family")
        .agg(F.ceil(volume / GROUP_VOLUME).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("digest", "family"), F.coalesce("parts", F.lit(1)))
    salted = lookup_join(sets, skewed_keys, ["family"], how).withColumn(
        "group", F.xxhash64("family", salt)
    )
    unit = (
        F.when(F.col("connected"), F.col("family"))
        .otherwise(F.col("group"))
        .alias("unit")
    )
    return salted.groupBy("group", unit).agg(
        F.collect_list(F.struct("id", "size", "shingles")).alias("members")
    )


def _with_shingle_union(groups: DataFrame) -> DataFrame:
    return groups.withColumn(
        "union", F.sort_array(F.array_distinct(F.flatten(F.col("members")["shingles"])))
    )


@dataclass(frozen=True)
class _Group:
    """A group's members in columnar form: ids, sizes, flattened shingles and each shingle's member index."""

    ids: pa.Array
    sizes: np.ndarray
    shingles: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, members: pa.ListScalar) -> "_Group":
        ids, sizes, shingles = members.values.flatten()
        owners = np.repeat(np.arange(len(ids)), np.diff(flatten_bytes(shingles)))
        return cls(ids, sizes.to_numpy(), shingles.flatten().to_numpy(), owners)

    def incidence(self, union: np.ndarray) -> np.ndarray:
        """Return a boolean incidence matrix with one row per member and one column per shingle in ``union``."""
        columns = np.searchsorted(union, self.shingles)
        in_union = union.take(columns, mode="clip") == self.shingles
        matrix = np.zeros((len(self.ids), len(union)), bool)
        matrix[self.owners[in_union], columns[in_union]] = True
        return matrix


def _open(
    queries: _Group, group: _Group, union: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and member indices of matching pairs, first pruning queries by their overlap with the union."""

    def meets_threshold(overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (
            overlap * threshold.denominator
            >= (size_sums - overlap) * threshold.numerator
        )

    query_matrix = queries.incidence(union)
    max_overlap = np.minimum(query_matrix.sum(axis=1), group.sizes.max())
    candidates = np.flatnonzero(
        meets_threshold(
            max_overlap, queries.sizes + np.maximum(group.sizes.min(), max_overlap)
        )
    )
    if not len(candidates):
        return candidates, candidates
    exact_dtype = np.float32 if len(union) < 1 << 24 else np.float64
    member_matrix = query_matrix if group is queries else group.incidence(union)
    overlaps = (
        query_matrix[candidates].astype(exact_dtype)
        @ member_matrix.astype(exact_dtype).T
    ).astype(np.int64)
    rows, member_indices = np.nonzero(
        meets_threshold(overlaps, queries.sizes[candidates, None] + group.sizes)
    )
    return candidates[rows], member_indices


def _find_spanning_edges(comparisons: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a spanning forest of the matches in each row of ``queries``, ``members`` and ``union``.

    If ``queries`` is null, the members are compared with each other.
    """
    id_type = comparisons.schema["members"].dataType.elementType["id"].dataType
    schema = StructType().add("source", id_type).add("target", id_type)

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = []
            for query_sets, members, union in zip(*batch.columns, strict=True):
                group = _Group.of(members)
                queries = _Group.of(query_sets) if query_sets.is_valid else group
                left, right = _open(queries, group, union.values.to_numpy(), threshold)
                ids = pa.concat_arrays([group.ids, queries.ids])
                roots = label_components(
                    len(ids), left + query_sets.is_valid * len(group.ids), right
                )
                leaves = np.flatnonzero(roots != np.arange(len(ids)))
                forests.append(
                    pa.record_batch(
                        [ids.take(leaves), ids.take(roots[leaves])], schema.names
                    )
                )
            yield pa.concat_batches(forests)

    return comparisons.select("queries", "members", "union").mapInArrow(
        emit_edges, schema
    )


def _within_group_comparisons(groups: DataFrame) -> DataFrame:
    null_queries = F.lit(None).cast(groups.schema["members"].dataType)
    return groups.filter(F.size("members") > 1).select(
        null_queries.alias("queries"), "members", "union"
    )


def _outer_meetings(groups: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Return one comparison per pair of groups that differ in ``unit`` and pass the size and prefix filters."""

    def get_prefix(member: Column) -> Column:
        min_overlap = F.ceil(
            (member["size"] * threshold.numerator).cast("decimal(20)")
            / threshold.denominator
        )
        return F.slice(
            member["shingles"],
            1,
            (F.size(member["shingles"]) - min_overlap + 1).cast("int"),
        )

    min_size = F.array_min("members.size").alias("low")
    max_size = F.array_max("members.size").alias("high")
    shingle = F.explode(F.array_distinct(F.flatten(F.transform("members", get_prefix))))
    prefixes = store(
        groups.select("group", "unit", "members", min_size, max_size)
        .withColumn("shingle", shingle)
        .drop("members")
    )
    target_prefixes = prefixes.toDF(
        "host", "host_unit", "host_low", "host_high", "shingle"
    )
    # Join on units first so that groups from the same cluster are never paired, even in intermediate results.
    unit_matches = join_on(
        prefixes, target_prefixes.select("shingle", "host_unit").distinct(), ["shingle"]
    ).filter("unit < host_unit")
    smaller = F.least("high", "host_high")
    larger = F.greatest("low", "host_low")
    size_filter = smaller * threshold.denominator >= larger * threshold.numerator
    pairs = store(
        join_on(unit_matches, target_prefixes, ["shingle", "host_unit"])
        .filter(size_filter)
        .select("group", "host")
        .distinct()
    )
    query_groups = lookup_join(
        groups, pairs.select("group").distinct(), ["group"], "semi"
    )
    target_groups = lookup_join(
        groups.withColumnRenamed("group", "host"),
        pairs.select("host").distinct(),
        ["host"],
        "semi",
    )
    pairs_with_queries = join_on(
        pairs,
        query_groups.select("group", F.col("members").alias("queries")),
        ["group"],
    )
    return join_on(pairs_with_queries, target_groups, ["host"]).select(
        "queries", "members", "union"
    )


def _find_large_clusters(
    sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return the ``id`` and cluster id (``crowd``) of each set found to belong to a large cluster.

    Sets with oversized blocking keys are grouped twice, using different hashes, and compared only within each group.
    """
    exploded = sets.withColumn("family", F.explode(F.array("family", "second_family")))
    groups = _with_shingle_union(
        _group_by_blocking_key(exploded.withColumn("connected", F.lit(False)), "inner")
    )
    members = connected_components(
        _find_spanning_edges(_within_group_comparisons(groups), threshold), store
    ).toDF("id", "crowd")
    clusters = (
        members.groupBy("crowd")
        .count()
        .filter(F.col("count") + 1 >= CROWD_SIZE)
        .select("crowd")
    )
    return store(
        union_all(
            [
                join_on(members, clusters, ["crowd"]),
                clusters.withColumn("id", F.col("crowd")),
            ]
        )
    )


def _build_set_edges(sets: DataFrame, threshold: Fraction, store: Store) -> DataFrame:
    """Build edges between distinct sets that yield the same connected components as the full similarity graph."""
    clusters = _find_large_clusters(sets, threshold, store)
    in_cluster = F.col("crowd").isNotNull()
    blocking_key = F.when(in_cluster, F.xxhash64("crowd")).otherwise(F.col("family"))
    rekeyed = lookup_join(sets, clusters, ["id"], "left").withColumns(
        {"connected": in_cluster, "family": blocking_key}
    )
    groups = store(_with_shingle_union(_group_by_blocking_key(rekeyed, "left")))
    comparisons = _within_group_comparisons(groups).union(
        _outer_meetings(groups, threshold, store)
    )
    return _find_spanning_edges(comparisons, threshold).union(
        clusters.select("id", "crowd")
    )


def jaccard_components(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Two documents match when the Jaccard similarity of their sets of ``words``-word shingles is greater than or equal
    to the threshold. Shingles are compared by 64-bit hash. A text with fewer words is a single shingle, and long texts
    are not truncated. A text that is null or has no words matches nothing.

    Every input row produces an output row. Rows with the same id share a component. A row with a null id matches
    nothing and has no component. Other columns are not read. Empty input produces empty output.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must be above 0 and at most 1."
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    with scratch_tables(documents.sparkSession) as store:
        ranked = rank_shingles(texts, words, min_similarity, store)
        candidates = ranked.filter("linkable")
        distinct_sets = candidates.groupBy("digest", "size").agg(
            F.min("id").alias("id"), F.max("shingles").alias("shingles")
        )
        sets = store(
            distinct_sets.filter("id IS NOT NULL").withColumns(
                {"family": _blocking_key(0), "second_family": _blocking_key(1)}
            )
        )
        canonical_ids = sets.select("digest", F.col("id").alias("target"))
        duplicates = join_on(
            candidates.select("digest", "id"), canonical_ids, ["digest"]
        ).filter("id != target")
        edges = _build_set_edges(sets, min_similarity, store).union(
            duplicates.select("id", "target")
        )
        components = connected_components(edges, store).toDF("id", "component")
        assignments = join_on(ranked.select("id", "size"), components, ["id"], "left")
        result = assignments.select(
            "id", "size", F.coalesce("component", "id").alias("component")
        )
        return checkpoint_as_table(result).toDF(id_column, "n_shingles", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the minimum id in each component from ``jaccard_components``, preserving all columns.

    Documents with no words or a null id match nothing and are kept. Rows with the same id and text are deduplicated.
    The texts are not shuffled as long as the ids to drop are small enough to broadcast.
    """
    components = jaccard_components(documents, words, threshold, id_column, text).toDF(
        "id", "size", "component"
    )
    ids_to_drop = (
        components.filter("id != component")
        .select(F.col("id").alias(id_column))
        .distinct()
    )
    canonical_docs = lookup_join(documents, ids_to_drop, [id_column], "anti")
    duplicate_ids = broadcast_if_small(
        components.groupBy("id")
        .count()
        .filter("count > 1")
        .select(F.col("id").alias(id_column))
    )
    if duplicate_ids.isEmpty():
        return canonical_docs
    deduplicated = join_on(
        canonical_docs, duplicate_ids, [id_column], "semi"
    ).dropDuplicates([id_column, text])
    return join_on(canonical_docs, duplicate_ids, [id_column], "anti").union(
        deduplicated
    )
