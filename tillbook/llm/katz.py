"""Distributed training and scoring of an n-gram language model with Katz backoff (Katz, 1987).

All n-grams are counted, with no pruning. Good-Turing discounting is applied to small counts, and each context's freed
probability mass is redistributed to its unseen words in proportion to their probability at the next lower order:

    P(w | h) = discounted(count(h w)) / total(h)  if h w was seen
             = backoff(h) * P(w | shorter h)      otherwise

``backoff(h)`` normalizes each context's probabilities to sum to one. The mass freed from unigrams is the unknown-word
probability. Each text is left-padded and terminated with an end token.

Only unigrams and highest-order n-grams are counted directly. Each shard derives the intermediate orders and its backoff
weights from its own n-grams. Separate tables store the weights of unigrams and of contexts split across shards.
"""

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.arrays import apply_in_slices, segment_sums, stable_argsort
from tillbook.llm.kernels import ship_library
from tillbook.llm.ngrams import (
    HALVES,
    Heavy,
    PivotPartitioner,
    TokenBlock,
    count_words,
    distinct_words,
    find_rows,
    group_hashes,
    group_rows,
    half_of,
    hash_grams,
    word_sort_keys,
)
from tillbook.llm.parcels import (
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    ShardPartitioner,
    locate_responses,
    build_messages,
    decode_message_keys,
    read_responses,
    respond_from_tables,
    build_responses,
    build_single_message,
    sum_by_key,
    table_to_messages,
    decode_varints,
)
from tillbook.llm.word_blocks import (
    PADDING,
    Block,
    WordBlocks,
    frequent_words,
    estimate_shard_count,
    store_word_blocks,
)
from tillbook.operators.joins import join_on, union_all
from tillbook.storage.paths import StoragePath, escape_glob
from tillbook.storage.workspace import (
    Store,
    checkpoint_as_table,
    resolve_output_folder,
    scratch_tables,
    write_table,
)

# Katz's cutoff: counts above it are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Additive smoothing constant for the baseline, applied to every word including the unknown word.
BASELINE_PSEUDOCOUNT = 0.1

# Maximum number of heavy hitters per n-gram width. They affect partitioning only, never results.
_BROADCAST_ROWS = 300_000
_SPLITS_PER_SHARD = 5
_SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_CONTEXT_SUM_COLUMNS = ["total", "freed", "shorter_kept"]

# On a large corpus the biggest stages run in passes, each of which frees its shuffle files before the next begins.
_GRAMS_PER_PASS = 4_000_000
_MAX_PASSES = 5

# Maps a column name to a predicate that selects the rows of one pass.
_PassFilter = Callable[[str], Column]


def _build_pass_filters(grams: int) -> list[_PassFilter]:
    pass_count = min(grams // _GRAMS_PER_PASS + 1, _MAX_PASSES)
    return [
        lambda column, index=index: F.pmod(F.xxhash64(column), F.lit(pass_count))
        == index
        for index in range(pass_count)
    ]


@dataclass(frozen=True)
class KatzModel:
    """Metadata for a trained model. Its tables are stored in ``folder``, hash-partitioned across files.

    ``freed[n - 1][c]`` is the discount subtracted from an n-gram with count c; the last entry, zero, covers all higher counts.
    """

    folder: str
    freed: list[list[float]]
    tokens: int
    vocabulary: int
    word_total: int
    unknown_probability: float
    shards_per_half: int

    @property
    def order(self) -> int:
        return len(self.freed)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        return cls(
            **json.loads(StoragePath(spark, f"{folder}/model.json").read_text())
            | {"folder": folder}
        )

    def table(self, spark: SparkSession, order: int) -> DataFrame:
        """Read the table for an order. Order 1 and the highest order have a ``count`` for every n-gram.

        Below the highest order, ``total`` and ``backoff`` cover every unigram and each context with a heavy-hitter pivot.
        """
        stored = self._stored(spark, order)
        if order < self.order or order == 1:
            return stored
        ship_library(spark)
        return stored.mapInArrow(
            _unpack_shards,
            ", ".join(f"{name} long" for name in [*_word_columns(order), "count"]),
        )

    def _stored(self, spark: SparkSession, order: int) -> DataFrame:
        return spark.read.parquet(
            escape_glob(f"{self.folder}/order={order}"), recursiveFileLookup=True
        )


def good_turing_freed(frequencies: Mapping[int, int]) -> list[float]:
    """Compute the Good-Turing discount to subtract from each count, given the counts of counts.

    The cutoff is lowered until all discount ratios are strictly between 0 and 1. If the corpus is too small or too
    repetitive for any cutoff, small counts fall back to an absolute discount of 0.5.
    """
    counts_of_counts = np.array(
        [frequencies.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)], float
    )
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if (
            counts_of_counts[counts].all()
            and (
                correction := (cutoff + 1)
                * counts_of_counts[cutoff + 1]
                / counts_of_counts[1]
            )
            < 1
        ):
            ratios = (
                (counts + 1)
                * counts_of_counts[counts + 1]
                / (counts * counts_of_counts[counts])
                - correction
            ) / (1 - correction)
            if ((ratios > 0) & (ratios < 1)).all():
                return np.pad(
                    counts * (1 - ratios), (1, MAX_DISCOUNTED_COUNT + 1 - cutoff)
                ).tolist()
    return [0.0, *[0.5] * MAX_DISCOUNTED_COUNT, 0.0]


def _word_columns(width: int) -> list[str]:
    return [f"word_{position}" for position in range(1, width + 1)]


def _heavy_hitter_threshold(tokens: int, shards: int) -> int:
    """Return the count above which an n-gram is a heavy hitter, floored so that heavy hitters never affect discounts."""
    return max(
        tokens // min(shards * _SPLITS_PER_SHARD, _BROADCAST_ROWS),
        MAX_DISCOUNTED_COUNT + 1,
    )


def _decode_shard(
    shard: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Decode a shard's n-grams and their suffix counts, keyed by width from 2. The longest suffix is the full n-gram."""
    grams = decode_message_keys(shard)
    return grams, dict(
        enumerate(
            decode_varints(shard["values"]).reshape(len(grams), -1).T.copy(), start=2
        )
    )


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _unpack_shards(shards: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for grams, suffix_counts in map(_decode_shard, _iter_single_row_batches(shards)):
        yield pa.record_batch(
            [*grams.T, suffix_counts[grams.shape[1]]],
            [*_word_columns(grams.shape[1]), "count"],
        )


def _build_count_messages(
    block: Block,
    width: int,
    address: ShardPartitioner | PivotPartitioner,
    among: Heavy | None = None,
) -> list[pa.RecordBatch]:
    """Emit a block's n-gram counts. With ``among``, keep only n-grams whose prefix and suffix are both heavy hitters."""
    tokens = TokenBlock(block, width)
    end_positions = tokens.places
    if among:
        for offset in range(2):
            end_positions = (
                tokens.among(among, width - 1, end_positions - offset) + offset
            )
    grams, counts = tokens.counted(width, end_positions)
    return [build_messages(address, block.number, grams, counts[:, None])]


def _find_heavy_hitters(
    blocks: WordBlocks, words: DataFrame, order: int, address: ShardPartitioner
) -> Heavy:
    threshold = _heavy_hitter_threshold(blocks.size, address.shard_count)
    (text_count,) = blocks.table.agg(F.sum(F.size("lengths"))).first()
    # Padding is not in the vocabulary, but it is the pivot at the start of every text.
    padding = np.column_stack(
        [hash_grams(np.array([[PADDING]])).view(np.int64), [text_count or 0]]
    )
    heavy = Heavy(padding[padding[:, 1] > threshold])
    for width in range(1, order):
        count_candidates = partial(
            _build_count_messages, width=width, address=address, among=heavy
        )
        ngram_counts = (
            words
            if width == 1
            else sum_by_key(blocks.send(count_candidates), _word_columns(width))
        )
        heavy_rows = np.column_stack(
            [
                column.to_numpy()
                for column in ngram_counts.filter(F.col("count") > threshold).toArrow()
            ]
        )
        entries = np.column_stack(
            [hash_grams(heavy_rows[:, :-1]).view(np.int64), heavy_rows[:, -1]]
        )
        heavy = Heavy(np.concatenate([heavy.entries, entries]))
    return heavy


def _count_suffixes(
    grams: np.ndarray, counts: np.ndarray, width: int, heavy: Heavy
) -> np.ndarray:
    """Return the corpus-wide count of the ``width``-word suffix of each n-gram in a shard."""
    hashes = hash_grams(grams[:, -width:])
    first_rows, suffix_ids = group_hashes(hashes)
    return np.maximum(
        np.bincount(suffix_ids, counts).astype(np.int64),
        heavy.counts(hashes[first_rows]),
    )[suffix_ids]


def _merge_shard_counts(messages: pa.Table, heavy: Heavy) -> pa.Table:
    """Merge a shard's partial counts into one message, with a histogram of small counts for each width from 2."""
    grams, counts = decode_message_keys(messages), decode_varints(messages["values"])
    first_rows, group_ids = group_rows(grams)
    sort_order = stable_argsort(word_sort_keys(grams[first_rows, 0]))
    grams, counts = (
        grams.take(first_rows[sort_order], axis=0),
        np.bincount(group_ids, counts).astype(np.int64)[sort_order],
    )
    suffix_counts = [
        *(
            _count_suffixes(grams, counts, width, heavy)
            for width in range(2, grams.shape[1])
        ),
        counts,
    ]
    bins = np.arange(1, MAX_DISCOUNTED_COUNT + 2)
    occurrences = [
        np.bincount(np.minimum(column, bins[-1] + 1), counts, bins[-1] + 1)[bins]
        for column in suffix_counts
    ]
    merged = build_single_message(
        messages["shard"][0].as_py(), grams, np.column_stack(suffix_counts)
    )
    return pa.table(merged).append_column(
        "frequencies", pa.array([np.ravel(occurrences // bins).astype(np.int64)])
    )


def _count_highest_order_ngrams(
    blocks: WordBlocks, order: int, address: PivotPartitioner
) -> DataFrame:
    """Count the highest-order n-grams, returning one row per shard with the shard number in ``block``."""
    by_shard = blocks.send(
        partial(_build_count_messages, width=order, address=address)
    ).groupBy("shard")
    return by_shard.applyInArrow(
        lambda messages: _merge_shard_counts(messages, address.heavy),
        f"{MESSAGE_SCHEMA}, frequencies array<long>",
    )


def _collect_counts_of_counts(shards: DataFrame, order: int) -> list[Counter]:
    """Collect the number of n-grams with each small count, for each width from 2."""
    counts_of_counts = [Counter() for _ in range(1, order)]
    for position, frequency in (
        shards.select(F.posexplode("frequencies")).groupBy("pos").sum("col").collect()
    ):
        level, count = divmod(position, MAX_DISCOUNTED_COUNT + 1)
        counts_of_counts[level][count + 1] = frequency
    return counts_of_counts


def _compute_context_sums(
    model: KatzModel, width: int, grams: np.ndarray, counts: np.ndarray, tails: dict
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Aggregate a shard's suffixes of this width by context, given the suffix counts by width in ``tails``.

    Returns a representative row per context, each row's context id and the partial sums for ``_CONTEXT_SUM_COLUMNS``.
    Each n-gram is weighted by its fraction of the suffix count, so a suffix contributes to its context exactly once,
    regardless of how many n-grams and shards contain it.
    """
    first_rows, context_ids = group_rows(grams[:, -width:-1])
    fractions = counts / tails[width]
    discounts, lower_order_discounts = (
        np.take(model.freed[n - 1], tails[n], mode="clip") for n in (width, width - 1)
    )
    terms = (
        counts,
        fractions * discounts,
        fractions * (tails[width - 1] - lower_order_discounts),
    )
    return first_rows, context_ids, [np.bincount(context_ids, term) for term in terms]


def _compute_shared_context_sums(
    model: KatzModel, shards: DataFrame, words: DataFrame, heavy: Heavy, store: Store
) -> DataFrame:
    """Compute per-shard partial sums for the contexts in the backoff tables. Word columns past ``width`` are zero."""
    partitioner = ShardPartitioner(0, model.shards_per_half)
    context_columns = _word_columns(model.order - 1)

    def request_unigram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_single_row_batches(batches):
            last_words, _ = count_words(decode_message_keys(shard)[:, -1])
            yield build_messages(
                partitioner, shard["block"][0].as_py(), last_words, last_words[:, :0]
            )

    def aggregate_shard(shard: pa.Table, replies: pa.Table) -> pa.Table:
        grams, suffix_counts = _decode_shard(shard)
        last_words, word_indices = distinct_words(grams[:, -1])
        counts, suffix_counts[1], partial_sums = (
            suffix_counts[model.order],
            read_responses(replies, partitioner, last_words)[:, 0][word_indices],
            [],
        )
        for width in range(2, model.order + 1):
            first_rows, context_ids, sums = _compute_context_sums(
                model, width, grams, counts, suffix_counts
            )
            keys = np.pad(
                grams[first_rows, -width:-1], ((0, 0), (0, model.order - width))
            )
            partial_sums.append(
                pa.table(
                    [np.full(len(keys), width - 1), *keys.T, *sums],
                    ["width", *context_columns, *_CONTEXT_SUM_COLUMNS],
                )
            )
            heavy_rows = np.flatnonzero(
                heavy.holds(grams[first_rows, -2:-1])[context_ids]
            )
            if not len(heavy_rows):
                break
            grams = grams.take(heavy_rows, axis=0)
            counts = counts[heavy_rows]
            suffix_counts = {
                n: suffix_counts[n][heavy_rows] for n in range(width, model.order + 1)
            }
        return pa.concat_tables(partial_sums)

    responses = store(
        respond_from_tables(
            shards.mapInArrow(request_unigram_counts, MESSAGE_SCHEMA),
            table_to_messages(words, 1, partitioner),
            [1],
        )
    )
    fields = [
        *(f"{name} long" for name in ["width", *context_columns]),
        *(f"{name} double" for name in _CONTEXT_SUM_COLUMNS),
    ]
    return store(
        shards.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(aggregate_shard, ", ".join(fields))
    )


def _compute_backoff_weights(
    partial_sums: DataFrame, width: int, totals: DataFrame | int, share: _PassFilter
) -> DataFrame:
    """Compute ``total`` and ``backoff`` for contexts of this width, given the next lower order's ``totals``.

    A context with no discounted counts would give every unseen word zero probability, so one pseudocount is added to
    its total and reserved for backoff.

    The pass filter ``share`` uses the context's last word, which lower orders also have, to prune both sides of the join.
    """
    context_columns = _word_columns(width)
    in_pass = share(context_columns[-1])
    freed_mass = F.sum("freed")
    sums = (
        partial_sums.filter((F.col("width") == width) & in_pass)
        .groupBy(*context_columns)
        .agg(
            (F.sum("total").cast("long") + (freed_mass == 0).cast("long")).alias(
                "total"
            ),
            F.when(freed_mass == 0, 1.0).otherwise(freed_mass).alias("freed"),
            F.sum("shorter_kept").alias("shorter_kept"),
        )
    )
    if isinstance(totals, int):
        sums = sums.withColumn("shorter_total", F.lit(totals))
    else:
        lower_order_totals = totals.drop("count", "backoff").toDF(
            *context_columns[1:], "shorter_total"
        )
        sums = join_on(sums, lower_order_totals.filter(in_pass), context_columns[1:])
    unseen_mass = (F.col("shorter_total") - F.col("shorter_kept")) / F.col(
        "shorter_total"
    )
    return sums.select(
        *context_columns,
        "total",
        (F.col("freed") / F.col("total") / unseen_mass).alias("backoff"),
    )


def _write_backoff_tables(
    model: KatzModel, partial_sums: DataFrame, words: DataFrame
) -> None:
    """Write the tables below the highest order. A word never seen as a context has zero total and backoff weight."""
    totals = model.word_total
    threshold = _heavy_hitter_threshold(model.tokens, model.shards_per_half)
    for width in range(1, model.order):
        pass_tables = []
        for pass_index, pass_filter in enumerate(
            _build_pass_filters(model.tokens if width > 1 else model.vocabulary)
        ):
            weights = _compute_backoff_weights(partial_sums, width, totals, pass_filter)
            if width == 1:
                weights = (
                    words.filter(pass_filter("word_1"))
                    .join(weights, "word_1", "full")
                    .fillna(0)
                )
            pass_tables.append(
                write_table(weights, f"{model.folder}/order={width}/pass-{pass_index}")
            )
        # Longer contexts in the backoff tables always end in a heavy-hitter pivot.
        totals = union_all(pass_tables).filter(
            F.col("total") > (threshold if width == 1 else 0)
        )


def train_katz(
    documents: DataFrame,
    order: int = 2,
    text: str = "text",
    destination: str | None = None,
) -> KatzModel:
    """Count all n-grams up to ``order`` and write the model to ``destination``, which must be a new folder.

    Without a destination, the model is deleted when the application exits.

    A null or empty text contributes only an end token, and rows are not deduplicated. Empty input produces a model
    that treats every token as the unknown word, with probability one.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = documents.sparkSession
    folder = resolve_output_folder(spark, destination, "katz")
    texts = documents.select(F.lit(0).alias("id"), F.col(text).alias("text"))
    top_words = frequent_words(texts, "text")
    StoragePath(spark, f"{folder}/frequent_words").create(
        top_words.astype("<u8").tobytes()
    )
    if not destination:
        StoragePath(spark, folder).remove_at_exit()
    write_highest_order = partial(write_table, folder=f"{folder}/order={order}")
    with scratch_tables(spark) as store:
        with scratch_tables(spark) as counting_store:
            blocks = store_word_blocks(texts, "id", "text", top_words, counting_store)
            shard_count = estimate_shard_count(blocks.size)
            word_partitioner = ShardPartitioner(0, shard_count)
            unigram_counts = sum_by_key(
                blocks.send(
                    partial(_build_count_messages, width=1, address=word_partitioner)
                ),
                _word_columns(1),
            )
            words = (
                store(unigram_counts)
                if order > 1
                else write_highest_order(unigram_counts)
            )
            counts_of_counts = [
                Counter(
                    dict(
                        words.groupBy(F.least("count", F.lit(MAX_DISCOUNTED_COUNT + 2)))
                        .count()
                        .collect()
                    )
                )
            ]
            heavy = _find_heavy_hitters(blocks, words, order, word_partitioner)
            if order > 1:
                pivot_partitioner = PivotPartitioner(
                    0,
                    shard_count,
                    _heavy_hitter_threshold(blocks.size, shard_count),
                    heavy,
                )
                shards = write_highest_order(
                    _count_highest_order_ngrams(blocks, order, pivot_partitioner)
                )
                counts_of_counts += _collect_counts_of_counts(shards, order)

        discounts = list(map(good_turing_freed, counts_of_counts))
        vocabulary_size = counts_of_counts[0].total()
        freed_mass = sum(
            discount * counts_of_counts[0][count]
            for count, discount in enumerate(discounts[0])
        )
        total = blocks.size + (freed_mass == 0)
        model = KatzModel(
            folder,
            discounts,
            blocks.size,
            vocabulary_size,
            total,
            (freed_mass or 1) / total,
            shard_count,
        )
        if order > 1:
            _write_backoff_tables(
                model,
                _compute_shared_context_sums(model, shards, words, heavy, store),
                words,
            )

    StoragePath(spark, f"{folder}/heavy").create(heavy.entries.astype("<i8").tobytes())
    StoragePath(spark, f"{folder}/model.json").create_text(json.dumps(asdict(model)))
    return model


class _NgramLookup(NamedTuple):
    """A lookup on one topic: each block requests the n-grams of this width ending at the positions ``ends`` selects."""

    address: ShardPartitioner | PivotPartitioner
    width: int
    ends: Callable[[TokenBlock], np.ndarray]

    def questions(self, block: Block, order: int) -> Iterator[pa.RecordBatch]:
        tokens = TokenBlock(block, order)
        grams, _ = tokens.counted(self.width, self.ends(tokens))
        yield build_messages(self.address, block.number, grams, grams[:, :0])


def _make_response_getter(
    lookups: list[_NgramLookup], values: int, tokens: TokenBlock, replies: pa.Table
) -> Callable:
    """Return a function mapping token positions to responses, one row per value. Unrequested positions get zeros."""
    responses = [np.zeros((1, values), np.int64)]
    row_indices = np.zeros(len(tokens.codes), np.int32)
    for lookup in lookups:
        if len(end_positions := lookup.ends(tokens)):
            grams, end_positions, gram_indices = tokens.grams(
                lookup.width, end_positions
            )
            response_values, response_indices = locate_responses(
                replies, lookup.address, grams
            )
            row_indices[end_positions] = (
                response_indices.astype(np.int32) + sum(map(len, responses))
            ).take(gram_indices)
            responses.append(response_values)
    table = np.concatenate(responses)
    return lambda positions: table.take(row_indices.take(positions), axis=0).T


def _all_positions(tokens: TokenBlock) -> np.ndarray:
    return np.arange(len(tokens.codes))


def _heavy_pivot_positions(heavy: Heavy, tokens: TokenBlock) -> np.ndarray:
    return tokens.among(heavy, 1, tokens.places - 1)


def _positions_in_half(half: int, tokens: TokenBlock) -> np.ndarray:
    return tokens.places.compress(
        apply_in_slices(
            lambda positions: half_of(tokens.codes.take(positions - 1)) == half,
            tokens.places,
        )
    )


def _compute_local_weights(
    model: KatzModel, heavy: Heavy, grams: np.ndarray, tails: dict
) -> dict[int, tuple[np.ndarray, ...]]:
    """Return a shard's contexts, per-row context ids, totals and backoff weights, keyed by n-gram width from 3.

    Totals and weights are zero for contexts split across shards.
    """
    # Unigram backoff weights come from their own table, so unigram counts are not needed here.
    compute_sums = partial(
        _compute_context_sums,
        model,
        grams=grams,
        counts=tails[model.order],
        tails={1: 0, **tails},
    )
    first_rows, context_ids, (sums, freed_mass, _) = compute_sums(2)
    is_local = ~heavy.holds(grams[first_rows, -2:-1])[context_ids]
    totals = sums + (freed_mass == 0)
    stats_by_width = {}
    for width in range(3, model.order + 1):
        first_rows, next_context_ids, (sums, freed_mass, lower_order_discounted) = (
            compute_sums(width)
        )
        lower_order_totals = totals[context_ids[first_rows]]
        context_ids = next_context_ids
        totals = sums + (freed_mass == 0)
        unseen_mass = (lower_order_totals - lower_order_discounted) / lower_order_totals
        weights = np.divide(
            (freed_mass + (freed_mass == 0)) / totals,
            unseen_mass,
            out=np.zeros(len(sums)),
            where=is_local[first_rows],
        )
        stats_by_width[width] = (
            grams.take(first_rows, axis=0)[:, -width:-1],
            context_ids,
            totals * is_local[first_rows],
            weights,
        )
    return stats_by_width


def _lookup_ngram_stats(
    model: KatzModel, heavy: Heavy, keys: np.ndarray, shard: pa.Table
) -> np.ndarray:
    """Look up each n-gram's suffix counts from width 2, followed by context totals and backoff weights from width 3.

    Values are zero if a longer suffix matched or a backoff table stores them, so most encode to a single byte.
    """
    order = model.order
    values = np.zeros((3 * order - 5, len(keys)), np.int64)
    pending = np.arange(len(keys))
    if not len(shard):
        return values
    grams, suffix_counts = _decode_shard(shard)
    stats_by_width = _compute_local_weights(model, heavy, grams, suffix_counts)
    total_values = values[order - 1 :: 2]
    weight_values = values[order::2].view(np.float64)
    for width in range(order, 1, -1):
        rows = find_rows(keys[:, -width:], grams[:, -width:])
        matched = np.flatnonzero(rows >= 0)
        unmatched = np.flatnonzero(rows < 0)
        resolved = pending[matched]
        rows = rows[matched]
        pending = pending[unmatched]
        keys = keys.take(unmatched, axis=0)
        values[width - 2][resolved] = suffix_counts[width][rows]
        if width > 2:
            contexts, context_ids, totals, weights = stats_by_width[width]
            total_values[width - 3][resolved] = totals[context_ids[rows]]
            context_rows = find_rows(keys[:, -width:-1], contexts)
            total_values[width - 3][pending] = np.append(totals, 0)[context_rows]
            weight_values[width - 3][pending] = np.append(weights, 0)[context_rows]
    return values


def _build_shard_responses(
    model: KatzModel, heavy: Heavy, requests: pa.Table, shard: pa.Table
) -> pa.Table:
    if not len(requests):
        return requests.select(["topic", "shard", "block", "values"])
    keys = decode_message_keys(requests)
    values = _lookup_ngram_stats(model, heavy, keys, shard)
    # Heavy-hitter suffixes are split across shards, so an unseen n-gram may reach a shard with no rows for its suffix.
    unseen = np.flatnonzero(values[model.order - 2] == 0)
    for width, counts in zip(range(2, model.order), values):
        counts[unseen] = np.maximum(
            counts[unseen], heavy.counts(hash_grams(keys[unseen, -width:]))
        )
    return build_responses(requests, values.T)


def _query_shards(
    requests: DataFrame, model: KatzModel, heavy: Heavy, half: int, replica_count: int
) -> DataFrame:
    """Serve lookups for one half of the pivots, spreading blocks across shard replicas to bound requests per replica."""
    shards = model._stored(requests.sparkSession, model.order).filter(
        F.col("block") % HALVES == half
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.lit(replica_count - 1))).alias("copy")
    replicas = shards.select(
        F.col("block").cast("int").alias("shard"), replica_id, "size", "keys", "values"
    )
    salted_requests = requests.withColumn(
        "copy", F.pmod(F.hash("block"), F.lit(replica_count))
    )
    cogrouped = salted_requests.groupBy("shard", "copy").cogroup(
        replicas.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        lambda messages, shard: _build_shard_responses(model, heavy, messages, shard),
        RESPONSE_SCHEMA,
    )


def _score_block(
    block: Block,
    replies: pa.Table,
    model: KatzModel,
    in_shards: list[_NgramLookup],
    in_tables: list[_NgramLookup],
) -> list[np.ndarray]:
    tokens = TokenBlock(block, model.order)
    order = model.order
    make_getter = partial(_make_response_getter, tokens=tokens, replies=replies)
    get_unigram_stats = make_getter(in_tables[:1], 3 if order > 1 else 1)
    get_ngram_stats = make_getter(in_shards, max(3 * order - 5, 0))
    shared_context_getters = {
        lookup.width + 1: make_getter([lookup], 2) for lookup in in_tables[1:]
    }
    smoothed_total = model.tokens + BASELINE_PSEUDOCOUNT * (model.vocabulary + 1)

    def score_tokens(positions: np.ndarray) -> np.ndarray:
        counts = {1: get_unigram_stats(positions)[0]}
        context_stats = {}
        if order > 1:
            ngram_stats = get_ngram_stats(positions)
            counts |= enumerate(ngram_stats[: order - 1], start=2)
            context_stats[2] = get_unigram_stats(positions - 1)[1:]
            for width, local_stats in zip(
                shared_context_getters,
                ngram_stats[order - 1 :].reshape(-1, 2, len(positions)),
                strict=True,
            ):
                context_stats[width] = local_stats | shared_context_getters[width](
                    positions - 1
                )
        baseline = np.log10((counts[1] + BASELINE_PSEUDOCOUNT) / smoothed_total)
        return np.column_stack(
            [
                counts[1] > 0,
                baseline,
                np.log10(
                    _compute_token_probabilities(model, order, counts, context_stats)
                ),
            ]
        )

    n_known, base_score, score = (
        segment_sums(column, tokens.bounds)
        for column in apply_in_slices(score_tokens, tokens.places).T
    )
    return [block.lengths + 1, n_known.astype(np.int64), base_score, score]


def _compute_token_probabilities(
    model: KatzModel, order: int, counts: dict, context_stats: dict
) -> np.ndarray:
    """Compute each token's probability from its n-gram counts, context totals and backoff weights, keyed by order."""
    discounted_counts = counts[order] - np.take(
        model.freed[order - 1], counts[order], mode="clip"
    )
    is_seen = counts[order] > 0
    if order == 1:
        return np.where(
            is_seen, discounted_counts / model.word_total, model.unknown_probability
        )
    totals, weights = context_stats[order]
    backoff_probs = np.where(
        totals > 0, weights.view(np.float64), 1
    ) * _compute_token_probabilities(model, order - 1, counts, context_stats)
    return np.divide(discounted_counts, totals, out=backoff_probs, where=is_seen)


def score_texts(
    documents: DataFrame,
    model: KatzModel,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known`` and log10 probability as ``score``.

    ``base_score`` is the log10 probability under a unigram baseline with additive smoothing. Each block of documents
    fetches the entries it needs from the partitioned tables, then applies backoff per token.

    A null or empty text is scored as a single end token, and long texts are not truncated. Rows with null or duplicate
    ids each get their own result. Other columns are not read. Empty input produces empty output.
    """
    spark = documents.sparkSession
    top_words = np.frombuffer(
        StoragePath(spark, f"{model.folder}/frequent_words").read(), "<u8"
    )
    heavy = Heavy(
        np.frombuffer(
            StoragePath(spark, f"{model.folder}/heavy").read(), "<i8"
        ).reshape(-1, 2)
    )
    with scratch_tables(spark) as store:
        blocks = store_word_blocks(documents, id_column, text, top_words, store)
        shard_count = estimate_shard_count(max(blocks.size, model.tokens))
        # Materializing a topic's responses frees its shuffle files. Highest-order lookups shuffle the most, so run first.
        shard_lookups = []
        table_lookups = []
        response_tables = []
        for half in range(HALVES if model.order > 1 else 0):
            threshold, replica_count = _heavy_hitter_threshold(
                model.tokens, model.shards_per_half
            ), max(shard_count // model.shards_per_half, 1)
            partitioner = PivotPartitioner(
                model.order + half, model.shards_per_half, threshold, heavy
            )
            shard_lookups.append(
                lookup := _NgramLookup(
                    partitioner, model.order, partial(_positions_in_half, half)
                )
            )
            requests = blocks.send(partial(lookup.questions, order=model.order))
            response_tables.append(
                store(_query_shards(requests, model, heavy, half, replica_count))
            )
        value_widths = [3, *[2] * (model.order - 2)] if model.order > 1 else [1]
        for topic in range(len(value_widths)):
            select_positions = (
                partial(_heavy_pivot_positions, heavy) if topic else _all_positions
            )
            table_lookups.append(
                lookup := _NgramLookup(
                    ShardPartitioner(topic, shard_count), topic + 1, select_positions
                )
            )
            requests = blocks.send(partial(lookup.questions, order=model.order))
            entries = table_to_messages(
                model.table(spark, lookup.width), lookup.width, lookup.address
            )
            response_tables.append(
                store(respond_from_tables(requests, entries, value_widths))
            )
        responses = union_all(response_tables)
        score_block = partial(
            _score_block, model=model, in_shards=shard_lookups, in_tables=table_lookups
        )
        scores = []
        for pass_filter in _build_pass_filters(blocks.size):
            pass_blocks = replace(
                blocks, table=blocks.table.filter(pass_filter("block"))
            )
            scores.append(
                checkpoint_as_table(
                    pass_blocks.receive(
                        responses.filter(pass_filter("block")),
                        score_block,
                        _SCORE_SCHEMA,
                    )
                )
            )
        return union_all(scores)
