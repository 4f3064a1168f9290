"""Build each document's set of word shingles, sorted by ascending document frequency."""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import (
    sizes_to_offsets,
    dense_ranks,
    hash_rows,
    mix64,
    concat_ranges,
    segment_sums,
    stable_argsort,
)
from tillbook.llm.kernels import split_bytes, split_values
from tillbook.llm.parcels import (
    ShardPartitioner,
    build_messages,
    read_responses,
    respond_with_sums,
)
from tillbook.llm.word_blocks import (
    PADDING,
    Block,
    frequent_words,
    estimate_shard_count,
    store_word_blocks,
)
from tillbook.storage.workspace import Store, scratch_tables

# Extra hash bits used for counting shingles, beyond the bit length of the corpus size. Collisions (one in 64)
# inflate frequencies, which makes pruning slightly less effective but never drops a match.
_SPARE_BITS = 6


class _ShingleSets:
    """A block's shingle hashes, deduplicated and sorted per document, and the truncated keys used to count them."""

    def __init__(self, block: Block, width: int, key_bits: int):
        starts = sizes_to_offsets(np.maximum(block.lengths, width))
        words = np.full(starts[-1], PADDING)
        words[concat_ranges(starts[:-1], block.lengths)] = block.words
        counts = np.where(block.lengths > 0, np.diff(starts) - width + 1, 0)
        hashes = hash_rows(np.lib.stride_tricks.sliding_window_view(words, width))[
            concat_ranges(starts[:-1], counts)
        ]
        bounds = sizes_to_offsets(counts)
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[bounds] = True
        self.hashes = hashes[is_first[:-1]]
        self.sizes = segment_sums(is_first[:-1], bounds)
        keys = (self.hashes >> 64 - key_bits).view(np.int64)
        unique_indices, self.key_ranks = dense_ranks(keys)
        self.keys = keys[unique_indices, None]


def _build_frequency_messages(
    block: Block, width: int, key_bits: int, address: ShardPartitioner
) -> list[pa.RecordBatch]:
    sets = _ShingleSets(block, width, key_bits)
    return [
        build_messages(
            address, block.number, sets.keys, np.bincount(sets.key_ranks)[:, None]
        )
    ]


def _rank_block_shingles(
    block: Block,
    replies: pa.Table,
    threshold: Fraction,
    width: int,
    key_bits: int,
    address: ShardPartitioner,
) -> list:
    sets = _ShingleSets(block, width, key_bits)
    bounds = sizes_to_offsets(sets.sizes)
    doc_freqs = read_responses(replies, address, sets.keys)[sets.key_ranks, 0]
    shared_counts = segment_sums(doc_freqs > 1, bounds)
    digests = np.column_stack(
        [segment_sums(sets.hashes, bounds), segment_sums(mix64(sets.hashes), bounds)]
    )
    should_emit = np.zeros(len(digests), bool)
    should_emit[np.unique(digests, axis=0, return_index=True)[1]] = True
    linkable = (
        shared_counts * threshold.denominator
        >= np.maximum(sets.sizes, 1) * threshold.numerator
    )
    should_emit &= linkable
    indices = np.flatnonzero(np.repeat(should_emit, sets.sizes) & (doc_freqs > 1))
    doc_indices = np.repeat(np.arange(len(should_emit)), shared_counts * should_emit)
    indices = indices[
        stable_argsort(
            doc_indices * (doc_freqs.max(initial=0) + 1) + doc_freqs[indices]
        )
    ]
    shingles = split_values(
        sets.hashes[indices].view(np.int64),
        sizes_to_offsets(shared_counts * should_emit),
    )
    return [
        sets.sizes,
        linkable,
        split_bytes(digests, np.arange(len(digests) + 1) * digests.strides[0]),
        shingles,
    ]


def rank_shingles(
    documents_df: DataFrame, width: int, threshold: Fraction, store: Store
) -> DataFrame:
    """Map each (``id``, ``text``) row to ``id``, set ``size``, ``linkable``, set ``digest`` and ranked ``shingles``.

    Shingles unique to one document cannot be in an intersection, so they count towards ``size`` but are omitted from
    ``shingles``. A document with too many unique shingles to reach the threshold is not linkable and gets an empty
    array. Among linkable documents with identical sets, at least one emits its shingles.
    """
    with scratch_tables(documents_df.sparkSession) as scratch:
        blocks = store_word_blocks(
            documents_df, "id", "text", frequent_words(documents_df, "text"), scratch
        )
        key_bits = blocks.size.bit_length() + _SPARE_BITS
        shingle_kwargs = {
            "width": width,
            "key_bits": key_bits,
            "address": ShardPartitioner(0, estimate_shard_count(blocks.size)),
        }
        responses_df = respond_with_sums(
            blocks.send(partial(_build_frequency_messages, **shingle_kwargs))
        )
        output_schema = (
            "size long, linkable boolean, digest binary, shingles array<long>"
        )
        return store(
            blocks.receive(
                responses_df,
                partial(_rank_block_shingles, threshold=threshold, **shingle_kwargs),
                output_schema,
            )
        )
