"""N-gram extraction and shard partitioning for blocks of documents.

N-grams are partitioned by their second-to-last word, the pivot. This co-locates all occurrences of each suffix of two
or more words and all continuations of each context, so only the highest-order n-grams need to be shuffled. Keys too
frequent for one shard are heavy hitters: a heavy pivot is split by the next word, a heavy suffix by the previous word.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import HashTable, sizes_to_offsets, apply_in_slices, mix64
from tillbook.llm.word_blocks import END, PADDING, Block

# Pivots are split into two halves with disjoint shards, so the halves can be shuffled sequentially.
HALVES = 2

_LEADING_BITS, _SIEVE_BITS = 19, 20
_MAX_SORT_KEY = (1 << _LEADING_BITS) - 1


def hash_grams(grams: np.ndarray) -> np.ndarray:
    """Compute a multiply-shift hash of each row. Cheaper than ``hash_rows``, but only the high bits are well mixed."""
    width = grams.shape[1]
    multipliers = mix64(np.arange(width + 1) + (width << 32)) | 1

    def hash_batch(rows: np.ndarray) -> np.ndarray:
        hashes = np.full(len(rows), multipliers[-1])
        for column, multiplier in zip(rows.T, multipliers[:-1], strict=True):
            hashes += column.view(np.uint64) * multiplier
        return hashes

    return apply_in_slices(hash_batch, grams)


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(sorted_values), bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)


def _run_ids(starts: np.ndarray, size: int) -> np.ndarray:
    run_ids = np.zeros(size, np.int64)
    run_ids[starts[1:]] = 1
    return np.cumsum(run_ids, out=run_ids)


def _sort_by_high_bits(keys: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Sort positions by their keys' high bits, packing each position into the low bits. Overwrites ``keys``."""
    position_mask = np.uint64((1 << int(positions.max(initial=0)).bit_length()) - 1)
    keys &= ~position_mask
    keys |= positions.view(np.uint64)
    keys.sort()
    keys &= position_mask
    return keys.view(np.int64)


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash and the group ID of each input hash."""
    order = _sort_by_high_bits(hashes.copy(), np.arange(len(hashes)))
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        sorted_hashes = sorted_hashes[exact_order]
        order = order[exact_order]
    starts = _run_starts(sorted_hashes)
    group_ids = sorted_hashes.view(np.int64)
    group_ids[order] = _run_ids(starts, len(order))
    return order.take(starts), group_ids


def group_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one row index per distinct n-gram and the group ID of each row.

    Unigrams are mostly duplicates, so they are dictionary-encoded instead of sorted.
    """
    if rows.shape[1] > 1:
        return group_hashes(hash_grams(rows))
    encoded = pa.array(np.ascontiguousarray(rows[:, 0])).dictionary_encode()
    row_indices = np.empty(len(encoded.dictionary), np.int64)
    group_ids = encoded.indices.to_numpy().astype(np.int64)
    row_indices[group_ids] = np.arange(len(group_ids))
    return row_indices, group_ids


def count_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words in ascending order, one per row, and their counts."""
    words, counts = np.unique(codes, return_counts=True)
    return words[:, None], counts


def distinct_words(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words in ascending order, one per row, and each input word's index into them."""
    sort_keys = word_sort_keys(codes)
    rare_positions = np.flatnonzero(sort_keys == _MAX_SORT_KEY)
    rare_words, rare_ranks = np.unique(codes[rare_positions], return_inverse=True)
    is_present = np.zeros(_MAX_SORT_KEY + 1, bool)
    rank_by_key = np.zeros(_MAX_SORT_KEY + 1, np.int64)
    is_present[sort_keys] = True
    frequent_words = np.flatnonzero(is_present[:-1])
    rank_by_key[frequent_words] = np.arange(len(frequent_words))
    ranks = rank_by_key[sort_keys]
    ranks[rare_positions] = len(frequent_words) + rare_ranks
    return np.concatenate([frequent_words, rare_words])[:, None], ranks


def find_rows(queries: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Return the index of a matching row in ``table`` for each query n-gram, or -1 if there is none.

    A bitmap prefilter avoids sorting rows that cannot match.
    """
    queries = hash_grams(queries)
    table = hash_grams(table)
    bitmap = np.zeros(1 << _SIEVE_BITS, bool)
    bitmap[(queries >> 64 - _SIEVE_BITS).view(np.int64)] = True
    candidates = np.flatnonzero(bitmap[(table >> 64 - _SIEVE_BITS).view(np.int64)])
    first_indices, group_ids = group_hashes(
        np.concatenate([table[candidates], queries])
    )
    return np.append(candidates, -1).take(
        first_indices[group_ids[len(candidates) :]], mode="clip"
    )


def word_sort_keys(words: np.ndarray) -> np.ndarray:
    """Return short sort keys that order the frequent words, which keeps shuffle payloads small."""
    return np.minimum(words, _MAX_SORT_KEY)


def half_of(pivots: np.ndarray) -> np.ndarray:
    return pivots & HALVES - 1


class TokenBlock:
    """A block's padded tokens. ``places`` holds the positions to predict and ``bounds`` their per-document offsets."""

    def __init__(self, block: Block, order: int):
        padded_offsets = sizes_to_offsets(block.lengths + order)
        self.bounds = sizes_to_offsets(block.lengths + 1)
        token_mask = np.ones(padded_offsets[-1], bool)
        token_mask[padded_offsets[:-1, None] + np.arange(order - 1)] = False
        self.places = np.flatnonzero(token_mask)
        self.codes = np.full(len(token_mask), PADDING)
        self.codes[padded_offsets[1:] - 1], token_mask[padded_offsets[1:] - 1] = (
            END,
            False,
        )
        self.codes[token_mask] = block.words

    def windows(self, width: int, ends: np.ndarray) -> np.ndarray:
        """Return the n-grams ending at the given positions, one per row."""
        return self.codes.take(ends + np.arange(1 - width, 1)[:, None]).T

    def among(self, heavy_hitters: "Heavy", width: int, ends: np.ndarray) -> np.ndarray:
        """Filter ``ends`` to the positions where a heavy-hitter n-gram ends."""
        return ends.compress(
            apply_in_slices(
                lambda batch: heavy_hitters.holds(self.windows(width, batch)), ends
            )
        )

    def counted(self, width: int, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the deduplicated n-grams from ``windows`` and their counts. A few duplicates may remain."""
        if width == 1:
            return count_words(self.codes.take(ends))
        grams, ends, run_starts = self._merged(width, ends)
        return grams, np.diff(run_starts, append=len(ends))

    def grams(
        self, width: int, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the same n-grams as ``counted``, the end positions in arbitrary order, and each one's n-gram index."""
        if width == 1:
            words, word_indices = distinct_words(self.codes.take(ends))
            return words, ends, word_indices
        grams, ends, run_starts = self._merged(width, ends)
        return grams, ends, _run_ids(run_starts, len(ends))

    def _merged(
        self, width: int, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        def compute_sort_keys(batch: np.ndarray) -> np.ndarray:
            windows = self.windows(width, batch)
            return (
                word_sort_keys(windows[:, 0]).view(np.uint64) << 64 - _LEADING_BITS
                | hash_grams(windows) >> _LEADING_BITS
            )

        ends = _sort_by_high_bits(apply_in_slices(compute_sort_keys, ends), ends)
        windows = apply_in_slices(partial(self.windows, width), ends)
        run_starts = _run_starts(hash_grams(windows))
        return windows.take(run_starts, axis=0), ends, run_starts


class Heavy:
    """Lookup table of heavy-hitter n-gram counts for all widths, built from (hash, count) rows."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._table = HashTable.of(entries[:, 0].view(np.uint64), entries[:, 1])
        # Most lookups miss, so a bitmap prefilter rejects them before probing the hash table.
        self._shift = 58 - len(entries).bit_length()
        self._sieve = np.zeros(1 << 64 - self._shift, bool)
        self._sieve[entries[:, 0].view(np.uint64) >> self._shift] = True

    def counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return the count for each hash, or -1 if it is not a heavy hitter."""
        return apply_in_slices(self._counts, hashes)

    def _counts(self, hashes: np.ndarray) -> np.ndarray:
        counts = np.full(len(hashes), -1)
        candidates = np.flatnonzero(self._sieve[(hashes >> self._shift).view(np.int64)])
        counts[candidates] = self._table.get(hashes[candidates])
        return counts

    def holds(self, grams: np.ndarray) -> np.ndarray:
        return self.counts(hash_grams(grams)) > 0


class PivotPartitioner(NamedTuple):
    """Like ``parcels.ShardPartitioner``, but keyed by pivot. A heavy pivot gets one shard per ``piece`` occurrences."""

    topic: int
    shards_per_half: int
    piece: int
    heavy: Heavy

    def shards(self, keys: np.ndarray) -> np.ndarray:
        return apply_in_slices(self._shards, keys)

    def _shards(self, keys: np.ndarray) -> np.ndarray:
        pivot_hashes = hash_grams(keys[:, -2:-1])
        counts = self.heavy.counts(pivot_hashes)
        buckets = (mix64(pivot_hashes) >> 32).view(np.int64)
        skewed = np.flatnonzero(counts > 0)
        buckets[skewed] += (mix64(keys[skewed, -1]) >> 32).view(np.int64) % (
            counts[skewed] // self.piece + 1
        )
        for width in range(2, keys.shape[1]):
            skewed = skewed[self.heavy.holds(keys.take(skewed, axis=0)[:, -width:])]
            buckets[skewed] = mix64(hash_grams(keys[skewed, -width - 1 :])) >> 32
        return buckets % self.shards_per_half * HALVES + half_of(keys[:, -2])
