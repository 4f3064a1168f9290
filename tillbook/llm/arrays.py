"""Whole-array building blocks of the tasks: ragged rows, ranking, hashing and hash tables."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Working arrays of this many rows stay in the processor's cache, and their memory is used again.
SLICE_ROWS = 1 << 15


def apply_in_slices(
    function: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """The result of a function that treats each row on its own, computed ``SLICE_ROWS`` at a time."""
    first = function(rows[:SLICE_ROWS])
    results = np.empty((len(rows), *first.shape[1:]), first.dtype)
    results[:SLICE_ROWS] = first
    for at in range(SLICE_ROWS, len(rows), SLICE_ROWS):
        results[at : at + SLICE_ROWS] = function(rows[at : at + SLICE_ROWS])
    return results


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where rows of these sizes start when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``range(start, start + size)`` for each pair, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each stretch between the bounds, which span all values. An empty stretch sums to zero."""
    filled = np.diff(bounds) > 0
    found = np.add.reduceat(values, bounds[:-1][filled])
    sums = np.zeros(len(filled), found.dtype)
    sums[filled] = found
    return sums


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs of true values. No run crosses a bound."""
    padded = np.concatenate([[False], mask, [False]])
    breaks = padded[1:] != padded[:-1]
    breaks[bounds] = True
    return np.flatnonzero(breaks & padded[1:]), np.flatnonzero(breaks & padded[:-1])


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """A stable argsort of non-negative integers. With room for the positions in their low bits, a plain sort."""
    value_bits = int(values.max(initial=0)).bit_length()
    position_bits = len(values).bit_length()
    if value_bits <= 16:
        # NumPy sorts such short integers by radix.
        return np.argsort(values.astype(np.uint16), kind="stable")
    if value_bits + position_bits > 63:
        return np.argsort(values, kind="stable")
    return (
        np.sort(values.astype(np.int64) << position_bits | np.arange(len(values)))
        & (1 << position_bits) - 1
    )


def dense_ranks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first position of each distinct non-negative integer, ascending by value, and every value's rank."""
    order = stable_argsort(values)
    fresh = np.diff(values[order], prepend=-1) != 0
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(fresh) - 1
    return order[fresh], ranks


def low_cardinality_ranks(values: np.ndarray) -> np.ndarray:
    """The ranks of ``dense_ranks``, found faster where the values are large and mostly repeats."""
    encoded = pa.array(values).dictionary_encode()
    return dense_ranks(encoded.dictionary.to_numpy())[1][encoded.indices.to_numpy()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one."""
    mixed = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of a matrix of 64-bit integers."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = mix64(hashes ^ column.view(np.uint64))
    return hashes


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, which is read eight bytes at a time."""
    eights = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    sizes = ends - starts
    hashes = mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    longer = np.flatnonzero(sizes > 8)
    further = (sizes[longer] - 1) >> 3
    owners = np.repeat(longer, further)
    steps = 8 * concat_ranges(np.ones_like(further), further)
    blocks = (
        eights[starts[owners] + steps]
        & _LOW_BYTE_MASKS[np.minimum(sizes[owners] - steps, 8)]
    )
    hashes[longer] += segment_sums(
        mix64(mix64(blocks) + steps.view(np.uint64)), sizes_to_offsets(further)
    )
    return mix64(hashes + sizes.view(np.uint64))


class HashTable:
    """Non-negative integers by 64-bit hash, in two flat arrays with linear probing."""

    def __init__(self, capacity: int, value_type: type = np.int64):
        self._slot_bits = (capacity * 3 // 2 + 1).bit_length()
        self._keys = np.zeros(1 << self._slot_bits, np.uint64)
        self._values = np.full(1 << self._slot_bits, -1, value_type)
        self.size = 0

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "HashTable":
        table = cls(len(keys), values.dtype)
        table.put(keys, values)
        return table

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        return self._values[self._slots(keys)]

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are new and distinct, within the table's capacity."""
        self.size += len(keys)
        while len(keys):
            slots = self._slots(keys)
            self._keys[slots] = keys
            placed = self._keys[slots] == keys
            self._values[slots[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        # Multiplying spreads keys that were picked by their order, which would otherwise crowd one stretch of slots.
        slots = (keys * GOLDEN_GAMMA >> 64 - self._slot_bits).view(np.int64)
        moving = np.flatnonzero(self._keys[slots] != keys)
        while len(moving):
            moving = moving[self._values[slots[moving]] >= 0]
            slots[moving] = (slots[moving] + 1) & len(self._keys) - 1
            moving = moving[self._keys[slots[moving]] != keys[moving]]
        return slots


def label_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``count`` nodes, the least node that the edges ``left[i]``-``right[i]`` connect it to."""
    labels = np.arange(count)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(jumped := labels[labels], labels):
            labels = jumped
        apart = labels[left] != labels[right]
        left = labels[left[apart]]
        right = labels[right[apart]]
    return labels
