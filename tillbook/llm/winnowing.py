"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Each k-gram of ``gram`` characters gets a rolling hash, and the minimum of every ``window`` consecutive hashes is
selected. Two texts with a common substring of ``gram + window - 1`` characters are guaranteed to share a selected
hash, while only about ``2 / (window + 1)`` of all hashes are selected.
"""

from collections.abc import Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64
from tillbook.llm.kernels import split_values, sanitize_text, with_kernel_columns

KGRAM_SIZE = 16
WINDOW_SIZE = 32
FINGERPRINT_TYPE = "struct<hashes: array<long>, positions: array<int>>"

# Hashes are 48 bits. When finding window minima, the low 16 bits of a 64-bit key encode the position in the segment.
_POSITION_BITS = 16
_SEGMENT_SIZE = 1 << _POSITION_BITS


@cache
def _powers(exponent: int) -> np.ndarray:
    return np.cumprod(
        np.full(_SEGMENT_SIZE, pow(int(GOLDEN_GAMMA), exponent, 1 << 64), np.uint64)
    )


def rolling_hashes(segment: str, gram: int) -> np.ndarray:
    """Return the bit-mixed Karp-Rabin hash of each k-gram of ``gram`` code points, computed from prefix sums."""
    code_points = np.frombuffer(segment.encode("utf-32-le"), "<u4") + 1
    prefix_sums = np.zeros(len(code_points) + 1, np.uint64)
    np.cumsum(code_points * _powers(1)[: len(code_points)], out=prefix_sums[1:])
    kgram_sums = prefix_sums[gram:] - prefix_sums[:-gram]
    return (mix64(kgram_sums * _powers(-1)[: len(kgram_sums)]) >> _POSITION_BITS).view(
        np.int64
    )


def _window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima, choosing the rightmost on ties."""
    last_index = len(hashes) - 1
    keys = (
        hashes.view(np.uint64) << _POSITION_BITS
        | np.arange(last_index + 1, dtype=np.uint64)[::-1]
    )
    width = 1
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    unique_keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    return last_index - (unique_keys & _SEGMENT_SIZE - 1).view(np.int64)


def winnow(
    text: str, gram: int = KGRAM_SIZE, window: int = WINDOW_SIZE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected hashes of a text and their code point offsets, in text order."""
    if not text:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gram = min(gram, len(text))
    window = min(window, len(text) - gram + 1)
    overlap = gram + window - 2
    selected_hashes = []
    positions = []
    last_position = -1
    for start in range(0, len(text) - overlap, _SEGMENT_SIZE - overlap):
        hashes = rolling_hashes(text[start : start + _SEGMENT_SIZE], gram)
        min_indices = _window_minima(hashes, window)
        new_indices = min_indices[min_indices > last_position - start]
        last_position = start + min_indices[-1]
        selected_hashes.append(hashes[new_indices])
        positions.append(start + new_indices)
    return np.concatenate(selected_hashes), np.concatenate(positions)


def add_fingerprints(
    documents: DataFrame,
    columns: Mapping[str, str] | None = None,
    gram: int = KGRAM_SIZE,
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Add a fingerprint column, a struct of ``hashes`` and ``positions``, for each entry in ``columns``.

    ``columns`` maps output columns to source text columns and defaults to ``{"fingerprint": "text"}``.

    Null or empty text yields no hashes. Text too short for a full window yields its minimum hash, and text shorter
    than ``gram`` is hashed as a whole. Very long text is processed in full, in overlapping segments. Ties go to the
    rightmost hash. All rows, including duplicates, and all other columns are preserved. Existing columns with the
    output names are overwritten. Empty input returns an empty DataFrame.
    """
    if min(gram, window) < 1 or gram + window > _SEGMENT_SIZE // 2:
        raise ValueError(
            f"gram and window must be positive, and together at most {_SEGMENT_SIZE // 2}."
        )
    columns = columns or {"fingerprint": "text"}

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        hashes, positions = zip(
            *(winnow(text, gram, window) for text in texts.to_pylist()), strict=True
        )
        offsets = sizes_to_offsets([len(text_hashes) for text_hashes in hashes])
        arrays = [np.concatenate(hashes), np.concatenate(positions).astype(np.int32)]
        return pa.StructArray.from_arrays(
            [split_values(values, offsets) for values in arrays],
            ["hashes", "positions"],
        )

    input_columns = [sanitize_text(text) for text in columns.values()]
    output_schema = ", ".join(f"`{name}` {FINGERPRINT_TYPE}" for name in columns)
    return with_kernel_columns(
        documents,
        input_columns,
        lambda *texts: [compute_fingerprints(column) for column in texts],
        output_schema,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1 if both are empty."""
    intersection_size = F.size(F.array_intersect(left["hashes"], right["hashes"]))
    return F.coalesce(
        F.try_divide(
            intersection_size, F.size(F.array_union(left["hashes"], right["hashes"]))
        ),
        F.lit(1.0),
    )


def matching_positions(left: Column, right: Column) -> Column:
    """Return the first ``left`` and ``right`` position of each hash that appears in both fingerprints."""

    def get_first_positions(value: Column) -> Column:
        left_pos, right_pos = (
            side["positions"][F.array_position(side["hashes"], value) - 1]
            for side in (left, right)
        )
        return F.struct(left_pos.alias("left"), right_pos.alias("right"))

    return F.transform(
        F.array_intersect(left["hashes"], right["hashes"]), get_first_positions
    )


def fingerprint_to_string(fingerprint: Column) -> Column:
    """Format a fingerprint's hashes as space-separated hexadecimal values, in text order."""
    return F.concat_ws(
        " ", F.transform(fingerprint["hashes"], lambda value: F.hex(value))
    )
