"""Text normalization for the classifiers: lowercase letters and map all other characters to zero."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa

from tillbook.llm.arrays import sizes_to_offsets


@cache
def _build_folding_table() -> np.ndarray:
    """Map each letter to a 16-bit lowercase code. Letters outside the Basic Multilingual Plane may collide."""
    code_points = np.flatnonzero(
        np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
    )
    table = np.zeros(sys.maxunicode + 1, "<u2")
    table[code_points] = [
        (ord(chr(code_point).lower()[0]) - 1) % 0xFFFF + 1
        for code_point in code_points.tolist()
    ]
    return table


def fold_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated letter codes of all texts and their offsets. Each text is zero-padded at both ends."""
    padded = [f" {text} " for text in texts.to_pylist()]
    letters = _build_folding_table().take(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    )
    return letters, sizes_to_offsets([len(text) for text in padded])
