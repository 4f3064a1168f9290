"""Split texts at BPE pre-token boundaries so that each distinct span is encoded once per worker.

Texts are split only where the bytes alone guarantee a boundary: at the last whitespace before a word, and between
an ASCII letter or digit and ASCII punctuation. A span may therefore contain several pre-tokens, which the encoder
splits further. Spans are identified by 64-bit hashes.
"""

import os
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillbook.llm.arrays import (
    HashTable,
    sizes_to_offsets,
    hash_spans,
    concat_ranges,
    segment_sums,
)
from tillbook.llm.kernels import joined_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_WINDOW_BYTES = 1 << 18
# A worker's cache is reset when it exceeds either limit, which keeps it at roughly 64 MB.
_CACHED_PRETOKENS = 1 << 20
_MAX_CACHED_IDS = 1 << 23

_SPACE, _DOUBTFUL, _ALPHANUMERIC, _PUNCTUATION, _OTHER = range(5)
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}."
        )
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Pretokens:
    """The spans in one byte window. ``text_bounds`` gives the range of spans that belongs to each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_bounds: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "Pretokens":
        return replace(
            self,
            starts=self.starts[indices],
            ends=self.ends[indices],
            hashes=self.hashes[indices],
        )

    def strings(self) -> list[str]:
        data = self.data.tobytes()
        return [
            data[start:end].decode()
            for start, end in zip(self.starts.tolist(), self.ends.tolist(), strict=True)
        ]


class PretokenSplitter:
    """Finds pre-token boundaries, never splitting inside an added token or the whitespace before it."""

    def __init__(self, added_tokens: Iterable[str]):
        self._kinds = np.full(256, _OTHER, np.uint8)
        self._kinds[list(string.whitespace.encode())] = _SPACE
        self._kinds[list((string.ascii_letters + string.digits).encode())] = (
            _ALPHANUMERIC
        )
        self._kinds[list(string.punctuation.encode())] = _PUNCTUATION
        self._kinds[list(_UNICODE_SPACE_LEAD_BYTES)] = _DOUBTFUL
        for token in added_tokens:
            reserved = token[0] + "".join(
                character for character in token if not character.isalnum()
            )
            self._kinds[list(reserved.encode())] = _DOUBTFUL

    def windows(self, texts: pa.Array) -> Iterator[Pretokens]:
        """Yield the spans of all texts in order, one byte window at a time, regardless of text length."""
        data, bounds = joined_bytes(texts)
        offset = 0
        for window_start in range(0, len(data), _WINDOW_BYTES):
            ends = self._cuts(data, bounds, window_start) - offset
            if len(ends):
                window = data[offset : offset + ends[-1]]
                starts = np.concatenate([[0], ends[:-1]])
                hashes = hash_spans(window, starts, ends)
                yield Pretokens(
                    window,
                    starts,
                    ends,
                    hashes,
                    np.searchsorted(starts, bounds - offset),
                )
                offset += ends[-1]

    def _cuts(self, data: np.ndarray, bounds: np.ndarray, start: int) -> np.ndarray:
        """Return the exclusive end offsets of the spans that end in the window beginning at ``start``."""
        window = data[start : start + _WINDOW_BYTES + 2]
        byte_classes = self._kinds.take(window)
        split_after = np.zeros(len(window), bool)
        split_after[
            bounds[(bounds > start) & (bounds <= start + len(window))] - start - 1
        ] = True
        is_last_space = (
            (byte_classes[:-1] == _SPACE)
            & (byte_classes[1:] > _DOUBTFUL)
            & ~split_after[:-1]
        )
        split_after[:-2] |= is_last_space[1:]
        split_after[:-1] |= is_last_space & (window[:-1] != ord(" "))
        split_after[:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
            byte_classes[1:] == _PUNCTUATION
        )
        return np.flatnonzero(split_after[:_WINDOW_BYTES]) + start + 1


class LibraryTokenizer:
    """Wraps a ``tokenizers`` file, with BOS/EOS tokens, truncation and padding disabled.

    Tokenizers that merge across span boundaries are rejected, since encoding span by span would change their output.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self.cutter = PretokenSplitter(added_tokens)
        probe = "".join(map("".join, product("sT7.' \né", repeat=4))) + "".join(
            f"a  {token}  a" for token in added_tokens
        )
        spans = [
            span
            for window in self.cutter.windows(pa.array([probe]))
            for span in window.strings()
        ]
        if (
            self.encode(spans)[0]
            != self._tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"The tokenizer {path} does not split text at white space and punctuation."
            )

    def encode(self, spans: list[str]) -> tuple[list[int], np.ndarray]:
        """Return the concatenated token ids and the token count of each span."""
        encoding = self._tokenizer.encode(
            spans, is_pretokenized=True, add_special_tokens=False
        )
        return encoding.ids, np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(spans)
        )

    def count(self, spans: list[str]) -> np.ndarray:
        return self.encode(spans)[1]


class PretokenCache:
    """Per-worker cache of one integer per span. The caller must replace it once it is full."""

    def __init__(self):
        self._table = HashTable(_CACHED_PRETOKENS + _WINDOW_BYTES)

    @property
    def full(self) -> bool:
        return self._table.size > _CACHED_PRETOKENS

    def recall(
        self, pretokens: Pretokens, compute: Callable[[list[str]], np.ndarray]
    ) -> np.ndarray:
        """Return the value for each span, calling ``compute`` on the deduplicated cache misses."""
        values = self._table.get(pretokens.hashes)
        misses = np.flatnonzero(values < 0)
        if len(misses):
            hashes, unique_indices, inverse = np.unique(
                pretokens.hashes[misses], return_index=True, return_inverse=True
            )
            computed = compute(pretokens[misses[unique_indices]].strings())
            self._table.put(hashes, computed)
            values[misses] = computed[inverse]
        return values


class CachedEncoder:
    """Encodes whole texts, caching the token ids of each span. Broadcast it to reuse the cache across tasks."""

    def __init__(
        self,
        splitter: PretokenSplitter,
        encode: Callable[[list[str]], tuple[list[int], np.ndarray]],
    ):
        self._cutter, self._encode = splitter, encode
        self._cache, self._pool = None, array("i")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text."""
        ids = [np.empty(0, np.int32)]
        counts = np.zeros(len(texts), np.int64)
        for window in self._cutter.windows(texts):
            if (
                self._cache is None
                or self._cache.full
                or len(self._pool) > _MAX_CACHED_IDS
            ):
                self._cache, self._pool = PretokenCache(), array("i")
            packed_ranges = self._cache.recall(window, self._add_to_pool)
            starts = packed_ranges >> 32
            sizes = packed_ranges & 0xFFFFFFFF
            ids.append(
                np.frombuffer(self._pool, np.int32)[concat_ranges(starts, sizes)]
            )
            counts += segment_sums(sizes, window.text_bounds)
        return np.concatenate(ids), counts

    def _add_to_pool(self, spans: list[str]) -> np.ndarray:
        ids, sizes = self._encode(spans)
        starts = len(self._pool) + sizes_to_offsets(sizes)[:-1]
        self._pool.fromlist(ids)
        return starts << 32 | sizes
