"""Streaming byte-level BPE encoder and decoder, based on the transducers of Berglund and van der Merwe (2023).

Later bytes can change earlier tokens only through a chain of merges, so the merge list bounds the required lookahead.
The encoder buffers that many bytes and emits the rest, using constant memory even for text without spaces.
"""

import codecs
import json
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.arrays import sizes_to_offsets
from tillbook.llm.kernels import (
    SLICE_SIZE,
    joined_bytes,
    flatten_bytes,
    split_values,
    sanitize_text,
    with_kernel_columns,
)
from tillbook.llm.pretokens import CachedEncoder, PretokenSplitter

# The byte-level pre-tokenizer regex, adapted for text whose non-ASCII characters are mapped to ASCII placeholders.
_PRETOKEN_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+",
    re.ASCII,
)
# Length of the longest contraction, which is the most lookahead the pattern needs.
_PATTERN_LOOKAHEAD = 3
_LETTER, _DIGIT, _SYMBOL, _SPACE = "x0!\t"

# Bytes that a byte-level vocabulary represents as themselves. The rest map to code points starting at 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(256)) - set(_PRINTABLE))
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(256 + i): byte for i, byte in enumerate(_UNPRINTABLE)
}

_STEP = 256
_NO_MERGE = 1 << 29


class _AsciiClassMap(dict):
    """Maps a code point to an ASCII character of the same character class.

    The class comes from the tokenizers library, whose Unicode version differs from Python's.
    """

    def __missing__(self, code_point: int) -> str:
        pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        matches = (
            char
            for char in (_LETTER, _DIGIT, _SYMBOL)
            if len(pretokenize(char + chr(code_point))) == 1
        )
        self[code_point] = (
            chr(code_point) if code_point < 128 else next(matches, _SPACE)
        )
        return self[code_point]


_ASCII_CLASS_MAP = _AsciiClassMap()


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Return the number of bytes that must follow a token to guarantee that further input cannot change it.

    ``lookahead[token]`` is how far from the end of the input that token can start while being the first that may still
    change. A merge with it on the right can also change its left neighbour. Merges apply once, in order, so a single
    pass finds the maximum.
    """
    lookahead: dict[str, int] = {}
    merge_inputs: set[str] = set()
    for left, right in merges:
        merge_inputs.update((left, right))
        if left + right in merge_inputs:
            raise ValueError(
                f"The token {left + right!r} is merged further before it is made."
            )
        lookahead[left] = max(
            lookahead.get(left, 0), lookahead.get(right, 0) + len(left)
        )
        lookahead[left + right] = max(lookahead.get(left + right, 0), lookahead[left])
    return max(lookahead.values(), default=0)


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE tokenizer. ``spellings`` maps ids to bytes and ``results`` maps merge ranks to merged ids."""

    spellings: list[bytes]
    byte_ids: list[int]
    ranks: dict[tuple[int, int], int]
    results: list[int]
    added: dict[str, int]
    lookahead: int

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` file. Raise ``ValueError`` if it is not plain byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(f"The tokenizer {path} is not plain byte-level BPE.")
        vocab = config["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        return cls(
            spellings=[
                _token_to_bytes(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ],
            byte_ids=[
                vocab[char] for char in sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
            ],
            ranks={
                (vocab[left], vocab[right]): rank
                for rank, (left, right) in enumerate(merges)
            },
            results=[vocab[left + right] for left, right in merges],
            added=added_tokens,
            lookahead=sufficient_lookahead(merges),
        )

    def merge(self, data: bytes) -> list[int]:
        """Apply BPE merges to a short byte sequence and return its token ids, assuming no more input follows."""
        get_rank = self.ranks.get
        ids = [self.byte_ids[byte] for byte in data]
        ranks = [get_rank(pair, _NO_MERGE) for pair in pairwise(ids)]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            i = ranks.index(min_rank)
            merged_id = ids[i] = self.results[min_rank]
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = get_rank((ids[i - 1], merged_id), _NO_MERGE)
            if i < len(ranks):
                ranks[i] = get_rank((merged_id, ids[i + 1]), _NO_MERGE)
        return ids

    def transduce(self, pretokens: list[str]) -> tuple[list[int], np.ndarray]:
        """Stream each pre-token through an encoder. Return the concatenated ids and the id count per pre-token."""
        encoder = StreamingEncoder(self)
        encoded = [encoder.feed(pretoken, final=True) for pretoken in pretokens]
        return [token_id for ids in encoded for token_id in ids], np.array(
            [len(ids) for ids in encoded], np.int64
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


class StreamingEncoder:
    """Encodes text in chunks of any size, emitting each token once no later chunk can change it."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        longest_first = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._added_reach = max(map(len, longest_first), default=0)
        self._undecided = ""
        self._open_class = ""
        self._unsettled = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._undecided) + len(self._unsettled)

    def feed(self, chunk: str, final: bool = False) -> list[int]:
        """Return the token ids finalized by ``chunk``. After the final chunk, the encoder is ready for a new text."""
        ids: list[int] = []
        for start in range(0, len(chunk) + 1, _STEP):
            text = self._undecided + chunk[start : start + _STEP]
            is_last = final and start + _STEP > len(chunk)
            while (match := self._added.search(text)) and (
                is_last or match.start() + self._added_reach <= len(text)
            ):
                self._split(text[: match.start()], match.start(), ids)
                ids.append(self._vocabulary.added[match[0]])
                text = text[match.end() :]
            self._split(
                text,
                (
                    len(text)
                    if is_last
                    else len(text) - self._added_reach - _PATTERN_LOOKAHEAD
                ),
                ids,
            )
        return ids

    def _split(self, text: str, safe_end: int, ids: list[int]) -> None:
        """Encode the pre-tokens of ``text[:safe_end]`` into ``ids``, saving the character class of a partial one."""
        char_classes = self._open_class + text.translate(_ASCII_CLASS_MAP)
        prefix_len = len(self._open_class)
        consumed = 0
        for pretoken in _PRETOKEN_PATTERN.finditer(char_classes):
            end = pretoken.end() - prefix_len
            if end > safe_end:
                break
            ids += self._vocabulary.merge(self._unsettled + text[consumed:end].encode())
            consumed, self._unsettled, self._open_class = end, b"", ""
        if safe_end - consumed > _PATTERN_LOOKAHEAD:
            ids += self._settle(self._unsettled + text[consumed:safe_end].encode())
            consumed, self._open_class = safe_end, _get_char_class(
                char_classes[prefix_len + safe_end - 1]
            )
        self._undecided = text[consumed:]

    def _settle(self, data: bytes) -> list[int]:
        """Return the tokens of a partial pre-token that end before the lookahead window; buffer the remaining bytes."""
        ids, end = self._vocabulary.merge(data), len(data)
        while ids and end > len(data) - self._vocabulary.lookahead:
            end -= len(self._vocabulary.spellings[ids.pop()])
        self._unsettled = data[end:]
        return ids


def _get_char_class(ascii_char: str) -> str:
    byte = ascii_char.encode()
    return (
        _LETTER
        if byte.isalpha()
        else _DIGIT if byte.isdigit() else _SPACE if byte.isspace() else _SYMBOL
    )


class StreamingDecoder:
    """Decodes token ids in chunks, returning complete characters and buffering the bytes of an incomplete one.

    Out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, spellings: pa.Array):
        self._spellings = spellings
        self._characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: np.ndarray, final: bool = False) -> str:
        parts = []
        for start in range(0, len(ids), SLICE_SIZE):
            chunk = ids[start : start + SLICE_SIZE]
            data, _ = joined_bytes(
                self._spellings.take(
                    chunk[(chunk >= 0) & (chunk < len(self._spellings))]
                )
            )
            parts.append(self._characters.decode(data.tobytes()))
        return "".join(parts) + self._characters.decode(b"", final)


def encode_texts(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with the token ids of the full text. Added tokens in the text map to their own ids.

    The encoder carries no state between pre-tokens, so each worker can reuse cached ids for repeated pre-tokens.

    Null or empty text yields no ids, and very long text is streamed. All rows, including duplicates, and all other
    columns are preserved. An existing ``ids`` column is overwritten. Empty input returns an empty DataFrame.
    """
    encoder = CachedEncoder(PretokenSplitter(vocabulary.added), vocabulary.transduce)
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids, counts = broadcast_encoder.value.encode(texts)
        return [split_values(ids, sizes_to_offsets(counts))]

    return with_kernel_columns(
        documents, [sanitize_text(text)], encode_batch, "ids array<int>"
    )


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text of the token ids, including added tokens.

    A null array decodes to an empty string and null ids are skipped. Rows and columns are preserved as in
    ``encode_texts``.
    """
    broadcast_token_bytes = encoded_df.sparkSession.sparkContext.broadcast(
        pa.array(vocabulary.spellings, pa.binary())
    )

    def decode_batch(id_lists: pa.Array) -> list[list[str]]:
        decoder = StreamingDecoder(broadcast_token_bytes.value)
        flat_ids = id_lists.values.fill_null(-1).to_numpy()
        return [
            [
                decoder.feed(flat_ids[start:end], final=True)
                for start, end in pairwise(flatten_bytes(id_lists))
            ]
        ]

    return with_kernel_columns(
        encoded_df,
        [F.coalesce(ids, F.array()).cast("array<int>")],
        decode_batch,
        "decoded string",
    )
