"""Exact token counts using a two-tier map-side lookup.

A text's token count is the sum over its pre-tokens. The first tier is a broadcast table of frequent pre-tokens; the
second is a per-worker cache that calls the tokenizer on a miss. Pre-tokens are never shuffled.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import HashTable, hash_spans, segment_sums
from tillbook.llm.kernels import joined_bytes, sanitize_text, with_kernel_columns
from tillbook.llm.pretokens import LibraryTokenizer, PretokenCache
from tillbook.llm.sampling import sample_texts

SAMPLE_ROWS = 4_000
SAMPLE_BYTES = 8 << 20


class TwoTierCounter:
    """Counts tokens using a lookup table of up to ``table_size`` of the sample's most frequent pre-tokens."""

    def __init__(self, tokenizer: LibraryTokenizer, sample: pa.Array, table_size: int):
        frequencies = Counter()
        for window in tokenizer.cutter.windows(sample):
            frequencies.update(window.strings())
        frequent_pretokens = [
            pretoken
            for pretoken, count in frequencies.most_common(table_size)
            if count > 1
        ]
        data, offsets = joined_bytes(pa.array(frequent_pretokens, pa.string()))
        lengths = tokenizer.count(frequent_pretokens).astype(np.int32)
        self.frequent = HashTable.of(
            hash_spans(data, offsets[:-1], offsets[1:]), lengths
        )
        self._tokenizer, self._cache = tokenizer, None

    def count(self, texts: pa.Array) -> np.ndarray:
        counts = np.zeros(len(texts), np.int64)
        for window in self._tokenizer.cutter.windows(texts):
            if self._cache is None or self._cache.full:
                self._cache = PretokenCache()
            lengths = self.frequent.get(window.hashes)
            miss_indices = np.flatnonzero(lengths < 0)
            lengths[miss_indices] = self._cache.recall(
                window[miss_indices], self._tokenizer.count
            )
            counts += segment_sums(lengths, window.text_bounds)
        return counts


def count_tokens(
    documents: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    table_size: int = 150_000,
) -> DataFrame:
    """Add ``n_tokens``, the full text's token count under the given ``tokenizers`` file, excluding BOS/EOS tokens.

    The lookup table takes 3 MB at the default size. It is built from a sample capped at ``SAMPLE_ROWS`` texts and
    ``SAMPLE_BYTES``. The sample only affects which tier serves a lookup, never the counts.

    Null or empty text has zero tokens, and very long text is counted in windows. All rows, including duplicates, and
    all other columns are preserved. An existing ``n_tokens`` column is overwritten. Empty input returns an empty
    DataFrame.
    """
    sample = sample_texts(
        documents.select(sanitize_text(text).alias("text")), SAMPLE_ROWS, SAMPLE_BYTES
    )
    counter = TwoTierCounter(
        LibraryTokenizer(tokenizer_file), sample["text"].combine_chunks(), table_size
    )
    broadcast_counter = documents.sparkSession.sparkContext.broadcast(counter)
    return with_kernel_columns(
        documents,
        [sanitize_text(text)],
        lambda texts: [broadcast_counter.value.count(texts)],
        "n_tokens long",
    )
