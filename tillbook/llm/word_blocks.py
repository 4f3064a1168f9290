"""Store a corpus as blocks of dictionary-encoded words, about two bytes per word, for multi-pass jobs.

Text is split on ASCII whitespace, with A-Z lowercased. Frequent words get small codes and the rest use 62 bits of
their hash, so no word is dropped and the full vocabulary never has to fit in memory.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from tillbook.llm.arrays import HashTable, hash_spans, find_true_runs
from tillbook.llm.kernels import (
    joined_bytes,
    ship_library,
    iter_slices,
    split_values,
    sanitize_text,
)
from tillbook.llm.parcels import MESSAGE_SCHEMA, encode_varints, decode_varints
from tillbook.storage.workspace import Store

# Reserved codes that are never assigned to a word.
PADDING, END = 0, 1

WORDS_PER_BLOCK = 1_000_000
WORDS_PER_SHARD = 1_000_000
_SAMPLE_ROWS, _SMALL_CODES = 20_000, 340_000
_CODES_PER_BATCH = 1_000


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the word count per text."""
    data, offsets = joined_bytes(pc.ascii_lower(texts))
    starts, ends = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    return hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, offsets))


def frequent_words(documents: DataFrame, text: str) -> np.ndarray:
    """Return the hashes of a sample's top words, most frequent first. They affect storage size, never results."""
    ship_library(documents.sparkSession)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (texts,) in (batch.columns for batch in batches):
            hashes = np.concatenate(
                [_word_hashes(texts[rows])[0] for rows in iter_slices(texts)]
            )
            yield pa.record_batch(
                list(np.unique(hashes.view(np.int64), return_counts=True)),
                ["hash", "count"],
            )

    sample_df = documents.select(sanitize_text(text)).sample(
        min(_SAMPLE_ROWS / max(documents.count(), 1), 1.0), seed=0
    )
    counts_df = (
        sample_df.mapInArrow(count_words, "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
    )
    return (
        counts_df.orderBy(F.desc("count"), "hash")
        .limit(_SMALL_CODES)
        .toArrow()["hash"]
        .to_numpy()
        .view(np.uint64)
    )


@dataclass(frozen=True)
class Block:
    """A block of complete documents: their ids, word counts and concatenated word codes."""

    number: int
    ids: pa.Array
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, row: pa.RecordBatch | pa.Table) -> "Block":
        lengths = row["lengths"][0].values.to_numpy()
        return cls(
            row["block"][0].as_py(),
            row["ids"][0].values,
            lengths,
            decode_varints(row["words"]),
        )


@dataclass(frozen=True)
class WordBlocks:
    """A table with one block per row. ``size`` is the total word count plus one per document."""

    table: DataFrame
    id_field: StructField
    size: int

    def send(
        self, build_messages: Callable[[Block], Iterable[pa.RecordBatch]]
    ) -> DataFrame:
        """Apply ``build_messages`` to each block and return the resulting messages."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in range(len(batch)):
                    yield from build_messages(Block.of(batch.slice(i, 1)))

        return self.table.mapInArrow(map_blocks, MESSAGE_SCHEMA)

    def receive(
        self,
        replies: DataFrame,
        compute_columns: Callable[[Block, pa.Table], Sequence],
        output_schema: str,
    ) -> DataFrame:
        """Cogroup blocks with their replies. Return one row per document: its id and the ``compute_columns`` output."""
        schema = StructType([self.id_field, *StructType.fromDDL(output_schema)])

        def process_block(row: pa.Table, block_replies: pa.Table) -> pa.Table:
            block = Block.of(row)
            return pa.table(
                [block.ids, *compute_columns(block, block_replies)], schema.names
            )

        grouped_blocks = self.table.toDF(*self.table.columns).groupBy("block")
        return grouped_blocks.cogroup(replies.groupBy("block")).applyInArrow(
            process_block, schema
        )


def estimate_shard_count(size: int) -> int:
    """Return the number of shards needed for each to hold the keys of about ``WORDS_PER_SHARD`` words at most."""
    return max(math.ceil(size / WORDS_PER_SHARD), 1)


def _build_block_row(
    parts: list[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    ids, lengths, words = zip(*parts, strict=True)
    ids = pa.concat_arrays(ids)
    lengths = np.concatenate(lengths)
    words = np.concatenate(words)
    offsets = np.array([0, len(ids)])
    columns = [
        split_values(ids, offsets),
        split_values(lengths, offsets),
        encode_varints(words, np.array([0, len(words)])),
    ]
    return pa.record_batch(
        [*columns, pa.array([len(words) + len(ids)])],
        ["ids", "lengths", "words", "size"],
    )


def _build_code_table(frequent_hashes: np.ndarray) -> HashTable:
    """Map frequent word hashes to small codes. The most frequent are inserted first so they hit on the first probe."""
    table = HashTable(2 * len(frequent_hashes), np.int32)
    codes = np.arange(len(frequent_hashes), dtype=np.int32) + END + 1
    for start in range(0, len(frequent_hashes), _CODES_PER_BATCH):
        table.put(
            frequent_hashes[start : start + _CODES_PER_BATCH],
            codes[start : start + _CODES_PER_BATCH],
        )
    return table


def store_word_blocks(
    documents: DataFrame,
    id_column: str,
    text: str,
    frequent_hashes: np.ndarray,
    store: Store,
) -> WordBlocks:
    """Encode and store all documents as blocks, assigning small codes to the words in ``frequent_hashes``."""
    ship_library(documents.sparkSession)
    broadcast_codes = documents.sparkSession.sparkContext.broadcast(
        _build_code_table(frequent_hashes)
    )
    block_size = WORDS_PER_BLOCK

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for ids, texts in (batch.columns for batch in batches):
            for rows in iter_slices(texts):
                hashes, lengths = _word_hashes(texts[rows])
                codes = broadcast_codes.value.get(hashes)
                parts.append(
                    (
                        ids[rows],
                        lengths,
                        np.where(
                            codes < 0, (hashes >> 2 | 1 << 62).view(np.int64), codes
                        ),
                    )
                )
                size += len(hashes) + len(lengths)
                if size >= block_size:
                    yield _build_block_row(parts)
                    parts, size = [], 0
        if parts:
            yield _build_block_row(parts)

    texts_df = documents.select(id_column, sanitize_text(text))
    id_field = StructField(texts_df.columns[0], texts_df.schema[0].dataType)
    data_fields = StructType.fromDDL("lengths array<long>, words binary, size long")
    blocks_df = texts_df.mapInArrow(
        encode_partition,
        StructType([StructField("ids", ArrayType(id_field.dataType)), *data_fields]),
    )
    stored_df = store(blocks_df.withColumn("block", F.monotonically_increasing_id()))
    (size,) = stored_df.agg(F.sum("size")).first()
    return WordBlocks(stored_df, id_field, size or 0)
