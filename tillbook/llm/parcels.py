"""Aggregate and look up billions of small keys while minimising shuffled rows and avoiding skew.

Keys are hash-partitioned into shards. Each block of documents sends each distinct key once, batching all its keys
for a shard into a single varint-encoded row, called a message. A hot key that makes up a third of the corpus thus
costs no more than any other key present in every block. Responses contain only values, in the order of the keys.
The ``topic`` column namespaces the keys of different tables.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from tillbook.llm.arrays import (
    SLICE_ROWS,
    HashTable,
    sizes_to_offsets,
    dense_ranks,
    hash_rows,
    low_cardinality_ranks,
    stable_argsort,
)
from tillbook.llm.kernels import joined_bytes, split_bytes

MESSAGE_SCHEMA = (
    "topic int, shard int, block long, size long, keys binary, values binary"
)
RESPONSE_SCHEMA = "topic int, shard int, block long, values binary"

_ENTRIES_PER_BATCH = 1 << 18


def _encode_varint_bytes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the varint bytes and end offsets of unsigned integers. Most values need at most three bytes."""
    large_indices = np.flatnonzero(numbers >= 1 << 21)
    low = numbers.astype(np.uint32)
    high = numbers.take(large_indices)
    low[large_indices] |= 1 << 21
    sources = [low] * 3 + [high] * (
        (int(high.max(initial=0)).bit_length() + 6) // 7 - 3
    )
    continuation_bits = [
        (source >= 128 << 7 * byte_index).view(np.uint8)
        for byte_index, source in enumerate(sources)
    ]
    sizes = sum(continuation_bits[:3], 1).astype(np.int64)
    sizes[large_indices] += sum(continuation_bits[3:])
    ends = np.cumsum(sizes)
    data = np.empty(ends[-1] + len(sources), np.uint8)
    starts = ends - sizes
    large_starts = starts.take(large_indices)
    # Write high bytes first, so that bytes written past the end of a short varint are overwritten by later values.
    for byte_index in reversed(range(len(sources))):
        encoded = (sources[byte_index] >> 7 * byte_index).astype(
            np.uint8
        ) | continuation_bits[byte_index] * 128
        data[byte_index:][starts if byte_index < 3 else large_starts] = encoded
    return data[: ends[-1]], ends


def encode_varints(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each segment of 64-bit integers as varints (seven bits per byte, least significant first)."""
    chunks = [np.empty(0, np.uint8)]
    offsets = np.zeros(len(bounds), np.int64)
    total_bytes = 0
    for start in range(0, len(numbers), SLICE_ROWS):
        data, ends = _encode_varint_bytes(
            numbers[start : start + SLICE_ROWS].view(np.uint64)
        )
        in_chunk = slice(
            *np.searchsorted(bounds, [start, start + SLICE_ROWS], side="right")
        )
        offsets[in_chunk] = total_bytes + ends[bounds[in_chunk] - start - 1]
        chunks.append(data)
        total_bytes += len(data)
    return split_bytes(np.concatenate(chunks), offsets)


def _decode_varints_at(byte_windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the varints at ``starts``, given a four-byte window at every offset."""
    payload = byte_windows.take(starts)
    stop_bits = ~payload & 0x80808080
    # Mask out everything after the first terminating byte, then compact the 7-bit groups.
    payload &= (stop_bits ^ stop_bits - 1) & 0x7F7F7F7F
    payload -= (payload & 0x7F007F00) >> 1
    payload -= (payload >> 16) * 0xC000
    numbers = payload.astype(np.int64)
    if len(unterminated := np.flatnonzero(stop_bits == 0)):
        numbers[unterminated] |= (
            _decode_varints_at(byte_windows, starts.take(unterminated) + 4) << 28
        )
    return numbers


def decode_varints(encoded: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode all rows produced by ``encode_varints`` into one flat array."""
    data, _ = joined_bytes(
        encoded.combine_chunks() if isinstance(encoded, pa.ChunkedArray) else encoded
    )
    numbers = np.empty(np.count_nonzero(data < 128), np.int64)
    num_decoded = 0
    while num_decoded < len(numbers):
        chunk = data[: 2 * SLICE_ROWS]
        padded = np.zeros(len(chunk) + 4, np.uint8)
        padded[1:-3] = chunk
        bounds = np.flatnonzero(padded[:-3] < 128)
        decoded = _decode_varints_at(
            np.ndarray(len(chunk), "<u4", padded, offset=1, strides=(1,)).copy(),
            bounds[:-1],
        )
        numbers[num_decoded : num_decoded + len(decoded)] = decoded
        data = data[bounds[-1] :]
        num_decoded = num_decoded + len(decoded)
    return numbers


class ShardPartitioner(NamedTuple):
    """Hash partitioner that distributes a topic's keys across ``shard_count`` shards."""

    topic: int
    shard_count: int

    def shards(self, keys: np.ndarray) -> np.ndarray:
        return ((hash_rows(keys) & 0xFFFFFFFF) * self.shard_count >> 32).view(np.int64)


def build_messages(
    address: ShardPartitioner, block_id: int, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Batch ``keys`` and ``values`` into one message per shard. Keys sorted by their first column compress best."""
    shards = address.shards(keys)
    order = stable_argsort(shards)
    return _build_message_batch(
        address.topic,
        block_id,
        shards[order],
        keys.take(order, axis=0),
        values.take(order, axis=0),
    )


def build_single_message(
    block_id: int, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Encode all rows of ``keys`` and ``values`` as a single message for storage."""
    return _build_message_batch(
        0, block_id, np.zeros(len(keys), np.int8), keys.copy(), values
    )


def _build_message_batch(
    topic: int, block_id: int, shards: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    shard_starts = np.flatnonzero(np.append(shards[:1] >= 0, shards[1:] != shards[:-1]))
    bounds = np.append(shard_starts, len(keys))
    first_column = keys[:, 0].copy()
    np.subtract(first_column[1:], first_column[:-1], out=keys[1:, 0])
    keys[shard_starts, 0] = first_column[shard_starts]
    columns = {
        "topic": np.full(len(shard_starts), topic, np.int32),
        "shard": shards[shard_starts].astype(np.int32),
        "block": np.full(len(shard_starts), block_id),
        "size": np.diff(bounds),
        "keys": encode_varints(keys.ravel(), bounds * keys.shape[1]),
        "values": encode_varints(values.ravel(), bounds * values.shape[1]),
    }
    return pa.record_batch(columns)


def decode_message_keys(messages: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode the keys of all messages into an array with one row per key."""
    sizes = messages["size"].to_numpy()
    keys = decode_varints(messages["keys"]).reshape(sizes.sum(), -1)
    deltas = np.ascontiguousarray(keys[:, 0])
    message_starts = sizes_to_offsets(sizes)[:-1]
    deltas[message_starts[1:]] -= np.add.reduceat(deltas, message_starts)[:-1]
    np.cumsum(deltas, out=keys[:, 0])
    return keys


def rank_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Given per-column ranks, return one index per distinct row in lexicographic order, and each row's dense rank."""
    ranks, *other_columns = columns
    if not other_columns:
        unique_indices = np.empty(ranks.max() + 1, np.int64)
        unique_indices[ranks] = np.arange(len(ranks))
    for column in other_columns:
        unique_indices, ranks = dense_ranks(ranks * (column.max() + 1) + column)
    return unique_indices, ranks


def _group_by_shard(messages_df: DataFrame) -> GroupedData:
    return messages_df.groupBy("topic", "shard")


def build_responses(messages: pa.Table, values: np.ndarray) -> pa.Table:
    """Build one response per message. ``values`` has one row per key, in ``decode_message_keys`` order."""
    encoded = encode_varints(
        values.ravel(), sizes_to_offsets(messages["size"].to_numpy()) * values.shape[1]
    )
    return messages.select(["topic", "shard", "block"]).append_column("values", encoded)


def sum_by_key(messages_df: DataFrame, key_names: Sequence[str]) -> DataFrame:
    """Return one decoded row per key with its values summed as ``count``, sorted within each shard."""
    column_names = [*key_names, "count"]

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        keys = decode_message_keys(shard)
        unique_indices, ranks = rank_rows(
            [low_cardinality_ranks(column) for column in keys.T]
        )
        return pa.table(
            [
                *keys[unique_indices].T,
                np.bincount(ranks, decode_varints(shard["values"])).astype(np.int64),
            ],
            column_names,
        )

    return _group_by_shard(messages_df).applyInArrow(
        aggregate_shard, ", ".join(f"{name} long" for name in column_names)
    )


def respond_with_sums(messages_df: DataFrame) -> DataFrame:
    """Respond to each single-column key with the sum of its values across all blocks."""

    def aggregate_shard(shard: pa.Table) -> pa.Table:
        _, ranks = dense_ranks(decode_message_keys(shard)[:, 0])
        return build_responses(
            shard,
            np.bincount(ranks, decode_varints(shard["values"])).astype(np.int64)[
                ranks, None
            ],
        )

    return _group_by_shard(messages_df).applyInArrow(aggregate_shard, RESPONSE_SCHEMA)


def table_to_messages(
    df: DataFrame, key_width: int, address: ShardPartitioner
) -> DataFrame:
    """Encode a table as messages. Key columns must come first, and all columns must be longs or doubles."""

    def encode_buffer(buffer: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(buffer)
        return build_messages(address, -1, rows[:, :key_width], rows[:, key_width:])

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(
                np.column_stack(
                    [column.to_numpy().view(np.int64) for column in batch.columns]
                )
            )
            if sum(map(len, buffer)) >= _ENTRIES_PER_BATCH:
                yield encode_buffer(buffer)
                buffer = []
        if buffer:
            yield encode_buffer(buffer)

    return df.mapInArrow(encode_partition, MESSAGE_SCHEMA)


def respond_from_tables(
    requests_df: DataFrame, entries_df: DataFrame, value_widths: Sequence[int]
) -> DataFrame:
    """Look up each requested key in its topic's ``table_to_messages`` output, returning zeros for missing keys."""

    def look_up_keys(requests: pa.Table, entries: pa.Table) -> pa.Table:
        if not len(requests):
            return requests.select(["topic", "shard", "block", "values"])
        keys = decode_message_keys(requests)
        values = decode_varints(entries["values"]).reshape(
            -1, value_widths[requests["topic"][0].as_py()]
        )
        entry_keys = decode_message_keys(entries) if len(entries) else keys[:0]
        index = HashTable.of(
            hash_rows(entry_keys), np.arange(len(values), dtype=np.int32)
        )
        return build_responses(
            requests,
            np.pad(values, ((0, 1), (0, 0))).take(index.get(hash_rows(keys)), axis=0),
        )

    return (
        _group_by_shard(requests_df)
        .cogroup(_group_by_shard(entries_df))
        .applyInArrow(look_up_keys, RESPONSE_SCHEMA)
    )


def locate_responses(
    replies: pa.Table, address: ShardPartitioner, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's decoded response rows for one topic, and the row index of each requested key."""
    topic_responses = replies.filter(pc.equal(replies["topic"], address.topic)).sort_by(
        "shard"
    )
    values = decode_varints(topic_responses["values"]).reshape(
        len(keys), -1 if len(keys) else 1
    )
    row_indices = np.empty(len(keys), np.int64)
    row_indices[stable_argsort(address.shards(keys))] = np.arange(len(keys))
    return values, row_indices


def read_responses(
    replies: pa.Table, address: ShardPartitioner, keys: np.ndarray
) -> np.ndarray:
    """Return a block's decoded response rows for one topic, in the order of the requested keys."""
    values, row_indices = locate_responses(replies, address, keys)
    return values.take(row_indices, axis=0)
