"""Pack documents into training sequences using best-fit vector bin packing (Panigrahy et al., 2011).

A sequence has three capacities: tokens, documents and attention cost. Without cross-document attention, that cost is
the sum of the squared chunk lengths. Chunks are processed longest first, and each is assigned to the best-fitting
open sequence with enough remaining capacity in all three dimensions.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.llm.arrays import sizes_to_offsets, concat_ranges
from tillbook.llm.kernels import ship_library, iter_slices, split_bytes, sanitize_text
from tillbook.llm.pretokens import CachedEncoder, LibraryTokenizer
from tillbook.storage.workspace import checkpoint_as_table

SEQUENCE_TOKENS = 2048
PACKING_RULES = ("residual_norm", "dot_product")

_ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class PackingPolicy:
    """Per-sequence capacities, their weights (in the same order) and the heuristic for choosing a sequence.

    ``max_attention`` defaults to the cost of a single full-length chunk. The ``residual_norm`` rule picks the sequence
    with the least capacity left after placement; ``dot_product`` picks the one whose remaining capacity vector best
    aligns with the chunk's demand vector. Both normalize each dimension by its total capacity.
    """

    max_tokens: int = SEQUENCE_TOKENS
    max_documents: int = 256
    max_attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: str = "residual_norm"

    def __post_init__(self):
        if (
            self.rule not in PACKING_RULES
            or self.capacity.min() < 1
            or min(self.weights) <= 0
        ):
            raise ValueError(
                f"Capacities and weights must be positive, and the rule one of {PACKING_RULES}."
            )

    @property
    def capacity(self) -> np.ndarray:
        max_attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return np.array([self.max_tokens, self.max_documents, max_attention])

    @property
    def longest_piece(self) -> int:
        return min(self.max_tokens, math.isqrt(self.capacity[2]))


def tokenize_and_chunk(
    documents_df: DataFrame,
    tokenizer_file: str,
    max_chunk_tokens: int = SEQUENCE_TOKENS,
    eos_token_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id``, and split it only if it exceeds ``max_chunk_tokens``.

    Returns the ID column, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids`` (little-endian 32-bit
    token IDs). A document's first chunk holds the remainder, so all later chunks are full.

    A null or empty text produces one chunk containing only the EOS token. Rows with null or duplicate IDs are
    processed normally. Other columns are not read. Empty input produces empty output.
    """
    ship_library(documents_df.sparkSession)
    tokenizer = LibraryTokenizer(tokenizer_file)
    encoder_bc = documents_df.sparkSession.sparkContext.broadcast(
        CachedEncoder(tokenizer.cutter, tokenizer.encode)
    )
    texts_df = documents_df.select(id_column, sanitize_text(text_column))
    schema = StructType(
        [
            texts_df.schema[0],
            *StructType.fromDDL("piece int, start long, length long, ids binary"),
        ]
    )

    def chunk_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in (batch.columns for batch in batches):
            for rows in iter_slices(texts):
                token_ids, token_counts = encoder_bc.value.encode(texts[rows])
                ids_with_eos = np.insert(
                    token_ids, np.cumsum(token_counts), eos_token_id
                ).astype(_ID_TYPE)
                chunk_counts = token_counts // max_chunk_tokens + 1
                doc_indices = np.repeat(np.arange(len(token_counts)), chunk_counts)
                chunk_indices = concat_ranges(np.zeros_like(token_counts), chunk_counts)
                ends = (
                    token_counts[doc_indices] % max_chunk_tokens
                    + 1
                    + chunk_indices * max_chunk_tokens
                )
                lengths = np.minimum(ends, max_chunk_tokens)
                chunks = split_bytes(
                    ids_with_eos, sizes_to_offsets(lengths) * _ID_TYPE.itemsize
                )
                columns = [
                    doc_ids[rows].take(doc_indices),
                    chunk_indices.astype(np.int32),
                    ends - lengths,
                    lengths,
                    chunks,
                ]
                yield pa.record_batch(columns, schema.names)

    return texts_df.mapInArrow(chunk_documents, schema)


def vector_best_fit(
    lengths: np.ndarray, policy: PackingPolicy
) -> tuple[np.ndarray, np.ndarray]:
    """Pack chunks in input order and return each chunk's zero-based sequence ID and offset within that sequence."""
    if not ((lengths >= 0) & (lengths <= policy.longest_piece)).all():
        raise ValueError(
            f"Every piece must have a length between 0 and {policy.longest_piece}."
        )
    capacity = policy.capacity
    scales = np.array(policy.weights) / capacity.astype(float) ** 2
    remaining = np.repeat(capacity[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, demand in enumerate(
        np.column_stack([lengths, np.ones_like(lengths), lengths**2])
    ):
        candidates = np.flatnonzero(remaining[0, :num_sequences] >= demand[0])
        candidates = candidates[
            (remaining[1][candidates] >= demand[1])
            & (remaining[2][candidates] >= demand[2])
        ]
        available = remaining.take(candidates, axis=1)
        if not len(candidates):
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        elif policy.rule == "residual_norm":
            sequence_id = candidates[
                np.argmin(scales @ (available - demand[:, None]) ** 2.0)
            ]
        else:
            sequence_id = candidates[
                np.argmax(
                    (scales * demand) @ available / np.sqrt(scales @ available**2.0)
                )
            ]
        sequence_ids[i], offsets[i] = (
            sequence_id,
            policy.max_tokens - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand
    return sequence_ids, offsets


def pack_pieces(
    chunks_df: DataFrame,
    policy: PackingPolicy | None = None,
    pieces_per_pool: int = 20_000,
) -> DataFrame:
    """Pack chunks by their ``length`` and add ``sequence_id`` and ``offset``, replacing columns with those names.

    Chunks are hash-partitioned by a generated row ID into pools that are packed independently. Each pool therefore
    reflects the corpus's length distribution, regardless of skewed IDs or duplicates, and ends with one underfilled
    sequence among thousands. Drop the ``ids`` column first to plan the packing without shuffling tokens.

    Chunks of equal length are placed in stored order, and ties go to the earliest sequence. Duplicate rows are each
    packed. A length that is null or fits no sequence raises an error. Empty input produces empty output.
    """
    ship_library(chunks_df.sparkSession)
    policy = policy or PackingPolicy()
    input_df = chunks_df.drop("sequence_id", "offset")
    length = F.col("length").cast("long")
    row_id = F.monotonically_increasing_id().alias("serial")
    checkpointed_df = checkpoint_as_table(
        input_df.select(F.struct("*").alias("row"), length, row_id)
    )
    num_pools = max(math.ceil(checkpointed_df.count() / pieces_per_pool), 1)
    schema = StructType(
        [
            checkpointed_df.schema["row"],
            *StructType.fromDDL("sequence_id long, offset long"),
        ]
    )

    def pack_pool(key: tuple[pa.Scalar, ...], pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("serial", "ascending")])
        sequence_ids, offsets = vector_best_fit(pool["length"].to_numpy(), policy)
        return pa.table(
            [pool["row"], sequence_ids * num_pools + key[0].as_py(), offsets],
            schema.names,
        )

    pooled_df = checkpointed_df.withColumn(
        "pool", F.pmod(F.xxhash64("serial"), F.lit(num_pools)).cast("int")
    )
    pools = pooled_df.repartitionById(num_pools, "pool").groupBy("pool")
    return pools.applyInArrow(pack_pool, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and the ``offsets`` where attention resets."""
    chunks = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    token_ids = F.aggregate(
        chunks["ids"], F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    return packed_df.groupBy("sequence_id").agg(
        token_ids.alias("ids"), chunks["offset"].alias("offsets")
    )
