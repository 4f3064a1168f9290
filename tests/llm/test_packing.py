"""Tests that sequence packing includes each token exactly once and respects all capacity limits."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    byte_tokenizer,
    create_documents_df,
)
from tillbook.llm.packing import (
    PACKING_RULES,
    PackingPolicy,
    assemble_sequences,
    tokenize_and_chunk,
    pack_pieces,
    vector_best_fit,
)
from tillbook.session import create_literal_df


@given(st.lists(st.integers(1, 14), max_size=40), st.sampled_from(PACKING_RULES))
def test_respects_capacity_limits_and_opens_sequences_only_when_needed(lengths, rule):
    def fits_capacity(piece_lengths):
        return (
            sum(piece_lengths) <= 20
            and len(piece_lengths) <= 4
            and sum(n**2 for n in piece_lengths) <= 200
        )

    lengths_by_sequence = {}
    policy = PackingPolicy(20, 4, 200, rule=rule)
    for length, sequence_id, offset in zip(
        lengths, *vector_best_fit(np.array(lengths), policy)
    ):
        assert sequence_id in lengths_by_sequence or not any(
            fits_capacity([*piece_lengths, length])
            for piece_lengths in lengths_by_sequence.values()
        )
        assert offset == sum(lengths_by_sequence.setdefault(sequence_id, []))
        lengths_by_sequence[sequence_id].append(length)
    assert all(map(fits_capacity, lengths_by_sequence.values()))


def test_weights_determine_sequence_assignment():
    lengths = np.array([7, 4, 4, 1])
    assert vector_best_fit(lengths, PackingPolicy(10, weights=(1, 1e-6, 1e-6)))[
        0
    ].tolist() == [0, 1, 1, 1]
    assert vector_best_fit(lengths, PackingPolicy(10, weights=(1e-6, 1e-6, 1)))[
        0
    ].tolist() == [0, 1, 1, 0]
    with pytest.raises(ValueError, match="between 0 and 6"):
        vector_best_fit(lengths, PackingPolicy(10, max_attention=40))


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, LONG_TEXT]
    documents_df = create_documents_df(spark, texts).withColumns(
        {"length": F.lit("old"), "piece": F.lit("old")}
    )
    packed_df = pack_pieces(
        tokenize_and_chunk(documents_df, byte_tokenizer(), 64),
        PackingPolicy(64),
        pieces_per_pool=1000,
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in assemble_sequences(packed_df).collect()
    }
    restored_ids = [[] for _ in texts]
    for piece in packed_df.orderBy("piece").collect():
        assert piece.start == len(restored_ids[piece.doc_id]) and (
            piece.length == 64 or piece.piece == 0
        )
        restored_ids[piece.doc_id] += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    tokenizer = Tokenizer.from_file(byte_tokenizer())
    assert restored_ids == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert max(map(len, sequences.values())) == 64 and sum(
        map(len, sequences.values())
    ) == sum(map(len, restored_ids))


def test_pooled_packing_is_near_optimal_and_preserves_other_columns(spark):
    rng = random.Random(1)
    lengths = sorted(
        min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(12_000)
    )
    rows = [(length, "mine", "old") for length in lengths]
    pieces_df = create_literal_df(spark, rows, "length int, pool string, offset string")
    packed_rows = pack_pieces(pieces_df, pieces_per_pool=4_000).collect()
    assert Counter((row.length, row.pool) for row in packed_rows) == Counter(
        (length, "mine") for length in lengths
    )
    assert len({row.sequence_id for row in packed_rows}) <= 1.003 * sum(lengths) / 2048


@pytest.mark.parametrize("ids", [[], [None, None, 7, 7]])
def test_packs_documents_with_null_and_duplicate_ids(spark, ids):
    packed_rows = pack_pieces(
        tokenize_and_chunk(
            create_documents_df(spark, ["a"] * len(ids), ids), byte_tokenizer()
        )
    ).collect()
    assert [(row.doc_id, row.offset) for row in packed_rows] == list(
        zip(ids, range(0, 8, 2))
    )
