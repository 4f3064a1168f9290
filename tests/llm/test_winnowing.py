"""Tests that winnowing matches a naive reference implementation and meets its match detection guarantee."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text
from tillbook.llm.winnowing import (
    KGRAM_SIZE,
    WINDOW_SIZE,
    add_fingerprints,
    fingerprint_similarity,
    rolling_hashes,
    matching_positions,
    winnow,
)
from tillbook.session import create_literal_df


def reference_fingerprints(text, kgram_size, window_size):
    kgram_size = min(kgram_size, len(text))
    hashes = (
        [
            rolling_hashes(text[i : i + kgram_size], kgram_size)[0]
            for i in range(len(text) - kgram_size + 1)
        ]
        if text
        else []
    )
    windows = (
        range(len(hashes))[start : start + window_size]
        for start in range(max(len(hashes) - window_size, 0) + 1)
    )
    positions = sorted(
        {min(window, key=lambda i: (hashes[i], -i)) for window in windows if window}
    )
    return [[hashes[i] for i in positions], positions]


@given(st.text("ab\0😀", max_size=60), st.integers(1, 5), st.integers(1, 9))
def test_selects_rightmost_minimum_hash_per_window(text, kgram_size, window_size):
    assert [
        array.tolist() for array in winnow(text, kgram_size, window_size)
    ] == reference_fingerprints(text, kgram_size, window_size)


def test_long_text_matches_reference_across_segment_boundaries():
    text = generate_text(random.Random(1), 11_000)
    assert len(text) > 1 << 16
    assert [array.tolist() for array in winnow(text)] == reference_fingerprints(
        text, KGRAM_SIZE, WINDOW_SIZE
    )


@given(
    st.text(
        min_size=KGRAM_SIZE + WINDOW_SIZE - 1, max_size=KGRAM_SIZE + WINDOW_SIZE - 1
    ),
    st.lists(st.text(), min_size=4, max_size=4),
)
def test_detects_shared_passage_at_guarantee_threshold(passage, affixes):
    left_hashes, right_hashes = (
        winnow(prefix + passage + suffix)[0]
        for prefix, suffix in (affixes[:2], affixes[2:])
    )
    assert set(left_hashes) & set(right_hashes)


def test_fingerprint_similarity_and_matching_positions(spark):
    rng = random.Random(2)
    first, second, third = (
        generate_text(rng, 600, language) for language in ("north", "south", "east")
    )
    pairs = [
        (first, first),
        (None, ""),
        (first, None),
        (first, second),
        (first + second, third + first),
    ]
    fingerprints_df = add_fingerprints(
        create_literal_df(spark, pairs, "a string, b string"),
        {"of_a": "a", "of_b": "b"},
    )
    fingerprint_columns = F.col("of_a"), F.col("of_b")
    similarities, positions = zip(
        *fingerprints_df.select(
            fingerprint_similarity(*fingerprint_columns),
            matching_positions(*fingerprint_columns),
        ).collect()
    )
    assert similarities == (1, 1, 0, 0, pytest.approx(1 / 3, abs=0.05))
    assert {position.right - position.left for position in positions[-1]} == {
        len(third)
    }
