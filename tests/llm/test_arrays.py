"""Test the array utilities against plain Python reference implementations."""

import tracemalloc
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import reference_components, create_documents_df
from tillbook.llm import arrays, parcels, word_blocks
from tillbook.llm.sampling import sample_texts

LONGS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)


@given(st.lists(st.lists(LONGS, max_size=9)))
def test_varints_round_trip(rows):
    numbers = np.array([number for row in rows for number in row], np.int64)
    encoded = parcels.encode_varints(
        numbers, arrays.sizes_to_offsets([len(row) for row in rows])
    )
    assert [
        parcels.decode_varints(encoded[i : i + 1]).tolist() for i in range(len(rows))
    ] == rows


def seven_bits_to_a_byte(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + seven_bits_to_a_byte(number >> 7)
    )


def test_varint_encoding_is_independent_of_slice_boundaries():
    size = arrays.SLICE_ROWS
    hashes = arrays.mix64(np.arange(3 * size))
    numbers = (hashes >> hashes % 64).tolist() + [
        2**bits - delta for bits in range(64) for delta in (0, 1)
    ]
    offsets = [
        0,
        0,
        5,
        size - 1,
        size,
        size,
        size + 1,
        3 * size,
        len(numbers),
        len(numbers),
    ]
    encoded = parcels.encode_varints(np.array(numbers, np.uint64), np.array(offsets))
    expected = [
        b"".join(map(seven_bits_to_a_byte, numbers[start:end]))
        for start, end in pairwise(offsets)
    ]
    assert encoded.to_pylist() == expected
    assert parcels.decode_varints(encoded).view(np.uint64).tolist() == numbers


def test_varint_round_trip_has_low_memory_overhead():
    numbers = np.arange(2_000_000) % 20_000
    tracemalloc.start()
    try:
        decoded = parcels.decode_varints(
            parcels.encode_varints(numbers, np.array([0, len(numbers)]))
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (decoded == numbers).all()
    assert peak_bytes < 1.5 * numbers.nbytes


def test_code_table_finds_most_frequent_words_on_first_probe():
    word_hashes = arrays.mix64(np.arange(340_000))
    table = word_blocks._build_code_table(word_hashes)
    assert (
        table.get(word_hashes) == np.arange(len(word_hashes)) + word_blocks.END + 1
    ).all()
    first_probes = word_hashes[:1_000] * arrays.GOLDEN_GAMMA >> 64 - table._slot_bits
    assert (table._slots(word_hashes[:1_000]) == first_probes).mean() > 0.99


@given(
    st.lists(
        st.lists(st.sampled_from([b"", b"\0", b"a", b"12345678", b"abcdefgh"])).map(
            b"".join
        )
    )
)
def test_span_hashes_match_only_for_equal_spans(spans):
    offsets = arrays.sizes_to_offsets([len(span) for span in spans])
    hashes = arrays.hash_spans(
        np.frombuffer(b"".join(spans), np.uint8), offsets[:-1], offsets[1:]
    ).tolist()
    assert len(set(spans)) == len(set(hashes)) == len(set(zip(spans, hashes)))


@given(st.sets(LONGS, max_size=40), st.lists(LONGS))
def test_hash_table_handles_collisions(stored_keys, lookup_keys):
    expected = {key: value for value, key in enumerate(stored_keys)}
    table = arrays.HashTable.of(
        np.array(list(expected), np.int64).view(np.uint64), np.arange(len(stored_keys))
    )
    keys = [*lookup_keys, *stored_keys]
    assert table.get(np.array(keys, np.int64).view(np.uint64)).tolist() == [
        expected.get(key, -1) for key in keys
    ]


def test_hash_table_is_not_quadratic_on_smallest_hashes():
    keys = np.sort(arrays.mix64(np.arange(2_000_000)))[:300_000]
    assert (
        arrays.HashTable.of(keys, np.arange(len(keys))).get(keys)
        == np.arange(len(keys))
    ).all()


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_connected_components_match_reference(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert dict(
        enumerate(arrays.label_components(30, left, right))
    ) == reference_components(range(30), edges)


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    texts_df = create_documents_df(
        spark, [f"text {i:05}" for i in range(900)] + ["hot"] * 500
    ).drop("doc_id")
    first, second = (
        sample_texts(df, 100, 500)["text"].to_pylist()
        for df in (texts_df, texts_df.repartition(7))
    )
    assert first == second and len(set(first)) == len(first) == 50


def test_sample_keeps_long_texts_untruncated_with_all_distinct_labels(spark):
    texts = [f"{i:03} " * 2_500 for i in range(40)] + ["too long " * 9_000]
    labelled_df = create_documents_df(spark, texts).selectExpr(
        "text", "explode(array('one', NULL, 'one')) AS label"
    )
    sample = sample_texts(labelled_df, 1_000, 100_000).to_pydict()
    assert sample["label"] == [None, "one"] * 5
    assert sample["text"][::2] == sample["text"][1::2] and set(sample["text"]) < set(
        texts[:-1]
    )
