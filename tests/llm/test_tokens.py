"""Tests for token counting, encoding and decoding, using the tokenizers library as the reference."""

import random
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.comparison import executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    collect_by_id,
    byte_tokenizer,
    create_documents_df,
    word_tokenizer,
)
from tillbook.llm import pretokens
from tillbook.llm.streaming_bpe import (
    StreamingDecoder,
    StreamingEncoder,
    Vocabulary,
    decode_ids,
    encode_texts,
    sufficient_lookahead,
)
from tillbook.llm.token_counts import count_tokens
from tillbook.session import create_literal_df

TEXTS = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, LONG_TEXT]
FRAGMENTS = [
    *" \n\t.'<|sl7é\u00a0\u2003\u0301Σ😀",
    "  ",
    "the",
    "'re",
    "'ll",
    "<|endoftext|>",
    "-" * 150,
    "ab" * 90,
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.from_file(byte_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_tokenizer())


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("path", "table_size"),
    [(word_tokenizer, 50), (word_tokenizer, 0), (byte_tokenizer, 9999)],
)
def test_token_counts_match_reference_for_any_table_size_without_shuffle(
    spark, path, table_size
):
    counts_df = count_tokens(
        create_documents_df(spark, TEXTS), path(), table_size=table_size
    )
    tokenizer = Tokenizer.from_file(path())
    assert collect_by_id(counts_df, "n_tokens") == {
        doc_id: len(encode_token_ids(tokenizer, text))
        for doc_id, text in enumerate(TEXTS)
    }
    assert "Exchange" not in executed_plan(counts_df)


@pytest.mark.parametrize("path", [byte_tokenizer, word_tokenizer])
def test_pretokenization_preserves_tokens_across_windows_and_cache_resets(
    monkeypatch, path
):
    monkeypatch.setattr(pretokens, "_WINDOW_BYTES", 7)
    monkeypatch.setattr(pretokens, "_CACHED_PRETOKENS", 20)
    tokenizer = pretokens.LibraryTokenizer(path())
    reference_tokenizer = Tokenizer.from_file(path())
    encoder = pretokens.CachedEncoder(tokenizer.cutter, tokenizer.encode)

    @settings(deadline=None)
    @given(st.lists(TEXT_STRATEGY, max_size=4))
    def assert_matches_reference(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        expected = [encode_token_ids(reference_tokenizer, text) for text in texts]
        assert (ids.tolist(), counts.tolist()) == (
            sum(expected, []),
            list(map(len, expected)),
        )

    assert_matches_reference()


def test_rejects_unsupported_tokenizer(tmp_path):
    prefix_space_tokenizer = Tokenizer.from_file(byte_tokenizer())
    path = str(tmp_path / "spacing.json")
    prefix_space_tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    prefix_space_tokenizer.save(path)
    for load in (pretokens.LibraryTokenizer, Vocabulary.from_file):
        with pytest.raises(ValueError, match="spacing.json"):
            load(path)


@settings(deadline=None, max_examples=300)
@given(TEXT_STRATEGY, st.integers(1, 300))
def test_streaming_encoder_matches_reference_for_any_chunk_size(
    vocabulary, library, text, chunk_size
):
    encoder = StreamingEncoder(vocabulary)
    ids = [
        token
        for chunk in batched(text, chunk_size)
        for token in encoder.feed("".join(chunk))
    ]
    assert ids + encoder.feed("", final=True) == encode_token_ids(library, text)


@pytest.mark.parametrize("alphabet", ["a", "etaoin", "-=", "ÃÂ", "\n ", "0123456789"])
def test_streams_long_pretoken_in_constant_memory(vocabulary, library, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=20_000))
    encoder = StreamingEncoder(vocabulary)
    ids = []
    for chunk in batched(text, 50):
        ids += encoder.feed("".join(chunk))
        assert encoder.held < 2 * vocabulary.lookahead + 25
    assert ids + encoder.feed("", final=True) == encode_token_ids(library, text)


def test_lookahead_equals_longest_merge_chain():
    assert sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert sufficient_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    with pytest.raises(ValueError, match="before it is made"):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


@settings(deadline=None)
@given(st.lists(st.integers(90, 255) | st.integers(0, 50_300), max_size=30))
def test_incremental_decoding_matches_reference(vocabulary, library, ids):
    decoder = StreamingDecoder(pa.array(vocabulary.spellings))
    text = "".join(decoder.feed(np.array([token])) for token in ids) + decoder.feed(
        np.array([]), final=True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_encode_decode_round_trip(spark, vocabulary, library):
    actual = collect_by_id(
        decode_ids(
            encode_texts(create_documents_df(spark, TEXTS), vocabulary), vocabulary
        ),
        "ids",
        "decoded",
    )
    assert actual == {
        doc_id: (encode_token_ids(library, text), text or "")
        for doc_id, text in enumerate(TEXTS)
    }
    invalid_ids_df = create_literal_df(
        spark, [(0, None), (1, [64, None, -5, 65])], "doc_id long, ids array<int>"
    )
    assert collect_by_id(decode_ids(invalid_ids_df, vocabulary), "decoded") == {
        0: "",
        1: "ab",
    }
