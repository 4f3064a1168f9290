"""Test the Jaccard similarity join against an all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    collect_by_id,
    reference_components,
    create_documents_df,
    apply_random_edits,
    generate_text,
    words_of,
)
from tillbook.llm import jaccard, word_blocks


def brute_force_components(texts, width, threshold):
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if left_set
        and len(left_set & right_set)
        >= Fraction(str(threshold)) * len(left_set | right_set)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), component_id)
        for doc_id, component_id in reference_components(
            range(len(texts)), edges
        ).items()
    }


def generate_near_duplicate_texts():
    """Generate near-duplicate chains and clusters of varying similarity, short texts sharing a line, and edge cases."""
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT.upper(),
        "a b",
        "A\tB",
        "b a",
        "É",
        "é",
    ]
    for _ in range(12):
        text = generate_text(rng, rng.choice([12, 60, 150]))
        texts += [
            text := apply_random_edits(rng, text, rng.randint(0, 3)) for _ in range(10)
        ]
    base_text = generate_text(rng, 130)
    boilerplate = generate_text(rng, 25)
    texts += [
        apply_random_edits(rng, base_text, rng.choice([1, 1, 1, 2, 5]))
        for _ in range(260)
    ]
    texts += [
        f"{generate_text(rng, rng.randint(0, 5))} {boilerplate}" for _ in range(60)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "threshold", "cramped"),
    [(3, 0.9, True), (5, 0.8, False), (1, 0.55, True)],
)
def test_components_match_brute_force_regardless_of_partitioning(
    spark, monkeypatch, width, threshold, cramped
):
    if cramped:
        monkeypatch.setattr(word_blocks, "WORDS_PER_BLOCK", 1)
        monkeypatch.setattr(word_blocks, "WORDS_PER_SHARD", 20_000)
        monkeypatch.setattr(jaccard, "GROUP_VOLUME", 2_000)
        monkeypatch.setattr(jaccard, "CROWD_SIZE", 5)
    texts = generate_near_duplicate_texts()
    result_df = jaccard.jaccard_components(
        create_documents_df(spark, texts), width, threshold
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == brute_force_components(texts, width, threshold)


def test_threshold_is_inclusive_and_null_and_duplicate_ids_are_preserved(spark):
    texts = [
        "a b c d e f g h i j",
        "a b c d e f g h i",
        "a b c d e f g h",
        "x",
        "y",
        "y",
        "x",
        "x",
        None,
    ]
    docs = create_documents_df(
        spark, texts, [3, 2, 1, 5, 5, 4, 6, None, None]
    ).withColumn("id", F.lit("old"))
    expected = [
        (3, 10, 2),
        (2, 9, 2),
        (1, 8, 1),
        (5, 1, 4),
        (5, 1, 4),
        (4, 1, 4),
        (6, 1, 4),
    ]
    assert_same_rows(
        jaccard.jaccard_components(docs, 1, 0.9),
        [*expected, (None, 1, None), (None, 0, None)],
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_outer_meetings = jaccard._outer_meetings

    def record_pair_count(*args):
        pairs_df = original_outer_meetings(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard, "_outer_meetings", record_pair_count)
    base_text = generate_text(rng, 200)
    docs = create_documents_df(
        spark,
        [f"{apply_random_edits(rng, base_text, 1)} copy{i}" for i in range(10_000)],
    )
    assert set(
        collect_by_id(jaccard.jaccard_components(docs), "component_id").values()
    ) == {0}
    # The cluster spans about 60 groups, so comparing them all would produce about 1,800 pairs.
    assert pair_counts[0] < 300


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = generate_text(random.Random(3), 90)
    docs = create_documents_df(
        spark,
        [f"{text} more", text, text, "other", None, None, text],
        [2, 1, 1, 3, 4, 5, None],
    )
    deduplicated_df = jaccard.drop_near_duplicates(
        docs.withColumn("component_id", F.lit("mine"))
    )
    assert_same_rows(
        deduplicated_df.drop("text"),
        [(doc_id, "mine") for doc_id in (1, 3, 4, 5, None)],
    )


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_corpus_without_words(spark, texts):
    assert_same_rows(
        jaccard.jaccard_components(create_documents_df(spark, texts)),
        [(i, 0, i) for i in range(len(texts))],
    )
