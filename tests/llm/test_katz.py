"""Test the distributed Katz backoff model against a plain Python implementation of the textbook recursion."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    collect_by_id,
    create_documents_df,
    generate_text,
    words_of,
)
from tillbook.llm import katz, word_blocks

START, END = "start of text", "end of text"


def extract_ngrams(text, order):
    tokens = [START] * (order - 1) + words_of(text) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def fit_reference_model(texts, order):
    counts_by_context = defaultdict(dict)
    discounts = {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
        discounts[n - 1] = dict(
            enumerate(katz.good_turing_freed(Counter(counts.values())))
        )
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def estimate_distribution(context):
        discounted = {
            word: count - discounts[len(context)].get(count, 0)
            for word, count in counts_by_context[context].items()
        }
        total = sum(counts_by_context[context].values()) + (
            discounted == counts_by_context[context]
        )
        lower_order_mass = (
            sum(probability(context[1:], word) for word in discounted) if context else 0
        )
        return {word: count / total for word, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / (1 - lower_order_mass)

    def probability(context, word):
        seen_probs, backoff_weight = estimate_distribution(context)
        return seen_probs.get(word) or backoff_weight * (
            probability(context[1:], word) if context else 1
        )

    return probability


def test_good_turing_discounts_sum_to_singleton_mass():
    count_of_counts = {1: 2000, 2: 450, 3: 190, 4: 105, 5: 68, 6: 48}
    discounts = katz.good_turing_freed(count_of_counts)
    assert 1 - discounts[1] == pytest.approx(
        (2 * 450 / 2000 - 6 * 48 / 2000) / (1 - 6 * 48 / 2000)
    )
    assert sum(
        discounts[count] * num_ngrams for count, num_ngrams in count_of_counts.items()
    ) == pytest.approx(2000)
    assert katz.good_turing_freed(count_of_counts | {6: 900})[5] == 0


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_model(spark, monkeypatch, tmp_path, order):
    monkeypatch.setattr(word_blocks, "WORDS_PER_SHARD", 9_000)
    monkeypatch.setattr(word_blocks, "_SAMPLE_ROWS", 5)
    monkeypatch.setattr(katz, "_BROADCAST_ROWS", 100)
    rng = random.Random(order)
    training = (
        [generate_text(rng, rng.randrange(60)) for _ in range(200)]
        + EDGE_CASE_TEXTS
        + ["ever the same"] * 30
    )
    texts = [
        *training,
        *(generate_text(rng, 40) for _ in range(30)),
        "ever so",
        LONG_TEXT,
    ]
    katz.train_katz(
        create_documents_df(spark, training), order, destination=str(tmp_path / "model")
    )
    scored_df = katz.score_texts(
        create_documents_df(spark, texts),
        katz.KatzModel.load(spark, str(tmp_path / "model")),
    )
    actual = collect_by_id(scored_df, "n_tokens", "n_known", "base_score", "score")

    probability = fit_reference_model(training, order)
    unigram_counts = Counter(
        ngram for text in training for ngram in extract_ngrams(text, 1)
    )
    smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
    for doc_id, text in enumerate(texts):
        counts = [unigram_counts[ngram] for ngram in extract_ngrams(text, 1)]
        base_score = sum(math.log10((count + 0.1) / smoothed_total) for count in counts)
        score = sum(
            math.log10(probability(ngram[:-1], ngram[-1]))
            for ngram in extract_ngrams(text, order)
        )
        assert actual[doc_id] == pytest.approx(
            (len(counts), sum(map(bool, counts)), base_score, score), rel=1e-9
        )

    vocabulary = [word for (word,) in unigram_counts] + ["never seen"]
    for ngram in (
        extract_ngrams("ever the same", order) + extract_ngrams(texts[-3], order)[:5]
    ):
        assert sum(
            probability(ngram[:-1], word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_empty_model_handles_empty_input_nulls_and_duplicates(spark):
    empty_df = create_documents_df(spark, [])
    model = katz.train_katz(empty_df)
    assert katz.score_texts(empty_df, model).collect() == []
    docs = create_documents_df(spark, ["a b", "a b", None], [1, 1, None]).withColumn(
        "score", F.lit("old")
    )
    assert_same_rows(
        katz.score_texts(docs, model),
        [(1, 3, 0, 0.0, 0.0)] * 2 + [(None, 1, 0, 0.0, 0.0)],
    )


def test_trains_and_scores_large_corpus_in_multiple_passes(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(katz, "_GRAMS_PER_PASS", 1_000)
    rng = random.Random(3)
    training = [generate_text(rng, rng.randrange(50)) for _ in range(100)]
    texts = [*training, *(generate_text(rng, 40) for _ in range(20)), None]
    model = katz.train_katz(create_documents_df(spark, training), 3)
    actual = collect_by_id(
        katz.score_texts(create_documents_df(spark, texts).repartition(6), model),
        "score",
    )

    probability = fit_reference_model(training, 3)
    expected = [
        sum(
            math.log10(probability(ngram[:-1], ngram[-1]))
            for ngram in extract_ngrams(text, 3)
        )
        for text in texts
    ]
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-9)
    assert (
        len({path.rpartition("/")[0] for path in model.table(spark, 2).inputFiles()})
        == 3
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_when_skewed_ngrams_span_shards(
    spark, monkeypatch, order
):
    monkeypatch.setattr(word_blocks, "WORDS_PER_SHARD", 400)
    rng = random.Random(order)
    training = [
        f"{generate_text(rng, 6)} out of the {generate_text(rng, 6)}"
        for _ in range(150)
    ] + ["ever the same"] * 120
    held_out = [
        f"{generate_text(rng, 9)} of the {generate_text(rng, 9)} out of the blue"
        for _ in range(150)
    ]
    texts = [
        *training,
        *held_out,
        *(text.replace("of the", "of ever") for text in training[:20]),
        "ever the",
        None,
    ]
    model = katz.train_katz(create_documents_df(spark, training), order)
    actual = collect_by_id(
        katz.score_texts(create_documents_df(spark, texts), model), "score"
    )

    probability = fit_reference_model(training, order)
    expected = [
        sum(
            math.log10(probability(ngram[:-1], ngram[-1]))
            for ngram in extract_ngrams(text, order)
        )
        for text in texts
    ]
    assert actual == pytest.approx(dict(enumerate(expected)), rel=1e-9)
    ngram_counts = Counter(
        ngram for text in training for ngram in extract_ngrams(text, order)
    )
    assert sorted(
        row["count"] for row in model.table(spark, order).collect()
    ) == sorted(ngram_counts.values())


def test_skewed_bigram_is_split_across_shards_and_derived_counts_are_not_stored(
    spark, monkeypatch
):
    monkeypatch.setattr(word_blocks, "WORDS_PER_SHARD", 400)
    training = [f"a{i} b{i} c{i} of the d{i}" for i in range(1000)]
    model = katz.train_katz(create_documents_df(spark, training), 3)
    sizes = [
        row["size"]
        for row in spark.read.parquet(f"{model.folder}/order=3")
        .select("size")
        .collect()
    ]
    assert sum(sizes) == 7000
    assert max(sizes) < 500
    # Of the 5,001 bigrams plus padding, only those ending in "of", "the" or padding are stored.
    assert model.table(spark, 2).count() == 1002
