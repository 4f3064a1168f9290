"""Test the language and toxicity models on held-out texts. The languages and insults are synthetic."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    create_documents_df,
    generate_text,
)
from tillbook.llm import text_cnn
from tillbook.llm.language import (
    fit_language_model,
    identify_languages,
    train_language_model,
)
from tillbook.llm.toxicity import calibrate, score_toxicity, train_toxicity_model
from tillbook.session import create_literal_df

INSULTS = {
    "north": ["grubnak", "pfuzzle"],
    "south": ["wexydo", "fudgewit"],
    "east": ["бяка", "фуфло"],
}
LABELLED_SCHEMA = "doc_id long, text string, lang string, toxic int"


def generate_labelled_documents(seed, count):
    rng = random.Random(seed)
    for doc_id in range(count):
        lang = rng.choice(list(SYLLABLES))
        toxic = int(rng.random() < 0.2)
        words = generate_text(rng, rng.randint(20, 120), lang).split() + rng.choices(
            INSULTS[lang], k=2 * toxic
        )
        yield doc_id, " ".join(rng.sample(words, len(words))), lang, toxic


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [
        (None, None, None, None),
        (900, None, "north", 0),
        (901, "123", "digits", None),
        (902, "la mi", None, 0),
    ]
    return create_literal_df(
        spark,
        [*generate_labelled_documents(1, 600), *edge_cases, *edge_cases],
        LABELLED_SCHEMA,
    )


def test_identifies_languages_of_held_out_texts(spark, training):
    model = train_language_model(training)
    assert set(model.languages) == set(SYLLABLES) and len(model.centroids) > len(
        SYLLABLES
    )
    actual = identify_languages(
        create_literal_df(spark, generate_labelled_documents(2, 200), LABELLED_SCHEMA),
        model,
    ).collect()
    assert all(
        row.lang_pred == row.lang and not row.rejected and 0.3 < row.score <= 1
        for row in actual
    )

    rng = random.Random(3)
    unknown_texts = ["这是中文", "xwxp fjyy pwwfx jyxd", "12 + 3", None]
    mixed_text = f"{generate_text(rng, 50, 'north')} {generate_text(rng, 100_000, 'east').upper()}"
    actual = collect_by_id(
        identify_languages(
            create_documents_df(spark, [*unknown_texts, mixed_text]), model
        ),
        "lang_pred",
        "rejected",
    )
    assert (
        actual[0][1]
        and actual[1][1]
        and actual[2] == actual[3] == ("und", True)
        and actual[4] == ("east", False)
    )


def test_language_model_handles_multiple_scripts_and_label_noise():
    rng = random.Random(4)
    sources = (
        [("north", "both")] * 80
        + [("east", "both")] * 80
        + [("south", "south")] * 80
        + [("south", "both")] * 10
    )
    texts = pa.array([generate_text(rng, 60, source) for source, _ in sources])
    model = fit_language_model(texts, pa.array([label for _, label in sources]))
    predictions, cosines, _ = model.identify(
        pa.array(
            [generate_text(rng, 200, source) for source in ("north", "east", "south")]
        )
    )
    assert predictions.tolist() == ["both", "both", "south"] and cosines.min() > 0.85


def test_empty_language_model_rejects_only_texts_without_letters(spark, training):
    result_df = identify_languages(
        create_documents_df(spark, ["la mi", "7"]),
        train_language_model(training.limit(0)),
    )
    assert collect_by_id(result_df, "lang_pred", "score", "rejected") == {
        0: ("und", 0, False),
        1: ("und", 0, True),
    }


def test_predicts_toxicity_of_held_out_texts(spark, training):
    model = train_toxicity_model(training, training)
    assert set(SYLLABLES) <= set(model.thresholds)
    long_text = generate_text(random.Random(5), 150_000)
    edge_cases = [
        (1000, long_text, None, 0),
        (1001, f"{long_text} GRUBNAK, pfuzzle!", None, 1),
        (1002, None, None, 0),
    ]
    actual = score_toxicity(
        create_literal_df(
            spark, [*generate_labelled_documents(2, 300), *edge_cases], LABELLED_SCHEMA
        ),
        model,
    ).collect()
    assert all(
        row.predicted == row.toxic == (row.score >= 0.5) and 0 <= row.score <= 1
        for row in actual
    )


def test_rare_language_gets_its_own_threshold(spark):
    rng = random.Random(7)
    languages = ["east"] * 3 + ["north"] * 6000
    rows = [
        (i, generate_text(rng, 20, lang) + " grubnak" * (i % 2), lang, i % 2)
        for i, lang in enumerate(languages)
    ]
    corpus_df = create_literal_df(spark, rows, LABELLED_SCHEMA)
    model = train_toxicity_model(corpus_df, corpus_df, max_rows=100)
    assert set(model.languages.languages) == set(model.thresholds) == {"east", "north"}


@pytest.mark.parametrize(
    ("kept", "verdict"), [("false", 0), ("toxic = 0", 0), ("toxic = 1", 1)]
)
def test_toxicity_model_handles_missing_classes(spark, training, kept, verdict):
    model = train_toxicity_model(training, training.filter(kept))
    assert collect_by_id(
        score_toxicity(create_documents_df(spark, ["grubnak", None]), model),
        "predicted",
    ) == {0: verdict, 1: verdict}


def test_calibration_adapts_threshold_to_shifted_logits():
    labels = np.arange(400) % 2
    logits = np.where(labels, 9.0, 3.0)
    assert calibrate(logits, labels, np.ones(400), 0.0) == pytest.approx(6, abs=0.5)
    assert abs(calibrate(logits[:2], labels[:2], np.ones(2), 0.0)) < 1


def test_cnn_gradients_and_chunked_pooling(monkeypatch):
    _, texts, _, labels = zip(*generate_labelled_documents(6, 12))
    words, labels = text_cnn.hashed_words(pa.array(texts)), np.array(labels)
    trained = text_cnn.train_cnn(words, labels, steps=2)
    network = text_cnn.TextCnn(
        *(
            weights.astype(float)
            for weights in (trained.embeddings, *trained.dense_weights)
        )
    )

    def compute_numerical_gradient(weights, index):
        losses = []
        for step in (1e-3, -2e-3, 1e-3):
            weights[index] += step
            losses.append(
                np.logaddexp(0, network.logits(words) * (1 - 2 * labels)).sum()
            )
        return (losses[0] - losses[1]) / 2e-3

    dense_grads, rows, embedding_grads = network.gradients(words, labels)
    for weights, gradient in zip(network.dense_weights, dense_grads):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        assert gradient[index] == pytest.approx(
            compute_numerical_gradient(weights, index), rel=0.05
        )
    row = rows[np.abs(embedding_grads[:, 0]).argmax()]
    assert embedding_grads[rows == row, 0].sum() == pytest.approx(
        compute_numerical_gradient(network.embeddings, (row, 0)), rel=0.2
    )

    unchunked_logits = network.logits(words)
    monkeypatch.setattr(text_cnn, "_WORDS_AT_ONCE", 7)
    assert [network.logits([text])[0] for text in words] == pytest.approx(
        unchunked_logits
    )
    assert network.logits(words) == pytest.approx(unchunked_logits)


def test_fit_language_model_has_bounded_peak_memory():
    rng = random.Random(4)
    languages = list(SYLLABLES) * 6_000
    texts = pa.array([generate_text(rng, 30, language) for language in languages])
    tracemalloc.start()
    try:
        model = fit_language_model(texts, pa.array(languages), centroids_per_language=1)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.languages == sorted(SYLLABLES)
    assert peak_bytes < 13 * texts.nbytes
