"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The classifier is more confident on languages that are common in its training data, so each language gets its own
threshold, calibrated on all held-out labelled documents. The language is detected from the text, so a score depends
only on the text.
"""

from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.kernels import iter_slices, sanitize_text, with_kernel_columns
from tillbook.llm.language import (
    LanguageModel,
    fit_language_model,
    train_language_model,
    filter_texts_with_letters,
)
from tillbook.llm.sampling import collect_texts, draw_rows, release_freed_memory
from tillbook.llm.text_cnn import TextCnn, hashed_words, sigmoid, train_cnn
from tillbook.operators.joins import join_on, lookup_join
from tillbook.storage.workspace import checkpoint

# Hold out one in this many labels from training, so that even a small corpus has calibration data.
_CALIBRATION_STRIDE = 5
# Logits are clipped to this magnitude and binned in steps of 0.1. Beyond it, scores saturate at 0 or 1.
_LARGEST_LOGIT = 40
# Strength of the prior that pulls a threshold towards its initial value, as an equivalent number of examples.
_THRESHOLD_PRIOR = 1.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier with per-language logit thresholds and a fallback threshold for all other text."""

    network: TextCnn | None
    languages: LanguageModel
    common_threshold: float = 0.0
    thresholds: dict[str, float] = field(default_factory=dict)

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the logits and detected languages for a batch of texts."""
        logits = (
            self.network.logits(hashed_words(texts))
            if self.network
            else np.zeros(len(texts))
        )
        return logits, self.languages.identify(texts)[0]

    def score(self, texts: pa.Array) -> np.ndarray:
        """Score a batch of texts. A score of 0.5 corresponds to the threshold for the text's language."""
        logits, languages = self.read(texts)
        return sigmoid(
            logits
            - [self.thresholds.get(lang, self.common_threshold) for lang in languages]
        )


def calibrate(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray, prior_mean: float
) -> float:
    """Find the threshold where weighted scores and labels sum equally, shrunk to ``prior_mean`` for small samples."""
    search_radius = weights.sum() / _THRESHOLD_PRIOR
    low = prior_mean - search_radius
    high = prior_mean + search_radius
    while high - low > 1e-6:
        mid = (low + high) / 2
        residual = weights @ (sigmoid(logits - mid) - labels) - _THRESHOLD_PRIOR * (
            mid - prior_mean
        )
        low, high = (mid, high) if residual > 0 else (low, mid)
    return (low + high) / 2


def fit_toxicity_model(
    examples: pa.Table, language_model: LanguageModel | None = None
) -> ToxicityModel:
    """Fit an uncalibrated model on the ``text`` and ``label`` columns.

    If ``language_model`` is omitted, it is fitted on all examples using the ``lang`` column.
    """
    labels = examples["label"].to_numpy()
    if language_model is None:
        language_model = fit_language_model(
            *filter_texts_with_letters(examples["text"], examples["lang"]),
            centroids_per_language=1,
        )
    if len(np.unique(labels)) < 2:
        return ToxicityModel(
            None,
            language_model,
            np.log((len(labels) - labels.sum() + 2) / (labels.sum() + 1)),
        )
    features = [
        text
        for texts in examples["text"].chunks
        for rows in iter_slices(texts)
        for text in hashed_words(texts[rows])
    ]
    del examples
    release_freed_memory()
    return ToxicityModel(train_cnn(features, labels), language_model)


def _calibrate_thresholds(
    model: ToxicityModel, holdout_df: DataFrame, toxic_rate: float
) -> ToxicityModel:
    """Calibrate thresholds on a histogram of all holdout logits, reweighted to the overall class distribution."""
    broadcast_model = holdout_df.sparkSession.sparkContext.broadcast(model)
    logits_df = with_kernel_columns(
        holdout_df,
        [F.col("text")],
        lambda texts: broadcast_model.value.read(texts),
        "logit double, spoken string",
    )
    logit_bin = F.round(
        F.greatest(F.least("logit", F.lit(_LARGEST_LOGIT)), F.lit(-_LARGEST_LOGIT)), 1
    )
    histogram = sorted(
        logits_df.groupBy("spoken", "label", logit_bin).count().collect()
    )
    broadcast_model.destroy()
    if len({row.label for row in histogram}) < 2:
        return model
    languages, labels, logits, counts = map(np.array, zip(*histogram, strict=True))
    holdout_rate = np.average(labels, weights=counts)
    weights = counts * np.where(
        labels, toxic_rate / holdout_rate, (1 - toxic_rate) / (1 - holdout_rate)
    )
    common_threshold = calibrate(logits, labels, weights, 0.0)
    masks = {lang: languages == lang for lang in set(languages.tolist())}
    thresholds = {
        lang: calibrate(logits[mask], labels[mask], weights[mask], common_threshold)
        for lang, mask in masks.items()
    }
    return replace(model, common_threshold=common_threshold, thresholds=thresholds)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    max_rows: int = 8_000,
    max_bytes: int = 20 << 20,
) -> ToxicityModel:
    """Train on a sample of labelled documents capped at ``max_rows`` (half per class) and ``max_bytes``.

    Thresholds are calibrated on all remaining labelled documents. ``train_language_model`` samples from all labelled
    documents with a per-language quota, so rare languages also get their own threshold.

    Labels other than 0 and 1 are ignored, an id with both labels is treated as toxic, and duplicates count once.
    ``lang`` only supplies language names and may be null. If either class is missing, no network is trained and every
    text is scored with the smoothed toxic rate, which is 1/3 when there are no examples.
    """
    raw_labels_df = labels.select(
        F.col(id_column).alias("key"), F.col(label_column).cast("int").alias("label")
    )
    labels_df = checkpoint(
        raw_labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    train_labels_df = labels_df.filter(
        F.pmod(F.hash("key"), F.lit(_CALIBRATION_STRIDE)) != 0
    )
    sample_df = F.broadcast(
        checkpoint(draw_rows(train_labels_df, "key", max_rows, "label"))
    )
    texts_df = documents.select(
        id_column, sanitize_text("text"), F.col("lang").cast("string")
    ).toDF("key", "text", "lang")
    language_model = train_language_model(
        lookup_join(texts_df, labels_df, ["key"]), centroids_per_language=1
    )
    model = fit_toxicity_model(
        collect_texts(texts_df.join(sample_df, "key").drop("key"), max_rows, max_bytes),
        language_model,
    )
    release_freed_memory()
    if model.network is None:
        return model
    holdout_labels_df = join_on(
        labels_df.filter("key IS NOT NULL"), sample_df.select("key"), ["key"], "anti"
    )
    return _calibrate_thresholds(
        model,
        lookup_join(texts_df, holdout_labels_df, ["key"]),
        labels_df.agg(F.avg("label")).first()[0],
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column between 0 and 1 and a ``predicted`` column that is 1 when ``score >= 0.5``.

    Text that is null, empty or has no words gets the baseline score of a padding-only input. Very long text is not
    truncated. All rows, including duplicates, and all other columns are preserved. Existing columns with the output
    names are overwritten. Empty input returns an empty DataFrame.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    scored_df = with_kernel_columns(
        documents,
        [sanitize_text(text)],
        lambda texts: [broadcast_model.value.score(texts)],
        "score double",
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
