"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character n-grams. Training vectors are clustered
per language to support multiple scripts or styles, and a text is assigned the language of the centroid with the highest
cosine similarity. It is rejected if it is much further from that centroid than the centroid's training texts are.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import sizes_to_offsets, concat_ranges, segment_sums
from tillbook.llm.kernels import (
    ship_library,
    iter_slices,
    sanitize_text,
    with_kernel_columns,
)
from tillbook.llm.letters import fold_letters
from tillbook.llm.sampling import release_freed_memory, sample_texts

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3

# The feature index and the text's row index within its slice are packed into one 32-bit key.
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERING_PASSES = 6
_TEXTS_PER_CENTROID = 25
# Caps the size of the broadcast model, since each centroid takes half a megabyte.
_MAX_CENTROIDS = 1024


@dataclass(frozen=True)
class _Vectors:
    """Sparse vectors in CSR format: feature indices, weights and row offsets (``bounds``)."""

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def joined(cls, batches: Iterator["_Vectors"]) -> "_Vectors":
        columns = zip(
            *((batch.features, batch.weights, batch.sizes) for batch in batches),
            strict=True,
        )
        features, weights, sizes = map(np.concatenate, columns)
        return cls(features, weights, sizes_to_offsets(sizes))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def __getitem__(self, rows: np.ndarray | slice) -> "_Vectors":
        indices = concat_ranges(self.bounds[:-1][rows], self.sizes[rows])
        return _Vectors(
            self.features[indices],
            self.weights[indices],
            sizes_to_offsets(self.sizes[rows]),
        )

    def unit_tf_idf(self, idf: np.ndarray) -> "_Vectors":
        weights = (1 + np.log(self.weights)) * idf[self.features]
        norms = np.sqrt(segment_sums(weights * weights, self.bounds))
        return _Vectors(
            self.features, weights / np.repeat(norms, self.sizes), self.bounds
        )

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        features = self.features.astype(np.intp)
        return np.column_stack(
            [
                segment_sums(centroid[features] * self.weights, self.bounds)
                for centroid in centroids
            ]
        )

    def centroids(self, cluster_ids: np.ndarray) -> np.ndarray:
        """Return the L2-normalized mean of each non-empty cluster, ordered by cluster ID."""
        clusters = (
            self[cluster_ids == cluster_id] for cluster_id in np.unique(cluster_ids)
        )
        sums = np.array(
            [
                np.bincount(rows.features, rows.weights, _NUM_FEATURES)
                for rows in clusters
            ],
            np.float32,
        )
        return sums / np.linalg.norm(sums, axis=1, keepdims=True)


def _count_ngrams(texts: pa.Array) -> _Vectors:
    """Count the hashed n-grams of each text in a slice, skipping n-grams that contain no letters."""
    letters, offsets = fold_letters(texts)
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(offsets)
    )
    hashes = np.zeros(len(letters) + 1, np.uint32)
    has_letter = np.zeros(len(letters) + 1, bool)
    keys = []
    for i in range(MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] + letters[i:] + 1) * _HASH_MULTIPLIER
        has_letter = has_letter[:-1] | (letters[i:] != 0)
        keys.append(
            (row_keys[i:] | hashes >> 32 - _FEATURE_BITS)[
                has_letter & (row_keys[i:] == row_keys[: len(hashes)])
            ]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    )
    return _Vectors(
        unique_keys.astype(np.uint16), counts.astype(np.float32), row_offsets
    )


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier with a language label and a rejection radius for each centroid.

    Short texts cannot reach a high similarity with any centroid, so distances are normalized by feature count.
    ``ceilings[c, k - 1]`` is the maximum cosine similarity between centroid c and a vector with k features, and a
    text's distance is ``1 - similarity / ceiling``.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    ceilings: np.ndarray
    radii: np.ndarray

    def nearest(self, vectors: _Vectors) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the nearest centroid's index, cosine similarity and distance for each n-gram count vector."""
        similarities = vectors.unit_tf_idf(self.idf).cosines(self.centroids)
        centroid_ids = similarities.argmax(axis=1)
        scores = np.minimum(similarities.max(axis=1), 1).astype(float)
        return (
            centroid_ids,
            scores,
            np.clip(1 - scores / self.ceilings[centroid_ids, vectors.sizes - 1], 0, 1),
        )

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the predicted language, cosine similarity and rejection flag for each text in a slice."""
        vectors = _count_ngrams(texts)
        has_no_letters = vectors.sizes == 0
        if not self.languages:
            return (
                np.full(len(texts), UNDETERMINED, object),
                np.zeros(len(texts)),
                has_no_letters,
            )
        centroid_ids, scores, distances = self.nearest(vectors)
        predictions = np.where(
            has_no_letters, UNDETERMINED, np.array(self.languages, object)[centroid_ids]
        )
        return (
            predictions,
            scores,
            has_no_letters | (distances > self.radii[centroid_ids]),
        )


def _spherical_k_means(vectors: _Vectors, max_clusters: int) -> np.ndarray:
    num_vectors = len(vectors.sizes)
    cluster_ids = np.arange(num_vectors) % np.clip(
        num_vectors // _TEXTS_PER_CENTROID, 1, max_clusters
    )
    for _ in range(_CLUSTERING_PASSES):
        cluster_ids = vectors.cosines(vectors.centroids(cluster_ids)).argmax(axis=1)
    return cluster_ids


def _document_frequencies(texts: pa.Array) -> np.ndarray:
    """Count the texts that contain each feature."""
    return sum(
        np.bincount(_count_ngrams(texts[rows]).features, minlength=_NUM_FEATURES)
        for rows in iter_slices(texts)
    )


def _idf(doc_freqs: np.ndarray, num_docs: int) -> np.ndarray:
    return (np.log((1 + num_docs) / (1 + doc_freqs)) + 1).astype(np.float32)


def fit_language_model(
    texts: pa.Array,
    labels: pa.Array,
    centroids_per_language: int = 4,
    idf: np.ndarray | None = None,
) -> LanguageModel:
    """Fit centroids and return an uncalibrated model whose radii reject nothing.

    Every text must contain a letter. If ``idf`` is omitted, it is computed from ``texts``. Texts closer to another
    language's mean than to their own are treated as mislabelled and excluded from clustering.
    """
    if not len(texts):
        return LanguageModel(np.empty(0), [], np.empty(0), np.empty(0), np.empty(0))
    classes, label_ids = np.unique(
        labels.to_numpy(zero_copy_only=False), return_inverse=True
    )
    if len(classes) * centroids_per_language > _MAX_CENTROIDS:
        raise ValueError(
            f"{len(classes)} languages would need more than {_MAX_CENTROIDS} centroids."
        )
    if idf is None:
        idf = _idf(_document_frequencies(texts), len(texts))
    vectors = _Vectors.joined(
        _count_ngrams(texts[rows]).unit_tf_idf(idf) for rows in iter_slices(texts)
    )
    means = vectors.centroids(label_ids)
    is_inlier = (
        np.concatenate(
            [vectors[rows].cosines(means).argmax(axis=1) for rows in iter_slices(texts)]
        )
        == label_ids
    )

    languages, centroids = [], []
    for label_id in np.unique(label_ids[is_inlier]):
        class_vectors = vectors[is_inlier & (label_ids == label_id)]
        centroids.extend(
            class_vectors.centroids(
                _spherical_k_means(class_vectors, centroids_per_language)
            )
        )
        languages += [classes[label_id]] * (len(centroids) - len(languages))
    max_similarities = np.sqrt(np.cumsum(np.sort(centroids)[:, ::-1] ** 2, axis=1))
    return LanguageModel(
        idf, languages, np.array(centroids), max_similarities, np.ones(len(languages))
    )


def _corpus_idf(labelled_df: DataFrame) -> np.ndarray:
    """Compute IDF over all rows. Each task emits at most one count per feature, regardless of partition size."""
    ship_library(labelled_df.sparkSession)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for (texts,) in (batch.columns for batch in batches):
            doc_freqs += _document_frequencies(texts)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    counts_df = labelled_df.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    features, doc_freqs = (
        column.to_numpy()
        for column in counts_df.groupBy("feature").sum("holders").toArrow().columns
    )
    return _idf(np.bincount(features, doc_freqs, _NUM_FEATURES), labelled_df.count())


def _calibrate_radii(
    model: LanguageModel, labelled_df: DataFrame, tolerance: float
) -> LanguageModel:
    model_bc = labelled_df.sparkSession.sparkContext.broadcast(model)
    output_ddl = "centroid long, cosine double, distance double"
    scored_df = with_kernel_columns(
        labelled_df,
        [F.col("text")],
        lambda texts: model_bc.value.nearest(_count_ngrams(texts)),
        output_ddl,
    )
    correct_df = scored_df.filter(
        (F.col("cosine") > 0)
        & (F.col("label") == F.lit(model.languages)[F.col("centroid")])
    )
    mean_by_centroid = dict(
        correct_df.groupBy("centroid").agg(F.round(F.avg("distance"), 6)).collect()
    )
    mean_distances = np.array(
        [
            mean_by_centroid.get(centroid_id, 0.0)
            for centroid_id in range(len(model.languages))
        ]
    )
    return replace(model, radii=mean_distances + tolerance * (1 - mean_distances))


def train_language_model(
    documents_df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    centroids_per_language: int = 4,
    tolerance: float = 0.75,
    max_rows: int = 4_000,
    max_bytes: int = 12 << 20,
) -> LanguageModel:
    """Train a language identification model on the rows with a non-null label.

    Document frequencies and radii use all labelled rows. Centroids are fitted on a sample of at most ``max_rows``
    distinct texts and ``max_bytes``, with an equal quota per language. ``tolerance`` interpolates each radius between
    the mean distance of the centroid's correctly classified texts (0) and the maximum possible distance (1).
    """
    texts_df = documents_df.select(
        sanitize_text(text_column).alias("text"),
        F.col(label_column).cast("string").alias("label"),
    )
    labelled_df = texts_df.filter("label IS NOT NULL")
    idf = _corpus_idf(labelled_df)
    examples = filter_texts_with_letters(
        *sample_texts(labelled_df, max_rows, max_bytes, "label").columns
    )
    release_freed_memory()
    model = fit_language_model(*examples, centroids_per_language, idf)
    del examples
    release_freed_memory()
    return _calibrate_radii(model, labelled_df, tolerance) if model.languages else model


def filter_texts_with_letters(
    texts: pa.ChunkedArray, labels: pa.ChunkedArray
) -> tuple[pa.Array, pa.Array]:
    """Return the texts and labels of rows that have a non-null label and at least one letter."""
    pairs = zip(texts, labels, strict=True)
    mask = pa.array(
        [
            label.is_valid and any(map(str.isalpha, text.as_py()))
            for text, label in pairs
        ],
        pa.bool_(),
    )
    return texts.combine_chunks().filter(mask), labels.combine_chunks().filter(mask)


def identify_languages(
    documents_df: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` (the text matches no trained language).

    Texts that are null, empty or contain no letters are labelled ``und``, score 0 and are rejected. A model with no
    centroids labels all other texts ``und`` too, but does not reject them. Long texts are not truncated. Ties go to
    the language that sorts first. All rows, including duplicates, and all other columns are preserved; existing
    columns with the output names are replaced. Empty input produces empty output.
    """
    model_bc = documents_df.sparkSession.sparkContext.broadcast(model)
    output_ddl = "lang_pred string, score double, rejected boolean"
    return with_kernel_columns(
        documents_df,
        [sanitize_text(text_column)],
        lambda texts: model_bc.value.identify(texts),
        output_ddl,
    )
