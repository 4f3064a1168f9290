"""Test embedding deduplication against an all-pairs comparison, using random vectors with injected neighbours."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpus import collect_by_id, reference_components
from tillbook.llm import embedding_duplicates
from tillbook.llm.embedding_duplicates import embedding_components
from tillbook.llm.quantisation import (
    Balls,
    HammingIndex,
    Quantiser,
    learn_rotation,
    plan_search,
)
from tillbook.session import create_literal_df


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )


def embeddings(spark, rows):
    return create_literal_df(spark, rows, "vec_id long, embedding array<double>")


def build_adjacency_matrix(vectors):
    return (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


@pytest.mark.parametrize("lean", [0, 1])
def test_high_recall_and_no_false_positives_near_threshold(spark, lean):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((2000, 64)) + lean)
    vectors = np.vstack(
        [
            originals,
            generate_vectors_at_cosine(rng, originals[:1000], 0.9001),
            generate_vectors_at_cosine(rng, originals[1000:], 0.8999),
        ]
    )
    actual = collect_by_id(
        embedding_components(embeddings(spark, enumerate(vectors.tolist()))), "n_links"
    )
    degrees = np.array([actual[vec_id] for vec_id in range(len(vectors))])
    expected = build_adjacency_matrix(vectors).sum(axis=1)
    assert (degrees <= expected).all() and degrees.sum() >= 0.95 * expected.sum()


def test_dense_clusters_match_brute_force_when_tiled(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "TILE_ROWS", 60)
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((200, 32)))
    cluster_specs = (0, 0.999), (0, 0.92), (1, 0.95)
    clusters = [
        generate_vectors_at_cosine(rng, np.tile(base_vectors[i], (150, 1)), cosine)
        for i, cosine in cluster_specs
    ]
    vectors = rng.permutation(
        np.vstack([base_vectors, *clusters, *[base_vectors[:3]] * 20])
    )
    result_df = embedding_components(
        embeddings(spark, enumerate(vectors.tolist())), recall=1 - 1e-9
    )
    component_ids = reference_components(
        range(len(vectors)), np.argwhere(build_adjacency_matrix(vectors)).tolist()
    )
    expected = {
        i: (degree, component_ids[i], component_ids[i] == i)
        for i, degree in enumerate(build_adjacency_matrix(vectors).sum(axis=1))
    }
    assert collect_by_id(result_df, "n_links", "component_id", "kept") == expected


def generate_cluster_at_mean(rng, cluster_size, background_size):
    cluster = generate_vectors_at_cosine(
        rng, normalize_rows(np.ones((cluster_size, 64))), np.sqrt(0.89)
    )
    return np.vstack(
        [cluster, normalize_rows(rng.standard_normal((background_size, 64)) + 1)]
    )


@pytest.mark.parametrize(("crowded", "sample_rows"), [(1000, 8000), (40, 100)])
def test_recall_with_dense_cluster_at_mean(spark, crowded, sample_rows):
    vectors = generate_cluster_at_mean(np.random.default_rng(6), crowded, 2000)
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    actual = collect_by_id(
        embedding_components(embeddings_df, sample_rows=sample_rows), "n_links"
    )
    degrees = np.array([actual[vec_id] for vec_id in range(len(vectors))])
    expected = build_adjacency_matrix(vectors).sum(axis=1)
    assert (degrees <= expected).all() and degrees.sum() >= 0.98 * expected.sum()


def test_edges_inside_across_and_outside_core_are_counted_once(spark, monkeypatch):
    monkeypatch.setattr(embedding_duplicates, "TILE_ROWS", 60)
    rng = np.random.default_rng(7)
    angles = rng.normal(0, 1.6, 500)
    vectors = generate_vectors_at_cosine(
        rng,
        np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 30))),
        0.97,
    )
    actual = collect_by_id(
        embedding_components(
            embeddings(spark, enumerate(vectors.tolist())), recall=1 - 1e-9
        ),
        "n_links",
    )
    assert actual == dict(enumerate(build_adjacency_matrix(vectors).sum(axis=1)))


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1.0]),
        (21, [1e-300, 0.0]),
        (22, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = embeddings(
        spark, [*enumerate(invalid_vectors), *valid_rows]
    ).withColumn("kept", F.lit("old"))
    expected = [(20, 3, 20, True)] * 2 + [(None, 3, 20, False), (21, 3, 20, False)]
    assert_same_rows(
        embedding_components(embeddings_df),
        expected + [(i, 0, i, True) for i in (*range(12), 22)],
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(embeddings(spark, [])).collect() == []


def test_rotation_reduces_quantisation_loss_and_bits_are_balanced():
    points = np.random.default_rng(3).standard_normal((1000, 16)) * np.geomspace(
        3, 0.3, 16
    )
    initial, learned = (
        learn_rotation(points, np.random.default_rng(4), steps) for steps in (0, 30)
    )
    assert learned @ learned.T == pytest.approx(np.eye(16), abs=1e-9)
    assert ((np.abs(points @ learned) - 1) ** 2).sum() < (
        (np.abs(points @ initial) - 1) ** 2
    ).sum()
    shifted = normalize_rows(points + 2)
    bit_means = np.unpackbits(
        Quantiser.fit(shifted).codes(shifted).view(np.uint8), axis=1
    ).mean(axis=0)
    assert np.abs(bit_means - 0.5).max() < 0.12


@pytest.mark.parametrize("rows", [10**4, 10**7, 10**10])
def test_index_maintains_recall_across_corpus_sizes(rows):
    rng = np.random.default_rng(5)
    originals = normalize_rows(rng.standard_normal((3000, 64)))
    quantiser = Quantiser.fit(originals[:1000])
    index = HammingIndex.plan(rows, quantiser.flip_rate(0.9), 0.98)
    bit_diffs = quantiser.codes(originals[1000:]) ^ quantiser.codes(
        generate_vectors_at_cosine(rng, originals[1000:], 0.9)
    )
    assert len(index.first_met(bit_diffs, len(index.masks))) < 0.1 * len(bit_diffs)


@pytest.mark.parametrize("rows", [10**4, 10**6, 10**8])
def test_search_maintains_recall_in_and_around_dense_cluster_across_corpus_sizes(rows):
    rng = np.random.default_rng(8)
    sample, held_out = (generate_cluster_at_mean(rng, 1000, 2000) for _ in range(2))
    quantiser = Quantiser.fit(sample)
    core_radius, index = plan_search(
        sample, rows, quantiser, Balls.find(sample, 0.9), 0.9, 0.98
    )
    for left in (held_out[:1000], held_out[1000:]):
        right = generate_vectors_at_cosine(rng, left, 0.9)
        in_core = (
            np.maximum(quantiser.offsets(left), quantiser.offsets(right)) < core_radius
        )
        bit_diffs = quantiser.codes(left) ^ quantiser.codes(right)
        assert in_core.sum() + index.retrieved(bit_diffs[~in_core]) >= 0.97 * len(left)
