"""End-to-end tests for the corpus jobs and pipeline."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    create_documents_df,
    apply_random_edits,
    generate_text,
)
from tests.llm.test_classifiers import LABELLED_SCHEMA, generate_labelled_documents
from tillbook.llm import jobs, sql
from tillbook.llm.__main__ import main
from tillbook.session import create_literal_df
from tillbook.sources.tables import table_path


def test_near_duplicate_clusters_match_sql(spark, small_data):
    assert_matches_sql(
        jobs.near_copy_classes(spark, small_data),
        sql.NEAR_DUPLICATE_CLUSTERS,
        small_data,
    )


def test_likelihoods_match_sql_and_beat_baseline_on_held_out_texts(spark, medium_data):
    scored_df = jobs.document_likelihoods(spark, medium_data)
    assert_matches_sql(scored_df.drop("score"), sql.BASELINE_LIKELIHOODS, medium_data)
    assert (
        scored_df.filter("held_out")
        .agg(F.sum("score") > F.sum("base_score"))
        .first()[0]
    )


def test_likelihoods_depend_on_two_words_of_context(spark, tmp_path):
    # Both texts contain the same unigrams and bigrams.
    common_text, rare_text = "x a x b x", "x b x a x"
    create_documents_df(spark, [common_text] * 30 + [rare_text]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    scores = collect_by_id(jobs.document_likelihoods(spark, str(tmp_path)), "score")
    assert scores[0] > scores[30] + 1


def test_held_out_accuracy(spark, medium_data):
    labels_df = jobs.read_corpus_table(spark, medium_data, "labels")
    ground_truth_df = jobs.read_corpus_table(spark, medium_data).join(
        labels_df, "doc_id"
    )
    for job, is_correct in (
        (jobs.document_languages, "lang_pred = lang"),
        (jobs.document_toxicity, "predicted = toxic"),
    ):
        held_out_df = (
            job(spark, medium_data).filter("held_out").join(ground_truth_df, "doc_id")
        )
        assert held_out_df.agg(F.avg(F.expr(is_correct).cast("int"))).first()[0] > 0.94


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("page_texts", "pages"),
        ("document_fingerprints", "documents"),
        ("document_token_counts", "documents"),
        ("token_round_trips", "documents"),
        ("embedding_classes", "embeddings"),
    ],
)
def test_cli_writes_one_row_without_nulls_per_input_row(
    spark, small_data, tmp_path, job, table
):
    main([job, small_data, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert (
        output_df.dropna().count()
        == jobs.read_corpus_table(spark, small_data, table).count()
    )


def write_corpus(spark, folder, rows):
    df = create_literal_df(spark, rows, LABELLED_SCHEMA)
    df.select("doc_id", "toxic").write.parquet(table_path(str(folder), "labels"))
    conflicting_columns = dict.fromkeys(
        ["score", "predicted", "rejected", "document", "id", "length"], F.lit("mine")
    )
    df.drop("toxic").withColumns(conflicting_columns).write.parquet(
        table_path(str(folder), "documents")
    )
    return str(folder)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    # The insults are synthetic, like the rest of these texts.
    rng = random.Random(1)
    examples = list(generate_labelled_documents(1, 400))
    original = generate_text(rng, 200)
    injected_texts = {
        1000: f"{generate_text(rng, 80)} grubnak pfuzzle",
        1001: "这是一种没有学过的语言",
        1002: None,
        1003: "",
        1004: original,
        1005: original,
        1006: apply_random_edits(rng, original, 2),
        1007: generate_text(rng, 60_000, "south"),
        None: generate_text(rng, 50),
    }
    injected_rows = [
        (doc_id, text, None, None) for doc_id, text in injected_texts.items()
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*examples, *injected_rows, injected_rows[4]]
    )
    docs = jobs.read_corpus_table(spark, data_dir)
    toxic_ids = {doc_id for doc_id, *_, label in examples if label}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids | {1000}, {1001, 1002, 1003}, {1005, 1006}]
    ):
        before, after = set(docs.collect()), stage(spark, docs, data_dir).collect()
        assert (
            set(after) <= before
            and {row.doc_id for row in before - set(after)} == dropped_ids
        )
        docs = create_literal_df(spark, after, docs.schema)
    first_chunks_df = corpus_pipeline.run_pipeline(spark, data_dir).filter("piece = 0")
    assert_same_rows(
        first_chunks_df.select("doc_id"),
        [(doc_id,) for doc_id in collect_by_id(docs, "id")],
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_corpus(spark, tmp_path, [])).collect()
        == []
    )
