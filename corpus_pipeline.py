"""Build a sequence packing plan from raw documents: filter by toxicity and language, deduplicate, then pack.

Each stage's output is checkpointed to Parquet, so losing an executor recomputes at most one stage's tasks. Every
stage handles nulls in any column, empty and very long texts, duplicate rows and an empty table. All stages but the
last only filter rows and preserve every input column, regardless of its name.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import jobs
from tillbook.llm.jaccard import drop_near_duplicates
from tillbook.llm.language import identify_languages, train_language_model
from tillbook.llm.toxicity import score_toxicity
from tillbook.storage.workspace import checkpoint_as_table, scratch_tables


def _filter_by_derived_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter on the columns ``transform`` adds, nesting the input columns in a struct so they are not overwritten."""
    return (
        transform(docs.select(F.struct("*").alias("document"), "text"))
        .filter(condition)
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Without labels, drop nothing."""
    model = jobs.build_toxicity_model(spark, sf_dir)
    return _filter_by_derived_columns(
        docs, lambda df: score_toxicity(df, model), "predicted = 0"
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in the ``lang`` column."""
    model = train_language_model(docs)
    return _filter_by_derived_columns(
        docs, lambda df: identify_languages(df, model), "NOT rejected"
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by Jaccard similarity >= 0.8 on five-word shingles, keeping one row with each cluster's lowest id."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. An empty text yields only the end token."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_copies),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages in order to the documents in ``sf_dir``."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return checkpoint_as_table(final_stage(spark, docs, sf_dir))
