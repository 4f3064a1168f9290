"""Contract tests for operators that add columns, covering edge-case rows and column name collisions."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    LONG_TEXT,
    byte_tokenizer,
    create_documents_df,
    word_tokenizer,
)
from tillbook.llm import (
    language,
    main_text,
    streaming_bpe,
    token_counts,
    toxicity,
    winnowing,
)


def _identify_languages(rows):
    return language.identify_languages(
        rows, language.fit_language_model(pa.array(["same"]), pa.array(["north"]))
    )


def _score_toxicity(rows):
    examples = pa.table(
        {"text": ["same", "grubnak"], "lang": ["north", None], "label": [0, 1]}
    )
    return toxicity.score_toxicity(rows, toxicity.fit_toxicity_model(examples))


def _round_trip(rows):
    vocabulary = streaming_bpe.Vocabulary.from_file(byte_tokenizer())
    return streaming_bpe.decode_ids(
        streaming_bpe.encode_texts(rows, vocabulary), vocabulary
    )


OPERATORS = {
    "main text": (lambda rows: main_text.extract_main_text(rows, "text"), ["text"]),
    "language": (_identify_languages, ["lang_pred", "score", "rejected"]),
    "token counts": (
        lambda rows: token_counts.count_tokens(rows, word_tokenizer()),
        ["n_tokens"],
    ),
    "toxicity": (_score_toxicity, ["score", "predicted"]),
    "fingerprints": (winnowing.add_fingerprints, ["fingerprint"]),
    "encoding": (_round_trip, ["ids", "decoded"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_edge_case_rows_and_overwrites_output_columns(spark, name):
    operator, output_columns = OPERATORS[name]
    passthrough_columns = ["input_0", "_place", "label"]
    input_df = create_documents_df(
        spark, [None, "", "same", "same", LONG_TEXT], [1, None, 3, 3, 4]
    )
    # Add a row whose text is deliberately invalid UTF-8.
    input_df = input_df.union(spark.sql("SELECT 5L, CAST(x'61ff62' AS STRING)"))
    input_df = input_df.withColumns(
        dict.fromkeys({*output_columns, *passthrough_columns} - {"text"}, F.lit("old"))
    )
    result_df = operator(input_df)
    assert result_df.columns == input_df.columns

    result_rows = result_df.collect()
    assert [row.doc_id for row in result_rows] == [1, None, 3, 3, 4, 5]
    assert {row[column] for row in result_rows for column in passthrough_columns} == {
        "old"
    }
    null_output, empty_output, first_output, duplicate_output, *other_outputs = [
        [row[column] for column in output_columns] for row in result_rows
    ]
    assert null_output == empty_output and first_output == duplicate_output
    assert all(
        value not in (None, "old")
        for values in (null_output, first_output, *other_outputs)
        for value in values
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, output_columns = OPERATORS[name]
    assert (
        operator(create_documents_df(spark, [])).select(*output_columns).collect() == []
    )
