"""Jobs that run each corpus operator with production settings over a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.embedding_duplicates import embedding_components
from tillbook.llm.jaccard import jaccard_components
from tillbook.llm.katz import score_texts, train_katz
from tillbook.llm.kernels import sanitize_text
from tillbook.llm.language import identify_languages, train_language_model
from tillbook.llm.main_text import extract_main_text
from tillbook.llm.packing import SEQUENCE_TOKENS, tokenize_and_chunk, pack_pieces
from tillbook.llm.pretokens import tokenizer_path
from tillbook.llm.streaming_bpe import Vocabulary, decode_ids, encode_texts
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tillbook.llm.winnowing import add_fingerprints
from tillbook.sources.tables import table_path
from tillbook.storage.paths import escape_glob

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# One in N documents is held out from training for model evaluation.
CLASSIFIER_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10
# Trigram model: each word is predicted from the previous two.
LANGUAGE_MODEL_ORDER = 3


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table, including files in all subdirectories."""
    return spark.read.option("recursiveFileLookup", True).parquet(
        escape_glob(table_path(data_dir, name))
    )


def held_out(folds: int) -> Column:
    """Flag documents in the holdout set using a checksum of their id. Documents with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % folds)
        .eqNullSafe(0)
        .alias("held_out")
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out(CLASSIFIER_FOLDS)
    )
    return train_toxicity_model(read_corpus_table(spark, data_dir), labels)


def build_packing_plan(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk to a training sequence, replacing its token ids with a checksum."""
    chunks = tokenize_and_chunk(
        documents, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length."""
    pages = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    documents = read_corpus_table(spark, data_dir)
    model = train_language_model(documents.filter(~held_out(CLASSIFIER_FOLDS)))
    predictions = identify_languages(documents.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out(CLASSIFIER_FOLDS), "lang_pred", "score", "rejected"
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequence packing plan for all documents."""
    return build_packing_plan(read_corpus_table(spark, data_dir), tokenizer_dir)


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the sequence length."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    token_counts = count_tokens(
        documents, tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    n_bytes = F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes")
    return token_counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    scored = score_toxicity(documents, build_toxicity_model(spark, data_dir))
    return scored.select("doc_id", held_out(CLASSIFIER_FOLDS), "score", "predicted")


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    return jaccard_components(
        read_corpus_table(spark, data_dir), words=3, threshold=0.9
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints and their positions."""
    return add_fingerprints(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).drop("text")


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz model trained without the holdout set."""
    documents = read_corpus_table(spark, data_dir)
    model = train_katz(
        documents.filter(~held_out(LANGUAGE_MODEL_FOLDS)), LANGUAGE_MODEL_ORDER
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    columns = [
        "doc_id",
        held_out(LANGUAGE_MODEL_FOLDS),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    ]
    return score_texts(documents, model).select(*columns)


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and mark which to keep in each cluster."""
    return embedding_components(read_corpus_table(spark, data_dir, "embeddings"))


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the text decoded from them."""
    vocabulary = Vocabulary.from_file(tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    encoded = encode_texts(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), vocabulary
    )
    return decode_ids(encoded.drop("text"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
