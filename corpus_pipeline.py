"""Build training sequences from raw documents: filter, deduplicate documents and passages, redact and pack.

Each stage takes a session, the previous stage's output and the data directory. All but the last preserve the input
columns. Each result is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back, so losing an executor
recomputes at most part of one stage. Every stage accepts empty input.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.llm import jaccard_join, packing, quality, secret_scan, substrings
from chartwright.llm.documents import settle
from chartwright.llm.queries import (
    END_ID,
    PASSAGE_WORDS,
    SEQUENCE_TOKENS,
    TOKENIZER_FILE,
    learn_abuse_terms,
    read_documents,
)
from chartwright.llm.segments import vocabulary_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the latest quality policy, including those with null or empty text.

    If the data directory contains labels, they are first used to learn abusive terms for each language.
    """
    return quality.filter_by_policy(
        docs, learned_terms=learn_abuse_terms(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per cluster of exact or near duplicates. Documents with no words are retained."""
    return jaccard_join.keep_one_per_class(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate passages and drop documents left with no words as a result."""
    deduped_df = substrings.remove_repeated_passages(
        _wrap_documents(docs), PASSAGE_WORDS
    )
    is_changed = F.col("n_removed") > 0
    return _apply_text_changes(
        deduped_df.filter(~is_changed | (F.col("n_removed") < F.col("n_words"))),
        is_changed,
        F.col("kept_text"),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder. No documents are dropped, and those without secrets are unchanged."""
    return _apply_text_changes(
        secret_scan.redact_secrets(_wrap_documents(docs)),
        F.size("edits") > 0,
        F.col("redacted"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning each chunk with its token ids and position in a sequence."""
    return packing.pack_documents(
        docs, vocabulary_path(TOKENIZER_FILE), SEQUENCE_TOKENS, END_ID
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the operator's input columns and nest the original row in a struct to avoid column name collisions."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("document")
    )


def _apply_text_changes(
    wrapped_df: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    """Unwrap the original rows, updating ``text`` and ``n_chars`` (if present) where ``is_changed`` is true."""
    document = F.col("document").withField(
        "text", F.when(is_changed, new_text).otherwise(F.col("text"))
    )
    if n_chars_type := dict(wrapped_df.select("document.*").dtypes).get("n_chars"):
        n_chars = F.when(is_changed, F.length(new_text).cast(n_chars_type)).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return wrapped_df.select(document.alias("document")).select("document.*")
