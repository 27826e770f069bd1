"""Queries that run each corpus operator with its production parameters, given a SparkSession and a data directory.

The directory contains ``documents.parquet`` and ``embeddings.parquet``. Large outputs, such as token ids and texts, are
returned as digests so runs can be compared. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.llm import (
    abuse_terms,
    bpe,
    jaccard_join,
    language_id,
    lm_scoring,
    packing,
    quality,
    secret_scan,
    substrings,
    token_counts,
    top_k,
)
from chartwright.llm.documents import WHITESPACE_CHARS, settle, with_row_key
from chartwright.llm.segments import vocabulary_path
from chartwright.sources.folders import Location

RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
PASSAGE_WORDS = 35
SEQUENCE_TOKENS = 1024
END_ID = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def learn_abuse_terms(spark: SparkSession, data_dir: str) -> list[str]:
    """Learn abuse terms from ``labels.parquet`` in ``data_dir``, or return an empty list if it does not exist."""
    labels_path = f"{data_dir}/labels.parquet"
    if not Location(spark, labels_path).exists():
        return []
    return abuse_terms.learn_terms(
        read_documents(spark, data_dir), spark.read.parquet(labels_path)
    )


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each text through byte-level BPE and return digests of the token ids and the decoded text."""
    encoded_df = bpe.round_trip(
        read_documents(spark, data_dir), vocabulary_path(RANKS_FILE, tokenizer_dir)
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    return encoded_df.select("doc_id", "n_tokens", *digests)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each text's secrets as ``kind:start:end``, with counts and a digest for the kinds that have no checksum.

    ``value_spans`` lists the same spans without the assignment keyword, i.e. the ranges that get redacted.
    """
    plain_kinds = [kind.name for kind in secret_scan.PLAIN_KINDS]

    def filter_by_kind(*names: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*names))

    def format_spans(spans: Column, start_field: str = "start") -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s[start_field], s["end"])
            ),
            ",",
        )

    return secret_scan.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in plain_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*plain_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        format_spans(F.col("secrets"), "value_start").alias("value_spans"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and materialise each document's quality metrics and failed rules, then apply the latest policy.

    If exactly one rule rejects a document, ``deciding_rule`` names it and ``n_decided`` counts all documents rejected
    by that rule alone. If ``data_dir`` has labels, abuse terms for each language are learned from them first.
    """
    metrics_df = settle(
        quality.build_quality_metrics(
            read_documents(spark, data_dir),
            learned_terms=learn_abuse_terms(spark, data_dir),
        )
    )
    policy = quality.POLICIES[-1]
    ablations_df = quality.compute_rule_ablations(metrics_df, policy).select(
        "bit", F.col("rule").alias("deciding_rule"), "n_decided"
    )
    is_only_violation = policy.violations() == F.col("bit")
    evaluated_df = quality.apply_policy(metrics_df, policy).join(
        F.broadcast(ablations_df), is_only_violation, "left"
    )
    return evaluated_df.withColumn(
        "base_failed", quality.MINIMAL.violations() != 0
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failure_bits",
        "policy_version",
        "deciding_rule",
        "n_decided",
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 35-word passages that occur more than once in the corpus and return a digest of the remaining words."""
    deduped_df = substrings.remove_repeated_passages(
        read_documents(spark, data_dir), PASSAGE_WORDS
    )
    normalised_text = F.trim(
        F.regexp_replace("kept_text", rf"[{WHITESPACE_CHARS}]{{2,}}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, after quantising to steps of 1/64."""
    vectors_df = top_k.quantise(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), scale=64
    )
    return top_k.top_k_products(
        vectors_df.filter(F.col("vec_id") % 20 == 0), vectors_df, k=20
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on three quarters of the documents and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=4)
    predictions_df = language_id.predict_language(
        docs, language_id.fit(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return each piece's position and a checksum of its ids."""
    tokenizer_path = vocabulary_path(TOKENIZER_FILE, tokenizer_dir)
    pieces = packing.split_into_pieces(
        read_documents(spark, data_dir), tokenizer_path, SEQUENCE_TOKENS, END_ID
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def join_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents with Jaccard similarity >= 0.8 on five-word shingles and return each one's cluster and links."""
    return jaccard_join.cluster_near_duplicates(read_documents(spark, data_dir))


def score_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six sevenths of the documents and score the likelihood of every document."""
    docs = read_documents(spark, data_dir)
    held_out = _is_held_out(folds=7)
    model = lm_scoring.fit(docs.filter(~held_out))
    return lm_scoring.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def count_tokens_after_redaction(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each text's tokens, then redact its secrets and update the count by re-encoding only around the edits."""
    ranks_path = vocabulary_path(RANKS_FILE, tokenizer_dir)
    docs = with_row_key(read_documents(spark, data_dir).select("doc_id", "text"), "row")
    counts_df = settle(token_counts.count_tokens(docs, ranks_path).drop("text"))
    edits_df = settle(
        secret_scan.redact_secrets(docs)
        .filter(F.size("edits") > 0)
        .select("row", "text", "edits")
    )
    updated_df = token_counts.apply_edits(
        edits_df.join(counts_df, "row"), ranks_path
    ).select(
        "row",
        F.size("edits").cast("long").alias("n_edits"),
        F.col("n_tokens").alias("n_tokens_edited"),
        "n_reencoded",
    )
    return counts_df.join(updated_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        F.coalesce("n_edits", F.lit(0)).alias("n_edits"),
        F.coalesce("n_tokens_edited", "n_tokens").alias("n_tokens_edited"),
        F.coalesce("n_reencoded", F.lit(0)).alias("n_reencoded"),
    )


QUERIES = (
    encode_documents,
    scan_secrets,
    judge_quality,
    remove_repeated_passages,
    search_embeddings,
    identify_languages,
    pack_sequences,
    join_near_duplicates,
    score_texts,
    count_tokens_after_redaction,
)


def _is_held_out(folds: int) -> Column:
    """Flag one of ``folds`` folds as the holdout set, using a CRC32 of ``doc_id``. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)
