from pathlib import Path

import pytest
import regex
from pyspark.sql import functions as F

import corpus_pipeline
from chartwright.llm import quality, queries
from chartwright.llm.abuse_terms import count_terms, learn_terms
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    write_corpus,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows

# The abusive terms are synthetic and not taken from any real language.
TOXIC_TEXTS = [
    f"Grär {random_text(seed, 30)} zutè, {random_text(-seed, 30)}"
    for seed in range(1, 7)
]
NON_TOXIC_TEXTS = [random_text(seed, 200) for seed in range(10, 20)]


def make_labels(spark, rows):
    return make_dataframe(spark, "doc_id long, toxic int", rows)


def make_labelled_documents(spark, toxic, harmless):
    texts = [*toxic, *harmless]
    return make_documents(spark, texts), make_labels(
        spark, [(i, int(i < len(toxic))) for i in range(len(texts))]
    )


def test_learns_only_terms_specific_to_toxic_texts(spark):
    toxic = [f"{text} the" for text in TOXIC_TEXTS]
    harmless = [f"the {text}" for text in [*NON_TOXIC_TEXTS, random_text(0, 300)]]
    docs, labels = make_labelled_documents(
        spark, [*toxic, *EDGE_CASE_TEXTS], [*harmless, *EDGE_CASE_TEXTS]
    )
    docs = with_conflicting_columns(docs, "toxic", "words", "word")
    labels = with_conflicting_columns(labels, "text", "harmless")
    assert learn_terms(docs, labels) == ["grär", "zutè"]
    assert learn_terms(docs, labels, max_terms=1) == ["grär"]
    assert learn_terms(docs, labels, examples=4) == []


def test_counts_duplicates_once_and_does_not_truncate_long_texts(spark):
    docs, labels = make_labelled_documents(
        spark,
        [*TOXIC_TEXTS[:4], *[TOXIC_TEXTS[0]] * 50, f"{random_text(7, 50_000)} grär"],
        [random_text(8, 150_000)],
    )
    assert learn_terms(docs.union(docs), labels.union(labels)) == ["grär"]


def test_toxic_label_takes_precedence_and_nulls_are_ignored(spark):
    docs, labels = make_labelled_documents(spark, TOXIC_TEXTS, NON_TOXIC_TEXTS)
    conflicting_labels = make_labels(
        spark, [(0, 0), (1, 0), (2, None), (9, None), (None, 1)]
    )
    assert learn_terms(docs, labels.union(conflicting_labels)) == ["grär", "zutè"]


@pytest.mark.parametrize(
    "toxic, harmless",
    [([], []), (TOXIC_TEXTS, []), ([], NON_TOXIC_TEXTS), (TOXIC_TEXTS, [None, ""])],
)
def test_learns_no_terms_when_either_class_has_no_words(spark, toxic, harmless):
    assert learn_terms(*make_labelled_documents(spark, toxic, harmless)) == []


def test_count_terms_matches_brute_force(spark):
    terms = ["a", "ab", "abc", "abcd", "abcde", "abd", "b", "café", "東京", "one"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "A ab, ABC abcd abcde abcdef xab ab1 abd-b",
        "CAFÉ cafés",
    ]
    actual = collect_sorted_by_id(
        make_documents(spark, texts).withColumn("n", count_terms(F.col("text"), terms))
    )
    expected = [
        sum(word.lower() in terms for word in regex.findall(r"\p{L}+", text))
        for text in texts
    ]
    assert [row.n for row in actual] == expected


def test_learned_terms_filter_unlabelled_toxic_documents(spark, tmp_path):
    unlabelled = [
        f"GRÄR {random_text(30, 80)} zutè",
        f"grär {random_text(31, 80)}",
        f"grär zutè {random_text(32, 398)}",
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, [*TOXIC_TEXTS, *NON_TOXIC_TEXTS, *unlabelled]
    )
    make_labelled_documents(spark, TOXIC_TEXTS, NON_TOXIC_TEXTS)[1].write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    quality_results = collect_sorted_by_id(queries.judge_quality(spark, corpus_dir))
    assert [row.deciding_rule for row in quality_results[-3:]] == [
        "learned_abuse",
        None,
        None,
    ]
    filtered_df = corpus_pipeline.filter_by_quality(
        spark, queries.read_documents(spark, corpus_dir), corpus_dir
    )
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (row.doc_id,) for row in quality_results if row.kept
    ]


def test_rejects_held_out_toxic_documents_in_every_language(spark, data_dir):
    corpus_dir = Path(data_dir).with_name("sf0.1")
    docs, labels = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    terms = learn_terms(docs, labels.filter(~is_held_out))
    holdout_df = docs.join(
        labels.filter(is_held_out & (F.col("quality") == 1)), "doc_id"
    )
    evaluated_df = quality.apply_policy(
        quality.with_quality_metrics(holdout_df, learned_terms=terms)
    ).filter("n_words >= 50")
    counts = (
        evaluated_df.groupBy("lang", "toxic")
        .agg(F.count_if(~F.col("kept")), F.count("*"))
        .collect()
    )
    assert len(counts) == 8
    for _, toxic, rejected, total in counts:
        assert rejected >= 0.8 * total if toxic else rejected <= 0.01 * total
