import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache, partial

import pytest
from pyspark.sql import functions as F

from chartwright.llm import lm_scoring, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    write_corpus,
    random_text,
    read_texts,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def get_bit_contexts(text, depth):
    """Yield (preceding bits in the byte, preceding bytes in reverse order, bit) for each bit."""
    content = b"\n" * depth + b" ".join(tokens_of(text)[:-1]) + b"\n"
    for pos in range(depth, len(content)):
        bits = f"{content[pos]:08b}"
        yield from (
            (bits[:index], content[pos - depth : pos][::-1], int(bit))
            for index, bit in enumerate(bits)
        )


def reference_weighted_model(train_texts, depth):
    """Return a reference context-tree weighting (CTW) scorer.

    A bit's probability is the ratio of the training data's weighted probability with and without that bit.
    """
    trees = defaultdict(list)
    for text in train_texts:
        for prefix, context, bit in get_bit_contexts(text, depth):
            trees[prefix].append((context, bit))

    def weighted_log_prob(observations, level):
        counts = [0, 0]
        node_log_prob = 0.0
        children = defaultdict(list)
        for context, bit in observations:
            node_log_prob += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
            counts[bit] += 1
            children[context[level : level + 1]].append((context, bit))
        if level == depth:
            return node_log_prob
        split_log_prob = sum(
            weighted_log_prob(child, level + 1) for child in children.values()
        )
        return max(node_log_prob, split_log_prob) + math.log(
            (1 + math.exp(-abs(node_log_prob - split_log_prob))) / 2
        )

    @cache
    def bit_log_prob(prefix, context, bit):
        return weighted_log_prob(
            [*trees[prefix], (context, bit)], 0
        ) - weighted_log_prob(trees[prefix], 0)

    return lambda text: sum(
        bit_log_prob(*bit_context) for bit_context in get_bit_contexts(text, depth)
    ) / math.log(10)


@pytest.mark.parametrize("depth", [0, 2, 4])
def test_scores_match_reference_model(spark, depth):
    train_texts = [
        "The cat sat on the mat",
        "the rat\nsat  on the hat ",
        "that cat, that rat",
        "été",
        "",
        None,
    ] * 2
    texts = [*train_texts, "the bat sat", "zzz", *EDGE_CASE_TEXTS]
    model = lm_scoring.fit(make_documents(spark, train_texts), depth)
    rows = collect_sorted_by_id(
        lm_scoring.score(
            with_conflicting_columns(
                make_documents(spark, texts), "row", "block", "score"
            ),
            model,
        )
    )
    expected = list(map(reference_weighted_model(train_texts, depth), texts))
    assert [row.score for row in rows] == pytest.approx(expected, rel=1e-8)
    assert [row.n_bytes for row in rows] == [
        len(list(get_bit_contexts(text, depth))) // 8 for text in texts
    ]


def test_scores_are_independent_of_broadcast_size(spark):
    train_texts = [
        *(
            f"{random_text(seed % 5, 30)} {random_text(seed, 30)} {random_text(seed, 9)}"
            for seed in range(40)
        ),
        *EDGE_CASE_TEXTS,
    ]
    model = lm_scoring.fit(make_documents(spark, train_texts), depth=2)
    docs = make_documents(
        spark, [*train_texts, random_text("unseen", 50), "unseen " * 30_000]
    )
    broadcast_rows, *join_results = (
        collect_sorted_by_id(lm_scoring.score(docs, model, size))
        for size in (1 << 30, 20_000, 0)
    )
    for rows in join_results:
        assert [tuple(row) for row in rows] == [
            pytest.approx(tuple(row), rel=1e-10) for row in broadcast_rows
        ]


def test_selects_most_frequent_keys_within_size_limit_when_counts_tie(spark):
    count_col = F.when(F.col("id") < 50, 1000).otherwise(1).alias("count")
    counts_df = spark.range(3000).select(
        F.lit(None).cast("binary").alias("word"), F.col("id").alias("gram"), count_col
    )
    top_grams = {
        row.gram
        for row in lm_scoring._select_most_frequent(
            counts_df, 1000 * lm_scoring.ENTRY_BYTES
        ).collect()
    }
    assert top_grams >= set(range(50)) and 700 < len(top_grams) <= 1000


def test_next_byte_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark):
    tree = lm_scoring.fit(make_documents(spark, [random_text(1, 500)]), depth=2).tree
    for context in (b" a", b"\xff\xfe"):
        grams_df = spark.range(256).select(
            (F.col("id") + (int.from_bytes(context) << 8)).alias("gram")
        )
        assert tree.code_lengths(grams_df).agg(F.sum(F.pow(0.5, "bits"))).first()[
            0
        ] == pytest.approx(1)


def test_handles_empty_model_and_duplicate_or_null_ids(spark):
    docs = make_documents(spark, ["ab", "ab", None], ids=[1, 1, None])
    scored_df = lm_scoring.score(docs, lm_scoring.fit(docs.limit(0), depth=1))
    expected = [(None, 1, 0, 0.0, 8.0), (1, 2, 0, 0.0, 8.0), (1, 2, 0, 0.0, 8.0)]
    assert (
        collect_sorted_rows(
            scored_df, "doc_id", "n_tokens", "n_known", "base_score", "bits_per_byte"
        )
        == expected
    )


def test_score_texts_has_exact_unigram_scores_and_separates_prose_from_noise(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 200_000)
    monkeypatch.setattr(
        lm_scoring, "score", partial(lm_scoring.score, head_bytes=200_000)
    )
    sample_texts = read_texts(spark, data_dir)
    # Generate synthetic noise by shuffling the characters of the sample texts.
    noise = [
        "".join(random.Random(0).sample(text, len(text))) for text in sample_texts[:40]
    ]
    texts = [*sample_texts, *noise, *EDGE_CASE_TEXTS, f"{random_text(1, 100)} " * 4000]
    held_out_mask = [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in range(len(texts))
    ]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out_mask)
        if not is_held_out
        for token in tokens_of(text)
    )
    total = counts.total()

    rows = collect_sorted_by_id(
        queries.score_texts(spark, write_corpus(spark, tmp_path, texts))
    )
    for row, tokens, is_held_out in zip(
        rows, map(tokens_of, texts), held_out_mask, strict=True
    ):
        assert row[1:5] == (
            is_held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        expected = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(expected, rel=1e-9)

    def median_bits_per_byte(subset):
        values = sorted(row.bits_per_byte for row in subset if row.held_out)
        return values[len(values) // 2]

    assert (
        median_bits_per_byte(rows[: len(sample_texts)]) < 2.6
        and median_bits_per_byte(rows[len(sample_texts) :][: len(noise)]) > 4
    )
