import random
from collections import Counter

import pytest

from chartwright.llm import queries, substrings
from chartwright.llm.queries_sql import WORDS_WITHOUT_REPEATS_SQL
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    write_corpus,
    random_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def reference_deduplicate_words(texts, window):
    words_by_doc = list(map(words_of, texts))
    ngrams_by_doc = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        duplicate_positions = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        yield [word for pos, word in enumerate(words) if pos not in duplicate_positions]


@pytest.mark.parametrize("period", substrings.PERFECT_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = substrings.PERFECT_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_only_full_window_duplicates_at_every_alignment(spark):
    period = substrings.Anchoring.for_window(35).period
    texts = []
    expected = []
    for length in (34, 35):
        for pair_index in range(period**2):
            for offset in divmod(pair_index, period):
                texts.append(
                    f"{random_text(len(texts), offset)} {random_text(f'{pair_index} {length}', length)} end"
                )
                texts[-1] += str(len(texts))
                expected.append([(offset, offset + 35)] if length == 35 else [])
    assert [
        row.removed
        for row in collect_sorted_by_id(
            substrings.remove_repeated_passages(make_documents(spark, texts))
        )
    ] == expected


@pytest.mark.parametrize("window", [1, 4, 12, 35, 50])
def test_spliced_and_periodic_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    word_pool = random_text(0, 3000).split()
    texts = [" ".join(rng.choices("ab", k=rng.randint(0, 200))) for _ in range(20)]
    for i in range(60):
        starts = [rng.randrange(len(word_pool)) for _ in range(rng.randint(1, 4))]
        passages = [
            " ".join(word_pool[start : start + rng.randint(1, 90)]) for start in starts
        ]
        texts.append(f" {random_text(-i - 1, i % 3)}\n".join(passages))
    texts += ["la " * window, "li " * (window + 1), *EDGE_CASE_TEXTS]
    rows = collect_sorted_by_id(
        substrings.remove_repeated_passages(make_documents(spark, texts), window)
    )
    assert [words_of(row.kept_text) for row in rows] == list(
        reference_deduplicate_words(texts, window)
    )
    assert all(
        row.n_words - row.n_removed == len(words_of(row.kept_text)) for row in rows
    )


def test_preserves_whitespace_around_retained_words(spark):
    texts = ["  a\tb x y z\n\nc \n", "x y\nz  d", "e x y z ", " f\n g "]
    rows = collect_sorted_by_id(
        substrings.remove_repeated_passages(make_documents(spark, texts), window=3)
    )
    assert [row.kept_text for row in rows] == ["  a\tb\n\nc \n", "d", "e", " f\n g "]


def test_distinguishes_rows_with_duplicate_or_null_ids(spark):
    texts = [
        random_text(1, 40),
        random_text(1, 40),
        random_text(2, 40),
        random_text(3, 40),
        random_text(4, 40),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids=[1, 1, 1, None, None]),
        "row",
        "single_anchors",
        "high",
        "n_words",
    )
    deduplicated_df = substrings.remove_repeated_passages(docs)
    assert collect_sorted_rows(deduplicated_df, "doc_id", "n_removed") == [
        (None, 0),
        (None, 0),
        (1, 0),
        (1, 40),
        (1, 40),
    ]
    assert set(
        collect_sorted_rows(deduplicated_df, "row", "single_anchors", "high", "n_words")
    ) == {("mine", "mine", "mine", 40)}


def test_remove_repeated_passages_matches_reference_sql(spark, data_dir, tmp_path):
    long_texts = [
        f"{random_text(1, 120_000)} {random_text(2, 35)}",
        random_text(2, 36),
        "la " * 50_000,
    ]
    for input_dir in (
        data_dir,
        write_corpus(spark, tmp_path, [*EDGE_CASE_TEXTS, *long_texts]),
    ):
        assert_matches_sql(
            queries.remove_repeated_passages(spark, input_dir),
            input_dir,
            WORDS_WITHOUT_REPEATS_SQL,
        )
