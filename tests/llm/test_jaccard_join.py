import random

import pytest

from chartwright.llm import jaccard_join, queries
from chartwright.llm.jaccard_join import SimilarityConfig
from tests.graphs import distances_from
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    read_texts,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_sorted_rows


def brute_force(texts, n=5, threshold=0.8):
    tokenised = map(words_of, texts)
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))} - {()}
        for words in tokenised
    ]
    neighbours = [set() for _ in shingle_sets]
    for a, set_a in enumerate(shingle_sets):
        for b, set_b in enumerate(shingle_sets[:a]):
            if set_a and min(len(set_a), len(set_b)) >= (threshold - 0.01) * max(
                len(set_a), len(set_b)
            ):
                overlap = len(set_a & set_b)
                if overlap / (len(set_a) + len(set_b) - overlap) >= threshold:
                    neighbours[a].add(b)
                    neighbours[b].add(a)
    clusters = [distances_from(a, neighbours) for a in range(len(shingle_sets))]
    return [
        (a, min(members), len(neighbours[a]), len(members))
        for a, members in enumerate(clusters)
    ]


def make_near_duplicates(seed, n_words, count):
    """Yield near duplicates of one text with up to three words changed, so many pairs are close to the threshold."""
    rng = random.Random(seed)
    for _ in range(count):
        words = random_text(seed, n_words).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(n_words)] = str(rng.randrange(3))
        yield " ".join(words)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1])
def test_banding_meets_target_recall_within_hash_budget(threshold):
    bands, rows = SimilarityConfig(threshold=threshold).banding
    assert bands * rows <= 300
    assert (1 - threshold**rows) ** bands <= 1e-6 < (1 - threshold**rows) ** (bands - 1)


def test_tiling_large_groups_counts_each_edge_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_WEIGHT", 20_000)
    sliding_windows = [
        " ".join(random_text(9, 400).split()[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts = [
        *make_near_duplicates(1, 120, 300),
        *make_near_duplicates(2, 40, 60),
        *make_near_duplicates(3, 30_000, 3),
        *sliding_windows,
        *EDGE_CASE_TEXTS,
    ]
    random.Random(0).shuffle(texts)
    docs = make_documents(spark, texts)
    expected = brute_force(texts)
    assert collect_sorted_rows(jaccard_join.cluster_near_duplicates(docs)) == expected
    assert collect_sorted_rows(
        jaccard_join.keep_one_per_class(docs), "doc_id"
    ) == sorted({(row[1],) for row in expected})


@pytest.fixture
def seats_taken(monkeypatch):
    """Record the number of times shingle sets are assigned to tiles in each join."""
    counts = []
    original_verify = jaccard_join._verified

    def verify_spy(assigned_df, threshold):
        counts.append(
            sum(
                assignment.meets
                for row in assigned_df.select("seats").collect()
                for assignment in row.seats
            )
        )
        return original_verify(assigned_df, threshold)

    monkeypatch.setattr(jaccard_join, "_verified", verify_spy)
    return counts


def test_clusters_large_group_of_highly_similar_documents_without_tiling(
    spark, seats_taken
):
    texts = [f"{random_text(1, 60)} {i}" for i in range(2000)]
    clusters_df = jaccard_join.cluster_near_duplicates(
        make_documents(spark, [*texts, texts[7]])
    )
    assert collect_sorted_rows(clusters_df) == [
        (doc_id, 0, 2000, 2001) for doc_id in range(2001)
    ]
    assert seats_taken == [0]


def test_drops_duplicates_matching_only_the_original_without_tiling(spark, seats_taken):
    texts = [
        random_text(0, 84),
        *(f"{random_text(0, 84)} {random_text(seed, 20)}" for seed in range(1, 300)),
    ]
    docs = make_documents(spark, texts)
    assert collect_sorted_rows(jaccard_join.keep_one_per_class(docs), "doc_id") == [
        (0,)
    ]
    assert seats_taken == [0]
    assert collect_sorted_rows(
        jaccard_join.cluster_near_duplicates(docs)
    ) == brute_force(texts)


def test_threshold_is_inclusive_and_ngram_size_is_configurable(spark):
    texts = ["a b c d e f", "a b c d e", "a b c d", "a  b\nc d", "A B C D"]
    expected = [(0, 0, 1, 2), (1, 0, 1, 2), (2, 2, 1, 2), (3, 2, 1, 2), (4, 4, 0, 1)]
    assert (
        collect_sorted_rows(
            jaccard_join.cluster_near_duplicates(
                make_documents(spark, texts), SimilarityConfig(n=2)
            )
        )
        == expected
    )


def test_keeps_one_full_row_per_cluster_with_null_or_duplicate_ids(spark):
    texts = [
        random_text(1, 60),
        random_text(1, 60),
        random_text(1, 61),
        random_text(1, 60),
        random_text(2, 60),
        random_text(3, 60),
        None,
        None,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, ids=[5, 5, 7, None, 5, None, 8, 9]),
        "row",
        "set",
        "bands",
        "first",
    )
    deduped_df = jaccard_join.keep_one_per_class(docs)
    assert deduped_df.columns == docs.columns
    expected = {(None, texts[5]), (5, texts[0]), (5, texts[4]), (8, None), (9, None)}
    assert (
        deduped_df.count() == 5
        and set(collect_sorted_rows(deduped_df, "doc_id", "text")) == expected
    )


def test_matches_brute_force_on_sample_data(spark, data_dir):
    assert collect_sorted_rows(
        queries.join_near_duplicates(spark, data_dir)
    ) == brute_force(read_texts(spark, data_dir))
