import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest

from chartwright.llm import queries, top_k
from chartwright.llm.queries_sql import LARGEST_PRODUCTS_SQL
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_matches_sql, make_dataframe, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_vectors, candidates, k):
    results = []
    for query_id, query in query_vectors:
        products = [
            (sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        top_matches = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id)
            for score, vec_id in products
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_matches, 1)
        ]
    return sorted(results)


def make_clustered_vectors(size, spread):
    """Generate vectors clustered around a few sparse directions, with ``spread`` controlling how their norms vary."""
    rng = np.random.default_rng(0)
    directions = rng.normal(size=(12, 24)) ** 5
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    points = directions[rng.integers(12, size=size)] + rng.normal(0, 0.03, (size, 24))
    return list(
        enumerate(
            (points * 60 * rng.lognormal(0, spread, (size, 1))).astype(int).tolist()
        )
    )


@pytest.mark.parametrize("spread", [0, 1])
def test_matches_brute_force_across_multiple_blocks_and_bands(
    spark, monkeypatch, spread
):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 150)
    monkeypatch.setattr(top_k, "QUERY_ROWS", 16)
    candidates = make_clustered_vectors(2000, spread)
    result_df = top_k.top_k_products(
        make_dataframe(spark, VECTORS_SCHEMA, candidates[::40]),
        make_dataframe(spark, VECTORS_SCHEMA, candidates),
        k=7,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        candidates[::40], candidates, 7
    )


@pytest.mark.parametrize("spread", [0, 1])
def test_coordinate_and_norm_pruning_skips_most_inner_products(monkeypatch, spread):
    original_verified = top_k._verified
    candidate_counts = []
    monkeypatch.setattr(
        top_k,
        "_verified",
        lambda *args: candidate_counts.append(args[3].sum())
        or original_verified(*args),
    )
    candidates = make_clustered_vectors(8000, spread)
    vectors = top_k.Vectors.of(*map(pa.array, zip(*candidates)))
    _, ids, scores = top_k.search_buckets(
        vectors[:20], np.full(20, top_k.INT64_INFO.min), vectors, k=3
    )
    assert list(zip(ids, scores)) == [
        row[2:] for row in brute_force_top_k(candidates[:20], candidates, 3)
    ]
    assert sum(candidate_counts) < 20 * len(candidates) / 4


def test_handles_ties_duplicates_and_edge_case_vectors(spark):
    candidates = [(vec_id, [3, 4]) for vec_id in range(700, 0, -1)]
    candidates += [
        (0, [0, 0]),
        (-1, []),
        (-2, [-3, -4]),
        (-3, [1, 1, 9]),
        (-3, [1, 1, 9]),
    ]
    candidates += [(-4, [2**40, 1]), (-5, [2**62, -1])]
    invalid_rows = [(None, [9, 9]), (900, None), (901, [9, None])]
    query_vectors = candidates[-9:]
    candidates_df = with_conflicting_columns(
        make_dataframe(spark, VECTORS_SCHEMA, candidates + invalid_rows),
        "row",
        "length",
        "band",
    )
    result_df = top_k.top_k_products(
        make_dataframe(spark, VECTORS_SCHEMA, query_vectors + invalid_rows),
        candidates_df,
        k=4,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        query_vectors, candidates, 4
    )


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors_df = make_dataframe(spark, VECTORS_SCHEMA, [(1, [1]), (2, [-2])])
    assert collect_sorted_rows(top_k.top_k_products(vectors_df, vectors_df, k=5)) == [
        (1, 1, 2, -2),
        (2, 1, 1, -2),
    ]
    assert (
        collect_sorted_rows(top_k.top_k_products(vectors_df, vectors_df.limit(0), k=5))
        == []
    )
    assert (
        collect_sorted_rows(top_k.top_k_products(vectors_df.limit(0), vectors_df, k=5))
        == []
    )


def test_only_finite_embeddings_are_quantised(spark):
    embeddings = [
        [0.5, -0.01],
        [],
        [3e38],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    quantised_df = top_k.quantise(
        make_dataframe(
            spark, "vec_id long, embedding array<float>", list(enumerate(embeddings))
        ),
        64,
    )
    assert collect_sorted_rows(quantised_df) == [
        (0, [32, -1]),
        (1, []),
        (2, [2**63 - 1]),
    ]


def test_search_embeddings_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.search_embeddings(spark, data_dir), data_dir, LARGEST_PRODUCTS_SQL
    )
