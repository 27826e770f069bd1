"""Tests for model accuracy on held-out data, invariance properties and edge-case inputs."""

import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartwright import read_table
from chartwright.models import collaborators, outlook, trajectories
from chartwright.operators import network
from chartwright.operators.introductions import CollaboratorCandidates
from chartwright.operators.partnerships import Partnerships
from chartwright.queries.defaults import TRAINING_CUTOFF
from chartwright.queries.estimates_sql import TRACK_POINTS_SQL
from chartwright.schemas import STAGING
from tests.graphs import catalog_with_artist_groups, build_adjacency
from tests.support import make_dataframe, collect_sorted_rows, run_sql, week_end_date

POINTS_SCHEMA = "uri string, end_date date, streams bigint"
SEVEN_DAYS = week_end_date(1) - week_end_date(0)


@pytest.fixture(scope="module")
def points(spark, data_dir):
    return trajectories.get_weekly_track_streams(read_table(spark, data_dir, STAGING))


@pytest.fixture(scope="module")
def known_streams(data_dir):
    return {
        (uri, end): streams
        for uri, end, streams in run_sql(data_dir, TRACK_POINTS_SQL)[1]
    }


@pytest.mark.parametrize("model", [outlook.forecast_streams, outlook.predict_exits])
def test_predictions_are_independent_of_future_data_and_partitioning(
    points, warehouse, model
):
    is_future = F.col("end_date") > TRAINING_CUTOFF
    scrambled = F.when(is_future, F.abs(F.hash("uri", "end_date")) + 1).otherwise(
        F.col("streams")
    )
    perturbed_df = (
        points.filter(~is_future | (F.hash("uri") > 0))
        .withColumn("streams", scrambled)
        .repartition(5)
    )
    expected, actual = (
        collect_sorted_rows(
            model(history, warehouse, TRAINING_CUTOFF).filter(~is_future)
        )
        for history in (points, perturbed_df)
    )
    assert expected
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-6
    )


def test_clusters_explain_most_variance_and_are_deterministic(
    points, known_streams, warehouse
):
    rows = collect_sorted_rows(trajectories.cluster_trajectories(points, warehouse))
    debuts = {}
    for uri, end in known_streams:
        debuts.setdefault(uri, end)
    early_streams = {
        uri: [known_streams.get((uri, end + n * SEVEN_DAYS)) for n in range(8)]
        for uri, end in debuts.items()
    }
    assert [row[:2] for row in rows] == [
        (uri, end) for uri, end in debuts.items() if None not in early_streams[uri]
    ]

    curves = np.array(
        [np.divide(early_streams[row[0]], max(early_streams[row[0]])) for row in rows]
    )
    clusters = np.array([row[2] for row in rows])
    distances = np.array([row[3] for row in rows])
    centroids = np.array(
        [curves[clusters == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    assert distances == pytest.approx(((curves - centroids[clusters]) ** 2).sum(axis=1))
    assert distances.sum() < 0.3 * ((curves - curves.mean(axis=0)) ** 2).sum()
    stored = collect_sorted_rows(warehouse.read(trajectories.TRAJECTORY_CLUSTERS))
    assert stored == [
        (n, (clusters == n).sum(), pytest.approx(list(centroids[n]))) for n in range(4)
    ]
    rerun_df = trajectories.cluster_trajectories(points.repartition(5), warehouse)
    assert collect_sorted_rows(rerun_df, "uri", "cluster") == [
        (row[0], row[2]) for row in rows
    ]


def test_no_cluster_is_empty_when_initialisation_cannot_separate_curves(
    spark, warehouse
):
    symmetric_rows = [
        (f"t{dip}", week_end_date(n), dip if n in (3, 4) else 100)
        for dip in range(1, 100, 7)
        for n in range(8)
    ]
    clustered_df = trajectories.cluster_trajectories(
        make_dataframe(spark, POINTS_SCHEMA, symmetric_rows), warehouse
    )
    assert {row.cluster for row in clustered_df.collect()} == {0, 1, 2, 3}


def test_decay_fit_starts_at_peak_and_preserves_gaps(spark):
    halving = [
        ("halving", week_end_date(n), streams)
        for n, streams in ((0, 3), (1, 640), (2, 320), (5, 40), (6, 20))
    ]
    steady = [("steady", week_end_date(n), 7) for n in range(4)] + [
        ("short", week_end_date(n), 7) for n in range(3)
    ]
    assert collect_sorted_rows(
        trajectories.fit_decay_rates(
            make_dataframe(spark, POINTS_SCHEMA, halving + steady)
        )
    ) == [
        ("halving", week_end_date(1), 4, pytest.approx(0.5), pytest.approx(640)),
        ("steady", week_end_date(0), 4, 1, pytest.approx(7)),
    ]


def find_top_unlinked_pairs(
    spark, artist_groups, places, ensemble_cast=64, busy_partners=64
):
    """Return each artist's top collaborator candidates, using a score that depends on every feature."""
    partnerships = Partnerships.of(
        network.materialise_song_casts(
            catalog_with_artist_groups(spark, artist_groups)
        ),
        ensemble_cast,
    )
    score = F.round(
        F.log(F.sqrt("common") * F.col("attention") * F.col("other_partners")), 9
    )
    return CollaboratorCandidates(partnerships, busy_partners).best(
        lambda df: df.withColumn("score", score), places
    )


@pytest.mark.parametrize(
    "ensemble_cast, busy_partners", [(99, 99), (99, 5), (10, 5), (2, 99)]
)
def test_top_candidates_are_independent_of_group_size_and_degree_thresholds(
    spark, ensemble_cast, busy_partners
):
    sample = random.Random(5).sample
    artist_groups = [{0, other} for other in range(1, 60)] + [
        set(sample(range(80), 3)) for _ in range(40)
    ]
    artist_groups += [
        set(range(1, 30)),
        set(range(25, 45)),
        set(range(25, 45)),
        {*range(40, 55), *range(100, 120)},
    ]
    neighbours = build_adjacency(artist_groups)
    distinct_groups = set(map(frozenset, artist_groups))
    path_weights = defaultdict(list)
    for group_a, group_b in product(distinct_groups, distinct_groups):
        for shared_artist in group_a & group_b:
            for pair in product(group_a - {shared_artist}, group_b - {shared_artist}):
                path_weights[pair].append(
                    1
                    / (len(group_a) - 1)
                    / (len(group_b) - 1)
                    / len(neighbours[shared_artist])
                )
    candidates = defaultdict(list)
    for (artist, other), weights in path_weights.items():
        if other != artist and other not in neighbours[artist]:
            score = round(
                math.log(
                    math.sqrt(len(weights)) * sum(weights) * len(neighbours[other])
                ),
                9,
            )
            candidates[artist].append(
                (
                    -score,
                    -len(neighbours[other]),
                    other,
                    len(weights),
                    pytest.approx(sum(weights)),
                )
            )
    expected = [
        (artist, rank, *row[2:])
        for artist in sorted(candidates)
        for rank, row in enumerate(sorted(candidates[artist])[:3], 1)
    ]
    result_df = find_top_unlinked_pairs(
        spark, artist_groups, 3, ensemble_cast, busy_partners
    )
    assert (
        collect_sorted_rows(
            result_df, "artist_id", "place", "other_id", "common", "attention"
        )
        == expected
    )


@pytest.mark.parametrize("size", [64, 65])
def test_finds_candidates_regardless_of_group_size_and_hub_degree(spark, size):
    artist_groups = [set(range(1000, 1000 + size)), {1000, 2000}]
    hub_edges = [{hub, leaf} for hub in (-1, -2, -3) for leaf in range(size)]
    result_df = find_top_unlinked_pairs(spark, artist_groups + hub_edges, places=100)
    assert result_df.filter("artist_id >= 1000").count() == 2 * (size - 1)
    assert collect_sorted_rows(
        result_df.filter("artist_id BETWEEN 0 AND 999").groupBy("common").count()
    ) == [(3, size * (size - 1))]


def test_large_groups_and_high_degree_hubs_are_not_expanded_into_pairs(spark):
    artist_groups = [
        set(range(30_000)),
        *({member, -member} for member in range(1, 5001)),
    ]
    hub_edges = [
        {hub, leaf} for hub in (40_000, 40_001) for leaf in range(50_000, 80_000)
    ]
    result_df = find_top_unlinked_pairs(spark, artist_groups + hub_edges, places=2)
    assert collect_sorted_rows(result_df.groupBy("place").count()) == [
        (1, 65_002),
        (2, 65_000),
    ]


@pytest.mark.parametrize("all_exit", [False, True])
def test_models_trained_on_constant_label_predict_that_label(
    spark, warehouse, all_exit
):
    rows = [
        (f"t{track}/{n * all_exit}", week_end_date(n), 5)
        for track in range(3)
        for n in range(4)
    ]
    history_df = make_dataframe(spark, POINTS_SCHEMA, rows)
    assert (
        collect_sorted_rows(
            outlook.predict_exits(history_df, warehouse, week_end_date(2)),
            "exit_probability",
        )
        == [(all_exit,)] * 3
    )
    assert (
        collect_sorted_rows(
            outlook.forecast_streams(history_df, warehouse, week_end_date(2)),
            "predicted_streams",
        )
        == [(5,)] * 6
    )


def test_suggests_collaborators_when_no_held_out_edge_is_recoverable(spark, warehouse):
    star_graph = Partnerships.of(
        network.materialise_song_casts(
            catalog_with_artist_groups(spark, [{0, leaf} for leaf in range(1, 9)])
        )
    )
    suggestions_df = collaborators.suggest_collaborators(
        star_graph, warehouse, places=1
    )
    assert collect_sorted_rows(suggestions_df, "artist_id", "suggested_artist_id") == [
        (1, 2),
        *((leaf, 1) for leaf in range(2, 9)),
    ]
