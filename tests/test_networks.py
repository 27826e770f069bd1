"""Tests comparing the graph jobs with brute-force, in-memory reference implementations."""

import random
from collections import Counter, defaultdict

import pytest

from chartwright import read_catalog, read_table
from chartwright.functions.text import lower_case
from chartwright.operators import components, network
from chartwright.operators.partnerships import Partnerships
from chartwright.queries import networks
from chartwright.queries.networks_sql import ALL_SIMILAR_TITLES_SQL
from chartwright.schemas import SONGS, STAGING
from tests.graphs import (
    get_artist_groups,
    catalog_with_artist_groups,
    distances_from,
    build_adjacency,
)
from tests.support import (
    make_catalog,
    get_final_plan,
    make_dataframe,
    sort_rows,
    collect_sorted_rows,
    run_sql,
)


def test_artist_circles_match_connected_components(spark, tables):
    artists, artist_groups = get_artist_groups(read_catalog(spark, tables))
    neighbours = build_adjacency(artist_groups)
    component_by_artist = {
        artist: distances_from(artist, neighbours) for artist in artists
    }
    expected = sorted(
        (artist, min(component), len(component))
        for artist, component in component_by_artist.items()
    )
    assert collect_sorted_rows(networks.artist_circles(spark, tables)) == expected


def reference_shortest_paths(catalog):
    artists, artist_groups = get_artist_groups(catalog)
    neighbours = build_adjacency(artist_groups)
    song_counts = Counter(artist for group in artist_groups for artist in group)
    distances = distances_from(
        min(artists, key=lambda artist: (-song_counts[artist], artist), default=None),
        neighbours,
    )
    predecessors = {
        artist: min(
            (other for other in neighbours[artist] if distances[other] == hops - 1),
            default=None,
        )
        for artist, hops in distances.items()
    }
    return sort_rows(
        (artist, distances.get(artist), predecessors.get(artist)) for artist in artists
    )


def test_artist_distances_match_reference_shortest_paths(spark, tables):
    assert collect_sorted_rows(
        networks.artist_distance(spark, tables)
    ) == reference_shortest_paths(read_catalog(spark, tables))


def test_source_is_lowest_artist_id_without_valid_credits(spark):
    uncredited_catalog = make_catalog(
        spark, artists=[(7, None), (3, None)], song_artist=[(1, 9, 7)]
    )
    assert collect_sorted_rows(network.artist_distance(uncredited_catalog)) == [
        (3, 0, None),
        (7, None, None),
    ]


def test_deep_bfs_over_edges_and_large_groups_has_bounded_plan_size(spark):
    chain_catalog = catalog_with_artist_groups(
        spark, [{n, n + 1, *([100 + n, 200 + n] if n % 3 else [])} for n in range(22)]
    )
    distances_df = network.artist_distance(chain_catalog, ensemble_cast=3)
    assert collect_sorted_rows(distances_df) == reference_shortest_paths(chain_catalog)
    assert get_final_plan(distances_df).count("FileScan") <= 2 * network.LINEAGE_STEPS


def test_identity_clusters(spark, tables):
    first_ids, groups = {}, defaultdict(set)
    for row_id, *release in collect_sorted_rows(
        read_table(spark, tables, STAGING), "id", "uri", "track_name", "source"
    ):
        if None not in (release := tuple(release)):
            first_ids.setdefault(release, row_id)
            groups[release[0]].add(release)
            groups[release[1:]].add(release)
    neighbours = build_adjacency(groups.values())
    expected = []
    for release in first_ids:
        cluster = distances_from(release, neighbours)
        uris = {member[0] for member in cluster}
        songs = {member[1:] for member in cluster}
        expected.append(
            (*release, min(map(first_ids.get, cluster)), len(uris), len(songs))
        )
    assert collect_sorted_rows(
        networks.song_identity_clusters(spark, tables)
    ) == sorted(expected)


def test_long_chains_are_contracted(spark):
    nodes_df = spark.range(2000)
    edges_df = nodes_df.filter("id % 1000 > 0").selectExpr("id AS a", "id - 1 AS b")
    labelled_df = components.with_connected_components(nodes_df, "id", edges_df)
    assert collect_sorted_rows(
        labelled_df.groupBy("component").agg({"id": "min"}).drop("component")
    ) == [(0,), (1000,)]
    assert collect_sorted_rows(labelled_df.groupBy("component").count(), "count") == [
        (1000,),
        (1000,),
    ]


def test_influence_matches_pagerank_with_overlapping_large_groups(spark):
    sample = random.Random(3).sample
    artist_groups = [set(range(90)), set(range(90))] + [
        set(sample(range(200), 1 + song % 6)) for song in range(160)
    ]
    neighbours = {
        artist: others
        for artist, others in build_adjacency(artist_groups).items()
        if others
    }
    scores = dict.fromkeys(neighbours, 1 / len(neighbours))
    for _ in range(3):
        scores = {
            artist: 0.15 / len(scores)
            + 0.85 * sum(scores[other] / len(neighbours[other]) for other in others)
            for artist, others in neighbours.items()
        }
    influence_df = network.artist_influence(
        catalog_with_artist_groups(spark, artist_groups), iterations=3, ensemble_cast=3
    )
    expected = [
        (artist, len(neighbours[artist]), pytest.approx(scores[artist], rel=1e-9))
        for artist in sorted(scores)
    ]
    assert collect_sorted_rows(influence_df) == expected


def test_song_crediting_all_artists_is_not_expanded_into_pairs(spark):
    catalog = catalog_with_artist_groups(spark, [set(range(30_000)), {1, 2}])
    assert collect_sorted_rows(
        Partnerships.of(network.materialise_song_casts(catalog)).links, "a", "b"
    ) == [(1, 2)]
    assert collect_sorted_rows(
        network.artist_influence(catalog, iterations=1).select("partners").distinct()
    ) == [(29_999,)]


def test_many_disjoint_large_groups_are_not_expanded_into_pairs(spark):
    catalog = catalog_with_artist_groups(
        spark,
        [set(range(start_id, start_id + 1000)) for start_id in range(0, 200_000, 1000)],
    )
    partnerships = Partnerships.of(network.materialise_song_casts(catalog))
    assert partnerships.links.isEmpty() and partnerships.ensembles.overlaps.isEmpty()
    assert collect_sorted_rows(
        partnerships.partner_counts().groupBy("partners").count()
    ) == [(999, 200_000)]


def test_lower_case_follows_unicode_rules_without_python_udf(spark):
    titles = ["İSTANBUL", "ΟΔΟΣ ΣΑΣ", "STRAẞE", "ÉTÉ 🌙", "", "I"]
    lowercase_df = (
        make_dataframe(spark, "title string", [(title,) for title in titles])
        .repartition(2)
        .select(lower_case("title"))
    )
    assert collect_sorted_rows(lowercase_df) == sorted(
        (title.lower(),) for title in titles
    )
    assert "Python" not in get_final_plan(lowercase_df)


def test_near_duplicate_titles_have_no_false_positives_and_high_recall(spark, tables):
    _, exact_pairs = run_sql(tables, ALL_SIMILAR_TITLES_SQL)
    actual_pairs = collect_sorted_rows(networks.near_duplicate_titles(spark, tables))
    false_negatives = set(exact_pairs) - set(actual_pairs)
    assert actual_pairs == [pair for pair in exact_pairs if pair not in false_negatives]
    assert len(false_negatives) <= 0.05 * len(exact_pairs)
    assert all(pair[-1] < 1 for pair in false_negatives)


def test_influence_iteration_avoids_broadcast_and_truncates_lineage(spark):
    catalog = catalog_with_artist_groups(spark, [{1, 2}, {2, 3}])
    assert "Broadcast" not in get_final_plan(
        Partnerships.of(network.materialise_song_casts(catalog)).partner_counts()
    )
    assert "Join" not in get_final_plan(network.artist_influence(catalog, iterations=1))
