"""Graph algorithms on the artist collaboration network.

``casts`` holds the distinct ``(song_id, artist_id)`` pairs whose song and artist exist. One song may credit a large
share of all artists, so connected components, distances and PageRank are computed without enumerating its artist pairs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.operators.charts import join_credit_artists
from chartwright.operators.components import symmetrise_edges, with_connected_components
from chartwright.operators.pairs import pairs_within
from chartwright.operators.partnerships import ENSEMBLE_SIZE_THRESHOLD, Partnerships
from chartwright.operators.relational import (
    select_ids_as,
    with_shuffle_hint,
    skew_join,
    union_all,
)
from chartwright.operators.repair import map_songs_to_survivors
from chartwright.schemas import Catalog
from chartwright.sources.scratch import materialise, materialise_with_count

# Controls how many iterations accumulate in a plan before it is materialised to truncate its lineage.
LINEAGE_STEPS = 5


def materialise_song_casts(catalog: Catalog) -> DataFrame:
    """Return the catalog's ``casts``, materialised because every graph job reads them several times."""
    credits = skew_join(
        catalog.song_artist,
        with_shuffle_hint(select_ids_as(catalog.artists, "artist_id")),
        "artist_id",
        "left_semi",
    )
    credits = skew_join(
        credits,
        with_shuffle_hint(select_ids_as(catalog.songs, "song_id")),
        "song_id",
        "left_semi",
    )
    return materialise(credits.select("song_id", "artist_id").distinct())


def artist_collaborations(catalog: Catalog) -> DataFrame:
    """Return each artist pair's deduplicated ``shared_songs`` count and the total ``streams`` of those songs."""
    totals = catalog.weeks_songs.groupBy("song_id").agg(
        F.sum("streams").alias("streams")
    )
    songs = (
        map_songs_to_survivors(catalog.songs)
        .join(totals, "song_id", "left")
        .fillna({"streams": 0})
    )
    credits = (
        join_credit_artists(catalog.song_artist, catalog.artists)
        .select("song_id", "artist_id")
        .distinct()
    )
    casts = materialise(skew_join(credits, songs, "song_id"))
    return (
        pairs_within(casts, ["song_id", "first_id", "streams"], "artist_id")
        .groupBy(F.col("a").alias("artist_a"), F.col("b").alias("artist_b"))
        .agg(
            F.count_distinct("first_id").alias("shared_songs"),
            F.sum("streams").alias("streams"),
        )
    )


def artist_circles(catalog: Catalog) -> DataFrame:
    """Assign each artist to a connected component (circle), identified by its minimum artist id."""
    casts = materialise_song_casts(catalog)
    representatives = casts.groupBy("song_id").agg(F.min("artist_id").alias("a"))
    edges = skew_join(
        casts.withColumnRenamed("artist_id", "b"), representatives, "song_id"
    )
    labelled = with_connected_components(
        select_ids_as(catalog.artists, "artist_id"), "artist_id", edges
    )
    components = labelled.groupBy("component").agg(
        F.min("artist_id").alias("circle_id"), F.count("*").alias("circle_size")
    )
    return skew_join(labelled, components, "component").drop("component")


def artist_distance(
    catalog: Catalog, ensemble_cast: int = ENSEMBLE_SIZE_THRESHOLD
) -> DataFrame:
    """Return each artist's shortest-path ``distance`` from the most credited artist and lowest-id predecessor.

    Runs a breadth-first search with one join and one aggregation per level, and two more if there are ensembles.
    Completed levels are periodically compacted into one table, so plan size does not grow with depth. If a quarter
    of the remaining artists have been visited by then, edges to them are pruned so that later levels scan less data.
    """
    casts = materialise_song_casts(catalog)
    artists = select_ids_as(catalog.artists, "artist_id")
    network = Partnerships.of(casts, ensemble_cast)
    edge_dfs = [
        symmetrise_edges(network.apart.select("a", "b"), "via_artist_id", "artist_id")
    ]
    if network.ensembles:
        edge_dfs.append(network.ensembles.credits)

    credit_counts, num_remaining = materialise_with_count(
        artists.join(casts.groupBy("artist_id").count(), "artist_id", "left")
    )
    source = credit_counts.orderBy(F.desc_nulls_last("count"), "artist_id").limit(1)
    frontier, frontier_size = materialise_with_count(
        source.select(
            "artist_id",
            F.lit(0).alias("distance"),
            F.lit(None).cast("bigint").alias("via_artist_id"),
        )
    )
    levels = [frontier]
    num_visited = frontier_size
    distance = 0
    while frontier_size:
        distance += 1
        predecessors = frontier.select(F.col("artist_id").alias("via_artist_id"))
        next_hops = [skew_join(edge_dfs[0], predecessors, "via_artist_id", "left_semi")]
        if network.ensembles:
            frontier_credits = skew_join(
                network.ensembles.credits, frontier, "artist_id", "left_semi"
            )
            songs = frontier_credits.groupBy("song_id").agg(
                F.min("artist_id").alias("via_artist_id")
            )
            next_hops.append(skew_join(edge_dfs[1], songs, "song_id"))
        # The graph is undirected, so a visited neighbour can only be on the current or the previous level.
        neighbours = (
            union_all([*next_hops, *levels[-2:]])
            .groupBy("artist_id")
            .agg(
                F.min("distance").alias("distance"),
                F.min("via_artist_id").alias("via_artist_id"),
            )
        )
        frontier, frontier_size = materialise_with_count(
            neighbours.filter(F.isnull("distance")).fillna({"distance": distance})
        )
        levels.append(frontier)
        num_visited += frontier_size
        if len(levels) > 2 * LINEAGE_STEPS:
            levels[:-2] = [materialise(union_all(levels[:-2]))]
            if 4 * num_visited >= num_remaining:
                edge_dfs = [
                    materialise(
                        skew_join(df, union_all(levels), "artist_id", "left_anti")
                    )
                    for df in edge_dfs
                ]
                num_remaining = num_remaining - num_visited
                num_visited = 0
    return artists.join(union_all(levels), "artist_id", "left")


def artist_influence(
    catalog: Catalog,
    iterations: int = 20,
    damping: float = 0.85,
    ensemble_cast: int = ENSEMBLE_SIZE_THRESHOLD,
) -> DataFrame:
    """Run PageRank over distinct partners and return ``(artist_id, partners, score)``, excluding isolated artists."""
    network = Partnerships.of(materialise_song_casts(catalog), ensemble_cast)
    degrees, num_artists = materialise_with_count(network.partner_counts())
    prior = 1 / max(num_artists, 1)
    scores = degrees.withColumn("score", F.lit(prior))
    for _ in range(iterations):
        # Each artist also contributes a 1, so every iteration yields the partner counts that the next one divides by.
        contribs = scores.withColumns(
            {
                "partners": F.lit(1).cast("bigint"),
                "score": F.col("score") / F.col("partners"),
            }
        )
        scores = network.sum_over_partners(contribs).withColumn(
            "score", (1 - damping) * prior + damping * F.col("score")
        )
        # Tasks report metrics for their whole plan to the driver, so limit each plan to one iteration.
        scores = materialise(scores)
    return scores
