"""Connected components, used to cluster releases of the same song."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.operators.relational import replace_ids, skew_join
from chartwright.schemas import STAGED_SONG_KEY
from chartwright.sources.scratch import materialise, materialise_with_count


def symmetrise_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Emit each ``(a, b)`` edge in both directions as ``(src_col, dst_col)``, keeping its other columns."""
    directed_edges = [
        F.struct(F.col(src).alias(src_col), F.col(dst).alias(dst_col))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(
        F.inline(F.array(*directed_edges)), *edges.drop("a", "b").columns
    )


def with_connected_components(
    df: DataFrame, node_col: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, an arbitrary representative node for each connected component of the ``(a, b)`` edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into the
    neighbour with the smallest hash, so the graph shrinks geometrically and a chain of n nodes takes O(log n)
    iterations. An iteration costs one aggregation and two joins; adjacency lists are never collected.
    """
    mappings = []
    edges, edge_count = materialise_with_count(_canonicalise_edges(edges))
    while edge_count:
        neighbours = symmetrise_edges(edges, "node", "neighbour")
        src_hash, dst_hash = (
            F.xxhash64(column, F.lit(len(mappings))) for column in ("node", "neighbour")
        )
        target = F.when(src_hash < dst_hash, F.col("node")).otherwise(
            F.col("neighbour")
        )
        mapping = materialise(
            neighbours.groupBy("node").agg(
                F.min_by(target, F.least(src_hash, dst_hash)).alias("into")
            )
        )
        mappings.append(mapping)
        edges, edge_count = materialise_with_count(
            _canonicalise_edges(
                replace_ids(replace_ids(edges, "a", mapping), "b", mapping)
            )
        )

    labelled = df.withColumn("component", F.col(node_col))
    if not mappings:
        return labelled
    # Compose the mappings in reverse order, since the last iterations produce the smallest tables.
    final_mapping = mappings.pop()
    while mappings:
        final_mapping = replace_ids(mappings.pop(), "into", final_mapping)
    return materialise(replace_ids(labelled, "component", final_mapping))


def song_identity_clusters(staging: DataFrame) -> DataFrame:
    """Cluster the distinct (uri, title, source) releases that are transitively linked by a shared uri or song key."""
    release_key = ["uri", *STAGED_SONG_KEY]
    releases = materialise(
        staging.dropna(subset=release_key)
        .groupBy(*release_key)
        .agg(F.min("id").alias("id"))
    )
    # Model each release as an edge from the lowest release id for its uri to the lowest for its song key.
    uri_nodes = releases.groupBy("uri").agg(F.min("id").alias("a"))
    song_nodes = releases.groupBy(*STAGED_SONG_KEY).agg(F.min("id").alias("b"))
    edges = materialise(
        skew_join(skew_join(releases, uri_nodes, "uri"), song_nodes, STAGED_SONG_KEY)
    )
    labelled = with_connected_components(edges, "a", edges)
    clusters = labelled.groupBy("component").agg(
        F.min("id").alias("cluster_id"),
        F.count_if(F.col("id") == F.col("a")).alias("uri_count"),
        F.count_if(F.col("id") == F.col("b")).alias("song_count"),
    )
    return skew_join(labelled, clusters, "component").select(
        *release_key, "cluster_id", "uri_count", "song_count"
    )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
