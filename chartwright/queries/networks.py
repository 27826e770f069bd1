"""Graph queries over artists linked by shared songs, and songs linked by URIs and titles."""

from pyspark.sql import DataFrame, SparkSession

from chartwright.operators import components, network, similarity
from chartwright.schemas import SONGS, STAGING
from chartwright.sources.tables import read_catalog, read_table


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of collaborating artists with the count and total streams of their shared songs."""
    return network.artist_collaborations(read_catalog(spark, data_dir))


def artist_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artists into connected components of the collaboration graph."""
    return network.artist_circles(read_catalog(spark, data_dir))


def artist_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank on the collaboration graph."""
    return network.artist_influence(read_catalog(spark, data_dir))


def artist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's shortest-path distance from the most credited artist in the collaboration graph."""
    return network.artist_distance(read_catalog(spark, data_dir))


def song_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster releases of the same song, linked transitively by a shared URI or a shared title and label."""
    return components.song_identity_clusters(read_table(spark, data_dir, STAGING))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find songs on the same label with near-duplicate titles, which exact deduplication misses."""
    return similarity.near_duplicate_titles(read_table(spark, data_dir, SONGS))
