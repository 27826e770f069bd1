"""Brute-force, in-memory helpers for small test graphs."""

from collections import defaultdict

from tests.support import make_catalog


def get_artist_groups(catalog):
    artists, songs = (
        {row.id for row in table.collect()}
        for table in (catalog.artists, catalog.songs)
    )
    artists_by_song = defaultdict(set)
    for _, song, artist in catalog.song_artist.collect():
        if song in songs and artist in artists:
            artists_by_song[song].add(artist)
    return artists, list(artists_by_song.values())


def build_adjacency(groups):
    neighbours = defaultdict(set)
    for group in groups:
        for member in group:
            neighbours[member] |= group - {member}
    return neighbours


def distances_from(source, neighbours):
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def catalog_with_artist_groups(spark, artist_groups):
    credits = [
        (song, artist) for song, group in enumerate(artist_groups) for artist in group
    ]
    return make_catalog(
        spark,
        artists=[(artist, None) for artist in set().union(*artist_groups)],
        songs=[(song, None, None) for song in range(len(artist_groups))],
        song_artist=[(credit_id, *credit) for credit_id, credit in enumerate(credits)],
    )
