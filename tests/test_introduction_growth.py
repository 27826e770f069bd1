"""Check that the unlinked-pair search does not expand high-degree hubs once per profile."""

from chartwright.sources.scratch import scratch_scope
from tests.scratch_tables import max_scratch_row_count
from tests.support import collect_sorted_rows
from tests.test_models import find_top_unlinked_pairs


def test_two_high_degree_hubs_are_not_fully_expanded_for_each_distinct_third_hub(spark):
    artist_ids = range(900)
    artist_sets = [
        {artist_id, hub_id}
        for artist_id in artist_ids
        for hub_id in (-1, -2, 1000 + artist_id // 6)
    ]
    with scratch_scope(spark):
        pairs = find_top_unlinked_pairs(
            spark, artist_sets, places=2, busy_partners=5
        ).filter("artist_id BETWEEN 0 AND 999")
        assert collect_sorted_rows(pairs, "artist_id", "other_id", "common") == [
            (artist_id, other_id, 3)
            for artist_id in artist_ids
            for other_id in [
                n for n in artist_ids if n // 6 == artist_id // 6 and n != artist_id
            ][:2]
        ]
        assert max_scratch_row_count(spark) < 4 * len(artist_sets)
