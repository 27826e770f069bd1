"""The artist collaboration graph, built without enumerating the artist pairs of large casts.

``casts`` holds distinct ``(song_id, artist_id)`` pairs. A small cast is expanded into pairwise edges (*links*). A large
cast (*ensemble*) is stored as a membership list, and artists in exactly the same ensembles are grouped into a *troupe*.
Two artists are partners if they are linked or share an ensemble, so the size threshold only affects performance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.operators.components import symmetrise_edges
from chartwright.operators.pairs import pairs_within
from chartwright.operators.relational import with_shuffle_hint, skew_join, union_all
from chartwright.sources.scratch import materialise, materialise_with_count

ENSEMBLE_SIZE_THRESHOLD = 64


@dataclass(frozen=True)
class Ensembles:
    """Large casts. ``credits`` is ``(song_id, artist_id, closeness)``, and ``members`` is ``(artist_id, troupe)``.

    A troupe is identified by its minimum artist id. ``overlaps`` is ``(troupe, other, surplus)`` for troupe pairs that
    share multiple ensembles, where ``surplus`` is the shared count minus one. Single-ensemble troupes have no overlaps.
    """

    credits: DataFrame
    members: DataFrame
    overlaps: DataFrame

    @classmethod
    def of(cls, credits: DataFrame) -> "Ensembles":
        members = materialise(
            group_identical_sets(credits, "artist_id", ["song_id"]).toDF(
                "artist_id", "troupe", "size"
            )
        )
        multi_ensemble = members.filter(
            (F.col("artist_id") == F.col("troupe")) & (F.col("size") > 1)
        )
        pair_counts = (
            pairs_within(
                skew_join(credits, multi_ensemble, "artist_id"), ["song_id"], "troupe"
            )
            .groupBy("a", "b")
            .count()
        )
        self_pairs = multi_ensemble.select(
            "troupe", F.col("troupe").alias("other"), F.col("size").alias("count")
        )
        overlaps = symmetrise_edges(
            pair_counts.filter(F.col("count") > 1), "troupe", "other"
        ).unionByName(self_pairs)
        surplus = (F.col("count") - 1).alias("surplus")
        return cls(
            credits,
            members.drop("size"),
            materialise(overlaps.select("troupe", "other", surplus)),
        )

    def strangers(self, pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
        """Return the rows whose artists in ``left_col`` and ``right_col`` share no ensemble."""
        for column in (left_col, right_col):
            pairs = skew_join(
                pairs, self.members.toDF(column, f"{column}_troupe"), column, "left"
            )
        troupe_cols = [f"{left_col}_troupe", f"{right_col}_troupe"]
        left_df, right_df = (
            self.credits.select(F.col("artist_id").alias(name), "song_id")
            for name in troupe_cols
        )
        pairs = materialise(pairs)
        songs = skew_join(
            pairs.select(*troupe_cols).dropna().distinct(), left_df, troupe_cols[0]
        )
        shared = skew_join(songs, right_df, [troupe_cols[1], "song_id"], "left_semi")
        return skew_join(
            pairs, shared.select(*troupe_cols).distinct(), troupe_cols, "left_anti"
        ).drop(*troupe_cols)

    def sum_over_mates(self, values: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Sum ``columns`` over each artist's ensemble co-members: ensemble totals minus duplicates and own values."""
        sum_exprs = [F.sum(name).alias(name) for name in columns]
        members = values.join(with_shuffle_hint(self.members), "artist_id")
        songs = self.credits.select(F.col("artist_id").alias("troupe"), "song_id")
        per_troupe = materialise(members.groupBy("troupe").agg(*sum_exprs))
        troupe_songs = skew_join(songs, with_shuffle_hint(per_troupe), "troupe")
        per_song = troupe_songs.groupBy("song_id").agg(*sum_exprs)
        gross = skew_join(
            troupe_songs.drop(*columns), with_shuffle_hint(per_song), "song_id"
        )
        overcount = skew_join(
            with_shuffle_hint(self.overlaps),
            per_troupe.withColumnRenamed("troupe", "other"),
            "other",
        )
        net = union_all(
            [
                gross,
                overcount.withColumns(
                    {name: -F.col("surplus") * F.col(name) for name in columns}
                ),
            ]
        )
        net_totals = net.groupBy("troupe").agg(F.struct(*sum_exprs).alias("reach"))
        return skew_join(members, with_shuffle_hint(net_totals), "troupe").select(
            "artist_id",
            *((F.col("reach")[name] - F.col(name)).alias(name) for name in columns),
        )


@dataclass(frozen=True)
class Partnerships:
    """``links`` holds edges ``(a, b, casts, closeness)`` with ``a < b``; ``apart`` is the subset sharing no ensemble.

    ``casts`` counts the distinct small casts that contain both artists. A cast of n artists adds ``1 / (n - 1)`` to
    the ``closeness`` of each of its pairs, and songs with identical casts count once.
    """

    links: DataFrame
    apart: DataFrame
    ensembles: Ensembles | None

    @classmethod
    def of(
        cls, casts: DataFrame, ensemble_cast: int = ENSEMBLE_SIZE_THRESHOLD
    ) -> "Partnerships":
        cast_sizes = with_shuffle_hint(
            group_identical_sets(casts, "song_id", ["artist_id"]).filter(
                "song_id = first AND size > 1"
            )
        )
        credits = materialise(
            skew_join(casts, cast_sizes, "song_id").withColumn(
                "closeness", 1 / (F.col("size") - 1)
            )
        )
        is_large = F.col("size") > ensemble_cast
        pairs = pairs_within(
            with_shuffle_hint(credits.filter(~is_large)),
            ["song_id", "closeness"],
            "artist_id",
        )
        edge_weights = F.count("*").alias("casts"), F.sum("closeness").alias(
            "closeness"
        )
        links = materialise(pairs.groupBy("a", "b").agg(*edge_weights))
        ensemble_credits, row_count = materialise_with_count(
            credits.filter(is_large).select("song_id", "artist_id", "closeness")
        )
        if not row_count:
            return cls(links, links, None)
        ensembles = Ensembles.of(ensemble_credits)
        return cls(links, materialise(ensembles.strangers(links, "a", "b")), ensembles)

    def sum_over_partners(self, values: DataFrame) -> DataFrame:
        """Sum each value column over every artist's distinct partners. ``values`` is keyed by ``artist_id``."""
        columns = values.drop("artist_id").columns
        edges = symmetrise_edges(self.apart.select("a", "b"), "partner_id", "artist_id")
        contribs = [
            skew_join(
                with_shuffle_hint(edges),
                values.withColumnRenamed("artist_id", "partner_id"),
                "partner_id",
            )
        ]
        if self.ensembles:
            contribs.append(self.ensembles.sum_over_mates(values, columns))
        return (
            union_all(contribs)
            .groupBy("artist_id")
            .agg(*(F.sum(name).alias(name) for name in columns))
        )

    def partner_counts(self) -> DataFrame:
        """Return each artist's degree as ``(artist_id, partners)``, excluding isolated artists."""
        artist_ids = symmetrise_edges(self.links, "artist_id", "partner_id").select(
            "artist_id"
        )
        if self.ensembles:
            artist_ids = artist_ids.union(self.ensembles.members.select("artist_id"))
        return self.sum_over_partners(
            artist_ids.distinct().withColumn("partners", F.lit(1).cast("bigint"))
        )


def group_identical_sets(
    df: DataFrame, key: str, element_cols: Sequence[str]
) -> DataFrame:
    """Return ``(key, first, size)``, where ``first`` is the minimum key with the same ``size`` distinct elements.

    Sets are compared by a 128-bit XOR fingerprint that supports partial aggregation, so no task collects a whole set.
    """
    hashes = [
        F.bit_xor(F.xxhash64(F.lit(salt), *element_cols)).alias(salt)
        for salt in ("high", "low")
    ]
    fingerprints = df.groupBy(key).agg(F.count("*").alias("size"), *hashes)
    representatives = fingerprints.groupBy("high", "low").agg(F.min(key).alias("first"))
    return skew_join(
        fingerprints, with_shuffle_hint(representatives), ["high", "low"]
    ).select(key, "first", "size")
