"""Exact top-N collaborator recommendations per artist, without enumerating all partner pairs of high-degree artists.

Candidates are non-partners on a two-hop path: from an artist through a cast to a *connector*, then through another
cast to the candidate. ``common`` counts a pair's paths. ``attention`` weights each path by the closeness of both casts
and the inverse of the connector's degree. Both metrics include every connector and cast, regardless of size.

Size only affects the execution strategy. Paths through low-degree connectors are enumerated directly. A high-degree
connector or an ensemble (large cast) is a *hub*. Artists with identical hub edges share a *profile*, whose candidates
are computed and ranked once. Scores are non-decreasing in both metrics, so each artist needs only the top of that
ranking. Hubs are pruned too: members are read in rank order until the remaining ones cannot reach the top.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwright.operators.components import symmetrise_edges
from chartwright.operators.numbering import top_n_per_group, number_rows
from chartwright.operators.partnerships import Partnerships, group_identical_sets
from chartwright.operators.relational import skew_join, union_all, anti_join_aggregated
from chartwright.sources.scratch import materialise

HUB_DEGREE_THRESHOLD = 64
EVIDENCE_COLUMNS = ("common", "attention")
PAIR_KEY = ("artist_id", "other_id")

# Adds ``score`` from the evidence columns, ``partners`` and ``other_partners``. The score must increase with a
# weighted sum of their logarithms, where only ``partners`` may have a negative weight.
Scorer = Callable[[DataFrame], DataFrame]


class CollaboratorCandidates:
    def __init__(
        self, network: Partnerships, busy_partners: int = HUB_DEGREE_THRESHOLD
    ):
        self._network = network
        self._partners = materialise(network.partner_counts())
        connectors = self._partners.toDF("connector", "partners").withColumn(
            "busy", F.col("partners") > busy_partners
        )
        if network.ensembles:
            with_troupe = connectors.join(
                network.ensembles.members.toDF("connector", "troupe"),
                "connector",
                "left",
            )
            connectors = with_troupe.withColumn(
                "busy", F.col("busy") | F.isnotnull("troupe")
            ).drop("troupe")
        edges = materialise(
            skew_join(
                symmetrise_edges(network.links, "artist_id", "connector"),
                connectors,
                "connector",
            )
        )

        non_hub_edges = edges.filter(~F.col("busy"))
        weighted = non_hub_edges.select(
            "artist_id", "connector", "casts", F.col("closeness") / F.col("partners")
        )
        self._near = _extend_paths(
            weighted.toDF("artist_id", "connector", *EVIDENCE_COLUMNS),
            non_hub_edges,
            "connector",
        )

        # hub_edges links artists to hubs. hub_connectors maps each hub to its connector or its ensemble members.
        hub = F.struct(
            F.lit(False).alias("is_ensemble"), F.col("connector").alias("id")
        ).alias("hub")
        hub_edges = edges.filter("busy").select("artist_id", hub, "casts", "closeness")
        hub_connectors = edges.filter("busy").select("connector", hub).distinct()
        if network.ensembles:
            hub = F.struct(
                F.lit(True).alias("is_ensemble"), F.col("song_id").alias("id")
            ).alias("hub")
            hub_edges = hub_edges.union(
                network.ensembles.credits.select(
                    "artist_id", hub, F.lit(1), "closeness"
                )
            )
            hub_connectors = hub_connectors.union(
                network.ensembles.credits.select("artist_id", hub)
            )
        self._ties = materialise(hub_edges)
        profiles = group_identical_sets(
            self._ties, "artist_id", ["hub", "casts", "closeness"]
        )
        profiles = materialise(profiles.toDF("artist_id", "profile", "tied"))
        self._profiles = profiles.drop("tied")

        # Across the hubs larger than a given one, a profile's maximum weights times a candidate's total edge weights
        # are an upper bound on their evidence. Scaling attention by hub size (width) makes the weights roughly equal.
        common, attention, width = map(F.col, (*EVIDENCE_COLUMNS, "width"))
        profile_hubs = self._reach(skew_join(hub_connectors, connectors, "connector"))
        weights = _sum_over_larger_hubs(
            "profile",
            wider_common=F.max(common),
            wider_attention=F.max(attention * width),
        )
        profile_hubs = skew_join(
            profile_hubs, self._partners.toDF("profile", "partners"), "profile"
        )
        self._hubs = materialise(profile_hubs.withColumns(weights))
        members = skew_join(
            self._ties.withColumnRenamed("artist_id", "other_id"), self._widths(), "hub"
        )
        members = skew_join(
            members, self._partners.toDF("other_id", "other_partners"), "other_id"
        )
        sums = {
            "wider_casts": F.sum("casts"),
            "wider_closeness": F.sum(F.col("closeness") / width),
        }
        self._members = materialise(
            members.withColumns(_sum_over_larger_hubs("other_id", **sums))
        )

        hub_counts = self._hubs.groupBy("profile").agg(F.count("*").alias("reached"))
        profiles = skew_join(profiles, hub_counts, "profile", "left")
        self._sizes = materialise(self._partners.join(profiles, "artist_id", "left"))

    def best(self, scorer: Scorer, limit: int) -> DataFrame:
        """Return each artist's top ``limit`` candidates with their evidence columns, ``score`` and ``place``.

        Ties are broken by partner count descending, then by id ascending.
        """
        pairs = _aggregate_paths(
            union_all([self._near, self._shortlists(scorer, limit)]),
            PAIR_KEY,
            "has_hub_evidence",
        )
        pairs = anti_join_aggregated(
            pairs.filter("artist_id != other_id"),
            symmetrise_edges(self._network.links, *PAIR_KEY),
            PAIR_KEY,
        )
        pairs = self._with_hub_evidence(self._strangers(pairs, "artist_id"))
        return top_n_per_group(
            scorer(pairs), _ranking_order(), "place", ["artist_id"], limit
        )

    def _reach(self, connectors: DataFrame) -> DataFrame:
        """Aggregate path evidence per profile and hub, excluding its own ensembles, and add the hub's ``width``."""
        joined = skew_join(
            connectors,
            connectors.select("connector", F.col("hub").alias("target")),
            "connector",
        )
        overlaps = joined.groupBy("hub", "target").agg(
            F.count("*").alias("seats"), F.expr("sum(1 / partners) AS share")
        )
        representatives = self._profiles.filter("artist_id = profile")
        edges = skew_join(self._ties, representatives, "artist_id").drop("artist_id")
        paths = skew_join(edges, overlaps, "hub").selectExpr(
            "profile", "target", "casts * seats", "closeness * share"
        )
        profile_hubs = _aggregate_paths(
            paths.toDF("profile", "hub", *EVIDENCE_COLUMNS), ["profile", "hub"]
        )
        profile_hubs = anti_join_aggregated(
            profile_hubs, edges.filter("hub.is_ensemble"), ["profile", "hub"]
        )
        return skew_join(profile_hubs, self._widths(), "hub")

    def _widths(self) -> DataFrame:
        return self._ties.groupBy("hub").agg(F.count("*").alias("width"))

    def _shortlists(self, scorer: Scorer, limit: int) -> DataFrame:
        """Return pairs that could make the top ``limit`` through hubs alone, with extra rows to allow for partners.

        Candidates reachable only through a profile's largest hub rank in the same order for every profile, so only
        that hub's top rows are needed. Together with the top rows of the other hubs, they set the pruning threshold
        (``bar``) for the remaining candidates.
        """
        link_counts = (
            symmetrise_edges(self._network.apart, *PAIR_KEY)
            .groupBy("artist_id")
            .count()
        )
        artists = self._sizes.dropna(subset="profile").join(
            link_counts, "artist_id", "left"
        )
        artists = materialise(
            artists.withColumn("needed", F.zeroifnull("count") + limit + 1)
        )
        depths = artists.groupBy("profile").agg(
            F.max("needed").alias("depth"),
            (F.max("partners") + limit + 1).alias("needed"),
        )

        def rank_members(common: Column, attention: Column) -> DataFrame:
            features = {
                "common": common,
                "attention": attention,
                "partners": F.col("other_partners"),
            }
            return _rank_candidates(
                scorer(self._members.withColumns(features)).drop(*features, "width"),
                "hub",
            )

        casts = F.col("casts")
        closeness = F.col("closeness")
        by_edge_weight = rank_members(casts, closeness)
        by_bound = rank_members(*_cumulative_edge_weights())
        largest_hubs = self._hubs.filter("wider_common = 0")
        other_hubs = self._hubs.filter("wider_common > 0")
        top_members = [
            _join_top_n(largest_hubs.join(depths, "profile"), by_edge_weight, "hub"),
            _join_top_n(
                other_hubs.withColumn("needed", F.lit(limit + 1)), by_bound, "hub"
            ),
        ]
        seeds = _aggregate_paths(
            _multiply_path_weights(union_all(top_members)),
            ["profile", "other_id"],
            "partners",
            "other_partners",
        )
        position = F.row_number().over(
            Window.partitionBy("profile").orderBy(*_ranking_order())
        )
        top_seeds = (
            scorer(self._strangers(seeds, "profile"))
            .withColumn("position", position)
            .join(depths, "profile")
        )
        threshold = F.when(F.col("position") == F.col("depth"), _ranking_key()).alias(
            "bar"
        )
        top_seeds = materialise(
            top_seeds.filter("position <= depth").select(
                "profile", "other_id", threshold
            )
        )

        hubs_to_prune = skew_join(
            other_hubs, top_seeds.select("profile", "bar").dropna(), "profile", "left"
        )
        candidates = (
            union_all(
                [top_seeds, _prune_hub_candidates(hubs_to_prune, by_bound, scorer)]
            )
            .select("profile", "other_id")
            .distinct()
        )
        ranking = scorer(
            self._with_hub_evidence(
                self._strangers(candidates.toDF(*PAIR_KEY), "artist_id")
            )
        )
        ranking = _rank_candidates(
            materialise(
                ranking.withColumnRenamed("artist_id", "profile").drop("partners")
            ),
            "profile",
        )
        shortlists = _join_top_n(
            artists.select("artist_id", "profile", "needed"), ranking, "profile"
        )
        return shortlists.select(
            *PAIR_KEY, *EVIDENCE_COLUMNS, F.lit(True).alias("has_hub_evidence")
        )

    def _with_hub_evidence(self, pairs: DataFrame) -> DataFrame:
        """Add both artists' partner counts, plus the evidence from hub paths unless ``has_hub_evidence`` is set.

        Shared hubs are looked up from whichever side of the pair has fewer hubs.
        """
        other_sizes = self._sizes.selectExpr(
            "artist_id AS other_id", "partners AS other_partners", "tied"
        )
        pairs = materialise(
            skew_join(
                skew_join(pairs, self._sizes.drop("tied"), "artist_id"),
                other_sizes,
                "other_id",
            )
        )
        missing_evidence = (
            pairs.filter(F.isnull("has_hub_evidence"))
            if "has_hub_evidence" in pairs.columns
            else pairs
        )
        forward, backward = (
            missing_evidence.filter(cond).select(*PAIR_KEY, "profile")
            for cond in ("reached <= tied", "reached > tied")
        )
        hubs = self._hubs.select("profile", "hub", *EVIDENCE_COLUMNS)
        hub_edges = self._ties.withColumnRenamed("artist_id", "other_id")
        forward = skew_join(
            skew_join(forward, hubs, "profile"), hub_edges, ["other_id", "hub"]
        )
        backward = skew_join(
            skew_join(backward, hub_edges, "other_id"), hubs, ["profile", "hub"]
        )
        paths = union_all(
            [pairs, _multiply_path_weights(forward), _multiply_path_weights(backward)]
        )
        return _aggregate_paths(paths, PAIR_KEY, "partners", "other_partners")

    def _strangers(self, pairs: DataFrame, artist_col: str) -> DataFrame:
        ensembles = self._network.ensembles
        return (
            ensembles.strangers(pairs, artist_col, "other_id") if ensembles else pairs
        )


def _prune_hub_candidates(
    hubs: DataFrame, ranking: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return ``(profile, other_id)`` for hub members that could meet the threshold ``bar``, or all if it is null.

    A candidate only has to be found in the smallest hub that reaches it, so the current hub and the larger ones give
    an upper bound on its evidence. The bound is the profile's weights times the candidate's edge weights, so it
    descends along ``ranking`` for every profile. An exponential search probes positions 1, 2, 4 and so on, and the
    ranking is read up to the first probe that misses the threshold.
    """
    casts, closeness = _cumulative_edge_weights()
    upper_bound = {
        "common": F.greatest("common", "wider_common") * casts,
        "attention": F.greatest(F.col("attention") * F.col("width"), "wider_attention")
        * closeness,
    }
    probes = scorer(
        skew_join(
            hubs, ranking.filter(F.bit_count("position") == 1), "hub"
        ).withColumns(upper_bound)
    )
    scan_depth = F.when(_ranking_key() > F.col("bar"), F.col("position") - 1).otherwise(
        F.col("width")
    )
    depths = (
        probes.groupBy("profile", "hub")
        .agg(F.min(scan_depth).alias("needed"))
        .filter("needed > 0")
    )
    paths = _multiply_path_weights(
        _join_top_n(materialise(hubs.join(depths, ["profile", "hub"])), ranking, "hub")
    )
    tighter_bound = {
        "common": F.col("common") + F.col("wider_common") * F.col("wider_casts"),
        "attention": F.col("attention")
        + F.col("wider_attention") * F.col("wider_closeness"),
    }
    candidates = scorer(paths.withColumns(tighter_bound)).filter(
        F.isnull("bar") | (_ranking_key() <= F.col("bar"))
    )
    return candidates.select("profile", "other_id")


def _sum_over_larger_hubs(key: str, **aggregates: Column) -> dict[str, Column]:
    """Evaluate each aggregate per ``key`` over the hubs larger than the current row's. The largest hub gets 0."""
    window = (
        Window.partitionBy(key)
        .orderBy(F.desc("width"), F.desc("hub"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return {
        name: F.coalesce(agg.over(window), F.lit(0)) for name, agg in aggregates.items()
    }


def _cumulative_edge_weights() -> tuple[Column, Column]:
    """Return a member's ``casts`` and scaled ``closeness``, summed over the current hub and all larger ones."""
    return F.col("wider_casts") + F.col("casts"), F.col("wider_closeness") + F.col(
        "closeness"
    ) / F.col("width")


def _extend_paths(paths: DataFrame, edges: DataFrame, join_key: str) -> DataFrame:
    """Extend each path by one hop, from its ``join_key`` node to every adjacent ``other_id``."""
    next_hops = edges.select(
        join_key, F.col("artist_id").alias("other_id"), "casts", "closeness"
    )
    return _multiply_path_weights(skew_join(paths, next_hops, join_key))


def _multiply_path_weights(paths: DataFrame) -> DataFrame:
    products = {
        "common": F.col("common") * F.col("casts"),
        "attention": F.col("attention") * F.col("closeness"),
    }
    return paths.withColumns(products)


def _aggregate_paths(
    paths: DataFrame, keys: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    evidence_sums = (F.sum(name).alias(name) for name in EVIDENCE_COLUMNS)
    return paths.groupBy(*keys).agg(
        *evidence_sums, *(F.max(name).alias(name) for name in passthrough_cols)
    )


def _rank_candidates(scored: DataFrame, key: str) -> DataFrame:
    return number_rows(scored, _ranking_order(), "position", [key]).drop("score")


def _join_top_n(requests: DataFrame, ranking: DataFrame, join_key: str) -> DataFrame:
    """Join each request to the top ``needed`` rows of ``ranking`` for its join key.

    Positions are bucketed into pages of increasing size, so a large request explodes into few rows while its join
    still spreads across many tasks.
    """
    paged_ranking = ranking.withColumn("page", F.floor(F.sqrt("position")))
    paged_requests = requests.withColumn(
        "page", F.explode(F.sequence(F.lit(1), F.floor(F.sqrt("needed"))))
    )
    return skew_join(paged_requests, paged_ranking, [join_key, "page"]).filter(
        "position <= needed"
    )


def _ranking_key() -> Column:
    """Return a sort key whose ascending order matches :func:`_ranking_order`."""
    return F.struct(
        (-F.col("score")).alias("score"),
        (-F.col("other_partners")).alias("partners"),
        "other_id",
    )


def _ranking_order() -> list:
    return [F.desc("score"), F.desc("other_partners"), "other_id"]
