"""Link prediction for artists who have never collaborated on a song.

Candidates are two-hop neighbours. For training, a fifth of the links are held out, and a logistic regression learns to
separate them from the other candidates in the remaining graph. Ensembles always feed the features and are never held out.
"""

from dataclasses import replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.concurrency import run_concurrently
from chartwright.models.fitting import ModelRun, is_held_out
from chartwright.operators.components import symmetrise_edges
from chartwright.operators.introductions import PAIR_KEY, CollaboratorCandidates
from chartwright.operators.numbering import top_n_per_group
from chartwright.operators.partnerships import Partnerships
from chartwright.operators.relational import union_all
from chartwright.sources.scratch import materialise
from chartwright.sources.warehouse import Warehouse


def suggest_collaborators(
    network: Partnerships,
    warehouse: Warehouse,
    places: int = 5,
    examples_per_artist: int = 50,
) -> DataFrame:
    """Return ``(artist_id, place, suggested_artist_id, score)`` for each artist's top ``places`` among all candidates.

    The model is trained and evaluated on each artist's top ``examples_per_artist`` candidates by attention score.
    """
    is_holdout_link = is_held_out("a", "b")
    train_network = replace(
        network,
        links=network.links.filter(~is_holdout_link),
        apart=network.apart.filter(~is_holdout_link),
    )
    holdout_links = symmetrise_edges(
        network.apart.filter(is_holdout_link).select("a", "b"), *PAIR_KEY
    ).withColumn("linked", F.lit(True))

    def build_examples() -> DataFrame:
        train_candidates = CollaboratorCandidates(train_network)
        top_candidates = train_candidates.best(
            lambda df: df.withColumn("score", _attention_score()), examples_per_artist
        )
        return materialise(
            top_candidates.drop("score", "place")
            .join(holdout_links, list(PAIR_KEY), "left")
            .fillna({"linked": False})
        )

    examples, candidates = run_concurrently(
        warehouse.spark, build_examples, lambda: CollaboratorCandidates(network)
    )
    features = {
        "shared_attention": _attention_score(),
        "introductions": F.log("common"),
        "popularity": F.log("other_partners"),
        "selectiveness": -F.log("partners"),
    }
    # The candidate search is exact only if the score is non-decreasing in every feature.
    lower_bounds = Matrices.dense(1, len(features), [0.0] * len(features))
    estimator = LogisticRegression(
        regParam=1e-4, maxIter=40, tol=1e-5, lowerBoundsOnCoefficients=lower_bounds
    )
    run = ModelRun(warehouse, "collaborators")
    is_test_artist = is_held_out("artist_id")
    score_fn = run.fit(
        estimator,
        examples.filter(~is_test_artist),
        features,
        F.col("linked"),
        prior=0.5,
    )

    def get_top_k_hits(score_col: str) -> DataFrame:
        order_by = [F.desc(score_col), F.desc("other_partners"), "other_id"]
        return top_n_per_group(
            score_fn(examples.filter(is_test_artist)),
            order_by,
            "place",
            ["artist_id"],
            places,
        ).filter("linked")

    rows_by_metric = {
        "hidden_links": holdout_links.filter(is_test_artist),
        "found": get_top_k_hits("score"),
        "found_by_popularity": get_top_k_hits("other_partners"),
    }
    indicators = union_all(
        df.select(F.lit(1).alias(name)) for name, df in rows_by_metric.items()
    )
    run.report(indicators.agg(*(F.count(name).alias(name) for name in rows_by_metric)))
    suggested_id = F.col("other_id").alias("suggested_artist_id")
    return candidates.best(score_fn, places).select(
        "artist_id", F.col("place").cast("int"), suggested_id, "score"
    )


def _attention_score() -> Column:
    """Return log attention, rounded so that floating-point summation order cannot affect ties."""
    return F.round(F.log("attention"), 9)
