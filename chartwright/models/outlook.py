"""Next-week predictions for each track: its stream count, and whether it drops out of the feed.

Both models train on the weeks before ``cutoff`` and score the weeks from ``cutoff`` onwards. A row's features use
no data from after its own week. The models are linear in hand-engineered features, so training takes few passes
over the data and does not depend on partitioning.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwright.functions.weeks import weeks_between
from chartwright.models.fitting import ModelRun, clip
from chartwright.operators.movement import history_window, cumulative_window
from chartwright.sources.scratch import materialise, materialise_with_count
from chartwright.sources.warehouse import Warehouse

# Weekly changes in log streams are clipped to this magnitude so that outliers cannot dominate the fit.
MAX_GROWTH = 0.7


def with_history_features(points: DataFrame) -> DataFrame:
    """Add features from each track's history, and ``next_streams``, the stream count exactly seven days later."""
    track_window = history_window(["uri"])
    running_window = cumulative_window(["uri"])
    log_streams = F.log("streams")

    def weekly_growth(lag: int) -> Column:
        weeks = weeks_between(F.lag("end_date", lag).over(track_window), "end_date")
        return clip(
            (log_streams - F.lag(log_streams, lag).over(track_window)) / weeks,
            -MAX_GROWTH,
            MAX_GROWTH,
        )

    has_next_week = F.datediff(F.lead("end_date").over(track_window), "end_date") == 7
    return points.withColumns(
        {
            "age": F.row_number().over(track_window),
            "gap": weeks_between(F.lag("end_date").over(track_window), "end_date"),
            "below_peak": F.max(log_streams).over(running_window) - log_streams,
            **{f"growth_{lag}": weekly_growth(lag) for lag in (1, 2, 4)},
            "next_streams": F.when(has_next_week, F.lead("streams").over(track_window)),
        }
    )


def forecast_streams(
    points: DataFrame, warehouse: Warehouse, cutoff: date
) -> DataFrame:
    """Add ``predicted_streams`` for the following week, and report its error against a no-change baseline."""
    features_df = materialise(with_history_features(points))
    log_growth = F.log(F.col("next_streams") / F.col("streams"))
    train_df = features_df.filter(
        (F.date_add("end_date", 7) <= cutoff) & F.isnotnull("next_streams")
    )
    run = ModelRun(warehouse, "next_week_streams")
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    score_fn = run.fit(
        estimator,
        train_df,
        _history_features(),
        clip(log_growth, -MAX_GROWTH, MAX_GROWTH),
        prior=0.0,
    )

    predicted_streams = (
        F.col("streams") * F.exp(clip(F.col("score"), -MAX_GROWTH, MAX_GROWTH))
    ).alias("predicted_streams")
    forecasts = score_fn(features_df.filter(F.col("end_date") >= cutoff))
    forecasts = forecasts.select(
        "uri", "end_date", "streams", "next_streams", predicted_streams
    )
    run.report(
        forecasts.agg(
            F.count("next_streams").alias("rows"),
            F.avg(
                F.abs(F.log(F.col("next_streams") / F.col("predicted_streams")))
            ).alias("error"),
            F.avg(F.abs(log_growth)).alias("baseline_error"),
        )
    )
    return forecasts


def predict_exits(points: DataFrame, warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Return ``(uri, end_date, exited, exit_probability)`` for the weeks whose following week has any data."""
    features_df = materialise(with_history_features(points))
    # Safe to broadcast: there is only one row per calendar week.
    labelled_weeks = F.broadcast(
        features_df.select(F.date_sub("end_date", 7).alias("end_date")).distinct()
    )
    labelled_df = (
        _with_stream_percentile(features_df)
        .join(labelled_weeks, "end_date", "left_semi")
        .withColumn("exited", F.isnull("next_streams"))
    )

    features = _history_features()
    for quantile in (0.05, 0.1, 0.2, 0.3, 0.5):
        hinge = F.greatest(quantile - F.col("standing"), F.lit(0)) / quantile
        features |= {
            f"in_bottom_{quantile}": hinge,
            f"growth_in_bottom_{quantile}": hinge * F.col("growth_1"),
        }
    run = ModelRun(warehouse, "chart_exit")
    estimator = LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-5)
    score_fn = run.fit(
        estimator,
        labelled_df.filter(F.date_add("end_date", 7) <= cutoff),
        features,
        F.col("exited"),
        prior=0.5,
    )

    scored_df = score_fn(labelled_df.filter(F.col("end_date") >= cutoff))
    predictions, n_rows = materialise_with_count(
        scored_df.select("uri", "end_date", "exited", "score")
    )
    eval_df = predictions.withColumn("label", F.col("exited").cast("double"))
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(eval_df)
        if n_rows
        else None
    )
    metrics = eval_df.agg(
        F.avg("label").alias("exit_share"), F.avg("score").alias("mean_probability")
    )
    run.report(metrics.withColumns({"rows": F.lit(n_rows), "auc": F.lit(auc)}))
    return predictions.withColumnRenamed("score", "exit_probability")


def _history_features() -> dict[str, Column]:
    last_growth = F.col("growth_1")
    recent_growth = F.coalesce("growth_2", "growth_1")
    trend = F.coalesce("growth_4", "growth_2", "growth_1")
    return {
        "level": F.log("streams"),
        "age": F.log("age"),
        "is_debut": F.col("age") == 1,
        "is_second_week": F.col("age") == 2,
        "is_return": F.col("gap") > 1,
        "is_at_peak": F.col("below_peak") == 0,
        "below_peak": clip(F.col("below_peak"), 0, 3),
        "last_growth": last_growth,
        "last_rise": F.greatest(last_growth, F.lit(0)),
        "recent_growth": recent_growth,
        "trend": trend,
        "rising_trend": F.greatest(trend, F.lit(0)),
    }


def _with_stream_percentile(df: DataFrame) -> DataFrame:
    """Add ``standing``, the fraction of the week's tracks with the same or fewer streams, using 2%-wide stream bins."""
    binned_df = df.withColumn("step", F.floor(50 * F.log("streams")))
    week_window = Window.partitionBy("end_date")
    percentile = F.sum("count").over(week_window.orderBy("step")) / F.sum("count").over(
        week_window
    )
    # 64-bit counts span fewer than 2,200 bins, which bounds the size of each window partition.
    bin_percentiles = (
        binned_df.groupBy("end_date", "step")
        .count()
        .select("end_date", "step", percentile.alias("standing"))
    )
    return binned_df.join(materialise(bin_percentiles), ["end_date", "step"])
