"""Reports on how songs fared over time, from ``ranks``: one ``(end_date, song_id, streams, rank)`` per chart entry."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartwright.functions.weeks import FIRST_WEEK_END, week_start, weeks_between
from chartwright.operators.movement import (
    history_window,
    cumulative_window,
    with_movement,
)
from chartwright.operators.numbering import top_n_per_group, number_rows


def total_streams(streams: Column | str = "streams") -> Column:
    """The sum of streams, with unknown counts as 0."""
    return F.coalesce(F.sum(streams), F.lit(0))


def song_chart_summary(ranks: DataFrame) -> DataFrame:
    """Each song's career: its debut, last week, peak, weeks charted, returns and total streams."""
    marked = ranks.withColumns(
        {
            "gap": _days_since_last_entry(),
            "best": F.min("rank").over(Window.partitionBy("song_id")),
        }
    )
    return marked.groupBy("song_id").agg(
        F.min("end_date").alias("debut_end_date"),
        F.max("end_date").alias("last_end_date"),
        F.min_by("rank", "end_date").alias("debut_rank"),
        F.count("*").alias("weeks_charted"),
        F.min("rank").alias("peak"),
        F.count_if(F.col("rank") == F.col("best")).alias("weeks_at_peak"),
        F.count_if(F.col("gap") > 7).alias("re_entries"),
        total_streams().alias("total_streams"),
    )


def chart_runs(ranks: DataFrame) -> DataFrame:
    """One row per unbroken run of a song's weeks, with its ranks joined into ``rank_path``."""
    marked = ranks.withColumn("starts_run", ~_days_since_last_entry().eqNullSafe(7))
    runs = marked.withColumn(
        "run_no", F.count_if("starts_run").over(cumulative_window())
    )
    return runs.groupBy("song_id", "run_no").agg(
        F.min("end_date").alias("first_end_date"),
        F.max("end_date").alias("last_end_date"),
        F.count("*").alias("weeks"),
        F.min("rank").alias("best_rank"),
        total_streams().alias("streams"),
        F.expr("listagg(string(rank), '-') WITHIN GROUP (ORDER BY end_date)").alias(
            "rank_path"
        ),
    )


def chart_dropouts(ranks: DataFrame) -> DataFrame:
    """Per week, the songs that were on the chart before it and are not on it, and when they come back.

    A week without any entry is a gap in the data, not a week that every song left.
    """
    left = ranks.select(
        F.date_add("end_date", 7).alias("end_date"),
        "song_id",
        F.col("rank").alias("previous"),
        F.min("rank").over(cumulative_window()).alias("peak"),
        F.count("*").over(cumulative_window()).alias("weeks_charted"),
        F.lead("end_date").over(history_window()).alias("return_end_date"),
    ).filter(~F.col("return_end_date").eqNullSafe(F.col("end_date")))
    return left.join(_charted_weeks(ranks), "end_date", "left_semi")


def biggest_movers(ranks: DataFrame, places: int = 10) -> DataFrame:
    """Each week's largest climbs and falls and highest debuts and returns. No task receives a whole week."""
    moved = with_movement(ranks).filter(F.col("type_move") != "STOP")
    headlines = top_n_per_group(
        moved, [F.desc("move"), "rank"], "place", ["end_date", "type_move"], places
    )
    return headlines.select(
        "end_date",
        "type_move",
        F.col("place").cast("int"),
        "song_id",
        "rank",
        "previous",
        "move",
    )


def weekly_turnover(ranks: DataFrame) -> DataFrame:
    """Per week, the entries in each movement class and the mean move of those that have a previous rank."""
    classes = {
        "UP": "up",
        "DOWN": "down",
        "STOP": "stop",
        "RE-ENTRY": "re_entry",
        "NEW": "new",
    }
    counts = [
        F.count_if(F.col("type_move") == kind).alias(f"{name}_count")
        for kind, name in classes.items()
    ]
    weeks = with_movement(ranks).groupBy("end_date")
    return weeks.agg(
        F.count("*").alias("entries"), *counts, F.avg("move").alias("mean_move")
    )


def year_end_chart(ranks: DataFrame) -> DataFrame:
    """Every song ranked by its charted streams in each year. A week belongs to the year in which it ends."""
    years = ranks.groupBy(F.trunc("end_date", "year").alias("year"), "song_id").agg(
        total_streams().alias("streams"),
        F.count("*").alias("weeks_charted"),
        F.min("rank").alias("peak"),
    )
    ranked = number_rows(years, [F.desc("streams"), "song_id"], "rank", within=["year"])
    return ranked.select(
        F.year("year").alias("chart_year"),
        "song_id",
        "rank",
        "streams",
        "weeks_charted",
        "peak",
    )


def debut_cohort_survival(
    entries: DataFrame, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """For the songs that debuted in each week, the share on every later chart. ``entries`` need no ranks."""
    debut = (
        F.min("end_date").over(Window.partitionBy("song_id")).alias("debut_end_date")
    )
    seen = (
        entries.select("end_date", debut).groupBy("end_date", "debut_end_date").count()
    )
    # From here on there is at most one row per pair of weeks.
    weeks = seen.groupBy("end_date").agg(
        F.map_from_entries(F.collect_list(F.struct("debut_end_date", "count"))).alias(
            "by_debut"
        )
    )
    earlier_weeks = F.sequence(F.lit(first_end), "end_date", F.expr("INTERVAL 7 DAYS"))
    grid = weeks.select("*", F.explode(earlier_weeks).alias("debut_end_date")).select(
        "debut_end_date",
        weeks_between("debut_end_date", "end_date").alias("weeks_after"),
        F.coalesce(F.col("by_debut")[F.col("debut_end_date")], F.lit(0)).alias(
            "charted_songs"
        ),
    )
    cohorts = grid.withColumn(
        "cohort_songs",
        F.max("charted_songs").over(Window.partitionBy("debut_end_date")),
    )
    share = (F.col("charted_songs") / F.col("cohort_songs")).alias("share")
    return cohorts.filter(F.col("cohort_songs") > 0).select(
        "debut_end_date", "weeks_after", "cohort_songs", "charted_songs", share
    )


def song_rank_as_of(requests: DataFrame, ranks: DataFrame) -> DataFrame:
    """Answer each request that names a song with that song's latest chart entry started by ``find_date``."""
    standing = ranks.select(
        F.col("song_id").alias("charted_id"),
        "end_date",
        "rank",
        "streams",
        week_start(F.lead("end_date").over(history_window())).alias("superseded_on"),
    )
    day = F.col("find_date")
    # An entry stands until the next one starts, so a request matches at most one. The null-safe key gives
    # the join shuffles of its own, which lets a much-requested song be split.
    stands = [
        F.col("song_id").eqNullSafe(F.col("charted_id")),
        week_start("end_date") <= day,
        F.isnull("superseded_on") | (day < F.col("superseded_on")),
    ]
    on_chart = F.coalesce(day <= F.col("end_date"), F.lit(False)).alias("on_chart")
    answered = requests.dropna(subset="song_id").join(standing, stands, "left")
    return answered.select(
        "request_id", "song_id", "end_date", "rank", "streams", on_chart
    )


def compare_charts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per week, the entries and debuts in two versions of the ranks, and how many songs changed rank."""

    def version(ranks: DataFrame, name: str) -> DataFrame:
        is_debut = _days_since_last_entry().isNull()
        return ranks.select(
            "end_date",
            "song_id",
            F.col("rank").alias(name),
            is_debut.alias(f"new_{name}"),
        )

    both = version(before, "before").join(
        version(after, "after"), ["song_id", "end_date"], "full"
    )
    return both.groupBy("end_date").agg(
        F.count("before").alias("entries_before"),
        F.count("after").alias("entries_after"),
        F.count_if("new_before").alias("new_before"),
        F.count_if("new_after").alias("new_after"),
        F.count_if(F.col("before") != F.col("after")).alias("rank_changes"),
    )


def changed_entries(old: DataFrame, new: DataFrame) -> DataFrame:
    """The entries of the ``new`` charts whose rank or peak is not that of the ``old`` ones."""
    key = ["end_date", "song_id"]
    was = old.select(*key, "rank", "peak").toDF(*key, "old_rank", "old_peak")
    now = new.select(*key, "rank", "peak").toDF(*key, "new_rank", "new_peak")
    unchanged = F.col("old_rank").eqNullSafe(F.col("new_rank")) & F.col(
        "old_peak"
    ).eqNullSafe(F.col("new_peak"))
    return (
        now.join(was, key, "left")
        .filter(~unchanged)
        .select(*key, "old_rank", "new_rank", "old_peak", "new_peak")
    )


def _days_since_last_entry() -> Column:
    return F.datediff("end_date", F.lag("end_date").over(history_window()))


def _charted_weeks(ranks: DataFrame) -> DataFrame:
    """One row per week, so the calendar bounds the broadcast."""
    return F.broadcast(ranks.select("end_date").distinct())
