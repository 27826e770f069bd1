"""Reports over the full chart history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartwright.operators import chart_history, rollups
from chartwright.operators.charts import chart_entries, weekly_ranks
from chartwright.operators.movement import rank_top
from chartwright.operators.shipments import LINEITEM, PART, shipments_chart
from chartwright.plans.publishing import charts_are_outdated
from chartwright.schemas import CHART_REQUESTS, WEEKLY_CHARTS
from chartwright.sources.tables import read_catalog, read_table, make_table_reader
from chartwright.sources.warehouse import Warehouse


def song_chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each song's chart history: debut, peak, weeks charted, re-entries and streams."""
    return chart_history.song_chart_summary(_ranks(spark, data_dir))


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each song's chart history into runs of consecutive weeks."""
    return chart_history.chart_runs(_ranks(spark, data_dir))


def number_one_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run of consecutive weeks that a song spent at number one."""
    number_ones = rank_top(chart_entries(read_catalog(spark, data_dir)), places=1)
    return chart_history.chart_runs(number_ones).drop("best_rank", "rank_path")


def chart_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the songs that left the chart each week, with their re-entry date, if any."""
    return chart_history.chart_dropouts(_ranks(spark, data_dir))


def biggest_movers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each week's largest rank gains and drops, and its highest debuts and re-entries."""
    return chart_history.biggest_movers(_ranks(spark, data_dir), places)


def weekly_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each week's entries by movement type and compute the mean rank change."""
    return chart_history.weekly_turnover(_ranks(spark, data_dir))


def year_end_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the songs of each year by their charted streams."""
    return chart_history.year_end_chart(_ranks(spark, data_dir))


def debut_cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group songs into cohorts by debut week and compute the share of each cohort on every later chart."""
    return chart_history.debut_cohort_survival(
        chart_entries(read_catalog(spark, data_dir))
    )


def song_rank_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, return the song's most recent rank as of the requested date."""
    return chart_history.song_rank_as_of(
        read_table(spark, data_dir, CHART_REQUESTS), _ranks(spark, data_dir)
    )


def artist_weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank artists each week by the streams of their charted songs, with movement and peak."""
    return rollups.artist_weekly_chart(read_catalog(spark, data_dir))


def artist_career_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each artist's all-time chart statistics, as lead artist and overall."""
    return rollups.artist_career_totals(read_catalog(spark, data_dir))


def label_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's weekly share of charted streams."""
    return rollups.label_weekly_share(read_catalog(spark, data_dir))


def shipments_weekly_chart(
    spark: SparkSession, data_dir: str, first_end: date = date(1995, 1, 5)
) -> DataFrame:
    """Rank products by quantity shipped each week, with movement and peak computed as for songs."""
    read = make_table_reader(spark, data_dir)
    return shipments_chart(read(LINEITEM), read(PART), first_end)


def _ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published ranks if they are up to date; otherwise recompute them from the fact table."""
    snapshot = Warehouse(spark, data_dir).open()
    if charts_are_outdated(snapshot):
        return weekly_ranks(read_catalog(spark, data_dir))
    return snapshot.read(WEEKLY_CHARTS).select("end_date", "song_id", "streams", "rank")
