"""Publish every week's full chart to ``weekly_charts`` and refresh it when facts change."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwright.functions.weeks import FIRST_WEEK_END, is_calendar_week
from chartwright.operators.chart_history import changed_entries
from chartwright.operators.charts import calendar_totals, song_details
from chartwright.operators.movement import (
    with_incremental_movement,
    rank_weeks,
    with_movement,
)
from chartwright.plans.facts import apply_updates
from chartwright.schemas import CATALOG_TABLES, WEEKLY_CHARTS, WEEKS_SONGS
from chartwright.sources.scratch import materialise, scratch_scope
from chartwright.sources.warehouse import Draft, Warehouse, weeks_of

# Progress keys for the catalog version and the first calendar week that the published charts were built from.
CHARTED_VERSION = "charted_version"
CHARTED_FROM = "charted_from"


def publish_charts(warehouse: Warehouse, first_end: date = FIRST_WEEK_END) -> None:
    """Compute every week's full chart from the catalog and overwrite the published charts."""
    draft = warehouse.open()
    with scratch_scope(draft.spark):
        _replace_all_weeks(draft, first_end)
    _mark_charts_current(draft, first_end)
    draft.commit()


def charts_are_outdated(draft: Draft, first_end: date = FIRST_WEEK_END) -> bool:
    """Return whether the charts for this calendar are unpublished or predate a catalog change, such as a takedown."""
    if draft.progress.get(CHARTED_FROM) != first_end.toordinal():
        return True
    return draft.changed_since(draft.progress[CHARTED_VERSION], CATALOG_TABLES)


def calendar_weeks_of(facts: DataFrame, first_end: date = FIRST_WEEK_END) -> list[date]:
    """Return the chart weeks covered by the given facts or updates."""
    return weeks_of(
        facts.filter(
            is_calendar_week(F.col("start_date"), F.col("end_date"), first_end)
        )
    )


def refresh_charts(
    draft: Draft, changed_weeks: list[date], first_end: date = FIRST_WEEK_END
) -> None:
    """Incrementally refresh the draft's charts, given the weeks whose facts changed in the draft.

    Only those weeks are re-ranked. Later weeks keep their ranks but get new moves and peaks, and earlier history
    is aggregated to one row per affected song. Charts that were already outdated are fully recomputed.
    """
    with scratch_scope(draft.spark):
        if charts_are_outdated(draft, first_end):
            _replace_all_weeks(draft, first_end)
        elif changed_weeks:
            _replace_affected_weeks(draft, changed_weeks, first_end)
    _mark_charts_current(draft, first_end)


def restate_charts(
    warehouse: Warehouse, updates: DataFrame, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Apply late-arriving and restated facts, refresh the published charts, and return the entries that changed."""
    draft = warehouse.open()
    old_charts = draft.read(WEEKLY_CHARTS)
    with scratch_scope(draft.spark):
        changed_weeks = calendar_weeks_of(apply_updates(draft, updates), first_end)
    refresh_charts(draft, changed_weeks, first_end)
    draft.commit()
    is_affected = (
        F.col("end_date") >= min(changed_weeks) if changed_weeks else F.lit(False)
    )
    return changed_entries(
        old_charts.filter(is_affected), draft.read(WEEKLY_CHARTS).filter(is_affected)
    )


def _mark_charts_current(draft: Draft, first_end: date) -> None:
    draft.progress |= {
        CHARTED_VERSION: draft.version + 1,
        CHARTED_FROM: first_end.toordinal(),
    }


def _replace_all_weeks(draft: Draft, first_end: date) -> None:
    catalog = draft.catalog()
    songs = materialise(song_details(catalog))
    draft.replace(
        WEEKLY_CHARTS,
        with_movement(_rank_facts(catalog.weeks_songs, songs, first_end)).join(
            songs, "song_id"
        ),
    )


def _replace_affected_weeks(
    draft: Draft, changed_weeks: list[date], first_end: date
) -> None:
    published_weeks = set(draft.stored_weeks(WEEKLY_CHARTS))
    affected_weeks = {
        *changed_weeks,
        *(week for week in published_weeks if week > min(changed_weeks)),
    }
    affected_song_ids = (
        draft.read(WEEKS_SONGS, affected_weeks).select("song_id").distinct()
    )
    songs = materialise(song_details(draft.catalog(), only=affected_song_ids))
    new_ranks = _rank_facts(draft.read(WEEKS_SONGS, changed_weeks), songs, first_end)
    unchanged_ranks = draft.read(
        WEEKLY_CHARTS, affected_weeks - set(changed_weeks)
    ).select(*new_ranks.columns)
    history = draft.read(WEEKLY_CHARTS, published_weeks - affected_weeks).join(
        songs, "song_id", "left_semi"
    )
    refreshed_charts = with_incremental_movement(
        new_ranks.unionByName(unchanged_ranks), history
    )
    draft.replace_weeks(
        WEEKLY_CHARTS, refreshed_charts.join(songs, "song_id"), affected_weeks
    )


def _rank_facts(facts: DataFrame, songs: DataFrame, first_end: date) -> DataFrame:
    return rank_weeks(calendar_totals(facts, songs.select("song_id"), first_end))
