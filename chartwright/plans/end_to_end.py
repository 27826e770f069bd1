"""End-to-end pipelines from a directory of CSV files to charts, as a full rebuild or a weekly incremental load."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwright.functions.weeks import FIRST_WEEK_END, period_ending
from chartwright.operators.charts import top_songs_week_full
from chartwright.operators.relational import skew_join
from chartwright.plans.loading import WITHDRAWN_SONG_WEEKS, load_files, prepare_load
from chartwright.plans.normalising import merge_batch, rebuild_catalog, withdraw_facts
from chartwright.plans.publishing import calendar_weeks_of, refresh_charts
from chartwright.schemas import STAGING, WEEKLY_CHARTS
from chartwright.sources.scratch import materialise, scratch_scope
from chartwright.sources.warehouse import Draft, Warehouse, weeks_of

LAST_MERGED_ID = "last_merged_staging_id"


def chart_from_files(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    week_end: date,
    first_end: date = FIRST_WEEK_END,
) -> DataFrame:
    """Load the files, publish a validated and deduplicated catalog, and return the full chart for one week."""
    warehouse = Warehouse(spark, output_dir)
    load_files(warehouse, inbox)
    rebuild_catalog(warehouse, warehouse.read(STAGING), merge_duplicates=True)
    return top_songs_week_full(warehouse.catalog(), *period_ending(week_end), first_end)


def update_from_files(
    spark: SparkSession, inbox: str, output_dir: str, first_end: date = FIRST_WEEK_END
) -> DataFrame:
    """Load new and corrected files, merge them into the catalog and refresh the published charts in a single commit.

    A song's total can span several files, so each song and week with added or deleted rows is re-aggregated from
    all its staged rows. Other facts are unchanged, and only affected weeks are re-ranked. Returns the published charts.
    """
    warehouse = Warehouse(spark, output_dir)
    pending_load = prepare_load(warehouse, inbox)
    draft = pending_load or warehouse.open()
    with scratch_scope(spark):
        if _merge_changes(draft, first_end) or pending_load:
            draft.commit()
    return draft.read(WEEKLY_CHARTS)


def _merge_changes(draft: Draft, first_end: date) -> bool:
    """Apply staging inserts and deletes since the last merge to the catalog and charts; return whether any existed."""
    key_cols = list(WITHDRAWN_SONG_WEEKS.columns)
    last_merged_id = draft.progress.get(LAST_MERGED_ID, 0)
    new_rows = draft.read(STAGING).filter(F.col("id") > last_merged_id)
    max_id_by_week = dict(new_rows.groupBy("end_date").max("id").collect())
    withdrawn_keys = draft.read(WITHDRAWN_SONG_WEEKS)
    withdrawn_weeks = weeks_of(withdrawn_keys)
    if not max_id_by_week and not withdrawn_weeks:
        return False

    affected_keys = new_rows.select(*key_cols).union(withdrawn_keys).distinct()
    staged = draft.read(STAGING, [*max_id_by_week, *withdrawn_weeks])
    batch = (
        materialise(
            skew_join(staged, affected_keys, key_cols, "left_semi", nulls_match=True)
        )
        if last_merged_id
        else new_rows
    )
    affected_weeks = calendar_weeks_of(merge_batch(draft, batch), first_end)
    if withdrawn_weeks:
        deleted_keys = skew_join(
            withdrawn_keys,
            batch.select(*key_cols).distinct(),
            key_cols,
            "left_anti",
            nulls_match=True,
        )
        affected_weeks += calendar_weeks_of(
            withdraw_facts(draft, deleted_keys, withdrawn_weeks), first_end
        )
        draft.reset(WITHDRAWN_SONG_WEEKS)
    refresh_charts(draft, affected_weeks, first_end)
    draft.progress[LAST_MERGED_ID] = max([last_merged_id, *max_id_by_week.values()])
    return True
