"""Streaming upserts of fact updates that may be duplicated or arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from chartwright.concurrency import run_concurrently
from chartwright.operators.upserts import has_null_key, get_latest_updates
from chartwright.schemas import FACT_UPDATES, REJECTED_UPDATES, Table
from chartwright.sources.warehouse import Draft, Warehouse, weeks_of
from chartwright.streaming.sink import filter_unseen_rows, fold_into, warehouse_sink

CURRENT_FACTS = Table(
    "current_facts", {**FACT_UPDATES.columns, "versions": "bigint"}, by_week=True
)
SEEN_UPDATES = Table(
    "seen_updates", {"update_id": "bigint", "end_date": "date"}, by_week=True
)


def upsert_updates(updates: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert the latest update per song and period into ``current_facts``, counting distinct updates in ``versions``.

    Stored rows retain their received timestamp, so a late-arriving older update cannot overwrite a newer one.
    Updates with a null key are written to ``rejected_updates``.
    """

    def merge_updates(df: DataFrame) -> DataFrame:
        return get_latest_updates(df, F.sum("versions").alias("versions"))

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        valid_df = batch_df.filter(~has_null_key())
        rejected_df = batch_df.filter(has_null_key()).withColumn(
            "reason", F.lit("null_key")
        )
        weeks = weeks_of(valid_df)
        unseen_df = filter_unseen_rows(
            draft, SEEN_UPDATES, valid_df, ["update_id"], weeks
        )
        run_concurrently(
            draft.spark,
            partial(
                fold_into,
                draft,
                CURRENT_FACTS,
                unseen_df.withColumn("versions", F.lit(1)),
                weeks,
                merge_updates,
            ),
            partial(draft.append, SEEN_UPDATES, unseen_df),
            partial(draft.append_missing, REJECTED_UPDATES, rejected_df),
        )

    return warehouse_sink(updates, warehouse, "fact_upserts", apply_batch)
