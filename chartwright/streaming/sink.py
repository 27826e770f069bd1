"""A streaming sink that applies each micro-batch to a warehouse exactly once.

Chart data can be restated months later, so no watermark would be safe. Most jobs therefore keep their state
on disk in tables partitioned by week, and each batch reads and rewrites only the affected partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from chartwright.operators.relational import anti_join_aggregated
from chartwright.schemas import Table
from chartwright.sources.scratch import materialise, scratch_scope
from chartwright.sources.warehouse import Draft, Warehouse, Weeks


def warehouse_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that commits one warehouse version per micro-batch. The caller sets the trigger and starts it.

    The batch id is committed atomically with the tables. If the job fails between that commit and Spark's
    checkpoint commit, the redelivered batch is detected and skipped.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Micro-batches do not support column pruning, and a stateful one must be computed exactly once, even if skipped.
            materialised_df = materialise(batch_df)
            draft = warehouse.open()
            if batch_id > draft.progress.get(job_name, -1):
                draft.progress[job_name] = batch_id
                apply_batch(draft, materialised_df)
                draft.commit()

    return stream_df.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/_streams/{job_name}"
    ).foreachBatch(commit_batch)


def fold_into(
    draft: Draft,
    table: Table,
    rows: DataFrame,
    weeks: Weeks,
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Union ``rows`` with the existing rows for ``weeks``, apply ``combine`` and overwrite those weeks."""
    draft.replace_weeks(
        table, combine(draft.read(table, weeks).unionByName(table.conform(rows))), weeks
    )


def filter_unseen_rows(
    draft: Draft,
    seen_table: Table,
    rows: DataFrame,
    key_cols: Sequence[str],
    weeks: Weeks,
) -> DataFrame:
    """Return the distinct ``rows`` whose key is not in ``seen_table`` for ``weeks``. The caller must append them to it."""
    return materialise(
        anti_join_aggregated(rows.distinct(), draft.read(seen_table, weeks), key_cols)
    )
