from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chartwright import read_table
from chartwright.schemas import ARTISTS, WEEKS_SONGS
from chartwright.sources.scratch import materialise, scratch_scope, get_shared_folder
from chartwright.sources.tables import working_warehouse
from tests.support import (
    configured,
    get_final_plan,
    make_dataframe,
    period,
    collect_sorted_rows,
    week_end_date,
)

FACT_ROWS = [(1, 1, *period(0), 10), (2, 1, *period(1), 20), (3, 1, None, None, None)]


def snapshot_files(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_unwritten_or_reset_table_reads_as_empty_with_schema(spark, warehouse):
    transaction = warehouse.open()
    transaction.reset(ARTISTS)
    transaction.append(WEEKS_SONGS, make_dataframe(spark, WEEKS_SONGS.ddl, FACT_ROWS))
    transaction.reset(WEEKS_SONGS)
    transaction.commit()
    for table in (ARTISTS, WEEKS_SONGS):
        assert (warehouse.read(table).dtypes, warehouse.read(table).count()) == (
            list(table.columns.items()),
            0,
        )


def test_changes_are_visible_only_after_commit_and_preserve_earlier_versions(
    spark, warehouse
):
    transaction = warehouse.open()
    transaction.append(ARTISTS, make_dataframe(spark, ARTISTS.ddl, [(1, "")]))
    first_version = transaction.commit()
    original_files = snapshot_files(warehouse.root)

    transaction.append(ARTISTS, make_dataframe(spark, ARTISTS.ddl, [(2, None)]))
    transaction.replace(
        ARTISTS, transaction.read(ARTISTS).withColumn("id", F.col("id") + 10)
    )
    assert collect_sorted_rows(warehouse.read(ARTISTS)) == [(1, "")]
    transaction.commit()
    assert collect_sorted_rows(read_table(spark, warehouse.root, ARTISTS)) == [
        (11, ""),
        (12, None),
    ]
    assert collect_sorted_rows(warehouse.open(first_version).read(ARTISTS)) == [(1, "")]
    assert original_files.items() <= snapshot_files(warehouse.root).items()
    assert warehouse.expired_folders(keep_versions=1) == list(
        warehouse.open(first_version).data_folders()
    )
    assert warehouse.expired_folders(keep_versions=2) == []


def test_missing_input_table_raises_without_initialising_warehouse(
    spark, warehouse, tmp_path
):
    with pytest.raises(FileNotFoundError):
        working_warehouse(spark, str(tmp_path / "mistyped"), warehouse.root)
    assert warehouse.versions() == []
    warehouse.open().commit()
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, warehouse.root, ARTISTS)


def test_second_concurrent_commit_fails(warehouse):
    first_transaction = warehouse.open()
    second_transaction = warehouse.open()
    first_transaction.commit()
    with pytest.raises(FileExistsError):
        second_transaction.commit()
    assert warehouse.versions() == [1]


def test_week_partitions_are_read_and_overwritten_independently(spark, warehouse):
    transaction = warehouse.open()
    transaction.append(WEEKS_SONGS, make_dataframe(spark, WEEKS_SONGS.ddl, FACT_ROWS))
    first_week_files = transaction.read(WEEKS_SONGS, [week_end_date(0)]).inputFiles()
    assert len(first_week_files) == 1
    filtered_df = transaction.read(WEEKS_SONGS).filter(
        F.col("end_date") == week_end_date(0)
    )
    assert "PartitionFilters: [isnotnull(end_date" in get_final_plan(filtered_df)

    replacement_row = (4, 2, *period(1), 30)
    transaction.replace_weeks(
        WEEKS_SONGS,
        make_dataframe(spark, WEEKS_SONGS.ddl, [replacement_row]),
        [week_end_date(1), None],
    )
    assert collect_sorted_rows(transaction.read(WEEKS_SONGS)) == [
        FACT_ROWS[0],
        replacement_row,
    ]
    assert (
        transaction.read(WEEKS_SONGS, [week_end_date(0)]).inputFiles()
        == first_week_files
    )


def test_partitions_with_extreme_dates_round_trip(spark, warehouse):
    facts = [
        (1, 1, None, date(1582, 10, 7), 1),
        (2, 1, None, date(9999, 12, 31), 1),
        (3, 1, None, date(1, 1, 1), 1),
    ]
    transaction = warehouse.open()
    transaction.append(WEEKS_SONGS, make_dataframe(spark, WEEKS_SONGS.ddl, facts))
    assert (
        collect_sorted_rows(
            transaction.read(WEEKS_SONGS, transaction.stored_weeks(WEEKS_SONGS))
        )
        == facts
    )


def test_modifying_linked_table_leaves_source_files_unchanged(
    spark, warehouse, tmp_path
):
    make_dataframe(spark, WEEKS_SONGS.ddl, FACT_ROWS[1:]).write.parquet(
        str(tmp_path / "facts")
    )
    original_files = snapshot_files(tmp_path / "facts")
    transaction = warehouse.open()
    transaction.link(WEEKS_SONGS, str(tmp_path / "facts"))
    transaction.append(
        WEEKS_SONGS, make_dataframe(spark, WEEKS_SONGS.ddl, FACT_ROWS[:1])
    )
    assert collect_sorted_rows(transaction.read(WEEKS_SONGS)) == FACT_ROWS
    transaction.replace_weeks(
        WEEKS_SONGS, make_dataframe(spark, WEEKS_SONGS.ddl, []), [week_end_date(1)]
    )
    transaction.commit()
    assert collect_sorted_rows(warehouse.read(WEEKS_SONGS)) == [
        FACT_ROWS[0],
        FACT_ROWS[2],
    ]
    transaction.replace_weeks(
        WEEKS_SONGS, make_dataframe(spark, WEEKS_SONGS.ddl, []), [None]
    )
    assert collect_sorted_rows(transaction.read(WEEKS_SONGS)) == [FACT_ROWS[0]]
    assert snapshot_files(tmp_path / "facts") == original_files


def test_scratch_scope_uses_shared_folder_and_removes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "someone else's").write_text("kept")
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope(
            spark
        ):
            assert get_shared_folder(spark) == str(tmp_path)
            scratch_file = Path(
                urlparse(materialise(spark.range(3)).inputFiles()[0]).path
            )
            assert scratch_file.is_relative_to(tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["someone else's"]
