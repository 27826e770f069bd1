from datetime import date, timedelta

import pytest

from chartwright import cli
from chartwright.queries.registry import all_queries
from tests.golden import EXPECTED_CHARTS
from tests.support import sort_rows, collect_sorted_rows, write_catalog


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(capsys.readouterr().out.split()) >= set(all_queries())


def test_query_runs_against_warehouse_with_options(
    spark, warehouse, repaired, tmp_path, capsys
):
    write_catalog(warehouse, repaired)
    output_path = str(tmp_path / "chart")
    cli.main(
        [
            "top_songs_week_full",
            warehouse.root,
            "--start",
            "2022-01-14",
            "--end",
            "2022-01-20",
            "--save",
            output_path,
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == sort_rows(
        EXPECTED_CHARTS[2]
    )
    cli.main(["song_credits", warehouse.root])
    assert "Dee, The Third" in capsys.readouterr().out


def test_calendar_cutoff_defaults_to_current_date(spark, empty_dir, tmp_path):
    cli.main(["week_calendar", empty_dir, "--save", str(tmp_path / "weeks")])
    last_week = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "weeks")), "end_date_week"
    )[-1][0]
    assert date.fromisoformat(last_week) >= date.today() - timedelta(days=7)
