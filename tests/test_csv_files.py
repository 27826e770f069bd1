"""CSV read and write tests using synthetic records, some of them intentionally malformed."""

import csv
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from chartwright.operators.deliveries import parse_records
from chartwright.schemas import FEED_COLUMNS
from chartwright.sources.csv_files import (
    list_files,
    load_weekly_csv,
    read_deliveries,
    write_csv_files,
)
from tests.support import (
    configured,
    get_final_plan,
    make_dataframe,
    sort_rows,
    collect_sorted_rows,
    week_end_date,
)

VALID_LINE = "1,u,a,t,s,1,1,1,5,2022-01-06"
REJECT_REASON_BY_LINE = {
    VALID_LINE: None,
    ",,,,,,,,,": None,
    '"+007",u,a,t,s,-2147483648,1,1,9223372036854775807,"2024-02-29"': None,
    '1,u,"' + 'long ""quoted"" text, ' * 20_000 + '",t,s,1,1,1,5,2022-01-06': None,
    '1,u,a"b,t,s,1,1,1,5,2022-01-06': "quoting",
    '1,u,"a"b,t,s,1,1,1,5,2022-01-06': "quoting",
    '1,u, "a",t,s,1,1,1,5,2022-01-06': "quoting",
    'x,"cut': "quoting",
    "1,u,a\nb,t,s,1,1,1,5,2022-01-06": "quoting",
    "1,u,a\rb,t,s,1,1,1,5,2022-01-06": "quoting",
    "": "field_count",
    VALID_LINE + ",": "field_count",
    "1.0,u,a,t,s,1,1,1,5,no date": "integer",
    "1 ,u,a,t,s,1,1,1,5,2022-01-06": "integer",
    '"1\n",u,a,t,s,1,1,1,5,2022-01-06': "integer",
    "١,u,a,t,s,1,1,1,5,2022-01-06": "integer",
    "1,u,a,t,s,1,1,2147483648,5,2022-01-06": "integer",
    "1,u,a,t,s,1,1,1,9223372036854775808,2022-01-06": "integer",
    '1,u,a,t,s,"",1,1,5,2022-01-06': "integer",
    "1,u,a,t,s,1,1,1,5,2022-1-6": "date",
    "1,u,a,t,s,1,1,1,5,2023-02-29": "date",
    "1,u,a,t,s,1,1,1,5,0000-01-01": "date",
    "1,u,a,t,s,1,1,1,5,2022-01-06T00": "date",
    '1,u,a,t,s,1,1,1,5,""': "date",
}
TEXTS = st.none() | st.text('",\n\r\\ aN🌙\x00', max_size=6)
NUMBERS = st.none() | st.integers(-(2**31), 2**31 - 1)
FEED_ROWS = st.tuples(
    NUMBERS, *[TEXTS] * 4, *[NUMBERS] * 4, st.none() | st.dates(date(1900, 1, 1))
)


def write_csv(path, rows, line_end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator=line_end).writerows(
            [FEED_COLUMNS, *rows]
        )


def test_parse_records_reports_first_matching_reject_reason(spark):
    parsed = parse_records(
        make_dataframe(
            spark, "line string", [(line,) for line in REJECT_REASON_BY_LINE]
        )
    ).collect()
    assert {row.line: row.reason for row in parsed} == REJECT_REASON_BY_LINE
    assert all(
        row[name] is None for row in parsed if row.reason for name in FEED_COLUMNS
    )


@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(FEED_ROWS, min_size=25, max_size=40),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_csv_round_trip_preserves_rows(spark, tmp_path_factory, rows, line_end):
    path = tmp_path_factory.mktemp("csv") / "week.csv"
    write_csv(path, rows, line_end)
    assert collect_sorted_rows(load_weekly_csv(spark, str(path))) == sort_rows(rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_spanning_input_splits_are_reassembled(spark, tmp_path, line_end):
    fragments = ["\n", "\r\n", '"', ",", "word", f"\n{VALID_LINE}\n"]
    choices = random.Random(0).choices
    rows = [
        (
            n,
            "u",
            "".join(choices(fragments, k=n % 40)),
            "",
            None,
            1,
            1,
            1,
            5,
            week_end_date(0),
        )
        for n in range(200)
    ]
    write_csv(tmp_path / "week.csv", rows, line_end)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        assert collect_sorted_rows(load_weekly_csv(spark, str(tmp_path))) == rows


def test_truncated_record_does_not_consume_following_lines(spark, tmp_path):
    lines = [
        'odd " header',
        '1,u,"cut',
        VALID_LINE,
        VALID_LINE,
        '2,u,"cut too',
        VALID_LINE,
        '3,u,"never closed',
        VALID_LINE,
    ]
    (tmp_path / "week 1+2%.csv").write_text("\n".join(lines))
    _, valid_df, rejected_df = read_deliveries(spark, str(tmp_path))
    assert (
        collect_sorted_rows(valid_df, "file_name", "streams")
        == [("week 1+2%.csv", 5)] * 4
    )
    assert collect_sorted_rows(rejected_df) == [
        ("week 1+2%.csv", line_no, "quoting", lines[line_no - 1])
        for line_no in (2, 5, 7)
    ]


def test_rejects_are_numbered_by_record_and_valid_records_are_not_shuffled(
    spark, tmp_path
):
    valid_multiline = VALID_LINE.replace(",t,", f',"\n{VALID_LINE}\n",')
    invalid_multiline = 'x,"bad\r\nrecord"'
    (tmp_path / "week.csv").write_text(
        "\n".join(
            ['odd " header', valid_multiline, invalid_multiline, VALID_LINE, "short"]
        )
    )
    _, valid_df, rejected_df = read_deliveries(spark, str(tmp_path))
    assert collect_sorted_rows(rejected_df, "line_no", "line") == [
        (3, invalid_multiline),
        (5, "short"),
    ]
    assert collect_sorted_rows(valid_df, "track_name") == [
        (f"\n{VALID_LINE}\n",),
        ("t",),
    ]
    assert "Exchange hashpartitioning" not in get_final_plan(valid_df)


def test_only_listed_files_are_opened(spark, tmp_path):
    (tmp_path / "new [é] 5%.csv").write_text(f"header\n{VALID_LINE}\n")
    (tmp_path / "old.csv.gz").write_text("not gzip")
    selected_files = list_files(spark, str(tmp_path)).filter("file_name LIKE 'new%'")
    assert collect_sorted_rows(
        read_deliveries(spark, str(tmp_path), selected_files).good, "file_name"
    ) == [("new [é] 5%.csv",)]


def test_strict_load_fails_even_if_invalid_column_is_pruned(spark, tmp_path):
    (tmp_path / "week.csv").write_text(f"header\n{VALID_LINE}\nn/a{VALID_LINE}\n")
    with pytest.raises(SparkRuntimeException, match="week.csv, line 3: bad integer"):
        load_weekly_csv(spark, str(tmp_path)).count()


def test_large_delivery_is_written_as_part_files_and_read_back_in_order(
    spark, tmp_path
):
    records = [
        ("big/one.csv", line_no, f'{line_no},"two\nlines"') for line_no in range(2, 400)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_csv_files(
            make_dataframe(
                spark, "file_name string, line_no int, line string", records[::-1]
            ),
            str(tmp_path),
        )
    assert len(list(tmp_path.glob("file_name=*/part-*"))) > 1
    assert (
        collect_sorted_rows(
            read_deliveries(spark, str(tmp_path)).bad, "file_name", "line_no", "line"
        )
        == records
    )


def test_adjacent_malformed_records_are_not_merged_into_a_valid_record(spark, tmp_path):
    malformed_records = [
        ("f", 2, '1,u,"first half'),
        ("f", 3, 'second half",t,s,1,1,1,5,2022-01-06'),
    ]
    write_csv_files(
        make_dataframe(
            spark, "file_name string, line_no int, line string", malformed_records
        ),
        str(tmp_path),
    )
    _, valid_df, rejected_df = read_deliveries(spark, str(tmp_path))
    assert valid_df.isEmpty()
    assert collect_sorted_rows(rejected_df) == [
        (name, line_no, "quoting", line) for name, line_no, line in malformed_records
    ]
