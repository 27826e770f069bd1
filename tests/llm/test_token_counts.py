import random

from pyspark.sql import functions as F

from chartwright.llm import queries, secret_scan, token_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    RANKS_PATH,
    collect_sorted_by_id,
    make_documents,
    random_text,
    tiktoken_encoder,
    with_conflicting_columns,
)
from tests.support import make_dataframe

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: long, end: long, replacement: string>>"
)
ALPHABET = "ab e's1.\n\xa0é🌙  "


def count(text):
    return len(tiktoken_encoder()(text or ""))


def apply_document_edits(counts_df, edits):
    edits_df = make_dataframe(
        counts_df.sparkSession, EDITS_SCHEMA, list(enumerate(edits))
    )
    return token_counts.apply_edits(
        counts_df.drop("edits").join(edits_df, "doc_id"), RANKS_PATH
    )


def assert_segment_trees_valid(row):
    assert row.char_sums[1] == len(row.text or "")
    assert row.token_sums[1] == row.n_tokens == count(row.text)
    for sums in (row.char_sums, row.token_sums):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_segment_trees_are_valid_for_edge_case_and_long_texts(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, random_text(1, 50_000)]),
        "n_tokens",
        "char_sums",
    )
    for row in collect_sorted_by_id(token_counts.count_tokens(docs, RANKS_PATH)):
        assert_segment_trees_valid(row)


def test_counts_stay_exact_through_successive_random_edits(spark):
    rng = random.Random(0)

    def random_string(*lengths):
        return "".join(rng.choices(ALPHABET, k=rng.choice(lengths)))

    texts = [random_string(0, 1, 5, 300, 2000) for _ in range(300)]
    counts_df = token_counts.count_tokens(make_documents(spark, texts), RANKS_PATH)
    for _ in range(3):
        edits = []
        for doc_id, text in enumerate(texts):
            starts = sorted(
                {rng.randint(0, len(text)) for _ in range(rng.randint(0, 12))}
            )
            max_ends = [*starts[1:], len(text)]
            ends = [
                min(start + rng.choice((0, 1, 3, 400)), max_end)
                for start, max_end in zip(starts, max_ends)
            ]
            edits.append(
                [
                    (start, end, random_string(0, 1, 1, 4, 900))
                    for start, end in zip(starts, ends)
                ]
            )
            for start, end, replacement in reversed(edits[-1]):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        counts_df = apply_document_edits(counts_df, edits)
    rows = collect_sorted_by_id(counts_df)
    assert [row.text for row in rows] == texts
    for row in rows:
        assert_segment_trees_valid(row)


def test_reencodes_only_text_near_edits(spark):
    counts_df = token_counts.count_tokens(
        make_documents(spark, [random_text(1, 50_000)] * 2), RANKS_PATH
    )
    edited_row, unedited_row = collect_sorted_by_id(
        apply_document_edits(counts_df, [[(7, 9, "new"), (200_000, 200_004, "")], []])
    )
    assert_segment_trees_valid(edited_row)
    assert 0 < edited_row.n_reencoded < 400
    assert unedited_row.n_reencoded == 0


def test_handles_null_out_of_range_and_overlapping_edits(spark):
    cases = [
        ("one two", None, "one two"),
        ("one two", [None, (None, 2, "x"), (1, None, "x")], "one two"),
        ("one two", [(0, 4, None)], "two"),
        ("one two", [(-5, 1, "O"), (90, 99, "!")], "One two!"),
        ("one two", [(2, 6, "B"), (0, 4, "A")], "ABo"),
        ("one two", [(3, 3, "b"), (3, 3, "a"), (5, 1, "-")], "oneba t-wo"),
        (None, [(0, 0, "text")], "text"),
    ]
    texts, edits, expected = zip(*cases)
    rows = collect_sorted_by_id(
        apply_document_edits(
            token_counts.count_tokens(make_documents(spark, texts), RANKS_PATH), edits
        )
    )
    assert [(row.text, row.n_tokens) for row in rows] == [
        (text, count(text)) for text in expected
    ]


def test_rebuilds_missing_or_stale_segment_tree(spark):
    counts_df = token_counts.count_tokens(
        make_documents(spark, ["one two"]), RANKS_PATH
    )
    for overrides in (
        {"char_sums": F.lit(None).cast("array<int>")},
        {"text": F.lit("one two three")},
    ):
        assert_segment_trees_valid(
            apply_document_edits(
                counts_df.withColumns(overrides), [[(0, 3, "zero")]]
            ).first()
        )


def test_counts_sample_document_tokens_before_and_after_redaction(spark, data_dir):
    redacted_rows = collect_sorted_by_id(
        secret_scan.redact_secrets(queries.read_documents(spark, data_dir))
    )
    rows = collect_sorted_by_id(queries.count_tokens_after_redaction(spark, data_dir))
    assert [row[1:4] for row in rows] == [
        (count(row.text), len(row.edits), count(row.redacted)) for row in redacted_rows
    ]
    assert (
        0
        < sum(row.n_reencoded for row in rows)
        < sum(len(row.text) for row in redacted_rows if row.edits) / 4
    )
