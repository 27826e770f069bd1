import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chartwright.llm import queries
from chartwright.llm.__main__ import main
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TOKENIZER_PATH,
    make_documents,
    write_corpus,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_dataframe, collect_sorted_rows


def test_pipeline_applies_every_stage(spark, tmp_path):
    passage = random_text("shared", 60)
    texts = [
        random_text(0, 600),
        random_text(1, 10),
        random_text(2, 200),
        random_text(2, 199),
        f"{random_text(4, 100)} {passage}\n{random_text(40, 20)}",
        f"{passage} {random_text(5, 100)}",
        passage,
        # Fake password for testing.
        f"{random_text(7, 100)} password: letmein99",
        None,
    ]
    decode = Tokenizer.from_file(TOKENIZER_PATH).decode
    token_ids_by_doc = {}
    for piece in sorted(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts)).collect()
    ):
        token_ids_by_doc[piece.doc_id] = (
            token_ids_by_doc.get(piece.doc_id, [])
            + np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {doc_id: decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()} == {
        0: texts[0],
        2: texts[2],
        4: f"{random_text(4, 100)}\n{random_text(40, 20)}",
        5: random_text(5, 100),
        7: f"{random_text(7, 100)} password: [REDACTED]",
    }


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_schema_and_clean_rows(spark, stage):
    clean_texts = [
        random_text(1, 80),
        f" {random_text(2, 80)}\n\n",
        random_text(3, 150_000),
    ]
    # Fake password for testing.
    texts = [
        *clean_texts,
        f"{random_text(4, 99)} secret=letmein99 {random_text(5, 40)}",
        f"{random_text(6, 99)} {random_text(5, 40)}",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(
        spark, texts, ids=[1, 1, None, *range(2, len(texts))]
    ).withColumn("n_chars", F.length("text"))
    docs = with_conflicting_columns(
        docs, "row", "kept", "n_words", "kept_text", "edits", "redacted", "document"
    )
    result_df = stage(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert result_df.dtypes == [*docs.dtypes, ("lang", "string")]
    rows = result_df.drop("lang").collect()
    assert set(
        collect_sorted_rows(docs.filter(F.col("text").isin(clean_texts)))
    ) <= set(rows)
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert {row[3:] for row in rows} == {("mine",) * 7}


@pytest.fixture(scope="module", params=["empty", "all null"])
def barren_dir(spark, tmp_path_factory, request):
    path = tmp_path_factory.mktemp("barren")
    row_count = 2 * (request.param != "empty")
    ddl = "doc_id long, text string, lang string, source string, n_chars long"
    make_dataframe(spark, ddl, [(None,) * 5] * row_count).write.parquet(
        f"{path}/documents.parquet"
    )
    embeddings_df = make_dataframe(
        spark, "vec_id long, embedding array<float>", [(None, None)] * row_count
    )
    embeddings_df.write.parquet(f"{path}/embeddings.parquet")
    return str(path), row_count


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_handles_empty_tables_and_all_null_rows(spark, barren_dir, query):
    input_dir, row_count = barren_dir
    drops_nulls = query in (queries.search_embeddings, corpus_pipeline.run)
    assert len(query(spark, input_dir).collect()) == (0 if drops_nulls else row_count)


@pytest.fixture(scope="module")
def repetitive_dir(spark, tmp_path_factory):
    """Write four-row tables with a duplicate row, a null ID and column names that conflict with query columns."""
    path = tmp_path_factory.mktemp("repetitive")
    column_names = "row ids decoded secrets edits kept kept_text n_words n_tokens score held_out rest length offset vector"
    docs = make_documents(
        spark,
        [
            random_text(1, 60),
            random_text(1, 60),
            random_text(2, 60),
            random_text(3, 60),
        ],
        ids=[1, 1, None, 3],
    )
    rows = [(20, [1.0]), (1, [0.5]), (1, [0.5]), (None, [0.25])]
    tables = {
        "documents": docs.withColumn(
            "lang", F.when(F.col("doc_id") == 1, "en").otherwise("de")
        ),
        "embeddings": make_dataframe(
            spark, "vec_id long, embedding array<float>", rows
        ),
    }
    for name, df in tables.items():
        with_conflicting_columns(df, *column_names.split()).write.parquet(
            f"{path}/{name}.parquet"
        )
    return str(path)


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_handles_duplicate_rows_and_conflicting_columns(spark, repetitive_dir, query):
    rows = collect_sorted_rows(query(spark, repetitive_dir))
    expected_ids = {
        queries.search_embeddings: [20, 20],
        corpus_pipeline.run: [None, 1, 3],
    }
    assert [row[0] for row in rows] == expected_ids.get(query, [None, 1, 1, 3])
    assert not any("mine" in row for row in rows)


def test_cli_runs_query_and_saves_result(spark, tmp_path):
    main(
        [
            "judge_quality",
            write_corpus(spark, tmp_path, [random_text(1, 60), "short"]),
            "--save",
            f"{tmp_path}/verdicts",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/verdicts"), "kept", "deciding_rule"
    ) == [
        (False, "few_words"),
        (True, None),
    ]
