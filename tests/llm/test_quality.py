import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from chartwright.llm import quality, queries
from chartwright.llm.queries_sql import TEXT_MEASUREMENTS_SQL
from chartwright.sources.scratch import materialise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    write_corpus,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_final_plan, collect_sorted_rows

# Synthetic low-quality and abusive texts, keyed by the single rule each one fails.
LOW_QUALITY_TEXTS = {
    "few_words": random_text(1, 49),
    "repeated_phrases": f"{random_text(1, 26)} {random_text(2, 50)} {random_text(1, 26)}",
    "many_words": random_text(1, 100_001),
    "short_words": " ".join(word[:2] for word in random_text(1, 60).split()),
    "long_words": " ".join(word * 3 for word in random_text(1, 60).split()),
    "symbols": random_text(1, 60).replace(" ", "# ", 7),
    "repeated_lines": "\n".join([random_text(1, 90), *[random_text(2, 12)] * 5]),
    "few_letters": random_text(1, 60) + " " + " ".join(map(str, range(1000, 1016))),
    "bullet_lines": "\n".join(f"• {random_text(line, 9)}" for line in range(8)),
    "ellipsis_lines": "\n".join(f"{random_text(line, 9)}..." for line in range(8)),
    "shouting": random_text(1, 60).upper(),
    "abuse": f"Stupid {random_text(1, 60)} idiots!",
    "learned_abuse": f"Grr {random_text(1, 60)} grr!",
}
CLEAN_TEXTS = [
    random_text(1, 50),
    f"{random_text(1, 25)} {random_text(2, 50)} {random_text(1, 25)}",
    f"{random_text(1, 60)} oxymoron closer, trash",
]


@pytest.fixture(scope="module")
def entries(spark, data_dir):
    return materialise(
        quality.build_quality_metrics(queries.read_documents(spark, data_dir))
    )


def test_metrics_match_reference_sql(spark, data_dir, tmp_path):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("ab#| \n\r\t\xa0é", k=rng.randint(0, 80)))
        for _ in range(300)
    ]
    for input_dir in (
        data_dir,
        write_corpus(
            spark,
            tmp_path,
            [*EDGE_CASE_TEXTS, *texts, "a a a", "a a a a", "la " * 200_000],
        ),
    ):
        result_df = queries.judge_quality(spark, input_dir)
        assert_matches_sql(
            result_df.select(result_df.columns[:6]), input_dir, TEXT_MEASUREMENTS_SQL
        )
        for row in result_df.collect():
            assert row.base_failed == (
                row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
            )
            assert not (row.base_failed and row.kept)


def test_each_rule_sets_its_own_bit(spark):
    rows = collect_sorted_by_id(
        quality.build_quality_metrics(
            make_documents(
                spark, [*LOW_QUALITY_TEXTS.values(), *CLEAN_TEXTS, None, ""]
            ),
            learned_terms=["grr"],
        )
    )
    assert list(LOW_QUALITY_TEXTS) == list(quality.RULES)
    assert [row.failure_bits for row in rows] == [
        *quality.RULE_BITS.values(),
        0,
        0,
        0,
        1,
        1,
    ]


def test_abuse_terms_are_configurable(spark):
    docs = make_documents(spark, ["Grr, s grrs g.r idiot"])
    assert [
        quality.build_quality_metrics(docs, terms).first().n_insults
        for terms in (["grr"], ["g.r"], [])
    ] == [2, 1, 0]


def test_filter_preserves_input_columns_despite_name_conflicts(spark):
    docs = make_documents(
        spark,
        [*CLEAN_TEXTS, CLEAN_TEXTS[0], None, LOW_QUALITY_TEXTS["symbols"]],
        ids=[1, None, 3, 1, 5, 6],
    )
    docs = with_conflicting_columns(
        docs, "kept", "n_words", "Words", "failure_bits", "document", "a.b"
    )
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(docs)[:4]
    assert collect_sorted_rows(quality.with_quality_metrics(docs), "Words", "n_words")[
        0
    ] == ("mine", 0)


def test_ablations_match_toggling_each_rule(entries):
    policy = quality.WELL_FORMED

    def count_retained(rules):
        retained_df = quality.apply_policy(
            entries, replace(policy, rules=tuple(rules))
        ).filter("kept")
        return retained_df.agg(F.count("*"), F.sum("n_words")).first()

    before = count_retained(policy.rules)
    for row in quality.compute_rule_ablations(entries, policy).collect():
        after = count_retained({*policy.rules} ^ {row.rule})
        assert (row.n_decided, row.words_decided) == (
            abs(after[0] - before[0]),
            abs(after[1] - before[1]),
        )
        assert row.n_failing == entries.filter(quality.RULES[row.rule]).count()
        assert row.in_policy == (row.rule in policy.rules)


def test_stricter_policy_only_removes_documents(entries):
    comparison_df = quality.compare_policies(
        entries, quality.WELL_FORMED, quality.CIVIL
    )
    assert collect_sorted_rows(
        comparison_df.filter("kept_before != kept_after"), "kept_before", "failure_bits"
    ) == [(True, quality.RULE_BITS["abuse"])]


def test_default_policy_agrees_with_quality_labels(spark, data_dir, entries):
    labelled_df = quality.apply_policy(entries).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    retention_rate = F.avg(F.col("kept").cast("int"))
    assert (
        labelled_df.filter("quality = 1 AND toxic = 0 AND n_words >= 50")
        .agg(retention_rate)
        .first()[0]
        > 0.98
    )
    assert labelled_df.filter("quality = 0").agg(retention_rate).first()[0] < 0.05


def test_filter_computes_metrics_once_without_python_udfs_or_shuffle(spark, data_dir):
    plan = get_final_plan(
        quality.filter_by_policy(queries.read_documents(spark, data_dir))
    )
    assert plan.count("sort_array") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
