"""Document quality metrics and a bitmask of failed rules, computed with built-in Spark functions only.

Metrics are computed once, without a shuffle, and each failed rule sets one bit of ``failure_bits``. A policy is a mask
over those bits, so new policies and rule ablations are evaluated with bitwise operations on the stored metrics,
without rereading the text. Most thresholds come from Rae et al. (2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.llm.abuse_terms import count_terms
from chartwright.llm.documents import (
    WHITESPACE_CHARS,
    WORD,
    unique_column_name,
    sanitise_text,
    expand_struct,
)

# Failure condition for each rule. A rule's position determines its bit, so append new rules at the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_words": "n_words > 100000",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines AND 5 * dup_line_chars > line_chars",
    "few_letters": "5 * n_letterless_words > n_words",
    "bullet_lines": "10 * n_bullet_lines > 9 * n_lines",
    "ellipsis_lines": "10 * n_ellipsis_lines > 3 * n_lines",
    "shouting": "3 * n_capitals > word_chars",
    "abuse": "n_insults >= 2 AND 1000 * n_insults > n_words",
    "learned_abuse": "n_learned_terms >= 2 AND 200 * n_learned_terms > n_words",
}
RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}
MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "line_chars",
    "dup_line_chars",
    "n_bullet_lines",
    "n_ellipsis_lines",
    "n_letterless_words",
    "n_capitals",
    "n_insults",
    "n_learned_terms",
)

# Default abuse terms (English only). Matched as whole words, case-insensitively, with an optional plural "s".
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum scumbag "
    "stupid trash worthless"
).split()


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents. Published versions must not change."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum({RULE_BITS[rule] for rule in self.rules})

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return F.col("failure_bits").bitwiseAND(self.mask)


MINIMAL = Policy(1, ("few_words", "repeated_phrases"))
WELL_FORMED = Policy(
    2,
    (
        *MINIMAL.rules,
        "short_words",
        "long_words",
        "symbols",
        "repeated_lines",
        "few_letters",
        "bullet_lines",
        "ellipsis_lines",
        "shouting",
    ),
)
CIVIL = Policy(3, (*WELL_FORMED.rules, "abuse"))
MODERATED = Policy(4, (*CIVIL.rules, "learned_abuse"))
POLICIES = (MINIMAL, WELL_FORMED, CIVIL, MODERATED)


def with_quality_metrics(
    docs: DataFrame, insults: Sequence[str] = INSULTS, learned_terms: Sequence[str] = ()
) -> DataFrame:
    """Add the ``MEASUREMENTS`` and ``failure_bits``. Null or empty text gets all zeros and fails only ``few_words``.

    Lines are split on line feeds, and blank lines are ignored. ``n_dup_lines`` counts duplicates of an earlier line,
    and ``n_repeat_words`` counts the words covered by any word trigram that occurs at least twice in the text.
    ``learned_terms`` come from :func:`abuse_terms.learn_terms`. They also have benign uses, so their rule has a
    higher density threshold than the rule for ``insults``.

    Texts are never truncated, and a text exactly at a threshold passes. All rows are preserved, including duplicates,
    and empty input returns no rows. Other columns pass through unless their names collide with the new columns.
    """
    temp_cols = [
        unique_column_name(docs, name)
        for name in ("whole", "words", "lines", "phrases", "distinct_lines")
    ]
    text, words, lines, trigrams, distinct_lines = map(F.col, temp_cols)
    df = expand_struct(docs, F.struct(sanitise_text()), temp_cols[:1])
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    df = expand_struct(
        df,
        F.struct(F.regexp_extract_all(text, F.lit(WORD), 0), non_blank_lines),
        temp_cols[1:3],
    )
    df = expand_struct(
        df,
        F.struct(_sorted_word_trigrams(words), F.array_distinct(lines)),
        temp_cols[3:],
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def count_matching_lines(pattern: str) -> Column:
        return F.size(F.filter(lines, lambda line: line.rlike(pattern)))

    def count_chars(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    metrics = {
        "n_words": F.size(words),
        "word_chars": count_chars(words),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(distinct_lines),
        "n_repeat_words": _count_repeated_words(trigrams),
        "n_lines": F.size(lines),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(distinct_lines),
        "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
        "n_ellipsis_lines": count_matching_lines(r"(?:\.\.\.|…)\s*+$"),
        "n_letterless_words": count_matches(
            rf"(?<![^{WHITESPACE_CHARS}])[^\p{{L}}{WHITESPACE_CHARS}]++(?!\p{{L}})"
        ),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_insults": count_terms(text, insults, ending="s?"),
        "n_learned_terms": count_terms(text, learned_terms),
    }
    df = expand_struct(
        df,
        F.struct(*(metrics[name].cast("long") for name in MEASUREMENTS)),
        MEASUREMENTS,
    )
    failures = [
        F.expr(condition).cast("long") * RULE_BITS[name]
        for name, condition in RULES.items()
    ]
    return df.drop(*temp_cols, "failure_bits").withColumn(
        "failure_bits", reduce(Column.bitwiseOR, failures)
    )


def build_quality_metrics(
    docs: DataFrame, insults: Sequence[str] = INSULTS, learned_terms: Sequence[str] = ()
) -> DataFrame:
    """Build the metrics table for storage: ``doc_id``, the metrics and ``failure_bits``, without the text."""
    return with_quality_metrics(
        docs.select("doc_id", "text"), insults, learned_terms
    ).drop("text")


def apply_policy(metrics_df: DataFrame, policy: Policy = POLICIES[-1]) -> DataFrame:
    """Add ``kept`` and ``policy_version`` to the metrics table."""
    policy_cols = {
        "kept": policy.violations() == 0,
        "policy_version": F.lit(policy.version),
    }
    return metrics_df.drop(*policy_cols).withColumns(policy_cols)


def filter_by_policy(
    docs: DataFrame,
    policy: Policy = POLICIES[-1],
    insults: Sequence[str] = INSULTS,
    learned_terms: Sequence[str] = (),
) -> DataFrame:
    """Return the documents that pass ``policy``, with their original columns unchanged."""
    metrics_df = with_quality_metrics(
        docs.select("text", F.struct("*").alias("document")), insults, learned_terms
    )
    return apply_policy(metrics_df, policy).filter("kept").select("document.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policy: Policy = POLICIES[-1]
) -> DataFrame:
    """For each rule, count the failing documents, and the documents and words whose outcome depends on it alone.

    The latter would be kept if the rule were removed from the policy, or rejected if it were added to the policy.
    ``fails_with`` is the bitmask of other rules that fail on any of the same documents. Empty input returns no rows.
    """
    counts_df = metrics_df.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = [
        F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit"))
        for name, bit in RULE_BITS.items()
    ]
    bit = F.col("bit")
    other_bits = F.bitwise_not("bit")
    fails_rule = F.col("failure_bits").bitwiseAND(bit) != 0
    is_deciding_rule = fails_rule & (policy.violations().bitwiseAND(other_bits) == 0)
    return (
        counts_df.select("*", F.inline(F.array(*rules)))
        .groupBy("rule", "bit", (bit.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(F.when(fails_rule, F.col("documents")).otherwise(0)).alias(
                "n_failing"
            ),
            F.sum(F.when(is_deciding_rule, F.col("documents")).otherwise(0)).alias(
                "n_decided"
            ),
            F.sum(F.when(is_deciding_rule, F.col("words")).otherwise(0)).alias(
                "words_decided"
            ),
            F.bit_or(
                F.when(
                    fails_rule, F.col("failure_bits").bitwiseAND(other_bits)
                ).otherwise(0)
            ).alias("fails_with"),
        )
    )


def compare_policies(
    metrics_df: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count documents and words by outcome under two policies, with the combined bitmask of failed rules."""
    outcomes = (old_policy.violations() == 0).alias("kept_before"), (
        new_policy.violations() == 0
    ).alias("kept_after")
    return metrics_df.groupBy(*outcomes).agg(
        F.count("*").alias("n_documents"),
        F.sum("n_words").alias("n_words"),
        F.bit_or("failure_bits").alias("failure_bits"),
    )


def _sorted_word_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = F.size(words) - 2
    shifted = [
        F.slice(words, start, count).alias(name)
        for start, name in enumerate(("first", "second", "third"), 1)
    ]
    return F.when(
        count > 1,
        F.sort_array(F.arrays_zip(*shifted, F.sequence(F.lit(1), count).alias("at"))),
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_previous(index: Column) -> Column:
        conditions = [
            trigrams[index][field] == trigrams[index - 1][field]
            for field in ("third", "second", "first")
        ]
        return reduce(Column.__and__, conditions)

    def get_word_positions(index: Column) -> Column:
        return F.array(
            *(
                trigrams[index - lag]["at"] + offset
                for lag in (0, 1)
                for offset in range(3)
            )
        )

    dup_indices = F.filter(
        F.sequence(F.lit(1), F.array_size(trigrams) - 1), equals_previous
    )
    return F.coalesce(
        F.array_size(
            F.array_distinct(F.flatten(F.transform(dup_indices, get_word_positions)))
        ),
        F.lit(0),
    )
