"""Learn abuse term lists from labels and count term matches for the quality rules. No Python runs on executors."""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.llm.documents import settle, sanitise_text, expand_struct

PREFIX_TRIE_DEPTH = 3


def learn_terms(
    docs_df: DataFrame,
    labels_df: DataFrame,
    examples: int = 3000,
    min_contexts: int = 5,
    min_lift: float = 10,
    max_terms: int = 2000,
) -> list[str]:
    """Return lowercase words at least ``min_lift`` times as frequent in toxic texts as in others, highest lift first.

    ``labels_df`` has ``doc_id`` and ``toxic`` columns, and should include harmless documents in every language that
    has toxic ones. The list is fitted on the full texts of at most ``examples`` ids per class, sampled by hash.
    Frequency is measured in distinct *contexts* (pairs of previous and next word), so copied text, duplicate rows and
    boilerplate count only once. A term needs at least ``min_contexts`` in toxic texts. Ties are broken by term in
    ascending order.

    An id is toxic if any of its labels is toxic. Null ids and labels are dropped, null text is treated as empty, and
    the result is empty unless both classes contain words. Other columns are ignored regardless of their names.
    """
    sample_df = docs_df.select("doc_id", "text").join(
        F.broadcast(_sample_by_class(labels_df, examples)), "doc_id"
    )
    count_exprs = F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias(
        "harmless"
    )
    counts_df = settle(
        _extract_word_contexts(sample_df).groupBy("word").agg(*count_exprs)
    )
    total_toxic, total_harmless = counts_df.agg(
        F.sum("toxic"), F.sum("harmless")
    ).first()
    if not (total_toxic and total_harmless):
        return []
    lift = F.col("toxic") / (F.col("harmless") + 1) * (total_harmless / total_toxic)
    candidates_df = counts_df.filter(
        (F.col("toxic") >= min_contexts) & (lift >= min_lift)
    )
    return [
        row.word for row in candidates_df.orderBy(lift.desc(), "word").take(max_terms)
    ]


def count_terms(text: Column, terms: Sequence[str], ending: str = "") -> Column:
    """Count case-insensitive matches of any term plus the suffix regex ``ending``, with no letter on either side."""
    if not terms:
        return F.lit(0)
    return F.regexp_count(
        text,
        F.lit(rf"(?<!\p{{L}})(?iu:{_build_trie_pattern(terms)}{ending})(?!\p{{L}})"),
    )


def _sample_by_class(labels_df: DataFrame, max_per_class: int) -> DataFrame:
    non_null_df = labels_df.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    doc_labels_df = non_null_df.groupBy("doc_id").agg(F.bool_or("toxic").alias("toxic"))
    toxic_df, harmless_df = (
        doc_labels_df.filter(F.col("toxic") == is_toxic)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_per_class)
        for is_toxic in (True, False)
    )
    return toxic_df.union(harmless_df)


def _extract_word_contexts(sample_df: DataFrame) -> DataFrame:
    """Return one row per distinct class, word and context (a hash of the previous and next word)."""
    words = F.col("words")
    padding = F.array(F.lit(""))
    tokens = F.regexp_extract_all(F.lower(sanitise_text()), F.lit(r"\p{L}+"), 0)
    padded_df = expand_struct(
        sample_df, F.struct(F.concat(padding, tokens, padding)), ["words"]
    )
    shifted = [F.slice(words, start, F.size(words) - 2) for start in (1, 2, 3)]
    contexts_df = padded_df.select(
        "toxic", F.inline(F.arrays_zip(*shifted)).alias("before", "word", "after")
    )
    return contexts_df.select("toxic", "word", F.xxhash64("before", "after")).distinct()


def _build_trie_pattern(terms: Sequence[str], depth: int = PREFIX_TRIE_DEPTH) -> str:
    """Build a prefix trie regex, so the cost of matching most words is independent of the number of terms."""
    if depth == 0 or len(terms) == 1:
        branches = map(re.escape, terms)
    else:
        groups = groupby(sorted(terms), key=lambda term: term[:1])
        branches = (
            re.escape(prefix)
            + _build_trie_pattern([term[1:] for term in group], depth - 1)
            for prefix, group in groups
        )
    return f"(?:{'|'.join(branches)})"
