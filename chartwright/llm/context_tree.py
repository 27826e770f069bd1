"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), implemented with aggregations and joins.

Each byte is decomposed into eight binary decisions, each identified by the preceding bits. Every decision has a tree
whose nodes are the contexts of 0 to ``depth`` preceding bytes. A node counts its observed zeros and ones, and averages
their Krichevsky-Trofimov (KT) probability with the product of its children's weighted probabilities. This gives a
mixture over all prunings of the tree, so the effective context depth adapts to the data.

These probabilities depend only on the counts, not on observation order. The trees are therefore built level by level
from n-gram counts, where each ``gram`` is a byte and the ``depth`` bytes before it, packed as a big-endian integer.
The trees are kept in DataFrames.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartwright.llm.documents import settle
from chartwright.operators.relational import skew_join

MAX_DEPTH = 6
# Levels up to this depth have at most 256 * 255 nodes each, so they are small enough to broadcast.
BROADCAST_DEPTH = 1


@dataclass(frozen=True)
class ContextTree:
    """Context-tree model stored as one DataFrame of ``(node, zeros, ones, log_weighted, stay)`` per depth.

    ``node`` encodes the context followed by one byte identifying the decision. ``stay`` is the posterior probability
    that the node is a leaf, given that the tree reaches it.
    """

    levels: tuple[DataFrame, ...]

    @property
    def depth(self) -> int:
        return len(self.levels) - 1

    @classmethod
    def fit(cls, ngram_counts_df: DataFrame, depth: int) -> "ContextTree":
        """Build the trees from a DataFrame of ``(gram, count)``."""
        if not 0 <= depth <= MAX_DEPTH:
            raise ValueError(f"The depth must be from 0 to {MAX_DEPTH}.")
        ones = F.col("count") * F.col("bit")
        children_df = _explode_bits(ngram_counts_df).withColumns(
            {
                "zeros": F.col("count") - ones,
                "ones": ones,
                "log_weighted": F.lit(None).cast("double"),
            }
        )
        levels = []
        for level in range(depth, -1, -1):
            nodes_df = children_df.groupBy(_ancestor_node(level).alias("node")).agg(
                F.sum("zeros").alias("zeros"),
                F.sum("ones").alias("ones"),
                F.sum("log_weighted").alias("split"),
            )
            log_leaf, log_split = F.col("own"), F.col("split")
            log_mixture = (
                F.greatest(log_leaf, log_split)
                + F.log1p(F.exp(-F.abs(log_leaf - log_split)))
                - math.log(2)
            )
            children_df = settle(
                nodes_df.withColumn(
                    "own", _log_kt(F.col("zeros"), F.col("ones"))
                ).select(
                    "node",
                    "zeros",
                    "ones",
                    F.coalesce(log_mixture, log_leaf).alias("log_weighted"),
                    F.coalesce(1 / (1 + F.exp(log_split - log_leaf)), F.lit(1.0)).alias(
                        "stay"
                    ),
                )
            )
            levels.insert(0, children_df)
        return cls(tuple(levels))

    def code_lengths(self, ngrams_df: DataFrame) -> DataFrame:
        """Return ``(gram, bits)`` for distinct n-grams without updating the model.

        ``bits`` is the code length of the last byte given the preceding bytes.
        """
        bits_df = _explode_bits(ngrams_df.select("gram")).withColumn(
            "probability", F.lit(0.5)
        )
        observed_count = F.when(F.col("bit") == 1, F.col("ones")).otherwise(
            F.col("zeros")
        )
        kt_estimate = (observed_count + 0.5) / (F.col("zeros") + F.col("ones") + 1)
        leaf_weight = F.col("stay")
        child_prob = F.col("probability")
        for level in range(self.depth, -1, -1):
            nodes_df = self.levels[level].select(
                F.col("node").alias("ancestor"), "zeros", "ones", "stay"
            )
            nodes_df = F.broadcast(nodes_df) if level <= BROADCAST_DEPTH else nodes_df
            bits_df = skew_join(
                bits_df.withColumn("ancestor", _ancestor_node(level)),
                nodes_df,
                "ancestor",
                "left",
            ).select(
                "gram",
                "node",
                "bit",
                F.coalesce(
                    leaf_weight * kt_estimate + (1 - leaf_weight) * child_prob,
                    child_prob,
                ).alias("probability"),
            )
        return bits_df.groupBy("gram").agg(
            (-F.sum(F.log2("probability"))).alias("bits")
        )


def extract_ngrams(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte, skipping the first ``depth`` bytes."""
    padded = np.concatenate([np.zeros(7 - depth, np.uint8), data])
    windows = np.ndarray(len(data) - depth, ">i8", padded, strides=1)
    return windows.astype(np.int64) & (1 << 8 * (depth + 1)) - 1


def _explode_bits(ngrams_df: DataFrame) -> DataFrame:
    """Explode each n-gram into eight rows, one per ``bit`` of its last byte, with the deepest ``node`` predicting it."""
    return ngrams_df.withColumn(
        "later_bits", F.explode(F.sequence(F.lit(0), F.lit(7)))
    ).withColumns(
        {
            "node": F.expr(
                "(gram & ~255) | shiftright(256 + (gram & 255), later_bits + 1)"
            ),
            "bit": F.expr("shiftright(gram, later_bits) & 1"),
        }
    )


def _ancestor_node(level: int) -> Column:
    return F.col("node").bitwiseAND((1 << 8 * (level + 1)) - 1)


def _log_kt(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability of any sequence with these counts."""
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1.0)
        - math.log(math.pi)
    )


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at ``x + 6`` (accurate to ten places) and the gamma recurrence."""
    z = x + 6
    series = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / (1680 * z * z)) / (z * z)) / (z * z)
    ) / z
    rising_factorial = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    return (
        (z - 0.5) * F.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + series
        - F.log(rising_factorial)
    )
