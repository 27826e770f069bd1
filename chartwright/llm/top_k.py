"""Exact top-k maximum inner product search over vectors bucketed by norm (Teflioudi and Gemulla, 2016).

If a query's current k-th best score is ``floor``, a bucket can only improve its results if some vector in it has a
cosine similarity of at least ``floor / (query norm * bucket norm)``. This local threshold selects the pruning strategy:

- above 1, the bucket is skipped;
- close to 1, the query's largest coordinates bound each product, which prunes most vectors;
- otherwise, vectors are pruned by norm alone.

The remaining candidates are scored exactly. Spark applies the first rule before the shuffle: the largest-norm vectors
give every query an initial score threshold, and a query is replicated only to the norm bands that can meet it. Queries
and bands are partitioned into blocks of bounded size, so neither side has to fit in memory.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartwright.llm.batches import to_numpy_arrays, with_arrow_columns
from chartwright.llm.documents import settle

BAND_RATIO = 1.25
SHARD_ROWS = 4096
QUERY_ROWS = 1024
BUCKET_ROWS = 512
FOCUS_COORDINATES = 8
COORDINATE_COSINE = 0.8
# Bounds are widened by this factor so that rounding error never prunes a valid result.
BOUND_SAFETY_FACTOR = 1 + 1e-9
INT64_INFO = np.iinfo(np.int64)


def quantise(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``(vec_id, vector)`` with each component ``x`` of ``embedding`` quantised to ``floor(scale * x)``.

    Embeddings that are null or contain a null or non-finite value are dropped.
    """
    is_finite = F.forall(
        "embedding",
        lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)),
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` inner products; the smaller id wins ties.

    Both inputs have an integer ``vec_id`` and a ``vector`` of integers. Rows with a null id, vector or component are
    dropped. A query never matches its own id, and gets fewer than ``k`` results if there are too few candidates. Rows
    are not deduplicated. Vectors with fewer dimensions are zero-padded, and scores are clamped to the 64-bit range.
    If either input is empty, so is the result. Other columns are ignored regardless of name.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = candidates.sparkSession
    items = settle(
        _with_norms(candidates).withColumn(
            "band", F.floor(F.log1p("length") / math.log(BAND_RATIO))
        )
    )
    prepared_queries = settle(_with_score_thresholds(_with_norms(queries), items, k))
    n_queries, min_required_norm = prepared_queries.agg(
        F.count("*"), F.min("reach")
    ).first()
    n_blocks = max(math.ceil(n_queries / QUERY_ROWS), 1)

    # Norms are below 2 ** 80, so there are at most 250 bands to collect.
    band_stats = items.groupBy("band").agg(
        F.max("length"), F.ceil(F.count("*") / SHARD_ROWS)
    )
    band_structs = [F.struct(*map(F.lit, band)) for band in band_stats.collect()]
    bands = F.array(*band_structs).cast(
        "array<struct<band: long, longest: double, shards: long>>"
    )

    tile_keys = ["band", "shard", "block"]
    tiled_queries = (
        prepared_queries.select(
            "*",
            F.inline(F.filter(bands, lambda band: band["longest"] >= F.col("reach"))),
        )
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        .withColumn("block", F.pmod(F.xxhash64("row"), n_blocks))
        .select(*tile_keys, "row", "vec_id", "vector", "floor")
    )
    n_shards = F.get(F.filter(bands, lambda band: band["band"] == F.col("band")), 0)[
        "shards"
    ]
    tiled_items = (
        items.filter(F.col("length") >= F.lit(min_required_norm))
        .withColumn("shard", F.pmod(F.xxhash64("row"), n_shards))
        .withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("long")))
        )
        .select(*tile_keys, "vec_id", "vector")
    )

    def search_tile(query_table: pa.Table, item_table: pa.Table) -> pa.Table:
        block = Vectors.of(query_table["vec_id"], query_table["vector"])
        shard = Vectors.of(item_table["vec_id"], item_table["vector"])
        query_idx, ids, scores = search_buckets(
            block, query_table["floor"].to_numpy(), shard, k
        )
        return pa.table(
            {
                "row": query_table["row"].take(query_idx),
                "query_id": block.ids[query_idx],
                "vec_id": ids,
                "score": scores,
            }
        )

    # A tile's cost is not proportional to its size in bytes, so AQE must not coalesce these partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = [
        df.repartition(n_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (tiled_queries, tiled_items)
    ]
    matches = (
        grouped[0]
        .cogroup(grouped[1])
        .applyInArrow(search_tile, "row long, query_id long, vec_id long, score long")
    )
    ranked = matches.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
        ),
    )
    return ranked.filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class Vectors:
    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: pa.Array, vectors: pa.Array) -> "Vectors":
        rows = to_numpy_arrays(vectors)
        values = np.zeros((len(rows), max([1, *map(len, rows)])), np.int64)
        for padded, row in zip(values, rows):
            padded[: len(row)] = row
        return cls(ids.to_numpy(), values, np.linalg.norm(values.astype(float), axis=1))

    def __getitem__(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows], self.lengths[rows])

    def padded_like(self, other: "Vectors") -> "Vectors":
        pad_width = max(other.values.shape[1] - self.values.shape[1], 0)
        return Vectors(
            self.ids, np.pad(self.values, ((0, 0), (0, pad_width))), self.lengths
        )


def search_buckets(
    queries: Vectors, floors: np.ndarray, items: Vectors, k: int
) -> np.ndarray:
    """Return rows of query indices, item ids and scores for each query's sorted top ``k`` that meet its threshold."""
    queries, items = (
        queries.padded_like(items),
        items.padded_like(queries)[np.argsort(-items.lengths)],
    )
    floors = floors.copy()
    top_k = np.zeros((3, 0), np.int64)
    for start in range(0, len(items.ids), BUCKET_ROWS):
        bucket = items[start : start + BUCKET_ROWS]
        upper_bounds = queries.lengths * bucket.lengths[0] * BOUND_SAFETY_FACTOR
        is_active = upper_bounds >= floors
        if not is_active.any():
            break
        use_coordinates = is_active & (floors > COORDINATE_COSINE * upper_bounds)
        passed = np.zeros((len(floors), len(bucket.ids)), bool)
        for mask, bound_fn in (
            (use_coordinates, _coordinate_bounds),
            (is_active & ~use_coordinates, _length_bounds),
        ):
            passed[mask] = bound_fn(queries[mask], bucket) >= floors[mask, None]
        passed &= queries.ids[:, None] != bucket.ids

        top_k = np.hstack([top_k, _verified(queries, floors, bucket, passed, k)])
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        rank = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0])
        floors[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    return top_k


def _length_bounds(queries: Vectors, bucket: Vectors) -> np.ndarray:
    return np.outer(queries.lengths * BOUND_SAFETY_FACTOR, bucket.lengths)


def _coordinate_bounds(queries: Vectors, bucket: Vectors) -> np.ndarray:
    """Return the inner product over each query's largest coordinates, plus the Cauchy-Schwarz bound on the rest."""
    query_values = queries.values.astype(float)
    item_values = bucket.values.T.astype(float)
    top_coordinates = np.argsort(-np.abs(query_values), axis=1)[:, :FOCUS_COORDINATES]
    weights = np.take_along_axis(query_values, top_coordinates, axis=1)
    partial_scores = 0
    item_residual_sq = bucket.lengths**2 * BOUND_SAFETY_FACTOR
    for weight, coordinate in zip(weights.T, top_coordinates.T):
        partial_scores = partial_scores + weight[:, None] * item_values[coordinate]
        item_residual_sq = item_residual_sq - item_values[coordinate] ** 2
    query_residual_sq = queries.lengths**2 * BOUND_SAFETY_FACTOR - (weights**2).sum(
        axis=1
    )
    return partial_scores + np.sqrt(query_residual_sq[:, None] * item_residual_sq)


def _verified(
    queries: Vectors, floors: np.ndarray, bucket: Vectors, passed: np.ndarray, k: int
) -> np.ndarray:
    """Score the unpruned pairs exactly, keeping those that meet the query's threshold and its k-th best in the bucket."""
    rows = np.flatnonzero(passed.any(axis=1))
    columns = np.flatnonzero(passed.any(axis=0))
    passed = passed[np.ix_(rows, columns)]
    active_queries = queries[rows]
    candidates = bucket[columns]
    # Doubles represent every partial sum exactly as long as the product of the norms is below 2 ** 52.
    dtype = (
        float
        if active_queries.lengths.max(initial=0) * candidates.lengths.max(initial=0)
        < 2**52
        else object
    )
    scores = (
        (active_queries.values.astype(dtype) @ candidates.values.T.astype(dtype))
        .clip(INT64_INFO.min, INT64_INFO.max)
        .astype(np.int64)
    )
    thresholds = floors[rows]
    if len(columns) > k:
        thresholds = np.maximum(
            thresholds,
            np.partition(np.where(passed, scores, INT64_INFO.min), -k, axis=1)[:, -k],
        )
    row_idx, col_idx = np.nonzero(passed & (scores >= thresholds[:, None]))
    return np.stack([rows[row_idx], candidates.ids[col_idx], scores[row_idx, col_idx]])


def _with_norms(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = typed_vectors.filter(
        F.isnotnull("vec_id") & F.forall("vector", lambda x: x.isNotNull())
    )
    return valid_vectors.withColumns(
        {"length": F.sqrt(squared_norm), "row": F.monotonically_increasing_id()}
    )


def _with_score_thresholds(queries: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """Add ``floor``, the k-th best score in a shard of the largest-norm items, and ``reach``, the norm needed to match it."""
    top_norm_items = (
        items.orderBy(F.desc("length"), "row")
        .limit(SHARD_ROWS)
        .select("vec_id", "vector")
        .toArrow()
    )
    broadcast_seeds = queries.sparkSession.sparkContext.broadcast(
        Vectors.of(*top_norm_items.columns)
    )

    def compute_thresholds(vectors: pa.Array, ids: pa.Array) -> list:
        query_batch = Vectors.of(ids, vectors)
        floors = np.full(len(ids), INT64_INFO.min)
        for start in range(0, len(ids), QUERY_ROWS):
            block = slice(start, start + QUERY_ROWS)
            query_idx, _, scores = search_buckets(
                query_batch[block], floors[block], broadcast_seeds.value, k
            )
            is_kth = (
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
                == k - 1
            )
            floors[start + query_idx[is_kth]] = scores[is_kth]
        return [floors]

    with_thresholds = with_arrow_columns(
        queries, [F.col("vector"), F.col("vec_id")], "floor long", compute_thresholds
    )
    threshold = F.col("floor")
    return with_thresholds.withColumn(
        "reach",
        F.when(
            threshold > 0, threshold / F.col("length") / BOUND_SAFETY_FACTOR
        ).otherwise(0),
    )
