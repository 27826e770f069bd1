"""Jaccard similarity join on word n-gram sets, using MinHash LSH banding and exact verification.

1. Documents with identical n-grams are deduplicated into one *set*, so exact duplicates are counted but never paired.
2. Sets are shuffled by band hash. Each bucket is reduced to its size and its *leader*, the smallest set ID.
3. Sets in a large leader group are first compared with the leader only. Those similar enough form a *core*, whose
   members are known to be in the same cluster and need no pairwise comparison.
4. Buckets that share a leader are verified together, so a set is shuffled once per leader rather than once per band.
   Large groups are hash-partitioned into bounded blocks. Each pair of blocks forms a *tile*, unless both blocks belong
   to the same core.
5. Each tile intersects the full n-gram sets of the candidate pairs whose first collision falls in it. It emits per-set
   link counts and a spanning forest instead of the pairs, and the forests are merged into clusters.

Neither bucket sizes nor matches per document are capped. A group of near-duplicates that fits in one core takes linear
work. Each set outside the core is compared with the whole group, and that work is distributed evenly across tiles.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from chartwright.llm.batches import (
    to_arrow_lists,
    python_values,
    to_utf8_bytes,
    with_arrow_columns,
)
from chartwright.llm.documents import (
    settle,
    unique_column_name,
    sanitise_text,
    with_row_key,
)
from chartwright.operators.components import with_connected_components
from chartwright.operators.relational import skew_join

# A block holds about BLOCK_WEIGHT n-grams, counting a fixed overhead of SET_WEIGHT per set.
BLOCK_WEIGHT = 1 << 19
SET_WEIGHT = 512
# Lower bound on sets per block when splitting blocks further to increase parallelism.
MIN_BLOCK_SIZE = 100
HASH_BATCH_SIZE = 512
COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria for linking documents, and the LSH recall required for pairs exactly at the threshold."""

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.999999
    max_hashes: int = 300

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band) that meet the target recall, maximising rows to minimise false positives."""
        if not (self.n >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(f"{self} is out of range.")
        for rows_per_band in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // rows_per_band + 1):
                if (1 - self.threshold**rows_per_band) ** n_bands <= 1 - self.recall:
                    return n_bands, rows_per_band
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, class_id, n_links, class_size)`` for each document.

    Two documents are linked if the Jaccard similarity of their n-gram sets meets the threshold. ``n_links`` counts
    the other rows linked to this one, including exact duplicates. A cluster is a connected component of the links, and
    ``class_id`` is its smallest ``doc_id``. Words are not normalised. A text with fewer than n words is a single
    n-gram, and a text that is null or has no words has no links.

    Texts are never truncated, and repeated rows count as duplicates. ``class_id`` is null only if every ``doc_id`` in
    the cluster is null. Empty input returns an empty result. Other columns are ignored, regardless of name.
    """
    # Jaccard distance is a metric, so all sets within half the allowed distance of one leader are linked to each other.
    core_threshold = (1 + config.exact_threshold) / 2
    clusters = _build_clusters(
        with_row_key(docs.select("doc_id", "text"), "row"), config, core_threshold
    )
    return clusters.select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "n_links", "class_size"
    )


def keep_one_per_class(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest ``doc_id`` per cluster. All columns are preserved."""
    row_key = unique_column_name(docs, "row")
    keyed_docs = with_row_key(docs, row_key)
    # Link counts are not needed here, so a core can include every set linked to its leader.
    clusters = _build_clusters(
        keyed_docs.select(F.col(row_key).alias("row"), "doc_id", "text"),
        config,
        config.exact_threshold,
    )
    duplicates = settle(
        clusters.filter(F.col("row") != F.col("first.row")).select(
            F.col("row").alias(row_key)
        )
    )
    return keyed_docs.join(duplicates, row_key, "left_anti").drop(row_key)


def ngram_hashes(text: bytes, n: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct word n-grams."""
    words = text.split()
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngrams = word_hashes[: max(len(words) - n + 1, 1)].copy()
    for offset in range(1, min(n, len(words))):
        ngrams *= np.uint64(0x9E3779B97F4A7C15)
        ngrams ^= ngrams >> np.uint64(32)
        ngrams += word_hashes[offset : offset + len(ngrams)]
    ngrams.sort()
    return np.concatenate([ngrams[:1], ngrams[1:][ngrams[1:] != ngrams[:-1]]])


def _build_clusters(
    keyed_docs: DataFrame, config: SimilarityConfig, core_threshold: Fraction
) -> DataFrame:
    """Return each row's link count, cluster size and cluster representative (``first``, with ``doc_id`` and ``row``).

    Sets whose similarity to the same leader meets ``core_threshold`` are treated as linked to each other.
    """
    signatures = settle(_compute_signatures(keyed_docs, config))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row")
    sets = settle(
        signatures.filter(F.col("n_grams") > 0)
        .groupBy("digest", "n_grams", "bands")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
        .withColumn("set", F.col("first.row"))
    )
    links = settle(_links(keyed_docs, sets, config, core_threshold))

    linked_sets = links.groupBy("set").agg(F.sum("links").alias("links"))
    linked_sets = with_connected_components(
        linked_sets,
        "set",
        links.select(F.col("set").alias("a"), F.col("root").alias("b")),
    )
    duplicate_sets = settle(
        sets.join(linked_sets, "set", "left")
        .filter((F.col("copies") > 1) | F.isnotnull("links"))
        .select(
            "digest",
            "first",
            "copies",
            F.coalesce("component", "set").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    clusters = duplicate_sets.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("class_size")
    )
    clusters_by_digest = skew_join(
        duplicate_sets.select("digest", "component", "n_links"), clusters, "component"
    )
    return skew_join(signatures, clusters_by_digest, "digest", "left").select(
        "row",
        "doc_id",
        F.coalesce("first", sort_key).alias("first"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def _compute_signatures(keyed_docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Replace each text with the digest, size and MinHash band hashes of its n-gram set."""
    n_bands, rows_per_band = config.banding
    rng = np.random.default_rng(0)
    permutations = rng.integers(
        0, 1 << 32, (n_bands * rows_per_band, 1), np.uint32
    ) | np.uint32(1)
    band_multipliers = rng.integers(
        0, 1 << 64, (n_bands, rows_per_band), np.uint64
    ) | np.uint64(1)

    def compute_signature(text: bytes) -> tuple:
        ngrams = ngram_hashes(text, config.n)
        hashes32 = (ngrams >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        minhashes = np.full(n_bands * rows_per_band, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes32), HASH_BATCH_SIZE):
            np.minimum(
                minhashes,
                (permutations * hashes32[start : start + HASH_BATCH_SIZE]).min(axis=1),
                out=minhashes,
            )
        band_hashes = (
            (minhashes.reshape(n_bands, rows_per_band) * band_multipliers)
            .sum(axis=1)
            .view(np.int64)
        )
        return xxh3_128_digest(ngrams.tobytes()), len(ngrams), band_hashes

    def process_batch(texts: pa.Array) -> list:
        digests, sizes, band_hashes = zip(*map(compute_signature, to_utf8_bytes(texts)))
        return [digests, sizes, to_arrow_lists(band_hashes)]

    return with_arrow_columns(
        keyed_docs,
        [sanitise_text()],
        "digest binary, n_grams long, bands array<long>",
        process_batch,
    ).drop("text")


def _links(
    keyed_docs: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    core_threshold: Fraction,
) -> DataFrame:
    """Return ``(set, root, links)`` per core or tile: a set, its local component root and its linked document count."""
    candidates = settle(_assign_bucket_leaders(sets))
    ngrams = settle(_build_ngram_sets(keyed_docs, candidates, config.n))
    cores = settle(_assign_cores(candidates, ngrams, core_threshold))
    doc_counts = sets.select("set", "copies")

    core_members = cores.join(doc_counts, "set")
    core_totals = core_members.groupBy("core").agg(F.sum("copies").alias("total"))
    intra_core_links = skew_join(core_members, core_totals, "core").select(
        "set", "core", F.col("total") - F.col("copies")
    )
    assigned_sets = (
        _assign_blocks(candidates, cores, config)
        .join(doc_counts, "set")
        .join(ngrams, "set")
    )
    return _verified(assigned_sets, config.exact_threshold).union(intra_core_links)


def _assign_bucket_leaders(sets: DataFrame) -> DataFrame:
    """For sets that share a bucket, return one row per (set, leader) with the ``bands`` that map to that leader."""
    bucket_keys = ["band", "hash"]
    band_hashes = sets.select(
        "set", "n_grams", F.posexplode("bands").alias(*bucket_keys)
    )
    buckets = band_hashes.groupBy(*bucket_keys).agg(
        F.min("set").alias("leader"), F.count("*").alias("size")
    )
    collisions = skew_join(band_hashes, buckets.filter(F.col("size") > 1), bucket_keys)
    weight = F.least(F.col("n_grams") + SET_WEIGHT, F.lit(BLOCK_WEIGHT)).alias("weight")
    return collisions.groupBy("set", weight, "leader").agg(
        F.collect_list("band").alias("bands")
    )


def _build_ngram_sets(
    keyed_docs: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    """Return the packed n-gram hashes of each candidate set."""

    def process_batch(batch: pa.Array) -> list:
        return [[ngram_hashes(text, n).tobytes() for text in to_utf8_bytes(batch)]]

    # Materialise the IDs for accurate size statistics. If they are small enough to broadcast, no text is shuffled.
    candidate_ids = settle(candidates.select("set").distinct())
    texts = keyed_docs.withColumnRenamed("row", "set").join(
        candidate_ids, "set", "left_semi"
    )
    return with_arrow_columns(
        texts, [sanitise_text()], "grams binary", process_batch
    ).select("set", "grams")


def _assign_cores(
    candidates: DataFrame, ngrams: DataFrame, core_threshold: Fraction
) -> DataFrame:
    """Return ``(set, core)``: each set's smallest multi-block leader whose similarity meets ``core_threshold``."""
    n_blocks = _block_count(
        F.sum("weight"), F.count("*"), _get_shuffle_partitions(candidates)
    ).alias("blocks")
    large_groups = (
        candidates.groupBy("leader").agg(n_blocks).filter(F.col("blocks") > 1)
    )
    salted_members = skew_join(candidates, large_groups, "leader").withColumn(
        "block", F.pmod(F.xxhash64("set"), "blocks")
    )
    replicated_leaders = large_groups.join(
        ngrams.toDF("leader", "centre"), "leader"
    ).select(
        "leader",
        "centre",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    )

    def is_similar_to_leader(*packed: bytes) -> bool:
        member_ngrams, leader_ngrams = (
            np.frombuffer(hashes, np.uint64) for hashes in packed
        )
        intersection_size = len(
            np.intersect1d(member_ngrams, leader_ngrams, assume_unique=True)
        )
        return _meets_threshold(
            intersection_size, len(member_ngrams) + len(leader_ngrams), core_threshold
        )

    def process_batch(*columns: pa.Array) -> list:
        return [list(map(is_similar_to_leader, *map(python_values, columns)))]

    pairs = salted_members.join(ngrams, "set").join(
        replicated_leaders, ["leader", "block"]
    )
    comparisons = with_arrow_columns(
        pairs, [F.col("grams"), F.col("centre")], "is_close boolean", process_batch
    )
    return (
        comparisons.filter("is_close").groupBy("set").agg(F.min("leader").alias("core"))
    )


def _assign_blocks(
    candidates: DataFrame, cores: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the sets to verify, with their ``core``, per-band ``leaders`` and block assignments (``seats``).

    An assignment holds a leader, the set's block under that leader, and the number of blocks to compare against,
    starting at block 0. In a multi-block group, the core with the largest weight occupies the last (``closed``) blocks,
    which are compared only with the preceding (``open``) blocks.
    """
    weight = F.col("weight")
    size = F.col("size")
    n_partitions = _get_shuffle_partitions(candidates)
    members = candidates.join(cores, "set", "left").withColumn(
        "core", F.coalesce("core", "set")
    )
    core_stats = members.groupBy("leader", "core").agg(
        F.sum(weight).alias("weight"), F.count("*").alias("size")
    )
    leader_stats = core_stats.groupBy("leader").agg(
        F.max(F.struct(weight, size, "core")).alias("main"),
        F.sum(weight).alias("weight"),
        F.sum(size).alias("size"),
    )
    main_core = F.col("main")
    layouts = leader_stats.filter(_block_count(weight, size, n_partitions) > 1).select(
        "leader",
        main_core["core"].alias("main_core"),
        _block_count(
            weight - main_core["weight"], size - main_core["size"], n_partitions
        ).alias("open"),
        _block_count(main_core["weight"], main_core["size"], n_partitions).alias(
            "closed"
        ),
    )
    in_main_core = F.col("core") == F.col("main_core")
    set_hash = F.xxhash64("set")
    n_open = F.col("open")
    block = (
        F.when(in_main_core, n_open + F.pmod(set_hash, "closed"))
        .otherwise(F.pmod(set_hash, n_open))
        .alias("block")
    )
    fanout = (
        F.when(in_main_core, n_open).otherwise(n_open + F.col("closed")).alias("meets")
    )
    member_layouts = skew_join(members, layouts, "leader", "left").fillna(
        {"open": 1, "closed": 0}
    )
    assigned_sets = member_layouts.groupBy("set", "core").agg(
        F.collect_list(F.struct("leader", block, fanout, "bands")).alias("all")
    )

    # A set in a singleton bucket is its own leader for that band.
    leaders = F.transform(
        F.sequence(F.lit(0), F.lit(config.banding[0] - 1)),
        lambda band: F.coalesce(
            F.get(
                F.filter(
                    "all",
                    lambda assignment: F.array_contains(assignment["bands"], band),
                ),
                0,
            )["leader"],
            F.col("set"),
        ),
    )
    assignments = F.filter("all", lambda assignment: assignment["meets"] > 0)
    return assigned_sets.select(
        "set", "core", leaders.alias("leaders"), assignments.alias("seats")
    ).filter(F.size("seats") > 0)


def _verified(seated: DataFrame, threshold: Fraction) -> DataFrame:
    """Verify the candidate pairs in each tile and return the links between sets in different cores."""
    block = F.col("block")
    other_block = F.col("other")
    tile_keys = ["leader", "low", "high"]
    tile_members = (
        seated.select("set", "core", "copies", "leaders", "grams", F.inline("seats"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("meets") - 1)))
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .select(*tile_keys, "block", "set", "core", "copies", "leaders", "grams")
    )

    def verify(key: tuple, members: pa.Table) -> pa.Table:
        return _verify_tile(*(part.as_py() for part in key), members, threshold)

    # A tile's cost is not proportional to its size in bytes, so repartition explicitly to prevent AQE coalescing.
    tiles = tile_members.repartition(
        _get_shuffle_partitions(tile_members), *tile_keys
    ).groupBy(*tile_keys)
    return tiles.applyInArrow(verify, "set long, root long, links long")


def _block_count(weight: Column, size: Column, n_partitions: int) -> Column:
    """Return the number of blocks for ``size`` sets with the given total ``weight``, or 0 if there are no sets."""
    blocks_for_parallelism = F.least(
        size / MIN_BLOCK_SIZE, F.lit(2 * math.sqrt(n_partitions))
    )
    return F.ceil(F.greatest(weight / BLOCK_WEIGHT, blocks_for_parallelism))


def _meets_threshold(
    common: np.ndarray | int, total_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    return common * threshold.denominator >= (total_size - common) * threshold.numerator


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _verify_tile(
    leader: int, low: int, high: int, members: pa.Table, threshold: Fraction
) -> pa.Table:
    set_ids, cores, doc_counts, block_ids = (
        members[name].to_numpy() for name in ("set", "core", "copies", "block")
    )
    leaders = (
        members["leaders"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(set_ids), -1)
    )
    ngrams = [
        np.frombuffer(packed, np.int64) for packed in python_values(members["grams"])
    ]
    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)

    # Assign each pair to the leader of its first colliding band, so exactly one tile verifies it.
    collisions = leaders[left, None] == leaders[None, right]
    pair_mask = collisions.any(axis=2) & (
        np.take_along_axis(leaders[left], collisions.argmax(axis=2), axis=1) == leader
    )
    pair_mask &= cores[left, None] != cores[right]
    if low == high:
        pair_mask &= left[:, None] < right
    if pair_mask.any():
        sizes = np.array([len(hashes) for hashes in ngrams])
        intersection_sizes = _count_intersections(ngrams, left, right)
        pair_mask &= _meets_threshold(
            intersection_sizes, sizes[left, None] + sizes[right], threshold
        )

    rows, columns = np.nonzero(pair_mask)
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])
    link_counts = np.zeros(len(set_ids), np.int64)
    np.add.at(link_counts, src, doc_counts[dst])
    has_links = link_counts > 0
    return pa.table(
        {
            "set": set_ids[has_links],
            "root": set_ids[_find_component_roots(set_ids, src, dst)][has_links],
            "links": link_counts[has_links],
        }
    )


def _count_intersections(
    ngrams: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each left/right pair by multiplying incidence matrices of shared n-grams."""
    hashes = np.concatenate(ngrams)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    set_indices = np.repeat(
        np.arange(len(ngrams)), [len(ngram_set) for ngram_set in ngrams]
    )[order]
    is_repeat = np.concatenate([[False], hashes[1:] == hashes[:-1], [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    intersection_sizes = np.zeros((len(left), len(right)), np.int64)
    n_columns = int(columns[-1]) + 1 if len(columns) else 0
    for start in range(0, n_columns, COLUMN_BATCH_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(ngrams), min(COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection_sizes += (incidence[left] @ incidence[right].T).astype(np.int64)
    return intersection_sizes


def _find_component_roots(
    set_ids: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the index of the smallest set ID in each set's connected component, given edges ``src`` to ``dst``."""
    order = np.argsort(set_ids)
    rank = np.argsort(order)
    src = rank[src]
    dst = rank[dst]
    roots = np.arange(len(set_ids))
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        for _ in range(math.ceil(math.log2(len(set_ids)))):
            roots = roots[roots]
    return order[roots[rank]]
