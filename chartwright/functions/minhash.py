"""MinHash locality-sensitive hashing (LSH) for sets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def minhash_buckets(shingles: Column | str, num_bands: int, band_size: int) -> Column:
    """Return one LSH bucket per band for a non-empty array.

    Two arrays with Jaccard similarity ``s`` collide in a given band with probability ``s ** band_size``, so equal
    arrays collide in every band. The hash functions are fixed, so buckets are deterministic across runs.
    Spark evaluates array lambdas one element at a time, so the hundreds of MinHash values are computed in NumPy.
    """
    seeds = np.random.PCG64(0).random_raw((num_bands, band_size))

    @F.arrow_udf("array<bigint>")
    def compute_buckets(hashes: pa.Array) -> pa.Array:
        values = hashes.flatten().to_numpy().view(np.uint64)
        offsets = hashes.offsets.to_numpy()
        starts = offsets[:-1] - offsets[0]
        buckets = np.zeros((num_bands, len(hashes)), np.uint64)
        for band_buckets, multipliers in zip(buckets, seeds | np.uint64(1)):
            # An odd multiplier permutes the 64-bit hashes.
            for multiplier in multipliers:
                band_buckets += np.minimum.reduceat(values * multiplier, starts)
        bucket_offsets = np.arange(0, buckets.size + 1, num_bands, dtype=np.int32)
        return pa.ListArray.from_arrays(
            bucket_offsets, buckets.T.ravel().view(np.int64)
        )

    return compute_buckets(F.transform(shingles, lambda shingle: F.xxhash64(shingle)))
