"""Deterministic sampling based on a hash of each row's unique id, independent of row order and partitioning."""

from __future__ import annotations

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, shiftright, xxhash64

from fieldmetrics.operators.windows import top_n_per_group

SEED = 42

# The hash is narrowed down twelve bits at a time, so each pass returns at most 4,096 counts.
HASH_SHIFTS = (52, 40, 28, 16, 4, 0)


def _seeded_hash(id_column: str, seed: int) -> Column:
    """Hash the id to a pseudo-random bigint. Distinct bigint ids never collide."""
    return xxhash64(lit(seed), id_column)


def holdout_split(
    df: DataFrame, id_column: str, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``is_test``, true for exactly ``ceil(n * test_fraction)`` rows, without sorting or shuffling them."""
    row_hash = _seeded_hash(id_column, seed)
    threshold = _exact_quantile(
        df.select(row_hash.alias("draw")), Fraction(str(test_fraction))
    )
    return df.withColumn(
        "is_test", lit(False) if threshold is None else row_hash <= threshold
    )


def _exact_quantile(hashes_df: DataFrame, quantile: Fraction) -> int | None:
    """Find the ``ceil(n * quantile)``-th smallest hash by histogram refinement, or ``None`` if that rank is 0."""
    if not 0 <= quantile <= 1:
        raise ValueError("The test share must lie between 0 and 1.")
    rank = None
    for shift in HASH_SHIFTS:
        bucket = shiftright("draw", shift)
        histogram = sorted(
            hashes_df.groupBy(bucket).agg(count("*"), F.max("draw")).collect()
        )
        cumulative_counts = [
            0,
            *accumulate(bucket_size for _, bucket_size, _ in histogram),
        ]
        rank = math.ceil(quantile * cumulative_counts[-1]) if rank is None else rank
        if rank == 0:
            return None
        index = bisect_left(cumulative_counts, rank) - 1
        bucket_id, bucket_size, max_hash = histogram[index]
        rank -= cumulative_counts[index]
        if rank == bucket_size:
            break
        hashes_df = hashes_df.filter(bucket == bucket_id)
    return max_hash


def sample_per_group(
    df: DataFrame, key: str, id_column: str, size: int, seed: int = SEED
) -> DataFrame:
    """Uniformly sample up to ``size`` rows per ``key``, adding ``sample_no`` and the group size as ``group_rows``."""
    sample_df = top_n_per_group(
        df, [key], [_seeded_hash(id_column, seed)], size, "sample_no"
    )
    return sample_df.join(df.groupBy(key).agg(count("*").alias("group_rows")), key)
