"""Deterministic sampling and fold assignment for training and testing models, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, shiftrightunsigned, xxhash64


def in_fold(id_column: str, fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the id, cast to string, equals ``fold`` modulo ``n_folds``."""
    return crc32(col(id_column).cast("string")) % n_folds == fold


def uniform_hash(column: str, seed: int) -> Column:
    """Return a uniform hash in [0, 1) that depends only on the column's value and the seed."""
    return shiftrightunsigned(xxhash64(lit(seed), column), 11) / float(1 << 53)


def bounded_sample(
    df: DataFrame, column: str, sample_size: int, total_rows: int, seed: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hash of ``column``, out of ``total_rows`` input rows.

    Rows with a negligible chance of being selected are filtered out before the sort.
    """
    hash_value = uniform_hash(column, seed)
    return (
        df.filter(hash_value < (2 * sample_size + 100) / max(total_rows, 1))
        .orderBy(hash_value)
        .limit(sample_size)
    )
