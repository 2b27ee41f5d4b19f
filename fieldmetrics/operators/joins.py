"""Joins that handle skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

from fieldmetrics import session
from fieldmetrics.operators.frames import join_null_safe, unique_column_name


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted shuffle join, distributing each key's rows across all partitions by a hash of ``salt_columns``.

    Lookup rows are replicated only for the salt values that occur with their key, so rare keys cost no more than in a
    plain join. The join is null-safe. ``df`` is scanned twice, once just for its salted keys.
    """
    salt = unique_column_name(df, "_salt")
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn(salt, pmod(xxhash64(*salt_columns), lit(num_partitions)))
    replicated_lookup = join_null_safe(
        salted.select(*keys, salt).distinct(), lookup, keys
    )
    return join_null_safe(salted, replicated_lookup, [*keys, salt], how).drop(salt)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a lookup table with few rows per key, using a broadcast join if it is small and :func:`join_salted` if not.

    ``lookup_bytes`` is an upper bound on the table's size. If omitted, the table is materialised and measured.
    """
    if lookup_bytes is None:
        lookup = session.materialise(lookup)
        lookup_bytes = session.measure_size_bytes(lookup)
    if lookup_bytes <= session.MAX_BROADCAST_BYTES:
        return join_null_safe(df, broadcast(lookup), keys, how)
    return join_salted(df, lookup, keys, salt_columns, how)
