"""Incremental merges into stored tables, with cost that scales with the changes rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from fieldmetrics.operators.frames import widen_decimals
from fieldmetrics.sources.store import Snapshot, Store, Transaction


def upsert(
    txn: Transaction,
    table: str,
    updates: DataFrame,
    keys: Sequence[str],
    partition_column: str,
) -> None:
    """Insert new keys, replace rows with matching keys and keep the rest. Only affected partitions are rewritten.

    ``updates`` must have one row per key. It is read several times, so it should be materialised. Partitions are
    calendar periods, so the list of affected partitions is small enough to collect.
    """
    affected_partitions = updates.agg(collect_set(partition_column)).first()[0]
    existing = txn.read(table).filter(col(partition_column).isin(affected_partitions))
    merged = (
        existing.join(updates, list(keys), "left_anti")
        .unionByName(updates)
        .select(*updates.columns)
    )
    txn.replace_partitions(
        table, merged.hint("rebalance", partition_column), [partition_column]
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table for frequent small updates to arbitrary keys.

    Updates are appended without merging. On read, ``fold`` merges the rows of each key and ``finish`` post-processes
    the result. Each append adds a directory, until :meth:`compact` replaces them all with the merged rows.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    @classmethod
    def of_sums(
        cls, name: str, keys: Sequence[str], finish: Callable[[DataFrame], DataFrame]
    ) -> MergeOnReadTable:
        """Create a table that merges rows by summing every column other than ``keys``."""

        def sum_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*keys).agg(
                *(
                    F.sum(column).alias(column)
                    for column in df.columns
                    if column not in keys
                )
            )

        return cls(name, sum_by_key, finish)

    def add(self, txn: Transaction, df: DataFrame) -> None:
        """Append ``df`` to be merged on read, creating the table if it does not exist."""
        txn.append(self.name, widen_decimals(df))

    def compact(self, store: Store) -> int:
        """Overwrite the table with its merged rows and return the reduction in directory count."""
        with store.transaction() as txn:
            num_dirs_before = len(txn.folders(self.name))
            if num_dirs_before > 1:
                txn.replace(self.name, self.fold(txn.read(self.name)))
        return num_dirs_before - len(txn.folders(self.name))

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read the table from ``snapshot``, merged to one row per key."""
        return self.finish(self.fold(snapshot.read(self.name)))
