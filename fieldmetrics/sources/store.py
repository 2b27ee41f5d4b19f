"""A directory of Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory, ``<table>/write_id=<id>/``. A small versioned manifest under ``_commits/``
then lists the directories that make up each table, and readers use the latest manifest. A job that fails midway
therefore leaves the previous state intact, and retrying it cannot duplicate rows. Nothing is ever overwritten or
deleted; :meth:`Snapshot.unused_folders` lists what a retention job may remove. A store supports only one writer at
a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from fieldmetrics.sources.files import Folder

log = logging.getLogger(__name__)

WRITE_ID = "write_id"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed to the store first. Nothing was committed, so the job is safe to retry."""


@dataclass
class TableManifest:
    """Metadata for one table in a commit. ``folders`` are relative to the table's directory."""

    schema: dict
    partition_by: list[str]
    folders: list[str]


class Store:
    """Versioned tables under one root path, on any file system that Spark supports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        self.root = self.folder.path

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest by default. Later commits do not affect it."""
        return Snapshot(
            self,
            (
                json.loads(self.folder.read(_commit_path(version)))
                if version
                else self._newest_commit()
            ),
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table. Use :meth:`snapshot` for consistent reads across tables."""
        return self.snapshot().read(name)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Stage writes and commit them atomically if the block exits without an error."""
        txn = Transaction(self, self._newest_commit())
        yield txn
        if txn.is_changed():
            self.commit(txn)

    def commit(self, txn: Transaction) -> None:
        """Publish a transaction's manifest as the next version after its base snapshot."""
        version = txn.version + 1
        if self.folder.exists(_commit_path(version)):
            raise ConcurrentWriteError(
                f"Another job committed to {self.root} first; a store takes one at a time."
            )
        temp_path = f"_commits/{uuid.uuid4().hex}.draft"
        self.folder.write(
            temp_path, json.dumps(txn.contents() | {"version": version}).encode()
        )
        self.folder.rename(temp_path, _commit_path(version))
        log.info("Published commit %d of %s", version, self.root)

    def _newest_commit(self) -> dict:
        """Load the latest commit. Versions are contiguous, so a binary search finds it even in a long history."""

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        if upper_bound == 1:
            return {"version": 0, "tables": {}, "progress": {}}
        latest_version = (
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)
            - 1
        )
        return json.loads(self.folder.read(_commit_path(latest_version)))


class Snapshot:
    """The tables as of one commit, and the ``progress`` counters that jobs committed with them."""

    def __init__(self, store: Store, commit: dict) -> None:
        self.store = store
        self.version: int = commit["version"]
        self.tables = {
            name: TableManifest(
                entry["schema"], entry["partition_by"], entry["folders"]
            )
            for name, entry in commit["tables"].items()
        }
        self.progress: dict[str, Any] = dict(commit["progress"])
        self._commit = commit

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories, for tools that read the files directly."""
        if name not in self:
            raise LookupError(f"{self.store.root} holds no table {name!r}.")
        return [
            f"{self.store.root}/{name}/{folder}" for folder in self.tables[name].folders
        ]

    def folders_by(self, name: str, *columns: str) -> dict[tuple[str, ...], list[str]]:
        """Group a table's directories by the given partition columns, using the raw values from their paths."""
        grouped: dict[tuple[str, ...], list[str]] = {}
        for path, folder in zip(self.folders(name), self.tables[name].folders):
            partition_values = dict(
                segment.split("=", 1) for segment in folder.split("/")
            )
            grouped.setdefault(
                tuple(partition_values[column] for column in columns), []
            ).append(path)
        return grouped

    def read(self, name: str, paths: Sequence[str] | None = None) -> DataFrame:
        """Read a table with its stored schema, optionally restricted to the directories in ``paths``."""
        folders = self.folders(name) if paths is None else list(paths)
        spark, table = self.store.spark, self.tables[name]
        schema = StructType.fromJson(table.schema)
        if not folders:
            return spark.range(0).select(
                *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
            )
        columns = schema.fieldNames()
        reader = spark.read.option("basePath", f"{self.store.root}/{name}")
        return (
            reader.schema(schema.add(WRITE_ID, "string"))
            .parquet(*folders)
            .select(*columns)
        )

    def last_write(self, name: str) -> int:
        """Return the commit version that wrote a table's newest files, or 0 if it has none."""
        folders = self.tables[name].folders if name in self else []
        return max(
            (
                int(folder.removeprefix(f"{WRITE_ID}=").partition("-")[0])
                for folder in folders
            ),
            default=0,
        )

    def unused_folders(self) -> list[str]:
        """List directories that were replaced, dropped or never committed. Call only while no job is writing."""
        existing = set()
        for name in {
            path.partition("/")[0] for path in self.store.folder.glob(f"*/{WRITE_ID}=*")
        }:
            partition_columns = (
                WRITE_ID,
                *(self.tables[name].partition_by if name in self else ()),
            )
            existing.update(
                self.store.folder.glob(
                    "/".join([name, *(f"{column}=*" for column in partition_columns)])
                )
            )
        referenced = {
            f"{name}/{folder}"
            for name, table in self.tables.items()
            for folder in table.folders
        }
        return [
            f"{self.store.root}/{folder}" for folder in sorted(existing - referenced)
        ]


class Transaction(Snapshot):
    """A mutable snapshot that reads its own writes. Other readers cannot see them until the commit."""

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> None:
        """Overwrite the table with ``df``. ``options`` are passed to the Parquet writer."""
        folders = self._write(name, df, partition_by, options)
        self.tables[name] = TableManifest(
            df.schema.jsonValue(), list(partition_by), folders
        )

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options: str
    ) -> None:
        """Append ``df``, creating the table if it does not exist."""
        if name not in self:
            self.replace(name, df, partition_by, **options)
            return
        table = self.tables[name]
        stored_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(table.schema)
        }
        if dict(df.dtypes) != stored_types or list(partition_by) != table.partition_by:
            raise ValueError(
                f"{name} is stored as {stored_types} by {table.partition_by}, not as {dict(df.dtypes)}."
            )
        table.folders = table.folders + self._write(
            name, df.select(*stored_types), partition_by, options
        )

    def replace_partitions(
        self, name: str, df: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite only the partitions present in ``df``, creating the table if it does not exist."""
        before = self.folders_by(name, *partition_by) if name in self else {}
        self.append(name, df, partition_by)
        after = self.folders_by(name, *partition_by)
        self.forget(
            name,
            [
                path
                for partition, paths in before.items()
                if after[partition] != paths
                for path in paths
            ],
        )

    def forget(self, name: str, folders: Sequence[str]) -> None:
        """Remove directories from a table's manifest without deleting their files."""
        table, removed = self.tables[name], set(folders)
        table.folders = [
            folder
            for folder, path in zip(table.folders, self.folders(name))
            if path not in removed
        ]

    def drop(self, name: str) -> None:
        """Drop a table if it exists, without deleting its files."""
        self.tables.pop(name, None)

    def contents(self) -> dict:
        """Return the table manifests and progress counters in commit file format."""
        return {
            "tables": {name: asdict(table) for name, table in self.tables.items()},
            "progress": self.progress,
        }

    def is_changed(self) -> bool:
        """Return whether there are any changes to commit."""
        return self.contents() | {"version": self.version} != self._commit

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        options: dict[str, str],
    ) -> list[str]:
        folder = f"{name}/{WRITE_ID}={self.version + 1}-{uuid.uuid4().hex[:12]}"
        df.write.options(**options).partitionBy(*partition_by).parquet(
            f"{self.store.root}/{folder}"
        )
        written_paths = self.store.folder.glob(
            "/".join([folder, *(f"{column}=*" for column in partition_by)])
        )
        return [path.removeprefix(f"{name}/") for path in written_paths]


def _commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"
