"""Small-file utilities for any Hadoop-compatible file system. Not used to read or write row data."""

from __future__ import annotations

from contextlib import closing
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """File system operations on paths relative to a base directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = self._hadoop.Path
        base_path = self._hadoop_path(str(path))
        self._files = base_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(base_path).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._at(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._at(pattern)) or ()
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def changed_at(self, name: str) -> datetime:
        """Return the modification time of a file or directory."""
        return datetime.fromtimestamp(
            self._files.getFileStatus(self._at(name)).getModificationTime() / 1000, UTC
        )

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._at(name))) as stream:
            return stream.readAllBytes()

    def write(self, name: str, contents: bytes) -> None:
        """Write a small file, creating parent directories as needed. Fails if the file already exists."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(contents)

    def rename(self, name: str, new_name: str, replace: bool = False) -> None:
        """Rename a file in a single operation. Fails if the destination exists, unless ``replace`` is set."""
        rename_enum = self._hadoop.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        self._files.mkdirs(self._at(new_name).getParent())
        self._context.rename(self._at(name), self._at(new_name), options)

    @cached_property
    def _context(self):
        return self._hadoop.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
