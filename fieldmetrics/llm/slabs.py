"""Serialization and distributed summation of matrices as compressed row blocks (slabs)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLAB_HEIGHT = 128
SCHEMA = "first bigint, height bigint, width bigint, cells binary"


def pack(offset: int, slab: np.ndarray) -> pa.RecordBatch:
    """Serialize a slab starting at row ``offset`` of its matrix into one compressed record."""
    data = pa.compress(
        slab.astype(np.float32, copy=False).tobytes(), "zstd", asbytes=True
    )
    return pa.record_batch(
        {
            "first": [offset],
            "height": [len(slab)],
            "width": [slab.shape[1]],
            "cells": [data],
        }
    )


def cut(matrix: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a matrix into slabs and serialize each one."""
    return (
        pack(offset, matrix[offset : offset + SLAB_HEIGHT])
        for offset in range(0, len(matrix), SLAB_HEIGHT)
    )


def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """Deserialize slabs one at a time, yielding the row offset and values of each."""
    for batch in batches:
        for record in zip(*batch.columns):
            offset, height, width, data = (value.as_py() for value in record)
            decompressed = pa.decompress(
                data, height * width * np.float32().nbytes, "zstd", asbytes=True
            )
            yield offset, np.frombuffer(decompressed, dtype=np.float32).reshape(
                height, width
            )


def sum_slabs(slabs_df: DataFrame) -> DataFrame:
    """Sum slabs by row offset, returning one slab per offset. Each task keeps only its running totals in memory."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for offset, slab in unpack(batches):
            totals[offset] = totals.get(offset, 0) + slab
        return (pack(*total) for total in totals.items())

    return slabs_df.repartition("first").mapInArrow(sum_partition, SCHEMA)


def collect_sum(slabs_df: DataFrame) -> np.ndarray:
    """Sum tall-and-skinny matrices on the cluster and collect only the result to the driver."""
    totals = dict(unpack(sum_slabs(slabs_df).toArrow().to_batches()))
    return np.vstack([totals[offset] for offset in sorted(totals)])
