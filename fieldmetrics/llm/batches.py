"""Helpers for processing text in Arrow batches, plus array utilities shared by several operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

PIECE_BYTES = 1 << 20
_WHITE_SPACE = re.compile(rb"\s")
# Thai, Lao, Tibetan, Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_CHAR = re.compile(
    r"([\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff])"
)


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty. Binary reaches Python intact even if not valid UTF-8."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def map_texts(func: Callable[[bytes], object], return_type: str, column: str) -> Column:
    """Apply ``func`` to the bytes of each text in ``column`` as an Arrow UDF with the DDL type ``return_type``."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array([func(text.as_py()) for text in texts], arrow_type)

    return map_batch(to_utf8_bytes(column))


def pieces(text: bytes) -> Iterator[bytes]:
    """Split text at whitespace into chunks of about 1 MB to keep intermediate arrays small."""
    start = 0
    while match := _WHITE_SPACE.search(text, start + PIECE_BYTES):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def segment_unspaced_scripts(text: str) -> str:
    """Add spaces around each character from a script without word separators, so it is tokenized as a word."""
    return " ".join(_UNSPACED_SCRIPT_CHAR.split(text))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand (start, length) ranges into one concatenated array of indices."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)
