"""Builders for small test DataFrames and synthetic text."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row plan size count rank score token host path block fingerprint component_id copies target toxic toxicity "
    "lang_score labels kind start _salt _summary_source"
).split()


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame of at most two partitions, with extra columns whose names collide with operator columns."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    extra_columns = {
        name: lit("extra") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(arrow_table).coalesce(2).withColumns(extra_columns)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential ids starting at 0."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


class TextGenerator:
    """Generates synthetic words from an alphabet, with Zipf-like frequencies that mimic natural language."""

    def __init__(self, seed: int, alphabet: str = "aeioubdgkmnprst") -> None:
        self.random = random.Random(seed)
        self.vocabulary = [
            "".join(self.random.choices(alphabet, k=self.random.randint(2, 8)))
            for _ in range(3_000)
        ]
        self.weights = [1 / rank for rank in range(3, len(self.vocabulary) + 3)]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, self.weights, k=count)

    def text(self, count: int) -> str:
        return " ".join(self.words(count))
