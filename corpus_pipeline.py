"""Build a training mix from raw documents: filter toxicity and language, deduplicate, decontaminate, then mix sources.

Each stage takes the session, the previous stage's output, and the source directory, which also contains the
``labels`` and ``benchmark`` tables. Every stage handles nulls, empty and long texts, duplicate rows and empty input
as documented by its operator. The filters pass all input columns through unchanged, regardless of their names.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from fieldmetrics.llm import decontamination, language, mixing, queries, simhash
from fieldmetrics.session import build_session, materialise_table


def _wrap_documents(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns and nest the full row in ``document`` so operator output cannot overwrite it."""
    return docs.select(*required_columns, struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity of 0.5 or more, using a lexicon trained on their labels. Null texts are kept."""
    scored_df = queries.train_and_score_toxicity(
        _wrap_documents(docs, "doc_id", "text"),
        queries.read_table(spark, sf_dir, "labels"),
    )
    return scored_df.filter(col("toxicity") < 0.5).select("document.*")


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in the corpus's ``lang`` column."""
    return language.drop_unknown_languages(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the document with the smallest ID in each cluster of near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet each source's target.

    The ``repetition`` column indexes the copies of each document and overwrites any existing column of that name.
    """
    return queries.plan_production_mixture(mixing.count_document_words(docs)).sample(
        docs
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output in the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_table(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Build the training mix from a source folder and write it to a new Parquet folder."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "source",
        help="a folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="where to write the mix; it must not exist yet")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
