"""Mix sources to target weights using capped water-filling.

A word budget is allocated across sources by weight. A source that would exceed the epoch limit is capped, and the
excess is redistributed to the others until all fit. Each source is then repeated for as many full epochs as its target
allows, and the remainder is sampled from its documents in seeded hash order. This needs no sort or shuffle of the
text: the plan stores a per-source hash cutoff, and documents at or below it get one extra copy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from fieldmetrics.llm.sampling import uniform_hash
from fieldmetrics.operators.frames import join_null_safe, unique_column_name
from fieldmetrics.operators.joins import join_lookup
from fieldmetrics.session import materialise

# Word counts are aggregated into this many hash buckets per source. Only the bucket containing the cutoff is sorted.
DRAW_BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def count_document_words(documents: DataFrame) -> DataFrame:
    """Return each document's doc_id, source and word count (``size``), materialised to avoid recomputation."""
    return materialise(
        documents.select("doc_id", "source", word_count(col("text")).alias("size"))
    )


@dataclass(frozen=True)
class Mixture:
    """A per-source sampling plan. ``sources`` has columns source, source_size, target, whole_epochs and last_draw."""

    sources: DataFrame
    seed: int

    def with_copies(self, documents: DataFrame) -> DataFrame:
        """Add ``source_size``, ``target`` and the number of ``copies`` to sample, replacing columns of those names."""
        joined, plan_col = self._planned(documents)
        source_stats = {name: col(plan_col)[name] for name in ("source_size", "target")}
        return joined.withColumns(
            {**source_stats, "copies": self._copies(col(plan_col))}
        ).drop(plan_col)

    def sample(self, documents: DataFrame) -> DataFrame:
        """Return one row per sampled copy of each document, preserving its other columns.

        Copies are numbered from 1 in ``repetition``, which replaces any existing column of that name.
        """
        joined, plan_col = self._planned(documents)
        copies = self._copies(col(plan_col))
        return (
            joined.filter(copies > 0)
            .withColumn("repetition", explode(sequence(lit(1), copies)))
            .drop(plan_col)
        )

    def _planned(self, documents: DataFrame) -> tuple[DataFrame, str]:
        plan_col = unique_column_name(documents, "plan")
        plan_lookup = self.sources.select("source", struct("*").alias(plan_col))
        return join_lookup(documents, plan_lookup, ["source"], ["doc_id"]), plan_col

    def _copies(self, plan: Column) -> Column:
        return plan["whole_epochs"] + when(
            uniform_hash("doc_id", self.seed) <= plan["last_draw"], 1
        ).otherwise(0)


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: float,
    seed: int = 42,
) -> Mixture:
    """Plan a mixture of ``budget`` words from ``sizes`` (doc_id, source, size) and ``weights`` (source, weight).

    Each target is capped at ``max_epochs`` times the source size, even if that leaves the budget unmet, and no document
    is sampled more than ceil(``max_epochs``) times. Each source's sampled word count is within half a document of its
    target. Sampling depends only on the ids and the seed, not on partitioning.

    Null is treated as a regular source. A source with no words or no positive, finite weight contributes nothing, and
    multiple weights for a source are summed. Rows with duplicate ids are counted separately and get the same number of
    copies. Other columns are ignored, and empty input produces an empty plan.
    """
    sizes = sizes.select("source", "size", uniform_hash("doc_id", seed).alias("draw"))
    valid = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    totals = sizes.groupBy("source").agg(
        coalesce(F.sum("size"), lit(0)).alias("source_size")
    )
    totals = join_null_safe(
        totals,
        valid.groupBy("source").agg(F.sum("weight").alias("weight")),
        ["source"],
        "left",
    )
    targets = water_fill(materialise(totals.fillna(0, ["weight"])), budget, max_epochs)
    whole_epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = targets.select(
        "source", "source_size", "target", whole_epochs.alias("whole_epochs")
    )
    remainders = targets.selectExpr(
        "source", "target - whole_epochs * source_size AS missing"
    )
    return Mixture(
        join_null_safe(
            targets, _sampling_cutoffs(sizes, remainders), ["source"], "left"
        ),
        seed,
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``. Each iteration caps sources at their limit and redistributes the excess."""
    limit = col("source_size") * float(max_epochs)
    weight = col("weight").cast("double")
    level = 0.0
    while True:
        capped = weight * level >= limit
        capped_size, active_weight = sources.agg(
            F.sum(when(capped, limit)), F.sum(when(~capped, weight))
        ).first()
        next_level = (
            (budget - (capped_size or 0.0)) / active_weight if active_weight else level
        )
        if next_level <= level:
            return sources.withColumn("target", least(limit, weight * level))
        level = next_level


def _sampling_cutoffs(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Return the per-source hash cutoff at which the cumulative word count is closest to ``missing``."""

    def with_words_before(df: DataFrame, order_column: str) -> DataFrame:
        running_total = F.sum("size").over(
            Window.partitionBy("source").orderBy(order_column)
        )
        return df.withColumn("before", running_total - col("size"))

    sizes = sizes.withColumn("range", floor(col("draw") * DRAW_BUCKETS))
    buckets = with_words_before(
        sizes.groupBy("source", "range").agg(F.sum("size").alias("size")), "range"
    )
    boundaries = join_null_safe(buckets, remainders, ["source"]).filter(
        "before < missing AND missing <= before + size"
    )
    boundaries = boundaries.selectExpr("source", "range", "missing - before AS missing")
    boundary_docs = join_lookup(sizes, boundaries, ["source", "range"], ["draw"])
    sizes_by_hash = boundary_docs.groupBy("source", "range", "missing", "draw").agg(
        F.sum("size").alias("size")
    )
    cutoff = when(expr("before + size / 2 < missing"), col("draw")).otherwise(
        col("range") / DRAW_BUCKETS
    )
    return (
        with_words_before(sizes_by_hash, "draw")
        .groupBy("source")
        .agg(F.max(cutoff).alias("last_draw"))
    )
