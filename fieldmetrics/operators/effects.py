"""A two-way fixed effects model that adjusts each unit's level for the seasons in which it was observed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldmetrics.operators.joins import join_lookup
from fieldmetrics.session import materialise, measure_size_bytes

MAX_PASSES = 500


def fit_unit_effects(
    cells: DataFrame,
    unit: Sequence[str],
    season: Sequence[str],
    tolerance: float = 1e-3,
) -> DataFrame:
    """Fit ``value = mean + unit effect + season effect`` with a ridge penalty of 1 on every effect.

    ``cells`` holds the count ``n`` and the ``total`` of the values for each unit and season. Returns each unit's
    ``n``, ``total`` and ``adjusted`` level (the mean plus its effect), accurate to within ``tolerance``.

    Given the season effects, the unit effects have a closed form. The season effects are solved by conjugate gradients
    with the vectors stored as DataFrames, so units and seasons can both have high cardinality: only inner products are
    collected to the driver. The cells are partitioned by unit once, so each iteration transfers only the season
    vectors, unless they are too large to broadcast.
    """
    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_unit = (
        materialise(cells)
        .repartition(num_partitions, *unit)
        .sortWithinPartitions(*unit)
        .persist()
    )
    try:
        return materialise(_fit(by_unit, unit, season, tolerance))
    finally:
        by_unit.unpersist()


def _fit(
    cells: DataFrame, unit: Sequence[str], season: Sequence[str], tolerance: float
) -> DataFrame:
    mean = cells.selectExpr("double(try_divide(sum(total), sum(n)))").first()[0]
    if mean is None:
        return cells.select(*unit, "n", "total", col("total").alias("adjusted"))
    n = col("n")
    load = col("load")
    unit_window = Window.partitionBy(*unit)
    centred_total = col("total") - n * mean

    def remove_unit_effects(df: DataFrame) -> DataFrame:
        """Subtract the part of each cell's ``load`` that is explained by its unit effect."""
        return df.withColumn(
            "load",
            load - n * F.sum(load).over(unit_window) / (F.sum(n).over(unit_window) + 1),
        )

    by_season = remove_unit_effects(cells.withColumn("load", centred_total)).groupBy(
        *season
    )
    initial_state = materialise(
        by_season.agg(
            (F.sum(n) + 1).alias("scale"), F.sum(load).alias("residual")
        ).selectExpr("*", "residual / scale AS direction", "0D AS effect")
    )
    size_bytes = 2 * measure_size_bytes(initial_state)

    def with_matvec(state: DataFrame) -> DataFrame:
        joined = join_lookup(
            cells,
            state.select(*season, "direction"),
            season,
            unit,
            lookup_bytes=size_bytes,
        )
        weighted = joined.withColumn("load", n * col("direction"))
        combined = (
            remove_unit_effects(weighted)
            .select(*season, "load")
            .unionByName(state, allowMissingColumns=True)
        )
        state_aggs = (
            F.max(name).alias(name) for name in state.columns if name not in season
        )
        return combined.groupBy(*season).agg(
            *state_aggs, (F.max("direction") + F.sum(load)).alias("product")
        )

    season_effects = _conjugate_gradients(initial_state, with_matvec, tolerance).select(
        *season, "effect"
    )
    adjusted = F.sum(centred_total - n * col("effect")) / (F.sum(n) + 1) + mean
    by_unit = join_lookup(
        cells, season_effects, season, unit, lookup_bytes=size_bytes
    ).groupBy(*unit)
    return by_unit.agg(
        F.sum(n).alias("n"), F.sum("total").alias("total"), adjusted.alias("adjusted")
    )


def _conjugate_gradients(
    state: DataFrame, with_matvec: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Run preconditioned conjugate gradients until every residual is within ``tolerance``.

    The matrix is the identity plus a graph Laplacian, so the largest residual bounds the error. The next residual's
    squared norm is expanded in terms of the current vectors, so each iteration needs only one aggregation.
    """
    for _ in range(MAX_PASSES):
        state = materialise(with_matvec(state))
        max_residual, residual_norm_sq, curvature, cross_term, product_norm_sq = (
            state.selectExpr(
                "max(abs(residual))",
                "sum(residual * residual / scale)",
                "sum(direction * product)",
                "sum(residual * product / scale)",
                "sum(product * product / scale)",
            ).first()
        )
        if max_residual <= tolerance:
            return state
        alpha = residual_norm_sq / curvature
        beta = max(
            1 + alpha * (alpha * product_norm_sq - 2 * cross_term) / residual_norm_sq,
            0.0,
        )
        residual = col("residual") - alpha * col("product")
        updates = {
            "effect": col("effect") + alpha * col("direction"),
            "residual": residual,
            "direction": residual / col("scale") + beta * col("direction"),
        }
        state = state.withColumns(updates).drop("product")
    raise ArithmeticError(f"The season effects did not settle in {MAX_PASSES} passes.")
