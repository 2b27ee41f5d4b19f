"""Least-squares regression on a few numeric features and one categorical feature.

The category is never one-hot encoded for fitting. Slopes come from the moments within each level of the category,
and each level's effect from its means (the Frisch-Waugh-Lovell theorem). One aggregation therefore handles any number
of rows and levels, and only matrices sized by the feature count are collected to the driver.

A fitted model is a DataFrame with one row per ``feature``: the ``level`` that it indicates, if any, its ``mean``
and ``std``, its ``weight`` in original units and its standardized ``coefficient``. The intercept and the baseline
level, which is the first in code-point order, have no coefficient.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
    zip_with,
)

from fieldmetrics.functions.matrices import (
    dot,
    matrix_sum,
    moments,
    outer,
    pooled_moments,
    row_reduce,
    array_literal,
)
from fieldmetrics.functions.statistics import (
    moment_error_sql,
    stable_mean_sql,
    is_non_constant_sql,
)
from fieldmetrics.operators.joins import join_lookup
from fieldmetrics.session import materialise
from fieldmetrics.sources.tables import literal_table

INTERCEPT = "intercept"

# Approximate number of terms per join block when expanding rows into the dense feature matrix.
TERMS_PER_BLOCK = 1_000


@dataclass(frozen=True)
class ModelSpec:
    """The input columns of a model. Every row must have a finite value in each."""

    label: str
    features: tuple[str, ...]
    category: str

    @property
    def numeric(self) -> list[str]:
        """The features followed by the label, matching the column order of the moments."""
        return [*self.features, self.label]


@dataclass(frozen=True)
class _ScalingStats:
    """Row and level counts, the baseline level, and each numeric column's mean and population standard deviation."""

    n: int
    levels: int
    baseline: str | None
    means: list[float]
    stds: list[float]

    @staticmethod
    def parts(spec: ModelSpec) -> list[Column]:
        """Return the per-level aggregates that :meth:`of` pools into global scaling statistics."""
        means = ", ".join(f"double({stable_mean_sql(name)})" for name in spec.numeric)
        variances = ", ".join(
            f"if({is_non_constant_sql(name)}, var_pop({name}), 0)"
            for name in spec.numeric
        )
        return [
            count("*").alias("n"),
            expr(f"array({means}) AS means"),
            expr(f"array({variances}) AS variances"),
        ]

    @classmethod
    def of(cls, levels_df: DataFrame, spec: ModelSpec) -> _ScalingStats:
        """Pool levels as offsets from the baseline, so a constant column keeps its exact mean and zero variance."""
        indices = range(len(spec.numeric))
        baseline_row = levels_df.orderBy("level").select("level", "means").first()
        if baseline_row is None:
            return cls(0, 0, None, [0.0 for _ in indices], [0.0 for _ in indices])
        offsets = [col("means")[j] - baseline_row.means[j] for j in indices]
        n, level_count, offset_sums, sums_of_squares = levels_df.agg(
            F.sum("n"),
            count("*"),
            array(*(F.sum(col("n") * offset) for offset in offsets)),
            array(
                *(
                    F.sum(col("n") * (col("variances")[j] + offsets[j] * offsets[j]))
                    for j in indices
                )
            ),
        ).first()
        means = [baseline_row.means[j] + offset_sums[j] / n for j in indices]
        stds = [
            math.sqrt(max(sums_of_squares[j] / n - (offset_sums[j] / n) ** 2, 0))
            for j in indices
        ]
        return cls(n, level_count, baseline_row.level, means, stds)

    def indicators(self, levels_df: DataFrame) -> DataFrame:
        """Add the ``mean`` and ``std`` of each level's indicator, and an ``is_baseline`` flag."""
        share = col("n") / max(self.n, 1)
        is_baseline = col("level") == lit(self.baseline)
        return levels_df.withColumns(
            {
                "mean": share,
                "std": sqrt(share * (1 - share)),
                "is_baseline": is_baseline,
            }
        )


def standardize_features(df: DataFrame, spec: ModelSpec, id_column: str) -> DataFrame:
    """Return the dense feature matrix in long format: ``feature``, ``raw_value`` and ``z_value`` for every row.

    Every level except the baseline gets an indicator. A constant feature has a z-score of 0. The terms stay in a
    DataFrame, so the category can have any cardinality.
    """
    levels_df = materialise(
        df.groupBy(col(spec.category).alias("level")).agg(*_ScalingStats.parts(spec))
    )
    scaling = _ScalingStats.of(levels_df, spec)
    k = len(spec.features)
    numeric_df = literal_table(
        df.sparkSession,
        feature=spec.features,
        position=range(k),
        mean=scaling.means[:k],
        std=scaling.stds[:k],
    )
    indicators_df = scaling.indicators(levels_df).filter("NOT is_baseline")
    indicators_df = indicators_df.selectExpr(
        f"concat('{spec.category}_', level) AS feature", "level", "mean", "std"
    )
    num_blocks = lit(scaling.levels // TERMS_PER_BLOCK + 1)
    terms_df = numeric_df.unionByName(indicators_df, allowMissingColumns=True)
    terms_df = terms_df.withColumn("block", pmod(F.hash("feature"), num_blocks))
    replicated_df = df.select(
        id_column,
        spec.category,
        *spec.features,
        explode(sequence(lit(0), num_blocks - 1)).alias("block"),
    )
    raw_value = f"nvl(get(array({', '.join(spec.features)}), int(position)), double({spec.category} = level))"
    return (
        join_lookup(replicated_df, terms_df, ["block"], [id_column])
        .selectExpr("*", f"{raw_value} AS raw_value")
        .selectExpr(
            id_column,
            "feature",
            "raw_value",
            "if(std > 0, (raw_value - mean) / std, 0) AS z_value",
        )
    )


def fit(df: DataFrame, spec: ModelSpec, is_training: Column | None = None) -> DataFrame:
    """Fit ordinary least squares on the training rows, with features scaled over all of ``df``.

    If the solution is not unique, the minimum-norm coefficients are used. Without training rows the model is empty.
    """
    levels_df = materialise(_level_moments(df, spec, is_training))
    scaling = _ScalingStats.of(levels_df, spec)
    k = len(spec.features)
    centroid = zip_with(
        "training.means",
        array_literal(scaling.means),
        lambda mean, global_mean: mean - global_mean,
    )
    levels_df = scaling.indicators(levels_df).withColumn("centre", centroid)
    solution = _solve(levels_df, scaling)
    slopes, reference = solution or (np.zeros(k), np.zeros(k + 1))

    # The dot product of these weights with (features, label) is the residual after applying the slopes.
    residual_weights = np.append(-slopes, 1.0)
    effect = dot(col("centre"), array_literal(residual_weights)) - float(
        reference @ residual_weights
    )
    indicators_df = levels_df.withColumns(
        {
            "feature": concat(lit(f"{spec.category}_"), "level"),
            "weight": when(
                expr("training.n > 0 AND NOT is_baseline"), effect
            ).otherwise(0.0),
        }
    )
    if solution is None:
        terms_df = indicators_df.limit(0)
    else:
        numeric_df = literal_table(
            df.sparkSession,
            feature=[*spec.features, INTERCEPT],
            mean=[*scaling.means[:k], None],
            std=[*scaling.stds[:k], None],
            weight=[*slopes, (reference + scaling.means) @ residual_weights],
        )
        terms_df = indicators_df.unionByName(numeric_df, allowMissingColumns=True)
    coefficient = "if(is_baseline, NULL, weight * std) AS coefficient"
    return terms_df.selectExpr("feature", "level", "mean", "std", "weight", coefficient)


def _level_moments(
    df: DataFrame, spec: ModelSpec, is_training: Column | None
) -> DataFrame:
    """Compute each level's scaling aggregates and ``training`` moments in a single pass."""
    training_filter = lit(True) if is_training is None else is_training
    training_columns = {
        f"training_{name}": when(training_filter, col(name)) for name in spec.numeric
    }
    by_level = df.withColumns(training_columns).groupBy(
        col(spec.category).alias("level")
    )
    return by_level.agg(
        *_ScalingStats.parts(spec), moments(list(training_columns)).alias("training")
    )


def _solve(
    levels_df: DataFrame, scaling: _ScalingStats
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return the slopes and the reference point for level effects, or ``None`` if there are no training rows.

    The reference is the baseline's centroid. If the baseline has no training rows the intercept is unconstrained, so
    the weighted centroid of the other levels is used, which minimises the effects.
    """
    k = len(scaling.means) - 1
    totals = (
        levels_df.filter("training.n > 0")
        .withColumn("between", outer(array_append("centre", 1.0), expr("std * std")))
        .agg(
            count("*").alias("levels"),
            expr("max(if(is_baseline, centre, NULL)) AS baseline"),
            matrix_sum("training.scatter", k + 1).alias("within"),
            matrix_sum("between", k + 2).alias("between"),
        )
        .withColumn("solved", row_reduce(col("within"), k))
        .first()
    )
    if not totals.levels:
        return None
    reduced = np.array(totals.solved)
    between = np.array(totals.between)
    reference = (
        np.array(totals.baseline)
        if totals.baseline
        else between[-1, :-1] / between[-1, -1]
    )
    slopes = reduced[:k, k]

    # Collinear features leave a null space along which the fit is unchanged. The sum of squared coefficients,
    # including those of the levels, is a quadratic form in the slopes and is minimised along that null space.
    collinear_indices = [
        j for j in range(k) if reduced[j, j] < 0.5 and scaling.stds[j] > 0
    ]
    if collinear_indices:
        null_basis = (np.eye(k) - reduced[:k, :k])[:, collinear_indices]
        translation = np.column_stack([np.eye(k + 1), -reference])
        effect_scatter = translation @ between @ translation.T
        hessian = effect_scatter[:k, :k] + np.diag(np.square(scaling.stds[:k]))
        gradient = hessian @ slopes - effect_scatter[:k, k]
        slopes = slopes - null_basis @ np.linalg.solve(
            null_basis.T @ hessian @ null_basis, null_basis.T @ gradient
        )
    return slopes, reference


def predict(df: DataFrame, spec: ModelSpec, model: DataFrame) -> DataFrame:
    """Add a ``predicted`` column, which is null for levels that are not in the model."""
    weights = dict(model.filter("level IS NULL").select("feature", "weight").collect())
    effects_df = model.filter("level IS NOT NULL").selectExpr(
        f"level AS {spec.category}", "weight AS _effect"
    )
    predicted = col("_effect") + weights.get(INTERCEPT, 0.0)
    for name in spec.features:
        predicted += col(name) * weights.get(name, 0.0)
    joined_df = join_lookup(df, effects_df, [spec.category], spec.features, "left")
    return joined_df.withColumn("predicted", predicted).drop("_effect")


def get_top_features(model: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` features by absolute coefficient with their ``rank_position``, breaking ties by name."""
    terms_df = model.dropna(subset="coefficient").selectExpr(
        "struct(-abs(coefficient), feature, coefficient) AS term"
    )
    top_terms_df = (
        terms_df.orderBy("term")
        .limit(n)
        .agg(sort_array(collect_list("term")).alias("terms"))
    )
    ranked_df = top_terms_df.select(posexplode("terms").alias("index", "term"))
    return ranked_df.selectExpr(
        "index + 1 AS rank_position", "term.feature", "term.coefficient"
    )


def regression_metrics(actual: str, predicted: str) -> list[Column]:
    """Return ``r2``, ``mae`` and ``rmse`` aggregates over rows with a prediction. ``r2`` uses those rows' mean."""
    error = col(predicted) - col(actual)
    label = when(isnotnull(predicted), col(actual))
    mse = avg(error * error)
    return [
        when(F.min(label) < F.max(label), 1 - try_divide(mse, var_pop(label))).alias(
            "r2"
        ),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
    ]


def fit_per_group(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Fit one model per group, returning ``n``, ``intercept``, the ``slopes`` array, ``rmse`` and ``r2``.

    All except ``n`` are null if the features are collinear or there are no residual degrees of freedom.
    """
    k = len(features)
    moments_df = (
        df.groupBy(*keys)
        .agg(moments([*features, label]).alias("moments"))
        .select(*keys, "moments.*")
    )
    is_estimable = " AND ".join(
        [f"n > {k + 1}", *(f"solved[{j}][{j}] > 0.5" for j in range(k))]
    )
    solved_df = moments_df.withColumn(
        "solved", row_reduce(col("scatter"), k)
    ).selectExpr(
        "*",
        f"if({is_estimable}, transform(slice(solved, 1, {k}), equation -> equation[{k}]), NULL) AS slopes",
        f"if({is_estimable}, solved[{k}][{k}], NULL) AS residual_ss",
        f"scatter[{k}][{k}] AS total_ss",
    )
    tolerance = " + ".join(
        moment_error_sql("n", f"means[{j}]", f"scatter[{j}][{j}]") for j in range(k + 1)
    )
    residual_ss = expr(f"if(residual_ss < ({tolerance}) * total_ss, 0, residual_ss)")
    return solved_df.select(
        *keys,
        "n",
        (col("means")[k] - dot(col("slopes"), F.slice("means", 1, k))).alias(
            "intercept"
        ),
        "slopes",
        sqrt(residual_ss / col("n")).alias("rmse"),
        (1 - try_divide(residual_ss, "total_ss")).alias("r2"),
    )


def cross_validate(df: DataFrame, spec: ModelSpec, fold_column: str) -> DataFrame:
    """Score each fold with a model fitted on the others. ``fold_column`` must hold a few distinct integers.

    Returns ``n_train``, ``n_test``, ``n_unseen`` (rows whose level is absent from training) and the regression
    metrics. The metrics are null if the predictions are not unique, which happens when a test row violates a linear
    dependence between features that held in the training data.
    """

    def predicted_value_sql(column_index: int) -> str:
        """Build SQL that predicts a numeric column from the features using the training fit."""
        terms = (
            f"({name} - means[{j}]) * solved[{j}][{column_index}]"
            for j, name in enumerate(spec.features)
        )
        return f"(means[{column_index}] + {' + '.join(terms)})"

    breaks_collinearity = " OR ".join(
        f"solved[{j}][{j}] < 0.5 AND abs({name} - {predicted_value_sql(j)}) > 1e-9 * (1 + abs({name}) + abs(means[{j}]))"
        for j, name in enumerate(spec.features)
    )
    predicted = predicted_value_sql(len(spec.features))
    scored_df = join_lookup(
        df,
        _fit_fold_models(df, spec, fold_column),
        [spec.category, fold_column],
        spec.numeric,
    ).selectExpr(
        "*",
        f"if(seen, {predicted}, NULL) AS predicted",
        f"seen AND ({breaks_collinearity}) AS is_open",
    )
    results_df = scored_df.groupBy(fold_column, "n_train").agg(
        count_if("seen").alias("n_test"),
        count_if(~col("seen")).alias("n_unseen"),
        bool_or("is_open").alias("is_open"),
        *regression_metrics(spec.label, "predicted"),
    )
    metrics = (f"if(is_open, NULL, {name}) AS {name}" for name in ("mae", "rmse", "r2"))
    return results_df.selectExpr(fold_column, "n_train", "n_test", "n_unseen", *metrics)


def _fit_fold_models(df: DataFrame, spec: ModelSpec, fold_column: str) -> DataFrame:
    """Return the training ``means``, the ``solved`` normal equations and a ``seen`` flag for each fold and level.

    ``seen`` marks levels that have training rows. All folds' training moments are pooled from a single aggregation.
    """
    k = len(spec.features)
    keys = [spec.category, fold_column]
    moments_df = materialise(
        df.groupBy(*keys).agg(moments(spec.numeric).alias("moments"))
    )
    folds = array_literal(moments_df.agg(collect_set(fold_column)).first()[0], "int")
    training_moments = F.filter(
        "cells", lambda cell: cell[fold_column] != col(fold_column)
    )["moments"]
    training_df = (
        moments_df.groupBy(spec.category)
        .agg(collect_list(struct(fold_column, "moments")).alias("cells"))
        .withColumn(fold_column, explode(folds))
        .select(*keys, pooled_moments(training_moments, k + 1).alias("training"))
    )
    equations_df = (
        training_df.groupBy(fold_column)
        .agg(
            F.sum("training.n").alias("n_train"),
            matrix_sum("training.scatter", k + 1).alias("within"),
        )
        .select(fold_column, "n_train", row_reduce(col("within"), k).alias("solved"))
    )
    return training_df.selectExpr(
        *keys, "training.n > 0 AS seen", "training.means AS means"
    ).join(equations_df, fold_column)
