"""PCA whitening: centre embeddings, project them onto their principal axes and scale each axis to unit variance.

The covariance matrix is never formed, because squaring would lose the small variances. Instead, each task reduces its
centred rows batch by batch to the R factor of a QR decomposition, and a tree reduction merges the factors (TSQR). Only
the final factor, whose size depends only on the vector dimension, is collected. Its singular vectors are the axes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import cached_property, partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, forall, size, spark_partition_id
from pyspark.sql.types import IntegralType

from fieldmetrics.llm.bidiagonal import compute_svd
from fieldmetrics.operators.frames import union_all
from fieldmetrics.session import materialise_table

# Axes whose standard deviation is below this fraction of the largest contain only rounding noise and are dropped.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class Centre:
    """The mean of ``count`` vectors, stored as per-dimension ``sums``. Integer sums are exact."""

    count: int
    sums: tuple[Fraction, ...]

    def subtract(self, vectors: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row, in two steps to avoid losing precision when the mean is far from zero."""
        rounded, remainder = self._mean
        return vectors - rounded - remainder

    @cached_property
    def _mean(self) -> tuple[np.ndarray, np.ndarray]:
        exact_means = [total / self.count for total in self.sums]
        return np.array(exact_means, float), np.array(
            [mean - Fraction(float(mean)) for mean in exact_means], float
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening transform for vectors of a single length.

    The rows of ``axes`` are unit eigenvectors of the covariance matrix, signed so that the largest entry is positive
    and sorted by descending standard deviation (``deviations``). ``explained`` holds the explained variance ratios.
    ``identity_error`` is the maximum absolute difference between the identity matrix and the covariance of the
    whitened training vectors.
    """

    centre: Centre
    axes: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Whiten the rows of a matrix."""
        return self.centre.subtract(vectors) @ self.axes.T / self.deviations

    def transform(
        self, df: DataFrame, column: str = "embedding", output: str = "whitened"
    ) -> DataFrame:
        """Filter to finite vectors of the fitted length and add the whitened vector as ``output``, with no shuffle."""

        @arrow_udf("array<double>")
        def whiten_udf(vectors: pa.Array) -> pa.Array:
            return _as_lists(self.project(_as_matrix(vectors, len(self.centre.sums))))

        valid_df = df.filter(
            _is_finite(column) & (size(column) == len(self.centre.sums))
        )
        return valid_df.withColumn(
            output, whiten_udf.asNondeterministic()(col(column).cast("array<double>"))
        )


def whiten_embeddings(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    output: str = "whitened",
) -> DataFrame:
    """Add an ``output`` column with each row's vector whitened and truncated to at most ``components`` entries.

    Rows whose vector is null or has a null or non-finite entry are dropped. Vectors are deduplicated for fitting, but
    duplicates remain in the output. Vectors of different lengths lie in different spaces, so each length is fitted
    separately. The number of components is capped at the rank of the centred data, so a single or empty vector whitens
    to an empty array. The order of axes with equal variance is unspecified. Other columns are preserved, but an
    existing ``output`` column is overwritten. Empty input returns no rows.
    """
    return union_all(
        model.transform(df, column, output)
        for model in fit_whitening(df, column, components)
    )


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    fan_in: int = 32,
) -> list[WhiteningModel]:
    """Fit one model per vector length on the distinct finite vectors, using the population covariance (divisor n).

    If there are no such vectors, returns a single model for length 0. ``fan_in`` is the approximate number of R
    factors merged per task and only affects performance.
    """
    vectors = (
        df.filter(_is_finite(column)).select(col(column).alias("vector")).distinct()
    )
    vectors = materialise_table(vectors, "distinct_vectors")
    return [
        _fit(vectors, centre, components, max(fan_in, 2))
        for centre in _compute_centres(vectors) or [Centre(0, ())]
    ]


def _is_finite(column: str) -> Column:
    return forall(column, lambda entry: F.abs(entry.cast("double")) < float("inf"))


def _compute_centres(vectors: DataFrame) -> list[Centre]:
    """Compute the mean for each vector length. Collects one row per (length, dimension) pair to the driver."""
    is_integral = isinstance(
        vectors.schema["vector"].dataType.elementType, IntegralType
    )
    entries = vectors.selectExpr(
        "size(vector) AS length", "posexplode_outer(vector) AS (dimension, entry)"
    )
    total = F.sum(col("entry").cast("decimal(20,0)" if is_integral else "double"))
    sums: dict[tuple[int, int], list[Fraction]] = {}
    for length, _, count, value in sorted(
        entries.groupBy("length", "dimension").agg(F.count("*"), total).collect()
    ):
        sums.setdefault((length, count), []).extend([Fraction(value)] if length else [])
    return [Centre(count, tuple(values)) for (_, count), values in sums.items()]


def _fit(
    vectors: DataFrame, centre: Centre, components: int | None, fan_in: int
) -> WhiteningModel:
    dim = len(centre.sums)
    if not dim:
        return WhiteningModel(centre, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    vectors = vectors.filter(size("vector") == dim).select(
        col("vector").cast("array<double>")
    )
    r_factor = _compute_r_factor(vectors, centre.subtract, dim, fan_in) / sqrt(
        centre.count
    )
    singular_values, axes = compute_svd(
        r_factor, dim if components is None else components, RANK_TOLERANCE
    )
    axes *= np.sign(
        np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
    )
    stddevs = singular_values[: len(axes)]
    model = WhiteningModel(
        centre, axes, stddevs, (stddevs / np.hypot.reduce(singular_values)) ** 2
    )
    if not len(axes):
        return model
    whitened_r = _compute_r_factor(vectors, model.project, len(axes), fan_in)
    return replace(
        model,
        identity_error=float(
            np.abs(whitened_r.T @ whitened_r / centre.count - np.eye(len(axes))).max()
        ),
    )


def _compute_r_factor(
    vectors: DataFrame,
    prepare: Callable[[np.ndarray], np.ndarray],
    dim: int,
    fan_in: int,
) -> np.ndarray:
    """Compute the ``dim`` x ``dim`` R factor of the QR decomposition of the vectors after applying ``prepare``.

    All rows of a partial R factor are shuffled to the same task, so a recomputed factor replaces a lost one in full.
    """
    num_partitions = vectors.rdd.getNumPartitions()
    r_factors = vectors.mapInArrow(
        partial(_reduce_qr_batches, prepare=prepare), "vector array<double>"
    )
    while num_partitions > 1:
        num_partitions = ceil(num_partitions / fan_in)
        repartitioned = r_factors.withColumn(
            "origin", spark_partition_id()
        ).repartition(num_partitions, "origin")
        r_factors = repartitioned.mapInArrow(
            partial(_reduce_qr_batches, prepare=np.asarray), "vector array<double>"
        )
    r_rows = _as_matrix(r_factors.toArrow()["vector"].combine_chunks(), dim)
    return np.linalg.qr(np.vstack([r_rows, np.zeros((dim, dim))]), mode="r")


def _reduce_qr_batches(
    batches: Iterator[pa.RecordBatch], prepare: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    r_factor = None
    for batch in filter(len, batches):
        block = prepare(_as_matrix(batch["vector"], len(batch["vector"][0])))
        r_factor = np.linalg.qr(
            block if r_factor is None else np.vstack([r_factor, block]), mode="r"
        )
    if r_factor is not None:
        yield pa.record_batch({"vector": _as_lists(r_factor)})


def _as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)


def _as_lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
