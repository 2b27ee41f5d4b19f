"""Test PCA whitening against NumPy's singular value decomposition."""

import math

import numpy as np
import pytest

from fieldmetrics.llm.queries import whitened_components
from fieldmetrics.llm.whitening import fit_whitening, whiten_embeddings
from tests.llm.rows import table
from tests.support import get_physical_plan, settings, values


def make_embeddings(spark, vectors, element_type: str = "double"):
    embeddings = vectors.tolist() if isinstance(vectors, np.ndarray) else vectors
    return table(
        spark, f"vec_id bigint, embedding array<{element_type}>", enumerate(embeddings)
    )


def whitened(df, **options) -> list:
    return values(whiten_embeddings(df, **options).orderBy("vec_id"), "whitened")


def reference_whitening(
    vectors: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the distinct vectors and return all whitened vectors and the explained variance ratios."""
    vectors = (vectors - vectors[0]).astype(float)
    distinct = np.unique(vectors, axis=0)
    _, stddevs, axes = np.linalg.svd(
        (distinct - distinct.mean(axis=0)) / math.sqrt(len(distinct)),
        full_matrices=False,
    )
    axes = np.array(
        [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:n_components]]
    )
    variance_ratios = stddevs**2 / (stddevs**2).sum()
    return (vectors - distinct.mean(axis=0)) @ axes.T / stddevs[
        :n_components
    ], variance_ratios[:n_components]


def make_correlated_vectors(n_rows: int, stddevs, seed: int = 0) -> np.ndarray:
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((len(stddevs), len(stddevs))))[0]
    return rng.standard_normal((n_rows, len(stddevs))) * stddevs @ rotation + 3


def test_fit_deduplicates_vectors_and_transform_keeps_all_rows(spark):
    vectors = make_correlated_vectors(300, np.linspace(4, 1, 12))
    vectors = np.vstack([vectors, np.repeat(vectors[:1], 150, axis=0)])
    expected, _ = reference_whitening(vectors, 5)
    np.testing.assert_allclose(
        whitened(make_embeddings(spark, vectors), components=5), expected, atol=1e-10
    )


def test_tree_reduction_over_small_batches_matches_reference(spark):
    vectors = make_correlated_vectors(400, np.linspace(4, 1, 9))
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_batch_conf):
        (model,) = fit_whitening(make_embeddings(spark, vectors), fan_in=2)
    expected, variance_ratios = reference_whitening(vectors, 9)
    np.testing.assert_allclose(model.project(vectors), expected, atol=1e-10)
    np.testing.assert_allclose(model.explained, variance_ratios, rtol=1e-12)
    assert "Exchange" not in get_physical_plan(
        model.transform(make_embeddings(spark, vectors))
    )


def test_whitens_vectors_with_ill_conditioned_covariance(spark):
    vectors = make_correlated_vectors(500, np.logspace(0, -9, 8))
    (model,) = fit_whitening(make_embeddings(spark, vectors))
    error = np.abs(np.cov(model.project(vectors).T, bias=True) - np.eye(8)).max()
    assert 0 < model.identity_error < 1e-5 and model.identity_error == pytest.approx(
        error, abs=1e-7
    )


def test_tied_variances_get_orthogonal_axes(spark):
    actual = np.array(
        whitened(make_embeddings(spark, np.vstack([np.eye(6), -np.eye(6)])))
    )
    np.testing.assert_allclose(actual.T @ actual / 12, np.eye(6), atol=1e-12)


def test_component_count_is_limited_by_rank(spark):
    actual = whitened(
        make_embeddings(spark, [[1.0, 2.0, 7.0], [2.0, 4.0, 7.0], [3.0, 6.0, 7.0]])
    )
    np.testing.assert_allclose(
        actual, [[-math.sqrt(1.5)], [0], [math.sqrt(1.5)]], atol=1e-12
    )
    assert whitened(make_embeddings(spark, [[1.0, 2.0]] * 2)) == [[], []]


def test_drops_invalid_vectors_and_fits_one_model_per_vector_length(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]
    df = make_embeddings(
        spark, [*invalid_vectors, [], [5.0], [7.0], [0.0, 1.0], [0.0, 9.0]], "float"
    )
    result_df = whiten_embeddings(
        df.selectExpr("*", "'old' AS whitened", "1 AS vector")
    ).orderBy("vec_id")
    assert result_df.columns == [*df.columns, "whitened", "vector"] and values(
        result_df, "vec_id"
    ) == [4, 5, 6, 7, 8]
    assert [
        np.round(vector, 12).tolist() for vector in values(result_df, "whitened")
    ] == [[], [-1], [1], [-1], [1]]
    assert (
        whitened(make_embeddings(spark, invalid_vectors))
        == whitened(make_embeddings(spark, []))
        == []
    )


def assert_components_match(actual, vectors: np.ndarray, n_components: int) -> None:
    """Check ``whitened_components`` output against the reference. ``vectors`` must be integer-valued and in ID order."""
    actual = actual.orderBy("vec_id", "component").toPandas()
    distinct = np.unique(vectors, axis=0)
    expected, variance_ratios = reference_whitening(vectors, n_components)
    deviations = ((len(distinct) * vectors - distinct.sum(axis=0)) ** 2).sum(axis=1)
    assert actual.component.tolist() == list(range(1, n_components + 1)) * len(vectors)
    assert (
        set(actual.n) == {len(distinct)}
        and actual.deviation.tolist() == np.repeat(deviations, n_components).tolist()
    )
    np.testing.assert_allclose(actual.whitened, expected.ravel(), atol=1e-10)
    np.testing.assert_allclose(
        actual.explained, np.tile(variance_ratios, len(vectors)), rtol=1e-12
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-12


def test_preserves_precision_for_integers_with_large_offset(spark):
    vectors = (
        np.floor(make_correlated_vectors(203, np.linspace(9, 2, 6))).astype(np.int64)
        + 10**14
    )
    vectors[-3:] = vectors[0]
    assert_components_match(
        whitened_components(make_embeddings(spark, vectors, "bigint"), 4), vectors, 4
    )


def test_deviation_is_null_on_bigint_overflow_and_empty_input_returns_no_rows(spark):
    overflow_df = whitened_components(
        make_embeddings(spark, [[0], [4 * 10**9]], "bigint")
    ).orderBy("vec_id")
    assert values(overflow_df, "deviation", "whitened") == [
        (None, pytest.approx(-1)),
        (None, pytest.approx(1)),
    ]
    empty_df = whitened_components(make_embeddings(spark, [], "bigint"))
    assert empty_df.dtypes == overflow_df.dtypes and not empty_df.count()
