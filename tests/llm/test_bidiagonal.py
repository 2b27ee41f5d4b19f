"""Tests for the bidiagonal SVD solver against NumPy, closed-form solutions and exact determinants."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from fieldmetrics.llm.bidiagonal import (
    bidiagonalise,
    compute_svd,
    squared_singular_values,
)


def make_matrix_with_spectrum(spectrum, seed: int = 0) -> np.ndarray:
    left, right = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((2, len(spectrum), len(spectrum)))
    )[0]
    return left * spectrum @ right


def assert_solved(matrix: np.ndarray) -> None:
    expected = np.linalg.svd(matrix, compute_uv=False)
    actual, vectors = compute_svd(matrix, len(matrix), 1e-11)
    scale = expected[0] or 1
    np.testing.assert_allclose(actual / scale, expected / scale, atol=1e-13)
    assert len(vectors) == (expected > 1e-11 * expected[0]).sum()
    np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(vectors)), atol=1e-13)
    scaled_matrix = matrix / scale
    squared_values = (actual[: len(vectors), None] / scale) ** 2
    np.testing.assert_allclose(
        vectors @ scaled_matrix.T @ scaled_matrix, squared_values * vectors, atol=1e-12
    )


@pytest.mark.parametrize(
    "spectrum",
    [
        [3.0],
        np.linspace(2, 1, 64),
        np.logspace(0, -10, 30),
        np.ones(40),
        np.repeat([5.0, 2.0, 0.0], 9),
        1 + 1e-15 * np.arange(30),
        1 + 1e-13 * np.arange(30),
        1 + 1e-9 * np.arange(30),
        np.linspace(2, 1, 8) * 1e200,
        np.linspace(2, 1, 8) * 1e-200,
    ],
)
def test_svd_handles_distinct_repeated_clustered_and_extreme_singular_values(spectrum):
    for seed in range(3):
        assert_solved(make_matrix_with_spectrum(np.asarray(spectrum), seed))


@pytest.mark.parametrize(
    "matrix",
    [np.zeros((3, 3)), np.eye(6), np.ones((40, 40)), np.eye(7, k=1), np.tri(20).T],
)
def test_svd_handles_exact_zeros_and_repeated_values(matrix):
    assert_solved(matrix)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 9).flatmap(
        lambda size: arrays(np.int8, (size, size), elements=st.integers(-2, 2))
    )
)
def test_svd_handles_small_integer_matrices(matrix):
    assert_solved(matrix.astype(float))


def test_bidiagonalise_preserves_gram_matrix():
    matrix = make_matrix_with_spectrum(np.arange(1.0, 10))
    diagonal, superdiagonal, rotation = bidiagonalise(matrix)
    reconstructed = (np.diag(diagonal) + np.diag(superdiagonal, 1)) @ rotation.T
    np.testing.assert_allclose(
        reconstructed.T @ reconstructed, matrix.T @ matrix, atol=1e-12
    )


def test_all_ones_bidiagonal_matches_closed_form():
    expected = (2 * np.cos(np.arange(1, 51) * np.pi / 101)) ** 2
    np.testing.assert_allclose(
        squared_singular_values(np.ones(50), np.ones(49)), expected, rtol=1e-13
    )


def test_tiny_singular_values_retain_relative_accuracy():
    diagonal = 10.0 ** np.array([-30, 0, -60, -10, -45, -5])
    squared_values = squared_singular_values(
        diagonal, np.sqrt(diagonal[:-1] * diagonal[1:])
    )
    assert squared_values[-1] < 1e-110
    assert np.prod(np.sqrt(squared_values)) / np.prod(diagonal) == pytest.approx(
        1, rel=1e-13
    )
