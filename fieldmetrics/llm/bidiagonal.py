"""Singular values and right singular vectors of a small square matrix, computed without forming its Gram matrix.

Householder reflections reduce the matrix to bidiagonal form. The differential qd algorithm with shifts (dqds) finds its
singular values to high relative accuracy (Fernando and Parlett, Numerische Mathematik 67, 1994), and a twisted
factorisation gives each singular vector (Dhillon and Parlett, SIAM Journal on Matrix Analysis 25, 2004).
"""

from __future__ import annotations

import numpy as np

_EPSILON = float(np.finfo(np.float64).eps)
# Inverse iteration for repeated singular values: the relative shift perturbation and the number of iterations.
_TIE_OFFSET, _TIE_STEPS = 64 * _EPSILON, 3


def compute_svd(
    matrix: np.ndarray, num_vectors: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values in descending order, and the top ``num_vectors`` right singular vectors as rows.

    Vectors are omitted for values at or below ``tolerance`` times the largest. Repeated values get an arbitrary
    orthonormal basis of their subspace.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(len(matrix)), np.zeros((0, len(matrix)))
    diagonal, superdiag, rotation = bidiagonalise(matrix / scale)
    eigenvalues = squared_singular_values(diagonal, superdiag)
    vectors = np.zeros(
        (
            min(num_vectors, int((eigenvalues > tolerance**2 * eigenvalues[0]).sum())),
            len(matrix),
        )
    )
    for i in range(len(vectors)):
        vectors[i] = _singular_vector(
            diagonal, superdiag, float(eigenvalues[i]), vectors[:i]
        )
    return np.sqrt(eigenvalues) * scale, vectors @ rotation.T


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor ``matrix`` as U B V' with B upper bidiagonal. Return B's diagonal, its superdiagonal and orthogonal V."""
    reduced = matrix.astype(np.float64)
    rotation = np.eye(len(matrix))
    for step in range(len(matrix) - 1):
        _apply_householder(reduced[step:, step], reduced[step:, step:].T)
        _apply_householder(
            reduced[step, step + 1 :],
            reduced[step:, step + 1 :],
            rotation[:, step + 1 :],
        )
    return reduced.diagonal().copy(), reduced.diagonal(1).copy(), rotation


def _apply_householder(vector: np.ndarray, *blocks: np.ndarray) -> None:
    """Apply the Householder reflection that maps ``vector`` onto the first axis to the rows of ``blocks``, in place."""
    if not vector[1:].any():
        return
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    normal /= np.linalg.norm(normal)
    for block in blocks:
        block -= np.outer(block @ normal, 2 * normal)


def squared_singular_values(diagonal: np.ndarray, superdiag: np.ndarray) -> np.ndarray:
    """Return the eigenvalues of B'B in descending order.

    Each dqds transform subtracts a shift from all eigenvalues of a block. The block splits where an off-diagonal entry
    is negligible relative to the accumulated shift, and a 1x1 block yields an eigenvalue.
    """
    eigenvalues = []
    blocks = [((diagonal**2).tolist(), (superdiag**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        while e and min(e) > _EPSILON**2 * total_shift:
            shift = _safe_shift(q, e)
            while not (transformed := _dqds_transform(q, e, shift)):
                shift /= 2
            (q, e), total_shift = transformed, total_shift + shift
        if e:
            split = e.index(min(e))
            blocks += [
                (q[: split + 1], e[:split], total_shift),
                (q[split + 1 :], e[split + 1 :], total_shift),
            ]
        else:
            eigenvalues.append(q[0] + total_shift)
    return np.sort(eigenvalues)[::-1]


def _safe_shift(q: list[float], e: list[float]) -> float:
    """Return a shift just below the Newton step towards the smallest eigenvalue, which is 1 / trace of the inverse."""
    pivot, trace = 1.0, 0.0
    for diag, off_diag in zip(q, [0.0, *e]):
        pivot = diag * (pivot / (pivot + off_diag))
        if not pivot:
            return 0.0
        trace += 1 / pivot
    return (1 - 8 * len(q) * _EPSILON) / trace


def _dqds_transform(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one dqds transform. Return None if the shift exceeds the smallest eigenvalue."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for diag, off_diag in zip(q[1:], e):
        if pivot < 0:
            return None
        new_q.append(pivot + off_diag)
        new_e.append(diag * (off_diag / new_q[-1]))
        pivot = diag * (pivot / new_q[-1]) - shift
    return ([*new_q, pivot], new_e) if pivot >= 0 else None


class _TwistedFactors:
    """Twisted factorisation B'B - shift * I = N D N', eliminating from both ends towards the most singular row."""

    def __init__(
        self, diagonal: np.ndarray, superdiag: np.ndarray, shift: float
    ) -> None:
        q = (diagonal**2).tolist()
        e = (superdiag**2).tolist()
        tiny = _EPSILON**2 * shift
        top_aux, top_pivots = [-shift], []
        for diag, off_diag in zip(q, e):
            top_pivots.append(diag + top_aux[-1] or tiny)
            top_aux.append(top_aux[-1] / top_pivots[-1] * off_diag - shift)
        bottom_aux, bottom_pivots = [q[-1] - shift], []
        for diag, off_diag in zip(q[-2::-1], e[::-1]):
            bottom_pivots.append(off_diag + bottom_aux[-1] or tiny)
            bottom_aux.append(bottom_aux[-1] / bottom_pivots[-1] * diag - shift)
        twist_pivots = np.array(top_aux) + bottom_aux[::-1] + shift
        self.twist = int(np.abs(twist_pivots).argmin())
        outer_pivots = np.array(
            top_pivots[: self.twist] + bottom_pivots[::-1][self.twist :]
        )
        self.pivots = np.insert(
            outer_pivots, self.twist, twist_pivots[self.twist] or tiny
        )
        multipliers = (diagonal[:-1] * superdiag / outer_pivots).tolist()
        self.eliminations = [
            (row, row + 1, multipliers[row]) for row in range(self.twist)
        ]
        self.eliminations += [
            (row + 1, row, multipliers[row])
            for row in reversed(range(self.twist, len(e)))
        ]

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the system for ``rhs`` and return the solution normalised to unit length."""
        solution = rhs.copy()
        for outer, inner, multiplier in self.eliminations:
            solution[inner] -= multiplier * solution[outer]
        solution /= self.pivots
        for outer, inner, multiplier in reversed(self.eliminations):
            solution[outer] -= multiplier * solution[inner]
        return solution / np.linalg.norm(solution)


def _singular_vector(
    diagonal: np.ndarray, superdiag: np.ndarray, eigenvalue: float, basis: np.ndarray
) -> np.ndarray:
    """Return the right singular vector for an eigenvalue of B'B, orthogonal to the rows of ``basis``.

    Falls back to inverse iteration when a repeated eigenvalue would reproduce a vector already in ``basis``.
    """

    def orthogonalise(vector: np.ndarray) -> np.ndarray:
        return vector - basis.T @ (basis @ vector)

    factors = _TwistedFactors(diagonal, superdiag, eigenvalue)
    vector = orthogonalise(factors.solve(np.eye(1, len(diagonal), factors.twist)[0]))
    if np.linalg.norm(vector) < 0.5:
        factors = _TwistedFactors(diagonal, superdiag, eigenvalue * (1 + _TIE_OFFSET))
        vector = np.random.default_rng(len(basis)).standard_normal(len(diagonal))
        for _ in range(_TIE_STEPS):
            vector = orthogonalise(orthogonalise(factors.solve(vector)))
    return vector / np.linalg.norm(vector)
