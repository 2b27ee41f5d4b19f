"""Partition vectors into shards by their binary codes so that queries can prune whole shards.

Each vector is assigned to the cell of the nearest pivot by Hamming distance. Cells are ordered so that similar ones are
adjacent, then split into equal-sized shards, so a large cell spans many shards. Each cell has a bounding ball, which
gives an upper bound on the inner product of its vectors with any query. Pruning by that bound never drops a match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Relative tolerance added to the bounds so that rounding error cannot prune a tie.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cells:
    """The pivot code and bounding-ball centre of each cell."""

    pivots: np.ndarray
    centres: np.ndarray

    @classmethod
    def around(cls, sample: np.ndarray, codes: np.ndarray, max_cells: int) -> Cells:
        """Build up to ``max_cells`` cells, choosing pivots by farthest-first traversal so every cluster gets one."""
        selected = [codes[0]]
        distances = np.bitwise_count(codes ^ codes[0])
        while len(selected) < max_cells and distances.any():
            selected.append(codes[distances.argmax()])
            distances = np.minimum(distances, np.bitwise_count(codes ^ selected[-1]))
        pivots = np.array(selected)
        for i in range(1, len(pivots)):
            nearest = i + np.bitwise_count(pivots[i:] ^ pivots[i - 1]).argmin()
            pivots[[i, nearest]] = pivots[[nearest, i]]
        cell_ids = _nearest_pivot(codes, pivots)
        return cls(
            pivots,
            np.array(
                [
                    sample[cell_ids == cell_id].mean(axis=0)
                    for cell_id in range(len(pivots))
                ]
            ),
        )

    def locate(
        self, vectors: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell id and its distance from that cell's centre."""
        cell_ids = _nearest_pivot(codes, self.pivots)
        return cell_ids, np.linalg.norm(vectors - self.centres[cell_ids], axis=1)


def _nearest_pivot(codes: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes[:, None] ^ pivots).argmin(axis=1)


@dataclass(frozen=True)
class ShardMap:
    """Maps cells with the given ``sizes`` and ``radii`` onto ``count`` equal-sized shards."""

    centres: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    count: int

    @property
    def starts(self) -> np.ndarray:
        """The start offset of each cell in the global vector order."""
        return np.cumsum(self.sizes) - self.sizes

    @property
    def shard_size(self) -> int:
        """The number of vectors per shard, rounded up."""
        return -(-int(self.sizes.sum()) // self.count)

    def within_reach(self, query: np.ndarray, min_score: float) -> np.ndarray:
        """Return the shards that may contain a vector whose inner product with ``query`` is at least ``min_score``."""
        centre_scores = self.centres @ query
        margins = np.linalg.norm(query) * self.radii
        is_candidate = ~(
            centre_scores
            + margins
            + _BOUND_TOLERANCE * (np.abs(centre_scores) + margins)
            < min_score
        )
        starts = self.starts[is_candidate]
        coverage_deltas = np.zeros(self.count + 1, np.int64)
        np.add.at(coverage_deltas, starts // self.shard_size, 1)
        np.add.at(
            coverage_deltas,
            (starts + self.sizes[is_candidate] - 1) // self.shard_size + 1,
            -1,
        )
        return np.flatnonzero(np.cumsum(coverage_deltas))
