"""Helpers for multi-index hashing of 64-bit codes (Norouzi, Punjani and Fleet, CVPR 2012).

Each code is split into segments. By the pigeonhole principle, two codes within a given Hamming distance are within a
much smaller radius in at least one segment, so probing a small Hamming ball in each segment's table finds every match.
"""

from __future__ import annotations

from itertools import combinations

CODE_BITS = 64


def segment_bounds(n_segments: int) -> list[tuple[int, int]]:
    """Return the bit offset and width of each of ``n_segments`` nearly equal segments."""
    edges = [CODE_BITS * i // n_segments for i in range(n_segments + 1)]
    return [(low, high - low) for low, high in zip(edges, edges[1:])]


def flip_masks(width: int, n_flips: int) -> list[int]:
    """Return all masks of ``width`` bits with exactly ``n_flips`` bits set."""
    return [
        sum(1 << bit for bit in bits) for bits in combinations(range(width), n_flips)
    ]


def probe_steps(n_segments: int, max_distance: int) -> list[tuple[int, list[int]]]:
    """Return the segment index and the additional masks to probe for each radius from 0 to ``max_distance``.

    A code missed by the first r + 1 steps differs by at least one bit per step, so it lies outside radius r.
    """
    widths = [width for _, width in segment_bounds(n_segments)]
    return [
        (r % n_segments, flip_masks(widths[r % n_segments], r // n_segments))
        for r in range(max_distance + 1)
    ]
