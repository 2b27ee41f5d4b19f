"""Bit-parallel longest common subsequence (LCS), storing each DP table row in one integer (Hyyrö, 2004)."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from itertools import accumulate


def _lcs_bit_vector(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Return a bit vector with bit i set if ``left[: i + 1]`` has a longer LCS with ``right`` than ``left[:i]`` does."""
    match_masks: dict[Hashable, int] = {}
    for position, item in enumerate(left):
        match_masks[item] = match_masks.get(item, 0) | 1 << position
    full_mask = row = (1 << len(left)) - 1
    for match_mask in filter(None, map(match_masks.get, right)):
        matched_bits = row & match_mask
        row = ((row + matched_bits) | (row - matched_bits)) & full_mask
    return row ^ full_mask


def lcs_length(left: Sequence[Hashable], right: Sequence[Hashable]) -> int:
    """Return the length of a longest common subsequence."""
    return _lcs_bit_vector(left, right).bit_count()


def lcs_positions(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[int]:
    """Return the positions in ``left`` of one longest common subsequence, in ascending order."""
    common_items = set(left) & set(right)
    positions = [position for position, item in enumerate(left) if item in common_items]
    aligned_indices = _hirschberg_align(
        [left[position] for position in positions],
        [item for item in right if item in common_items],
    )
    return [positions[index] for index in aligned_indices]


def _lcs_prefix_lengths(left: list, right: list) -> list[int]:
    bits = f"{_lcs_bit_vector(left, right):0{len(left)}b}"
    return list(accumulate(map(int, reversed(bits)), initial=0))


def _hirschberg_align(left: list, right: list) -> list[int]:
    """Find LCS positions in ``left`` with Hirschberg's algorithm, which avoids storing the full DP table."""
    if left == right or not left or not right:
        return list(range(min(len(left), len(right))))
    if len(right) == 1:
        return [left.index(right[0])] if right[0] in left else []
    head = right[: len(right) // 2]
    tail = right[len(right) // 2 :]
    prefix_lengths = _lcs_prefix_lengths(left, head)
    suffix_lengths = _lcs_prefix_lengths(left[::-1], tail[::-1])
    split = max(
        range(len(left) + 1),
        key=lambda i: prefix_lengths[i] + suffix_lengths[len(left) - i],
    )
    return _hirschberg_align(left[:split], head) + [
        split + position for position in _hirschberg_align(left[split:], tail)
    ]


def has_common_ngram(
    left: Sequence[Hashable], right: Sequence[Hashable], n: int
) -> bool:
    """Return whether the two sequences share a contiguous n-gram of length ``n``."""
    left_ngrams, right_ngrams = (
        zip(*(sequence[offset:] for offset in range(n))) for sequence in (left, right)
    )
    return not set(left_ngrams).isdisjoint(right_ngrams)
