"""Tests for longest common subsequence (LCS) against a reference dynamic programming implementation."""

from hypothesis import given, settings
from hypothesis import strategies as st

from fieldmetrics.llm.alignment import lcs_length, lcs_positions

SEQUENCES = st.lists(st.integers(0, 5), max_size=40)


def reference_lcs_length(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row = list(row)
        for j, right_item in enumerate(right, 1):
            row[j] = (
                prev_row[j - 1] + 1
                if left_item == right_item
                else max(prev_row[j], row[j - 1])
            )
    return row[-1]


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_lcs_positions_form_longest_common_subsequence(left, right):
    positions = lcs_positions(left, right)
    right_iter = iter(right)
    assert (
        len(positions) == lcs_length(left, right) == reference_lcs_length(left, right)
    )
    assert positions == sorted(set(positions)) and all(
        left[position] in right_iter for position in positions
    )
