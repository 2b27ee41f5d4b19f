"""An inverted index that finds every passage whose surrounding window contains enough of an item's words.

Uses prefix filtering: a text containing k of an item's n words is missing at most n - k, so it contains at least h of
any n - k + h of them. Only the n - k + h rarest words are indexed, which reduces hits without false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fieldmetrics.llm.batches import expand_ranges
from fieldmetrics.llm.latent import STRIDE, NUM_TERMS

# Up to this many signatures, the proximity prefilter costs more than it saves. Does not affect results.
FEW_CLUES = 1024
# Minimum hash table size, so that most lookups in a small index land on an empty slot.
MIN_HASH_SLOTS = 1 << 16


class Clue(NamedTuple):
    """A signature that matches a passage if at least ``hits`` of its ``keys`` occur in the surrounding window.

    The window is [start - ``before``, start + ``after``), where start is the offset of the passage's first word.
    """

    keys: np.ndarray
    hits: int
    before: int
    after: int


def rarest_words(
    words: np.ndarray, min_matches: int, idf: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return the rarest ``words`` and how many of them must appear in any subset of ``min_matches`` words."""
    hits = min(min_matches, max(4, min_matches // 3))
    return (
        words[
            np.argsort(-idf[words & NUM_TERMS - 1], kind="stable")[
                : len(words) - min_matches + hits
            ]
        ],
        hits,
    )


def ngram_keys(words: np.ndarray, n: int) -> np.ndarray:
    """Return a key for each n-gram: the sum of its word hashes, wrapping on overflow."""
    prefix_sums = np.append(0, np.cumsum(words))
    return prefix_sums[n:] - prefix_sums[:-n]


class SignatureIndex:
    """An inverted index from keys to 0-based signature ids, stored as a hash table addressed by the keys' low bits."""

    def __init__(self, signatures: Sequence[Clue]) -> None:
        unique_keys, key_counts = zip(
            *(np.unique(signature.keys, return_counts=True) for signature in signatures)
        )
        keys = np.concatenate(unique_keys)
        sig_ids = np.repeat(np.arange(len(signatures)), list(map(len, unique_keys)))
        self.slot_mask = max(MIN_HASH_SLOTS, 1 << len(keys).bit_length()) - 1
        order = np.argsort(keys & self.slot_mask)
        self.keys = keys[order]
        self.owners = sig_ids[order]
        self.repeats = np.concatenate(key_counts)[order]
        self.hits, self.before, self.after = np.array(
            [sig[1:] for sig in signatures], dtype=np.int32
        ).T.copy()
        self.slot_starts = np.searchsorted(
            self.keys & self.slot_mask, np.arange(self.slot_mask + 2)
        ).astype(np.int32)
        self.is_used, self.most_repeats = np.diff(self.slot_starts) > 0, int(
            self.repeats.max(initial=0)
        )

    def fits(
        self,
        keys: np.ndarray,
        margin: int,
        n_passages: int,
        among: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the distinct matches, each encoded as signature id * ``n_passages`` + passage index.

        The first passage starts at offset ``margin`` in ``keys``. ``among`` optionally restricts the search to the
        given signature ids.
        """
        entries, offsets = self._hits(keys, among)
        packed = np.sort(
            (entries * len(keys) + offsets)[
                self._crowded(entries, offsets, len(keys))[self.owners[entries]]
            ]
        )
        if not len(packed):
            return packed
        entries = packed // len(keys)
        sig_ids = self.owners[entries]
        offsets = (packed - entries * len(keys) - margin).astype(np.int32)

        # Each hit covers a range of passages. Trim overlap with earlier hits on the same key to avoid double counting.
        bounds = offsets - self.after[sig_ids], offsets + self.before[sig_ids]
        start, end = (np.clip(bound // STRIDE + 1, 0, n_passages) for bound in bounds)
        start[1:] = np.maximum(start[1:], end[:-1] * (entries[1:] == entries[:-1]))

        # Sweep line: counts change only at range boundaries. Pack each event's position and delta into one sort key.
        weights = self.repeats[entries]
        base = 2 * self.most_repeats + 1
        opens = (sig_ids * n_passages + start) * base + weights
        closes = (sig_ids * n_passages + end) * base - weights
        events = np.sort(np.concatenate([opens, closes])) + self.most_repeats
        positions = events // base
        counts = np.cumsum(events - positions * base - self.most_repeats)[:-1]
        lengths = np.diff(positions)
        matched = np.flatnonzero(
            counts >= self.hits.take(positions[:-1] // n_passages, mode="clip")
        )
        return expand_ranges(positions[matched], lengths[matched])

    def _hits(
        self, keys: np.ndarray, among: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` and return the index entry and the offset in ``keys`` of each hit."""
        slots = keys & self.slot_mask
        is_used = self.is_used
        if among is not None:
            in_scope = (np.bincount(among, minlength=len(self.hits)) > 0)[self.owners]
            is_used = np.zeros_like(is_used)
            is_used[self.keys[in_scope] & self.slot_mask] = True
        probe_offsets = np.flatnonzero(is_used.take(slots))
        starts = self.slot_starts.take(slots[probe_offsets])
        slot_sizes = self.slot_starts.take(slots[probe_offsets] + 1) - starts
        entries = expand_ranges(starts, slot_sizes)
        offsets = np.repeat(probe_offsets, slot_sizes)
        is_hit = self.keys[entries] == keys[offsets]
        if among is not None:
            is_hit &= in_scope[entries]
        return entries[is_hit], offsets[is_hit]

    def _crowded(
        self, entries: np.ndarray, offsets: np.ndarray, n_keys: int
    ) -> np.ndarray:
        """Return a mask of the signatures with enough hits to be worth counting per passage.

        With more than ``FEW_CLUES`` signatures, the hits must also fall within a single window.
        """
        if len(self.hits) <= FEW_CLUES:
            return (
                np.bincount(self.owners[entries], self.repeats[entries], len(self.hits))
                >= self.hits
            )
        packed = self.owners[entries] * 2 * n_keys + offsets
        order = np.argsort(packed)
        packed = packed[order]
        sig_ids = self.owners[entries[order]]
        cum_hits = np.append(0, self.repeats[entries[order]].cumsum())
        window_hits = (
            cum_hits[
                np.searchsorted(
                    packed, packed + self.before[sig_ids] + self.after[sig_ids]
                )
            ]
            - cum_hits[:-1]
        )
        is_candidate = np.zeros(len(self.hits), dtype=bool)
        is_candidate[sig_ids[window_hits >= self.hits[sig_ids]]] = True
        return is_candidate
