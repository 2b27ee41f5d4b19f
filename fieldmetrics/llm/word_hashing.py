"""Vectorised 64-bit hashing of the words in a byte string.

Words of up to 16 bytes are read as one or two integers and bit-mixed. Only longer words are hashed individually.
"""

from __future__ import annotations

import numpy as np
import xxhash

from fieldmetrics.llm.batches import pieces

# The shifts and multipliers of the SplitMix64 finaliser (Steele, Lea and Flood, OOPSLA 2014).
_SCRAMBLE_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LAST_SHIFT = 31


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and byte offset of each word. ``text`` must be space-delimited and free of control bytes."""
    hashes, offsets, chunk_offset = [], [], 0
    for chunk in pieces(text):
        chunk_hashes, starts = _hash_chunk(chunk)
        hashes.append(chunk_hashes)
        offsets.append(starts + chunk_offset)
        chunk_offset += len(chunk)
    return np.concatenate(hashes), np.concatenate(offsets)


def _hash_chunk(chunk: bytes) -> tuple[np.ndarray, np.ndarray]:
    padded = b" " + chunk + b" " * 8
    is_space = np.frombuffer(padded, dtype=np.uint8) == ord(" ")
    starts, ends = np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    lengths = (ends - starts).view(np.uint64)
    uint64_windows = np.ndarray(
        len(chunk) + 1, dtype="<u8", buffer=padded, offset=1, strides=1
    )
    hashes = _mix_bits(uint64_windows[starts] << 8 * (8 - np.minimum(lengths, 8)))
    over_8_idx = np.flatnonzero(lengths > 8)
    hashes[over_8_idx] = _mix_bits(
        _mix_bits(hashes[over_8_idx] + lengths[over_8_idx])
        ^ uint64_windows[ends[over_8_idx] - 8]
    )
    over_16_idx = over_8_idx[lengths[over_8_idx] > 16]
    long_words = (
        chunk[start:end]
        for start, end in zip(starts[over_16_idx].tolist(), ends[over_16_idx].tolist())
    )
    hashes[over_16_idx] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, long_words), dtype=np.uint64
    )
    return hashes.view(np.int64), starts


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser in place. It is bijective, so distinct values never collide."""
    for shift, multiplier in _SCRAMBLE_STEPS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    values ^= values >> np.uint64(_LAST_SHIFT)
    return values
