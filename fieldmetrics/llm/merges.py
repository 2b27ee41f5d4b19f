"""Encode and decode text with a SentencePiece byte-pair encoding (BPE) vocabulary."""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Iterator

import numpy as np

SPACE_MARK = "▁"

# Constants from the SentencePiece protobuf schema: piece types, the BPE model type, and the field numbers read here.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
BPE_MODEL_TYPE = 2
PIECES, TRAINER, NORMALISER, DENORMALISER = 1, 2, 3, 5
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
MODEL_TYPE, UNKNOWN_SURFACE = 3, 44
CHARACTER_MAP, ADDS_PREFIX, TRIMS_SPACES = 2, 3, 4

_INVALID_BYTE = re.compile("[\udc80-\udcff]")


class BpeVocabulary:
    """Pieces, scores and settings parsed from a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        sections = list(_iter_protobuf_fields(model))
        trainer, normaliser, denormaliser = (
            dict(
                _iter_protobuf_fields(
                    b"".join(body for number, body in sections if number == spec_number)
                )
            )
            for spec_number in (TRAINER, NORMALISER, DENORMALISER)
        )
        entries = [
            dict(_iter_protobuf_fields(body))
            for number, body in sections
            if number == PIECES
        ]
        self.pieces = [entry[PIECE_TEXT].decode() for entry in entries]
        self.kinds = np.array(
            [entry.get(PIECE_KIND, NORMAL) for entry in entries], np.int8
        )
        if (
            trainer.get(MODEL_TYPE) != BPE_MODEL_TYPE
            or UNUSED in self.kinds
            or denormaliser.get(CHARACTER_MAP)
        ):
            raise ValueError(
                "Only merge (BPE) models without unused pieces and denormalisation rules are supported."
            )
        self._adds_prefix = normaliser.get(ADDS_PREFIX, 1)
        self._trims_spaces = normaliser.get(TRIMS_SPACES, 1)

        self.ids = {
            self.pieces[piece_id]: piece_id
            for piece_id in self._of_kind(NORMAL, USER_DEFINED)
        }
        scores = [
            struct.unpack("<f", entry.get(PIECE_SCORE, bytes(4)))[0]
            for entry in entries
        ]
        self._costs = {text: -scores[piece_id] for text, piece_id in self.ids.items()}
        self.unknown = self._of_kind(UNKNOWN)[0]
        self._byte_ids = {
            int(self.pieces[piece_id][1:-1], 16): piece_id
            for piece_id in self._of_kind(BYTE)
        }
        self._fixed = {
            self.pieces[piece_id] for piece_id in self._of_kind(USER_DEFINED)
        }
        longest_first = "|".join(
            map(re.escape, sorted(self._fixed, key=len, reverse=True))
        )
        self._fixed_pattern = re.compile(f"({longest_first})")

        surfaces = {
            piece_id: text.replace(SPACE_MARK, " ").encode()
            for text, piece_id in self.ids.items()
        }
        surfaces |= {
            piece_id: bytes([value]) for value, piece_id in self._byte_ids.items()
        }
        surfaces[self.unknown] = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        self._surfaces = np.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(entries))], object
        )

    def _of_kind(self, *kinds: int) -> list[int]:
        return np.flatnonzero(np.isin(self.kinds, kinds)).tolist()

    def encode(self, normalised_text: str) -> list[int]:
        """Encode normalised text as ids. User-defined pieces are never split, and unknown symbols use byte fallback."""
        ids = []
        for part in (
            self._fixed_pattern.split(normalised_text)
            if self._fixed
            else (normalised_text,)
        ):
            for symbol in (part,) if part in self._fixed else self.merge(part):
                if symbol in self.ids:
                    ids.append(self.ids[symbol])
                elif self._byte_ids:
                    ids.extend(self._byte_ids[value] for value in symbol.encode())
                elif ids[-1:] != [self.unknown]:
                    ids.append(self.unknown)
        return ids

    def merge(self, text: str) -> list[str]:
        """Repeatedly merge the highest-scoring pair of adjacent symbols, taking the leftmost on a tie.

        Symbols are identified by their start offset. The heap stores each candidate pair as the span it covers, and an
        entry is stale once its two symbols no longer make up that span.
        """
        get_cost, size = self._costs.get, len(text)
        ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))
        heap = [
            (cost, i, i + 2)
            for i in range(size - 1)
            if (cost := get_cost(text[i : i + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (cost := get_cost(text[prev_starts[start] : end])) is not None:
                heapq.heappush(heap, (cost, prev_starts[start], end))
            if end < size and (cost := get_cost(text[start : ends[end]])) is not None:
                heapq.heappush(heap, (cost, start, ends[end]))
        return [text[start:end] for start, end in enumerate(ends[:size]) if end]

    def decode(self, ids: np.ndarray) -> str:
        """Decode ids to text. Control pieces produce no output, and each invalid UTF-8 byte becomes U+FFFD."""
        surfaces = self._surfaces[ids]
        kinds = self.kinds[ids]
        for i in (
            np.flatnonzero(kinds != CONTROL)
            if self._adds_prefix or self._trims_spaces
            else ()
        ):
            if kinds[i] in (NORMAL, USER_DEFINED) and self.pieces[ids[i]].startswith(
                SPACE_MARK
            ):
                surfaces[i] = surfaces[i][1:]
            if surfaces[i] or not self._trims_spaces:
                break
        return "".join(
            _decode_utf8(b"".join(run.tolist()))
            for run in np.split(surfaces, np.flatnonzero(kinds == CONTROL))
        )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a protobuf message: varints as integers, other values as raw bytes."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]
