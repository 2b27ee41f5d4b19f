"""Encode text to token ids and decode it back with a SentencePiece BPE model, without a shuffle.

A merge cannot span two adjacent characters unless that bigram occurs in some vocabulary piece. Each batch of texts is
therefore split at all other positions into segments, mostly words, and only the distinct segments missing from the
task's cache go through the score-ordered merge queue. The sentencepiece library applies the model's normalization
rules and serves as a reference for validating the ids batch by batch; any mismatch fails the job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from typing import Literal
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col
from sentencepiece import SentencePieceProcessor

from fieldmetrics.llm.batches import run_starts, to_utf8_bytes
from fieldmetrics.llm.merges import (
    ADDS_PREFIX,
    CHARACTER_MAP,
    NORMALISER,
    TRIMS_SPACES,
    BpeVocabulary,
)
from fieldmetrics.sources.files import Folder

# What to validate against sentencepiece: nothing, each newly encoded segment, or also each full text and its decoding.
CheckMode = Literal["none", "segments", "texts"]

# Approximate sizes of a chunk of texts, each task's segment cache, and the overhead per cache entry.
_CHUNK_BYTES = 1 << 21
_MEMORY_BYTES = 96 << 20
_ENTRY_BYTES = 150
_PAIR_BITS = 20
# Appending this to a serialized model disables normalization, because protobuf uses the last value of a field.
_AS_GIVEN = bytes(
    [
        NORMALISER << 3 | 2,
        6,
        CHARACTER_MAP << 3 | 2,
        0,
        ADDS_PREFIX << 3,
        0,
        TRIMS_SPACES << 3,
        0,
    ]
)
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class TokenizerMismatchError(RuntimeError):
    """Raised when an encoding or decoding result differs from that of the sentencepiece library."""


def read_model(spark: SparkSession, path: str) -> bytes:
    """Read a model file from a local path, or from a URI on any file system that Spark can access."""
    if not urlparse(path).scheme:
        return Path(path).read_bytes()
    folder, _, name = path.rpartition("/")
    return bytes(Folder(spark, folder).read(name))


def encode_texts(
    df: DataFrame,
    model: bytes,
    column: str = "text",
    output: str = "ids",
    check: CheckMode = "segments",
) -> DataFrame:
    """Add each text's token ids as the column ``output``, without truncation, BOS/EOS tokens or sampling.

    Null and empty texts give an empty array, and each invalid UTF-8 byte is treated as U+FFFD. Merges with equal scores
    are applied leftmost first. Duplicate rows and other columns are preserved, except that an existing ``output``
    column is replaced. Empty input gives an empty result.
    """
    return df.withColumn(
        output,
        _make_batch_udf(_Codec.encode, "array<int>", model, check)(
            to_utf8_bytes(column)
        ),
    )


def decode_ids(
    df: DataFrame,
    model: bytes,
    column: str = "ids",
    output: str = "text",
    check: CheckMode = "segments",
) -> DataFrame:
    """Add the decoded text as the column ``output``. Rows and other columns are handled as in :func:`encode_texts`.

    Null and empty arrays give an empty string. Null and out-of-vocabulary ids are treated as the unknown token.
    """
    ids = coalesce(col(column).cast("array<bigint>"), array())
    return df.withColumn(
        output, _make_batch_udf(_Codec.decode, "string", model, check)(ids)
    )


def round_trip(
    df: DataFrame,
    model: bytes,
    column: str = "text",
    output: str = "tokens",
    check: CheckMode = "segments",
) -> DataFrame:
    """Run :func:`encode_texts` and :func:`decode_ids` in one pass. ``output`` is a struct (``ids``, ``decoded``)."""
    round_trip_udf = _make_batch_udf(
        _Codec.round_trip, "struct<ids: array<int>, decoded: string>", model, check
    )
    return df.withColumn(output, round_trip_udf(to_utf8_bytes(column)))


def _make_batch_udf(
    step: Callable[[_Codec, pa.Array], pa.Array],
    return_type: str,
    model: bytes,
    check: CheckMode,
) -> Callable[[Column], Column]:
    """Wrap ``step`` in an Arrow UDF. Loads the model on the driver so an unsupported one fails before any job runs."""
    BpeVocabulary(model)

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _Codec(model, check)
        for batch in batches:
            yield step(codec, batch)

    return process_batches


class _Codec:
    """Per-task encoder and decoder."""

    def __init__(self, model: bytes, check: CheckMode) -> None:
        self._vocabulary = BpeVocabulary(model)
        self._check = check
        self._library = SentencePieceProcessor(model_proto=model, num_threads=1)
        self._library_as_given = SentencePieceProcessor(
            model_proto=model + _AS_GIVEN, num_threads=1
        )
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0
        bigrams = "".join(
            {
                piece[i : i + 2]
                for piece in self._vocabulary.ids
                for i in range(len(piece) - 1)
            }
        )
        # A hash collision only skips a split, which cannot change the token ids.
        self._may_join = np.zeros(1 << _PAIR_BITS, bool)
        self._may_join[_hash_bigrams(_code_points(bigrams))[::2]] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a binary array of texts into lists of token ids."""
        chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // _CHUNK_BYTES
        bounds = [*run_starts(chunk_ids), len(texts)]
        encoded = [
            ids
            for start, stop in pairwise(bounds)
            for ids in self._encode_chunk(texts[start:stop].to_pylist())
        ]
        return pa.array(encoded, _TOKEN_IDS_TYPE)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids into texts."""
        vocab_size = len(self._vocabulary.pieces)
        unknown_id = self._vocabulary.unknown

        def decode_row(id_list: pa.Array) -> bytes:
            ids = id_list.to_numpy(zero_copy_only=False)
            ids = np.where((ids >= 0) & (ids < vocab_size), ids, unknown_id).astype(
                np.intp
            )
            text = self._vocabulary.decode(ids)
            if self._check == "texts":
                _check_matches_reference(
                    [ids], [text], [self._library.decode(ids.tolist())]
                )
            return text.encode()

        return pa.array(
            (decode_row(id_list.values) for id_list in id_lists), pa.string()
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Encode and then decode texts, returning both the token ids and the decoded texts."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _encode_chunk(self, texts: list[bytes]) -> list[np.ndarray]:
        normalized = [
            self._library.normalize(text).decode() if text else "" for text in texts
        ]
        characters = _code_points("".join(normalized))
        text_starts = np.cumsum([0, *map(len, normalized)])
        is_boundary = np.ones(len(characters) + 1, bool)
        is_boundary[1:-1] = ~self._may_join[_hash_bigrams(characters)]
        is_boundary[text_starts] = True
        offsets = np.flatnonzero(is_boundary)
        buffers = [
            None,
            pa.py_buffer(offsets * characters.itemsize),
            pa.py_buffer(characters),
        ]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        ).dictionary_encode()
        packed = np.array(self._packed_ids(segments.dictionary.to_pylist()), object)[
            segments.indices.to_numpy()
        ]
        encoded = [
            self._joined(packed[start:stop])
            for start, stop in pairwise(np.searchsorted(offsets, text_starts))
        ]
        if self._check == "texts":
            _check_matches_reference(
                texts, [ids.tolist() for ids in encoded], self._library.encode(texts)
            )
        return encoded

    def _joined(self, packed: np.ndarray) -> np.ndarray:
        """Concatenate the token ids of a text's segments, collapsing runs of unknown tokens even across segments."""
        ids = np.frombuffer(b"".join(packed.tolist()), np.int32)
        unknown_idx = np.flatnonzero(ids == self._vocabulary.unknown)
        return (
            np.delete(ids, unknown_idx[1:][np.diff(unknown_idx) == 1])
            if len(unknown_idx)
            else ids
        )

    def _packed_ids(self, segments: list[bytes]) -> list[bytes]:
        """Return packed token ids for distinct segments. Cache misses are encoded, then validated in one call."""
        if self._known_bytes > _MEMORY_BYTES:
            self._known, self._known_bytes = {}, 0
        cache_misses = [segment for segment in segments if segment not in self._known]
        texts = [segment.decode("utf-32-le") for segment in cache_misses]
        encoded = [self._vocabulary.encode(text) for text in texts]
        if self._check != "none":
            _check_matches_reference(
                texts, encoded, self._library_as_given.encode(texts)
            )
        self._known.update(
            zip(cache_misses, (np.array(ids, np.int32).tobytes() for ids in encoded))
        )
        self._known_bytes += sum(map(len, cache_misses)) + _ENTRY_BYTES * len(
            cache_misses
        )
        return [self._known[segment] for segment in segments]


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_bigrams(characters: np.ndarray) -> np.ndarray:
    """Compute a multiplicative hash of each pair of adjacent code points."""
    return (characters[:-1] * np.uint32(0x10DCD) + characters[1:]) * np.uint32(
        0x9E3779B1
    ) >> 32 - _PAIR_BITS


def _check_matches_reference(inputs: list, actual: list, expected: list) -> None:
    if actual != expected:
        mismatch = next(
            item
            for item, result, ref in zip(inputs, actual, expected, strict=True)
            if result != ref
        )
        raise TokenizerMismatchError(
            f"The sentencepiece library gives another result for {mismatch[:200]!r}."
        )
