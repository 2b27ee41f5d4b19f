"""Latent semantic analysis of passages, using corpus-wide TF-IDF weights and a distributed randomised SVD.

Texts are split into fixed-length strides of words. A passage is two consecutive strides, so passages overlap by half.
Feature hashing maps words to a fixed number of terms, which bounds the data collected to the driver. The SVD uses
randomised subspace iteration (Halko, Martinsson and Tropp, SIAM Review 2011) on the matrix A of all corpus and
benchmark passages: each task multiplies its part of A'A by a tall-skinny matrix and the products are summed on the
cluster, so only the tall-skinny matrix is ever collected.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.llm import slabs
from fieldmetrics.llm.batches import pieces, segment_unspaced_scripts
from fieldmetrics.llm.word_hashing import hash_words
from fieldmetrics.session import materialise

NUM_TERMS = 1 << 18
PAD_TERM = NUM_TERMS
STRIDE = 16
# Longer benchmark items are split into equal-sized passages of at most this many words.
ITEM_PASSAGE_WORDS = 4 * STRIDE
# Working array sizes: passages per batch within a task, and per dense matrix multiplication.
PASSAGES_AT_ONCE, MULTIPLIED_AT_ONCE = 1024, 32
# Each SVD task emits a matrix regardless of its input size, so small partitions are coalesced: up to the first passage
# count, or up to the second if all cores still stay busy.
PASSAGES_PER_TASK = 4096
PASSAGES_PER_BUSY_TASK = 1 << 20
# Up to this many terms, A'A is computed in one scan; above it, each pass rescans the texts. The result is the same.
GRAM_TERMS = 8192
# Texts are buffered for tokenisation until either limit is reached.
BYTES_AT_ONCE, TEXTS_AT_ONCE = 1 << 19, 4096
# Rows per projection batch, small enough for their term vectors to stay in the CPU cache.
PROJECTION_BATCH_SIZE = 16
# Extra columns beyond the target rank, and the number of subspace iterations.
OVERSAMPLING, PASSES = 16, 3

_ASCII_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# UTF-8 patterns for Latin-1 symbols, general punctuation and CJK punctuation, keyed by lead byte.
_UNICODE_SEPARATORS = {
    b"\xc2": re.compile(rb"\xc2."),
    b"\xe2": re.compile(rb"\xe2[\x80\x81]."),
    b"\xe3": re.compile(rb"\xe3\x80."),
}
_WIDE_PUNCTUATION = re.compile(
    r"[\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65]"
)
# UTF-8 lead bytes of full-width punctuation and of scripts written without spaces.
_WIDE_LEAD_BYTES = b"\xe0\xe1\xe3\xe4\xe5\xe6\xe7\xe8\xe9\xef\xf0"


def iter_normalized_chunks(text: bytes) -> Iterator[bytes]:
    """Yield case-folded chunks of bounded size, with spaces replacing punctuation and separating all words."""
    for chunk in pieces(text):
        if chunk.isascii():
            yield chunk.translate(_ASCII_NORMALIZATION_TABLE)
            continue
        chunk = (
            chunk.decode(errors="replace")
            .casefold()
            .encode()
            .translate(_ASCII_NORMALIZATION_TABLE)
        )
        for lead_byte, pattern in _UNICODE_SEPARATORS.items():
            if lead_byte in chunk:
                chunk = pattern.sub(b" ", chunk)
        if any(lead_byte in chunk for lead_byte in _WIDE_LEAD_BYTES):
            chunk = segment_unspaced_scripts(
                _WIDE_PUNCTUATION.sub(" ", chunk.decode())
            ).encode()
        yield chunk


def word_hashes(text: bytes) -> np.ndarray:
    """Return a 64-bit hash of each word in a text, ignoring case and punctuation."""
    return hash_texts([text])[0]


def hash_texts(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Compute :func:`word_hashes` for multiple texts in a single batch."""
    normalized = [b" ".join(iter_normalized_chunks(text)) for text in texts]
    hashes, offsets = hash_words(b" ".join(normalized))
    bounds = np.searchsorted(
        offsets, np.cumsum([0, *(len(text) + 1 for text in normalized)])
    )
    return [hashes[start:end] for start, end in pairwise(bounds.tolist())]


def term_rows(
    texts: Sequence[np.ndarray], width: int, spare_rows: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' terms as padded rows of length ``width``, and the index of each text's first row.

    Each text is followed by ``spare_rows`` padding rows. Terms are deduplicated within a row so that a repeated word
    cannot dominate its neighbours.
    """
    row_offsets = np.cumsum(
        [0, *(math.ceil(len(words) / width) + spare_rows for words in texts)]
    )
    terms = np.full(row_offsets[-1] * width, PAD_TERM, dtype=np.int32)
    for start, words in zip((row_offsets * width).tolist(), texts):
        terms[start : start + len(words)] = words & NUM_TERMS - 1
    rows = np.sort(terms.reshape(-1, width), axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = PAD_TERM
    return rows, row_offsets[:-1]


@dataclass(frozen=True)
class Passages:
    """A batch of consecutive strides. Passage i spans strides i and i + 1; an empty stride follows each text."""

    strides: np.ndarray
    offset: int
    texts: list[np.ndarray]
    text_firsts: np.ndarray
    first_text: int

    def terms(self) -> np.ndarray:
        """Return each passage's terms. A passage starting with an empty stride only repeats part of the next one."""
        return np.hstack([self.strides[:-1], self.strides[1:]])

    def filled(self) -> np.ndarray:
        """Return a boolean mask of the passages that start inside a text."""
        return self.strides[:-1, 0] != PAD_TERM

    def words(self, margin: int) -> np.ndarray:
        """Return these strides' word hashes in order, with ``margin`` extra words on each side. Padding is 0."""
        window_start = self.offset * STRIDE - margin
        words = np.zeros(self.strides.size + 2 * margin, dtype=np.int64)
        starts = self.text_firsts * STRIDE - window_start
        for text_idx in range(
            max(np.searchsorted(starts, 0) - 1, 0), np.searchsorted(starts, len(words))
        ):
            position = max(starts[text_idx], 0)
            chunk = self.texts[text_idx][
                position - starts[text_idx] : len(words) - starts[text_idx]
            ]
            words[position : position + len(chunk)] = chunk
        return words

    def locate(self, passage: int) -> tuple[int, np.ndarray, int]:
        """Return the row index and word hashes of a passage's source text, and the passage's word offset in it."""
        idx = (
            int(self.text_firsts.searchsorted(self.offset + passage, side="right")) - 1
        )
        return (
            self.first_text + idx,
            self.texts[idx],
            int(self.offset + passage - self.text_firsts[idx]) * STRIDE,
        )


def split_passages(texts: pa.Array) -> Iterator[Passages]:
    """Split texts into passages and yield them in batches of bounded size."""
    buffer, buffered_bytes = [], 0
    for row_number, text in enumerate(texts, start=1):
        buffer.append(text.as_py())
        buffered_bytes += len(buffer[-1])
        if (
            buffered_bytes >= BYTES_AT_ONCE
            or len(buffer) == TEXTS_AT_ONCE
            or row_number == len(texts)
        ):
            words = hash_texts(buffer)
            strides, text_offsets = term_rows(words, STRIDE, spare_rows=1)
            for offset in range(0, len(strides) - 1, PASSAGES_AT_ONCE):
                stride_batch = strides[offset : offset + PASSAGES_AT_ONCE + 1]
                yield Passages(
                    stride_batch, offset, words, text_offsets, row_number - len(buffer)
                )
            buffer, buffered_bytes = [], 0


def corpus_rows(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield one row of terms per document passage, in batches of bounded size."""
    return (batch.terms()[batch.filled()] for batch in split_passages(texts))


def item_passages(words: np.ndarray) -> list[np.ndarray]:
    """Split the words of a benchmark item into passages."""
    return (
        np.array_split(words, math.ceil(len(words) / ITEM_PASSAGE_WORDS))
        if len(words)
        else []
    )


def item_rows(texts: pa.Array) -> Iterator[np.ndarray]:
    """Like :func:`corpus_rows`, but for a batch of benchmark items."""
    passages = (
        passage
        for text in texts
        for passage in item_passages(word_hashes(text.as_py()))
    )
    while batch := list(islice(passages, PASSAGES_AT_ONCE)):
        yield term_rows(batch, ITEM_PASSAGE_WORDS)[0]


def tfidf_norms(terms: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each passage's TF-IDF vector. A term occurs at most twice per passage, once per stride."""
    sorted_terms = np.sort(terms, axis=1)
    weights = idf.take(sorted_terms)
    duplicate_weights = weights[:, 1:] * (sorted_terms[:, 1:] == sorted_terms[:, :-1])
    return np.sqrt(
        np.vecdot(weights, weights)
        + 2 * np.vecdot(duplicate_weights, duplicate_weights)
    )


@dataclass(frozen=True)
class CorpusTermCounts:
    """The number of passages containing each term, and the total number of ``passages`` in the corpus."""

    frequencies: np.ndarray
    passages: int

    def idf(self, smoothing: int = 1) -> np.ndarray:
        """Return each term's IDF, adding ``smoothing`` to the passage count. The padding term gets 0."""
        return np.append(
            1 + np.log((smoothing + self.passages) / (1 + self.frequencies)), 0
        ).astype(np.float32)


def count_terms(
    texts: DataFrame, split_fn: Callable[[pa.Array], Iterator[np.ndarray]] = corpus_rows
) -> CorpusTermCounts:
    """Count the passages containing each term in the binary ``text`` column. Each task emits one total per term."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(NUM_TERMS + 1, dtype=np.int64)
        n_passages = 0
        for batch in batches:
            for rows in split_fn(batch["text"]):
                terms = np.sort(rows, axis=1)
                np.add.at(totals, terms[np.diff(terms, axis=1, prepend=-1) > 0], 1)
                n_passages += len(terms)
        totals[PAD_TERM] = n_passages
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "passages": totals[totals > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "term bigint, passages bigint"
    )
    table = (
        partial_counts.groupBy("term")
        .agg(F.sum("passages").alias("passages"))
        .toArrow()
    )
    totals = np.zeros(NUM_TERMS + 1, dtype=np.int64)
    totals[table["term"].to_numpy()] = table["passages"].to_numpy()
    return CorpusTermCounts(totals[:PAD_TERM], int(totals[PAD_TERM]))


@dataclass(frozen=True)
class LatentSpace:
    """Term embeddings. Each occurrence of a term adds ``term_vectors[slots[term]]`` to a passage's latent vector."""

    idf: np.ndarray
    slots: np.ndarray
    term_vectors: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project each padded row of terms into the latent space."""
        slots = self.slots.take(terms.T)
        vectors = np.empty(
            (len(terms), self.term_vectors.shape[1]), dtype=self.term_vectors.dtype
        )
        for start in range(0, len(terms), PROJECTION_BATCH_SIZE):
            rows = slice(start, start + PROJECTION_BATCH_SIZE)
            np.add.reduce(
                self.term_vectors.take(slots[:, rows], axis=0), out=vectors[rows]
            )
        return vectors


def fit_space(
    items: DataFrame,
    texts: DataFrame,
    corpus: CorpusTermCounts,
    rank: int,
    common_terms: int,
    seed: int,
) -> LatentSpace:
    """Fit the top ``rank`` SVD components on all passages of the benchmark ``items`` and the corpus ``texts``.

    Both inputs have a binary ``text`` column and are given equal total weight. The vocabulary consists of all benchmark
    terms and the ``common_terms`` most frequent corpus terms.
    """
    benchmark = count_terms(items, item_rows)
    by_frequency = np.argsort(-corpus.frequencies, kind="stable")
    is_common = (np.arange(NUM_TERMS) < common_terms) & (
        corpus.frequencies[by_frequency] > 0
    )
    vocabulary = by_frequency[is_common | (benchmark.frequencies[by_frequency] > 0)]
    idf = corpus.idf()
    slots = np.full(NUM_TERMS + 1, len(vocabulary), dtype=np.int32)
    slots[vocabulary] = np.arange(len(vocabulary))

    def map_passages(map_fn: Callable) -> DataFrame:
        def map_source(df: DataFrame, split_fn: Callable, passages: int) -> DataFrame:
            matrix = _PassageMatrix(
                split_fn, idf, slots, benchmark.passages / max(passages, 1)
            )
            return _coalesce_by_passages(df.select("text"), passages).mapInArrow(
                partial(map_fn, matrix), slabs.SCHEMA
            )

        return map_source(texts, corpus_rows, corpus.passages).union(
            map_source(items, item_rows, benchmark.passages)
        )

    gram = None
    if len(vocabulary) <= GRAM_TERMS:
        gram = materialise(slabs.sum_slabs(map_passages(_PassageMatrix.half_gram)))
        gram = gram.coalesce(texts.sparkSession.sparkContext.defaultParallelism)

    width = min(rank + OVERSAMPLING, len(vocabulary))
    product = np.random.default_rng(seed).standard_normal(
        (len(vocabulary), width), dtype=np.float32
    )
    for _ in range(PASSES):
        basis = np.linalg.qr(product).Q
        if gram is None:
            product = slabs.collect_sum(
                map_passages(partial(_PassageMatrix.gram_product, basis=basis))
            )
        else:
            product = slabs.collect_sum(
                gram.mapInArrow(partial(_symmetric_product, basis=basis), slabs.SCHEMA)
            )
    components = (
        basis @ np.linalg.eigh(basis.T @ product).eigenvectors[:, ::-1][:, :rank]
    )
    return LatentSpace(
        idf,
        slots,
        np.vstack([idf[vocabulary, None] * components, np.zeros_like(components[:1])]),
    )


def _coalesce_by_passages(texts: DataFrame, passages: int) -> DataFrame:
    parallelism = min(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(passages / PASSAGES_PER_TASK),
    )
    return texts.coalesce(
        max(parallelism, math.ceil(passages / PASSAGES_PER_BUSY_TASK), 1)
    )


@dataclass(frozen=True)
class _PassageMatrix:
    """The rows of A built from one partition's texts: unit TF-IDF vectors, each with the same ``weight`` in A'A."""

    cut: Callable[[pa.Array], Iterator[np.ndarray]]
    idf: np.ndarray
    slots: np.ndarray
    weight: float

    def _rows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each passage's slots (vocabulary indices) and its weight divided by its squared norm."""
        for batch in batches:
            for terms in filter(len, self.cut(batch["text"])):
                yield self.slots.take(terms), self.weight / np.square(
                    tfidf_norms(terms, self.idf)
                )

    def _slot_idf(self) -> np.ndarray:
        """Return the IDF of each slot. The last slot, used for padding and out-of-vocabulary terms, gets 0."""
        idf = np.zeros(self.slots[PAD_TERM] + 1, dtype=np.float32)
        in_vocabulary = self.slots < self.slots[PAD_TERM]
        idf[self.slots[in_vocabulary]] = self.idf[in_vocabulary]
        return idf

    def half_gram(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield slabs (row blocks) that sum to the lower triangular matrix L, where L + L' = A'A.

        Each slab ends at its last diagonal entry. Large partitions emit several partial sums, because a float32
        accumulator would eventually stop growing due to rounding.
        """
        rows = self._rows(batches)
        vocab_size = int(self.slots[PAD_TERM])
        idf = self._slot_idf()
        widths = np.minimum(
            (np.arange(vocab_size) // slabs.SLAB_HEIGHT + 1) * slabs.SLAB_HEIGHT,
            vocab_size,
        )
        offsets = np.append(0, np.cumsum(widths))
        for first_batch in rows:
            cells = np.zeros(offsets[-1], dtype=np.float32)
            for slots, weights in chain(
                [first_batch],
                islice(rows, 4 * PASSAGES_PER_BUSY_TASK // PASSAGES_AT_ONCE),
            ):
                _accumulate_pair_weights(cells, offsets, slots, weights)
            for start in range(0, vocab_size, slabs.SLAB_HEIGHT):
                end = widths[start]
                slab = cells[offsets[start] : offsets[end]].reshape(-1, end)
                yield slabs.pack(start, slab * idf[start:end, None] * idf[:end])

    def gram_product(
        self, batches: Iterator[pa.RecordBatch], basis: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Multiply A'A by ``basis`` without materialising A'A, and return the product as slabs."""
        product = np.zeros_like(basis)
        idf = self._slot_idf()
        for slots, weights in self._rows(batches):
            for start in range(0, len(slots), MULTIPLIED_AT_ONCE):
                batch_slots, scale = (
                    values[start : start + MULTIPLIED_AT_ONCE]
                    for values in (slots, weights)
                )
                row, position = np.nonzero(batch_slots < len(basis))
                unique_slots, column = np.unique(
                    batch_slots[row, position], return_inverse=True
                )
                counts = np.bincount(
                    row * len(unique_slots) + column,
                    minlength=len(batch_slots) * len(unique_slots),
                )
                vectors = (
                    counts.reshape(len(batch_slots), len(unique_slots)).astype(
                        np.float32
                    )
                    * idf[unique_slots]
                )
                product[unique_slots] += vectors.T @ (
                    vectors @ basis[unique_slots] * scale[:, None]
                )
        return slabs.cut(product)


def _accumulate_pair_weights(
    cells: np.ndarray, offsets: np.ndarray, slots: np.ndarray, weights: np.ndarray
) -> None:
    """Add each row's weight to ``cells`` for every pair of its slots, using half the weight on the diagonal."""
    lengths = np.count_nonzero(slots < len(offsets) - 1, axis=1)
    longest_first = np.argsort(-lengths)
    columns = np.sort(slots[longest_first], axis=1).T.astype(np.intp, order="C")
    # Cast inside the task: ``np.add.at`` takes a much slower path with the dtype object of an unpickled array.
    weights = weights[longest_first].astype(cells.dtype)
    for position in range(lengths.max()):
        n_rows = np.count_nonzero(lengths > position)
        increments = np.tile(weights[:n_rows], position + 1)
        increments[-n_rows:] /= 2
        np.add.at(
            cells,
            (
                offsets[columns[position, :n_rows]] + columns[: position + 1, :n_rows]
            ).ravel(),
            increments,
        )


def _symmetric_product(
    batches: Iterator[pa.RecordBatch], basis: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Given slabs of a lower triangular matrix L, return the product of (L + L') and ``basis`` as slabs."""
    product = np.zeros_like(basis)
    for start, slab in slabs.unpack(batches):
        end = start + len(slab)
        product[start:end] += slab @ basis[:end]
        product[:end] += slab.T @ basis[start:end]
    return slabs.cut(product)
