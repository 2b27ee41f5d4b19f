"""Detect benchmark contamination in a corpus, including paraphrased items, using latent semantic retrieval.

Every document passage is projected into a shared latent space and compared with every benchmark passage by cosine
similarity. This retrieves copies and paraphrases regardless of word order. A short quotation or a paraphrase in common
words can have arbitrarily low similarity, so an inverted index of the items' words adds candidates for those cases. The
index never filters the candidates retrieved by cosine similarity.

Each candidate is then verified with lexical checks on its surrounding window: the longest common subsequence (LCS) with
the item, whether the answer is present, and whether the matched words are too rare to co-occur by chance. This finds
the same documents and items as checking every passage would. The corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from fieldmetrics.llm import latent
from fieldmetrics.llm.alignment import lcs_length, lcs_positions, has_common_ngram
from fieldmetrics.llm.batches import expand_ranges, run_starts, to_utf8_bytes
from fieldmetrics.llm.clues import Clue, SignatureIndex, rarest_words, ngram_keys
from fieldmetrics.llm.latent import (
    ITEM_PASSAGE_WORDS,
    PAD_TERM,
    STRIDE,
    NUM_TERMS,
    LatentSpace,
    Passages,
    split_passages,
    hash_texts,
    item_passages,
    term_rows,
    tfidf_norms,
)
from fieldmetrics.operators.frames import union_all
from fieldmetrics.session import materialize_lookup, materialise

# Number of items, or item passages, compared with a batch of document passages in one step.
ITEMS_AT_ONCE = 512
# An answer must match contiguously, so it is indexed under one key: its leading n-gram of up to this many words.
ANSWER_KEY_WORDS = 5
# A word's evidence weight is its IDF, clipped to these bounds. Smoothing stops a tiny corpus making all words common.
LIGHTEST_WORD = 2
HEAVIEST_WORD = 6
UNSEEN_PASSAGES = 30
_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "answer_found": pa.bool_(),
        "cosine": pa.float64(),
        "near_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection thresholds and search sizing parameters.

    Latent cosine similarity to an item's passage is measured relative to that of an exact copy. A passage is a
    candidate if it reaches ``min_cosine``, confirmed by its exact TF-IDF cosine, or if enough of the item's words occur
    around it. Regardless of item length, a candidate is a leak if

    - ``quoted_words`` consecutive words of the item occur verbatim, as in a truncated item;
    - a ``copy_overlap`` fraction of its words occur in order, or ``paraphrase_overlap`` if the answer is also present,
      and the match meets the ``evidence`` threshold; or
    - the exact TF-IDF cosine of a latent candidate reaches ``reordered_cosine``, the answer is present, a
      ``reordered_overlap`` fraction of the words occur in order, and the item's matched non-answer words, in any order,
      meet the highest ``evidence`` threshold.

    ``evidence`` lists the minimum total weight of the matched words and answer when zero, one, two or more of the
    item's words are missing; a common word has weight 2 and a rare one 6. As a result, neither "Why?" nor a stock
    phrase from an item is flagged. An item without an answer is treated as a completion task: its last
    ``closing_words`` words serve as the answer, and their weight is counted only once.

    Term weights are computed from all documents, and a single SVD with ``rank`` dimensions is fitted on every document
    and benchmark passage. Each corpus scan searches for about ``scan_bytes`` of benchmark text, and a task needs
    roughly twenty times that much memory.
    """

    min_cosine: float = 0.3
    copy_overlap: float = 0.65
    paraphrase_overlap: float = 0.45
    reordered_cosine: float = 0.5
    reordered_overlap: float = 0.15
    quoted_words: int = 13
    closing_words: int = 5
    evidence: tuple[float, ...] = (14, 20, 26, 32)
    rank: int = 256
    common_terms: int = 4096
    scan_bytes: int = 8 << 20
    seed: int = 42


@dataclass(frozen=True)
class _BenchmarkItem:
    """An item's word hashes and weights. ``answer_weight`` is zero when the item's last words serve as its answer."""

    item_id: int | None
    words: np.ndarray
    weights: np.ndarray
    answer: np.ndarray
    answer_weight: float

    @property
    def stretch(self) -> int:
        """The number of words covered by one check, counted from the start of the passage."""
        return max(2 * STRIDE, len(self.words) // 2)

    @property
    def reach(self) -> tuple[int, int]:
        """The search window for the item's text, in words before and after the start of the passage."""
        return len(self.words), self.stretch + len(self.words)

    @property
    def answer_reach(self) -> tuple[int, int]:
        """The search window for the answer, in words before and after the start of the passage."""
        (before, after), padding = self.reach, len(self.answer) + STRIDE
        return before + padding, after + padding


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    answer_column: str | None = None,
) -> DataFrame:
    """Find ``benchmark`` items (item_id, text) leaked in ``documents`` (doc_id, text), returning one row per pair.

    Each row has the integer ids and describes the best match: ``overlap`` (the fraction of the item's words matched
    in order), ``answer_found``, ``cosine`` and ``near_word`` (the 0-based word offset of the passage). Matches are
    ranked by those four columns in order, so ties go to the last match in the document.

    Case and punctuation are ignored, texts are searched in full, and in scripts without spaces each character is a
    word. Null and empty texts never match, and items with no words are skipped. Duplicate rows on either side produce
    one result; distinct items with identical text are all reported. Other columns are ignored, and empty input produces
    empty output.
    """
    texts = documents.select(
        F.col("doc_id").cast("bigint").alias("id"), to_utf8_bytes("text").alias("text")
    )
    items = benchmark.select(to_utf8_bytes("text").alias("text")).distinct()
    term_counts = latent.count_terms(texts)
    leak_dfs = [documents.sparkSession.createDataFrame(_LEAKS_SCHEMA.empty_table())]
    space = None
    weights = np.clip(term_counts.idf(UNSEEN_PASSAGES), LIGHTEST_WORD, HEAVIEST_WORD)
    for block in _iter_item_blocks(benchmark, answer_column, weights, settings):
        space = space or latent.fit_space(
            items,
            texts,
            term_counts,
            settings.rank,
            settings.common_terms,
            settings.seed,
        )
        scan = partial(_scan_for_leaks, search=_LeakSearch(space, block, settings))
        leak_dfs.append(
            materialise(texts.mapInArrow(scan, from_arrow_schema(_LEAKS_SCHEMA)))
        )
    best_match = F.max(struct(*_LEAKS_SCHEMA.names[2:])).alias("best")
    return (
        union_all(leak_dfs)
        .groupBy("doc_id", "item_id")
        .agg(best_match)
        .select("doc_id", "item_id", "best.*")
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    answer_column: str | None = None,
) -> DataFrame:
    """Drop documents whose id is reported by :func:`find_leaks`, keeping all columns. Null ids compare as equal."""
    leaked = materialize_lookup(
        find_leaks(documents, benchmark, settings, answer_column)
        .select("doc_id")
        .distinct()
    )
    return documents.join(
        leaked, documents["doc_id"].eqNullSafe(leaked["doc_id"]), "left_anti"
    )


def _iter_item_blocks(
    benchmark: DataFrame,
    answer_column: str | None,
    weights: np.ndarray,
    settings: LeakSettings,
) -> Iterator[list[_BenchmarkItem]]:
    """Collect items one size-bounded block at a time, skipping those that can never meet the evidence threshold."""
    answer = to_utf8_bytes(answer_column) if answer_column else lit(b"")
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"),
        to_utf8_bytes("text").alias("text"),
        answer.alias("answer"),
    )
    total_bytes = items_df.agg(F.sum(length("text") + length("answer"))).first()[0] or 0
    n_blocks = math.ceil(total_bytes / settings.scan_bytes)
    for block in range(n_blocks):
        items = []
        block_df = items_df.where(
            pmod(xxhash64(*items_df.columns), lit(n_blocks)) == block
        ).where("length(text) > 0")
        rows = sorted(block_df.distinct().collect(), key=lambda row: row["text"])
        hashed = (
            hash_texts([bytes(row[column]) for row in rows])
            for column in ("text", "answer")
        )
        for (item_id, *_), words, answer_words in zip(rows, *hashed):
            item_answer = (
                answer_words if len(answer_words) else words[-settings.closing_words :]
            )
            item = _BenchmarkItem(
                item_id,
                words,
                weights[words & NUM_TERMS - 1],
                item_answer,
                weights[answer_words & NUM_TERMS - 1].sum(),
            )
            if len(words) and item.weights.sum() + item.answer_weight >= min(
                settings.evidence
            ):
                items.append(item)
        if items:
            yield items


def _item_passage_terms(items: list[_BenchmarkItem]) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms of every passage in ``items``, and the number of passages per item."""
    passages_by_item = [item_passages(item.words) for item in items]
    terms, _ = term_rows(
        [passage for passages in passages_by_item for passage in passages],
        ITEM_PASSAGE_WORDS,
    )
    return terms, np.array([len(passages) for passages in passages_by_item])


def _scan_for_leaks(
    batches: Iterator[pa.RecordBatch], search: _LeakSearch
) -> Iterator[pa.RecordBatch]:
    """Yield the leaks in batches of (id, text), skipping candidates in a span already flagged for the same item."""
    for batch in batches:
        leaks, skip_until = [], {}
        for passages in split_passages(batch["text"]):
            for passage, item, cosine, is_similar in search.candidates(passages):
                row, words, start = passages.locate(passage)
                is_new = start >= skip_until.get((row, id(item)), 0)
                if is_new and (match := search.check(item, words, start, is_similar)):
                    skip_until[row, id(item)] = start + item.stretch
                    leaks.append(
                        (batch["id"][row].as_py(), item.item_id, *match, cosine, start)
                    )
        yield pa.RecordBatch.from_struct_array(
            pa.array(leaks, pa.struct(_LEAKS_SCHEMA))
        )


class _WordIndex:
    """Indexes the word matches required by each rule in :meth:`_LeakSearch.check` that ignores cosine similarity."""

    def __init__(
        self, items: list[_BenchmarkItem], idf: np.ndarray, settings: LeakSettings
    ) -> None:
        def overlap_signature(min_overlap: float, item: _BenchmarkItem) -> Clue:
            n_words = len(item.words)
            min_matches = next(
                (
                    count
                    for count in range(1, n_words)
                    if count / n_words >= min_overlap
                ),
                n_words,
            )
            return Clue(*rarest_words(item.words, min_matches, idf), *item.reach)

        def answer_signature(n: int, item: _BenchmarkItem) -> Clue:
            prefix = item.answer[:ANSWER_KEY_WORDS]
            return Clue(
                ngram_keys(prefix, n) if len(prefix) == n else prefix[:0],
                1,
                *item.answer_reach,
            )

        self.quoted_words = settings.quoted_words
        self.margin = max(max(item.answer_reach) for item in items)
        self.copies = SignatureIndex(
            [overlap_signature(settings.copy_overlap, item) for item in items]
        )
        self.paraphrases = SignatureIndex(
            [overlap_signature(settings.paraphrase_overlap, item) for item in items]
        )
        ngram_sizes = {min(len(item.answer), ANSWER_KEY_WORDS) for item in items}
        self.answers = {
            n: SignatureIndex([answer_signature(n, item) for item in items])
            for n in ngram_sizes
        }
        self.quotations = SignatureIndex(
            [
                Clue(ngram_keys(item.words, self.quoted_words), 1, *item.reach)
                for item in items
            ]
        )

    def look_up(self, passages: Passages) -> np.ndarray:
        """Return the pairs that could be leaks regardless of cosine similarity, possibly with duplicates.

        Each pair is encoded as item index * number of passages + passage index.
        """
        n_passages = len(passages.strides) - 1
        words = passages.words(self.margin)
        layout = (self.margin, n_passages)
        pairs_by_size = [
            index.fits(ngram_keys(words, n), *layout)
            for n, index in self.answers.items()
        ]
        answer_pairs = paraphrase_pairs = np.concatenate(pairs_by_size)
        if len(answer_pairs):
            overlap_pairs = self.paraphrases.fits(
                words, *layout, among=answer_pairs // n_passages
            )
            paraphrase_pairs = np.intersect1d(
                answer_pairs, overlap_pairs, assume_unique=True
            )
        quote_pairs = self.quotations.fits(
            ngram_keys(words, self.quoted_words), *layout
        )
        return np.concatenate(
            [self.copies.fits(words, *layout), paraphrase_pairs, quote_pairs]
        )


class _LeakSearch:
    """Retrieves and verifies candidates for one block of items within a task. A target is a passage of an item."""

    def __init__(
        self, space: LatentSpace, items: list[_BenchmarkItem], settings: LeakSettings
    ):
        self.space = space
        self.items = items
        self.settings = settings
        self.targets, self.n_targets = _item_passage_terms(items)
        self.first_targets = np.cumsum(self.n_targets) - self.n_targets
        self.owners = np.repeat(np.arange(len(items)), self.n_targets)
        self.target_norms = tfidf_norms(self.targets, space.idf)
        vectors = space.project(self.targets)
        latent_norms = np.maximum(
            np.linalg.norm(vectors, axis=1), np.finfo(np.float32).tiny
        )
        self.directions = vectors / latent_norms[:, None]
        self.thresholds = settings.min_cosine * (
            latent_norms / self.target_norms
        ).astype(np.float32)
        self.index = _WordIndex(items, space.idf, settings)
        # With no more targets than dimensions, precompute the product of the term vectors and the target directions.
        if len(self.targets) <= vectors.shape[1]:
            self.space = replace(
                space, term_vectors=space.term_vectors @ self.directions.T
            )
            self.directions = None

    def candidates(
        self, passages: Passages
    ) -> Iterator[tuple[int, _BenchmarkItem, float, bool]]:
        """Yield (passage index, item, latent cosine, whether the exact cosine reaches ``reordered_cosine``).

        A passage's vector is the sum of its two stride vectors.
        """
        is_filled = passages.filled()
        terms = passages.terms()
        norms = np.where(is_filled, tfidf_norms(terms, self.space.idf), np.inf).astype(
            np.float32
        )
        stride_vectors = self.space.project(passages.strides)
        vectors = stride_vectors[:-1] + stride_vectors[1:]
        vectors /= norms[:, None]
        retrieved_pairs, similar_pairs = map(
            np.concatenate, zip(*self._retrieve(vectors, terms, norms))
        )
        pairs = np.unique(
            np.concatenate(
                [retrieved_pairs, similar_pairs, self.index.look_up(passages)]
            )
        )
        pairs = pairs[is_filled[pairs % len(is_filled)]]
        if not len(pairs):
            return
        (items, rows), is_similar = np.divmod(pairs, len(is_filled)), np.isin(
            pairs, similar_pairs
        )
        for block in np.split(
            np.arange(len(pairs)), run_starts(items)[ITEMS_AT_ONCE::ITEMS_AT_ONCE]
        ):
            columns = (
                rows[block],
                items[block],
                self._cosines(vectors, rows[block], items[block]),
                is_similar[block],
            )
            for passage, item, *similarity in zip(
                *(column.tolist() for column in columns)
            ):
                yield passage, self.items[item], *similarity

    def _retrieve(
        self, vectors: np.ndarray, terms: np.ndarray, norms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each block of targets, yield the candidate pairs and the pairs that reach ``reordered_cosine``."""
        for offset in range(0, len(self.targets), ITEMS_AT_ONCE):
            block = slice(offset, offset + ITEMS_AT_ONCE)
            above_threshold = self._along(vectors, block) > self.thresholds[block]
            rows, targets = np.divmod(
                np.flatnonzero(above_threshold), above_threshold.shape[1]
            )
            targets += offset
            exact_cosine = (
                self._dot_products(terms[rows], targets)
                / norms[rows]
                / self.target_norms[targets]
            )
            pairs = self.owners[targets] * len(vectors) + rows
            yield pairs[exact_cosine >= self.settings.min_cosine], pairs[
                exact_cosine >= self.settings.reordered_cosine
            ]

    def _along(self, vectors: np.ndarray, targets: np.ndarray | slice) -> np.ndarray:
        """Return the latent cosine between each row of ``vectors`` and each of the given targets."""
        return (
            vectors[:, targets]
            if self.directions is None
            else vectors @ self.directions[targets].T
        )

    def _cosines(
        self, vectors: np.ndarray, rows: np.ndarray, items: np.ndarray
    ) -> np.ndarray:
        """Return the maximum latent cosine over the item's targets for each (row, item) pair."""
        targets = expand_ranges(self.first_targets[items], self.n_targets[items])
        pair_ids = np.repeat(np.arange(len(items)), self.n_targets[items])
        (unique_rows, row), (unique_targets, col) = (
            np.unique(ids, return_inverse=True) for ids in (rows, targets)
        )
        cosines = self._along(vectors[unique_rows], unique_targets)[row[pair_ids], col]
        return np.maximum.reduceat(cosines, run_starts(pair_ids))

    def _dot_products(self, terms: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the TF-IDF dot product of each row of ``terms`` with the corresponding target in ``targets``."""
        unique_targets = np.unique(targets)
        query_keys = targets[:, None] * (PAD_TERM + 1) + terms
        target_keys = np.sort(
            unique_targets[:, None] * (PAD_TERM + 1) + self.targets[unique_targets],
            axis=None,
        )
        is_shared = (
            np.append(target_keys, -1)[np.searchsorted(target_keys, query_keys)]
            == query_keys
        )
        return (np.square(self.space.idf[terms]) * is_shared).sum(axis=1)

    def check(
        self, item: _BenchmarkItem, words: np.ndarray, start: int, is_similar: bool
    ) -> tuple[float, bool] | None:
        """Return (overlap, answer_found) if ``item`` leaks around the passage at word offset ``start``, else None."""

        def get_window(before: int, after: int) -> np.ndarray:
            return words[max(start - before, 0) : start + after]

        item_words = item.words.tolist()
        window = get_window(*item.reach).tolist()
        has_answer = item.answer.tobytes() in get_window(*item.answer_reach).tobytes()
        settings = self.settings
        answer_weight = item.answer_weight if has_answer else 0
        n_shared = sum(map(set(window).__contains__, item_words))
        if (
            not has_answer
            and n_shared < settings.quoted_words
            and n_shared / len(item_words) < settings.copy_overlap
        ):
            return None
        lcs_len = lcs_length(item_words, window)
        overlap = lcs_len / len(item_words)

        def has_lcs_evidence() -> bool:
            min_weight = settings.evidence[
                min(len(item_words) - lcs_len, len(settings.evidence) - 1)
            ]
            return (
                item.weights[lcs_positions(item_words, window)].sum() + answer_weight
                >= min_weight
            )

        def has_unordered_evidence() -> bool:
            prompt_slice = (
                slice(None) if item.answer_weight else slice(-len(item.answer))
            )
            return item.weights[prompt_slice][
                np.isin(item.words[prompt_slice], window)
            ].sum() >= max(settings.evidence)

        is_leak = (
            (
                lcs_len >= settings.quoted_words
                and has_common_ngram(item_words, window, settings.quoted_words)
            )
            or (
                overlap
                >= (
                    settings.paraphrase_overlap if has_answer else settings.copy_overlap
                )
                and has_lcs_evidence()
            )
            or (
                is_similar
                and has_answer
                and overlap >= settings.reordered_overlap
                and has_unordered_evidence()
            )
        )
        return (overlap, has_answer) if is_leak else None
