"""Language identification using rank-order profiles (Cavnar and Trenkle, SDAIR 1994).

A profile ranks the most frequent character n-grams of length one to three. Each text is assigned the language whose
profile has the smallest out-of-place distance from its own. N-grams are packed into integers at 21 bits per character,
so there are no hash collisions.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, desc, greatest, lit, pmod, xxhash64

from fieldmetrics.llm.batches import (
    expand_ranges,
    map_texts,
    pieces,
    run_starts,
    to_utf8_bytes,
)
from fieldmetrics.operators.windows import SALT_BUCKETS, top_n_per_group
from fieldmetrics.session import materialize_lookup, materialise

UNDETERMINED = "und"
PROFILE_SIZE = 2000
TEXT_NGRAMS = 300
MAX_LANGUAGES = 8000
TEXT_BATCH_SIZE = 64
_BITS = 21
_CHARACTER = (1 << 21) - 1
_SPACE = ord(" ")

NgramCounts = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: bytes) -> NgramCounts:
    """Return the sorted distinct n-grams of a text's lower-cased, space-padded words, and their counts."""
    return reduce(_merge_counts, map(_count_chunk_ngrams, pieces(text)))


def _sum_sorted_counts(ngrams: np.ndarray, counts: np.ndarray) -> NgramCounts:
    starts = run_starts(ngrams)
    return ngrams[starts], np.add.reduceat(counts, starts)


def _merge_counts(one: NgramCounts, other: NgramCounts) -> NgramCounts:
    ngrams = np.append(one[0], other[0])
    counts = np.append(one[1], other[1])
    order = np.argsort(ngrams, kind="stable")
    return _sum_sorted_counts(ngrams[order], counts[order])


def _count_chunk_ngrams(piece: bytes) -> NgramCounts:
    """Count the n-grams in one chunk. Only trigrams are sorted; shorter n-grams are derived from their prefixes."""
    code_points = np.frombuffer(
        f" {piece.decode(errors='replace').lower()}  ".encode("utf-32-le"), dtype="<u4"
    )
    letters = np.where(
        np.strings.isalpha(code_points.view("<U1")), code_points, _SPACE
    ).astype(np.int64)
    trigrams = np.sort(letters[:-2] << 2 * _BITS | letters[1:-1] << _BITS | letters[2:])
    trigrams, tri_counts = _sum_sorted_counts(
        trigrams, np.ones(len(trigrams), dtype=np.int64)
    )
    bigrams, bi_counts = _sum_sorted_counts(trigrams >> _BITS, tri_counts)
    unigrams, uni_counts = _sum_sorted_counts(bigrams >> _BITS, bi_counts)
    in_word = np.concatenate(
        [
            unigrams != _SPACE,
            bigrams != _SPACE << _BITS | _SPACE,
            trigrams >> _BITS & _CHARACTER != _SPACE,
        ]
    )
    ngrams = np.concatenate([unigrams, bigrams, trigrams])
    counts = np.concatenate([uni_counts, bi_counts, tri_counts])
    return ngrams[in_word], counts[in_word]


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles as parallel arrays sorted by n-gram: language ``owners[i]`` has ``grams[i]`` at rank ``ranks[i]``."""

    languages: list[str]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: bytes, text_ngrams: int) -> tuple[str, float]:
        """Return the nearest language and its score, 1 - distance / maximum distance.

        An n-gram missing from a profile incurs a penalty of ``size``.
        """
        return self.nearest(count_ngrams(text), text_ngrams)

    def nearest(self, ngram_counts: NgramCounts, text_ngrams: int) -> tuple[str, float]:
        """Like :meth:`identify`, but for precomputed n-gram counts."""
        ngrams, counts = ngram_counts
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[
            np.argsort(-counts, kind="stable")[: min(text_ngrams, self.size)]
        ]
        starts = np.searchsorted(self.grams, profile)
        match_counts = np.searchsorted(self.grams, profile, side="right") - starts
        entries = expand_ranges(starts, match_counts)
        out_of_place = np.abs(
            self.ranks[entries] - np.repeat(np.arange(len(profile)), match_counts)
        )
        similarity = np.bincount(
            self.owners[entries],
            self.size - out_of_place,
            minlength=len(self.languages),
        )
        return self.languages[similarity.argmax()], similarity.max() / (
            self.size * len(profile)
        )


def learn_profiles(
    documents: DataFrame,
    size: int = PROFILE_SIZE,
    label_column: str = "lang",
    text_column: str = "text",
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per language, using the full text of all its documents.

    Ties are broken by n-gram length (shortest first), then by code point. Duplicate rows are counted each time. Rows
    without a label or without letters are skipped, other columns are ignored, and empty input produces no profiles.

    ``max_languages`` limits the size of the model, which every task holds in memory. Exceeding it raises ``ValueError``
    rather than dropping labels, since it usually means the wrong column was passed.
    """
    return _build_profiles(
        _partial_ngram_counts(documents, label_column, text_column, lit(False)),
        size,
        max_languages,
    )


def _partial_ngram_counts(
    documents: DataFrame, label_column: str, text_column: str, held_out: Column
) -> DataFrame:
    """Return partial n-gram counts grouped by ``language``, ``held_out`` and ``gram``."""
    labelled = documents.filter(col(label_column).isNotNull()).select(
        col(label_column).cast("string").alias("language"),
        held_out.alias("held_out"),
        to_utf8_bytes(text_column).alias("text"),
    )
    return labelled.mapInArrow(
        _count_by_language,
        "language string, held_out boolean, gram bigint, count bigint",
    )


def _build_profiles(
    counts: DataFrame, size: int, max_languages: int
) -> LanguageProfiles:
    counts = counts.groupBy("language", "gram").agg(F.sum("count").alias("count"))
    order = [desc("count"), "gram"]
    salt = pmod(xxhash64("gram"), lit(SALT_BUCKETS))
    top_per_salt = top_n_per_group(
        counts.withColumn("salt", salt), ["language", "salt"], order, size, "rank"
    )
    ranked = top_n_per_group(top_per_salt, ["language"], order, size, "rank").select(
        "language", "gram", "rank"
    )
    entries = ranked.limit(max_languages * size + 1).toArrow().sort_by("gram")
    languages = sorted(entries["language"].unique().to_pylist())
    if len(languages) > max_languages:
        raise ValueError(
            f"The labels name more than {max_languages} languages; see max_languages."
        )
    language_ids = pc.index_in(
        entries["language"], pa.array(languages, pa.string())
    ).to_numpy()
    return LanguageProfiles(
        languages,
        entries["gram"].to_numpy(),
        language_ids,
        entries["rank"].to_numpy() - 1,
        size,
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        totals: dict[tuple[str, bool], NgramCounts] = defaultdict(
            lambda: count_ngrams(b"")
        )
        for start in range(0, len(batch), TEXT_BATCH_SIZE):
            texts_by_group = defaultdict(list)
            for row in batch.slice(start, TEXT_BATCH_SIZE).to_pylist():
                texts_by_group[row["language"], row["held_out"]].append(row["text"])
            for group, texts in texts_by_group.items():
                totals[group] = _merge_counts(
                    totals[group], count_ngrams(b" ".join(texts))
                )
        for group, (ngrams, counts) in totals.items():
            columns = [
                *(pa.repeat(value, len(ngrams)) for value in group),
                ngrams,
                counts,
            ]
            yield pa.record_batch(
                columns, names=["language", "held_out", "gram", "count"]
            )


def identify_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    text_ngrams: int = TEXT_NGRAMS,
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``lang_score`` (0 to 1) columns without a shuffle.

    The ``text_ngrams`` most frequent n-grams of the full text are compared, and ties are broken by language name.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if there are no profiles. Texts in
    an unknown script also score 0. Duplicate rows get identical results, and empty input produces empty output.
    """
    pred = map_texts(
        lambda text: profiles.identify(text, text_ngrams),
        "language string, score double",
        text_column,
    )
    return documents.withColumns(
        {"lang_pred": pred["language"], "lang_score": pred["score"]}
    )


def drop_unknown_languages(
    documents: DataFrame,
    mean_score_ratio: float = 0.66,
    min_score: float = 0.2,
    folds: int = 4,
    max_languages: int = MAX_LANGUAGES,
) -> DataFrame:
    """Filter ``documents`` (doc_id, text, lang) to those resembling a language in ``lang``, preserving all columns.

    A text must score at least ``min_score`` and at least ``mean_score_ratio`` times the mean held-out score of its
    nearest language. The threshold is relative because languages with thousands of characters score consistently low.
    The default is just above the score of gibberish in a language's own alphabet; lowering it retains more unusual
    prose but also admits gibberish.

    One in ``folds`` texts is held out and rescored against profiles trained only on the rest. The split is by text
    hash, so duplicates stay in the same fold. Profiles of low-resource languages overfit, so training scores would set
    the threshold too high. For a language with no held-out score, only ``min_score`` applies.

    All labelled documents are used for training, so even a language with one document is recognised. If there are no
    labels, no language is excluded. Texts that are null or have no letters are always dropped, duplicate rows are
    treated identically, and empty input produces empty output.
    """
    counts = _partial_ngram_counts(
        documents, "lang", "text", crc32(to_utf8_bytes("text")) % folds == 0
    )
    counts = materialise(
        counts.groupBy("language", "held_out", "gram").agg(
            F.sum("count").alias("count")
        )
    )
    profiles = _build_profiles(counts, PROFILE_SIZE, max_languages)
    if not profiles.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    train_profiles = _build_profiles(
        counts.filter("NOT held_out"), PROFILE_SIZE, max_languages
    )

    def score_text(text: bytes) -> tuple[str, float, float | None]:
        ngram_counts = count_ngrams(text)
        is_held_out = zlib.crc32(text) % folds == 0
        held_out_score = (
            train_profiles.nearest(ngram_counts, TEXT_NGRAMS)[1]
            if is_held_out
            else None
        )
        return *profiles.nearest(ngram_counts, TEXT_NGRAMS), held_out_score

    digest = xxhash64(documents["text"])
    pred = map_texts(
        score_text, "lang_pred string, lang_score double, held_out_score double", "text"
    ).alias("found")
    predictions = documents.select("doc_id", digest.alias("digest"), "lang", pred)
    scores = materialise(predictions.select("doc_id", "digest", "lang", "found.*"))
    held_out = scores.filter("held_out_score > 0").groupBy(
        col("lang").cast("string").alias("lang_pred")
    )
    thresholds = held_out.agg(
        F.round(mean_score_ratio * avg("held_out_score"), 6).alias("bar")
    )
    with_thresholds = scores.join(materialize_lookup(thresholds), "lang_pred", "left")
    below_threshold = with_thresholds.filter(
        col("lang_score") < greatest("bar", lit(min_score))
    )
    rejected = materialize_lookup(
        below_threshold.selectExpr("doc_id AS rejected_id", "digest").distinct()
    )
    is_rejected = documents["doc_id"].eqNullSafe(rejected["rejected_id"]) & (
        digest == rejected["digest"]
    )
    return documents.join(rejected, is_rejected, "left_anti")
