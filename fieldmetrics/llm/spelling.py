"""Group spelling variants by mapping each word to a much more frequent form at edit distance 1.

Two distinct words are one edit apart if and only if the lengths of their common prefix and common suffix sum to at
least the longer word's length minus one. Tasks vectorize both computations over padded matrices of code points.

Blocking limits comparisons to candidate pairs. If two words one edit apart first differ within a span of positions,
they match on everything before and after that span. Each word is therefore bucketed, for its own length and that length
plus one, by what remains after removing either half. Oversized buckets halve their span again, down to one position,
where the alphabet bounds the bucket size. Each matching pair is counted only in the bucket whose span contains its
first mismatch, and pairs are aggregated within the task, so they are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import isqrt
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    when,
    zeroifnull,
)

from fieldmetrics.operators.frames import union_all
from fieldmetrics.operators.joins import join_lookup
from fieldmetrics.session import materialise

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6

# A tile compares _TILE_WORDS x _TILE_WORDS word pairs, or fewer if that would exceed _TILE_CELLS array elements.
_TILE_WORDS, _TILE_CELLS = 48, 1 << 22
_PAD_CODE_POINT = b"\xff\xff\xff\xff"
_BUCKET_BYTES = 48
_NEAR_WORDS_SCHEMA = (
    "word string, n_near bigint, best struct<rarity: bigint, word: string>"
)


def extract_words(
    documents: DataFrame,
    min_length: int = MIN_LENGTH,
    letters: str = LATIN_LETTERS,
    id_column: str = "doc_id",
) -> DataFrame:
    """Return the id and ``word`` for every maximal run of at least ``min_length`` ``letters``, with A-Z lowercased.

    Null and empty texts produce no rows. Texts are never truncated.
    """
    tokens = regexp_extract_all("text", lit(f"{letters}{{{max(min_length, 1)},}}"), 0)
    token = col("run")
    is_ascii = octet_length(token) == length(token)
    word = when(is_ascii, lower(token)).otherwise(
        translate(token, ascii_uppercase, ascii_lowercase)
    )
    return documents.select(id_column, explode(tokens).alias("run")).select(
        id_column, word.alias("word")
    )


def group_variants(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    dominance: float = 5,
    bucket_words: int = 256,
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` code points and ``min_count`` rows to its canonical spelling.

    Returns one row per word, with its frequency in ``n``. ``n_near`` counts its neighbours: words that differ by one
    inserted, deleted or substituted code point. The most frequent neighbour (ties broken by code point order) is its
    ``form`` if that neighbour's count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null.
    ``root`` is the canonical spelling reached by following ``form`` transitively.

    Null words are skipped, duplicate rows are counted, and other columns are ignored. Empty input gives an empty
    result. ``bucket_words`` is the size above which a bucket is split and only affects performance.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more frequent than its variant, so dominance must be above 1."
        )
    counts = (
        words.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    vocabulary = materialise(counts.filter(col("n") >= min_count))
    combined = union_all([vocabulary, _find_near_words(vocabulary, bucket_words)])
    summary = combined.groupBy("word").agg(
        F.max("n").alias("n"),
        zeroifnull(F.sum("n_near")).alias("n_near"),
        F.min("best").alias("best"),
    )
    form = when(-col("best.rarity") >= dominance * col("n"), col("best"))
    with_forms = materialise(
        summary.withColumns({"form": form["word"], "form_n": -form["rarity"]}).drop(
            "best"
        )
    )
    with_roots = with_forms.join(_resolve_roots(with_forms), "word", "left")
    return with_roots.select(
        "word", "form", coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _resolve_roots(with_forms: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form, using pointer jumping.

    Each iteration doubles the path length covered. Counts strictly increase along a path, so there are no cycles.
    """
    paths = with_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = paths.selectExpr("word AS root", "root AS further")
        joined = materialise(join_lookup(paths, next_hops, ["root"], ["word"], "left"))
        paths = joined.selectExpr("word", "coalesce(further, root) AS root")
        if joined.filter("further IS NOT NULL").isEmpty():
            return paths


def _find_near_words(vocabulary: DataFrame, bucket_words: int) -> DataFrame:
    """Return a word's neighbour count and most frequent neighbour (``best``) for each bucket where it has any."""
    members = sort_array(
        collect_list(struct((-col("n")).alias("rarity"), "word"))
    ).alias("members")
    buckets = (
        _assign_buckets(vocabulary, bucket_words)
        .groupBy("bucket", "width", "start", "stop")
        .agg(members)
    )
    return buckets.filter("size(members) > 1").mapInArrow(
        _compare_buckets, _NEAR_WORDS_SCHEMA
    )


def _assign_buckets(vocabulary: DataFrame, bucket_words: int) -> DataFrame:
    """Assign words to buckets. ``width`` is the longer length in a pair; ``start`` and ``stop`` delimit the span."""
    entries = vocabulary.withColumn(
        "width", expr("explode(array(length(word), length(word) + 1))")
    )
    entries = entries.selectExpr("*", "0 AS start", "width AS stop")
    assigned = []
    while True:
        entries = _split_spans(entries)
        sizes = (
            entries.filter("stop - start > 1")
            .groupBy("bucket")
            .agg(count("*").alias("crowd"))
        )
        oversized = materialise(sizes.filter(col("crowd") > bucket_words))
        n_oversized = oversized.count()
        if not n_oversized:
            return union_all([*assigned, entries])
        joined = materialise(
            join_lookup(
                entries,
                oversized,
                ["bucket"],
                ["word"],
                "left",
                n_oversized * _BUCKET_BYTES,
            )
        )
        assigned.append(joined.filter("crowd IS NULL").drop("crowd"))
        entries = joined.filter("crowd IS NOT NULL")


def _split_spans(entries: DataFrame) -> DataFrame:
    """Split each entry's span in half, deriving each half's ``bucket`` key from the characters outside it."""
    midpoint = "int((start + stop) div 2)"
    halves = entries.selectExpr(
        "word",
        "n",
        "width",
        f"stack(2, start, {midpoint}, {midpoint}, stop) AS (start, stop)",
    )
    bucket = expr(
        "xxhash64(width, start, stop, left(word, start), right(word, width - stop))"
    )
    return halves.filter("start < stop").withColumn("bucket", bucket)


def _compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word's neighbours within a bucket and select the most frequent one.

    Buckets of the same width share their matrices. Members are sorted by descending frequency, so the best neighbour
    has the lowest index.
    """
    for batch in batches:
        for width in batch["width"].unique().to_pylist():
            buckets = batch.filter(pc.equal(batch["width"], width))
            members, bucket_ids = (
                buckets["members"].flatten(),
                buckets["members"].value_parent_indices().to_numpy(),
            )
            start, stop = (
                buckets[column].to_numpy()[bucket_ids] for column in ("start", "stop")
            )
            n_near = np.zeros(len(members), np.int64)
            best = np.full(len(members), len(members))
            for left, right, edit_pos in find_single_edit_pairs(
                members.field("word").to_pylist(), bucket_ids, width
            ):
                in_span = (start[left] <= edit_pos) & (edit_pos < stop[left])
                for word_idx, neighbour_idx in (
                    (left[in_span], right[in_span]),
                    (right[in_span], left[in_span]),
                ):
                    np.add.at(n_near, word_idx, 1)
                    np.minimum.at(best, word_idx, neighbour_idx)
            matched_idx = np.flatnonzero(n_near)
            columns = [
                members.field("word").take(matched_idx),
                n_near[matched_idx],
                members.take(best[matched_idx]),
            ]
            yield pa.record_batch(columns, names=["word", "n_near", "best"])


def find_single_edit_pairs(
    words: Sequence[str], bucket_ids: np.ndarray, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per tile, the index pairs of same-bucket words at edit distance 1 and their first mismatch positions.

    ``bucket_ids`` must be non-decreasing. Words in a bucket must be distinct and have ``width`` or ``width - 1`` code
    points. Only pairs whose longer word has length ``width`` are returned.
    """
    encoded = [word.encode("utf-32-le") for word in words]
    is_long = np.array([len(word) == width for word in words])
    padding = [b"" if long else _PAD_CODE_POINT for long in is_long]
    chars = _to_matrix(map(bytes.__add__, encoded, padding), width)
    reversed_chars = _to_matrix(map(bytes.__add__, padding, encoded), width)[
        :, ::-1
    ].copy()
    bucket_end = np.searchsorted(bucket_ids, bucket_ids, side="right")
    tile_size = max(1, min(_TILE_WORDS, isqrt(_TILE_CELLS // width)))
    for row_start in range(0, len(words), tile_size):
        rows = slice(row_start, row_start + tile_size)
        for col_start in range(row_start, bucket_end[rows][-1], tile_size):
            columns = slice(col_start, col_start + tile_size)
            prefix_len = (chars[rows, None] != chars[columns]).argmax(axis=2)
            suffix_len = (reversed_chars[rows, None] != reversed_chars[columns]).argmax(
                axis=2
            )
            is_candidate = (bucket_ids[rows, None] == bucket_ids[columns]) & (
                is_long[rows, None] | is_long[columns]
            )
            i, j = np.nonzero(
                np.triu(
                    is_candidate & (prefix_len + suffix_len >= width - 1),
                    row_start - col_start + 1,
                )
            )
            yield row_start + i, col_start + j, prefix_len[i, j]


def _to_matrix(rows: Iterator[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows), "<u4").reshape(-1, width)
