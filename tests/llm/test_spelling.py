"""Test spelling variant grouping against a brute-force pairwise comparison. Words and typos are synthetic."""

import random
import re
from collections import Counter
from itertools import product
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from fieldmetrics.llm import queries, spelling
from tests.llm.rows import make_documents, table
from tests.support import values


def one_edit_apart(left: str, right: str) -> bool:
    short, long = sorted((left, right), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def reference_tokenize(text: str | None) -> list[str]:
    lowercased = (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.findall("[a-zÀ-ÿ]+", lowercased)


def reference_variants(
    counts: Counter, min_length: int = 6, min_count: int = 5, dominance: float = 5
) -> list[tuple]:
    vocab = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in vocab if one_edit_apart(word, other)]
        for word in vocab
    }
    best = {
        word: min(others, key=lambda other: (-vocab[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: candidate
        for word, candidate in best.items()
        if vocab[candidate] >= dominance * vocab[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sorted(
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            vocab.get(parents.get(w)),
        )
        for w, n in vocab.items()
    )


def run_group_variants(spark, counts: Counter, **options) -> list[tuple]:
    words_df = table(spark, "word string", [(word,) for word in counts.elements()])
    return sorted(
        values(
            spelling.group_variants(
                words_df.selectExpr("*", "'x' AS n", "1 AS form"), **options
            )
        )
    )


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("bucket_words", [3, 1_000])
def test_dense_random_vocabulary_matches_brute_force(spark, bucket_words):
    rng = random.Random(bucket_words)
    alphabet = "ab\0é￮\U0001d4b3"
    words = (
        "".join(rng.choices(alphabet, [6, 6, 1, 1, 1, 1], k=rng.randint(0, 8)))
        for _ in range(1_500)
    )
    counts = Counter({word: rng.choice([1, 2, 2, 4, 9, 20]) for word in words})
    options = {"min_length": 0, "min_count": 2, "dominance": 2}
    assert run_group_variants(
        spark, counts, bucket_words=bucket_words, **options
    ) == reference_variants(counts, **options)


def test_preferred_forms_require_five_times_the_count_and_resolve_transitively(spark):
    counts = Counter(
        harvest=625,
        harvust=125,
        harvus=25,
        hervus=5,
        hervuss=24,
        garden=25,
        warden=25,
        harden=5,
    )
    assert run_group_variants(spark, counts + Counter(arden=900, hardens=4)) == [
        ("garden", None, "garden", 25, 2, None),
        ("harden", "garden", "garden", 5, 2, 25),
        ("harvest", None, "harvest", 625, 1, None),
        ("harvus", "harvust", "harvest", 25, 2, 125),
        ("harvust", "harvest", "harvest", 125, 2, 625),
        ("hervus", "harvus", "harvest", 5, 2, 25),
        ("hervuss", None, "hervuss", 24, 1, None),
        ("warden", None, "warden", 25, 2, None),
    ]


def test_common_prefix_does_not_skew_buckets(spark):
    word_counts = [
        ("internationalis" + "".join(suffix), 1)
        for suffix in product("abcdefgh", repeat=4)
    ]
    vocab_df = table(spark, "word string, n bigint", word_counts).select("word", "n")
    bucket_sizes_df = (
        spelling._assign_buckets(vocab_df, bucket_words=64).groupBy("bucket").count()
    )
    assert bucket_sizes_df.selectExpr("max(count)").first()[0] <= 64
    variants_df = spelling.group_variants(vocab_df, min_count=1, bucket_words=64)
    assert values(variants_df.groupBy("n_near").count()) == [(4 * 7, 8**4)]


def test_tiling_emits_each_pair_in_large_bucket_once():
    words = [
        "".join(letters)
        for length in (4, 5)
        for letters in product("abc", repeat=length)
    ]
    tiles = spelling.find_single_edit_pairs(words, np.zeros(len(words), int), width=5)
    actual = [
        (words[i], words[j])
        for left_indices, right_indices, _ in tiles
        for i, j in zip(left_indices, right_indices)
    ]
    candidates = [
        (left, right)
        for i, left in enumerate(words)
        for right in words[i:]
        if len(right) == 5
    ]
    assert sorted(actual) == sorted(
        pair for pair in candidates if one_edit_apart(*pair)
    )


def test_extract_words_returns_whole_tokens_and_lowercases_only_ascii(spark):
    df = make_documents(
        spark, ["HARVEST's ÉCOLES, short Größer×2 naïveté9Yields", None, "", "ąąąąąąą"]
    )
    assert values(spelling.extract_words(df), "word") == [
        "harvest",
        "Écoles",
        "größer×",
        "naïveté",
        "yields",
    ]


def test_handles_nulls_long_words_and_empty_input(spark):
    long_word = "ab" * 100_000
    counts = Counter(
        {long_word: 25, long_word[1:]: 5, long_word[:-2] + "xy": 5, None: 9}
    )
    assert run_group_variants(spark, counts) == [
        (long_word, None, long_word, 25, 1, None),
        (long_word[:-2] + "xy", None, long_word[:-2] + "xy", 5, 0, None),
        (long_word[1:], long_word, long_word, 5, 1, 25),
    ]
    assert run_group_variants(spark, Counter()) == []
    with pytest.raises(ValueError, match="dominance"):
        run_group_variants(spark, Counter(), dominance=1)


def test_sample_documents_match_reference(spark, small_folder):
    texts = values(queries.read_table(spark, small_folder, "documents"), "text")
    counts = Counter(token for text in texts for token in reference_tokenize(text))
    assert sorted(
        values(queries.spelling_variants(spark, small_folder))
    ) == reference_variants(counts)
