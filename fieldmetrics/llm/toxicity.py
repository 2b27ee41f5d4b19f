"""Toxicity scoring with a weighted lexicon, which can be written by hand or learned from labelled texts.

Texts are normalized first to undo homoglyph and leetspeak obfuscation. An Aho-Corasick automaton then finds all terms
and exception phrases in a single pass. The weights of the terms not covered by an exception are summed and scaled by
text length.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bool_and,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    lit,
    regexp_extract_all,
    sort_array,
    transform,
    xxhash64,
)

from fieldmetrics.llm.batches import map_texts, segment_unspaced_scripts
from fieldmetrics.llm.sampling import bounded_sample
from fieldmetrics.operators.joins import join_lookup
from fieldmetrics.session import materialise

# Cyrillic, Greek and phonetic letters, keyed by the Latin letter they resemble; "" holds invisible characters.
# Uppercase letters are listed when they resemble a different letter than their lowercase form does.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲϹ",
    "d": "ԁđ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһΗ",
    "i": "іιıӀ",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "мμ",
    "n": "ηΝ",
    "o": "оοø",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υµ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ",
    "": "\u00ad\u200b\u200c\u200d\u2060\ufeff",
}
# Leetspeak substitutions within words. A 1 can mean either i or l, so it is left for the matcher to resolve.
SUBSTITUTIONS = str.maketrans(
    {"0": "o", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
)

# Training thresholds: a term's minimum document frequency, and the minimum ratio of its rate in toxic to clean texts.
MIN_TEXTS, MIN_LIFT = 2, 5
# Decay factor applied to a term's credit for a toxic text, once for each higher-ranked term in that text.
UNEXPLAINED_SHARE = 0.7
# A term is redundant if the same COMPANIONS higher-ranked terms are in the top LEADERS terms of all its toxic texts.
COMPANIONS, LEADERS = 2, 6
# Stems (prefixes) of these lengths are also candidate terms. Words longer than LONG_STEM are truncated to a stem, which
# still matches the full word.
STEM_LENGTHS, LONG_STEM = range(4, 9), 64

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_HOMOGLYPH = re.compile(f"[{''.join(_HOMOGLYPH_TO_LATIN)}]")
_ACCENTS = re.compile("[\u0300-\u036f]+")
_WORD = re.compile(r"[@$]?[^\W_]+(?:[@$]{1,2}[^\W_]+)*+")
_TWO_WORDS = re.compile(r"[^ ]* ?[^ ]*")


def _fold_ambiguous_chars(text: str) -> str:
    return text.replace("1", "i").replace("l", "i")


def _matches_spelling(text: str, spelling: str) -> bool:
    """Check that the strings differ only where either has a 1. Purely numeric text must match exactly."""
    is_number = text.strip().isdigit()
    return (
        text == spelling
        or not is_number
        and all(a == b or "1" in (a, b) for a, b in zip(text, spelling))
    )


def _replace_homoglyphs(text: str) -> str:
    return _HOMOGLYPH.sub(lambda match: _HOMOGLYPH_TO_LATIN[match[0]], text)


def fold(text: str) -> str:
    """Normalize text to lowercase, single-spaced words, replacing homoglyphs and leetspeak and stripping accents.

    Numbers are preserved. In scripts written without spaces, each character is treated as a word.
    """
    if not text.isascii():
        # NFKD and lowercasing alter some homoglyphs and expose others, so replace them both before and after.
        unaccented = _ACCENTS.sub(
            "", unicodedata.normalize("NFKD", _replace_homoglyphs(text))
        )
        text = segment_unspaced_scripts(
            unicodedata.normalize("NFC", _replace_homoglyphs(unaccented.lower()))
        )
    text = text.lower()
    words = _WORD.findall(text)
    return " ".join(
        [
            word if word.isalpha() or word.isdigit() else word.translate(SUBSTITUTIONS)
            for word in words
        ]
    )


@dataclass(frozen=True)
class Lexicon:
    """Positive ``weights`` for words or phrases, plus ``exceptions``: phrases within which matches are ignored.

    Entries match whole words, or prefixes if they end in ``*``. A text's density is the total weight of its hits
    divided by the square root of its word count. A density equal to ``threshold`` gives a score of 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    threshold: float = 0.1


class Matcher:
    """Aho-Corasick lexicon matcher. The automaton treats i, l and 1 as one symbol, and each match is then verified."""

    def __init__(self, lexicon: Lexicon):
        if not all(
            value > 0 for value in (lexicon.threshold, *lexicon.weights.values())
        ):
            raise ValueError("A lexicon's weights and threshold must be positive.")
        self.automaton = ahocorasick.Automaton()
        spellings_by_key = defaultdict(dict)
        for entry, weight in (
            *lexicon.weights.items(),
            *((phrase, math.inf) for phrase in lexicon.exceptions),
        ):
            if words := fold(entry):
                spelling = f" {words}" if entry.endswith("*") else f" {words} "
                spellings_by_key[_fold_ambiguous_chars(spelling)][spelling] = (
                    weight,
                    entry,
                )
        for key, spellings in spellings_by_key.items():
            self.automaton.add_word(key, spellings)
        self.automaton.make_automaton()

    def hits(self, folded: str) -> list[tuple[int, float, str]]:
        """Return the start offset, weight and lexicon entry of each hit in a text normalized by :func:`fold`.

        Matches contained in another match or in an exception are dropped. For identical spans, the lowest weight wins.
        """
        if not len(self.automaton):
            return []
        padded = f" {folded} "
        matches = {
            (end + 1 - len(spelling), -end, weight, entry)
            for end, spellings in self.automaton.iter(_fold_ambiguous_chars(padded))
            for spelling, (weight, entry) in spellings.items()
            if _matches_spelling(padded[end + 1 - len(spelling) : end + 1], spelling)
        }
        hits, max_end = [], -1
        for start, negated_end, weight, entry in sorted(matches):
            if -negated_end > max_end:
                max_end = -negated_end
                if weight < math.inf:
                    hits.append((start, weight, entry))
        return hits

    def measure(self, text: bytes) -> tuple[float, list[str]]:
        """Return a text's density and the distinct lexicon entries it matches."""
        folded = fold(text.decode(errors="replace"))
        hits = self.hits(folded)
        density = sum(weight for _, weight, _ in hits) / math.sqrt(
            folded.count(" ") + 1
        )
        return density, sorted({entry for _, _, entry in hits})

    def contexts(self, text: bytes) -> list[str]:
        """Return the distinct bigrams that the first word of each hit forms with the previous and next word."""
        folded = fold(text.decode(errors="replace"))
        bigrams = set()
        for start, _, _ in self.hits(folded):
            words = folded[
                folded.rfind(" ", 0, max(start - 1, 0))
                + 1 : _TWO_WORDS.match(folded, start).end()
            ].split()
            bigrams.update(map(" ".join, zip(words, words[1:])))
        return sorted(bigrams)


def _match_lexicon(lexicon: Lexicon, column: str) -> Column:
    return map_texts(
        Matcher(lexicon).measure, "density double, terms array<string>", column
    )


def score_toxicity(
    documents: DataFrame, lexicon: Lexicon, text_column: str = "text"
) -> DataFrame:
    """Add or replace the columns ``toxicity`` (0 to 1; toxic at 0.5 or above) and ``toxic_terms``.

    Texts are never truncated, and no shuffle is needed. Null and empty texts score 0, as do all texts if the lexicon is
    empty. Duplicate rows get equal scores. Empty input gives an empty result.
    """
    matches = _match_lexicon(lexicon, text_column)
    score = matches["density"] / (matches["density"] + lexicon.threshold)
    return documents.withColumns({"toxicity": score, "toxic_terms": matches["terms"]})


def learn_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 20_000,
    seed: int = 42,
) -> Lexicon:
    """Learn terms, weights, exceptions and threshold from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic).

    Training uses a seeded sample of at most ``rows_per_class`` documents per class and scores all their words on the
    cluster. Ties between terms prefer words over stems, then longer terms, then code point order. Ties between
    thresholds prefer the lowest. Labels other than 0 and 1 are skipped, conflicting labels resolve to toxic, and texts
    are deduplicated. Other columns are ignored. Returns an empty lexicon if either class is missing.
    """
    sample = _training_sample(documents, labels, rows_per_class, seed)
    n_toxic, n_clean = sample.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    if not n_toxic or not n_clean:
        return Lexicon({})
    weights = _choose_terms(_candidate_terms(sample, MIN_LIFT * n_toxic / n_clean))
    exceptions = _find_exception_phrases(sample, Matcher(Lexicon(weights)))
    densities = sample.select(
        _match_lexicon(Lexicon(weights, exceptions), "text")["density"], "toxic"
    ).toArrow()
    return Lexicon(
        weights,
        exceptions,
        _best_threshold(*(column.to_numpy() for column in densities.columns)),
    )


def _training_sample(
    documents: DataFrame, labels: DataFrame, rows_per_class: int, seed: int
) -> DataFrame:
    """Sample distinct normalized texts by class. The bounded set of ids is broadcast to avoid shuffling the corpus."""
    labels = labels.select("doc_id", col("toxic").cast("int").alias("toxic")).filter(
        "toxic IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    labels = materialise(labels.join(documents.select("doc_id").distinct(), "doc_id"))
    counts = dict(labels.groupBy("toxic").count().collect())
    toxic_ids, clean_ids = (
        bounded_sample(
            labels.filter(col("toxic") == label),
            "doc_id",
            rows_per_class,
            counts.get(label, 0),
            seed,
        )
        for label in (True, False)
    )
    sample = documents.select("doc_id", "text").join(
        broadcast(toxic_ids.unionByName(clean_ids)), "doc_id"
    )
    folded = map_texts(
        lambda text: fold(text.decode(errors="replace")), "string", "text"
    )
    return materialise(
        sample.withColumn("text", folded)
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _candidate_terms(sample: DataFrame, false_positive_cost: float) -> DataFrame:
    """Return each toxic text's discriminative words and stems as ``terms``, ranked best first.

    A term's ``support`` is its count of toxic texts, and its ``cost`` is its count of clean texts multiplied by
    ``false_positive_cost``.
    """
    truncate_expr = f"word -> if(length(word) > {LONG_STEM}, concat(left(word, {LONG_STEM}), '*'), word)"
    words = expr(
        f"array_distinct(transform(split(replace(text, '1', 'i'), ' '), {truncate_expr}))"
    )
    words_df = sample.select(
        "toxic", xxhash64("text").alias("text_id"), words.alias("words")
    )
    joined = concat(lit(" "), array_join("words", " "))
    stems = flatten(
        array(
            *(
                regexp_extract_all(joined, lit(f" ([^ ]{{{size}}})"))
                for size in STEM_LENGTHS
            )
        )
    )
    patterns = transform(array_distinct(stems), lambda stem: concat(stem, lit("*")))
    terms = words_df.select(
        "toxic", "text_id", explode(concat("words", patterns)).alias("term")
    ).filter("term <> ''")
    counts = terms.groupBy("term").agg(
        count_if("toxic").alias("support"),
        (count_if(~col("toxic")) * false_positive_cost).alias("cost"),
    )
    candidates = _prune_related_terms(
        materialise(counts.filter(f"support >= {MIN_TEXTS} AND support - cost >= 1"))
    )
    postings = join_lookup(terms.filter("toxic"), candidates, ["term"], ["text_id"])
    return postings.groupBy("text_id").agg(
        sort_array(collect_list("standing")).alias("terms")
    )


def _prune_related_terms(candidates: DataFrame) -> DataFrame:
    """Return each ``term`` with its sort key ``standing``, pruning terms outranked by their stems or extensions."""
    sort_fields = "cost - support AS loss, endswith(term, '*') AS is_stem, -length(term) AS brevity"
    ranked = candidates.selectExpr(
        "term", f"struct({sort_fields}, term, support, cost) AS standing"
    )
    stems = ", ".join(
        f"concat(left(rtrim('*', term), {size}), '*')" for size in STEM_LENGTHS
    )
    expanded = ranked.selectExpr(
        "standing", f"explode(array_distinct(array(term, {stems}))) AS term"
    )
    best_terms = (
        expanded.groupBy("term")
        .agg(F.min("standing").alias("standing"))
        .filter("term = standing.term")
    )
    covered = join_lookup(expanded, best_terms.select("term"), ["term"], ["standing"])
    flagged = covered.groupBy("standing").agg(
        bool_and(expr("term = standing.term")).alias("is_alone")
    )
    return flagged.filter("is_alone").select("standing.term", "standing")


def _choose_terms(candidates: DataFrame) -> dict[str, float]:
    """Select and weight the terms whose rank-discounted support exceeds their cost by at least 1.

    Benign words that only co-occur with toxic terms, as in many near-duplicates of one toxic text, are dropped as
    redundant or receive too little credit. Each text contributes at most 1 / (1 - ``UNEXPLAINED_SHARE``) in total,
    which bounds the number of terms. A term's weight is its support minus its cost, divided by its smoothed support.
    """
    ranked = candidates.selectExpr(
        f"slice(terms.term, 1, {LEADERS}) AS leaders",
        "posexplode(terms) AS (place, own)",
    )
    pairs = ranked.selectExpr(
        "own",
        "place",
        "explode(array_append(slice(leaders, 1, place), NULL)) AS leader",
    )
    pair_stats = pairs.groupBy("own", "leader").agg(
        count("*").alias("texts"),
        expr(
            f"sum(cast(pow({UNEXPLAINED_SHARE}, place) AS decimal(8,7))) AS explained"
        ),
    )
    term_stats = pair_stats.groupBy("own").agg(
        F.max("explained").alias("explained"),
        expr("count(if(texts = own.support, leader, NULL)) AS companions"),
    )
    selected = term_stats.filter(
        f"explained - own.cost >= 1 AND companions < {COMPANIONS}"
    ).select("own.*")
    return dict(
        sorted(
            selected.selectExpr(
                "term", f"(support - cost) / (support + {MIN_TEXTS})"
            ).collect()
        )
    )


def _find_exception_phrases(sample: DataFrame, matcher: Matcher) -> list[str]:
    """Return the bigrams around hits that occur in at least ``MIN_TEXTS`` clean texts and in no toxic text."""
    phrases = sample.select(
        "toxic",
        explode(map_texts(matcher.contexts, "array<string>", "text")).alias("phrase"),
    )
    counts = phrases.groupBy("phrase").agg(
        count("*").alias("texts"), F.max("toxic").alias("toxic")
    )
    exceptions = counts.filter(~col("toxic") & (col("texts") >= MIN_TEXTS))
    return sorted(row["phrase"] for row in exceptions.collect())


def _best_threshold(densities: np.ndarray, is_toxic: np.ndarray) -> float:
    """Return the midpoint between consecutive distinct densities that misclassifies the fewest training texts."""
    unique_densities, inverse = np.unique(
        np.append(densities, 0.0), return_inverse=True
    )
    if len(unique_densities) == 1:
        return Lexicon({}).threshold
    errors = np.cumsum(
        np.bincount(
            inverse[:-1], np.where(is_toxic, 1, -1), minlength=len(unique_densities)
        )
    )
    best_idx = errors[:-1].argmin()
    return float(unique_densities[best_idx : best_idx + 2].mean())
