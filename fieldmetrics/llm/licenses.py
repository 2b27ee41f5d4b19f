"""Detect licence notices with an exact set-similarity join between text blocks and templates.

A block matches a template if it contains a given fraction of the template's distinct words, in any order. Words are
sorted by ascending corpus frequency. A matching block must then contain one of the template's first few words (prefix
filter), enough template words overall (length filter), and enough of them after the first shared word (positional
filter); see Xiao, Wang, Lin and Yu, WWW 2008. Only candidate pairs that pass all three filters are verified.

Exact phrases, whose words must be consecutive, are matched in the same pass over the texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    monotonically_increasing_id,
    signum,
    sort_array,
    struct,
    transform,
)

from fieldmetrics.functions.matrices import array_literal
from fieldmetrics.llm.batches import map_texts
from fieldmetrics.operators.joins import join_lookup
from fieldmetrics.session import materialize_lookup, materialise
from fieldmetrics.sources.tables import literal_table

# Sentences from common licence notices, keyed by label.
TEMPLATES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ],
    "cc-by": ["licensed under a Creative Commons Attribution License"],
    "cc-by-nc": [
        "Licensed under CC BY-NC",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "cc-by-sa": ["Licensed under CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0": ["CC0 Public Domain Dedication"],
    "gpl": [
        "licensed under the GNU General Public License",
        "under the terms of the GNU General Public License",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}

# Lower-cases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# A block ends at a sentence-final line break or a blank line. Other line breaks are treated as line wrapping.
_BLOCK_END = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))")
_SCAN_SCHEMA = """n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels array<string>,
    blocks array<struct<start: bigint, tokens: array<int>>>"""


def words_of(text: bytes) -> list[bytes]:
    """Tokenise text into runs of ASCII letters, digits and non-ASCII characters, lower-casing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def scan_licenses(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    phrases: Mapping[str, str] | None = None,
    threshold: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Scan the full text of each document for ``templates`` (label to texts) and ``phrases`` (phrase to label).

    Each output row contains:

    - the document id and ``n_words``;
    - for phrase matches, ``n_base`` (occurrence count), ``first_word`` and ``last_word`` (zero-based word offsets of
      the first and last match, or null if there are none) and ``base_labels``;
    - ``matches``: (start, label, containment) for each block and template pair that meets ``threshold``;
    - ``labels``: the sorted union of the phrase and template labels;
    - ``score``: the maximum containment, or 1 if a phrase matched.

    Null and empty texts have no words, no labels and score 0. Duplicate rows are preserved, other columns are ignored,
    and empty input produces empty output.
    """
    word_sets = [
        (label, set(words_of(text.encode())))
        for label, texts in templates.items()
        for text in texts
    ]
    if (
        not 0 < threshold <= 1
        or not word_sets
        or not all(words for _, words in word_sets)
    ):
        raise ValueError("Give a threshold in (0, 1] and templates that have words.")
    token_ids = {
        word: idx
        for idx, word in enumerate(
            sorted(set().union(*(words for _, words in word_sets)))
        )
    }
    token_sets = [
        (label, [token_ids[word] for word in words]) for label, words in word_sets
    ]
    min_overlap = min(_min_overlap(len(words), threshold) for _, words in word_sets)
    patterns = [
        (b" %b " % b" ".join(words_of(phrase.encode())), label)
        for phrase, label in (phrases or {}).items()
    ]

    scan = map_texts(
        partial(_scan_text, numbers=token_ids, fewest=min_overlap, phrases=patterns),
        _SCAN_SCHEMA,
        text_column,
    )
    scanned = documents.select(col(id_column).alias("id"), scan.alias("scan"))
    scanned = materialise(
        scanned.select(monotonically_increasing_id().alias("row"), "id", "scan.*")
    )
    matches = _containment_join(
        scanned.select("row", inline("blocks")), token_sets, len(token_ids), threshold
    )
    match = struct("start", "label", "containment")
    per_row = matches.groupBy("row").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    joined = scanned.join(materialize_lookup(per_row), "row", "left").withColumn(
        "matches", coalesce("matches", array())
    )
    return joined.select(
        col("id").alias(id_column),
        *("n_words", "n_base", "first_word", "last_word", "base_labels", "matches"),
        sort_array(array_union("base_labels", "matches.label")).alias("labels"),
        greatest(array_max("matches.containment"), signum("n_base")).alias("score"),
    )


def _min_overlap(size: int, threshold: float) -> int:
    return math.ceil(Fraction(str(threshold)) * size)


def _scan_text(
    text: bytes,
    numbers: dict[bytes, int],
    fewest: int,
    phrases: list[tuple[bytes, str]],
) -> tuple:
    """Return a text's word count, phrase match statistics and candidate blocks.

    Blocks contain only the token ids of template words, since other words cannot contribute to an overlap.
    """
    blocks, block_texts, position = [], [], 0
    for words in filter(None, map(words_of, _BLOCK_END.split(text))):
        if len(template_words := numbers.keys() & words) >= fewest:
            blocks.append((position, [numbers[word] for word in template_words]))
        block_texts.append(b" ".join(words))
        position += len(words)
    padded_text = b" %b " % b" ".join(block_texts)
    matches = [
        (phrase, label)
        for phrase, label in phrases
        if phrase.strip() and phrase in padded_text
    ]
    return (
        position,
        sum(
            len(re.findall(b"(?=%b)" % re.escape(phrase), padded_text))
            for phrase, _ in matches
        ),
        min(
            (
                padded_text.count(b" ", 0, padded_text.find(phrase))
                for phrase, _ in matches
            ),
            default=None,
        ),
        max(
            (
                padded_text.count(b" ", 0, padded_text.rfind(phrase))
                for phrase, _ in matches
            ),
            default=None,
        ),
        sorted({label for _, label in matches}),
        blocks,
    )


def _containment_join(
    blocks: DataFrame,
    templates: list[tuple[str, list[int]]],
    vocab_size: int,
    threshold: float,
) -> DataFrame:
    """Return every (row, start, label, containment) match that meets the threshold.

    Only the counts of template words are collected to the driver.
    """
    counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    ranks = [0] * vocab_size
    for rank, token in enumerate(
        sorted(range(vocab_size), key=lambda token: counts.get(token, 0))
    ):
        ranks[token] = rank
    prefixes = literal_table(
        blocks.sparkSession,
        label=[label for label, _ in templates],
        template=[sorted(ranks[token] for token in tokens) for _, tokens in templates],
        required=[_min_overlap(len(tokens), threshold) for _, tokens in templates],
    ).selectExpr(
        "*",
        "posexplode(slice(template, 1, size(template) - required + 1)) AS (template_place, rank)",
    )

    rank_lookup = array_literal(ranks, "bigint")
    ranked = blocks.withColumn(
        "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
    )
    min_overlap = min(_min_overlap(len(tokens), threshold) for _, tokens in templates)
    probes = ranked.selectExpr(
        "*",
        f"posexplode(slice(tokens, 1, size(tokens) - {min_overlap} + 1)) AS (place, rank)",
    )
    candidates = (
        join_lookup(probes, prefixes, ["rank"], ["row", "start"])
        .filter("size(tokens) >= required")
        .filter(
            "least(size(tokens) - place, size(template) - template_place) >= required"
        )
    )
    # The join emits a pair once per shared prefix token; deduplicate by keeping only the row for the rarest token.
    verified = candidates.withColumn("shared", array_intersect("template", "tokens"))
    verified = verified.filter("size(shared) >= required AND array_min(shared) = rank")
    return verified.selectExpr(
        "row", "start", "label", "size(shared) / size(template) AS containment"
    )
