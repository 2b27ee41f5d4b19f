"""Tests for licence scanning against a brute-force comparison of every block with every template."""

import random

import pytest

from fieldmetrics.llm.licenses import scan_licenses
from fieldmetrics.llm.queries import LICENSE_PHRASES
from tests.llm.rows import make_documents
from tests.support import values


@pytest.mark.parametrize(
    ("threshold", "either_join"),
    [(0.7, "broadcast"), (0.5, "shuffled")],
    indirect=["either_join"],
)
def test_candidate_filters_preserve_all_matches(spark, threshold, either_join):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(30)]
    templates = {
        f"t{size}": set(rng.sample(words, size)) for size in (2, 3, 5, 8, 10, 14, 20)
    }
    weights = [1 / rank for rank in range(2, 33)]
    texts = [
        [
            rng.choices([*words, "other"], weights, k=rng.randint(1, 50))
            for _ in range(4)
        ]
        for _ in range(100)
    ]
    expected = [
        sorted(
            (
                sum(map(len, blocks[:block_index])),
                label,
                len(template & set(block)) / len(template),
            )
            for block_index, block in enumerate(blocks)
            for label, template in templates.items()
            if len(template & set(block)) / len(template) >= threshold
        )
        for blocks in texts
    ]
    docs_df = make_documents(
        spark, [".\n".join(map(" ".join, blocks)) for blocks in texts]
    )
    result_df = scan_licenses(
        docs_df,
        {label: [" ".join(tokens)] for label, tokens in templates.items()},
        threshold=threshold,
    )
    assert (
        values(result_df.orderBy("doc_id"), "matches") == expected
        and sum(map(len, expected)) > 50
    )


def test_detects_phrases_and_notices_and_handles_edge_cases(spark):
    texts = [
        None,
        "",
        "CC-BY cc\nby, écc by cc_by; All rights.\nReserved",
        "x\n\n * Licensed under the\n * Apache License, Version 2.0.\nReleased under the MIT License.",
        "Released under the.\nMIT License.",
        "word " * 400_000
        + "This work is licensed under the GNU General Public License, version 3.",
    ]
    docs_df = make_documents(spark, texts)
    result_df = scan_licenses(
        docs_df.union(docs_df.filter("doc_id = 3")), phrases=LICENSE_PHRASES
    ).orderBy("doc_id")
    assert values(result_df.drop("doc_id", "matches")) == [
        *[(0, 0, None, None, [], [], 0)] * 2,
        (11, 4, 0, 8, ["cc-by", "reserved"], ["cc-by", "reserved"], 1),
        *[(14, 0, None, None, [], ["apache-2.0", "mit"], 1)] * 2,
        (5, 0, None, None, [], [], 0),
        (400_012, 1, 400_007, 400_007, ["gpl"], ["gpl"], 1),
    ]


def test_accepts_empty_input_and_rejects_empty_templates(spark):
    assert scan_licenses(make_documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="templates"):
        scan_licenses(make_documents(spark, []), {"blank": ["!"]})
