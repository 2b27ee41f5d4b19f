"""Tests for the corpus pipeline, using synthetic documents with a test case for each stage."""

import base64
import random
from collections import Counter
from string import ascii_lowercase

import pytest

import corpus_pipeline
from fieldmetrics.llm import queries
from tests.llm.rows import TextGenerator, table
from tests.support import values

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN, TOXIC = range(150), range(150, 170)
NULL, BLANK, FOREIGN, COPY, NEAR_COPY, LEAK, LONG = range(170, 177)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    text_gen = TextGenerator(14)
    data_dir = tmp_path_factory.mktemp("corpus")
    item, texts = text_gen.text(30), [
        text_gen.text(60 if doc_id else 2_000) for doc_id in CLEAN
    ]
    texts += [f"{text_gen.text(30)} zlug {text_gen.text(30)} quoz" for _ in TOXIC]
    texts += [
        None,
        "",
        "漢字",
        texts[1],
        texts[0] + " more",
        f"{text_gen.text(99)} {item}",
        f"{text_gen.text(999)} " * 200,
    ]
    sources = ("a", "b", None)
    rows = [
        (i, text, None if i in (2, FOREIGN) else "aa", sources[i % 3], None)
        for i, text in enumerate(texts)
    ]
    tables = {
        "documents": table(spark, DOCUMENT_SCHEMA, [*rows, rows[3]]),
        "labels": table(
            spark,
            "doc_id bigint, toxic int",
            [(i, int(i in TOXIC)) for i in range(165)],
        ),
        "benchmark": table(spark, "item_id bigint, text string", [(1, item)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, source, monkeypatch):
    stage_inputs = []

    def capture_input(stage):
        def wrapper(session, docs_df, data_dir):
            stage_inputs.append(docs_df)
            return stage(session, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    mix_df = corpus_pipeline.run(spark, source)
    ids = [set(values(docs_df, "doc_id")) for docs_df in stage_inputs]
    assert [a - b for a, b in zip(ids, ids[1:])] == [
        set(TOXIC),
        {NULL, BLANK, FOREIGN},
        {COPY, NEAR_COPY},
        {LEAK},
    ]
    assert Counter(stage_inputs[-1].collect()) == Counter(
        row for row in stage_inputs[0].collect() if row.doc_id in (*CLEAN, LONG)
    )
    assert mix_df.columns == [*stage_inputs[0].columns, "repetition"]
    assert set(values(mix_df, "doc_id")) == ids[-1] and set(
        values(mix_df, "repetition")
    ) == {1, 2}


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_empty_input(spark, source, stage):
    assert stage(spark, table(spark, DOCUMENT_SCHEMA, []), source).isEmpty()


def test_mix_sources_overwrites_existing_repetition_column(spark, source):
    docs_df = table(
        spark, DOCUMENT_SCHEMA, [(i, "two words", "aa", "a", None) for i in range(2)]
    )
    mix_df = corpus_pipeline.mix_sources(
        spark, docs_df.selectExpr("*", "'old' AS repetition"), source
    )
    assert mix_df.columns == [*docs_df.columns, "repetition"] and sorted(
        values(mix_df, "repetition")
    ) == [1, 1, 2]


def test_language_filter_on_unlabelled_corpus_drops_only_texts_without_letters(
    spark, source
):
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (i, text, None, "a", None)
            for i, text in enumerate(["word", "漢字", "12 !", None])
        ],
    )
    assert sorted(
        values(corpus_pipeline.drop_unknown_languages(spark, docs_df, source), "doc_id")
    ) == [0, 1]


def test_drops_gibberish_and_unknown_languages_but_keeps_short_texts_and_large_alphabets(
    spark, medium_folder
):
    labelled_rows = values(
        queries.read_table(spark, medium_folder, "documents").orderBy("doc_id"),
        "text",
        "lang",
    )
    held_out = [
        " ".join(text.split()[:count])
        for text, _ in labelled_rows[:40]
        for count in (1, 3, 1_000)
    ]
    # Synthetic inputs: a language with a large alphabet, Polish and Finnish sentences, random letters and random base64.
    ideograph_gen = TextGenerator(5, "".join(map(chr, range(0x4E00, 0x5E00))))
    invalid_texts = [
        "Wczoraj wieczorem poszliśmy z przyjaciółmi do kina na nowy film przygodowy.",
        "Eilen illalla menimme ystävien kanssa elokuviin katsomaan uutta seikkailuelokuvaa.",
        TextGenerator(6, ascii_lowercase).text(200),
        base64.b64encode(random.Random(7).randbytes(600)).decode(),
    ]
    valid_rows = labelled_rows[40:] + [
        (ideograph_gen.text(60), "zz") for _ in range(200)
    ]
    valid_rows += [(text, None) for text in held_out if any(map(str.isalpha, text))]
    all_rows = valid_rows + [
        (text, label) for text in invalid_texts for label in (None, "en")
    ]
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(i, text, label, "a", None) for i, (text, label) in enumerate(all_rows)],
    )
    filtered_df = corpus_pipeline.drop_unknown_languages(spark, docs_df, medium_folder)
    assert sorted(values(filtered_df, "doc_id")) == [*range(len(valid_rows))]


def test_keeps_single_document_languages_regardless_of_doc_id(spark, source):
    # Synthetic languages with disjoint eight-letter alphabets.
    alphabets = [
        "".join(chr(0x4E00 + 8 * lang_index + offset) for offset in range(8))
        for lang_index in range(12)
    ]
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (i, TextGenerator(i, alphabet).text(50), alphabet, "a", None)
            for i, alphabet in enumerate(alphabets)
        ],
    )
    assert corpus_pipeline.drop_unknown_languages(
        spark, docs_df, source
    ).count() == len(alphabets)
