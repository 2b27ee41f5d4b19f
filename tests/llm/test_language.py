"""Tests for language identification against a reference implementation and on held-out documents."""

from collections import Counter

import pytest

from fieldmetrics.llm import batches, language, queries
from tests.llm.rows import TextGenerator, make_documents, table
from tests.support import values

LABELLED_SCHEMA = "lang string, text string"


def reference_profile(text: str, size: int) -> list[str]:
    words = [
        f" {word} "
        for word in "".join(c if c.isalpha() else " " for c in text.lower()).split()
    ]
    counts = Counter(
        word[i : i + n]
        for word in words
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def reference_detect_language(
    text: str, profiles: dict[str, list[str]], profile_size: int, text_ngrams: int
) -> tuple[str, float]:
    text_profile = reference_profile(text, text_ngrams)
    distance, lang = min(
        (
            sum(
                (
                    abs(lang_profile.index(ngram) - rank)
                    if ngram in lang_profile
                    else profile_size
                )
                for rank, ngram in enumerate(text_profile)
            ),
            lang,
        )
        for lang, lang_profile in profiles.items()
    )
    return (
        (lang, 1 - distance / (profile_size * len(text_profile)))
        if text_profile
        else ("und", 0)
    )


def test_scores_match_reference_implementation_on_edge_cases(spark):
    generators = {
        "aa": TextGenerator(1, "aeiklmn"),
        "bb": TextGenerator(2, "aeoprstß"),
        "cc": TextGenerator(3, "αβγδεa𐐀"),
    }
    training_rows = [
        (lang, text_gen.text(150))
        for lang, text_gen in generators.items()
        for _ in range(3)
    ]
    training_rows += [training_rows[0], ("aa", None), (None, "zzz"), ("mute", "123")]
    profiles = language.learn_profiles(
        table(spark, LABELLED_SCHEMA, training_rows), size=120
    )
    reference_profiles = {
        lang: reference_profile(
            " ".join(t or "" for label, t in training_rows if label == lang), 120
        )
        for lang in generators
    }

    texts = [
        text_gen.text(count).title() + "?!"
        for text_gen in generators.values()
        for count in (1, 7, 200)
    ]
    texts += [texts[0], None, "", "12 ² _ !", "漢字", "a"]
    predictions_df = language.identify_language(
        make_documents(spark, texts), profiles, text_ngrams=50
    ).orderBy("doc_id")
    expected = [
        pytest.approx(
            reference_detect_language(text or "", reference_profiles, 120, 50)
        )
        for text in texts
    ]
    assert values(predictions_df, "lang_pred", "lang_score") == expected
    assert language.identify_language(make_documents(spark, []), profiles).isEmpty()

    long_text = generators["aa"].text(2_000) + f" {generators['bb'].text(2_000)}" * 200
    assert profiles.identify(long_text.encode(), 50)[0] == "bb"


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    text = TextGenerator(4, "aäbç").text(300).encode()
    expected = language.count_ngrams(text)
    monkeypatch.setattr(batches, "PIECE_BYTES", 50)
    assert [array.tolist() for array in language.count_ngrams(text)] == [
        array.tolist() for array in expected
    ]


def test_returns_undetermined_without_profiles(spark):
    profiles = language.learn_profiles(table(spark, LABELLED_SCHEMA, []))
    assert values(
        language.identify_language(make_documents(spark, ["word"]), profiles),
        "lang_pred",
    ) == ["und"]


def test_held_out_accuracy(spark, medium_folder):
    predictions_df = queries.document_languages(spark, medium_folder).filter("held_out")
    pairs = values(
        predictions_df.join(
            queries.read_table(spark, medium_folder, "documents"), "doc_id"
        ),
        "lang",
        "lang_pred",
    )
    assert (
        sum(label == prediction for label, prediction in pairs) >= 0.97 * len(pairs) > 0
    )


def test_low_resource_language_threshold_uses_held_out_scores(spark):
    # Synthetic language with a large alphabet: its eight labelled texts fit its profile far better than unseen texts.
    text_gen = TextGenerator(5, "".join(map(chr, range(0x4E00, 0x4F00))))
    texts = [(text_gen.text(30), "zz") for _ in range(8)] + [
        (text_gen.text(30), None) for _ in range(40)
    ]
    texts += [("Latin letters only", None), (None, "zz")]
    docs_df = table(
        spark,
        "doc_id bigint, text string, lang string",
        [(i, *row) for i, row in enumerate(texts)],
    )
    assert sorted(values(language.drop_unknown_languages(docs_df), "doc_id")) == [
        *range(48)
    ]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="max_languages"):
        language.learn_profiles(
            table(spark, LABELLED_SCHEMA, [("aa", "one"), ("bb", "two")]),
            max_languages=1,
        )
