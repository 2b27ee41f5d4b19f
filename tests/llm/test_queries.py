"""Tests for the query entry points on the sample tables, against pure-Python reference implementations."""

import html
import re

from fieldmetrics.llm import queries
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.llm.test_urls import reference_classify_url
from tests.support import values


def sample(spark, data_dir: str, table_name: str, *columns: str) -> list:
    return sorted(values(queries.read_table(spark, data_dir, table_name), *columns))


def test_source_mix_upsamples_corpus_by_50_percent(spark, small_folder):
    mix = queries.source_mix(spark, small_folder).toPandas().sort_values("doc_id")
    texts = sample(spark, small_folder, "documents", "doc_id", "text")
    assert mix["size"].tolist() == [len(text.encode().split()) for _, text in texts]
    source_stats = mix.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), largest=("size", "max")
    )
    assert (
        abs(source_stats.target.sum() - 1.5 * mix["size"].sum()) < 1e-6
        and (mix.taken <= 2 * mix["size"]).all()
    )
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.largest / 2
    ).all()


def test_matching_site_rules_determine_url_verdicts(spark, small_folder):
    actual = values(
        queries.url_verdicts(spark, small_folder).orderBy("page_id"),
        "host",
        "path",
        "rule",
        "verdict",
    )
    pages = sample(spark, small_folder, "pages", "page_id", "url")
    for row, (_, url) in zip(actual, pages, strict=True):
        expected = reference_classify_url(url, queries.SITE_RULES)
        assert row[:3] == expected[:3] and (row[2] is None or row[3] == expected[3])


def test_page_texts_extracts_article_content(spark, small_folder):
    expected = []
    for page_id, page in sample(spark, small_folder, "pages", "page_id", "html"):
        article = page.partition("<article>")[2].partition("</article>")[0]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, text, len(text)))
    assert (
        sorted(
            values(
                queries.page_texts(spark, small_folder), "page_id", "text", "n_chars"
            )
        )
        == expected
    )


def test_licence_phrases_match_on_word_boundaries(spark, small_folder):
    phrases = [phrase.encode().split() for phrase in queries.LICENSE_PHRASES]
    expected = []
    for doc_id, text in sample(spark, small_folder, "documents", "doc_id", "text"):
        words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower())
        starts = [
            i
            for i in range(len(words))
            for phrase in phrases
            if words[i : i + len(phrase)] == phrase
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(starts),
                min(starts, default=None),
                max(starts, default=None),
            )
        )
    actual = values(queries.license_findings(spark, small_folder))
    assert sorted(row[:5] for row in actual) == expected


def test_flags_only_documents_containing_benchmark_items(spark, small_folder):
    items = [
        text.casefold() for text in sample(spark, small_folder, "benchmark", "text")
    ]
    texts = sample(spark, small_folder, "documents", "doc_id", "text")
    expected = [
        (doc_id, any(item in text.casefold() for item in items))
        for doc_id, text in texts
    ]
    assert (
        sorted(
            values(
                queries.benchmark_contamination(spark, small_folder),
                "doc_id",
                "contaminated",
            )
        )
        == expected
    )


def test_near_duplicates_match_all_pairs_comparison(spark, small_folder):
    ids, texts = zip(*sample(spark, small_folder, "documents", "doc_id", "text"))
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = [
        (doc_id, f"{fingerprint:016x}", ids[root])
        for doc_id, fingerprint, root in zip(
            ids, fingerprints, reference_components(fingerprints, 4)
        )
    ]
    assert sorted(values(queries.near_duplicates(spark, small_folder))) == expected
