"""Tests for benchmark contamination detection, using synthetic items, answers and contaminated documents."""

import math
import random
import re
import subprocess
import sys
from dataclasses import replace

import numpy as np
import pytest
from pyspark import cloudpickle

from fieldmetrics.llm import decontamination, latent, queries
from fieldmetrics.llm.alignment import lcs_length, has_common_ngram
from fieldmetrics.llm.batches import to_utf8_bytes
from fieldmetrics.llm.clues import Clue, SignatureIndex
from fieldmetrics.llm.decontamination import LeakSettings, drop_contaminated, find_leaks
from tests.llm.rows import TextGenerator, make_documents, table
from tests.support import values

ITEM_SCHEMA = "item_id bigint, text string, answer string"
SMALL_SETTINGS = LeakSettings(rank=48, common_terms=200)


def test_randomised_svd_matches_exact_svd_subspace(spark, monkeypatch):
    monkeypatch.setattr(latent, "PASSAGES_PER_TASK", 20)
    topics = [TextGenerator(seed) for seed in range(4)]
    texts = [
        " ".join(topic.random.choices(topic.vocabulary[:12], k=16))
        for topic in topics
        for _ in range(10)
    ]
    docs_df = make_documents(spark, texts).select(
        "id", to_utf8_bytes("text").alias("text")
    )
    corpus = latent.count_terms(docs_df)
    term_ids, _ = latent.term_rows(
        [latent.word_hashes(text.encode()) for text in texts], 32
    )
    vocabulary = np.flatnonzero(corpus.frequencies)
    counts = (term_ids[:, :, None] == vocabulary).sum(axis=1)
    assert (
        corpus.passages == 40
        and corpus.frequencies[vocabulary].tolist() == (counts > 0).sum(axis=0).tolist()
    )

    space = latent.fit_space(docs_df, docs_df, corpus, 4, 100, seed=1)
    tfidf = counts * corpus.idf()[vocabulary]
    exact = (
        tfidf
        @ np.linalg.svd(tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)).Vh[:4].T
    )
    actual = space.project(term_ids)
    np.testing.assert_allclose(
        actual @ actual.T,
        exact @ exact.T,
        atol=0.01 * np.square(exact).sum(axis=1).max(),
    )


@pytest.mark.parametrize("gram_terms", [0, 8192], ids=["a scan per pass", "one scan"])
def test_latent_space_is_fitted_on_all_corpus_and_benchmark_passages(
    spark, monkeypatch, gram_terms
):
    spaces, original_fit = [], latent.fit_space
    monkeypatch.setattr(
        latent,
        "fit_space",
        lambda *args: spaces.append(original_fit(*args)) or spaces[-1],
    )
    monkeypatch.setattr(latent, "GRAM_TERMS", gram_terms, raising=False)
    monkeypatch.setattr(latent, "PASSAGES_PER_BUSY_TASK", 256, raising=False)
    rng = random.Random(29)
    vocabulary = [f"word{i}" for i in range(170)]
    texts = [" ".join(rng.choices(vocabulary[:150], k=160)) for _ in range(2_500)]
    items = [" ".join(rng.sample(vocabulary[100:], 12)) for _ in range(1_500)]
    benchmark_df = table(
        spark,
        ITEM_SCHEMA,
        [(i, item, None) for i, item in enumerate([*items, None, "?"])],
    )
    find_leaks(
        make_documents(spark, [*texts, None, ""]),
        benchmark_df,
        LeakSettings(rank=154, min_cosine=0.9),
    )

    def multi_hot(words):
        return np.bincount(
            [word_index[word] for word in set(words)], minlength=len(word_index)
        )

    word_index = {word: i for i, word in enumerate(vocabulary)}
    term_ids = latent.word_hashes(" ".join(word_index).encode()) % latent.NUM_TERMS
    strides = np.array(
        [
            [multi_hot(text[i : i + 16]) for i in range(0, 176, 16)]
            for text in map(str.split, texts)
        ]
    )
    passages = (strides[:, :-1] + strides[:, 1:]).reshape(-1, len(word_index))
    idf = 1 + np.log((1 + len(passages)) / (1 + np.count_nonzero(passages, axis=0)))
    gram = 0
    for tfidf in (
        passages * idf,
        np.array([multi_hot(item.split()) for item in items]) * idf,
    ):
        normalised = tfidf / np.linalg.norm(tfidf, axis=1, keepdims=True)
        gram = gram + normalised.T @ normalised / len(normalised)
    components = spaces[0].project(term_ids[:, None]) / idf[:, None]
    top_eigenvalues = np.linalg.eigvalsh(gram)[::-1][:154]
    np.testing.assert_allclose(
        components.T @ gram @ components, np.diag(top_eigenvalues), atol=1e-5
    )


@pytest.mark.parametrize(
    "settings",
    [SMALL_SETTINGS, replace(SMALL_SETTINGS, scan_bytes=8_000)],
    ids=["one block", "two blocks"],
)
def test_paraphrase_recall_against_brute_force(spark, settings):
    text_gen = TextGenerator(7)
    items = [
        text_gen.words(text_gen.random.choice([12, 20, 30, 45, 90])) for _ in range(60)
    ]
    texts = [text_gen.words(150) for _ in range(100)]
    for text, item in zip(texts, items):
        pos = text_gen.random.randrange(len(text) + 1)
        text[pos:pos] = [
            word if text_gen.random.random() < 0.85 else text_gen.words(1)[0]
            for word in item
        ]
    expected = {
        (doc_id, item_id)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if lcs_length(item, text) >= 0.7 * len(item)
        and any(
            lcs_length(item, text[start : start + len(item)]) >= 0.7 * len(item)
            for start in range(len(text))
        )
    }
    benchmark_df = table(
        spark, ITEM_SCHEMA, [(i, " ".join(item), None) for i, item in enumerate(items)]
    )
    actual = set(
        values(
            find_leaks(
                make_documents(spark, map(" ".join, texts)), benchmark_df, settings
            ),
            "doc_id",
            "item_id",
        )
    )
    assert len(actual & expected) >= 0.95 * len(expected) > 45
    assert all(doc_id == item_id for doc_id, item_id in actual)


def test_requires_answer_for_loose_paraphrases_and_handles_edge_cases(spark):
    text_gen = TextGenerator(8)
    question = "Which große river crosses eleven countries before it finally reaches the northern sea"
    paraphrase = "Name the river that crosses eleven countries and reaches the sea"
    texts = [
        None,
        "",
        f"“{question.upper()}”?",
        f"{paraphrase}: the Blue Marlow.",
        f"{paraphrase}, please.",
        text_gen.text(3_000),
    ]
    docs_df = make_documents(
        spark, [*texts, f"{text_gen.text(1_000)} " * 250 + question]
    )
    items = [(1, question, "Blue Marlow")] * 2 + [
        (2, question, None),
        (3, None, "x"),
        (4, "the sea", None),
    ]
    leaks_df = find_leaks(
        docs_df.union(docs_df.filter("doc_id = 2")),
        table(spark, ITEM_SCHEMA, items),
        SMALL_SETTINGS,
        "answer",
    )
    assert sorted(values(leaks_df, "doc_id", "item_id", "overlap", "answer_found")) == [
        (2, 1, 1, False),
        (2, 2, 1, True),
        (3, 1, 7 / 13, True),
        (6, 1, 1, False),
        (6, 2, 1, True),
    ]


def test_detects_item_surrounded_by_repeated_words(spark):
    text_gen = TextGenerator(17)
    item = " ".join(text_gen.vocabulary[:14])
    padded_texts = [
        f"{'zzyzx ' * prefix_length}{item}{' zzyzx' * 40}"
        for prefix_length in range(32, 48)
    ]
    docs_df = make_documents(
        spark, [*padded_texts, *(text_gen.text(200) for _ in range(200))]
    )
    assert sorted(
        values(
            find_leaks(
                docs_df, table(spark, ITEM_SCHEMA, [(1, item, None)]), SMALL_SETTINGS
            ),
            "doc_id",
        )
    ) == [*range(16)]


def test_flags_truncated_and_reordered_items_but_not_short_phrases(spark):
    text_gen = TextGenerator(18)
    item = TextGenerator(19, "cfhjlqvwxyz").vocabulary[:45]
    snippets = [item[:20], item[30:] + item[15:30] + item[:15], item[10:22]]
    docs_df = make_documents(
        spark,
        [
            " ".join([*text_gen.words(50), *snippet, *text_gen.words(50)])
            for snippet in snippets
        ],
    )
    leaks_df = find_leaks(
        docs_df, table(spark, ITEM_SCHEMA, [(1, " ".join(item), None)]), SMALL_SETTINGS
    )
    assert sorted(values(leaks_df, "doc_id")) == [0, 1]


def test_detects_all_quotations_and_paraphrases_at_minimum_overlap(spark):
    text_gen = TextGenerator(20)
    items = [text_gen.words(count) for count in (30, 45, 59, 64, 150) * 6]
    texts = [text_gen.text(200) for _ in range(50)]
    expected = []
    for item_id, item in enumerate(items):
        start = text_gen.random.randrange(len(item) - 13)
        positions_by_frequency = sorted(
            range(len(item) - 5), key=lambda pos: text_gen.vocabulary.index(item[pos])
        )
        with_answer = {
            *positions_by_frequency[: math.ceil(0.45 * len(item)) - 5],
            *range(len(item) - 5, len(item)),
        }
        without_answer = set(positions_by_frequency[: math.ceil(0.65 * len(item))])
        snippets = [item[start : start + 13]]
        for kept_positions in (with_answer, without_answer):
            snippets.append(
                [
                    word if pos in kept_positions else f"x{item_id}x{pos}"
                    for pos, word in enumerate(item)
                ]
            )
        for snippet in snippets:
            expected.append((len(texts), item_id))
            texts.append(
                " ".join(
                    [
                        *text_gen.words(text_gen.random.randrange(90)),
                        *snippet,
                        *text_gen.words(item_id),
                    ]
                )
            )
    benchmark_df = table(
        spark,
        ITEM_SCHEMA,
        [(item_id, " ".join(item), None) for item_id, item in enumerate(items)],
    )
    assert (
        sorted(
            values(
                find_leaks(make_documents(spark, texts), benchmark_df, SMALL_SETTINGS),
                "doc_id",
                "item_id",
            )
        )
        == expected
    )


def test_applies_same_rule_to_short_items_and_scripts_without_spaces(spark):
    question = "Which river crosses the land of Oz"
    answer = "the long and winding Blue Marlow"
    items = [
        (1, question, answer),
        (2, "哪条河流经十一个国家，最后流入北方的大海", None),
        (3, "Name it", "Lake Ozma"),
        (4, "?", "x"),
    ]
    texts = [
        f"Quiz: {question.upper()}? It is {answer}.",
        "请问哪条河流经十一个国家, 最后流入北方的大海呢",
        "Name it: Lake Ozma",
    ]
    texts += [
        question,
        "Which stream crosses the land of Oz",
        f"A river crosses a land of Oz, {answer}",
    ]
    texts += [
        answer,
        "So name it!",
        "the land of Oz",
        "哪条河流经十一个国家",
        None,
        TextGenerator(24).text(2_000),
    ]
    leaks_df = find_leaks(
        make_documents(spark, texts),
        table(spark, ITEM_SCHEMA, items),
        SMALL_SETTINGS,
        "answer",
    )
    assert sorted(values(leaks_df, "doc_id", "item_id")) == [
        (0, 1),
        (1, 2),
        (2, 3),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


@pytest.mark.parametrize("background", [0, 300])
def test_ignores_common_phrases_shared_with_items(spark, background):
    text_gen = TextGenerator(21)
    text_gen.vocabulary[:6] = "the of a was is who".split()
    questions = [
        "Who was the first president of the United States",
        "Why?",
        "What is the capital of France",
    ]
    questions.append("Name three rivers crossing northern Nigerian grasslands today")
    texts = [
        "Who was the earliest president of the United States?",
        "So what is the capital of France?",
        "Yesterday a former president of the United States opened a library.",
        "The former president of the United States opened a library.",
        "Nobody knows why the bus was late.",
        "Rome is the capital of Italy.",
        "Herds are crossing northern Nigerian grasslands today.",
    ]
    docs_df = make_documents(
        spark, texts + [text_gen.text(100) for _ in range(background)]
    )
    benchmark_df = table(
        spark, ITEM_SCHEMA, [(i, text, None) for i, text in enumerate(questions)]
    )
    assert sorted(
        values(find_leaks(docs_df, benchmark_df, SMALL_SETTINGS), "doc_id", "item_id")
    ) == [(0, 0), (1, 2)]


def test_shuffled_items_require_latent_search_and_answer_alone_is_not_flagged(spark):
    text_gen = TextGenerator(22)
    items = [(text_gen.words(30), text_gen.text(2)) for _ in range(40)]
    shuffled = [
        f"{' '.join(text_gen.random.sample(words, 27))} {answer}"
        for words, answer in items
    ]
    negatives = [
        f"{' '.join(text_gen.random.sample(words, 4))} {answer}"
        for words, answer in items * 5
    ]
    docs_df = make_documents(
        spark,
        [
            f"{text_gen.text(70)} {snippet} {text_gen.text(70)}"
            for snippet in shuffled + negatives
        ],
    )
    benchmark_df = table(
        spark,
        ITEM_SCHEMA,
        [(i, " ".join(words), answer) for i, (words, answer) in enumerate(items)],
    )
    actual = values(
        find_leaks(docs_df, benchmark_df, SMALL_SETTINGS, "answer"), "doc_id", "item_id"
    )
    assert len(actual) >= 38 and all(doc_id == item_id for doc_id, item_id in actual)
    assert (
        find_leaks(
            docs_df, benchmark_df, replace(SMALL_SETTINGS, min_cosine=9), "answer"
        ).count()
        <= 10
    )


def test_latent_search_retrieves_copies_and_paraphrases_without_signature_index(
    spark, monkeypatch
):
    monkeypatch.setattr(
        decontamination,
        "Clue",
        lambda keys, min_hits, *window: Clue(keys[:0], min_hits, *window),
    )
    monkeypatch.setattr(decontamination, "ITEMS_AT_ONCE", 7)
    text_gen = TextGenerator(28)
    items = [
        (text_gen.words(count), text_gen.text(2)) for count in [20, 150] * 5 + [30] * 20
    ]
    snippets = [words for words, _ in items[:10]]
    snippets += [
        [word if pos % 5 else "zzyzx" for pos, word in enumerate(words)]
        for words, _ in items[10:20]
    ]
    snippets += [
        [*words[20:], *words[10:20], *words[:10], answer]
        for words, answer in items[20:]
    ]
    docs_df = make_documents(
        spark,
        [
            " ".join([*text_gen.words(70), *snippet, *text_gen.words(70)])
            for snippet in snippets + [[]] * 50
        ],
    )
    benchmark_df = table(
        spark,
        ITEM_SCHEMA,
        [(i, " ".join(words), answer) for i, (words, answer) in enumerate(items)],
    )
    actual = values(
        find_leaks(docs_df, benchmark_df, SMALL_SETTINGS, "answer"), "doc_id", "item_id"
    )
    assert sorted(actual) == [(i, i) for i in range(30)]


def test_detects_quotations_and_paraphrases_injected_into_sample_documents(
    spark, medium_folder
):
    rng = random.Random(1)
    sample_df = queries.read_table(spark, medium_folder, "documents").select(
        "doc_id", "text"
    )
    benchmark_df = queries.read_table(spark, medium_folder, "benchmark")
    base_docs = [
        words
        for text in values(sample_df, "text")
        if len(words := re.findall(r"[^\W_]+", text or "")) >= 150
    ]
    texts, injected = [], set()
    for item_id, text in values(benchmark_df, "item_id", "text"):
        words = re.findall(r"[^\W_]+", text)
        n = len(words)
        snippets = [
            words[(pos := rng.randint(0, n - size)) : pos + size]
            for size in range(13, 21)
            if size <= n
        ]
        kept_positions = {
            *rng.sample(range(n - 5), math.ceil(0.45 * n) - 5),
            *range(n - 5, n),
        }
        snippets.append(
            [
                word if pos in kept_positions else rng.choice(rng.choice(base_docs))
                for pos, word in enumerate(words)
            ]
        )
        for snippet in snippets:
            doc, pos = rng.choice(base_docs)[:150], rng.randrange(150)
            texts.append((-1 - len(texts), " ".join(doc[:pos] + snippet + doc[pos:])))
            injected.add((-len(texts), item_id))
    docs_df = sample_df.union(
        table(spark, "doc_id bigint, text string", texts).select(sample_df.columns)
    )
    actual = set(
        values(
            find_leaks(docs_df, benchmark_df).filter("doc_id < 0"), "doc_id", "item_id"
        )
    )
    assert injected <= actual
    for doc_id, item_id in actual - injected:
        item = dict(values(benchmark_df, "item_id", "text"))[item_id]
        doc = dict(texts)[doc_id]
        assert has_common_ngram(re.findall(r"[^\W_]+", item), doc.split(), 13)


def test_reports_last_position_for_tied_matches(spark):
    item = " ".join(TextGenerator(23).vocabulary[:32])
    padding = "zzyzx " * 96
    docs_df = make_documents(
        spark, [f"{padding}{item} " * count + padding for count in (1, 2)]
    )
    single_pos, repeated_pos = values(
        find_leaks(
            docs_df, table(spark, ITEM_SCHEMA, [(1, item, None)]), SMALL_SETTINGS
        ).orderBy("doc_id"),
        "near_word",
    )
    assert repeated_pos == single_pos + 128


@pytest.fixture
def work(monkeypatch):
    """Record each SVD fit and each corpus scan for leaks, in call order."""
    calls = []
    original_fit = latent.fit_space
    original_materialise = decontamination.materialise
    monkeypatch.setattr(
        latent, "fit_space", lambda *args: calls.append("svd") or original_fit(*args)
    )
    monkeypatch.setattr(
        decontamination,
        "materialise",
        lambda df: calls.append("scan") or original_materialise(df),
    )
    return calls


def test_blocks_share_one_svd_without_changing_results(spark, work):
    text_gen = TextGenerator(16)
    items = [text_gen.text(30) for _ in range(12)]
    docs_df = make_documents(
        spark, [f"{text_gen.text(40)} {item} {text_gen.text(40)}" for item in items]
    )
    benchmark_df = table(
        spark, ITEM_SCHEMA, [(i, item, None) for i, item in enumerate(items)]
    )
    three_block_settings = replace(
        SMALL_SETTINGS, scan_bytes=len("".join(items)) // 3 + 1
    )
    actual = values(
        find_leaks(docs_df, benchmark_df, three_block_settings), "doc_id", "item_id"
    )
    assert sorted(actual) == [(i, i) for i in range(12)] and work == [
        "svd",
        "scan",
        "scan",
        "scan",
    ]


def test_large_benchmark_maintains_recall_with_one_svd_and_one_scan(spark, work):
    text_gen = TextGenerator(25)
    items = [(text_gen.words(30), text_gen.text(2)) for _ in range(15_000)]
    copied = [" ".join(words) for words, _ in items[:100]]
    shuffled = [
        f"{' '.join(text_gen.random.sample(words, 27))} {answer}"
        for words, answer in items[100:200]
    ]
    negatives = [
        f"{' '.join(text_gen.random.sample(words, 4))} {answer}"
        for words, answer in items[200:400]
    ]
    docs_df = make_documents(
        spark,
        [
            f"{text_gen.text(70)} {snippet} {text_gen.text(70)}"
            for snippet in copied + shuffled + negatives
        ],
    )
    benchmark_df = table(
        spark,
        ITEM_SCHEMA,
        [(i, " ".join(words), answer) for i, (words, answer) in enumerate(items)],
    )
    actual = set(
        values(
            find_leaks(docs_df, benchmark_df, answer_column="answer"),
            "doc_id",
            "item_id",
        )
    )
    assert {(i, i) for i in range(100)} <= actual <= {(i, i) for i in range(200)}
    assert len(actual) >= 195 and work == ["svd", "scan"]


@pytest.mark.parametrize("few", [0, 500])
@pytest.mark.parametrize("spread", [1, 1 << 14], ids=["own slots", "shared slots"])
def test_signature_index_matches_brute_force_window_counts(monkeypatch, few, spread):
    monkeypatch.setattr("fieldmetrics.llm.clues.FEW_CLUES", few)
    rng = np.random.default_rng(26)
    margin = 80
    num_passages = 40
    signatures = [
        Clue(rng.integers(1, 400, 12), rng.integers(1, 7), *rng.integers(1, margin, 2))
        for _ in range(500)
    ]
    signatures = [
        signature._replace(keys=signature.keys * spread) for signature in signatures
    ]
    words = (
        rng.integers(1, 400, (num_passages + 1) * latent.STRIDE + 2 * margin) * spread
    )
    starts = margin + latent.STRIDE * np.arange(num_passages)
    expected = [
        signature_id * num_passages + passage_id
        for signature_id, signature in enumerate(signatures)
        for passage_id, start in enumerate(starts)
        if np.isin(
            signature.keys, words[start - signature.before : start + signature.after]
        ).sum()
        >= signature.hits
    ]
    assert (
        SignatureIndex(signatures).fits(words, margin, num_passages).tolist()
        == expected
        != []
    )
    subset_matches = SignatureIndex(signatures).fits(
        words, margin, num_passages, among=np.arange(0, len(signatures), 3)
    )
    assert subset_matches.tolist() == [
        match for match in expected if match // num_passages % 3 == 0
    ]
    assert not len(
        SignatureIndex(signatures).fits(np.zeros_like(words), margin, num_passages)
    )


def test_tasks_unpickle_without_package_installed(spark, monkeypatch):
    text, tasks = TextGenerator(27).text(30), []
    docs_df = make_documents(spark, [text])
    original_map = type(docs_df).mapInArrow
    monkeypatch.setattr(
        type(docs_df),
        "mapInArrow",
        lambda *args: tasks.append(args[1]) or original_map(*args),
    )
    find_leaks(docs_df, table(spark, ITEM_SCHEMA, [(1, text, None)]), SMALL_SETTINGS)
    unpickle_script = "import pickle, sys; sys.modules['fieldmetrics'] = None; assert pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(tasks),
        check=True,
    )


def test_empty_tables(spark):
    text = TextGenerator(9).text(20)
    docs_df = make_documents(spark, [text])
    assert (
        drop_contaminated(
            docs_df, table(spark, ITEM_SCHEMA, []), SMALL_SETTINGS
        ).collect()
        == docs_df.collect()
    )
    assert find_leaks(
        make_documents(spark, []),
        table(spark, ITEM_SCHEMA, [(1, text, None)]),
        SMALL_SETTINGS,
    ).isEmpty()
