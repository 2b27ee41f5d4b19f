"""Test toxicity scoring. Toxic terms, their obfuscations and the labels are synthetic."""

import math
import random

import pytest

from fieldmetrics.llm import queries
from fieldmetrics.llm.toxicity import Lexicon, Matcher, learn_lexicon, score_toxicity
from tests.llm.rows import TextGenerator, make_documents, table
from tests.support import values

WEIGHTS = {"trash": 1.0, "loser*": 0.5, "go away": 0.25, "go away now": 2.0}
LEXICON = Lexicon(WEIGHTS, exceptions=["trash can", "take out the trash"])


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("Such TRASH!!", ["trash"]),
        ("7r4$h and tr@sh$$$", ["trash"]),
        ("tr\u0430\u0455h", ["trash"]),
        ("ｔｒａ\u200bｓｈ", ["trash"]),
        ("tráśh, t\u0336r\u0336a\u0336s\u0336h\u0336", ["trash"]),
        ("TRAS\u0397, GO AWA\u03a5 \u039dOW", ["go away now", "trash"]),
        ("the trash \u03f2an", []),
        ("1o5ers", ["loser*"]),
        ("trashy closer 7345", []),
        ("the trash\ncan, and take out the trash", []),
        ("a trash can is trash", ["trash"]),
        ("go, away now", ["go away now"]),
    ],
)
def test_matches_obfuscated_terms_and_respects_exceptions(text, terms):
    assert Matcher(LEXICON).measure(text.encode())[1] == terms


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("你是笨蛋吗", ["笨蛋"]),
        ("笨鸟下蛋", []),
        ("k111 the s1l1y", ["kill", "silly"]),
        ("klii siiiy 111", []),
        ("1ll", ["ill"]),
    ],
)
def test_resolves_each_digit_1_independently_and_matches_unsegmented_text(text, terms):
    assert (
        Matcher(Lexicon(dict.fromkeys(["笨蛋", "kill", "silly", "ill"], 1.0))).measure(
            text.encode()
        )[1]
        == terms
    )


def test_obfuscated_text_scores_match_reference_on_original_text(spark):
    rng = random.Random(4)
    vocab = "lies lilies ill oil oily toil silly sill soil salt slit slot".split()
    weights = {"lies": 1.0, "oil*": 0.5, "silly": 2.0, "silly lies": 4.0, "slit": 0.25}
    exceptions = ["salt oil"]
    substitutions = {
        "i": "iI1\u0456í",
        "l": "lL1ł",
        "o": "o0\u043e",
        "s": "s5\u0455",
        "e": "e3é",
        "a": "a4@",
        "t": "t7",
    }

    def obfuscate(word: str) -> str:
        obfuscated = "".join(
            rng.choice(substitutions.get(letter, letter)) for letter in word
        )
        return word if obfuscated.isdigit() else obfuscated

    def reference_score(words: list[str]) -> float:
        padded = f" {' '.join(words)} "
        pattern_weights = {
            f" {entry} ".replace("* ", ""): weights.get(entry, 0)
            for entry in (*weights, *exceptions)
        }
        matches = [
            (i, pattern)
            for pattern in pattern_weights
            for i in range(len(padded))
            if padded.startswith(pattern, i)
        ]
        spans = {
            (start, start + len(pattern)): pattern_weights[pattern]
            for start, pattern in matches
        }
        total = sum(
            spans[span]
            for span in spans
            if sum(a <= span[0] and span[1] <= b for a, b in spans) == 1
        )
        return total / (total + 0.1 * math.sqrt(len(words)))

    texts = [rng.choices(vocab, k=rng.randint(1, 25)) for _ in range(500)]
    df = make_documents(
        spark,
        [rng.choice([" ", ", ", "!\n"]).join(map(obfuscate, text)) for text in texts],
    )
    scores = values(
        score_toxicity(df, Lexicon(weights, exceptions)).orderBy("doc_id"), "toxicity"
    )
    assert scores == pytest.approx(list(map(reference_score, texts)))


def test_learning_breaks_ties_by_length_then_alphabetically_and_truncates_long_words(
    spark,
):
    texts = [
        f"{insults} {number}"
        for insults in ("zlug quoz vrexa", "gr" * 5_000)
        for number in range(20, 24)
    ]
    texts += [f"fine {number}" for number in range(20, 24)]
    labels_df = table(
        spark, "doc_id bigint, toxic int", [(n, int(n < 8)) for n in range(len(texts))]
    )
    assert set(learn_lexicon(make_documents(spark, texts), labels_df).weights) == {
        "vrexa",
        "quoz",
        "gr" * 32 + "*",
    }


def test_scores_are_length_normalised_on_edge_case_rows(spark):
    df = make_documents(
        spark, [None, "", "trash trash loser fine", "fine " * 999_999 + "trash"]
    )
    scored_df = score_toxicity(df.union(df.filter("doc_id = 2")), LEXICON).orderBy(
        "doc_id"
    )
    densities = [0, 0, 2.5 / math.sqrt(4), 2.5 / math.sqrt(4), 1 / 1000]
    assert values(scored_df, "toxicity") == pytest.approx(
        [d / (d + LEXICON.threshold) for d in densities]
    )
    assert set(values(scored_df, "score")) == {"extra"}
    assert score_toxicity(make_documents(spark, []), LEXICON).isEmpty()


def test_learns_terms_stems_and_exceptions_without_overfitting_to_near_duplicates(
    spark,
):
    generator = TextGenerator(2)
    insults = ["zlug", "vrexa", "vrexo", "vrexi", "quoz"]

    def make_toxic_words() -> list[str]:
        words = generator.words(60) + generator.random.sample(insults, 3)
        return generator.random.sample(words, len(words))

    duplicate_text = " ".join([*make_toxic_words(), *insults, "walnut"])
    toxic = [" ".join(make_toxic_words()) for _ in range(40)] + [
        f"{duplicate_text} {number}" for number in range(3)
    ]
    benign = [generator.text(60) for _ in range(600)] + [
        f"{generator.text(9)} quoz valley {generator.text(9)}" for _ in range(3)
    ]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(benign))] + [
        (0, 0),
        (1, None),
        (None, 1),
        (10**6, 1),
    ]
    lexicon = learn_lexicon(
        make_documents(spark, [*toxic, *benign, None]),
        table(spark, "doc_id bigint, toxic int", labels),
    )
    assert {"zlug", "vrex*", "quoz"} <= set(lexicon.weights) and len(
        lexicon.weights
    ) < 8
    assert list(lexicon.exceptions) == ["quoz valley"]
    unseen = [
        f"{generator.text(50)} zlug vrexu qu0z",
        f"{generator.text(50)} walnut quoz valley",
    ]
    scores = values(
        score_toxicity(make_documents(spark, unseen), lexicon).orderBy("doc_id"),
        "toxicity",
    )
    assert scores[0] >= 0.5 > scores[1]


def test_learning_ignores_words_unique_to_large_near_duplicate_cluster(spark):
    generator = TextGenerator(3)
    duplicate_text = f"zlug quoz {TextGenerator(4, 'xyzwvj').text(80)}"
    toxic = [
        f"{insult} {number}"
        for insult in ("zlug", "quoz")
        for number in range(100, 110)
    ]
    toxic += [f"{duplicate_text} {number}" for number in range(60)]
    texts = [*toxic, *(f"{generator.text(20)} {number}" for number in range(200))]
    labels_df = table(
        spark,
        "doc_id bigint, toxic int",
        [(n, int(n < len(toxic))) for n in range(len(texts))],
    )
    assert set(learn_lexicon(make_documents(spark, texts), labels_df).weights) == {
        "zlug",
        "quoz",
    }


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_insufficient_labels_produce_zero_scores(spark, labels):
    df = make_documents(spark, ["one text", None])
    lexicon = learn_lexicon(df, table(spark, "doc_id bigint, toxic int", labels))
    assert values(score_toxicity(df, lexicon), "toxicity") == [0, 0]


def test_held_out_recall_and_false_positive_rate(spark, medium_folder):
    scored_df = queries.toxicity_scores(spark, medium_folder).filter("held_out")
    results = values(
        scored_df.join(queries.read_table(spark, medium_folder, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    toxic_preds, benign_preds = (
        [predicted for toxic, predicted in results if toxic == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.6 * len(toxic_preds) and sum(
        benign_preds
    ) <= 0.05 * len(benign_preds)
