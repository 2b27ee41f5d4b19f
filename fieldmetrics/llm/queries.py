"""Entry points that run each operator with production settings on the tables in a source directory."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    isnull,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from fieldmetrics.llm import (
    chat,
    decontamination,
    extraction,
    language,
    licenses,
    mixing,
    neighbours,
    simhash,
    spelling,
    tokenization,
    toxicity,
    urls,
    whitening,
)
from fieldmetrics.llm.sampling import in_fold
from fieldmetrics.operators.frames import union_all
from fieldmetrics.operators.numbering import number_rows
from fieldmetrics.session import materialize_lookup, materialise
from fieldmetrics.sources.tables import literal_table

# Held-out test folds for the two classifiers, as (fold index, number of folds).
TOXICITY_TEST_FOLD = (0, 5)
LANGUAGE_TEST_FOLD = (2, 4)
# Source weights (assigned round-robin), mixture size relative to the corpus, and maximum epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
QUERY_EVERY, NEIGHBOURS = 20, 20
COMPONENTS = 16
PIECE_MODEL = "piece_bpe_32k.model"

SITE_RULES = {
    "org/": urls.ALLOW,
    "example.org/es/": urls.BLOCK,
    "example.org/en/1": urls.BLOCK,
    "com/fr/": urls.ALLOW,
    "com/de/": urls.BLOCK,
}
# Gambling, pharmacy spam, adult sites, advertising, and pages without prose.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^bets^",
    "^betting^",
    "^pills^",
    "^viagra^",
    "^porn^",
    "^xxx^",
    "||ads.",
    "||adserver.",
    "/wp-login.php",
    "/wp-admin/",
    "/cart/*checkout",
    "^replytocom=",
)
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{str(source).rstrip('/')}/{name}.parquet")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text ``turns`` (conv_id, turn, role, text), parse the output, and return counts and digests."""
    formatted = chat.format_conversations(
        turns.withColumn("parts", chat.text_parts(col("text")))
    )
    text = col("text")
    parsed = formatted.withColumns(
        {
            "turns": chat.parse_turns(text),
            "trained": chat.extract_trained_text(text, col("loss_spans")),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("bigint").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("trained").cast("bigint").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length(text).cast("bigint").alias("formatted_chars"),
        "n_tokens",
    )


def train_and_score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Train a toxicity lexicon on the labelled documents outside the test fold, then score all ``documents``."""
    train_labels = labels.filter(~in_fold("doc_id", *TOXICITY_TEST_FOLD))
    return toxicity.score_toxicity(
        documents, toxicity.learn_lexicon(documents, train_labels)
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and contributing terms."""
    scored = train_and_score_toxicity(
        read_table(spark, source, "documents"), read_table(spark, source, "labels")
    )
    return scored.select(
        "doc_id",
        in_fold("doc_id", *TOXICITY_TEST_FOLD).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        array_join("toxic_terms", ",").alias("terms"),
    )


def plan_production_mixture(sizes: DataFrame) -> mixing.Mixture:
    """Plan the production mixture. Sources get ``SOURCE_WEIGHTS`` round-robin in code point order, nulls last."""
    totals = materialise(sizes.groupBy("source").agg(F.sum("size").alias("size")))
    numbered, _ = number_rows(
        totals.withColumn("unnamed", isnull("source")),
        ["unnamed", "source"],
        "place",
        start=0,
    )
    weight = lit(list(SOURCE_WEIGHTS))[col("place") % len(SOURCE_WEIGHTS)]
    budget = MIX_SHARE * (totals.agg(F.sum("size")).first()[0] or 0)
    return mixing.plan_mixture(
        sizes, numbered.select("source", weight.alias("weight")), budget, MAX_EPOCHS
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    sizes = mixing.count_document_words(read_table(spark, source, "documents"))
    mixed = plan_production_mixture(sizes).with_copies(sizes)
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def embedding_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is a multiple of 20."""
    embeddings = read_table(spark, source, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's predicted language and match score, using profiles trained outside the test fold."""
    documents = read_table(spark, source, "documents")
    profiles = language.learn_profiles(
        documents.filter(~in_fold("doc_id", *LANGUAGE_TEST_FOLD))
    )
    return language.identify_language(documents, profiles).select(
        "doc_id",
        in_fold("doc_id", *LANGUAGE_TEST_FOLD).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to the blocked patterns if none matches."""

    def build_rule_table(verdicts: Mapping[str, str]) -> DataFrame:
        return literal_table(
            spark, rule=list(verdicts), verdict=list(verdicts.values())
        )

    patterns = urls.compile_pattern_rules(
        build_rule_table(dict.fromkeys(BLOCKED_PATTERNS, urls.BLOCK))
    )
    rules = urls.compile_site_rules(build_rule_table(SITE_RULES)).unionByName(patterns)
    return urls.classify_urls(read_table(spark, source, "pages"), rules)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Return each page's main text and its character count."""
    extracted = extraction.extract_main_text(read_table(spark, source, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Scan each document for licence phrases and notices."""
    scanned = licenses.scan_licenses(
        read_table(spark, source, "documents"), phrases=LICENSE_PHRASES
    )
    formatted = scanned.withColumns(
        {name: array_join(name, ",") for name in ("base_labels", "labels")}
    )
    return formatted.withColumn("n_matches", size("matches").cast("bigint")).drop(
        "matches"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and the largest fraction of an item leaked."""
    documents = read_table(spark, source, "documents")
    leaks = decontamination.find_leaks(
        documents, read_table(spark, source, "benchmark")
    )
    per_document = leaks.groupBy("doc_id").agg(
        F.max("overlap").alias("overlap"),
        sort_array(collect_list("item_id")).cast("array<string>").alias("items"),
    )
    return (
        documents.select("doc_id")
        .join(materialize_lookup(per_document), "doc_id", "left")
        .select(
            "doc_id",
            col("overlap").isNotNull().alias("contaminated"),
            coalesce("overlap", lit(0.0)).alias("overlap"),
            array_join("items", ",").alias("leaked_items"),
        )
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(
        read_table(spark, source, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Map each frequent word in the documents to the more frequent spelling it is a variant of."""
    return spelling.group_variants(
        spelling.extract_words(read_table(spark, source, "documents"))
    )


def whitened_components(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten quantised ``vectors`` (vec_id, integer embedding) and return one row per vector and component.

    ``n`` is the number of distinct vectors used to fit the model. ``deviation`` is the exact squared distance from
    their mean, multiplied by n squared, or null on bigint overflow.
    """

    def build_component_rows(model: whitening.WhiteningModel) -> DataFrame:
        n = lit(model.centre.count).cast("bigint")
        sums = lit([str(total) for total in model.centre.sums]).try_cast(
            "array<bigint>"
        )
        diffs = zip_with(
            "embedding",
            sums,
            lambda value, total: try_subtract(try_multiply(n, value), total),
        )
        deviation = aggregate(
            diffs, n * 0, lambda acc, diff: try_add(acc, try_multiply(diff, diff))
        )
        transformed = model.transform(vectors).select(
            "vec_id", "whitened", deviation.alias("deviation")
        )
        return transformed.select(
            "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
        ).select(
            "vec_id",
            (col("place") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            lit(model.explained.tolist())
            .cast("array<double>")[col("place")]
            .alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )

    return union_all(
        map(
            build_component_rows,
            whitening.fit_whitening(vectors, components=components),
        )
    )


def piece_digests(
    spark: SparkSession, source: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its token ids and decoded text.

    The model defaults to ``PIECE_MODEL`` in the directory set by the TOKENIZER_DIR environment variable.
    """
    model = tokenization.read_model(
        spark, model_path or f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )
    return tokenization.round_trip(
        read_table(spark, source, "documents"), model
    ).select(
        "doc_id",
        size("tokens.ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("tokens.ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )
