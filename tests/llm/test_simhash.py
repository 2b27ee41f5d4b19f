"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash
from pyspark.sql.functions import expr

from fieldmetrics.llm import batches, simhash
from fieldmetrics.llm.components import connected_components
from tests.llm.rows import TextGenerator, make_documents, table
from tests.support import settings, values


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4]
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    labels = list(range(len(fingerprints)))
    for i, fingerprint in enumerate(fingerprints):
        connected = {
            labels[j]
            for j in range(i + 1)
            if (fingerprint ^ fingerprints[j]).bit_count() <= max_distance
        }
        labels = [min(connected) if label in connected else label for label in labels]
    return labels


def crowded_codes(spark):
    """Generate clustered fingerprints, with a third in one cluster, plus a chain of transitive matches."""
    rng = random.Random(10)
    centres = [rng.getrandbits(64) for _ in range(30)]
    fingerprints = [
        rng.choice([centres[0], *rng.choices(centres, k=2)]) for _ in range(500)
    ]
    fingerprints = [
        fp ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for fp in fingerprints
    ]
    fingerprints += [centres[1] ^ (1 << 4 * step) - 1 for step in range(8)]
    rng.shuffle(fingerprints)
    signed_rows = [
        (row_id, fp - (fp >> 63 << 64)) for row_id, fp in enumerate(fingerprints)
    ]
    return fingerprints, table(
        spark, "id bigint, fingerprint bigint", signed_rows
    ).select("id", "fingerprint")


def test_groups_and_deduplicates_edge_case_texts(spark):
    base = TextGenerator(11).text(800)
    texts = [
        base,
        None,
        " \t",
        "One",
        "oNE\n",
        "É b",
        "é b",
        "a\u00a0b c d e",
        "a b c d e",
        "x " * 9,
    ]
    texts += [base + " more", base]
    df = make_documents(spark, texts)
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = [
        (n, f"{fp:016x}", group)
        for n, (fp, group) in enumerate(
            zip(fingerprints, reference_components(fingerprints, 4))
        )
    ]
    df = df.union(df.filter("doc_id = 3")).union(
        table(spark, "doc_id bigint, text string", [(None, base)])
    )
    assert sorted(values(simhash.near_duplicate_groups(df))) == sorted(
        [*expected, expected[3]]
    )
    deduped_df = simhash.drop_near_duplicates(df).orderBy("doc_id")
    assert deduped_df.columns == df.columns and values(deduped_df, "doc_id") == [
        None,
        0,
        1,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
    ]
    assert simhash.near_duplicate_groups(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("words", [3, 4, 5, 300])
@pytest.mark.parametrize("piece_bytes", [1, 40])
def test_fingerprint_is_independent_of_chunk_size(monkeypatch, words, piece_bytes):
    monkeypatch.setattr(batches, "PIECE_BYTES", piece_bytes)
    text = TextGenerator(12).text(words) + "   "
    assert simhash.fingerprint(text.encode(), 4) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "segments", "either_join"),
    [(4, 3, "broadcast"), (3, 2, "shuffled")],
    indirect=["either_join"],
)
def test_finds_matches_across_tile_and_batch_boundaries(
    spark, distance, segments, either_join
):
    fingerprints, df = crowded_codes(spark)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        grouped_df = simhash.group_fingerprints(df, distance, segments, tile_rows=5)
    assert values(grouped_df.orderBy("id"), "component_id") == reference_components(
        fingerprints, distance
    )


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(15)
    original_compare = simhash._compare
    pair_counts = []

    def compare_spy(tiled_df, max_distance):
        counts_df = tiled_df.groupBy("tile").agg(
            expr("count_if(stored) * count_if(NOT stored) AS pairs")
        )
        pair_counts.extend(values(counts_df, "pairs"))
        return original_compare(tiled_df, max_distance)

    # All 12-bit values, then a fingerprint that matches exactly one of them and one just beyond the Hamming threshold.
    fingerprints = [*rng.sample(range(1 << 12), 1 << 12), 0b1111 << 12, 0b11111 << 16]
    df = table(spark, "id bigint, fingerprint bigint", enumerate(fingerprints)).select(
        "id", "fingerprint"
    )
    monkeypatch.setattr(simhash, "_compare", compare_spy)
    grouped_df = simhash.group_fingerprints(df, 4, tile_rows=64)
    assert values(grouped_df.orderBy("id"), "component_id") == [0] * (
        len(fingerprints) - 1
    ) + [len(fingerprints) - 1]
    assert (
        sum(pair_counts) < len(fingerprints) ** 2 / 10 and max(pair_counts) < 4 * 64**2
    )


def test_connected_components_maps_shuffled_chain_to_min_node(spark):
    ids = random.Random(13).sample(range(-20, 20), 40)
    edges_df = table(
        spark,
        "node bigint, parent bigint",
        [(max(pair), min(pair)) for pair in zip(ids, ids[1:])],
    )
    assert sorted(values(connected_components(edges_df))) == [
        (node, -20) for node in range(-19, 20)
    ]
