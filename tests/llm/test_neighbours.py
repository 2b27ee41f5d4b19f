"""Tests for nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from fieldmetrics.llm import neighbours, queries
from tests.llm.rows import table
from tests.support import values

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(neighbours_df, ids: np.ndarray, vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k, asserting that scores are exact and ranked in descending order."""
    recalls = []
    for query_id, rows in (
        neighbours_df.toPandas().sort_values("rank").groupby("query_id")
    ):
        scores = dict(zip(ids, vectors @ vectors[ids == query_id][0]))
        del scores[query_id]
        assert (
            rows["rank"].tolist() == list(range(1, k + 1))
            and rows.score.is_monotonic_decreasing
        )
        assert rows.score.tolist() == pytest.approx(
            [scores[vec_id] for vec_id in rows.vec_id], rel=1e-12
        )
        recalls.append(
            len(set(rows.vec_id) & set(sorted(scores, key=scores.get)[-k:])) / k
        )
    return sum(recalls) / (ids % 20 == 0).sum()


@pytest.mark.parametrize("radius", [0, 4, 13, 22, 27])
def test_probing_retrieves_all_codes_within_hamming_radius(radius):
    rng = np.random.default_rng(radius)
    bit_flips = rng.random((3_000, 64)) < rng.random((3_000, 1)) / 2
    query_code = np.uint64(0xDEADBEEF12345678)
    index = neighbours.CodeIndex(
        np.packbits(bit_flips, axis=1).view(np.uint64).ravel() ^ query_code
    )
    candidates = set(index.fetch(query_code, 0, radius))
    assert set(np.flatnonzero(bit_flips.sum(axis=1) <= radius)) <= candidates and len(
        candidates
    ) < len(bit_flips)


def test_learned_rotation_is_orthonormal_and_quantises_better_than_random():
    rng = np.random.default_rng(1)
    sample = (
        rng.normal(size=(12, 64))[rng.integers(12, size=600)]
        + rng.normal(size=(600, 64)) / 4
    )
    learned = neighbours.learn_rotation(sample, seed=1)
    baseline = np.linalg.qr(rng.normal(size=(64, 64))).Q
    np.testing.assert_allclose(learned.T @ learned, np.eye(64), atol=1e-9)
    assert np.abs(sample @ learned).sum() > 1.1 * np.abs(sample @ baseline).sum()


@pytest.mark.parametrize("dimensions", [8, 96])
def test_recall_across_shards_with_varying_norms_and_cluster_skew(spark, dimensions):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1_500, dimensions)) * rng.uniform(0.3, 3, (1_500, 1))
    vectors[::3] = vectors[0] + rng.normal(size=(500, dimensions)) / 100
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    neighbours_df = neighbours.nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        k=10,
        sample_rows=400,
        shard_rows=500,
    )
    assert recall(neighbours_df, np.arange(len(vectors)), vectors, 10) >= 0.9


def test_queries_on_clustered_data_probe_few_shards(spark, monkeypatch):
    def spy_visits(query_vectors, shards, original=neighbours._visits):
        visit_counts.append(original(query_vectors, shards))
        return visit_counts[-1]

    rng, visit_counts = np.random.default_rng(3), []
    vectors = (
        rng.normal(size=(60, 64))[rng.integers(60, size=4_000)]
        + rng.normal(size=(4_000, 64)) / 5
    )
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    monkeypatch.setattr(neighbours, "_visits", spy_visits)
    neighbours_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), k=10, shard_rows=200
    )
    assert recall(neighbours_df, np.arange(len(vectors)), vectors, 10) >= 0.9
    assert len(visit_counts[0]) == 20 and sum(map(sum, visit_counts)) <= 0.15 * 20 * 200


def test_searches_vectors_of_different_dimensions_separately(spark):
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        enumerate([[1, 0], [2, 1], [1, 0, 0], [3, 1, 0], [2, 2, 2], [7]]),
    )
    neighbours_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.where("vec_id IN (0, 2, 5)")
    )
    assert sorted(values(neighbours_df)) == [(0, 1, 1, 2), (2, 1, 3, 3), (2, 2, 4, 2)]


def test_recall_on_sample_embeddings(spark, medium_folder):
    embeddings = queries.read_table(spark, medium_folder, "embeddings").toPandas()
    ids = embeddings.vec_id.to_numpy()
    vectors = np.stack(embeddings.embedding).astype(float)
    assert (
        recall(queries.embedding_neighbours(spark, medium_folder), ids, vectors, 20)
        >= 0.9
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    valid_rows = [(0, [1, 0]), (3, [2, 5]), (2, [2, -1]), (2, [2, -1]), (4, [-1, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [math.nan, 1],
        [math.inf, 1],
        [9, 9, 9],
    ]
    vectors_df = table(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])],
    )
    queries_df = vectors_df.where("vec_id = 0 OR vec_id >= 10")
    assert sorted(values(neighbours.nearest_neighbours(vectors_df, queries_df))) == [
        (0, 1, 2, 2),
        (0, 2, 3, 2),
        (0, 3, 4, -1),
    ]
    assert sorted(
        values(neighbours.nearest_neighbours(vectors_df, queries_df, k=2), "vec_id")
    ) == [2, 3]
    assert neighbours.nearest_neighbours(
        vectors_df, table(spark, VECTOR_SCHEMA, [])
    ).isEmpty()
    assert neighbours.nearest_neighbours(
        table(spark, VECTOR_SCHEMA, []), vectors_df
    ).isEmpty()
