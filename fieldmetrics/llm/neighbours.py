"""Approximate nearest neighbour search by inner product, using multi-index hashing of learned binary codes.

Iterative quantisation (Gong and Lazebnik, CVPR 2011) learns a rotation whose signs give each vector a 64-bit code.
Vectors are partitioned into shards by code, and each shard indexes every substring of its codes. A query probes those
tables at increasing Hamming radii, retrieving every code within the radius, and reranks the candidates on the original
floats. It stops at the radius beyond which a vector is unlikely to outscore the current k-th neighbour.

A query searches its own code's shard (its home shard) first, then only the shards that could contain a vector scoring
at least as high as the k-th neighbour found there. Pruning depends on the data: nearly all shards are skipped when
vectors are clustered, and few when they are spread uniformly over the sphere.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    inline,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fieldmetrics.functions import matrices
from fieldmetrics.llm.batches import expand_ranges
from fieldmetrics.llm.cells import Cells, ShardMap
from fieldmetrics.llm.hamming import CODE_BITS, probe_steps, segment_bounds
from fieldmetrics.llm.sampling import bounded_sample
from fieldmetrics.operators.frames import union_all
from fieldmetrics.session import materialise

# Five substrings of about 13 bits give one or two codes per bucket in a full shard.
SUBSTRINGS = 5
SHARD_ROWS = 16_384
QUANTISATION_PASSES = 30
# Cells per additional shard, and a cap that keeps the centroids small enough to send to executors.
CELLS_PER_SHARD, MAX_CELLS = 32, 1024
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "hits": pa.list_(pa.struct({"vec_id": pa.int64(), "score": pa.float64()})),
        "vector": pa.list_(pa.float64()),
        "code": pa.int64(),
        "floor": pa.float64(),
        "onward": pa.list_(pa.int64()),
    }
)


def learn_rotation(sample: np.ndarray, seed: int) -> np.ndarray:
    """Learn an orthonormal map to 64 dimensions that minimises the normalised sample's binary quantisation error."""
    normalised = sample / np.abs(sample).max(axis=1, keepdims=True)
    normalised /= np.linalg.norm(normalised, axis=1, keepdims=True)
    cross_covariance = np.random.default_rng(seed).standard_normal(
        (sample.shape[1], CODE_BITS)
    )
    for _ in range(QUANTISATION_PASSES):
        u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
        rotation = u @ vt
        cross_covariance = normalised.T @ np.sign(normalised @ rotation)
    return rotation


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Encode each vector as a 64-bit binary code."""
    return np.packbits(vectors @ rotation > 0, axis=1).view(np.uint64).ravel()


class CodeIndex:
    """An index with one hash table per code substring, concatenated into a single bucket array."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.lows, widths = np.array(segment_bounds(SUBSTRINGS), dtype=np.uint64).T
        self.masks = (1 << widths) - 1
        self.tables = np.arange(SUBSTRINGS, dtype=np.uint64) << widths.max()
        buckets = self._buckets(codes[:, None]).ravel()
        self.rows = np.argsort(buckets) // SUBSTRINGS
        self.sizes = np.bincount(buckets, minlength=SUBSTRINGS << int(widths.max()))
        self.starts = np.cumsum(self.sizes) - self.sizes
        tables, flips = zip(*probe_steps(SUBSTRINGS, CODE_BITS))
        self.probe_tables = np.repeat(tables, [len(masks) for masks in flips])
        self.probe_flips = np.concatenate(flips)
        self.first_probe = np.cumsum([0, *map(len, flips)])

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return (codes >> self.lows & self.masks | self.tables).astype(np.int64)

    def fetch(self, code: np.uint64, min_radius: int, max_radius: int) -> np.ndarray:
        """Return the row indices found by probing from ``min_radius`` to ``max_radius``, including duplicates."""
        probes = slice(self.first_probe[min_radius], self.first_probe[max_radius + 1])
        buckets = (
            self._buckets(code)[self.probe_tables[probes]] ^ self.probe_flips[probes]
        )
        return self.rows[expand_ranges(self.starts[buckets], self.sizes[buckets])]


class _Shard:
    """A shard's vectors, sorted by id, with an index over their codes."""

    def __init__(self, table: pa.Table, confidence: float):
        self.ids, self.vectors, codes = _unpack(table.sort_by("id"))
        self.index, self.repeats = CodeIndex(codes), len(self.ids) - len(
            np.unique(self.ids)
        )
        self.longest = np.linalg.norm(self.vectors, axis=1).max()
        self.deviations = NormalDist().inv_cdf(confidence)

    def search(
        self,
        exclude_id: int | None,
        vector: np.ndarray,
        code: np.uint64,
        k: int,
        floor: float,
    ) -> list[tuple]:
        """Return the top ``k`` distinct (id, score) pairs found with a score of at least ``floor``."""
        limit, k = k, k + self.repeats
        unseen = self.ids != exclude_id
        max_score = np.linalg.norm(vector) * self.longest
        top_rows = np.empty(0, dtype=np.int64)
        scores = np.empty(0)
        searched_radius = -1
        radius = self._radius(floor / max_score)
        while searched_radius < radius:
            min_radius = searched_radius + 1
            searched_radius = min(searched_radius + SUBSTRINGS, radius)
            fetched = np.zeros_like(unseen)
            fetched[self.index.fetch(code, min_radius, searched_radius)] = True
            new_rows = np.flatnonzero(fetched & unseen)
            unseen &= ~fetched
            candidates = new_rows.compress(
                np.bitwise_count(self.index.codes[new_rows] ^ code) <= radius
            )
            products = np.einsum(
                "ij,j->i", self.vectors.take(candidates, axis=0), vector
            )
            top_rows = np.concatenate([top_rows, candidates])
            scores = np.concatenate([scores, products])
            if len(top_rows) >= k:
                kth_score = np.partition(scores, -k)[-k]
                top_rows = top_rows[scores >= kth_score]
                scores = scores[scores >= kth_score]
                radius = min(radius, self._radius(kth_score / max_score))
        order = np.lexsort((top_rows, -scores))[:k]
        order = order[~(scores[order] < floor)]
        return list(
            dict.fromkeys(
                zip(self.ids[top_rows[order]].tolist(), scores[order].tolist())
            )
        )[:limit]

    def _radius(self, cosine: float) -> int:
        """Return the Hamming distance that a vector at this cosine similarity is unlikely to exceed.

        Each bit differs with probability angle / pi.
        """
        if not math.isfinite(cosine):
            return CODE_BITS
        flip_prob = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return math.ceil(
            CODE_BITS * flip_prob
            + self.deviations * math.sqrt(CODE_BITS * flip_prob * (1 - flip_prob))
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    skip_own_id: bool = True,
    confidence: float = 0.9,
    sample_rows: int = 10_000,
    shard_rows: int = SHARD_ROWS,
    seed: int = 42,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as (query_id, rank, vec_id, score).

    ``score`` is the double-precision inner product of the original vectors, with ties broken by the smaller id. A
    vector that ties the k-th neighbour is found with probability about ``confidence``, and recall is higher for better
    scores. The rotation and cells are fitted on at most ``sample_rows`` vectors; all vectors are indexed.

    Rows are dropped if the id is null, or the vector is null, all zeros or contains a null or non-finite value. Each
    query is searched against the vectors of the same dimension. Duplicate rows count once. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    vectors, queries = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    search = _NeighbourSearch(k, skip_own_id, confidence, sample_rows, shard_rows, seed)
    dim_col = F.size("vector")
    dims = vectors.select(dim_col.alias("length"), lit(False).alias("asks")).union(
        queries.select(dim_col, lit(True))
    )
    results = [
        vectors.sparkSession.createDataFrame(_SEARCH_RESULT_SCHEMA.empty_table())
    ]
    for dim, n_rows, n_queries in (
        dims.groupBy("length").agg(count_if(~col("asks")), count_if("asks")).collect()
    ):
        if n_rows and n_queries:
            results += search.run(
                vectors.where(dim_col == dim),
                n_rows,
                queries.where(dim_col == dim),
                n_queries,
            )
    return _top_k_per_query(
        union_all(results).select(col("id").alias("query_id"), inline("hits")), k
    )


@dataclass(frozen=True)
class _NeighbourSearch:
    """Nearest neighbour search over vectors of the same dimension."""

    k: int
    skip_own_id: bool
    confidence: float
    sample_rows: int
    shard_rows: int
    seed: int

    def run(
        self, vectors: DataFrame, n_rows: int, queries: DataFrame, asking: int
    ) -> list[DataFrame]:
        """Search each query's home shard, then any other candidate shards. ``asking`` is the number of queries."""
        sample_table = bounded_sample(
            vectors, "id", self.sample_rows, n_rows, self.seed
        ).toArrow()
        sample = _to_matrix(sample_table["vector"].combine_chunks())
        shards = math.ceil(n_rows / self.shard_rows)
        rotation = learn_rotation(sample, self.seed)
        cells = Cells.around(
            sample,
            encode(sample, rotation),
            min(CELLS_PER_SHARD * (shards - 1), MAX_CELLS),
        )
        vectors = _assign_cells(vectors, rotation, cells)
        queries = _assign_cells(queries, rotation, cells)
        sizes, radii = [n_rows], [math.inf]
        if shards > 1:
            vectors = materialise(vectors)
            queries = materialise(queries)
            _, sizes, radii = zip(
                *sorted(
                    vectors.groupBy("cell").agg(count("*"), F.max("distance")).collect()
                )
            )
        shard_map = ShardMap(cells.centres, np.array(sizes), np.array(radii), shards)
        indexed = _assign_shards(vectors, shard_map)
        home_queries = _assign_shards(queries, shard_map).withColumn(
            "floor", lit(-math.inf)
        )
        if shards == 1:
            return [self._meet(indexed, home_queries, np.array([asking]))]
        home_results = materialise(
            self._meet(indexed, home_queries, _visits(home_queries, shards), shard_map)
        )
        fanout_queries = home_results.select(
            "id", "vector", "code", "floor", explode("onward").alias("shard")
        )
        return [
            home_results,
            self._meet(indexed, fanout_queries, _visits(fanout_queries, shards)),
        ]

    def _meet(
        self,
        indexed: DataFrame,
        asking: DataFrame,
        query_counts: np.ndarray,
        shard_map: ShardMap | None = None,
    ) -> DataFrame:
        """Search the ``shard`` of each query in ``asking``. Hot shards are replicated for each block of queries.

        With ``shard_map``, also return each query's score threshold (``floor``) and shards left to search (``onward``).
        """

        def search_shard(shard_table: pa.Table, query_table: pa.Table) -> pa.Table:
            rows = []
            if query_table.num_rows:
                shard = (
                    _Shard(shard_table, self.confidence)
                    if shard_table.num_rows
                    else None
                )
                routing_columns = (
                    query_table[name].to_numpy() for name in ("floor", "shard")
                )
                for qid, vector, code, floor, home_shard in zip(
                    *_unpack(query_table), *routing_columns
                ):
                    hits = (
                        shard.search(
                            qid if self.skip_own_id else None,
                            vector,
                            code,
                            self.k,
                            floor,
                        )
                        if shard
                        else []
                    )
                    rows.append({"id": qid, "hits": hits})
                    if shard_map:
                        floor = hits[-1][1] if len(hits) == self.k else floor
                        fanout = np.setdiff1d(
                            shard_map.within_reach(vector, floor),
                            home_shard,
                            assume_unique=True,
                        )
                        rows[-1] |= {
                            "vector": vector,
                            "code": code.view(np.int64),
                            "floor": floor,
                            "onward": fanout,
                        }
            return pa.Table.from_pylist(rows, _SEARCH_RESULT_SCHEMA)

        queries_per_core = (
            query_counts.sum() / indexed.sparkSession.sparkContext.defaultParallelism
        )
        replica_counts = np.ceil(
            query_counts / np.clip(queries_per_core, 1, self.shard_rows)
        ).astype(int)
        n_blocks = matrices.array_literal(replica_counts.tolist(), "bigint")[
            col("shard")
        ]
        replicated = indexed.where(n_blocks > 0).withColumn(
            "block", explode(sequence(n_blocks * 0, n_blocks - 1))
        )
        salted_queries = asking.withColumn(
            "block", pmod(xxhash64("id", "shard"), n_blocks)
        )
        cogrouped = replicated.groupBy("shard", "block").cogroup(
            salted_queries.groupBy("shard", "block")
        )
        return cogrouped.applyInArrow(
            search_shard, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
        )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    return df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        rows["id"].to_numpy(),
        _to_matrix(rows["vector"].combine_chunks()),
        rows["code"].to_numpy().view(np.uint64),
    )


def _assign_cells(df: DataFrame, rotation: np.ndarray, cells: Cells) -> DataFrame:
    """Add each vector's ``code``, its ``cell`` and its ``distance`` from that cell's centroid."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _to_matrix(batch["vector"])
            codes = encode(vectors, rotation)
            columns = [
                *batch.columns,
                codes.view(np.int64),
                *cells.locate(vectors, codes),
            ]
            yield pa.record_batch(
                columns, names=["id", "vector", "code", "cell", "distance"]
            )

    input_schema = f"id bigint, vector {dict(df.dtypes)['vector']}"
    return df.mapInArrow(
        assign_batches, f"{input_schema}, code bigint, cell bigint, distance double"
    )


def _assign_shards(df: DataFrame, layout: ShardMap) -> DataFrame:
    """Add each row's ``shard``. The id hash sets its offset in the cell, so groups of duplicates are split too."""
    start, size = (
        matrices.array_literal(arr.tolist(), "bigint")[col("cell")]
        for arr in (layout.starts, layout.sizes)
    )
    shard = call_function(
        "div", start + pmod(xxhash64("id"), size), lit(layout.shard_size)
    )
    return df.select("id", "vector", "code", shard.alias("shard"))


def _visits(asking: DataFrame, shards: int) -> np.ndarray:
    """Count the queries routed to each shard."""
    counts = asking.groupBy("shard").count().toArrow()
    query_counts = np.zeros(shards, np.int64)
    query_counts[counts["shard"].to_numpy()] = counts["count"].to_numpy()
    return query_counts


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` hits across all shards.

    Spark applies the limit before the shuffle, and duplicate rows share a rank.
    """
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        hits.select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(col("rank") <= k)
        .distinct()
    )
