"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints are deduplicated first. Each distinct fingerprint is then indexed in one table per segment, and probes a
small Hamming ball around each of its segments. Candidate pairs are verified on all 64 bits. Oversized buckets are split
into tiles of bounded size, and each task emits a spanning forest of its matches rather than the full edge list.

A very large group of near-duplicates would still be compared with itself in every tile. To avoid this, random subsets
of each oversized bucket are compared first, which merges most of such a group into one preliminary component (the
``clan`` column). Its members are already connected, so skipping comparisons between them does not change the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from fieldmetrics.functions.matrices import array_literal
from fieldmetrics.llm.batches import expand_ranges, map_texts, pieces, run_starts
from fieldmetrics.llm.components import connected_components, contract_edges
from fieldmetrics.llm.hamming import CODE_BITS, probe_steps, segment_bounds
from fieldmetrics.operators.joins import join_lookup
from fieldmetrics.session import materialize_lookup, materialise

HASH_SEED = 42
PAIR_BATCH_SIZE = 1 << 20
# At this many fingerprints or more, two long segments with a larger probe radius are cheaper than three short segments
# with large buckets.
LONG_SEGMENT_THRESHOLD = 1 << 30
# Number of times an oversized bucket is split into random tiles. Tiles from different rounds overlap, so their edges
# merge into larger components.
RANDOM_TILING_ROUNDS = 2
_BUCKET_KEYS = ["segment", "key"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text as a signed integer, by strict bitwise majority over its shingles' XXH64 hashes."""
    bit_counts, n_shingles, words = np.zeros(CODE_BITS, dtype=np.int64), 0, []
    for chunk in pieces(text):
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk.lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        digests = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))),
            dtype=np.uint8,
        )
        bits = np.unpackbits(digests).reshape(-1, CODE_BITS)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    if words and not n_shingles:
        return int.from_bytes(
            xxhash.xxh64_digest(b" ".join(words), HASH_SEED), signed=True
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's integer id, hex ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Texts are split on ASCII whitespace, and A-Z is lowercased. A text shorter than a shingle forms a single shingle.
    Null and blank texts have fingerprint zero and are matched like any other. Texts are never truncated. Duplicate rows
    are preserved, rows with a null id are dropped, and other columns are ignored. Empty input gives an empty result.
    """
    fingerprint_col = map_texts(
        partial(fingerprint, shingle_words=shingle_words), "bigint", text_column
    )
    df = documents.filter(col(id_column).isNotNull())
    df = materialise(
        df.select(
            col(id_column).cast("bigint").alias("id"),
            fingerprint_col.alias("fingerprint"),
        )
    )
    return group_fingerprints(df, max_distance).select(
        col("id").alias(id_column),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`near_duplicate_groups` group, preserving all columns.

    Documents are identified by id, so all rows that share a retained id are kept, as are rows with a null id.
    """
    groups = near_duplicate_groups(
        documents, shingle_words, max_distance, id_column, text_column
    )
    duplicate_ids = groups.filter(col(id_column) != col("component_id")).select(
        id_column
    )
    return documents.join(materialize_lookup(duplicate_ids), id_column, "left_anti")


def group_fingerprints(
    df: DataFrame, max_distance: int, segments: int | None = None, tile_rows: int = 1024
) -> DataFrame:
    """Add ``component_id`` to ``df`` (id, fingerprint). ``segments`` and ``tile_rows`` only affect performance."""
    nodes = materialise(
        df.groupBy("fingerprint").agg(
            F.min("id").alias("node"), count("*").alias("copies")
        )
    )
    segments = segments or (3 if nodes.count() < LONG_SEGMENT_THRESHOLD else 2)
    edges = _find_edges(nodes.drop("copies"), max_distance, segments, tile_rows)
    components = (
        nodes.join(connected_components(edges), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select("fingerprint", coalesce("component", "node").alias("component_id"))
    )
    labelled = join_lookup(df, components, ["fingerprint"], ["id"], "left")
    return labelled.withColumn("component_id", coalesce("component_id", "id"))


def _signed_array_literal(values: list[int]) -> Column:
    return array_literal(
        np.array(values, dtype=np.uint64).view(np.int64).tolist(), "bigint"
    )


def _expand_probes(entries: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Replicate each entry to every ``key`` in its segment's Hamming ball, skipping higher keys by symmetry."""
    flip_masks = [[] for _ in range(segments)]
    bounds = segment_bounds(segments)
    for segment, masks in probe_steps(segments, max_distance):
        flip_masks[segment] += [mask << bounds[segment][0] for mask in masks]
    probes = entries.withColumn(
        "flip", explode(array(*map(_signed_array_literal, flip_masks))[col("segment")])
    )
    return (
        probes.filter("(key ^ flip) <= key")
        .withColumn("key", expr("key ^ flip"))
        .drop("flip")
    )


def _build_index_entries(nodes: DataFrame, segments: int) -> DataFrame:
    """Return one row per node and ``segment``, with the node's bucket ``key`` in that segment's table."""
    masks = _signed_array_literal(
        [(1 << width) - 1 << offset for offset, width in segment_bounds(segments)]
    )
    return nodes.select("*", posexplode(masks).alias(*_BUCKET_KEYS)).withColumn(
        "key", expr("key & fingerprint")
    )


def _find_edges(
    nodes: DataFrame, max_distance: int, segments: int, tile_rows: int
) -> DataFrame:
    """Return (node, parent) edges that give the same connected components as all pairs within ``max_distance``."""
    entries = _build_index_entries(nodes, segments)
    oversized = materialise(
        entries.groupBy(_BUCKET_KEYS).count().filter(col("count") > tile_rows)
    )
    if oversized.isEmpty():
        buckets = _with_probes(entries, max_distance, segments).withColumn(
            "tile", xxhash64(*_BUCKET_KEYS)
        )
        return _compare(buckets, max_distance)
    components = connected_components(
        _compare(_assign_random_tiles(entries, oversized, tile_rows), max_distance)
    )
    entries = _build_index_entries(
        materialise(nodes.join(components.toDF("node", "clan"), "node", "left")),
        segments,
    )
    grids = _plan_tile_grids(entries, oversized, max_distance, segments, tile_rows)
    return _compare(
        _assign_grid_tiles(_with_probes(entries, max_distance, segments), grids),
        max_distance,
    ).union(components)


def _with_probes(entries: DataFrame, max_distance: int, segments: int) -> DataFrame:
    probes = _expand_probes(entries, max_distance, segments)
    return entries.withColumn("stored", lit(True)).unionByName(
        probes.withColumn("stored", lit(False))
    )


def _assign_random_tiles(
    entries: DataFrame, oversized: DataFrame, tile_rows: int
) -> DataFrame:
    """Assign the entries of oversized buckets to random tiles, each as both a stored entry and a probe."""
    replicated = (
        join_lookup(entries, oversized, _BUCKET_KEYS, ["fingerprint"])
        .selectExpr("*", f"explode(sequence(1, {RANDOM_TILING_ROUNDS})) AS deal")
        .selectExpr("*", "explode(array(true, false)) AS stored")
    )
    salt = pmod(
        xxhash64("deal", "segment", "fingerprint"), ceil(col("count") / tile_rows)
    )
    return replicated.withColumn("tile", xxhash64(*_BUCKET_KEYS, "deal", salt))


def _plan_tile_grids(
    entries: DataFrame,
    oversized: DataFrame,
    max_distance: int,
    segments: int,
    tile_rows: int,
) -> DataFrame:
    """Compute the ``heights`` and ``widths`` of two tile grids for each bucket probed by an oversized bucket.

    ``main_clan`` is the largest preliminary component in any of those oversized buckets. Grid 0 compares the entries
    outside that component with all probes. Grid 1 compares the entries inside it with the probes from outside it.
    """
    component_sizes = (
        entries.dropna(subset="clan").groupBy(*_BUCKET_KEYS, "clan").count()
    )
    largest = component_sizes.groupBy(_BUCKET_KEYS).agg(
        F.max(struct("count", "clan")).alias("largest")
    )
    source_buckets = oversized.join(largest, _BUCKET_KEYS, "left").withColumn(
        "own_key", col("key")
    )
    probe_counts = (
        _expand_probes(source_buckets, max_distance, segments)
        .withColumn(
            "main_clan", F.max("largest").over(Window.partitionBy(_BUCKET_KEYS))["clan"]
        )
        .selectExpr(
            "*", "count - if(largest.clan = main_clan, largest.count, 0) AS outsiders"
        )
    )

    def count_tiles(*size_exprs: str) -> Column:
        return array(
            *(
                expr(f"greatest(ceil(({size_expr}) / {tile_rows}), 1)")
                for size_expr in size_exprs
            )
        )

    return probe_counts.groupBy(*_BUCKET_KEYS, "main_clan").agg(
        count_tiles(
            "max(if(key = own_key, outsiders, 0))",
            "max(if(key = own_key, largest.count, 0))",
        ).alias("heights"),
        count_tiles("sum(count)", "sum(outsiders)").alias("widths"),
    )


def _assign_grid_tiles(df: DataFrame, grids: DataFrame) -> DataFrame:
    """Assign tiles so each probe is compared once with each entry in its bucket, unless both are in ``main_clan``.

    An entry is replicated across one grid row and a probe across one grid column. A bucket with no grid is one tile.
    """
    grid_ids_expr = """CASE WHEN clan = main_clan THEN array(if(stored, 1, 0))
        WHEN stored OR main_clan IS NULL THEN array(0) ELSE array(0, 1) END"""
    replicated = (
        join_lookup(df, grids, _BUCKET_KEYS, ["fingerprint"], "left")
        .selectExpr("*", f"explode({grid_ids_expr}) AS grid")
        .selectExpr(
            "*", "nvl(heights[grid], 1) AS height", "nvl(widths[grid], 1) AS width"
        )
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), if(stored, height, width)) AS own",
            "explode(sequence(0, if(stored, width, height) - 1)) AS across",
        )
    )
    tile = expr(
        "xxhash64(segment, key, grid, if(stored, own, across), if(stored, across, own))"
    )
    return replicated.withColumn("tile", tile)


def _compare(tiled: DataFrame, max_distance: int) -> DataFrame:
    """Compare probes with stored entries within each tile and return a spanning forest of the matches."""
    sorted_df = (
        tiled.select("tile", "stored", "fingerprint", "node")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    return sorted_df.mapInArrow(
        partial(_link_tiles, max_distance=max_distance), "node bigint, parent bigint"
    )


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by tile, buffering each batch's last tile as it may continue in the next."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = run_starts(rows["tile"].to_numpy())[-1]
        pending = [rows.slice(last_tile_start)]
        yield _spanning_edges(rows.slice(0, last_tile_start), max_distance)
    for rows in pending:
        yield _spanning_edges(rows, max_distance)


def _spanning_edges(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    tiles, is_stored, codes, nodes = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    codes = codes.view(np.uint64)
    entries = np.flatnonzero(is_stored)
    probes = np.flatnonzero(~is_stored)
    starts = np.searchsorted(tiles[entries], tiles[probes])
    counts = np.searchsorted(tiles[entries], tiles[probes], side="right") - starts
    children = parents = nodes[:0]
    for chunk in np.split(
        np.arange(len(probes)), run_starts(np.cumsum(counts) // PAIR_BATCH_SIZE)[1:]
    ):
        probe = np.repeat(probes[chunk], counts[chunk])
        entry = entries[expand_ranges(starts[chunk], counts[chunk])]
        is_match = np.bitwise_count(codes[probe] ^ codes[entry]) <= max_distance
        children, parents = contract_edges(
            np.append(children, nodes[probe[is_match]]),
            np.append(parents, nodes[entry[is_match]]),
        )
    return pa.record_batch({"node": children, "parent": parents})
