"""Extract the main text of web pages by diffing each page against its nearest neighbours in URL order.

Pages on the same host with similar paths share a template. Their text lines are aligned by longest common subsequence
(LCS), and shared lines are removed as boilerplate. Diffing alone would keep adverts that vary between pages and remove
paragraphs quoted by two articles, so the markup takes precedence whenever it classifies a line.

Duplicates carry no information about the template, so identical pages on a host are deduplicated before pairing. A page
that shares nearly all its paragraphs with its reference pages is treated as a near-duplicate, and only lines that were
also removed from the host's other pages are removed from it. Each page is therefore aligned with a fixed number of
neighbours, regardless of how many duplicates surround it.

Pages are parsed once. The sort carries only line hashes and is range-partitioned, so a large host spans many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lead,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fieldmetrics.llm.alignment import lcs_positions
from fieldmetrics.llm.batches import map_texts
from fieldmetrics.llm.markup import (
    FURNITURE,
    PARAGRAPH_CHARS,
    UNMARKED,
    extract_text_lines,
)
from fieldmetrics.llm.urls import url_parts
from fieldmetrics.operators.joins import join_lookup
from fieldmetrics.operators.numbering import number_rows
from fieldmetrics.session import materialize_lookup, materialise, materialise_table

# Offsets of a page's candidate neighbours in URL order, and how many of them are selected as reference pages.
STEPS, PARTNERS = (-1, 1, -2, 2), 2
_DIFF_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "content": pa.int64(),
        "is_copy": pa.bool_(),
        "n_lines": pa.int32(),
        "shared": pa.list_(pa.struct({"line": pa.int32(), "hash": pa.int64()})),
    }
)


def extract_main_text(
    pages: DataFrame,
    trust_markup: bool = True,
    copy_ratio: float = 20,
    block_rows: int = 64,
    id_column: str = "page_id",
) -> DataFrame:
    """Return the id, url, main text ``blocks`` and concatenated ``text`` for each row of ``pages`` (id, url, html).

    If ``trust_markup`` is false, only diffing is used. A page is a near-duplicate if its shared paragraphs are at least
    ``copy_ratio`` times as long as the text it would retain; short lines, such as menu items, are not paragraphs.
    ``block_rows`` is the number of pages per window partition and only affects performance.

    Null or empty HTML yields empty text, and long pages are not truncated. Diffing removes nothing from a page that has
    no host, or whose host contains only duplicates of it. Identical pages on a host yield identical text and are sorted
    by their first URL. Ties on path are broken by query, id and content. Duplicate rows are preserved, other columns
    are ignored, and empty input produces empty output.
    """
    lines = map_texts(
        partial(_parse_lines, trust_markup=trust_markup),
        "array<struct<text: string, standing: int>>",
        "html",
    )
    parsed = pages.select(
        col(id_column).alias("id"), "url", lines.alias("lines")
    ).selectExpr(
        "monotonically_increasing_id() AS row",
        "id",
        "url",
        "lines.text AS texts",
        "transform(lines, line -> length(line.text)) AS lengths",
        "transform(lines, line -> xxhash64(line.text)) AS hashes",
        "lines.standing AS standings",
    )
    parsed = materialise_table(parsed, "page_lines")
    host_pages = parsed.select("*", *url_parts(col("url"))).where(
        "host <> '' AND size(hashes) > 0"
    )
    host_pages = host_pages.withColumn("content", xxhash64("hashes", "standings"))
    first_page = F.min(
        struct("path", "query", "id", "hashes", "lengths", "standings")
    ).alias("first")
    deduped = (
        host_pages.groupBy("host", "content")
        .agg(first_page)
        .select("host", "content", "first.*")
    )
    diff_fn = partial(_diff_pages, copy_ratio=copy_ratio)
    diffs = _with_neighbours(deduped, block_rows).mapInArrow(
        diff_fn, from_arrow_schema(_DIFF_SCHEMA)
    )
    template = _template_lines(materialise(diffs))
    deletions = join_lookup(
        host_pages.select("row", "host", "content"),
        template,
        ["host", "content"],
        ["row"],
    )
    retained_indices = "array_except(transform(texts, (text, place) -> place), coalesce(deleted, array()))"
    blocks = expr(f"transform({retained_indices}, place -> texts[place])")
    extracted = parsed.join(
        materialize_lookup(deletions.select("row", "deleted")), "row", "left"
    )
    extracted = extracted.select(
        col("id").alias(id_column), "url", blocks.alias("blocks")
    )
    return extracted.withColumn("text", array_join("blocks", " "))


def _parse_lines(html: bytes, trust_markup: bool) -> list[tuple[str, int]]:
    lines = extract_text_lines(html.decode(errors="replace"))
    if trust_markup:
        return [
            (text, line_type) for text, line_type in lines if line_type != FURNITURE
        ]
    return [(text, UNMARKED) for text, _ in lines]


def _with_neighbours(pages: DataFrame, block_rows: int) -> DataFrame:
    """Return the pages that have an unmarked line, adding their same-host ``neighbours`` in ``STEPS`` order.

    The sorted pages are partitioned into blocks, and boundary pages are replicated into the adjacent blocks.
    """
    numbered, _ = number_rows(
        pages, ["host", "path", "query", "id", "hashes", "content"], "place", start=0
    )
    block_ids = expr(
        f"sequence((place + {min(STEPS)}) div {block_rows}, (place + {max(STEPS)}) div {block_rows})"
    )
    window = Window.partitionBy("host", "block").orderBy("place")
    neighbours = array(
        *(lead(struct("path", "hashes"), offset).over(window) for offset in STEPS)
    )
    return (
        numbered.withColumn("block", explode(block_ids))
        .withColumn("neighbours", array_compact(neighbours))
        .where(
            f"block = place div {block_rows} AND array_contains(standings, {UNMARKED})"
        )
        .drop("block", "place", "query", "id")
    )


def _diff_pages(
    batches: Iterator[pa.RecordBatch], copy_ratio: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page in map(pa.StructScalar.as_py, batch.to_struct_array()):
            if lines := _shared_lines(page):
                lengths = [page["lengths"][line] for line in lines]
                paragraph_chars = sum(
                    length for length in lengths if length >= PARAGRAPH_CHARS
                )
                is_near_duplicate = paragraph_chars >= copy_ratio * (
                    sum(page["lengths"]) - sum(lengths)
                )
                shared = [(line, page["hashes"][line]) for line in lines]
                rows.append(
                    (
                        page["host"],
                        page["content"],
                        is_near_duplicate,
                        len(page["hashes"]),
                        shared,
                    )
                )
        yield pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(_DIFF_SCHEMA)))


def _shared_lines(page: dict) -> list[int]:
    """Return the indices of the unmarked lines that a page shares with all its reference pages.

    Reference pages are the neighbours with the longest common path prefix. Neighbours with no lines in common carry no
    information about the template and are skipped.
    """
    alignments = []
    for other in sorted(
        page["neighbours"],
        key=lambda other: -len(commonprefix([page["path"], other["path"]])),
    ):
        if len(alignments) < PARTNERS and (
            aligned := lcs_positions(page["hashes"], other["hashes"])
        ):
            alignments.append(set(aligned))
    return sorted(
        line
        for line in set.intersection(*alignments or [set()])
        if page["standings"][line] == UNMARKED
    )


def _template_lines(diffs: DataFrame) -> DataFrame:
    """Return the indices of the boilerplate lines to remove (``deleted``), keyed by host and content hash.

    For a near-duplicate, only lines that were also removed from an original page are removed. If that would empty the
    page, the least frequently removed lines are retained, unless all lines are tied.
    """
    originals = diffs.where("NOT is_copy")
    candidates = diffs.where("is_copy").select(
        "host", "content", "n_lines", inline("shared")
    )
    removals = originals.select(
        "host", explode(array_distinct("shared.hash")).alias("hash")
    )
    removals = removals.groupBy("host", "hash").agg(count("*").alias("losses"))
    confirmed = join_lookup(candidates, removals, ["host", "hash"], ["content"])
    per_page = confirmed.groupBy("host", "content", "n_lines").agg(
        collect_list(struct("line", "losses")).alias("proven"),
        expr(
            "if(count(*) = n_lines AND min(losses) < max(losses), min(losses), 0) AS spared"
        ),
    )
    near_dups = per_page.selectExpr(
        "host",
        "content",
        "filter(proven, line -> line.losses > spared).line AS deleted",
    )
    return originals.selectExpr("host", "content", "shared.line AS deleted").union(
        near_dups
    )
