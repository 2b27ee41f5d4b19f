"""Format conversations of typed content parts as training text, using only built-in Spark functions.

A turn is rendered as ``<|im_start|>role``, a newline, its parts, ``<|im_end|>`` and a newline. Text parts are escaped
to prevent special token injection. Other parts become placeholders such as ``<|image_2|>``, numbered sequentially
within the conversation, and are recorded with their URI and the number of tokens an encoder will expand them to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    format_string,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ROLE_LINE_BREAK = "<|newline|>"


def escape(text: Column) -> Column:
    """Insert a backslash after each ``<`` followed by ``|``, a backslash or end of text, so ``<|`` cannot occur."""
    return regexp_replace(coalesce(text, lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`. Also works on concatenated escaped strings."""
    return replace(text, lit("<\\"), lit("<"))


def text_parts(text: Column) -> Column:
    """Build the parts array for a turn that contains only ``text``."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_TYPE))


def _make_fragment(
    kind: str, tokens: Column, text: Column | None = None, uri: Column | None = None
) -> Column:
    """Build an output fragment struct. Attachments have null text until their placeholders are numbered."""
    return struct(
        lit(kind).alias("kind"),
        lit(text).cast("string").alias("text"),
        lit(uri).cast("string").alias("uri"),
        tokens.cast("bigint").alias("tokens"),
    )


def _size_or_default(value: Column, default: float) -> Column:
    return when((value > 0) & (value < 2**31), value).otherwise(default)


@dataclass(frozen=True)
class PartVisitor:
    """Converts each type of content part to an output fragment. The fields describe the model's encoders.

    A missing or out-of-range size falls back to its ``default_`` value. Override a ``visit_`` method to handle a type
    differently, or ``count_tokens`` to match a specific tokenizer more closely.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256
    default_pixels: int = 448
    default_seconds: float = 30.0
    default_pages: int = 1

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null part or type is treated as text."""
        kind = coalesce(part["type"], lit("text"))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def count_tokens(self, text: Column) -> Column:
        """Estimate the token count as one per alphanumeric run plus one per other non-whitespace character."""
        return coalesce(regexp_count(text, lit(r"[\p{L}\p{N}]+|\S")), lit(0))

    def visit_text(self, part: Column) -> Column:
        """Return a fragment containing the escaped text."""
        return _make_fragment(
            "text", self.count_tokens(part["text"]), text=escape(part["text"])
        )

    def visit_image(self, part: Column) -> Column:
        """Return an image fragment with one token per full or partial patch."""
        width, height = (
            _size_or_default(part[dim], self.default_pixels)
            for dim in ("width", "height")
        )
        return _make_fragment(
            "image",
            ceil(width / self.patch_pixels) * ceil(height / self.patch_pixels),
            uri=part["uri"],
        )

    def visit_audio(self, part: Column) -> Column:
        """Return an audio fragment with a token count based on duration."""
        seconds = _size_or_default(part["seconds"], self.default_seconds)
        return _make_fragment(
            "audio", ceil(seconds * self.tokens_per_second), uri=part["uri"]
        )

    def visit_document(self, part: Column) -> Column:
        """Return a document fragment with a token count based on the number of pages."""
        pages = _size_or_default(part["pages"], self.default_pages).cast("bigint")
        return _make_fragment("document", pages * self.tokens_per_page, uri=part["uri"])

    def visit_unknown(self, part: Column) -> Column:
        """Return a single-token fragment so that the URI is preserved."""
        return _make_fragment("unknown", lit(1), uri=part["uri"])


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int | None = None,
) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, parts) as training text in one shuffle. Parts must match ``PART_TYPE``.

    Returns conv_id, segment, text, n_tokens (attachments expanded), ``loss_spans`` (start, length: the text parts of
    ``trained_role``) and ``attachments`` (number, type, uri, start, tokens). Positions are 0-based UTF-8 byte offsets.

    By default each conversation must fit in a single output row, segment 0. For larger conversations, set
    ``turns_per_segment`` to split them into ranges of turn numbers that separate tasks can format.

    Turns are ordered by turn number (nulls last), then role, then parts, and duplicate rows are kept. A null role,
    text or parts array is treated as empty, and null ids are grouped into one conversation. Nothing is truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    segment = (
        expr(f"turn div {turns_per_segment:d}")
        if turns_per_segment
        else lit(0).cast("bigint")
    )
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    turns = turns.select("conv_id", segment.alias("segment"), "turn", role, "parts")
    segment_window = Window.partitionBy("conv_id", "segment")
    turn_order = row_number().over(
        segment_window.orderBy(asc_nulls_last("turn"), "role", "parts")
    )

    role_name = replace(escape(col("role")), lit("\n"), lit(ROLE_LINE_BREAK))
    header = _make_fragment(
        "marker",
        2 + visitor.count_tokens(col("role")),
        concat(lit(TURN_START), role_name, lit("\n")),
    )
    footer = _make_fragment("marker", lit(2), lit(TURN_END))
    body = coalesce(transform("parts", lambda part: visitor.visit(part)), array())
    exploded = posexplode(concat(array(header), body, array(footer))).alias(
        "place", "piece"
    )
    fragments = turns.withColumn("seat", turn_order).select(
        "conv_id", "segment", "role", "seat", exploded
    )

    running_window = segment_window.orderBy("seat", "place").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_attachment = ~col("kind").isin("text", "marker")
    length = octet_length("text")
    fragments = (
        fragments.select("conv_id", "segment", "role", "seat", "place", "piece.*")
        .withColumn("number", count_if(is_attachment).over(running_window))
        .withColumn(
            "text", coalesce("text", format_string("<|%s_%d|>", "kind", "number"))
        )
        .withColumn("start", F.sum(length).over(running_window) - length)
    )
    is_target = (col("kind") == "text") & (col("role") == trained_role) & (length > 0)
    attachment = struct("number", col("kind").alias("type"), "uri", "start", "tokens")
    return fragments.groupBy("conv_id", "segment").agg(
        array_join(sort_array(collect_list(struct("start", "text")))["text"], "").alias(
            "text"
        ),
        F.sum("tokens").alias("n_tokens"),
        sort_array(
            collect_list(when(is_target, struct("start", length.alias("length"))))
        ).alias("loss_spans"),
        sort_array(collect_list(when(is_attachment, attachment))).alias("attachments"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of unescaped (role, text) structs. Placeholders are left unchanged."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = split(substring_index(turn, TURN_END, 1), "\n", 2)
        role = unescape(replace(role_and_text[0], lit(ROLE_LINE_BREAK), lit("\n")))
        return struct(role.alias("role"), unescape(role_and_text[1]).alias("text"))

    return transform(array_remove(split(text, rf"\Q{TURN_START}\E"), ""), parse_turn)


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped text covered by ``loss_spans``, concatenated in order with no separator."""

    def slice_spans(encoded: Column) -> Column:
        return transform(
            loss_spans,
            lambda span: substring(encoded, span["start"] + 1, span["length"]),
        )

    # Wrap the bytes in a single-element array so the text is encoded once rather than once per span.
    spans = transform(array(text.cast("binary")), slice_spans)[0]
    return unescape(array_join(spans.cast("array<string>"), ""))
