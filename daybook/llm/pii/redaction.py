"""Detect and redact PII spans in text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    expr,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from daybook.llm.frames import text_or_empty
from daybook.llm.pii.candidates import KINDS, find_candidates
from daybook.llm.pii.expressions import let, prefix_scan
from daybook.llm.pii.model import SpanModel


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``pii_spans``, an array of ``kind``, ``start``, ``end`` and ``base``, sorted by start.

    Offsets are in code points and end-exclusive. Base spans, which match a strict format, are
    always kept. Other candidates are kept if the model accepts them and no selected span contains
    them; for identical ranges, the first kind takes precedence. The result depends only on the
    full text, so duplicate rows get the same spans. Null or empty text has no spans, and empty
    input produces empty output.
    """
    filter_sql = f"filter(pii_spans, span -> span.base OR {model.accepts_sql('span')})"
    return (
        docs.withColumn("pii_spans", find_candidates(text_or_empty()))
        .withColumn("pii_spans", expr(filter_sql))
        .withColumn("pii_spans", _select_outermost_spans(col("pii_spans")))
    )


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add ``pii_spans`` and ``redacted_text``, replacing each span with a tag such as ``<EMAIL>``.

    Overlapping spans share the first span's tag. Text without spans, including null, is unchanged.
    """
    spans = col("pii_spans")

    def replace_spans(characters: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = _previous_max_end(max_ends, index)
            tag = concat(lit("<"), upper(span["kind"]), lit(">"))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), tag),
            )

        tail = slice_text(element_at(max_ends, -1), size(characters))
        return concat(array_join(transform(spans, redact_segment), ""), tail)

    replaced = let(
        split("text", ""),
        lambda characters: let(
            _running_max_end(spans),
            lambda max_ends: replace_spans(characters, max_ends),
        ),
    )
    redacted = when(size(spans) > 0, replaced).otherwise(col("text"))
    # Spark cannot plan a Python UDF with this expression inlined. The explode prevents inlining.
    return find_personal_data(docs, model).withColumn(
        "redacted_text", explode(array(redacted))
    )


def _select_outermost_spans(spans: Column) -> Column:
    def to_sort_key(span: Column) -> Column:
        return struct(
            span["start"].alias("start"),
            (-span["end"]).alias("longest_first"),
            (~span["base"]).alias("added"),
            span["kind"].alias("kind"),
            span["end"].alias("end"),
        )

    def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, index: ~span["added"]
            | (span["end"] > _previous_max_end(max_ends, index)),
        )

    def to_output_span(span: Column) -> Column:
        return struct(
            lit(list(KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (~span["added"]).alias("base"),
        )

    selected = let(
        sort_array(transform(spans, to_sort_key)),
        lambda sorted_spans: let(
            _running_max_end(sorted_spans),
            lambda max_ends: drop_nested(sorted_spans, max_ends),
        ),
    )
    return transform(selected, to_output_span)


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the end offsets, up to and including each span."""
    return prefix_scan(transform(spans, lambda span: span["end"]), greatest)


def _previous_max_end(max_ends: Column, index: Column) -> Column:
    return coalesce(get(max_ends, index - 1), lit(0))
