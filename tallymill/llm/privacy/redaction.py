"""Detect and redact PII spans in documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import let, prefix_scan
from tallymill.llm.documents import sanitized_text
from tallymill.llm.privacy.candidates import generate_candidates
from tallymill.llm.privacy.model import SpanModel
from tallymill.sources.scratch import unique_name

_BYTES_PER_CHARACTER = 4
_BYTE_ORDER_MARK = "﻿".encode("utf-32-be")


def find_pii(docs: DataFrame, model: SpanModel, output_col: str = "spans") -> DataFrame:
    """Add ``output_col`` with the full text's spans (kind, start, end, certain), sorted by start.

    Offsets are in code points, and the end is exclusive. Spans marked ``certain`` are well-formed
    addresses and numbers, and are always included even if they overlap. Spans accepted by the model
    are included unless nested in another span. Null or empty text has no spans, and the result
    depends only on the text.
    """
    accepted_spans = F.expr(f"filter(`{output_col}`, candidate -> {model.accepts()})")
    candidates_df = docs.withColumn(output_col, generate_candidates(sanitized_text()))
    return candidates_df.withColumn(
        output_col, _drop_nested_spans(_sort_spans(accepted_spans), keep_certain=True)
    )


def redact_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span found by :func:`find_pii` with a tag such as ``[EMAIL]``.

    Nested spans do not get a separate tag. All rows are preserved, and text that is null or has no
    spans is unchanged.
    """
    spans_col = unique_name("spans")

    def replace_spans(spans: Column, utf32_text: Column) -> Column:
        def get_text_before(i: Column) -> Column:
            start = (
                F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)) * _BYTES_PER_CHARACTER
            )
            end = F.coalesce(
                F.get(spans, i)["start"] * _BYTES_PER_CHARACTER, F.length(utf32_text)
            )
            gap_bytes = F.substring(
                utf32_text, start + 1, F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        def format_tag(span: Column) -> Column:
            return F.format_string("[%s]", F.upper(span["kind"]))

        segments = F.transform(
            spans, lambda span, i: F.concat(get_text_before(i), format_tag(span))
        )
        return F.concat(F.array_join(segments, ""), get_text_before(F.size(spans)))

    # UTF-32 is fixed-width and can be sliced by offset; each UTF-8 slice would scan from the start.
    redacted_text = let(
        _drop_nested_spans(F.col(spans_col), keep_certain=False),
        lambda spans: let(
            F.encode(sanitized_text(), "UTF-32"),
            lambda utf32_text: replace_spans(spans, utf32_text),
        ),
    )
    text = F.when(F.size(spans_col) > 0, redacted_text).otherwise(F.col("text"))
    return find_pii(docs, model, spans_col).withColumn("text", text).drop(spans_col)


def _sort_spans(candidates: Column) -> Column:
    """Sort spans by start, breaking ties by longest first and then ``certain`` first."""

    def with_sort_key(candidate: Column) -> Column:
        span = F.struct(
            *(
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "certain")
            )
        )
        return F.struct(
            candidate["start"],
            -candidate["end"],
            ~candidate["certain"],
            span.alias("span"),
        )

    return F.sort_array(F.transform(candidates, with_sort_key))["span"]


def _drop_nested_spans(sorted_spans: Column, keep_certain: bool) -> Column:
    """Drop spans contained in an earlier span, except ``certain`` ones if ``keep_certain``."""

    def filter_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda span, i: (span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0)))
            | (span["certain"] & F.lit(keep_certain)),
        )

    return let(
        sorted_spans,
        lambda spans: let(
            prefix_scan(spans["end"], F.greatest),
            lambda max_ends: filter_spans(spans, max_ends),
        ),
    )
