"""Native Spark expressions for text spans: arrays of structs with ``kind, start, end``, sorted by start.

Offsets are zero-based and measured in code points. The end offset is exclusive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    element_at,
    format_string,
    greatest,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sequence,
    sha2,
    size,
    split,
    sqrt,
    struct,
    transform,
    upper,
    when,
)

from auditcast.functions.values import as_column


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on each use in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def find_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost non-overlapping matches as ``start, end, value`` with ``before`` and ``after`` context.

    Spark has no function that returns all match offsets, so they are computed as a cumulative sum of match and
    gap lengths. Context is truncated at the adjacent match.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match_struct(end: Column, index: Column) -> Column:
            return struct(
                (end - length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(context_chars)).alias("before"),
                left(gaps[index + 1], lit(context_chars)).alias("after"),
            )

        segment_lengths = transform(
            values, lambda value, index: length(gaps[index]) + length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x), build_match_struct
        )

    def locate_if_nonempty(values: Column) -> Column:
        return when(
            size(values) > 0,
            let(split(text, pattern), lambda gaps: locate_matches(values, gaps)),
        )

    return coalesce(
        let(regexp_extract_all(text, lit(pattern), 0), locate_if_nonempty), array()
    )


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan with an associative ``combine`` and an initial value of 0.

    Pre-aggregating blocks of sqrt(n) elements avoids quadratic cost on very long arrays.
    """

    def fold_slice(values: Column, start: Column, count: Column) -> Column:
        return aggregate(F.slice(values, start + 1, count), lit(0), combine)

    def scan(values: Column) -> Column:
        width = sqrt(size(values)).cast("int") + 1
        block_totals = transform(
            sequence(lit(0), width - 1), lambda i: fold_slice(values, i * width, width)
        )

        def fold_prefix(index: Column, totals: Column) -> Column:
            block_prefix = fold_slice(totals, lit(0), (index / width).cast("int"))
            return combine(
                block_prefix,
                fold_slice(values, index - index % width, index % width + 1),
            )

        return let(
            block_totals,
            lambda totals: transform(
                values, lambda _, index: fold_prefix(index, totals)
            ),
        )

    return let(numbers, scan)


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share the first span's placeholder. Text without spans, including null, is returned unchanged.
    """
    text, spans = as_column(text), as_column(spans)

    def replace_spans(chars: Column, offsets: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def build_segment(span: Column, index: Column) -> Column:
            tag = format_string("[%s]", upper(span["kind"]))
            return when(
                span["start"] >= offsets[index],
                concat(slice_text(offsets[index], span["start"]), tag),
            )

        return concat_ws(
            "",
            transform(spans, build_segment),
            slice_text(element_at(offsets, -1), size(chars)),
        )

    prev_max_ends = array_prepend(
        prefix_scan(spans["end"], lambda acc, x: greatest(acc, x)), 0
    )
    redacted = let(
        split(text, ""),
        lambda chars: let(prev_max_ends, lambda offsets: replace_spans(chars, offsets)),
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def span_report_columns(spans: Column | str, base_kinds: Sequence[str]) -> list[Column]:
    """Build flat report columns: ``n_<kind>`` and ``base_sha256`` for ``base`` spans, and all ``spans`` as a string."""
    spans = as_column(spans)
    base = F.filter(spans, lambda span: span["base"])

    def count(kind: str) -> Column:
        return (
            size(F.filter(base, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return [
        *map(count, base_kinds),
        sha2(serialize(base), 256).alias("base_sha256"),
        serialize(spans).alias("spans"),
    ]
