"""Find, filter and replace text spans using only built-in Spark functions.

A span is a struct with a ``start`` and an exclusive ``end``, measured in code points. The cost per
text is close to linear in its length, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside array functions, Spark would recompute it on every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """Sum a numeric array."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers, doubling the stride at each step."""

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc,
            lambda value, index: combine(
                value, F.zeroifnull(F.get(acc, index - stride))
            ),
        )

    def build_steps(numbers: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int"))

    return let(
        values, lambda numbers: F.aggregate(build_steps(numbers), numbers, apply_step)
    )


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with ``start``, ``end`` and ``value``.

    ``pattern`` must not match the empty string.
    """

    def make_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        end_deltas = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            values, _prefix_scan(end_deltas, lambda a, b: a + b), make_span
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def find_labeled_spans(
    text: Column,
    kind: str,
    pattern: str,
    is_valid: Callable[[Column], Column] | None = None,
) -> Column:
    """Return matching spans labeled with ``kind``. Matches that fail ``is_valid`` are dropped and not rescanned."""
    spans = find_all(text, pattern)
    if is_valid:
        spans = F.filter(spans, lambda span: is_valid(span["value"]))
    return F.transform(spans, lambda span: span.withField("kind", F.lit(kind)))


def _with_max_previous_end(spans: Column) -> Column:
    """Sort spans by start, longest first, and pair each ``span`` with ``reach``, the maximum end of the preceding spans."""

    def with_sort_key(span: Column, index: Column) -> Column:
        return F.struct(
            span["start"],
            (-span["end"]).alias("shortness"),
            index.alias("place"),
            span.alias("span"),
        )

    def annotate(sorted_spans: Column, max_ends: Column) -> Column:
        def make_entry(span: Column, index: Column) -> Column:
            return F.struct(
                span.alias("span"),
                F.zeroifnull(F.get(max_ends, index - 1)).alias("reach"),
            )

        return F.transform(sorted_spans, make_entry)

    return let(
        F.sort_array(F.transform(spans, with_sort_key))["span"],
        lambda sorted_spans: let(
            _prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: annotate(sorted_spans, max_ends),
        ),
    )


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span and sort the rest by start. For identical ranges, keep the first."""
    return F.filter(
        _with_max_previous_end(spans),
        lambda entry: entry["span"]["end"] > entry["reach"],
    )["span"]


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. Overlapping spans are merged and use the first span's replacement."""

    def rebuild_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def render_segment(entry: Column) -> Column:
            start = entry["span"]["start"]
            previous_end = entry["reach"]
            return F.when(
                start >= previous_end,
                F.concat(slice_text(previous_end, start), replacement(entry["span"])),
            )

        suffix = slice_text(F.array_max(spans["end"]), F.size(characters))
        return F.concat(
            F.array_join(
                F.transform(_with_max_previous_end(spans), render_segment), ""
            ),
            suffix,
        )

    return F.when(F.size(spans) > 0, let(F.split(text, ""), rebuild_text)).otherwise(
        text
    )


def placeholder(span: Column) -> Column:
    """Return the span's kind in square brackets."""
    return F.concat(F.lit("["), span["kind"], F.lit("]"))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")
