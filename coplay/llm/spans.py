"""Finding, selecting and masking stretches of text, within each row and by built-in functions.

A span is a struct with a ``kind``, a ``start`` and an exclusive ``end`` in code points from 0, and
``by_rule``: whether a fixed rule vouches for it rather than a model. Nothing here takes time in
proportion to a text's length for each of its spans, so long texts full of matches stay cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coplay.functions.expressions import alias_columns
from coplay.llm.columns import bind_once, cumulative_scan

CONTEXT_CHARS = 40


def find_matches(text: Column, pattern: str, possible: Column) -> Column:
    """The leftmost non-overlapping matches, as ``start``, ``end``, ``value``, ``before`` and ``after``.

    The context reaches at most to the neighbouring matches. ``possible`` is a cheap test that
    spares the search on texts that cannot match.
    """

    def locate(values: Column, gaps: Column) -> Column:
        def match(end: Column, at: Column) -> Column:
            context = F.lit(CONTEXT_CHARS)
            before = F.right(gaps[at], context)
            after = F.left(gaps[at + 1], context)
            start = end - F.length(values[at])
            return F.struct(
                *alias_columns(
                    start=start, end=end, value=values[at], before=before, after=after
                )
            )

        strides = F.transform(
            values, lambda value, at: F.length(gaps[at]) + F.length(value)
        )
        return F.transform(
            cumulative_scan(strides, lambda one, other: one + other), match
        )

    def located(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            bind_once(F.split(text, pattern), lambda gaps: locate(values, gaps)),
        )

    found = F.when(
        possible, bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), located)
    )
    return F.coalesce(found, F.array())


def drop_nested_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Drop a model's spans that lie within another, and sort by start, then by kind as listed."""

    def uncovered(widest_first: Column) -> Column:
        def is_needed(span: Column, reach: Column) -> Column:
            return F.when(span.by_rule | (span.end > reach), span)

        return F.array_compact(
            F.zip_with(widest_first, _running_max_end(widest_first), is_needed)
        )

    keyed = F.transform(
        spans,
        lambda s: F.struct(
            *alias_columns(start=s.start, end=-s.end, late=~s.by_rule, span=s)
        ),
    )
    needed = bind_once(F.sort_array(keyed).span, uncovered)

    def listing(span: Column) -> Column:
        kind = F.array_position(F.lit(list(kinds)), span.kind)
        return F.struct(
            *alias_columns(start=span.start, kind=kind, end=span.end, span=span)
        )

    return F.sort_array(F.transform(needed, listing)).span


def format_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans, given in order of start, with ``[KIND]``. Overlapping ones share one mask."""

    def rebuild(spans: Column, characters: Column) -> Column:
        def piece(span: Column, reach: Column) -> Column:
            gap = F.coalesce(span.start, F.size(characters)) - reach
            kept = F.array_join(F.slice(characters, reach + 1, gap), "")
            mask = F.concat(F.lit("["), F.upper(span.kind), F.lit("]"))
            return F.when(gap >= 0, F.concat_ws("", kept, mask))

        return F.array_join(F.zip_with(spans, _running_max_end(spans), piece), "")

    def apply(spans: Column) -> Column:
        rebuilt = bind_once(
            F.split(text, ""), lambda characters: rebuild(spans, characters)
        )
        return F.when(F.size(spans) > 0, rebuilt).otherwise(text)

    return bind_once(spans, apply)


def _running_max_end(spans: Column) -> Column:
    """How far the spans before each one reach, and last of all how far all of them do."""
    return cumulative_scan(
        F.array_prepend(spans.end, 0), lambda one, other: F.greatest(one, other)
    )
