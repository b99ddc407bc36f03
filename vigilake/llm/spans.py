"""Column expressions that locate and replace spans of text, using only built-in functions.

Offsets are zero-based code point positions, and end offsets are exclusive. No expression here has
O(text length * number of spans) time complexity.
"""

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MatchPredicate = Callable[[Column], Column]

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it, even inside loops."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of an array of non-negative integers by stride doubling."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def get_levels(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(values, lambda array: F.aggregate(get_levels(array), array, scan_step))


def find_matches(text: Column, pattern: str, predicate: MatchPredicate) -> Column:
    """Find the leftmost non-overlapping matches and filter them with ``predicate``.

    Returns an array of structs with fields ``value``, ``start`` and ``end``.
    """

    def build_match(value: Column, end: Column) -> Column:
        start = end - F.length(value)
        return F.struct(value.alias("value"), start.alias("start"), end.alias("end"))

    def locate_matches(values: Column, accepted: Column) -> Column:
        gaps = F.split(text, pattern)
        lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        matches = F.zip_with(values, prefix_scan(lengths, operator.add), build_match)
        filtered = F.filter(matches, lambda _, i: F.get(accepted, i))
        return F.when(F.array_contains(accepted, True), filtered).otherwise(F.array())

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: let(
            F.transform(values, predicate), lambda mask: locate_matches(values, mask)
        ),
    )


def encode_utf32(text: Column) -> Column:
    """Encode text as UTF-32 so that :func:`substring_utf32` can slice it without scanning."""
    return F.encode(text, "UTF-32")


def substring_utf32(utf32: Column, start: Column, end: Column) -> Column:
    """Decode ``[start, end)`` of :func:`encode_utf32` output, clamped to the text's bounds."""
    start = F.greatest(start, F.lit(0))
    byte_slice = F.substring(utf32, start * 4 + 1, (end - start) * 4)
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")


def matches_to_spans(
    text: Column, matches: Column, to_span: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``to_span(match, utf32)`` to each match, encoding the text only if it has matches."""

    def build_spans(bound_matches: Column) -> Column:
        encoded = F.when(F.size(bound_matches) > 0, encode_utf32(text))
        return let(
            encoded,
            lambda utf32: F.transform(bound_matches, lambda m: to_span(m, utf32)),
        )

    return let(matches, build_spans)


def make_span(match: Column, kind: str, base: bool, **extra_fields: Column) -> Column:
    fields = {
        "kind": F.lit(kind),
        "start": match.start,
        "end": match.end,
        "base": F.lit(base),
    }
    return F.struct(
        *(value.alias(name) for name, value in (fields | extra_fields).items())
    )


def sort_spans(span_lists: Iterable[Column]) -> Column:
    """Concatenate span arrays and sort by start. The sort is stable, so ties keep input order."""
    return F.array_sort(
        F.concat(*span_lists), lambda left, right: left.start - right.start
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace sorted spans with ``[KIND]``. Overlapping spans share the first one's placeholder."""

    def rebuild_text(bound_spans: Column, utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            placeholder = F.format_string("[%S]", span.kind)
            return F.when(
                span.start >= prev_end,
                F.concat(substring_utf32(utf32, prev_end, span.start), placeholder),
            )

        tail = substring_utf32(utf32, F.array_max(max_ends), F.length(text))
        return F.concat(F.array_join(F.transform(bound_spans, build_segment), ""), tail)

    def apply_mask(bound_spans: Column) -> Column:
        max_ends = prefix_scan(bound_spans["end"], F.greatest)
        masked = let(
            encode_utf32(text),
            lambda utf32: let(
                max_ends, lambda ends: rebuild_text(bound_spans, utf32, ends)
            ),
        )
        return F.when(F.size(bound_spans) > 0, masked).otherwise(text)

    return let(spans, apply_mask)
