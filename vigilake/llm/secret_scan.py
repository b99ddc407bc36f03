"""Secret detection using known patterns and sliding-window entropy.

Everything is a built-in column expression, so a scan needs no Python UDFs or shuffle.
"""

import itertools
import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm import spans
from vigilake.llm.frames import add_struct_fields, text_or_empty

_ASSIGNMENT = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
    r"([A-Za-z0-9+/_.=-]+)"
)

# Patterns that are always reported. Maps each kind to its regex and match validator.
SECRET_PATTERNS: dict[str, tuple[str, spans.MatchPredicate]] = {
    "assign": (
        _ASSIGNMENT,
        lambda value: F.length(F.regexp_extract(value, _ASSIGNMENT, 2)) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda value: F.length(value) >= 16),
    "hex": ("[0-9a-f]{32,}", lambda value: F.lit(True)),
}

# Sum entropy in fixed point (this unit, in bits) so the sliding window accumulates no error.
_FIXED_POINT_UNIT = 2.0**-32


@dataclass(frozen=True)
class CharacterClass:
    """Flags runs of ``alphabet`` where a ``window`` has entropy >= ``min_bits`` per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


@dataclass(frozen=True)
class AllowList:
    """Patterns for harmless high-entropy ``values``, and for the text directly preceding them."""

    values: tuple[str, ...] = ()
    preceded_by: tuple[str, ...] = ()
    context_chars: int = 32


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

ALLOW_LIST = AllowList(
    values=(
        # Words, and identifiers or paths made of words.
        r"^(?:[A-Z]?[a-z]{2,}+|[/_-])++$",
        r"^(?:[a-z/_-]++|[A-Z/_-]++)$",
        # Plain numbers, UUIDs and integrity digests.
        r"^[0-9]++$",
        r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        r"^sha(?:256|384|512)-",
        # Placeholders and sequential letters or digits.
        r"(?i:example|placeholder|changeme|abcdefgh|0123456789)",
    ),
    preceded_by=(
        ";base64,",
        r"(?i:\b(?:commit|checksum|md5|sha-?(?:1|256|512)))\W{1,4}",
    ),
)


def max_window_entropy(value: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over all windows of ``value``.

    ``value`` must be a run of characters from ``char_class``. A window's entropy is
    ``log2(n) - sum(c * log2(c)) / n`` over its symbol counts ``c``. Each step changes two counts,
    so the sum is updated incrementally by the change in their terms.
    """
    window = char_class.window
    alphabet = char_class.alphabet
    terms = [
        round(count * math.log2(count or 1) / _FIXED_POINT_UNIT)
        for count in range(window + 1)
    ]
    term_deltas = F.array(
        *(F.lit(b - a).cast("long") for a, b in itertools.pairwise(terms))
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            incoming = symbols[i]
            outgoing = F.coalesce(F.get(symbols, i - window), F.lit(-1))
            decrement = F.zeroifnull(
                F.get(term_deltas, F.get(acc.counts, outgoing) - 1)
            )
            delta = F.when(incoming == outgoing, 0).otherwise(
                term_deltas[acc.counts[incoming]] - decrement
            )
            counts = F.transform(
                acc.counts,
                lambda count, s: count
                + (s == incoming).cast("int")
                - (s == outgoing).cast("int"),
            )
            total = acc.total + delta
            return make_state(
                counts, total, F.when(i >= window - 1, F.least(acc.lowest, total))
            )

        zero = F.lit(0).cast("long")
        null_long = F.lit(None).cast("long")
        initial_state = make_state(
            F.array_repeat(F.lit(0), len(alphabet)), zero, null_long
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        ).lowest

    symbols = F.transform(
        F.split(value, ""), lambda char: F.instr(F.lit(alphabet), char) - 1
    )
    return F.round(
        math.log2(window)
        - spans.let(symbols, compute_min_total) * (_FIXED_POINT_UNIT / window),
        6,
    )


def secret_spans(
    text: Column,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = ALLOW_LIST,
) -> Column:
    """Return secret spans in non-null text: ``kind``, ``start``, ``end``, ``base``, ``entropy``."""
    known_spans = [_pattern_spans(text, kind) for kind in SECRET_PATTERNS]
    return spans.sort_spans(
        [
            *known_spans,
            *(_high_entropy_spans(text, char_class, allowed) for char_class in classes),
        ]
    )


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = ALLOW_LIST,
) -> DataFrame:
    """Add ``spans``: all known-pattern matches (``base``), and high-entropy runs not ``allowed``.

    Spans are sorted by start; on a tie, pattern matches come first, then ``classes`` in order.
    Null or empty text has no spans, and long text is scanned in full. Rows are processed
    independently, so null ids, duplicate rows and empty tables pass through. An existing ``spans``
    column is replaced. Use :func:`vigilake.llm.spans.mask_spans` to redact the spans.
    """
    return add_struct_fields(
        docs, F.struct(secret_spans(text_or_empty(), classes, allowed).alias("spans"))
    )


def _pattern_spans(text: Column, kind: str) -> Column:
    matches = spans.find_matches(text, *SECRET_PATTERNS[kind])
    null_entropy = F.lit(None).cast("double")
    return F.transform(
        matches, lambda match: spans.make_span(match, kind, True, entropy=null_entropy)
    )


def _high_entropy_spans(
    text: Column, char_class: CharacterClass, allowed: AllowList
) -> Column:
    def score_match(match: Column, text_utf32: Column) -> Column:
        preceding_text = spans.substring_utf32(
            text_utf32, match.start - allowed.context_chars, match.start
        )
        is_allowed = preceding_text.rlike(rf"(?:{_regex_union(allowed.preceded_by)})\z")
        entropy = F.when(~is_allowed, max_window_entropy(match.value, char_class))
        return spans.make_span(match, char_class.kind, False, entropy=entropy)

    char_pattern = f"[{re.escape(char_class.alphabet)}]"
    run_pattern = f"(?<!{char_pattern}){char_pattern}{{{char_class.window},}}"
    candidates = spans.find_matches(
        text, run_pattern, lambda run: ~run.rlike(_regex_union(allowed.values))
    )
    scored_spans = spans.matches_to_spans(text, candidates, score_match)
    return F.filter(scored_spans, lambda span: span.entropy >= char_class.min_bits)


def _regex_union(patterns: Sequence[str]) -> str:
    return "|".join(f"(?:{pattern})" for pattern in patterns) or "(?!)"
