"""Detect and redact PII using regex matching, validation and context-based scoring.

All logic uses built-in column expressions, so a scan needs no Python UDFs or shuffles.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.llm import spans
from vigilake.llm.frames import add_struct_fields, text_or_empty

CONTEXT_CHARS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.3
# Context words that suggest a number is not a personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
)

# Single Euro Payments Area (SEPA) country codes, grouped by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    Attributes:
        pattern: A Java regular expression that matches candidate spans.
        confirm: A predicate that validates a match. Invalid matches are dropped without a retry.
        score: The confidence score of a validated span before context adjustment.
        context: Words that boost the score when they appear near the span.
        base: Whether to report every validated span regardless of its score.
        needs: A substring that every match contains. Documents without it skip the regex.
    """

    kind: str
    pattern: str
    confirm: spans.MatchPredicate
    score: float
    context: tuple[str, ...]
    base: bool = False
    needs: str = ""


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN without spaces has valid check digits (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(iban, "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(12, 19) & passes_luhn(
        _extract_digits(value)
    )


def _iban_pattern() -> str:
    """Build the IBAN regex, trying known lengths first to exclude a trailing uppercase word."""
    country_patterns = (
        f"(?:{codes})..(?: ?[A-Z0-9]){{{n - 4}}}"
        for n, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    )
    fallback_pattern = "....(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z][A-Z][0-9][0-9])\b(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"


_PHONE_CONTEXT_WORDS = (
    "phone",
    "telephone",
    "tel",
    "mobile",
    "cell",
    "call",
    "fax",
    "telefon",
)

# The possessive quantifiers and start-of-match assertions do not change the results. They stop
# Java's regex engine from recursing or restarting at each character of a very long run.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        0.8,
        ("email", "mail", "contact", "write", "correo", "courriel"),
        base=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_valid_ipv4,
        0.6,
        ("ip", "address", "host", "client", "server", "login"),
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card_number,
        0.65,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "carte",
            "tarjeta",
        ),
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        0.6,
        _PHONE_CONTEXT_WORDS,
        base=True,
        needs="+",
    ),
    Recognizer(
        "iban",
        _iban_pattern(),
        lambda value: passes_mod97(F.replace(value, F.lit(" "))),
        0.85,
        ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
        0.4,
        ("ssn", "social security", "taxpayer"),
        needs="-",
    ),
    Recognizer(
        "sin",
        r"[0-9](?<![\w-].)[0-9]{2}([ -]?)[0-9]{3}\1[0-9]{3}(?![\w-])",
        lambda value: passes_luhn(_extract_digits(value)),
        0.3,
        ("social insurance", "assurance sociale"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w.+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        lambda value: _extract_digits(value).rlike("^[2-9]..[2-9]"),
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def pii_spans(
    text: Column,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return the PII spans (``kind``, ``start``, ``end``, ``base``, ``score``) in non-null text."""
    return spans.sort_spans(
        _apply_recognizer(text, recognizer, min_score) for recognizer in recognizers
    )


def find_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``spans`` column of validated PII spans.

    Spans from ``base`` recognizers are always included; others must score at least ``min_score``.

    Spans are sorted by start offset, with ties in the order of ``recognizers``; spans of different
    kinds may overlap. Null and empty texts have no spans, and long texts are scanned in full. Rows
    are processed independently, so null ids, duplicate rows and empty tables pass through. An
    existing ``spans`` column is replaced.
    """
    detected_spans = pii_spans(text_or_empty(), min_score, recognizers)
    return add_struct_fields(docs, F.struct(detected_spans.alias("spans")))


def redact_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace the PII that :func:`find_pii` detects in ``text`` with placeholders like ``[EMAIL]``.

    All rows and other columns are preserved, and null texts stay null.
    """
    detected_spans = pii_spans(text_or_empty(), min_score, recognizers)
    return docs.withColumn(
        "text", spans.mask_spans(F.col("text").cast("string"), detected_spans)
    )


def _apply_recognizer(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    def compute_score(context: Column) -> Column:
        boost = _contains_any_word(context, recognizer.context) * CONTEXT_BOOST
        adjusted = (
            boost
            - _contains_any_word(context, NEGATIVE_CONTEXT_WORDS) * CONTEXT_PENALTY
            + recognizer.score
        )
        return F.round(F.greatest(F.least(adjusted, F.lit(1.0)), F.lit(0.0)), 4)

    def make_scored_span(match: Column, utf32_text: Column) -> Column:
        before = spans.substring_utf32(
            utf32_text, match.start - CONTEXT_CHARS, match.start
        )
        after = spans.substring_utf32(utf32_text, match.end, match.end + CONTEXT_CHARS)
        context = F.concat_ws("\n", before, after)
        return spans.make_span(
            match, recognizer.kind, recognizer.base, score=compute_score(context)
        )

    valid_matches = spans.find_matches(text, recognizer.pattern, recognizer.confirm)
    scored_spans = spans.matches_to_spans(text, valid_matches, make_scored_span)
    filtered_spans = F.filter(
        scored_spans, lambda span: span.base | (span.score >= min_score)
    )
    return F.when(text.contains(recognizer.needs), filtered_spans).otherwise(F.array())


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    """Return 1 if the text contains any of ``words`` as a whole word (case-insensitive), else 0."""
    alternation = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
    return text.rlike(rf"(?iU)\b(?:{alternation})\b").cast("int")
