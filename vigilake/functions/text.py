"""SQL expressions for string validation and normalization."""

from vigilake.functions.sqltext import literal


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def is_blank(text: str) -> str:
    """Check whether the string is null or contains only spaces, tabs and line breaks."""
    is_whitespace = full_match(text, r"[ \t\r\n]*+")
    return f"({text} IS NULL OR {is_whitespace})"


def parse_unsigned_int(text: str, max_digits: int, sql_type: str = "bigint") -> str:
    """Parse a string of 1 to ``max_digits`` digits as an integer; return null for other input."""
    is_number = full_match(text, f"[0-9]{{1,{max_digits}}}")
    return f"CASE WHEN {is_number} THEN try_cast({text} AS {sql_type}) END"


def normalize_indicator(value: str) -> str:
    """Trim and lowercase an indicator for comparison; return null if it is empty."""
    return f"nullif(lower(trim({value})), '')"


def strip_trailing_dot(domain: str) -> str:
    """Remove the single trailing dot that marks a domain name as fully qualified."""
    return (
        f"if(endswith({domain}, '.'), left({domain}, length({domain}) - 1), {domain})"
    )


def refang(value: str) -> str:
    """Undo the ``[.]`` and ``hxxp`` defanging that makes an indicator unclickable."""
    return f"regexp_replace(replace({value}, '[.]', '.'), '^(?i)hxxp', 'http')"
