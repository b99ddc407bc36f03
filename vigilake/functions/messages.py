"""Parse log messages of the form ``action name=value name=value ...``."""

from collections.abc import Sequence

from vigilake.functions.sqltext import literal, literals

WORD_CHARACTER = r"[^ \t\r\n]"


def message_action(message: str) -> str:
    """Extract the message's first token, or an empty string if there is none."""
    return f"regexp_extract({message}, {literal(WORD_CHARACTER + '+')}, 0)"


def has_action(message: str, actions: Sequence[str]) -> str:
    """Check whether the message's action is one of ``actions``.

    The substring predicate is pushed down to the file scan, so most rows skip the regex.
    """
    prefilter = " OR ".join(
        f"contains({message}, {literal(action)})" for action in actions
    )
    return f"(({prefilter}) AND {message_action(message)} IN ({literals(actions)}))"


def message_field(message: str, name: str) -> str:
    """Extract the value of the first ``name=value`` token, or null if it is missing or empty.

    ``name`` is also a SQL expression, usually a literal. The pattern matches the name first and
    then checks the token boundary with a lookbehind, which lets the regex engine skip ahead.
    """
    prefix = rf"r'\Q', {name}, r'=\E'"
    pattern = (
        f"concat({prefix}, r'(?<!{WORD_CHARACTER}', {prefix}, r')({WORD_CHARACTER}*)')"
    )
    return f"nullif(regexp_extract({message}, {pattern}, 1), '')"
