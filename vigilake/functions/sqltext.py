"""Quoting and escaping helpers for building SQL expressions safely."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, so it may contain spaces, dots or commas."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quote, names))


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to the ``Column`` objects that ``agg`` requires."""
    return [F.expr(expression) for expression in expressions]
