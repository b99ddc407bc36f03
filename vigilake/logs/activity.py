"""Parse structured activity from log lines whose message starts with a known action."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vigilake.functions.messages import has_action, message_action, message_field
from vigilake.functions.sqltext import literal
from vigilake.functions.text import parse_unsigned_int

ACTIONS = (
    "login_ok",
    "login_failed",
    "session_open",
    "session_close",
    "conn_allow",
    "conn_deny",
    "dns_query",
    "http_get",
    "file_exec",
)
HOSTILE_ACTIONS = ("login_failed", "conn_deny")

# Maps each output column to the message field it is extracted from.
FIELD_COLUMNS = {
    "user_name": "user",
    "session_no": "session",
    "src": "src",
    "dst": "dst",
    "dport": "dport",
    "bytes": "bytes",
    "query_name": "name",
    "url": "url",
    "path": "path",
    "sha256": "sha256",
}
OBSERVABLE_COLUMNS = ("src", "dst", "query_name", "url", "sha256")

MAX_PORT = 65535


def select_activity(
    logs: DataFrame, actions: Sequence[str] = (), having: Sequence[str] = ()
) -> DataFrame:
    """Return log lines with added columns for ``activity`` and the parsed message fields.

    Keeps only lines that match one of ``actions``, if given, and are non-null in every ``having``
    column. Column pruning means Spark extracts only the fields used downstream.
    """
    if actions:
        logs = logs.where(has_action("syslogmessage", actions))
    field_exprs = (
        f"{message_field('syslogmessage', literal(field))} AS {column}"
        for column, field in FIELD_COLUMNS.items()
    )
    parsed = logs.selectExpr(
        "*", f"{message_action('syslogmessage')} AS activity", *field_exprs
    )
    return parsed.where(
        " AND ".join(f"{column} IS NOT NULL" for column in having) or "true"
    )


def explode_distinct_values(
    logs: DataFrame, exprs: Sequence[str], output_col: str
) -> DataFrame:
    """Explode each log line into one row per distinct non-null value of ``exprs``."""
    distinct = f"array_except(array({', '.join(exprs)}), array(string(NULL)))"
    return select_activity(logs).selectExpr(
        *logs.columns, f"explode({distinct}) AS {output_col}"
    )


def explode_observables(logs: DataFrame, output_col: str) -> DataFrame:
    """Explode each log line into one row per distinct lowercased address, domain, URL or hash."""
    return explode_distinct_values(
        logs, [f"lower({column})" for column in OBSERVABLE_COLUMNS], output_col
    )


def activity_table(logs: DataFrame) -> DataFrame:
    """Build a typed activity table that analysts can filter without parsing text."""
    port = parse_unsigned_int("dport", 5, "int")
    return select_activity(logs, ACTIONS).selectExpr(
        "record_id",
        "eventtime_utc",
        "computer",
        "activity",
        "user_name",
        *OBSERVABLE_COLUMNS,
        f"if({port} <= {MAX_PORT}, {port}, NULL) AS dport",
        f"{parse_unsigned_int('bytes', 12)} AS byte_count",
    )
