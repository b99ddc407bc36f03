"""Run caller-supplied Spark SQL over named tables.

Only read-only queries are accepted, so a statement cannot modify tables or the session. Values are
bound as parameters. A query can still read any data and call any function available to the
session, so the SQL must come from a trusted source.
"""

import re
import threading
from collections.abc import Mapping
from contextlib import ExitStack
from typing import Any

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from vigilake.errors import StatementError
from vigilake.functions.addresses import ipv4_to_long
from vigilake.functions.json_text import parse_strict
from vigilake.functions.messages import message_action, message_field
from vigilake.functions.sqltext import quote
from vigilake.functions.text import normalize_indicator
from vigilake.functions.times import HOUR, floor_time, parse_utc_timestamp
from vigilake.operators.paging import DEFAULT_PAGE_SIZE, paginate
from vigilake.operators.serialize import serialize_rows
from vigilake.schemas import TEXT_LIST
from vigilake.storage.catalog import (
    RECORD_TABLES,
    list_tables,
    read_table,
    read_record_tables,
)

Tables = Mapping[str, DataFrame]
SqlArgs = dict[str, Any] | list[Any]

# SQL UDFs available to queries, as name -> (parameters, body). Spark inlines them.
SQL_FUNCTIONS = {
    "message_action": ("message string", message_action("message")),
    "message_field": ("message string, name string", message_field("message", "name")),
    "canonical": ("value string", normalize_indicator("value")),
    "ipv4_number": ("address string", ipv4_to_long("address")),
    "utc_time": ("text string", parse_utc_timestamp("text")),
    "hour_start": ("moment timestamp_ntz", floor_time("moment", HOUR)),
    "json_list": ("text string", f"{parse_strict('text', TEXT_LIST)}[0]"),
}

# Temp views are session-scoped, so each query must be resolved before another can replace them.
_TEMP_VIEW_LOCK = threading.Lock()

_READ_ONLY_ERROR = "only queries can be run; tables are changed by the loads"
_QUOTED_RECORD_TABLE = re.compile(rf"(?=`((?i:{RECORD_TABLES})[/_])((?:[^`]|``)++)`)")
_BARE_RECORD_TABLE = re.compile(rf"\b((?i:{RECORD_TABLES})_)(\w+)")


def view_name(table_name: str) -> str:
    """Return a stored table's SQL view name, e.g. ``intel_events`` for ``intel/events``."""
    return re.sub(r"\W", "_", table_name, flags=re.ASCII).lower()


def stored_tables(spark: SparkSession, root: str, query: str) -> dict[str, DataFrame]:
    """Read the tables under ``root`` whose names appear in ``query``.

    A table is referenced by its :func:`view_name` or by its original name in backticks. Per-type
    record tables preserve the type's exact spelling and case, as in ``records_Heartbeat``.
    """
    tables = {}
    for name in list_tables(spark, root):
        aliases = {view_name(name), name.lower()}
        tables |= {
            a: read_table(spark, root, name) for a in aliases if a in query.lower()
        }
    references = _QUOTED_RECORD_TABLE.findall(query) + _BARE_RECORD_TABLE.findall(query)
    types = {(prefix, name.replace("``", "`")) for prefix, name in references}
    by_type = (
        read_record_tables(spark, root, {name for _, name in types}) if types else {}
    )
    return tables | {
        prefix + name: by_type[name]
        for prefix, name in sorted(types)
        if name in by_type
    }


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Tables | None = None,
    args: SqlArgs | None = None,
) -> DataFrame:
    """Run one query, binding ``args`` to ``:name`` or ``?`` parameter markers.

    ``tables`` are registered as temp views only during analysis, so later queries cannot see them.
    """
    query, views = _resolve_case_collisions(query, tables or {})
    try:
        _require_query(spark, query)
        with _TEMP_VIEW_LOCK, ExitStack() as cleanup:
            for name, df in views.items():
                df.createOrReplaceTempView(quote(name))
                cleanup.callback(spark.catalog.dropTempView, name)
            for name, (params, body) in SQL_FUNCTIONS.items():
                if name in query.lower() and not spark.catalog.functionExists(name):
                    spark.sql(
                        f"CREATE TEMPORARY FUNCTION {name}({params}) RETURN {body}"
                    )
            return spark.sql(query, args or None)
    except AnalysisException as error:
        raise StatementError(error.getMessage() or str(error)) from error


def _require_query(spark: SparkSession, statement: str) -> None:
    """Reject non-query statements by parsing only, since ``spark.sql`` runs commands eagerly."""
    parser = spark._jsparkSession.sessionState().sqlParser()
    plan_tree = parser.parsePlan(statement).treeString()
    try:
        parser.parseQuery(statement.replace(";", " "))
    except ParseException as error:
        raise StatementError(_READ_ONLY_ERROR) from error
    # A FROM ... INSERT statement starts like a query, so also check the plan for inserts.
    if re.search(r"^[ :+'-]*InsertInto", plan_tree, re.MULTILINE):
        raise StatementError(_READ_ONLY_ERROR)


def _resolve_case_collisions(
    query: str, tables: Tables
) -> tuple[str, dict[str, DataFrame]]:
    """Rename tables whose names differ only in case, since view names are case-insensitive."""
    views = {}
    for name, df in tables.items():
        if name.lower() in map(str.lower, views):
            pattern = (
                rf"{re.escape(quote(name))}|(?<![\w`'\"]){re.escape(name)}(?![\w`'\"])"
            )
            name = f"{name}#{len(views)}"
            query = quote(name).join(re.split(pattern, query))
        views[name] = df
    return query, views


def sql_page(
    spark: SparkSession,
    query: str,
    page: int = 1,
    page_size: int = DEFAULT_PAGE_SIZE,
    tables: Tables | None = None,
    args: SqlArgs | None = None,
) -> DataFrame:
    """Return one JSON-compatible page of a query's result, with each row's ``row_no``.

    Pagination is applied to the result without rewriting the SQL, so the query may end in a limit,
    a semicolon or a comment. Pages are deterministic if the query defines a total order.
    """
    return serialize_rows(
        paginate(run_sql(spark, query, tables, args), page, page_size)
    )
