"""Load security data into tables under a root folder, and query it."""

import argparse
import inspect
import json
import os
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from vigilake.catalog import all_queries
from vigilake.errors import VigilakeError
from vigilake.intel.ingest import ingest_events, ingest_feeds
from vigilake.logs.exports import LOG_TABLE, ingest_syslog
from vigilake.logs.landed_files import upsert_landed_files
from vigilake.logs.text_files import append_text_logs
from vigilake.operators.paging import DEFAULT_PAGE_SIZE, preview
from vigilake.operators.serialize import serialize_rows
from vigilake.plans.sql import run_sql, sql_page, stored_tables
from vigilake.session import create_session
from vigilake.sources.readers import scan_responses
from vigilake.storage.catalog import list_tables, read_table
from vigilake.storage.publishing import publish_table
from vigilake.storage.table import Table
from vigilake.streaming.inputs import read_envelope_stream
from vigilake.streaming.messages import ingest_stream

Arguments = argparse.Namespace


def _ingest_export(spark: SparkSession, args: Arguments) -> dict:
    """Load a log export into the log table, inferring its format from the file extension."""
    return {LOG_TABLE: ingest_syslog(spark, args.path, args.root, args.key)}


def _ingest_files(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert a folder's new log files into the log table, and count all files by outcome."""
    upsert_landed_files(spark, args.folder, args.root)
    processed_files_df = read_table(spark, args.root, f"{LOG_TABLE}_files")
    outcomes_df = processed_files_df.selectExpr(
        "coalesce(reject_reason, 'loaded') AS outcome"
    )
    return outcomes_df.groupBy("outcome").count()


def _ingest_text(spark: SparkSession, args: Arguments) -> dict:
    """Append a folder's new plain-text logs to the log table."""
    table = append_text_logs(spark, args.folder, args.root)
    return {"table": table.name, "version": table.version().number}


def _ingest_feeds(spark: SparkSession, args: Arguments) -> dict:
    """Load fetched feed lists into the feed table."""
    return ingest_feeds(scan_responses(spark, args.responses), args.root)


def _ingest_events(spark: SparkSession, args: Arguments) -> dict:
    """Load fetched threat events into the event, organisation and attribute tables."""
    return ingest_events(scan_responses(spark, args.responses), args.root)


def _ingest_stream(spark: SparkSession, args: Arguments) -> dict:
    """Route a message stream into one table per record type."""
    messages_df = read_envelope_stream(spark, args.source, **dict(args.option))
    tables = ingest_stream(messages_df, args.root, args.seconds)
    return {"table": tables.name, "version": tables.version().number}


def _tables(spark: SparkSession, args: Arguments) -> dict:
    """List the tables under a root folder."""
    return {"tables": list_tables(spark, args.root)}


def _compact(spark: SparkSession, args: Arguments) -> dict:
    """Compact a table into evenly sized files, and list its unreferenced folders."""
    table = Table(spark, args.root, args.table)
    table.compact(args.sort_by or ())
    return {"unused_folders": table.unused_folders()}


def _publish(spark: SparkSession, args: Arguments) -> dict:
    """Publish a table's current snapshot to a fixed path that any Parquet reader can open."""
    return {"path": publish_table(spark, args.root, args.table)}


def _preview(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a few rows of a table."""
    return preview(read_table(spark, args.root, args.table), args.rows)


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL query over the tables under a root folder."""
    tables = stored_tables(spark, args.root, args.statement)
    params = dict(args.value)
    if args.page is None:
        return run_sql(spark, args.statement, tables, params)
    return sql_page(spark, args.statement, args.page, args.page_size, tables, params)


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in query over a dataset folder or a table root."""
    query = all_queries().get(args.query)
    if query is None:
        raise ValueError(f"there is no query {args.query!r}; see 'vigilake queries'")
    if args.root and "root" not in inspect.signature(query).parameters:
        raise ValueError(f"{args.query} keeps no tables, so it takes no --root")
    return (
        query(spark, args.data_dir, root=args.root)
        if args.root
        else query(spark, args.data_dir)
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vigilake", description=__doc__)
    parser.add_argument("--master", help="Spark master; by default the one configured")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, handler, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, output=None)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    output_help = "write the result to this new Parquet folder instead of printing it"

    export_parser = add_command("ingest-export", _ingest_export, "path", "root")
    export_parser.add_argument(
        "--key", action="append", help="a key column; by default the first"
    )
    add_command("ingest-files", _ingest_files, "folder", "root")
    add_command("ingest-text", _ingest_text, "folder", "root")
    add_command("ingest-feeds", _ingest_feeds, "responses", "root")
    add_command("ingest-events", _ingest_events, "responses", "root")
    stream_parser = add_command("ingest-stream", _ingest_stream, "source", "root")
    stream_parser.add_argument(
        "--option", help="an option of the source", **key_value_kwargs
    )
    stream_parser.add_argument(
        "--seconds", type=float, help="how long to run; by default until drained"
    )
    add_command("tables", _tables, "root")
    compact_parser = add_command("compact", _compact, "root", "table")
    compact_parser.add_argument(
        "--sort-by", action="append", help="a column to sort the files by"
    )
    add_command("publish", _publish, "root", "table")
    add_command("preview", _preview, "root", "table").add_argument(
        "--rows", type=int, default=20
    )
    sql_parser = add_command("sql", _sql, "root", "statement")
    sql_parser.add_argument(
        "--value", help="the text bound to :NAME", **key_value_kwargs
    )
    sql_parser.add_argument(
        "--page", type=int, help="return only this page, counted from 1"
    )
    sql_parser.add_argument("--page-size", type=int, default=DEFAULT_PAGE_SIZE)
    sql_parser.add_argument("--output", help=output_help)
    run_parser = add_command("run", _run, "query", "data_dir")
    run_parser.add_argument(
        "--root", help="keep the tables that the query writes under this folder"
    )
    run_parser.add_argument("--output", help=output_help)
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _write_result(result: DataFrame | dict, output_path: str | None) -> None:
    if isinstance(result, dict):
        print(json.dumps(result))
    elif output_path:
        result.write.parquet(output_path)
    else:
        for row in serialize_rows(result).toLocalIterator():
            print(json.dumps(row.asDict(recursive=True), ensure_ascii=False))


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a CLI command and return its exit status (1 on error). Rows are printed as JSON lines."""
    args = _build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return 0
    try:
        _write_result(
            args.handler(spark or create_session(args.master), args), args.output
        )
    except BrokenPipeError:
        # The downstream process (e.g. head) closed the pipe, so discard any remaining output.
        os.dup2(os.open(os.devnull, os.O_WRONLY), sys.stdout.fileno())
    except (VigilakeError, AnalysisException, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
