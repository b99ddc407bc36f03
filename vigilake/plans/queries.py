"""Saved SQL reports over a dataset. Each query is a file in the ``reports`` directory."""

from importlib.resources import files
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.sqltext import literal, quote
from vigilake.logs.exports import LOG_TABLE
from vigilake.operators.paging import DEFAULT_PAGE_SIZE, PagedResult, preview
from vigilake.operators.serialize import serialize_rows
from vigilake.plans.sql import run_sql, sql_page, stored_tables
from vigilake.records.decode import INCIDENT, decode_records
from vigilake.schemas import RECORD_SCHEMA
from vigilake.sources.dataset import (
    DATASET_TABLES,
    load,
    load_documents,
    get_or_seed_table,
)
from vigilake.storage.catalog import RECORD_TABLES, read_table, read_record_tables
from vigilake.storage.scratch import resolve_output_root
from vigilake.storage.table import CommitMarker, Table
from vigilake.streaming.messages import route_by_type

_EMPTY_RECORDS_SQL = (
    "SELECT '' AS table_name, '' AS TenantId, localtimestamp() AS TimeGenerated LIMIT 0"
)


def load_report_sql(name: str) -> str:
    """Read the SQL text of a saved report."""
    return (
        files(__package__)
        .joinpath("reports", f"{name}.sql")
        .read_text(encoding="utf-8")
    )


def dataset_tables(
    spark: SparkSession, data_dir: str, text: str
) -> dict[str, DataFrame]:
    """Load the dataset tables named in a query. ``records`` is decoded from the hub messages."""
    tables = {
        name: load(spark, data_dir, name) for name in DATASET_TABLES if name in text
    }
    if f"FROM {RECORD_TABLES}" in text:
        messages = load_documents(spark, data_dir, "hub_messages")
        tables[RECORD_TABLES] = decode_records(
            messages, [n for n in RECORD_SCHEMA.names if n in text]
        )
    return tables


def _run_report(
    spark: SparkSession, data_dir: str, name: str, **values: Any
) -> DataFrame:
    query = load_report_sql(name)
    return run_sql(spark, query, dataset_tables(spark, data_dir, query), values)


def query_stored_tables(
    spark: SparkSession,
    data_dir: str,
    levels: tuple[str, ...] = ("1", "2"),
    category: str = "Network activity",
) -> DataFrame:
    """List the attributes of one category in published events with the given threat levels."""
    return _run_report(
        spark, data_dir, "published_attributes", levels=list(levels), category=category
    )


def query_record_tables(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write records to per-type tables and correlate them with incidents by tenant in SQL."""
    root = resolve_output_root(spark, root)
    messages = load_documents(spark, data_dir, "hub_messages")
    records = decode_records(messages)
    types = decode_records(messages, ["Type"])
    route_by_type(
        records,
        Table(spark, root, RECORD_TABLES),
        CommitMarker("delivered messages"),
        types,
    )
    selects = [
        f"SELECT {literal(name)} AS table_name, TenantId, TimeGenerated"
        f" FROM {quote(f'{RECORD_TABLES}/{name}')}"
        for name in read_record_tables(spark, root)
    ]
    union_sql = " UNION ALL ".join(selects) or _EMPTY_RECORDS_SQL
    query = load_report_sql("records_near_incidents").format(every_table=union_sql)
    return run_sql(
        spark, query, stored_tables(spark, root, query), {"incidents": INCIDENT}
    )


def query_result_page(
    spark: SparkSession,
    data_dir: str,
    page: int = 3,
    page_size: int = DEFAULT_PAGE_SIZE,
) -> DataFrame:
    """Return one deterministic, JSON-compatible page of the stream's records, newest first."""
    query = load_report_sql("newest_records")
    return sql_page(
        spark, query, page, page_size, dataset_tables(spark, data_dir, query)
    )


def preview_stored_table(
    spark: SparkSession, data_dir: str, root: str | None = None, rows: int = 20
) -> DataFrame:
    """Seed the log table under ``root`` if needed, read it by name and return a preview."""
    root = resolve_output_root(spark, root)
    get_or_seed_table(spark, data_dir, root, LOG_TABLE, copy=True)
    return preview(read_table(spark, root, LOG_TABLE), rows)


def serialize_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export files' metadata and binary content as JSON-compatible values."""
    return serialize_rows(_run_report(spark, data_dir, "file_contents"))


def export_result_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the logs, newest first, in pages of 1000 and return each row's page and position."""
    pages = PagedResult(spark, resolve_output_root(spark, root), "syslog_pages")
    tiebreakers = [F.asc_nulls_last("record_id"), F.asc_nulls_last("computer")]
    pages.write(
        load(spark, data_dir, "syslog_stored"),
        [F.desc("timegenerated_utc"), *tiebreakers],
    )
    return pages.all_pages().selectExpr(
        "page", "row_in_page", "timegenerated_utc", "record_id", "computer"
    )


def organisation_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join organisations to the events they own and create, keeping unmatched rows."""
    return _run_report(spark, data_dir, "organisation_activity")


def unlisted_attackers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources with only failed and denied activity that are not in threat intelligence."""
    return _run_report(spark, data_dir, "unlisted_attackers")


def sightings_while_valid(
    spark: SparkSession, data_dir: str, few_intervals: int = 64
) -> DataFrame:
    """Count the log lines that match each address indicator within its validity interval."""
    return _run_report(
        spark, data_dir, "sightings_while_valid", few_intervals=few_intervals
    )


def process_summary(
    spark: SparkSession, data_dir: str, min_lines: int = 5
) -> DataFrame:
    """Summarise log volume, errors and durations per host and process."""
    return _run_report(spark, data_dir, "process_summary", min_lines=min_lines)


def log_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines and hosts by day, facility and severity, including all subtotals."""
    return _run_report(spark, data_dir, "log_volume_cube")


def host_problem_ranks(
    spark: SparkSession, data_dir: str, hosts_per_slice: int = 1_000_000
) -> DataFrame:
    """Rank hosts within each day by their number of warnings and errors."""
    return _run_report(
        spark, data_dir, "host_problem_ranks", hosts_per_slice=hosts_per_slice
    )


def hourly_host_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly log volume per host with lag/lead values and running and moving aggregates."""
    return _run_report(spark, data_dir, "hourly_host_volume")


def top_transfers(spark: SparkSession, data_dir: str, pairs: int = 100) -> DataFrame:
    """Find the top host and destination pairs by bytes transferred."""
    return _run_report(spark, data_dir, "top_transfers", pairs=pairs)


def indicator_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored indicator values with those reported on the stream."""
    return _run_report(spark, data_dir, "indicator_reconciliation")


def readable_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the string fields of stored threat events into typed, human-readable values."""
    return _run_report(spark, data_dir, "readable_events")


def tags_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count indicator record tags by message region."""
    return _run_report(spark, data_dir, "tags_by_region")


def outsized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threat events that are larger than their creator's average event."""
    return _run_report(spark, data_dir, "outsized_events")
