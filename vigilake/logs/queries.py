"""Queries that load, maintain and summarise a dataset's log table.

The source dataset is never modified. Queries that write do so under ``root`` (a scratch folder by
default) and return the contents of the written table. Rerunning with the same root is safe.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.logs import exports, maintenance, summaries
from vigilake.logs.activity import activity_table
from vigilake.logs.exports import LOAD_ORDER, LOG_TABLE
from vigilake.logs.landed_files import archive_landed_files, upsert_landed_files
from vigilake.logs.text_files import append_text_logs
from vigilake.operators.keyed import (
    change_feed,
    dedupe_with_counts,
    conform_to_schema,
    dedupe_by_key,
)
from vigilake.operators.normalize import normalize_export
from vigilake.operators.profile import profile_columns
from vigilake.operators.sampling import stratified_sample
from vigilake.schemas import LOG_LINE, LONG, TEXT, struct
from vigilake.sources.dataset import load, get_or_seed_table
from vigilake.sources.queries import land_export_files
from vigilake.storage import files
from vigilake.storage.catalog import store_result
from vigilake.storage.loads import overwrite_table
from vigilake.storage.publishing import publish_table
from vigilake.storage.scratch import materialize, resolve_output_root
from vigilake.storage.table import Table

RETENTION_CUTOFF = datetime(2024, 3, 8, 12)
EVENT_KEY = ("computer", "eventtime_utc", "syslogmessage")

_ARCHIVED_LINE = struct(
    file_id=LONG,
    **{column.name: column.dataType for column in LOG_LINE},
    collector_site=TEXT,
)


def log_table(
    spark: SparkSession, data_dir: str, root: str | None, copy: bool = False
) -> Table:
    """Return the log table under ``root``, seeding it from the dataset's stored logs if needed."""
    return get_or_seed_table(
        spark, data_dir, resolve_output_root(spark, root), LOG_TABLE, copy
    )


def _export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.as_log_lines(load(spark, data_dir, "syslog_exports"))


def _exports_by_number(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    lines = _export_lines(spark, data_dir)
    numbers = sorted(
        row.export_no for row in lines.select("export_no").distinct().collect()
    )
    return {
        number: lines.where(f"export_no = {number}").drop("export_no")
        for number in numbers
    }


def normalized_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines normalized for loading, with clean column names and UTC times."""
    return normalize_export(
        exports.with_export_header(load(spark, data_dir, "syslog_exports"))
    )


def ingest_syslog_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the landed CSV, JSON, XML, spreadsheet, Parquet and ORC files into the log table."""
    root = resolve_output_root(spark, root)
    log_table(spark, data_dir, root)
    return upsert_landed_files(
        spark, land_export_files(spark, data_dir, root), root
    ).read()


def append_landed_files(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append landed files of any format to an archive table with schema evolution."""
    root = resolve_output_root(spark, root)
    archive = archive_landed_files(
        spark, land_export_files(spark, data_dir, root), root
    )
    return conform_to_schema(archive.read(), _ARCHIVED_LINE, fill_missing=True)


def ingest_text_logs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append the landed plain-text logs to the log table, preserving multi-line messages."""
    root = resolve_output_root(spark, root)
    log_table(spark, data_dir, root, copy=True)
    return append_text_logs(
        spark, land_export_files(spark, data_dir, root, "txt"), root
    ).read()


def ingest_syslog_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Land the exports as CSV, create the log table from the first, and merge in the rest."""
    root = resolve_output_root(spark, root)
    lines = load(spark, data_dir, "syslog_exports")
    paths = exports.write_csv_exports(lines, f"{root}/_landing/exports")
    if not paths:
        return spark.createDataFrame([], LOG_LINE)
    for path in paths:
        exports.ingest_syslog(
            spark, files.verbatim(path), root, schema=exports.EXPORT_SCHEMA
        )
    return Table(spark, root, LOG_TABLE).read().toDF(*LOG_LINE.names)


def overwrite_syslog_table(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    overwrite_schema: bool = True,
) -> DataFrame:
    """Overwrite the log table with all export lines.

    This adds two columns, so it requires ``overwrite_schema``.
    """
    table = log_table(spark, data_dir, root, copy=True)
    overwrite_table(_export_lines(spark, data_dir), table, overwrite_schema)
    return table.read()


def save_or_merge_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the exports into an empty table; count dropped, inserted and updated rows per load."""
    table = Table(spark, resolve_output_root(spark, root), "syslog_rebuilt")
    table.truncate(LOG_LINE)
    return exports.load_and_report(
        _exports_by_number(spark, data_dir), table, "record_id"
    )


def publish_table_by_path(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the log table to a stable path after each merge, and report the published totals."""
    root = resolve_output_root(spark, root)
    table = Table(spark, root, "syslog_published")
    table.overwrite(load(spark, data_dir, "syslog_stored"))

    def publish_and_report(export_no: int | None) -> DataFrame:
        published = spark.read.parquet(
            files.verbatim(publish_table(spark, root, table.name))
        )
        label = F.lit(export_no).cast("int").alias("after_export")
        return materialize(maintenance.totals_by_severity(published).select(label, "*"))

    reports = publish_and_report(None)
    for number, lines in _exports_by_number(spark, data_dir).items():
        table.upsert(dedupe_by_key(lines, ["record_id"], ["line_id"]), ["record_id"])
        reports = reports.union(publish_and_report(number))
    return reports


def upsert_by_composite_key(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    keys: tuple[str, ...] = EVENT_KEY,
) -> DataFrame:
    """Upsert export lines on a null-safe key of host, time and message, adding ``export_no``."""
    table = log_table(spark, data_dir, root)
    deduped = dedupe_by_key(_export_lines(spark, data_dir), keys, LOAD_ORDER)
    table.upsert(deduped.drop("line_id"), keys, null_safe=True, merge_schema=True)
    return table.read()


def upsert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a merge of the exports: which records are new, changed and unchanged."""
    lines = _export_lines(spark, data_dir).where("record_id IS NOT NULL")
    incoming = dedupe_by_key(lines, ["record_id"], LOAD_ORDER).drop("line_id")
    return change_feed(load(spark, data_dir, "syslog_stored"), incoming, ["record_id"])


def dedupe_syslog_table(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate the logs by record id, and store each record with its copy and version counts."""
    deduped = dedupe_with_counts(load(spark, data_dir, "syslog_stored"), ["record_id"])
    return store_result(deduped, root, "syslog_deduplicated")


def compact_syslog_table(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    file_count: int | None = None,
) -> DataFrame:
    """Compact the logs into evenly sized files by day, and return statistics per partition."""
    target = Table(spark, resolve_output_root(spark, root), "syslog_by_day")
    maintenance.compact_by_day(
        load(spark, data_dir, "syslog_stored"), target, file_count
    )
    return maintenance.day_partition_stats(target)


def expire_old_logs(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    cutoff: datetime = RETENTION_CUTOFF,
) -> DataFrame:
    """Archive lines older than the cutoff, and count retained and archived lines per host."""
    root = resolve_output_root(spark, root)
    table = log_table(spark, data_dir, root)
    archive = Table(spark, root, "syslog_expired")
    maintenance.archive_expired_logs(table, archive, cutoff)
    return maintenance.retention_by_host(table.read(), archive.read())


def daily_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines per UTC day and severity once the overlapping exports are merged in."""
    stored = load(spark, data_dir, "syslog_stored")
    return summaries.severity_by_day(stored, load(spark, data_dir, "syslog_exports"))


def parse_message_fields(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse message fields and store them as a typed activity table, partitioned by action."""
    activity = activity_table(load(spark, data_dir, "syslog_stored"))
    return store_result(activity, root, "activity", partition_by=["activity"])


def profile_syslog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each column of the log table."""
    return profile_columns(load(spark, data_dir, "syslog_stored"))


def sample_logs_by_severity(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 42
) -> DataFrame:
    """Draw a stratified sample of equal size per severity, with weights for estimating totals."""
    lines = load(spark, data_dir, "syslog_stored").selectExpr(
        "lower(severity_level) AS severity",
        "record_id",
        "timegenerated_utc",
        "computer",
        "syslogmessage",
    )
    return stratified_sample(lines, "severity", size, seed)


def approx_weekly_sources(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Estimate each host's distinct sources in the trailing week from stored daily sketches."""
    sketches = summaries.daily_source_sketches(load(spark, data_dir, "syslog_stored"))
    return summaries.trailing_sources(
        store_result(sketches, root, "daily_source_sketches")
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's median, 95th and 99th percentile of collection delay."""
    return summaries.delay_percentiles(load(spark, data_dir, "syslog_stored"))


def heavy_hitter_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sources that account for at least one in 500 denied connections and failed logins."""
    return summaries.heavy_hitters(load(spark, data_dir, "syslog_stored"))
