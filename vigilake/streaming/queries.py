"""Run the streaming jobs on replayed dataset tables until all available input is processed.

Tables and checkpoints are stored under ``root``, which defaults to a scratch directory. Rerunning
a query with the same root resumes from its checkpoint, so reruns are idempotent.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vigilake.functions.sqltext import exprs
from vigilake.functions.times import timestamp_literal
from vigilake.logs.exports import LOG_TABLE
from vigilake.records.decode import MESSAGE_KEY
from vigilake.schemas import LOG_LINE, RECORD_SCHEMA
from vigilake.sources.dataset import load, load_documents, get_or_seed_table
from vigilake.storage.scratch import resolve_output_root
from vigilake.streaming import alerts, indicators, messages
from vigilake.streaming.exports import merge_export_stream
from vigilake.streaming.inputs import FileStreamSource, replay_as_stream

RESTART_TIME = datetime(2024, 3, 15)

_SCALAR_FIELDS = [
    name for name in RECORD_SCHEMA.names if name not in ("AdditionalData", "Owner")
]


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    root: str,
    name: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    return replay_as_stream(spark, data_dir, name, f"{root}/_landing/{name}", columns)


def _replay_messages(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    return _replay_table(spark, data_dir, root, "hub_messages")


def _replay_logs(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    columns = ["record_id", "eventtime_utc", "computer", "syslogmessage"]
    return _replay_table(spark, data_dir, root, "syslog_stored", columns)


def ingest_security_stream(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Decode the message stream and append each record to the table for its type."""
    root = resolve_output_root(spark, root)
    tables = messages.ingest_stream(_replay_messages(spark, data_dir, root), root)
    return tables.read().selectExpr(
        "table_name",
        *MESSAGE_KEY,
        "enqueued_time",
        *_SCALAR_FIELDS,
        "Owner.email AS owner_email",
        "AdditionalData.alertsCount AS alerts_count",
    )


def resume_security_stream(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_TIME
) -> DataFrame:
    """Ingest messages enqueued before ``restart_at``, then resume from the checkpoint for the rest.

    Return the first-run and final counts per table and partition.
    """
    root = resolve_output_root(spark, None)
    messages_df = load_documents(spark, data_dir, "hub_messages")
    source = FileStreamSource(
        spark, f"{root}/_landing/hub_messages", messages_df.schema
    )
    snapshots = []
    for run, comparison in (("first", "<"), ("second", ">=")):
        batch_df = messages_df.where(
            f"enqueued_time {comparison} {timestamp_literal(restart_at)}"
        )
        source.deliver(run, batch_df)
        tables = messages.ingest_stream(source.stream(), root)
        snapshots.append(tables.read().selectExpr("*", f"{run == 'second'} AS at_end"))
    return (
        DataFrame.union(*snapshots)
        .groupBy("table_name", "partition_id")
        .agg(
            *exprs(
                "count_if(at_end) AS records",
                "count_if(NOT at_end) AS first_run_records",
                "count(DISTINCT if(at_end, sequence_number, NULL)) AS messages",
                "max(if(at_end, enqueued_time, NULL)) AS last_enqueued",
            )
        )
    )


def quarantine_stream_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine messages that cannot be decoded into a record, with the rejection reason."""
    root = resolve_output_root(spark, root)
    table = messages.quarantine_messages(_replay_messages(spark, data_dir, root), root)
    return table.read().selectExpr(
        *MESSAGE_KEY, "enqueued_time", "reject_reason AS reason", "body"
    )


def stream_dedupe_messages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Deduplicate messages redelivered by the broker so that each is stored once."""
    root = resolve_output_root(spark, root)
    table = messages.dedupe_messages(_replay_messages(spark, data_dir, root), root)
    return table.read().selectExpr(
        *MESSAGE_KEY, "message_offset", "enqueued_time", "body"
    )


def stream_hourly_type_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain hourly event-time counts per record type, including a count of late arrivals."""
    root = resolve_output_root(spark, root)
    return indicators.count_types_hourly(
        _replay_messages(spark, data_dir, root), root
    ).read()


def stream_current_indicators(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain each streamed indicator's latest state, handling late and duplicate reports."""
    root = resolve_output_root(spark, root)
    table = indicators.track_indicators(_replay_messages(spark, data_dir, root), root)
    return table.read().drop("arrival")


def stream_enrich_indicators(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Enrich each streamed indicator with stored threat intelligence."""
    root = resolve_output_root(spark, root)
    attributes, events = (
        load(spark, data_dir, n) for n in ("intel_attributes", "intel_events")
    )
    stream = _replay_messages(spark, data_dir, root)
    return indicators.enrich_indicators(stream, attributes, events, root).read()


def stream_match_logs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Raise an alert for each log line whose IP address was reported in the preceding 24 hours."""
    root = resolve_output_root(spark, root)
    streams = _replay_logs(spark, data_dir, root), _replay_messages(
        spark, data_dir, root
    )
    return alerts.match_reported_addresses(*streams, root).read()


def stream_failed_login_windows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Detect brute-force attacks and password spraying in ten-minute sliding windows."""
    root = resolve_output_root(spark, root)
    return alerts.monitor_failed_logins(
        _replay_logs(spark, data_dir, root), root
    ).read()


def stream_attack_bursts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Sessionize each source's malicious activity into bursts separated by inactivity gaps."""
    root = resolve_output_root(spark, root)
    return alerts.monitor_attack_bursts(
        _replay_logs(spark, data_dir, root), root
    ).read()


def stream_new_login_sources(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Track each user's first login from each source."""
    root = resolve_output_root(spark, root)
    sources = alerts.track_login_sources(_replay_logs(spark, data_dir, root), root)
    return alerts.with_prior_source_count(sources.read())


def stream_merge_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert export lines into the log table as they arrive, handling out-of-order delivery."""
    root = resolve_output_root(spark, root)
    get_or_seed_table(spark, data_dir, root, LOG_TABLE)
    table = merge_export_stream(
        _replay_table(spark, data_dir, root, "syslog_exports"), root
    )
    return table.read().selectExpr(*LOG_LINE.names, "export_no")
