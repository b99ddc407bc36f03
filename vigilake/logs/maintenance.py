"""Compaction, retention and statistics for the stored log table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs
from vigilake.functions.times import timestamp_literal
from vigilake.operators.layout import rebalance, range_partition_and_sort
from vigilake.session import session_settings
from vigilake.storage.table import Table

DEFAULT_TASK_BYTES = 256 * 1024 * 1024


def compact_by_day(
    logs: DataFrame,
    target: Table,
    file_count: int | None = None,
    task_bytes: int = DEFAULT_TASK_BYTES,
) -> None:
    """Rewrite log lines partitioned by ``log_day`` and sorted by time within each file.

    By default each file holds about ``task_bytes`` of shuffle data, so a high-volume day gets more
    files rather than larger ones. With ``file_count``, rows are instead range-partitioned by time
    into that many equal partitions; a partition that spans midnight writes one file per day.
    """
    df = logs.withColumn("log_day", F.expr("date(timegenerated_utc)"))
    sort_columns = ["log_day", "timegenerated_utc"]
    if file_count:
        df = range_partition_and_sort(df, sort_columns, file_count)
    else:
        df = rebalance(df, by=["log_day"]).sortWithinPartitions(sort_columns)
    aqe_settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes)}
    with session_settings(target.spark, aqe_settings):
        target.overwrite(df, overwrite_schema=True, partition_by=["log_day"])


def day_partition_stats(table: Table) -> DataFrame:
    """Count lines, distinct ids, message characters and files per day of a compacted table."""
    lines = table.read().selectExpr("*", "xxhash64(_metadata.file_path) AS file")
    return lines.groupBy("log_day").agg(
        *exprs(
            "count(*) AS lines",
            "count(DISTINCT record_id) AS record_ids",
            "sum(coalesce(length(syslogmessage), 0)) AS message_chars",
            "count(DISTINCT file) AS data_files",
        )
    )


def totals_by_severity(logs: DataFrame) -> DataFrame:
    """Compute per-severity totals for reconciling two copies of the log table."""
    return logs.groupBy("severity_level").agg(
        *exprs(
            "count(*) AS lines",
            "count(DISTINCT record_id) AS record_ids",
            "sum(coalesce(length(syslogmessage), 0)) AS message_chars",
            "max(timegenerated_utc) AS last_generated",
        )
    )


def archive_expired_logs(table: Table, archive: Table, cutoff: datetime) -> None:
    """Move lines collected before ``cutoff`` to the archive, retaining those with a null timestamp.

    The archive is written before the delete, so a failure cannot lose rows. An incomplete move is
    rolled back at the start of the next run, so retries do not archive duplicates.
    """
    is_expired = f"timegenerated_utc < {timestamp_literal(cutoff)}"
    mark = table.next_mark(f"expiry from {table.name} to {archive.name}")
    archive.roll_back(mark)
    archive.append(table.read().where(is_expired), mark=mark)
    table.delete(is_expired, mark)


def retention_by_host(retained: DataFrame, archived: DataFrame) -> DataFrame:
    """Count retained and archived lines per host, with the timestamps nearest the cutoff."""
    flagged_dfs = (
        lines.selectExpr("computer", "timegenerated_utc", f"{is_retained} AS kept")
        for lines, is_retained in ((retained, True), (archived, False))
    )
    return (
        DataFrame.union(*flagged_dfs)
        .groupBy("computer")
        .agg(
            *exprs(
                "count_if(kept) AS kept_lines",
                "count_if(NOT kept) AS archived_lines",
                "min(timegenerated_utc) FILTER (WHERE kept) AS oldest_kept",
                "max(timegenerated_utc) FILTER (WHERE NOT kept) AS newest_archived",
            )
        )
    )
