"""Streaming ingestion jobs that route, quarantine or deduplicate messages."""

from functools import partial

from pyspark.sql import DataFrame

from vigilake.functions.names import table_folder, table_name_for
from vigilake.operators.keyed import dedupe_by_key, semi_join
from vigilake.operators.layout import repartition_for_write
from vigilake.records.decode import MESSAGE_KEY, decode_payload, flatten_records
from vigilake.schemas import RECORD_SCHEMA, select_fields
from vigilake.session import run_together
from vigilake.storage.catalog import RECORD_TABLES
from vigilake.storage.table import CommitMarker, Table
from vigilake.streaming.running import checkpoint_folder, computed_once, run_bounded

UNROUTED_MESSAGES_TABLE = "unrouted_messages"


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the full envelope and ``reject_reason`` of each message that yields no records."""
    decoded = decode_payload(messages, select_fields(RECORD_SCHEMA, ["Type"]))
    return decoded.where("reject_reason IS NOT NULL").drop("records")


def route_by_type(
    records: DataFrame,
    tables: Table,
    mark: CommitMarker | None = None,
    types: DataFrame | None = None,
) -> None:
    """Append each record to the table for its type in a single unsorted, partitioned write.

    Types are counted first, and records are shuffled only if there are many types. Pass ``types``,
    the same records projected to ``Type``, to avoid decoding the other fields for that count.
    """
    if tables.version().has_reached(mark):
        return
    routed = _with_target_tables(records)
    routed_types = routed if types is None else _with_target_tables(types)
    partitioned = repartition_for_write(routed, "table_folder", routed_types)
    tables.append(partitioned, mark=mark, partition_by=["table_folder"])


def _with_target_tables(records: DataFrame) -> DataFrame:
    with_table_name = records.selectExpr("*", f"{table_name_for('Type')} AS table_name")
    return with_table_name.selectExpr(
        "*", f"{table_folder('table_name')} AS table_folder"
    )


def ingest_stream(
    messages: DataFrame, root: str, seconds: float | None = None
) -> Table:
    """Write each record with its envelope to ``records/<type>`` and return the record tables.

    Messages without records are quarantined in ``unrouted_messages`` to prevent silent data loss.
    """
    spark = messages.sparkSession
    tables = Table(spark, root, RECORD_TABLES)
    quarantine = Table(spark, root, UNROUTED_MESSAGES_TABLE)

    @computed_once
    def write_batch(batch: DataFrame, mark: CommitMarker) -> None:
        rejected = batch.where("reject_reason IS NOT NULL").drop("records")
        writes = {
            tables.name: partial(route_by_type, flatten_records(batch), tables, mark),
            quarantine.name: partial(quarantine.append, rejected, mark=mark),
        }
        run_together(spark, writes)

    run_bounded(
        decode_payload(messages),
        write_batch,
        checkpoint_folder(root, tables.name),
        seconds,
    )
    return tables


def quarantine_messages(
    messages: DataFrame, root: str, seconds: float | None = None
) -> Table:
    """Append messages that yield no records to ``rejected_messages``."""
    table = Table(messages.sparkSession, root, "rejected_messages")

    def write_batch(batch: DataFrame, mark: CommitMarker) -> None:
        table.append(batch, mark=mark)

    run_bounded(
        get_rejected_messages(messages),
        write_batch,
        checkpoint_folder(root, table.name),
        seconds,
    )
    return table


def dedupe_messages(
    messages: DataFrame, root: str, seconds: float | None = None
) -> Table:
    """Deduplicate the stream into the ``messages`` table, however late a redelivery arrives.

    Each batch is anti-joined against the table itself. A redelivery keeps its ``enqueued_time``, so
    only files for the batch's dates are scanned. ``dropDuplicates`` would require unbounded state
    and would shuffle all copies of a message to one task.
    """
    table = Table(messages.sparkSession, root, "messages")

    @computed_once
    def write_batch(batch: DataFrame, mark: CommitMarker) -> None:
        new_messages = dedupe_by_key(batch, MESSAGE_KEY, ["enqueued_time"])
        if table.exists():
            existing = semi_join(table.read(), batch, ["enqueued_day", *MESSAGE_KEY])
            new_messages = new_messages.join(existing, MESSAGE_KEY, "left_anti")
        table.append(new_messages, mark=mark)

    dated_messages = messages.selectExpr("*", "date(enqueued_time) AS enqueued_day")
    run_bounded(
        dated_messages, write_batch, checkpoint_folder(root, table.name), seconds
    )
    return table
