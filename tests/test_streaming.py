"""Test that streams and batch loads produce the same tables after crashes, restarts and reruns."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    timestamp_at,
    create_df,
    read_rows,
    collect_tuples,
)
from vigilake.catalog import all_queries
from vigilake.crosscheck import crosscheck_sql
from vigilake.records.decode import decode_payload, decode_records
from vigilake.schemas import ENVELOPE_SCHEMA, RECORD_SCHEMA
from vigilake.sources.dataset import load
from vigilake.storage.catalog import list_tables, read_table
from vigilake.storage.table import CommitMarker, Table
from vigilake.streaming import inputs, queries
from vigilake.streaming.folding import MergeBuffer
from vigilake.streaming.inputs import FileStreamSource, to_envelope
from vigilake.streaming.messages import dedupe_messages, ingest_stream

QUERIES = all_queries()
STREAMING_QUERIES = [
    name for name in QUERIES if "stream" in name and name != "resume_security_stream"
]
INGEST_QUERIES = [
    "ingest_syslog_exports",
    "ingest_feed_lists",
    "ingest_threat_events",
    "overwrite_syslog_table",
    "upsert_by_composite_key",
    "expire_old_logs",
    "publish_table_by_path",
    "query_record_tables",
]


def message(
    sequence_number: int, *record_types: str | None, body: str | None = None
) -> dict:
    return {
        "body": body
        or json.dumps({"records": [{"Type": name} for name in record_types]}),
        "partition_id": "0",
        "message_offset": str(sequence_number),
        "sequence_number": str(sequence_number),
        "enqueued_time": timestamp_at(sequence_number),
    }


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, str(tmp_path / "inbox"), ENVELOPE_SCHEMA)


def check_concurrently(names, check) -> None:
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check, name) for name in names}
    assert not {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }


def test_batch_replayed_after_crash_is_written_exactly_once(
    spark, hostile_dir, root, monkeypatch
):
    """Crash each stream in its second micro-batch, between table write and checkpoint commit."""
    original_publish = Table._publish
    crashed_paths = set()

    def publish_then_crash(table, base, paths, mark):
        original_publish(table, base, paths, mark)
        if mark and mark.position == 1 and table.path not in crashed_paths:
            crashed_paths.add(table.path)
            raise OSError("simulated crash")

    def check_recovery(name):
        query, crash_count = QUERIES[name], 0
        while True:
            try:
                result = query(spark, hostile_dir, f"{root}/{name}")
                break
            except StreamingQueryException as error:
                assert "simulated crash" in str(error)
                crash_count += 1
        assert crash_count
        assert_matches_sql(result, hostile_dir, crosscheck_sql(query))

    monkeypatch.setattr(Table, "_publish", publish_then_crash)
    check_concurrently(STREAMING_QUERIES, check_recovery)


def test_ingestion_is_idempotent(spark, hostile_dir, root):
    def check_rerun(name):
        query = QUERIES[name]
        query(spark, hostile_dir, f"{root}/{name}")
        result = query(spark, hostile_dir, f"{root}/{name}")
        assert_matches_sql(result, hostile_dir, crosscheck_sql(query))

    check_concurrently([*INGEST_QUERIES, "ingest_security_stream"], check_rerun)


def test_multi_file_table_is_streamed_without_staging(
    spark, hostile_dir, tmp_path, root
):
    logs_df = load(spark, hostile_dir, "syslog_stored")
    logs_df.repartition(7).write.parquet(str(tmp_path / "syslog_stored.parquet"))
    result = queries.stream_attack_bursts(spark, str(tmp_path), root)
    assert_matches_sql(
        result, hostile_dir, crosscheck_sql(queries.stream_attack_bursts)
    )
    assert (
        len(list(Path(root, "_checkpoints/attack_bursts/commits").glob("[0-9]"))) >= 3
    )
    assert not Path(root, "_landing").exists()


def test_merge_buffer_limits_write_amplification(spark, root):
    def merge(df, mark):
        table.overwrite(table.read().union(df) if table.exists() else df, mark=mark)

    table = Table(spark, root, "t")
    buffer = MergeBuffer(table, merge)
    for batch_id in range(30):
        batch_df = spark.range(batch_id * 2000, (batch_id + 1) * 2000, 1, 1)
        buffer.add(
            batch_df.selectExpr("xxhash64(id) AS k"), CommitMarker("stream", batch_id)
        )
    assert buffer.settle().read().count() == 60_000
    bytes_written = sum(file.stat().st_size for file in Path(root).rglob("*.parquet"))
    assert bytes_written < 4 * table.size()


def test_micro_batches_are_limited_by_byte_size(spark, inbox, root, monkeypatch):
    monkeypatch.setattr(inputs, "BATCH_BYTES_PER_CORE", 1)
    messages_df = create_df(spark, "hub_messages", [message(n, "T") for n in range(4)])
    inbox.deliver("first", messages_df.coalesce(1), 4)
    assert ingest_stream(inbox.stream(), root).version().number == 4


def test_body_is_parsed_as_exactly_one_json_value(spark):
    # The crafted message bodies are synthetic test data.
    valid_body = '{"records":[{"Type":"A"}]}'
    suffixes = [
        '],"closed":true} junk',
        '],"x":[{}',
        '],"value":[{}',
        ']},"x":{"value":[1',
    ]
    escaped_body = json.dumps(
        {"records": [json.dumps({"Type": "B"}), {"Type": 'C"\\'}]}
    )
    bodies = [*(valid_body + suffix for suffix in suffixes), escaped_body]
    messages_df = create_df(
        spark, "hub_messages", [message(n, body=b) for n, b in enumerate(bodies)]
    )
    reasons_df = decode_payload(messages_df).select("reject_reason")
    assert_same_rows(reasons_df, [("malformed",)] * len(suffixes) + [(None,)])
    assert_same_rows(decode_records(messages_df).select("Type"), [(None,), ('C"\\',)])


def test_export_lines_without_record_id_are_quarantined(spark, hostile_dir, root):
    queries.stream_merge_exports(spark, hostile_dir, root)
    lines = read_rows(hostile_dir, "syslog_exports")
    expected = [(line["line_id"],) for line in lines if line["record_id"] is None]
    assert expected
    assert_same_rows(
        read_table(spark, root, "syslog_unkeyed_lines").select("line_id"), expected
    )


def test_records_are_routed_by_type_and_restart_reads_only_new_messages(
    spark, inbox, root
):
    # The malformed body is synthetic test data.
    first_batch = [message(1, "A B", "A_B", "a/../b", None), message(2, body="{broken")]
    inbox.deliver("first", create_df(spark, "hub_messages", first_batch))
    ingest_stream(inbox.stream(), root)
    inbox.deliver(
        "second", create_df(spark, "hub_messages", [message(3, "checkpoint", "")])
    )
    versions = [ingest_stream(inbox.stream(), root).version().number for _ in range(2)]

    assert versions == [2, 2]
    assert list_tables(spark, root) == ["records", "unrouted_messages"]
    for name, count in {"A_B": 2, "a/../b": 1, "unknown": 2, "checkpoint": 1}.items():
        records_df = read_table(spark, root, f"records/{name}")
        assert records_df.count() == count
        assert records_df.columns == [
            *ENVELOPE_SCHEMA.names,
            "record_position",
            *RECORD_SCHEMA.names,
        ]
    rejected_df = read_table(spark, root, "unrouted_messages")
    assert collect_tuples(rejected_df.select("sequence_number", "reject_reason")) == [
        ("2", "malformed")
    ]


def test_redelivered_messages_are_deduplicated_across_restarts(spark, inbox, root):
    for name, sequence_numbers in (("first", [1, 2, 2]), ("second", [1, 3])):
        inbox.deliver(
            name,
            create_df(
                spark, "hub_messages", [message(n, "T") for n in sequence_numbers]
            ),
        )
        table = dedupe_messages(inbox.stream(), root)
    assert_same_rows(table.read().select("sequence_number"), [("1",), ("2",), ("3",)])


def test_stream_stops_after_timeout_without_data_loss(spark, inbox, root):
    inbox.deliver(
        "first",
        create_df(spark, "hub_messages", [message(n, "T") for n in range(9)]),
        3,
    )
    start = time.monotonic()
    ingest_stream(inbox.stream(batches=3), root, seconds=1.5)
    assert time.monotonic() - start >= 1.5 and not spark.streams.active
    assert ingest_stream(inbox.stream(), root).read().count() == 9


def test_kafka_columns_map_to_envelope_schema(spark):
    kafka_df = spark.range(1).selectExpr(
        "binary('k') AS key",
        "binary('{}') AS value",
        "'t' AS topic",
        "3 AS partition",
        "9L AS offset",
        "TIMESTAMP '2024-03-10 00:00:05Z' AS timestamp",
    )
    assert collect_tuples(to_envelope(kafka_df)) == [
        ("{}", "3", "9", "9", timestamp_at(5), None, "k", None, None)
    ]
