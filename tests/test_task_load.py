"""Tests for task memory usage and shuffle volume, using metrics from the Spark event log."""

import hashlib
import json
from contextlib import contextmanager
from functools import partial

import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    collect_tuples,
    write_dataset,
)
from vigilake.logs import landed_files
from vigilake.models import classifier
from vigilake.operators import keyed, layout
from vigilake.plans.queries import query_record_tables
from vigilake.schemas import ENVELOPE_SCHEMA, EXPORT_LINE, LOG_LINE
from vigilake.session import run_together
from vigilake.sources.cells import distribute_files, list_file_paths
from vigilake.storage import files
from vigilake.storage.publishing import publish_table
from vigilake.storage.scratch import materialize
from vigilake.storage.table import Table
from vigilake.streaming.exports import merge_export_stream
from vigilake.streaming.inputs import FileStreamSource
from vigilake.streaming.messages import ingest_stream

MESSAGES = [
    {
        "body": json.dumps({"records": [{"Type": name} for name in "ABCA"]}),
        "partition_id": "0",
        "message_offset": str(offset),
        "sequence_number": str(offset),
        "enqueued_time": timestamp_at(offset),
    }
    for offset in range(50)
]


@pytest.fixture
def recorded_tasks(spark, tmp_path_factory):
    """Provide a context manager that yields a list and populates it with task metrics on exit."""

    @contextmanager
    def record_task_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        sc = spark._jsc.sc()
        jvm = spark._jvm
        conf = sc.getConf()
        for name in ("compress", "rolling.enabled"):
            conf.set(f"spark.eventLog.{name}", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "tasks", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        tasks = []
        try:
            yield tasks
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, (log_dir / "tasks").read_bytes().splitlines())
        tasks += [event["Task Metrics"] for event in events if "Task Metrics" in event]

    return record_task_metrics


def rows_written(task: dict) -> int:
    return task["Output Metrics"]["Records Written"]


def rows_read(tasks: list[dict]) -> int:
    return sum(task["Input Metrics"]["Records Read"] for task in tasks)


def peak_memory_of_writers(tasks: list[dict]) -> int:
    return max(task["Peak Execution Memory"] for task in tasks if rows_written(task))


def test_streamed_records_are_written_without_buffering(
    spark, tmp_path, root, recorded_tasks
):
    source = FileStreamSource(spark, str(tmp_path / "inbox"), ENVELOPE_SCHEMA)
    source.deliver("first", create_df(spark, "hub_messages", MESSAGES).coalesce(1))
    with recorded_tasks() as tasks:
        tables = ingest_stream(source.stream(), root)
    assert peak_memory_of_writers(tasks) == 0
    counts_df = tables.read().groupBy("table_name").count()
    assert_same_rows(counts_df, [("A", 100), ("B", 50), ("C", 50)])


@pytest.mark.parametrize("count", [2000, 6000])
def test_upsert_sort_size_per_task_stays_bounded_as_table_grows(
    spark, root, recorded_tasks, monkeypatch, count
):
    monkeypatch.setattr(layout, "_MAX_SORT_BYTES", 20_000, raising=False)
    table = Table(spark, root, "t", small_bytes=0, range_bytes=count * 15)
    target_df = table.append(
        spark.range(0, count, 1, 2).selectExpr("id AS k", "md5(string(id)) AS v")
    )
    with recorded_tasks() as tasks:
        table.upsert(spark.range(1).selectExpr("5L AS k", "'new' AS v"), ["k"])
    assert max(map(rows_written, tasks)) < 800
    assert_same_rows(
        table.read(), list((dict(collect_tuples(target_df)) | {5: "new"}).items())
    )


def test_upsert_rewrites_existing_key_ranges_without_buffering(
    spark, root, recorded_tasks
):
    count, width = 8000, 2000
    table = Table(spark, root, "t", small_bytes=0)
    table.append(
        spark.range(count).selectExpr("int(id) AS k", f"repeat('x', {width}) AS v")
    )
    table.compact(sort_by=["k"], key_ranges=2)
    with recorded_tasks() as tasks:
        table.upsert(
            spark.range(0, count, 1000).selectExpr("int(id) AS k", "'new' AS v"), ["k"]
        )
    assert peak_memory_of_writers(tasks) < count * width / 4
    lengths_df = table.read().selectExpr("k", "length(v)")
    assert_same_rows(lengths_df, [(k, width if k % 1000 else 3) for k in range(count)])


@pytest.fixture
def unbroadcast(tuned_session, monkeypatch):
    """Return a session that treats every input as too large to broadcast."""
    monkeypatch.setattr("vigilake.storage.table._FEW_KEY_BYTES", 0, raising=False)
    return tuned_session({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def shuffle_written(tasks: list[dict], unit: str) -> int:
    return sum(
        task["Shuffle Write Metrics"][f"Shuffle {unit} Written"] for task in tasks
    )


def test_upsert_on_wide_keys_joins_only_candidate_matches(
    unbroadcast, root, recorded_tasks
):
    def make_logs(start: int, end: int, value: str):
        columns = (
            "nullif(id % 7, 0) AS host",
            "sha2(string(id), 512) AS text",
            f"'{value}' AS v",
        )
        return unbroadcast.range(start, end, 1, 2).selectExpr(*columns)

    table = Table(unbroadcast, root, "t", small_bytes=0)
    table.append(make_logs(0, 10_000, "old"))
    with recorded_tasks() as tasks:
        table.upsert(make_logs(9900, 12_000, "new"), ["host", "text"], null_safe=True)
    assert shuffle_written(tasks, "Bytes") < table.size() / 3
    assert_same_rows(
        table.read(), make_logs(0, 9900, "old").union(make_logs(9900, 12_000, "new"))
    )


@pytest.mark.parametrize(
    "null_safe, filter_bits, keys",
    [(True, 9, "ab"), (False, 9, "ab"), (True, 0, "ab"), (True, 9, "av")],
)
def test_hashed_key_upsert_is_exact(
    unbroadcast, root, monkeypatch, null_safe, filter_bits, keys
):
    def make_df(value: str, *pairs):
        data = [(*pair, value) for pair in pairs]
        return unbroadcast.createDataFrame(
            data, "a string, b string, v string"
        ).coalesce(1)

    monkeypatch.setattr(keyed, "_MAX_FILTER_BITS", filter_bits)
    table = Table(unbroadcast, root, "t", small_bytes=0)
    # Hash functions skip nulls, so ("x", None) and (None, "x") collide.
    pairs = ("x", None), (None, "x"), (None, None), ("x", "y"), ("y", "y")
    target_df = table.append(make_df("old", *pairs, *pairs))
    updates_df = make_df("new", ("x", None), (None, None), ("x", "y"), ("a", "a"))
    table.upsert(updates_df, list(keys), null_safe)
    assert_same_rows(
        table.read(), keyed.upsert(target_df, updates_df, list(keys), null_safe)
    )


def test_hashed_key_upsert_aggregates_matches_in_one_pass(
    unbroadcast, root, recorded_tasks
):
    def make_logs(value: str):
        columns = (
            "nullif(id % 7, 0) AS host",
            "md5(string(id)) AS text",
            f"'{value}' AS v",
        )
        return unbroadcast.range(0, count, 1, 2).selectExpr(*columns)

    count = 2000
    table = Table(unbroadcast, root, "t", small_bytes=0)
    table.append(make_logs("old"))
    with recorded_tasks() as tasks:
        table.upsert(make_logs("new"), ["host", "text"], null_safe=True)
    # Incoming rows are scanned for the write, the key ranges, the key hashes and the exact join.
    scan_counts = {"incoming": 4, "stored": 3, "matches": 2, "filter": 0.5}
    assert rows_read(tasks) <= count * sum(scan_counts.values())
    assert_same_rows(table.read(), make_logs("new"))


@pytest.mark.parametrize("null_safe", [True, False])
@pytest.mark.parametrize("new_keys", [(), (None,), (7,), (1, None, 7)], ids=str)
def test_hashed_key_upsert_rewrites_only_folders_with_matching_keys(
    unbroadcast, root, new_keys, null_safe
):
    def make_df(value: str, keys):
        data = [(key, value) for key in keys]
        return unbroadcast.createDataFrame(data, "k int, v string").coalesce(1)

    table = Table(unbroadcast, root, "t", small_bytes=0)
    batches = {
        keys: table.append(make_df("old", keys))
        for keys in [(1, 1, 2), (1, 3), (None, None)]
    }
    target_df = table.read()
    updates_df = make_df("new", new_keys)
    table.upsert(updates_df, ["k"], null_safe)
    assert_same_rows(
        table.read(), keyed.upsert(target_df, updates_df, ["k"], null_safe)
    )
    matchable_keys = {key for key in new_keys if null_safe or key is not None}
    for keys, batch_df in batches.items():
        is_retained = set(batch_df.inputFiles()) <= set(table.read().inputFiles())
        assert is_retained == matchable_keys.isdisjoint(keys)


def test_landed_file_upsert_bounds_sort_size(
    spark, tmp_path, root, recorded_tasks, monkeypatch
):
    make_large_table = partial(Table, small_bytes=0, range_bytes=60_000)
    monkeypatch.setattr(landed_files, "Table", make_large_table)
    monkeypatch.setattr(layout, "_MAX_SORT_BYTES", 20_000, raising=False)
    ids_df = spark.range(0, 4000, 1, 2)
    logs_df = ids_df.selectExpr("id AS record_id", "md5(string(id)) AS syslogmessage")
    make_large_table(spark, root, "syslog").append(
        keyed.conform_to_schema(logs_df, LOG_LINE, fill_missing=True)
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.json").write_text(
        json.dumps({"record_id": 5, "syslogmessage": "new"})
    )
    with recorded_tasks() as tasks:
        table = landed_files.upsert_landed_files(spark, str(landing_dir), root)
    assert max(map(rows_written, tasks)) < 800
    expected = dict(collect_tuples(logs_df)) | {5: "new"}
    assert_same_rows(table.read().select(logs_df.columns), list(expected.items()))


def test_query_record_tables_writes_without_buffering(
    spark, tmp_path, root, recorded_tasks
):
    data_dir = write_dataset(tmp_path / "dataset", hub_messages=MESSAGES)
    with recorded_tasks() as tasks:
        report_df = query_record_tables(spark, data_dir, root)
    assert peak_memory_of_writers(tasks) == 0
    assert_same_rows(
        report_df.select("table_name", "records"), [("A", 100), ("B", 50), ("C", 50)]
    )


def test_common_terms_are_scored_without_a_shuffle(
    unbroadcast, recorded_tasks, monkeypatch
):
    monkeypatch.setattr(classifier, "_BROADCAST_WEIGHTS", 400, raising=False)
    count, num_common_terms = 1000, 100
    terms_expr = f"array_append(transform(sequence(1, {num_common_terms}), n -> string(n)), 'own' || id) AS terms"
    df = unbroadcast.range(0, count, 1, 2).selectExpr(
        "id", terms_expr, "string(id % 2) AS label"
    )
    model = materialize(classifier.train_classifier(df))
    with recorded_tasks() as tasks:
        scores = collect_tuples(
            classifier.classify(df, model).select("id", "predicted", "probability")
        )
    assert shuffle_written(tasks, "Records") < count * num_common_terms / 2
    assert_same_rows(scores, [(n, str(n % 2), 2 / 3) for n in range(count)])


@pytest.mark.parametrize("count", [4000, 12_000])
def test_landed_row_deduplication_bounds_sort_size(
    spark, tmp_path, root, recorded_tasks, monkeypatch, count
):
    monkeypatch.setattr(layout, "_MAX_SORT_BYTES", 200_000)
    num_keys = count * 3 // 4
    records = [
        (n % num_keys, hashlib.sha256(str(n).encode()).hexdigest())
        for n in range(count)
    ]
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    json_lines = (
        json.dumps({"record_id": key, "syslogmessage": text}) for key, text in records
    )
    (landing_dir / "a.jsonl").write_text("\n".join(json_lines))
    original_conf = spark.conf.getAll
    with recorded_tasks() as tasks:
        table = landed_files.upsert_landed_files(spark, str(landing_dir), root)
    assert max(shuffle_written([task], "Records") for task in tasks) < 2000
    assert_same_rows(
        table.read().select("record_id", "syslogmessage"), list(dict(records).items())
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "own, used", [("1g", 8 << 20), ("2MB", 2 << 20), ("4096", 4096)]
)
def test_scan_partition_limit_respects_smaller_session_setting(
    tuned_session, own, used
):
    session = tuned_session({"spark.sql.files.maxPartitionBytes": own})
    with layout.limit_scan_partition_size(session):
        assert session.conf.get("spark.sql.files.maxPartitionBytes") == str(used)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == own


def test_largest_landed_files_are_distributed_across_partitions(spark, tmp_path):
    file_sizes = {f"{i}.csv": 1000 if i < 50 else 1 for i in range(200)}
    for name, size in file_sizes.items():
        (tmp_path / name).write_text("x" * size)
    distributed_df = distribute_files(
        list_file_paths(spark, str(tmp_path), ["csv"]), tasks=4, part_bytes=1 << 20
    )
    rows = collect_tuples(
        distributed_df.selectExpr("stored_name", "bytes", "spark_partition_id()")
    )
    partition_sizes = [
        sum(size for _, size, partition_id in rows if partition_id == i)
        for i in range(4)
    ]
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)
    assert sorted(row[:2] for row in rows) == sorted(file_sizes.items())


@pytest.mark.parametrize("streamed, types", [(False, 64), (True, 150)])
def test_many_record_types_are_written_without_buffering(
    spark, tmp_path, root, recorded_tasks, streamed, types
):
    type_names = [f"T{i}" for i in range(types - 1)]
    body = json.dumps(
        {"records": [{"Type": name} for name in type_names + [None] * types]}
    )
    messages = [message | {"body": body} for message in MESSAGES[:3]]
    with recorded_tasks() as tasks:
        if streamed:
            source = FileStreamSource(spark, str(tmp_path / "inbox"), ENVELOPE_SCHEMA)
            source.deliver(
                "first", create_df(spark, "hub_messages", messages).coalesce(1)
            )
            ingest_stream(source.stream(), root)
        else:
            query_record_tables(
                spark, write_dataset(tmp_path / "in", hub_messages=messages), root
            )
    # The writer's internal fallback sort is only visible in this metric.
    assert (
        max(
            task["Peak On Heap Execution Memory"]
            for task in tasks
            if rows_written(task)
        )
        == 0
    )
    counts_df = (
        Table(spark, root, "records").read().groupBy("table_name", "body").count()
    )
    assert_same_rows(
        counts_df,
        [("unknown", body, 3 * types), *((name, body, 3) for name in type_names)],
    )


def test_publish_does_not_deserialize_rows(spark, root, recorded_tasks):
    table = Table(spark, root, "t [100%]", small_bytes=0)
    columns = "nullif(id % 500, 0) AS k", "nullif(string(id % 3), '0') AS v"
    table.append(spark.range(3000).selectExpr(*columns))
    table.compact(sort_by=["k"], key_ranges=20)
    # A task that rewrites multiple key ranges uses the same file name in each range.
    table.upsert(spark.range(0, 500, 5, 1).selectExpr(*columns), ["k"])
    with recorded_tasks() as tasks:
        path = publish_table(spark, root, table.name)
    assert rows_read(tasks) == len(table.read().inputFiles())
    assert_same_rows(spark.read.parquet(files.verbatim(path)), table.read())


def test_export_writes_reuse_cached_batch(
    spark, tmp_path, root, recorded_tasks, monkeypatch
):
    def run_with_metrics(session, writes):
        with recorded_tasks() as tasks:
            run_together(session, writes)
        rows_read_per_batch.append(rows_read(tasks))

    rows_read_per_batch = []
    monkeypatch.setattr("vigilake.streaming.exports.run_together", run_with_metrics)
    existing_rows = [
        {"record_id": key, "syslogmessage": "old"} for key in (1, 1, 9, 9, None)
    ]
    Table(spark, root, "syslog").append(
        create_df(spark, "syslog_stored", existing_rows)
    )
    export_rows = [
        {"line_id": n, "export_no": 1, "record_id": n % 3 or None} for n in range(600)
    ]
    source = FileStreamSource(spark, str(tmp_path / "inbox"), EXPORT_LINE)
    for name, batch in (("full", export_rows), ("empty", [])):
        source.deliver(name, create_df(spark, "syslog_exports", batch).coalesce(1))
        table = merge_export_stream(source.stream(), root)

    # Input metrics count each cached block of rows as one record.
    assert rows_read_per_batch == [2, 0]
    assert_same_rows(
        table.read().select("record_id", "line_id", "syslogmessage"),
        [(1, 598, None), (2, 599, None), *((key, None, "old") for key in (9, 9, None))],
    )
    null_key_df = Table(spark, root, "syslog_unkeyed_lines").read()
    assert_same_rows(null_key_df.select("line_id"), [(n,) for n in range(0, 600, 3)])
