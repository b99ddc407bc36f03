import shutil
from pathlib import Path

import pytest

from tests.support import assert_same_rows, collect_tuples
from vigilake.errors import (
    ConcurrentWriteError,
    SchemaMismatchError,
    TableNotFoundError,
)
from vigilake.storage import files
from vigilake.storage.catalog import list_tables, read_table
from vigilake.storage.loads import append_table, overwrite_table, save_or_merge
from vigilake.storage.publishing import publish_table
from vigilake.storage.scratch import materialize, scratch_scope
from vigilake.storage.table import CommitMarker, Table


@pytest.fixture
def rows(spark):
    return lambda *data, schema="k int, v string": spark.createDataFrame(
        data, schema
    ).coalesce(1)


@pytest.fixture
def table(spark, root):
    return Table(spark, root, "t", small_bytes=0)


def test_save_or_merge_selects_write_mode_from_table_state(table, rows):
    assert save_or_merge(rows(), table) == "create"
    assert (
        save_or_merge(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")), table)
        == "append"
    )
    assert (
        save_or_merge(rows((1, None), (3, "e"), (None, "f"), (None, "g")), table)
        == "merge"
    )
    assert_same_rows(
        table.read(), [(1, None), (2, "c"), (3, "e"), (None, "d"), (None, "g")]
    )


def test_null_safe_merge_matches_null_keys(table, rows):
    table.append(rows((None, "a")))
    save_or_merge(rows((None, "b")), table, null_safe=True)
    assert collect_tuples(table.read()) == [(None, "b")]


def test_schema_evolution_requires_merge_schema(table, rows):
    table.append(rows((1, "a"), (2, "b")))
    save_or_merge(
        rows((1, "c", True), schema="K bigint, V string, extra boolean"), table
    )
    assert table.read().dtypes == [("k", "int"), ("v", "string")]
    mismatched_df = rows((2, True), schema="k int, extra boolean")
    with pytest.raises(SchemaMismatchError):
        save_or_merge(mismatched_df, table)
    save_or_merge(mismatched_df, table, merge_schema=True)
    assert_same_rows(table.read(), [(1, "c", None), (2, None, True)])


def test_append_and_overwrite_sanitize_column_names(table, rows):
    append_table(rows((1,), schema="`a b` int"), table)
    append_table(rows((2, 3), schema="`c (d)` int, `A B` int"), table)
    assert_same_rows(table.read().select("a_b", "c_d"), [(1, None), (3, 2)])
    with pytest.raises(SchemaMismatchError):
        overwrite_table(rows((1, "x"), schema="a_b int, c_d string"), table)
    overwrite_table(rows((4, 5), schema="`c d` int, `a b` int"), table)
    assert collect_tuples(table.read()) == [(5, 4)]


@pytest.mark.parametrize("partition_by", [(), ("v",)])
@pytest.mark.parametrize("change", ["upsert", "delete"])
def test_only_affected_folders_are_rewritten(table, rows, change, partition_by):
    unaffected_files = set(
        table.append(
            rows((1, "0 %"), (None, "07")), partition_by=partition_by
        ).inputFiles()
    )
    affected_files = set(table.append(rows((2, "b"), (3, "b"))).inputFiles())
    if change == "upsert":
        table.upsert(rows((2, "z")), ["k"])
    else:
        table.delete("k = 2")
        table.append(rows((2, "z")))
    assert_same_rows(table.read(), [(1, "0 %"), (None, "07"), (2, "z"), (3, "b")])
    current_files = set(table.read().inputFiles())
    assert unaffected_files <= current_files and not affected_files & current_files


def test_first_merge_range_partitions_large_load_to_limit_rewrites(spark, root, rows):
    table = Table(spark, root, "t", small_bytes=0, range_bytes=20_000)
    initial_df = spark.range(4000).selectExpr(
        "int(id * 7 % 4000) AS k", "md5(string(id)) AS v"
    )
    save_or_merge(initial_df, table)
    save_or_merge(rows((5, "first")), table)
    paths_before = set(table.version().paths)
    save_or_merge(rows((3998, "second"), (3999, "second")), table)
    assert len(paths_before) > 4 and len(paths_before - set(table.version().paths)) == 1
    updates = {5: "first", 3998: "second", 3999: "second"}
    assert_same_rows(
        table.read(), list((dict(collect_tuples(initial_df)) | updates).items())
    )


def test_overwrite_preserves_reader_snapshot_and_lists_unused_folders(table, rows):
    table.append(rows((1, "a")))
    snapshot_df = table.read()
    table.overwrite(rows((2, "b")))
    assert collect_tuples(snapshot_df) == [(1, "a")]
    (unused_folder,) = table.unused_folders()
    assert Path(unused_folder).name in snapshot_df.inputFiles()[0]


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows((1, "a")))
    failing_df = spark.range(9).selectExpr(
        "int(id) AS k", "if(id = 8, raise_error('stop'), 'x') AS v"
    )
    with pytest.raises(Exception, match="stop"):
        table.upsert(failing_df, ["k"])
    assert collect_tuples(table.read()) == [(1, "a")]


def test_commit_markers_support_idempotent_replay_and_rollback(
    spark, root, table, rows
):
    for position in (0, 1, 1, 0, 2):
        table.append(rows((position, "a")), mark=CommitMarker("source", position))
    reopened = Table(spark, root, "t")
    assert reopened.read().count() == 3
    assert reopened.next_mark("source") == CommitMarker("source", 3)
    reopened.append(rows((9, "unrelated")))
    reopened.roll_back(CommitMarker("source", 1))
    assert_same_rows(table.read(), [(0, "a"), (9, "unrelated")])
    assert table.next_mark("source").position == 1


def test_compaction_preserves_rows_partitions_and_commit_markers(table, rows):
    for position in range(3):
        table.append(
            rows((position, "a")),
            mark=CommitMarker("source", position),
            partition_by=["v"],
        )
    table.compact()
    (file,) = table.read().inputFiles()
    assert "/v=a/" in file and table.read().count() == 3
    assert table.next_mark("source").position == 3
    with pytest.raises(ConcurrentWriteError):
        table.roll_back(CommitMarker("source", 2))


def test_sorted_compaction_orders_rows(table, rows):
    table.append(rows((3, "a"), (1, "b"), (2, "c")).repartition(3))
    table.compact(sort_by=["k"])
    assert collect_tuples(table.read()) == [(1, "b"), (2, "c"), (3, "a")]


def test_upsert_rewrites_only_affected_key_ranges(spark, table, rows):
    table.append(
        spark.range(800).selectExpr("int(id) AS k", "'old' AS v").repartition(5)
    )
    table.compact(sort_by=["k"], key_ranges=8)
    for updated_keys, expected_rewrites in (([5, 795], 2), ([6], 1)):
        paths_before = set(table.version().paths)
        table.upsert(rows(*((k, "new") for k in updated_keys)), ["k"])
        assert len(paths_before - set(table.version().paths)) == expected_rewrites
    assert all(files.is_folder(spark, path) for path in table.version().paths)
    assert_same_rows(
        table.read(), [(k, "new" if k in (5, 6, 795) else "old") for k in range(800)]
    )


def test_delete_rewrites_only_affected_partitions(table, rows):
    table.append(rows((1, "a %"), (2, "b"), (3, "b")), partition_by=["v"])
    files_before = set(table.read().inputFiles())
    table.delete("k = 2")
    assert len(files_before & set(table.read().inputFiles())) == 1
    assert_same_rows(table.read(), [(1, "a %"), (3, "b")])


def test_published_path_contains_only_last_published_snapshot(spark, root, table, rows):
    table.append(rows((1, "a"), (2, "b")))
    path = publish_table(spark, root, "t")
    table.upsert(rows((1, "c")), ["k"])
    assert_same_rows(spark.read.parquet(path), [(1, "a"), (2, "b")])
    listings = [
        spark.read.parquet(publish_table(spark, root, "t")).inputFiles() for _ in "12"
    ]
    assert listings[0] == listings[1]
    assert_same_rows(spark.read.parquet(path), [(1, "c"), (2, "b")])
    assert list_tables(spark, root) == ["t"]


def test_copied_table_reads_from_new_location(spark, root, tmp_path, table, rows):
    table.append(rows((1, "a")))
    backup_df = read_table(spark, str(shutil.copytree(root, tmp_path / "backup")), "t")
    assert (
        collect_tuples(backup_df) == [(1, "a")]
        and "/backup/" in backup_df.inputFiles()[0]
    )


def test_concurrent_write_is_detected(spark, root, table, rows, monkeypatch):
    def write_with_conflict(version, df):
        Table(spark, root, "t").append(rows((9, "other")))
        return Table._write(table, version, df)

    monkeypatch.setattr(table, "_write", write_with_conflict)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(rows((1, "a")), ["k"])
    assert collect_tuples(table.read()) == [(9, "other")]


@pytest.mark.parametrize("partition_by", [(), ("v",)])
def test_bootstrapped_table_does_not_modify_source_data(
    spark, tmp_path, table, rows, partition_by
):
    source_df = rows((1, "a"), (2, "b"))
    path = str(tmp_path / "source")
    source_df.write.parquet(path, partitionBy=list(partition_by))
    table.start_from(path, source_df.schema).upsert(rows((1, "c")), ["k"])
    assert_same_rows(
        table.start_from(path, source_df.schema).read(), [(1, "c"), (2, "b")]
    )
    assert_same_rows(spark.read.parquet(path), source_df)


def test_table_names_resolve_relative_to_root(spark, root, rows):
    Table(spark, root, "intel/feeds").append(rows((1, "a")))
    rows((2, "b")).write.parquet(f"{root}/plain")
    assert list_tables(spark, root) == ["intel/feeds", "plain"]
    assert collect_tuples(read_table(spark, root, "plain")) == [(2, "b")]
    for missing_name in ("absent", "intel", "records/absent"):
        with pytest.raises(TableNotFoundError):
            read_table(spark, root, missing_name)
    for invalid_name in ("../x", "/x", ""):
        with pytest.raises(ValueError, match="inside the root"):
            read_table(spark, root, invalid_name)


def test_scratch_data_is_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        checkpoint_dir.removeprefix("file:")
        in materialize(spark.range(1)).inputFiles()[0]
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        inner_df = materialize(spark.range(1))
    assert [files.exists(spark, df.inputFiles()[0]) for df in (outer_df, inner_df)] == [
        True,
        False,
    ]
