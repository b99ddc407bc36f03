"""Test that a table's rows and schema can be read from its published path alone."""

from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet

from tests.support import assert_same_rows
from vigilake.storage import publishing
from vigilake.storage.publishing import publish_table
from vigilake.storage.table import Table

EDGE_CASE_ROWS = [(1, "a"), (1, "a"), (2, None), (None, ""), (None, None)]


@pytest.fixture
def table(spark, root):
    table = Table(spark, root, "t")
    table.append(spark.createDataFrame(EDGE_CASE_ROWS, "k int, v string").coalesce(2))
    return table


def read_published_rows(root: str) -> list[tuple]:
    """Return the rows of the published Parquet files, asserting that their schemas match."""
    part_files = [
        parquet.ParquetFile(file) for file in Path(root, "t/current").glob("*.parquet")
    ]
    assert all(part.schema.equals(part_files[0].schema) for part in part_files)
    rows = pa.concat_tables(part.read() for part in part_files).to_pylist()
    return [tuple(row.values()) for row in rows]


def test_publish_preserves_nulls_and_duplicates_after_empty_append(spark, root, table):
    table.append(table.read().limit(0))
    publish_table(spark, root, "t")
    assert_same_rows(read_published_rows(root), EDGE_CASE_ROWS)


def test_publish_preserves_schema_of_empty_table(spark, root, table):
    table.clear()
    assert spark.read.parquet(publish_table(spark, root, "t")).columns == ["k", "v"]
    assert read_published_rows(root) == []


def test_publish_backfills_new_column_with_nulls(spark, root, table):
    table.append(
        spark.createDataFrame([(3, "c", True)], "k int, v string, extra boolean")
    )
    publish_table(spark, root, "t")
    assert_same_rows(
        read_published_rows(root),
        [*((*row, None) for row in EDGE_CASE_ROWS), (3, "c", True)],
    )


def test_publish_includes_partition_columns(spark, root, table):
    table.overwrite(table.read().where("k = 1"), partition_by=["k"])
    publish_table(spark, root, "t")
    assert read_published_rows(root) == [(1, "a"), (1, "a")]


def test_publish_unifies_mixed_parquet_timestamp_types(spark, tuned_session, root):
    for timestamp_type in ("INT96", "TIMESTAMP_MICROS"):
        session = tuned_session(
            {"spark.sql.parquet.outputTimestampType": timestamp_type}
        )
        Table(session, root, "t").append(session.sql("SELECT timestamp(NULL) AS seen"))
    publish_table(spark, root, "t")
    assert read_published_rows(root) == [(None,), (None,)]


@pytest.mark.parametrize("suffix", ["", ".parquet"], ids=["folders", "files"])
def test_publish_falls_back_to_spark_when_direct_access_fails(
    spark, root, table, monkeypatch, suffix
):
    original_locate = publishing.locate

    def failing_locate(path):
        if path.endswith(suffix):
            raise OSError("no access")
        return original_locate(path)

    monkeypatch.setattr(publishing, "locate", failing_locate)
    publish_table(spark, root, "t")
    assert_same_rows(read_published_rows(root), EDGE_CASE_ROWS)


def test_corrupt_file_leaves_previously_published_rows_intact(spark, root, table):
    publish_table(spark, root, "t")
    table.append(table.read().repartition(3))
    # Simulate corruption by truncating a Parquet file.
    append_dir = Path(table.version().paths[-1].removeprefix("file:"))
    *_, file = append_dir.glob("*.parquet")
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        publish_table(spark, root, "t")
    assert_same_rows(read_published_rows(root), EDGE_CASE_ROWS)
