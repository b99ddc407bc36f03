"""Publish a Parquet snapshot at a fixed path for tools that cannot read versioned tables."""

import json
import operator
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyarrow import parquet
from pyarrow.fs import FileSelector
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from vigilake.sources.task_files import locate
from vigilake.storage import files
from vigilake.storage.table import Table

# The Parquet footer metadata key under which Spark stores the schema.
_SPARK_SCHEMA_METADATA_KEY = b"org.apache.spark.sql.parquet.row.metadata"
_FILE_ERRORS = (OSError, pa.ArrowException)


def publish_table(spark: SparkSession, root: str, name: str) -> str:
    """Publish a Parquet snapshot of the table to ``<table>/current`` and return that path.

    The snapshot is staged and then renamed into place, so a failed write leaves the previous one
    intact. The replaced snapshot is retained as an unreferenced table folder. An unchanged table
    is not republished.
    """
    table = Table(spark, root, name)
    path = f"{table.path}/current"
    version_marker = f"_VERSION_{table.version().number}"
    if not files.exists(spark, f"{path}/{version_marker}"):
        staging_path = _write_staging_copy(table)
        files.write_text_atomic(spark, f"{staging_path}/{version_marker}", "")
        if files.exists(spark, path):
            files.rename(spark, path, f"{staging_path}-superseded")
        files.rename(spark, staging_path, path)
    return path


def _write_staging_copy(table: Table) -> str:
    """Copy the table's files to a new staging folder, falling back to a rewrite with Spark."""

    def generate_staging_path() -> str:
        return f"{table.path}/data/copy-{uuid.uuid4().hex}"

    df, folders = table.read(), table.version().paths
    if _can_copy_files(table, folders, df.schema):
        staging_path = generate_staging_path()
        if _copy_files(table.spark, folders, staging_path):
            return staging_path
    staging_path = generate_staging_path()
    df.write.parquet(staging_path)
    return staging_path


def _can_copy_files(table: Table, folders: Sequence[str], schema: StructType) -> bool:
    """Check that the files are accessible to PyArrow, match ``schema`` and share a physical schema.

    Each folder the table owns comes from a single write, so one footer per folder is enough.
    """
    if table.version().partition_by or not all(
        f.startswith(f"{table.path}/") for f in folders
    ):
        return False
    first_footer = None
    try:
        for footer in map(_read_sample_footer, folders):
            first_footer = first_footer or footer
            file_schema = json.loads(
                (footer.metadata or {}).get(_SPARK_SCHEMA_METADATA_KEY, "null")
            )
            if file_schema != schema.jsonValue() or not footer.schema.equals(
                first_footer.schema
            ):
                return False
    except _FILE_ERRORS:
        return False
    return first_footer is not None


def _read_sample_footer(folder: str) -> parquet.FileMetaData:
    file_system, fs_path = locate(folder)
    for entry in file_system.get_file_info(FileSelector(fs_path)):
        if entry.extension == "parquet":
            return parquet.read_metadata(entry.path, filesystem=file_system)
    raise FileNotFoundError(f"there is no Parquet file in {folder}")


def _copy_files(spark: SparkSession, folders: Sequence[str], target: str) -> bool:
    """Copy data files from ``folders`` to ``target`` on executors; return whether all succeeded."""
    files.make_folder(spark, target)
    df = (
        spark.read.format("binaryFile")
        .load(list(map(files.verbatim, folders)))
        .select("path")
    )
    results = df.rdd.mapPartitions(
        lambda rows: [all(_copy_file(path, target) for (path,) in rows)]
    )
    return results.fold(True, operator.and_)


def _copy_file(path: str, target: str) -> bool:
    """Copy a Parquet file under a unique, deterministic name so task retries are idempotent."""
    try:
        file_system, source_path = locate(path)
        _, folder = locate(target)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
        file_system.copy_file(source_path, temp_path)
        # Validate the footer so that a truncated file never replaces valid data.
        parquet.read_metadata(temp_path, filesystem=file_system)
        file_system.move(
            temp_path, f"{folder}/part-{uuid.uuid5(uuid.NAMESPACE_URL, path)}.parquet"
        )
    except _FILE_ERRORS:
        return False
    return True
