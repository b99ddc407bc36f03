"""Write files to the landing folder from executors and list its contents."""

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from zipfile import ZipFile, is_zipfile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from vigilake.functions.names import file_extension
from vigilake.functions.sqltext import exprs
from vigilake.functions.times import instant_to_utc
from vigilake.sources.task_files import locate
from vigilake.storage import files
from vigilake.storage.table import Table

# Decode the scanned file's name, which Spark reports percent-encoded.
STORED_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS stored_name"

_ARRIVALS_DIR = "_arrivals"
_ARRIVAL_SCHEMA = """file_id bigint, file_name string, landed_at timestamp_ntz, empty boolean,
                     stored_name string"""

# Characters that could allow path traversal, break a path, or hide a file from Spark's listing.
_UNSAFE_NAME_PATTERN = re.compile(r"_\Z|[%/\\:\x00-\x1f]")
_MAX_NAME_BYTES = 240


def escape_file_name(file_name: str) -> str:
    """Return a safe storage name, escaping unsafe characters and hashing empty or long names."""
    name = _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", file_name)
    if name.startswith((".", "_")):
        name = f"%{name}"
    if 0 < len(name.encode()) <= _MAX_NAME_BYTES:
        return name
    return f"%%{hashlib.sha256(file_name.encode()).hexdigest()}{name[-32:]}"


def land_files(uploads_df: DataFrame, folder: str) -> str:
    """Write uploaded files to ``folder`` and record their arrival order.

    ``uploads_df`` has the columns ``file_id``, ``file_name``, ``landed_at`` and ``content``.
    Previously landed files are skipped. Zipped Delta tables are extracted into subfolders. Returns
    ``folder``.
    """
    spark = uploads_df.sparkSession
    arrivals = Table(spark, folder, _ARRIVALS_DIR)
    if arrivals.exists():
        uploads_df = uploads_df.join(arrivals.read(), "file_name", "left_anti")
    files.make_folder(spark, folder)
    write_partition = partial(_write_files, files.qualify_path(spark, folder))
    uploads_df = uploads_df.selectExpr("*", "length(content) = 0 AS empty")
    arrivals.append(uploads_df.mapInArrow(write_partition, _ARRIVAL_SCHEMA))
    return folder


def _write_files(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = locate(path)
    for batch in batches:
        stored_names = [
            escape_file_name(name) for name in batch["file_name"].to_pylist()
        ]
        for name, content in zip(stored_names, batch["content"]):
            if name.lower().endswith(".delta") and is_zipfile(
                io.BytesIO(content.as_py())
            ):
                _extract_archive(
                    file_system,
                    f"{folder}/{name}",
                    ZipFile(io.BytesIO(content.as_py())),
                )
            else:
                _write_file(file_system, folder, name, content.as_buffer())
        arrivals_batch = batch.select(["file_id", "file_name", "landed_at", "empty"])
        yield arrivals_batch.append_column(
            "stored_name", pa.array(stored_names, pa.string())
        )


def _extract_archive(file_system: FileSystem, folder: str, archive: ZipFile) -> None:
    """Extract an archive, dropping unsafe path segments to prevent path traversal."""
    for member in archive.infolist():
        segments = [
            segment
            for segment in member.filename.split("/")
            if segment not in ("", ".", "..")
        ]
        if segments and not member.is_dir():
            parent = "/".join([folder, *segments[:-1]])
            file_system.create_dir(parent)
            _write_file(
                file_system, parent, segments[-1], pa.py_buffer(archive.read(member))
            )


def _write_file(
    file_system: FileSystem, folder: str, name: str, content: pa.Buffer
) -> None:
    """Write to a hidden temporary file and rename it, so a failed task exposes no partial file."""
    target_info = file_system.get_file_info(f"{folder}/{name}")
    if target_info.is_file:
        with file_system.open_input_file(target_info.path) as stream:
            if stream.read_buffer() != content:
                raise FileExistsError(f"{target_info.path} exists with other content")
        return
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    file_system.move(temp_path, target_info.path)


def list_landed_files(
    spark: SparkSession, folder: str, with_folders: bool = False
) -> DataFrame:
    """List landed files without reading them, including subfolders if ``with_folders`` is set.

    Files are applied in order of ``landed_at``, ``file_id`` and ``file_name``. Files copied in
    externally have a null ``file_id`` and use their modification time as ``landed_at``.
    """
    relative_path_expr = f"substr(path, {len(files.qualify_path(spark, folder)) + 2})"
    name_expr = (
        f"substring_index({relative_path_expr}, '/', 1) AS stored_name"
        if with_folders
        else STORED_NAME_EXPR
    )
    listing_df = (
        spark.read.load(
            files.verbatim(folder), "binaryFile", recursiveFileLookup=with_folders
        )
        .selectExpr(
            name_expr, "length", f"{instant_to_utc('modificationTime')} AS modified_at"
        )
        .coalesce(spark.sparkContext.defaultParallelism)
    )
    if with_folders:
        agg_exprs = exprs("sum(length) AS length", "max(modified_at) AS modified_at")
        listing_df = listing_df.groupBy("stored_name").agg(*agg_exprs)
    arrivals = Table(spark, folder, _ARRIVALS_DIR)
    arrivals_df = (
        arrivals.read()
        if arrivals.exists()
        else spark.createDataFrame([], _ARRIVAL_SCHEMA)
    )
    # Spark does not list empty files, so they appear only in the arrivals table.
    landed_df = listing_df.join(arrivals_df, "stored_name", "full").where(
        "length IS NOT NULL OR empty"
    )
    return landed_df.selectExpr(
        "stored_name",
        "file_id",
        "coalesce(file_name, stored_name) AS file_name",
        f"{file_extension('coalesce(file_name, stored_name)')} AS extension",
        "coalesce(length, 0) AS bytes",
        "coalesce(landed_at, modified_at) AS landed_at",
        "modified_at",
    )


def extension_glob(extensions: Iterable[str]) -> str:
    """Build a case-insensitive glob matching any of the given file extensions."""
    patterns = (
        "".join(f"[{c.lower()}{c.upper()}]" for c in extension)
        for extension in extensions
    )
    return "*.{" + ",".join(patterns) + "}"
