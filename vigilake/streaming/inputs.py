"""Streaming sources: message brokers, file landing folders and table replays."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vigilake.functions.times import instant_to_utc
from vigilake.operators.keyed import conform_to_schema
from vigilake.operators.layout import estimate_task_count
from vigilake.schemas import ENVELOPE_SCHEMA, select_fields
from vigilake.sources.dataset import dataset_path, load
from vigilake.storage import files

FILE_FORMATS = ("parquet", "orc", "json")
REPLAY_BATCHES = 3
# Maximum on-disk input size of a micro-batch, per cluster core.
BATCH_BYTES_PER_CORE = 128 << 20

# Maps broker connector columns to envelope columns.
BROKER_COLUMNS = {
    "value": "body",
    "partition": "partition_id",
    "offset": "message_offset",
    "sequenceNumber": "sequence_number",
    "enqueuedTime": "enqueued_time",
    "timestamp": "enqueued_time",
    "partitionKey": "partition_key",
    "key": "partition_key",
    "systemProperties": "system_properties",
}


def read_envelope_stream(spark: SparkSession, source: str, **options) -> DataFrame:
    """Read a message stream from a broker connector or from files with the envelope schema.

    Options are passed to the source and never logged, as they may contain secrets. File sources
    get a default ``maxBytesPerTrigger`` unless the options already set a per-trigger limit.
    """
    if source not in FILE_FORMATS:
        return to_envelope(spark.readStream.format(source).options(**options).load())
    if not any(name.lower().endswith("pertrigger") for name in options):
        options["maxBytesPerTrigger"] = _max_batch_bytes(spark)
    return (
        spark.readStream.format(source)
        .options(**options)
        .schema(ENVELOPE_SCHEMA)
        .load()
    )


def to_envelope(messages: DataFrame) -> DataFrame:
    """Conform broker rows to the envelope schema, using offsets if sequence numbers are absent."""
    df = messages.withColumnsRenamed(BROKER_COLUMNS)
    if "sequence_number" not in df.columns:
        df = df.selectExpr("*", "message_offset AS sequence_number")
    if ("enqueued_time", "timestamp") in df.dtypes:
        utc_expr = f"{instant_to_utc('enqueued_time')} AS enqueued_time"
        df = df.selectExpr("* EXCEPT (enqueued_time)", utc_expr)
    return conform_to_schema(df, ENVELOPE_SCHEMA, fill_missing=True)


class FileStreamSource:
    """A landing folder of Parquet files that can be read as a stream."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def deliver(self, name: str, rows: DataFrame, min_files: int = 1) -> None:
        """Write ``rows`` to at least ``min_files`` files, unless ``name`` was already written."""

        def write(path: str) -> None:
            rows_per_file = math.ceil(rows.count() / min_files) if min_files > 1 else 0
            writer = rows.selectExpr(*self._schema.names).write
            writer.option("maxRecordsPerFile", rows_per_file).parquet(path)

        files.write_once(self._spark, f"{self._folder}/{name}", write)

    def stream(self, batches: int = 1) -> DataFrame:
        """Stream all files in about ``batches`` micro-batches, or more if the input is large."""
        return _read_file_stream(
            self._spark, self._folder, self._schema, batches, recursiveFileLookup=True
        )


def replay_as_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Replay a dataset table as a stream of several micro-batches, as in a backfill.

    A table with enough files is streamed in place. Otherwise, the required ``columns`` are first
    staged in ``folder`` as multiple files.
    """
    df = load(spark, data_dir, name)
    path = dataset_path(data_dir, name)
    if files.count(spark, path) > REPLAY_BATCHES:
        return _read_file_stream(spark, path, df.schema, REPLAY_BATCHES)
    source = FileStreamSource(
        spark, folder, select_fields(df.schema, columns or df.columns)
    )
    batch_bytes = files.size(spark, path) // REPLAY_BATCHES
    files_per_batch = estimate_task_count(
        spark, batch_bytes, documents="body" in df.columns
    )
    source.deliver("all", df, REPLAY_BATCHES * files_per_batch)
    return source.stream(REPLAY_BATCHES)


def _read_file_stream(
    spark: SparkSession, folder: str, schema: StructType, batches: int, **options
) -> DataFrame:
    # Add 20% headroom, because a batch stops before the file that would exceed its size limit.
    batch_bytes = files.size(spark, folder) * 6 // (5 * batches) + 1
    options["maxBytesPerTrigger"] = min(batch_bytes, _max_batch_bytes(spark))
    if schema == ENVELOPE_SCHEMA:
        return read_envelope_stream(
            spark, "parquet", path=files.verbatim(folder), **options
        )
    return spark.readStream.load(files.verbatim(folder), "parquet", schema, **options)


def _max_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
