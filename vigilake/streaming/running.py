"""Start and resume streaming queries, and limit how long they run."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vigilake.session import session_settings
from vigilake.storage.scratch import scratch_scope
from vigilake.storage.table import CommitMarker

BatchHandler = Callable[[DataFrame, CommitMarker], None]

# State that is never evicted by a watermark must be stored on disk, not on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def checkpoint_folder(root: str, job_name: str) -> str:
    """Return the job's checkpoint directory, which cannot collide with a table path."""
    return f"{root}/_checkpoints/{job_name}"


def computed_once(handle: BatchHandler) -> BatchHandler:
    """Cache each batch for a handler that uses it several times, so the source is read once."""

    def handle_cached(batch_df: DataFrame, commit_marker: CommitMarker) -> None:
        try:
            handle(batch_df.persist(), commit_marker)
        finally:
            batch_df.unpersist()

    return handle_cached


def resume_stream(
    stream: DataFrame, handle: BatchHandler, checkpoint: str, drain: bool = False
) -> StreamingQuery:
    """Start a stream from its checkpoint, or from the beginning if there is none.

    ``handle`` receives each micro-batch's new or updated rows and a commit marker to pass to its
    table writes. A batch replayed after a crash has the same marker, so tables that have already
    committed it skip the write.
    """
    spark = stream.sparkSession

    @scratch_scope()
    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        handle(batch_df, CommitMarker(f"stream {query_id}", batch_id))

    writer = stream.writeStream.outputMode("update").foreachBatch(handle_batch)
    if drain:
        writer = writer.trigger(availableNow=True)
    # The number of state store partitions is fixed on the first run and cannot be changed later.
    cores = str(spark.sparkContext.defaultParallelism)
    defaults = {**_STATE_STORE_SETTINGS, "spark.sql.shuffle.partitions": cores}
    unset = {
        name: value
        for name, value in defaults.items()
        if not spark.conf.get(name, None)
    }
    with session_settings(spark, unset):
        return writer.start(checkpointLocation=checkpoint)


def run_bounded(
    stream: DataFrame,
    handle: BatchHandler,
    checkpoint: str,
    seconds: float | None = None,
) -> None:
    """Run a stream for ``seconds`` or, if omitted, until all available input is processed.

    Query failures propagate to the caller.
    """
    if seconds is not None and seconds <= 0:
        raise ValueError(f"the run time must be positive, not {seconds}")
    query = resume_stream(stream, handle, checkpoint, drain=seconds is None)
    try:
        query.awaitTermination(seconds)
    finally:
        query.stop()
