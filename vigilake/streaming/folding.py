"""Streaming aggregations that use the output table as their state.

A late row may change or merge earlier results, which Spark's stateful operators support only within
the watermark. A table has no such limit, but merging every batch into it would rewrite it each
time. Batches are therefore buffered until they outgrow the table, which keeps the total bytes
written linear in the input size.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame

from vigilake.storage.scratch import scratch_scope
from vigilake.storage.table import CommitMarker, Table, Transform
from vigilake.streaming.running import BatchHandler, checkpoint_folder, run_bounded


class MergeBuffer:
    """A durable buffer of rows that have not yet been merged into ``table``.

    ``merge`` must commit to the table with the marker it receives. It runs when the buffer outgrows
    the table, when a batch arrives ``max_lag_seconds`` after the last merge, and on :meth:`settle`.
    """

    def __init__(self, table: Table, merge: BatchHandler, max_lag_seconds: float = 600):
        self.table = table
        self.waiting = Table(table.spark, table.path, "_backlog")
        self._merge = merge
        self._max_lag_seconds = max_lag_seconds
        self._due = time.monotonic() + max_lag_seconds

    def add(self, batch: DataFrame, mark: CommitMarker) -> None:
        """Add a batch, skipping it if a previous attempt already committed it."""
        if not self.table.exists():
            self._merge(batch, mark)
        if self.table.version().has_reached(mark):
            return
        self._clear_if_merged()
        self.waiting.append(batch, mark=mark)
        if self.waiting.size() > self.table.size() or time.monotonic() > self._due:
            self.settle()

    @scratch_scope()
    def settle(self) -> Table:
        """Flush all buffered rows to the table and return the table."""
        start_time = time.monotonic()
        self._clear_if_merged()
        if self.waiting.version().paths:
            self._merge(self.waiting.read(), self._state())
            self._clear_if_merged()
        # Throttle time-triggered merges to at most 10% of the run time.
        now = time.monotonic()
        self._due = now + max(self._max_lag_seconds, 9 * (now - start_time))
        return self.table

    def _state(self) -> CommitMarker:
        return CommitMarker("backlog", self.waiting.version().number)

    def _clear_if_merged(self) -> None:
        if self.table.version().has_reached(self._state()):
            self.waiting.clear()


def aggregate_stream(
    stream: DataFrame,
    root: str,
    name: str,
    combine: Transform,
    seconds: float | None = None,
    prepare: Callable[[DataFrame, CommitMarker], DataFrame] = lambda batch, mark: batch,
) -> Table:
    """Apply ``prepare`` to each batch and aggregate the results into a table with ``combine``.

    ``combine`` must be idempotent, because it is reapplied to its own output.
    """
    table = Table(stream.sparkSession, root, name)

    def merge_results(results: DataFrame, mark: CommitMarker) -> None:
        if table.exists():
            results = combine(table.read().unionByName(results))
        table.overwrite(results, mark=mark)

    buffer = MergeBuffer(table, merge_results)

    def write_batch(batch: DataFrame, mark: CommitMarker) -> None:
        buffer.add(combine(prepare(batch, mark)), mark)

    run_bounded(stream, write_batch, checkpoint_folder(root, name), seconds)
    return buffer.settle()
