"""Upsert streaming export lines into the log table, regardless of arrival order."""

from pyspark.sql import DataFrame

from vigilake.logs.exports import LOAD_ORDER, LOG_TABLE, as_log_lines
from vigilake.operators.keyed import dedupe_by_key, semi_join
from vigilake.session import run_together
from vigilake.storage.table import CommitMarker, Table
from vigilake.streaming.folding import MergeBuffer
from vigilake.streaming.running import checkpoint_folder, computed_once, run_bounded


def merge_export_stream(
    lines: DataFrame, root: str, seconds: float | None = None, name: str = LOG_TABLE
) -> Table:
    """Upsert export lines by ``record_id``; quarantine null keys in ``<name>_unkeyed_lines``.

    Rows retain their source ``export_no`` and ``line_id``, so a late-arriving line cannot
    overwrite a newer one.
    """
    spark = lines.sparkSession
    table = Table(spark, root, name)
    quarantine = Table(spark, root, f"{name}_unkeyed_lines")

    def upsert_latest(candidates: DataFrame, mark: CommitMarker) -> None:
        if "line_id" in table.version().schema.names:
            existing = table.read().where("line_id IS NOT NULL")
            matches = semi_join(existing, candidates, ["record_id"])
            candidates = candidates.unionByName(matches, allowMissingColumns=True)
        latest_lines = dedupe_by_key(candidates, ["record_id"], LOAD_ORDER)
        table.upsert(latest_lines, ["record_id"], merge_schema=True, mark=mark)

    buffer = MergeBuffer(table, upsert_latest)

    @computed_once
    def write_batch(batch: DataFrame, mark: CommitMarker) -> None:
        # Populate the cache first, or both writes would parse the batch on different executors.
        batch.select().write.format("noop").mode("append").save()
        writes = {
            table.name: lambda: buffer.add(batch.where("record_id IS NOT NULL"), mark),
            quarantine.name: lambda: quarantine.append(
                batch.where("record_id IS NULL"), mark=mark
            ),
        }
        run_together(spark, writes)

    run_bounded(
        as_log_lines(lines), write_batch, checkpoint_folder(root, name), seconds
    )
    return buffer.settle()
