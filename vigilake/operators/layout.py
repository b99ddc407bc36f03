"""Control how rows are partitioned across tasks and output files."""

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.sqltext import quote
from vigilake.session import session_settings

# On-disk input size per task. Below the minimum, task overhead outweighs the gain; above the
# maximum, a Parquet file has several row groups and is split by the scan itself.
_MIN_TASK_BYTES = 1 << 20
_MAX_TASK_BYTES = 128 << 20
# Rows buffered for sorting take about ten times their on-disk size.
_MAX_SORT_BYTES = 16 << 20
# Approximate compression ratio of stored JSON.
_DOCUMENT_COMPRESSION = 8
# A write task with this many open partition writers falls back to sorting its remaining rows.
MAX_OPEN_WRITERS = 64


def rebalance(
    df: DataFrame, partitions: int | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Balance partition sizes before a write.

    Without ``partitions``, Spark sizes them at runtime: it co-locates equal values of ``by``,
    coalesces small partitions and splits large ones.
    """
    return df.repartition(partitions) if partitions else df.hint("rebalance", *by)


def repartition_for_write(
    df: DataFrame, partition_col: str, stats_df: DataFrame
) -> DataFrame:
    """Limit the distinct ``partition_col`` values per task so that the write needs no sort.

    Values are counted in ``stats_df``, a cheap projection of the same rows. If cardinality is low,
    nothing is shuffled. Otherwise each value is salted across tasks in proportion to its row count.
    """
    counts = stats_df.groupBy(partition_col).agg(F.expr("count(*) AS _rows"))
    num_values, num_rows = counts.selectExpr("count(*)", "sum(_rows)").first()
    if num_values < MAX_OPEN_WRITERS:
        return df
    # Hashing is uneven, so target a quarter of the writer limit and four salt buckets per task.
    tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        4 * num_values // MAX_OPEN_WRITERS + 1,
    )
    salt = f"spark_partition_id() % ceil(_rows / {num_rows} * {4 * tasks}) AS _piece"
    salted = df.join(F.broadcast(counts), partition_col, "left").selectExpr("*", salt)
    return salted.repartition(tasks, partition_col, "_piece").select(
        *map(quote, df.columns)
    )


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str], partitions: int | None = None
) -> DataFrame:
    """Range-partition rows evenly and sort within each partition."""
    return range_partition(df, order_by, partitions).sortWithinPartitions(*order_by)


def range_partition(
    df: DataFrame, order_by: Sequence[Column | str], partitions: int | None = None
) -> DataFrame:
    """Range-partition rows evenly, without sorting within partitions.

    A plain sort puts all rows with the same sort key in one partition. Here the input partition ID
    breaks ties, so hot keys are split too.
    """
    count_args = [partitions] if partitions else []
    tagged = df.withColumn("_origin", F.spark_partition_id())
    return tagged.repartitionByRange(*count_args, *order_by, "_origin").drop("_origin")


def estimate_task_count(
    spark: SparkSession, stored_bytes: int, documents: bool = False
) -> int:
    """Estimate a task count from on-disk size, allowing for JSON compression if ``documents``."""
    effective_bytes = (
        stored_bytes * _DOCUMENT_COMPRESSION if documents else stored_bytes
    )
    parallelism = min(
        spark.sparkContext.defaultParallelism, effective_bytes // _MIN_TASK_BYTES
    )
    return max(1, parallelism, stored_bytes // _MAX_TASK_BYTES)


def estimate_sort_task_count(spark: SparkSession, stored_bytes: int) -> int:
    """Estimate the task count for a sort, where each task holds all its rows in memory."""
    return max(
        estimate_task_count(spark, stored_bytes), stored_bytes // _MAX_SORT_BYTES + 1
    )


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the scan partition size so that each task can sort its rows in memory.

    Row groups cannot be split, so half of the sort budget is reserved for one that crosses the
    partition boundary.
    """
    setting = "spark.sql.files.maxPartitionBytes"
    number, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
    ).groups()
    configured_bytes = int(number) * 1024 ** "bkmgtp".index(unit or "b")
    return session_settings(
        spark, {setting: str(min(configured_bytes, _MAX_SORT_BYTES // 2))}
    )


def limit_row_group_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap row group size so :func:`limit_scan_partition_size` splits files evenly."""
    return session_settings(spark, {"parquet.block.size": str(_MAX_SORT_BYTES // 8)})


def repartition_small_input(documents: DataFrame, stored_bytes: int) -> DataFrame:
    """Repartition a table too small for a parallel scan so that parsing can use all cores."""
    tasks = estimate_task_count(documents.sparkSession, stored_bytes, documents=True)
    if tasks == 1 or stored_bytes > _MAX_TASK_BYTES:
        return documents
    return documents.repartition(tasks)
