"""Skew-safe window operations that avoid processing all rows of a key in one task.

``Window.partitionBy(key)`` sorts all rows of a key in a single task. These functions also
partition by a ``bucket`` expression, then propagate one or two rows per bucket across the key's
buckets. The result is identical to that of a plain window. The bucket must be non-decreasing in
``order_by`` order. :func:`time_bucket` and :func:`with_range_bucket` produce buckets that stay
small regardless of how many rows a key has per hour.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs, quote, quote_all
from vigilake.functions.times import time_bucket_index
from vigilake.operators.joins import skew_safe_join
from vigilake.storage.scratch import materialize

RANGE_BUCKET = "_range"
_TIME_BUCKET_SECONDS = 5


def time_bucket(time_col: str) -> str:
    """Return a bucket expression for data already reduced to one or two rows per key and timestamp.

    At microsecond precision, a bucket spans five million timestamps. A day has 17,280 buckets.
    """
    return time_bucket_index(time_col, _TIME_BUCKET_SECONDS)


def with_range_bucket(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``RANGE_BUCKET`` for any sort order, with one bucket per range partition a key spans.

    Range boundaries are sampled, so the result must be materialized before it is reused.
    """
    partitioned = df.repartitionByRange(*map(quote, [*keys, *order_by]))
    return partitioned.withColumn(RANGE_BUCKET, F.spark_partition_id())


def with_lag_and_lead(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], bucket: str, value: str
) -> DataFrame:
    """Add the lag and lead of ``value`` within each key as ``previous`` and ``following``.

    They are null where there is no adjacent row. Rows must be unique on ``keys`` and ``order_by``.
    """
    bucket_window = (
        f"OVER (PARTITION BY {quote_all(keys)}, _bucket ORDER BY {quote_all(order_by)})"
    )
    bucketed = df.selectExpr(
        "*", f"{bucket} AS _bucket", f"{value} AS _value"
    ).selectExpr(
        "*",
        f"lag(_value) {bucket_window} AS _before",
        f"lead(_value) {bucket_window} AS _after",
        f"lag(false, 1, true) {bucket_window} AS _opens",
        f"lead(false, 1, true) {bucket_window} AS _closes",
    )
    # A key's bucket boundary rows share one window partition; interior rows stay split by bucket.
    subpartition = "_opens OR _closes, if(_opens OR _closes, NULL, _bucket)"
    boundary_window = f"OVER (PARTITION BY {quote_all(keys)}, {subpartition} ORDER BY {quote_all(order_by)})"
    return bucketed.selectExpr(
        *map(quote, df.columns),
        f"if(_opens, lag(_value) {boundary_window}, _before) AS previous",
        f"if(_closes, lead(_value) {boundary_window}, _after) AS following",
    )


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    bucket: str,
    measures: Mapping[str, str],
    descending: bool = False,
) -> DataFrame:
    """Replace each measure with its running ``sum``, ``min`` or ``max`` within the key.

    ``measures`` maps each column to its aggregate function. The frame includes ``order_by`` ties.
    ``df`` is evaluated twice, so it should be materialized or end in an aggregation.
    """
    direction = "DESC" if descending else "ASC"
    bucketed = df.selectExpr("*", f"{bucket} AS _bucket", "false AS _carried")
    aggs = {
        quote(column): f"{function}({quote(column)})"
        for column, function in measures.items()
    }

    earlier_buckets = f"""OVER (PARTITION BY {quote_all(keys)} ORDER BY _bucket {direction}
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    prefix_aggregates = (
        bucketed.groupBy(*map(quote, keys), "_bucket")
        .agg(*exprs(*(f"{agg} AS {column}" for column, agg in aggs.items())))
        .selectExpr(
            *map(quote, keys),
            "_bucket",
            "true AS _carried",
            *(f"{agg} {earlier_buckets} AS {column}" for column, agg in aggs.items()),
        )
    )

    order = ", ".join(f"{quote(column)} {direction}" for column in order_by)
    running_window = f"OVER (PARTITION BY {quote_all(keys)}, _bucket ORDER BY _carried DESC, {order})"
    output_exprs = (
        f"{aggs[column]} {running_window} AS {column}" if column in aggs else column
        for column in map(quote, df.columns)
    )
    return (
        bucketed.unionByName(prefix_aggregates, allowMissingColumns=True)
        .selectExpr(*output_exprs, "_carried")
        .where("NOT _carried")
        .drop("_carried")
    )


def as_of_join(
    probes: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    state_time: str,
    forward: bool = False,
) -> DataFrame:
    """Join each probe to its key's nearest state at or before it (at or after if ``forward``).

    Unmatched probes are dropped. States must be unique on ``keys`` and ``state_time``. Both sides
    are unioned into one timeline instead of being joined pairwise, so the cost is linear even for
    a key with many probes and many states. ``states`` is evaluated several times.
    """
    key_columns = list(map(quote, keys))
    payload = [
        state_time,
        *(c for c in states.columns if c != state_time and c not in keys),
    ]
    state_changes = states.dropna(subset=[*key_columns, quote(state_time)]).selectExpr(
        *key_columns,
        f"{quote(state_time)} AS _at",
        f"struct({quote_all(payload)}) AS _state",
    )
    valid_probes = probes.selectExpr("*", f"{quote(probe_time)} AS _at").where(
        "_at IS NOT NULL"
    )
    state_keys = state_changes.select(key_columns).distinct()
    candidate_probes = materialize(
        skew_safe_join(valid_probes, state_keys, keys, "left_semi")
    )

    timeline = (
        candidate_probes.select(*key_columns, "_at")
        .distinct()
        .withColumn("_asked", F.lit(True))
        .unionByName(state_changes, allowMissingColumns=True)
    )
    measures = {"_state": "min" if forward else "max"}
    as_of_states = (
        running_aggregate(
            timeline, keys, ["_at"], time_bucket("_at"), measures, forward
        )
        .where("_asked AND _state IS NOT NULL")
        .drop("_asked")
    )
    matched = skew_safe_join(candidate_probes, as_of_states, [*keys, "_at"])
    return matched.selectExpr(*map(quote, probes.columns), "_state.*")
