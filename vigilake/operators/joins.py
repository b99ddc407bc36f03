"""Equi-joins that preserve parallelism when join keys are skewed."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import literal, quote, quote_all

_JOIN_COUNTER = itertools.count()


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    shuffle: str | None = None,
) -> DataFrame:
    """Join on ``keys`` so that adaptive query execution (AQE) can always split a hot key.

    Spark splits a skewed partition only if both sides are shuffled for this join alone. It skips
    the optimization when an adjacent aggregation or join uses the same keys, as is typical for a
    lookup. Adding a uniquely seeded hash of the keys to the join condition gives this join its own
    partitioning. Spark still broadcasts a side that is small at runtime.

    Args:
        keys: Join keys, with the same types on both sides. The result keeps those of ``left``.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        null_safe: Let null key values match each other.
        shuffle: Joins given the same name reuse a single shuffle of their common input.
    """
    _require_same_types(left, right, keys)
    aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    equals = "<=>" if null_safe else "="
    seed = literal(shuffle or str(next(_JOIN_COUNTER)))
    conditions = [
        f"hash({quote_all(aliases)}, {seed}) = hash({quote_all(aliases.values())}, {seed})"
    ]
    conditions += [f"{quote(key)} {equals} {alias}" for key, alias in aliases.items()]
    joined = left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*aliases.values())


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``TypeError`` unless each join key exists on both sides with the same type.

    Equal values of different types hash differently and would silently fail to match.
    """
    left_types, right_types = (
        {name.lower(): sql_type for name, sql_type in side.dtypes}
        for side in (left, right)
    )
    for key in keys:
        left_type = left_types.get(key.lower())
        right_type = right_types.get(key.lower())
        if left_type is None or left_type != right_type:
            raise TypeError(
                f"key {key!r} is {left_type} on the left, {right_type} on the right"
            )
