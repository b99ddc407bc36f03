"""Deduplication, upsert and comparison of rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vigilake.errors import SchemaMismatchError
from vigilake.functions.sqltext import exprs, literal, quote, quote_all
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.membership import (
    BITS_PER_VALUE,
    build_bloom_filter,
    bloom_filter_word_count,
    split_by_bloom_filter,
)
from vigilake.storage.scratch import materialize

# Key types that support Parquet predicate pushdown. timestamp_ntz is not among them.
_PUSHDOWN_TYPES = ("int", "bigint", "string", "date")
# The largest Bloom filter to broadcast, and the bits per key below which false positives dominate.
_MAX_FILTER_BITS = 1 << 26
_MIN_BITS_PER_KEY = 3


def dedupe_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values for each key.

    Null keys form one group, and nulls sort lowest. Without ``order_by``, all non-map columns are
    used so that task retries are deterministic. Each task keeps only one row per key before the
    shuffle, which mitigates key skew.
    """
    order_by = order_by or [
        name for name, sql_type in df.dtypes if "map<" not in sql_type
    ]
    order = ", ".join(f"{quote(column)} DESC" for column in order_by)
    rank = f"row_number() OVER (PARTITION BY {quote_all(keys)} ORDER BY {order})"
    return df.selectExpr("*", f"{rank} AS _rank").where("_rank = 1").drop("_rank")


def merge_schemas(schema: StructType, incoming: StructType) -> StructType:
    """Append new fields from ``incoming`` to ``schema``, matching names case-insensitively."""
    existing_names = {name.lower() for name in schema.names}
    return StructType(
        [*schema, *(f for f in incoming if f.name.lower() not in existing_names)]
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, fill_missing: bool = False
) -> DataFrame:
    """Align ``df`` to the column names, order and types of ``schema``, dropping extra columns."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    present = {name.lower(): name for name in df.columns}
    missing = [name for name in schema.names if name.lower() not in present]
    if missing and not fill_missing:
        raise SchemaMismatchError(f"the incoming rows lack the columns {missing}")

    def get_col(name: str):
        return F.lit(None) if name in missing else F.col(quote(present[name.lower()]))

    return df.select(
        [get_col(f.name).cast(f.dataType).alias(f.name) for f in schema.toNullable()]
    )


def semi_join(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``target`` whose key is in ``source``.

    When keys increase over time, as log IDs do, all but the newest files are skipped.
    """
    source_keys = source.select(*map(quote, keys))
    candidates = filter_by_ranges(target, source_keys)
    return skew_safe_join(
        candidates, source_keys.distinct(), keys, "left_semi", null_safe
    )


def filter_by_ranges(target: DataFrame, values: DataFrame) -> DataFrame:
    """Filter ``target`` to the min/max range of each ``values`` column that supports pushdown.

    The ranges are computed eagerly, because a Parquet scan needs literals to skip row groups.
    """
    columns = [
        quote(name) for name, sql_type in values.dtypes if sql_type in _PUSHDOWN_TYPES
    ]
    if not columns:
        return target
    ranges = values.selectExpr(
        *(f"struct(min({c}), max({c}), any({c} IS NULL))" for c in columns)
    )
    for column, (low, high, has_null) in zip(map(F.col, columns), ranges.first()):
        in_range = column.between(low, high)
        target = target.where(in_range | column.isNull() if has_null else in_range)
    return target


def anti_join(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``target`` whose key is not in ``source``."""
    return skew_safe_join(
        target, source.select(*map(quote, keys)), keys, "left_anti", null_safe
    )


def semi_join_by_digest(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Like :func:`semi_join`, but only a ``_digest`` of each key is shuffled and compared.

    There are no false negatives, but hash collisions can cause rare false positives.
    """
    source_keys = source.select(*map(quote, keys))
    if not null_safe:
        source_keys = source_keys.where(
            " AND ".join(f"{quote(key)} IS NOT NULL" for key in keys)
        )
    candidates = _add_key_digest(filter_by_ranges(target, source_keys), keys)
    digests = _add_key_digest(source_keys, keys).select("_digest")
    return skew_safe_join(candidates, digests, ["_digest"], "left_semi")


def bloom_anti_join(
    target: DataFrame,
    source: DataFrame,
    matches: DataFrame,
    digest_count: int,
    keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Compute an exact :func:`anti_join` using the ``matches`` from :func:`semi_join_by_digest`.

    A Bloom filter sized for about ``digest_count`` values lets rows that cannot match bypass the
    join.
    """
    bits_per_key = min(BITS_PER_VALUE, _MAX_FILTER_BITS // max(digest_count, 1))
    if bits_per_key < _MIN_BITS_PER_KEY:
        return anti_join(target, source, keys, null_safe)
    words = bloom_filter_word_count(digest_count, bits_per_key)
    bloom = materialize(build_bloom_filter(matches, "_digest", words=words))
    candidates, unmatched = split_by_bloom_filter(
        _add_key_digest(target, keys), "_digest", bloom, words
    )
    pruned_source, _ = split_by_bloom_filter(
        _add_key_digest(source, keys), "_digest", bloom, words
    )
    return unmatched.union(anti_join(candidates, pruned_source, keys, null_safe)).drop(
        "_digest"
    )


def _add_key_digest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.selectExpr("*", f"xxhash64({quote_all(keys)}) AS _digest")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
    merge_schema: bool = False,
) -> DataFrame:
    """Replace all target rows matching a source key with the source row, and insert new keys.

    ``source`` should be deduplicated. A null key matches nothing unless ``null_safe``. Extra
    source columns are ignored and missing ones raise an error; ``merge_schema`` allows both.
    """
    schema = (
        merge_schemas(target.schema, source.schema) if merge_schema else target.schema
    )
    source = conform_to_schema(source, schema, merge_schema)
    return anti_join(
        conform_to_schema(target, schema, True), source, keys, null_safe
    ).union(source)


def change_feed(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report the change that upserting a deduplicated ``source`` would make for each of its keys.

    Returns the source's keys and extra columns with ``stored_rows``, ``change_type`` (``insert``,
    ``update`` or ``unchanged``) and ``changed_columns`` (columns that differ in any stored row).
    """
    value_cols = [column for column in target.columns if column not in keys]
    output_cols = list(
        map(quote, [*keys, *(c for c in source.columns if c not in target.columns)])
    )
    incoming = source.selectExpr(
        *map(quote, keys), f"struct({quote_all(value_cols)}) AS _incoming"
    )
    differences = (
        skew_safe_join(target, incoming, keys)
        .groupBy(*map(quote, keys))
        .agg(
            F.expr("count(*) AS _stored_rows"),
            *exprs(
                *(
                    f"any(NOT {c} <=> _incoming.{c}) AS {c}"
                    for c in map(quote, value_cols)
                )
            ),
        )
    )
    changed = ", ".join(
        f"if({quote(column)}, {literal(column)}, NULL)" for column in value_cols
    )
    return (
        source.selectExpr(*output_cols)
        .join(differences, list(keys), "left")
        .selectExpr(
            *output_cols,
            "_stored_rows",
            f"concat_ws(',', {changed}) AS changed_columns",
        )
        .selectExpr(
            *output_cols,
            "coalesce(_stored_rows, 0) AS stored_rows",
            """CASE WHEN _stored_rows IS NULL THEN 'insert'
                    WHEN changed_columns = '' THEN 'unchanged'
                    ELSE 'update' END AS change_type""",
            "changed_columns",
        )
    )


def dedupe_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the highest-sorting row per key, with counts of ``copies`` and distinct ``versions``.

    Duplicate keys are detected from the key columns alone, and only their rows are compared.
    """
    key_columns = list(map(quote, keys))
    value_columns = [column for column in df.columns if column not in keys]
    dup_keys = (
        df.groupBy(*key_columns).agg(F.expr("count(*) AS _rows")).where("_rows > 1")
    )
    unique_rows = skew_safe_join(
        df, dup_keys, keys, "left_anti", null_safe=True, shuffle="repeats"
    )
    deduplicated = (
        skew_safe_join(
            df, dup_keys, keys, "left_semi", null_safe=True, shuffle="repeats"
        )
        .groupBy(*exprs(*map(quote, df.columns)))
        .agg(F.expr("count(*) AS _rows"))
        .groupBy(*key_columns)
        .agg(
            *exprs(
                f"max(struct({quote_all(value_columns)})) AS _survivor",
                "sum(_rows) AS copies",
                "count(*) AS versions",
            )
        )
        .selectExpr(*key_columns, "_survivor.*", "copies", "versions")
    )
    return unique_rows.selectExpr("*", "1L AS copies", "1L AS versions").unionByName(
        deduplicated
    )
