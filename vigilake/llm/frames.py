"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import quote
from vigilake.session import session_settings
from vigilake.storage.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Build a composite key of id and text hash to distinguish rows with null or duplicate ids."""
    return F.struct(document_id(), F.xxhash64(text_or_empty()).alias("digest"))


def add_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names.

    Expanding the struct with a generator stops the optimizer from recomputing it for each filter.
    """
    field_names = docs.select(struct_col).schema[0].dataType.names
    return docs.select(
        *_retained_columns(docs.columns, field_names), F.inline(F.array(struct_col))
    )


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its ``key`` to avoid name clashes in joins."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def unpack_rows(joined: DataFrame, struct_col: Column) -> DataFrame:
    """Expand ``row`` into columns and add a struct's fields as in :func:`add_struct_fields`."""
    field_names = joined.select(struct_col).schema[0].dataType.names
    retained_cols = _retained_columns(joined.schema["row"].dataType.names, field_names)
    return joined.select(
        *(f"row.{name}" for name in retained_cols), F.inline(F.array(struct_col))
    )


def materialize_to_scratch(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch space and eagerly clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def _retained_columns(columns: list[str], added_columns: list[str]) -> list[str]:
    return [quote(name) for name in columns if name.lower() not in added_columns]
