"""List and read the tables under a root folder by relative name."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from vigilake.errors import TableNotFoundError
from vigilake.functions.names import table_folder
from vigilake.functions.sqltext import literal
from vigilake.storage import files
from vigilake.storage.scratch import resolve_output_root
from vigilake.storage.table import Table

RECORD_TABLES = "records"

_TABLE_MARKERS = ("_versions", "_spark_metadata", "_SUCCESS")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a versioned table or plain Parquet data.

    Use ``records/<type>`` for a single record type, or ``records`` for all types.
    """
    prefix, _, record_type = name.partition("/")
    if prefix == RECORD_TABLES and record_type:
        return _read_record_table(spark, root, record_type)
    table = Table(spark, root, name)
    if table.exists():
        return table.read()
    for path in (f"{table.path}.parquet", table.path):
        if files.exists(spark, path) and _is_table_path(spark, path):
            return spark.read.parquet(files.verbatim(path))
    raise TableNotFoundError(f"there is no table {name!r} under {root}")


def read_record_tables(
    spark: SparkSession, root: str, names: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Return the existing record tables keyed by type, optionally filtered to ``names``."""
    records_table = Table(spark, root, RECORD_TABLES)
    if not records_table.exists():
        return {}
    records_df = records_table.read()

    def filter_by_type(*types: str) -> DataFrame:
        partition_values = ", ".join(table_folder(literal(name)) for name in types)
        return (
            records_df.where(f"table_folder IN ({partition_values})")
            if types
            else records_df
        )

    found = sorted(
        t for (t,) in filter_by_type(*names).select("table_name").distinct().collect()
    )
    return {
        name: filter_by_type(name).drop("table_folder", "table_name") for name in found
    }


def _read_record_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    if not (tables := read_record_tables(spark, root, [name])):
        raise TableNotFoundError(f"no records were routed to {name!r} under {root}")
    return tables[name]


def list_tables(spark: SparkSession, root: str) -> list[str]:
    """Recursively list the relative names of all tables under ``root``."""
    if not files.exists(spark, root):
        raise TableNotFoundError(f"there is no table root at {root}")
    names = []
    for name, is_folder in files.list_children(spark, root).items():
        path = f"{root}/{name}"
        if name.startswith(("_", ".")) or "=" in name:
            continue
        if _is_table_path(spark, path):
            names.append(name.removesuffix(".parquet"))
        elif is_folder:
            names += [f"{name}/{child}" for child in list_tables(spark, path)]
    return names


def store_result(
    df: DataFrame, root: str | None, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table with ``df`` and return a DataFrame that reads from it."""
    table = Table(df.sparkSession, resolve_output_root(df.sparkSession, root), name)
    table.overwrite(df, partition_by=partition_by)
    return table.read()


def _is_table_path(spark: SparkSession, path: str) -> bool:
    return path.endswith(".parquet") or any(
        files.exists(spark, f"{path}/{marker}") for marker in _TABLE_MARKERS
    )
