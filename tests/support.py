"""Shared test helpers for building test data and comparing results."""

import math
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from vigilake.sources.dataset import DATASET_TABLES

BASE_TIME = datetime(2024, 3, 10)


def timestamp_at(seconds: float) -> datetime:
    return BASE_TIME + timedelta(seconds=seconds)


def create_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table with the dataset table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(DATASET_TABLES[table_name]))


def create_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), DATASET_TABLES[table_name]
    )


def write_dataset(output_dir: Path, **tables: list[dict]) -> str:
    """Write every dataset table as Parquet. Tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in DATASET_TABLES:
        parquet.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return parquet.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a SQL query against a dataset in DuckDB and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in DATASET_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def collect_tuples(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    row_lists = [
        collect_tuples(side) if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    ]
    actual_rows, expected_rows = (
        sorted(map(_split_exact_and_floats, rows)) for rows in row_lists
    )
    actual_counts, expected_counts = (
        Counter(exact for exact, _ in rows) for rows in (actual_rows, expected_rows)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected, such as {unexpected[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )
    for (exact, actual_floats), (_, expected_floats) in zip(actual_rows, expected_rows):
        is_close = (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
            for a, b in zip(actual_floats, expected_floats)
        )
        assert all(is_close), f"{exact}: {actual_floats} instead of {expected_floats}"


def _split_exact_and_floats(row) -> tuple[str, list[float]]:
    float_mask = [isinstance(value, float) and math.isfinite(value) for value in row]
    exact = [float if is_float else value for value, is_float in zip(row, float_mask)]
    return repr(exact), [value for value, is_float in zip(row, float_mask) if is_float]


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_duckdb(data_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including adaptive execution changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
