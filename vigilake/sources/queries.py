"""Queries that inspect a dataset's tables and export files.

Queries that land files take a ``root`` directory for the landing folder and any output tables.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from vigilake.functions.names import file_extension
from vigilake.functions.sqltext import literal
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.profile import row_count
from vigilake.schemas import LOG_LINE
from vigilake.sources.connectors import read_connector_exports
from vigilake.sources.csv_schemas import describe_csv_columns
from vigilake.sources.dataset import DATASET_TABLES, load
from vigilake.sources.landed import get_file_status, parse_files, read_cells
from vigilake.sources.landing import land_files, list_landed_files
from vigilake.sources.text_logs import read_numbered_lines, parse_syslog_lines
from vigilake.storage.catalog import store_result
from vigilake.storage.scratch import resolve_output_root


def land_export_files(
    spark: SparkSession, data_dir: str, root: str | None, extension: str | None = None
) -> str:
    """Land the export files, optionally filtered by extension, and return the landing folder."""
    exports_df = load(spark, data_dir, "export_files")
    if extension:
        exports_df = exports_df.where(
            f"{file_extension('file_name')} = {literal(extension)}"
        )
    return land_files(exports_df, f"{resolve_output_root(spark, root)}/_landing/files")


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dataset table, which also verifies that every table is readable."""
    counts = (
        row_count(load(spark, data_dir, name)).selectExpr(
            f"{literal(name)} AS table_name", "*"
        )
        for name in DATASET_TABLES
    )
    return reduce(DataFrame.union, counts)


def landed_file_status(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Report the format, read status and row count of every landed file."""
    return get_file_status(spark, land_export_files(spark, data_dir, root))


def infer_csv_schemas(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Infer the cleaned name and type of each CSV column, and flag name collisions."""
    folder = land_export_files(spark, data_dir, root, "csv")
    return describe_csv_columns(spark, folder).drop("file_name")


def scan_connector_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read the Avro, Delta and ``.xls`` exports, reporting any that are unreadable."""
    exports_df = load(spark, data_dir, "connector_files")
    folder = land_files(
        exports_df, f"{resolve_output_root(spark, root)}/_landing/connector_files"
    )
    return read_connector_exports(spark, folder).drop("file_name")


def scan_text_logs(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Parse each line of the plain-text logs into its syslog header and message."""
    folder = land_export_files(spark, data_dir, root, "txt")
    return parse_syslog_lines(read_numbered_lines(spark, folder)).drop("file_name")


def scan_excel_exports(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Read ``.xlsx`` exports into typed rows; record corrupt files in ``unreadable_workbooks``."""
    root = resolve_output_root(spark, root)
    folder = land_export_files(spark, data_dir, root, "xlsx")
    workbooks_df = list_landed_files(spark, folder).where("extension = 'xlsx'")
    parsed = parse_files(workbooks_df, read_cells(spark, folder, ["xlsx"]))
    unreadable_df = parsed.files.where("status != 'ok'").select("file_id", "file_name")
    store_result(unreadable_df, root, "unreadable_workbooks")
    return skew_safe_join(parsed.rows, workbooks_df, ["stored_name"]).selectExpr(
        "file_id", "int(row_no) AS row_no", *LOG_LINE.names
    )
