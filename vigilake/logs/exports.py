"""Load large, overlapping log exports sequentially into the keyed log table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from vigilake.errors import UnsupportedFormatError
from vigilake.functions.names import clean_name
from vigilake.functions.sqltext import quote
from vigilake.operators.keyed import conform_to_schema, dedupe_by_key, semi_join
from vigilake.operators.layout import rebalance
from vigilake.operators.normalize import normalize_export
from vigilake.schemas import EXPORT_HEADER, EXPORT_LINE, LOG_LINE
from vigilake.sources.readers import CSV_OPTIONS, detect_format, scan_without_inference
from vigilake.sources.typed_cells import cast_to_schema
from vigilake.storage import files
from vigilake.storage.loads import save_or_merge
from vigilake.storage.table import CommitMarker, Table

LOG_TABLE = "syslog"
LOAD_ORDER = ["export_no", "line_id"]

EXPORT_SCHEMA = StructType(
    [
        StructField(title, EXPORT_LINE[name].dataType)
        for name, title in EXPORT_HEADER.items()
    ]
)

_REPORT_SCHEMA = """export_no int, load_action string, lines bigint, dropped bigint,
                    inserted bigint, updated bigint, rows_after bigint"""


def with_export_header(lines: DataFrame) -> DataFrame:
    """Rename columns to the raw export header, keeping ``line_id`` and ``export_no`` as is."""
    return lines.withColumnsRenamed(EXPORT_HEADER)


def as_log_lines(lines: DataFrame) -> DataFrame:
    """Normalize export lines to the log table's column names and UTC timestamps."""
    normalized = normalize_export(with_export_header(lines))
    return normalized.toDF(*(name.lower() for name in normalized.columns))


def dedupe_across_loads(
    df: DataFrame, load_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate several loads in a single pass, as if they had been merged sequentially.

    Keeps the latest row per ``record_id``. Null ids never match in a merge, so the latest row with
    a null id is kept for each value of ``load_column``.
    """
    scoped = df.selectExpr(
        "*", f"if(record_id IS NULL, {quote(load_column)}, NULL) AS _scope"
    )
    return dedupe_by_key(scoped, ["record_id", "_scope"], order_by).drop("_scope")


def write_csv_exports(lines: DataFrame, folder: str) -> list[str]:
    """Write each export as CSV with its raw header, and return the paths in load order.

    Each export is a folder of numbered part files, so large exports are written in parallel while
    preserving line order. Exports completed by an earlier call are not rewritten.
    """
    spark = lines.sparkSession
    writer = (
        with_export_header(lines)
        .selectExpr("*", "export_no || '.csv' AS export")
        .repartitionByRange("export", "line_id")
        .sortWithinPartitions("export", "line_id")
        .drop(*LOAD_ORDER)
        .write.partitionBy("export")
        .options(**CSV_OPTIONS, header=True)
    )
    output_dir = files.write_once(spark, folder, writer.csv)
    names = [
        name
        for name in files.list_children(spark, output_dir)
        if name.startswith("export=")
    ]
    names.sort(key=lambda name: int(name.removeprefix("export=").removesuffix(".csv")))
    return [f"{output_dir}/{name}" for name in names]


def read_log_export(spark: SparkSession, path: str, **read_options) -> DataFrame:
    """Read an export of any format into the log schema, filling missing columns with null."""
    export = normalize_export(scan_without_inference(spark, path, **read_options))
    return conform_to_schema(
        cast_to_schema(export, LOG_LINE), LOG_LINE, fill_missing=True
    )


def ingest_syslog(
    spark: SparkSession,
    path: str,
    root: str,
    keys: Sequence[str] | None = None,
    table_name: str = LOG_TABLE,
    partitions: int | None = None,
    **read_options,
) -> str:
    """Load one export into the keyed log table, and return the action taken.

    The format is detected from the file extension. Column names are cleaned, local times are
    converted to UTC, and empty strings become null. ``keys`` defaults to the first column, and the
    last line per key is kept. An export that has not changed since it was loaded is skipped, and a
    failed load leaves the table unchanged. Use ``partitions`` to repartition a non-splittable
    export. A malformed row fails the load. Plain text is rejected because it has no key.
    """
    if detect_format(path) == "txt":
        raise UnsupportedFormatError(
            f"{path} is not tabular; append its folder as text logs"
        )
    table = Table(spark, root, table_name)
    mark = CommitMarker(
        files.qualify_path(spark, path), files.last_modified(spark, path)
    )
    if table.version().has_reached(mark):
        return "skip"
    export = scan_without_inference(spark, path, **read_options)
    lines = cast_to_schema(normalize_export(_with_file_order(export)), LOG_LINE)
    if partitions:
        lines = rebalance(lines, partitions)
    keys = keys or [_first_column(export)]
    return save_or_merge(lines, table, keys, ["_part", "_line"], mark=mark)


def _first_column(export: DataFrame) -> str:
    """Return the name of the export's first column, which is the default merge key.

    Spark sorts columns inferred from JSON and XML, so if the columns are sorted, the record id is
    assumed to have come first.
    """
    id_cols = [
        name for name in export.columns if clean_name(name).lower() == "record_id"
    ]
    return (
        id_cols[0]
        if id_cols and export.columns == sorted(export.columns)
        else export.columns[0]
    )


def _with_file_order(export: DataFrame) -> DataFrame:
    """Add part and line sort keys. Shorter file names sort first, so part 10 follows part 9."""
    file_name = "substring_index(input_file_name(), '/', -1)"
    return export.selectExpr(
        "*",
        f"struct(length({file_name}), {file_name}, input_file_block_start()) AS _part",
        "monotonically_increasing_id() AS _line",
    )


def load_and_report(
    exports: Mapping[int, DataFrame], table: Table, key: str
) -> DataFrame:
    """Load numbered exports in ascending order, and return row counts for each load.

    Rows within an export are ordered by ``line_id``. Counts come from the table versions before
    and after the load, so task retries cannot distort them. Only stored keys within the export's
    key range are read.
    """
    report = []
    for export_no, lines in sorted(exports.items()):
        existing_keys = (table.read() if table.exists() else lines.limit(0)).select(
            quote(key)
        )
        action = save_or_merge(lines, table, [key], ["line_id"])

        incoming_keys = conform_to_schema(lines, existing_keys.schema)
        key_counts = incoming_keys.toDF("key").groupBy("key").count()
        n_lines, n_keys = key_counts.selectExpr(
            "zeroifnull(sum(count))", "count(*)"
        ).first()
        n_written = n_keys if action == "merge" else n_lines
        n_updated = semi_join(existing_keys, incoming_keys, [key]).distinct().count()
        change_counts = n_lines - n_written, n_written - n_updated, n_updated
        report.append(
            (export_no, action, n_lines, *change_counts, table.read().count())
        )
    return table.spark.createDataFrame(report, _REPORT_SCHEMA)
