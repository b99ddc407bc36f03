"""Readers for a single export: a file, a glob or a folder of part files with the same schema."""

from collections.abc import Callable
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from vigilake.errors import MissingConnectorError, UnsupportedFormatError
from vigilake.functions.names import LOCAL_TIME_LABELS
from vigilake.functions.sqltext import literal, quote
from vigilake.functions.times import instant_to_utc, parse_utc_timestamp
from vigilake.operators.normalize import require_distinct_names
from vigilake.schemas import LOG_LINE, RESPONSE, TEXT
from vigilake.sources.cells import decode_file_cells, list_file_paths
from vigilake.sources.decoders import XML_ROW_TAG
from vigilake.sources.typed_cells import select_typed, get_timestamp_columns

Paths = str | list[str]

# Quotes are escaped by doubling, fields may span lines, and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches an empty line or a complete row, with balanced quotes and no embedded line breaks.
_CSV_CELL_PATTERN = r"""(?:(?:"[^"\r\n]*+")++|[^",\r\n]*+)"""
_CSV_ROW_PATTERN = (
    rf"\A(?![\x00-\x20]++\z){_CSV_CELL_PATTERN}(?:,{_CSV_CELL_PATTERN})*+\z"
)

# Formats that need a connector: the data source names to try, and the package that supplies one.
CONNECTORS = {
    "avro": (
        ("avro", "org.apache.spark.sql.avro.AvroFileFormat"),
        "org.apache.spark:spark-avro",
    ),
    "delta": (("delta",), "io.delta:delta-spark"),
    "xls": (("excel",), "a spark-excel package"),
}
_SOURCE_NOT_FOUND = ("DATA_SOURCE_NOT_FOUND", "Failed to find data source")


def read_csv_header(spark: SparkSession, path: Paths, **options) -> list[str]:
    """Return the raw header row. Spark's own header handling would rename duplicate columns."""
    first_row = spark.read.options(**{**CSV_OPTIONS, **options}).csv(path).first()
    return [name or "" for name in first_row or ()]


def scan_csv(
    spark: SparkSession,
    path: Paths,
    header: bool = True,
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read CSV, validating each header against ``schema`` or inferring types if it is omitted.

    A row with more or fewer fields than the header is an error. Large files are split across tasks
    unless they contain multiline fields, which can only be parsed from the start of the file.
    """
    # Without an explicit lineSep, Spark also normalizes line endings inside quoted fields.
    (first_line,) = spark.read.text(path, lineSep="\n").first() or [""]
    line_sep = "\r\n" if first_line.endswith("\r") else "\n"
    defaults = {
        **CSV_OPTIONS,
        "header": header,
        "lineSep": line_sep,
        "mode": "FAILFAST",
    }
    if not options and _should_split_csv(spark, path, line_sep):
        defaults["multiLine"] = False
    reader = spark.read.options(**{**defaults, **options})
    if schema is not None:
        return reader.csv(path, schema, enforceSchema=False)
    if header:
        require_distinct_names(read_csv_header(spark, path, **options))
    inferred = reader.csv(path, inferSchema=True).schema
    return _read_with_ntz_timestamps(
        partial(reader.csv, path, enforceSchema=False), inferred
    )


def scan_json(
    spark: SparkSession, path: Paths, schema: StructType | None = None, **options
) -> DataFrame:
    """Read JSON Lines with one object or array of objects per line, failing on malformed lines."""
    return spark.read.options(**{"mode": "FAILFAST", **options}).json(path, schema)


def scan_text(spark: SparkSession, path: Paths, **options) -> DataFrame:
    """Read lines of text into the ``value`` column."""
    return spark.read.load(path, "text", **options)


def scan_parquet(spark: SparkSession, path: Paths, **options) -> DataFrame:
    """Read Parquet."""
    return spark.read.load(path, "parquet", **options)


def scan_orc(spark: SparkSession, path: Paths, **options) -> DataFrame:
    """Read ORC, returning its timezone-naive timestamps as ``TIMESTAMP_NTZ``."""
    df = spark.read.load(path, "orc", **options)
    # Spark interprets ORC timestamps in the JVM's default time zone.
    tz = literal(spark._jvm.java.util.TimeZone.getDefault().getID())
    ts_cols = [name for name, sql_type in df.dtypes if sql_type == "timestamp"]
    return df.withColumns(
        {
            c: F.expr(f"convert_timezone('Z', {tz}, {instant_to_utc(quote(c))})")
            for c in ts_cols
        }
    )


def scan_xml(
    spark: SparkSession,
    path: Paths,
    row_tag: str = XML_ROW_TAG,
    schema: StructType | None = None,
    **options,
) -> DataFrame:
    """Read one row per ``row_tag`` element, preserving whitespace in child elements."""
    options = {
        "rowTag": row_tag,
        "ignoreSurroundingSpaces": False,
        "mode": "FAILFAST",
        **options,
    }
    read = partial(spark.read.options(**options).xml, path)
    return (
        read(schema=schema)
        if schema
        else _read_with_ntz_timestamps(read, read().schema)
    )


def scan_excel(
    spark: SparkSession, path: Paths, schema: StructType = LOG_LINE
) -> DataFrame:
    """Read the first sheet of each ``.xlsx`` workbook in parallel, failing on corrupt workbooks.

    Sheets have no column types, so columns are matched to ``schema`` by cleaned name.
    Timestamps are returned in UTC.
    """
    df = decode_file_cells(
        list_file_paths(spark, path, ["xlsx"]), get_timestamp_columns(schema)
    )
    error_expr = "raise_error('unreadable workbook: ' || stored_name)"
    rows_df = df.where(f"if(kind = 'unreadable', {error_expr}, kind = 'row')")
    return select_typed(rows_df, schema, [])


def scan_connector(
    spark: SparkSession, path: Paths, file_format: str, **options
) -> DataFrame:
    """Read Avro, Delta or ``.xls`` data through whichever connector is installed."""
    sources, package = CONNECTORS[file_format]
    if file_format == "xls":
        options = {"header": True, **options}
    for source in sources:
        try:
            return spark.read.load(path, source, **options)
        except (PySparkException, Py4JJavaError) as error:
            if not any(message in str(error) for message in _SOURCE_NOT_FOUND):
                raise
    raise MissingConnectorError(
        f"reading {file_format} needs {package} in spark.jars.packages"
    )


def scan_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read fetched responses from a Parquet table or from raw files with one response each.

    For raw files, the modification time is used as ``fetched_at``.
    """
    if path.rstrip("/").endswith(".parquet"):
        return scan_parquet(spark, path, schema=RESPONSE)
    return spark.read.load(path, "binaryFile").selectExpr(
        "xxhash64(path, modificationTime) AS response_id",
        f"{instant_to_utc('modificationTime')} AS fetched_at",
        "string(content) AS body",
    )


READERS: dict[str, Callable[..., DataFrame]] = {
    "csv": scan_csv,
    "json": scan_json,
    "jsonl": scan_json,
    "txt": scan_text,
    "parquet": scan_parquet,
    "orc": scan_orc,
    "xml": scan_xml,
    "xlsx": scan_excel,
    **{name: partial(scan_connector, file_format=name) for name in CONNECTORS},
}


def detect_format(path: str) -> str:
    """Return the path's lowercase extension, raising an error if it is unsupported."""
    _, dot, extension = path.rstrip("/").rpartition("/")[2].lower().rpartition(".")
    if not dot or extension not in READERS:
        raise UnsupportedFormatError(
            f"{path} has none of the extensions {sorted(READERS)}"
        )
    return extension


def scan_by_extension(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a path using the reader for its extension (case-insensitive)."""
    return READERS[detect_format(path)](spark, path, **options)


def scan_without_inference(spark: SparkSession, path: str, **options) -> DataFrame:
    """Like :func:`scan_by_extension`, but read values in text formats as strings.

    Type inference would require an extra pass and would turn a host named ``007`` into 7.
    """
    extension = detect_format(path)
    schema = options.get("schema")
    if extension == "csv":
        names = schema.names if schema else read_csv_header(spark, path, **options)
        require_distinct_names(names)
        options["schema"] = StructType([StructField(name, TEXT) for name in names])
    elif extension == "xml":
        options["inferSchema"] = False
    elif extension in ("json", "jsonl"):
        options["primitivesAsString"] = True
    return READERS[extension](spark, path, **options)


def _should_split_csv(spark: SparkSession, path: Paths, line_sep: str) -> bool:
    """Return whether splitting on line boundaries increases parallelism without breaking rows."""
    df = spark.read.text(path, lineSep=line_sep)
    whole_df = spark.read.text(path, wholetext=True)
    adds_partitions = df.rdd.getNumPartitions() > whole_df.rdd.getNumPartitions()
    return (
        adds_partitions and df.where(~F.col("value").rlike(_CSV_ROW_PATTERN)).isEmpty()
    )


def _read_with_ntz_timestamps(
    read: Callable[..., DataFrame], inferred: StructType
) -> DataFrame:
    """Read inferred timestamps as strings so Spark does not apply the session time zone.

    Local-time columns remain strings for the caller to convert. The rest are parsed as UTC.
    """
    ts_cols = [
        c.name for c in inferred if c.dataType.typeName().startswith("timestamp")
    ]
    schema = StructType(
        [StructField(c.name, TEXT) if c.name in ts_cols else c for c in inferred]
    )
    utc_cols = [
        name
        for name in ts_cols
        if not any(label in name for label in LOCAL_TIME_LABELS)
    ]
    return read(schema=schema).withColumns(
        {c: F.expr(parse_utc_timestamp(quote(c))) for c in utc_cols}
    )
