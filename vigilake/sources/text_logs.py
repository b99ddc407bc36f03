"""Plain-text logs in the syslog line format ``<PRIORITY>1 TIME HOST PROCESS PID - - MESSAGE``."""

from pyspark.sql import DataFrame, SparkSession

from vigilake.functions.sqltext import exprs, literal
from vigilake.functions.text import parse_unsigned_int
from vigilake.functions.times import parse_utc_timestamp
from vigilake.sources.cells import read_file_lines
from vigilake.sources.landing import list_landed_files
from vigilake.storage import files

# Syslog severity and facility names, indexed by code. Facilities 12 to 15 are unnamed.
SEVERITIES = ("emerg", "alert", "crit", "err", "warning", "notice", "info", "debug")
FACILITIES = (
    *(
        "kern",
        "user",
        "mail",
        "daemon",
        "auth",
        "syslog",
        "lpr",
        "news",
        "uucp",
        "cron",
    ),
    *("authpriv", "ftp", "", "", "", ""),
    *(f"local{number}" for number in range(8)),
)

# Priority is facility * 8 + severity, so the maximum is 191.
_SYSLOG_HEADER_PATTERN = r"\A<(?:0?\d?\d|1[0-8]\d|19[01])>1 (?:[^ ]++ ){4}- - "


def read_numbered_lines(
    spark: SparkSession, folder: str, predicate: str = "true"
) -> DataFrame:
    """Read non-empty lines from ``txt`` files matching ``predicate``, with a 1-based ``line_no``.

    Large files are read in blocks. Per-block line counts give each block its line offset, so no
    file has to be sorted or loaded by a single task.
    """
    lines_df = read_file_lines(spark, files.verbatim(folder), ["txt"], predicate)
    running_total = "sum(lines) OVER (PARTITION BY stored_name ORDER BY block_start)"
    offsets_df = (
        lines_df.groupBy("stored_name", "block_start")
        .agg(*exprs("count(*) AS lines", "max(row_no) AS last_row"))
        .selectExpr(
            "stored_name", "block_start", f"{running_total} - last_row AS shift"
        )
        .join(list_landed_files(spark, folder), "stored_name")
    )
    return (
        lines_df.where("line != ''")
        .join(offsets_df, ["stored_name", "block_start"])
        .selectExpr(
            "file_id",
            "file_name",
            "row_no + shift AS line_no",
            "make_valid_utf8(line) AS line",
        )
    )


def parse_syslog_lines(lines_df: DataFrame) -> DataFrame:
    """Replace the ``line`` column with its parsed syslog header fields and message.

    For a malformed line, the entire line becomes the message and ``parsed`` is false.
    """
    priority = "int(btrim(substring_index(parts[0], '>', 1), '<'))"
    return lines_df.selectExpr(
        "*",
        f"if(line RLIKE {literal(_SYSLOG_HEADER_PATTERN)}, split(line, ' ', 8), NULL) AS parts",
    ).selectExpr(
        "* EXCEPT (line, parts)",
        "parts IS NOT NULL AS parsed",
        f"int({priority} DIV {len(SEVERITIES)}) AS facility_code",
        f"{priority} % {len(SEVERITIES)} AS severity_code",
        f"{parse_utc_timestamp('parts[1]')} AS eventtime_utc",
        "nullif(parts[2], '-') AS computer",
        "nullif(parts[3], '-') AS processname",
        f"{parse_unsigned_int('parts[4]', 9, 'int')} AS processid",
        "coalesce(parts[7], line) AS syslogmessage",
    )
