"""Append plain-text logs from a landing folder to the log table, processing each file once.

Alongside the table ``<name>``, a load maintains ``<name>_text_files``, a ledger of processed files
and their reject reasons, and the quarantine table ``<name>_junk_lines``. Both are written before
the main table and rolled back if that write fails, so an interrupted load is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession

from vigilake.functions.sqltext import exprs, literals
from vigilake.logs.exports import LOG_TABLE
from vigilake.logs.landed_files import find_unprocessed_files
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.keyed import conform_to_schema
from vigilake.operators.ordered import running_aggregate
from vigilake.schemas import LOG_LINE
from vigilake.sources.cells import read_file_lines
from vigilake.sources.text_logs import (
    FACILITIES,
    SEVERITIES,
    read_numbered_lines,
    parse_syslog_lines,
)
from vigilake.storage import files
from vigilake.storage.scratch import materialize, scratch_scope
from vigilake.storage.table import Table

_LINE = ["file_name", "line_no"]


@scratch_scope()
def append_text_logs(
    spark: SparkSession, folder: str, root: str, name: str = LOG_TABLE
) -> Table:
    """Append a row for each syslog line in the folder's new ``txt`` files.

    A file's landing time is used as the collection time. Tab-indented lines directly after a syslog
    line continue its message. Other lines are quarantined, and a file that is not valid UTF-8 is
    rejected entirely.
    """
    table = Table(spark, root, name)
    ledger, quarantine = (
        Table(spark, root, f"{name}_{s}") for s in ("text_files", "junk_lines")
    )
    mark = table.next_mark("text logs")
    ledger.roll_back(mark)
    quarantine.roll_back(mark)
    listing, scan_filter = find_unprocessed_files(
        spark, folder, ledger, "extension = 'txt'"
    )
    if listing is None:
        return table

    invalid_utf8 = (
        read_file_lines(spark, files.verbatim(folder), ["txt"], scan_filter)
        .where("NOT is_valid_utf8(line)")
        .selectExpr("stored_name", "'not_utf8' AS reject_reason")
    )
    logged = ledger.append(
        listing.join(invalid_utf8.distinct(), "stored_name", "left"), mark=mark
    )
    accepted = logged.where("reject_reason IS NULL").select(
        "file_name", "folder", "landed_at"
    )
    lines = skew_safe_join(
        read_numbered_lines(spark, folder, scan_filter), accepted, ["file_name"]
    )
    entries, malformed = _merge_continuation_lines(
        materialize(parse_syslog_lines(lines))
    )

    quarantine.append(malformed, mark=mark)
    rows = entries.selectExpr(
        "*",
        "landed_at AS timegenerated_utc",
        f"nullif(array({literals(FACILITIES)})[facility_code], '') AS facility",
        f"array({literals(SEVERITIES)})[severity_code] AS severity_level",
    )
    table.append(conform_to_schema(rows, LOG_LINE, fill_missing=True), mark=mark)
    return table


def _merge_continuation_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge continuation lines into their messages; return the entries and the unmatched lines."""
    parsed = lines.where("parsed")
    location_columns = ["folder", "file_id", *_LINE]
    unparsed = lines.where("NOT parsed").selectExpr(
        *location_columns, "syslogmessage AS line"
    )
    is_indented = r"startswith(line, '\t')"
    # Gaps and islands: line number minus running count is constant within a run of indented lines.
    indented = unparsed.where(is_indented).selectExpr("*", "1L AS so_far")
    continuations = (
        running_aggregate(
            indented, ["file_name"], ["line_no"], "line_no DIV 65536", {"so_far": "sum"}
        )
        .groupBy(*exprs("file_name", "line_no - so_far AS run_no"))
        .agg(
            *exprs(
                "min(line_no) - 1 AS line_no",
                f"array_sort(collect_list(struct({', '.join(unparsed.columns)}))) AS run",
            )
        )
    )
    entries = parsed.join(continuations, _LINE, "left").selectExpr(
        "* EXCEPT (syslogmessage)",
        r"nullif(concat_ws('\n', syslogmessage, run.line), '') AS syslogmessage",
    )
    orphans = continuations.join(parsed, _LINE, "left_anti").selectExpr("inline(run)")
    return entries, unparsed.where(f"NOT {is_indented}").union(orphans)
