"""Ingest mixed-format log files from a landing folder, processing each file once.

Alongside the table ``<name>``, a load maintains ``<name>_files``, a ledger of processed files and
their reject reasons, and the quarantine table ``<name>_malformed_rows``. Both are written before
the main table and rolled back if that write fails, so an interrupted load is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigilake.functions.sqltext import literal, literals, quote
from vigilake.functions.times import instant_to_utc, timestamp_literal
from vigilake.logs.exports import LOG_TABLE, dedupe_across_loads
from vigilake.operators.documents import compute_once
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.keyed import anti_join
from vigilake.operators.layout import limit_row_group_size, limit_scan_partition_size
from vigilake.schemas import LOG_LINE
from vigilake.sources.cells import FILE_ORDER_COLUMNS
from vigilake.sources.landed import ParsedFiles, parse_files, read_cells
from vigilake.sources.landing import list_landed_files
from vigilake.storage import files
from vigilake.storage.scratch import scratch_scope
from vigilake.storage.table import CommitMarker, Table

ARCHIVE_TABLE = "syslog_archive"

_FILE_IDENTITY = ["folder", "file_name", "bytes", "modified_at"]
_ROW_ORDER = ["landed_at", "file_id", "stored_name", *FILE_ORDER_COLUMNS]
_REJECT_REASON_SQL = """CASE WHEN extension = 'txt' THEN 'not_tabular'
                    WHEN status != 'ok' THEN status
                    WHEN clashes THEN 'clashing_names' END"""


@scratch_scope()
def upsert_landed_files(
    spark: SparkSession, folder: str, root: str, name: str = LOG_TABLE
) -> Table:
    """Upsert the folder's new files into the log table by ``record_id``, in arrival order.

    A file whose header lacks a log column is rejected, since it would null out that column in the
    rows it replaces. All files are applied in a single commit.
    """
    table = Table(spark, root, name)
    mark = table.next_mark("landed files")
    missing = f"array_except(array({literals(LOG_LINE.names)}), header)"
    rejection = f"coalesce({_REJECT_REASON_SQL}, if(size({missing}) > 0, 'missing_columns', NULL))"
    with limit_row_group_size(spark):
        accepted = _register_new_files(spark, folder, root, name, mark, rejection)
    if accepted:
        rows = skew_safe_join(accepted.rows, accepted.files, ["stored_name"])
        deduped = dedupe_across_loads(rows, "stored_name", _ROW_ORDER)
        # Limit partition size because deduplication sorts all the parsed rows that a task reads.
        with limit_scan_partition_size(spark):
            table.upsert(deduped.selectExpr(*LOG_LINE.names), ["record_id"], mark=mark)
    return table


@scratch_scope()
def archive_landed_files(
    spark: SparkSession, folder: str, root: str, name: str = ARCHIVE_TABLE
) -> Table:
    """Append all rows of the folder's new files to an archive table, creating it if needed.

    Rows with only the log columns are appended first, without the extra columns. The remaining
    rows are then appended with schema evolution, adding new columns as strings. Existing rows are
    not rewritten and return null for those columns.
    """
    table = Table(spark, root, name)
    mark = table.next_mark("landed files")
    partial_mark = CommitMarker("landed files without extra columns", mark.position)
    table.roll_back(partial_mark)
    accepted = _register_new_files(spark, folder, root, name, mark, _REJECT_REASON_SQL)
    if accepted:
        base_columns = ["file_id", "file_name", *LOG_LINE.names]
        extra_exprs = (
            f"by_name[{literal(column)}]"
            f" AS {quote(f'source_{column}' if column in base_columns else column)}"
            for column in _extra_columns(accepted)
        )
        rows = skew_safe_join(accepted.rows, accepted.files, ["stored_name"])
        table.append(
            rows.where("size(extras) = 0").selectExpr(*base_columns), mark=partial_mark
        )
        wide = compute_once(
            rows.where("size(extras) > 0"), "by_name", "map_from_entries(extras)"
        )
        table.append(wide.selectExpr(*base_columns, *extra_exprs), mark=mark)
    return table


def find_unprocessed_files(
    spark: SparkSession, folder: str, ledger: Table, wanted: str = "true"
) -> tuple[DataFrame | None, str]:
    """Return new or modified files matching ``wanted``, or None if all are already in the ledger.

    Also returns a ``_metadata`` predicate that lets a scan skip files older than these.
    """
    folder_path = F.lit(files.qualify_path(spark, folder))
    listing = (
        list_landed_files(spark, folder).where(wanted).withColumn("folder", folder_path)
    )
    if not ledger.exists():
        return listing, "true"
    listing = anti_join(listing, ledger.read(), _FILE_IDENTITY, null_safe=True)
    count, oldest = listing.selectExpr("count(*)", "min(modified_at)").first()
    modified_at = instant_to_utc("_metadata.file_modification_time")
    scan_filter = f"{modified_at} >= {timestamp_literal(oldest)}" if oldest else "false"
    return listing if count else None, scan_filter


def _register_new_files(
    spark: SparkSession,
    folder: str,
    root: str,
    name: str,
    mark: CommitMarker,
    rejection: str,
) -> ParsedFiles | None:
    """Parse new files, record them in the ledger, and quarantine malformed rows.

    Returns the parse result with only the accepted ``files``, or None if there are no new files.
    """
    ledger = Table(spark, root, f"{name}_files")
    quarantine = Table(spark, root, f"{name}_malformed_rows")
    ledger.roll_back(mark)
    quarantine.roll_back(mark)

    listing, scan_filter = find_unprocessed_files(spark, folder, ledger)
    if listing is None:
        return None

    parsed = parse_files(listing, read_cells(spark, folder, where=scan_filter))
    logged = ledger.append(
        parsed.files.selectExpr("*", f"{rejection} AS reject_reason"), mark=mark
    )
    accepted = logged.where("reject_reason IS NULL")
    malformed = skew_safe_join(parsed.malformed, accepted, ["stored_name"])
    quarantine.append(
        malformed.selectExpr("folder", "file_id", "file_name", "raw"), mark=mark
    )
    return parsed._replace(files=accepted)


def _extra_columns(accepted: ParsedFiles) -> list[str]:
    """Return the sorted column names that are not in the log schema.

    Collecting them to the driver is safe because they all have to fit in a table schema anyway.
    """
    row_extras = accepted.rows.selectExpr(
        "stored_name", "explode(extras.name) AS name"
    ).distinct()
    names = (
        row_extras.join(accepted.files, "stored_name", "left_semi")
        .select("name")
        .union(accepted.files.selectExpr("explode(header)"))
        .where(f"name NOT IN ('', {literals(LOG_LINE.names)})")
        .distinct()
        .collect()
    )
    return sorted(row.name for row in names)
