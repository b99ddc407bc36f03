"""Load an export into a table by overwrite, append or upsert, normalizing it first."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from vigilake.functions.names import clean_name
from vigilake.operators.keyed import dedupe_by_key
from vigilake.operators.normalize import normalize_export
from vigilake.storage.table import CommitMarker, Table


def overwrite_table(
    df: DataFrame, table: Table, overwrite_schema: bool = False
) -> None:
    """Overwrite the table's rows, replacing its schema only if ``overwrite_schema`` is set."""
    table.overwrite(normalize_export(df), overwrite_schema)


def append_table(df: DataFrame, table: Table, merge_schema: bool = True) -> None:
    """Append rows, creating the table if needed and allowing schema evolution by default."""
    table.append(normalize_export(df), merge_schema)


def save_or_merge(
    df: DataFrame,
    table: Table,
    keys: Sequence[str] | None = None,
    sequence_by: Sequence[str] = (),
    dedupe_first_load: bool = False,
    null_safe: bool = False,
    merge_schema: bool = False,
    mark: CommitMarker | None = None,
) -> str:
    """Insert or upsert rows depending on the table's state, and return the action taken.

    * ``create``: the table did not exist. All rows are written, so a bad key cannot drop data.
    * ``append``: the table was empty. All rows are written and new columns are added.
    * ``merge``: rows are deduplicated by key and upserted, replacing all rows with matching keys.
    * ``skip``: the table had already reached the commit marker ``mark``.

    Args:
        keys: Raw or cleaned key column names. Defaults to the first column.
        sequence_by: Columns that order the incoming rows; deduplication keeps the last row per
            key. These columns are dropped before writing.
        dedupe_first_load: Also deduplicate by key on ``create`` and ``append``.
        null_safe: Use null-safe equality when matching keys.
        merge_schema: Allow a merge to add new columns and fill missing ones with null.
    """
    if table.version().has_reached(mark):
        return "skip"
    keys = [clean_name(key) for key in keys or df.columns[:1]]
    source_df = normalize_export(df)
    if not table.exists():
        action = "create"
    else:
        action = "append" if table.read().isEmpty() else "merge"

    if action == "merge" or dedupe_first_load:
        source_df = dedupe_by_key(source_df, keys, sequence_by)
    if sequence_by:
        source_df = source_df.drop(*sequence_by)
    if action == "merge":
        table.upsert(source_df, keys, null_safe, merge_schema, mark)
    else:
        table.append(source_df, mark=mark)
    return action
