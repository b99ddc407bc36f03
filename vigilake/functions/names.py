"""Helpers for column, file and table names."""

from collections.abc import Mapping

from vigilake.functions.sqltext import literal
from vigilake.functions.text import full_match

# Maps the header labels of local-time columns to their time zones. Asia/Muscat is UTC+4 all year.
LOCAL_TIME_LABELS = {"[Abu Dhabi, Muscat]": "+04:00"}
UTC_LABEL = "[UTC]"

# Characters removed from column names before storage.
DROPPED_CHARACTERS = "[]()\n\t"

UNKNOWN_TABLE = "unknown"


def clean_name(name: str, zones: Mapping[str, str] = LOCAL_TIME_LABELS) -> str:
    """Normalize an export column name for storage: ``Duration (ms)`` becomes ``Duration_ms``."""
    for label in zones:
        name = name.replace(label, UTC_LABEL)
    return name.translate(str.maketrans(" ", "_", DROPPED_CHARACTERS))


def clean_name_expr(name: str, zones: Mapping[str, str] = LOCAL_TIME_LABELS) -> str:
    """Build the SQL equivalent of :func:`clean_name`, for headers stored as column values."""
    for label in zones:
        name = f"replace({name}, {literal(label)}, {literal(UTC_LABEL)})"
    return f"translate({name}, {literal(' ' + DROPPED_CHARACTERS)}, '_')"


def file_extension(file_name: str) -> str:
    """Extract the lowercase extension after the last dot, or null if there is no dot."""
    return f"if(contains({file_name}, '.'), lower(substring_index({file_name}, '.', -1)), NULL)"


def table_name_for(record_type: str) -> str:
    """Return the target table name for a stream record type."""
    return f"coalesce(nullif(replace({record_type}, ' ', '_'), ''), {literal(UNKNOWN_TABLE)})"


def table_folder(table_name: str) -> str:
    """Return a directory name that is unique to the table name and safe on any file system."""
    is_safe = full_match(table_name, r"[A-Za-z][\w-]{0,99}")
    escaped = rf"regexp_replace(left({table_name}, 60), r'[^\w-]', '_') || '~' || md5({table_name})"
    return f"if({is_safe}, {table_name}, {escaped})"
