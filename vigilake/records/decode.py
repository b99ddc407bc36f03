"""Decode messages whose body is ``{"records": [...]}``. All functions also support streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType

from vigilake.functions.sqltext import literal
from vigilake.functions.times import parse_utc_timestamp
from vigilake.operators.documents import parse_documents
from vigilake.operators.keyed import dedupe_by_key
from vigilake.schemas import RECORD_SCHEMA, select_fields, struct

INDICATOR = "ThreatIntelligenceIndicator"
INCIDENT = "SecurityIncident"

MESSAGE_KEY = ["partition_id", "sequence_number"]
ARRIVAL_ORDER = ["enqueued_time", *MESSAGE_KEY, "record_position"]

# Fields that may contain an indicator's value; the first non-null one is used.
OBSERVABLE_FIELDS = ["NetworkSourceIP", "DomainName", "Url", "FileHashValue"]
OBSERVABLE = f"coalesce({', '.join(OBSERVABLE_FIELDS)})"


def decode_payload(messages: DataFrame, schema: DataType = RECORD_SCHEMA) -> DataFrame:
    """Add the parsed ``records`` array, and a ``reject_reason`` for messages without records.

    The reason is ``no_body``, ``malformed``, ``no_records`` or ``empty``. A field with a type
    mismatch becomes null and does not cause a rejection.
    """
    return parse_documents(
        messages, "body", struct(records=ArrayType(schema))
    ).selectExpr(
        *messages.columns,
        "document.records",
        """coalesce(syntax_fault, CASE WHEN document.records IS NULL THEN 'no_records'
                                       WHEN size(document.records) = 0 THEN 'empty' END)
           AS reject_reason""",
    )


def flatten_records(decoded: DataFrame) -> DataFrame:
    """Explode records into rows with the envelope, ``record_position`` and fields (time in UTC)."""
    field_names = decoded.schema["records"].dataType.elementType.names
    field_exprs = (
        f"{parse_utc_timestamp(f'record.{name}') if name == 'TimeGenerated' else f'record.{name}'} AS {name}"
        for name in field_names
    )
    return decoded.selectExpr(
        "*", "posexplode(records) AS (record_position, record)"
    ).selectExpr("* EXCEPT (records, record, reject_reason)", *field_exprs)


def decode_records(
    messages: DataFrame, fields: Sequence[str] = tuple(RECORD_SCHEMA.names)
) -> DataFrame:
    """Decode messages into one row per record, parsing only the given fields."""
    return flatten_records(
        decode_payload(messages, select_fields(RECORD_SCHEMA, fields))
    )


def filter_by_type(records: DataFrame, record_type: str) -> DataFrame:
    """Return the records whose ``Type`` exactly matches ``record_type``."""
    return records.where(f"Type = {literal(record_type)}")


def records_of_type(
    messages: DataFrame, record_type: str, fields: Sequence[str]
) -> DataFrame:
    """Decode the given fields for records of one type."""
    return filter_by_type(decode_records(messages, ["Type", *fields]), record_type)


def dedupe_redeliveries(records: DataFrame) -> DataFrame:
    """Deduplicate records from redelivered messages.

    This runs after decoding, when rows are much narrower than the raw message bodies.
    """
    return dedupe_by_key(records, [*MESSAGE_KEY, "record_position"], ["enqueued_time"])
