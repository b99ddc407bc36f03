"""Message stream health reports: record types, schema drift and sequence gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.names import table_name_for
from vigilake.functions.sqltext import exprs, literals
from vigilake.functions.text import parse_unsigned_int
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.ordered import with_lag_and_lead
from vigilake.records.decode import decode_payload, decode_records
from vigilake.schemas import RECORD_SCHEMA, TEXT_MAP
from vigilake.storage.scratch import materialize

# Consecutive sequence numbers per bucket of a broker partition. One task sorts each bucket.
NUMBERS_PER_BUCKET = 1_000_000


def distinct_types(records: DataFrame) -> DataFrame:
    """Return the distinct record types and their target table names."""
    types = records.select("Type").distinct()
    return types.selectExpr(
        "Type AS record_type", f"{table_name_for('Type')} AS table_name"
    )


def type_catalog(messages: DataFrame) -> DataFrame:
    """Summarise each record type's target table, volume and time range, flagging shared tables."""
    table_name = table_name_for("Type")
    return (
        decode_records(messages, ["Type", "TenantId", "TimeGenerated"])
        .groupBy("Type")
        .agg(
            *exprs(
                "count(*) AS records",
                "count(DISTINCT TenantId) AS tenants",
                "min(TimeGenerated) AS first_generated",
                "max(TimeGenerated) AS last_generated",
            )
        )
        .selectExpr(
            "Type AS record_type",
            f"{table_name} AS table_name",
            f"count(*) OVER (PARTITION BY {table_name}) > 1 AS shares_table",
            "* EXCEPT (Type)",
        )
    )


def undeclared_fields(messages: DataFrame) -> DataFrame:
    """Find fields missing from the record schema, with the share of records affected per type."""
    # Also count each record under a null field name to get per-type totals in the same pass.
    extra_fields = f"array_except(coalesce(map_keys(record), array()), array({literals(RECORD_SCHEMA.names)}))"
    counts = materialize(
        decode_payload(messages, TEXT_MAP)
        .selectExpr("enqueued_time", "explode(records) AS record")
        .selectExpr(
            "enqueued_time",
            "record['Type'] AS record_type",
            f"explode(array_append({extra_fields}, string(NULL))) AS field_name",
        )
        .groupBy("record_type", "field_name")
        .agg(
            *exprs(
                "count(*) AS records",
                "min(enqueued_time) AS first_enqueued",
                "max(enqueued_time) AS last_enqueued",
            )
        )
    )
    type_totals = counts.where("field_name IS NULL").selectExpr(
        "record_type", "records AS total"
    )
    field_counts = counts.where("field_name IS NOT NULL")
    return skew_safe_join(
        field_counts, type_totals, ["record_type"], null_safe=True
    ).selectExpr(
        "record_type",
        "field_name",
        "records",
        "records / total AS share_of_type",
        "first_enqueued",
        "last_enqueued",
    )


def sequence_gaps(
    messages: DataFrame, numbers_per_bucket: int = NUMBERS_PER_BUCKET
) -> DataFrame:
    """Find ranges of missing sequence numbers, with the enqueue times before and after each gap."""
    received = (
        messages.selectExpr(
            "*", f"{parse_unsigned_int('sequence_number', 18)} AS number"
        )
        .where("number IS NOT NULL")
        .groupBy("partition_id", "number")
        .agg(F.expr("min(enqueued_time) AS enqueued"))
    )
    bucket = f"number DIV {numbers_per_bucket}"
    return (
        with_lag_and_lead(
            received, ["partition_id"], ["number"], bucket, "struct(number, enqueued)"
        )
        .where("number - previous.number > 1")
        .selectExpr(
            "partition_id",
            "previous.number + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - previous.number - 1 AS missing_messages",
            "previous.enqueued AS enqueued_before",
            "enqueued AS enqueued_after",
        )
    )
