"""Flatten incident records and report on analyst workload."""

from pyspark.sql import DataFrame

from vigilake.functions.sqltext import exprs
from vigilake.functions.times import week_start
from vigilake.records.decode import (
    INCIDENT,
    MESSAGE_KEY,
    records_of_type,
    dedupe_redeliveries,
)

_FIELDS = ["TimeGenerated", "TenantId", "Owner", "AdditionalData"]
_COUNTERS = ("alerts", "bookmarks", "comments")


def flatten_incidents(messages: DataFrame) -> DataFrame:
    """Return one flattened row per incident record, with its owner and alert details."""
    return records_of_type(messages, INCIDENT, _FIELDS).selectExpr(
        *MESSAGE_KEY,
        "record_position",
        "TimeGenerated AS time_generated",
        "TenantId AS tenant_id",
        "Owner.objectId AS owner_object_id",
        "Owner.email AS owner_email",
        "Owner.assignedTo AS owner_assigned_to",
        "Owner.userPrincipalName AS owner_principal_name",
        *(f"AdditionalData.{name}Count AS {name}_count" for name in _COUNTERS),
        "AdditionalData.alertProductNames AS products",
        "AdditionalData.tactics",
        "AdditionalData.techniques",
    )


def weekly_workload(messages: DataFrame) -> DataFrame:
    """Count incidents, alerts, bookmarks and comments per tenant, analyst and week.

    Also returns the top tactic. Each record is counted once per tactic and once under a null
    tactic. The null rows provide the totals, so both results come from a single pass.
    """
    incidents = records_of_type(messages, INCIDENT, _FIELDS).where(
        "TimeGenerated IS NOT NULL"
    )
    tactics = (
        "array_union(coalesce(AdditionalData.tactics, array()), array(string(NULL)))"
    )
    group_keys = ["tenant_id", "owner_email", "week_start"]
    measures = ["records", *_COUNTERS]
    return (
        dedupe_redeliveries(incidents)
        .selectExpr(
            "TenantId AS tenant_id",
            "lower(Owner.email) AS owner_email",
            f"{week_start('date(TimeGenerated)')} AS week_start",
            f"explode({tactics}) AS tactic",
            "1 AS records",
            *(
                f"coalesce(AdditionalData.{name}Count, 0) AS {name}"
                for name in _COUNTERS
            ),
        )
        .groupBy(*group_keys, "tactic")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in measures)))
        .groupBy(*group_keys)
        .agg(
            *exprs(
                *(
                    f"sum({name}) FILTER (WHERE tactic IS NULL) AS {name}"
                    for name in measures
                ),
                "min(if(tactic IS NULL, NULL, struct(-records, tactic))).tactic AS top_tactic",
            )
        )
    )
