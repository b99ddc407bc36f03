"""Streaming jobs that maintain record counts and threat indicator tables."""

from pyspark.sql import DataFrame

from vigilake.functions.sqltext import exprs
from vigilake.functions.times import HOUR, interval_literal, floor_time
from vigilake.intel.indicators import summarize_indicators
from vigilake.operators.joins import skew_safe_join
from vigilake.records.decode import (
    ARRIVAL_ORDER,
    INDICATOR,
    MESSAGE_KEY,
    OBSERVABLE,
    OBSERVABLE_FIELDS,
    decode_records,
    records_of_type,
)
from vigilake.storage.scratch import materialize
from vigilake.storage.table import CommitMarker, Table
from vigilake.streaming.folding import aggregate_stream
from vigilake.streaming.running import checkpoint_folder, run_bounded


def count_types_hourly(
    messages: DataFrame, root: str, seconds: float | None = None, late_after: int = HOUR
) -> Table:
    """Maintain ``hourly_type_counts``. Late records count toward their event-time hour."""
    hour = floor_time("TimeGenerated", HOUR)
    counts = (
        decode_records(messages, ["Type", "TimeGenerated", "ConfidenceScore"])
        .where("TimeGenerated IS NOT NULL")
        .groupBy(*exprs(f"{hour} AS hour_start", "Type AS record_type"))
        .agg(
            *exprs(
                "count(*) AS records",
                f"count_if(enqueued_time - TimeGenerated > {interval_literal(late_after)}) AS late_records",
                "avg(ConfidenceScore) AS mean_confidence",
            )
        )
    )
    table = Table(messages.sparkSession, root, "hourly_type_counts")

    def write_batch(updates: DataFrame, mark: CommitMarker) -> None:
        if table.version().has_reached(mark):
            # The table skips a replayed batch, but Spark must compute it to commit the state store.
            updates.write.format("noop").mode("append").save()
        table.upsert(updates, ["hour_start", "record_type"], null_safe=True, mark=mark)

    run_bounded(counts, write_batch, checkpoint_folder(root, table.name), seconds)
    return table


def track_indicators(
    messages: DataFrame, root: str, seconds: float | None = None
) -> Table:
    """Maintain the latest report for each indicator in ``current_indicators``.

    Each row stores its report's stream position as ``arrival``, which breaks timestamp ties
    correctly regardless of processing order.
    """
    fields = [
        "ExternalIndicatorId",
        "TimeGenerated",
        "Active",
        "ConfidenceScore",
        "ThreatType",
    ]
    reports = (
        records_of_type(messages, INDICATOR, [*fields, *OBSERVABLE_FIELDS])
        .where("ExternalIndicatorId IS NOT NULL AND TimeGenerated IS NOT NULL")
        .selectExpr(
            "ExternalIndicatorId AS indicator_id",
            "TimeGenerated AS reported_at",
            f"struct({', '.join(ARRIVAL_ORDER)}) AS arrival",
            "Active AS active",
            "ConfidenceScore AS confidence",
            "ThreatType AS threat_type",
            f"{OBSERVABLE} AS observable",
            "TimeGenerated AS first_reported_at",
        )
    )
    return aggregate_stream(reports, root, "current_indicators", _newest, seconds)


def _newest(reports: DataFrame) -> DataFrame:
    state_expr = (
        "struct(reported_at, arrival, active, confidence, threat_type, observable)"
    )
    return (
        reports.groupBy("indicator_id")
        .agg(
            *exprs(
                f"max({state_expr}) AS newest",
                "min(first_reported_at) AS first_reported_at",
            )
        )
        .selectExpr("indicator_id", "newest.*", "first_reported_at")
    )


def enrich_indicators(
    messages: DataFrame,
    attributes: DataFrame,
    events: DataFrame,
    root: str,
    seconds: float | None = None,
) -> Table:
    """Enrich indicator records with threat intelligence and append to ``enriched_indicators``.

    The intelligence is aggregated once per run into a lookup table with one row per observable.
    """
    intel_lookup = materialize(
        summarize_indicators(attributes, events).withColumnRenamed(
            "indicator", "observable"
        )
    )
    reports = records_of_type(messages, INDICATOR, OBSERVABLE_FIELDS).selectExpr(
        *MESSAGE_KEY, "record_position", f"lower(trim({OBSERVABLE})) AS observable"
    )
    table = Table(messages.sparkSession, root, "enriched_indicators")

    def write_batch(batch: DataFrame, mark: CommitMarker) -> None:
        enriched = skew_safe_join(batch, intel_lookup, ["observable"], "left")
        table.append(
            enriched.fillna(0, ["known_attributes", "known_events"]), mark=mark
        )

    run_bounded(reports, write_batch, checkpoint_folder(root, table.name), seconds)
    return table
