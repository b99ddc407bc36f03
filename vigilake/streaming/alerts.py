"""Streaming security detections on the log stream."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs
from vigilake.functions.times import (
    DAY,
    MINUTE,
    interval_literal,
    time_bucket_start,
    time_bucket_index,
)
from vigilake.logs.activity import (
    HOSTILE_ACTIONS,
    explode_distinct_values,
    select_activity,
)
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.keyed import semi_join
from vigilake.operators.ordered import running_aggregate, as_of_join, time_bucket
from vigilake.records.decode import INDICATOR, records_of_type
from vigilake.storage.table import CommitMarker, Table
from vigilake.streaming.folding import aggregate_stream


def monitor_failed_logins(
    logs: DataFrame,
    root: str,
    seconds: float | None = None,
    slide_seconds: int = 5 * MINUTE,
    min_failures: int = 10,
) -> Table:
    """Maintain ``failed_login_windows``: sources that reach ``min_failures`` in a sliding window.

    Each window spans two slide intervals. Exact distinct counts of users and hosts require the raw
    failures, which are stored in a table rather than in one state entry per source. Each batch
    recomputes only the windows it affects.
    """
    history = Table(logs.sparkSession, root, "failed_logins")
    failures = select_activity(
        logs, ["login_failed"], ["eventtime_utc", "src"]
    ).selectExpr("src", "user_name", "computer", "eventtime_utc AS at")
    bucket = time_bucket_index("at", slide_seconds)
    explode_windows = f"explode(array({bucket} - 1, {bucket})) AS window_no"

    def recompute_windows(batch: DataFrame, mark: CommitMarker) -> DataFrame:
        new_rows, nearby_rows = _append_to_history(
            history, batch, mark, 2 * slide_seconds
        )
        affected_windows = new_rows.selectExpr("src", explode_windows).distinct()
        return (
            nearby_rows.selectExpr("*", explode_windows)
            .transform(
                skew_safe_join, affected_windows, ["src", "window_no"], "left_semi"
            )
            .groupBy(
                *exprs(
                    "src",
                    f"{time_bucket_start('window_no', slide_seconds)} AS window_start",
                )
            )
            .agg(
                *exprs(
                    "count(*) AS failures",
                    "count(DISTINCT user_name) AS users",
                    "count(DISTINCT computer) AS computers",
                )
            )
            .where(f"failures >= {min_failures}")
        )

    return aggregate_stream(
        failures,
        root,
        "failed_login_windows",
        _latest_counts,
        seconds,
        recompute_windows,
    )


def _latest_counts(windows: DataFrame) -> DataFrame:
    """Return the latest counts per window. Counts never decrease, so the maximum is the latest."""
    max_counts = (
        f"max({name}) AS {name}" for name in ("failures", "users", "computers")
    )
    return windows.groupBy("src", "window_start").agg(*exprs(*max_counts))


def monitor_attack_bursts(
    logs: DataFrame,
    root: str,
    seconds: float | None = None,
    quiet_seconds: int = 30 * MINUTE,
) -> Table:
    """Maintain ``attack_bursts``: hostile events sessionized by source and inactivity gap."""
    events = select_activity(
        logs, HOSTILE_ACTIONS, ["eventtime_utc", "src"]
    ).selectExpr(
        "src",
        "eventtime_utc AS started_at",
        "eventtime_utc AS ended_at",
        "bigint(activity = 'login_failed') AS failed_logins",
        "bigint(activity = 'conn_deny') AS denied_connections",
    )
    merge = partial(merge_bursts, quiet_seconds=quiet_seconds)
    return aggregate_stream(events, root, "attack_bursts", merge, seconds)


def merge_bursts(bursts: DataFrame, quiet_seconds: int) -> DataFrame:
    """Merge each source's bursts that overlap or are at most ``quiet_seconds`` apart.

    Bursts that start in the same time bucket of that length always merge. Pre-aggregating them
    limits the window function to one row per bucket, regardless of how many events a source has.
    """
    aggregations = exprs(
        "min(started_at) AS started_at",
        "max(ended_at) AS ended_at",
        "sum(failed_logins) AS failed_logins",
        "sum(denied_connections) AS denied_connections",
    )
    window = "PARTITION BY src ORDER BY slot"
    previous_end = f"max(ended_at) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        bursts.groupBy(
            *exprs("src", f"{time_bucket_index('started_at', quiet_seconds)} AS slot")
        )
        .agg(*aggregations)
        .selectExpr(
            "*",
            f"started_at - {previous_end} > {interval_literal(quiet_seconds)} AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) OVER ({window}) AS burst_no")
        .groupBy("src", "burst_no")
        .agg(*aggregations)
        .drop("burst_no")
    )


def track_login_sources(
    logs: DataFrame, root: str, seconds: float | None = None
) -> Table:
    """Maintain ``login_sources``: first and last login time and first host per user and source."""
    logins = select_activity(
        logs, ["login_ok"], ["eventtime_utc", "user_name", "src"]
    ).selectExpr(
        "user_name",
        "src",
        "eventtime_utc AS first_login",
        "eventtime_utc AS last_login",
        "computer AS first_computer",
    )
    return aggregate_stream(
        logins, root, "login_sources", _aggregate_first_last_logins, seconds
    )


def _aggregate_first_last_logins(logins: DataFrame) -> DataFrame:
    earliest_expr = (
        "min(struct(first_login, first_computer IS NULL, first_computer)) AS earliest"
    )
    return (
        logins.groupBy("user_name", "src")
        .agg(*exprs(earliest_expr, "max(last_login) AS last_login"))
        .selectExpr(
            "user_name",
            "src",
            "earliest.first_login",
            "last_login",
            "earliest.first_computer",
        )
    )


def with_prior_source_count(sources: DataFrame) -> DataFrame:
    """Add the number of sources the user had logged in from strictly before each first login.

    This is computed at read time because one late login could change it in all of a user's rows.
    """
    join_keys = ["user_name", "first_login"]
    new_counts = sources.groupBy(join_keys).agg(
        *exprs("count(*) AS new", "count(*) AS known")
    )
    bucket = time_bucket("first_login")
    running_counts = running_aggregate(
        new_counts, ["user_name"], ["first_login"], bucket, {"known": "sum"}
    )
    prior_counts = running_counts.selectExpr(
        *join_keys, "known - new AS earlier_sources"
    )
    return skew_safe_join(sources, prior_counts, join_keys)


def match_reported_addresses(
    logs: DataFrame,
    messages: DataFrame,
    root: str,
    seconds: float | None = None,
    lookback_seconds: int = DAY,
) -> Table:
    """Maintain ``address_alerts``: log lines whose address was reported in the lookback window.

    Either side may arrive first. Spark's stream-stream join would process an address in one task
    and pair all its lines with all its reports. Instead, both sides are stored in a table and an
    as-of join matches each line to only the earliest report in its window.
    """
    history = Table(logs.sparkSession, root, "address_history")
    lines = explode_distinct_values(logs, ["src", "dst"], "address").selectExpr(
        "address", "eventtime_utc AS at", "false AS is_report", "record_id", "computer"
    )
    reports = (
        records_of_type(
            messages, INDICATOR, ["Active", "TimeGenerated", "NetworkSourceIP"]
        )
        .where("Active AND NetworkSourceIP IS NOT NULL")
        .selectExpr(
            "trim(NetworkSourceIP) AS address",
            "TimeGenerated AS at",
            "true AS is_report",
        )
    )
    alert_keys = ["record_id", "eventtime_utc", "computer", "address"]

    def dedupe_alerts(matches: DataFrame) -> DataFrame:
        return matches.groupBy(alert_keys).agg(
            F.expr("min(first_report) AS first_report")
        )

    def match_batch(batch: DataFrame, mark: CommitMarker) -> DataFrame:
        new_rows, nearby_rows = _append_to_history(
            history, batch, mark, lookback_seconds
        )
        newly_reported = new_rows.where("is_report").select("address").distinct()
        affected_rows = skew_safe_join(
            nearby_rows, newly_reported, ["address"], "left_semi"
        )
        candidates = new_rows.union(affected_rows).where("NOT is_report")
        matches = as_of_join(
            candidates.selectExpr(
                "*", f"at - {interval_literal(lookback_seconds)} AS fresh_from"
            ),
            nearby_rows.where("is_report")
            .selectExpr("address", "at AS first_report")
            .distinct(),
            ["address"],
            "fresh_from",
            "first_report",
            forward=True,
        ).where("first_report <= at")
        return matches.withColumnRenamed("at", "eventtime_utc").selectExpr(
            *alert_keys, "first_report"
        )

    combined = lines.unionByName(reports, allowMissingColumns=True).where(
        "at IS NOT NULL"
    )
    return aggregate_stream(
        combined, root, "address_alerts", dedupe_alerts, seconds, match_batch
    )


def _append_to_history(
    history: Table, batch: DataFrame, mark: CommitMarker, period_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Append a batch; return the appended rows and all history in the same or adjacent periods.

    Rows are stored with a period index to enable file skipping, which does not work on a timestamp
    without a time zone.
    """
    period_expr = f"{time_bucket_index('at', period_seconds)} AS period"
    new_rows = history.append(batch.selectExpr("*", period_expr), mark=mark)
    nearby_periods = new_rows.selectExpr(
        "explode(array(period - 1, period, period + 1)) AS period"
    )
    return new_rows, semi_join(history.read(), nearby_periods, ["period"])
