"""Login and session detections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.addresses import is_ipv4
from vigilake.functions.sqltext import exprs
from vigilake.functions.times import (
    MINUTE,
    interval_literal,
    seconds_between,
    time_bucket_index,
)
from vigilake.intel.indicators import ACTIVE
from vigilake.logs.activity import select_activity
from vigilake.operators.graph import earliest_arrivals, page_rank
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.ordered import time_bucket, with_lag_and_lead
from vigilake.storage.scratch import materialize


def find_logins_after_failures(
    logs: DataFrame, window_seconds: int = 10 * MINUTE, min_failures: int = 5
) -> DataFrame:
    """Find successful logins shortly after repeated failures for the same source and host.

    Failures are tracked in a sliding-window count instead of being range-joined to successes, so
    the cost stays linear even for a high-volume source.
    """
    attempts = materialize(
        select_activity(
            logs, ["login_ok", "login_failed"], ["computer", "eventtime_utc", "src"]
        )
        .groupBy(*exprs("computer", "src", "user_name", "eventtime_utc AS at"))
        .agg(
            *exprs(
                "count_if(activity = 'login_failed') AS failures",
                "any(activity = 'login_ok') AS succeeded",
            )
        )
    )
    # A window spans at most two time buckets: that of the successful login and the previous one.
    bucket = time_bucket_index("at", window_seconds)
    join_keys = ["computer", "src", "slot"]
    successes = (
        attempts.where("succeeded")
        .selectExpr("*", f"{bucket} AS slot")
        .drop("failures")
    )
    failures = attempts.where("failures > 0").selectExpr(
        "*", f"explode(array({bucket}, {bucket} + 1)) AS slot"
    )
    failures = skew_safe_join(
        failures, successes.select(join_keys).distinct(), join_keys, "left_semi"
    )
    counts = _count_failures_in_window(
        failures, successes.select(*join_keys, "at"), window_seconds
    )
    suspicious = counts.where(f"failures >= {min_failures}")
    return skew_safe_join(successes, suspicious, [*join_keys, "at"]).selectExpr(
        "computer",
        "src",
        "user_name",
        "at AS login_at",
        "failures",
        "users_tried",
        "first_failure",
    )


def _count_failures_in_window(
    failures: DataFrame, window_ends: DataFrame, window_seconds: int
) -> DataFrame:
    """Compute the failure count, distinct user count and first failure time per trailing window."""
    ttl = f"({interval_literal(window_seconds)} + INTERVAL '0.000001' SECOND)"
    previous_failure = (
        "lag(at) OVER (PARTITION BY computer, src, slot, user_name ORDER BY at)"
    )
    # Add a user to the count only after their previous failure expires, to avoid double counting.
    deltas = failures.selectExpr(
        "*",
        f"greatest(at, {previous_failure} + {ttl}) AS user_enters",
        "int(user_name IS NOT NULL) AS named",
    ).selectExpr(
        "computer",
        "src",
        "slot",
        f"""stack(3, at,          failures,  0,      NULL,
                     user_enters, 0L,        named,  NULL,
                     at + {ttl}, -failures, -named, at) AS (at, failures, users, leaving)""",
    )
    cumulative_window = "OVER (PARTITION BY computer, src, slot ORDER BY at)"
    lookahead_window = """OVER (PARTITION BY computer, src, slot ORDER BY at DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    return (
        deltas.unionByName(window_ends, allowMissingColumns=True)
        .groupBy("computer", "src", "slot", "at")
        .agg(
            *exprs(
                "sum(failures) AS failures",
                "sum(users) AS users",
                "min(leaving) AS leaving",
            )
        )
        .selectExpr(
            *window_ends.columns,
            f"sum(failures) {cumulative_window} AS failures",
            f"sum(users) {cumulative_window} AS users_tried",
            f"min(leaving) {lookahead_window} AS first_failure",
        )
    )


def pair_sessions(logs: DataFrame) -> DataFrame:
    """Return sessions with ``status`` ``closed``, ``unclosed`` (no end) or ``orphan`` (no start).

    Session numbers are reused, so an open event is paired only with a close directly after it.
    """
    session_keys = ["computer", "user_name", "session_no"]
    session_events = (
        select_activity(
            logs, ["session_open", "session_close"], [*session_keys, "eventtime_utc"]
        )
        .selectExpr(
            *session_keys, "eventtime_utc AS at", "activity = 'session_close' AS closes"
        )
        .distinct()
    )
    return (
        with_lag_and_lead(
            session_events,
            session_keys,
            ["at", "closes"],
            time_bucket("at"),
            "struct(at, closes)",
        )
        .where("NOT closes OR previous.closes IS NOT FALSE")
        .selectExpr(
            *session_keys,
            "if(closes, NULL, at) AS opened_at",
            "CASE WHEN closes THEN at WHEN following.closes THEN following.at END AS closed_at",
            """CASE WHEN closes THEN 'orphan' WHEN following.closes THEN 'closed'
                    ELSE 'unclosed' END AS status""",
        )
        .selectExpr(
            "*",
            f"bigint(floor({seconds_between('opened_at', 'closed_at')})) AS duration_seconds",
        )
    )


def _build_login_edges(logs: DataFrame) -> DataFrame:
    """Return successful logins as directed edges from ``src`` to the host's IP address ``dst``."""
    logins = select_activity(logs, ["login_ok"], ["src"]).where(is_ipv4("hostip"))
    return logins.selectExpr("src", "hostip AS dst", "eventtime_utc AS at")


def trace_lateral_movement(logs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Find hosts reachable from an indicator IP by successive logins, with the earliest arrival."""
    indicator_ips = (
        attributes.where(f"{ACTIVE} AND attribute_type IN ('ip-src', 'ip-dst')")
        .selectExpr("trim(attribute_value) AS src")
        .distinct()
    )
    arrivals = earliest_arrivals(
        _build_login_edges(logs).where("at IS NOT NULL"), indicator_ips
    )
    flagged = indicator_ips.withColumn("direct", F.lit(True))
    return skew_safe_join(arrivals, flagged, ["src"], "left").selectExpr(
        "dst AS hostip",
        "at AS reached_at",
        "src AS reached_from",
        "direct IS TRUE AS direct",
    )


def compute_login_page_rank(logs: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank of each IP address in the login graph."""
    edges = _build_login_edges(logs).where(f"{is_ipv4('src')} AND src != dst")
    return page_rank(edges, iterations).withColumnRenamed("node", "address")
