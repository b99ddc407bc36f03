"""Firewall log detections."""

from pyspark.sql import DataFrame

from vigilake.functions.sqltext import exprs
from vigilake.functions.times import (
    HOUR,
    floor_time,
    seconds_between,
    time_bucket_index,
)
from vigilake.logs.activity import select_activity


def detect_port_scans(logs: DataFrame, min_distinct: int = 20) -> DataFrame:
    """Find sources denied on at least ``min_distinct`` ports or addresses in one clock hour."""
    return (
        select_activity(logs, ["conn_deny"], ["eventtime_utc", "src"])
        .groupBy(*exprs("src", f"{floor_time('eventtime_utc', HOUR)} AS hour_start"))
        .agg(
            *exprs(
                "count(*) AS attempts",
                "count(DISTINCT dport) AS ports",
                "count(DISTINCT dst) AS targets",
            )
        )
        .where(f"greatest(ports, targets) >= {min_distinct}")
        .selectExpr(
            "*",
            f"""CASE WHEN targets < {min_distinct} THEN 'ports'
                     WHEN ports < {min_distinct} THEN 'hosts'
                     ELSE 'both' END AS scan_kind""",
        )
    )


def detect_beacons(
    logs: DataFrame, min_contacts: int = 10, max_jitter: float = 0.1
) -> DataFrame:
    """Find hosts that contact the same destination at regular intervals.

    ``jitter`` is the standard deviation of the gaps between contacts divided by their mean. Gaps
    are pre-aggregated by hour, so a high-volume host/destination pair is reduced to one row per
    hour before the gaps between hours are added.
    """
    contacts = (
        select_activity(logs, ["conn_allow"], ["computer", "eventtime_utc", "dst"])
        .selectExpr("computer", "dst", "eventtime_utc AS at")
        .distinct()
        .selectExpr(
            "computer",
            "dst",
            f"{time_bucket_index('at', HOUR)} AS hour",
            "at AS first_contact",
            "at AS last_contact",
            "1L AS contacts",
            "0D AS squares",
            "double(NULL) AS shortest",
            "double(NULL) AS longest",
        )
    )
    pair_stats = _merge_contact_segments(
        _merge_contact_segments(contacts, ["computer", "dst", "hour"]),
        ["computer", "dst"],
    )
    duration = f"double({seconds_between('first_contact', 'last_contact')})"
    scaled_stddev = (
        f"sqrt(greatest((contacts - 1) * squares - {duration} * {duration}, 0))"
    )
    return (
        pair_stats.where(f"contacts >= {min_contacts}")
        .selectExpr(
            "computer",
            "dst",
            "contacts",
            f"try_divide({duration}, contacts - 1) AS mean_gap_seconds",
            f"if(shortest = longest, 0D, try_divide({scaled_stddev}, {duration})) AS jitter",
            "first_contact",
            "last_contact",
        )
        .where(f"jitter < {max_jitter}D")
    )


def _merge_contact_segments(segments: DataFrame, group_keys: list[str]) -> DataFrame:
    """Merge each group's consecutive contact segments into one, including the gaps between them."""
    previous_end = f"lag(last_contact) OVER (PARTITION BY {', '.join(group_keys)} ORDER BY first_contact)"
    return (
        segments.selectExpr(
            "*", f"double({seconds_between(previous_end, 'first_contact')}) AS gap"
        )
        .groupBy(*group_keys)
        .agg(
            *exprs(
                "min(first_contact) AS first_contact",
                "max(last_contact) AS last_contact",
                "sum(contacts) AS contacts",
                "sum(squares + coalesce(gap * gap, 0)) AS squares",
                "min(least(shortest, gap)) AS shortest",
                "max(greatest(longest, gap)) AS longest",
            )
        )
    )
