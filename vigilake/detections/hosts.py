"""Host detections based on log volume and program execution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs
from vigilake.functions.times import (
    HOUR,
    interval_literal,
    seconds_between,
    time_bucket_index,
)
from vigilake.intel.indicators import NOT_DELETED, distinct_indicators
from vigilake.logs.activity import select_activity
from vigilake.operators.documents import compute_once

_HAS_HOST_AND_TIME = "computer IS NOT NULL AND timegenerated_utc IS NOT NULL"


def find_logging_gaps(logs_df: DataFrame, min_seconds: int = 12 * HOUR) -> DataFrame:
    """Return the gaps longer than ``min_seconds`` in each host's logs.

    A trailing gap ends at the latest timestamp across all hosts and is flagged ``ongoing``. No
    qualifying gap fits within a time bucket of ``min_seconds``, so only the first and last
    timestamp of each bucket are needed.
    """
    events_df = logs_df.where(_HAS_HOST_AND_TIME).selectExpr(
        "lower(computer) AS computer", "timegenerated_utc AS at"
    )
    return (
        events_df.groupBy(
            *exprs("computer", f"{time_bucket_index('at', min_seconds)} AS slot")
        )
        .agg(*exprs("min(at) AS first_line", "max(at) AS silent_from"))
        .selectExpr(
            "*",
            "lead(first_line) OVER (PARTITION BY computer ORDER BY slot) AS next_line",
        )
        .withColumn(
            "silent_until", F.coalesce("next_line", events_df.agg(F.max("at")).scalar())
        )
        .where(f"silent_until - silent_from > {interval_literal(min_seconds)}")
        .selectExpr(
            "computer",
            "silent_from",
            "silent_until",
            f"bigint(floor({seconds_between('silent_from', 'silent_until')})) AS silent_seconds",
            "next_line IS NULL AS ongoing",
        )
    )


def find_volume_outliers(logs_df: DataFrame, min_score: float = 4) -> DataFrame:
    """Return outliers in each host's daily log volume, scored by median absolute deviation (MAD).

    Days on which only other hosts logged count as zero. Each host's time series has one entry
    per day, regardless of log volume.
    """
    events_df = logs_df.where(_HAS_HOST_AND_TIME).selectExpr(
        "computer", "date(timegenerated_utc) AS log_day"
    )
    series_df = (
        events_df.groupBy("computer", "log_day")
        .agg(F.expr("count(*) AS lines"))
        .groupBy("computer")
        .agg(F.expr("collect_list(struct(log_day, lines)) AS active"))
        .withColumn("calendar", events_df.agg(F.collect_set("log_day")).scalar())
    )
    inactive_days_expr = """transform(array_except(calendar, active.log_day),
                        day -> struct(day AS log_day, 0L AS lines))"""
    series_df = compute_once(series_df, "days", f"concat(active, {inactive_days_expr})")
    series_df = compute_once(series_df, "median_lines", _median("days.lines"))
    abs_deviations_expr = "transform(days.lines, lines -> abs(lines - median_lines))"
    return (
        compute_once(series_df, "deviation", _median(abs_deviations_expr))
        .selectExpr("computer", "inline(days)", "median_lines", "deviation")
        .selectExpr("*", "(lines - median_lines) / greatest(deviation, 1) AS score")
        .where(f"abs(score) >= {min_score}")
    )


def _median(array_expr: str) -> str:
    sorted_expr = f"sort_array({array_expr})"
    size_expr = f"size({array_expr})"
    return f"({sorted_expr}[int(({size_expr} - 1) DIV 2)] + {sorted_expr}[int({size_expr} DIV 2)]) / 2D"


def find_rare_programs(
    logs_df: DataFrame, attributes_df: DataFrame, max_computers: int = 2
) -> DataFrame:
    """Return programs run on at most ``max_computers`` hosts, flagging known threat hashes."""
    indicators_df = distinct_indicators(
        attributes_df, f"attribute_type = 'sha256' AND {NOT_DELETED}"
    )
    return (
        select_activity(logs_df, ["file_exec"], ["computer", "sha256"])
        .groupBy(F.expr("lower(sha256) AS sha256"))
        .agg(
            *exprs(
                "count(DISTINCT computer) AS computers",
                "count(*) AS runs",
                "min(eventtime_utc) AS first_run",
                "min(path) AS example_path",
            )
        )
        .where(f"computers <= {max_computers}")
        .join(indicators_df, F.expr("sha256 = indicator"), "left")
        .selectExpr("* EXCEPT (indicator)", "indicator IS NOT NULL AS listed")
    )
