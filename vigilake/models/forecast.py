"""Forecast hourly log volume from its daily and weekly seasonality."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs
from vigilake.functions.times import (
    HOUR,
    time_bucket_start,
    timestamp_literal,
    time_bucket_index,
)
from vigilake.storage.scratch import materialize

HOURS_PER_WEEK = 168
# Clip bursts: cap hourly counts at this many Poisson standard deviations above their baseline.
BURST_DEVIATIONS = 4


def forecast_week(logs: DataFrame, start: datetime) -> DataFrame:
    """Return forecast and actual line counts per facility and hour for the week from ``start``.

    The forecast is the facility's hour-of-day average, scaled by a day-of-week factor. Both are
    estimated from all earlier weeks in which it logged. Bursts are clipped so that a single attack
    is not forecast to recur every week. Facilities with no earlier logs are excluded.
    """
    first_hour = time_bucket_index(timestamp_literal(start), HOUR)
    hour_offset = f"{time_bucket_index('timegenerated_utc', HOUR)} - {first_hour}"
    end = time_bucket_start(f"{first_hour} + {HOURS_PER_WEEK}", HOUR)
    hourly_counts = materialize(
        logs.where(f"facility IS NOT NULL AND timegenerated_utc < {end}")
        .groupBy(*exprs("facility", f"{hour_offset} AS hour"))
        .agg(F.expr("count(*) AS lines"))
    )
    series = (
        hourly_counts.where("hour < 0")
        .selectExpr(
            "facility",
            f"explode(array(hour - pmod(hour, {HOURS_PER_WEEK}), 0)) AS week",
        )
        .distinct()
        .selectExpr(
            "facility", f"explode(sequence(week, week + {HOURS_PER_WEEK - 1})) AS hour"
        )
        .join(hourly_counts, ["facility", "hour"], "left")
        .fillna(0, ["lines"])
    )
    over_hour = "OVER (PARTITION BY facility, pmod(hour, 24))"
    over_weekday = f"OVER (PARTITION BY facility, pmod(hour, {HOURS_PER_WEEK}) DIV 24)"
    weekday_factor = (
        f"try_divide(avg(calm) {over_weekday}, avg(calm) OVER (PARTITION BY facility))"
    )
    upper_bound = f"usual + {BURST_DEVIATIONS} * sqrt(usual + 1)"
    return (
        series.selectExpr(
            "*", f"percentile(if(hour < 0, lines, NULL), 0.75) {over_hour} AS usual"
        )
        .selectExpr("*", f"if(hour < 0, least(lines, {upper_bound}), NULL) AS calm")
        .selectExpr(
            "*",
            f"coalesce(avg(calm) {over_hour} * {weekday_factor}, 0) AS forecast_lines",
        )
        .where("hour >= 0")
        .selectExpr(
            "facility",
            f"{time_bucket_start(f'{first_hour} + hour', HOUR)} AS hour_start",
            "lines AS actual_lines",
            "forecast_lines",
        )
    )
