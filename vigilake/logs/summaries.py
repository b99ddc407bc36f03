"""Log table aggregations with a bounded cost per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs
from vigilake.functions.times import seconds_between
from vigilake.logs.activity import HOSTILE_ACTIONS, select_activity
from vigilake.logs.exports import LOAD_ORDER, as_log_lines, dedupe_across_loads
from vigilake.operators.keyed import upsert

# A sketch keeps 2 ** 12 hashes: it is exact up to that many sources, then within about 1.6%.
SKETCH_LOG_ENTRIES = 12
# The rank error of an approximate quantile is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000


def severity_by_day(stored: DataFrame, exports: DataFrame) -> DataFrame:
    """Count lines per UTC day and severity as if the exports were merged into the stored logs."""
    incoming = dedupe_across_loads(as_log_lines(exports), "export_no", LOAD_ORDER)
    return (
        upsert(stored, incoming, ["record_id"], merge_schema=True)
        .groupBy(
            *exprs(
                "date(timegenerated_utc) AS log_day",
                "lower(severity_level) AS severity",
            )
        )
        .agg(*exprs("count(*) AS lines", "count(export_no) AS export_lines"))
    )


def daily_source_sketches(logs: DataFrame) -> DataFrame:
    """Build a mergeable sketch of distinct sources per host and day.

    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect estimates.
    """
    return (
        select_activity(logs, having=["computer", "timegenerated_utc", "src"])
        .groupBy(*exprs("computer", "date(timegenerated_utc) AS log_day"))
        .agg(
            *exprs(
                "count(*) AS lines",
                f"theta_sketch_agg(src, {SKETCH_LOG_ENTRIES}) AS sources",
            )
        )
    )


def trailing_sources(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each host's distinct sources per day and over a trailing window of ``days`` days."""
    sketch_union = f"theta_union_agg(sources, {SKETCH_LOG_ENTRIES})"
    return (
        sketches.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy(*exprs("computer", "date_add(log_day, age) AS log_day"))
        .agg(
            *exprs(
                "sum(lines) FILTER (WHERE age = 0) AS lines",
                f"theta_sketch_estimate({sketch_union} FILTER (WHERE age = 0)) AS day_sources",
                f"theta_sketch_estimate({sketch_union}) AS week_sources",
            )
        )
        .where("lines IS NOT NULL")
    )


def delay_percentiles(logs: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of event-to-collection delay (ms) by host."""
    delay_ms = (
        f"bigint(floor({seconds_between('eventtime_utc', 'timegenerated_utc')} * 1000))"
    )
    quantiles = f"percentile_approx(delay, array(0.5, 0.95, 0.99), {QUANTILE_ACCURACY})"
    return (
        logs.where("eventtime_utc IS NOT NULL AND timegenerated_utc IS NOT NULL")
        .selectExpr("computer", f"{delay_ms} AS delay")
        .groupBy("computer")
        .agg(*exprs("count(*) AS lines", f"{quantiles} AS at", "max(delay) AS max_ms"))
        .selectExpr(
            "computer",
            "lines",
            "at[0] AS p50_ms",
            "at[1] AS p95_ms",
            "at[2] AS p99_ms",
            "max_ms",
        )
    )


def heavy_hitters(logs: DataFrame, one_in: int = 500) -> DataFrame:
    """Find sources that account for at least ``1 / one_in`` of denials and failed logins.

    Partial aggregation shuffles one count per source per task, so exact counts are cheap enough.
    """
    source_counts = (
        select_activity(logs, HOSTILE_ACTIONS, having=["src"])
        .groupBy("src")
        .agg(F.expr("count(*) AS estimated_lines"))
    )
    total = source_counts.agg(F.sum("estimated_lines")).scalar()
    is_heavy_hitter = f"estimated_lines * {one_in} >= total_lines"
    return source_counts.withColumn("total_lines", total).where(is_heavy_hitter)
