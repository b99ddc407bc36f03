"""Daily anomaly scores that compare each host with its own baseline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilake.functions.sqltext import exprs
from vigilake.logs.activity import ACTIONS, select_activity
from vigilake.storage.scratch import materialize

OTHER = "other"


def host_day_scores(logs: DataFrame) -> DataFrame:
    """Return an anomaly ``score`` and the top contributing activity for each host and day.

    For each activity, ``deviation`` is a leave-one-out z-score against the host's other days, with
    the variance floored at the Poisson variance. The score is the root mean square of these
    z-scores, so it is about 1 on a normal day and above 3 on an anomalous one. A host is scored
    from its first day to the last day of the logs, including days with no activity.
    """
    count_exprs = [f"count_if(activity = '{action}')" for action in ACTIONS]
    daily_counts = materialize(
        select_activity(logs, having=["computer", "timegenerated_utc"])
        .groupBy(*exprs("computer", "date(timegenerated_utc) AS log_day"))
        .agg(
            *exprs(
                "count(*) AS lines",
                *(f"{e} AS {a}" for e, a in zip(count_exprs, ACTIONS)),
            )
        )
        .selectExpr("*", f"lines - {' - '.join(ACTIONS)} AS {OTHER}")
    )
    last_day = F.lit(daily_counts.agg(F.max("log_day")).first()[0]).cast("date")
    dense_counts = (
        daily_counts.groupBy("computer")
        .agg(F.explode(F.sequence(F.min("log_day"), last_day)).alias("log_day"))
        .join(daily_counts, ["computer", "log_day"], "left")
        .fillna(0)
        .unpivot(
            ["computer", "log_day", "lines"], [*ACTIONS, OTHER], "activity", "observed"
        )
    )
    window = "OVER (PARTITION BY computer, activity)"

    def leave_one_out_mean(expr: str) -> str:
        return f"coalesce(try_divide(sum({expr}) {window} - {expr}, count(*) {window} - 1), {expr})"

    # Inflate the variance to account for the uncertainty of a mean estimated from few days.
    variance = "greatest(mean_square - pow(expected, 2), expected, 1) * days / greatest(days - 1, 1)"
    return (
        dense_counts.selectExpr(
            "*",
            f"count(*) {window} AS days",
            f"{leave_one_out_mean('observed')} AS expected",
            f"{leave_one_out_mean('pow(observed, 2)')} AS mean_square",
        )
        .selectExpr("*", f"(observed - expected) / sqrt({variance}) AS deviation")
        .groupBy("computer", "log_day", "lines")
        .agg(
            *exprs(
                "sqrt(avg(pow(deviation, 2))) AS score",
                "max(struct(abs(deviation), activity, observed, expected)) AS strangest",
            )
        )
        .selectExpr(
            "* EXCEPT (strangest)",
            "strangest.activity AS strangest_activity",
            "strangest.observed AS observed_lines",
            "strangest.expected AS expected_lines",
        )
    )
