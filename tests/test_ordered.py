"""Test that bucketed window operations match native window functions for any bucket size."""

import random

import pytest

from tests.support import assert_same_rows, timestamp_at, collect_tuples
from vigilake.operators.ordered import (
    RANGE_BUCKET,
    running_aggregate,
    as_of_join,
    time_bucket,
    with_lag_and_lead,
    with_range_bucket,
)
from vigilake.storage.scratch import materialize

BUCKET_EXPRS = ["t", "t DIV 7", "0"]


@pytest.fixture(scope="module")
def series(spark):
    rng = random.Random(5)
    key_times = {
        (rng.choice(["hot"] * 4 + ["b", None]), rng.randrange(60)) for _ in range(150)
    }
    rows = [
        (key, t, rng.choice([1, 5, None])) for key, t in sorted(key_times, key=repr)
    ]
    return spark.createDataFrame([*rows, ("alone", 3, 1)], "k string, t int, v int")


@pytest.mark.parametrize("bucket", BUCKET_EXPRS)
def test_lag_and_lead_match_native_window(series, bucket):
    over = "OVER (PARTITION BY k ORDER BY t)"
    expected = series.selectExpr("*", f"lag(v) {over} AS a", f"lead(v) {over} AS b")
    assert_same_rows(with_lag_and_lead(series, ["k"], ["t"], bucket, "v"), expected)


@pytest.mark.parametrize("bucket", BUCKET_EXPRS)
@pytest.mark.parametrize(("function", "descending"), [("sum", False), ("min", True)])
def test_running_aggregate_with_ties(series, bucket, function, descending):
    tied_df = series.union(series.where("t < 20"))
    over = f"OVER (PARTITION BY k ORDER BY t {'DESC' if descending else ''})"
    result = running_aggregate(
        tied_df, ["k"], ["t"], bucket, {"v": function}, descending
    )
    assert_same_rows(result, tied_df.selectExpr("k", "t", f"{function}(v) {over} AS v"))


def test_range_buckets_split_skewed_key_with_identical_timestamps(tuned_session):
    session = tuned_session({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = session.range(8000).selectExpr(
        "if(id % 10 = 0, id, 1) AS k", "0 AS t", "id", "id AS v"
    )
    bucketed_df = materialize(with_range_bucket(df, ["k"], ["t", "id"]))
    assert (
        max(
            size
            for _, size in collect_tuples(bucketed_df.groupBy(RANGE_BUCKET).count())
        )
        < 1500
    )

    over = "OVER (PARTITION BY k ORDER BY t, id)"
    sums_df = running_aggregate(
        bucketed_df, ["k"], ["t", "id"], RANGE_BUCKET, {"v": "sum"}
    )
    assert_same_rows(sums_df.select("id", "v"), df.selectExpr("id", f"sum(v) {over}"))
    lag_lead_df = with_lag_and_lead(bucketed_df, ["k"], ["t", "id"], RANGE_BUCKET, "v")
    assert_same_rows(
        lag_lead_df.select("id", "previous"), df.selectExpr("id", f"lag(v) {over}")
    )


def test_time_bucket_splits_an_hour_into_small_buckets(spark):
    times_df = spark.createDataFrame(
        [(timestamp_at(n / 2),) for n in range(7200)], "t timestamp_ntz"
    )
    sizes_df = (
        times_df.selectExpr(f"{time_bucket('t')} AS bucket").groupBy("bucket").count()
    )
    assert {size for _, size in collect_tuples(sizes_df)} == {10}


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    rng = random.Random(6)

    def sample_key_time(keys):
        return rng.choice(keys), rng.choice(
            [None, *(timestamp_at(n * 600) for n in range(40))]
        )

    probes = [sample_key_time(["a", "a", "b", "unknown", None]) for _ in range(200)]
    key_times = dict.fromkeys(sample_key_time(["a", "b", None]) for _ in range(20))
    states = [
        (key, time, rng.choice([n, None])) for n, (key, time) in enumerate(key_times)
    ]
    expected = []
    for key, time in probes:
        key_states = [
            state[1:]
            for state in states
            if key and time and state[1] and state[0] == key
        ]
        candidates = [
            state
            for state in key_states
            if (state[0] >= time if forward else state[0] <= time)
        ]
        if candidates:
            expected.append((key, time, *(min if forward else max)(candidates)))
    result = as_of_join(
        spark.createDataFrame(probes, "k string, asked timestamp_ntz"),
        spark.createDataFrame(states, "k string, since timestamp_ntz, v int"),
        ["k"],
        "asked",
        "since",
        forward,
    )
    assert_same_rows(result, expected)
