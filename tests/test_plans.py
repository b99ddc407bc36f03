"""Test physical plan properties that affect performance on a large cluster."""

import re

import pytest

from tests.support import get_executed_plan
from vigilake.catalog import all_queries
from vigilake.operators.joins import skew_safe_join
from vigilake.operators.keyed import dedupe_by_key, semi_join

QUERIES = all_queries()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_between_two_aggregations(tuned_session, how):
    session = tuned_session(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = session.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 4 = 0, id, 1) AS k", "id"
    )
    lookup_df = session.range(100).selectExpr("id DIV 2 AS k").groupBy("k").count()

    def uses_skew_join(df) -> bool:
        return "skew=true" in get_executed_plan(df.groupBy("k").sum())

    joined_df = skew_safe_join(facts_df, lookup_df, ["k"], how)
    assert uses_skew_join(joined_df)
    assert uses_skew_join(
        skew_safe_join(joined_df, lookup_df.select("k"), ["k"], "left")
    )
    assert not uses_skew_join(facts_df.join(lookup_df, "k", how))


def test_mismatched_join_key_types_are_rejected(spark):
    with pytest.raises(TypeError, match="bigint on the left, int on the right"):
        skew_safe_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_dedupe_applies_partial_group_limit_before_shuffle(spark):
    df = spark.range(99).selectExpr("id % 2 AS k", "id")
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_executed_plan(dedupe_by_key(df, ["k"], ["id"])),
    )


@pytest.mark.parametrize(
    "key", ["id", "lpad(id, 4, '0')", "DATE '2000-01-01' + int(id)"]
)
def test_semi_join_skips_files_outside_key_range(tuned_session, tmp_path, key):
    session = tuned_session({"spark.sql.adaptive.enabled": "false"})
    path = str(tmp_path / "t")
    session.range(0, 8000, 1, 8).selectExpr(f"{key} AS k").write.parquet(path)
    keys_df = session.range(7500, 7601).selectExpr(f"if(id < 7600, {key}, NULL) AS k")
    matched_df = semi_join(session.read.parquet(path), keys_df, ["k"], null_safe=True)
    assert len(matched_df.collect()) == 100
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 1000


def test_scan_uses_predicate_pushdown_and_column_pruning(tuned_session, data_dir):
    session = tuned_session({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_executed_plan(QUERIES["port_scan_sources"](session, data_dir))
    assert "StringContains(syslogmessage,conn_deny)" in plan
    assert (
        "ReadSchema: struct<eventtime_utc:timestamp_ntz,syslogmessage:string>" in plan
    )


@pytest.mark.parametrize(
    "name", ["incident_records", "event_feeds", "indicator_reconciliation"]
)
def test_json_body_is_parsed_in_one_plan_node(spark, data_dir, name):
    final_plan = get_executed_plan(QUERIES[name](spark, data_dir)).split(
        "== Initial Plan =="
    )[0]
    assert sum("from_json" in line for line in final_plan.splitlines()) == 1


def test_indicator_sightings_joins_before_aggregating(spark, data_dir):
    plan = get_executed_plan(QUERIES["indicator_sightings"](spark, data_dir))
    final_plan = plan.split("== Initial Plan ==")[0]
    assert final_plan.rindex("Aggregate") < final_plan.index("Join")


def test_host_ranks_scan_logs_once(spark, data_dir):
    plan = get_executed_plan(QUERIES["host_problem_ranks"](spark, data_dir))
    scans, initial_plan_depth = set(), None
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        if initial_plan_depth is None or depth < initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            scans.update(re.findall(r"FileScan parquet \S+", line))
    assert len(scans) == 1


def test_pagination_uses_top_k_instead_of_global_sort(spark, data_dir):
    plan = get_executed_plan(QUERIES["query_result_page"](spark, data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "sightings_while_valid",
        "network_block_hits",
        "domain_suffix_hits",
        "login_after_failures",
        "indicator_state_at_log_time",
        "host_volume_outliers",
        "feed_overlap",
    ],
)
def test_range_and_containment_matches_are_equi_joins(tuned_session, hostile_dir, name):
    plan = get_executed_plan(QUERIES[name](tuned_session(NO_BROADCAST), hostile_dir))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)
