from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_rows,
    run_duckdb,
    collect_tuples,
)
from vigilake.crosscheck import crosscheck_sql, prepend_shared_views
from vigilake.detections.queries import indicator_prefilter
from vigilake.logs import maintenance, queries, summaries
from vigilake.operators.membership import build_bloom_filter, screen
from vigilake.sources.dataset import load
from vigilake.storage.catalog import read_table
from vigilake.storage.table import Table


@pytest.fixture(params=["data_dir", "hostile_dir"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("file_count", [None, 5])
def test_compaction_preserves_all_rows(spark, hostile_dir, root, file_count):
    daily_stats_df = queries.compact_syslog_table(spark, hostile_dir, root, file_count)
    query = """
        SELECT timegenerated_utc::date AS log_day, count(*) AS lines,
               count(DISTINCT record_id) AS record_ids, sum(length(syslogmessage)) AS message_chars
        FROM syslog_stored GROUP BY ALL"""
    assert_matches_sql(daily_stats_df.drop("data_files"), hostile_dir, query)
    compacted_df = read_table(spark, root, "syslog_by_day")
    assert_same_rows(
        compacted_df.drop("log_day"), load(spark, hostile_dir, "syslog_stored")
    )
    assert sum(row.data_files for row in daily_stats_df.collect()) == len(
        compacted_df.inputFiles()
    )


def test_compaction_writes_more_files_for_larger_partitions(spark, root):
    timestamp_expr = "TIMESTAMP_NTZ '2024-03-10' + INTERVAL 1 DAY * int(id < 100) AS timegenerated_utc"
    logs_df = spark.range(0, 80_000, 1, 16).selectExpr(
        timestamp_expr, "id AS record_id", "md5(string(id)) AS syslogmessage"
    )
    table = Table(spark, root, "days")
    maintenance.compact_by_day(logs_df, table, task_bytes=800_000)
    file_counts = dict(
        collect_tuples(
            maintenance.day_partition_stats(table).select("lines", "data_files")
        )
    )
    assert file_counts[100] == 1 and file_counts[79_900] >= 3


def test_log_expiry_recovers_from_failure_between_writes(
    spark, hostile_dir, root, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "delete", lambda *args: 1 / 0)
        queries.expire_old_logs(spark, hostile_dir, root)
    result = queries.expire_old_logs(spark, hostile_dir, root)
    assert_matches_sql(result, hostile_dir, crosscheck_sql(queries.expire_old_logs))


def test_distinct_source_estimates_are_exact_at_low_cardinality(spark, dataset):
    query = """
        WITH seen AS (SELECT computer, timegenerated_utc::date AS log_day, src FROM log_fields
                      WHERE computer IS NOT NULL AND log_day IS NOT NULL AND src IS NOT NULL)
        SELECT computer, log_day, count(*) AS lines, count(DISTINCT src) AS day_sources,
               (SELECT count(DISTINCT src) FROM seen w WHERE w.computer = d.computer
                  AND w.log_day BETWEEN d.log_day - 6 AND d.log_day) AS week_sources
        FROM seen d GROUP BY computer, log_day"""
    assert_matches_sql(
        queries.approx_weekly_sources(spark, dataset),
        dataset,
        prepend_shared_views(query),
    )


def test_high_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    logs_df = spark.range(120_000).selectExpr(
        "'gw' AS computer",
        "TIMESTAMP_NTZ '2024-03-10' + INTERVAL 1 DAY * (id DIV 60000) AS timegenerated_utc",
        "'conn_deny src=' || id AS syslogmessage",
    )

    def estimate_source_counts(df):
        daily_df = summaries.trailing_sources(summaries.daily_source_sketches(df))
        return [count for row in sorted(collect_tuples(daily_df)) for count in row[3:]]

    assert estimate_source_counts(logs_df) == pytest.approx(
        [60_000, 60_000, 60_000, 120_000], rel=0.05
    )
    assert estimate_source_counts(
        logs_df.union(logs_df).repartition(5)
    ) == estimate_source_counts(logs_df)


def test_delay_percentiles_are_within_rank_error_bound(spark, dataset):
    delays_by_host = defaultdict(list)
    for row in read_rows(dataset, "syslog_stored"):
        if row["timegenerated_utc"] and row["eventtime_utc"]:
            delay = row["timegenerated_utc"] - row["eventtime_utc"]
            delays_by_host[row["computer"]].append(delay // timedelta(milliseconds=1))
    result = collect_tuples(queries.approx_delay_percentiles(spark, dataset))
    assert len(result) == len(delays_by_host)
    for computer, row_count, *estimates, max_delay in result:
        sorted_delays = sorted(delays_by_host[computer])
        assert (row_count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = [
                rank
                for rank, delay in enumerate(sorted_delays, start=1)
                if delay == estimate
            ]
            assert (
                min(abs(rank - quantile * row_count) for rank in ranks)
                <= 1 + row_count / 200
            )


def test_stratified_sample_size_time_distribution_and_determinism(
    spark, tuned_session, dataset
):
    strata = defaultdict(list)
    for row in read_rows(dataset, "syslog_stored"):
        selected_values = (
            row[name]
            for name in ("record_id", "timegenerated_utc", "computer", "syslogmessage")
        )
        strata[row["severity_level"] and row["severity_level"].lower()].append(
            tuple(selected_values)
        )
    sample = collect_tuples(queries.sample_logs_by_severity(spark, dataset))
    for severity, rows in strata.items():
        sampled_rows = [row for row in sample if row[0] == severity]
        assert len(sampled_rows) == min(200, len(rows))
        assert {row[5:] for row in sampled_rows} == {
            (len(rows), len(rows) / len(sampled_rows))
        }
        assert not Counter(row[1:5] for row in sampled_rows) - Counter(rows)
        for timestamp in {row[2] for row in sampled_rows} - {None}:
            sample_cdf = sum(
                bool(row[2]) and row[2] < timestamp for row in sampled_rows
            ) / len(sampled_rows)
            population_cdf = sum(
                bool(row[1]) and row[1] < timestamp for row in rows
            ) / len(rows)
            assert abs(sample_cdf - population_cdf) < 0.2
    small_partition_session = tuned_session(
        {"spark.sql.files.maxPartitionBytes": "50000"}
    )
    assert_same_rows(
        queries.sample_logs_by_severity(small_partition_session, dataset), sample
    )
    assert set(
        collect_tuples(queries.sample_logs_by_severity(spark, dataset, seed=1))
    ) != set(sample)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(100_000).selectExpr("id", "string(id) AS value")
    bloom_df = build_bloom_filter(values_df.where("id < 20000"), "value")
    counts_df = screen(values_df, "value", bloom_df).selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    )
    true_positives, false_positives = counts_df.first()
    assert true_positives == 20_000 and false_positives < 400
    assert {sql_type for _, sql_type in bloom_df.dtypes} == {"bigint"}


def test_indicator_prefilter_returns_exact_counts(spark, dataset):
    query = """
        SELECT indicator, count(*),
               indicator IN (SELECT indicator FROM live_indicators WHERE attribute_to_ids)
        FROM log_observables GROUP BY indicator"""
    _, observables = run_duckdb(dataset, prepend_shared_views(query))
    true_matches = {
        (value, count) for value, count, is_indicator in observables if is_indicator
    }
    candidates = set(collect_tuples(indicator_prefilter(spark, dataset)))
    assert (
        true_matches
        <= candidates
        <= {(value, count) for value, count, _ in observables}
    )
    assert (
        len(candidates - true_matches)
        <= 5 + (len(observables) - len(true_matches)) / 100
    )
