from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    read_rows,
    run_duckdb,
    collect_tuples,
    write_dataset,
)
from vigilake.crosscheck import prepend_shared_views
from vigilake.logs.activity import ACTIONS
from vigilake.models import queries
from vigilake.models.anomalies import host_day_scores
from vigilake.models.classifier import classify, train_classifier
from vigilake.models.clusters import cluster_hosts, fill_empty_clusters
from vigilake.models.examples import SEVERITIES, severity_examples
from vigilake.models.forecast import forecast_week
from vigilake.models.queries import TRAINING_END
from vigilake.models.store import load_model
from vigilake.sources.dataset import load


def assert_beats_majority_baseline(result) -> None:
    pairs = collect_tuples(
        result.where("label IS NOT NULL").select("label", "predicted")
    )
    majority_count = max(Counter(label for label, _ in pairs).values())
    assert sum(
        label == predicted for label, predicted in pairs
    ) >= majority_count + 0.2 * len(pairs)


def test_severity_model_beats_baseline_and_can_be_reloaded(spark, data_dir, root):
    result = queries.predict_log_severity(spark, data_dir, root)
    assert_beats_majority_baseline(result)
    unseen_rows = [
        (row["record_id"], row["timegenerated_utc"], row["syslogmessage"])
        for row in read_rows(data_dir, "syslog_stored")
        if (row["severity_level"] or "").lower() not in SEVERITIES
        or (row["timegenerated_utc"] or TRAINING_END) >= TRAINING_END
    ]
    assert_same_rows(result.drop("label", "predicted"), unseen_rows)

    rows = [
        {"syslogmessage": "dns_query name=a.test qtype=A", "processname": "resolverd"},
        {},
    ]
    examples_df = severity_examples(create_df(spark, "syslog_stored", rows))
    dns_row, empty_row = classify(
        examples_df, load_model(spark, root, "log_severity")
    ).collect()
    assert dns_row.predicted == "debug" and empty_row.predicted in SEVERITIES


def test_threat_type_model_beats_baseline(spark, data_dir):
    result = queries.predict_threat_type(spark, data_dir)
    assert_beats_majority_baseline(result)
    assert result.where("(probability BETWEEN 0 AND 1) IS NOT TRUE").isEmpty()
    sql = """
        SELECT partition_id, sequence_number, record_position, ThreatType FROM stream_records
        WHERE Type = 'ThreatIntelligenceIndicator' AND delivery = 1
          AND (ThreatType IS NULL OR enqueued_time >= '2024-03-22')"""
    _, unseen_rows = run_duckdb(data_dir, prepend_shared_views(sql))
    assert_same_rows(result.drop("predicted", "probability"), unseen_rows)


def test_single_class_model_always_predicts_that_class(spark):
    df = spark.createDataFrame(
        [(["a"], "it's"), ([], None)], "terms array<string>, label string"
    )
    result = classify(df, train_classifier(df)).select("predicted", "probability")
    assert collect_tuples(result) == [("it's", 1.0)] * 2


def test_classifier_keeps_all_labels_and_rare_terms(spark):
    examples_df = (
        spark.range(900)
        .selectExpr("id % 300 AS n")
        .selectExpr(
            "transform(sequence(1, 30), i -> n || ' ' || i) AS terms",
            "string(n) AS label",
        )
    )
    rare_df = spark.createDataFrame([(["seen once"], "7")], examples_df.schema)
    result = classify(
        examples_df.union(rare_df), train_classifier(examples_df.union(rare_df))
    )
    assert result.where("label = predicted").count() == 901


def test_domain_normalization_labels_and_holdout_split(spark, tmp_path):
    def make_dns_log(name: str, seconds: int) -> dict:
        return {
            "syslogmessage": f"dns_query name={name}",
            "eventtime_utc": timestamp_at(seconds),
        }

    def make_attribute(value: str, deleted: bool | None) -> dict:
        return {
            "attribute_type": "domain",
            "attribute_value": value,
            "attribute_deleted": deleted,
        }

    cutoff = 5 * 86400
    logs = [
        make_dns_log("WWW.Bad.test.", cutoff - 1),
        make_dns_log("bad.test", cutoff),
        make_dns_log("old.test", cutoff),
    ]
    attributes = [make_attribute(" BAD.test ", None), make_attribute("old.test", True)]
    dataset_dir = write_dataset(
        tmp_path, syslog_stored=logs, intel_attributes=attributes
    )
    scored_df = queries.score_suspicious_domains(spark, dataset_dir).drop("score")
    assert_same_rows(scored_df, [("bad.test", True, False), ("old.test", False, True)])


def test_domain_scores_meet_minimum_holdout_auc(spark, data_dir):
    holdout_rows = (
        queries.score_suspicious_domains(spark, data_dir).where("held_out").collect()
    )
    listed, unlisted = (
        [r.score for r in holdout_rows if r.listed is label] for label in (True, False)
    )
    u_statistic = sum((a > b) + (a == b) / 2 for a in listed for b in unlisted)
    assert u_statistic / (len(listed) * len(unlisted)) >= 0.65


def assert_valid_clusters(
    result, rows: list[dict], num_clusters: int
) -> tuple[float, float]:
    """Check counts and distances, and return the within-cluster and total sums of squares."""
    counts = defaultdict(Counter)
    for row in rows:
        if row["computer"] is not None and row["facility"] is not None:
            counts[row["computer"]][row["facility"]] += 1
    hosts = result.collect()
    assert {h.computer: h.lines for h in hosts} == {
        host: host_counts.total()
        for host, host_counts in counts.items()
        if host_counts.total() >= 20
    }
    facilities = sorted(set().union(*counts.values()))
    profiles = np.array(
        [[counts[h.computer][f] / h.lines for f in facilities] for h in hosts]
    )
    labels = np.array([host.cluster_no for host in hosts])
    assert set(labels) == set(range(num_clusters))
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in labels])
    distances = np.linalg.norm(profiles - centroids, axis=1)
    assert [host.distance for host in hosts] == pytest.approx(distances, abs=1e-9)
    return (distances**2).sum(), ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_clusters_explain_at_least_half_the_variance(spark, data_dir):
    result = queries.cluster_host_behaviour(spark, data_dir)
    sse, baseline_sse = assert_valid_clusters(
        result, read_rows(data_dir, "syslog_stored"), 5
    )
    assert sse <= baseline_sse / 2


@pytest.mark.parametrize("facilities", [2, 300])
def test_identical_profiles_share_a_cluster(spark, facilities):
    mixed = [f"f{n}" for n in range(facilities)] * 10
    host_facilities = {
        "a": mixed,
        "twice a": mixed * 2,
        "b": ["f0"] * 20,
        "too few": ["other"] * 19,
    }
    rows = [
        {"computer": host, "facility": f}
        for host, names in host_facilities.items()
        for f in names
    ]
    sse, _ = assert_valid_clusters(
        cluster_hosts(create_df(spark, "syslog_stored", rows)), rows, 2
    )
    assert sse == pytest.approx(0)


def test_profiles_differing_only_in_rare_facilities_get_separate_clusters(spark):
    shared = [f"f{n}" for n in range(128)]
    host_facilities = {f"h{n}": [*shared, f"own{n}"] if n else shared for n in range(5)}
    rows = [
        {"computer": host, "facility": f}
        for host, names in host_facilities.items()
        for f in names
    ]
    assert_valid_clusters(
        cluster_hosts(create_df(spark, "syslog_stored", rows)), rows, 5
    )


def test_empty_clusters_are_filled(spark):
    assignments_df = spark.range(4).selectExpr(
        "array(double(id)) AS profile", "1 AS cluster_no"
    )
    assert {
        row.cluster_no for row in fill_empty_clusters(assignments_df, 3).collect()
    } == {0, 1, 2}


def test_forecast_beats_mean_baseline_without_data_leakage(spark, data_dir):
    hourly_counts = Counter(
        (
            row["facility"],
            row["timegenerated_utc"].replace(minute=0, second=0, microsecond=0),
        )
        for row in read_rows(data_dir, "syslog_stored")
        if row["facility"] is not None and row["timegenerated_utc"]
    )
    baseline = Counter()
    for (facility, hour), line_count in hourly_counts.items():
        if hour < TRAINING_END:
            baseline[facility] += line_count / 504
    result = collect_tuples(queries.forecast_log_volume(spark, data_dir))
    assert len(result) == 168 * len(baseline)
    assert all(
        actual == hourly_counts[f, hour] and forecast >= 0
        for f, hour, actual, forecast in result
    )
    high_volume = [
        (actual, forecast, baseline[f])
        for f, _, actual, forecast in result
        if baseline[f] >= 5
    ]
    assert (
        0
        < sum(abs(a - f) for a, f, _ in high_volume)
        <= 0.9 * sum(abs(a - b) for a, _, b in high_volume)
    )

    history_df = load(spark, data_dir, "syslog_stored").where(
        f"timegenerated_utc < '{TRAINING_END}'"
    )
    forecast_df = forecast_week(history_df, TRAINING_END).drop("actual_lines")
    assert_same_rows(
        forecast_df,
        [(facility, hour, forecast) for facility, hour, _, forecast in result],
    )


def test_forecast_has_no_lookback_limit(spark):
    rows = [{"facility": "f", "timegenerated_utc": timestamp_at(-70 * 86400)}] * 2
    forecast_df = forecast_week(
        create_df(spark, "syslog_stored", rows), timestamp_at(0)
    )
    assert forecast_df.count() == 168
    assert_same_rows(
        forecast_df.where("forecast_lines > 0"), [("f", timestamp_at(0), 0, 2.0)]
    )


def test_day_without_logs_is_scored_as_anomalous(spark):
    days = [day for day in range(10) if day != 4]
    rows = [
        {"computer": "h", "timegenerated_utc": timestamp_at(day * 86400)}
        for day in days
    ] * 150
    top = (
        host_day_scores(create_df(spark, "syslog_stored", rows))
        .sort("score")
        .collect()[-1]
    )
    assert (top.log_day, top.lines) == (
        timestamp_at(4 * 86400).date(),
        0,
    ) and top.score > 3


def test_injected_burst_has_highest_anomaly_score(spark):
    def make_logs(host, day, action, count):
        return [
            {
                "computer": host,
                "timegenerated_utc": timestamp_at(day * 86400),
                "syslogmessage": action,
            }
        ] * count

    rows = make_logs("quiet", 5, "login_failed", 30) + make_logs("new", 13, None, 500)
    for day in range(14):
        rows += make_logs("quiet", day, "dns_query", 10 + day % 3)
        rows += make_logs("noisy", day, "login_failed", 100 + 40 * (day % 4))
    top, *others = (
        host_day_scores(create_df(spark, "syslog_stored", rows))
        .sort("score", ascending=False)
        .collect()
    )
    assert (top.computer, top.log_day) == ("quiet", timestamp_at(5 * 86400).date())
    assert (top.strangest_activity, top.observed_lines) == ("login_failed", 30)
    assert top.score > 3 and len(others) == 28 and all(row.score < 1 for row in others)


@pytest.mark.parametrize("dataset", ["data_dir", "hostile_dir"])
def test_templates_and_variables_reconstruct_every_message(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    result = queries.mine_log_templates(spark, dataset_dir).collect()
    for row in result:
        literals = row.template.split("<*>")
        reconstructed = "".join(
            map("".join, zip(literals, [*row.variables, ""], strict=True))
        )
        assert reconstructed == row.line
    sql = f"SELECT syslogmessage FROM log_fields WHERE activity NOT IN {ACTIONS}"
    _, free_text = run_duckdb(dataset_dir, prepend_shared_views(sql))
    lines = (
        pair
        for (message,) in free_text
        for pair in enumerate(message.split("\n"), start=1)
    )
    expected = [
        (line_no, text) for line_no, line in lines if (text := line.strip(" \t\r"))
    ]
    assert_same_rows([(row.line_no, row.line) for row in result], expected)


def test_sample_messages_produce_few_templates(spark, data_dir):
    templates = {
        row.template for row in queries.mine_log_templates(spark, data_dir).collect()
    }
    assert "job <*> finished with code <*> after <*> s" in templates
    assert len(templates) < 60
