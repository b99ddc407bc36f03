"""Boundary tests for time windows, using synthetic logs and hand-computed expected results."""

import json

from tests.support import assert_same_rows, timestamp_at, write_dataset
from vigilake.detections.queries import login_after_failures, silent_hosts
from vigilake.streaming.queries import stream_attack_bursts, stream_match_logs

HOUR = 3600


def make_log_row(seconds: float, message: str = "", computer: str = "h") -> dict:
    timestamps = dict.fromkeys(
        ["eventtime_utc", "timegenerated_utc"], timestamp_at(seconds)
    )
    return {
        "record_id": int(seconds),
        "computer": computer,
        "syslogmessage": message,
        **timestamps,
    }


def test_gap_of_exactly_thirty_minutes_does_not_split_burst(spark, tmp_path):
    logs = [
        make_log_row(seconds, "conn_deny src=s") for seconds in (0, 3600, 5401, 1800)
    ]
    bursts_df = stream_attack_bursts(spark, write_dataset(tmp_path, syslog_stored=logs))
    assert_same_rows(
        bursts_df,
        [
            ("s", timestamp_at(0), timestamp_at(3600), 0, 3),
            ("s", timestamp_at(5401), timestamp_at(5401), 0, 1),
        ],
    )


def test_ten_minute_login_lookback_includes_both_bounds(spark, tmp_path):
    logs = [
        make_log_row(t, f"login_failed src=s user=u{t}")
        for t in (-1, 0, 5, 5, 300, 600, 601)
    ]
    logs += [make_log_row(t, "login_ok src=s user=root") for t in (600, 606)]
    result_df = login_after_failures(spark, write_dataset(tmp_path, syslog_stored=logs))
    assert_same_rows(
        result_df, [("h", "s", "root", timestamp_at(600), 5, 4, timestamp_at(0))]
    )


def test_logging_gap_of_exactly_twelve_hours_is_not_reported(spark, tmp_path):
    end = 24 * HOUR + 1
    logs = [make_log_row(0), make_log_row(12 * HOUR), make_log_row(end)]
    logs += [
        make_log_row(12 * HOUR + 1, computer="just in time"),
        make_log_row(12 * HOUR, computer="late"),
    ]
    assert_same_rows(
        silent_hosts(spark, write_dataset(tmp_path, syslog_stored=logs)),
        [
            (
                host,
                timestamp_at(12 * HOUR),
                timestamp_at(end),
                12 * HOUR + 1,
                host == "late",
            )
            for host in ("h", "late")
        ],
    )


def test_indicator_report_matches_logs_for_exactly_one_day(spark, tmp_path):
    report = {
        "Type": "ThreatIntelligenceIndicator",
        "Active": True,
        "TimeGenerated": str(timestamp_at(0)),
        "NetworkSourceIP": " a ",
    }
    messages = [
        {"body": json.dumps({"records": [report]}), "enqueued_time": timestamp_at(0)}
    ]
    logs = [
        make_log_row(t, "conn_allow dst=a") for t in (-1, 0, 24 * HOUR, 24 * HOUR + 1)
    ]
    data_dir = write_dataset(tmp_path, syslog_stored=logs, hub_messages=messages)
    expected = [(t, timestamp_at(t), "h", "a", timestamp_at(0)) for t in (0, 24 * HOUR)]
    assert_same_rows(stream_match_logs(spark, data_dir), expected)
