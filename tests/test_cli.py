import json

import pytest

from tests.file_builders import build_csv_bytes, line
from vigilake.cli import main


@pytest.fixture
def run(spark, capsys):
    def run_cli(*argv) -> list[dict]:
        assert main([str(argument) for argument in argv], spark) == 0
        return [json.loads(text) for text in capsys.readouterr().out.splitlines()]

    return run_cli


def test_ingests_logs_and_runs_sql_and_named_queries(run, tmp_path, root):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (tmp_path / "a.csv").write_bytes(build_csv_bytes([line(1), line(2)]))
    (landing_dir / "b.csv").write_bytes(
        build_csv_bytes([line(2, "conn_deny src=x"), line(3)])
    )

    assert run("ingest-export", tmp_path / "a.csv", root) == [{"syslog": "create"}]
    assert run("ingest-files", landing_dir, root) == [{"outcome": "loaded", "count": 1}]
    (row,) = run("preview", root, "syslog", "--rows", 1)
    assert row["TimeGenerated_UTC"] == "2024-03-10T02:30:00"
    sql = "SELECT record_id AS id FROM syslog WHERE computer = :host ORDER BY id"
    page = run("sql", root, sql, "--value", "host=gw", "--page", 2, "--page-size", 2)
    assert page == [{"row_no": 3, "id": 3}]
    assert run("run", "heavy_hitter_sources", root) == [
        {"src": "x", "estimated_lines": 1, "total_lines": 1}
    ]


def test_ingests_events_and_quarantines_malformed_responses(run, tmp_path, root):
    event = {
        "id": "1",
        "Org": {"id": "2"},
        "Feed": [{"id": "9"}],
        "Attribute": [{"id": "3"}, {}],
    }
    (tmp_path / "1.json").write_text(json.dumps({"Event": event}, indent=1))
    # Synthetic truncated response.
    (tmp_path / "2.json").write_text('{"Event": {"id"')

    (created,) = run("ingest-events", tmp_path / "*.json", root)
    (merged,) = run("ingest-events", tmp_path / "*.json", root)
    assert set(created.values()) == {"create"}
    assert merged == {**dict.fromkeys(created, "merge"), "intel/orgcs": "append"}
    assert "intel/feeds" not in run("tables", root)[0]["tables"]
    assert run("sql", root, "SELECT status FROM intel_rejected_responses") == [
        {"status": "malformed"}
    ]
    assert run("sql", root, "SELECT position FROM intel_rejected_elements") == [
        {"position": 1}
    ]


def test_routes_stream_records_by_type(run, spark, tmp_path, root):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "1.json").write_text(
        json.dumps({"body": '{"records": [{"Type": "A B"}]}'})
    )
    run("ingest-stream", "json", root, "--option", f"path={tmp_path / 'in'}")
    run("sql", root, "SELECT table_name FROM records", "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).first().table_name == "A_B"
    assert len(run("compact", root, "records")[0]["unused_folders"]) == 1
    assert run("sql", root, "SELECT Type FROM records_A_B") == [{"Type": "A B"}]


def test_errors_return_nonzero_exit_code(spark, capsys, root):
    for argv, expected_error in (
        (["preview", root, "absent"], "there is no table"),
        (["tables", root], "there is no table root"),
        (["ingest-export", f"{root}/absent.csv", root], "PATH_NOT_FOUND"),
    ):
        assert main(argv, spark) == 1
        assert expected_error in capsys.readouterr().err


def test_lists_available_queries(capsys):
    assert main(["queries"]) == 0
    assert "silent_hosts" in capsys.readouterr().out
