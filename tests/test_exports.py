import json
import os
from datetime import datetime

import pytest

from tests.file_builders import (
    HEADER,
    build_columnar_bytes,
    build_csv_bytes,
    line,
    build_sheet_xml,
    build_xlsx_bytes,
)
from tests.support import assert_same_rows, get_executed_plan, read_rows, collect_tuples
from vigilake.errors import (
    ColumnNameCollisionError,
    MissingConnectorError,
    SchemaMismatchError,
    UnsupportedFormatError,
)
from vigilake.logs import queries
from vigilake.logs.exports import ingest_syslog, read_log_export
from vigilake.logs.landed_files import upsert_landed_files
from vigilake.operators.normalize import (
    clean_column_names,
    local_times_to_utc,
    normalize_export,
)
from vigilake.schemas import LOG_LINE
from vigilake.sources.connectors import read_connector_exports
from vigilake.sources.queries import scan_connector_exports
from vigilake.sources.readers import CONNECTORS, scan_by_extension
from vigilake.storage.catalog import read_table

UTC_TIME = datetime(2024, 3, 10, 2, 30)
TYPED_LOG_ROW = (
    7,
    UTC_TIME,
    UTC_TIME,
    "gw",
    "10.0.0.1",
    "auth",
    "info",
    "p",
    1,
    2.5,
    " m ",
)


@pytest.fixture
def export(tmp_path):
    def write_export(name: str, content: bytes) -> str:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
        return str(tmp_path / name)

    return write_export


def read_messages(spark, root):
    return sorted(
        collect_tuples(
            read_table(spark, root, "syslog").select("record_id", "syslogmessage")
        )
    )


def test_column_name_cleaning_preserves_case_and_commas(spark):
    df = spark.range(1).selectExpr("1 AS `Duration (ms)`", "2 AS `a.b [x, y]\t\n`")
    assert clean_column_names(df).columns == ["Duration_ms", "a.b_x,_y"]
    assert normalize_export(normalize_export(df)).columns == ["Duration_ms", "a.b_x,_y"]


def test_converts_each_local_time_column_to_utc_once(spark):
    df = spark.range(1).selectExpr(
        "'2024-03-10 06:30:00' AS `text [Abu Dhabi, Muscat]`",
        "'2024-03-10T04:30:00+02:00' AS `offset [Abu Dhabi, Muscat]`",
        "TIMESTAMP_NTZ '2024-03-10 06:30:00' AS `wall [Abu Dhabi, Muscat]`",
        "TIMESTAMP '2024-03-10 02:30:00Z' AS `instant [Abu Dhabi, Muscat]`",
        "'n/a' AS `bad [Abu Dhabi, Muscat]`",
    )
    utc_df = local_times_to_utc(df)
    assert utc_df.columns[0] == "text [UTC]"
    assert collect_tuples(utc_df) == [(*[UTC_TIME] * 4, None)]


def test_custom_time_zone_labels_accept_region_ids(spark):
    df = spark.range(1).selectExpr("'2024-07-01 12:00:00' AS `At [Paris]`")
    assert collect_tuples(normalize_export(df, {"[Paris]": "Europe/Paris"})) == [
        (datetime(2024, 7, 1, 10),)
    ]


@pytest.mark.parametrize(
    "extension", ["CSV", "json", "jsonl", "parquet", "orc", "xlsx", "xml"]
)
def test_selects_reader_by_file_extension(spark, export, extension):
    row = dict(zip(HEADER, line(7, " m ")))
    names = "Record_Id TimeGenerated_UTC EventTime_UTC Computer HostIP Facility Severity_Level"
    tags = f"{names} ProcessName ProcessID Duration_ms SyslogMessage".split()
    xml_record = "".join(
        f"<{tag}>{value}</{tag}>" for tag, value in zip(tags, TYPED_LOG_ROW)
    )
    contents = {
        "CSV": build_csv_bytes([row.values()], ending="\r\n"),
        "json": json.dumps([row]).encode(),
        "jsonl": json.dumps(row).encode(),
        "parquet": build_columnar_bytes(
            "parquet", {name: [value] for name, value in row.items()}
        ),
        "orc": build_columnar_bytes(
            "orc", {name: [value] for name, value in row.items()}
        ),
        "xlsx": build_xlsx_bytes(build_sheet_xml([row, row.values()])),
        "xml": f"<Records><Record>{xml_record}</Record></Records>".encode(),
    }
    path = export(f"a.b.{extension}", contents[extension])
    assert collect_tuples(read_log_export(spark, path)) == [TYPED_LOG_ROW]


def test_reads_text_as_one_row_per_line(spark, export):
    assert collect_tuples(scan_by_extension(spark, export("a.txt", b"one\ntwo\n"))) == [
        ("one",),
        ("two",),
    ]


@pytest.mark.parametrize("path", ["a.csv.bak", "csv", "folder.csv/file"])
def test_rejects_unsupported_extensions(spark, path):
    with pytest.raises(UnsupportedFormatError):
        scan_by_extension(spark, path)


def test_reads_avro_in_one_scan_and_isolates_corrupt_files(spark, tmp_path, export):
    logs_df = normalize_export(
        spark.createDataFrame([line(7, " m ")], HEADER)
    ).coalesce(1)

    def build_avro_bytes(name: str, df) -> bytes:
        df.write.save(str(tmp_path / name), CONNECTORS["avro"][0][-1])
        return next((tmp_path / name).glob("part-*")).read_bytes()

    valid_avro = build_avro_bytes("whole", logs_df)
    # The corrupt file contents are synthetic.
    cases = {
        "a.AVRO": (valid_avro, "ok"),
        "b.avro": (
            build_avro_bytes(
                "reordered", logs_df.select(*map(str.upper, logs_df.columns[::-1]))
            ),
            "ok",
        ),
        "block.avro": (valid_avro[:-1], "unreadable"),
        "header.avro": (valid_avro[:40], "unreadable"),
        "text.avro": (b"no container", "unreadable"),
        "a.xls": (b"x", "no_reader"),
        "a.delta/day=1/part": (b"x", "no_reader"),
        "a.csv": (b"x", "unsupported"),
    }
    for name, (content, _) in cases.items():
        export(f"in/{name}", content)
    export("in/none.avro", build_avro_bytes("none", logs_df.limit(0)))
    result = read_connector_exports(spark, str(tmp_path / "in")).drop("file_id")
    assert_same_rows(
        result,
        [
            (
                name.split("/")[0],
                status,
                *(TYPED_LOG_ROW if status == "ok" else [None] * 11),
            )
            for name, (_, status) in cases.items()
        ],
    )
    assert (
        get_executed_plan(result).split("== Initial Plan ==")[0].count("FileScan avro")
        == 1
    )


def test_sample_avro_batch_scan_matches_per_file_reads(spark, data_dir, export):
    def read_avro_rows(file: dict) -> list[tuple]:
        path = export(f"{file['file_id']}.avro", file["content"])
        return [
            (file["file_id"], *row)
            for row in collect_tuples(read_log_export(spark, path))
        ]

    landed_files = read_rows(data_dir, "connector_files")
    avro_files = [f for f in landed_files if f["file_name"].lower().endswith(".avro")]
    result = scan_connector_exports(spark, data_dir)
    unreadable_ids = {
        row.file_id for row in result.where("status = 'unreadable'").collect()
    }
    # A complete Avro file ends with the sync marker that follows the header's zero terminator.
    valid_files = [f for f in avro_files if b"\0" + f["content"][-16:] in f["content"]]
    assert valid_files and unreadable_ids == {
        f["file_id"] for f in avro_files if f not in valid_files
    }
    expected = [row for file in valid_files for row in read_avro_rows(file)]
    assert_same_rows(result.where("status = 'ok'").drop("status"), expected)


def test_missing_connector_error_names_required_package(spark, export):
    for extension, package in (("delta", "delta-spark"), ("xls", "spark-excel")):
        with pytest.raises(MissingConnectorError, match=package):
            scan_by_extension(spark, export(f"b.{extension}", b"x"))


def test_create_keeps_duplicates_and_merge_keeps_last_row_per_key(spark, export, root):
    first_path = export(
        "1.csv",
        build_csv_bytes([line(1, "a"), line(1, "b"), line(2, "c"), line(2, "d")]),
    )
    export("2.csv/part-10", build_csv_bytes([line(1, "f"), line(1, "g")]))
    second_path = export(
        "2.csv/part-9", build_csv_bytes([line(1, "e"), line(3, "h")])
    ).rpartition("/")[0]
    actions = [
        ingest_syslog(spark, path, root, partitions=3)
        for path in (first_path, second_path, first_path)
    ]
    assert actions == ["create", "merge", "skip"]
    assert read_messages(spark, root) == [(1, "g"), (2, "c"), (2, "d"), (3, "h")]


def test_overwritten_json_export_is_upserted_by_record_id(spark, export, root):
    for mtime, rows in enumerate(
        ([line(1, "a"), line(2, "b")], [line(2, "c")]), start=1
    ):
        path = export(
            "a.json", json.dumps([dict(zip(HEADER, row)) for row in rows]).encode()
        )
        os.utime(path, (mtime, mtime))
        ingest_syslog(spark, path, root)
    assert read_messages(spark, root) == [(1, "a"), (2, "c")]


@pytest.mark.parametrize("name", ["crlf.csv", "lf.csv", "a.json", "a.orc", "a.xml"])
def test_single_file_and_batch_loads_preserve_source_values(
    spark, tmp_path, export, name
):
    message = "x\r\ny\rz\n" if name != "a.xml" else "1e3"
    row = dict(zip(HEADER, line(7, message))) | {
        "Computer": "007",
        "ProcessName": "1.10",
    }
    typed_row = (
        *TYPED_LOG_ROW[:3],
        "007",
        *TYPED_LOG_ROW[4:7],
        "1.10",
        1,
        2.5,
        message,
    )
    ntz_row = row | dict.fromkeys(HEADER[1:3], datetime(2024, 3, 10, 6, 30))
    xml_record = "".join(
        f"<{tag}>{value}</{tag}>" for tag, value in zip(LOG_LINE.names, typed_row)
    )
    contents = {
        "crlf.csv": b"\xef\xbb\xbf"
        + build_csv_bytes([[], row.values()], ending="\r\n"),
        "lf.csv": build_csv_bytes([[], row.values()]),
        "a.json": json.dumps(row).encode(),
        "a.orc": build_columnar_bytes(
            "orc", {column: [value] for column, value in ntz_row.items()}
        ),
        "a.xml": f"<Records><Record>{xml_record}</Record></Records>".encode(),
    }
    ingest_syslog(spark, export(f"in/{name}", contents[name]), f"{tmp_path}/one")
    upsert_landed_files(spark, f"{tmp_path}/in", f"{tmp_path}/many")
    for root in (f"{tmp_path}/one", f"{tmp_path}/many"):
        assert collect_tuples(
            read_table(spark, root, "syslog").select(LOG_LINE.names)
        ) == [typed_row]


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
@pytest.mark.parametrize(
    ("last", "shared"), [("plain", True), ("two\r\n1,2\nlines", False)]
)
def test_splits_csv_into_partitions_unless_multiline(
    tuned_session, export, root, ending, last, shared
):
    session = tuned_session({"spark.sql.files.maxPartitionBytes": "8k"})
    messages = [*(f' "{number}", é ' for number in range(300)), last]
    rows = [[], *(line(number % 7, message) for number, message in enumerate(messages))]
    path = export("a.csv", b"\xef\xbb\xbf" + build_csv_bytes(rows, ending=ending))
    df = read_log_export(session, path)
    assert (df.rdd.getNumPartitions() > 1) == shared
    assert_same_rows(
        df,
        [(n % 7, *TYPED_LOG_ROW[1:-1], message) for n, message in enumerate(messages)],
    )

    ingest_syslog(session, export("first.csv", build_csv_bytes([line(0)])), root)
    ingest_syslog(session, path, root)
    assert dict(read_messages(session, root)) == {
        n % 7: message for n, message in enumerate(messages)
    }


def test_merge_keys_accept_raw_column_names(spark, export, root):
    for name, row in (("1.csv", line(1, "a")), ("2.csv", line(2, "b"))):
        ingest_syslog(
            spark,
            export(name, build_csv_bytes([row])),
            root,
            keys=["Computer", HEADER[1]],
        )
    assert read_messages(spark, root) == [(2, "b")]


def test_failed_load_leaves_table_unchanged(spark, export, root):
    ingest_syslog(spark, export("1.csv", build_csv_bytes([line(1, "a")])), root)
    with pytest.raises(ColumnNameCollisionError):
        ingest_syslog(
            spark,
            export("2.csv", build_csv_bytes([[*line(1), 1]], [*HEADER, "Computer"])),
            root,
        )
    with pytest.raises(SchemaMismatchError):
        ingest_syslog(
            spark, export("3.csv", build_csv_bytes([line(1)[:-1]], HEADER[:-1])), root
        )
    # The corrupt workbook is synthetic.
    with pytest.raises(Exception, match="unreadable workbook"):
        ingest_syslog(spark, export("4.xlsx", b"damaged"), root)
    for file_no, row in enumerate(([1], [*line(1), "extra cell"]), start=5):
        with pytest.raises(Exception, match="MALFORMED"):
            ingest_syslog(
                spark, export(f"{file_no}.csv", build_csv_bytes([line(2), row])), root
            )
    with pytest.raises(UnsupportedFormatError, match="text logs"):
        ingest_syslog(spark, export("7.txt", b"a line"), root)
    assert read_messages(spark, root) == [(1, "a")]


def test_overwrite_with_new_columns_requires_overwrite_schema(spark, data_dir, root):
    with pytest.raises(SchemaMismatchError):
        queries.overwrite_syslog_table(spark, data_dir, root, overwrite_schema=False)
    assert_same_rows(
        read_table(spark, root, "syslog"), read_table(spark, data_dir, "syslog_stored")
    )
