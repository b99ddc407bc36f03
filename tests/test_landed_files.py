import csv
import io
import json
import os
import random
import re
from datetime import datetime, timezone

import pytest

from tests import plain_files
from tests.file_builders import (
    HEADER,
    build_columnar_bytes,
    build_csv_bytes,
    line,
    build_sheet_xml,
    build_upload_rows,
    build_xlsx_bytes,
)
from tests.support import (
    assert_same_rows,
    timestamp_at,
    create_df,
    read_rows,
    collect_tuples,
    write_dataset,
)
from vigilake.logs import queries as logs
from vigilake.logs.landed_files import archive_landed_files, upsert_landed_files
from vigilake.logs.text_files import append_text_logs
from vigilake.schemas import LOG_LINE
from vigilake.sources import queries as sources
from vigilake.sources.cells import FILE_ORDER_COLUMNS
from vigilake.sources.csv_schemas import describe_csv_columns
from vigilake.sources.landed import get_file_status, parse_files, read_cells
from vigilake.sources.landing import land_files, list_landed_files
from vigilake.sources.text_logs import read_numbered_lines
from vigilake.sources.workbook import read_first_sheet
from vigilake.storage.catalog import read_table
from vigilake.storage.table import Table

UTC_TIME = datetime(2024, 3, 10, 2, 30)


@pytest.fixture(scope="module")
def sheets(data_dir):
    """Return (file_id, extension, sheet) per readable tabular sample file, in landing order."""
    files = sorted(
        read_rows(data_dir, "export_files"),
        key=lambda f: (f["landed_at"], f["file_id"]),
    )
    parsed = ((f, plain_files.read_file(f["file_name"], f["content"])) for f in files)
    return [
        (f["file_id"], f["file_name"].split(".")[-1].lower(), s) for f, s in parsed if s
    ]


@pytest.fixture
def land(spark, tmp_path):
    def land(contents: dict[str, bytes]) -> str:
        return land_files(
            create_df(spark, "export_files", build_upload_rows(contents)),
            str(tmp_path / "in [1]"),
        )

    return land


def test_splits_large_columnar_files_and_preserves_row_order(spark, land):
    ids = random.Random(1).sample(range(10**9), 3000)
    parquet_bytes = build_columnar_bytes(
        "parquet", {"Record Id": ids}, row_group_size=700
    )
    orc_bytes = build_columnar_bytes(
        "orc", {"Record Id": ids}, stripe_size=1024, batch_size=500
    )
    # Inject synthetic corruption into the first row group only.
    corrupt_bytes = parquet_bytes[:4] + b"\xff" * 64 + parquet_bytes[68:]
    landing_dir = land(
        {"a.parquet": parquet_bytes, "b.orc": orc_bytes, "c.parquet": corrupt_bytes}
    )

    parsed = parse_files(
        list_landed_files(spark, landing_dir),
        read_cells(spark, landing_dir, part_bytes=3000),
    )
    assert_same_rows(
        parsed.files.selectExpr("file_name", "status", "good_rows", "header"),
        [
            ("a.parquet", "ok", 3000, ["record_id"]),
            ("b.orc", "ok", 3000, ["record_id"]),
            ("c.parquet", "unreadable", None, ["record_id"]),
        ],
    )
    for name in ("a.parquet", "b.orc"):
        ordered_df = parsed.rows.where(f"stored_name = '{name}'").orderBy(
            *FILE_ORDER_COLUMNS
        )
        actual_ids, block_starts = zip(
            *collect_tuples(ordered_df.select("record_id", "block_start"))
        )
        assert list(actual_ids) == ids and len(set(block_starts)) > 2


def test_sample_batch_upsert_matches_sequential_loads(spark, data_dir, sheets):
    expected = [tuple(row.values()) for row in read_rows(data_dir, "syslog_stored")]
    for _, _, sheet in sheets:
        if not sheet.clashes() and (
            not sheet.header or set(LOG_LINE.names) <= set(sheet.keys())
        ):
            latest_by_id = {row[0]: row for row in sheet.typed()}
            expected = [
                row for row in expected if row[0] is None or row[0] not in latest_by_id
            ]
            expected += latest_by_id.values()
    assert_same_rows(logs.ingest_syslog_files(spark, data_dir), expected)


def test_archives_all_rows_of_valid_sample_files(spark, data_dir, sheets):
    columns = [*LOG_LINE.names, "collector_site"]
    expected = [
        (file_id, *row)
        for file_id, _, s in sheets
        if not s.clashes()
        for row in s.typed(columns)
    ]
    assert_same_rows(logs.append_landed_files(spark, data_dir), expected)


def test_counts_valid_and_malformed_rows_in_sample_files(spark, data_dir, sheets):
    status_df = sources.landed_file_status(spark, data_dir).where(
        "status = 'ok' AND extension != 'txt'"
    )
    expected = [
        (file_id, len(sheet.rows), sheet.malformed) for file_id, _, sheet in sheets
    ]
    assert_same_rows(
        status_df.select("file_id", "good_rows", "malformed_rows"), expected
    )


def test_reads_sample_workbooks_and_reports_unreadable_files(
    spark, data_dir, sheets, root
):
    expected = [
        (file_id, row_no, *row)
        for file_id, extension, sheet in sheets
        if extension == "xlsx"
        for row_no, row in enumerate(sheet.typed(), start=2)
    ]
    assert_same_rows(sources.scan_excel_exports(spark, data_dir, root), expected)
    workbooks = [
        f
        for f in read_rows(data_dir, "export_files")
        if f["file_name"].endswith(".xlsx")
    ]
    unreadable_ids = {f["file_id"] for f in workbooks} - {
        file_id for file_id, _, _ in sheets
    }
    assert {
        row[0]
        for row in collect_tuples(read_table(spark, root, "unreadable_workbooks"))
    } == unreadable_ids


def test_infers_sample_csv_schemas(spark, data_dir, sheets):
    type_checks = {
        "empty": lambda cell: False,
        "integer": re.compile(r"-?\d{1,18}").fullmatch,
        "number": re.compile(r"-?\d{1,18}(\.\d+)?").fullmatch,
        "timestamp": plain_files.read_time,
        "string": bool,
    }
    expected = []
    for file_id, _, sheet in (entry for entry in sheets if entry[1] == "csv"):
        for index, (name, key) in enumerate(zip(sheet.header, sheet.keys())):
            cells = [row[index][1] for row in sheet.rows if row[index][1]]
            inferred_type = next(
                dtype for dtype, check in type_checks.items() if all(map(check, cells))
            )
            cleaned_name = re.sub(
                r"[][()\t\n]", "", name.replace("Abu Dhabi, Muscat", "UTC")
            )
            cleaned_name = cleaned_name.replace(" ", "_")
            expected.append(
                (
                    file_id,
                    index + 1,
                    name,
                    cleaned_name,
                    sheet.keys().count(key) > 1,
                    len(cells),
                    inferred_type,
                )
            )
    assert_same_rows(sources.infer_csv_schemas(spark, data_dir), expected)


def test_reports_status_of_edge_case_and_corrupt_files(spark, tmp_path):
    parquet_bytes = build_columnar_bytes(
        "parquet", {"a": [1, 2], "nested": [[1], None]}
    )
    # The corrupt file contents are synthetic.
    cases = {
        "_hidden.CSV": (
            b"\xef\xbb\xbf\r\na,b\r\n\r\n1,2\r\n1\r\n1,2,\r\n,",
            "ok",
            2,
            2,
        ),
        "../up: 50%+é*.csv": (b'a\n"x\n""y"""\n""\n5" disk\n', "ok", 3, 0),
        "long" * 90 + ".csv": (b"a,b", "ok", 0, 0),
        ".csv": (b"a\n1", "ok", 1, 0),
        "open.csv": (b'a,b\n1,"cut\noff', "unreadable", None, None),
        "latin.csv": (b"a\n\xe9", "unreadable", None, None),
        "empty.csv": (b"", "unreadable", None, None),
        "empty.json": (b"", "ok", 0, 0),
        "a.jsonl": (
            b'{}\r\n \n[{},{"a":[]}]\n[]\n[{},1]\nnull\n[null]\n{},{}\n{} x\n{"a"',
            "ok",
            3,
            6,
        ),
        "a.txt": (b"a\n\n \nb\rc", "ok", 3, 0),
        "latin.txt": (b"a\n\xe9", "unreadable", None, None),
        "a.xml": (b"<R><Record/><Record><a>1</a></Record></R>", "ok", 2, 0),
        "none.xml": (b"<R/>", "ok", 0, 0),
        "cut.xml": (b"<R><Record><a>1</a></Record>", "unreadable", None, None),
        "a.parquet": (parquet_bytes, "ok", 2, 0),
        "cut.parquet": (parquet_bytes[:-9], "unreadable", None, None),
        "cut.orc": (
            build_columnar_bytes("orc", {"a": [1]})[:-9],
            "unreadable",
            None,
            None,
        ),
        "text.xlsx": (b"not a workbook", "unreadable", None, None),
        "a.AVRO": (b"x", "no_reader", None, None),
        "a.csv.gz": (b"x", "unsupported", None, None),
        "csv": (b"a\n1", "unsupported", None, None),
        "dot.": (b"x", "unsupported", None, None),
    }
    files = build_upload_rows({name: case[0] for name, case in cases.items()})
    status_df = sources.landed_file_status(
        spark, write_dataset(tmp_path, export_files=files)
    )
    expected = [(name, *case[1:]) for name, case in cases.items()]
    assert_same_rows(status_df.drop("file_id", "extension"), expected)


def test_csv_cells_round_trip_with_minimal_and_full_quoting(spark, land):
    rng = random.Random(3)
    rows = [
        ["".join(rng.choices('a ,"\r\n\\é\0', k=rng.randrange(6))) for _ in "abc"]
        for _ in range(400)
    ]
    rows.append(["x", '"\n' * 200_000, "y" * 300_000])
    contents = {}
    for name, quoting in (("least.csv", csv.QUOTE_MINIMAL), ("all.csv", csv.QUOTE_ALL)):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([list("abc"), *rows])
        contents[name] = buffer.getvalue().encode()
    cells_df = (
        read_cells(spark, land(contents))
        .where("kind != 'header'")
        .select("row_no", "cells")
    )
    assert_same_rows(cells_df, 2 * list(enumerate(rows, start=1)))


def test_validates_and_parses_large_csv_files(spark, tmp_path):
    valid_csv = b"a,b\r\n" + (b'"x\r\ny",' + b"z" * 8000 + b"\r\n") * 8500
    # The corrupt trailing rows are synthetic.
    for name, suffix in {"whole": b"", "cut": b'1,"open', "latin": b"1,\xe9"}.items():
        (tmp_path / f"{name}.csv").write_bytes(valid_csv + suffix)
    assert_same_rows(
        get_file_status(spark, str(tmp_path)).select("file_name", "good_rows"),
        [("whole.csv", 8500), ("cut.csv", None), ("latin.csv", None)],
    )
    cells_df = read_cells(
        spark, str(tmp_path), where="_metadata.file_name = 'whole.csv'"
    )
    assert collect_tuples(
        cells_df.where("kind = 'row'").selectExpr("cells[0]").distinct()
    ) == [("x\r\ny",)]
    column_stats_df = describe_csv_columns(spark, str(tmp_path)).select(
        "file_name", "filled_cells"
    )
    assert collect_tuples(column_stats_df) == [("whole.csv", 8500)] * 2


def test_all_formats_parse_to_same_typed_row(spark, land):
    local_col = HEADER[1]
    utc_col = "EventTime [UTC]"
    message = ' a,"b"\n '
    row = {
        "Record Id": 7,
        local_col: "2024-03-10 06:30:00",
        utc_col: str(UTC_TIME),
        "SyslogMessage": message,
    }
    row["ProcessID"] = "many"
    columns = {name: [value] for name, value in row.items()}
    ntz_columns = {**columns, local_col: [datetime(2024, 3, 10, 6, 30)]}
    xml_timestamps = "".join(
        f"<{n}_UTC>{UTC_TIME}</{n}_UTC>" for n in ("TimeGenerated", "EventTime")
    )
    xml_record = f"<Record_Id>7</Record_Id>{xml_timestamps}<SyslogMessage>{message}</SyslogMessage>"
    readable_files = {
        "a.csv": build_csv_bytes([row.values(), ["short"]], list(row)),
        "a.json": json.dumps([row]).encode(),
        "a.xml": f"<R><Record>{xml_record}</Record></R>".encode(),
        "a.xlsx": build_xlsx_bytes(
            build_sheet_xml([row, {**row, local_col: 45361.2708333333}.values()])
        ),
        "a.orc": build_columnar_bytes("orc", ntz_columns),
        "a.parquet": build_columnar_bytes("parquet", ntz_columns),
        "b.parquet": build_columnar_bytes(
            "parquet", {**columns, local_col: [UTC_TIME.replace(tzinfo=timezone.utc)]}
        ),
    }
    # Simulate corrupt files by truncating readable ones.
    truncated_files = {
        f"cut.{name[2:]}": readable_files[name][:-20]
        for name in ("a.parquet", "a.orc", "a.xml")
    }
    landing_dir = land({**readable_files, **truncated_files})
    parsed = parse_files(
        list_landed_files(spark, landing_dir), read_cells(spark, landing_dir)
    )

    expected = (7, UTC_TIME, UTC_TIME, *[None] * 7, message)
    assert_same_rows(
        parsed.rows.select("stored_name", *LOG_LINE.names),
        [(n, *expected) for n in readable_files],
    )
    assert [(name, raw.strip()) for name, raw in collect_tuples(parsed.malformed)] == [
        ("a.csv", "short")
    ]
    assert_same_rows(
        parsed.files.where("status != 'ok'").select("file_name"),
        [(n,) for n in truncated_files],
    )


def test_xml_namespaces_float_ids_and_binary_columns_do_not_drop_rows(spark, land):
    landing_dir = land(
        {
            "a.xml": b'<R xmlns="urn:logs"><Record><Record_Id>5000000001</Record_Id></Record></R>',
            "a.parquet": build_columnar_bytes(
                "parquet", {"Record Id": [5000000002.0], "raw": [b"\xff"]}
            ),
        }
    )
    result = parse_files(
        list_landed_files(spark, landing_dir), read_cells(spark, landing_dir)
    ).rows
    assert_same_rows(result.select("record_id"), [(5000000001,), (5000000002,)])


def test_reads_large_single_line_json_array(spark, land):
    records = [{"Record Id": n, "SyslogMessage": "é" * 40} for n in range(100_000)]
    cells_df = read_cells(
        spark, land({"a.json": json.dumps(records, ensure_ascii=False).encode()})
    )
    assert cells_df.where("kind = 'row' AND cells[0] = item_no").count() == len(records)


def test_landing_does_not_overwrite_existing_file(land):
    landing_dir = land({"a.txt": b"first"})
    with open(os.path.join(landing_dir, "b.txt"), "wb") as file:
        file.write(b"copied in")
    with pytest.raises(Exception, match="exists with other content"):
        land({"b.txt": b"uploaded"})


def test_listing_includes_empty_files_and_excludes_removed_files(spark, land, tmp_path):
    landing_dir = land({"empty.csv": b"", "done.csv": b"a"})
    os.rename(os.path.join(landing_dir, "done.csv"), tmp_path / "done.csv")
    assert collect_tuples(
        list_landed_files(spark, landing_dir).select("file_name", "bytes")
    ) == [("empty.csv", 0)]


def test_workbook_reader_handles_shared_strings_sparse_cells_and_1904_dates():
    shared_strings_xml = """<si><t>When</t></si>
                <si><r><t>a </t></r><r><t>b_x000D_</t></r><rPh><t>no</t></rPh></si>"""
    rows_xml = """<row r="1"><c r="A1" t="s"><v>0</v></c><c r="AB1" t="str"><v>Text</v></c></row>
              <row r="4"><c r="AB4" t="s"><v>1</v></c><c r="AC4"><v>9</v></c></row>
              <row><c><v>1.50000001</v></c><c r="AB5"><v>5.0E9</v></c></row>
              <row><c><v>1E300</v></c><c r="AB6" t="e"><v>#N/A</v></c></row>"""
    content = build_xlsx_bytes(
        rows_xml, shared_strings_xml, '<workbookPr date1904="1"/>'
    )
    assert read_first_sheet(content, "When".__eq__) == (
        ["When", "Text"],
        [
            (4, [None, "a b\r"]),
            (5, ["1904-01-02T12:00:00.001000", "5000000000"]),
            (6, [None, None]),
        ],
    )


def test_line_numbers_continue_across_file_splits(land, tuned_session):
    lines = [f"line {n}" if n % 7 else "" for n in range(1, 500)]
    landing_dir = land({"a.txt": "\n".join(lines).encode(), "b.txt": b"\nlast"})
    session = tuned_session({"spark.sql.files.maxPartitionBytes": "300"})
    expected = [("a.txt", n, text) for n, text in enumerate(lines, start=1) if text]
    assert_same_rows(
        read_numbered_lines(session, landing_dir).drop("file_id"),
        [*expected, ("b.txt", 2, "last")],
    )


def test_upsert_recovers_from_failure_and_is_idempotent(spark, land, root, monkeypatch):
    landing_dir = land(
        {
            "z.csv": build_csv_bytes(
                [line(1, "old"), line(None, "a"), line(None, "b"), ["short"]]
            ),
            "a.csv": build_csv_bytes([line(1, "older in its file"), line(1, "new")]),
            "narrow.csv": build_csv_bytes([line(1)[:-1]], HEADER[:-1]),
            "clash.csv": build_csv_bytes([[*line(1), 2]], [*HEADER, "RECORD_ID"]),
            "notes.txt": b"text",
        }
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "upsert", lambda *args, **kwargs: 1 / 0)
        upsert_landed_files(spark, landing_dir, root)
    for _ in range(2):
        table = upsert_landed_files(spark, landing_dir, root)
        assert_same_rows(
            table.read().select("record_id", "syslogmessage"), [(1, "new"), (None, "b")]
        )
    assert table.version().number == 1
    outcomes_df = read_table(spark, root, "syslog_files").select(
        "file_name", "reject_reason"
    )
    assert dict(collect_tuples(outcomes_df)) == {
        "z.csv": None,
        "a.csv": None,
        "narrow.csv": "missing_columns",
        "clash.csv": "clashing_names",
        "notes.txt": "not_tabular",
    }
    assert collect_tuples(
        read_table(spark, root, "syslog_malformed_rows").select("raw")
    ) == [("short",)]

    copied_path = os.path.join(landing_dir, "copied.csv")
    with open(copied_path, "wb") as file:
        file.write(build_csv_bytes([line(1, "newest"), line(None, "c")]))
    os.utime(copied_path, (1e9, 1e9))
    result = (
        upsert_landed_files(spark, landing_dir, root)
        .read()
        .select("record_id", "syslogmessage")
    )
    assert_same_rows(result, [(1, "newest"), (None, "b"), (None, "c")])


def test_archive_evolves_schema_without_rewriting_files(spark, land, root):
    archive = archive_landed_files(
        spark, land({"a.csv": build_csv_bytes([line(1), line(1)])}), root
    )
    initial_files = set(archive.read().inputFiles())
    new_uploads = {
        "b.csv": b"Record Id,Collector (site)\n2,north",
        "c.json": b'{"COLLECTOR site": "south"}',
    }
    archive_landed_files(spark, land(new_uploads), root)
    result = archive.read().select("record_id", "collector_site")
    assert_same_rows(result, [(1, None), (1, None), (2, "north"), (None, "south")])
    assert initial_files < set(archive.read().inputFiles())


def test_archive_retry_after_partial_write_does_not_duplicate_rows(
    spark, land, root, monkeypatch
):
    landing_dir = land(
        {"a.csv": build_csv_bytes([line(1)]), "b.csv": b"Record Id,Site\n2,north"}
    )
    original_append = Table.append

    def fail_on_new_column(table, df, **options):
        if "site" in df.columns:
            raise OSError("simulated stop")
        return original_append(table, df, **options)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated stop"):
        patch.setattr(Table, "append", fail_on_new_column)
        archive_landed_files(spark, landing_dir, root)
    result = (
        archive_landed_files(spark, landing_dir, root)
        .read()
        .select("record_id", "site")
    )
    assert_same_rows(result, [(1, None), (2, "north")])


def test_archives_wide_and_standard_schemas_in_one_batch(spark, land, root):
    wide_json = json.dumps({f"key{n}": n for n in range(501)}).encode()
    landing_dir = land({"a.csv": build_csv_bytes([line(1)]), "wide.json": wide_json})
    result = (
        archive_landed_files(spark, landing_dir, root)
        .read()
        .select("record_id", "key500")
    )
    assert_same_rows(result, [(1, None), (None, "500")])


def test_reloads_modified_file_with_unchanged_size(spark, tmp_path, root):
    (landing_dir := tmp_path / "in").mkdir()
    for mtime, message in enumerate(["wrong", "right"], start=1):
        (landing_dir / "a.csv").write_bytes(build_csv_bytes([line(1, message)]))
        os.utime(landing_dir / "a.csv", (mtime, mtime))
        table = upsert_landed_files(spark, str(landing_dir), root)
    assert collect_tuples(table.read().select("syslogmessage")) == [("right",)]


def test_text_log_append_is_idempotent_and_preserves_multiline_messages(
    spark, land, root, monkeypatch
):
    header = "1 2024-03-10T02:30:00Z gw sshd 7 - - "
    # The malformed lines and the non-UTF-8 file are synthetic.
    lines = [
        "\tlost",
        f"<38>{header}one",
        "\ttwo",
        "\t3",
        "",
        "\tlate",
        "junk",
        "\tof junk",
    ]
    lines += [f"<103>{header}", f"<184>{header}", "\tonly"]
    landing_dir = land(
        {"a.txt": "\n".join(lines).encode(), "b.txt": f"<1>{header}é".encode("latin-1")}
    )
    original_append = Table.append

    def fail_on_syslog_table(table, df, **options):
        return (
            1 / 0 if table.name == "syslog" else original_append(table, df, **options)
        )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Table, "append", fail_on_syslog_table)
        append_text_logs(spark, landing_dir, root)
    append_text_logs(spark, landing_dir, root)
    entries = [("auth", "info", "one\n\ttwo\n\t3"), (None, "debug", None)]
    entries += [("local7", "emerg", "\n\tonly")]
    assert_same_rows(
        append_text_logs(spark, landing_dir, root).read(),
        [
            (None, timestamp_at(0), UTC_TIME, "gw", None, f, s, "sshd", 7, None, m)
            for f, s, m in entries
        ],
    )
    malformed_df = read_table(spark, root, "syslog_junk_lines").select(
        "file_name", "line_no", "line"
    )
    assert_same_rows(malformed_df, [("a.txt", n, lines[n - 1]) for n in (1, 6, 7, 8)])
    outcomes_df = read_table(spark, root, "syslog_text_files").select(
        "file_name", "reject_reason"
    )
    assert dict(collect_tuples(outcomes_df)) == {"a.txt": None, "b.txt": "not_utf8"}
