import json

import pytest
from pyspark.sql import functions as F

from tests.support import assert_matches_sql, read_rows, collect_tuples
from vigilake.crosscheck import crosscheck_sql
from vigilake.errors import StatementError
from vigilake.operators.paging import PagedResult, paginate
from vigilake.operators.serialize import serialize_rows
from vigilake.plans import queries
from vigilake.plans.sql import run_sql, sql_page, stored_tables
from vigilake.storage.table import Table
from vigilake.streaming.messages import route_by_type


def test_bound_parameters_prevent_sql_injection(spark):
    tables = {"numbers": spark.range(3).selectExpr("string(id) AS n")}
    sql = "SELECT * FROM numbers WHERE n = :n"
    # The injection payloads are synthetic test data.
    for value, expected in (
        ("1", [("1",)]),
        ("1' OR '1'='1", []),
        ("\\' OR true --", []),
    ):
        assert collect_tuples(run_sql(spark, sql, tables, {"n": value})) == expected
    assert collect_tuples(
        run_sql(spark, "SELECT ipv4_number(?) AS n", args=["0.0.1.2"])
    ) == [(258,)]


@pytest.mark.parametrize(
    "text", ["SELEC 1", "SELECT * FROM nowhere", "SELECT :unbound"]
)
def test_invalid_sql_raises_statement_error(spark, text):
    with pytest.raises(StatementError):
        run_sql(spark, text)


@pytest.mark.parametrize(
    "text",
    [
        "INSERT OVERWRITE t SELECT 99L",
        "WITH new AS (SELECT 99L) INSERT INTO t SELECT * FROM new",
        "FROM range(1) INSERT OVERWRITE t SELECT 99L",
        "FROM range(1) INSERT INTO t SELECT 99L INSERT INTO t SELECT 98L",
        "EXECUTE IMMEDIATE 'INSERT OVERWRITE t SELECT 99L'",
        "BEGIN INSERT OVERWRITE t SELECT 99L; END",
        "DELETE FROM t",
        "UPDATE t SET id = 1",
        "SET spark.sql.ansi.enabled = true",
    ],
)
def test_run_sql_is_read_only(spark, tmp_path, root, text):
    source_df = spark.range(1)
    path = str(tmp_path / "source")
    source_df.write.parquet(path)
    Table(spark, root, "t").start_from(path, source_df.schema)
    with pytest.raises(StatementError, match="only queries"):
        run_sql(spark, text, stored_tables(spark, root, text))
    assert collect_tuples(spark.read.parquet(path)) == [(0,)]


def test_registered_tables_are_scoped_to_one_statement(spark):
    first_result = run_sql(
        spark, "SELECT * FROM fleeting", {"fleeting": spark.range(1)}
    )
    with pytest.raises(StatementError):
        run_sql(spark, "SELECT * FROM fleeting")
    assert collect_tuples(first_result.where("id = 0")) == [(0,)]


def test_every_record_type_is_queryable_as_a_table(spark, root):
    types = ["Beat", "beat", "a/b-c", "é`x.y"]
    records_df = spark.createDataFrame([(name,) for name in types], "Type string")
    route_by_type(records_df, Table(spark, root, "records"))
    sql = """SELECT a.Type AS a, b.Type AS b, c.Type AS c, (SELECT Type FROM `records/é``x.y`) AS d
              FROM records_Beat a, records_beat b, `records/a/b-c` c"""
    assert collect_tuples(run_sql(spark, sql, stored_tables(spark, root, sql))) == [
        tuple(types)
    ]
    for sql in ("SELECT * FROM records_BEAT", "SELECT * FROM `records/absent`"):
        with pytest.raises(StatementError):
            run_sql(spark, sql, stored_tables(spark, root, sql))
    with pytest.raises(StatementError):
        run_sql(spark, "SELECT * FROM `records/a/b-c`")


def test_stored_tables_support_set_operations_windows_and_subqueries(spark, data_dir):
    sql = """
        WITH ids AS ((SELECT id FROM intel_orgcs EXCEPT ALL SELECT id FROM intel_orgs)
                     INTERSECT SELECT orgc_id FROM intel_events UNION SELECT id FROM intel_feeds)
        SELECT id, rank() OVER (ORDER BY length(id)) AS r, ntile(4) OVER (ORDER BY id) AS q,
               (SELECT count(*) FROM intel_events e WHERE e.orgc_id = ids.id) AS events
        FROM ids WHERE NOT EXISTS (SELECT 1 FROM intel_events e WHERE e.org_id = ids.id)"""
    assert_matches_sql(
        run_sql(spark, sql, stored_tables(spark, data_dir, sql)), data_dir, sql
    )


@pytest.mark.parametrize(
    "ending", ["", ";", " -- note", " LIMIT 9", " LIMIT 9; /* note */ ;"]
)
def test_pagination_handles_trailing_limits_comments_and_semicolons(spark, ending):
    page_df = sql_page(
        spark, f"SELECT id FROM range(0, 9, 1, 4) ORDER BY id DESC{ending}", 2, 5
    )
    assert collect_tuples(page_df) == [(6, 3), (7, 2), (8, 1), (9, 0)]


def test_pages_have_no_overlaps_or_gaps(spark):
    df = spark.range(25).repartition(5)
    pages = [collect_tuples(paginate(df, page, 10, ["id"])) for page in range(1, 5)]
    assert [len(page) for page in pages] == [10, 10, 5, 0]
    assert [row for page in pages for row in page] == [(n + 1, n) for n in range(25)]


@pytest.mark.parametrize(("page", "size"), [(0, 10), (1, 0), (1, 1001)])
def test_out_of_range_page_or_size_is_rejected(spark, page, size):
    with pytest.raises(ValueError, match="page"):
        sql_page(spark, "SELECT 1", page, size)


def test_stored_pages_span_partitions_and_split_tied_sort_keys(tuned_session, root):
    session = tuned_session({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = session.range(0, 1000, 1, 16).selectExpr(
        "if(id < 600, NULL, id) AS k", "id AS payload"
    )
    pages = PagedResult(session, root, "pages", page_size=300)
    pages.write(df, [F.desc_nulls_last("k")])

    rows = sorted(collect_tuples(pages.all_pages()))
    assert [row[:2] for row in rows] == [
        (n // 300 + 1, n % 300 + 1) for n in range(1000)
    ]
    assert [row[2] for row in rows] == [*range(999, 599, -1), *[None] * 600]
    assert sorted(row[3] for row in rows) == list(range(1000))
    assert [
        row for page in range(1, 6) for row in collect_tuples(pages.page(page))
    ] == rows
    stored_df = session.read.parquet(f"{root}/pages/rows/data")
    assert (
        max(
            n for _, n in collect_tuples(stored_df.groupBy(F.input_file_name()).count())
        )
        < 300
    )


def test_serialize_rows_makes_all_types_json_serializable(spark):
    expected_by_expr = {
        "TIMESTAMP_NTZ '2024-03-10 02:30:00.12'": "2024-03-10T02:30:00.120000",
        "TIMESTAMP '2024-03-10 02:30:00Z'": "2024-03-10T02:30:00",
        "DATE '2024-03-10'": "2024-03-10",
        "1.25BD": 1.25,
        "X'C3A9'": "é",
        "X'FF'": None,
        "X'EDA080'": None,
        "array(DATE '2024-03-10', NULL)": ["2024-03-10", None],
        "array(named_struct('n', 1.5BD))": [{"n": 1.5}],
        "named_struct('a b', NULL, 'raw', X'41')": '{"a b":null,"raw":"A"}',
        "named_struct('in', map(1, 2))": '{"in":{"1":2}}',
        "map(DATE '2024-03-10', string(NULL))": '{"2024-03-10":null}',
        "CAST(NULL AS struct<a: int>)": None,
        "INTERVAL 1 DAY": "INTERVAL '1' DAY",
        "parse_json('[1]')": "[1]",
        "true": True,
        "double('nan')": None,
        "array(float('-inf'), 0.5F)": [None, 0.5],
    }
    df = spark.range(1).selectExpr(*(f"{expr} AS same" for expr in expected_by_expr))
    result = serialize_rows(df)
    assert result.columns == df.columns
    assert (
        json.loads(
            json.dumps(result.toDF(*expected_by_expr).first().asDict(recursive=True))
        )
        == expected_by_expr
    )


def test_preview_returns_complete_rows_from_given_storage_root(
    spark, data_dir, tmp_path
):
    preview_df = queries.preview_stored_table(spark, data_dir, str(tmp_path))
    rows = collect_tuples(preview_df)
    assert len(rows) == 20 and all(
        str(tmp_path) in file for file in preview_df.inputFiles()
    )
    assert set(rows) <= {
        tuple(row.values()) for row in read_rows(data_dir, "syslog_stored")
    }


@pytest.mark.parametrize("dataset", ["data_dir", "hostile_dir"])
@pytest.mark.parametrize(
    ("query", "tuning"),
    [
        (queries.sightings_while_valid, {"few_intervals": 0}),
        (queries.host_problem_ranks, {"hosts_per_slice": 3}),
    ],
)
def test_large_group_code_paths_match_reference_sql(
    spark, request, dataset, query, tuning
):
    dataset_dir = request.getfixturevalue(dataset)
    assert_matches_sql(
        query(spark, dataset_dir, **tuning), dataset_dir, crosscheck_sql(query)
    )
