"""Check that queries match their reference SQL, where available, and that all run on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, collect_tuples, write_dataset
from vigilake.catalog import all_queries
from vigilake.crosscheck import crosscheck_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if crosscheck_sql(query)]
CASES = [
    *(("sample", name) for name in QUERIES_WITH_SQL),
    *(("hostile", name) for name in QUERIES),
    *(("empty", name) for name in QUERIES),
]


def check(spark, data_dir: str, name: str) -> None:
    query = QUERIES[name]
    result_df = query(spark, data_dir)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, data_dir, crosscheck_sql(query))
    else:
        collect_tuples(result_df)


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, hostile_dir, tmp_path_factory):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    empty_dir = write_dataset(tmp_path_factory.mktemp("empty"))
    data_dirs = {"sample": data_dir, "hostile": hostile_dir, "empty": empty_dir}
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    )
    pool = ThreadPoolExecutor(6)
    yield {
        (case["data"], case["name"]): pool.submit(
            check, spark, data_dirs[case["data"]], case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("data", "name"), CASES)
def test_query(checks, data, name):
    checks[data, name].result()
