"""Test each deterministic query against its independent reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sparkmarts.queries import sql
from sparkmarts.queries.catalog import all_queries
from sparkmarts.queries.dataset import TABLE_SCHEMAS
from tests.support import LARGE_DATA_SETTINGS, to_multiset, write_parquet

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.exists(name)]

# Spark settings to apply when querying each dataset fixture.
SETTINGS = {
    "medium_data": {},
    "odd_data": {**LARGE_DATA_SETTINGS, "spark.sql.session.timeZone": "Asia/Kathmandu"},
    "empty_data": {},
}


@pytest.fixture(scope="module")
def empty_data(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table, schema in TABLE_SCHEMAS.items():
        write_parquet(data_dir / f"{table}.parquet", [], schema)
    return str(data_dir)


@pytest.fixture(scope="module")
def answers(spark, request):
    """Run the selected queries concurrently, because a single query leaves most cores idle."""

    def run_query(name: str, dataset_name: str, data_dir: str):
        session = spark.newSession()
        for key, value in SETTINGS[dataset_name].items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dir)
        return result_df.columns, to_multiset(result_df)

    callspecs = [
        item.callspec
        for item in request.session.items
        if "answers" in item.fixturenames
    ]
    cases = [
        (callspec.params["name"], callspec.params["tables"]) for callspec in callspecs
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
