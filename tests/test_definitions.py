"""Tests that every query with a SQL definition returns exactly the same result as that definition.

The queries spend most of their time waiting on small Spark jobs, so each test class runs its queries
concurrently in separate sessions, and each test retrieves the result of its own query.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from matchflow.catalog import discover_queries
from matchflow.definitions import has_definition
from tests.compare import assert_matches_sql_definition, get_reference_rows

QUERIES = discover_queries()
QUERY_NAMES_WITH_SQL = [name for name in QUERIES if has_definition(name)]


@pytest.fixture(scope="class")
def result_of(request, spark):
    data_dir = request.getfixturevalue(request.cls.tables)

    def run_query(name):
        session = spark.newSession()
        for key, value in request.cls.settings.items():
            session.conf.set(key, value)
        return QUERIES[name](session, data_dir).checkpoint()

    pool = ThreadPoolExecutor(max_workers=5)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    futures = {name: pool.submit(run_query, name) for name in selected_names}
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


class TestOnSampleData:
    tables, settings = "sample_dir", {}

    @pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
    def test_query(self, result_of, sample_dir, name):
        assert_matches_sql_definition(result_of(name), sample_dir, name)


class TestOnOddRowsWithoutBroadcasts:
    tables, settings = "odd_dir", {"spark.sql.autoBroadcastJoinThreshold": "-1"}

    @pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
    def test_query(self, result_of, odd_dir, name):
        assert get_reference_rows(
            odd_dir, name
        ), "the odd rows give this query nothing to do"
        assert_matches_sql_definition(result_of(name), odd_dir, name)


class TestOnEmptyTables:
    tables, settings = "empty_dir", {}

    @pytest.mark.parametrize("name", QUERIES)
    def test_query(self, result_of, empty_dir, name):
        if has_definition(name):
            assert_matches_sql_definition(result_of(name), empty_dir, name)
        else:
            assert result_of(name).collect() == []
