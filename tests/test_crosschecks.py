"""Cross-check every query that has a SQL equivalent against DuckDB."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from dockledger.crosscheck import get_sql_statements
from dockledger.plans.kpis import EXPORTS
from dockledger.registry import all_queries
from tests.support import LARGE_DATA_CONF, assert_matches_sql

QUERIES = all_queries()
STATEMENTS = get_sql_statements()
ORDERED_QUERIES = {*EXPORTS, *(name for name in QUERIES if name.startswith("sql_"))} - {
    "sql_report_run"
}
FOLDERS = {
    "realistic_folder": {},
    "awkward_folder": LARGE_DATA_CONF,
    "empty_folder": {},
}


def check(session, name, folder):
    assert_matches_sql(
        QUERIES[name](session, folder),
        STATEMENTS[name],
        folder,
        name in ORDERED_QUERIES,
    )


@pytest.fixture(scope="module")
def checks(spark, request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    sessions = {feeds: spark.newSession() for feeds in FOLDERS}
    for feeds, session in sessions.items():
        for setting in FOLDERS[feeds].items():
            session.conf.set(*setting)
    selected = [
        (test.callspec.params["feeds"], test.callspec.params["name"])
        for test in request.session.items
        if "checks" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (feeds, name): pool.submit(
            check, sessions[feeds], name, request.getfixturevalue(feeds)
        )
        for feeds, name in selected
        if feeds != "realistic_folder" or "TEST_DATA_DIR" in os.environ
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("feeds", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_reference_sql(checks, request, feeds, name):
    request.getfixturevalue(feeds)
    checks[feeds, name].result()


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - STATEMENTS.keys() - {"mart_publish"})
)
def test_queries_without_reference_sql_return_no_rows_for_empty_feeds(
    spark, empty_folder, name
):
    assert QUERIES[name](spark, empty_folder).collect() == []
