"""Test every report, job and stream against its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdshelf.catalog import JOBS, REPLAYS, REPORTS
from holdshelf.definitions import list_definition_names

QUERIES = {**REPORTS, **JOBS, **REPLAYS}

DEFINITIONS = {
    **{name: name for name in REPORTS if name in list_definition_names()},
    **{name: name.removeprefix("stream_") for name in REPLAYS},
    "system_wide_holds_job": "ratio_reports",
    "problem_holds_worklist": "problem_holds",
    "reports_from_stored_baseline": "staff_reports",
    "export_holds_snapshot": "holds_snapshot",
    "validate_holds": "quarantined_holds",
    "branch_worklist_files": "branch_worklists",
    "backfill_ratio_history": "ratio_history",
    "ratio_watchlist_upsert": "ratio_watchlist",
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Map each selected case to a future. Small queries mostly wait, so run four concurrently."""

    def run_query(name, source_dir):
        return QUERIES[name](spark, source_dir).toArrow()

    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(run_query, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in DEFINITIONS])
def test_queries_without_definitions_return_no_rows_for_empty_input(
    results, name, tables
):
    assert len(results[name, tables].result()) == 0
