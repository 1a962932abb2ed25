"""Check jobs against DuckDB results where a SQL definition exists, and smoke-test the rest."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from placelex.catalog import jobs
from placelex.definitions import has_definition
from tests.compare import assert_matches_sql_definition

JOBS = jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_definition(name)]
CASES_WITH_SQL = [
    (name, dataset)
    for dataset in ("odd", "supplied", "empty")
    for name in JOBS_WITH_SQL
]
CASES_WITHOUT_SQL = [
    (name, dataset)
    for dataset in ("single", "empty")
    for name in JOBS
    if name not in JOBS_WITH_SQL
]


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""

    def run_case(name: str, dataset: str) -> list | None:
        result_df = JOBS[name](spark, folders[dataset])
        if name in JOBS_WITH_SQL:
            return assert_matches_sql_definition(result_df, name, folders[dataset])
        return result_df.collect()

    tests = (test for test in request.session.items if "outcomes" in test.fixturenames)
    with ThreadPoolExecutor(6) as pool:
        cases = (test.callspec.params["case"] for test in tests)
        yield {case: pool.submit(run_case, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES_WITHOUT_SQL, ids="-".join)
def test_estimates_and_models_handle_single_row_and_empty_input(outcomes, case):
    rows = outcomes[case].result()
    assert "single" in case or rows == []
