"""Check that every plan with an exact result matches its reference SQL statement."""

import inspect
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tallystream.plans.catalog import PLANS
from tallystream.plans.sql import load_statements
from tests.comparison import assert_results_equal, run_sql

STATEMENTS = load_statements()
BATCH_SIZE = 500

CASES = [
    (name, folder, None)
    for folder in ("ordinary", "awkward", "empty")
    for name in STATEMENTS
]
CASES += [
    (name, "awkward", BATCH_SIZE)
    for name in STATEMENTS
    if "batch_size" in inspect.signature(PLANS[name]).parameters
]


@pytest.fixture(scope="module")
def results(request, spark, folders) -> Iterator[dict[tuple, Future]]:
    """Run the selected cases concurrently ahead of their tests, since planning time dominates."""

    def run_plan(name: str, folder: str, batch_size: int | None):
        options = {"batch_size": batch_size} if batch_size else {}
        return PLANS[name](spark.newSession(), folders[folder], **options).toArrow()

    tests = (
        item
        for item in request.session.items
        if item.originalname == "test_plan_matches_sql"
    )
    cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: "-".join(map(str, filter(None, case)))
)
def test_plan_matches_sql(case, results, folders):
    name, folder, _ = case
    expected = run_sql(folders[folder], STATEMENTS[name])
    assert expected.num_rows > 0 or folder == "empty"
    assert_results_equal(results[case].result(), expected)


def test_every_sql_statement_has_a_plan():
    assert STATEMENTS.keys() <= PLANS.keys()


def test_every_plan_has_a_docstring():
    assert [name for name, plan in PLANS.items() if not plan.__doc__] == []
