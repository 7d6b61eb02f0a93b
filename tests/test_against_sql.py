"""Run every job on sample, edge-case and empty tables, and compare with its reference SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from skyledger.jobs import all_jobs
from skyledger.operators.ordered_groups import SLICE_ROWS_SETTING
from skyledger.statements import list_statement_names
from tests.helpers import assert_same_table, run_sql

JOBS = all_jobs()

# These jobs sum doubles, so summation order affects the least significant digits.
JOBS_WITH_FLOAT_SUMS = {"allocated_price_by_code", "measure_profile"}


@pytest.fixture(scope="module")
def data_dirs(data_root, awkward_dir, empty_dir):
    return {"sample": f"{data_root}/sf0.01", "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Run the selected cases concurrently, since a single small job leaves most cores idle."""

    def run_job(name, tables):
        session = spark.newSession()
        if tables == "awkward":
            # Lower the threshold so that even small groups are split into slices.
            session.conf.set(SLICE_ROWS_SETTING, "4")
        return JOBS[name](session, data_dirs[tables]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS)
def test_job_returns_expected_result(results, data_dirs, name, tables):
    result = results[name, tables].result()
    if name in list_statement_names():
        expected = run_sql(name, data_dirs[tables])
        assert_same_table(
            result, expected, rel=1e-9 if name in JOBS_WITH_FLOAT_SUMS else 0.0
        )
    else:
        assert (result.num_rows == 0) == (tables == "empty")
