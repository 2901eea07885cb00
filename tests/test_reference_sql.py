"""Every batch job against its DuckDB statement, on the sample and the odd tables."""

import pytest

from squall.plans import jobs
from squall.plans.reference_sql import statements
from tests.compare import assert_same, duck

BATCH = sorted(n for n in statements() if hasattr(jobs, n))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, duck(base)


@pytest.mark.parametrize("name", BATCH)
def test_job_matches_reference_sql(spark, dataset, name):
    base, con = dataset
    assert_same(getattr(jobs, name)(spark, base), con, statements()[name])
