"""Every job that has a reference statement returns exactly its rows."""

import pytest

from acervo.operators import reference_sql
from acervo.plans import jobs
from tests.compare import assert_same

NAMES = sorted(reference_sql())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(jobs, name)(spark, sf001), sf001, reference_sql()[name])


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    if odd_dir is None:
        pytest.skip("no odd-rows copy of the tables")
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, reference_sql()[name])
