"""Each job with reference SQL gives the same rows as that SQL on DuckDB (sf0.01)."""

import pytest

from wayline.plans import jobs
from wayline.reference_sql import all_reference_sql

from .compare import assert_same, duck

CASES = sorted(all_reference_sql().items())


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, sf001, name, sql):
    job = getattr(jobs, name)
    assert_same(job(spark, sf001), duck(sf001, sql))
