"""Every job with reference SQL returns exactly what DuckDB computes from the same raw tables."""

from __future__ import annotations

import pytest

from crumbline import jobs
from crumbline.plans.reference_sql import BY_JOB
from oracle import compare


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_matches_reference_sql(spark, data_dir, name):
    base = f"{data_dir}/sf0.001"
    ok, msg = compare(getattr(jobs, name)(spark, base), base, BY_JOB[name])
    assert ok, msg
