"""Tests that compare each job with an exact result against its reference SQL or a brute-force implementation."""

import pytest

from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_rows
from tillwork.cli import JOBS
from tillwork.statements import get_reference_sql

SQL_REFERENCE_JOBS = [name for name, job in JOBS.items() if get_reference_sql(job)]
PYTHON_REFERENCE_JOBS = [name for name in JOBS if hasattr(brute_force, name)]
EXACT_RESULT_JOBS = SQL_REFERENCE_JOBS + PYTHON_REFERENCE_JOBS

TOLERANCES = {"product_centrality": 0.001}


def check(spark, job_name, data_dir):
    result_df = JOBS[job_name](spark, data_dir)
    if job_name in SQL_REFERENCE_JOBS:
        assert_matches_sql(result_df, data_dir, get_reference_sql(JOBS[job_name]))
    else:
        assert_rows(
            result_df,
            getattr(brute_force, job_name)(data_dir),
            TOLERANCES.get(job_name, 1e-9),
        )


@pytest.mark.parametrize("name", EXACT_RESULT_JOBS)
def test_job_matches_reference_on_sample_data(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.usefixtures("split_groups")
@pytest.mark.parametrize("name", EXACT_RESULT_JOBS)
def test_job_matches_reference_on_messy_data_with_hot_keys_split(
    spark, messy_dir, name
):
    check(spark, name, messy_dir)
