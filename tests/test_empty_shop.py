"""Tests that jobs run without error when every input table is empty."""

import inspect

import pytest

from tests.support.inputs import write_inputs
from tillwork.cli import JOBS

# These jobs report on the tables themselves, so they return rows even for empty input.
FIXED_ROW_COUNTS = {
    "profile_columns": 27,
    "create_tables": 27,
    "setup_shop_and_report": 6,
    "run_adhoc_reports": 4,
}


def requires_only_data_dir(job):
    return all(
        param.default is not param.empty
        for param in list(inspect.signature(job).parameters.values())[2:]
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if requires_only_data_dir(job)]
)
def test_job_runs_on_empty_input(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == FIXED_ROW_COUNTS.get(name, 0)
