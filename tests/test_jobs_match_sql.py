"""Test that every job expressible in plain SQL returns the same columns, types and rows as its reference query."""

import inspect

import pytest

from quayline.catalog import get_jobs
from quayline.plans.plain_sql import load_statements
from tests.support import assert_matches_sql

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(get_jobs()[name](spark, data_dir), data_dir, STATEMENTS[name])


def requires_only_input_tables(job):
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]
