"""Check that each job with a SQL definition matches it exactly on sample tables with edge-case rows injected."""

import inspect

import pytest

from fulmen.jobs import discover_jobs
from tests.comparison import (
    assert_matches_definition,
    load_into_duckdb,
    has_sql_definition,
)
from tests.damage import make_corrupted_copy

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def data_dir(sample_dir, tmp_path_factory):
    return make_corrupted_copy(sample_dir, tmp_path_factory.mktemp("damaged"))


@pytest.fixture(scope="module")
def database(data_dir):
    with load_into_duckdb(data_dir) as connection:
        yield connection


@pytest.mark.parametrize("name", [name for name in JOBS if has_sql_definition(name)])
def test_job_matches_sql_definition(spark, data_dir, sample_lookup, database, name):
    job = JOBS[name]
    job_kwargs = (
        {"lookup": sample_lookup}
        if "lookup" in inspect.signature(job).parameters
        else {}
    )
    assert_matches_definition(job(spark, data_dir, **job_kwargs), database, name)
