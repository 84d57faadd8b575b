"""Test that every job with a SQL definition returns the same rows as that query."""

from itertools import product
from pathlib import Path

import pytest

from postflow.catalog import jobs
from postflow.definitions import find_sql_files
from tests.support import assert_same_rows

JOBS = jobs()
DEFINED_JOBS = sorted(JOBS.keys() & find_sql_files().keys())
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("columns.txt").read_text().splitlines()
)


@pytest.fixture(scope="module", autouse=True)
def start_selected_cases(request):
    for item in request.session.items:
        if item.path == request.path:
            params = item.callspec.params
            request.getfixturevalue(params["data"]).start(JOBS[params["name"]])


@pytest.mark.parametrize(
    ("data", "name"), list(product(["sample", "awkward"], DEFINED_JOBS))
)
def test_job_matches_sql_definition(request, data, name):
    tables = request.getfixturevalue(data)
    expected = tables.defined(name)
    assert expected, "the tables give this job nothing to find"
    assert_same_rows(tables.run(JOBS[name]), expected)


@pytest.mark.parametrize(("data", "name"), list(product(["empty"], JOBS)))
def test_job_preserves_output_schema_on_empty_tables(request, data, name):
    tables = request.getfixturevalue(data)
    assert_same_rows(
        tables.run(JOBS[name]), tables.defined(name) if name in DEFINED_JOBS else []
    )
    assert tables.columns[JOBS[name]] == EXPECTED_COLUMNS[name]
