"""Every job with a DuckDB statement returns exactly the statement's rows."""

import os

import pytest

from tests import support
from tickerlake import jobs
from tickerlake import sql as statements

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections():
    out = {}
    for name in FOLDERS:
        folder = support.scale_folder(name)
        if os.path.isdir(folder):
            out[name] = (folder, support.duck_connection(folder))
    return out


@pytest.mark.parametrize("folder_name", FOLDERS)
@pytest.mark.parametrize("query", statements.available())
def test_job_matches_statement(spark, connections, folder_name, query):
    if folder_name not in connections:
        pytest.skip(f"{folder_name} not present")
    folder, con = connections[folder_name]
    expected_cols, expected = support.duck_rows(con, statements.load(query))
    cols, actual = support.spark_rows(getattr(jobs, query)(spark, folder))
    assert cols == expected_cols
    assert support.same_rows(expected, actual), support.diff(expected, actual)
