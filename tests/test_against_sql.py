"""Every job with a DuckDB check query returns exactly what the query states."""

import os

import pytest

from conftest import data_root, duck_for, normalise
from routecast.plans import jobs
from routecast.plans.sql import available, check_sql

CHECKED = available()


def _folders():
    folders = ["sf0.001"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        folders.append("odd")
    return folders


@pytest.mark.parametrize("folder", _folders())
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_check_query(spark, name, folder):
    path = os.path.join(data_root(), folder)
    got = getattr(jobs, name)(spark, path)
    expected = duck_for(path).execute(check_sql(name)).fetchall()
    assert normalise(got.collect()) == normalise(expected)


def test_every_check_query_names_a_job():
    for name in CHECKED:
        assert callable(getattr(jobs, name))
