"""Check that every job with a reference SQL query matches its output on the messy tables."""

import importlib
import importlib.util

import pytest

from hearthmart.cli import find_jobs
from tests.helpers import assert_same_rows, run_sql


def collect_sql_job_cases() -> list:
    cases = []
    for name, job in find_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            sql_module = importlib.import_module(f"{job.__module__}_sql")
            if sql := getattr(sql_module, f"{name.upper()}_SQL", None):
                cases.append(
                    pytest.param(sql, id=name, marks=pytest.mark.job(job, "messy_dir"))
                )
    return cases


def test_jobs_with_sql_are_discovered():
    assert len(collect_sql_job_cases()) >= 53


@pytest.mark.parametrize("sql", collect_sql_job_cases())
def test_job_matches_reference_sql(run, messy_dir, sql):
    expected = run_sql(sql, messy_dir)
    assert len(expected) > 0
    assert_same_rows(run.result, expected)
