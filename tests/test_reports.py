"""Every report with an independent SQL statement is checked against it."""

from __future__ import annotations

import inspect

import pytest

from tallyspark import queries
from tallyspark.operators import oracle_sql
from tests.oracle import assert_matches_sql

CHECKED = sorted(
    name
    for name, fn in inspect.getmembers(queries, inspect.isfunction)
    if fn.__module__ == queries.__name__
    and not name.startswith("_")
    and hasattr(oracle_sql, f"{name.upper()}_SQL")
)

# The scheduled run takes the day before today unless it is given another date; the tables hold this one.
ARGUMENTS = {"scheduled_previous_day_run": ["2025-09-16"]}


def test_most_reports_have_sql():
    assert len(CHECKED) >= 45


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql_medium(spark, medium_dir, name):
    df = getattr(queries, name)(spark, medium_dir, *ARGUMENTS.get(name, []))
    assert_matches_sql(df, getattr(oracle_sql, f"{name.upper()}_SQL"), medium_dir)


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql_odd(spark, data_root, name):
    odd = f"{data_root}/odd"
    df = getattr(queries, name)(spark, odd, *ARGUMENTS.get(name, []))
    assert_matches_sql(df, getattr(oracle_sql, f"{name.upper()}_SQL"), odd)
