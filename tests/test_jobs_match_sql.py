"""Check that every job expressible in SQL matches its reference query."""

import importlib.util

import pytest

from gridtally.cli import jobs
from tests.compare import assert_same_rows, run_sql

# These need a looser tolerance: solving normal equations loses more precision than summation.
MODEL_FITTING_MODULES = ("gridtally.plans.peak_model", "gridtally.plans.batch")


def _collect_sql_statements() -> dict[str, str]:
    sql_by_job = {}
    for name, job in jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            module_vars = vars(importlib.import_module(f"{job.__module__}_sql"))
            if name.upper() in module_vars:
                sql_by_job[name] = module_vars[name.upper()]
    return sql_by_job


SQL_STATEMENTS = _collect_sql_statements()


def test_every_sql_statement_maps_to_a_job():
    assert len(SQL_STATEMENTS) == 84


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("tables", ["awkward_dir", "fleet_dir"])
def test_job_matches_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    job = jobs()[name]
    expected = run_sql(data_dir, SQL_STATEMENTS[name])
    assert expected.num_rows
    assert_same_rows(
        job(spark, data_dir),
        expected,
        1e-7 if job.__module__ in MODEL_FITTING_MODULES else 1e-9,
    )
