"""Every job that has a SQL statement beside it, against that statement on sf0.01."""

import pytest
from conftest import assert_same_rows

from patronage.plans import analytics, cubes, facts, lifecycle, masterdata
from patronage.plans import sql_statement, sql_statement_names

MODULES = (lifecycle, facts, masterdata, analytics, cubes)


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", sql_statement_names())
def test_job_matches_sql(spark, sf01, duck01, name):
    assert_same_rows(job(name)(spark, sf01), duck01, sql_statement(name))


# The cube statements compare hundreds of thousands of rows; on the odd
# tables their inputs are already covered by the star and dimension checks.
LARGE_OUTPUTS = {"sales_cube_daily", "sales_cube_monthly_account", "cube_refresh_range"}


@pytest.mark.parametrize("name", [n for n in sql_statement_names() if n not in LARGE_OUTPUTS])
def test_job_matches_sql_on_odd_rows(spark, odd, duck_odd, name):
    """The same statements over tables with NULLs, repeated rows and repeated keys."""
    assert_same_rows(job(name)(spark, odd), duck_odd, sql_statement(name))
