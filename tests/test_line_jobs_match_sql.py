"""Each raw-line job, run on Spark over sf0.01, returns the rows its expected-result SQL returns."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_for
from tillroll.plans import line_jobs as jobs
from tillroll.plans import expected_sql as sql

CASES = {
    "parse_sales_lines": (jobs.parse_sales_lines, sql.PARSE_SALES_LINES_SQL),
    "rejected_lines": (jobs.rejected_lines, sql.REJECTED_LINES_SQL),
    "revenue_by_product": (jobs.revenue_by_product, sql.REVENUE_BY_PRODUCT_SQL),
    "silver_sales": (jobs.silver_sales, sql.SILVER_SALES_SQL),
}


@pytest.fixture(scope="module")
def duck():
    return duck_for(data_dir("sf0.01"))


@pytest.mark.parametrize("name", sorted(CASES))
def test_line_job_matches_expected_sql(spark, duck, name):
    job, query = CASES[name]
    actual = [tuple(r) for r in job(spark, data_dir("sf0.01")).collect()]
    expected = duck.execute(query).fetchall()
    assert_same_rows(actual, expected)


def test_kept_plus_rejected_is_every_line(spark):
    d = data_dir("sf0.01")
    total = jobs._lines(spark, d).count()
    assert jobs.parse_sales_lines(spark, d).count() + jobs.rejected_lines(spark, d).count() == total
