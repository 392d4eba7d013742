"""Building blocks on a few sales made up for the tests, with values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from starsight import blocks
from starsight.sources import schemas


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("sales")
    rows = [("A", 1, 1, dt.date(2020, 1, 5), 10), ("B", 1, 1, dt.date(2020, 1, 9), 20),
            ("C", 2, 1, dt.date(2020, 2, 1), 90), ("D", 2, 1, dt.date(2021, 3, 1), 30),
            ("E", 3, 1, None, 500), ("F", 3, 1, dt.date(2021, 4, 1), None)]
    spark.createDataFrame([(o, p, c, d, None, None, amount, 1, amount) for o, p, c, d, amount in rows],
                          schemas.SALES).write.parquet(str(path / "fact_sales.parquet"))
    return str(path)


def test_months_above_the_monthly_mean(spark, folder):
    """Months sell 30, 90, 30 and nothing known: the mean of the known ones is 50."""
    found = blocks.derived_table(spark, folder).select("total_sales").collect()
    assert [r.total_sales for r in found] == [90]


def test_share_of_each_year(spark, folder):
    found = {tuple(r) for r in blocks.named_subquery(spark, folder).collect()}
    assert found == {(2020, 120, 0.8), (2021, 30, 0.2)}


def test_revenue_as_decimal(spark, folder):
    found = blocks.to_decimal(spark, folder).select("product_key", "total_decimal")
    assert dict(map(tuple, found.collect())) == {1: Decimal(30), 2: Decimal(120), 3: Decimal(500)}
    assert found.schema["total_decimal"].dataType.simpleString() == "decimal(19,0)"
