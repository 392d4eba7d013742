"""Report semantics on small tables built here, including odd rows: NULL keys, orphans,
keys listed twice, exact band edges and month boundaries. All names and values are made up
for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starsight.functions import columns as C
from starsight.plans import products as pr
from starsight.plans import quality as qa
from starsight.plans import trends as tr
from starsight.sources import schemas

D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    products = spark.createDataFrame([
        (1, 1, "P1", "Road Bike", "B", "Bikes", "Road", "Yes", 1000, "Road", D(2019, 1, 1)),
        (2, 2, "P2", "Helmet", "A", "Accessories", "Helmets", "No", 500, "n/a", D(2019, 1, 1)),
        (2, 2, "P2", "Helmet", "A", "Accessories", "Helmets", "No", 500, "n/a", D(2019, 1, 1)),
        (3, 3, "P3", "Road Bike", None, None, None, None, None, "Road", None),
        (4, 4, "P4", "Chain", "C", "Components", "Chains", "No", 100, "Trail", D(2020, 1, 1)),
        (5, 5, "P5", "Bolt", "C", "Components", "Bolts", "No", 0, "Trail", D(2020, 1, 1)),
    ], schemas.PRODUCTS)
    customers = spark.createDataFrame([
        (10, 1, "C10", "Ann", "Lee", " Germany", "Single", "Female", D(1990, 5, 1), D(2018, 1, 1)),
        (11, 2, "C11", "Bo", "Ng", "germany", "Married", "Male", None, D(2018, 1, 1)),
        (11, 2, "C11", "Bo", "Ng", "France", "Married", "Male", None, D(2019, 1, 1)),
        (12, 3, "C12", "Cy", "O'Neil", "n/a", "Single", "n/a", D(2005, 1, 1), None),
    ], schemas.CUSTOMERS)
    sales = spark.createDataFrame([
        ("O1", 1, 10, D(2019, 1, 31), None, None, 3000, 1, 3000),
        ("O2", 1, 10, D(2020, 1, 31), None, None, 3000, 1, 3000),
        ("O3", 2, 11, D(2019, 1, 31), None, None, 100, 2, 50),
        ("O4", 2, 11, D(2020, 2, 29), None, None, 100, 2, 50),
        ("O5", 3, 12, D(2020, 3, 15), None, None, None, 1, None),
        ("O6", 99, 99, D(2020, 3, 16), None, None, 40, 1, 40),
        ("O7", 4, None, None, None, None, 23, 1, 23),
        ("O8", 5, 12, D(2021, 6, 1), None, None, 137, 1, 137),
    ], schemas.SALES)
    return sales, products, customers


def test_cost_bands_edges_and_null(spark, star):
    _, products, _ = star
    got = {r.cost_range: r.total_products for r in pr.product_cost_bands(products).collect()}
    # 1000 is 500-1000, 500 is 100-500, 100 is 100-500, 0 is Below 100, NULL is Above 1000.
    assert got == {"500-1000": 1, "100-500": 3, "Below 100": 1, "Above 1000": 1}


def test_whole_months_counts_completed_months(spark):
    df = spark.createDataFrame([(D(2019, 1, 31), D(2020, 2, 29)), (D(2019, 1, 31), D(2020, 1, 30)),
                                (D(2019, 3, 1), D(2019, 3, 1)), (None, D(2019, 3, 1))],
                               "a date, b date")
    got = [r[0] for r in df.select(C.whole_months("a", "b")).collect()]
    assert got == [12, 11, 0, None]


def test_category_share_labels(spark, star):
    sales, products, _ = star
    got = {r.category: (r.total_sales, r.overall_sales, r.percentage_of_total)
           for r in pr.category_contribution(sales, products).collect()}
    # Helmet is listed twice, so its 200 counts twice; orphans and NULL category share NULL.
    overall = 6000 + 400 + 40 + 23 + 137
    assert got["Bikes"] == (6000, overall, "90.91%")
    assert got["Accessories"] == (400, overall, "6.06%")
    assert got[None] == (40, overall, "0.61%")
    assert got["Components"] == (160, overall, "2.42%")


def test_percent_label_of_null_is_percent_sign(spark):
    df = spark.createDataFrame([(None, 10), (23, 160)], "a bigint, b bigint")
    got = [r[0] for r in df.select(C.percent_label(C.exact_percent("a", "b"))).collect()]
    assert got == ["%", "14.38%"]


def test_yearly_performance_previous_year_skips_gaps(spark, star):
    sales, products, _ = star
    rows = pr.product_yearly_performance(sales, products).collect()
    road = [r for r in rows if r.product_name == "Road Bike"]
    # Keys 1 and 3 share the name; 2020 has 3000 plus a NULL amount.
    assert [(r.order_year, r.total_sales, r.py_sales, r.py_change) for r in road] == [
        ("2019", 3000, None, "same as last year"), ("2020", 3000, 3000, "same as last year")]
    assert rows[-1].product_name is None


def test_running_mean_of_yearly_mean_price(spark, star):
    sales, _, _ = star
    got = [(r.order_date, r.running_total, r.avg_running_total)
           for r in tr.yearly_running_sales_and_price(sales).orderBy("order_date").collect()]
    # Yearly mean prices 1525, 1030 (NULL skipped) and 137; running means of those.
    assert got == [("2019-01-01", 3100, Decimal("1525.00")),
                   ("2020-01-01", 6240, Decimal("1277.50")),
                   ("2021-01-01", 6377, Decimal("897.33"))]


def test_running_mean_price_is_rounded_once(spark):
    """Yearly means of 600002, 600002 and 600005 over 600 have the mean 1000.005 exactly."""
    rows = [("O", 1, 1, D(2020 + y, 1, 1), None, None, 1, 1, 1000 + (i < rest))
            for y, rest in enumerate((2, 2, 5)) for i in range(600)]
    rows.append(("O", 1, 1, D(2023, 1, 1), None, None, 1, 1, None))
    found = tr.yearly_running_sales_and_price(spark.createDataFrame(rows, schemas.SALES)).collect()
    assert [r.avg_running_total for r in sorted(found)] == [
        Decimal("1000.00"), Decimal("1000.00"), Decimal("1000.01"), Decimal("1000.01")]


def test_month_labels_sort_by_date(spark, star):
    sales, _, _ = star
    got = [r.order_month for r in tr.sales_by_month_name(sales).collect()]
    assert got == ["2019-Jan", "2020-Jan", "2020-Feb", "2020-Mar", "2021-Jun"]


def test_zero_overall_total_is_an_error(spark):
    products = spark.createDataFrame([(1, 1, "P", "N", "C", "Cat", "S", "No", 1, "Road", None)],
                                     schemas.PRODUCTS)
    sales = spark.createDataFrame([("O", 1, 1, D(2020, 1, 1), None, None, 0, 1, 0)],
                                  schemas.SALES)
    with pytest.raises(Exception):
        pr.category_contribution(sales, products).collect()


def test_rollup_counts_buyers_once_per_level(spark):
    """Sales made up for the test: buyer 1 returns within a year and in a later one."""
    rows = [(d, c, 10, 1) for d, c in [("2020-01-05", 1), ("2020-01-06", 1), ("2020-03-01", 1), ("2021-02-01", 1),
                                       ("2020-03-02", 2), ("2020-03-03", None), (None, 3)]]
    sales = spark.createDataFrame(rows, "order_date string, customer_key long, sales_amount int, quantity short"
                                  ).withColumn("order_date", F.col("order_date").cast("date"))
    found = tr.monthly_sales_rollup(sales)
    assert {tuple(r) for r in found.collect()} == {
        ("month", 2020, 1, 20, 1, 2), ("month", 2020, 3, 30, 2, 3), ("month", 2021, 2, 10, 1, 1),
        ("year", 2020, None, 50, 2, 5), ("year", 2021, None, 10, 1, 1), ("all", None, None, 60, 2, 6)}
    # A distinct count after the rollup would hold each buyer's months once for every level.
    assert "distinct" not in found._jdf.queryExecution().analyzed().toString()


def test_copies_are_counted_after_the_shuffle(spark, star):
    """Before it, a task would keep every line of a file in memory, as nearly all differ."""
    sales = star[0]
    found = qa.duplicate_sales_rows(sales.union(sales.limit(1)))
    assert [r.copies for r in found.collect()] == [2]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
