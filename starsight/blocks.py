"""The building blocks of the reports, each shown as a job over the whole sales tables.

Every report is composed of a few relational building blocks: projections, the order-date
filter, three-valued comparisons, labels, joins to the dimensions, grouped aggregates,
windows over aggregated rows, sorts and date and number expressions. Each job here applies one
block to the folder's tables on its own, so a block can be inspected, timed and tested in
isolation with exactly the expression the reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.functions import columns as C
from starsight.operators import windows as W
from starsight.operators.joins import join_customers, join_products
from starsight.plans import customers as cu
from starsight.plans.trends import dated
from starsight.sources.tables import read_table


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fact_sales")


def _monthly(spark: SparkSession, folder: str) -> DataFrame:
    return (dated(_sales(spark, folder)).groupBy(C.month_start("order_date").alias("month"))
            .agg(F.sum("sales_amount").alias("total_sales"),
                 F.avg("price").alias("mean_price")))


# -- projections and predicates -------------------------------------------------------------

def project_columns(spark, folder):
    """Select, compute and rename columns: order year, revenue and units of every line."""
    return _sales(spark, folder).select(
        "order_number", F.year("order_date").alias("order_year"),
        F.col("sales_amount").alias("revenue"), F.col("quantity").alias("units"))


def filter_not_null(spark, folder):
    """Sale lines that have an order date (the filter of every time series)."""
    return dated(_sales(spark, folder))


def compare_and(spark, folder):
    """Three-valued comparison and conjunction: lines priced over 1000 with more than one
    unit; a NULL operand makes the test unknown, so the line is not kept."""
    return _sales(spark, folder).where((F.col("price") > 1000) & (F.col("quantity") > 1))


def between_inclusive(spark, folder):
    """Products whose cost lies in the closed range 100 to 500."""
    return read_table(spark, folder, "dim_products").where(F.col("cost").between(100, 500))


def case_label(spark, folder):
    """First-match labels with a fallback: the cost band of every product row."""
    p = read_table(spark, folder, "dim_products")
    return p.select("product_key", "cost", C.cost_band("cost").alias("cost_range"))


def derived_table(spark, folder):
    """An aggregate fed to an outer query: months whose revenue exceeds the monthly mean."""
    m = _monthly(spark, folder)
    return m.where(F.col("total_sales") > m.agg(F.avg("total_sales")).scalar())


def named_subquery(spark, folder):
    """A named intermediate result read once: each year's share of dated revenue."""
    yearly = dated(_sales(spark, folder)).groupBy(F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").alias("total_sales"))
    return yearly.withColumn("share", F.col("total_sales") / W.grand_total("total_sales"))


# -- joins ----------------------------------------------------------------------------------

def join_products_block(spark, folder):
    """Left outer join of every sale line to its product rows."""
    return join_products(_sales(spark, folder), read_table(spark, folder, "dim_products"))


def join_customers_block(spark, folder):
    """Left outer join of every sale line to its customer rows, exposing the table's key."""
    return join_customers(_sales(spark, folder), read_table(spark, folder, "dim_customers"))


# -- aggregates -----------------------------------------------------------------------------

def group_by_keys(spark, folder):
    """Grouping on two expressions (year and month); NULL dates form one group."""
    s = _sales(spark, folder)
    return s.groupBy(F.year("order_date").alias("order_year"),
                     F.month("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"))


def group_sum(spark, folder):
    """Sum of non-NULL revenue per product key, NULL where a key has none."""
    return _sales(spark, folder).groupBy("product_key").agg(
        F.sum("sales_amount").alias("total_sales"))


def group_count_distinct(spark, folder):
    """Exact number of distinct non-NULL buyers per order year."""
    return _sales(spark, folder).groupBy(F.year("order_date").alias("order_year")).agg(
        F.count_distinct("customer_key").alias("customers"))


def group_count(spark, folder):
    """Non-NULL customer keys per order year (rows with a NULL key are not counted)."""
    return _sales(spark, folder).groupBy(F.year("order_date").alias("order_year")).agg(
        F.count("customer_key").alias("keyed_lines"))


def group_mean(spark, folder):
    """Exact mean unit price per order year, as a decimal."""
    return dated(_sales(spark, folder)).groupBy(F.year("order_date").alias("order_year")).agg(
        C.exact_mean(F.sum("price"), F.count("price")).alias("mean_price"))


def group_min_max(spark, folder):
    """First and last order date per customer key."""
    return _sales(spark, folder).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))


def regroup_counts(spark, folder):
    """A second aggregation on a label derived from a first: customers per segment."""
    return cu.customer_segment_counts(_sales(spark, folder),
                                      read_table(spark, folder, "dim_customers"))


# -- windows over aggregated rows -----------------------------------------------------------

def running_sum(spark, folder):
    """Cumulative monthly revenue."""
    return _monthly(spark, folder).select(
        "month", "total_sales", W.running_sum("total_sales", ["month"]).alias("running_sales"))


def running_mean(spark, folder):
    """Cumulative mean of the monthly mean price."""
    return _monthly(spark, folder).select(
        "month", "mean_price", W.running_mean("mean_price", ["month"]).alias("running_mean"))


def _product_years(spark, folder):
    return (dated(_sales(spark, folder)).where(F.col("product_key").isNotNull())
            .groupBy("product_key", F.year("order_date").alias("order_year"))
            .agg(F.sum("sales_amount").alias("total_sales")))


def partition_mean(spark, folder):
    """Each product's mean yearly revenue repeated on its yearly rows."""
    return _product_years(spark, folder).withColumn(
        "mean_sales", W.partition_mean("total_sales", ["product_key"]))


def previous_value(spark, folder):
    """Each product's revenue of its previous year with sales."""
    return _product_years(spark, folder).withColumn(
        "previous_sales", W.previous_value("total_sales", ["product_key"], ["order_year"]))


def _category_totals(spark, folder):
    sales = group_sum(spark, folder)
    return (join_products(sales, read_table(spark, folder, "dim_products"), ("category",))
            .groupBy("category").agg(F.sum("total_sales").alias("total_sales")))


def grand_total(spark, folder):
    """The overall revenue repeated on every category row (one row per category, so the
    unpartitioned window sees only a handful of rows)."""
    return _category_totals(spark, folder).withColumn("overall_sales",
                                                      W.grand_total("total_sales"))


# -- sorts ----------------------------------------------------------------------------------

def sort_by_expression(spark, folder):
    """Months sorted by an expression that is not output (the month's date)."""
    return _monthly(spark, folder).orderBy("month").select(
        C.month_name_label("month").alias("order_month"), "total_sales")


def sort_by_keys(spark, folder):
    """Product-year rows sorted by key and year, NULL keys last."""
    return _product_years(spark, folder).orderBy(F.col("product_key").asc_nulls_last(),
                                                 F.col("order_year").asc_nulls_last())


def sort_descending(spark, folder):
    """Product keys by revenue, largest first."""
    return group_sum(spark, folder).orderBy(F.desc("total_sales"))


# -- scalar expressions ---------------------------------------------------------------------

def _dates(spark, folder):
    return _sales(spark, folder).select("order_number", "product_key", "order_date")


def extract_year(spark, folder):
    return _dates(spark, folder).withColumn("order_year", F.year("order_date"))


def extract_month(spark, folder):
    return _dates(spark, folder).withColumn("order_month", F.month("order_date"))


def month_start(spark, folder):
    return _dates(spark, folder).withColumn("month_start", C.month_start("order_date"))


def year_start(spark, folder):
    return _dates(spark, folder).withColumn("year_start", C.year_start("order_date"))


def iso_date_label(spark, folder):
    return _dates(spark, folder).withColumn("label", C.iso_date_label("order_date"))


def month_name_label(spark, folder):
    return _dates(spark, folder).withColumn("label",
                                            C.month_name_label(C.month_start("order_date")))


def year_label(spark, folder):
    return _dates(spark, folder).withColumn("label", C.year_label("order_date"))


def whole_months(spark, folder):
    """Completed months from order to shipping date of every line."""
    return _sales(spark, folder).select(
        "order_number", "product_key", "order_date", "shipping_date",
        C.whole_months("order_date", "shipping_date").alias("months"))


def round_half_up(spark, folder):
    """Mean line price per product, exact, rounded to 2 places with halves away from zero."""
    return _sales(spark, folder).groupBy("product_key").agg(
        F.round(C.exact_mean(F.sum("price"), F.count("price")), 2).alias("mean_price"))


def to_decimal(spark, folder):
    """Revenue per product key as an exact decimal."""
    return group_sum(spark, folder).withColumn(
        "total_decimal", F.col("total_sales").cast("decimal(19,0)"))


def arithmetic(spark, folder):
    """Line arithmetic with NULL propagation: units times price, and the stored difference."""
    s = _sales(spark, folder)
    expected = F.col("quantity").cast("bigint") * F.col("price")
    return s.select("order_number", "product_key", expected.alias("expected_amount"),
                    (F.col("sales_amount") - expected).alias("difference"))


def percent_label(spark, folder):
    """Each category's share of revenue as a two-decimal percent label."""
    g = grand_total(spark, folder)
    return g.withColumn("share", C.percent_label(
        C.exact_percent_or_null("total_sales", "overall_sales")))


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

PROJECT_COLUMNS_SQL = """
SELECT order_number, CAST(year(order_date) AS INTEGER) AS order_year, sales_amount AS revenue,
       quantity AS units
FROM fact_sales
"""

FILTER_NOT_NULL_SQL = "SELECT * FROM fact_sales WHERE order_date IS NOT NULL"

COMPARE_AND_SQL = "SELECT * FROM fact_sales WHERE price > 1000 AND quantity > 1"

BETWEEN_INCLUSIVE_SQL = "SELECT * FROM dim_products WHERE cost BETWEEN 100 AND 500"

CASE_LABEL_SQL = """
SELECT product_key, cost,
       CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range
FROM dim_products
"""

GROUP_BY_KEYS_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month, count(*) AS lines
FROM fact_sales GROUP BY 1, 2
"""

GROUP_SUM_SQL = """
SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM fact_sales GROUP BY 1
"""

GROUP_COUNT_DISTINCT_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       count(DISTINCT customer_key) AS customers
FROM fact_sales GROUP BY 1
"""

GROUP_COUNT_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(customer_key) AS keyed_lines
FROM fact_sales GROUP BY 1
"""

GROUP_MIN_MAX_SQL = """
SELECT customer_key, min(order_date) AS first_order, max(order_date) AS last_order
FROM fact_sales GROUP BY 1
"""

EXTRACT_YEAR_SQL = """
SELECT order_number, product_key, order_date, CAST(year(order_date) AS INTEGER) AS order_year
FROM fact_sales
"""

EXTRACT_MONTH_SQL = """
SELECT order_number, product_key, order_date, CAST(month(order_date) AS INTEGER) AS order_month
FROM fact_sales
"""

YEAR_LABEL_SQL = """
SELECT order_number, product_key, order_date, strftime(order_date, '%Y') AS label
FROM fact_sales
"""

ARITHMETIC_SQL = """
SELECT order_number, product_key, CAST(quantity AS BIGINT) * price AS expected_amount,
       sales_amount - CAST(quantity AS BIGINT) * price AS difference
FROM fact_sales
"""

GRAND_TOTAL_SQL = """
SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(sum(f.sales_amount)) OVER () AS BIGINT) AS overall_sales
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1
"""
