"""Data quality checks on the star schema: orphans, copies, mismatches and a daily summary.

Checks that compare the fact with a dimension first reduce the fact to one row per key (with
partial aggregation) and compare those keys with the dimension, so the sale lines themselves
are never shuffled by a possibly skewed key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.operators.joins import unmatched
from starsight.sources import schemas

SALES_COLUMNS = [f.name for f in schemas.SALES.fields]


def orphan_sales_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product key of the fact that no product row has: lines and revenue."""
    per_key = sales.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("sales_amount").alias("total_sales"))
    return unmatched(per_key, products, "product_key")


def orphan_sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Per fact customer key that is NULL or has no customer row: lines, orders, revenue.

    Lines are first reduced per (key, order), so the distinct order count needs no second
    pass over the lines; the NULL key is kept by the anti-join, as NULL matches nothing.
    """
    per_order = sales.groupBy("customer_key", "order_number").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("sales_amount").alias("_s"))
    per_key = per_order.groupBy("customer_key").agg(
        F.sum("_lines").alias("line_count"),
        F.count("order_number").alias("order_count"),
        F.sum("_s").alias("total_sales"),
    )
    return unmatched(per_key, customers, "customer_key")


def duplicate_sales_rows(sales: DataFrame) -> DataFrame:
    """Sets of fact rows equal in all nine columns (NULL equal to NULL) with more than one row.

    Nearly all rows differ, so counting them before the shuffle would only fill memory with them.
    """
    return (sales.repartition(*SALES_COLUMNS).groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _duplicate_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    versions = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return versions.groupBy(key).agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("versions")
    ).where(F.col("row_count") > 1).select(
        F.lit(table).alias("table_name"), F.col(key).alias("key_value"), "row_count", "versions")


def duplicate_dimension_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Keys listed more than once in either dimension, with their rows and distinct versions."""
    return _duplicate_keys(customers, "customer_key", "dim_customers").unionByName(
        _duplicate_keys(products, "product_key", "dim_products"))


def customers_without_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Customer keys that no sale line carries, with their latest create date."""
    sold = sales.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()
    return (customers.join(sold, "customer_key", "left_anti").groupBy("customer_key")
            .agg(F.max("create_date").alias("create_date")))


def products_never_sold(products: DataFrame, sales: DataFrame) -> DataFrame:
    """Product keys that no sale line carries, with their earliest start date."""
    sold = sales.select("product_key").distinct()
    return (products.join(sold, "product_key", "left_anti").groupBy("product_key")
            .agg(F.min("start_date").alias("start_date")))


def _mismatch(amount="sales_amount", quantity="quantity", price="price"):
    expected = F.col(quantity).cast("bigint") * F.col(price).cast("bigint")
    cond = (F.col(amount).isNotNull() & F.col(quantity).isNotNull() & F.col(price).isNotNull()
            & (F.col(amount).cast("bigint") != expected))
    return cond, expected


def amount_price_mismatch(sales: DataFrame) -> DataFrame:
    """Lines whose stored revenue differs from quantity times unit price."""
    cond, expected = _mismatch()
    return sales.where(cond).select(
        "order_number", "product_key", "sales_amount", "quantity", "price",
        expected.alias("expected_amount"),
        (F.col("sales_amount").cast("bigint") - expected).alias("difference"),
    )


QUALITY_CHECKS = (
    "null_order_date", "null_customer_key", "orphan_customer_key", "orphan_product_key",
    "null_sales_amount", "amount_mismatch", "negative_amount", "ship_before_order",
    "repeated_rows", "total_rows",
)


def sales_quality_summary(sales: DataFrame, products: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """One flagged-row count per quality check on the fact, every check present.

    The fact is grouped once on all nine columns; each distinct row carries its number of
    copies, and every check is a weighted count over those rows. The orphan checks reduce the
    distinct rows to one row per key before comparing with the dimension.
    """
    distinct = sales.groupBy(*SALES_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    mismatch, _ = _mismatch()

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    main = distinct.agg(
        weighted(F.col("order_date").isNull()).alias("null_order_date"),
        weighted(F.col("customer_key").isNull()).alias("null_customer_key"),
        weighted(F.col("sales_amount").isNull()).alias("null_sales_amount"),
        weighted(mismatch).alias("amount_mismatch"),
        weighted(F.col("sales_amount") < 0).alias("negative_amount"),
        weighted(F.col("shipping_date") < F.col("order_date")).alias("ship_before_order"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("total_rows"),
    )

    def orphans(key: str, dim: DataFrame, name: str) -> DataFrame:
        # The distinct rows are reduced per key and then matched with the dimension's
        # distinct keys by an outer join. Unlike an anti-join, which the optimizer would push
        # below the aggregates onto the raw fact, this keeps the subtree of the distinct rows
        # unchanged, so one shuffle of the fact serves all three branches.
        per_key = distinct.groupBy(key).agg(F.sum(n).alias("_k"))
        known = dim.select(key).distinct().withColumn("_known", F.lit(True))
        j = per_key.join(known, key, "left")
        orphan = F.col(key).isNotNull() & F.col("_known").isNull()
        return j.agg(F.coalesce(F.sum(F.when(orphan, F.col("_k"))), F.lit(0)).cast("bigint")
                     .alias(name))

    wide = [
        main,
        orphans("customer_key", customers, "orphan_customer_key"),
        orphans("product_key", products, "orphan_product_key"),
    ]
    long = [
        w.unpivot([], w.columns, "check_name", "flagged_rows") for w in wide
    ]
    out = reduce(DataFrame.unionByName, long)
    order = F.array_position(F.array(*[F.lit(c) for c in QUALITY_CHECKS]), F.col("check_name"))
    return out.orderBy(order).select("check_name", "flagged_rows")


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

ORPHAN_SALES_PRODUCTS_SQL = """
SELECT product_key, count(*) AS line_count, CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f
WHERE product_key IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
GROUP BY 1
"""

ORPHAN_SALES_CUSTOMERS_SQL = """
SELECT customer_key, count(*) AS line_count, count(DISTINCT order_number) AS order_count,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales f
WHERE NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
GROUP BY 1
"""

DUPLICATE_SALES_ROWS_SQL = """
SELECT order_number, product_key, customer_key, order_date, shipping_date, due_date,
       sales_amount, quantity, price, count(*) AS copies
FROM fact_sales GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_DIMENSION_KEYS_SQL = """
WITH cc AS (SELECT customer_key, count(*) AS k FROM (SELECT DISTINCT * FROM dim_customers)
       GROUP BY 1),
p AS (SELECT product_key, count(*) AS n FROM dim_products GROUP BY 1),
pp AS (SELECT product_key, count(*) AS k FROM (SELECT DISTINCT * FROM dim_products)
       GROUP BY 1)
SELECT 'dim_customers' AS table_name, c.customer_key AS key_value, c.n AS row_count,
       cc.k AS versions
FROM (SELECT customer_key, count(*) AS n FROM dim_customers GROUP BY 1) c
JOIN cc USING (customer_key) WHERE c.n > 1
UNION ALL
SELECT 'dim_products', p.product_key, p.n, pp.k
FROM p JOIN pp USING (product_key) WHERE p.n > 1
"""

CUSTOMERS_WITHOUT_SALES_SQL = """
SELECT customer_key, max(create_date) AS create_date FROM dim_customers c
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.customer_key = c.customer_key)
GROUP BY 1
"""

PRODUCTS_NEVER_SOLD_SQL = """
SELECT product_key, min(start_date) AS start_date FROM dim_products p
WHERE NOT EXISTS (SELECT 1 FROM fact_sales f WHERE f.product_key = p.product_key)
GROUP BY 1
"""

AMOUNT_PRICE_MISMATCH_SQL = """
SELECT order_number, product_key, sales_amount, quantity, price,
       CAST(quantity AS BIGINT) * price AS expected_amount,
       sales_amount - CAST(quantity AS BIGINT) * price AS difference
FROM fact_sales
WHERE sales_amount IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
  AND sales_amount <> CAST(quantity AS BIGINT) * price
"""

SALES_QUALITY_SUMMARY_SQL = """
WITH f AS (SELECT * FROM fact_sales),
v AS (
  SELECT
    count(*) FILTER (WHERE order_date IS NULL) AS null_order_date,
    count(*) FILTER (WHERE customer_key IS NULL) AS null_customer_key,
    count(*) FILTER (WHERE customer_key IS NOT NULL AND customer_key NOT IN
                     (SELECT customer_key FROM dim_customers)) AS orphan_customer_key,
    count(*) FILTER (WHERE product_key IS NOT NULL AND product_key NOT IN
                     (SELECT product_key FROM dim_products)) AS orphan_product_key,
    count(*) FILTER (WHERE sales_amount IS NULL) AS null_sales_amount,
    count(*) FILTER (WHERE sales_amount IS NOT NULL AND quantity IS NOT NULL
                     AND price IS NOT NULL
                     AND sales_amount <> CAST(quantity AS BIGINT) * price) AS amount_mismatch,
    count(*) FILTER (WHERE sales_amount < 0) AS negative_amount,
    count(*) FILTER (WHERE shipping_date < order_date) AS ship_before_order,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fact_sales)) AS repeated_rows,
    count(*) AS total_rows
  FROM f)
UNPIVOT v ON COLUMNS(*) INTO NAME check_name VALUE flagged_rows
"""
