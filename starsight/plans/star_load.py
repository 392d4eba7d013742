"""Load all raw feeds into the star schema as one version.

Every load writes its three tables as new partitions of tables that keep all versions. Readers use
views that show the version named by one more view, ``current_version``. Replacing that view is the
only step that readers see, so they never find a new and an old table side by side, and a load that
stops before it leaves everything as it was.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.operators.joins import unmatched
from starsight.operators.ordering import materialize
from starsight.plans.loads import append_new
from starsight.sinks import _quote, create_namespace_of, new_location
from starsight.sources import changes as ch
from starsight.sources import feed as fd
from starsight.sources import landing as ld
from starsight.sources import schemas
from starsight.sources.tables import Star

VERSION = "version"


def merge_sales(sales: DataFrame, web_lines: DataFrame) -> DataFrame:
    """The fact with web-shop lines in place of old rows of the same order and product;
    ``from_web`` tells them apart."""
    keys = ["order_number", "product_key"]
    old = sales.join(web_lines.select(*keys), keys, "left_anti")
    return old.select(*ld.FACT_COLUMNS, F.lit(False).alias("from_web")).unionByName(
        web_lines.select(*ld.FACT_COLUMNS, F.lit(True).alias("from_web")))


def _add_version(df: DataFrame, table: str, version: str, columns: list[str]) -> None:
    """Store ``df`` as a version of ``table``, a view that shows the current version."""
    spark = df.sparkSession
    kept = f"{table}_versions"
    df = df.withColumn(VERSION, F.lit(version))
    if spark.catalog.tableExists(kept):
        df.write.insertInto(_quote(kept))
    else:
        df.write.format("parquet").option("path", new_location(spark, kept)).partitionBy(
            VERSION).saveAsTable(_quote(kept))
    if not spark.catalog.tableExists(table):
        current = _quote(f"{table.rpartition('.')[0]}.current_version")
        spark.sql(f"CREATE VIEW {_quote(table)} AS SELECT {', '.join(columns)} "
                  f"FROM {_quote(kept)} WHERE {VERSION} = (SELECT {VERSION} FROM {current})")


def load_star_schema(star: Star, landing: DataFrame, feed: DataFrame, changes: DataFrame,
                     namespace: str = "gold") -> DataFrame:
    """Load the feeds over ``star`` into ``namespace`` and report, per order year, what the new
    sales fact holds.

    Refused web-shop and catalog lines go to quarantine tables, each once. Loading the same feeds
    over the loaded tables gives the same tables.
    """
    spark = landing.sparkSession
    current = f"{namespace}.current_version"
    create_namespace_of(spark, current)
    append_new(ld.landing_rejects(landing), f"{namespace}.web_sales_rejects",
               list(ld.LANDING_KEY))
    append_new(fd.product_feed_rejects(feed), f"{namespace}.product_feed_rejects",
               list(fd.FEED_KEY))

    version = uuid.uuid4().hex
    if not spark.catalog.tableExists(current):
        spark.sql(f"CREATE VIEW {_quote(current)} AS SELECT '' AS {VERSION}")
    sales = materialize(merge_sales(star.sales, ld.upsert_sales_lines(landing)))
    products = materialize(fd.upsert_products_from_feed(star.products, feed))
    customers = materialize(ch.apply_customer_updates(star.customers, changes))
    _add_version(sales, f"{namespace}.fact_sales", version, ld.FACT_COLUMNS)
    _add_version(products, f"{namespace}.dim_products", version, schemas.PRODUCTS.fieldNames())
    _add_version(customers, f"{namespace}.dim_customers", version,
                 schemas.CUSTOMERS.fieldNames())
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(current)} AS SELECT '{version}' AS {VERSION}")
    return report_lines(sales, products, customers)


def report_lines(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order year: lines, those from the web shop, revenue, and lines whose product or customer
    is unknown, counted once however often a dimension lists a key."""
    year = F.year("order_date").alias("order_year")
    none = F.lit(0).cast("bigint")
    totals = sales.groupBy(year).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("from_web").cast("int")).alias("web_lines"),
        F.sum("sales_amount").alias("total_sales"), none.alias("lines_without_product"),
        none.alias("lines_without_customer"))

    def unknown(dimension: DataFrame, key: str, column: str) -> DataFrame:
        per_key = sales.groupBy(year, key).agg(F.count(F.lit(1)).alias("n"))
        counts = {c: none for c in totals.columns[1:]} | {
            "total_sales": F.lit(None).cast("bigint"), column: F.col("n")}
        return unmatched(per_key, dimension, key).select(
            "order_year", *[value.alias(c) for c, value in counts.items()])

    parts = totals.unionByName(unknown(products, "product_key", "lines_without_product"))
    parts = parts.unionByName(unknown(customers, "customer_key", "lines_without_customer"))
    return parts.groupBy("order_year").agg(*[F.sum(c).alias(c) for c in totals.columns[1:]])


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

LOAD_STAR_SCHEMA_SQL = f"""
WITH w AS ({ld.UPSERT_SALES_LINES_SQL}),
p AS ({fd.UPSERT_PRODUCTS_FROM_FEED_SQL}),
c AS ({ch.APPLY_CUSTOMER_UPDATES_SQL}),
s AS (
  SELECT order_date, product_key, customer_key, sales_amount, 1 AS web FROM w
  UNION ALL
  SELECT order_date, product_key, customer_key, sales_amount, 0 FROM fact_sales f
  WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.order_number = f.order_number
                                      AND w.product_key = f.product_key))
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS line_count,
       CAST(sum(web) AS BIGINT) AS web_lines, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM p WHERE p.product_key = s.product_key)) AS lines_without_product,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM c WHERE c.customer_key = s.customer_key)) AS lines_without_customer
FROM s GROUP BY 1
"""
