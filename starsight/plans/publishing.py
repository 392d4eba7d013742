"""Jobs that store their results as catalog tables: the analysts' wide sales table and the
refresh of the twelve sales reports.

Both publish through :func:`starsight.sinks.publish_table`, so a rerun replaces a table in one
catalog switch and a stopped run leaves the previous version readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.plans import customers as cu
from starsight.plans import products as pr
from starsight.plans import trends as tr
from starsight.sinks import publish_table
from starsight.sources.tables import Star

#: Parts into which the lines of a year are dealt before they are written.
SHARES = 32


def enriched_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sale line with every matching product row and customer row (NULLs when none):
    the nine fact columns, product name, category, subcategory and cost, the trimmed country,
    gender and the order year.

    The product table is small and Spark broadcasts it after checking its size; the customer
    table can be large, so that join stays a sort-merge join in which adaptive execution
    splits the partition of a hot customer key.
    """
    p = products.select(F.col("product_key").alias("_p_key"), "product_name", "category",
                        "subcategory", "cost")
    c = customers.select(F.col("customer_key").alias("_c_key"),
                         F.trim("country").alias("country"), "gender")
    j = (sales.join(p, sales["product_key"] == p["_p_key"], "left")
         .join(c, sales["customer_key"] == c["_c_key"], "left"))
    return j.select(*sales.columns, "product_name", "category", "subcategory", "cost", "country",
                    "gender", F.year("order_date").alias("order_year"))


def sales_enriched(star: Star, table: str = "gold.sales_enriched",
                   base: str | None = None) -> DataFrame:
    """Publish :func:`enriched_sales` as a table partitioned by order year and return it.

    Spark sorts the rows of a task by year before writing them. The joins make each line several
    times wider, so the rows are dealt out again first, into parts of bounded size within each year.
    """
    df = enriched_sales(star.sales, star.products, star.customers)
    df = (df.withColumn("_share", F.pmod(F.xxhash64("order_number"), F.lit(SHARES)))
          .hint("rebalance", "order_year", "_share").drop("_share"))
    return publish_table(df, table, base, partition_by=["order_year"])


def gold_reports(star: Star) -> dict[str, DataFrame]:
    """The twelve sales reports with default parameters, all over the same input tables."""
    s, p, c = star.sales, star.products, star.customers
    return {
        "sales_by_year": tr.sales_by_year(s),
        "sales_by_year_month": tr.sales_by_year_month(s),
        "sales_by_month_start": tr.sales_by_month_start(s),
        "sales_by_month_name": tr.sales_by_month_name(s),
        "monthly_running_sales": tr.monthly_running_sales(s),
        "yearly_running_sales": tr.yearly_running_sales(s),
        "yearly_running_sales_and_price": tr.yearly_running_sales_and_price(s),
        "product_yearly_performance": pr.product_yearly_performance(s, p),
        "category_contribution": pr.category_contribution(s, p),
        "product_cost_bands": pr.product_cost_bands(p),
        "customer_segments": cu.customer_segments(s, c),
        "customer_segment_counts": cu.customer_segment_counts(s, c),
    }


def refresh_gold_reports(spark: SparkSession, star: Star, namespace: str = "gold",
                         base: str | None = None) -> DataFrame:
    """Recompute the twelve reports, publish each as ``namespace.<report>`` and return one
    row per report with the number of rows stored.

    The inputs are DataFrames whose file lists were fixed when they were created, so every
    report reads the same snapshot of the tables.
    """
    counts = []
    for name, df in gold_reports(star).items():
        stored = publish_table(df, f"{namespace}.{name}", base)
        counts.append(stored.select(F.lit(name).alias("report"),
                                    F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
