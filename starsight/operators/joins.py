"""Joins of the sales fact to its dimensions.

Both joins are left outer equi-joins that keep every sale, with a NULL dimension side when no
row matches. Nothing deduplicates the dimensions: a key listed twice matches twice, exactly
as in the source tables.

No broadcast is forced. The dimension sides are usually small, and Spark then broadcasts them
by itself after checking their size against ``spark.sql.autoBroadcastJoinThreshold`` (and,
with adaptive execution, against the measured size at run time). A customer table that grows
with the business stays a sort-merge join, where adaptive skew handling splits the partition
of a hot customer key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PRODUCT_ATTRIBUTES = ("product_name", "category", "subcategory", "cost", "product_line")


def join_products(sales: DataFrame, products: DataFrame,
                  attributes: Sequence[str] = PRODUCT_ATTRIBUTES) -> DataFrame:
    """Attach product attributes to each row of ``sales`` by ``product_key``."""
    p = products.select(F.col("product_key").alias("_p_key"), *attributes)
    return (
        sales.join(p, sales["product_key"] == p["_p_key"], "left")
        .drop("_p_key")
    )


def join_customers(sales: DataFrame, customers: DataFrame,
                   attributes: Sequence[str] = ("country", "gender"),
                   sale_key: str = "sale_customer_key") -> DataFrame:
    """Attach customer attributes by ``customer_key``, exposing the customer table's key.

    The fact's key is renamed to ``sale_key`` and ``customer_key`` becomes the dimension's
    key, which is NULL for a sale whose key is NULL or unknown. Grouping on it therefore puts
    all unmatched sales in one NULL group.
    """
    s = sales.withColumnRenamed("customer_key", sale_key)
    c = customers.select("customer_key", *attributes)
    return s.join(c, s[sale_key] == c["customer_key"], "left")


def unmatched(df: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` is NULL or not among the ``dimension``'s keys.

    Written as an outer join with the dimension's distinct keys rather than an anti-join:
    when ``df`` is an aggregate of the sale lines, the optimizer pushes an anti-join below
    the aggregate onto the raw lines (a shuffle of every line by a possibly skewed key),
    while the outer join keeps the aggregation first.
    """
    known = dimension.select(F.col(key).alias("_known_key")).distinct()
    j = df.join(known, df[key] == known["_known_key"], "left")
    return j.where(F.col("_known_key").isNull()).drop("_known_key")
