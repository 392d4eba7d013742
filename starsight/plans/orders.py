"""Orders and baskets: per-order summaries, order values, product pairs and co-purchase rank.

An order is the set of fact rows sharing an ``order_number``. Order-level work is one
aggregation keyed by the order number, which spreads evenly over tasks because each order has
only a few lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.operators.graph import weighted_pagerank
from starsight.operators.ordering import exact_median, materialize, ordered_prefix


def order_summary(sales: DataFrame) -> DataFrame:
    """One row per order: lines, distinct products, units, value, customer and date."""
    return sales.where(F.col("order_number").isNotNull()).groupBy("order_number").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("product_key").alias("distinct_products"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.sum("sales_amount").alias("order_value"),
        F.min("customer_key").alias("customer_key"),
        F.min("order_date").alias("order_date"),
    )


def median_order_value_by_year(sales: DataFrame) -> DataFrame:
    """Per order year: orders, exact median, mean and largest order value."""
    orders = materialize(order_summary(sales).where(
        F.col("order_date").isNotNull() & F.col("order_value").isNotNull()
    ).select(F.year("order_date").alias("order_year"), "order_value"))
    stats = orders.groupBy("order_year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("order_value").alias("mean_order_value"),
        F.max("order_value").alias("max_order_value"),
    )
    med = exact_median(orders, "order_value", ["order_year"]).select(
        F.col("order_year").alias("_y"), F.col("median").alias("median_order_value"))
    j = stats.join(med, stats["order_year"] == med["_y"], "left")
    return j.select("order_year", "orders", "median_order_value", "mean_order_value",
                    "max_order_value")


def baskets(sales: DataFrame) -> DataFrame:
    """Distinct (order_number, product_key) pairs: the product set of each order."""
    return (sales.where(F.col("order_number").isNotNull() & F.col("product_key").isNotNull())
            .select("order_number", "product_key").distinct())


def basket_pairs(items: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of products sharing a basket, with the number of such baskets.

    The self-join is keyed by the order number, so each task pairs only the products of its
    own orders, and the pair counts are combined map-side before the exchange on the pair.
    """
    a = items.select("order_number", F.col("product_key").alias("product_a"))
    b = items.select(F.col("order_number").alias("_o"), F.col("product_key").alias("product_b"))
    pairs = a.join(b, (a["order_number"] == b["_o"]) & (a["product_a"] < b["product_b"]))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("together"))


def counted_pairs(sales: DataFrame, min_together: int) -> DataFrame:
    """Product pairs in at least ``min_together`` baskets, with the number of baskets that hold
    both, each, and any product (``together``, ``count_a``, ``count_b``, ``baskets``).

    A product in fewer than ``min_together`` baskets cannot be in such a pair, so those
    products are dropped before the pairing (exact pruning, as in Apriori).
    """
    items = materialize(baskets(sales))
    counts = items.groupBy("product_key").agg(F.count(F.lit(1)).alias("_count"))
    n = items.select("order_number").distinct().agg(F.count(F.lit(1))).scalar()
    frequent = counts.where(F.col("_count") >= min_together)
    kept = items.join(frequent.select("product_key"), "product_key", "left_semi")
    pairs = basket_pairs(kept).where(F.col("together") >= min_together)
    ca = counts.select(F.col("product_key").alias("_a"), F.col("_count").alias("count_a"))
    cb = counts.select(F.col("product_key").alias("_b"), F.col("_count").alias("count_b"))
    return (pairs.join(ca, pairs["product_a"] == ca["_a"])
            .join(cb, pairs["product_b"] == cb["_b"])).withColumn("baskets", n)


def market_basket_pairs(sales: DataFrame, min_together: int = 3) -> DataFrame:
    """Product pairs bought together in at least ``min_together`` orders, with support,
    confidence both ways and lift."""
    j, n = counted_pairs(sales, min_together), F.col("baskets")
    t = F.col("together")
    count_a, count_b = F.col("count_a").cast("double"), F.col("count_b").cast("double")
    return j.select(
        "product_a", "product_b", "together",
        (t / n).alias("support"),
        (t / F.col("count_a")).alias("confidence_ab"),
        (t / F.col("count_b")).alias("confidence_ba"),
        (t.cast("double") * n / (count_a * count_b)).alias("lift"),
    )


def copurchase_product_rank(sales: DataFrame, damping: float = 0.85,
                            tolerance: float = 1e-12, max_iterations: int = 300) -> DataFrame:
    """PageRank of products in the co-purchase graph, edges weighted by shared baskets.

    Returns ``product_key``, ``rank`` (summing to 1), ``degree`` (neighbours) and ``position``
    (rank descending, then key ascending).
    """
    pairs = materialize(basket_pairs(materialize(baskets(sales))))
    edges = pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"),
                         F.col("together").cast("double").alias("weight")).unionByName(
        pairs.select(F.col("product_b").alias("src"), F.col("product_a").alias("dst"),
                     F.col("together").cast("double").alias("weight")))
    ranks = weighted_pagerank(edges, damping, tolerance, max_iterations)
    degree = edges.groupBy(F.col("src").alias("product_key")).agg(
        F.count(F.lit(1)).alias("degree"))
    out = ranks.join(degree, "product_key")
    placed = ordered_prefix(out.withColumn("_one", F.lit(1)),
                            [F.desc("rank"), F.asc("product_key")], "_one")
    return placed.select("product_key", "rank", "degree", "position")


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

ORDER_SUMMARY_SQL = """
SELECT order_number, count(*) AS line_count, count(DISTINCT product_key) AS distinct_products,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sales_amount) AS BIGINT) AS order_value,
       min(customer_key) AS customer_key, min(order_date) AS order_date
FROM fact_sales WHERE order_number IS NOT NULL GROUP BY 1
"""

MEDIAN_ORDER_VALUE_BY_YEAR_SQL = f"""
WITH o AS ({ORDER_SUMMARY_SQL})
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS orders,
       CAST(median(order_value) AS DOUBLE) AS median_order_value,
       avg(order_value) AS mean_order_value, max(order_value) AS max_order_value
FROM o WHERE order_date IS NOT NULL AND order_value IS NOT NULL GROUP BY 1
"""

MARKET_BASKET_PAIRS_SQL = """
WITH b AS (
  SELECT DISTINCT order_number, product_key FROM fact_sales
  WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
n AS (SELECT count(DISTINCT order_number) AS n FROM b),
c AS (SELECT product_key, count(*) AS k FROM b GROUP BY 1),
p AS (
  SELECT x.product_key AS product_a, y.product_key AS product_b, count(*) AS together
  FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key
  GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT product_a, product_b, together, together / n.n AS support,
       together / ca.k AS confidence_ab, together / cb.k AS confidence_ba,
       together * n.n / (ca.k * cb.k) AS lift
FROM p, n, c ca, c cb WHERE ca.product_key = product_a AND cb.product_key = product_b
"""
