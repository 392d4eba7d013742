"""How product categories change: prices against the year before, and what moved revenue.

Sale lines are aggregated per product and period first and meet the catalog afterwards, so the join
sees one row per product and period. A key listed twice in the catalog counts twice, and sales
without a known category form the NULL category, which is compared with itself like any other.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import columns as C
from starsight.operators.joins import join_products
from starsight.operators.ordering import materialize
from starsight.plans.trends import dated


def category_price_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Mean unit price per category and month, and its difference to the same month a year before
    (NULL where that month had no sales)."""
    per_product = dated(sales).groupBy("product_key", C.month_start("order_date").alias("_m")).agg(
        F.sum("price").alias("_sum"), F.count("price").alias("_n"))
    monthly = join_products(per_product, products, ("category",)).groupBy("category", "_m").agg(
        F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    priced = monthly.withColumn("avg_price", F.when(
        F.col("_n") > 0, C.exact_quotient("_sum", "_n")))
    same_month = Window.partitionBy("category", F.month("_m")).orderBy("_m")
    py_price = F.when(F.lag("_m").over(same_month) == F.add_months("_m", -12),
                      F.lag("avg_price").over(same_month))
    return priced.withColumn("py_price", py_price).select(
        "category", C.iso_date_label("_m").alias("order_month"), "avg_price", "py_price",
        (F.col("avg_price") - F.col("py_price")).cast("decimal(38,2)").alias("diff_py_price"))


def revenue_change_drivers(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue change against the year before, split into three effects.

    For a product sold in both years, the volume effect is the change in units at the old revenue
    per unit, and the price effect is the rest. Products sold in only one of the years make up the
    range effect. The effects add up to the change. Only years whose preceding year has sales too
    are reported.
    """
    yearly = materialize(dated(sales).groupBy(
        "product_key", F.year("order_date").alias("order_year")).agg(
        F.coalesce(F.sum("sales_amount"), F.lit(0)).alias("r"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("q")))
    none = F.lit(0).cast("bigint")
    both = yearly.select("product_key", "order_year", "r", "q", none.alias("r0"),
                         none.alias("q0"), F.lit(1).alias("now"), F.lit(0).alias("before"))
    both = both.unionByName(yearly.select(
        "product_key", (F.col("order_year") + 1).alias("order_year"), none.alias("r"),
        none.alias("q"), F.col("r").alias("r0"), F.col("q").alias("q0"), F.lit(0).alias("now"),
        F.lit(1).alias("before")))
    years = both.groupBy(F.col("order_year").alias("_y")).agg(
        F.max("now").alias("now"), F.max("before").alias("before")).where(
        "now = 1 AND before = 1").select("_y")
    change = both.groupBy("product_key", "order_year").agg(
        *[F.sum(c).alias(c) for c in ("r", "q", "r0", "q0")]).join(
        years, F.col("order_year") == F.col("_y")).drop("_y")

    stayed = (F.col("q") > 0) & (F.col("q0") > 0)
    units = (F.col("q") - F.col("q0")).cast("decimal(14,0)") * F.col("r0").cast("decimal(19,0)")
    zero = F.lit(0).cast("decimal(38,2)")
    difference = F.col("r") - F.col("r0")
    change = change.withColumn("volume", F.when(stayed, C.exact_quotient(units, "q0")).otherwise(
        zero)).withColumn("price", F.when(stayed, (difference - F.col("volume")).cast(
            "decimal(38,2)")).otherwise(zero)).withColumn(
        "range", F.when(stayed, 0).otherwise(difference))
    return join_products(change, products, ("category",)).groupBy("category", "order_year").agg(
        F.sum("r").alias("total_sales"), F.sum("r0").alias("prev_year_sales"),
        F.sum("volume").cast("decimal(38,2)").alias("volume_effect"),
        F.sum("price").cast("decimal(38,2)").alias("price_effect"),
        F.sum("range").alias("range_effect"))


def best_segments(values: list[int], shortest: int = 3, penalty_percent: int = 5) -> list[int]:
    """The starts of the consecutive segments of least cost: the squared differences from each
    segment's mean, and for each segment a share of those from the overall mean.

    Costs are exact fractions. Ties go to fewer segments, then to the earlier first differing start.
    """
    sums, squares = [0], [0]
    for x in values:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)

    def spread(a: int, b: int) -> Fraction:
        return squares[b] - squares[a] - Fraction((sums[b] - sums[a]) ** 2, b - a)

    n = len(values)
    each = spread(0, n) * Fraction(penalty_percent, 100)
    best: dict[int, tuple[Fraction, int, tuple[int, ...]]] = {0: (Fraction(0), 0, ())}
    for end in range(shortest, n + 1):
        best[end] = min((best[a][0] + spread(a, end) + each, best[a][1] + 1, (*best[a][2], a))
                        for a in range(end - shortest + 1) if a in best)
    return list(best[n][2]) if n >= shortest else [0]


def revenue_change_points(monthly: DataFrame) -> DataFrame:
    """The stretches of months over which a category's monthly revenue kept one level.

    ``monthly`` holds ``category``, ``order_month`` and ``total_sales``. Every series spans all
    months from the first to the last of any category, those without sales counting as 0. A series
    has one value per month, so each is cut in one piece (see :func:`best_segments`).
    """
    months = monthly.agg(F.expr("sequence(min(to_date(order_month)), max(to_date(order_month)), "
                                "interval 1 month)")).scalar()
    series = monthly.groupBy("category").agg(F.map_from_entries(F.collect_list(F.struct(
        F.to_date("order_month"), F.coalesce("total_sales", F.lit(0))))).alias("sales"))
    full = series.withColumn("months", months).withColumn("values", F.transform(
        "months", lambda m: F.coalesce(F.try_element_at("sales", m), F.lit(0))))

    @F.udf("array<int>")
    def starts(values):
        return best_segments(values)

    cut = full.withColumn("starts", starts("values")).select(
        "category", "months", "values", "starts", F.posexplode("starts").alias("i", "start"))
    length = F.coalesce(F.get("starts", F.col("i") + 1), F.size("values")) - F.col("start")
    part = F.slice("values", F.col("start") + 1, F.col("length"))
    mean = F.aggregate(part, F.lit(0).cast("bigint"), lambda a, x: a + x) / F.col("length")
    in_order = Window.partitionBy("category").orderBy("start")
    return cut.withColumn("length", length).withColumn("mean_sales", mean).select(
        "category", C.iso_date_label(F.get("months", "start")).alias("first_month"),
        F.col("length").alias("months"), "mean_sales",
        F.lag("mean_sales").over(in_order).alias("prev_mean_sales"))


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

CATEGORY_PRICE_TREND_SQL = """
WITH m AS (
  SELECT category, CAST(date_trunc('month', order_date) AS DATE) AS m,
         CAST(floor((sum(price) * 200 + count(price)) / (2 * count(price))) AS BIGINT) AS cents
  FROM fact_sales LEFT JOIN dim_products USING (product_key)
  WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT a.category, strftime(a.m, '%Y-%m-%d') AS order_month,
       CAST(a.cents AS DECIMAL(36, 0)) * 0.01 AS avg_price,
       CAST(b.cents AS DECIMAL(36, 0)) * 0.01 AS py_price,
       CAST(a.cents - b.cents AS DECIMAL(36, 0)) * 0.01 AS diff_py_price
FROM m a LEFT JOIN m b ON a.category IS NOT DISTINCT FROM b.category
                      AND b.m = a.m - INTERVAL 1 YEAR
"""

REVENUE_CHANGE_DRIVERS_SQL = """
WITH s AS (
  SELECT product_key, year(order_date) AS y, coalesce(sum(sales_amount), 0) AS r,
         coalesce(sum(quantity), 0) AS q
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY ALL),
k AS (
  SELECT DISTINCT product_key, y FROM (
    SELECT product_key, y FROM s UNION ALL SELECT product_key, y + 1 FROM s)
  WHERE y IN (SELECT y FROM s) AND y - 1 IN (SELECT y FROM s)),
c AS (
  SELECT k.product_key, k.y, coalesce(n.r, 0) AS r, coalesce(n.q, 0) AS q,
         coalesce(o.r, 0) AS r0, coalesce(o.q, 0) AS q0
  FROM k LEFT JOIN s n ON n.product_key = k.product_key AND n.y = k.y
         LEFT JOIN s o ON o.product_key = k.product_key AND o.y = k.y - 1),
e AS (
  SELECT *, q > 0 AND q0 > 0 AS stayed,
         CASE WHEN q > 0 AND q0 > 0 THEN sign((q - q0) * r0)
              * ((abs((q - q0) * r0) * 200 + q0) // (2 * q0)) ELSE 0 END AS cents
  FROM c)
SELECT category, CAST(y AS INTEGER) AS order_year, CAST(sum(r) AS BIGINT) AS total_sales,
       CAST(sum(r0) AS BIGINT) AS prev_year_sales,
       CAST(sum(cents) AS DECIMAL(36, 0)) * 0.01 AS volume_effect,
       CAST(sum(CASE WHEN stayed THEN (r - r0) * 100 - cents ELSE 0 END) AS DECIMAL(36, 0)) * 0.01
         AS price_effect,
       CAST(sum(CASE WHEN stayed THEN 0 ELSE r - r0 END) AS BIGINT) AS range_effect
FROM e LEFT JOIN dim_products USING (product_key) GROUP BY ALL
"""
