"""Product and category reports.

Reports that join sales to products aggregate the sale lines by ``product_key`` (and period)
*before* the join, then join that much smaller result and aggregate again by the product
attribute ("eager aggregation", Yan and Larson, VLDB 1995). Sums and counts are preserved
exactly: a product key listed twice in the catalog still matches twice and doubles its
revenue, and sales with no matching product still form the NULL group. The join input shrinks
from every sale line to one row per product and period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import columns as C
from starsight.operators import windows as W
from starsight.operators.joins import join_products
from starsight.operators.ordering import ordered_prefix
from starsight.plans.trends import dated


def _product_totals(sales: DataFrame, products: DataFrame, keys: Sequence[Column | str] = (),
                    attributes: Sequence[str] = ("category",)) -> DataFrame:
    """Per (product_key, *keys): revenue, units and lines, with the product attributes of
    every matching catalog row attached (NULL when none matches)."""
    pre = sales.groupBy("product_key", *keys).agg(
        F.sum("sales_amount").alias("_sales"),
        F.sum("quantity").alias("_qty"),
        F.count(F.lit(1)).alias("_lines"),
    )
    return join_products(pre, products, attributes)


# -- the core product reports -------------------------------------------------------------

def product_yearly_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue per product name against the name's mean and its previous year.

    Keys sharing a name merge, unmatched sales form the NULL name, the mean covers all of the
    name's years, and the previous year is the previous year *with sales*, however far back.
    """
    joined = _product_totals(dated(sales), products,
                             [C.year_start("order_date").alias("_year")], ["product_name"])
    yearly = joined.groupBy("_year", "product_name").agg(F.sum("_sales").alias("total_sales"))
    by_name = ["product_name"]
    avg_sales = W.partition_mean("total_sales", by_name)
    py_sales = W.previous_value("total_sales", by_name, ["_year"])
    out = yearly.select(
        "_year", "product_name", "total_sales",
        avg_sales.alias("avg_sales"),
        py_sales.alias("py_sales"),
    )
    out = out.withColumn("diff_avg", F.col("total_sales") - F.col("avg_sales")).withColumn(
        "diff_py_sales", F.col("total_sales") - F.col("py_sales"))
    return out.orderBy(F.col("product_name").asc_nulls_last(), F.col("_year")).select(
        C.year_label("_year").alias("order_year"),
        "product_name",
        "total_sales",
        "avg_sales",
        "diff_avg",
        C.sign_label("diff_avg", "above AVG", "below AVG", "AVG").alias("avg_change"),
        "py_sales",
        "diff_py_sales",
        C.sign_label("diff_py_sales", "increase", "decrease", "same as last year").alias(
            "py_change"),
    )


def category_contribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category, the overall revenue, and each share as a label like ``54.00%``.

    All sales count, dated or not. The share is exact and rounded half away from zero; a
    NULL category total gives ``%``, and a zero overall total raises an error.
    """
    cats = (
        _product_totals(sales, products)
        .groupBy("category")
        .agg(F.sum("_sales").alias("total_sales"))
    )
    with_total = cats.withColumn("overall_sales", W.grand_total("total_sales"))
    return with_total.select(
        "category", "total_sales", "overall_sales",
        C.percent_label(C.exact_percent("total_sales", "overall_sales")).alias(
            "percentage_of_total"),
    )


def product_cost_bands(products: DataFrame,
                       edges: Sequence[int] = C.DEFAULT_COST_EDGES) -> DataFrame:
    """Number of catalog rows (non-NULL keys) per cost band, largest band first."""
    return (
        products.groupBy(C.cost_band("cost", edges).alias("cost_range"))
        .agg(F.count("product_key").alias("total_products"))
        .orderBy(F.desc("total_products"))
    )


# -- shares ---------------------------------------------------------------------------------

def subcategory_contribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per (category, subcategory) and its share of the category's revenue."""
    sub = (
        _product_totals(sales, products, attributes=["category", "subcategory"])
        .groupBy("category", "subcategory")
        .agg(F.sum("_sales").alias("total_sales"))
    )
    cat_total = F.sum("total_sales").over(Window.partitionBy("category"))
    return sub.withColumn("category_sales", cat_total).withColumn(
        "share_of_category", C.exact_percent_or_null("total_sales", "category_sales"))


def product_line_contribution(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product line and its exact share of all revenue."""
    lines = (
        _product_totals(sales, products, attributes=["product_line"])
        .groupBy("product_line")
        .agg(F.sum("_sales").alias("total_sales"))
    )
    return lines.withColumn("overall_sales", W.grand_total("total_sales")).withColumn(
        "share_pct", C.exact_percent("total_sales", "overall_sales"))


def cost_band_revenue(sales: DataFrame, products: DataFrame,
                      edges: Sequence[int] = C.DEFAULT_COST_EDGES) -> DataFrame:
    """Revenue, units and distinct products sold per cost band.

    A matched catalog row with a NULL cost is in the top band, as in
    :func:`product_cost_bands`; sales with no catalog row get a NULL band.
    """
    pre = sales.groupBy("product_key").agg(
        F.sum("sales_amount").alias("_sales"), F.sum("quantity").alias("_qty"))
    p = products.select(F.col("product_key").alias("_p_key"), "cost")
    joined = pre.join(p, pre["product_key"] == p["_p_key"], "left")
    band = F.when(F.col("_p_key").isNotNull(), C.cost_band("cost", edges))
    return joined.groupBy(band.alias("cost_range")).agg(
        F.sum("_sales").alias("total_sales"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.count_distinct("product_key").alias("products_sold"),
    )


def category_subcategory_rollup(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, units and lines per subcategory, per category and overall, level marked.

    NULL is a real category here, so the level column (from the grouping id) is what tells a
    category subtotal from a subcategory row with a NULL subcategory.
    """
    g = (
        _product_totals(sales, products, attributes=["category", "subcategory"])
        .rollup("category", "subcategory")
        .agg(
            F.sum("_sales").alias("total_sales"),
            F.sum("_qty").cast("bigint").alias("total_quantity"),
            F.sum("_lines").alias("line_count"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (F.when(F.col("_gid") == 0, "subcategory").when(F.col("_gid") == 1, "category")
             .otherwise("all"))
    return g.select(level.alias("level"), "category", "subcategory", "total_sales",
                    "total_quantity", F.coalesce("line_count", F.lit(0)).alias("line_count"))


# -- categories over time -------------------------------------------------------------------

def category_monthly_trend(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per category with a running total inside each category."""
    monthly = (
        _product_totals(dated(sales), products,
                        [C.month_start("order_date").alias("_month")])
        .groupBy("category", "_month")
        .agg(F.sum("_sales").alias("total_sales"),
             F.sum("_qty").cast("bigint").alias("total_quantity"))
    )
    return monthly.select(
        "category",
        C.iso_date_label("_month").alias("order_month"),
        "total_sales",
        "total_quantity",
        W.running_sum("total_sales", ["_month"], ["category"]).alias("running_sales"),
    )


def category_yoy_growth(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue per category against the category's total of the calendar year before.

    The previous year is the category's preceding row only when it is exactly year - 1, so
    a gap year gives NULL rather than an older year. The window runs over the small yearly
    table, one row per category and year, which is computed from a single read of the lines.
    """
    yearly = (
        _product_totals(dated(sales), products, [F.year("order_date").alias("order_year")])
        .groupBy("category", "order_year")
        .agg(F.sum("_sales").alias("total_sales"))
    )
    w = Window.partitionBy("category").orderBy("order_year")
    prev = F.when(F.lag("order_year").over(w) == F.col("order_year") - 1,
                  F.lag("total_sales").over(w))
    joined = yearly.withColumn("prev_year_sales", prev)
    growth = C.exact_percent_or_null(
        F.col("total_sales") - F.col("prev_year_sales"), "prev_year_sales")
    return joined.select("category", "order_year", "total_sales", "prev_year_sales",
                         growth.alias("growth_pct"))


# -- products -------------------------------------------------------------------------------

def product_monthly_running_sales(sales: DataFrame) -> DataFrame:
    """Monthly revenue per product key with a running total per product."""
    monthly = (
        dated(sales).where(F.col("product_key").isNotNull())
        .groupBy("product_key", C.month_start("order_date").alias("_month"))
        .agg(F.sum("sales_amount").alias("total_sales"),
             F.sum("quantity").cast("bigint").alias("total_quantity"))
    )
    return monthly.select(
        "product_key",
        C.iso_date_label("_month").alias("order_month"),
        "total_sales",
        "total_quantity",
        W.running_sum("total_sales", ["_month"], ["product_key"]).alias("running_sales"),
    )


def top_products_by_year(sales: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling product keys by revenue per year, ties sharing a rank.

    A ``rank() <= k`` filter lets Spark keep only each task's local top rows before the
    exchange on the year (a window group limit), so the shuffle carries at most ``k`` rows
    per task and year plus ties.
    """
    totals = (
        dated(sales).where(F.col("product_key").isNotNull())
        .groupBy(F.year("order_date").alias("order_year"), "product_key")
        .agg(F.sum("sales_amount").alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    rank = F.rank().over(Window.partitionBy("order_year").orderBy(F.desc("total_sales")))
    return (
        totals.withColumn("rank", rank).where(F.col("rank") <= k)
        .select("order_year", F.col("rank").cast("int").alias("rank"), "product_key",
                "total_sales")
    )


def pareto_products(sales: DataFrame, core_share: float = 0.8) -> DataFrame:
    """Products by revenue with their cumulative share; ``in_core`` marks those needed to
    reach ``core_share`` of revenue (the share before the product is still below it)."""
    totals = (
        sales.where(F.col("product_key").isNotNull() & F.col("sales_amount").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("sales_amount").alias("total_sales"))
    )
    ranked = ordered_prefix(totals, [F.desc("total_sales"), F.asc("product_key")],
                            "total_sales", cumulative="cumulative_sales")
    overall = ranked.agg(F.sum("total_sales")).scalar()
    share = F.col("cumulative_sales") / overall
    before = (F.col("cumulative_sales") - F.col("total_sales")) / overall
    return ranked.select(
        "product_key", "total_sales", "position", "cumulative_sales",
        share.alias("cumulative_share"),
        (before < core_share).alias("in_core"),
    )


def product_lifecycle(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per product key sold: catalog start, first and last sale, active months, lifetime
    revenue and days from launch to first sale.

    Sales are aggregated per key before the catalog is consulted, and the catalog is reduced
    to one start date per key first, so a key listed twice does not double its revenue.
    """
    per_key = sales.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.min("order_date").alias("first_sale"),
        F.max("order_date").alias("last_sale"),
        F.count_distinct(C.month_start("order_date")).alias("active_months"),
        F.sum("sales_amount").alias("lifetime_sales"),
    )
    starts = products.groupBy("product_key").agg(F.min("start_date").alias("start_date"))
    j = per_key.join(starts, "product_key", "left")
    return j.select(
        "product_key", "start_date", "first_sale", "last_sale", "active_months",
        "lifetime_sales",
        F.datediff("first_sale", "start_date").alias("days_to_first_sale"),
    )


def category_margin_by_year(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and order year: revenue, cost of the units sold at the product's cost,
    the margin and its exact share of revenue (NULL when revenue is NULL or 0).

    Lines are reduced to one row per (product key, year) before the product join; the cost of
    a product row is its cost times the units sold, and a key listed twice counts twice.
    """
    pre = dated(sales).groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        F.sum("sales_amount").alias("_s"), F.sum("quantity").alias("_q"))
    j = join_products(pre, products, ("category", "cost"))
    g = j.groupBy("category", "order_year").agg(
        F.sum("_s").alias("total_sales"),
        F.sum(F.col("_q").cast("bigint") * F.col("cost")).alias("total_cost"))
    margin = F.col("total_sales") - F.coalesce(F.col("total_cost"), F.lit(0))
    return g.select("category", "order_year", "total_sales", "total_cost",
                    margin.alias("margin"),
                    C.exact_percent_or_null(margin, "total_sales").alias("margin_pct"))


def order_fulfilment_sla(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and order month: orders with a line in the category, how many of them
    shipped every such line on or before its due date, the late remainder and the on-time share.

    Lines lacking an order, shipping or due date are left out. An order counts once per
    category it touches. Lines are first reduced to one row per (category, month, order) --
    a small group, since an order has at most a few lines -- so the only large exchange is
    keyed by order number, which spreads evenly even when one customer places many orders.
    """
    s = sales.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull()
                    & F.col("due_date").isNotNull())
    on_time = F.when(F.col("shipping_date") <= F.col("due_date"), 1).otherwise(0)
    lines = join_products(
        s.select("order_number", "product_key",
                 C.month_start("order_date").alias("_month"), on_time.alias("_ok")),
        products, ("category",))
    orders = lines.groupBy("category", "_month", "order_number").agg(F.min("_ok").alias("_ok"))
    g = orders.groupBy("category", "_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_ok").cast("bigint").alias("on_time_orders"))
    return g.select(
        "category",
        C.iso_date_label("_month").alias("order_month"),
        "orders",
        "on_time_orders",
        (F.col("orders") - F.col("on_time_orders")).alias("late_orders"),
        (F.col("on_time_orders") / F.col("orders")).alias("on_time_share"),
    )


def returns_by_category(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and order year: returned lines (negative amount), the units and revenue
    they gave back, the gross sales of the positive lines and the returned share of them.

    Lines are reduced to one row per (product key, year) before the product join, so the
    join and the final grouping see a table that grows with the catalog, not with the lines.
    """
    amt = F.col("sales_amount")
    ret = amt < 0
    pre = dated(sales).groupBy("product_key", F.year("order_date").alias("order_year")).agg(
        F.count(F.when(ret, 1)).alias("_n"),
        F.sum(F.when(ret, -F.col("quantity").cast("bigint"))).alias("_u"),
        F.sum(F.when(ret, -amt.cast("bigint"))).alias("_r"),
        F.sum(F.when(amt > 0, amt)).alias("_g"))
    g = join_products(pre, products, ("category",)).groupBy("category", "order_year").agg(
        F.sum("_n").alias("return_lines"),
        F.coalesce(F.sum("_u"), F.lit(0)).cast("bigint").alias("returned_units"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("returned_amount"),
        F.coalesce(F.sum("_g"), F.lit(0)).cast("bigint").alias("gross_sales"))
    return g.withColumn("return_rate", F.when(
        F.col("gross_sales") != 0, F.col("returned_amount") / F.col("gross_sales")))


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

# Exact hundredths of a percent, rounded half away from zero, from integer arithmetic.
_HUNDREDTHS_SQL = """CASE WHEN {part} IS NOT NULL AND {whole} <> 0 THEN
    sign({part} * {whole}) * ((abs(CAST({part} AS HUGEINT)) * 20000 + abs({whole}))
                              // (2 * abs(CAST({whole} AS HUGEINT)))) END"""


def _percent_sql(part: str, whole: str) -> str:
    h = _HUNDREDTHS_SQL.format(part=f"({part})", whole=f"({whole})")
    return f"CAST(CAST({h} AS DECIMAL(38, 0)) / 100 AS DECIMAL(38, 2))"


PRODUCT_YEARLY_PERFORMANCE_SQL = """
WITH y AS (
  SELECT strftime(date_trunc('year', f.order_date), '%Y') AS order_year, p.product_name,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
w AS (
  SELECT *, CAST(avg(total_sales) OVER (PARTITION BY product_name) AS DOUBLE) AS avg_sales,
         lag(total_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
  FROM y)
SELECT order_year, product_name, total_sales, avg_sales, total_sales - avg_sales AS diff_avg,
       CASE WHEN total_sales - avg_sales > 0 THEN 'above AVG'
            WHEN total_sales - avg_sales < 0 THEN 'below AVG' ELSE 'AVG' END AS avg_change,
       py_sales, total_sales - py_sales AS diff_py_sales,
       CASE WHEN total_sales - py_sales > 0 THEN 'increase'
            WHEN total_sales - py_sales < 0 THEN 'decrease'
            ELSE 'same as last year' END AS py_change
FROM w ORDER BY product_name NULLS LAST, order_year
"""

CATEGORY_CONTRIBUTION_SQL = f"""
WITH c AS (
  SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1),
t AS (SELECT *, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales FROM c)
SELECT category, total_sales, overall_sales,
       coalesce(CAST({_percent_sql('total_sales', 'overall_sales')} AS VARCHAR), '') || '%'
         AS percentage_of_total
FROM t
"""

PRODUCT_COST_BANDS_SQL = """
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       count(product_key) AS total_products
FROM dim_products GROUP BY 1 ORDER BY 2 DESC
"""

SUBCATEGORY_CONTRIBUTION_SQL = f"""
WITH s AS (
  SELECT p.category, p.subcategory, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(total_sales) OVER (PARTITION BY category) AS BIGINT) AS category_sales
      FROM s)
SELECT category, subcategory, total_sales, category_sales,
       {_percent_sql('total_sales', 'category_sales')} AS share_of_category
FROM t
"""

PRODUCT_LINE_CONTRIBUTION_SQL = f"""
WITH s AS (
  SELECT p.product_line, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1),
t AS (SELECT *, CAST(sum(total_sales) OVER () AS BIGINT) AS overall_sales FROM s)
SELECT product_line, total_sales, overall_sales,
       {_percent_sql('total_sales', 'overall_sales')} AS share_pct
FROM t
"""

COST_BAND_REVENUE_SQL = """
SELECT CASE WHEN p.product_key IS NULL THEN NULL
            WHEN p.cost < 100 THEN 'Below 100' WHEN p.cost BETWEEN 100 AND 500 THEN '100-500'
            WHEN p.cost BETWEEN 500 AND 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.product_key) AS products_sold
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1
"""

CATEGORY_SUBCATEGORY_ROLLUP_SQL = """
SELECT CASE grouping(p.category, p.subcategory) WHEN 0 THEN 'subcategory'
            WHEN 1 THEN 'category' ELSE 'all' END AS level,
       p.category, p.subcategory,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(*) AS line_count
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY ROLLUP (p.category, p.subcategory)
"""

CATEGORY_MONTHLY_TREND_SQL = """
WITH m AS (
  SELECT p.category, date_trunc('month', f.order_date) AS m,
         sum(f.sales_amount) AS t, sum(f.quantity) AS q
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT category, strftime(m, '%Y-%m-%d') AS order_month, CAST(t AS BIGINT) AS total_sales,
       CAST(q AS BIGINT) AS total_quantity,
       CAST(sum(t) OVER (PARTITION BY category ORDER BY m) AS BIGINT) AS running_sales
FROM m
"""

CATEGORY_YOY_GROWTH_SQL = f"""
WITH y AS (
  SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
j AS (
  SELECT a.*, b.total_sales AS prev_year_sales
  FROM y a LEFT JOIN y b
    ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1)
SELECT category, order_year, total_sales, prev_year_sales,
       {_percent_sql('total_sales - prev_year_sales', 'prev_year_sales')} AS growth_pct
FROM j
"""

PRODUCT_MONTHLY_RUNNING_SALES_SQL = """
WITH m AS (
  SELECT product_key, date_trunc('month', order_date) AS m, sum(sales_amount) AS t,
         sum(quantity) AS q
  FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2)
SELECT product_key, strftime(m, '%Y-%m-%d') AS order_month, CAST(t AS BIGINT) AS total_sales,
       CAST(q AS BIGINT) AS total_quantity,
       CAST(sum(t) OVER (PARTITION BY product_key ORDER BY m) AS BIGINT) AS running_sales
FROM m
"""

TOP_PRODUCTS_BY_YEAR_SQL = """
WITH t AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, product_key,
         CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY 1, 2
  HAVING sum(sales_amount) IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY order_year ORDER BY total_sales DESC)
                     AS INTEGER) AS rank FROM t)
SELECT order_year, rank, product_key, total_sales FROM r WHERE rank <= 10
"""

PARETO_PRODUCTS_SQL = """
WITH t AS (
  SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales
  FROM fact_sales WHERE product_key IS NOT NULL AND sales_amount IS NOT NULL GROUP BY 1),
r AS (
  SELECT *, row_number() OVER (ORDER BY total_sales DESC, product_key) AS position,
         CAST(sum(total_sales) OVER (ORDER BY total_sales DESC, product_key
              ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_sales,
         sum(total_sales) OVER () AS overall
  FROM t)
SELECT product_key, total_sales, position, cumulative_sales,
       cumulative_sales / overall AS cumulative_share,
       (cumulative_sales - total_sales) / overall < 0.8 AS in_core
FROM r
"""

PRODUCT_LIFECYCLE_SQL = """
WITH s AS (
  SELECT product_key, min(order_date) AS first_sale, max(order_date) AS last_sale,
         count(DISTINCT date_trunc('month', order_date)) AS active_months,
         CAST(sum(sales_amount) AS BIGINT) AS lifetime_sales
  FROM fact_sales WHERE product_key IS NOT NULL GROUP BY 1),
p AS (SELECT product_key, min(start_date) AS start_date FROM dim_products GROUP BY 1)
SELECT s.product_key, p.start_date, first_sale, last_sale, active_months, lifetime_sales,
       CAST(first_sale - p.start_date AS INTEGER) AS days_to_first_sale
FROM s LEFT JOIN p ON s.product_key = p.product_key
"""

CATEGORY_MARGIN_BY_YEAR_SQL = f"""
WITH g AS (
  SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
         CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
         CAST(sum(CAST(f.quantity AS BIGINT) * p.cost) AS BIGINT) AS total_cost
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT category, order_year, total_sales, total_cost,
       total_sales - coalesce(total_cost, 0) AS margin,
       {_percent_sql('total_sales - coalesce(total_cost, 0)', 'total_sales')} AS margin_pct
FROM g
"""

ORDER_FULFILMENT_SLA_SQL = """
WITH l AS (
  SELECT p.category, date_trunc('month', f.order_date) AS m, f.order_number,
         CASE WHEN f.shipping_date <= f.due_date THEN 1 ELSE 0 END AS ok
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL AND f.shipping_date IS NOT NULL AND f.due_date IS NOT NULL),
o AS (SELECT category, m, order_number, min(ok) AS ok FROM l GROUP BY 1, 2, 3)
SELECT category, strftime(m, '%Y-%m-%d') AS order_month, count(*) AS orders,
       CAST(sum(ok) AS BIGINT) AS on_time_orders, count(*) - CAST(sum(ok) AS BIGINT) AS late_orders,
       sum(ok) / count(*) AS on_time_share
FROM o GROUP BY category, m
"""

RETURNS_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS order_year,
         count(*) FILTER (WHERE f.sales_amount < 0) AS return_lines,
         CAST(coalesce(-sum(f.quantity) FILTER (WHERE f.sales_amount < 0), 0) AS BIGINT)
           AS returned_units,
         CAST(coalesce(-sum(f.sales_amount) FILTER (WHERE f.sales_amount < 0), 0) AS BIGINT)
           AS returned_amount,
         CAST(coalesce(sum(f.sales_amount) FILTER (WHERE f.sales_amount > 0), 0) AS BIGINT)
           AS gross_sales
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN gross_sales <> 0 THEN returned_amount / gross_sales END AS return_rate
FROM g
"""
