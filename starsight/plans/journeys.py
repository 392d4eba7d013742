"""What happens to customers over time: late deliveries, follow-up purchases, and who they were when
they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.operators.joins import join_products
from starsight.plans.trends import dated
from starsight.sources import changes as ch


def late_shipment_customers(sales: DataFrame) -> DataFrame:
    """Per year, the customers with late orders, ranked by their number; an order is late if one of
    its lines shipped after its due date.

    Lines are reduced to orders first. Ranks come from the number of customers per count of late
    orders, a small table, so no task sorts all customers of a year.
    """
    shipped = sales.where("customer_key IS NOT NULL AND order_date IS NOT NULL "
                          "AND shipping_date IS NOT NULL AND due_date IS NOT NULL")
    orders = shipped.groupBy(F.year("order_date").alias("order_year"), "customer_key",
                             "order_number").agg(
        F.max((F.col("shipping_date") > F.col("due_date")).cast("int")).alias("late"))
    customers = orders.groupBy("order_year", "customer_key").agg(
        F.count("order_number").alias("shipped_orders"),
        F.sum("late").alias("late_orders")).where("late_orders > 0")
    more = Window.partitionBy("_y").orderBy(F.desc("_late")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = customers.groupBy(F.col("order_year").alias("_y"),
                              F.col("late_orders").alias("_late")).count().select(
        "_y", "_late", (F.coalesce(F.sum("count").over(more), F.lit(0)) + 1).cast("int")
        .alias("rank"))
    return customers.join(ranks, (F.col("order_year") == F.col("_y"))
                          & (F.col("late_orders") == F.col("_late"))).select(
        "order_year", "rank", "customer_key", "shipped_orders", "late_orders",
        (F.col("late_orders") / F.col("shipped_orders")).alias("late_share"))


def follow_up_purchases(sales: DataFrame, products: DataFrame) -> DataFrame:
    """For each pair of subcategories: how many buyers of the first bought the second on a later
    day, and how many days after their first purchase on average.

    A customer's purchases are reduced to the days per subcategory, which the calendar and the
    catalog bound, so even a wholesale account fits into one row.
    """
    bought = dated(sales).where(F.col("customer_key").isNotNull()).select(
        "customer_key", "product_key", "order_date").distinct()
    known = products.where(F.col("subcategory").isNotNull()).select(
        "product_key", "subcategory").distinct()
    days = join_products(bought, known, ("subcategory",)).where(
        F.col("subcategory").isNotNull()).groupBy("customer_key", "subcategory").agg(
        F.collect_set("order_date").alias("days"))
    journeys = days.groupBy("customer_key").agg(
        F.collect_list(F.struct("subcategory", "days")).alias("all"))
    starts = journeys.select("all", F.explode("all").alias("first")).select(
        "all", F.col("first.subcategory").alias("first_subcategory"),
        F.array_min("first.days").alias("start"))
    pairs = starts.select("first_subcategory", "start", F.explode("all").alias("next")).select(
        "first_subcategory", F.col("next.subcategory").alias("next_subcategory"), "start",
        F.array_min(F.filter("next.days", lambda d: d > F.col("start"))).alias("again"))
    followed = pairs.where(F.col("again").isNotNull()).groupBy(
        "first_subcategory", "next_subcategory").agg(
        F.count(F.lit(1)).alias("follow_up_buyers"),
        F.avg(F.datediff("again", "start")).alias("mean_days"))
    buyers = days.groupBy(F.col("subcategory").alias("first_subcategory")).agg(
        F.count(F.lit(1)).alias("first_buyers"))
    return followed.join(buyers, "first_subcategory").select(
        "first_subcategory", "next_subcategory", "first_buyers", "follow_up_buyers",
        (F.col("follow_up_buyers") / F.col("first_buyers")).alias("follow_up_share"), "mean_days")


def customer_states(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """The attributes of each customer with the days from which (``_from``, NULL: always) and
    before which (``_until``, NULL: still) they hold.

    A customer's table rows hold until the first change; a change holds until the next day that has
    one. A deleted customer has no attributes.
    """
    attributes = ("country", "marital_status", "gender")
    daily = ch.distinct_changes(changes).groupBy(
        "customer_key", F.to_date("changed_at").alias("_from")).agg(F.max_by(
            F.struct("change_id", "op", *attributes), F.struct("changed_at", "change_id"))
        .alias("c"))
    next_day = F.lead("_from").over(Window.partitionBy("customer_key").orderBy("_from"))
    changed = daily.select(
        "customer_key", "_from", next_day.alias("_until"), "c.change_id",
        *[F.when(F.col("c.op") != "D", F.col(f"c.{a}")).alias(a) for a in attributes])
    first = daily.groupBy("customer_key").agg(F.min("_from").alias("_until"))
    original = customers.join(first, "customer_key", "left").select(
        "customer_key", F.lit(None).cast("date").alias("_from"), "_until",
        F.lit(None).cast("bigint").alias("change_id"), *attributes)
    return original.unionByName(changed)


def sales_with_customer_history(sales: DataFrame, customers: DataFrame,
                                changes: DataFrame) -> DataFrame:
    """Every sale line with its customer's attributes as they stood on the order date."""
    states = customer_states(customers, changes).withColumnRenamed("customer_key", "_c_key")
    on_day = ((F.col("customer_key") == F.col("_c_key")) & F.col("order_date").isNotNull()
              & (F.col("_from").isNull() | (F.col("_from") <= F.col("order_date")))
              & (F.col("_until").isNull() | (F.col("_until") > F.col("order_date"))))
    return sales.join(states, on_day, "left").select(
        "order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity",
        "change_id", "country", "marital_status", "gender")


def next_purchase_survival(sales: DataFrame) -> DataFrame:
    """The chance that a customer has not bought again ``days`` after the first purchase.

    This is the Kaplan-Meier estimate: customers who have not returned yet count as long as they
    could be observed, up to the latest sale. A customer has at most one date per calendar day, and
    the windows run over one row per number of days.
    """
    end = dated(sales).agg(F.max("order_date")).scalar()
    dates = dated(sales).where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.array_sort(F.collect_set("order_date")).alias("d"))
    again = F.get("d", F.lit(1))
    waits = dates.select(F.datediff(F.coalesce(again, end), F.get("d", F.lit(0))).alias("days"),
                         again.isNotNull().cast("int").alias("back"))
    counts = waits.groupBy("days").agg(F.count("*").alias("gone"), F.sum("back").alias("returned"))
    risk = counts.withColumn("at_risk", F.sum("gone").over(Window.orderBy(F.desc("days")))).where(
        "returned > 0")
    return risk.select("days", "at_risk", "returned", F.product(
        1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days")).alias("survival"))


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

LATE_SHIPMENT_CUSTOMERS_SQL = """
WITH c AS (
  SELECT CAST(year(order_date) AS INTEGER) AS order_year, customer_key,
         count(DISTINCT order_number) AS shipped_orders,
         count(DISTINCT order_number) FILTER (WHERE shipping_date > due_date) AS late_orders
  FROM fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND shipping_date IS NOT NULL
    AND due_date IS NOT NULL
  GROUP BY ALL)
SELECT order_year, CAST(rank() OVER (PARTITION BY order_year ORDER BY late_orders DESC) AS INTEGER)
         AS rank, customer_key, shipped_orders, late_orders,
       late_orders / shipped_orders AS late_share
FROM c WHERE late_orders > 0
"""

FOLLOW_UP_PURCHASES_SQL = """
WITH b AS (
  SELECT DISTINCT customer_key, subcategory, order_date
  FROM fact_sales JOIN dim_products USING (product_key)
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND subcategory IS NOT NULL),
s AS (SELECT customer_key, subcategory, min(order_date) AS start FROM b GROUP BY ALL),
f AS (
  SELECT s.customer_key, s.subcategory AS first_subcategory, b.subcategory AS next_subcategory,
         min(b.order_date) - s.start AS days
  FROM s JOIN b ON b.customer_key = s.customer_key AND b.order_date > s.start
  GROUP BY s.customer_key, s.subcategory, b.subcategory, s.start),
n AS (SELECT subcategory, count(*) AS first_buyers FROM s GROUP BY ALL)
SELECT first_subcategory, next_subcategory, first_buyers, count(*) AS follow_up_buyers,
       count(*) / first_buyers AS follow_up_share, avg(days) AS mean_days
FROM f JOIN n ON n.subcategory = first_subcategory GROUP BY 1, 2, 3
"""

SALES_WITH_CUSTOMER_HISTORY_SQL = """
WITH u AS (
  SELECT * REPLACE (upper(op) AS op) FROM customer_updates
  QUALIFY row_number() OVER (PARTITION BY change_id) = 1),
f AS (SELECT *, row_number() OVER () AS line FROM fact_sales),
last AS (
  SELECT f.line, u.* FROM f JOIN u ON u.customer_key = f.customer_key
                                  AND CAST(u.changed_at AS DATE) <= f.order_date
  QUALIFY row_number() OVER (PARTITION BY f.line ORDER BY changed_at DESC, change_id DESC) = 1)
SELECT f.order_number, f.product_key, f.customer_key, f.order_date, f.sales_amount, f.quantity,
       l.change_id,
       CASE WHEN l.line IS NULL THEN d.country WHEN l.op <> 'D' THEN l.country END AS country,
       CASE WHEN l.line IS NULL THEN d.marital_status WHEN l.op <> 'D' THEN l.marital_status END
         AS marital_status,
       CASE WHEN l.line IS NULL THEN d.gender WHEN l.op <> 'D' THEN l.gender END AS gender
FROM f LEFT JOIN last l ON l.line = f.line
       LEFT JOIN dim_customers d ON d.customer_key = f.customer_key AND l.line IS NULL
                                AND f.order_date IS NOT NULL
"""

NEXT_PURCHASE_SURVIVAL_SQL = """
WITH d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales
           WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
w AS (SELECT customer_key, min(order_date) AS a, list_sort(list(order_date))[2] AS b
      FROM d GROUP BY 1),
t AS (SELECT coalesce(b, (SELECT max(order_date) FROM fact_sales)) - a AS days, b FROM w),
c AS (SELECT days, count(*) AS gone, count(b) AS returned FROM t GROUP BY 1),
r AS (SELECT days, returned, CAST(sum(gone) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk FROM c)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS survival
FROM r WHERE returned > 0
"""
