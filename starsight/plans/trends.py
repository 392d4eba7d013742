"""Sales over time: period summaries, running totals, rollups and daily series.

Every report here aggregates sale lines first (partial aggregation on the map side, then one
hash exchange on the period key) and only then applies windows, which therefore run over one
row per period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsight.functions import columns as C
from starsight.operators import windows as W


def dated(sales: DataFrame) -> DataFrame:
    """Sales with an order date; undated sales are left out of every time series."""
    return sales.where(F.col("order_date").isNotNull())


def _measures() -> list[Column]:
    return [
        F.sum("sales_amount").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    ]


def sales_by_year(sales: DataFrame) -> DataFrame:
    """Revenue, distinct buyers and units per calendar year of the order date."""
    return (
        dated(sales)
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(*_measures())
        .orderBy("order_year")
    )


def sales_by_year_month(sales: DataFrame) -> DataFrame:
    """As :func:`sales_by_year` per year and month number; buyers are distinct per month."""
    return (
        dated(sales)
        .groupBy(F.year("order_date").alias("order_year"),
                 F.month("order_date").alias("order_month"))
        .agg(*_measures())
        .orderBy("order_year", "order_month")
    )


def _by_month(sales: DataFrame) -> DataFrame:
    return dated(sales).groupBy(C.month_start("order_date").alias("_month")).agg(*_measures())


def sales_by_month_start(sales: DataFrame) -> DataFrame:
    """Monthly measures labelled by the month's first day (``2020-03-01``)."""
    return (
        _by_month(sales)
        .orderBy("_month")
        .select(C.iso_date_label("_month").alias("order_month"),
                "total_sales", "total_customers", "total_quantity")
    )


def sales_by_month_name(sales: DataFrame) -> DataFrame:
    """Monthly measures labelled ``2020-Mar``, in calendar order rather than label order."""
    return (
        _by_month(sales)
        .orderBy("_month")
        .select(C.month_name_label("_month").alias("order_month"),
                "total_sales", "total_customers", "total_quantity")
    )


def monthly_running_sales(sales: DataFrame) -> DataFrame:
    """Monthly revenue and its running total from the first month, never reset at a year."""
    monthly = (
        dated(sales)
        .groupBy(C.month_start("order_date").alias("_month"))
        .agg(F.sum("sales_amount").alias("total_sales"))
    )
    return monthly.select(
        C.iso_date_label("_month").alias("order_month"),
        "total_sales",
        W.running_sum("total_sales", ["_month"]).alias("running_total_sales"),
    )


def _yearly(sales: DataFrame) -> DataFrame:
    return (
        dated(sales)
        .groupBy(C.year_start("order_date").alias("_year"))
        .agg(
            F.sum("sales_amount").alias("total_sales"),
            C.fine_quotient(F.sum("price"), F.count("price")).alias("_mean_price"),
        )
    )


def yearly_running_sales(sales: DataFrame) -> DataFrame:
    """Yearly revenue (labelled ``2020-01-01``) and its running total across years."""
    yearly = (
        dated(sales)
        .groupBy(C.year_start("order_date").alias("_year"))
        .agg(F.sum("sales_amount").alias("total_sales"))
    )
    return yearly.select(
        C.iso_date_label("_year").alias("order_date"),
        "total_sales",
        W.running_sum("total_sales", ["_year"]).alias("running_total"),
    )


def yearly_running_sales_and_price(sales: DataFrame) -> DataFrame:
    """Yearly revenue, its running total, and the running mean of the yearly mean price.

    ``avg_running_total`` is the unweighted mean of the exact yearly mean prices of this and
    all earlier years, rounded once at the end to 2 places with halves away from zero: a quiet
    year weighs as much as a busy one.
    """
    priced = F.when(F.col("_mean_price").isNotNull(), 1).otherwise(0)
    running = _yearly(sales).select(
        "_year", "total_sales",
        W.running_sum("total_sales", ["_year"]).alias("running_total"),
        W.running_sum("_mean_price", ["_year"]).alias("_means"),
        W.running_sum(priced, ["_year"]).alias("_years"),
    )
    years = F.col("_years").cast("decimal(6,0)") * F.lit(C.FINE).cast("decimal(19,0)")
    return running.select(
        C.iso_date_label("_year").alias("order_date"), "total_sales", "running_total",
        F.when(F.col("_years") > 0, C.exact_quotient("_means", years)).alias("avg_running_total"),
    )


# -- rollups and calendar series ------------------------------------------------------------

def monthly_sales_rollup(sales: DataFrame) -> DataFrame:
    """Measures per month, per year and overall in one result, with the level marked.

    Lines are reduced to one row per month and buyer first. Each of these rows tells whether it is the
    buyer's first of the year, or of all, so that a single ``rollup`` counts the distinct buyers of
    every level by plain sums; the grouping id tells the levels apart.
    """
    monthly = (
        dated(sales)
        .groupBy(F.year("order_date").alias("order_year"),
                 F.month("order_date").alias("order_month"), "customer_key")
        .agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
    )
    before = F.lag("order_year").over(
        Window.partitionBy("customer_key").orderBy("order_year", "order_month"))
    known = F.col("customer_key").isNotNull()
    g = (
        monthly.withColumn("_before", before)
        .select("order_year", "order_month", "sales_amount", "quantity", known.alias("_month"),
                (known & ~F.col("_before").eqNullSafe(F.col("order_year"))).alias("_year"),
                (known & F.col("_before").isNull()).alias("_all"))
        .rollup("order_year", "order_month")
        .agg(F.sum("sales_amount").alias("total_sales"),
             F.sum("quantity").cast("bigint").alias("total_quantity"),
             *[F.count_if(c).alias(c) for c in ("_month", "_year", "_all")],
             F.grouping_id().alias("_gid"))
    )

    def of_level(month, year, everything):
        return F.when(F.col("_gid") == 0, month).when(F.col("_gid") == 1, year).otherwise(everything)

    return g.select(of_level("month", "year", "all").alias("level"), "order_year", "order_month",
                    "total_sales", of_level(*map(F.col, ("_month", "_year", "_all")))
                    .alias("total_customers"), "total_quantity")


def _fill_gaps(totals: DataFrame, period: str, step: str) -> DataFrame:
    """Totals on a full calendar from the first to the last period, gaps as 0.

    Each period row is spread over itself and the empty periods up to the next row (found
    with ``lead`` over the few rows of one per period), so the totals are read once.
    """
    w = Window.orderBy(period)
    one = F.expr(f"interval 1 {step}")
    nxt = F.lead(period).over(w)
    spread = totals.select(
        period, "_total",
        F.sequence(F.col(period), F.coalesce(nxt - one, F.col(period)), one).alias("_span"))
    full = spread.select(F.explode("_span").alias("_p"), period, "_total")
    value = F.when(F.col("_p") == F.col(period), F.col("_total")).otherwise(F.lit(0))
    return full.select(F.col("_p").alias(period),
                       F.coalesce(value, F.lit(0)).cast("bigint").alias("total_sales"))


def moving_average_sales_3m(sales: DataFrame) -> DataFrame:
    """Monthly revenue over every calendar month in range, gaps as 0, with a 3-month mean.

    The monthly totals are spread over the calendar months up to the next month with sales,
    so months without sales count as 0.
    The first month averages one value and the second two.
    """
    monthly = (
        dated(sales)
        .groupBy(C.month_start("order_date").alias("_month"))
        .agg(F.sum("sales_amount").alias("_total"))
    )
    full = _fill_gaps(monthly, "_month", "month")
    w = Window.orderBy("_month").rowsBetween(-2, Window.currentRow)
    return full.select(
        C.iso_date_label("_month").alias("order_month"),
        "total_sales",
        F.avg("total_sales").over(w).alias("moving_avg_3m"),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """Revenue, orders, buyers, lines and units per order day.

    Lines are reduced to one row per order first, so the distinct counts run over orders.
    """
    orders = dated(sales).groupBy("order_date", "order_number", "customer_key").agg(
        F.sum("sales_amount").alias("_sales"),
        F.count(F.lit(1)).alias("_lines"),
        F.sum("quantity").alias("_quantity"),
    )
    return orders.groupBy("order_date").agg(
        F.sum("_sales").alias("total_sales"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("customer_key").alias("customers"),
        F.sum("_lines").alias("lines"),
        F.sum("_quantity").cast("bigint").alias("total_quantity"),
    )


def sales_anomaly_days(sales: DataFrame, days: int = 28, threshold: float = 3.0) -> DataFrame:
    """Days whose revenue departs from the trailing ``days`` days by more than ``threshold``
    population standard deviations.

    Daily revenue is computed first, then laid on a full calendar (days without sales are 0),
    so the trailing window is a fixed number of rows over one row per day.
    """
    daily = dated(sales).groupBy("order_date").agg(F.sum("sales_amount").alias("_total"))
    full = _fill_gaps(daily, "order_date", "day")
    w = Window.orderBy("order_date").rowsBetween(-days, -1)
    scored = full.select(
        "order_date",
        "total_sales",
        F.count("total_sales").over(w).alias("_n"),
        F.avg("total_sales").over(w).alias("baseline_mean"),
        F.stddev_pop("total_sales").over(w).alias("baseline_std"),
    ).where(F.col("_n") == days)
    z = (F.col("total_sales") - F.col("baseline_mean")) / F.col("baseline_std")
    return (
        scored.where(F.col("baseline_std") > 0)
        .withColumn("z_score", z)
        .where(F.abs("z_score") > threshold)
        .select("order_date", "total_sales", "baseline_mean", "baseline_std", "z_score")
    )


def returns_by_month(sales: DataFrame) -> DataFrame:
    """Returned lines, refunded revenue and gross sales per month with dated sales."""
    amt = F.col("sales_amount")
    g = dated(sales).groupBy(C.month_start("order_date").alias("_month")).agg(
        F.count(F.when(amt < 0, 1)).alias("return_lines"),
        F.coalesce(F.sum(F.when(amt < 0, -amt.cast("bigint"))), F.lit(0)).alias(
            "returned_amount"),
        F.coalesce(F.sum(F.when(amt > 0, amt)), F.lit(0)).cast("bigint").alias("gross_sales"),
    )
    return g.select(
        C.iso_date_label("_month").alias("order_month"),
        "return_lines",
        "returned_amount",
        "gross_sales",
        F.when(F.col("gross_sales") != 0,
               F.col("returned_amount") / F.col("gross_sales")).alias("return_rate"),
    )


def shipping_performance(sales: DataFrame) -> DataFrame:
    """Per order year: lines shipped, mean and maximum days to ship, lines shipped late."""
    s = sales.where(F.col("order_date").isNotNull() & F.col("shipping_date").isNotNull())
    days = F.datediff("shipping_date", "order_date")
    late = F.col("due_date").isNotNull() & (F.col("shipping_date") > F.col("due_date"))
    g = s.groupBy(F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("shipped_lines"),
        F.avg(days).alias("avg_days_to_ship"),
        F.max(days).alias("max_days_to_ship"),
        F.count(F.when(late, 1)).alias("late_lines"),
    )
    return g.withColumn("late_share", F.col("late_lines") / F.col("shipped_lines"))


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

_PERIOD_MEASURES_SQL = """
    CAST(sum(sales_amount) AS BIGINT) AS total_sales,
    CAST(count(DISTINCT customer_key) AS BIGINT) AS total_customers,
    CAST(sum(quantity) AS BIGINT) AS total_quantity"""

SALES_BY_YEAR_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year, {_PERIOD_MEASURES_SQL}
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

SALES_BY_YEAR_MONTH_SQL = f"""
SELECT CAST(year(order_date) AS INTEGER) AS order_year,
       CAST(month(order_date) AS INTEGER) AS order_month, {_PERIOD_MEASURES_SQL}
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

SALES_BY_MONTH_START_SQL = f"""
SELECT strftime(date_trunc('month', order_date), '%Y-%m-%d') AS order_month,
       {_PERIOD_MEASURES_SQL}
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY date_trunc('month', order_date) ORDER BY date_trunc('month', order_date)
"""

SALES_BY_MONTH_NAME_SQL = f"""
SELECT strftime(date_trunc('month', order_date), '%Y-%b') AS order_month,
       {_PERIOD_MEASURES_SQL}
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY date_trunc('month', order_date) ORDER BY date_trunc('month', order_date)
"""

MONTHLY_RUNNING_SALES_SQL = """
WITH m AS (
  SELECT date_trunc('month', order_date) AS m, sum(sales_amount) AS t
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT strftime(m, '%Y-%m-%d') AS order_month, CAST(t AS BIGINT) AS total_sales,
       CAST(sum(t) OVER (ORDER BY m) AS BIGINT) AS running_total_sales
FROM m
"""

YEARLY_RUNNING_SALES_SQL = """
WITH y AS (
  SELECT date_trunc('year', order_date) AS y, sum(sales_amount) AS t
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT strftime(y, '%Y-%m-%d') AS order_date, CAST(t AS BIGINT) AS total_sales,
       CAST(sum(t) OVER (ORDER BY y) AS BIGINT) AS running_total
FROM y
"""

YEARLY_RUNNING_SALES_AND_PRICE_SQL = """
WITH y AS (
  SELECT date_trunc('year', order_date) AS y, sum(sales_amount) AS t,
         CAST(sum(price) AS DOUBLE) / count(price) AS p
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
SELECT strftime(y, '%Y-%m-%d') AS order_date, CAST(t AS BIGINT) AS total_sales,
       CAST(sum(t) OVER (ORDER BY y) AS BIGINT) AS running_total,
       CAST(round(avg(p) OVER (ORDER BY y), 2) AS DECIMAL(38, 2)) AS avg_running_total
FROM y
"""

MONTHLY_SALES_ROLLUP_SQL = f"""
SELECT CASE grouping(order_year, order_month) WHEN 0 THEN 'month' WHEN 1 THEN 'year'
            ELSE 'all' END AS level,
       order_year, order_month, {_PERIOD_MEASURES_SQL}
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS order_year,
             CAST(month(order_date) AS INTEGER) AS order_month
      FROM fact_sales WHERE order_date IS NOT NULL)
GROUP BY ROLLUP (order_year, order_month)
"""

MOVING_AVERAGE_SALES_3M_SQL = """
WITH m AS (
  SELECT date_trunc('month', order_date)::DATE AS m, sum(sales_amount) AS t
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (
  SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM m),
full_ AS (SELECT cal.m, CAST(coalesce(t, 0) AS BIGINT) AS t FROM cal LEFT JOIN m USING (m))
SELECT strftime(m, '%Y-%m-%d') AS order_month, t AS total_sales,
       avg(t) OVER (ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3m
FROM full_
"""

DAILY_SALES_SQL = """
SELECT order_date, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

SALES_ANOMALY_DAYS_SQL = """
WITH d AS (
  SELECT order_date AS d, sum(sales_amount) AS t
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM d),
full_ AS (SELECT cal.d, CAST(coalesce(t, 0) AS BIGINT) AS t FROM cal LEFT JOIN d USING (d)),
s AS (
  SELECT d, t,
         count(t) OVER w AS n, avg(t) OVER w AS mu, stddev_pop(t) OVER w AS sd
  FROM full_ WINDOW w AS (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT d AS order_date, t AS total_sales, mu AS baseline_mean, sd AS baseline_std,
       (t - mu) / sd AS z_score
FROM s WHERE n = 28 AND sd > 0 AND abs((t - mu) / sd) > 3
"""

RETURNS_BY_MONTH_SQL = """
SELECT strftime(date_trunc('month', order_date), '%Y-%m-%d') AS order_month,
       count(*) FILTER (WHERE sales_amount < 0) AS return_lines,
       CAST(coalesce(-sum(sales_amount) FILTER (WHERE sales_amount < 0), 0) AS BIGINT)
         AS returned_amount,
       CAST(coalesce(sum(sales_amount) FILTER (WHERE sales_amount > 0), 0) AS BIGINT)
         AS gross_sales,
       CASE WHEN coalesce(sum(sales_amount) FILTER (WHERE sales_amount > 0), 0) <> 0
            THEN CAST(coalesce(-sum(sales_amount) FILTER (WHERE sales_amount < 0), 0) AS DOUBLE)
                 / sum(sales_amount) FILTER (WHERE sales_amount > 0) END AS return_rate
FROM fact_sales WHERE order_date IS NOT NULL
GROUP BY date_trunc('month', order_date)
"""

SHIPPING_PERFORMANCE_SQL = """
SELECT CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS shipped_lines,
       avg(shipping_date - order_date) AS avg_days_to_ship,
       CAST(max(shipping_date - order_date) AS INTEGER) AS max_days_to_ship,
       count(*) FILTER (WHERE due_date IS NOT NULL AND shipping_date > due_date) AS late_lines,
       count(*) FILTER (WHERE due_date IS NOT NULL AND shipping_date > due_date)
         / count(*) AS late_share
FROM fact_sales WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL GROUP BY 1
"""
