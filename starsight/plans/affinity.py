"""What customers buy together: product bundles, product families, the order in which they discover
the range, and how many buyers categories share.

All of it starts from sets, so repeated lines and products listed twice have no effect.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.functions import columns as C
from starsight.operators.graph import connected_components
from starsight.operators.ordering import materialize
from starsight.plans.orders import baskets, counted_pairs
from starsight.plans.trends import dated

#: Entries of a stored sketch, as a power of two: a standard error below one percent.
SKETCH_BITS = 14


def frequent_product_sets(sales: DataFrame, min_together: int = 3) -> DataFrame:
    """Sets of three or four products that at least ``min_together`` baskets hold, with support and
    lift: how much more often the set occurs than if its products were bought independently.

    Sets grow by one product at a time. Two frequent sets of a basket that differ in their last
    product only make a longer one, as every part of a frequent set is frequent too. All steps are
    joins and counts spread over the baskets and sets, so no task holds more than its share.
    """
    items = materialize(baskets(sales))
    n = items.select("order_number").distinct().count()
    counts = materialize(items.groupBy("product_key").agg(F.count("*").alias("n")))
    names = [f"product_{c}" for c in "abcd"]
    held = items.join(counts.where(F.col("n") >= min_together), "product_key").select(
        "order_number", F.col("product_key").alias("product_a"))
    found = []
    for size in (2, 3, 4):
        same, last, new = names[:size - 2], names[size - 2], names[size - 1]
        longer = materialize(held.join(held.withColumnRenamed(last, new).hint("merge"), [
            "order_number", *same]).where(F.col(last) < F.col(new)))
        frequent = longer.groupBy(*names[:size]).agg(F.count("*").alias("together")).where(
            F.col("together") >= min_together)
        if size > 2:
            frequent = materialize(frequent)
            found.append(frequent)
        if size < 4:
            held = materialize(longer.join(frequent.drop("together"), names[:size], "left_semi"))
    sets = found[0].unionByName(found[1], allowMissingColumns=True)
    lift = F.col("together") / F.lit(float(max(n, 1)))
    for name in names:
        single = counts.select(F.col("product_key").alias(name), (F.col("n") / n).alias(f"share_{name}"))
        sets = sets.join(single, name, "left")
        lift = lift / F.coalesce(f"share_{name}", F.lit(1.0))
    return sets.select(*names, "together", (F.col("together") / n).alias("support"), lift.alias("lift"))


def product_communities(sales: DataFrame) -> DataFrame:
    """Products linked to their closest partner, the one with which they share the greatest part of
    their baskets, and the communities that these links form."""
    pairs = counted_pairs(sales, 3).select("product_a", "product_b", (F.col("together") / (
        F.col("count_a") + F.col("count_b") - F.col("together"))).alias("closeness"))
    both = pairs.union(pairs.select("product_b", "product_a", "closeness")).toDF(
        "product_key", "partner_key", "closeness")
    closest = materialize(both.groupBy("product_key").agg(F.min(F.struct(
        (-F.col("closeness")).alias("apart"), "partner_key")).alias("best")).select(
        "product_key", "best.partner_key", (-F.col("best.apart")).alias("closeness")))
    members = materialize(connected_components(closest.select(
        F.col("product_key").alias("a"), F.col("partner_key").alias("b"))))
    sizes = members.groupBy("root").agg(F.count("*").alias("community_size"))
    return closest.join(members.join(sizes, "root"), F.col("product_key") == F.col("node")).select(
        "product_key", "partner_key", "closeness", F.col("root").alias("community"),
        "community_size")


def _bought(sales: DataFrame, products: DataFrame, attribute: str) -> DataFrame:
    """Distinct ``customer_key``, ``order_date`` and ``attribute`` of dated sales by customers."""
    known = products.where(F.col(attribute).isNotNull()).select("product_key", attribute).distinct()
    lines = dated(sales).where(F.col("customer_key").isNotNull()).select(
        "customer_key", "product_key", "order_date").distinct()
    return lines.join(known, "product_key").select("customer_key", "order_date", attribute)


def purchase_sequences(sales: DataFrame, products: DataFrame, min_share: float = 0.15) -> DataFrame:
    """Orders of two or more subcategories in which at least ``min_share`` of the customers
    discovered them, each on a later date than the one before."""
    first = _bought(sales, products, "subcategory").groupBy("customer_key", "subcategory").agg(
        F.min("order_date").alias("day"))
    days = first.groupBy("customer_key", "day").agg(F.collect_list("subcategory").alias("found"))
    paths = materialize(days.groupBy("customer_key").agg(
        F.array_sort(F.collect_list(F.struct("day", "found"))).alias("days")).select(
        F.col("days.found").alias("sequence")))
    n = paths.count()
    if not n:
        return paths.select(F.flatten("sequence").alias("path"), F.lit(0).cast("bigint").alias(
            "customers"), F.lit(0.0).alias("share"))
    longest = paths.agg(F.max(F.size("sequence"))).first()[0]
    found = PrefixSpan(minSupport=min_share * (1 - 1e-9), maxPatternLength=longest
                       ).findFrequentSequentialPatterns(paths)
    one_by_one = F.forall("sequence", lambda together: F.size(together) == 1)
    return found.where((F.size("sequence") > 1) & one_by_one).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("customers"),
        (F.col("freq") / n).alias("share")).where(F.col("share") >= min_share)


def buyer_sketches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """A sketch of the buyers of each category and ``month``. A row without a category names the
    latest month with sales, so that ranges can be chosen without reading the sales again."""
    monthly = _bought(sales, products, "category").groupBy(
        "category", C.month_start("order_date").alias("month")).agg(
        F.theta_sketch_agg("customer_key", SKETCH_BITS).alias("buyers"))
    latest = dated(sales).agg(C.month_start(F.max("order_date")).alias("month"))
    return monthly.unionByName(latest, allowMissingColumns=True)


def category_buyer_overlap(sketches: DataFrame, first_month: str | None = None,
                           last_month: str | None = None) -> DataFrame:
    """Estimated buyers of every two categories and of both, over a range of months (``yyyy-MM-01``,
    both included; by default the last twelve), from stored :func:`buyer_sketches` alone."""
    def estimate(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    last = F.lit(last_month).cast("date") if last_month else sketches.agg(F.max("month")).scalar()
    first = F.lit(first_month).cast("date") if first_month else F.add_months(last, -11)
    merged = materialize(sketches.where(
        F.col("category").isNotNull() & F.col("month").between(first, last)).groupBy("category").agg(
        F.theta_union_agg("buyers", SKETCH_BITS).alias("buyers")))
    a = merged.select(F.col("category").alias("category_a"), F.col("buyers").alias("of_a"))
    b = merged.select(F.col("category").alias("category_b"), F.col("buyers").alias("of_b"))
    return a.join(b, F.col("category_a") < F.col("category_b")).select(
        "category_a", "category_b", estimate(F.col("of_a")).alias("buyers_a"),
        estimate(F.col("of_b")).alias("buyers_b"),
        estimate(F.theta_intersection("of_a", "of_b")).alias("buyers_both"))


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

FREQUENT_PRODUCT_SETS_SQL = """
WITH b AS (SELECT DISTINCT order_number, product_key FROM fact_sales
           WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
n AS (SELECT count(DISTINCT order_number) AS n FROM b),
c AS (SELECT product_key, count(*) / any_value(n) AS share FROM b, n GROUP BY 1),
three AS (
  SELECT x.order_number, x.product_key AS a, y.product_key AS b, z.product_key AS c
  FROM b x JOIN b y ON x.order_number = y.order_number AND x.product_key < y.product_key
  JOIN b z ON x.order_number = z.order_number AND y.product_key < z.product_key),
sets AS (
  SELECT a, b, c, NULL AS d, count(*) AS together FROM three GROUP BY ALL
  UNION ALL
  SELECT a, three.b, c, w.product_key, count(*) FROM three
  JOIN b w ON three.order_number = w.order_number AND c < w.product_key GROUP BY ALL)
SELECT a AS product_a, sets.b AS product_b, sets.c AS product_c, d AS product_d, together,
       together / n AS support,
       together / n / (ca.share * cb.share * cc.share * coalesce(cd.share, 1)) AS lift
FROM sets JOIN n ON together >= 3 JOIN c ca ON ca.product_key = a
JOIN c cb ON cb.product_key = sets.b JOIN c cc ON cc.product_key = sets.c
LEFT JOIN c cd ON cd.product_key = d
"""
