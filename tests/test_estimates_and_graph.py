"""Queries without a single exact answer, tested against brute force or their stated bounds."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsight import jobs
from starsight.operators.graph import weighted_pagerank
from starsight.operators.ordering import exact_median, ordered_prefix
from starsight.plans import estimates, orders


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _sales_rows(spark, folder, *cols):
    return jobs._sales(spark, folder).select(*cols).collect()


def test_copurchase_rank_matches_power_iteration(spark, folder):
    got = {r.product_key: (r.rank, r.degree, r.position)
           for r in jobs.copurchase_product_rank(spark, folder).collect()}
    baskets = defaultdict(set)
    for r in _sales_rows(spark, folder, "order_number", "product_key"):
        if r.order_number is not None and r.product_key is not None:
            baskets[r.order_number].add(r.product_key)
    w = Counter()
    for items in baskets.values():
        items = sorted(items)
        for i, a in enumerate(items):
            for b in items[i + 1:]:
                w[(a, b)] += 1
                w[(b, a)] += 1
    nodes = sorted({a for a, _ in w})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for (a, b), c in w.items():
        m[idx[b], idx[a]] = c
    m /= m.sum(axis=0, keepdims=True)
    r = np.full(n, 1 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * m @ r
    assert set(got) == set(nodes)
    for p in nodes:
        assert got[p][0] == pytest.approx(r[idx[p]], abs=1e-9)
        assert got[p][1] == int((m[:, idx[p]] > 0).sum())
    by_rank = sorted(nodes, key=lambda p: (-got[p][0], p))
    assert [got[p][2] for p in by_rank] == list(range(1, n + 1))


def test_approx_distinct_customers_within_error(spark, folder):
    approx = {r.order_month: r.approx_customers
              for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    exact = {}
    for r in jobs.sales_by_month_start(spark, folder).collect():
        exact[r.order_month] = r.total_customers
    keyed = jobs._sales(spark, folder).where(
        F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
    months = {r[0] for r in keyed.select(F.date_format(F.trunc("order_date", "month"),
                                                       "yyyy-MM-dd")).distinct().collect()}
    assert set(approx) == months
    errors = [abs(approx[m] - exact[m]) / exact[m] for m in months]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_rule(spark, folder):
    out = jobs.approx_amount_quantiles(spark, folder).collect()
    s = jobs.sales_with_products(spark, folder).where(F.col("sales_amount").isNotNull())
    amounts = defaultdict(list)
    for r in s.select("category", "sales_amount").collect():
        amounts[r.category].append(r.sales_amount)
    assert {r.category for r in out} == set(amounts)
    for r in out:
        v = np.array(amounts[r.category])
        assert r.n_lines == len(v)
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert x in set(v.tolist())
            le, lt = (v <= x).mean(), (v < x).mean()
            assert lt - 0.01 <= q <= le + 0.01


def test_heavy_products_bounds(spark, folder):
    keys = [r.product_key for r in _sales_rows(spark, folder, "product_key")
            if r.product_key is not None]
    n, true = len(keys), Counter(keys)
    got = {r.product_key: r.approx_lines
           for r in jobs.approx_heavy_products(spark, folder).collect()}
    for p, c in true.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - true[p]) <= 0.005 * n


def test_heavy_products_with_few_counters_still_bounded(spark):
    # Made-up keys for the test: one heavy key and a long tail of rare ones.
    rows = [(1,)] * 400 + [(2,)] * 150 + [(k,) for k in range(100, 1100)]
    df = spark.createDataFrame(rows, "product_key bigint").repartition(4)
    got = {r.product_key: r.approx_lines
           for r in estimates.approx_heavy_products(df, support=0.1, error=0.02).collect()}
    n = len(rows)
    assert set(got) >= {1, 2}
    assert all(abs(got[k] - {1: 400, 2: 150}.get(k, 1)) <= 0.02 * n for k in got)


def test_sample_laws(spark, folder):
    a = jobs.sample_sales_by_category(spark, folder)
    b = jobs.sample_sales_by_category(spark, folder)
    rows_a, rows_b = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
    assert rows_a == rows_b
    population = Counter(map(tuple, jobs.sales_with_products(spark, folder).select(
        *[c for c in a.columns]).collect()))
    assert not (rows_a - population)
    per_cat = Counter(r[-1] for r in population.elements())
    kept = Counter(r[-1] for r in rows_a.elements())
    for cat, n in per_cat.items():
        assert abs(kept[cat] - 0.01 * n) <= 4 * (0.01 * 0.99 * n) ** 0.5 + 1


def test_exact_median_matches_numpy(spark):
    # Made-up values: groups of odd and even size, repeats and NULLs.
    rows = [("a", v) for v in [5, 1, 3, 3, None]] + [("b", v) for v in [10, 2, 8, 4]] + \
        [("c", 7)]
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {r.g: (r.n, r.median) for r in exact_median(df, "v", ["g"]).collect()}
    assert got == {"a": (4, 3.0), "b": (4, 6.0), "c": (1, 7.0)}


def test_ordered_prefix_matches_sorted_cumsum(spark):
    # Made-up values with ties broken by the key.
    rows = [(k, g, v) for k, (g, v) in enumerate(
        [("x", 5), ("x", 1), ("y", 3), ("x", 5), ("y", None), ("y", 9), ("x", 2)] * 7)]
    df = spark.createDataFrame(rows, "k bigint, g string, v bigint").repartition(3)
    got = {r.k: (r.position, r.cumulative) for r in ordered_prefix(
        df, [F.desc("v"), F.asc("k")], "v", group=["g"], partitions=4).collect()}
    for g in ("x", "y"):
        mine = sorted((r for r in rows if r[1] == g),
                      key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
        total = None
        for pos, (k, _, v) in enumerate(mine, 1):
            if v is not None:
                total = (total or 0) + v
            assert got[k] == (pos, total)


def test_market_basket_pruning_keeps_all_pairs(spark, folder):
    sales = jobs._sales(spark, folder)
    pruned = {(r.product_a, r.product_b): r.together
              for r in orders.market_basket_pairs(sales, 2).collect()}
    full = {(r.product_a, r.product_b): r.together
            for r in orders.basket_pairs(orders.baskets(sales)).where("together >= 2").collect()}
    assert pruned == full


def test_pagerank_reads_the_edges_a_fixed_number_of_times(spark):
    def reads(damping):
        seen = spark.sparkContext.accumulator(0)

        @F.udf("long")
        def counted(node):
            seen.add(1)
            return node

        links = [(a, b, 1.0) for a, b in ((1, 2), (2, 1), (2, 3), (3, 2), (3, 4), (4, 3))]
        edges = spark.createDataFrame(links, "src long, dst long, weight double").withColumn(
            "src", counted("src"))
        weighted_pagerank(edges, damping, 1e-6).collect()
        return seen.value

    assert reads(0.1) == reads(0.85)
