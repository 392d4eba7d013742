"""Reports without a SQL statement, against plain local code on rows made up for the tests."""

import datetime as dt
import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from starsight.operators.graph import connected_components
from starsight.plans import affinity, categories, identity
from starsight.sources import schemas

DAY = dt.date(2020, 1, 1)


@pytest.fixture(autouse=True)
def checkpoints(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))


def sale(order, product, customer, day):
    return (order, product, customer, day and DAY + dt.timedelta(day), None, None, 5, 1, 5)


def catalog(spark, rows):
    """Products from (key, category, subcategory)."""
    return spark.createDataFrame([(k, k, "", "", "", c, s, "", 1, "", None) for k, c, s in rows],
                                 schemas.PRODUCTS)


def roots(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root}


def test_connected_components(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 5)]
    links += [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(130)]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == roots(links) and len(found) == len(roots(links))
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_product_communities(spark):
    rng = random.Random(2)
    orders = [rng.sample(range(1 + 6 * (o % 4), 9 + 6 * (o % 4)), rng.randrange(1, 5))
              for o in range(150)]
    sales = spark.createDataFrame([sale(f"O{o}", p, 1, 1) for o, held in enumerate(orders)
                                   for p in held + held[:1]], schemas.SALES)
    counts, together = defaultdict(int), defaultdict(int)
    for held in orders:
        for p in held:
            counts[p] += 1
        for pair in itertools.permutations(held, 2):
            together[pair] += 1
    best = {}
    for (a, b), n in together.items():
        if n >= 3:
            near = (-Fraction(n, counts[a] + counts[b] - n), b)
            best[a] = min(best.get(a, near), near)
    root = roots([(a, b) for a, (_, b) in best.items()])
    expected = {(a, b, float(-near), root[a], sum(r == root[a] for r in root.values()))
                for a, (near, b) in best.items()}
    assert expected and {tuple(r) for r in affinity.product_communities(sales).collect()} == expected


def test_purchase_sequences_and_buyer_overlap(spark):
    rng = random.Random(3)
    products = [(p, "AB"[p % 2], f"s{p % 5}") for p in range(10)] + [(3, "B", "s3"), (10, None, None)]
    bought = [(c, rng.randrange(11), rng.randrange(1, 90)) for c in range(40) for _ in range(6)]
    sales = spark.createDataFrame([sale("O", p, c, d) for c, p, d in bought + bought[:9]]
                                  + [sale("O", 1, None, 3), sale("O", 1, 99, None)], schemas.SALES)
    first, kind = defaultdict(dict), {p: s for p, _, s in products}
    for c, p, d in bought:
        if kind[p]:
            first[c][kind[p]] = min(d, first[c].get(kind[p], d))
    expected = {}
    for size in range(2, 6):
        for path in itertools.permutations(sorted(set(kind.values()) - {None}), size):
            n = sum(all(path[i] in f for i in range(size))
                    and all(f[a] < f[b] for a, b in itertools.pairwise(path)) for f in first.values())
            if n >= 0.15 * len(first):
                expected[path] = n, n / len(first)
    table = catalog(spark, products)
    found = affinity.purchase_sequences(sales, table).collect()
    assert expected and {tuple(r.path): (r.customers, r.share) for r in found} == expected
    assert affinity.purchase_sequences(sales.where("false"), table).count() == 0

    buyers = defaultdict(set)
    for c, p, d in bought:
        if (DAY + dt.timedelta(d)).month == 2:
            buyers[dict((p, c) for p, c, _ in products)[p]].add(c)
    sketches = affinity.buyer_sketches(sales, table)
    [row] = affinity.category_buyer_overlap(sketches, "2020-02-01", "2020-02-01").collect()
    assert tuple(row) == ("A", "B", len(buyers["A"]), len(buyers["B"]), len(buyers["A"] & buyers["B"]))
    assert affinity.category_buyer_overlap(sketches).count() == 1


def test_revenue_change_points(spark):
    def by_all_cuts(values):
        def spread(part):
            return sum((x - Fraction(sum(part), len(part))) ** 2 for x in part)

        n, options = len(values), []
        for k in range(n // 3 + 1):
            for cut in itertools.combinations(range(3, n - 2), k):
                ends = (0, *cut, n)
                parts = [values[a:b] for a, b in itertools.pairwise(ends)]
                if all(len(p) >= 3 for p in parts):
                    options.append((sum(map(spread, parts)) + len(parts) * spread(values) / 20,
                                    len(parts), ends[:-1]))
        return list(min(options)[2])

    rng = random.Random(4)
    for n in (3, 5, 9, 12):
        for most in (1, 3, 50):
            values = [rng.randrange(most) + 40 * (i > n // 2) for i in range(n)]
            assert categories.best_segments(values) == by_all_cuts(values)
    assert categories.best_segments([4, 9]) == [0]
    monthly = spark.createDataFrame(
        [(None, f"2020-{m:02d}-01", 100 if m > 6 else 10) for m in range(1, 13) if m != 3]
        + [("Bikes", "2020-05-01", None)], "category string, order_month string, total_sales long")
    assert sorted(map(tuple, categories.revenue_change_points(monthly).collect()), key=str) == sorted([
        (None, "2020-01-01", 6, 50 / 6, None), (None, "2020-07-01", 6, 100.0, 50 / 6),
        ("Bikes", "2020-01-01", 12, 0.0, None)], key=str)


def test_duplicate_customers(spark):
    people = [(1, "José", "García"), (2, " jose", "garcia  "), (3, "Jose", "Garcis"), (4, "Jos", "Garcis"),
              (5, "Jo", "Garcis"), (6, "Josef", "Garzia"), (7, None, "Garcia"), (8, "Ann", "Lee"),
              (8, "Ann", "Lea"), (9, "An", "Lea"), (10, "Ana", "Leaf"), (1, "José", "García"),
              (11, "", ""), (12, "x", "")]
    rows = [(k, 1, "", a, b, "", "", "", DAY, None) for k, a, b in people]
    rows.append((13, 1, "", "Ann", "Lee", "", "", "", DAY + dt.timedelta(1), None))
    found = identity.duplicate_customers(spark.createDataFrame(rows, schemas.CUSTOMERS)).collect()
    assert {tuple(r) for r in found} == {
        *((k, 1, 5) for k in range(1, 6)), (8, 8, 2), (9, 8, 2), (11, 11, 2), (12, 11, 2)}


def test_name_forms_are_not_sent_to_every_worker(spark):
    rows = spark.createDataFrame([(1, DAY, "ann lee"), (2, DAY, "anne lee"), (3, DAY, "bo")],
                                 "customer_key long, birthdate date, name string")
    links = identity.name_links(rows, rows.withColumnRenamed("customer_key", "key"))
    assert [tuple(r) for r in links.collect()] == [(1, 2)]
    plan = links._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
