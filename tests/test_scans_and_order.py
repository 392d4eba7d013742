"""Scans and raw joins return the stored values, and sorted reports keep their row order."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from starsight import jobs

PRODUCT_COLUMNS = ("product_name", "category", "subcategory", "cost", "product_line")


def stored(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def counted(rows, columns):
    return Counter(tuple(r[c] for c in columns) for r in rows)


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("scan, table", [
    (jobs.scan_sales, "fact_sales"), (jobs.scan_products, "dim_products"),
    (jobs.scan_customers, "dim_customers")])
def test_scan_returns_every_stored_row(spark, folder, scan, table):
    got = scan(spark, folder)
    assert counted(got.collect(), got.columns) == counted(stored(folder, table), got.columns)
    assert set(got.columns) == set(pq.read_schema(f"{folder}/{table}.parquet").names)


def joined(sales, dimension, key, attributes):
    """Each sale with the attributes of all dimension rows of its key, or with None."""
    by_key = defaultdict(list)
    for row in dimension:
        by_key[row[key]].append(tuple(row[a] for a in attributes))
    missing = [(None,) * len(attributes)]
    for sale in sales:
        matches = by_key.get(sale[key], missing) if sale[key] is not None else missing
        for match in matches:
            yield sale, match


def test_sales_with_products_keeps_unmatched_and_repeats_doubled_keys(spark, folder):
    got = jobs.sales_with_products(spark, folder)
    own = [c for c in got.columns if c not in PRODUCT_COLUMNS]
    want = Counter(tuple(s[c] for c in own) + match for s, match in joined(
        stored(folder, "fact_sales"), stored(folder, "dim_products"), "product_key",
        PRODUCT_COLUMNS))
    assert counted(got.collect(), [*own, *PRODUCT_COLUMNS]) == want


def test_sales_with_customers_shows_the_key_of_the_matched_customer(spark, folder):
    got = jobs.sales_with_customers(spark, folder)
    own = ["order_number", "product_key", "order_date", "sales_amount", "quantity"]
    attributes = ["customer_key", "country", "gender"]
    want = Counter(tuple(s[c] for c in [*own, "customer_key"]) + match for s, match in joined(
        stored(folder, "fact_sales"), stored(folder, "dim_customers"), "customer_key",
        attributes))
    assert counted(got.collect(), [*own, "sale_customer_key", *attributes]) == want


@pytest.mark.parametrize("report, key", [
    (jobs.sales_by_year, lambda r: r.order_year),
    (jobs.sales_by_year_month, lambda r: (r.order_year, r.order_month)),
    (jobs.sales_by_month_start, lambda r: r.order_month),
    (jobs.product_yearly_performance,
     lambda r: (r.product_name is None, r.product_name or "", r.order_year)),
    (jobs.product_cost_bands, lambda r: -r.total_products)])
def test_report_is_sorted(spark, folder, report, key):
    keys = [key(r) for r in report(spark, folder).collect()]
    assert len(keys) > 1 and keys == sorted(keys)
