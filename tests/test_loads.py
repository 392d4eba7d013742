"""Load steps: reruns add nothing, quarantines hold exactly the refused lines, merges are
idempotent."""

import os
import tempfile

import pytest

from starsight import jobs
from starsight.plans import loads


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def base():
    return tempfile.mkdtemp(prefix="starsight-loads-")


def test_landing_load_twice_loads_each_line_once(spark, data_dir, base):
    folder = os.path.join(data_dir, "odd")
    landing = jobs._landing(spark, folder)
    first = loads.run_sales_landing_load(landing, "ld1.sales", "ld1.rejects", base)
    n = first.count()
    second = loads.run_sales_landing_load(landing, "ld1.sales", "ld1.rejects", base)
    assert second.count() == n
    assert _rows(second) == _rows(jobs.load_sales_landing(spark, folder))
    assert _rows(loads.read_published(spark, "ld1.rejects")) == _rows(
        jobs.landing_rejects(spark, folder))


def test_landing_load_in_two_parts_equals_one(spark, data_dir, base):
    from pyspark.sql import functions as F
    folder = os.path.join(data_dir, "sf0.001")
    landing = jobs._landing(spark, folder)
    cut = landing.agg(F.expr("percentile_approx(ingested_at, 0.5)")).first()[0]
    loads.run_sales_landing_load(landing.where(F.col("ingested_at") < cut), "ld2.s", "ld2.r",
                                 base)
    out = loads.run_sales_landing_load(landing, "ld2.s", "ld2.r", base)
    assert _rows(out) == _rows(jobs.load_sales_landing(spark, folder))


def test_line_versions_merge_prefix_then_rest(spark, data_dir, base):
    from pyspark.sql import functions as F
    folder = os.path.join(data_dir, "odd")
    landing = jobs._landing(spark, folder)
    cut = landing.agg(F.expr("percentile_approx(ingested_at, 0.5)")).first()[0]
    loads.run_sales_lines_merge(landing.where(F.col("ingested_at") < cut), "lv.lines", base)
    out = loads.run_sales_lines_merge(landing.where(F.col("ingested_at") >= cut), "lv.lines",
                                      base)
    assert _rows(out) == _rows(jobs.upsert_sales_lines(spark, folder))


def test_product_and_customer_merges_are_idempotent(spark, data_dir, base):
    folder = os.path.join(data_dir, "odd")
    products, feed = jobs._products(spark, folder), jobs._feed(spark, folder)
    once = _rows(loads.run_products_load(products, feed, "pm.products", "pm.rejects", base))
    again = loads.run_products_load(loads.read_published(spark, "pm.products"), feed,
                                    "pm.products", "pm.rejects", base)
    assert _rows(again) == once == _rows(jobs.upsert_products_from_feed(spark, folder))
    assert _rows(loads.read_published(spark, "pm.rejects")) == _rows(
        jobs.product_feed_rejects(spark, folder))
    customers, changes = jobs._customers(spark, folder), jobs._changes(spark, folder)
    c1 = _rows(loads.run_customer_updates(customers, changes, "cm.c", base))
    c2 = _rows(loads.run_customer_updates(loads.read_published(spark, "cm.c"), changes, "cm.c",
                                          base))
    for _ in range(2):
        loads.run_customer_history(changes, "cm.h", base)
    assert c1 == c2 == _rows(jobs.apply_customer_updates(spark, folder))
    assert _rows(loads.read_published(spark, "cm.h")) == _rows(
        jobs.customer_history(spark, folder))


LOADS = [jobs.load_sales_landing, jobs.upsert_sales_lines, jobs.load_products_csv,
         jobs.upsert_products_from_feed, jobs.apply_customer_updates, jobs.customer_history]


@pytest.mark.parametrize("load", LOADS, ids=lambda f: f.__name__)
def test_loads_of_two_folders_stay_apart_and_repeat(spark, data_dir, load):
    folders = [os.path.join(data_dir, name) for name in ("sf0.001", "odd")]
    first = [_rows(load(spark, folder)) for folder in folders]
    assert first[0] != first[1]
    assert [_rows(load(spark, folder)) for folder in folders] == first
