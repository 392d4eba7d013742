"""Catalog tables, CSV loading, published tables and the predictive models."""

import datetime
import decimal
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from starsight import jobs
from starsight.functions import columns as C
from starsight.plans import publishing
from starsight.sinks import publish_table
from starsight.sources import schemas, tables


def test_csv_round_trip_through_catalog_table(spark):
    folder = tempfile.mkdtemp(prefix="starsight-test-")
    path = os.path.join(folder, "products.csv")
    # Made-up catalog rows: an empty category, the text n/a, and CRLF line ends.
    with open(path, "w", newline="") as f:
        f.write("product_key,product_id,product_number,product_name,category_id,category,"
                "subcategory,maintenance,cost,product_line,start_date\r\n")
        f.write("1,10,AB-1,Road Frame,CO_RF,Components,Road Frames,No,1000,Road,2019-07-01\r\n")
        f.write("2,11,AB-2,Odd Part,,,,,0,n/a,2020-01-15\r\n")
    rows = tables.load_csv(spark, path, schemas.PRODUCTS)
    ns = "csvtest"
    tables.create_namespace(spark, ns)
    spark.sql(f"DROP TABLE IF EXISTS {ns}.dim_products")
    created = tables.products_table(spark, ns)
    assert created.count() == 0
    tables.insert_into(rows, f"{ns}.dim_products")
    back = sorted(map(tuple, tables.scan_table(spark, f"{ns}.dim_products").collect()))
    assert back == sorted(map(tuple, rows.collect()))
    assert back[1][5] is None and back[1][9] == "n/a"
    with pytest.raises(Exception):
        tables.products_table(spark, ns)


def test_catalog_text_over_fifty_characters_is_refused(spark):
    ns = "longtext"
    tables.create_namespace(spark, ns)
    spark.sql(f"DROP TABLE IF EXISTS {ns}.dim_products")
    tables.products_table(spark, ns)
    row = spark.createDataFrame(
        [(1, 1, "X" * 51, "n", "c", "c", "s", "No", 1, "Road", None)], schemas.PRODUCTS)
    with pytest.raises(Exception):
        tables.insert_into(row, f"{ns}.dim_products")


def test_publish_replaces_instead_of_appending(spark):
    base = tempfile.mkdtemp(prefix="starsight-pub-")
    df = spark.range(5).withColumn("y", F.col("id") % 2)
    publish_table(df, "pubtest.numbers", base, partition_by=["y"])
    again = publish_table(df, "pubtest.numbers", base, partition_by=["y"])
    assert again.count() == 5


def test_refresh_writes_twelve_reports(spark, data_dir):
    out = {r.report: r.row_count for r in jobs.refresh_gold_reports(
        spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert len(out) == 12
    direct = jobs.sales_by_year(spark, os.path.join(data_dir, "sf0.001")).count()
    assert out["sales_by_year"] == direct


def test_enriched_sales_are_dealt_out_before_they_are_written(spark, data_dir, monkeypatch):
    """A task sorts what it writes by year, so it must not get a whole piece of a file, widened."""
    written = []
    monkeypatch.setattr(publishing, "publish_table", lambda df, *_, **__: written.append(df) or df)
    star = tables.read_star(spark, os.path.join(data_dir, "sf0.001"))
    found = publishing.sales_enriched(star)
    plain = publishing.enriched_sales(star.sales, star.products, star.customers)
    assert found.columns == plain.columns
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("RebalancePartitions") < plan.index("Join")


def test_recommendations_are_new_and_ten_per_customer(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    recs = jobs.product_recommendations(spark, folder)
    sales = jobs._sales(spark, folder)
    bought = sales.select("customer_key", "product_key").distinct()
    assert recs.join(bought, ["customer_key", "product_key"]).count() == 0
    per = recs.groupBy("customer_key").count().agg(F.max("count")).first()[0]
    assert per <= 10


def test_clusters_cover_every_buyer(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    clusters = jobs.customer_clusters(spark, folder)
    buyers = jobs._sales(spark, folder).where(
        F.col("order_date").isNotNull() & F.col("customer_key").isNotNull()
    ).select("customer_key").distinct().count()
    assert clusters.count() == buyers
    assert clusters.select("cluster").distinct().count() == 5


def test_forecast_has_twelve_months_per_category(spark, data_dir):
    fc = jobs.monthly_sales_forecast(spark, os.path.join(data_dir, "sf0.01"))
    per = {r.category: r["count"] for r in fc.groupBy("category").count().collect()}
    assert per and all(v == 12 for v in per.values())


def test_republished_table_loses_partitions_that_the_new_rows_lack(spark):
    base = tempfile.mkdtemp(prefix="starsight-pub-")
    df = spark.range(6).withColumn("y", F.col("id") % 3)
    publish_table(df, "pubtest.years", base, partition_by=["y"])
    again = publish_table(df.where("y <> 1"), "pubtest.years", base, partition_by=["y"])
    assert sorted(map(tuple, again.collect())) == [(0, 0), (2, 2), (3, 0), (5, 2)]


def test_shares_next_to_a_tie_round_exactly(spark):
    # Made-up totals: shares just below, at and above half a hundredth of a percent.
    whole = 200_000_000_000_000
    parts = [k * whole // 20_000 + off for k in (1, 3, 7, 19_999) for off in (-1, 0, 1)]
    rows = [(s * p, t * whole) for p in parts for s in (1, -1) for t in (1, -1)]
    df = spark.createDataFrame(rows, "part bigint, whole bigint")
    for part, total, got in df.select("*", C.exact_percent("part", "whole")).collect():
        exact = decimal.Decimal(part) * 100 / decimal.Decimal(total)
        assert got == exact.quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP)
