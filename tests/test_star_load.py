"""Loading the star schema twice leaves its tables as they are, and readers see one version."""

import os

from starsight import jobs
from starsight.plans.star_load import load_star_schema
from starsight.sources.tables import Star, read_star


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_loading_the_same_feeds_again_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    feeds = (jobs._landing(spark, folder), jobs._feed(spark, folder), jobs._changes(spark, folder))
    names = ("fact_sales", "dim_products", "dim_customers")

    def loaded():
        return Star(*(spark.table(f"startest.{name}") for name in names))

    load_star_schema(read_star(spark, folder), *feeds, "startest")
    first = loaded()
    before = [_rows(t) for t in (first.sales, first.products, first.customers)]
    assert before[1] == _rows(jobs.upsert_products_from_feed(spark, folder))
    load_star_schema(first, *feeds, "startest")
    again = loaded()
    assert [_rows(t) for t in (again.sales, again.products, again.customers)] == before
    assert spark.table("startest.fact_sales_versions").select("version").distinct().count() == 2
    assert _rows(spark.table("startest.web_sales_rejects").drop("load_id")) == _rows(
        jobs.landing_rejects(spark, folder))
