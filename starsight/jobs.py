"""Jobs over a folder of Parquet tables: each takes a session and the folder and returns the
report's DataFrame, leaving the action (collect, write, count) to the caller.

The folder holds one ``<table>.parquet`` per table of the star schema and of its raw feeds
(``fact_sales``, ``dim_products``, ``dim_customers``, ``sales_landing``, ``product_feed``,
``customer_updates``). Every table is read with its declared schema.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from starsight.plans import affinity as af
from starsight.plans import categories as ca
from starsight.plans import customers as cu
from starsight.plans import erasure as er
from starsight.plans import estimates as es
from starsight.plans import identity as ident
from starsight.plans import journeys as jo
from starsight.plans import loads as lo
from starsight.plans import models as ml
from starsight.plans import orders as od
from starsight.plans import products as pr
from starsight.plans import publishing as pb
from starsight.plans import quality as qa
from starsight.plans import star_load as sl
from starsight.plans import trends as tr
from starsight.sinks import publish_table
from starsight.sources import feed as fd
from starsight.sources import landing as ld
from starsight.sources.tables import read_star, read_table


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fact_sales")


def _products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_products")


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dim_customers")


# -- scans and joins ------------------------------------------------------------------------

def scan_sales(spark, folder):
    return _sales(spark, folder)


def scan_products(spark, folder):
    return _products(spark, folder)


def scan_customers(spark, folder):
    return _customers(spark, folder)


def sales_with_products(spark, folder):
    from starsight.operators.joins import join_products
    return join_products(_sales(spark, folder), _products(spark, folder),
                         ("product_name", "category", "subcategory", "cost", "product_line"))


def sales_with_customers(spark, folder):
    from starsight.operators.joins import join_customers
    s = _sales(spark, folder).select("order_number", "product_key", "order_date",
                                     "sales_amount", "quantity", "customer_key")
    return join_customers(s, _customers(spark, folder), ("country", "gender"))


# -- the twelve reports ---------------------------------------------------------------------

def sales_by_year(spark, folder):
    return tr.sales_by_year(_sales(spark, folder))


def sales_by_year_month(spark, folder):
    return tr.sales_by_year_month(_sales(spark, folder))


def sales_by_month_start(spark, folder):
    return tr.sales_by_month_start(_sales(spark, folder))


def sales_by_month_name(spark, folder):
    return tr.sales_by_month_name(_sales(spark, folder))


def monthly_running_sales(spark, folder):
    return tr.monthly_running_sales(_sales(spark, folder))


def yearly_running_sales(spark, folder):
    return tr.yearly_running_sales(_sales(spark, folder))


def yearly_running_sales_and_price(spark, folder):
    return tr.yearly_running_sales_and_price(_sales(spark, folder))


def product_yearly_performance(spark, folder):
    return pr.product_yearly_performance(_sales(spark, folder), _products(spark, folder))


def category_contribution(spark, folder):
    return pr.category_contribution(_sales(spark, folder), _products(spark, folder))


def product_cost_bands(spark, folder):
    return pr.product_cost_bands(_products(spark, folder))


def customer_lifetime(spark, folder):
    return cu.customer_lifetime(_sales(spark, folder), _customers(spark, folder))


def customer_segments(spark, folder):
    return cu.customer_segments(_sales(spark, folder), _customers(spark, folder))


def customer_segment_counts(spark, folder):
    return cu.customer_segment_counts(_sales(spark, folder), _customers(spark, folder))


# -- trends ---------------------------------------------------------------------------------

def monthly_sales_rollup(spark, folder):
    return tr.monthly_sales_rollup(_sales(spark, folder))


def moving_average_sales_3m(spark, folder):
    return tr.moving_average_sales_3m(_sales(spark, folder))


def daily_sales(spark, folder):
    return tr.daily_sales(_sales(spark, folder))


def sales_anomaly_days(spark, folder):
    return tr.sales_anomaly_days(_sales(spark, folder))


def returns_by_month(spark, folder):
    return tr.returns_by_month(_sales(spark, folder))


def shipping_performance(spark, folder):
    return tr.shipping_performance(_sales(spark, folder))


# -- products -------------------------------------------------------------------------------

def subcategory_contribution(spark, folder):
    return pr.subcategory_contribution(_sales(spark, folder), _products(spark, folder))


def product_line_contribution(spark, folder):
    return pr.product_line_contribution(_sales(spark, folder), _products(spark, folder))


def cost_band_revenue(spark, folder):
    return pr.cost_band_revenue(_sales(spark, folder), _products(spark, folder))


def category_subcategory_rollup(spark, folder):
    return pr.category_subcategory_rollup(_sales(spark, folder), _products(spark, folder))


def category_monthly_trend(spark, folder):
    return pr.category_monthly_trend(_sales(spark, folder), _products(spark, folder))


def category_yoy_growth(spark, folder):
    return pr.category_yoy_growth(_sales(spark, folder), _products(spark, folder))


def product_monthly_running_sales(spark, folder):
    return pr.product_monthly_running_sales(_sales(spark, folder))


def top_products_by_year(spark, folder):
    return pr.top_products_by_year(_sales(spark, folder))


def pareto_products(spark, folder):
    return pr.pareto_products(_sales(spark, folder))


def category_margin_by_year(spark, folder):
    return pr.category_margin_by_year(_sales(spark, folder), _products(spark, folder))


def order_fulfilment_sla(spark, folder):
    return pr.order_fulfilment_sla(_sales(spark, folder), _products(spark, folder))


def returns_by_category(spark, folder):
    return pr.returns_by_category(_sales(spark, folder), _products(spark, folder))


def product_lifecycle(spark, folder):
    return pr.product_lifecycle(_sales(spark, folder), _products(spark, folder))


# -- customers ------------------------------------------------------------------------------

def country_sales_by_year(spark, folder):
    return cu.country_sales_by_year(_sales(spark, folder), _customers(spark, folder))


def age_band_sales(spark, folder):
    return cu.age_band_sales(_sales(spark, folder), _customers(spark, folder))


def segment_revenue_by_year(spark, folder):
    return cu.segment_revenue_by_year(_sales(spark, folder), _customers(spark, folder))


def customer_segment_by_year(spark, folder):
    return cu.customer_segment_by_year(_sales(spark, folder), _customers(spark, folder))


def country_category_share(spark, folder):
    return cu.country_category_share(_sales(spark, folder), _customers(spark, folder),
                                     _products(spark, folder))


def cohort_retention(spark, folder):
    return cu.cohort_retention(_sales(spark, folder))


def new_and_returning_customers(spark, folder):
    return cu.new_and_returning_customers(_sales(spark, folder))


def repeat_purchase_rate(spark, folder):
    return cu.repeat_purchase_rate(_sales(spark, folder))


def rfm_scores(spark, folder):
    return cu.rfm_scores(_sales(spark, folder))


def top_customers_by_year(spark, folder):
    return cu.top_customers_by_year(_sales(spark, folder))


def customer_reactivation(spark, folder):
    return cu.customer_reactivation(_sales(spark, folder))


def days_between_orders(spark, folder):
    return cu.days_between_orders(_sales(spark, folder))


def customer_concentration(spark, folder):
    return cu.customer_concentration(_sales(spark, folder))


def late_shipment_customers(spark, folder):
    return jo.late_shipment_customers(_sales(spark, folder))


def follow_up_purchases(spark, folder):
    return jo.follow_up_purchases(_sales(spark, folder), _products(spark, folder))


def sales_with_customer_history(spark, folder):
    return jo.sales_with_customer_history(_sales(spark, folder), _customers(spark, folder),
                                          _changes(spark, folder))


# -- categories over time -------------------------------------------------------------------

def category_price_trend(spark, folder):
    return ca.category_price_trend(_sales(spark, folder), _products(spark, folder))


def revenue_change_drivers(spark, folder):
    return ca.revenue_change_drivers(_sales(spark, folder), _products(spark, folder))


# -- orders and baskets ---------------------------------------------------------------------

def order_summary(spark, folder):
    return od.order_summary(_sales(spark, folder))


def median_order_value_by_year(spark, folder):
    return od.median_order_value_by_year(_sales(spark, folder))


def market_basket_pairs(spark, folder):
    return od.market_basket_pairs(_sales(spark, folder))


def copurchase_product_rank(spark, folder):
    return od.copurchase_product_rank(_sales(spark, folder))


# -- quality --------------------------------------------------------------------------------

def orphan_sales_products(spark, folder):
    return qa.orphan_sales_products(_sales(spark, folder), _products(spark, folder))


def orphan_sales_customers(spark, folder):
    return qa.orphan_sales_customers(_sales(spark, folder), _customers(spark, folder))


def duplicate_sales_rows(spark, folder):
    return qa.duplicate_sales_rows(_sales(spark, folder))


def duplicate_dimension_keys(spark, folder):
    return qa.duplicate_dimension_keys(_customers(spark, folder), _products(spark, folder))


def customers_without_sales(spark, folder):
    return qa.customers_without_sales(_customers(spark, folder), _sales(spark, folder))


def products_never_sold(spark, folder):
    return qa.products_never_sold(_products(spark, folder), _sales(spark, folder))


def amount_price_mismatch(spark, folder):
    return qa.amount_price_mismatch(_sales(spark, folder))


def sales_quality_summary(spark, folder):
    return qa.sales_quality_summary(_sales(spark, folder), _products(spark, folder),
                                    _customers(spark, folder))


# -- loads ----------------------------------------------------------------------------------

def _landing(spark, folder):
    return read_table(spark, folder, "sales_landing")


def _feed(spark, folder):
    return read_table(spark, folder, "product_feed")


def _changes(spark, folder):
    return read_table(spark, folder, "customer_updates")


def _loaded(folder: str, table: str) -> str:
    """The catalog name of ``table`` as loaded from ``folder``: each folder fills its own tables."""
    return f"loaded_{zlib.crc32(folder.rstrip('/').encode()):08x}.{table}"


def load_sales_landing(spark, folder):
    return lo.run_sales_landing_load(_landing(spark, folder), _loaded(folder, "web_sales"),
                                     _loaded(folder, "web_sales_rejects"))


def landing_rejects(spark, folder):
    return ld.landing_rejects(_landing(spark, folder))


def landing_lateness(spark, folder):
    return ld.landing_lateness(_landing(spark, folder))


def upsert_sales_lines(spark, folder):
    return lo.run_sales_lines_merge(_landing(spark, folder), _loaded(folder, "web_sales_lines"))


def load_products_csv(spark, folder):
    return lo.run_feed_load(_feed(spark, folder), _loaded(folder, "product_feed_lines"),
                            _loaded(folder, "product_feed_rejects"))


def product_feed_rejects(spark, folder):
    return fd.product_feed_rejects(_feed(spark, folder))


def upsert_products_from_feed(spark, folder):
    return lo.run_products_load(_products(spark, folder), _feed(spark, folder),
                                _loaded(folder, "dim_products"),
                                _loaded(folder, "product_feed_rejects"))


def apply_customer_updates(spark, folder):
    return lo.run_customer_updates(_customers(spark, folder), _changes(spark, folder),
                                   _loaded(folder, "dim_customers"))


def customer_history(spark, folder):
    return lo.run_customer_history(_changes(spark, folder), _loaded(folder, "customer_history"))


def load_star_schema(spark, folder):
    return sl.load_star_schema(read_star(spark, folder), _landing(spark, folder),
                               _feed(spark, folder), _changes(spark, folder),
                               _loaded(folder, "star").replace(".", "_"))


# -- estimates and samples ------------------------------------------------------------------

def approx_distinct_customers_by_month(spark, folder):
    return es.approx_distinct_customers_by_month(_sales(spark, folder))


def approx_amount_quantiles(spark, folder):
    return es.approx_amount_quantiles(_sales(spark, folder), _products(spark, folder))


def approx_heavy_products(spark, folder):
    return es.approx_heavy_products(_sales(spark, folder))


def sample_sales_by_category(spark, folder):
    return es.sample_sales_by_category(_sales(spark, folder), _products(spark, folder))


# -- published tables -----------------------------------------------------------------------

def sales_enriched(spark, folder):
    return pb.sales_enriched(read_star(spark, folder))


def refresh_gold_reports(spark, folder):
    return pb.refresh_gold_reports(spark, read_star(spark, folder))


# -- models ---------------------------------------------------------------------------------

def customer_clusters(spark, folder):
    return ml.customer_clusters(_sales(spark, folder))


def monthly_sales_forecast(spark, folder):
    return ml.monthly_sales_forecast(_sales(spark, folder), _products(spark, folder))


def churn_risk_scores(spark, folder):
    return ml.churn_risk_scores(_sales(spark, folder), _customers(spark, folder))


def customer_churn_backtest(spark, folder):
    return ml.customer_churn_backtest(_sales(spark, folder), _customers(spark, folder))


def product_recommendations(spark, folder):
    return ml.product_recommendations(_sales(spark, folder))


def customer_value_forecast(spark, folder):
    return ml.customer_value_forecast(_sales(spark, folder), _customers(spark, folder))


# -- affinity, identity and change ----------------------------------------------------------

def frequent_product_sets(spark, folder):
    return af.frequent_product_sets(_sales(spark, folder))


def product_communities(spark, folder):
    return af.product_communities(_sales(spark, folder))


def purchase_sequences(spark, folder):
    return af.purchase_sequences(_sales(spark, folder), _products(spark, folder))


def category_buyer_overlap(spark, folder):
    """Store the buyers of each category and month as sketches, then answer from these alone."""
    stored = publish_table(af.buyer_sketches(_sales(spark, folder), _products(spark, folder)),
                           _loaded(folder, "category_buyers"))
    return af.category_buyer_overlap(stored)


def next_purchase_survival(spark, folder):
    return jo.next_purchase_survival(_sales(spark, folder))


def revenue_change_points(spark, folder):
    return ca.revenue_change_points(category_monthly_trend(spark, folder))


def clean_customers(spark, folder):
    """Publish the clean customer table and return it."""
    return publish_table(ident.clean_customers(_customers(spark, folder)),
                         _loaded(folder, "clean_customers"))


def duplicate_customers(spark, folder):
    return ident.duplicate_customers(_customers(spark, folder))


def reconcile_sales_exports(spark, folder):
    return lo.reconcile_sales_exports(_landing(spark, folder))


def erase_deleted_customers(spark, folder):
    return er.erase_deleted_customers(
        _sales(spark, folder), _customers(spark, folder), _changes(spark, folder),
        _landing(spark, folder), _loaded(folder, "erased").replace(".", "_"))
