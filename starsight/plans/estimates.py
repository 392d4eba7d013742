"""Approximate aggregates and sampling for dashboards that trade exactness for one cheap pass.

Distinct buyers use HyperLogLog++ sketches and quantiles use Greenwald-Khanna summaries, both
built-in aggregates that merge partial sketches across tasks, so memory per group is fixed
whatever the data size. Heavy products use Misra-Gries summaries computed per partition over
Arrow batches and merged by a tiny aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight.functions import columns as C
from starsight.operators.joins import join_products
from starsight.operators.ordering import materialize
from starsight.plans.trends import dated


def approx_distinct_customers_by_month(sales: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct buyers per month (HyperLogLog++ with relative deviation ``rsd``)."""
    s = dated(sales).where(F.col("customer_key").isNotNull())
    g = s.groupBy(C.month_start("order_date").alias("_month")).agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers"))
    return g.select(C.iso_date_label("_month").alias("order_month"), "approx_customers")


def approx_amount_quantiles(sales: DataFrame, products: DataFrame,
                            accuracy: int = 10000) -> DataFrame:
    """Per category: exact line count and approximate 50th, 90th and 99th percentile of line
    revenue, each an observed amount within rank error 1 / ``accuracy``."""
    s = join_products(sales.where(F.col("sales_amount").isNotNull()), products, ("category",))
    q = F.percentile_approx("sales_amount", [0.5, 0.9, 0.99], accuracy)
    g = s.groupBy("category").agg(F.count(F.lit(1)).alias("n_lines"), q.alias("_q"))
    return g.select(
        "category", "n_lines",
        *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


SUMMARY = T.StructType([T.StructField("product_key", T.LongType()),
                        T.StructField("count", T.LongType())])


def _misra_gries(counters: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch["product_key"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"product_key": summary.index.astype("int64"),
                            "count": summary.values.astype("int64")})
        yield pd.DataFrame({"product_key": pd.array([None], dtype="Int64"),
                            "count": [rows]})
    return summarize


def approx_heavy_products(sales: DataFrame, support: float = 0.01, error: float = 0.001,
                          counters: int | None = None) -> DataFrame:
    """Products on at least ``support`` of the sale lines with a key, with estimated counts.

    Each partition keeps a Misra-Gries summary of at most ``counters`` keys (by default
    1 / ``error``); merged summaries undercount any key by at most ``error`` x N, so every
    product at or above ``support`` x N is reported and none below ``support`` x N -
    ``error`` x N is.
    """
    k = counters or int(round(1 / error))
    keys = sales.where(F.col("product_key").isNotNull()).select("product_key")
    # One pass: each partition's summary also carries its row count (under a NULL key), and
    # the summaries, at most k + 1 rows per partition, are materialized once.
    partial = materialize(keys.mapInPandas(_misra_gries(k), SUMMARY))
    n = partial.where(F.col("product_key").isNull()).agg(F.sum("count")).scalar()
    merged = partial.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("count").alias("_c"))
    return merged.where(F.col("_c") >= (support - error) * n).select(
        "product_key", F.col("_c").cast("double").alias("approx_lines"))


def sample_sales_by_category(sales: DataFrame, products: DataFrame, fraction: float = 0.01,
                             seed: int = 42) -> DataFrame:
    """A Bernoulli sample of sale lines with their category, each kept with probability
    ``fraction`` independently of the others, so every category, the NULL one included, keeps
    about that share.

    ``sales`` must be read from Parquet files: the draw is a hash of the seed, the line's file
    name and position there, and the number of the product row it is joined with. It is the same
    however the files are split into tasks, and both rows of a product listed twice are drawn
    on their own.
    """
    at = sales.select("*", F.col("_metadata.file_name").alias("_file"),
                      F.col("_metadata.row_index").alias("_row"))
    copy = F.row_number().over(Window.partitionBy("product_key").orderBy("category"))
    joined = join_products(at, products.withColumn("_copy", copy), ("category", "_copy"))
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_file", "_row", F.coalesce("_copy", F.lit(0))),
                   F.lit(1 << 53)) / float(1 << 53)
    return joined.where(drawn < fraction).drop("_file", "_row", "_copy")
