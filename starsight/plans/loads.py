"""Load steps that store what the parsers and merges compute.

* Web-shop lines are appended to a sales table partitioned by load: each run adds one partition
  holding only the lines whose (source_file, line_no) the table does not hold yet, so a rerun, or
  a run restarted after a stop, loads no line twice. Invalid lines go to a quarantine table the
  same way.
* The product and customer tables, the line versions and the customer history are written as a
  new version and switched in the catalog in one step (see :mod:`starsight.sinks`); the merges are
  idempotent, so applying the same input again gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.operators.ordering import materialize
from starsight.sinks import _quote, create_namespace_of, new_location, publish_table
from starsight.sources import changes as ch
from starsight.sources import feed as fd
from starsight.sources import landing as ld

LOAD_COLUMN = "load_id"


def append_new(df: DataFrame, table: str, keys: list[str], base: str | None = None) -> None:
    """Append the rows of ``df`` whose ``keys`` are not in ``table`` as one new partition.

    The insert becomes visible when Spark commits it, so a stopped run appends nothing. Only keys
    between the smallest and the largest first key of ``df`` are compared: that range is pushed to
    the scan, which skips the files of loads outside of it.
    """
    spark = df.sparkSession
    create_namespace_of(spark, table)
    q = _quote(table)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {q} ({columns}, `{LOAD_COLUMN}` string) USING parquet "
                  f"PARTITIONED BY (`{LOAD_COLUMN}`) LOCATION '{new_location(spark, table, base)}'")
    df = materialize(df)
    low, high = df.agg(F.min(keys[0]), F.max(keys[0])).first()
    if low is None:
        return
    present = spark.table(q).where(F.col(keys[0]).between(low, high)).select(*keys)
    fresh = materialize(df.join(present, keys, "left_anti"))
    if not fresh.isEmpty():
        fresh.withColumn(LOAD_COLUMN, F.lit(uuid.uuid4().hex)).write.insertInto(q)


def run_sales_landing_load(landing: DataFrame, sales_table: str = "gold.web_sales",
                           quarantine_table: str = "gold.web_sales_rejects",
                           base: str | None = None) -> DataFrame:
    """Load valid web-shop lines into ``sales_table`` and invalid ones into
    ``quarantine_table``, each line once however often the load runs; returns the lines the
    sales table holds."""
    parsed = ld.parse_landing(ld.distinct_lines(landing))
    keys = list(ld.LANDING_KEY)
    append_new(parsed.where("is_valid").select(*keys, "ingested_at", *ld.FACT_COLUMNS),
               sales_table, keys, base)
    append_new(parsed.where(~F.col("is_valid")).select(*keys, "bad_column", "bad_value"),
               quarantine_table, keys, base)
    return read_published(landing.sparkSession, sales_table)


def run_sales_lines_merge(landing: DataFrame, table: str = "gold.web_sales_lines",
                          base: str | None = None) -> DataFrame:
    """Merge the valid lines into the keyed table of latest line versions."""
    spark = landing.sparkSession
    lines = ld.load_sales_landing(landing).select(*ld.LINE_VERSION_COLUMNS)
    if spark.catalog.tableExists(table):
        lines = spark.table(_quote(table)).select(*ld.LINE_VERSION_COLUMNS).unionByName(lines)
    merged = publish_table(ld.latest_lines(lines), table, base)
    return merged.select(*ld.FACT_COLUMNS, "ingested_at")


def run_feed_load(feed: DataFrame, table: str = "gold.product_feed_lines",
                  quarantine_table: str = "gold.product_feed_rejects",
                  base: str | None = None) -> DataFrame:
    """Load valid catalog lines into ``table`` and refused ones into ``quarantine_table``, each
    line once; returns the lines the table holds."""
    keys = list(fd.FEED_KEY)
    append_new(fd.load_products_csv(feed), table, keys, base)
    append_new(fd.product_feed_rejects(feed), quarantine_table, keys, base)
    return read_published(feed.sparkSession, table)


def run_products_load(products: DataFrame, feed: DataFrame, table: str = "gold.dim_products",
                      quarantine_table: str = "gold.product_feed_rejects",
                      base: str | None = None) -> DataFrame:
    """Merge the valid catalog lines into the product table and quarantine refused lines."""
    append_new(fd.product_feed_rejects(feed), quarantine_table, list(fd.FEED_KEY), base)
    return publish_table(fd.upsert_products_from_feed(products, feed), table, base)


def run_customer_updates(customers: DataFrame, changes: DataFrame,
                         table: str = "gold.dim_customers", base: str | None = None) -> DataFrame:
    """Apply the change records to the customer table."""
    return publish_table(ch.apply_customer_updates(customers, changes), table, base)


def run_customer_history(changes: DataFrame, table: str = "gold.customer_history",
                         base: str | None = None) -> DataFrame:
    """Rewrite the version history of the customers."""
    return publish_table(ch.customer_history(changes), table, base)


def read_published(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a published or appended table, without the mark of their load."""
    return spark.table(_quote(table)).drop(LOAD_COLUMN)


def reconcile_sales_exports(landing: DataFrame) -> DataFrame:
    """What became of the lines of each export file: rejected, without a key, replaced by another
    version of the same order line, or current, with the revenue of the current ones.

    ``missing_lines`` are numbers between the header and the file's last line that never arrived.
    """
    parsed = ld.parse_landing(ld.distinct_lines(landing))
    unkeyed = F.col("is_valid") & (F.col("order_number").isNull() | F.col("product_key").isNull())
    data_line = F.col("line_no") >= 2
    files = parsed.groupBy("source_file").agg(
        F.count("*").alias("lines"),
        (F.greatest(F.max("line_no"), F.lit(1)) - 1 - F.count_if(data_line)).cast("bigint")
        .alias("missing_lines"),
        F.count_if(~F.col("is_valid")).alias("rejected_lines"),
        F.count_if(unkeyed).alias("unkeyed_lines"))
    winners = ld.latest_lines(ld.parse_landing(landing).where("is_valid"))
    current = winners.groupBy("source_file").agg(F.count("*").alias("current_lines"),
                                                 F.sum("sales_amount").alias("current_sales"))
    found = files.join(current, "source_file", "left").withColumn(
        "current_lines", F.coalesce("current_lines", F.lit(0)))
    return found.select(
        "source_file", "lines", "missing_lines", "rejected_lines", "unkeyed_lines", "current_lines",
        (F.col("lines") - F.col("rejected_lines") - F.col("unkeyed_lines") - F.col("current_lines"))
        .alias("replaced_lines"), "current_sales")


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

RECONCILE_SALES_EXPORTS_SQL = f"""
WITH valid AS ({ld.LOAD_SALES_LANDING_SQL}),
keyed AS (SELECT *, row_number() OVER (PARTITION BY order_number, product_key
            ORDER BY ingested_at DESC, source_file DESC, line_no DESC) AS version
          FROM valid WHERE order_number IS NOT NULL AND product_key IS NOT NULL),
every AS (SELECT DISTINCT source_file, line_no FROM sales_landing)
SELECT source_file, count(*) AS lines,
       max(line_no) - 1 - count(CASE WHEN line_no >= 2 THEN 1 END) AS missing_lines,
       count(*) - count(valid.ingested_at) AS rejected_lines,
       count(valid.ingested_at) - count(version) AS unkeyed_lines,
       count(CASE WHEN version = 1 THEN 1 END) AS current_lines,
       count(CASE WHEN version > 1 THEN 1 END) AS replaced_lines,
       CAST(sum(CASE WHEN version = 1 THEN keyed.sales_amount END) AS BIGINT) AS current_sales
FROM every LEFT JOIN valid USING (source_file, line_no)
LEFT JOIN keyed USING (source_file, line_no) GROUP BY 1
"""
