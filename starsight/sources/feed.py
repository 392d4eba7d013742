"""Parsing product catalog deliveries (raw CSV lines) into typed product rows.

Each delivery file starts with a header line; every other non-empty line is one product,
comma-separated and unquoted, with a carriage return at the end that is not data. A line is
valid when it has exactly eleven fields, its keys and cost parse as integers (after removing
surrounding blanks), its start date is a real ISO date, and no text field is longer than the
catalog allows. Empty fields are NULL; text keeps its exact characters. The checks are
built-in expressions, evaluated per line on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight.sources import schemas
from starsight.sources.landing import parse_integer, parse_iso_date

PRODUCT_COLUMNS = [f.name for f in schemas.PRODUCTS.fields]
FEED_KEY = ("feed_file", "line_no")
# Reasons for refusing a line, in the order they are checked.
REJECT_REASONS = ("field_count", "product_key", "product_id", "cost", "start_date", "too_long")


def parse_feed(feed: DataFrame) -> DataFrame:
    """Data lines of the feed (headers and empty lines left out), typed, with the first
    reason a line is refused (NULL for a valid line)."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    data = feed.where(F.col("line_no") > 1).withColumn("_text", text).where(
        F.col("_text") != "")
    fields = F.split(F.col("_text"), ",", -1)
    data = data.withColumn("_f", fields)

    def field(i: int):
        raw = F.get(F.col("_f"), i)
        return F.when(raw != "", raw)

    values = {}
    for i, f in enumerate(schemas.PRODUCTS.fields):
        raw = field(i)
        if isinstance(f.dataType, T.StringType):
            values[f.name] = raw
        elif isinstance(f.dataType, T.DateType):
            values[f.name] = parse_iso_date(raw)
        else:
            t = F.trim(raw)
            values[f.name] = parse_integer(F.when(t != "", t), f.dataType)

    def fails(name: str):
        return field(PRODUCT_COLUMNS.index(name)).isNotNull() & values[name].isNull()

    texts = [f.name for f in schemas.PRODUCTS.fields if isinstance(f.dataType, T.StringType)]
    too_long = F.greatest(*[F.coalesce(F.length(values[t]), F.lit(0)) for t in texts]) > \
        schemas.MAX_TEXT
    key_missing = field(0).isNull() | (F.trim(field(0)) == "")
    reason = (
        F.when(F.size("_f") != len(PRODUCT_COLUMNS), "field_count")
        .when(key_missing | fails("product_key"), "product_key")
        .when(fails("product_id"), "product_id")
        .when(fails("cost"), "cost")
        .when(fails("start_date"), "start_date")
        .when(too_long, "too_long")
    )
    return data.select(
        *FEED_KEY, "received_at",
        *[values[c].alias(c) for c in PRODUCT_COLUMNS],
        reason.alias("reason"),
    )


def load_products_csv(feed: DataFrame) -> DataFrame:
    """Valid catalog lines as typed product rows, with their file, line and delivery time."""
    return parse_feed(feed).where(F.col("reason").isNull()).select(
        *FEED_KEY, "received_at", *PRODUCT_COLUMNS)


def product_feed_rejects(feed: DataFrame) -> DataFrame:
    """Refused catalog data lines with the first failing check."""
    return parse_feed(feed).where(F.col("reason").isNotNull()).select(*FEED_KEY, "reason")


def latest_product_lines(valid: DataFrame) -> DataFrame:
    """Per product key, the valid line of the latest delivery (ties to the larger line
    number), keeping ``received_at`` and ``line_no`` so that it can be merged again."""
    rank = F.struct("received_at", "line_no")
    cols = [*PRODUCT_COLUMNS, "received_at", "line_no"]
    g = valid.groupBy("product_key").agg(F.max_by(F.struct(*cols), rank).alias("_v"))
    return g.select(*[F.col(f"_v.{c}").alias(c) for c in cols])


def latest_product_rows(valid: DataFrame) -> DataFrame:
    """Per product key, the valid line of the latest delivery, ties to the larger line."""
    return latest_product_lines(valid).select(*PRODUCT_COLUMNS)


def merge_products(products: DataFrame, valid: DataFrame) -> DataFrame:
    """The product table with each key that has a valid line replaced by its latest line.

    Keys without valid lines keep every one of their rows; a replaced key has one row.
    Merging the same lines twice gives the same table.
    """
    winners = latest_product_rows(valid)
    kept = products.join(winners.select("product_key"), "product_key", "left_anti")
    return kept.select(*PRODUCT_COLUMNS).unionByName(winners)


def upsert_products_from_feed(products: DataFrame, feed: DataFrame) -> DataFrame:
    return merge_products(products, load_products_csv(feed))


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

def _field_sql(i: int) -> str:
    return f"nullif(f[{i + 1}], '')"


def _int_field_sql(i: int, dtype: str) -> str:
    t = f"nullif(trim(f[{i + 1}]), '')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {dtype}) END"


_DATE_FIELD_SQL = (
    "CASE WHEN regexp_full_match(f[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(f[11] AS DATE) END")
_TEXT_FIELDS = (2, 3, 4, 5, 6, 7, 9)

PARSED_FEED_SQL = f"""
  SELECT feed_file, line_no, received_at,
         {_int_field_sql(0, "BIGINT")} AS product_key, {_int_field_sql(1, "BIGINT")} AS product_id,
         {_field_sql(2)} AS product_number, {_field_sql(3)} AS product_name,
         {_field_sql(4)} AS category_id, {_field_sql(5)} AS category,
         {_field_sql(6)} AS subcategory, {_field_sql(7)} AS maintenance,
         {_int_field_sql(8, "INTEGER")} AS cost, {_field_sql(9)} AS product_line,
         {_DATE_FIELD_SQL} AS start_date,
         CASE WHEN len(f) <> 11 THEN 'field_count'
              WHEN {_int_field_sql(0, "BIGINT")} IS NULL THEN 'product_key'
              WHEN {_field_sql(1)} IS NOT NULL AND {_int_field_sql(1, "BIGINT")} IS NULL
                THEN 'product_id'
              WHEN {_field_sql(8)} IS NOT NULL AND {_int_field_sql(8, "INTEGER")} IS NULL
                THEN 'cost'
              WHEN {_field_sql(10)} IS NOT NULL AND ({_DATE_FIELD_SQL}) IS NULL
                THEN 'start_date'
              WHEN greatest({", ".join(f"coalesce(length(f[{i + 1}]), 0)"
                                        for i in _TEXT_FIELDS)}) > 50 THEN 'too_long'
         END AS reason
  FROM (SELECT *, string_split(regexp_replace(line, '\\r$', ''), ',') AS f
        FROM product_feed WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '')"""

LOAD_PRODUCTS_CSV_SQL = f"""
SELECT feed_file, line_no, received_at, {", ".join(PRODUCT_COLUMNS)}
FROM ({PARSED_FEED_SQL}) WHERE reason IS NULL
"""

PRODUCT_FEED_REJECTS_SQL = f"""
SELECT feed_file, line_no, reason FROM ({PARSED_FEED_SQL}) WHERE reason IS NOT NULL
"""

UPSERT_PRODUCTS_FROM_FEED_SQL = f"""
WITH w AS (
  SELECT {", ".join(PRODUCT_COLUMNS)} FROM ({LOAD_PRODUCTS_CSV_SQL})
  QUALIFY row_number() OVER (PARTITION BY product_key
                             ORDER BY received_at DESC, line_no DESC) = 1)
SELECT {", ".join(PRODUCT_COLUMNS)} FROM dim_products
WHERE product_key NOT IN (SELECT product_key FROM w)
UNION ALL SELECT * FROM w
"""
