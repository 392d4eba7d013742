"""Declared schemas of the star schema and of the raw feeds that load into it.

Schemas are always declared, never inferred: a file whose columns do not fit fails the read
instead of silently changing a report's types.
"""

from pyspark.sql import types as T

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_number", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("create_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("product_number", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("maintenance", T.StringType()),
        T.StructField("cost", T.IntegerType()),
        T.StructField("product_line", T.StringType()),
        T.StructField("start_date", T.DateType()),
    ]
)

SALES = T.StructType(
    [
        T.StructField("order_number", T.StringType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("shipping_date", T.DateType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("sales_amount", T.IntegerType()),
        T.StructField("quantity", T.ShortType()),
        T.StructField("price", T.IntegerType()),
    ]
)

# Raw web-shop exports: every business field is text exactly as exported.
SALES_LANDING = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
    + [T.StructField(f.name, T.StringType()) for f in SALES.fields]
)

# Product catalog deliveries, one CSV text line per row.
PRODUCT_FEED = T.StructType(
    [
        T.StructField("feed_file", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

# Customer change records (change data capture) with the after-image of the row.
CUSTOMER_UPDATES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("marital_status", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birthdate", T.DateType()),
    ]
)

TABLES = {
    "dim_customers": CUSTOMERS,
    "dim_products": PRODUCTS,
    "fact_sales": SALES,
    "sales_landing": SALES_LANDING,
    "product_feed": PRODUCT_FEED,
    "customer_updates": CUSTOMER_UPDATES,
}

# Longest text the catalog tables accept (their text columns are VARCHAR(50)).
MAX_TEXT = 50
