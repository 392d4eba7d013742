"""Reading the star schema, declaring it in the catalog, and loading CSV files into it."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starsight.sources import schemas


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The schema is given to the reader, so Spark neither infers types nor samples files, and
    column pruning and filter pushdown reach the Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Star:
    """The three tables the reports read."""

    sales: DataFrame
    products: DataFrame
    customers: DataFrame


def read_star(spark: SparkSession, folder: str) -> Star:
    return Star(
        sales=read_table(spark, folder, "fact_sales"),
        products=read_table(spark, folder, "dim_products"),
        customers=read_table(spark, folder, "dim_customers"),
    )


def empty_star(spark: SparkSession) -> Star:
    """Empty tables with the star schema, for callers that build data in memory."""
    return Star(
        sales=spark.createDataFrame([], schemas.SALES),
        products=spark.createDataFrame([], schemas.PRODUCTS),
        customers=spark.createDataFrame([], schemas.CUSTOMERS),
    )


# -- catalog -------------------------------------------------------------------------------

CATALOG_TABLES = {
    "dim_customers": schemas.CUSTOMERS,
    "dim_products": schemas.PRODUCTS,
    "fact_sales": schemas.SALES,
}


def _ddl_type(dtype: T.DataType) -> str:
    # Text columns are bounded in the catalog so that an over-long value is refused on insert.
    if isinstance(dtype, T.StringType):
        return f"VARCHAR({schemas.MAX_TEXT})"
    return dtype.simpleString().upper()


def create_namespace(spark: SparkSession, name: str = "gold") -> DataFrame:
    """Create the namespace if it is missing and return the catalog's namespaces."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")
    return spark.sql("SHOW SCHEMAS")


def create_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Declare one star-schema table as a Parquet catalog table; fails if it already exists."""
    columns = ", ".join(
        f"`{f.name}` {_ddl_type(f.dataType)}" for f in CATALOG_TABLES[name].fields
    )
    spark.sql(f"CREATE TABLE `{namespace}`.`{name}` ({columns}) USING parquet")
    return spark.table(f"`{namespace}`.`{name}`")


def customers_table(spark: SparkSession, namespace: str = "gold") -> DataFrame:
    return create_table(spark, namespace, "dim_customers")


def products_table(spark: SparkSession, namespace: str = "gold") -> DataFrame:
    return create_table(spark, namespace, "dim_products")


def sales_table(spark: SparkSession, namespace: str = "gold") -> DataFrame:
    return create_table(spark, namespace, "fact_sales")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row and column of a catalog table."""
    return spark.table(name)


def load_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed, comma-separated files as typed rows.

    Empty fields load as NULL, the text ``n/a`` stays text, and a malformed line fails the
    read (``FAILFAST``) rather than turning into NULLs. Trailing carriage returns of CRLF
    files are line ends, not data.
    """
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        mode="FAILFAST",
        enforceSchema=False,
        dateFormat="yyyy-MM-dd",
        lineSep=None,
    )


def insert_into(df: DataFrame, table: str) -> None:
    """Append rows to a catalog table; the table's VARCHAR bounds are checked on write."""
    df.write.insertInto(table)
