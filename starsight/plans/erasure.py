"""Erase the personal data of deleted customers from all tables that hold it, while revenue stays.

All four tables are written as one new version, and readers are switched to it in one step, as in
:mod:`starsight.plans.star_load`. A run that stops before that step leaves the tables as they were, and
erasing again finds nothing left to erase.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.operators.ordering import materialize
from starsight.plans.star_load import VERSION, _add_version
from starsight.sinks import _quote, create_namespace_of
from starsight.sources import changes as ch
from starsight.sources import landing as ld


def _marked(rows: DataFrame, key: Column, deleted: DataFrame, something: Column) -> DataFrame:
    """The rows with ``_gone``: whether they belong to a deleted customer and hold something of it."""
    return rows.withColumn("_key", key).join(deleted, "_key", "left").withColumn(
        "_gone", F.coalesce(F.col("_deleted") & something, F.lit(False))).drop("_key", "_deleted")


def erase_deleted_customers(sales: DataFrame, customers: DataFrame, changes: DataFrame,
                            landing: DataFrame, namespace: str = "gold") -> DataFrame:
    """Write the four tables without the data of customers whose last change is a delete, and report
    per table how many rows were erased and how many it holds now.

    Their rows leave the customer table. Change records lose their attributes, sales their customer
    key, and exported lines the text that names the customer, whether or not the line is valid.
    """
    deleted = materialize(ch.last_changes(changes).where("op = 'D'").select(
        F.col("customer_key").alias("_key"), F.lit(True).alias("_deleted")))
    written = ld.parse_integer(ld.trimmed(F.col("customer_key")), customers.schema["customer_key"].dataType)
    filled = reduce(Column.__or__, (F.col(c).isNotNull() for c in ch.ATTRIBUTES))
    own, anything = F.col("customer_key"), F.lit(True)
    tables = {
        "dim_customers": (_marked(customers, own, deleted, anything), (), None),
        "customer_updates": (_marked(changes, own, deleted, filled), ch.ATTRIBUTES, None),
        "fact_sales": (_marked(sales, own, deleted, anything), ("customer_key",), None),
        "sales_landing": (_marked(landing, written, deleted, anything), ("customer_key",), ""),
    }
    spark, version = sales.sparkSession, uuid.uuid4().hex
    current = f"{namespace}.current_version"
    create_namespace_of(spark, current)
    if not spark.catalog.tableExists(current):
        spark.sql(f"CREATE VIEW {_quote(current)} AS SELECT '' AS {VERSION}")
    reports = []
    for name, (rows, emptied, empty) in tables.items():
        left = rows if emptied else rows.where("not _gone")
        left = left.withColumns({c: F.when(~F.col("_gone"), F.col(c)).otherwise(F.lit(empty))
                                 for c in emptied}).drop("_gone")
        _add_version(left, f"{namespace}.{name}", version, left.columns)
        erased = F.count_if("_gone")
        reports.append(rows.agg(erased.alias("rows_erased"), (
            F.count("*") - (F.lit(0) if emptied else erased)).alias("rows_left")).select(
            F.lit(name).alias("table_name"), "rows_erased", "rows_left"))
    report = materialize(reduce(DataFrame.unionByName, reports))
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(current)} AS SELECT '{version}' AS {VERSION}")
    return report
