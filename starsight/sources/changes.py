"""Customer change records: applying them to the customer table and dating its versions.

A change is identified by ``change_id`` (a record delivered twice counts once), its ``op`` is
read ignoring case, and a key's changes are ordered by ``changed_at`` and then ``change_id``,
whatever order they arrive in. Applying changes is an aggregation per customer key that keeps
the last change (``max_by`` over the ordering), so replaying the same changes, or changes in
another arrival order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.sources import schemas

CUSTOMER_COLUMNS = [f.name for f in schemas.CUSTOMERS.fields]
ATTRIBUTES = ("first_name", "last_name", "country", "marital_status", "gender", "birthdate")


def distinct_changes(changes: DataFrame) -> DataFrame:
    """One row per change_id, with ``op`` in upper case."""
    return changes.dropDuplicates(["change_id"]).withColumn("op", F.upper(F.trim("op")))


def last_changes(changes: DataFrame) -> DataFrame:
    """Per customer key, its last change by (changed_at, change_id)."""
    rank = F.struct("changed_at", "change_id")
    payload = F.struct("op", "changed_at", "change_id", *ATTRIBUTES)
    g = distinct_changes(changes).groupBy("customer_key").agg(
        F.max_by(payload, rank).alias("_c"))
    return g.select("customer_key", *[F.col(f"_c.{c}").alias(c)
                                      for c in ("op", "changed_at", "change_id", *ATTRIBUTES)])


def merge_changes(customers: DataFrame, last: DataFrame) -> DataFrame:
    """Customers with each changed key replaced by its last change.

    A key whose last change is a delete has no row; an insert or update gives one row with
    the change's attributes and the identifiers and create date of the key's table row with
    the latest create date. Keys without changes keep all their rows.
    """
    ids = customers.groupBy("customer_key").agg(
        F.max(F.struct("create_date", "customer_id", "customer_number")).alias("_id"))
    kept = customers.join(last.select("customer_key"), "customer_key", "left_anti")
    live = last.where(F.col("op") != "D").join(ids, "customer_key", "left")
    changed = live.select(
        "customer_key",
        F.col("_id.customer_id").alias("customer_id"),
        F.col("_id.customer_number").alias("customer_number"),
        *ATTRIBUTES,
        F.col("_id.create_date").alias("create_date"),
    )
    return kept.select(*CUSTOMER_COLUMNS).unionByName(changed.select(*CUSTOMER_COLUMNS))


def apply_customer_updates(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """The current customer table after all change records."""
    return merge_changes(customers, last_changes(changes))


def customer_history(changes: DataFrame) -> DataFrame:
    """Dated versions of each customer: one per insert or update, valid until the key's next
    change of any kind (open-ended for the current version)."""
    c = distinct_changes(changes)
    w = Window.partitionBy("customer_key").orderBy("changed_at", "change_id")
    dated = c.withColumn("valid_to", F.lead("changed_at").over(w))
    return dated.where(F.col("op") != "D").select(
        "customer_key", "change_id", *ATTRIBUTES,
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

_CHANGES_SQL = """
  SELECT * REPLACE (upper(trim(op)) AS op)
  FROM customer_updates QUALIFY row_number() OVER (PARTITION BY change_id) = 1"""

APPLY_CUSTOMER_UPDATES_SQL = f"""
WITH ch AS ({_CHANGES_SQL}),
last AS (SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY customer_key
                                                     ORDER BY changed_at DESC, change_id DESC) = 1),
ids AS (SELECT * FROM dim_customers
        QUALIFY row_number() OVER (PARTITION BY customer_key
                                   ORDER BY create_date DESC NULLS LAST,
                                            customer_id DESC NULLS LAST,
                                            customer_number DESC NULLS LAST) = 1)
SELECT * FROM dim_customers WHERE customer_key NOT IN (SELECT customer_key FROM last)
UNION ALL
SELECT l.customer_key, i.customer_id, i.customer_number, l.first_name, l.last_name, l.country,
       l.marital_status, l.gender, l.birthdate, i.create_date
FROM last l LEFT JOIN ids i ON l.customer_key = i.customer_key WHERE l.op <> 'D'
"""

CUSTOMER_HISTORY_SQL = f"""
WITH ch AS ({_CHANGES_SQL}),
v AS (SELECT *, lead(changed_at) OVER (PARTITION BY customer_key
                                       ORDER BY changed_at, change_id) AS valid_to FROM ch)
SELECT customer_key, change_id, first_name, last_name, country, marital_status, gender,
       birthdate, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM v WHERE op <> 'D'
"""
