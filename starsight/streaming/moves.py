"""Web orders placed soon after a customer moved to another country.

Customer changes and order lines arrive on two streams, neither of them in the order of events: a
late change can come before others and undo a move. Each stream therefore only appends its rows, once
each, and the report is derived from what both have brought so far. It does not matter which is ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsight.sources import landing as ld
from starsight.streaming.activity import append_rows

LINES = "order_number string, customer_key bigint, order_date date"


def start_order_dates(landing: DataFrame, folder: str, checkpoint: str,
                      trigger: dict) -> StreamingQuery:
    """Append order number, customer and date of all valid web-shop lines to ``folder``."""
    lines = ld.parse_landing(landing).where(
        "is_valid and order_number is not null and customer_key is not null "
        "and order_date is not null").select("order_number", "customer_key", "order_date")
    return append_rows(lines, folder, checkpoint, trigger)


def start_changes(changes: DataFrame, folder: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Append the customer change records to ``folder`` as they are."""
    return append_rows(changes, folder, checkpoint, trigger)


def _known_country(country: str) -> Column:
    name = F.lower(F.trim(country))
    return F.when(~name.isin("", "n/a"), name)


def moves(changes: DataFrame, customers: DataFrame) -> DataFrame:
    """The changes that bring a customer to another country than the change before did. The first
    change counts if the customer table names countries for the key, but not the new one."""
    known = customers.groupBy("customer_key").agg(F.collect_set(_known_country("country"))
                                                  .alias("before"))
    in_order = Window.partitionBy("customer_key").orderBy("changed_at", "change_id")
    listed = F.upper("op").isin("I", "U")
    rows = changes.dropDuplicates(["change_id"]).withColumns({
        "to": F.when(listed, _known_country("country")), "listed": listed})
    rows = rows.withColumns({"first": F.row_number().over(in_order) == 1,
                             "from": F.lag("to").over(in_order)})
    moved = rows.where("to is not null and (first or `from` != to)").join(
        known, "customer_key", "left")
    new_here = (F.size("before") > 0) & ~F.array_contains("before", F.col("to"))
    return moved.where(~F.col("first") | new_here).select(
        "change_id", "customer_key", "changed_at", "country")


def orders_after_move(changes: DataFrame, customers: DataFrame, lines: DataFrame,
                      days: int = 30) -> DataFrame:
    """One row per move and order dated up to ``days`` days after it, with the order's earliest such
    date. Lines are reduced to orders before they meet the moves."""
    orders = lines.select("order_number", "customer_key", "order_date").distinct()
    since = F.datediff("order_date", F.to_date("changed_at"))
    return moves(changes, customers).join(orders, "customer_key").where(since.between(0, days)).groupBy(
        "change_id", "order_number", "customer_key", "changed_at", "country").agg(
        F.min("order_date").alias("order_date"))
