"""Nothing of a deleted customer is left in any table, and nothing else changes."""

import os

from pyspark.sql import functions as F

from starsight import jobs
from starsight.plans.erasure import erase_deleted_customers


def test_deleted_customers_leave_all_tables(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    before = {"fact_sales": jobs._sales(spark, folder), "dim_customers": jobs._customers(spark, folder),
              "customer_updates": jobs._changes(spark, folder),
              "sales_landing": jobs._landing(spark, folder)}
    last = {}
    for r in before["customer_updates"].collect():
        last[r.customer_key] = max(last.get(r.customer_key, ()), (r.changed_at, r.change_id, r.op))
    gone = {key for key, (*_, op) in last.items() if op.upper() == "D"}
    rows = {name: table.collect() for name, table in before.items()}

    def number(text):
        digits = text.strip(" ").lstrip("+")
        return int(digits) if digits.isdigit() else None

    expected = {
        "dim_customers": sum(r.customer_key in gone for r in rows["dim_customers"]),
        "customer_updates": sum(r.customer_key in gone and any(
            r[c] is not None for c in ("first_name", "last_name", "country", "marital_status", "gender",
                                       "birthdate")) for r in rows["customer_updates"]),
        "fact_sales": sum(r.customer_key in gone for r in rows["fact_sales"]),
        "sales_landing": sum(number(r.customer_key) in gone for r in rows["sales_landing"])}
    left = {name: len(r) for name, r in rows.items()}
    left["dim_customers"] -= expected["dim_customers"]
    report = erase_deleted_customers(*before.values(), "erasetest").collect()
    assert {tuple(r) for r in report} == {(n, expected[n], left[n]) for n in expected}
    assert all(expected.values())

    after = [spark.table(f"erasetest.{name}") for name in before]
    assert after[0].agg(F.sum("sales_amount")).first() == before["fact_sales"].agg(
        F.sum("sales_amount")).first()
    assert after[3].exceptAll(before["sales_landing"]).where("customer_key != ''").isEmpty()
    again = erase_deleted_customers(*after, "erasetest").collect()
    assert {tuple(r) for r in again} == {(n, 0, left[n]) for n in expected}
