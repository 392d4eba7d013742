"""Helpers that compare a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("fact_sales", "dim_products", "dim_customers", "sales_landing", "product_feed",
          "customer_updates")


def duckdb_for(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]


def diff(a, b, limit=5):
    """Rows only in ``a`` and only in ``b`` (multiset difference), up to ``limit`` each."""
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    return list((ca - cb).elements())[:limit], list((cb - ca).elements())[:limit]
