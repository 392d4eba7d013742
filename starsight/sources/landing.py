"""Parsing the web shop's text exports into typed order lines.

Every field arrives as text. A field is read after removing surrounding blanks, an empty field
is NULL, and a non-empty field must parse as its column's type: integers as an optional sign
and digits within the type's range, dates as real calendar dates ``yyyy-MM-dd``. A line is
valid when all of its non-empty fields parse; otherwise its first failing column and that
field's stored text are kept for the quarantine.

All checks are built-in expressions (regular expressions and ``try_`` casts), so parsing runs
in whole-stage generated code on every executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight.sources import schemas

LANDING_KEY = ("source_file", "line_no")
FACT_COLUMNS = [f.name for f in schemas.SALES.fields]
_INTEGER = r"^[+-]?[0-9]+$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def trimmed(c: Column) -> Column:
    """The text without surrounding blanks, NULL when nothing is left."""
    t = F.trim(c)
    return F.when(t != "", t)


def parse_integer(text: Column, dtype: T.DataType) -> Column:
    """Integer of ``dtype`` from clean text; NULL when the text is not a number in range."""
    return F.when(text.rlike(_INTEGER), text.try_cast(dtype))


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written ``yyyy-MM-dd``; NULL otherwise (``2021-02-30`` too)."""
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _parsed(name: str, text: Column) -> Column:
    dtype = schemas.SALES[name].dataType
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DateType):
        return parse_iso_date(text)
    return parse_integer(text, dtype)


def parse_landing(landing: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed landing lines with their validity.

    Returns ``source_file``, ``line_no``, ``ingested_at``, the nine fact columns typed,
    ``is_valid``, and for an invalid line ``bad_column`` and ``bad_value`` (the first failing
    column in fact order and its text as stored). Columns named in ``extra`` are kept as they
    are.
    """
    typed, failed = [], []
    for name in FACT_COLUMNS:
        text = trimmed(F.col(name))
        value = _parsed(name, text)
        typed.append(value.alias(name))
        failed.append((name, text.isNotNull() & value.isNull()))
    bad_column = F.lit(None).cast("string")
    bad_value = F.lit(None).cast("string")
    for name, cond in reversed(failed):
        bad_column = F.when(cond, F.lit(name)).otherwise(bad_column)
        bad_value = F.when(cond, F.col(name)).otherwise(bad_value)
    return landing.select(
        "source_file", "line_no", "ingested_at", *extra, *typed,
        bad_column.alias("bad_column"), bad_value.alias("bad_value"),
    ).withColumn("is_valid", F.col("bad_column").isNull())


def distinct_lines(landing: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): rows stored twice under one key are copies."""
    return landing.dropDuplicates(list(LANDING_KEY))


def load_sales_landing(landing: DataFrame) -> DataFrame:
    """Valid landing lines, once per (source_file, line_no), typed as the sales fact."""
    parsed = parse_landing(distinct_lines(landing))
    return parsed.where("is_valid").select(*LANDING_KEY, "ingested_at", *FACT_COLUMNS)


def landing_rejects(landing: DataFrame) -> DataFrame:
    """Invalid landing lines, once per (source_file, line_no), with the first bad column."""
    parsed = parse_landing(distinct_lines(landing))
    return parsed.where(~F.col("is_valid")).select(*LANDING_KEY, "bad_column", "bad_value")


def landing_lateness(landing: DataFrame, min_days: int = 3) -> DataFrame:
    """Valid dated lines that arrived ``min_days`` or more days after their order date."""
    lines = load_sales_landing(landing).where(F.col("order_date").isNotNull())
    late = F.datediff(F.to_date("ingested_at"), F.col("order_date"))
    return lines.withColumn("lateness_days", late).where(F.col("lateness_days") >= min_days) \
        .select(*LANDING_KEY, "order_number", "order_date", "ingested_at", "lateness_days")


LINE_VERSION_COLUMNS = [*FACT_COLUMNS, "ingested_at", *LANDING_KEY]


def latest_lines(lines: DataFrame) -> DataFrame:
    """The latest version of each (order_number, product_key) among typed landing lines,
    with the fact columns, ``ingested_at`` and the line's ``source_file`` and ``line_no``.

    The latest ``ingested_at`` wins, ties going to the larger ``source_file`` and then the
    larger ``line_no``. ``max_by`` over a struct is a plain aggregate with partial
    aggregation, so no key's versions are ever sorted or collected together. Applying it to
    its own output plus newer lines gives the same result as applying it to all lines once.
    """
    keyed = lines.where(F.col("order_number").isNotNull() & F.col("product_key").isNotNull())
    rank = F.struct("ingested_at", "source_file", "line_no")
    payload = F.struct(*LINE_VERSION_COLUMNS)
    g = keyed.groupBy("order_number", "product_key").agg(F.max_by(payload, rank).alias("_v"))
    return g.select(*[F.col(f"_v.{c}").alias(c) for c in LINE_VERSION_COLUMNS])


def latest_versions(lines: DataFrame) -> DataFrame:
    """:func:`latest_lines` with the nine fact columns and ``ingested_at``."""
    return latest_lines(lines).select(*FACT_COLUMNS, "ingested_at")


def upsert_sales_lines(landing: DataFrame) -> DataFrame:
    """One latest version per web-shop order line (order_number, product_key).

    Rows stored twice under one (source_file, line_no) are identical, so the latest-version
    aggregate collapses them by itself and the lines need no separate de-duplication
    shuffle.
    """
    parsed = parse_landing(landing).where("is_valid")
    return latest_versions(parsed.select(*LANDING_KEY, "ingested_at", *FACT_COLUMNS))


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

def _int_sql(name: str, dtype: str) -> str:
    t = f"nullif(trim({name}), '')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {dtype}) END"


def _date_sql(name: str) -> str:
    t = f"nullif(trim({name}), '')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({t} AS DATE) END")


_TYPES_SQL = {
    "order_number": None, "product_key": "BIGINT", "customer_key": "BIGINT",
    "order_date": "DATE", "shipping_date": "DATE", "due_date": "DATE",
    "sales_amount": "INTEGER", "quantity": "SMALLINT", "price": "INTEGER",
}


def _typed_sql(name: str) -> str:
    dtype = _TYPES_SQL[name]
    if dtype is None:
        return f"nullif(trim({name}), '')"
    return _date_sql(name) if dtype == "DATE" else _int_sql(name, dtype)


_BAD_SQL = " ".join(
    f"WHEN nullif(trim({c}), '') IS NOT NULL AND ({_typed_sql(c)}) IS NULL THEN '{c}'"
    for c in _TYPES_SQL)
_BAD_VALUE_SQL = " ".join(
    f"WHEN nullif(trim({c}), '') IS NOT NULL AND ({_typed_sql(c)}) IS NULL THEN {c}"
    for c in _TYPES_SQL)

PARSED_LANDING_SQL = f"""
  SELECT source_file, line_no, ingested_at,
         {", ".join(f"{_typed_sql(c)} AS {c}" for c in _TYPES_SQL)},
         CASE {_BAD_SQL} END AS bad_column, CASE {_BAD_VALUE_SQL} END AS bad_value
  FROM (SELECT DISTINCT * FROM sales_landing)"""

LOAD_SALES_LANDING_SQL = f"""
SELECT source_file, line_no, ingested_at, {", ".join(_TYPES_SQL)}
FROM ({PARSED_LANDING_SQL}) WHERE bad_column IS NULL
"""

LANDING_REJECTS_SQL = f"""
SELECT source_file, line_no, bad_column, bad_value
FROM ({PARSED_LANDING_SQL}) WHERE bad_column IS NOT NULL
"""

LANDING_LATENESS_SQL = f"""
SELECT source_file, line_no, order_number, order_date, ingested_at,
       CAST(CAST(ingested_at AS DATE) - order_date AS INTEGER) AS lateness_days
FROM ({LOAD_SALES_LANDING_SQL})
WHERE order_date IS NOT NULL AND CAST(ingested_at AS DATE) - order_date >= 3
"""

UPSERT_SALES_LINES_SQL = f"""
SELECT {", ".join(_TYPES_SQL)}, ingested_at
FROM ({LOAD_SALES_LANDING_SQL})
WHERE order_number IS NOT NULL AND product_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_number, product_key
                           ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
"""
