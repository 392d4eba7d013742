"""Who the customers are: one clean row per key, and persons listed under several keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight.operators.graph import connected_components
from starsight.operators.ordering import materialize


def clean_customers(customers: DataFrame) -> DataFrame:
    """One row per ``customer_key``, each column taken from the latest row that fills it.

    Text loses surrounding blanks, and an empty text or ``n/a`` counts as missing. Spellings of a
    country that differ only in case become the most frequent one. A row without ``create_date`` is
    older than all others, and of equally late values the smallest wins.
    """
    def cleaned(field: T.StructField) -> Column:
        if not isinstance(field.dataType, T.StringType):
            return F.col(field.name)
        text = F.trim(field.name)
        return F.when(~F.lower(text).isin("", "n/a"), text).alias(field.name)

    rows = customers.select(*map(cleaned, customers.schema.fields)).withColumn(
        "_name", F.lower("country"))
    spelled = rows.where("country is not null").groupBy("_name", "country").agg(
        F.count("*").alias("n")).groupBy("_name").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "country")).alias("best")).select(
        "_name", F.col("best.country").alias("_country"))
    rows = rows.join(spelled, "_name", "left").withColumn("country", F.col("_country"))
    age = F.coalesce(-F.unix_date("create_date"), F.lit(2 ** 31 - 1)).alias("age")
    names = [c for c in customers.columns if c != "customer_key"]
    latest = rows.groupBy("customer_key").agg(*(F.min(F.when(
        F.col(c).isNotNull(), F.struct(age, F.col(c).alias("value")))).alias(c) for c in names))
    return latest.select(*(F.col(f"{c}.value").alias(c) if c in names else c
                           for c in customers.columns))


@F.pandas_udf(T.StringType())
def plain_name(name: pd.Series) -> pd.Series:
    """A name without accents, in lower case, with single blanks."""
    def plain(text: str) -> str:
        bare = "".join(c for c in unicodedata.normalize("NFKD", text) if not unicodedata.combining(c))
        return " ".join(bare.lower().split())

    return name.map(plain, na_action="ignore")


def name_links(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between the keys of ``rows`` whose names are equal or one edit apart.

    ``names`` has one ``key`` for each name and birthdate in ``rows``. Two names one edit apart become
    equal when at most one character is left out of each. Names meet on such a shortened form and the
    birthdate, so only near names are ever compared.

    Every name has as many forms as characters, which Spark's size estimate does not know of. The
    merge hints keep it from sending the whole table of forms to every worker.
    """
    same = rows.join(names.hint("merge"), ["birthdate", "name"]).select(
        F.col("customer_key").alias("a"), F.col("key").alias("b"))
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1))), lambda i: F.concat(
        F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    forms = names.select("birthdate", "name", "key", F.explode(F.array_distinct(F.concat(
        F.array("name"), shorter))).alias("form"))
    other = forms.select("birthdate", "form", F.col("name").alias("name_b"), F.col("key").alias("b"))
    near = forms.join(other.hint("merge"), ["birthdate", "form"]).where(
        (F.col("name") < F.col("name_b")) & (F.levenshtein("name", "name_b") <= 1)).select(
        F.col("key").alias("a"), "b")
    return same.union(near).where("a != b")


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customer keys that belong to a person with several keys: same birthdate, and names at most one
    edit apart, directly or through other keys."""
    known = customers.where("first_name is not null and last_name is not null "
                            "and birthdate is not null")
    rows = materialize(known.select("customer_key", "birthdate", plain_name(F.concat_ws(
        " ", "first_name", "last_name")).alias("name")).distinct())
    # One key stands for all rows of equal name and birthdate.
    names = materialize(rows.groupBy("birthdate", "name").agg(F.min("customer_key").alias("key")))
    persons = materialize(connected_components(materialize(name_links(rows, names))))
    sizes = persons.groupBy("root").agg(F.count("*").alias("key_count"))
    return persons.join(sizes, "root").select(
        F.col("node").alias("customer_key"), F.col("root").alias("person_key"), "key_count")


# -- reference SQL (DuckDB, tables registered as views under their names) ------------------

_TEXT = ("customer_number", "first_name", "last_name", "country", "marital_status", "gender")
_OTHER = ("customer_id", "birthdate", "create_date")


def _latest_sql(column: str) -> str:
    return (f"(list({column} ORDER BY create_date DESC NULLS LAST, {column}) "
            f"FILTER ({column} IS NOT NULL))[1] AS {column}")


CLEAN_CUSTOMERS_SQL = f"""
WITH t AS (SELECT customer_key, {", ".join(_OTHER)}, {", ".join(
    f"CASE WHEN lower(trim({c})) NOT IN ('', 'n/a') THEN trim({c}) END AS {c}" for c in _TEXT)}
  FROM dim_customers),
s AS (SELECT lower(country) AS name, country AS spelled FROM t WHERE country IS NOT NULL
      GROUP BY 1, 2 QUALIFY
      row_number() OVER (PARTITION BY lower(country) ORDER BY count(*) DESC, country) = 1),
c AS (SELECT t.* REPLACE (spelled AS country) FROM t LEFT JOIN s ON lower(country) = name)
SELECT customer_key, {", ".join(_latest_sql(c) for c in (
    "customer_id", "customer_number", "first_name", "last_name", "country", "marital_status",
    "gender", "birthdate", "create_date"))}
FROM c GROUP BY 1
"""
