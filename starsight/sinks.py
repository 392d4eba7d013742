"""Publishing results as catalog tables that readers see either whole or not at all.

Each publication writes its rows as a new table of its own and then points a view with the
published name at it, in one catalog change. A job stopped mid-write leaves the previous version
in place, and a rerun replaces all rows, those of partitions that the new version lacks included.
Earlier versions are left for the storage retention policy; the library never deletes data it did
not create in the same run.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def create_namespace_of(spark: SparkSession, table: str) -> None:
    """Create the namespace of ``namespace.name`` if it is missing."""
    namespace, _, _ = table.rpartition(".")
    if namespace:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")


def new_location(spark: SparkSession, table: str, base: str | None = None) -> str:
    """A folder of its own for a new table, in Spark's warehouse folder or below ``base``. Files of
    a table that an earlier session's catalog knew may still lie under the plain name."""
    base = base or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{table.replace('.', '/')}_{uuid.uuid4().hex}"


def write_version(df: DataFrame, table: str, base: str | None = None,
                  partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new version of ``table`` that no reader sees yet; returns its name.

    Files go to Spark's warehouse folder, or below ``base`` if it is given.
    """
    create_namespace_of(df.sparkSession, table)
    version = f"{table}_v{uuid.uuid4().hex}"
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if base:
        writer = writer.option("path", f"{base.rstrip('/')}/{version.replace('.', '/')}")
    writer.saveAsTable(_quote(version))
    return version


def show_version(spark: SparkSession, table: str, version: str,
                 columns: Sequence[str]) -> DataFrame:
    """Let ``table`` show the rows of ``version`` from now on, and return it."""
    listed = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(table)} AS SELECT {listed} FROM {_quote(version)}")
    return spark.table(_quote(table))


def publish_table(df: DataFrame, table: str, base: str | None = None,
                  partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new version of catalog table ``table`` (``namespace.name``) and return
    the table as readers now see it."""
    version = write_version(df, table, base, partition_by)
    return show_version(df.sparkSession, table, version, df.columns)
