"""Tables to which every micro-batch of a stream adds one partition, named by its batch id.

Spark gives a batch that it repeats after a failure the same id and the same rows. The repetition
overwrites the partition that the first attempt wrote, or began to write, and leaves all others as
they are. Each batch thus counts once, without a look at what earlier ones have written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Write the rows of a batch, in place of those that an earlier attempt at it wrote."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder)


def create_batches(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    """Make the folder of a table, so that it can be read before its first row; keeps what it holds."""
    write_batch(spark.createDataFrame([], schema), folder, 0)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The rows of all batches, each with its ``batch_id``."""
    fields = [*schema.fields, T.StructField("batch_id", T.LongType())]
    return spark.read.schema(T.StructType(fields)).parquet(folder)
