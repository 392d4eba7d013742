"""Positions and running sums in a total order, computed without one global task.

A window with no ``partitionBy`` sends every row to a single task. That is fine over a few
hundred periods, but not over every product or customer of a large business. The operator
here gives the same result in three distributed steps:

1. range-partition the rows on ``(group, order)`` so each task holds a contiguous slice;
2. number and sum the rows inside each slice;
3. add the counts and sums of the earlier slices of the same group, taken from a table with
   one row per (slice, group), at most partitions + groups rows.

The slice of each row is stored once with the row. Partitioning by range twice would draw two
samples and could cut the slices at different places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ordered_prefix(df: DataFrame, order: Sequence[Column], value: str,
                   group: Sequence[str] = (), partitions: int | None = None,
                   position: str = "position", cumulative: str = "cumulative") -> DataFrame:
    """Add the 1-based ``position`` of each row in ``order`` within ``group``, and the
    ``cumulative`` sum of ``value`` through that row.

    ``order`` must be a total order within each group (break ties with a key), and the
    ``group`` columns must not be NULL; NULL values add nothing to the sum.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    grp = [F.col(g) for g in group]
    ranged = materialize(df.repartitionByRange(n, *grp, *order).withColumn(
        "_slice", F.spark_partition_id()))
    local = Window.partitionBy("_slice", *grp).orderBy(*order)
    local_rows = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_lpos", F.row_number().over(local)).withColumn(
        "_lsum", F.sum(value).over(local_rows)
    )
    slices = ranged.groupBy("_slice", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")
    )
    before = (Window.partitionBy(*grp).orderBy("_slice")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = slices.select(
        "_slice", *group,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        F.sum("_s").over(before).alias("_off_s"),
    )
    keys = ["_slice", *group]
    joined = ranged.join(offsets, keys, "left")
    cum = F.when(
        F.col("_lsum").isNull() & F.col("_off_s").isNull(), F.lit(None)
    ).otherwise(F.coalesce(F.col("_lsum"), F.lit(0)) + F.coalesce(F.col("_off_s"), F.lit(0)))
    return joined.withColumn(position, (F.col("_off_n") + F.col("_lpos")).cast("bigint")) \
        .withColumn(cumulative, cum) \
        .drop("_slice", "_lpos", "_lsum", "_off_n", "_off_s")


def exact_median(df: DataFrame, value: str, group: Sequence[str] = (),
                 partitions: int | None = None) -> DataFrame:
    """Exact median of ``value`` per ``group``: the middle value, or the mean of the two middle
    values for an even count. NULL values are ignored; returns ``group``, ``n`` and ``median``.

    The values are first reduced to a histogram (one row per group and distinct value, with
    partial aggregation), which is then accumulated in value order by :func:`ordered_prefix`.
    The two middle ranks, ``(n + 1) div 2`` and ``n div 2 + 1``, fall in the histogram rows
    whose cumulative count range covers them. No group is ever held by one task.
    """
    hist = (df.where(F.col(value).isNotNull()).groupBy(*group, value)
            .agg(F.count(F.lit(1)).alias("_c")))
    acc = ordered_prefix(hist, [F.col(value).asc()], "_c", group=group,
                         partitions=partitions, cumulative="_cum")
    if group:
        totals = acc.groupBy(*group).agg(F.sum("_c").alias("n"))
        acc = acc.join(totals, list(group), "inner")
    else:
        acc = acc.withColumn("n", acc.agg(F.sum("_c")).scalar())
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    start = F.col("_cum") - F.col("_c")
    covers_lo = (start < lo) & (lo <= F.col("_cum"))
    covers_hi = (start < hi) & (hi <= F.col("_cum"))
    v = F.col(value).cast("double")
    return acc.groupBy(*group, "n").agg(
        ((F.max(F.when(covers_lo, v)) + F.max(F.when(covers_hi, v))) / 2).alias("median"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one intermediate result feeds several branches of a plan that Spark cannot
    share; the rows are written to the session's checkpoint folder (shared storage on a
    cluster), so a lost executor re-reads them instead of recomputing the whole lineage.
    """
    from starsight.session import ensure_checkpoint_dir
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
