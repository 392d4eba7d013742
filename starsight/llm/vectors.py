"""Shared steps of the vector searches: usable vectors, copies, and blocks for matrix products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 2048


def usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``dim`` of the rows that can take part: those with an id
    and a vector of one component at least, none of them null, infinite or not a number."""
    vector = rows[vector_col].cast("array<double>")
    picked = rows.select(rows[id_col].alias("id"), vector.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
                      & ~F.isnan(x))
    return picked.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite).withColumn(
        "dim", F.size("vector"))


def without_surplus_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Of equal vectors, only the ``k`` + 1 with the smallest ids.

    Equal vectors have equal scores and smaller ids win ties, so no other copy can be among the
    ``k`` best of any query.
    """
    order = Window.partitionBy("vector").orderBy("id")
    return (vectors.withColumn("copy", F.row_number().over(order))
            .where(F.col("copy") <= k + 1).drop("copy"))


def blocks(vectors: DataFrame, keys: list[str], number: Column, prefix: str) -> DataFrame:
    """Pack vectors into one row per key and block: ``<prefix>block``, ``<prefix>ids`` and
    ``<prefix>values`` (all components in a row).

    ``number`` is the number of blocks of the key; rows are spread over them by a hash.
    """
    block = F.pmod(F.xxhash64("id"), F.greatest(number, F.lit(1)).cast("bigint"))
    packed = vectors.withColumn("block", block).groupBy(*keys, "block").agg(
        F.collect_list(F.struct("id", "vector")).alias("rows"))
    return packed.select(
        *keys, F.col("block").alias(f"{prefix}block"),
        F.transform("rows", lambda r: r["id"]).alias(f"{prefix}ids"),
        F.flatten(F.transform("rows", lambda r: r["vector"])).alias(f"{prefix}values"))


def matrix(batch: pa.RecordBatch, row: int, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the matrix of one packed block."""
    ids = batch.column(f"{prefix}ids")[row].values.to_numpy(zero_copy_only=False)
    values = batch.column(f"{prefix}values")[row].values.to_numpy(zero_copy_only=False)
    return ids, values.reshape(len(ids), -1)


def local_best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray,
               k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, candidate) of the ``k`` best scores of each query, ties to smaller ids.

    A query's own row is left out.
    """
    scores = np.where(ids[None] == own[:, None], -np.inf, scores)
    if scores.shape[1] > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
        query, row = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        query, row = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[row], -scores[query, row], query))
    query, row = query[order], row[order]
    starts = np.searchsorted(query, np.arange(len(own)))
    keep = np.arange(len(query)) - starts[query] < k
    return query[keep], row[keep]


def ranked(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows (``query_id``, ``rank``, ``vec_id``, ``score``) of each query."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def with_scores(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the inner product of each (``query_id``, ``vec_id``), summed component by component."""
    product = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0.0),
                          lambda total, x: total + x)
    return (pairs.join(vectors.select(F.col("id").alias("vec_id"), F.col("vector").alias("v")),
                       "vec_id")
            .join(queries.select(F.col("id").alias("query_id"), F.col("vector").alias("q")),
                  "query_id")
            .select("query_id", "vec_id", product.alias("score")))
