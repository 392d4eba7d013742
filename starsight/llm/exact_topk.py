"""Exact search for the largest inner products by a uniform threshold in three phases.

The components of the vectors are dealt over sources; each source knows a part of every score.

1. Every source gives its best local scores of a query. The exact scores of these candidates set
   a cutoff: the k-th best of them cannot exceed the true k-th best.
2. The cutoff goes to all sources. A vector whose score reaches it has at least an equal share of
   it in some source, so each source gives all entries of at least that share.
3. Entries are added up. A candidate stays if its known parts, plus less than one share for each
   missing part, can reach the cutoff; what remains is scored exactly and ranked.

Queries and vectors meet in blocks, so no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.llm.vectors import (BLOCK, blocks, local_best, matrix, ranked, usable, with_scores,
                                   without_surplus_copies)

SOURCES = 2
_ENTRY = "query_id bigint, vec_id bigint, part double"


def _by_source(vectors: DataFrame) -> DataFrame:
    """One row per vector and source, with the source's components."""
    share = F.ceil(F.col("dim") / SOURCES).cast("int")
    return vectors.select("*", F.explode(F.sequence(F.lit(0), F.lit(SOURCES - 1))).alias("source")
                          ).withColumn("vector", F.slice("vector", F.col("source") * share + 1,
                                                         share)).where(F.size("vector") > 0)


def _entries(pairs: DataFrame, k: int) -> DataFrame:
    """Local scores of all pairs of blocks: with a column ``cutoffs`` those of at least a query's
    share of its cutoff, otherwise the ``k`` best of each query."""
    with_cutoffs = "cutoffs" in pairs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own, queries = matrix(batch, i, "q_")
                ids, vectors = matrix(batch, i, "v_")
                parts = queries @ vectors.T
                if with_cutoffs:
                    least = batch.column("cutoffs")[i].values.to_numpy() / SOURCES
                    query, row = np.nonzero((parts >= least[:, None])
                                            & (ids[None] != own[:, None]))
                else:
                    query, row = local_best(parts, ids, own, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[query]), pa.array(ids[row]), pa.array(parts[query, row])],
                    ["query_id", "vec_id", "part"])

    return pairs.mapInArrow(score, _ENTRY)


def search(queries: DataFrame, rows: DataFrame, k: int, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of the largest inner product with each query: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, ties to smaller ids; all rows if there are fewer.

    Components must be whole numbers whose products add up to less than 2^53, so that scores are
    exact. A query is not compared with the row of its own id. Vectors that are null, empty or
    hold a null or non-finite component take no part, and vectors are compared with those of
    their own length only. Repeated rows count once; other columns are ignored; without queries or
    rows the result is empty.
    """
    wanted = usable(queries, id_col, vector_col).dropDuplicates().checkpoint()
    vectors = without_surplus_copies(
        usable(rows, id_col, vector_col).dropDuplicates(), k).checkpoint()
    n_queries = -(-wanted.count() // BLOCK) or 1
    n_vectors = -(-vectors.count() // BLOCK) or 1
    keys = ["dim", "source"]
    packed = (blocks(_by_source(vectors), keys, F.lit(n_vectors), "v_")
              .withColumn("q_block", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))
                                               .cast("array<bigint>"))))
    asked = blocks(_by_source(wanted), keys, F.lit(n_queries), "q_")
    meet = [*keys, "q_block"]

    gathered = _entries(packed.join(asked, meet), k)
    local = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = with_scores(gathered.select("query_id", "vec_id").distinct(), wanted, vectors)
    cutoff = (first.withColumn("rank", F.row_number().over(local)).where(F.col("rank") == k)
              .select(F.col("query_id").alias("id"), F.col("score").alias("cutoff")))

    limits = wanted.join(cutoff, "id", "left").select(
        "id", "dim", F.array(F.coalesce("cutoff", F.lit(float("-inf")))).alias("vector"))
    limits = blocks(limits, ["dim"], F.lit(n_queries), "c_").select(
        "dim", F.col("c_block").alias("q_block"), F.map_from_arrays("c_ids", "c_values").alias("of"))
    limited = asked.join(limits, ["dim", "q_block"]).withColumn(
        "cutoffs", F.transform("q_ids", lambda i: F.element_at("of", i))).drop("of")
    enough = _entries(packed.join(limited, meet), k).groupBy("query_id", "vec_id").agg(
        F.sum("part").alias("known"), F.count("part").alias("parts"))
    share = F.coalesce("cutoff", F.lit(float("-inf"))) / SOURCES
    remaining = enough.join(cutoff.withColumnRenamed("id", "query_id"), "query_id", "left").where(
        (F.col("cutoff").isNull())
        | (F.col("known") + (SOURCES - F.col("parts")) * share >= F.col("cutoff")))
    return ranked(with_scores(remaining.select("query_id", "vec_id"), wanted, vectors), k)
