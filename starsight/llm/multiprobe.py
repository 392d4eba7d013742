"""Approximate nearest neighbours by multiprobe p-stable hashing.

Each hash table projects a vector on a few random Gaussian directions and cuts each projection
into slots; a bucket is a combination of slots. The projection of the gap between a query and its
neighbour is normal with the gap's length as its deviation (the 2-stable property), which gives
the chance that the neighbour lies in a bucket. A query visits the buckets of a table in the order
of that chance until the chances add up to the aimed-for success. Candidates of all tables are
merged, and the best are scored exactly.

Inner products are searched as distances: every row gets one more component that brings all rows
to the same length, which does not change its product with a query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.llm.vectors import (BLOCK, blocks, local_best, matrix, ranked, usable, with_scores,
                                   without_surplus_copies)


class Tables(NamedTuple):
    """Parameters of the index. ``slots`` counts the slots of a projection; the outer two are
    open. ``reach`` is the distance of a neighbour to prepare for, as a share of the vectors'
    length, and ``success`` the chance to meet such a neighbour in one table."""
    tables: int = 4
    directions: int = 2
    slots: int = 4
    reach: float = 1.1
    success: float = 0.8
    seed: int = 11


def _normal_below(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.vectorize(math.erf)(x / math.sqrt(2)))


class Hasher:
    """The hash functions for vectors of one number of components and at most one length."""

    def __init__(self, p: Tables, dim: int, length: float):
        rng = np.random.default_rng((p.seed, dim))
        self.p, self.length = p, length
        self.directions = rng.normal(size=(p.tables, p.directions, dim + 1))
        width = 3.0 * length / p.slots
        inner = (np.arange(1, p.slots) - p.slots / 2) * width
        shift = rng.uniform(-width / 4, width / 4, (p.tables, p.directions, 1))
        self.edges = inner + shift  # table, direction, edge
        self.radix = p.slots ** np.arange(p.directions)

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """The bucket of each row in each table."""
        rest = np.sqrt(np.maximum(self.length ** 2 - (rows ** 2).sum(axis=1), 0))
        at = np.einsum("tkd,nd->ntk", self.directions, np.column_stack([rows, rest]))
        return ((at[..., None] >= self.edges).sum(axis=3) * self.radix).sum(axis=2)

    def probes(self, query: np.ndarray) -> list[tuple[int, int]]:
        """The (table, bucket) pairs that a query visits, best chance first in each table."""
        query = np.append(query * (self.length / np.linalg.norm(query)), 0)
        at = self.directions @ query
        below = _normal_below((self.edges - at[..., None]) / (self.p.reach * self.length))
        chance = np.diff(below, axis=2, prepend=0, append=1)  # table, direction, slot
        out = []
        for table in range(self.p.tables):
            joint = np.ones(1)
            for slot in chance[table][::-1]:
                joint = (joint[:, None] * slot).ravel()
            order = np.argsort(-joint, kind="stable")
            stop = int(np.searchsorted(np.cumsum(joint[order]), self.p.success)) + 1
            out += [(table, int(b)) for b in order[:stop]]
        return out


def rounded_scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products, each query's in a unit of its own, so rounded that equal rows get equal ones.

    What is rounded off is small beside the lengths of query and row, however short they are.
    """
    def scaled(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        power = np.frexp(np.abs(vectors).max(axis=1))[1]
        return np.ldexp(vectors, -power[:, None]), power

    rows, power = scaled(rows)
    return np.ldexp(np.round(scaled(queries)[0] @ rows.T, 12), power)


def search(queries: DataFrame, rows: DataFrame, k: int, parameters: Tables = Tables(),
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """About the ``k`` rows of the largest inner product with each query: ``query_id``, ``rank``
    from 1, ``vec_id`` and the exact ``score``, ties to smaller ids.

    A query is not compared with the row of its own id. Vectors that are null, empty, zero or hold
    a null or non-finite component take no part, and vectors are compared with those of their own
    length only. A query that meets fewer than ``k`` rows in its buckets is compared with all.
    Repeated rows count once; other columns are ignored; without queries or rows the result is
    empty.
    """
    nonzero = F.exists("vector", lambda x: x != 0)
    wanted = usable(queries, id_col, vector_col).where(nonzero).dropDuplicates().checkpoint()
    vectors = without_surplus_copies(usable(rows, id_col, vector_col).where(nonzero)
                                     .dropDuplicates(), k).checkpoint()
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    lengths = {r["dim"]: math.sqrt(r["most"]) * (1 + 1e-9) for r in
               vectors.groupBy("dim").agg(F.max(square).alias("most")).collect()}

    def place(probing: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashers: dict[int, Hasher] = {}
            for batch in batches:
                out = []
                for dim in np.unique(batch.column("dim").to_numpy()).tolist():
                    part = batch.filter(pa.array(batch.column("dim").to_numpy() == dim))
                    if dim not in lengths:
                        continue
                    hasher = hashers.setdefault(dim, Hasher(parameters, dim, lengths[dim]))
                    values = part.column("vector").flatten().to_numpy().reshape(-1, dim)
                    found = ([hasher.probes(v) for v in values] if probing else
                             [list(enumerate(b)) for b in hasher.buckets(values).tolist()])
                    taken = part.take(pa.array([i for i, f in enumerate(found) for _ in f]))
                    table, bucket = zip(*(pair for f in found for pair in f), strict=True)
                    out.append(pa.RecordBatch.from_arrays(
                        [*taken.columns, pa.array(table, pa.int32()), pa.array(bucket, pa.int64())],
                        [*taken.schema.names, "table", "bucket"]))
                yield from out
        return run

    schema = "id bigint, vector array<double>, dim int, table int, bucket bigint"
    keys = ["dim", "table", "bucket"]

    def packed(placed: DataFrame, prefix: str) -> DataFrame:
        sizes = placed.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("number"))
        return blocks(placed.join(sizes, keys), keys, F.col("number"), prefix)

    vectors_at = packed(vectors.mapInArrow(place(False), schema), "v_")
    queries_at = packed(wanted.mapInArrow(place(True), schema), "q_")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                own, asked = matrix(batch, i, "q_")
                ids, values = matrix(batch, i, "v_")
                scores = rounded_scores(asked, values)
                query, row = local_best(scores, ids, own, k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[query]), pa.array(ids[row]), pa.array(scores[query, row])],
                    ["query_id", "vec_id", "score"])

    entry = "query_id bigint, vec_id bigint, score double"
    merged = ranked(queries_at.join(vectors_at, keys).mapInArrow(best, entry).distinct(),
                    k).checkpoint()
    met = merged.groupBy(F.col("query_id").alias("id")).count().where(F.col("count") >= k)
    few = wanted.join(met, "id", "left_anti").checkpoint()
    if not few.isEmpty():
        n = -(-vectors.count() // BLOCK)
        everything = blocks(vectors, ["dim"], F.lit(n), "v_")
        rest = blocks(few, ["dim"], F.lit(-(-few.count() // BLOCK)), "q_").join(everything, "dim")
        merged = merged.join(few.select(F.col("id").alias("query_id")), "query_id", "left_anti"
                             ).unionByName(ranked(rest.mapInArrow(best, entry), k))
    return ranked(with_scores(merged.select("query_id", "vec_id"), wanted, vectors), k)
