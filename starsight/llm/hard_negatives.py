"""Hard negatives for contrastive training: rows of another label almost as near as the positives.

Nearness is the inner product. Rows are dealt into buckets of similar length, and each bucket keeps
sorted lists of the coordinates of its vectors, all brought to length one. For a row to reach a
given product with an anchor, its angle to the anchor must be small enough, and so must the gap of
the two in every coordinate. A bucket therefore looks up the feasible range in the lists of the few
coordinates that matter most to the anchor, intersects what it finds, and computes only the
remaining products. The least product of interest rises with every bucket that an anchor has met;
long vectors come first, so short ones are often passed over as a whole.

First each anchor finds its positives, the nearest rows of its own label. Their products set the
windows in which the nearest rows of other labels are then searched in the same way. Anchors meet
rows in blocks, and no task holds more than one block of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.llm.vectors import usable
from starsight.operators.ordering import materialize

#: The longest vector of a bucket is at most this many times as long as the shortest.
LENGTH_RATIO = 1.1
BUCKET_ROWS, ANCHOR_ROWS = 2048, 256
#: Coordinates whose lists are looked up for an anchor.
FOCUS = 4
_SLACK = 1e-9


class Bucket:
    """Vectors of similar length with a sorted list for each coordinate that was asked for."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.sqrt((vectors ** 2).sum(axis=1))
        self.longest = lengths.max()
        self.units = vectors / np.where(lengths > 0, lengths, 1)[:, None]
        self.sorted_list = lru_cache(maxsize=None)(self._sort)

    def _sort(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(self.units[:, coordinate], kind="stable")
        return order, self.units[order, coordinate]

    def reaching(self, anchor: np.ndarray, least: float) -> np.ndarray:
        """The rows whose product with the anchor can be ``least`` or more."""
        length = np.sqrt((anchor ** 2).sum())
        if least <= 0:
            return np.arange(len(self.vectors))
        if least > length * self.longest * (1 + _SLACK):
            return np.empty(0, np.int64)
        widest = np.arccos(min(least / (length * self.longest), 1))
        unit = anchor / length
        focus = np.argsort(-np.abs(unit), kind="stable")[:FOCUS]
        angle = np.arccos(np.clip(unit[focus], -1, 1))
        low = np.cos(np.minimum(angle + widest, np.pi)) - _SLACK
        high = np.cos(np.maximum(angle - widest, 0)) + _SLACK
        hits = np.zeros(len(self.vectors), np.int8)
        for coordinate, a, b in zip(focus.tolist(), low, high, strict=True):
            order, values = self.sorted_list(coordinate)
            hits[order[np.searchsorted(values, a):np.searchsorted(values, b, side="right")]] += 1
        return np.flatnonzero(hits == len(focus))


class Best:
    """The best ``k`` scores and ids found so far in one window of an anchor's scores.

    The ends of a window are percentages of whole scores, so a hundred times a score is compared.
    """

    def __init__(self, k: int, low: float, high: float):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.empty(0), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        """No lower score can enter any more."""
        low = self.low / 100
        return max(low, self.scores[-1]) if len(self.scores) == self.k else low

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (100 * scores >= self.low) & (100 * scores <= self.high)
        scores = np.concatenate([self.scores, scores[inside]])
        ids = np.concatenate([self.ids, ids[inside]])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def _matrix(column: pa.ListArray, row: int, count: int) -> np.ndarray:
    """The vectors in one row of a packed column."""
    return column[row].values.flatten().to_numpy(zero_copy_only=False).reshape(count, -1)


def _packed(rows: DataFrame, keys: list[str], size: int, fields: list[str]) -> DataFrame:
    """One row per key and block of about ``size`` rows, with a list of each field."""
    counts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    return rows.join(counts, keys).groupBy(*keys, block).agg(
        F.collect_list(F.struct(*fields)).alias("rows")).select(
        *keys, "block", *(F.col("rows")[f].alias(f) for f in fields))


def _search(anchors: DataFrame, buckets: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best ``k`` rows in each window: ``anchor_id``, ``window``, ``rank``, ``id``, ``score``.

    ``anchors`` has ``id``, ``dim``, ``label``, ``vector`` and ``windows`` of (``name``, ``low``,
    ``high``); only rows with the anchor's label take part, or only rows with another one.
    """
    asked = _packed(anchors, ["dim"], ANCHOR_ROWS, ["id", "label", "vector", "windows"])
    asked = materialize(asked.select("dim", F.col("block").alias("ask"), *(
        F.col(c).alias(f"a_{c}") for c in ("id", "label", "vector", "windows"))))
    last = asked.agg(F.max("ask")).first()[0] or 0
    pairs = buckets.withColumn("ask", F.explode(F.sequence(F.lit(0), F.lit(last)))).join(
        asked, ["dim", "ask"]).sortWithinPartitions("dim", "ask", F.desc("length"))

    def windows_of(batch: pa.RecordBatch, i: int) -> list[list[tuple[int, Best]]]:
        return [[(w["name"], Best(k, w["low"], w["high"])) for w in own]
                for own in batch.column("a_windows")[i].as_py()]

    def written(ids: list[int], found: list[list[tuple[int, Best]]]) -> pa.RecordBatch:
        rows = [(a, name, row, score) for a, own in zip(ids, found, strict=True)
                for name, best in own for row, score in zip(best.ids, best.scores, strict=True)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        return pa.RecordBatch.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.float64())],
            ["anchor_id", "window", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, anchor_ids, found = None, [], []
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.column("dim")[i].as_py(), batch.column("ask")[i].as_py()
                if block != current:
                    yield written(anchor_ids, found)
                    current, found = block, windows_of(batch, i)
                    anchor_ids = batch.column("a_id")[i].as_py()
                    own_labels = batch.column("a_label")[i].as_py()
                    vectors = _matrix(batch.column("a_vector"), i, len(anchor_ids))
                ids = batch.column("id")[i].values.to_numpy()
                labels = batch.column("label")[i].values.to_numpy()
                bucket = Bucket(_matrix(batch.column("vector"), i, len(ids)))
                for anchor, vector, label, own in zip(anchor_ids, vectors, own_labels, found,
                                                      strict=True):
                    rows = bucket.reaching(vector, min(best.least for _, best in own))
                    rows = rows[((labels[rows] == label) == same_label) & (ids[rows] != anchor)]
                    scores = bucket.vectors[rows] @ vector
                    for _, best in own:
                        best.add(scores, ids[rows])
        yield written(anchor_ids, found)

    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return pairs.mapInArrow(run, "anchor_id bigint, window bigint, id bigint, score double"
                            ).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= k)


def _usable_rows(rows: DataFrame, id_col: str, label_col: str, vector_col: str) -> DataFrame:
    """``id``, ``label``, ``vector`` and ``dim``, one row per id."""
    known = rows.where(rows[id_col].isNotNull() & rows[label_col].isNotNull()).select(
        F.struct(rows[id_col].cast("bigint").alias("id"),
                 rows[label_col].cast("bigint").alias("label")).alias("row"), rows[vector_col])
    return usable(known, "row", vector_col).groupBy("id.id").agg(
        F.min(F.struct("id.label", "vector", "dim")).alias("least")).select("id", "least.*")


def mine(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3,
         floor: int = 50, ceiling: int = 95, id_col: str = "vec_id", label_col: str = "label",
         vector_col: str = "embedding") -> DataFrame:
    """For each anchor and each of its ``positives``, the nearest ``negatives`` whose score lies
    between ``floor`` and ``ceiling`` percent of the positive's: ``anchor_id``, ``positive_id``,
    ``rank`` from 1, ``negative_id``, ``positive_score`` and ``negative_score``.

    Scores are inner products, and components must be whole numbers whose products add up to less
    than 2^46, so that scores are exact. Ties go to the smaller id, and an anchor is never its own
    positive. Rows without an id or a label, and vectors that are null, empty or hold a null or
    non-finite component, take no part; vectors are compared with those of their own length only.
    Of rows with one id the one with the smallest label, then vector, counts. An anchor without
    positives, and a positive with a score below 0, gives no rows. Other columns are ignored;
    without anchors or rows the result is empty.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    length = F.floor(F.log(F.greatest(square, F.lit(1e-300))) / (2 * float(np.log(LENGTH_RATIO))))
    buckets = materialize(_packed(
        _usable_rows(rows, id_col, label_col, vector_col).withColumn("length", length),
        ["dim", "length"], BUCKET_ROWS, ["id", "label", "vector"]))
    asking = materialize(_usable_rows(anchors, id_col, label_col, vector_col))

    anything = F.array(F.struct(F.lit(0).cast("bigint").alias("name"),
                                F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = materialize(_search(asking.withColumn("windows", anything), buckets, positives, True))
    windows = near.where("score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(
        F.struct(F.col("id").alias("name"), (floor * F.col("score")).alias("low"),
                 (ceiling * F.col("score")).alias("high"))).alias("windows"))
    hard = _search(asking.join(windows, "id"), buckets, negatives, False)
    return hard.select("anchor_id", F.col("window").alias("positive_id"), "rank",
                       F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        near.select("anchor_id", F.col("id").alias("positive_id"),
                    F.col("score").alias("positive_score")), ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
