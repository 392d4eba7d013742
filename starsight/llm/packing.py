"""Packing of tokenized documents into training sequences of a fixed length.

The plan is made on the histogram of piece lengths, whose size does not depend on the corpus. A
pattern is a multiset of lengths that fit into one sequence; the configuration linear program asks
for the fewest patterns that hold all pieces. It is not solved but approached greedily: each length
has a weight, a knapsack dynamic program finds the pattern of the greatest weight, and the
lengths which that pattern serves lose a little of it. No choice is revised. Pattern counts are
then rounded down, and what is left over is packed best fit, longest first, by the same histogram.

Pieces are numbered within their length, and the plan says which numbers of a length lie in which
pattern. Every piece thus finds its sequence and its place there alone. Full pieces need no plan: each
is a sequence.
"""

from __future__ import annotations

import bisect
import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsight.llm.batches import id_and_text, slices, with_id
from starsight.llm.byte_bpe import PATTERN
from starsight.llm.token_counts import shown_bytes

#: Pieces of one length that are numbered together in a small corpus.
GROUP_PIECES = 500


def load_tokenizer(definition: str) -> tiktoken.Encoding:
    """The encoder of a ``tokenizers`` file with a byte-level BPE model and no normalizer.

    Its vocabulary in the order of its ids is a rank table, which ``tiktoken`` applies several
    times faster with the same ids. Special tokens inside texts count as such, as the file says.
    """
    spec = json.loads(definition)
    byte_of = {chr(shown): byte for byte, shown in shown_bytes().items()}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


#: White space that the fast encoder's pattern search may give up on.
_LONG_BLANK = re.compile(r"\s{10000}")


class Tokenizer:
    """Gives the ids of texts: fast, and by the ``tokenizers`` library where white space is long."""

    def __init__(self, definition: str):
        self.fast = load_tokenizer(definition)
        self.definition = definition
        self.library: tokenizers.Tokenizer | None = None

    def encode(self, text: str) -> np.ndarray:
        if not _LONG_BLANK.search(text):
            return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4")
        if self.library is None:
            self.library = tokenizers.Tokenizer.from_str(self.definition)
            self.library.no_truncation()
            self.library.no_padding()
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")


@lru_cache(maxsize=1)
def _tokenizer(definition: Broadcast) -> Tokenizer:
    """One tokenizer per Python worker."""
    return Tokenizer(definition.value)


def cut_into_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int,
                    id_col: str = "doc_id", text_col: str = "text",
                    with_ids: bool = False) -> DataFrame:
    """The pieces of every document: its id, ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    if asked for, ``ids``.

    A document is its token ids and then ``end_id``. One of more than ``capacity`` ids is cut so
    that every piece but the first is full.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8"))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for part in slices(batches):
            rows, owner = [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                ids = tokenizer.encode(text).tobytes() + end
                size = len(ids) // 4
                stops = list(range(size, 0, -capacity))[::-1]
                for piece, (start, stop) in enumerate(zip([0, *stops], stops, strict=False)):
                    data = ids[start * 4:stop * 4]
                    rows.append((piece, start, stop - start, zlib.crc32(data), data))
                    owner.append(i)
            piece, start, length, crc, data = zip(*rows, strict=True)
            columns = [part.column("id").take(pa.array(owner)), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            if with_ids:
                offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(
                    pa.array(offsets), pa.array(np.frombuffer(b"".join(data), "<i4"))))
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = with_id(docs, id_col, "piece int, start bigint, length bigint, ids_crc32 bigint"
                     + (", ids array<int>" if with_ids else ""))
    names = schema.fieldNames()
    return id_and_text(docs, id_col, text_col).mapInArrow(cut, schema)


# -- the plan -------------------------------------------------------------------------------

Pattern = tuple[tuple[int, int], ...]  # (length, how often), longest first


def heaviest_pattern(lengths: np.ndarray, weights: np.ndarray, capacity: int) -> Pattern:
    """The pattern of the greatest total weight, by dynamic programming over the room used."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        fit = fitting[room]
        value = best[room - lengths[:fit]] + weights[:fit]
        at = int(value.argmax())
        if value[at] > best[room - 1]:
            best[room], choice[room] = value[at], at
        else:
            best[room] = best[room - 1]
    taken: Counter[int] = Counter()
    room = capacity
    while room >= lengths[0]:
        if choice[room] < 0:
            room -= 1
            continue
        taken[int(lengths[choice[room]])] += 1
        room -= int(lengths[choice[room]])
    return tuple(sorted(taken.items(), reverse=True))


def solve_configurations(histogram: dict[int, int], capacity: int,
                         rate: float = 0.05, power: float = 1.1) -> dict[Pattern, float]:
    """Fractional pattern counts that cover the histogram, chosen greedily by weight.

    Weights start a little above the room that a length takes, which is the dual solution of a
    perfect packing, so that long pieces are placed while short ones can still fill gaps. Each
    round uses the heaviest pattern as often as the scarcest of its lengths allows and lowers the
    weight of its lengths by the share of their pieces it serves. A length that is served in full
    leaves, so there are at most as many rounds as lengths.
    """
    lengths = np.array(sorted(histogram))
    need = np.array([histogram[n] for n in lengths.tolist()], float)
    left, weights = need.copy(), (lengths / capacity) ** power
    used: Counter[Pattern] = Counter()
    while len(lengths):
        pattern = heaviest_pattern(lengths, weights, capacity)
        rows = np.searchsorted(lengths, [n for n, _ in pattern])
        times = np.array([k for _, k in pattern])
        count = (left[rows] / times).min()
        used[pattern] += count
        left[rows] -= count * times
        weights[rows] *= np.exp(-rate * count * times / need[rows])
        keep = left > 1e-9 * need
        lengths, need, left, weights = (x[keep] for x in (lengths, need, left, weights))
    return used


def best_fit(histogram: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Patterns for a histogram, longest first, each sequence filled with what fits best.

    Equal sequences are made together, so the work depends on the number of lengths, not on the
    number of pieces.
    """
    left = {n: k for n, k in histogram.items() if k}
    lengths = sorted(left)
    made: Counter[Pattern] = Counter()
    while lengths:
        room, pattern, last = capacity, [], len(lengths)
        while last and room >= lengths[0]:
            last = min(bisect.bisect_right(lengths, room), last) - 1
            n = lengths[last]
            k = min(room // n, left[n])
            pattern.append((n, k))
            room -= n * k
        times = min(left[n] // k for n, k in pattern)
        made[tuple(pattern)] += times
        for n, k in pattern:
            left[n] -= k * times
            if not left[n]:
                lengths.remove(n)
    return made


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """How often to use which pattern so that every piece of the histogram has its place.

    Full pieces fill a sequence each. For the others the counts of the linear program are rounded
    down, most used patterns first, and best fit places the few pieces left over.
    """
    left = {n: k for n, k in histogram.items() if n < capacity}
    made: Counter[Pattern] = Counter()
    for pattern, times in sorted(solve_configurations(left, capacity).items(),
                                 key=lambda item: -item[1]):
        times = min(int(times), *(left[n] // k for n, k in pattern))
        if times:
            made[pattern] += times
            for n, k in pattern:
                left[n] -= k * times
    made += best_fit(left, capacity)
    if histogram.get(capacity):
        made[((capacity, 1),)] += histogram[capacity]
    return sorted(made.items())


class Places:
    """For each length, the places of its pieces in the order of their numbers."""

    def __init__(self, plan: list[tuple[Pattern, int]]):
        self.of: dict[int, list[tuple[int, int, int, int]]] = {}
        ends: dict[int, int] = {}
        sequence = 0
        for pattern, times in plan:
            offset = 0
            for n, k in pattern:
                first = ends.get(n, 0)
                self.of.setdefault(n, []).append((first, k, sequence, offset))
                ends[n] = first + k * times
                offset += n * k
            sequence += times
        self.table = {n: np.array(rows).T for n, rows in self.of.items()}

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The sequence and the offset there of the pieces with these lengths and numbers."""
        sequence, offset = np.empty_like(number), np.empty_like(number)
        for n in np.unique(length).tolist():
            rows = length == n
            first, k, start, at = self.table[n]
            i = np.searchsorted(first, number[rows], side="right") - 1
            within = number[rows] - first[i]
            sequence[rows] = start[i] + within // k[i]
            offset[rows] = at[i] + within % k[i] * n
        return sequence, offset


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: its id, ``piece``, ``start`` (ids of the document before
    it), ``length``, ``ids_crc32``, with ``with_ids`` its ``ids``, and its place: ``sequence_id``
    and ``offset``.

    A null or empty text is a document of ``end_id`` alone. Repeated rows are packed each, other
    columns are ignored, an empty table gives an empty result. Pieces are checkpointed after
    tokenizing, so texts are read once.
    """
    pieces = cut_into_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col,
                             with_ids).checkpoint()
    # Negative numbers, which no planned sequence has; the checkpoint keeps them stable.
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"))
    short, histogram = number_pieces(pieces.where(F.col("length") < capacity),
                                     [id_col, "piece", "ids_crc32"])
    places = docs.sparkSession.sparkContext.broadcast(Places(plan_sequences(histogram, capacity)))
    kept, names = pieces.columns, full.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = places.value.find(*(batch.column(c).to_numpy() for c in ("length", "number")))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), *map(pa.array, found)], names)

    return short.mapInArrow(place, full.schema).unionByName(full)


def number_pieces(pieces: DataFrame, keys: list[str],
                  least: int = GROUP_PIECES) -> tuple[DataFrame, dict[int, int]]:
    """The pieces with their ``number`` from 0 among those of their ``length``, in any order, and how
    many there are of each length.

    A length of many pieces is numbered in groups. Their size is ``least`` and the square root of the
    number of all pieces, so the groups and their number grow alike. Only the sizes of the groups reach
    Spark's driver.
    """
    spark = pieces.sparkSession
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    together = least + math.isqrt(sum(histogram.values()))
    groups = spark.createDataFrame([(n, -(-k // together)) for n, k in histogram.items()],
                                   "length bigint, groups bigint")
    dealt = pieces.join(F.broadcast(groups), "length").withColumn(
        "group", F.pmod(F.xxhash64(*keys), "groups"))
    before, total = [], Counter()
    for length, group, count in sorted(dealt.groupBy("length", "group").count().collect()):
        before.append((length, group, total[length]))
        total[length] += count
    starts = spark.createDataFrame(before, "length bigint, group bigint, before bigint")
    order = Window.partitionBy("length", "group").orderBy(*keys)
    numbered = dealt.withColumn("place", F.row_number().over(order)).join(
        starts, ["length", "group"])
    return numbered.select(*pieces.columns, (F.col("before") + F.col("place") - 1).alias("number")
                           ), histogram
