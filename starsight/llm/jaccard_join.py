"""Exact Jaccard join of documents on word shingles, by pivots and the triangle inequality.

The Jaccard distance of two shingle sets is a metric. Documents are gathered in regions around
pivots, every region is joined on its own, and what is linked anywhere is one component:

1. Documents of equal sets become one node. Shingles have a global order, rare ones first (by a
   count table of fixed size), and two sets at the threshold must share a shingle among the first
   few of both. The nodes that share such a shingle lie in the region of its pivot, the smallest
   node among them. A node near several pivots is replicated to each of their regions, so every
   pair that can link meets in one region at least.
2. Each set also has a sketch, its number of shingles in each of a few cells. The city-block
   distance of two sketches is at most the number of shingles by which the sets differ. Nodes
   whose sketch is too far from all others of their region leave it, before any set is moved.
3. A region is ordered by the distance to its pivot. Nodes linked to the pivot are one component
   and need no comparison among themselves. Each other node becomes the next pivot of what is
   left, and meets only the nodes whose distance to the first pivot differs by no more than the
   threshold: by the triangle inequality no other can link.
4. The links of all regions are contracted to components.

A region too large for one task is dealt in blocks, and each pair of blocks is joined as a region.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsight.llm.batches import id_and_text, slices, with_id

#: Buckets of the table of shingle counts, and how many are sent in one row.
COUNTERS, COUNTERS_IN_ROW = 1 << 21, 1 << 14
#: Bits of the filter of documents whose sets are needed.
FILTER_BITS = 1 << 24
#: Nodes of a region that are compared by their sketches; larger regions keep all.
SKETCHED_NODES = 20_000
#: Shingles of a region that one task takes.
REGION_SHINGLES = 4_000_000

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Rule(NamedTuple):
    """Shingles of ``words`` words; sets link from ``percent`` of their union in common."""
    words: int = 5
    percent: int = 80

    def prefix(self, size: int) -> int:
        """How many first shingles must hold a common one, for any link of a set of this size."""
        return size - -(-size * self.percent // 100) + 1


def shingle_set(text: str, words: int) -> np.ndarray:
    """The sorted distinct shingle hashes of a text, A-Z in lower case, cut at ASCII white space.

    A text of fewer words is one shingle, a text without words has none.
    """
    found = text.encode().lower().split()
    if not found:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(hashed))
    out = np.full(len(hashed) - width + 1, width, np.uint64)
    for i in range(width):
        out = out * _MULTIPLIER + hashed[i:len(hashed) - width + 1 + i]
    out ^= out >> np.uint64(31)
    out *= _MULTIPLIER
    out ^= out >> np.uint64(29)
    return np.unique(out)


def node_of(shingles: np.ndarray) -> int:
    """The node of a shingle set: a digest of it."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) >> 1


# -- counts and regions ---------------------------------------------------------------------

def count_shingles(texts: DataFrame, rule: Rule) -> np.ndarray:
    """How many documents hold a shingle of each bucket, counted over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int32)
        for part in slices(batches):
            found = [shingle_set(t, rule.words) for t in part.column("text").to_pylist()]
            total += np.bincount((np.concatenate(found) % np.uint64(COUNTERS)).astype(np.int64),
                                 minlength=COUNTERS).astype(np.int32)
        rows = total.reshape(-1, COUNTERS_IN_ROW)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(rows)), pa.int32()), pa.array([r.tobytes() for r in rows])],
            ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*batch.to_pydict().values(), strict=True):
                row = np.frombuffer(counts, np.int32)
                sums[part] = sums[part] + row if part in sums else row
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([r.tobytes() for r in sums.values()],
                                                  pa.binary())], ["part", "counts"])

    schema = "part int, counts binary"
    out = np.zeros((COUNTERS // COUNTERS_IN_ROW, COUNTERS_IN_ROW), np.int32)
    for row in texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(
            add, schema).collect():
        out[row.part] = np.frombuffer(row.counts, np.int32)
    return out.ravel()


def first_shingles(shingles: np.ndarray, counts: np.ndarray, rule: Rule) -> np.ndarray:
    """The first shingles of a set in the global order: by count, then by hash."""
    seen = counts[(shingles % np.uint64(len(counts))).astype(np.int64)]
    return shingles[np.argsort(seen, kind="stable")[:rule.prefix(len(shingles))]]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The number of shingles in each cell; 64 cells or, for large sets, one per 8 shingles."""
    cells = 1 << max(6, (len(shingles) // 8).bit_length())
    counts = np.bincount((shingles & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.minimum(counts, 255).astype(np.uint8)


def describe(texts: DataFrame, counts: np.ndarray, rule: Rule) -> DataFrame:
    """Per document: ``id``, ``node`` (a digest of its set), ``size``, its ``first`` shingles and
    its ``sketch``.

    Of equal sets within a task only one states the last two.
    """
    sent = texts.sparkSession.sparkContext.broadcast(counts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches):
            node, size, first, sketches = [], [], [], []
            for text in part.column("text").to_pylist():
                found = shingle_set(text, rule.words)
                digest = node_of(found)
                fresh = len(found) and digest not in seen
                seen.add(digest)
                node.append(digest)
                size.append(len(found))
                first.append(first_shingles(found, sent.value, rule).view(np.int64)
                             if fresh else None)
                sketches.append(sketch(found).tobytes() if fresh else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(node, pa.int64()), pa.array(size, pa.int64()),
                 pa.array(first, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
                ["id", "node", "size", "first", "sketch"])

    return texts.mapInArrow(run, with_id(
        texts, "id", "node bigint, size bigint, first array<bigint>, sketch binary"))


def can_link(sizes: np.ndarray, sketches: list[np.ndarray], rule: Rule) -> np.ndarray:
    """Which sets of a region may link with another, as far as their sketches tell."""
    by_cells: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    cells = np.array([len(s) for s in sketches])
    for n in np.unique(cells).tolist():
        rows = np.flatnonzero(cells == n)
        by_cells[n] = rows, np.stack([sketches[i] for i in rows]).astype(np.int32)
    most = (100 - rule.percent) / (100 + rule.percent)  # differing shingles, by both sizes
    kept = np.zeros(len(sizes), bool)
    for i in range(len(sizes)):
        if kept[i]:
            continue
        own = sketches[i].astype(np.int32)
        for n, (rows, matrix) in by_cells.items():
            if not len(own) // 2 <= n <= len(own) * 2:
                continue  # their sizes are too different
            few = min(n, len(own))
            apart = np.abs(matrix.reshape(len(rows), -1, few).sum(axis=1)
                           - own.reshape(-1, few).sum(axis=0)).sum(axis=1)
            near = rows[apart <= most * (sizes[rows] + sizes[i]) + 1e-6]
            near = near[near != i]
            if len(near):
                kept[near] = kept[i] = True
    return kept


def place_in_regions(described: DataFrame, rule: Rule) -> DataFrame:
    """The regions of every node that may link with another: ``region``, ``node``, ``size`` and
    ``id``, a document with that set."""
    held = described.select("node", F.explode("first").alias("shingle"))
    of_shingle = Window.partitionBy("shingle")
    regions = held.select("node", F.min("node").over(of_shingle).alias("region"),
                          F.max("node").over(of_shingle).alias("last")).where(
        "region < last").select("region", "node").distinct()
    nodes = described.where("sketch is not null").select(
        "node", "size", "id", "sketch").dropDuplicates(["node"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, whole in groups(batches, ["region"], SKETCHED_NODES):
            if whole:
                sketches = [np.frombuffer(s, np.uint8) for s in group.column("sketch").to_pylist()]
                group = group.filter(pa.array(can_link(group.column("size").to_numpy(), sketches,
                                                       rule)))
            if group.num_rows:
                yield from group.drop_columns(["sketch"]).to_batches()

    return regions.join(nodes, "node").select("region", "node", "size", "id", "sketch").repartition(
        "region").sortWithinPartitions("region").mapInArrow(choose, StructType(
            StructType.fromDDL("region bigint, node bigint, size bigint").fields
            + [described.schema["id"]]))


def groups(batches: Iterator[pa.RecordBatch], keys: list[str],
           most: int | None = None) -> Iterator[tuple[pa.Table, bool]]:
    """The rows of each key and whether they are all of them, from batches in which equal keys
    follow each other.

    A key of more than ``most`` rows comes in parts, so that memory stays bounded.
    """
    open_group: list[pa.RecordBatch] = []
    last, held, whole = None, 0, True
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            key = values[:, start].tolist()
            if key != last:
                if open_group:
                    yield pa.Table.from_batches(open_group), whole
                open_group, held, whole = [], 0, True
            last = key
            open_group.append(batch.slice(start, stop - start))
            held += stop - start
            if most is not None and held > most:
                whole = False
                yield pa.Table.from_batches(open_group), whole
                open_group, held = [], 0
    if open_group:
        yield pa.Table.from_batches(open_group), whole


# -- joining a region -----------------------------------------------------------------------

def join_region(sets: list[np.ndarray], rule: Rule) -> np.ndarray:
    """The component of each set, numbered by one of its members."""
    label = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    marked = np.zeros(codes.max() + 1, np.int32)

    def common(pivot: int, low: int, high: int) -> np.ndarray:
        own = codes[starts[pivot]:starts[pivot + 1]]
        marked[own] = 1
        found = np.add.reduceat(marked[codes[starts[low]:starts[high]]],
                                starts[low:high] - starts[low])
        marked[own] = 0
        return found

    # Order the region by the distance to its first pivot.
    shared = common(0, 0, len(sets))
    distance = 1 - shared / (sizes + sizes[0] - shared)
    order = np.argsort(distance, kind="stable")
    distance, sizes = distance[order], sizes[order]
    codes = np.concatenate([codes[starts[i]:starts[i + 1]] for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    reach = 1 - rule.percent / 100 + 1e-9
    near = int(np.searchsorted(distance, reach, side="right"))
    label[:near] = 0
    for pivot in range(near, len(sets)):
        low = int(np.searchsorted(distance, distance[pivot] - reach))
        if low == pivot:
            continue
        both = common(pivot, low, pivot)  # later ones meet this node when they are pivots
        linked = 100 * both >= rule.percent * (sizes[low:pivot] + sizes[pivot] - both)
        joined = np.unique(label[low:pivot][linked])
        if len(joined):
            label[np.isin(label, joined)] = joined[0]
            label[pivot] = joined[0]
    out = np.empty(len(sets), np.int64)
    out[order] = order[label]
    return out


def join_regions(members: DataFrame, rule: Rule) -> DataFrame:
    """Links (``a``, ``b``) that connect the components of each region. ``members`` holds
    ``region``, ``low``, ``high``, ``node`` and ``shingles``, sorted by region within partitions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for group, _ in groups(slices(batches, "shingles"), ["region", "low", "high"]):
            if group.num_rows > 1:
                nodes = group.column("node").to_numpy()
                root = nodes[join_region([np.frombuffer(x, np.uint64) for x in
                                          group.column("shingles").to_pylist()], rule)]
                found.append(np.stack([nodes, root])[:, root != nodes])
        if found:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.concatenate(found, axis=1))),
                                             ["a", "b"])

    return members.mapInArrow(run, "a bigint, b bigint")


# -- components -----------------------------------------------------------------------------

def components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of some link is connected with.

    Alternates two steps until nothing changes: each node links its larger neighbours, then its
    smaller ones, to the smallest node it knows. Links become stars in a number of rounds that
    grows with the logarithm of the longest chain.
    """
    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                     .first())

    def relink(edges: DataFrame, both_ways: bool) -> DataFrame:
        if both_ways:
            edges = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn(
            "least", F.least("a", "least"))
        out = edges.join(least, "a")
        if both_ways:
            return out.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        own = least.select("a", F.col("least").alias("b"))
        return out.select(F.col("b").alias("a"), F.col("least").alias("b")).where(
            "a > b").union(own).distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        "a > b").distinct().checkpoint()
    before = state(edges)
    while before[0]:
        edges = relink(relink(edges, True), False).checkpoint()
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def find_components(docs: DataFrame, rule: Rule = Rule(), id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id that is
    reachable from it by links.

    Whole texts count. A null, empty or blank text has no shingles and is its own component.
    Repeated rows are kept and linked, other columns are ignored, an empty table gives an empty
    result. Texts are read three times and never shuffled.
    """
    texts = id_and_text(docs, id_col, text_col)
    described = describe(texts, count_shingles(texts, rule), rule).checkpoint()
    regions = place_in_regions(described, rule).checkpoint()
    joined = components(join_regions(_members(texts, regions, rule), rule))

    roots = described.select("id", "node", "size").join(joined, "node", "left").withColumn(
        "root", F.coalesce("root", "node"))
    smallest = roots.where("size > 0").groupBy("root").agg(F.min("id").alias("smallest"))
    return roots.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))


def _members(texts: DataFrame, regions: DataFrame, rule: Rule) -> DataFrame:
    """Every node of every region with its shingles, which one document per node supplies."""
    spark = texts.sparkSession
    suppliers = regions.select(
        F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).cast("int").alias("bit")).distinct()

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[batch.column("bit").to_numpy()] = True
        yield pa.RecordBatch.from_pydict({"bits": [np.packbits(bits).tobytes()]})

    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in suppliers.coalesce(8).mapInArrow(set_bits, "bits binary").toLocalIterator():
        wanted |= np.frombuffer(row.bits, np.uint8)
    sent = spark.sparkContext.broadcast(wanted)

    def supply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(sent.value).astype(bool)
        for part in slices(batches):
            part = part.filter(pa.array(bits[part.column("bit").to_numpy()]))
            sets = [shingle_set(t, rule.words) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(node_of, sets), pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    # Documents of one id, or of none, can supply a set more than once.
    sets = texts.select("text", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)).cast("int").alias(
        "bit")).mapInArrow(supply, "node bigint, shingles binary").dropDuplicates(["node"])
    large = regions.groupBy("region").agg(
        F.ceil(F.sum("size") / REGION_SHINGLES).cast("int").alias("blocks")).where("blocks > 1")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = regions.join(large, "region", "left").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1))).select(
        "region", "node", block.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("region", F.least("own", "other").alias("low"),
                         F.greatest("own", "other").alias("high"), "node")
    return (dealt.join(sets, "node").repartition("region", "low", "high")
            .sortWithinPartitions("region", "low", "high"))
