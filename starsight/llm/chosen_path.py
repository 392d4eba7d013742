"""Near copies by chosen paths: documents branch by minwise tokens until few are left to compare.

A document is its set of word shingles, its tokens; documents with equal sets are one member.

1. A tree starts with all members. On each level a member chooses the few tokens that come first
   in an order of that tree and level, and follows the branch of each. Similar sets mostly choose a
   token in common, others soon part. Members that are alone on a branch leave it.
2. A branch of few members ends there. A larger one is first compared with its smallest member.
   Those that link to it are one component already; by the triangle inequality they need to go on
   only if the others are near enough. The rest branches again, and what is still too large after
   the last level is dealt in blocks, each pair of which is compared.
3. On a finished branch signatures tell which members may link. Each group of such members is
   compared on the full sets, once, no matter how many branches it was found on.

One tree misses a pair now and then. Independent trees are added until the chance that all of them
miss a pair just at the threshold is below what the wanted recall leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.llm.batches import id_and_text, slices, with_id
from starsight.llm.jaccard_join import components, groups, node_of, shingle_set
from starsight.operators.ordering import materialize

#: Members and tokens of a branch that one task compares.
BRANCH_MEMBERS, BRANCH_TOKENS = 5000, 5_000_000
SIGNATURE = 64
#: Bits of the filter of sets that are needed.
FILTER_BITS = 1 << 24


class Trees(NamedTuple):
    """Shingles of ``words`` words; sets link from ``percent`` of their union in common. A pair at
    that threshold is found with a chance of ``recall``, pairs above it with a greater one."""
    words: int = 4
    percent: int = 80
    recall: float = 1 - 1e-6
    picks: int = 3
    levels: int = 3

    @property
    def count(self) -> int:
        """The number of trees. Two sets part on a level if one of them chooses only tokens that
        the other lacks."""
        own = (100 - self.percent) / (100 + self.percent)
        missed = 1 - (1 - min(2 * own ** self.picks, 1)) ** self.levels
        return max(1, math.ceil(math.log(1 - self.recall) / math.log(missed))) if missed else 1


class Chooser:
    """The orders of the tokens: one per tree and level, and those of the signature."""

    def __init__(self, trees: Trees):
        rng = np.random.default_rng(20)
        self.picks, self.orders = trees.picks, trees.count * trees.levels
        self.flip = rng.integers(0, 1 << 63, max(self.orders, SIGNATURE), np.uint64)
        self.factor = rng.integers(0, 1 << 63, len(self.flip), np.uint64) * np.uint64(2) + np.uint64(1)

    def choose(self, tokens: np.ndarray) -> np.ndarray:
        """The first tokens in each order, one order after the other; short sets repeat theirs."""
        if len(tokens) <= self.picks:
            return np.tile(np.resize(tokens, self.picks), self.orders)
        found = [tokens[np.argpartition((tokens ^ flip) * factor, self.picks)[:self.picks]]
                 for flip, factor in zip(self.flip[:self.orders], self.factor, strict=False)]
        return np.concatenate(found)

    def sign(self, tokens: np.ndarray) -> bytes:
        """One byte of the first token in each order."""
        flip, factor = self.flip[:SIGNATURE, None], self.factor[:SIGNATURE, None]
        least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(tokens), 4096):
            least = np.minimum(least, ((tokens[None, i:i + 4096] ^ flip) * factor).min(axis=1))
        return (least >> np.uint64(8)).astype(np.uint8).tobytes()


def describe(texts: DataFrame, trees: Trees) -> DataFrame:
    """Per document: ``id``, ``node`` (a digest of its set), ``size``, its ``chosen`` tokens and its
    ``signature``. Of equal sets within a task only one states the last two."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chooser, seen = Chooser(trees), set()
        for part in slices(batches):
            node, size, chosen, signature = [], [], [], []
            for text in part.column("text").to_pylist():
                tokens = shingle_set(text, trees.words)
                digest = node_of(tokens)
                fresh = len(tokens) and digest not in seen
                seen.add(digest)
                node.append(digest)
                size.append(len(tokens))
                chosen.append(chooser.choose(tokens).view(np.int64) if fresh else None)
                signature.append(chooser.sign(tokens) if fresh else None)
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(node, pa.int64()), pa.array(size, pa.int64()),
                 pa.array(chosen, pa.list_(pa.int64())), pa.array(signature, pa.binary())],
                ["id", "node", "size", "chosen", "signature"])

    return texts.mapInArrow(run, with_id(
        texts, "id", "node bigint, size bigint, chosen array<bigint>, signature binary"))


def supply_sets(texts: DataFrame, wanted: DataFrame, trees: Trees) -> DataFrame:
    """``node`` and ``tokens`` of all wanted nodes and few others. Texts are read again, so that
    only the sets needed are ever moved."""
    bit = F.pmod("node", F.lit(FILTER_BITS)) + 1
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in wanted.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toLocalIterator():
        bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
    sent = texts.sparkSession.sparkContext.broadcast(bits)

    def supply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = np.unpackbits(sent.value.ravel(), bitorder="little").astype(bool)
        seen: set[int] = set()
        for part in slices(batches):
            found = {}
            for text in part.column("text").to_pylist():
                tokens = shingle_set(text, trees.words)
                node = node_of(tokens)
                if needed[node % FILTER_BITS] and node not in seen:
                    seen.add(node)
                    found[node] = tokens.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())],
                ["node", "tokens"])

    return texts.select("text").mapInArrow(supply, "node bigint, tokens binary").dropDuplicates(
        ["node"])


# -- branching ------------------------------------------------------------------------------

def _branch(members: DataFrame, level: int, trees: Trees) -> DataFrame:
    """The members of the next level's branches, without those that are alone on theirs. Each row
    has the branch's number of ``members`` and ``tokens`` and its ``least`` node."""
    first = (F.col("tree") * trees.levels + level) * trees.picks + 1
    chosen = F.array_distinct(F.slice("chosen", first, F.lit(trees.picks)))
    grown = members.select("tree", "path", "node", "size", F.explode(chosen).alias("token")).select(
        "tree", F.xxhash64("path", "token").alias("path"), "node", "size")
    shared = grown.groupBy("path").agg(
        F.count("*").alias("members"), F.sum("size").alias("tokens"),
        F.min("node").alias("least")).where("members > 1")
    return materialize(grown.join(shared, "path"))


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The Jaccard distance of each pair ``node`` and ``least``, computed on the full sets."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = []
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                apart.append((both, len(a) + len(b) - both))
            both, union = zip(*apart, strict=True) if apart else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("least"), pa.array(both, pa.int64()),
                 pa.array(union, pa.int64())], ["node", "least", "both", "union"])

    return pairs.join(sets.withColumnRenamed("tokens", "a"), "node").join(
        sets.select(F.col("node").alias("least"), F.col("tokens").alias("b")), "least").select(
        "node", "least", "a", "b").mapInArrow(
        measure, "node bigint, least bigint, both bigint, union bigint").withColumn(
        "distance", 1 - F.col("both") / F.col("union"))


def _thin_out(large: DataFrame, texts: DataFrame, trees: Trees) -> tuple[DataFrame, DataFrame]:
    """Links of members with the least node of their branch, and the members that must go on."""
    pairs = materialize(large.where("node != least").select("node", "least").distinct())
    wanted = pairs.select("node").union(pairs.select("least")).distinct()
    sets = materialize(supply_sets(texts, wanted, trees))
    apart = materialize(_distances(pairs, sets).withColumn(
        "linked", 100 * F.col("both") >= trees.percent * F.col("union")))
    placed = large.join(apart, ["node", "least"])
    others = placed.where("not linked").groupBy("path").agg(F.min("distance").alias("nearest"))
    reach = 1 - trees.percent / 100 + 1e-9
    left = placed.join(others, "path").where(~F.col("linked") | (
        F.col("distance") + reach >= F.col("nearest"))).select("tree", "path", "node", "size")
    links = apart.where("linked").select(F.col("node").alias("a"), F.col("least").alias("b"))
    return links, materialize(left)


def _blocks(members: DataFrame) -> DataFrame:
    """Each pair of blocks of a branch that stayed too large, as a branch of its own."""
    sizes = members.groupBy("path").agg(F.greatest(
        F.ceil(2 * F.count("*") / BRANCH_MEMBERS), F.ceil(2 * F.sum("size") / BRANCH_TOKENS))
        .cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("own")
    dealt = members.join(sizes, "path").select(
        "path", "node", own, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return dealt.select(F.xxhash64("path", F.least("own", "other"), F.greatest("own", "other"))
                        .alias("path"), "node")


def grow(nodes: DataFrame, texts: DataFrame, trees: Trees) -> tuple[DataFrame, list[DataFrame]]:
    """The members (``path``, ``node``) of all finished branches, and links found on the way."""
    finished, links = [], []
    members = nodes.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees.count - 1)))
                               ).withColumn("path", F.col("tree").cast("bigint"))
    few = (F.col("members") <= BRANCH_MEMBERS) & (F.col("tokens") <= BRANCH_TOKENS)
    for level in range(trees.levels):
        branches = _branch(members, level, trees)
        finished.append(branches.where(few).select("path", "node"))
        large = branches.where(~few)
        if large.isEmpty():
            break
        found, left = _thin_out(large, texts, trees)
        links.append(found)
        if level + 1 == trees.levels:
            finished.append(_blocks(left))
        else:
            members = left.join(nodes.select("node", "chosen"), "node")
    out = finished[0]
    for more in finished[1:]:
        out = out.union(more)
    return out, links


# -- comparing ------------------------------------------------------------------------------

def may_link(signatures: np.ndarray, percent: int) -> np.ndarray:
    """The group of each member, numbered by one of its members: who may link, directly or through
    others. Six deviations below the expected number of equal bytes are allowed."""
    share = percent / 100
    least = SIGNATURE * share - 6 * math.sqrt(SIGNATURE * share * (1 - share))
    label = np.arange(len(signatures))
    for i in range(1, len(signatures)):
        near = (signatures[:i] == signatures[i]).sum(axis=1) >= least
        found = np.unique(label[:i][near])
        if len(found):
            label[np.isin(label, found)] = label[i] = found[0]
    return label


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each set, numbered by one of its members, on the full sets."""
    label, sizes = np.arange(len(sets)), np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sets = np.split(codes, np.cumsum(sizes)[:-1])
    marked = np.zeros(codes.max() + 1, np.int64)
    for i, own in enumerate(sets):
        small, large = np.minimum(sizes[i], sizes), np.maximum(sizes[i], sizes)
        rest = np.flatnonzero((label != label[i]) & (100 * small >= percent * large))
        rest = rest[rest > i]
        if not len(rest):
            continue
        marked[own] = 1
        both = np.add.reduceat(marked[np.concatenate([sets[j] for j in rest])],
                               np.concatenate([[0], np.cumsum(sizes[rest])[:-1]]))
        marked[own] = 0
        linked = rest[100 * both >= percent * (sizes[i] + sizes[rest] - both)]
        label[np.isin(label, label[linked])] = label[i]
    return label


def compare(branches: DataFrame, nodes: DataFrame, texts: DataFrame, trees: Trees) -> DataFrame:
    """Links (``a``, ``b``) that connect what is linked on any finished branch."""
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for branch, _ in groups(batches, ["path"]):
            node = branch.column("node").to_numpy()
            order = np.argsort(node)
            node = node[order]
            signed = np.frombuffer(b"".join(branch.column("signature").to_pylist()), np.uint8)
            label = may_link(signed.reshape(-1, SIGNATURE)[order], trees.percent)
            rows = np.flatnonzero(np.bincount(label, minlength=len(node))[label] > 1)
            names = {i: xxhash.xxh3_64_intdigest(node[label == i].tobytes()) >> 1
                     for i in np.unique(label[rows]).tolist()}
            yield pa.RecordBatch.from_arrays(
                [pa.array([names[i] for i in label[rows].tolist()], pa.int64()),
                 pa.array(node[rows])], ["family", "node"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family, _ in groups(slices(batches, "tokens"), ["family"]):
            node = family.column("node").to_numpy()
            root = node[link_sets([np.frombuffer(t, np.uint64) for t in
                                   family.column("tokens").to_pylist()], trees.percent)]
            yield pa.RecordBatch.from_arrays([pa.array(node[root != node]),
                                              pa.array(root[root != node])], ["a", "b"])

    families = materialize(
        branches.join(nodes.select("node", "signature"), "node").select("path", "node", "signature")
        .repartition("path").sortWithinPartitions("path")
        .mapInArrow(propose, "family bigint, node bigint").distinct())
    sets = supply_sets(texts, families.select("node").distinct(), trees)
    return families.join(sets, "node").repartition("family").sortWithinPartitions(
        "family").select("family", "node", "tokens").mapInArrow(confirm, "a bigint, b bigint")


def find_near_copies(docs: DataFrame, trees: Trees = Trees(), id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id that is
    reachable from it by links.

    Whole texts count. A null, empty or blank text has no shingles and is its own component.
    Repeated rows are kept and linked; documents without an id link like others but give no
    ``component_id``. Other columns are ignored, an empty table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col)
    described = materialize(describe(texts, trees))
    nodes = materialize(described.where("chosen is not null").drop("id").dropDuplicates(["node"]))
    branches, links = grow(nodes, texts, trees)
    found = compare(branches, nodes, texts, trees)
    for more in links:
        found = found.union(more)
    linked = components(found)

    least = materialize(described.where("size > 0").groupBy("node").agg(F.min("id").alias("own")))
    members = linked.union(linked.select("root", "root").distinct())
    of_root = members.join(least, "node").groupBy("root").agg(F.min("own").alias("smallest"))
    of_node = least.join(members.join(of_root, "root").select("node", "smallest"), "node", "left")
    return described.select("id", "node", "size").join(of_node, "node", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.coalesce("smallest", "own")).otherwise(F.col("id"))
        .alias("component_id"))
