"""A Merkle manifest of a dataset: one digest over all rows, and for each row a proof that it belongs.

Rows are leaves, in the order of their keys within groups. In each group two nodes in a row become
one node of the next level until one is left, the group's subroot; a node without a partner is
hashed alone. The subroots, in the order of their groups, become the root in the same way.

A level is kept as one string: the hexadecimal digests of an aligned block of nodes, one after the
other. Parents are the digests of substrings of twice a digest's width, and a node's siblings are
the substrings on both sides of it. The top node of each block is a leaf of the next tree up, so
every step groups rows by blocks of a fixed size, and no task ever holds a group.

Only digests are shuffled, never the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsight.operators.ordering import materialize, ordered_prefix

WIDTH = 64  # characters of a digest
#: Levels of a block, which holds two to that power nodes.
BLOCK_LEVELS = 8


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value's length in bytes, a colon and the value; ``-`` for null."""
    written = []
    for value in values:
        text = value.cast("string")
        written.append(F.coalesce(
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*written), 256)


def siblings(proof: Column) -> Column:
    """All sibling digests of a proof in one string, lowest level first, left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it is the dataset's if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(
        F.concat(step["left"], node, step["right"]), 256))


def _parents(level: Column) -> Column:
    """The next level up, as one string."""
    last = F.floor((F.octet_length(level) - 1) / (2 * WIDTH)).cast("int")
    return F.array_join(F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(
        F.substring(level, i * (2 * WIDTH) + 1, F.lit(2 * WIDTH)), 256)), "")


def _with_levels(blocks: DataFrame) -> DataFrame:
    """Add ``level_0``, the nodes of a block, up to its last level, the block's ``top``, and its
    ``height``. Only block 0 can be the only one of its tree, and only then it may end early."""
    size = F.size("members")
    blocks = blocks.withColumn("height", F.when(F.col("block") > 0, BLOCK_LEVELS).when(
        size == 1, 0).otherwise(F.length(F.bin((size - 1).cast("bigint")))))
    blocks = blocks.withColumn("level_0", F.array_join(F.col("members.node"), ""))
    for n in range(1, BLOCK_LEVELS + 1):
        below = F.col(f"level_{n - 1}")
        blocks = blocks.withColumn(f"level_{n}", F.when(F.col("height") >= n, _parents(below))
                                   .otherwise(below))
    return blocks.withColumnRenamed(f"level_{BLOCK_LEVELS}", "top")


def _steps(index: Column) -> Column:
    """The siblings of a node in each level of its block."""
    at = F.pmod(index, F.lit(1 << BLOCK_LEVELS)).cast("int")
    steps = []
    for n in range(BLOCK_LEVELS):
        place = F.shiftright(at, n)
        left_start = (place - 1) * WIDTH + 1
        odd = place % 2 == 1
        level, width = F.col(f"level_{n}"), F.lit(WIDTH)
        steps.append(F.struct(
            F.when(odd, F.substring(level, left_start, width)).otherwise("").alias("left"),
            F.when(odd, "").otherwise(F.substring(level, left_start + 2 * WIDTH, width))
            .alias("right")))
    return F.slice(F.array(*steps), F.lit(1), F.col("height"))


def prove(nodes: DataFrame) -> DataFrame:
    """From ``tree``, ``index`` (from 0, without gaps), ``node`` (a digest) and ``item``: ``tree``,
    ``item``, ``proof`` (``left`` and ``right`` siblings by level) and the tree's ``top``."""
    blocks = materialize(nodes.groupBy("tree", F.shiftright("index", BLOCK_LEVELS).alias("block"))
                         .agg(F.sort_array(F.collect_list(F.struct("index", "node", "item")))
                              .alias("members")))
    tops = _with_levels(blocks).select("tree", F.col("block").alias("index"),
                                       F.col("top").alias("node"), F.col("block").alias("item"))
    if blocks.where("block > 0").isEmpty():
        above = tops.select("tree", "item", F.lit(None).alias("proof"), F.col("node").alias("top"))
    else:
        above = prove(tops)
    above = above.select("tree", F.col("item").alias("block"), F.col("proof").alias("above"),
                         F.col("top").alias("tree_top"))
    proven = F.transform("members", lambda m: F.struct(m["item"].alias("item"), F.concat(
        _steps(m["index"]), F.coalesce("above", F.array())).alias("proof")))
    return _with_levels(blocks.join(above, ["tree", "block"])).select(
        "tree", "tree_top", F.explode(proven).alias("found")).select(
        "tree", "found.item", "found.proof", F.col("tree_top").alias("top"))


def build_manifest(rows: DataFrame, leaf: Column, key: str = "doc_id", group: str = "lang",
                   **kept: Column) -> DataFrame:
    """One row per row: its ``key``, ``leaf``, the columns ``kept``, the ``subroot`` of its group,
    the ``root``, and its ``proof``, the siblings of each level up to the root.

    ``leaf`` is the digest of a row, as ``row_digest`` gives it. Groups are ordered by their text,
    byte by byte, and rows without a group form the first one. Keys ascend within a group, nulls
    first; rows of equal keys are ordered by their leaves, so the order of the input has no effect.
    Other columns are ignored and repeated rows are leaves each. A single row is its own subroot and
    root. An empty table gives an empty result.
    """
    named = F.coalesce(F.concat(F.lit("="), rows[group].cast("string")), F.lit(""))
    leaves = rows.select(named.alias("tree"), rows[key].alias("key"), leaf.alias("node"),
                         F.struct(F.lit(True).alias("_"), *(c.alias(n) for n, c in kept.items()))
                         .alias("kept"), F.lit(1).alias("one"))
    placed = ordered_prefix(leaves, [F.col("key"), F.col("node")], "one", group=["tree"])
    in_groups = materialize(prove(placed.select(
        "tree", (F.col("position") - 1).alias("index"), "node",
        F.struct("key", "node", "kept").alias("item"))))
    subroots = in_groups.select("tree", "top").distinct().select(
        F.lit(0).alias("all"), "tree", "top", F.lit(1).alias("one"))
    placed = ordered_prefix(subroots, [F.col("tree")], "one", group=["all"])
    to_root = prove(placed.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("index"),
                                  F.col("top").alias("node"), F.col("tree").alias("item")))
    to_root = to_root.select(F.col("item").alias("tree"), F.col("proof").alias("above"),
                             F.col("top").alias("root"))
    return in_groups.join(to_root, "tree").select(
        F.col("item.key").alias(key), F.col("item.node").alias("leaf"),
        *(F.col(f"item.kept.{n}").alias(n) for n in kept), F.col("top").alias("subroot"), "root",
        F.concat("proof", "above").alias("proof"))
