"""Iterative graph computations expressed as joins and aggregations.

Each iteration is one join of the rank table to the edge table and one aggregation by target
node. The edge table is materialised once; the rank table is cut from its lineage every few
iterations with a reliable checkpoint (``spark.checkpoint.dir``), so a lost executor
recomputes at most a few iterations and the plan does not grow with the iteration count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsight.session import ensure_checkpoint_dir

CHECK_EVERY = 5


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                      max_iterations: int = 300) -> DataFrame:
    """PageRank over directed weighted ``edges(src, dst, weight)``.

    Solves r(p) = (1 - d) / n + d * sum over edges q->p of r(q) * w(q, p) / W(q), with W(q)
    the total weight leaving q and n the number of nodes with an outgoing edge. Every node is
    expected to have one (undirected graphs given as both directions satisfy this), so ranks
    keep summing to 1. Iterates until the L1 change between iterations is below ``tolerance``;
    raises an error if ``max_iterations`` do not reach it. Returns ``product_key`` and ``rank``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    norm = (edges.join(out_weight, "src")
            .select("src", "dst", (F.col("weight") / F.col("_w")).alias("share"))
            .checkpoint())
    # Each iteration reads the nodes, which must not be derived from the edges every time.
    nodes = out_weight.select(F.col("src").alias("node")).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node").alias("product_key"), F.lit(0.0).alias("rank"))
    base = (1.0 - damping) / n
    ranks = nodes.withColumn("rank", F.lit(1.0 / n)).checkpoint()
    for i in range(1, max_iterations + 1):
        contrib = (norm.join(ranks, norm["src"] == ranks["node"])
                   .groupBy("dst").agg(F.sum(F.col("rank") * F.col("share")).alias("_in")))
        new = nodes.join(contrib, nodes["node"] == contrib["dst"], "left").select(
            "node", (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"))
        if i % CHECK_EVERY:
            # The check below compares with the last of these, so it is stored too.
            ranks = new.checkpoint() if i % CHECK_EVERY == CHECK_EVERY - 1 else new
            continue
        new = new.checkpoint()
        delta = (new.alias("a").join(ranks.alias("b"), "node")
                 .agg(F.sum(F.abs(F.col("a.rank") - F.col("b.rank")))).first()[0])
        ranks = new
        if delta < tolerance:
            return ranks.select(F.col("node").alias("product_key"), "rank")
    raise RuntimeError(f"ranks still change after {max_iterations} iterations")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) reachable from each ``node`` of undirected ``links(a, b)``.

    Every node points to a smaller one that it is connected with, at last to its root. A round lets
    each link hook the parent of its larger end to the parent of the other, and then halves all
    paths, so the number of rounds grows with the logarithm of the longest chain.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    parents = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.min("b"), F.min("a")).alias("root")).checkpoint()
    while True:
        of_b = parents.select(F.col("node").alias("b"), F.col("root").alias("other"))
        seen = both.join(of_b, "b").groupBy(F.col("a").alias("node")).agg(F.min("other").alias("near"))
        near = parents.join(seen, "node").select("node", "root", F.least("root", "near").alias("near"))
        hooked = near.groupBy(F.col("root").alias("node")).agg(F.min("near").alias("hook"))
        moved = near.join(hooked, "node", "left").select(
            "node", F.least("near", F.coalesce("hook", "near")).alias("root"))
        up = moved.select(F.col("node").alias("root"), F.col("root").alias("above"))
        after = moved.join(up, "root").select("node", F.col("above").alias("root")).checkpoint()
        changed = not after.join(parents, ["node", "root"], "left_anti").isEmpty()
        parents = after
        if not changed:
            return parents
