"""Tables with a partition per micro-batch, and the prefix operator under a hot group."""

import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starsight.operators.ordering import ordered_prefix
from starsight.streaming.batches import create_batches, read_batches, write_batch

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])


def test_a_repeated_batch_replaces_only_itself(spark):
    folder = tempfile.mkdtemp(prefix="starsight-batches-")
    create_batches(spark, folder, SCHEMA)
    assert read_batches(spark, folder, SCHEMA).count() == 0
    write_batch(spark.createDataFrame([(1, 10)], SCHEMA), folder, 0)
    write_batch(spark.createDataFrame([(1, 11), (2, 20)], SCHEMA), folder, 1)
    write_batch(spark.createDataFrame([(1, 11), (2, 20)], SCHEMA), folder, 1)
    create_batches(spark, folder, SCHEMA)
    assert sorted(tuple(r) for r in read_batches(spark, folder, SCHEMA).collect()) == [
        (1, 10, 0), (1, 11, 1), (2, 20, 1)]


def test_prefix_with_one_hot_group_matches_brute_force(spark):
    # Made-up rows: one group holds nine tenths of them.
    rows = [(i, "hot" if i % 10 else "cold", (i * 7919) % 101) for i in range(3000)]
    df = spark.createDataFrame(rows, "k bigint, g string, v bigint")
    out = ordered_prefix(df, [F.asc("v"), F.asc("k")], "v", group=["g"], partitions=8)
    got = {r.k: (r.position, r.cumulative) for r in out.collect()}
    for g in ("hot", "cold"):
        mine = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
        total = 0
        for pos, (k, _, v) in enumerate(mine, 1):
            total += v
            assert got[k] == (pos, total)


def test_prefix_over_many_rows_with_another_column_matches_a_sort(spark):
    df = spark.range(30_000).select(
        F.col("id").alias("k"), (F.xxhash64("id") % 1000).alias("v"),
        F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("extra"))
    out = ordered_prefix(df, [F.desc("v"), F.asc("k")], "v", partitions=8)
    got = [(r.k, r.position, r.cumulative) for r in out.select(
        "k", "position", "cumulative").orderBy("position").collect()]
    total, want = 0, []
    for position, (v, k) in enumerate(sorted((-r.v, r.k) for r in df.collect()), 1):
        total -= v
        want.append((k, position, total))
    assert got == want
