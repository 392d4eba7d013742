"""Vector searches against brute force over small random vectors with copies and odd rows."""

import numpy as np
import pytest

from starsight.llm import exact_topk, multiprobe, queries

SCHEMA = "vec_id bigint, embedding array<double>, vector int"


def brute_force(rows, queries, k):
    found = {}
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in rows
                        if i != q and len(a) == len(b))
        found[q] = [(i, -s) for s, i in scored[:k]]
    return found


def collected(result):
    out = {}
    for r in sorted(result.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-50, 50, 9).astype(float).tolist()) for i in range(600)]
    copy = rows[7][1]
    rows += [(i, copy) for i in range(600, 700)]
    return rows + [(700, [1.0, 2.0]), (701, [3.0, -1.0])]


ODD = [(900, None), (901, []), (902, [None] * 9), (903, [float("nan")] * 9),
       (904, [float("inf")] + [0.0] * 8), (None, [1.0] * 9)]


def table(spark, vectors):
    rows = [(i, v, 0) for i, v in [*vectors, *ODD, vectors[3]]]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def test_exact_search(spark, vectors, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rows = table(spark, vectors)
    got = collected(exact_topk.search(rows.where("vec_id % 7 = 0"), rows, 5))
    assert got == brute_force(vectors, [v for v in vectors if v[0] % 7 == 0], 5)
    assert exact_topk.search(rows.where("false"), rows, 5).count() == 0
    assert exact_topk.search(rows, rows.where("false"), 5).count() == 0


def test_exact_search_of_a_table_with_odd_components(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoint"))
    good = [(i, [float(i % 7), float(i % 5 - 2), 1.0]) for i in range(90, 120)]
    odd = [(200, [float("nan"), 1.0, 1.0]), (300, [float("inf"), 1.0, 1.0]),
           (301, [1.0, float("-inf"), 1.0]), (302, [float("nan")] * 3), (400, [None, 1.0, 1.0])]
    spark.createDataFrame(good + odd, "vec_id bigint, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    units = [(i, [1024 * x for x in v]) for i, v in good]
    assert collected(queries.search_exactly(spark, str(tmp_path))) == brute_force(
        units, [v for v in units if v[0] == 100], 10)


def test_multiprobe_search(spark, vectors, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rows = table(spark, vectors)
    got = collected(multiprobe.search(rows.where("vec_id % 7 = 0"), rows, 5))
    want = brute_force(vectors, [v for v in vectors if v[0] % 7 == 0], 5)
    assert set(got) == {q for q in want if want[q]}
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in got)
    assert hits >= 0.9 * sum(map(len, want.values()))
    scores = {(q, i): s for q, found in brute_force(vectors, [
        v for v in vectors if v[0] in got], len(vectors)).items() for i, s in found}
    assert all(scores[q, i] == s for q, found in got.items() for i, s in found)
    assert multiprobe.search(rows.where("false"), rows, 5).count() == 0
    assert multiprobe.search(rows, rows.where("false"), 5).count() == 0


def test_multiprobe_search_of_short_vectors(spark, vectors, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    short = [(i, [x * 2.0 ** -40 for x in v]) for i, v in vectors]
    rows = spark.createDataFrame([(i, v, 0) for i, v in short], SCHEMA)
    got = collected(multiprobe.search(rows.where("vec_id % 7 = 0"), rows, 5))
    want = brute_force(short, [v for v in short if v[0] % 7 == 0], 5)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in got)
    assert hits >= 0.9 * sum(map(len, want.values()))
