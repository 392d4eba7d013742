"""Hard negatives against a comparison of all pairs. All vectors are made up for the tests."""

import numpy as np
import pytest

from starsight.llm import hard_negatives

SCHEMA = "vec_id bigint, label int, embedding array<double>, id int, dim string"


def by_all_pairs(rows, anchors, positives=5, negatives=3):
    out = []
    for anchor, label, a in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-int(np.dot(a, b)), i, other == label) for i, other, b in rows
                        if i != anchor and len(a) == len(b))
        for least, positive, _ in [s for s in scored if s[2]][:positives]:
            hard = [(i, -s) for s, i, same in scored
                    if not same and 50 * -least <= 100 * -s <= 95 * -least][:negatives]
            out += [(anchor, positive, rank, i, -least, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.integers(-40, 40, (6, 8))
    rows = [(i, i % 4, (centres[i % 6] * rng.choice([1, 1, 3]) + rng.integers(-9, 9, 8)).tolist())
            for i in range(500)]
    rows += [(i, i % 2, rows[6][2]) for i in range(500, 600)]  # many copies
    return rows + [(600, 1, [0] * 8), (601, 1, [1, 2]), (602, 2, [1, 1]), (603, 1, [2, 2]),
                   (604, 9, [5] * 8)]


def result(spark, vectors, condition):
    odd = [(900, 1, None), (901, 1, []), (902, 1, [None] * 8), (903, 1, [float("nan")] * 8),
           (904, None, [9] * 8), (None, 1, [9] * 8), vectors[3]]
    table = spark.createDataFrame([(i, label, v and [None if x is None else float(x) for x in v], 0, "")
                                   for i, label, v in [*vectors, *odd]], SCHEMA).repartition(4)
    return hard_negatives.mine(table.where(condition), table)


def test_equals_all_pairs(spark, vectors, tmp_path, monkeypatch):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    monkeypatch.setattr(hard_negatives, "BUCKET_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    found = sorted(tuple(map(int, r)) for r in result(spark, vectors, "vec_id % 6 = 0").collect())
    expected = by_all_pairs(vectors, {i for i, *_ in vectors if i % 6 == 0})
    assert expected and found == expected
    assert result(spark, vectors, "false").count() == 0


def test_buckets_miss_no_row_and_pass_over_many():
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(2000, 6))
    bucket = hard_negatives.Bucket(rows)
    left = 0
    for anchor in rng.normal(size=(40, 6)):
        scores = rows @ anchor
        least = np.sort(scores)[-5]
        found = bucket.reaching(anchor, least)
        assert set(np.flatnonzero(scores >= least)) <= set(found.tolist())
        left += len(found)
    assert left < 0.5 * 40 * len(rows)
    assert len(bucket.reaching(rows[0], 1e9)) == 0
    assert len(bucket.reaching(np.zeros(6), -1.0)) == 2000
