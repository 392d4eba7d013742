"""Components equal those of a comparison of all pairs. All texts are made up for the tests."""

import random

import pytest

from starsight.llm import jaccard_join as jj
from tests.llm.conftest import ODD_TEXTS


def by_all_pairs(rows):
    """(size of the shingle set, smallest linked id) by document."""
    def shingles(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lower).split(" ") if w]
        if len(words) < 5:
            return {tuple(words)} if words else set()
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets}


def near_copies(rng):
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=40)
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=rng.randrange(3, 90))
        if rng.random() < 0.5:
            base[3:3] = passage
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):
            base = list(base)
            for _ in range(rng.randrange(3)):
                base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base).upper() if rng.random() < 0.3 else "\n".join(base))
    return texts


@pytest.mark.parametrize("region, sketched", [
    (jj.REGION_SHINGLES, jj.SKETCHED_NODES), (300, jj.SKETCHED_NODES), (300, 2)])
def test_equals_all_pairs(spark, tmp_path, monkeypatch, region, sketched):
    monkeypatch.setattr(jj, "REGION_SHINGLES", region)
    monkeypatch.setattr(jj, "SKETCHED_NODES", sketched)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rows = list(enumerate(ODD_TEXTS + near_copies(random.Random(region))))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int")
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in jj.find_components(docs.repartition(5)).collect()}
    assert found == by_all_pairs(rows)


def test_documents_without_id_supply_their_set(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (None, text), (7, text), (3, text + " end"), (None, "apart")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = [tuple(r) for r in jj.find_components(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 56, 3), (None, 56, 3), (7, 56, 3), (3, 57, 3), (None, 1, None)], key=str)


def test_long_chain_and_empty_table(spark, no_docs, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    links = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 900)], "a long, b long")
    assert {(r.node, r.root) for r in jj.components(links).collect()} == {
        *((i, 0) for i in range(1, 201)), (900, 500)}
    assert jj.find_components(no_docs).count() == 0


def test_one_region_with_one_chain():
    rng = random.Random(3)
    base = rng.sample(range(10_000), 100)
    rows = []
    for i in range(30):  # each set differs from the next by a tenth
        rows.append(sorted(base[i * 5:] + list(range(20_000 + 0, 20_000 + i * 5))))
    sets = [jj.np.array(r, jj.np.uint64) for r in rows if len(r) >= 100]
    label = jj.join_region(sets, jj.Rule())
    assert len(set(label[:15].tolist())) == 1


def test_large_groups_come_in_parts():
    regions = [1, 2, 2, 2, 2, 2, 3, 3]
    batches = [jj.pa.RecordBatch.from_pydict({"region": regions[i:i + 3]}) for i in (0, 3, 6)]
    found = [(g.column("region").to_pylist(), whole)
             for g, whole in jj.groups(iter(batches), ["region"], 2)]
    assert found == [([1], True), ([2, 2, 2, 2, 2], False), ([3, 3], True)]
    assert [len(g) for g, _ in jj.groups(iter(batches), ["region"])] == [1, 5, 2]
