"""Components equal those of a comparison of all pairs. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from starsight.llm import chosen_path as cp
from tests.llm.conftest import ODD_TEXTS


def by_all_pairs(rows, width=4):
    """(size of the shingle set, smallest linked id) by document."""
    def shingles(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lower).split(" ") if w]
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words \
            else set()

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
    """Families of edited copies, most texts holding one passage, and one large family."""
    words = [f"w{i}" for i in range(400)]
    passage = rng.choices(words, k=40)
    texts = []
    for family in range(30):
        base = rng.choices(words, k=rng.randrange(3, 90))
        if rng.random() < 0.7:
            base[3:3] = passage
        for _ in range(80 if family == 7 else rng.randrange(1, 6)):
            texts.append(" ".join(base).upper() if rng.random() < 0.3 else "\n".join(base))
            base = list(base)
            for _ in range(rng.randrange(3)):
                base[rng.randrange(len(base))] = rng.choice(words)
    return texts


@pytest.mark.parametrize("most", [cp.BRANCH_MEMBERS, 12])
def test_equals_all_pairs(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(cp, "BRANCH_MEMBERS", most)
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    rows = list(enumerate(ODD_TEXTS + near_copies(random.Random(most))))
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, node int")
    found = {r.doc_id: (r.n_shingles, r.component_id)
             for r in cp.find_near_copies(docs.repartition(3)).collect()}
    assert found == by_all_pairs(rows)


def test_null_ids_repeated_rows_and_no_rows(spark, no_docs, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text), (7, text), (7, text), (3, text + " end"), (None, "apart"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    found = [tuple(r) for r in cp.find_near_copies(docs).collect()]
    assert sorted(found, key=str) == sorted(
        [(None, 57, 3), (7, 57, 3), (7, 57, 3), (3, 58, 3), (None, 1, None), (None, 0, None)],
        key=str)
    assert cp.find_near_copies(no_docs).count() == 0


def test_trees_meet_the_recall():
    assert cp.Trees().count == 3
    assert cp.Trees(recall=0.9).count == 1
    trees = cp.Trees(levels=1, recall=0.9)
    chooser, rng, met = cp.Chooser(trees), np.random.default_rng(1), 0
    for _ in range(2000):
        a = rng.integers(0, 1 << 63, 90, np.uint64)
        b = np.concatenate([a[:80], rng.integers(0, 1 << 63, 10, np.uint64)])
        met += bool(set(chooser.choose(a).tolist()) & set(chooser.choose(b).tolist()))
    assert met >= 0.99 * 2000
