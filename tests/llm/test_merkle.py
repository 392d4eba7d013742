"""Manifests against a plain tree built in memory. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from starsight.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def digest(*values):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The top node, and the siblings of each node by level."""
    proofs, of = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for i, below in enumerate(of):
            for leaf in below:
                proofs[leaf].append("".join(n for j, n in enumerate(runs[i // 2]) if j != i % 2))
        of = [sum(of[i:i + 2], []) for i in range(0, len(of), 2)]
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], ["".join(p) for p in proofs]


def plain_manifest(rows):
    """(key, leaf, subroot, root, siblings) of rows (key, lang, text)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, digest(*row), row[0]))
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    tops = {n: climb([leaf for *_, leaf, _ in sorted(groups[n], key=lambda r: r[:3])]) for n in names}
    root, above = climb([tops[n][0] for n in names])
    return sorted(((key, leaf, tops[n][0], root, proof + above[i])
                   for i, n in enumerate(names) for (*_, leaf, key), proof in
                   zip(sorted(groups[n], key=lambda r: r[:3]), tops[n][1], strict=True)), key=str)


@pytest.fixture(autouse=True)
def checkpoints(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))


def built(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                 "doc_id long, lang string, text string, node int, top string")
    leaf = merkle.row_digest(*(docs[c] for c in ("doc_id", "lang", "text")))
    changed = merkle.row_digest(docs["doc_id"], docs["lang"], F.concat(F.coalesce("text", F.lit("")), F.lit("!")))
    return merkle.build_manifest(docs.repartition(3), leaf, changed=changed)


@pytest.mark.parametrize("sizes, levels", [
    ({"en": 1}, 8), ({"en": 5, None: 1, "de": 8, "Ω": 3, "z": 2}, 8),
    ({"en": 37, "de": 4, "fr": 5, "": 16}, 2), ({"en": 17, None: 64}, 1)])
def test_equals_a_plain_tree(spark, monkeypatch, sizes, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = [(i * 3 % 101, lang, f"text {i}" if i % 4 else None)
            for lang, n in sizes.items() for i in range(n)]
    manifest = built(spark, rows)
    found = manifest.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("proof")),
                            merkle.fold(F.col("leaf"), F.col("proof")).alias("folded"),
                            merkle.fold(F.col("changed"), F.col("proof")).alias("other")).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == plain_manifest(rows)
    assert all(r.folded == r.root for r in found)
    assert all(r.other != r.root for r in found)


def test_repeated_rows_null_keys_long_texts_and_no_rows(spark):
    rows = [(None, None, None), (None, None, None), (4, "en", ""), (4, "en", ""), (4, "en", "other"),
            (5, "en", "long " * 100_000)]
    manifest = built(spark, rows)
    found = manifest.select("doc_id", "leaf", "subroot", "root", merkle.siblings(F.col("proof")))
    assert sorted(map(tuple, found.collect()), key=str) == plain_manifest(rows)
    assert manifest.where("false").count() == 0
    assert built(spark, rows).limit(0).count() == 0
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert merkle.build_manifest(docs, merkle.row_digest(docs["text"])).collect() == []
