"""The pipeline keeps clean documents and its decisions take effect."""

import os

import corpus_pipeline


def test_stages(spark, data_dir, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoint"))
    folder = os.path.join(data_dir, "sf0.01")
    docs = source = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(path := str(tmp_path / str(number)))
        docs = spark.read.parquet(path)
        rows = docs.where("piece = 0") if number == 3 else docs
        ids = [r.doc_id for r in rows.select("doc_id").collect()]
        kept.append(set(ids))
        assert len(ids) == len(kept[-1])
        if number < 3:
            assert docs.columns == source.columns
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    good = {r.doc_id for r in labels if r.quality == 1}
    bad = {r.doc_id for r in labels if r.quality == 0}
    assert len(good & kept[0]) >= 0.97 * len(good) and len(bad & kept[0]) <= 0.3 * len(bad)
    assert kept[1] < kept[0] and kept[1] == kept[2] == kept[3]
    masked = spark.read.parquet(str(tmp_path / "2"))
    assert masked.where("text like '%@mail%.example.com%'").count() == 0
    assert masked.where("n_chars != length(text)").count() == 0
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == kept[3]


def test_one_row_of_each_group_of_near_copies(spark, tmp_path):
    # Made-up texts, with repeated rows and missing ids.
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(60)) for x in "abcd")
    rows = [(1, a), (1, a), (2, a), (None, a), (3, a + " end"), (1, b), (4, b), (None, c),
            (None, c), (None, c + " end"), (None, d), (5, d), (6, ""), (6, ""), (7, ""), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    named = [r for r in kept if r[0] is not None]
    assert sorted(named, key=str) == sorted(
        [(1, a), (1, b), (5, d), (6, ""), (7, ""), (8, None)], key=str)
    assert len(kept) == len(named) + 1
    assert {t for i, t in kept if i is None} <= {c, c + " end"}
