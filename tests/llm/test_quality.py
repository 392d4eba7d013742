"""The quality model is right on labelled documents that it did not learn from."""

import os

from pyspark.sql import functions as F

from starsight.llm import quality
from starsight.llm.queries import held_out, score_quality


def test_held_out_accuracy(spark, data_dir, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    rows = score_quality(spark, folder).join(labels, "doc_id").where("held_out").select(
        "score", "predicted", "quality").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.95
    good, bad = rows.score[rows.quality == 1], rows.score[rows.quality == 0]
    assert (good.to_numpy()[:, None] > bad.to_numpy()[None]).mean() > 0.97
    assert abs(rows.score.mean() - rows.quality.mean()) < 0.03


def test_odd_rows(spark, odd_docs, no_docs, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), "text").distinct()
    for model in (quality.fit_quality(odd_docs, labels), quality.fit_quality(no_docs, labels)):
        scores = [r.score for r in quality.score_quality(odd_docs, model).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
        assert quality.score_quality(no_docs, model).count() == 0
    assert held_out(F.col("doc_id")) is not None
