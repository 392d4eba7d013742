"""From raw documents to training sequences: drop bad texts, keep one document of each group of
near copies, mask personal data, and pack what is left.

Every stage takes (spark, docs, folder) and returns a DataFrame; all but the last return the
columns of ``documents``. ``folder`` holds the tables, of which the first stage reads ``labels``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm import jaccard_join, packing, personal_data, quality
from starsight.llm.queries import held_out
from starsight.session import ensure_checkpoint_dir


def drop_bad_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; one fifth of the labels stays unused, so
    that the classifier can be checked against it."""
    ensure_checkpoint_dir(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit_quality(docs, labels.where(~held_out(labels["doc_id"])))
    return quality.keep_good_texts(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: that of the smallest id, or any if none has an id.

    Rows of equal id and text are one document, of which one row stays; this holds for null ids
    too. Other rows of the same id are told apart by their texts. A document without words is a
    group of its own.
    """
    ensure_checkpoint_dir(spark)
    key = "row_key" + "_" * max(map(len, docs.columns))  # no column of the table has this name
    rows = docs.withColumn(key, F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest")))
    surplus = jaccard_join.find_components(rows, id_col=key).where(
        F.col("component_id") != F.col(key)).select(key)
    return rows.dropDuplicates([key]).join(surplus, key, "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    return personal_data.mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of each document piece in training sequences of 1024 tokens."""
    ensure_checkpoint_dir(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, capacity=1024, end_id=2)


STAGES = [
    ("quality", drop_bad_texts),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is stored and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stored = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES[:-1], 1):
        stage(spark, docs, folder).write.parquet(f"{stored}/{number}")
        docs = spark.read.parquet(f"{stored}/{number}")
    return STAGES[-1][1](spark, docs, folder)
