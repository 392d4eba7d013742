"""Queries over a folder of Parquet tables, one per operator of this package.

Each takes a session and the folder, applies its operator to the whole table and returns a compact
result: counts and digests in place of texts, ids and spans, which the operators themselves give.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsight.llm import (byte_bpe, chosen_path, exact_topk, jaccard_join, multiprobe, packing,
                           personal_data, quality, token_counts, warc)
from starsight.llm.vectors import usable
from starsight.session import ensure_checkpoint_dir

CONTEXT_TOKENS = 2048


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts by kind, and its spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(_read(spark, folder, "documents"))
    base = personal_data.KINDS[:4]

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select(
        "doc_id", *(F.size(of(k)).cast("bigint").alias(f"n_{k}") for k in base),
        F.sha2(written(of(*base)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all crawled pages into web archives and report each record as read back."""
    pages = _read(spark, folder, "pages")
    archives = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    manifest = warc.write_archives(pages, archives)
    return warc.read_archives(manifest, archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document piece in training sequences of 1024 tokens."""
    return packing.pack_documents(_read(spark, folder, "documents"),
                                  _tokenizer("byte_bpe_50k.json"), capacity=1024, end_id=2)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size and token count of every document, and whether it exceeds the context window."""
    counts = token_counts.count_tokens(_read(spark, folder, "documents"),
                                       _tokenizer("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def held_out(doc_id) -> Column:
    """The fifth of the documents whose labels no model learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, from a model fitted on the labels not held out."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    model = quality.fit_quality(docs, labels.where(~held_out(labels["doc_id"])))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))


def encode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    encoded = byte_bpe.encode_documents(_read(spark, folder, "documents"),
                                        _tokenizer("byte_bpe_50k.tiktoken"))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def search_exactly(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector, on components in units of 1/1024.

    Unusable vectors are left out first, as rounding down makes numbers of NaN and infinity.
    """
    rows = usable(_read(spark, folder, "embeddings"), "vec_id", "embedding").select(
        F.col("id").alias("vec_id"),
        F.transform("vector", lambda x: F.floor(1024 * x)).alias("embedding"))
    found = exact_topk.search(rows.where("vec_id % 100 = 0"), rows, 10)
    return found.withColumn("score", F.col("score").cast("bigint"))


def search_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest neighbours of every twentieth vector."""
    rows = _read(spark, folder, "embeddings")
    return multiprobe.search(rows.where("vec_id % 20 = 0"), rows, 20)


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of every document among those linked by four fifths of their word shingles."""
    return jaccard_join.find_components(_read(spark, folder, "documents"))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document, and whether it is the one of its group to keep."""
    return chosen_path.find_near_copies(_read(spark, folder, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
