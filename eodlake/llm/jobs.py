"""Jobs over a lake folder, each a function ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm.decontamination import benchmark_overlaps
from eodlake.llm.line_dedup import remove_repeated_lines
from eodlake.llm.near_dedup import near_duplicate_groups
from eodlake.llm.packing import pack_documents
from eodlake.llm.piece_encoding import encode_documents
from eodlake.llm.resampling import resample_documents
from eodlake.llm.sharding import shard_documents
from eodlake.llm.toxicity import ToxicityModel, train_toxicity
from eodlake.llm.vector_dedup import similar_vectors


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def piece_model(path: str | None = None) -> bytes:
    """The tokenizer model's file, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    The driver reads it once and sends it along, so executors need no copy."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def word_model(path: str | None = None) -> str:
    """As ``piece_model``, for the packing's tokenizer, ``word_bpe_49k.json``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by id, that no classifier learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    return train_toxicity(docs, read(spark, root, "labels").filter(~held_out(F.col("doc_id"))))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies and whether it is the one kept."""
    return near_duplicate_groups(read(spark, root, "documents"))


def piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return encode_documents(read(spark, root, "documents"), piece_model()).drop("token_ids")


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score, marked by whether the classifier could have seen it."""
    docs = read(spark, root, "documents")
    model = toxicity_model(spark, docs, root)
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that hold a passage of a benchmark item."""
    return benchmark_overlaps(read(spark, root, "documents"), read(spark, root, "benchmark"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without passages that an earlier document holds."""
    return remove_repeated_lines(read(spark, root, "documents")).select("doc_id", "text", "lines_removed")


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every vector with its near copies counted, its component, and whether it is the one kept."""
    return similar_vectors(read(spark, root, "embeddings"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in eight even shards that keep linked documents together."""
    placed = shard_documents(read(spark, root, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def benchmark_like(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its likeness to the benchmark's words, and its rank if it is among the tenth that is drawn."""
    return resample_documents(read(spark, root, "documents"), read(spark, root, "benchmark"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4,096 tokens, with a digest of its ids."""
    pieces = pack_documents(read(spark, root, "documents"), word_model())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
