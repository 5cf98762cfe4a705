"""Cleans the documents table for training, stage by stage.

Each stage takes (spark, docs, root) and returns the documents it keeps with their
columns unchanged; the last one returns the encoded documents. ``docs`` is the
written result of the stage before. The lake folder ``root`` gives the labels and
the benchmark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eodlake.llm import jobs
from eodlake.llm.decontamination import benchmark_overlaps
from eodlake.llm.line_dedup import remove_repeated_lines
from eodlake.llm.near_dedup import near_duplicate_groups
from eodlake.llm.piece_encoding import encode_documents
from eodlake.session import ensure_checkpoint_dir


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``; rows without a doc_id stay."""
    gone = ids.select(F.col("doc_id").alias("__gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents whose toxicity score is under one half."""
    return docs.filter(jobs.toxicity_model(spark, docs, root).score(F.col("text")) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cuts repeated passages out of the texts. A document of which less than a fifth is left was a copy
    of earlier ones, exact or near, and goes as a whole."""
    size = F.coalesce(F.length("text"), F.lit(0))
    cut = remove_repeated_lines(docs.withColumn("__length", size))
    cut = cut.filter((F.col("lines_removed") == 0) | (5 * size >= F.col("__length")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    return without(docs, near_duplicate_groups(docs).filter("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps the documents that hold no passage of the benchmark."""
    return without(docs, benchmark_overlaps(docs, jobs.read(spark, root, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of each remaining document, with digests of the ids and the decoded text."""
    return encode_documents(docs, jobs.piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Runs all stages over the documents table of ``root``. Each stage's result is written as
    Parquet under the shared checkpoint folder and read again, so that no later failure repeats it."""
    base = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = jobs.read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(path := f"{base}/{number}")
        docs = spark.read.parquet(path)
    return docs
