"""Draws documents whose words are like those of a target corpus.

Features are counted in hashed buckets for both corpora. A bucket's gain, the log of how
much commoner it is in the target, is looked up in one array for all features of a
document. Random noise on the sums turns taking the highest scores into sampling without
replacement. The lowest score that is drawn is found by a quickselect that counts and never
sorts all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from eodlake.llm.numbering import numbered
from eodlake.session import ensure_checkpoint_dir

BUCKETS = 10_000
# Pivots of one turn of the selection; each turn leaves about this fraction of the rows.
PIVOTS = 15

# A to Z become small; all bytes but letters, digits and those of other characters become spaces.
_WORD_BYTES = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256)).lower()


def feature_buckets(text: str | None, longest: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to ``longest`` words."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    runs = list(words)
    for size in range(2, longest + 1):
        runs += [b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)]
    return len(words), np.fromiter(map(crc32, runs), dtype=np.int64, count=len(runs)) % BUCKETS


def bucket_counts(docs: DataFrame, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py(), longest)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for row in found.collect():  # one row per bucket
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    s, t = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((b + 1.0) * s / ((a + 1.0) * t))) for a, b in zip(source.tolist(), target.tolist(), strict=True)])


def _weigh(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words, buckets = feature_buckets(text.as_py(), longest)
                rows.append((words, len(buckets), int(gains[buckets].sum())))
            numbers = np.array(rows, dtype=np.int64).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, numbers.T.copy())], ["doc_id", "words", "n_features", "weight"])

    told = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return told.mapInArrow(run, "doc_id long, words long, n_features long, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the document's id."""
    half = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8), 16, 10).cast("double") + 0.5
    return F.floor(-1000 * F.ln(-F.ln(half / 4294967296.0)))


def kth_key(rows: DataFrame, k: int) -> Row:
    """The ``k``-th smallest row of ``rows``, counted from 1, by all its columns in order.

    Each turn draws a few rows as pivots and counts exactly how many rows lie below, on and above each. Only
    the rows between the two pivots around the ``k``-th remain for the next turn.
    """
    key, turn = F.struct(*rows.columns), 0
    while True:
        pivots = rows.orderBy(F.xxhash64(*rows.columns, F.lit(turn))).limit(PIVOTS).orderBy(*rows.columns).collect()
        marks = [F.struct(*[F.lit(p[f.name]).cast(f.dataType).alias(f.name) for f in rows.schema]) for p in pivots]
        below = rows.agg(*[F.count_if(key < m) for m in marks]).first()
        upto = rows.agg(*[F.count_if(key <= m) for m in marks]).first()
        for pivot, low, high in zip(pivots, below, upto, strict=True):
            if low < k <= high:
                return pivot
        place = sum(high < k for high in upto)
        if place:
            rows, k = rows.filter(key > marks[place - 1]), k - upto[place - 1]
        if place < len(marks):
            rows = rows.filter(key < marks[place])
        rows, turn = rows.checkpoint(), turn + 1


def resample_documents(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text).

    Of the documents with ``least_words`` or more, ``percent`` in a hundred are drawn: those with the highest
    ``score``, on ties the smaller doc_id. ``rank`` counts them from 1 and is NULL for all
    others. ``weight`` sums the gains of a document's features towards the texts of ``target``.

    A NULL or empty text has no features and weighs 0. Repeated rows are drawn one by one.
    A row without a doc_id counts as one with an empty id and comes first on ties. Other columns are not
    read. An empty target is a corpus without words; empty ``docs`` give an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    scored = _weigh(docs, gains, longest).withColumn("score", F.col("weight") + noise(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), seed))
    scored = scored.withColumns({"lost": -F.col("score"), "row": F.monotonically_increasing_id()}).checkpoint()
    able = scored.filter(F.col("words") >= least_words).select("lost", "doc_id", "row")
    drawn = able.count() * percent // 100
    shown = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*shown, F.lit(None).cast("long").alias("rank"))
    last = kth_key(able, drawn)
    mark = F.struct(*[F.lit(last[f.name]).cast(f.dataType).alias(f.name) for f in able.schema])
    won = (F.col("words") >= least_words) & (F.struct(*able.columns) <= mark)
    winners = numbered(scored.filter(won), [F.col(c) for c in able.columns], "rank")
    return winners.select(*shown, (F.col("rank") + 1).alias("rank")).union(scored.filter(~won).select(*shown, F.lit(None).cast("long")))
