"""Training documents that hold passages of a benchmark, found with spaced seeds.

A seed hashes the words under a fixed mask and ignores those between them, so it
still matches when an ignored word was changed. The two masks are chosen so that any
13 words with at most two changed ones keep at least one whole seed. Shorter items have a
mask of their own. Seeds common to both sides are joined, and the words around each hit are compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.hashing import U64, combine, mix, word_hashes
from eodlake.session import ensure_checkpoint_dir

MASKS = ((0, 1, 4, 6, 7, 8), (0, 1, 2, 3, 6, 7))
# Whole in any nine words of which one was changed.
SHORT_MASK = (0, 1, 2, 3)
# Items from here on may have changed words; shorter ones are looked for as they are.
LEAST_CHANGEABLE, LEAST_WORDS = 9, 5
WINDOW_WORDS = 13
CHANGED_WORDS = 2
# Bits of the filter that documents' seeds pass before the join; 8 MB, whatever the benchmark's size.
FILTER_BITS = 26
PROBES = (0, 19, 38)


def _words(text: str) -> np.ndarray:
    """Hashes of the words in lower case, without punctuation."""
    return word_hashes(re.findall(r"\w+", text.lower()))


def _masks(size: int) -> list[tuple[int, ...]]:
    """The masks that find an item of ``size`` words."""
    if size >= WINDOW_WORDS:
        return list(MASKS)
    if size >= LEAST_CHANGEABLE:
        return [SHORT_MASK]
    return [tuple(range(size))] if size >= LEAST_WORDS else []


def _seeds(words: np.ndarray, masks: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """The places and hashes of all seeds."""
    at, seeds = [np.empty(0, dtype=np.int32)], [np.empty(0, dtype=U64)]
    for mask in masks:
        number = sum(1 << i for i in mask)
        count = max(0, len(words) - mask[-1])
        at.append(np.arange(count, dtype=np.int32))
        seeds.append(mix(combine(words, list(mask), count) + U64(number)))
    return np.concatenate(at), np.concatenate(seeds)


def _benchmark_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [_words(t.as_py()) for t in batch.column(1)]
        found = [_seeds(w, _masks(len(w))) for w in words]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pa.array([w.tobytes() for w in words], pa.binary()),
            pa.array([at for at, _ in found], pa.list_(pa.int32())),
            pa.array([seeds.view(np.int64) for _, seeds in found], pa.list_(pa.int64())),
        ], ["item", "item_words", "at", "seed"])


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of the ``seed`` column: Spark sets the bits, and at most
    ``2**FILTER_BITS / 64`` numbers reach the driver."""
    probe = F.explode(F.array(*[
        F.shiftrightunsigned("seed", p).bitwiseAND((1 << FILTER_BITS) - 1) for p in PROBES
    ]))
    bits = seeds.select(probe.alias("p")).groupBy(F.shiftright("p", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p & 63 AS int))")).alias("bits")
    )
    table = bits.toPandas()
    filled = np.zeros(1 << (FILTER_BITS - 6), dtype=U64)
    filled[table["at"].to_numpy(dtype=np.int64)] = table["bits"].to_numpy(dtype=np.int64).view(U64)
    return filled


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each document with an item laid over it at ``shift``: the best window of 13
    words, or of the whole item if it is shorter."""
    for batch in batches:
        rows = []
        for doc, item, shift, a, b in zip(*[batch.column(c) for c in ("doc_id", "item", "shift", "words", "item_words")]):
            x, y, s = np.frombuffer(a.as_buffer(), dtype=U64), np.frombuffer(b.as_buffer(), dtype=U64), shift.as_py()
            lo, hi = max(0, s), min(len(x), s + len(y))
            width = min(WINDOW_WORDS, len(y))
            if hi - lo < width:
                continue
            equal = np.append(0, np.cumsum(x[lo:hi] == y[lo - s:hi - s]))
            same = equal[width:] - equal[:-width]
            good = np.flatnonzero(same >= width - CHANGED_WORDS * width // WINDOW_WORDS)
            if len(good):
                rows.append((doc.as_py(), item.as_py(), lo + int(good[0]), lo + int(good[-1]) + width, int(equal[-1])))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "item", "first", "end", "equal"])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, end_word, equal_words): the documents that hold a
    passage of a benchmark item, one row per document and item.

    A passage is held if 13 consecutive words of the item stand in the document with at
    most two of them changed; an item of 9 to 12 words must be held whole, with at
    most one changed, and one of 5 to 8 words as it is. Words are compared in lower case without punctuation. The first
    and end word bound the held passage in the document.

    Items under five words are ignored, as they stand in many texts by chance. Items with equal texts are one, under their
    smallest item_id. NULL and empty texts, and documents without a doc_id, hold
    nothing. Repeated rows count once, other columns are not read, and an empty
    table on either side gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    named = benchmark.select("item_id", F.col("text").cast("string").alias("text")).filter("text IS NOT NULL")
    named = named.groupBy("text").agg(F.min("item_id").alias("item_id")).withColumn("item", F.xxhash64("text"))
    items = named.select("item", "text").mapInArrow(
        _benchmark_seeds, "item long, item_words binary, at array<int>, seed array<long>"
    ).checkpoint()
    known = items.select("item", F.explode(F.arrays_zip("at", "seed")).alias("s")).select("item", F.col("s.at").alias("item_at"), "s.seed")
    seen = spark.sparkContext.broadcast(_seed_filter(known))
    sizes = items.select(F.least(F.length("item_words") / 8, F.lit(WINDOW_WORDS)).cast("int").alias("size")).distinct()
    masks = sorted({mask for row in sizes.collect() for mask in _masks(row["size"])})  # at most 13 sizes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = seen.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0), batch.column(1), strict=True):
                words = _words(text.as_py())
                at, seeds = _seeds(words, masks)
                for shift in PROBES:
                    p = (seeds >> U64(shift)) & U64((1 << FILTER_BITS) - 1)
                    hit = (bits[(p >> U64(6)).astype(np.int64)] >> (p & U64(63))) & U64(1) == 1
                    at, seeds = at[hit], seeds[hit]
                if len(at):
                    rows.append((doc.as_py(), words.tobytes(), at, seeds.view(np.int64)))
            ids, words, at, seeds = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array(words, pa.binary()),
                pa.array(at, pa.list_(pa.int32())), pa.array(seeds, pa.list_(pa.int64())),
            ], ["doc_id", "words", "at", "seed"])

    told = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    found = told.filter("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(
        run, "doc_id long, words binary, at array<int>, seed array<long>"
    ).checkpoint()
    hits = found.select("doc_id", F.explode(F.arrays_zip("at", "seed")).alias("s")).select("doc_id", "s.at", "s.seed")
    pairs = hits.join(known, "seed").select("doc_id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    laid = pairs.join(found.select("doc_id", "words"), "doc_id").join(items.select("item", "item_words"), "item")
    held = laid.mapInArrow(_overlaps, "doc_id long, item long, first long, end long, equal long")
    held = held.groupBy("doc_id", "item").agg(
        F.min("first").alias("first_word"), F.max("end").alias("end_word"), F.max("equal").alias("equal_words")
    )
    return held.join(named.select("item", "item_id"), "item").select("doc_id", "item_id", "first_word", "end_word", "equal_words")
