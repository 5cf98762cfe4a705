"""Packs token ids of documents into training sequences of one length.

Each task keeps a few windows open. A document goes where it leaves the least room; if it fits nowhere,
it first tops up the fullest window, which is then written. The windows that are still open
when the tasks end are laid end to end and cut again, so nothing but the very last
tokens could need padding, and those are cut into powers of two.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import uuid
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.session import ensure_checkpoint_dir

OPEN_WINDOWS = 16
# Distinct words whose ids a worker process remembers, about 200 bytes each.
WORDS_HELD = 1_000_000
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, part int, at long"

Piece = tuple[int | None, int, int, bytes, int]  # doc_id, start, length, ids, doc_tokens


def _little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """A tokenizer that drops white space, so that each word can be encoded alone and remembered.

    ``model`` is the content of a ``tokenizers`` file that lowers letters and parts letters, single digits and
    other characters before it merges the characters that stand for their bytes. Words of ASCII and accented Latin
    letters are parted here and go straight to the merges; those with an apostrophe, where English endings are cut
    off, and all others take the tokenizer's own way.

    The mapping holds the ids of words met lately. When it has grown to half of ``WORDS_HELD`` it
    becomes ``older``, from which words that are met again come back without being encoded anew.
    """

    # Visible ASCII and accented Latin letters, without the dotted capital I, which becomes two characters when lowered.
    PLAIN = {chr(c) for c in [*range(33, 127), *range(192, 384)]} - set("'×÷İ")
    PARTS = re.compile("[a-zß-öø-ſ]+|[0-9]|[^a-z0-9ß-öø-ſ]+")
    # Bytes that are no visible character stand as those from U+0100 on.
    UNSEEN = dict(zip([*range(33), *range(127, 161), 173], range(256, 324), strict=True))

    def __init__(self, model: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(model)
        self.merges = self.tokenizer.model
        special = {t.content[0] for t in self.tokenizer.get_added_tokens_decoder().values()}
        self.is_plain = re.compile(f"[{re.escape(''.join(sorted(self.PLAIN - special)))}]*").fullmatch
        self.older: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        found = self.get(part)
        if found is None:
            found = self.older.get(part)
            if found is None:
                seen = part if part.isascii() else part.encode().decode("latin-1").translate(self.UNSEEN)
                found = _little_endian([t.id for t in self.merges.tokenize(seen)])
            self[part] = found
        return found

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            if self.is_plain(word):
                parts = self.PARTS.findall(word.lower())
                found = self._part(parts[0]) if len(parts) == 1 else b"".join(map(self._part, parts))
            else:
                found = _little_endian(self.tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids)
        self[word] = found
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self) > WORDS_HELD // 2:
            self.older = dict(self)
            self.clear()
        return [b"".join(map(self.__getitem__, t.replace("\n", " ").split(" "))) for t in texts]


@functools.lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """The worker process's own encoder, so that its tasks share what it remembers."""
    return WordEncoder(model)


class OpenWindows:
    """A fixed number of partly filled sequences of ``size`` tokens."""

    def __init__(self, size: int, count: int):
        self.size, self.count, self.opened = size, count, 0
        self.room: list[tuple[int, int]] = []  # free tokens and number of each open window, fullest first
        self.held: dict[int, list[Piece]] = {}

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple[int, list[Piece]]]:
        """Places a document's ids; gives the number and pieces of each window that gets full."""
        total = len(ids) // 4
        start = 0
        while start < total:
            need = total - start
            best = bisect_left(self.room, (need, -1))
            if need >= self.size or (best == len(self.room) and len(self.room) < self.count):
                free, number = self.size, self.opened
                self.opened += 1
                self.held[number] = []
            else:
                free, number = self.room.pop(best if best < len(self.room) else 0)
            taken = min(free, need)
            self.held[number].append((doc_id, start, taken, ids[4 * start:4 * (start + taken)], total))
            if taken == free:
                yield number, self.held.pop(number)
            else:
                insort(self.room, (free - taken, number))
            start += taken


def _rows(pieces: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces, strict=True), kinds, strict=True)], names)


def _fill(docs: DataFrame, model: str, end_id: int, size: int) -> DataFrame:
    """Pieces of full windows, and those of the windows left open, which have a ``part`` and a place ``at`` in it."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows, part = word_encoder(model), OpenWindows(size, OPEN_WINDOWS), TaskContext.get().partitionId()
        for whole in batches:
            for first in range(0, whole.num_rows, 256):
                batch, full = whole.slice(first, 256), []
                coded = encoder.encode([t or "" for t in batch.column(1).to_pylist()])
                for doc_id, ids in zip(batch.column(0).to_pylist(), coded, strict=True):
                    for number, pieces in windows.add(doc_id, ids + end):
                        offset = 0
                        for piece in pieces:
                            full.append((*piece, (part + 1 << 32) + number, offset, None, None))
                            offset += piece[2]
                if full:
                    yield _rows(full)
        rest, at = [], 0
        for pieces in windows.held.values():
            for piece in pieces:
                rest.append((*piece, None, None, part, at))
                at += piece[2]
        if rest:
            yield _rows(rest)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(run, PIECES)


def _merge(rest: DataFrame, size: int) -> DataFrame:
    """Lays the pieces of all open windows end to end and cuts them into sequences."""
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rest.groupBy("part").agg(F.sum("length").alias("tokens"))  # one row per task
    total = parts.agg(F.sum("tokens")).first()[0] or 0
    left, cuts = total % size, [total - total % size]
    while left:
        cuts.append(cuts[-1] + (1 << left.bit_length() - 1))
        left -= 1 << left.bit_length() - 1
    starts = F.array(*[F.lit(c).cast("long") for c in cuts])
    placed = rest.join(F.broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("base"))), "part")
    placed = placed.withColumn("begin", F.col("base") + F.col("at")).withColumn("stop", F.col("begin") + F.col("length"))
    # No piece is longer than a sequence, so at most one even cut lies inside it.
    even = F.floor(F.col("begin") / size) * size + size
    inside = F.filter(F.array_union(F.array(even), starts), lambda c: (c > F.col("begin")) & (c < F.col("stop")) & ((c <= cuts[0]) | F.array_contains(starts, c)))
    cut = placed.withColumn("ends", F.array_sort(F.array_append(inside, F.col("stop"))))
    cut = cut.select("*", F.posexplode("ends").alias("n", "end"))
    cut = cut.withColumn("first", F.when(F.col("n") == 0, F.col("begin")).otherwise(F.get("ends", F.col("n") - 1)))
    skipped, length = F.col("first") - F.col("begin"), F.col("end") - F.col("first")
    tail = F.size(F.filter(starts, lambda c: c <= F.col("first")))  # 0 before the last tokens, then 1, 2 and so on
    opening = F.when(tail == 0, F.floor(F.col("first") / size) * size).otherwise(F.get(starts, tail - 1))
    return cut.select(
        "doc_id", (F.col("start") + skipped).alias("start"), length.alias("length"),
        F.expr("substring(ids, CAST(4 * (first - begin) + 1 AS int), CAST(4 * (end - first) AS int))").alias("ids"), "doc_tokens",
        F.when(tail == 0, F.floor(F.col("first") / size)).otherwise(cuts[0] // size + tail - 1).cast("long").alias("sequence_id"),
        (F.col("first") - opening).alias("offset"),
    )


def pack_documents(docs: DataFrame, model: str, end_id: int = 2, size: int = 4096) -> DataFrame:
    """(doc_id, start, length, ids, doc_tokens, sequence_id, offset): the pieces of every row of ``docs`` (doc_id, text).

    A document is its text's ids and ``end_id``. A piece holds ``length`` of them from ``start``
    on, as little-endian 32-bit integers in ``ids``, and lies at ``offset`` in its sequence. Sequences hold
    ``size`` tokens; only the last few are shorter, each a power of two.

    A NULL text counts as empty, which leaves the end id alone. Repeated rows and rows
    without a doc_id are packed like any other. Other columns are not read. The filled
    windows are written under the shared checkpoint folder. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/packing-{uuid.uuid4().hex}"
    _fill(docs, model, end_id, size).write.option("compression", "zstd").parquet(path)
    pieces = spark.read.schema(PIECES).parquet(path)
    shown = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pieces.filter("part IS NULL").select(shown).union(_merge(pieces.filter("part IS NOT NULL"), size))
