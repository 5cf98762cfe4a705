"""Removal of passages that repeat across documents, by windows of three lines."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

WINDOW_LINES = 3
# Fewer words than this are not cut out of the middle of a paragraph: common short phrases are no passages.
LEAST_CUT = 15
# Inside a sentence a line ends after the word whose hash is the smallest among this many on either side.
# Lines there have seven words on average, so 50 words nearly always hold three whole ones.
NEAR_WORDS = 3
BLANK = np.isin(np.arange(256), list(b" \t\r\n\v\f"))
# First bytes of the characters from U+3000 on. They follow a sentence without a space.
WIDE = (np.arange(256) >= 0xE3) & (np.arange(256) <= 0xEF)
# As many texts are read at once, which keeps the arrays small.
TEXTS = 256
# Names for the operator's own columns, so that a table's other columns never clash.
ID, GONE = "__line_dedup_id", "__line_dedup_gone"
CUT = StructType([StructField("text", StringType()), StructField("lines", IntegerType())])


def _sentences(data: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where sentences and the lines of the file begin in UTF-8 ``data``, given where its texts begin."""
    at = np.flatnonzero((BLANK | WIDE)[data])
    at = at[at > 0]
    last = data[at - 1]
    ends = (data[at] == ord("\n")) | np.isin(last, list(b".!?"))
    for a, b, c in ("。".encode(), "！".encode(), "？".encode()):
        ends |= (last == c) & (data[at - 2] == b) & (data[at - 3] == a)
    return np.union1d(texts[texts < len(data)], at[ends])


def _lines(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each line of UTF-8 ``data`` begins, and the begin and end of its words
    (equal for a blank line)."""
    starts = _sentences(data, texts)
    blank = BLANK[data]
    # Scripts without spaces: about every other character, chosen by its code, begins a word.
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = blank[1:] | blank[:-1]
    wide = np.flatnonzero(WIDE[data])
    edge[wide[data[wide + 2] % 2 == 1]] = True
    edge[starts] = True
    first, end = np.flatnonzero(edge[:-1] & ~blank), np.flatnonzero(edge[1:] & ~blank) + 1

    if len(first) > 2 * NEAR_WORDS:
        spelled = data[first].astype(np.uint64) | data[end - 1].astype(np.uint64) << np.uint64(8) | (end - first).astype(np.uint64) << np.uint64(16)
        rank = spelled * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
        sentence = np.searchsorted(starts, first, side="right")
        size = len(first) - 2 * NEAR_WORDS
        own = rank[NEAR_WORDS:NEAR_WORDS + size]
        chosen = sentence[:size] == sentence[2 * NEAR_WORDS:]
        for k in range(NEAR_WORDS):
            chosen &= (own < rank[k:k + size]) & (own <= rank[k + NEAR_WORDS + 1:][:size])
        starts = np.union1d(starts, end[NEAR_WORDS:NEAR_WORDS + size][chosen])

    word = np.append(np.searchsorted(first, starts), len(first))
    full = word[1:] > word[:-1]
    begin, close = starts.copy(), starts.copy()
    begin[full], close[full] = first[word[:-1][full]], end[word[1:][full] - 1]
    return starts, begin, close


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every run of three non-blank lines: a 128-bit hash and the number of its first line."""
    for batch in batches:
        for part in (batch.slice(i, TEXTS) for i in range(0, batch.num_rows, TEXTS)):
            held = part.column(1).to_pylist()
            joined = b"".join(held)
            texts = np.cumsum([0, *map(len, held)])[:-1]
            _, begin, close = _lines(np.frombuffer(joined, dtype=np.uint8), texts)
            begin, close = begin[close > begin], close[close > begin]
            if len(begin) < WINDOW_LINES:
                continue
            digests = b"".join([blake2b(joined[a:b], digest_size=16).digest() for a, b in zip(begin.tolist(), close.tolist())])
            hashes = np.frombuffer(digests, dtype=np.int64).reshape(-1, 2)
            text = np.searchsorted(texts, begin, side="right") - 1
            number = np.arange(len(text)) - np.searchsorted(text, text)
            size = len(text) - WINDOW_LINES + 1
            whole = text[:size] == text[WINDOW_LINES - 1:]
            mixed = np.zeros((size, 2), dtype=np.int64)
            for k in range(WINDOW_LINES):
                mixed = mixed * 0x5851F42D4C957F2D + hashes[k:k + size]
            yield pa.RecordBatch.from_arrays([
                pa.array(mixed[whole, 0]), pa.array(mixed[whole, 1]),
                part.column(0).take(pa.array(text[:size][whole])), pa.array(number[:size][whole].astype(np.int32)),
            ], names=["h1", "h2", "id", "at"])


def _count_words(data: bytes) -> int:
    """Words parted by white space, and one for every two characters of scripts without any."""
    return len(data.split()) + int(WIDE[np.frombuffer(data, dtype=np.uint8)].sum()) // 2


def _without(text: str, windows: np.ndarray) -> tuple[str, int]:
    """``text`` without the windows that begin at the non-blank lines ``windows``, and how many lines went."""
    data = text.encode()
    starts, begin, close = _lines(np.frombuffer(data, dtype=np.uint8), np.zeros(1, dtype=np.int64))
    gone = np.flatnonzero(close > begin)[np.unique(np.add.outer(windows, np.arange(WINDOW_LINES)))]
    ends, lines = [*starts.tolist()[1:], len(data)], set()
    for run in np.split(gone, np.flatnonzero(np.diff(gone) > 1) + 1):
        a, b = int(starts[run[0]]), ends[run[-1]]
        whole = (a == 0 or data[a] == ord("\n")) and (b == len(data) or data[b] == ord("\n"))
        if whole or _count_words(data[a:b]) >= LEAST_CUT:
            lines.update(run.tolist())
    left = b"".join(data[a:b] for i, (a, b) in enumerate(zip(starts.tolist(), ends)) if i not in lines).decode()
    # The break or space before a line belongs to it, so a text that loses its first line starts with one.
    return left[1:] if 0 in lines and left[:1].isspace() else left, len(lines)


@F.pandas_udf(CUT)
def _cut(texts: pd.Series, windows: pd.Series) -> pd.DataFrame:
    cut = [(None, 0) if w is None else _without(t, w) for t, w in zip(texts, windows)]
    return pd.DataFrame(cut, columns=["text", "lines"])


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with the passages that an earlier document, or an earlier place in the
    same one, already holds cut out of ``text``; all other columns as they were,
    and ``lines_removed`` (a column of that name is replaced).

    A line ends at a line break, at the end of a sentence, and inside sentences of seven or more
    words after words chosen by their hash, so equal passages have equal lines wherever they
    stand. Three consecutive non-blank lines make a window; white space at a line's ends
    does not count. Of equal windows the one with the smallest doc_id, then the first in its
    text, stays. Every line covered by another one goes, so overlapping windows cut out a
    passage but for the words before its first and after its last whole line. A line that
    repeats alone stays, and so do fewer than 15 words in a row inside a paragraph.

    Texts under three non-blank lines, NULL texts and rows without a doc_id stay
    as they are; a text that repeats in full becomes empty. Rows that share a doc_id
    must be copies: they are one document and are cut alike. Empty input gives
    an empty result.
    """
    text = F.col("text").cast("string")
    told = docs.select(F.col("doc_id").alias("id"), text.cast("binary").alias("text")).filter("id IS NOT NULL AND text IS NOT NULL")
    kind = told.schema["id"].dataType.simpleString()
    windows = told.mapInArrow(_windows, f"h1 long, h2 long, id {kind}, at int")
    # Dealt out once, for both the search of the first places and the join with them. The filter,
    # which the join would add on its side only, keeps the two plans equal.
    windows = windows.filter("h1 IS NOT NULL AND h2 IS NOT NULL AND id IS NOT NULL")
    windows = windows.repartition("h1", "h2")
    place = F.struct("id", "at")
    first = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    later = windows.join(first.drop("n"), ["h1", "h2"]).filter(place != F.col("first"))
    gone = later.groupBy(F.col("id").alias(ID)).agg(F.collect_set("at").alias(GONE))

    joined = docs.drop("lines_removed").join(gone, docs["doc_id"] == gone[ID], "left")
    cut = joined.withColumn(ID, _cut(F.when(F.col(GONE).isNotNull(), text), F.col(GONE)))
    return cut.withColumns({
        "text": F.when(F.col(GONE).isNull(), F.col("text")).otherwise(F.col(ID)["text"]),
        "lines_removed": F.coalesce(F.col(ID)["lines"], F.lit(0)),
    }).drop(ID, GONE)
