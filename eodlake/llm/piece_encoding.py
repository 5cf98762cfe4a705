"""Byte-pair encoding and decoding with a sentencepiece model's vocabulary.

The text is cut where no piece can cross, before each white-space run, and every
distinct word is encoded once per task. All new words of a batch are merged together
in rounds over flat numpy arrays: look up the rank of each neighbouring pair, take
each word's lowest rank, merge all its occurrences from the left, and compact. Words
that take many rounds are parted wherever no piece can cross any more, so that their
distant parts merge in the same rounds.
"""

from __future__ import annotations

import codecs
import hashlib
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
NEVER = np.iinfo(np.int64).max
# Words known to a task at once; the memory is emptied when it is full.
WORDS_HELD = 400_000
# A batch of new words, in characters.
CHARS_AT_ONCE = 2_000_000
# Words that are still merging after so many rounds are parted, and again after as many more.
ROUNDS_BETWEEN_CUTS = 16


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("piece_encoding_each_byte", _each_byte)


class PieceVocabulary:
    """The pieces of a byte-pair sentencepiece model with byte fallback, without normalisation."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.begin, self.end = source.bos_id(), source.eos_id()
        names = [source.id_to_piece(i) for i in ids]
        self.surface = [
            b"" if source.is_control(i) else bytes([int(names[i][3:5], 16)]) if source.is_byte(i)
            else " ⁇ ".encode() if source.is_unknown(i) else names[i].replace(SPACE, " ").encode()
            for i in ids
        ]
        self.byte_ids = {self.surface[i][0]: i for i in ids if source.is_byte(i)}
        self.piece = {names[i]: i for i in ids if not (source.is_control(i) or source.is_byte(i) or source.is_unknown(i))}
        # Merging two pieces is allowed when their concatenation is a piece; better scores go first.
        order = {s: r for r, s in enumerate(sorted({source.get_score(i) for i in self.piece.values()}, reverse=True))}
        self.count = len(names) + 1  # one more for characters without a piece
        pairs = sorted(
            (self.piece[p[:k]] * self.count + self.piece[p[k:]], order[source.get_score(i)], i)
            for p, i in self.piece.items() for k in range(1, len(p)) if p[:k] in self.piece and p[k:] in self.piece
        )
        self.pair_keys, self.pair_ranks, self.pair_pieces = (np.array(x, dtype=np.int64) for x in zip(*pairs, strict=True))
        self.spelling = [*names, ""]
        self.spelling[source.unk_id()] = ""
        self._inside: set[str] | None = None
        # If all runs of spaces share the last rank, they fill up from the left to the longest one.
        runs = [p for p in self.piece if len(p) > 1 and not p.strip(SPACE)]
        tied = {source.get_score(self.piece[p]) for p in runs} == {min(source.get_score(i) for i in self.piece.values())}
        alone = not any(p.startswith(2 * SPACE) and p.strip(SPACE) for p in self.piece)
        self.longest_run = max(map(len, runs)) if tied and alone else 0
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; NEVER where the two do not merge."""
        keys = left * self.count + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        found = self.pair_keys[at] == keys
        return np.where(found, self.pair_ranks[at], NEVER), self.pair_pieces[at]

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """As ``_ranks``, for the pairs that start at the places ``at``; words stay apart."""
        following = np.minimum(at + 1, len(symbols) - 1)
        ranks, pieces = self._ranks(symbols[at], symbols[following])
        ranks[(word[at] != word[following]) | (following == at)] = NEVER
        return ranks, pieces

    def _crossable(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether any piece could still cover the border between two neighbouring symbols.

        Such a piece would hold the two symbols' characters side by side."""
        if self._inside is None:
            self._inside = {p[i:j] for p in self.piece for i in range(len(p)) for j in range(i + 2, len(p) + 1)}
        keys, at = np.unique(left * self.count + right, return_inverse=True)
        spelling, inside = self.spelling, self._inside
        pairs = zip((keys // self.count).tolist(), (keys % self.count).tolist(), strict=True)
        return np.array([spelling[a] + spelling[b] in inside for a, b in pairs], dtype=bool)[at]

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the flat ``symbols`` of many words; ``word`` holds each one's word, ascending."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        given, place = word, np.arange(len(symbols))
        if self.longest_run and len(symbols):
            # Spaces stand at the start of a word only, so a full run of them never meets the next one.
            first = np.append(True, word[1:] != word[:-1])
            offset = place - np.maximum.accumulate(np.where(first, place, 0))
            word = np.cumsum(first | ((symbols == self.piece[SPACE]) & (offset % self.longest_run == 0)))
        ranks, pieces = self._pairs(symbols, word, place)
        for turn in itertools.count(1):
            if not len(symbols):
                break
            if turn % ROUNDS_BETWEEN_CUTS == 0:
                cut = (word[1:] != word[:-1]) | ~self._crossable(symbols[:-1], symbols[1:])
                word = np.append(0, np.cumsum(cut))
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(ranks, starts)
            if (lowest == NEVER).any():
                left = np.repeat(lowest != NEVER, sizes)
                done.append((symbols[~left], place[~left]))
                symbols, word, place, ranks, pieces = (x[left] for x in (symbols, word, place, ranks, pieces))
                sizes, lowest = sizes[lowest != NEVER], lowest[lowest != NEVER]
                if not len(symbols):
                    break
            at = np.flatnonzero(ranks == np.repeat(lowest, sizes))
            # In a run of overlapping pairs every other one merges, from the left.
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(at) != 1), np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            # With several merges in a word, one may make a pair that ranks no later than
            # this one. Then the others wait, as that pair could come first.
            again = word[at][1:] == word[at][:-1]
            several = at[np.append(again, False) | np.append(False, again)]
            if len(several):
                held, merged = symbols.copy(), pieces[several]
                held[several] = merged
                previous = np.maximum(several - 1 - np.isin(several - 2, several), 0)
                following = np.minimum(several + 2, len(symbols) - 1)
                own = word[several]
                back = np.where((several > 0) & (word[previous] == own), self._ranks(held[previous], merged)[0], NEVER)
                ahead = np.where(
                    (several + 2 < len(word)) & (word[following] == own), self._ranks(merged, symbols[following])[0], NEVER
                )
                early = own[np.minimum(back, ahead) <= ranks[several]]
                if len(early):
                    at = at[np.append(True, ~again) | ~np.isin(word[at], early)]
            symbols[at] = pieces[at]
            stay = np.ones(len(symbols), dtype=bool)
            stay[at + 1] = False
            symbols, word, place, ranks, pieces = (x[stay] for x in (symbols, word, place, ranks, pieces))
            at -= np.arange(len(at))  # where the merged symbols are now
            new = np.concatenate([at, at[at > 0] - 1])
            ranks[new], pieces[new] = self._pairs(symbols, word, new)
        symbols, place = (np.concatenate([d[i] for d in done] or [symbols]) for i in (0, 1))
        order = np.argsort(place)
        return symbols[order], given[place[order]]

    def _learn(self, words: list[str]) -> None:
        """Adds the ids of new ``words``, as little-endian 32-bit integers, to the known ones.

        A word starts with a space unless it begins with several.
        """
        piece, missing = self.piece, self.count - 1
        spelled = [w.replace(" ", SPACE) if w[:1] == " " else SPACE + w for w in words]
        chars = "".join(spelled)
        table = {c: piece.get(c, missing) for c in set(chars)}
        symbols = np.fromiter(map(table.__getitem__, chars), dtype=np.int64, count=len(chars))
        sizes = np.fromiter(map(len, spelled), dtype=np.int64, count=len(words))
        symbols, word = self.merge(symbols, np.repeat(np.arange(len(words)), sizes))
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        data = symbols.astype("<u4").tobytes()
        self.known.update(zip(words, [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]))
        for w in np.unique(word[symbols == missing]).tolist():
            # Characters without a piece never merge; they become their bytes.
            lost = iter([c for c in spelled[w] if table[c] == missing])
            ids = np.frombuffer(self.known[words[w]], dtype="<u4").tolist()
            ids = [i for s in ids for i in ([self.byte_ids[b] for b in next(lost).encode()] if s == missing else [s])]
            self.known[words[w]] = np.array(ids, dtype="<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, begin and end included, as little-endian 32-bit integers."""
        if len(self.known) > WORDS_HELD:
            self.known.clear()
        split: list[list[str]] = []
        new: set[str] = set()
        for text in texts:
            text = text.replace(SPACE, " ")
            if not text:
                words = []
            elif "  " in text or text[0] == " " or text[-1] == " ":
                # Keep the spaces of a run; a single one is left out, as below.
                words = [w[1:] if w[1:2] != " " and len(w) > 1 else w for w in re.findall(" *[^ ]+| +", " " + text)]
            else:
                words = text.split(" ")
            split.append(words)
            new |= set(words).difference(self.known)
        batch, size = [], 0
        for w in new:
            batch.append(w)
            size += len(w)
            if size >= CHARS_AT_ONCE:
                self._learn(batch)
                batch, size = [], 0
        if batch:
            self._learn(batch)
        begin, end = (np.array([i], dtype="<u4").tobytes() for i in (self.begin, self.end))
        return [begin + b"".join([*map(self.known.__getitem__, words)]) + end for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: control ids are silent, one leading space is dropped, bytes
        that make no character become U+FFFD."""
        data = b"".join(map(self.surface.__getitem__, ids))
        first = next((i for i in ids if self.surface[i]), None)
        text = data.decode("utf-8", "piece_encoding_each_byte")
        return text[1:] if first in self._spaced else text

    @property
    def _spaced(self) -> set[int]:
        if not hasattr(self, "_spaced_ids"):
            self._spaced_ids = {i for p, i in self.piece.items() if p.startswith(SPACE)}
        return self._spaced_ids


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256, token_ids) for every row of ``docs``.

    Every whole text is encoded with begin and end ids and decoded again. A NULL text
    counts as empty, which gives the two ids alone. ``ids_sha256`` covers the ids as
    little-endian unsigned 32-bit integers, ``decoded_sha256`` the decoded text in UTF-8.
    Each row is handled alone: repeated rows repeat, other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(model)
        for whole in batches:
            for start in range(0, whole.num_rows, 256):
                batch = whole.slice(start, 256)
                coded = vocabulary.encode([t or "" for t in batch.column(1).to_pylist()])
                ids = [np.frombuffer(c, dtype="<u4") for c in coded]
                texts = [vocabulary.decode(i.tolist()) for i in ids]
                offsets = np.append(0, np.cumsum([len(i) for i in ids])).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(c).hexdigest() for c in coded]),
                    pa.array([hashlib.sha256(t.encode()).hexdigest() for t in texts]),
                    pa.ListArray.from_arrays(offsets, np.concatenate(ids).astype(np.int32)),
                ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"])

    told = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return told.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, token_ids array<int>")
