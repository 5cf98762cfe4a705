"""Secrets in texts: a wide search for long tokens and assigned values, and a random forest that drops false findings.

The forest looks at a finding's length, how its characters follow each other, how much of it
is dictionary words, the file's path and the words beside it.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words beside a finding that speak for a secret, and for a harmless identifier.
SECRET_WORDS = frozenset("api apikey auth bearer credential key passphrase password passwd private pwd secret token".split())
HARMLESS_WORDS = frozenset("build checksum commit digest example hash id md5 revision sample sha sha1 sha256 uuid version".split())
# Parts of a path where keys are used, and where they are mostly invented.
LIVE_PATHS, MOCK_PATHS = re.compile(r"env|config|deploy|settings|prod"), re.compile(r"test|example|fixture|mock|docs")
CANDIDATE = re.compile(r"[A-Za-z0-9_+/-]{16,}")
# Whatever is assigned to a name with a credential word in it, or stands in quotes beside one.
ASSIGNED = re.compile(
    r"(?i)(?:auth|bearer|credential|key|passphrase|password|passwd|private|pwd|secret|token)[A-Za-z0-9_-]{0,20}"
    r"""["']?(?:\s{0,3}(?:[:=]|=>|is)\s{0,3}(?:"([^"\n]{4,200})"|'([^'\n]{4,200})'|([^\s"']{4,200}))|\s{1,3}(?:"([^"\n]{4,200})"|'([^'\n]{4,200})'))"""
)
CONTEXT = 48
# The forest learns from at most this many labelled findings, chosen by a hash of their place.
TRAINING_ROWS = 20_000


class FindingFeatures:
    """Turns a finding into numbers, given a dictionary of at most some thousand words."""

    def __init__(self, dictionary: Iterable[str]):
        self.words = {w.lower() for w in dictionary if len(w) >= 4}
        self.longest = max(map(len, self.words), default=0)
        pairs = Counter(a + b for w in self.words for a, b in zip(w, w[1:]))
        total = sum(pairs.values())
        self.usual = {p: math.log((n + 1) / (total + 676)) for p, n in pairs.items()}
        self.rare = math.log(1 / (total + 676))

    def _covered(self, text: str) -> float:
        """The share of characters in dictionary words, taking the longest from the left."""
        at = covered = 0
        while at < len(text):
            size = next((n for n in range(min(self.longest, len(text) - at), 3, -1) if text[at:at + n] in self.words), 0)
            covered += size
            at += size or 1
        return covered / len(text)

    def __call__(self, found: str, before: str, after: str, path: str) -> list[float]:
        lower, size = found.lower(), len(found)
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "s" for c in found]
        near = re.findall(r"[a-z0-9]+", before.lower())[-4:] + re.findall(r"[a-z0-9]+", after.lower())[:2]
        shares = [n / size for n in Counter(found).values()]
        return [
            float(size),
            kinds.count("d") / size,
            kinds.count("u") / size,
            sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
            sum(self.usual.get(lower[i:i + 2], self.rare) for i in range(size - 1)) / size,
            -sum(s * math.log2(s) for s in shares),
            self._covered(lower),
            float(bool(LIVE_PATHS.search(path.lower()))),
            float(bool(MOCK_PATHS.search(path.lower()))),
            float(len(SECRET_WORDS.intersection(near))),
            float(len(HARMLESS_WORDS.intersection(near))),
            float(before.rstrip()[-1:] in ("=", ":", '"', "'")),
        ]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where ``text`` may hold a secret: values beside a credential word, and all other runs of 16 or more key characters with a digit."""
    assigned = [m.span(m.lastindex) for m in ASSIGNED.finditer(text)]
    ends = dict(assigned)
    runs = [m.span() for m in CANDIDATE.finditer(text) if any(map(str.isdigit, m[0]))]
    starts = sorted(ends)
    for a, b in runs:
        at = bisect_right(starts, a) - 1
        if at < 0 or ends[starts[at]] < b:
            ends[a] = b
    return sorted(ends.items())


def secret_candidates(docs: DataFrame, dictionary: Iterable[str]) -> DataFrame:
    """(doc_id, start, length, sha256, features): every value beside a credential word, and every run of 16
    or more key characters with a digit, in the texts of ``docs`` (doc_id, path, text). The finding itself is only
    returned as a digest. NULL texts hold none, and a NULL path counts as empty."""
    features = FindingFeatures(dictionary)

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc, path, text in zip(frame["doc_id"], frame["path"], frame["text"]):
                for a, b in candidate_spans(text):
                    numbers = features(text[a:b], text[max(0, a - CONTEXT):a], text[b:b + CONTEXT], path)
                    rows.append((doc, a, b - a, hashlib.sha256(text[a:b].encode()).hexdigest(), numbers))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "sha256", "features"])

    told = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("path").cast("string"), F.lit("")).alias("path"), F.col("text").cast("string").alias("text"))
    told = told.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    return told.mapInPandas(scan, "doc_id long, start long, length long, sha256 string, features array<double>")


def train_secret_filter(candidates: DataFrame, labels: DataFrame) -> RandomForestClassificationModel | None:
    """A forest fitted on the ``candidates`` that ``labels`` (doc_id, start, is_secret) judges.

    Uses at most ``TRAINING_ROWS`` of them. Returns None when there are none.
    """
    judged = labels.filter("is_secret IS NOT NULL").select("doc_id", "start", F.col("is_secret").cast("double").alias("label"))
    rows = candidates.join(judged, ["doc_id", "start"]).orderBy(F.xxhash64("doc_id", "start")).limit(TRAINING_ROWS)
    rows = rows.select("label", array_to_vector("features").alias("features")).persist()
    try:
        if rows.isEmpty():
            return None
        # The copy leaves out the training summary, whose session can't be sent to executors once it has observed a metric.
        return RandomForestClassifier(numTrees=40, maxDepth=8, seed=7).fit(rows).copy()
    finally:
        rows.unpersist()


def judge_candidates(candidates: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """``candidates`` with ``score``, the forest's probability of a secret, and ``is_secret`` from
    one half on. Without a model every candidate stays a secret, with score 1."""
    if model is None:
        return candidates.drop("features").withColumns({"score": F.lit(1.0), "is_secret": F.lit(True)})
    judged = model.transform(candidates.withColumn("features", array_to_vector("features")))
    score = F.get(vector_to_array("probability"), 1) if model.numClasses > 1 else F.lit(0.0)
    return judged.select("doc_id", "start", "length", "sha256", F.coalesce(score, F.lit(0.0)).alias("score")).withColumn("is_secret", F.col("score") >= 0.5)
