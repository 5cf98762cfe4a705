"""The dataset manifest, the draw towards a target and the packing against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eodlake.llm import packing
from eodlake.llm.manifest import dataset_manifest, fold
from eodlake.llm.packing import WordEncoder, pack_documents
from eodlake.llm.resampling import resample_documents


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


DOCS = "doc_id bigint, source string, lang string, n_chars int, text string, copy string, pos string, rank string"


def rows_of(texts, source=lambda i: "a"):
    """Rows with two more columns, named as inside the operators."""
    return [(i, source(i), None if i and i % 7 == 0 else "en", len(t or ""), t, t and t.replace("\n", ""), "x", "y") for i, t in texts]


def climb(nodes: list[str], paths: list[list[str]]) -> tuple[str, list[list[str]]]:
    """The root of ``nodes`` and each one's siblings, level by level."""
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, below in enumerate(under):
            run = range(i - i % 3, min(i - i % 3 + 3, len(nodes)))
            for leaf in below:
                paths[leaf].extend(nodes[j] for j in run if j != i)
        under = [sum(under[i:i + 3], []) for i in range(0, len(nodes), 3)]
        nodes = [sha("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def plain_manifest(rows) -> dict:
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = defaultdict(list)
    for r in rows:
        trees[r[1]].append((r[0] is not None, r[0] or 0, sha("".join(map(field, r[:5]))), r))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    found = []
    for name in names:
        leaves = sorted(trees[name], key=lambda leaf: leaf[:3])
        subroot, paths = climb([leaf[2] for leaf in leaves], [[] for _ in leaves])
        found.append((subroot, leaves, paths))
    root, above = climb([f[0] for f in found], [[] for _ in found])
    return Counter(
        (leaf[3][0], leaf[2], subroot, root, sha("".join(path + outer)))
        for (subroot, leaves, paths), outer in zip(found, above, strict=True) for leaf, path in zip(leaves, paths, strict=True)
    )


@pytest.mark.parametrize("height", [1, 2, 8])
def test_manifest_equals_a_plain_tree(spark, height):
    texts = [(i, f"line {i}\nmore" if i % 3 else f"one line {i}") for i in range(200)]
    texts += [(2**60 + 1, "big id"), (300, None), (301, ""), (302, "ü\n\n"), (5, "again"), (5, "again"), (None, "no id"), (303, "long " * 50_000)]
    rows = rows_of(texts, lambda i: None if i in (3, 300) else "z" if i == 9 else "é" if i and i % 11 == 0 else "hot")
    got = dataset_manifest(spark.createDataFrame(rows, DOCS), "copy", height).collect()
    assert Counter((r.doc_id, r.leaf, r.subroot, r.root, sha(re.sub("[*/]", "", r.proof))) for r in got) == plain_manifest(rows)
    assert Counter((r.doc_id, r.verified) for r in got) == Counter((r[0], r[4] == r[5]) for r in rows)
    assert all(r.verified == (r.folded_root == r.root) and fold(r.leaf, r.proof) == r.root for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    docs = spark.createDataFrame(rows_of([(1, "a")]), DOCS)
    only = dataset_manifest(docs).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof == "" and only.verified
    assert dataset_manifest(docs.limit(0)).count() == 0


def plain_draw(docs, target, percent):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bucket = lambda word: crc32(word.encode()) % 10_000
    s, t = (Counter(bucket(w) for text in side for w in words(text)) for side in ([d[1] for d in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for doc_id, text in docs:
        h = int(sha(f"2024:{doc_id}")[:8], 16)
        weight = sum(gain(bucket(w)) for w in words(text))
        rows.append((doc_id, len(words(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: n + 1 for n, r in enumerate(able[:len(able) * percent // 100])}
    return {r[0]: (*r[1:], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("percent", [10, 100, 0])
def test_draw_equals_a_plain_sort(spark, percent):
    rng = random.Random(1)
    vocabulary = [*(f"Word{i}" for i in range(300)), "ÉTÉ", "été", "İx", "a_b", "naïve\x7f", "下雨", "９"]
    docs = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(60)))) for i in range(900)]
    docs += [(1000, None), (1001, ""), (1002, " .,-"), (1003, "word1 " * 100_000)]
    target = [" ".join(rng.choice(vocabulary[:40]) for _ in range(50)) for _ in range(20)] + [None]
    table = spark.createDataFrame(rows_of(docs), DOCS).repartition(7)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: tuple(r)[1:] for r in resample_documents(table, wanted, percent).collect()}
    assert got == plain_draw(docs, target, percent)


def test_draw_of_repeated_rows(spark):
    docs = spark.createDataFrame(rows_of([(i % 3 or None, "same words " * 20) for i in range(300)]), DOCS)
    ranks = [r["rank"] for r in resample_documents(docs, docs.limit(0)).collect()]
    assert len(ranks) == 300 and sorted(r for r in ranks if r) == list(range(1, 31))
    assert resample_documents(docs.limit(0), docs).count() == 0


@pytest.fixture(scope="module")
def word_model() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_remembered_words_give_the_tokenizers_ids(word_model):
    texts = [
        "Hello  World\n\nit's DON'T we'll x's 'quoted' 123 4a5b", "Ärger, ÉTÉ été ́ alone ΣΑΣ İstanbul ß ﬁ", "下雨了。没有人。 a\tb\r\nc\x0bd\x1ce\x85f\xa0g　h i",
        "<|endoftext|> a<|startoftext|>b", "", " ", "😀👍🏽 ok... (\"yes\")!?", "x" * 3000, "\x00null",
    ]
    texts += [f"a{chr(i)}{chr(j)}b{chr(i)}" for i in range(128) for j in range(128)]
    want = [e.ids for e in Tokenizer.from_str(word_model).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(c, dtype="<u4").tolist() for c in WordEncoder(word_model).encode(texts)] == want


def test_accented_words_go_straight_to_the_merges(word_model):
    latin = [chr(c) for c in range(0xA0, 0x250)]
    texts = ["Été, naïve... ÄRGER!! Łódź9 œuvre%%%", *(f"a{x}b {x}{y}, {y}1{x}" for x in latin for y in latin[::7])]
    want = [e.ids for e in Tokenizer.from_str(word_model).encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(word_model)
    assert [np.frombuffer(c, dtype="<u4").tolist() for c in encoder.encode(texts)] == want
    straight = WordEncoder(word_model)
    straight.tokenizer = None
    assert np.frombuffer(straight.encode(texts[:1])[0], dtype="<u4").tolist() == want[0]


def test_words_met_again_outlast_a_full_memory(word_model, monkeypatch):
    monkeypatch.setattr(packing, "WORDS_HELD", 8)
    encoder, met = WordEncoder(word_model), Counter()
    merges = encoder.merges

    class Counted:
        def tokenize(self, part):
            met[part] += 1
            return merges.tokenize(part)

    encoder.merges = Counted()
    for i in range(50):
        encoder.encode(["often new" + "x" * i])
        assert len(encoder) + len(encoder.older) <= 16
    assert met["often"] == 1 and len(met) == 51


@pytest.mark.parametrize("parts", [1, 5, 40])
def test_packing_holds_each_id_once_without_padding(spark, word_model, parts):
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice(["alpha", "beta", "x1", "."]) for _ in range(int(rng.paretovariate(0.7) * 5) % 30_000))) for i in range(400)]
    texts += [(500, None), (501, ""), (7, texts[7][1]), (None, "no id")]
    docs = spark.createDataFrame(rows_of(texts), DOCS).repartition(parts)
    rows = pack_documents(docs, word_model).collect()
    encode = Tokenizer.from_str(word_model).encode
    want = Counter((i, tuple([*encode(t or "", add_special_tokens=False).ids, 2])) for i, t in texts)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert len(ids) == r.length > 0
        pieces[r.doc_id].append((r.start, ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for (doc_id, ids), copies in want.items():
        held = np.zeros(len(ids), dtype=int)
        for start, part, total in pieces[doc_id]:
            assert total == len(ids) and list(ids[start:start + len(part)]) == part
            held[start:start + len(part)] += 1
        assert (held == copies).all()
    sizes = []
    for held in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(held))]).tolist()
        assert ends[:-1] == [offset for offset, _ in sorted(held)]
        sizes.append(ends[-1])
    short = [s for s in sizes if s != 4096]
    assert all(s < 4096 and s & (s - 1) == 0 for s in short) and len(set(short)) == len(short)


def test_packing_of_no_documents(spark, word_model):
    assert pack_documents(spark.createDataFrame([], DOCS), word_model).select(F.count("*")).first()[0] == 0
