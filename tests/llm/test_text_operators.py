"""The text operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import sentencepiece

import corpus_pipeline
from eodlake.llm import near_dedup, toxicity
from eodlake.llm.decontamination import benchmark_overlaps
from eodlake.llm.line_dedup import remove_repeated_lines
from eodlake.llm.near_dedup import dart_signature, near_duplicate_groups
from eodlake.llm.piece_encoding import PieceVocabulary, encode_documents
from eodlake.llm.sharding import shard_documents
from eodlake.llm.toxicity import _fit, ngram_features, train_toxicity

DOCS = "doc_id bigint, text string, id string, words int"  # two columns more, named as inside the operators


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 0) for i, t in texts], DOCS)


def prose(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(count)]


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2**63, 400).astype(np.uint64)
    a, b = rng.uniform(0.2, 4, 400), rng.uniform(0.2, 4, 400)
    same = (dart_signature(elements, a, 4000) == dart_signature(elements, b, 4000)).mean()
    assert same == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_near_duplicate_groups(spark):
    base, other = prose(1, 200), prose(2, 200)
    # Copies of one text with a few words changed each: near the base, not always near each other.
    near = [[*base[:9 * k], "changed", *base[9 * k + 1:]] for k in range(1, 21)]
    texts = [(1, " ".join(base)), (2, " ".join(other)), (3, " ".join(other)), (4, ""), (5, ""), (6, None), (7, None), (8, "one"), (8, "one"), (None, "one")]
    texts += [(10 + i, " ".join(n)) for i, n in enumerate(near)]
    texts.append((40, " ".join(base[:100] + other[:100])))
    got = {r.doc_id: (r.group_id, r.kept) for r in near_duplicate_groups(table(spark, texts)).collect()}
    assert got == {
        1: (1, True), 2: (2, True), 3: (2, False), 4: (4, True), 5: (4, False), 6: (6, True), 7: (7, True), 8: (8, True), 40: (40, True),
    } | {10 + i: (1, False) for i in range(20)}


def test_links_across_the_blocks_of_a_large_bucket(spark, monkeypatch):
    # 30 texts of one component, then 12 of their own; every third of these is like a text of the large one or like the next.
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", 2_000)
    held = [set(range(100 * i, 100 * i + 40)) for i in range(42)]
    for i in range(30, 42, 3):
        held[i] = {*list(held[i - 30])[:38], 9_000 + i}
        held[i + 1] = {*list(held[i + 2])[:38], 9_000 + i}
    shingles = [(i, bytearray(np.sort(np.array([*h], dtype=np.uint64)).tobytes())) for i, h in enumerate(held)]
    placed = spark.createDataFrame([(0, 7, i, max(0, i - 29)) for i in range(42)], "band int, key bigint, id bigint, component bigint")
    found = near_dedup._links_across(placed, spark.createDataFrame(shingles, "id bigint, shingles binary")).collect()
    assert {(r.a, r.b) for r in found} == {(i - 30, i) for i in range(30, 42, 3)} | {(i + 1, i + 2) for i in range(30, 42, 3)}


@pytest.mark.parametrize("alike", [True, False])
def test_texts_of_many_buckets_meet_once(spark, monkeypatch, alike):
    # Ten buckets of the same large component and one odd text, with almost the same texts or with their own.
    def seen(met):
        return pa.table({"a": met["id"], "b": met["id"]})

    monkeypatch.setattr(near_dedup, "_joining_links", seen)
    held = [(band, [i for i in range(40) if i != band] if alike else range(4 * band, 4 * band + 4)) for band in range(10)]
    placed = [(band, 7, i, 0) for band, ids in held for i in ids] + [(band, 7, 50, 50) for band in range(10)]
    sets = [(i, bytearray(np.arange(300, dtype=np.uint64).tobytes())) for i in [*range(40), 50]]
    met = near_dedup._links_across(
        spark.createDataFrame(placed, "band int, key bigint, id bigint, component bigint"), spark.createDataFrame(sets, "id bigint, shingles binary")
    )
    assert sorted(r.a for r in met.collect()) == [*range(40), *([50] if alike else [50] * 10)]


def test_repeated_lines(spark):
    texts = [
        (1, "a\nb\nc\nd\nown 1"), (2, "own 2\n a\nb \n\nc\nd\nlast"), (3, "a\nb"), (4, "a\nb"), (5, None), (6, ""), (7, "a\nb\nc\nd\nown 1"),
        (8, "x\nx\nx\nx\nx"), (None, "a\nb\nc"),
    ]
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert got == {
        1: ("a\nb\nc\nd\nown 1", 0), 2: ("own 2\n\nlast", 4), 3: ("a\nb", 0), 4: ("a\nb", 0), 5: (None, 0), 6: ("", 0), 7: ("", 5),
        8: ("x", 4), None: ("a\nb\nc", 0),
    }


def test_passages_inside_paragraphs(spark):
    passage = "It was very late. Nobody else came! Why ever not? The door stood wide open. Rain fell on the stone step."
    texts = [(1, f"First of all, {passage} So it ended."), (2, f"Other words here. {passage} Another end."), (3, f"{passage}\nNew."), (4, "Why ever not? The door stood wide open."), (5, "昨天晚上下了很大的雨。街上一个人也没有看见。那扇门一直开着。"), (6, "夜。昨天晚上下了很大的雨。街上一个人也没有看见。那扇门一直开着。"),
             (7, "One more. Who knows? Not me. And so on."), (8, "Another text. Who knows? Not me. And so on. It goes on.")]
    got = {r.doc_id: (r.text, r.lines_removed) for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert got == {
        1: (texts[0][1], 0), 2: ("Other words here. It was very late. Another end.", 4), 3: ("New.", 5), 4: (texts[3][1], 0), 5: (texts[4][1], 0), 6: ("夜。", 3),
        7: (texts[6][1], 0), 8: (texts[7][1], 0),  # too few words to be a passage
    }


def test_passages_of_two_long_sentences(spark):
    texts = []
    for i in range(40):  # each passage stands in the middle of other sentences
        words = prose(1000 + i, 53)
        held = " ".join([*words[:26], f"{words[26]}.", *words[27:]])
        texts += [(2 * i, " ".join([*prose(100 + i, 9), held, *prose(200 + i, 12)])), (2 * i + 1, " ".join([*prose(300 + i, 30), held, *prose(400 + i, 5)]))]
    rows = {r.doc_id: r for r in remove_repeated_lines(table(spark, texts)).collect()}
    assert all(rows[2 * i].text == texts[2 * i][1] for i in range(40))
    assert sum(rows[2 * i + 1].lines_removed >= 3 for i in range(40)) >= 38
    for i in range(40):  # only words of the passage go
        assert rows[2 * i + 1].text.startswith(" ".join(prose(300 + i, 30))) and rows[2 * i + 1].text.endswith(" ".join(prose(400 + i, 5)))


def test_benchmark_overlaps_tolerate_any_two_changed_words(spark):
    item, rng = prose(3, 13), random.Random(4)
    texts, want = [], set()
    for a in range(13):
        for b in range(a + 1, 13):
            held = ["changed" if i in (a, b) else w for i, w in enumerate(item)]
            texts.append((len(texts), " ".join([*prose(100 + a, 5), *held, *prose(200 + b, 5)])))
            want.add(len(texts) - 1)
    for _ in range(30):  # three changed words are too many
        held = list(item)
        for i in rng.sample(range(13), 3):
            held[i] = "changed"
        texts.append((len(texts), " ".join(held)))
    texts += [(1000, None), (1001, ""), (None, " ".join(item)), (1002, " ".join(item).upper() + "!")]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (9, " ".join(item)), (8, None), (None, "short")], "item_id bigint, text string")
    got = benchmark_overlaps(table(spark, texts), benchmark).collect()
    assert {r.doc_id for r in got} == want | {1002}
    assert {r.item_id for r in got} == {7}


def test_short_benchmark_items(spark):
    nine, six, four = prose(5, 9), prose(6, 6), prose(7, 4)
    texts = [(i, " ".join([*prose(50 + i, 4), *nine[:i], "changed", *nine[i + 1:], *prose(80 + i, 4)])) for i in range(9)]
    texts += [(20, " ".join(["a", *six, "b"])), (21, " ".join([*six[:3], "changed", *six[4:]])), (22, " ".join(four)), (23, " ".join(["changed", *nine[1:8], "changed"]))]
    items = spark.createDataFrame([(1, " ".join(nine)), (2, " ".join(six)), (3, " ".join(four))], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlaps(table(spark, texts), items).collect()}
    assert got == {(i, 1) for i in range(9)} | {(20, 2)}


def test_copies_leave_the_pipeline_whole(spark):
    base = prose(8, 200)
    near = [*base[:60], "changed", *base[61:140], "changed", *base[141:]]
    docs = table(spark, [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base)), (4, " ".join(prose(9, 50))), (5, ""), (6, None)])
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id: r.text for r in corpus_pipeline.drop_near_copies(spark, kept, "").collect()} == {
        1: " ".join(base), 4: " ".join(prose(9, 50)), 5: "", 6: None,
    }


def test_pieces_equal_the_library(model):
    library, own, rng = sentencepiece.SentencePieceProcessor(model_proto=model), PieceVocabulary(model), random.Random(5)
    texts = ["", " ", "  a  b ", "\n\t", "▁a", "é😀\x00", "=" * 300, " " * 200, "abab" * 90, "<s> 12.5%"]
    texts += ["".join(rng.choice("aabeinrst  \n-_=.è0▁é😀") for _ in range(rng.randint(0, 80))) for _ in range(1500)]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        want = library.encode(text, add_bos=True, add_eos=True)
        assert np.frombuffer(ids, dtype="<u4").tolist() == want, text
        assert own.decode(want) == library.decode(want)


def test_long_unbroken_texts_equal_the_library(model):
    library, own, rng = sentencepiece.SentencePieceProcessor(model_proto=model), PieceVocabulary(model), random.Random(6)
    texts = ["".join(rng.choice(letters) for _ in range(60_000)) for letters in ("abcdefghijklmnopqrstuvwxyz", "etaoinshr", "aé漢字日本,.-0")]
    texts += [" " * n + end for n in (31, 32, 33, 50_000) for end in ("", "x", "漢", "\n")] + ["ab" * 30_000, "-" * 40_001]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert np.frombuffer(ids, dtype="<u4").tolist() == library.encode(text, add_bos=True, add_eos=True), (text[:20], len(text))


def test_null_text_is_encoded_as_empty(spark, model):
    rows = encode_documents(table(spark, [(1, None), (2, "")]), model).collect()
    assert [r.token_ids for r in rows] == [[1, 2], [1, 2]]
    assert rows[0].ids_sha256 == rows[1].ids_sha256


def test_toxicity_on_texts_it_never_saw(spark):
    # Made-up texts; "vexword" stands for an insult.
    texts = [(i, " ".join([*prose(i, 30), *(["vexword"] if i % 3 == 0 else [])])) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(240)] + [(1, None), (None, 1)], "doc_id bigint, toxic int")
    docs = table(spark, texts)
    learned = train_toxicity(docs, labels)
    assert all((learned.probability(t) >= 0.5) == (i % 3 == 0) for i, t in texts[240:])
    odd = table(spark, [(1, None), (2, ""), (3, "a vexword here")])
    scores = [r[0] for r in odd.select(learned.score(odd["text"])).collect()]
    assert scores[0] == scores[1] < 0.5 < scores[2]
    assert train_toxicity(docs, labels.limit(0)).probability("vexword") == 0.5


def test_toxicity_fit_needs_little_more_memory_than_its_rows():
    # Made-up feature sets: most say nothing about the label, feature 7 stands in all toxic rows.
    draw = np.random.default_rng(5)
    sets = [np.union1d(draw.integers(8, 1 << 18, 20_000), [7] if i % 2 else []).astype(np.int32) for i in range(400)]
    rows = pd.DataFrame({"toxic": [i % 2 for i in range(400)], "features": [s.tobytes() for s in sets]})
    tracemalloc.start()
    fitted = _fit(rows)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.frombuffer(fitted["weights"][0], dtype=np.float32)[7] > 0
    assert peak < 3 * rows["features"].map(len).sum()


def test_toxicity_fit_gets_only_telling_ngrams(spark, monkeypatch):
    # Made-up texts; "vexword" stands for an insult.
    texts = [(i, " ".join([*prose(i, 60), *(["vexword"] if i % 3 == 0 else [])])) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id bigint, toxic int")
    every = pd.DataFrame({"toxic": [int(i % 3 == 0) for i, _ in texts], "features": [np.unique(ngram_features(t)).tobytes() for _, t in texts]})
    fitted = _fit(every)
    learned = train_toxicity(table(spark, texts), labels)
    assert learned.weights == pytest.approx(np.frombuffer(fitted["weights"][0], dtype=np.float32), abs=1e-5)
    assert learned.bias == pytest.approx(fitted["bias"][0], abs=1e-5)

    def size(rows):
        return pd.DataFrame({"weights": [b""], "bias": [float(rows["features"].map(len).sum())]})

    monkeypatch.setattr(toxicity, "_fit", size)
    assert 0 < train_toxicity(table(spark, texts), labels).bias < every["features"].map(len).sum() / 10


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [(i, f"text {i // 4}\nline {i // 20}") for i in range(800)] + [(None, None), (900, ""), (900, "")]
    rows = shard_documents(table(spark, texts), 8).collect()
    slots = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(8)}
    assert len(rows) == 803
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(found) for found in slots.values()} == {100, 101}
    split = {r.doc_id // 4 for r in rows if r.doc_id is not None and r.doc_id < 800}
    together = sum(len({r.shard for r in rows if r.doc_id is not None and r.doc_id // 4 == g}) == 1 for g in split)
    assert together >= 190


@pytest.mark.parametrize("job", [near_duplicate_groups, remove_repeated_lines, shard_documents])
def test_empty_tables(spark, job):
    assert job(table(spark, []).limit(0)).count() == 0


def test_empty_sides_of_a_benchmark(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_overlaps(table(spark, [(1, "a b c")]), none).count() == 0
