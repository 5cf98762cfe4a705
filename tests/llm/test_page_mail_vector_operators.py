"""URL filters, secret scan, mail conversations and near-duplicate vectors on made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from eodlake.llm.quote_threads import quote_conversations
from eodlake.llm.secret_scan import judge_candidates, secret_candidates, train_secret_filter
from eodlake.llm.url_filters import filter_captures
from eodlake.llm.vector_dedup import MultiIndex, fit_codebook, similar_vectors


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_captures_meet_the_entries_of_their_day(spark):
    entries = spark.createDataFrame([
        ("spam", "Bad.example", day(5), "add"), ("spam", "bad.example", day(10), "remove"), ("spam", "bad.example", day(20), "add"),
        ("ads", "good.example/ads/", day(1), "add"), ("ads", None, day(1), "add"), ("ads", "x.example", day(1), "other"),
        ("spam", "twice.example", day(3), "add"), ("spam", "twice.example", day(3), "remove"),
    ], "list_name string, pattern string, changed_on date, action string")
    captures = spark.createDataFrame([
        (1, "http://bad.example/", day(4)), (2, "http://www.bad.example:80/x?y", day(5)), (3, "https://bad.example", day(10)), (4, "https://bad.example", day(25)),
        (5, "http://good.example/ads/1", day(2)), (6, "http://good.example/adsense", day(2)), (7, None, day(2)), (8, "http://bad.example", None),
        (9, "http://notbad.example", day(6)), (10, "http://twice.example", day(6)), (2, "http://www.bad.example:80/x?y", day(5)),
    ], "page_id bigint, url string, fetched_on date")
    rows = filter_captures(captures, entries).collect()
    assert len(rows) == 11
    assert {r.page_id: r.lists for r in rows if r.blocked} == {2: ["spam"], 4: ["spam"], 5: ["ads"]}
    assert not any(r.blocked for r in filter_captures(captures, entries.limit(0)).collect())


def test_secrets_are_told_from_identifiers(spark):
    # Made-up credentials and commit ids of the same form.
    rng = np.random.default_rng(1)
    code = ["".join(rng.choice(list("0123456789abcdef"), 40)) for _ in range(200)]
    texts = [(i, None, f"see token = \"{c}\" there" if i % 2 else f"see commit {c} there") for i, c in enumerate(code)]
    found = secret_candidates(spark.createDataFrame([*texts, (500, "a", None)], "doc_id bigint, path string, text string"), ["there", "token"])
    labels = found.selectExpr("doc_id", "start", "CAST(doc_id % 2 AS int) AS is_secret").filter("doc_id < 120")
    judged = judge_candidates(found, train_secret_filter(found, labels)).collect()
    assert len(judged) == 200
    assert all(r.is_secret == (r.doc_id % 2 == 1) for r in judged if r.doc_id >= 120)
    assert train_secret_filter(found, labels.limit(0)) is None


def test_secrets_are_judged_in_a_session_that_observes_metrics(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    assert seen.get == {"n": 3}
    # Made-up credentials and commit ids.
    texts = [(i, "", f'{"token" if i % 2 else "commit"} = "{i:040x}"') for i in range(40)]
    found = secret_candidates(spark.createDataFrame(texts, "doc_id bigint, path string, text string"), ["commit", "token"])
    labels = found.selectExpr("doc_id", "start", "CAST(doc_id % 2 AS int) AS is_secret")
    judged = judge_candidates(found, train_secret_filter(found, labels)).collect()
    assert {r.doc_id for r in judged if r.is_secret} == set(range(1, 40, 2))


def test_short_passwords_are_judged(spark):
    # Made-up credentials beside a credential word, and harmless values beside one.
    rng = np.random.default_rng(3)
    secrets = ["".join(rng.choice(list("abcdEFGH2345"), 9)) + "!" for _ in range(150)]
    texts = [f'db_password = "{s}"' for s in secrets] + [f"password: {w}" for w in ["required", "unchanged", "optional"] * 50]
    found = secret_candidates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "'' AS path"), ["required", "unchanged", "optional"])
    spans = {r.doc_id: texts[r.doc_id][r.start:r.start + r.length] for r in found.collect()}
    assert [spans[i] for i in range(150)] == secrets
    labels = found.selectExpr("doc_id", "start", "CAST(doc_id < 150 AS int) AS is_secret").filter("doc_id % 2 = 0")
    judged = judge_candidates(found, train_secret_filter(found, labels)).filter("doc_id % 2 = 1").collect()
    assert {r.doc_id for r in judged if r.is_secret} == {i for i in range(150) if i % 2}


def test_common_notices_link_nothing(spark):
    # Made-up mail: two replies quote lost messages that end with the same notice as an invitation.
    at, notice = dt.datetime(2024, 1, 1), "This message is confidential."
    bodies = [
        (1, f"Lunch on Friday?\n\n{notice}"), (2, f"Fine\n> The contract needs another signature before it goes out.\n>\n> {notice}"),
        (3, f"Thanks\n> Your parcel has been held at the border since Monday.\n>\n> {notice}"), (4, f"Who has the keys to the cellar?\n\n{notice}"), (5, "Me\n> Who has the keys to the cellar?"),
    ]
    rows = [(i, at + dt.timedelta(minutes=i), b) for i, b in bodies]
    for count in (3, 5):
        got = quote_conversations(spark.createDataFrame(rows[:count], "message_id bigint, sent_at timestamp, body string")).collect()
        assert {r.message_id: r.conversation_id for r in got} == {i: min(i, 4) for i in range(1, count + 1)}


def test_conversations_from_quotes(spark):
    # Made-up mail. Message 3 answers 2; 4 quotes a lost message and below it 1.
    at = dt.datetime(2024, 1, 1)
    bodies = [
        (1, "Hello  there"), (2, "Fine\nOn 2024-01-01 00:01:00, a wrote:\n> hello there"), (3, "Good\n> Fine\n>> Hello there"),
        (4, "Late\n> never seen\n> > Hello there"), (5, "Hello there"), (6, "> unknown"), (7, None),
    ]
    rows = [(i, at + dt.timedelta(minutes=i), b) for i, b in bodies]
    got = quote_conversations(spark.createDataFrame([*rows, rows[0]], "message_id bigint, sent_at timestamp, body string")).collect()
    assert {r.message_id: (r.conversation_id, r.position, r.parent_id, r.depth, r.text) for r in got} == {
        1: (1, 0, None, 0, "Hello  there"), 2: (1, 1, 1, 1, "Fine"), 3: (1, 2, 2, 2, "Good"), 4: (1, 3, 1, 1, "Late"),
        5: (5, 0, None, 0, "Hello there"), 6: (6, 0, None, 0, ""), 7: (7, 0, None, 0, ""),
    }


def test_conversations_from_trimmed_quotes(spark):
    # Made-up mail. Messages 3 to 6 quote one paragraph, all but the signature, two messages at one level, and single lines.
    at = dt.datetime(2024, 1, 1)
    bodies = [
        (1, "Shall we meet on Monday morning?\n\nThe report is nearly\nfinished as well.\n\nThanks\nA"), (2, "The train was late again this morning.\n\nThanks\nB"),
        (3, "Good\n> The report is nearly finished\n> as well."), (4, "Yes\n> The train was late again this morning."),
        (5, "Both\n> Shall we meet on Monday morning?\n>\n> The train was late again this morning."), (6, "No\n> Shall we meet on Monday morning?\nFine\n> finished as well."),
        (7, "Lost\n> a text that nobody sent\n>\n> Thanks"),
    ]
    rows = [(i, at + dt.timedelta(minutes=i), b) for i, b in bodies]
    got = quote_conversations(spark.createDataFrame(rows, "message_id bigint, sent_at timestamp, body string")).collect()
    assert {r.message_id: r.parent_id for r in got} == {1: None, 2: None, 3: 1, 4: 2, 5: 2, 6: 1, 7: None}


@pytest.mark.parametrize("cell_rows", [500, 4])
def test_vector_links_equal_brute_force(spark, cell_rows):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(700, 16))
    near = base[:250] / np.linalg.norm(base[:250], axis=1, keepdims=True)
    shift = rng.normal(size=near.shape)
    near = near + shift / np.linalg.norm(shift, axis=1, keepdims=True) * rng.uniform(0.05, 0.22, (250, 1))
    x = np.vstack([base, near, base[:40], 2 * base[:10]])
    label = np.concatenate([np.arange(700) % 3, np.arange(250) % 3, np.arange(40) % 3, np.arange(10) % 3])
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [1.0, None], 1), (2003, [float("nan")] * 16, 1), (2004, x[0].tolist(), None), (2005, [], 1)]
    rows = [(i, v.tolist(), int(n)) for i, (v, n) in enumerate(zip(x, label, strict=True))]
    got = similar_vectors(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int"), cell_rows).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.98) & (label[:, None] == label[None])
    np.fill_diagonal(links, False)
    assert {r.vec_id: r.n_links for r in got} == dict(enumerate(links.sum(1).tolist())) | {i: 0 for i, _, _ in odd}
    component = np.arange(len(x))
    while ((lower := np.minimum(component, np.where(links, component, len(x)).min(1))) != component).any():
        component = lower
    assert {r.vec_id: r.component_id for r in got if r.vec_id < len(x)} == dict(enumerate(component.tolist()))
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_near_copies_are_in_visited_cells():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(6000, 32))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    shift = rng.normal(size=x.shape)
    shift -= (shift * x).sum(1, keepdims=True) * x
    cosine = rng.uniform(0.98, 0.985, (len(x), 1))
    near = cosine * x + np.sqrt(1 - cosine**2) * shift / np.linalg.norm(shift, axis=1, keepdims=True)
    index = MultiIndex(fit_codebook(x[:, :16], 48), fit_codebook(x[:, 16:], 48))
    visits, homes = index.visits(x), [cells[0] for cells in index.visits(near)]
    assert len(set(homes)) > 1500
    assert np.mean([len(cells) for cells in visits]) < 48 * 48 / 4
    assert sum(home in cells for home, cells in zip(homes, visits, strict=True)) >= len(x) - 1
