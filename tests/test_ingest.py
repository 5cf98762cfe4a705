"""Report ingest against a plain Python reader, and on made-up payloads."""

from __future__ import annotations

import datetime as dt

import brute_reports as br
import pytest
from compare import rows_equal

from eodlake.plans import ingest
from eodlake.schemas import TABLE_DDL
from eodlake.sources import reports as rp
from eodlake.sources.lake import Lake

PRICE_FIELDS = [("open", "d"), ("high", "d"), ("low", "d"), ("close", "d"), ("volume", "l"), ("amount", "l"),
                ("transactions", "l")]


def price_spec(header, row, market):
    out = []
    for f, kind in PRICE_FIELDS:
        v = br.by_name(header, row, rp.PRICE_ALIASES[f])
        out.append(br.to_double(v) if kind == "d" else br.to_long(v))
    return out


def margin_spec(header, row, market):
    i = 1 if market == "tpex" else 0
    out = [br.to_long(br.cell(row, pos[i])) for pos in rp.MARGIN_POSITIONS.values()]
    note = br.unwrap(br.cell(row, rp.MARGIN_NOTE_POSITION[i]))
    return out + ["" if note is None else note]


def day_trading_spec(header, row, market):
    note = br.unwrap(br.cell(row, 2))
    return ["" if note is None else note] + [br.to_long(br.cell(row, i)) for i in (3, 4, 5)]


def legal_person_spec(header, row, market):
    return [br.to_long(br.by_name(header, row, aliases)) for aliases in rp.LEGAL_PERSON_ALIASES.values()]


JOBS = [
    ("price", ingest.ingest_price_reports, price_spec),
    ("margin", ingest.ingest_margin_reports, margin_spec),
    ("day_trading", ingest.ingest_day_trading_reports, day_trading_spec),
    ("legal_person", ingest.ingest_legal_person_reports, legal_person_spec),
]


_LANDED: dict[str, list[dict]] = {}


def landed_rows(spark, root):
    if root not in _LANDED:
        _LANDED[root] = [r.asDict() for r in Lake(spark, root).landed_reports.collect()]
    return _LANDED[root]


@pytest.mark.parametrize("lake", ["lake_small", "lake_odd"])
@pytest.mark.parametrize(("dataset", "job", "spec"), JOBS, ids=[j[0] for j in JOBS])
def test_ingest_matches_python_reader(spark, request, lake, dataset, job, spec):
    root = request.getfixturevalue(lake)
    want = br.ingest(landed_rows(spark, root), dataset, spec)
    got = job(spark, root).collect()
    assert want, "the lake should hold some convertible reports"
    ok, why = rows_equal(got, want)
    assert ok, why


@pytest.mark.parametrize("lake", ["lake_small", "lake_odd"])
def test_build_errors_match_python_reader(spark, request, lake):
    root = request.getfixturevalue(lake)
    ok, why = rows_equal(ingest.build_errors(spark, root).collect(), br.errors(landed_rows(spark, root)))
    assert ok, why


def landed(spark, rows):
    at = dt.datetime(2026, 6, 8, 10, 0)
    full = [
        (i + 1, ds, mk, name, at + dt.timedelta(minutes=i), content)
        for i, (ds, mk, name, content) in enumerate(rows)
    ]
    return spark.createDataFrame(full, TABLE_DDL["landed_reports"])


# Made-up payloads in both markets' layouts, for the cell and decoding rules.
TWSE_PRICE = (
    '"115年06月08日 每日收盤行情"\n'
    '"證券代號","證券名稱","成交股數","成交筆數","成交金額","開盤價","最高價","最低價","收盤價"\n'
    '="0050","元大台灣50","1,234,567","2,345","98,765,432","180.50","182.00","179.50","181.00"\n'
    '"2330","台積電  ","(1,000)","12%","--","--","---","N/A","1,050.5"\n'
    '"台泥","bad code","1","1","1","1","1","1","1"\n'
    '"備註:"\n'
)
TPEX_PRICE = (
    "資料日期:115/06/08\n"
    "代號,名稱,收盤,漲跌,開盤,最高,最低,成交股數,成交金額(元),成交筆數\n"
    "6488,環球晶,\"500.00\",+1,\"495.00\",\"505.00\",\"490.00\",\"12,000\",\"6,000,000\",\"321\"\n"
)


def test_price_cells_and_encodings(spark):
    df = landed(spark, [
        ("price", "twse", "20260608.csv", b"\xef\xbb\xbf" + TWSE_PRICE.encode("utf-8")),
        ("price", "tpex", "20260608.csv", TPEX_PRICE.encode("cp950")),
        ("price", "twse", "20260609.csv", b""),
        ("price", "twse", "20260610.csv", b"\x00\x00\x00"),
        ("price", "twse", "20260611.csv", "<html><body>請稍候</body></html>".encode()),
        ("price", "twse", "20260230.csv", TWSE_PRICE.encode()),
        ("price", "twse", "2026-06-12.csv", TWSE_PRICE.encode()),
    ])
    rows = {(r.market, r.symbol): r for r in rp.ingest_price_reports(df).collect()}
    assert set(rows) == {("twse", "0050"), ("twse", "2330"), ("tpex", "6488")}
    etf = rows[("twse", "0050")]
    assert (etf.open, etf.high, etf.low, etf.close) == (180.5, 182.0, 179.5, 181.0)
    assert (etf.volume, etf.transactions, etf.amount) == (1234567, 2345, 98765432)
    assert etf.date == dt.date(2026, 6, 8) and etf.source_file == "price/twse/20260608.csv"
    tsmc = rows[("twse", "2330")]
    assert tsmc.name == "台積電"
    assert (tsmc.open, tsmc.high, tsmc.low, tsmc.close) == (None, None, None, 1050.5)
    assert (tsmc.volume, tsmc.transactions, tsmc.amount) == (-1000, 12, None)
    otc = rows[("tpex", "6488")]
    assert (otc.name, otc.close, otc.volume, otc.amount, otc.transactions) == ("環球晶", 500.0, 12000, 6000000, 321)
    reasons = {r.file_name: r.reason for r in rp.build_errors(df, ["price"]).collect()}
    assert reasons == {
        "20260609.csv": "empty_file", "20260610.csv": "all_zero_file", "20260611.csv": "price_header_not_found",
        "20260230.csv": "bad_date", "2026-06-12.csv": "bad_name",
    }


def test_latest_landing_wins(spark):
    old = TWSE_PRICE.replace('"181.00"', '"170.00"').encode()
    df = landed(spark, [("price", "twse", "20260608.csv", old), ("price", "twse", "20260608.csv", TWSE_PRICE.encode())])
    closes = {r.symbol: r.close for r in rp.ingest_price_reports(df).collect()}
    assert closes["0050"] == 181.0


def test_margin_positions_differ_per_market(spark):
    twse = ('"115年06月08日 融資融券彙總"\n"代號","名稱",' + ",".join(f'"c{i}"' for i in range(2, 16)) + "\n"
            '"2330","台積電",' + ",".join(f'"{i}"' for i in range(2, 16)) + "\n")
    tpex = ("資料日期:115/06/08\n代號,名稱," + ",".join(f"c{i}" for i in range(2, 20)) + "\n"
            "6488,環球晶," + ",".join(str(i) for i in range(2, 20)) + "\n")
    df = landed(spark, [("margin", "twse", "20260608.csv", twse.encode()), ("margin", "tpex", "20260608.csv", tpex.encode())])
    rows = {r.market: r for r in rp.ingest_margin_reports(df).collect()}
    for market, idx in (("twse", 0), ("tpex", 1)):
        r = rows[market]
        for field, pos in rp.MARGIN_POSITIONS.items():
            assert r[field] == pos[idx], (market, field)
        assert r.note == str(rp.MARGIN_NOTE_POSITION[idx])


def test_normalize_is_idempotent_on_canonical_text(spark):
    df = landed(spark, [("price", "twse", "20260608.csv", TWSE_PRICE.encode())])
    first = rp.normalize_price_reports(df).collect()
    header = ",".join(f'"{h}"' for h in rp.TWSE_PRICE_HEADER)
    body = "\n".join(",".join(f'"{v}"' for v in r[2:]) for r in first)
    again = rp.normalize_price_reports(landed(spark, [("price", "twse", "20260608.csv", f"{header}\n{body}\n".encode())]))
    ok, why = rows_equal(again.collect(), first)
    assert ok, why
    assert {r.symbol for r in first} == {"0050", "2330", "台泥"}
