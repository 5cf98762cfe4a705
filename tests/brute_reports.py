"""A plain Python reader of landed report payloads, row by row, used as the
brute-force side of the ingest comparisons."""

from __future__ import annotations

import csv
import datetime as dt
import re
from decimal import Decimal, InvalidOperation

CODE = {"證券代號", "代號"}
NAME = {"證券名稱", "名稱"}
HEADER_RULES = {
    "price": (CODE, NAME),
    "legal_person": (CODE, NAME),
    "margin": ({"代號", "股票代號"}, {"名稱", "股票名稱"}),
    "day_trading": (CODE, NAME | {"股票名稱"}),
}
NULLS = {"", "--", "---", "N/A", "NA"}
WS = " \t\r\n\x0b\x0c　"


def decode(raw: bytes) -> str:
    data = bytes(raw).replace(b"\x00", b"")
    for enc in ("utf-8-sig", "cp950", "big5"):
        try:
            return data.decode(enc)
        except UnicodeDecodeError:
            pass
    return data.decode("utf-8", errors="replace")


def file_day(name: str):
    if not re.fullmatch(r"[0-9]{8}\.csv", name):
        return None
    try:
        return dt.datetime.strptime(name[:8], "%Y%m%d").date()
    except ValueError:
        return None


def latest(landed: list[dict]) -> list[dict]:
    best: dict[tuple, dict] = {}
    for r in landed:
        k = (r["dataset"], r["market"], r["file_name"])
        if k not in best or (r["landed_at"], r["report_id"]) > (best[k]["landed_at"], best[k]["report_id"]):
            best[k] = r
    return list(best.values())


def rows_of(text: str) -> list[list[str]]:
    out = []
    for line in re.split(r"\r?\n", text):
        line = re.sub(r'"="([^"]*)""', r'"\1"', line)  # a code wrapped twice
        cells = [c.strip(WS) for c in next(csv.reader([line]), [])] if line else []
        if any(c != "" for c in cells):
            out.append(cells)
    return out


def split_header(rows, dataset):
    codes, names = HEADER_RULES[dataset]
    for i, r in enumerate(rows):
        if len(r) > 1 and r[0] in codes and r[1] in names:
            return r, rows[i + 1:]
    return None, []


def unwrap(c: str | None) -> str | None:
    if c is None:
        return None
    t = c.strip(WS)
    if t.startswith("="):
        t = t[1:]
    if len(t) >= 2 and t.startswith('"') and t.endswith('"'):
        t = t[1:-1]
    return t.strip(WS)


def clean(c):
    t = unwrap(c)
    if t is None:
        return None
    t = t.replace(",", "")
    return None if t in NULLS else t


DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)")


def to_double(c):
    t = clean(c)
    return float(t) if t is not None and DEC.fullmatch(t) else None


def to_long(c):
    t = clean(c)
    if t is None:
        return None
    t = t.replace("%", "")
    neg = len(t) >= 2 and t.startswith("(") and t.endswith(")")
    body = t[1:-1] if neg else t
    if not DEC.fullmatch(body):
        return None
    try:
        v = int(Decimal(body))
    except InvalidOperation:
        return None
    v = -v if neg else v
    return v if -(2**63) <= v < 2**63 else None


def cell(row, i):
    return row[i] if i < len(row) else None


def by_name(header, row, aliases):
    for a in aliases:
        if a in header:
            return cell(row, header.index(a))
    return None


def symbol_ok(s):
    return s is not None and re.fullmatch(r"[A-Za-z0-9]+", s) is not None


def typed(dataset, market, day, file_name, header, row, spec):
    sym = unwrap(cell(row, 0))
    if not symbol_ok(sym):
        return None
    name = unwrap(cell(row, 1))
    out = [day, market, sym, "" if name is None else name]
    out += spec(header, row, market)
    out.append(f"{dataset}/{market}/{file_name}")
    return tuple(out)


def ingest(landed: list[dict], dataset: str, spec) -> list[tuple]:
    out = []
    for r in latest([x for x in landed if x["dataset"] == dataset]):
        day = file_day(r["file_name"])
        raw = r["content"] or b""
        if day is None or len(raw) == 0 or set(raw) == {0}:
            continue
        header, data = split_header(rows_of(decode(raw)), dataset)
        if header is None:
            continue
        for row in data:
            t = typed(dataset, r["market"], day, r["file_name"], header, row, spec)
            if t is not None:
                out.append(t)
    return out


def errors(landed: list[dict]) -> list[tuple]:
    out = []
    for r in latest(landed):
        raw = r["content"] or b""
        if not re.fullmatch(r"[0-9]{8}\.csv", r["file_name"]):
            reason = "bad_name"
        elif file_day(r["file_name"]) is None:
            reason = "bad_date"
        elif len(raw) == 0:
            reason = "empty_file"
        elif set(raw) == {0}:
            reason = "all_zero_file"
        elif split_header(rows_of(decode(raw)), r["dataset"])[0] is None:
            reason = f"{r['dataset']}_header_not_found"
        else:
            continue
        out.append((r["dataset"], r["market"], r["file_name"], reason))
    return out
