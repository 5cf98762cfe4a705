"""Landed exchange reports to typed lake rows.

A landed report is one CSV payload (preamble, header, data rows, footer) in
UTF-8, UTF-8 with BOM, CP950 or Big5. The plan per dataset:

1. keep the latest landing of each (dataset, market, file_name); the choice
   aggregates only (landed_at, report_id), never the payloads;
2. decode bytes to text in an Arrow-batched ``mapInPandas`` (the only Python
   step: charset fallback has no Spark equivalent);
3. split lines and CSV fields, find each file's header, align fields by
   header name or position, cleanse and type: all Catalyst expressions.

A file's rows are bounded by the number of listed securities, so one
payload never outgrows a task. All rows of a file come from one payload row,
so its header is found on that row with array functions: no exchange.
"""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.functions.cells import (
    csv_cells, file_date, is_symbol, parse_double, parse_long, strip_text, text_or_empty, unwrap,
)

# Python tasks run this module's functions; pickling them by value lets
# executors run them without the package installed on their side.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CODE_LABELS = ["證券代號", "代號"]
NAME_LABELS = ["證券名稱", "名稱"]
MARGIN_CODE_LABELS = ["代號", "股票代號"]
MARGIN_NAME_LABELS = ["名稱", "股票名稱"]
DAY_TRADE_NAME_LABELS = ["證券名稱", "名稱", "股票名稱"]

# Price fields by header name, twse then tpex.
PRICE_ALIASES = {
    "close": ["收盤價", "收盤"],
    "open": ["開盤價", "開盤"],
    "high": ["最高價", "最高"],
    "low": ["最低價", "最低"],
    "volume": ["成交股數"],
    "amount": ["成交金額", "成交金額(元)"],
    "transactions": ["成交筆數"],
}
PRICE_DOUBLES = ("open", "high", "low", "close")

# Margin fields by zero-based position: (twse, tpex).
MARGIN_POSITIONS = {
    "margin_buy": (2, 3),
    "margin_sell": (3, 4),
    "margin_cash_repay": (4, 5),
    "margin_prev_balance": (5, 2),
    "margin_balance": (6, 6),
    "margin_limit": (7, 9),
    "short_buy": (8, 12),
    "short_sell": (9, 11),
    "short_stock_repay": (10, 13),
    "short_prev_balance": (11, 10),
    "short_balance": (12, 14),
    "short_limit": (13, 17),
    "offset": (14, 18),
}
MARGIN_NOTE_POSITION = (15, 19)

# Day-trading fields by position in both markets, after symbol and name.
DAY_TRADE_POSITIONS = {"suspend_note": 2, "day_trade_volume": 3, "day_trade_buy_amount": 4, "day_trade_sell_amount": 5}

# Institutional-flow measures: the two header aliases each may appear under.
LEGAL_PERSON_ALIASES = {
    "foreign_buy": ["外陸資買進股數(不含外資自營商)", "外資及陸資(不含外資自營商)-買進股數"],
    "foreign_sell": ["外陸資賣出股數(不含外資自營商)", "外資及陸資(不含外資自營商)-賣出股數"],
    "foreign_net": ["外陸資買賣超股數(不含外資自營商)", "外資及陸資(不含外資自營商)-買賣超股數"],
    "foreign_dealer_buy": ["外資自營商買進股數", "外資自營商-買進股數"],
    "foreign_dealer_sell": ["外資自營商賣出股數", "外資自營商-賣出股數"],
    "foreign_dealer_net": ["外資自營商買賣超股數", "外資自營商-買賣超股數"],
    "investment_trust_buy": ["投信買進股數", "投信-買進股數"],
    "investment_trust_sell": ["投信賣出股數", "投信-賣出股數"],
    "investment_trust_net": ["投信買賣超股數", "投信-買賣超股數"],
    "dealer_net": ["自營商買賣超股數", "自營商-買賣超股數"],
    "dealer_self_buy": ["自營商買進股數(自行買賣)", "自營商(自行買賣)-買進股數"],
    "dealer_self_sell": ["自營商賣出股數(自行買賣)", "自營商(自行買賣)-賣出股數"],
    "dealer_self_net": ["自營商買賣超股數(自行買賣)", "自營商(自行買賣)-買賣超股數"],
    "dealer_hedge_buy": ["自營商買進股數(避險)", "自營商(避險)-買進股數"],
    "dealer_hedge_sell": ["自營商賣出股數(避險)", "自營商(避險)-賣出股數"],
    "dealer_hedge_net": ["自營商買賣超股數(避險)", "自營商(避險)-買賣超股數"],
    "total_net": ["三大法人買賣超股數", "三大法人買賣超股數合計"],
}

# Canonical text layout of a price report, with each market's header names.
CANONICAL_PRICE_FIELDS = ["symbol", "name", "volume", "transactions", "amount", "open", "high", "low", "close"]
TWSE_PRICE_HEADER = ["證券代號", "證券名稱", "成交股數", "成交筆數", "成交金額", "開盤價", "最高價", "最低價", "收盤價"]
TPEX_PRICE_HEADER = ["代號", "名稱", "成交股數", "成交筆數", "成交金額(元)", "開盤", "最高", "最低", "收盤"]

FILE_KEY = ["dataset", "market", "file_name"]


# ---------------------------------------------------------------- selection

def latest_landings(landed: DataFrame, dataset: str | None = None) -> DataFrame:
    """The current landing of each file: greatest landed_at, then report_id.

    The choice aggregates only the small key struct (map-side partial
    aggregation), then a semi join brings back the chosen payloads, so a file
    polled many times never drags its payloads through a shuffle.
    """
    src = landed if dataset is None else landed.filter(F.col("dataset") == dataset)
    chosen = src.groupBy(*FILE_KEY).agg(F.max(F.struct("landed_at", "report_id")).alias("_m"))
    ids = chosen.select(F.col("_m.report_id").alias("report_id"))
    return src.join(ids, "report_id", "left_semi")


def with_file_facts(df: DataFrame) -> DataFrame:
    """Adds the file date and the byte-level status: empty_file when there are
    no bytes, all_zero_file when every byte is NUL, else NULL."""
    n = F.length("content")
    all_zero = F.hex("content").rlike(r"\A(00)+\z")
    status = F.when(n == 0, "empty_file").when(all_zero, "all_zero_file")
    return df.withColumns({"date": file_date(F.col("file_name")), "byte_status": status})


# ---------------------------------------------------------------- decoding

def decode_bytes(raw: bytes | None) -> str:
    """NULs dropped, then UTF-8 (BOM optional), CP950, Big5, lossy UTF-8."""
    if raw is None:
        return ""
    data = bytes(raw).replace(b"\x00", b"")
    for encoding in ("utf-8-sig", "cp950", "big5"):
        try:
            return data.decode(encoding)
        except UnicodeDecodeError:
            continue
    return data.decode("utf-8", errors="replace")


def decode_payloads(df: DataFrame) -> DataFrame:
    """Replaces ``content`` by its decoded ``text``; all other columns pass."""
    out_fields = [f for f in df.schema.fields if f.name != "content"]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_fields) + ", text string"
    keep = [f.name for f in out_fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = pdf[keep].copy()
            out["text"] = [decode_bytes(b) for b in pdf["content"]]
            yield out

    return df.mapInPandas(decode, schema)


def payload_rows(text: Column) -> Column:
    """The non-blank CSV rows of one payload, cells trimmed, as
    ARRAY<ARRAY<STRING>> in file order."""
    rows = F.transform(F.split(text, r"\r?\n"), lambda line: F.transform(csv_cells(line), strip_text))
    return F.filter(rows, lambda cells: F.exists(cells, lambda c: c != ""))


def header_rule(dataset: str, cells: Column | None = None) -> Column:
    """Whether a row is the header of its file, by the dataset's labels."""
    cells = F.col("cells") if cells is None else cells
    first, second = F.get(cells, 0), F.get(cells, 1)
    if dataset == "margin":
        return first.isin(*MARGIN_CODE_LABELS) & second.isin(*MARGIN_NAME_LABELS)
    if dataset == "day_trading":
        return first.isin(*CODE_LABELS) & second.isin(*DAY_TRADE_NAME_LABELS)
    return first.isin(*CODE_LABELS) & second.isin(*NAME_LABELS)


def header_position(rows: Column, dataset: str) -> Column:
    """1-based position of the first header row in ``rows``, 0 when none."""
    flags = F.transform(rows, lambda r: F.coalesce(header_rule(dataset, r), F.lit(False)))
    return F.coalesce(F.array_position(flags, True).cast("int"), F.lit(0))


ROWS_TYPE = "array<array<string>>"


def _bind(value: Column, body) -> Column:
    """``body(v)`` with ``v`` bound to ``value``, evaluated once: a lambda
    variable, so the optimizer cannot copy ``value`` into every use."""
    return F.get(F.transform(F.array(value), body), 0)


def split_at_header(text: Column, dataset: str) -> Column:
    """STRUCT<header, data_rows> of one payload: the first header row by the
    dataset's rule (NULL when none) and the rows after it (empty when none).
    The payload is parsed once however often the fields are used."""
    def with_rows(rows: Column) -> Column:
        def with_pos(hp: Column) -> Column:
            found = hp > 0
            return F.struct(
                F.when(found, F.get(rows, hp - 1)).alias("header"),
                F.when(found, F.slice(rows, hp + 1, F.size(rows) - hp)).otherwise(F.array().cast(ROWS_TYPE))
                .alias("data_rows"),
            )
        return _bind(header_position(rows, dataset), with_pos)
    return _bind(payload_rows(text), with_rows)


def with_header_split(decoded: DataFrame, dataset: str) -> DataFrame:
    """Replaces ``text`` by the file's ``header`` (NULL when none) and its
    ``data_rows`` after the header (empty when none), per payload row.

    A file's rows all come from one payload, so the header is found with
    array functions on that row: no exchange, no join, one decode.
    """
    keep = [c for c in decoded.columns if c != "text"]
    split = decoded.select(*keep, split_at_header(F.col("text"), dataset).alias("_split"))
    return split.select(*keep, "_split.header", "_split.data_rows")


def with_headers(decoded: DataFrame, dataset: str, layout=None) -> DataFrame:
    """One row per data row after each file's header, as ``cells``, with
    ``row_no`` (from 1 after the header) attached. Files without a header
    keep no rows.

    Without ``layout`` each row carries its file's ``header`` cells. With it,
    ``layout(header)`` is evaluated once per file and each row carries only
    that result as ``layout`` (for instance the index of every named field),
    so rows neither copy the header nor search it again.

    The rows are built inside one expression and exploded by one generator,
    so the payload is parsed exactly once per file.
    """
    keep = [c for c in decoded.columns if c != "text"]

    def rows_of(split: Column) -> Column:
        def with_file_part(part: Column) -> Column:
            name = "header" if layout is None else "layout"
            return F.transform(
                split["data_rows"],
                lambda cells, i: F.struct(part.alias(name), (i + 1).alias("row_no"), cells.alias("cells")),
            )
        return with_file_part(split["header"]) if layout is None else _bind(layout(split["header"]), with_file_part)

    return decoded.select(*keep, F.inline(_bind(split_at_header(F.col("text"), dataset), rows_of)))


def first_index(header: Column, aliases: list[str]) -> Column:
    """0-based index of the first alias present in ``header``, else NULL."""
    return F.coalesce(*[
        F.when(F.array_contains(header, a), F.array_position(header, a).cast("int") - 1) for a in aliases
    ])


def named_fields(aliases_by_field: dict[str, list[str]]):
    """A per-file layout: the cell index of each field, by its header aliases."""
    def layout(header: Column) -> Column:
        return F.struct(*[first_index(header, aliases).alias(f) for f, aliases in aliases_by_field.items()])
    return layout


# Datasets whose fields are found by header name; the others go by position.
NAMED_FIELDS = {"price": PRICE_ALIASES, "legal_person": LEGAL_PERSON_ALIASES}


def aligned_rows(decoded: DataFrame, dataset: str) -> DataFrame:
    """Data rows of decoded payloads, with the field layout of their file
    when the dataset reads fields by header name."""
    aliases = NAMED_FIELDS.get(dataset)
    return with_headers(decoded, dataset, None if aliases is None else named_fields(aliases))


def by_name(field: str) -> Column:
    """The cell of a named field, at the index its file's layout found (NULL
    when the header has none of its aliases or the row is shorter)."""
    return F.get(F.col("cells"), F.col("layout")[field])


def by_position(market_positions: tuple[int, int]) -> Column:
    twse, tpex = market_positions
    return F.when(F.col("market") == "tpex", F.get(F.col("cells"), tpex)).otherwise(F.get(F.col("cells"), twse))


def _source_file(dataset: str) -> Column:
    return F.concat(F.lit(f"{dataset}/"), F.col("market"), F.lit("/"), F.col("file_name"))


def _symbol_name() -> list[Column]:
    symbol = unwrap(F.get(F.col("cells"), 0)).alias("symbol")
    name = text_or_empty(F.get(F.col("cells"), 1)).alias("name")
    return [symbol, name]


def typed_rows(aligned: DataFrame, dataset: str) -> DataFrame:
    """Aligned rows (see ``aligned_rows``) to the dataset's lake columns;
    rows without an ASCII alphanumeric symbol are dropped."""
    key = [F.col("date"), F.col("market")]
    if dataset == "price":
        fields = [
            (parse_double(by_name(f)) if f in PRICE_DOUBLES else parse_long(by_name(f))).alias(f)
            for f in ("open", "high", "low", "close", "volume", "amount", "transactions")
        ]
    elif dataset == "margin":
        fields = [parse_long(by_position(pos)).alias(f) for f, pos in MARGIN_POSITIONS.items()]
        fields.append(text_or_empty(by_position(MARGIN_NOTE_POSITION)).alias("note"))
    elif dataset == "day_trading":
        fields = [text_or_empty(F.get(F.col("cells"), DAY_TRADE_POSITIONS["suspend_note"])).alias("suspend_note")]
        fields += [
            parse_long(F.get(F.col("cells"), DAY_TRADE_POSITIONS[f])).alias(f)
            for f in ("day_trade_volume", "day_trade_buy_amount", "day_trade_sell_amount")
        ]
    elif dataset == "legal_person":
        fields = [parse_long(by_name(f)).alias(f) for f in LEGAL_PERSON_ALIASES]
    else:
        raise ValueError(f"unknown dataset {dataset!r}")
    out = aligned.select(*key, *_symbol_name(), *fields, _source_file(dataset).alias("source_file"))
    return out.filter(is_symbol(F.col("symbol")))


# ---------------------------------------------------------------- pipeline

def staged_files(landed: DataFrame, dataset: str) -> DataFrame:
    """Latest landings of a dataset with file date and byte status."""
    return with_file_facts(latest_landings(landed, dataset))


def convertible(files: DataFrame) -> DataFrame:
    """Files with a real date in their name and some non-NUL bytes."""
    return files.filter(F.col("date").isNotNull() & F.col("byte_status").isNull())


def ingest_dataset(landed: DataFrame, dataset: str) -> DataFrame:
    """Typed lake rows of every current landing of ``dataset``."""
    files = convertible(staged_files(landed, dataset)).select("report_id", "market", "file_name", "date", "content")
    return typed_rows(aligned_rows(decode_payloads(files), dataset), dataset)


def ingest_price_reports(landed: DataFrame) -> DataFrame:
    return ingest_dataset(landed, "price")


def ingest_margin_reports(landed: DataFrame) -> DataFrame:
    return ingest_dataset(landed, "margin")


def ingest_day_trading_reports(landed: DataFrame) -> DataFrame:
    return ingest_dataset(landed, "day_trading")


def ingest_legal_person_reports(landed: DataFrame) -> DataFrame:
    return ingest_dataset(landed, "legal_person")


def file_outcomes(landed: DataFrame, dataset: str) -> DataFrame:
    """One row per current file of ``dataset`` with its build outcome:
    ``reason`` NULL when it converts, else why not, and ``rows``, the number
    of lake rows it yields (rows after the header with a usable symbol)."""
    files = staged_files(landed, dataset).select(
        "report_id", "dataset", "market", "file_name", "date", "byte_status", "content"
    )
    split = with_header_split(decode_payloads(files), dataset)
    named = F.col("file_name").rlike(r"\A[0-9]{8}\.csv\z")
    reason = (
        F.when(~named, "bad_name")
        .when(F.col("date").isNull(), "bad_date")
        .when(F.col("byte_status").isNotNull(), F.col("byte_status"))
        .when(F.col("header").isNull(), f"{dataset}_header_not_found")
    )
    usable = F.size(F.filter("data_rows", lambda r: is_symbol(unwrap(F.get(r, 0)))))
    return split.select(
        "report_id", "dataset", "market", "file_name", "date", reason.alias("reason"),
        F.when(reason.isNull(), usable).otherwise(0).cast("bigint").alias("rows"),
    )


def build_errors(landed: DataFrame, datasets=("price", "margin", "day_trading", "legal_person")) -> DataFrame:
    """Every current report file the build cannot convert, with the reason."""
    parts = [file_outcomes(landed, d).filter(F.col("reason").isNotNull()) for d in datasets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "market", "file_name", "reason")


def normalize_price_reports(landed: DataFrame) -> DataFrame:
    """Both price layouts as nine canonical text columns.

    Rows shorter than the header, rows without a code and rows equal to a
    header are dropped; values wrapped as ="…" are unwrapped. Applying it to
    its own output (rendered as a twse file) changes nothing.
    """
    files = convertible(staged_files(landed, "price")).select("report_id", "market", "file_name", "date", "content")
    rows = with_headers(decode_payloads(files), "price", _canonical_layout)
    rows = rows.filter(F.size("cells") >= F.col("layout.width"))
    cols = [unwrap(F.get(F.col("cells"), F.col("layout")[f])).alias(f) for f in CANONICAL_PRICE_FIELDS]
    out = rows.select("market", "file_name", *cols)
    is_header_row = F.col("symbol").isin(*CODE_LABELS) & F.col("name").isin(*NAME_LABELS)
    return out.filter(F.col("symbol").isNotNull() & (F.col("symbol") != "") & ~is_header_row)


def _canonical_layout(header: Column) -> Column:
    """Per price file: the header width and the index of each canonical
    field under its market's header name (-1 when absent)."""
    twse = F.array_contains(header, TWSE_PRICE_HEADER[0])
    positions = [
        (F.array_position(header, F.when(twse, F.lit(t)).otherwise(F.lit(p))).cast("int") - 1).alias(f)
        for f, t, p in zip(CANONICAL_PRICE_FIELDS, TWSE_PRICE_HEADER, TPEX_PRICE_HEADER)
    ]
    return F.struct(F.size(header).alias("width"), *positions)
