"""Table queries over the lake views: schemas, filtered pages, the joined
daily view, listing lookups, row counts, repeated keys and result export."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodlake.operators.screen import ranked
from eodlake.schemas import FACT_KEY

JOINED_COLUMNS = {
    "margin_book": ["margin_balance", "margin_prev_balance", "short_balance"],
    "day_trades": ["day_trade_volume", "day_trade_buy_amount", "day_trade_sell_amount"],
    "inst_flows": ["foreign_net", "investment_trust_net", "dealer_net", "total_net"],
}
BAR_COLUMNS = ["date", "market", "symbol", "name", "open", "high", "low", "close", "volume", "amount", "transactions"]

# Columns a search over the joined tables returns, per table alias.
SEARCH_COLUMNS = {
    "p": BAR_COLUMNS,
    "m": ["margin_buy", "margin_sell", "margin_balance", "short_sell", "short_balance", "offset"],
    "d": JOINED_COLUMNS["day_trades"],
    "l": JOINED_COLUMNS["inst_flows"],
}


def dataset_schema(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """One row per stored column of each table (view name -> Parquet path),
    read from the Parquet metadata, and each table registered as a view."""
    rows = []
    for view, path in tables.items():
        df = spark.read.parquet(path)
        df.createOrReplaceTempView(view)
        for i, f in enumerate(df.schema.fields, start=1):
            rows.append((view, i, f.name, f.dataType.simpleString().lower()))
    return spark.createDataFrame(rows, "view string, position int, column string, type string")


def dataset_query(
    df: DataFrame,
    columns: list[str] | None = None,
    symbol: str | None = None,
    market: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    industry: str | None = None,
    name_contains: str | None = None,
    where: str | None = None,
    order_by: str | None = None,
    ascending: bool = False,
    limit: int | None = 100,
) -> DataFrame:
    """A filtered, ordered page of one table with a 1-based rank.

    Filters are ANDed; the name filter is a case-sensitive substring and
    ``where`` a free SQL predicate. Fact tables (with a date) order by date
    (descending unless ``ascending``) then symbol; the listing orders by
    ``order_by`` when given. Remaining columns break ties, NULLs first.
    """
    cond = F.lit(True)
    if symbol is not None:
        cond = cond & (F.col("symbol") == symbol)
    if market is not None:
        cond = cond & (F.col("market") == market)
    if "date" in df.columns:
        if start is not None:
            cond = cond & (F.col("date") >= F.lit(start))
        if end is not None:
            cond = cond & (F.col("date") <= F.lit(end))
    if industry is not None and "industry" in df.columns:
        cond = cond & (F.col("industry") == industry)
    if name_contains is not None:
        cond = cond & F.contains(F.col("name"), F.lit(name_contains))
    filtered = df.filter(cond)
    if where:
        filtered = filtered.filter(F.expr(where))
    cols = columns or df.columns
    out = filtered.select(*cols)
    if "date" in df.columns:
        first = [F.col("date").asc() if ascending else F.col("date").desc(), F.col("symbol").asc()]
        used = {"date", "symbol"}
    elif order_by:
        first = [F.col(order_by).asc_nulls_last()]
        used = {order_by}
    else:
        first, used = [], set()
    order = first + [F.col(c).asc_nulls_first() for c in cols if c not in used]
    return ranked(out, order, limit).select("rank", *cols)


def joined_daily(bars: DataFrame, margin_book: DataFrame, day_trades: DataFrame, inst_flows: DataFrame) -> DataFrame:
    """Every bar left-joined on (date, market, symbol) to the day's margin,
    day-trading and institutional rows; repeated keys multiply.

    All four sides hash-partition on the full key once; the joins then chain
    on that partitioning, and AQE splits a skewed key's partitions.
    """
    out = bars.select(*BAR_COLUMNS)
    sides = {"margin_book": margin_book, "day_trades": day_trades, "inst_flows": inst_flows}
    for name, side in sides.items():
        out = out.join(side.select(*FACT_KEY, *JOINED_COLUMNS[name]), FACT_KEY, "left")
    return out.select(*BAR_COLUMNS, *[c for cols in JOINED_COLUMNS.values() for c in cols])


def joined_query(
    bars: DataFrame,
    margin_book: DataFrame,
    day_trades: DataFrame,
    inst_flows: DataFrame,
    symbol: str | None = None,
    market: str | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
    where: str | None = None,
    ascending: bool = False,
    limit: int | None = None,
) -> DataFrame:
    """A search over the four daily tables, newest day first, then by symbol.

    ``where`` is a free SQL predicate naming the tables p (bars), m (margin), d (day trades) and
    l (institutional flows), over all their columns. Every filter left out keeps all rows. The
    symbol, market and date filters are on join keys, so they reach the scans of all four tables.
    """
    p = bars.alias("p")
    for column, value in (("symbol", symbol), ("market", market)):
        if value is not None:
            p = p.filter(F.col(f"p.{column}") == value)
    if start is not None:
        p = p.filter(F.col("p.date") >= F.lit(start))
    if end is not None:
        p = p.filter(F.col("p.date") <= F.lit(end))
    joined = p
    for alias, side in (("m", margin_book), ("d", day_trades), ("l", inst_flows)):
        same = [F.col(f"p.{k}") == F.col(f"{alias}.{k}") for k in FACT_KEY]
        joined = joined.join(side.alias(alias), same, "left")
    if where:
        joined = joined.filter(F.expr(where))
    found = joined.select(*[f"{alias}.{c}" for alias, cols in SEARCH_COLUMNS.items() for c in cols])
    found = found.orderBy(F.col("date").asc() if ascending else F.col("date").desc(), F.col("symbol").asc())
    return found if limit is None else found.limit(limit)


def stock_meta_lookup(listings: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """All listing rows of each symbol numbered by listing date (NULLs last),
    then market, name, industry and source file."""
    src = listings if symbols is None else listings.filter(F.col("symbol").isin(*symbols))
    w = Window.partitionBy("symbol").orderBy(
        F.col("listing_date").asc_nulls_last(), F.col("market").asc_nulls_last(), F.col("name").asc_nulls_last(),
        F.col("industry").asc_nulls_last(), F.col("source_file").asc_nulls_last(),
    )
    return src.select("symbol", F.row_number().over(w).alias("seq"), "name", "listing_date", "market", "industry")


def adhoc_sql(spark: SparkSession, statement: str) -> DataFrame:
    """User SQL over the registered views, in Spark's dialect."""
    return spark.sql(statement)


def dataset_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_fact_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Keys occurring in more than one row of each fact table, with the copy
    count and whether all copies are equal in every column. Grouping is a
    partial aggregation, so a hot key costs one running count per task. Copies
    are compared by a 64-bit hash of their values, so that only keys and hashes
    are shuffled; two differing rows share a hash once in 2^64 pairs."""
    parts = []
    for name, df in tables.items():
        values = [c for c in df.columns if c not in FACT_KEY]
        # The hash passes over NULLs, so where they stand is hashed too.
        row = F.xxhash64(*values, *[F.isnull(c) for c in values])
        grouped = df.groupBy(*FACT_KEY).agg(
            F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi")
        )
        dup = grouped.filter(F.col("copies") > 1)
        parts.append(dup.select(
            F.lit(name).alias("dataset"), *FACT_KEY, "copies", (F.col("_lo") == F.col("_hi")).alias("identical")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drop_repeated_rows(df: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Removes identical copies of the quarantined keys only; rows of other
    keys pass through without a shuffle of their own."""
    keys = quarantine.select(*FACT_KEY).distinct()
    hit = df.join(keys, FACT_KEY, "left_semi").dropDuplicates()
    rest = df.join(keys, FACT_KEY, "left_anti")
    return rest.unionByName(hit)


def export_results(df: DataFrame, path: str, fmt: str = "jsonl", array_bytes: int = 32 << 20) -> str:
    """Writes a result as JSON Lines, JSON (one array per part file) or CSV
    with a header. Dates are ISO; JSON keeps NULL fields as explicit nulls.

    A reader takes a JSON array whole, so a part file ends once it holds about ``array_bytes``."""
    if fmt == "csv":
        df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)
    elif fmt == "jsonl":
        df.write.mode("overwrite").option("ignoreNullFields", False).option("dateFormat", "yyyy-MM-dd").json(path)
    elif fmt == "json":
        lines = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("j"))

        def as_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            def array(parts: list[str]) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays([pa.array(["[" + ",\n".join(parts) + "]"])], ["value"])

            parts, size, written = [], 0, False
            for batch in batches:
                if batch.num_rows:
                    parts.append(",\n".join(batch.column(0).to_pylist()))
                    size += batch.nbytes
                if size >= array_bytes:
                    yield array(parts)
                    parts, size, written = [], 0, True
            if parts or not written:
                yield array(parts)

        # Each row is a whole array and gets a file of its own.
        lines.mapInArrow(as_arrays, "value string").write.mode("overwrite").option("maxRecordsPerFile", 1).text(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return path


