"""The security list over time: what each load added, renamed, reclassified or dropped.

A load is all files of one market and UTC day. Files are web pages or CSV exports under either
header set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.functions.cells import ALL_SPACE, is_symbol, unwrap
from eodlake.operators.dimensions import listing_page_rows
from eodlake.sources.reports import decode_payloads, payload_rows

CSV_HEADERS = [
    ["id", "name", "listing_date", "market", "industry"],
    ["Id", "Name", "PublishDate", "MarketId", "IndustryId"],
]
ATTRIBUTES = ["name", "listing_date", "market_label", "industry"]


def _csv_rows(files: DataFrame) -> DataFrame:
    """Listing rows below the header of each CSV file; a file without a header has none."""
    headers = [F.array(*[F.lit(name) for name in names]) for names in CSV_HEADERS]
    rows = files.select("load_id", "market", payload_rows(F.col("text")).alias("rows"))
    is_header = F.transform("rows", lambda r: (F.slice(r, 1, 5) == headers[0]) | (F.slice(r, 1, 5) == headers[1]))
    rows = rows.withColumn("header", F.array_position(is_header, True).cast("int")).filter("header > 0")
    below = F.slice("rows", F.col("header") + 1, F.size("rows"))
    cells = rows.select("load_id", "market", F.posexplode(below).alias("pos", "cells"))

    def text(i: int) -> Column:
        return F.regexp_replace(F.coalesce(unwrap(F.get("cells", F.lit(i))), F.lit("")), ALL_SPACE, "")

    return cells.select(
        "load_id", "market", "pos", text(0).alias("symbol"), text(1).alias("name"),
        F.try_to_date(text(2), "yyyy/MM/dd").alias("listing_date"), text(3).alias("market_label"),
        text(4).alias("industry"),
    )


def listing_load_rows(loads: DataFrame) -> DataFrame:
    """Every row with a usable symbol in the loaded files, with its ``load_id`` and place."""
    files = decode_payloads(loads.select("load_id", "market", "file_name", "content"))
    is_page = F.lower("file_name").endswith(".html")
    pages = listing_page_rows(files.filter(is_page).withColumnRenamed("text", "html"), "load_id")
    rows = pages.withColumnRenamed("page_id", "load_id").unionByName(_csv_rows(files.filter(~is_page)))
    return rows.filter(is_symbol(F.col("symbol")))


def empty_loads(loads: DataFrame) -> DataFrame:
    """Files that yield no listing row, such as a maintenance page."""
    return loads.select("load_id", "market", "file_name", "loaded_at").join(
        listing_load_rows(loads).select("load_id").distinct(), "load_id", "left_anti"
    )


def listing_history(loads: DataFrame) -> DataFrame:
    """One row per market, symbol and longest run of successive loads that agree on all attributes.

    ``valid_to`` is the day of the market's next load after the run, NULL while it lasts. Loads
    without any row are skipped, so a failed download drops no security. The table of load days
    is one row per market and day; everything else is grouped by security."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
    times = loads.select("load_id", "loaded_at", day.alias("day"))
    rows = listing_load_rows(loads).join(times, "load_id")
    newest = F.max_by(F.struct(*ATTRIBUTES), F.struct("loaded_at", "load_id", "pos"))
    listed = rows.groupBy("market", "symbol", "day").agg(newest.alias("listed"))

    in_market = Window.partitionBy("market").orderBy("day")
    days = rows.select("market", "day").distinct().select(
        "market", "day", F.row_number().over(in_market).alias("load_no"), F.lead("day").over(in_market).alias("next_day")
    )
    in_series = Window.partitionBy("market", "symbol").orderBy("day")
    seen = listed.join(days, ["market", "day"]).withColumn(
        "followed", F.coalesce(F.lag("load_no").over(in_series) == F.col("load_no") - 1, F.lit(False))
    )
    same = F.col("followed") & F.lag("listed").over(in_series).eqNullSafe(F.col("listed"))
    seen = seen.withColumn("starts", (~same).cast("int")).withColumn("run", F.sum("starts").over(in_series))
    runs = seen.groupBy("market", "symbol", "run").agg(
        F.min("day").alias("valid_from"), F.max_by("next_day", "day").alias("valid_to"),
        F.min_by("followed", "day").alias("followed"), F.first("listed").alias("listed"),
    )
    return runs.select(
        "market", "symbol", "valid_from", "valid_to",
        F.when(F.col("followed"), "changed").otherwise("added").alias("change"), "listed.*",
    )
