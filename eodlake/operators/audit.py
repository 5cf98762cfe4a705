"""Completeness and freshness audits of the landed report files.

The audits work on small derived tables: one row per landed file (the
inventory) and one per known no-data day. Calendars are generated per feed
with ``sequence`` over its own date range, never by pairing tables, and the
set operations are anti and semi joins on (dataset, market, date).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eodlake.functions.cells import file_date
from eodlake.schemas import DATASETS, MARKETS

FEED_KEY = ["dataset", "market"]
DAY_KEY = ["dataset", "market", "date"]
SAMPLE = 8


def feeds(spark: SparkSession, datasets=DATASETS, markets=MARKETS) -> DataFrame:
    """The (dataset, market) pairs audited."""
    return spark.createDataFrame([(d, m) for d in datasets for m in markets], "dataset string, market string")


def _weekday(date: Column) -> Column:
    """Monday to Friday."""
    return ~F.dayofweek(date).isin(1, 7)


def audit_inventory(landed: DataFrame) -> DataFrame:
    """One row per landed (dataset, market, file_name) with its class, date,
    size of the latest landing and number of landings."""
    latest = F.max_by(F.length("content"), F.struct("landed_at", "report_id"))
    files = landed.groupBy("dataset", "market", "file_name").agg(
        latest.cast("bigint").alias("bytes"), F.count(F.lit(1)).alias("landings")
    )
    named = F.col("file_name").rlike(r"\A[0-9]{8}\.csv\z")
    day = file_date(F.col("file_name"))
    cls = (
        F.when(~named, "bad_name")
        .when(day.isNull(), "bad_date")
        .when(~_weekday(day), "weekend")
        .otherwise("valid")
    )
    return files.select("dataset", "market", "file_name", cls.alias("class"), day.alias("date"), "bytes", "landings")


def file_days(inventory: DataFrame) -> DataFrame:
    """Distinct (dataset, market, date) of files classed valid or weekend."""
    return inventory.filter(F.col("class").isin("valid", "weekend")).select(*DAY_KEY).distinct()


def expected_calendar(inventory: DataFrame, no_data: DataFrame) -> DataFrame:
    """Weekdays each feed should have, in price mode: price has its own days
    and its no-data days; other feeds follow their market's price days, within
    their own range."""
    days = file_days(inventory)
    ranges = feed_ranges(days)
    price_ranges = ranges.filter(F.col("dataset") == "price")
    price_days = days.filter(F.col("dataset") == "price").unionByName(
        no_data.filter(F.col("dataset") == "price").select(*DAY_KEY)
    ).distinct()
    price_expected = (
        price_days.join(F.broadcast(price_ranges), FEED_KEY)
        .filter((F.col("date") >= F.col("first_date")) & (F.col("date") <= F.col("end_date")) & _weekday(F.col("date")))
        .select(*DAY_KEY)
    )
    others = ranges.filter(F.col("dataset") != "price")
    follow = (
        price_expected.select("market", "date")
        .join(F.broadcast(others), "market")
        .filter((F.col("date") >= F.col("first_date")) & (F.col("date") <= F.col("end_date")))
        .select(*DAY_KEY)
    )
    return price_expected.unionByName(follow)


def feed_ranges(days: DataFrame) -> DataFrame:
    """Per feed with files: its first and last day, and the common end date
    (the latest file day over all feeds)."""
    ranges = days.groupBy(*FEED_KEY).agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    end = days.agg(F.max("date").alias("end_date")).withColumn("_k", F.lit(1))
    return ranges.withColumn("_k", F.lit(1)).join(F.broadcast(end), "_k").drop("_k")


def missing_dates(inventory: DataFrame, no_data: DataFrame) -> DataFrame:
    """Expected days with neither a landed file nor a known no-data entry."""
    expected = expected_calendar(inventory, no_data)
    return expected.join(file_days(inventory), DAY_KEY, "left_anti").join(
        no_data.select(*DAY_KEY).distinct(), DAY_KEY, "left_anti"
    )


def tail_gaps(inventory: DataFrame, no_data: DataFrame) -> DataFrame:
    """Weekdays after a market's last price file on which another feed of the
    market has a file, not known as a price no-data day."""
    days = file_days(inventory)
    last = days.filter(F.col("dataset") == "price").groupBy("market").agg(F.max("date").alias("last_price"))
    other = days.filter(F.col("dataset") != "price").select("market", "date").distinct()
    gaps = other.join(F.broadcast(last), "market", "left").filter(
        (F.col("last_price").isNull() | (F.col("date") > F.col("last_price"))) & _weekday(F.col("date"))
    )
    known = no_data.filter(F.col("dataset") == "price").select("market", "date").distinct()
    return gaps.join(known, ["market", "date"], "left_anti").select("market", "date")


def calendar_mode_gaps(inventory: DataFrame, no_data: DataFrame, start: dt.date) -> DataFrame:
    """Missing days of every feed under two calendars that do not lean on prices.

    ``strict`` expects every weekday from ``start`` to the latest file day of all feeds;
    ``inferred`` only those on which either market has a file, or a known no-data day, of the
    same dataset. A day the feed itself has, or is known to lack data for, is no gap."""
    files = file_days(inventory)
    known = files.unionByName(no_data.select(*DAY_KEY)).distinct()
    end = files.agg(F.max("date").alias("end")).filter(F.col("end") >= F.lit(start))
    days = end.select(F.explode(F.sequence(F.lit(start), F.col("end"))).alias("date")).filter(_weekday(F.col("date")))
    per_day = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dataset"), F.lit(m).alias("market")) for d in DATASETS for m in MARKETS
    ]))
    strict = days.select("date", per_day.alias("feed")).select("feed.*", "date").join(known, DAY_KEY, "left_anti")
    inferred = strict.join(known.select("dataset", "date").distinct(), ["dataset", "date"], "left_semi")
    return strict.select(F.lit("strict").alias("mode"), *DAY_KEY).unionByName(
        inferred.select(F.lit("inferred").alias("mode"), *DAY_KEY)
    )


def audit_coverage(spark: SparkSession, inventory: DataFrame, no_data: DataFrame) -> DataFrame:
    """Per feed completeness summary with samples and a status."""
    days = file_days(inventory)
    ranges = feed_ranges(days)
    expected = expected_calendar(inventory, no_data).groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("expected"))
    missing = missing_dates(inventory, no_data).groupBy(*FEED_KEY).agg(
        F.count(F.lit(1)).alias("missing"), F.array_sort(F.collect_list("date")).alias("_missing")
    )
    tails = tail_gaps(inventory, no_data).groupBy("market").agg(F.count(F.lit(1)).alias("_tails"))
    classes = inventory.groupBy(*FEED_KEY).agg(
        F.count_if(F.col("class").isin("valid", "weekend")).alias("files"),
        F.count_if(F.col("class").isin("bad_name", "bad_date")).alias("invalid"),
        F.count_if(F.col("class") == "weekend").alias("weekend"),
    )
    nd = (
        no_data.select(*DAY_KEY).distinct()
        .join(F.broadcast(ranges), FEED_KEY)
        .filter((F.col("date") >= F.col("first_date")) & (F.col("date") <= F.col("end_date")))
        .groupBy(*FEED_KEY).agg(F.count(F.lit(1)).alias("no_data"))
    )
    out = (
        feeds(spark)
        .join(classes, FEED_KEY, "left")
        .join(ranges.select(*FEED_KEY, "first_date", "last_date"), FEED_KEY, "left")
        .join(expected, FEED_KEY, "left")
        .join(missing, FEED_KEY, "left")
        .join(tails, "market", "left")
        .join(nd, FEED_KEY, "left")
    )
    zero = F.lit(0).cast("bigint")
    missing_list = F.coalesce(F.col("_missing"), F.array().cast("array<date>"))
    n = F.size(missing_list)
    out = out.select(
        "dataset", "market",
        F.coalesce("files", zero).alias("files"), "first_date", "last_date",
        F.coalesce("expected", zero).alias("expected"), F.coalesce("missing", zero).alias("missing"),
        F.when(F.col("dataset") == "price", zero).otherwise(F.coalesce("_tails", zero)).alias("tail_missing"),
        F.coalesce("no_data", zero).alias("no_data"), F.coalesce("invalid", zero).alias("invalid"),
        F.coalesce("weekend", zero).alias("weekend"),
        F.slice(missing_list, 1, SAMPLE).alias("missing_first"),
        F.when(n > SAMPLE, F.slice(missing_list, F.greatest(n - SAMPLE + 1, F.lit(1)), SAMPLE)).otherwise(missing_list).alias("missing_last"),
    )
    status = (
        F.when(F.col("files") == 0, "NO_LOCAL_FILES")
        .when(F.col("missing") + F.col("tail_missing") > 0, "MISSING")
        .otherwise("OK")
    )
    return out.withColumn("status", status)


def require_complete(coverage: DataFrame) -> DataFrame:
    """``coverage`` as it is, if every feed has files and misses no day. Otherwise reading its status
    fails, with an error that names the feed, which stops an audit run."""
    problem = F.concat_ws(" ", F.lit("audit failed:"), "dataset", "market", "status")
    return coverage.withColumn("status", F.when(F.col("status") == "OK", F.col("status")).otherwise(F.raise_error(problem)))


def audit_freshness(spark: SparkSession, inventory: DataFrame) -> DataFrame:
    """Per feed: latest file day, lag behind its market's price feed, stale."""
    latest = file_days(inventory).groupBy(*FEED_KEY).agg(F.max("date").alias("latest"))
    price = latest.filter(F.col("dataset") == "price").select("market", F.col("latest").alias("_price"))
    out = feeds(spark).join(latest, FEED_KEY, "left").join(F.broadcast(price), "market", "left")
    lag = F.datediff(F.col("_price"), F.col("latest"))
    stale = (
        F.when(F.col("latest").isNull(), True)
        .when(F.col("_price").isNull(), F.lit(None).cast("boolean"))
        .otherwise(lag > 0)
    )
    return out.select("dataset", "market", "latest", lag.cast("int").alias("lag_days"), stale.alias("stale"))


def load_high_watermark(spark: SparkSession, inventory: DataFrame, lake_tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed: the latest valid landed day, the latest stored day in the
    lake for that market, and the watermark (their greater, 2000-01-01 when
    both are missing)."""
    landed = inventory.filter(F.col("class") == "valid").groupBy(*FEED_KEY).agg(F.max("date").alias("landed"))
    stored_parts = [
        table.groupBy("market").agg(F.max("date").alias("stored")).select(F.lit(ds).alias("dataset"), "market", "stored")
        for ds, table in lake_tables.items()
    ]
    stored = stored_parts[0]
    for p in stored_parts[1:]:
        stored = stored.unionByName(p)
    out = feeds(spark).join(landed, FEED_KEY, "left").join(stored, FEED_KEY, "left")
    mark = F.coalesce(F.greatest("landed", "stored"), F.lit(dt.date(2000, 1, 1)))
    return out.select("dataset", "market", "landed", "stored", mark.alias("watermark"))


def backfill_worklist(
    spark: SparkSession, inventory: DataFrame, no_data: DataFrame, start: dt.date, end: dt.date, limit: int = 5,
) -> DataFrame:
    """Per non-price feed, the newest ``limit`` weekdays in [start, end] that
    are neither landed nor known to have no data; seq 1 is the newest."""
    datasets = [d for d in DATASETS if d != "price"]
    calendar = feeds(spark, datasets).withColumn(
        "date", F.explode(F.sequence(F.lit(start), F.lit(end))) if start <= end else F.lit(None).cast("date")
    ).filter(F.col("date").isNotNull() & _weekday(F.col("date")))
    open_days = calendar.join(file_days(inventory), DAY_KEY, "left_anti").join(
        no_data.select(*DAY_KEY).distinct(), DAY_KEY, "left_anti"
    )
    w = Window.partitionBy(*FEED_KEY).orderBy(F.col("date").desc())
    return (
        open_days.withColumn("seq", F.row_number().over(w))
        .filter(F.col("seq") <= limit)
        .select("dataset", "market", "seq", "date")
    )
