"""Dated URL lists applied to page captures as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, pattern, valid_from, valid_to) from dated ``entries``
    (list_name, pattern, changed_on date, action 'add' or 'remove').

    An addition holds from its day until the next change of the same pattern in the same list,
    or with a NULL end for good. On a day with both, the removal counts. Rows with
    a NULL or another action are ignored, repeated ones count once.
    """
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), r"^[a-z]+://|/+$", "")
    known = entries.filter("action IN ('add', 'remove')").select("list_name", pattern.alias("pattern"), "changed_on", "action")
    daily = known.dropna().groupBy("list_name", "pattern", "changed_on").agg(F.max("action").alias("action"))
    history = Window.partitionBy("list_name", "pattern").orderBy("changed_on")
    spans = daily.withColumn("valid_to", F.lead("changed_on").over(history)).filter("action = 'add'")
    return spans.select("list_name", "pattern", F.col("changed_on").alias("valid_from"), "valid_to")


def _patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host and parent domains, alone and with each
    leading part of the path."""
    address = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(address, r"^(?:[^/?#@]*@)?([^/?#:]+)", 1))
    path = F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1)
    labels, steps = F.split(host, r"\."), F.filter(F.split(F.lower(path), "/"), lambda x: x != "")
    hosts = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.concat(F.array(F.lit("")), F.transform(steps, lambda _, i: F.concat(F.lit("/"), F.array_join(F.slice(steps, 1, i + 1), "/"))))
    return F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """(page_id, url, fetched_on, blocked, lists) for every row of ``captures`` (page_id, url, fetched_on).

    A capture is blocked if an entry that covers its URL was active on the day it was
    fetched; later additions and earlier removals do not matter. An entry is a domain,
    which covers its subdomains, or a domain with the start of a path, in whole steps.
    ``lists`` names the lists with such an entry, in order.

    A capture with a NULL or blank URL or a NULL date is not blocked. Repeated captures
    each keep their row. Other columns are not read. Without entries nothing is
    blocked; without captures the result is empty.
    """
    seen = captures.select("page_id", "url", "fetched_on")
    asked = seen.filter("url IS NOT NULL AND fetched_on IS NOT NULL")
    keys = asked.select("url", "fetched_on", F.explode(_patterns(F.col("url"))).alias("pattern")).distinct()
    active = (F.col("fetched_on") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to")))
    hits = keys.join(validity_intervals(entries), "pattern").filter(active)
    lists = hits.groupBy("url", "fetched_on").agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    return seen.join(lists, ["url", "fetched_on"], "left").select(
        "page_id", "url", "fetched_on", F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", F.array().cast("array<string>")).alias("lists"),
    )
