"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.session import ensure_checkpoint_dir


def _toward_minimum(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Points each node's neighbours at the smallest node around it.

    With ``larger_only`` the neighbours above the node move (large star),
    otherwise the node and its neighbours below it do (small star). Only the small
    star drops repeated edges: a large one never has more of them than it was given.
    """
    if larger_only:
        around = edges.selectExpr("inline(array(named_struct('u', u, 'v', v), named_struct('u', v, 'v', u)))")
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    near = around.join(lowest, "u")
    if larger_only:
        return near.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return near.selectExpr("inline(array(named_struct('u', v, 'v', m), named_struct('u', u, 'v', m)))").filter("u <> v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``: its first two columns are
    the ends of each link, of one orderable type. The component is its smallest node.

    Alternates large and small stars until nothing moves, which takes a
    number of rounds logarithmic in the longest path. Each round is a reliable
    checkpoint, so a lost executor costs one round. Self-links and NULL ends are
    ignored; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns[:2]
    links = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v").distinct().checkpoint()

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()

    before = state(links)
    while before[0]:
        links = _toward_minimum(_toward_minimum(links, True), False).checkpoint()
        now = state(links)
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
