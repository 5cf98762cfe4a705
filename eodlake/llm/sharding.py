"""Even shards that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eodlake.llm.numbering import numbered
from eodlake.session import ensure_checkpoint_dir

ROUNDS = 4
# A shard takes moves up to this share over its even size; the last step evens out the rest.
SLACK = 0.05
# What an empty shard is worth beside links whose weights add up to one.
PULL = 0.3


def _pick(shard: Column, values: list) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), shard)


def _loads(labels: DataFrame, shards: int) -> list[int]:
    """Documents per shard: as many numbers as there are shards."""
    got = {r["shard"]: r["n"] for r in labels.groupBy("shard").agg(F.sum("copies").alias("n")).collect()}
    return [got.get(s, 0) for s in range(shards)]


def _propagate(labels: DataFrame, links: DataFrame, shards: int, turn: int) -> DataFrame:
    """One round: texts move to the shard that most of their neighbours are in, if it has room."""
    loads = _loads(labels, shards)
    room = (1 + SLACK) * sum(loads) / shards
    here = links.join(labels.select("text_id", "shard"), "text_id")
    votes = here.groupBy("line", "shard").agg(F.sum("copies").alias("votes"))
    pulled = links.join(votes, "line").groupBy("text_id", "shard").agg(F.sum(F.col("votes") / F.col("total")).alias("pull"))
    wanted = pulled.withColumn("pull", F.col("pull") + PULL * (1 - _pick(F.col("shard"), loads) / F.lit(room)))
    best = wanted.groupBy("text_id").agg(F.max_by("shard", F.struct("pull", -F.col("shard"))).alias("to"))
    moves = labels.join(best, "text_id", "left").withColumn("to", F.coalesce("to", "shard")).checkpoint()
    asked = {r["to"]: r["n"] for r in moves.filter("to <> shard").groupBy("to").agg(F.sum("copies").alias("n")).collect()}
    # Of those that ask for a shard a hash lets in as many as there is room for.
    share = [max(0.0, min(1.0, (room - loads[s]) / max(1, asked.get(s, 0)))) for s in range(shards)]
    lucky = F.pmod(F.xxhash64("text_id", F.lit(turn)), F.lit(1_000_003)) < _pick(F.col("to"), share) * 1_000_003
    return moves.select("text_id", "copies", F.when(lucky, F.col("to")).otherwise(F.col("shard")).alias("shard"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row of ``docs`` (doc_id, text).

    Shards hold equally many documents, give or take one; slots count from 0 in each.
    Documents are linked by equal texts and by lines that they share, a line
    weighing less the more documents hold it. Equal texts move as one. Texts move towards
    their neighbours' shards for a few rounds, within quotas. At the end the surplus of
    full shards, taken from the end of each, fills the others, which may divide a few
    groups, and must divide one that is larger than a shard.

    ``size`` is the text's UTF-8 length plus one. A NULL text counts as empty. Repeated
    rows and rows without a doc_id are placed like any other. Other columns are not
    read. Empty input gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    given = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = given.select(
        "doc_id", (F.octet_length("text") + 1).cast("long").alias("size"), F.crc32("text").alias("text_crc32"),
        F.xxhash64("text").alias("text_id"),
        F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), lambda x: F.xxhash64(x))).alias("lines"),
    ).checkpoint()
    texts = rows.groupBy("text_id").agg(F.count(F.lit(1)).alias("copies"), F.first("lines").alias("lines"))
    held = texts.select("text_id", "copies", F.explode("lines").alias("line"))
    common = held.groupBy("line").agg(F.sum("copies").alias("total"), F.count(F.lit(1)).alias("texts")).filter("texts > 1")
    links = held.join(common.drop("texts"), "line").checkpoint()

    # Texts start where their rarest shared line points, so close neighbours start together.
    start = links.groupBy("text_id").agg(F.min_by("line", F.struct("total", "line")).alias("start"))
    labels = texts.select("text_id", "copies").join(start, "text_id", "left").select(
        "text_id", "copies", F.pmod(F.coalesce("start", "text_id"), F.lit(shards)).cast("int").alias("shard")
    ).checkpoint()
    for turn in range(ROUNDS):
        labels = _propagate(labels, links, shards, turn)

    placed = rows.drop("lines").join(labels.select("text_id", "shard"), "text_id")
    placed = numbered(placed, [F.col("shard"), F.col("text_id"), F.col("doc_id")], "n")
    counts = {r["shard"]: r["count"] for r in placed.groupBy("shard").count().collect()}
    have = [counts.get(s, 0) for s in range(shards)]
    even = [sum(have) // shards + (s < sum(have) % shards) for s in range(shards)]
    over, free = [max(0, h - e) for h, e in zip(have, even)], [max(0, e - h) for h, e in zip(have, even)]
    slot = F.col("n") - _pick(F.col("shard"), [sum(have[:s]) for s in range(shards)])
    extra = F.col("slot") - _pick(F.col("shard"), [e - sum(over[:s]) for s, e in enumerate(even)])
    target = sum((F.col("extra") >= sum(free[:s + 1])).cast("int") for s in range(shards))
    moved = F.col("slot") >= _pick(F.col("shard"), even)
    return placed.withColumn("slot", slot).withColumn("extra", extra).withColumn("target", target).select(
        "doc_id", "size", "text_crc32", F.when(moved, F.col("target")).otherwise(F.col("shard")).cast("int").alias("shard"),
        F.when(moved, F.col("extra") + _pick(F.col("target"), [h - sum(free[:s]) for s, h in enumerate(have)]))
        .otherwise(F.col("slot")).cast("long").alias("slot"),
    )
