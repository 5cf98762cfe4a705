"""Conversations rebuilt from mail, by the passages that replies quote."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.llm.numbering import numbered
from eodlake.session import ensure_checkpoint_dir

QUOTE = r"^((?:\s?>)+)"
# A shorter line or paragraph, such as a greeting, stands in too many messages to tell where it comes from.
TELLING_LENGTH = 20
ATTRIBUTION = r"^On (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d), .* wrote:$"


def _lines(body: Column) -> Column:
    """Each line's quote level, its text without marks, and the time an attribution line names."""
    return F.transform(F.split(body, "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), "[^>]", "")).alias("level"),
        F.trim(F.regexp_replace(line, QUOTE, "")).alias("text"),
        F.regexp_extract(F.trim(F.regexp_replace(line, QUOTE, "")), ATTRIBUTION, 1).alias("said_at"),
    ))


def _own_text(lines: Column) -> Column:
    kept = F.filter(lines, lambda x: (x["level"] == 0) & (x["said_at"] == ""))
    return F.trim(F.array_join(F.transform(kept, lambda x: x["text"]), "\n"), F.lit("\n "))


def _passages(lines: Column, level: Column) -> Column:
    """The whole text of one quote level, its paragraphs and its lines, each once: a hash, equal for texts
    that differ only in case and white space, the length, and whether it is the whole text."""
    # Lines of other levels and attribution lines end a paragraph.
    text = F.array_join(F.transform(lines, lambda x: F.when((x["level"] == level) & (x["said_at"] == ""), x["text"]).otherwise("")), "\n")
    parts = F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n"))
    plain = F.filter(F.array_distinct(F.transform(parts, lambda x: F.trim(F.regexp_replace(F.lower(x), r"\s+", " ")))), lambda x: x != "")
    return F.transform(plain, lambda x, i: F.struct(F.md5(x).alias("hash"), F.length(x).alias("size"), (i == 0).alias("whole")))


def quote_conversations(messages: DataFrame) -> DataFrame:
    """(conversation_id, position, message_id, parent_id, depth, text) for every message of
    ``messages`` (message_id, sent_at timestamp, body).

    A line's quote level is the number of ``>`` marks before it. The text of each level is
    compared as a whole, by paragraphs and by lines, without regard to case and white space, so
    quotes may be trimmed, wrapped anew or taken from several messages. Each of these
    passages points to an earlier message that holds it as its own text: the one sent at the
    time named by the quote's attribution line, else the earliest with just that text, else,
    for passages of 20 or more characters, the only message that holds it among others. A message
    whose quote was found by half at least, or whose attribution names one, replies to the one that its longest passage points to, then the one with most text, then the
    latest, at the lowest level where any is found, so a lost message is bridged by the one before it.
    A conversation is named after its first message; positions follow the
    time, so a reply stands after what it answers. ``text`` has neither quotes nor
    attribution lines.

    NULL and empty bodies quote nothing and are never found by a quote. A NULL time counts
    as the earliest. Messages without an id are left out; repeated ones count once.
    Other columns are not read, and empty input gives an empty result.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    given = messages.select("message_id", "sent_at", F.coalesce(F.col("body").cast("string"), F.lit("")).alias("body"))
    given = given.filter("message_id IS NOT NULL").groupBy("message_id").agg(F.min(F.struct("sent_at", "body")).alias("m"))
    read = given.select("message_id", F.coalesce("m.sent_at", F.timestamp_seconds(F.lit(0))).alias("sent_at"), _lines(F.col("m.body")).alias("lines"))
    levels = F.array_distinct(F.transform("lines", lambda x: x["level"]))
    parsed = read.select(
        "message_id", "sent_at", _own_text(F.col("lines")).alias("text"), _passages(F.col("lines"), F.lit(0)).alias("own"),
        F.transform(F.filter(levels, lambda n: n > 0), lambda n: F.struct(
            n.alias("level"), _passages(F.col("lines"), n).alias("passages"),
            F.get(F.filter("lines", lambda x: (x["level"] == n - 1) & (x["said_at"] != "")), 0)["said_at"].alias("said_at"),
        )).alias("quotes"),
    ).checkpoint()

    sent = F.struct("sent_at", "message_id")
    originals = parsed.select(sent.alias("found"), F.explode("own").alias("p")).select("found", "p.*")
    named = originals.groupBy("hash", F.date_format("found.sent_at", "yyyy-MM-dd HH:mm:ss").alias("said_at")).agg(F.min("found").alias("named"))
    earliest = originals.groupBy("hash").agg(
        F.min(F.when(F.col("whole"), F.col("found"))).alias("same"),
        # A passage that several messages hold, such as a notice under every mail, tells nothing.
        F.when(F.count(F.lit(1)) == 1, F.min("found")).alias("holds"),
    )
    quotes = parsed.select("message_id", "sent_at", F.explode("quotes").alias("q")).select("message_id", "sent_at", "q.level", "q.said_at", F.get("q.passages", F.lit(0))["size"].alias("quoted"), F.explode("q.passages").alias("p"))
    quotes = quotes.select("message_id", "sent_at", "level", "said_at", "quoted", "p.hash", "p.size").join(named, ["hash", "said_at"], "left").join(earliest, "hash", "left")
    quotes = quotes.withColumn("parent", F.coalesce(
        F.when(F.col("named") < sent, F.col("named")), F.when(F.col("same") < sent, F.col("same")),
        F.when((F.col("holds") < sent) & (F.col("size") >= TELLING_LENGTH), F.col("holds")),
    ))
    matches = quotes.filter("parent IS NOT NULL").groupBy("message_id", "level", "parent").agg(
        F.max("size").alias("longest"), F.sum("size").alias("total"), F.max("quoted").alias("quoted"),
        F.max((F.col("parent") == F.col("named")).cast("int")).alias("is_named"),
    )
    # If most of a quote was sent by nobody, the rest may stand in another mail by chance.
    found = F.sum("total").over(Window.partitionBy("message_id", "level"))
    matches = matches.withColumn("found", found).filter("is_named = 1 OR 2 * found >= quoted")
    parents = matches.groupBy("message_id").agg(F.max_by("parent.message_id", F.struct(-F.col("level"), "longest", "total", "parent")).alias("parent_id"))

    # Every message follows its ancestors in steps that double each round; those that have
    # reached the first message are set aside.
    linked = parsed.select("message_id").join(parents, "message_id", "left")
    steps = linked.select(
        "message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("top"), F.col("parent_id").isNotNull().cast("long").alias("depth")
    ).checkpoint()
    done, moving = steps.filter("depth = 0"), steps.filter("depth > 0")
    while not moving.isEmpty():
        replies = done.union(moving).filter("depth > 0")
        above = replies.select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        steps = moving.join(above, "top", "left").select(
            "message_id", "parent_id", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.col("next").isNotNull().alias("moved"),
        ).checkpoint()
        done, moving = done.union(steps.filter("NOT moved").drop("moved")), steps.filter("moved").drop("moved")

    placed = numbered(parsed.select("message_id", "sent_at", "text").join(done, "message_id"), [F.col("top"), F.col("sent_at"), F.col("message_id")], "n")
    first = placed.groupBy("top").agg(F.min("n").alias("first"))
    return placed.join(first, "top").select(
        F.col("top").alias("conversation_id"), (F.col("n") - F.col("first")).alias("position"), "message_id", "parent_id", "depth", "text"
    )
