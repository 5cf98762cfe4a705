"""A Merkle manifest of a dataset, with a proof for every row.

Rows are the leaves of one tree per source, and the sources' roots are the leaves of a
last tree. Trees are cut into superblocks of consecutive nodes. Going up, each superblock
becomes one node. Coming down, a superblock meets the few outer nodes that its rows
need, and one task rebuilds the tree inside it, completes the proofs and folds them.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.llm.numbering import numbered
from eodlake.session import ensure_checkpoint_dir

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
WIDTH = 3


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fold(node: str, proof: str) -> str:
    """The root that ``proof`` leads to from ``node``.

    A proof lists the levels from the node upwards, parted by ``/``: the hex digests of
    one run of nodes, with ``*`` in the place of the node that is already known.
    """
    for level in proof.split("/") if proof else []:
        node = digest(level.replace("*", node))
    return node


def leaf_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its UTF-8 length, a colon and its value, or ``-`` for NULL."""
    text = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _rebuild(nodes: pd.DataFrame, height: int) -> list[list[str]]:
    """The levels of the tree over a superblock, from its nodes to its top. ``total``, the
    nodes of the whole tree, says whether it ends below ``height``."""
    levels, total = [nodes["node"].tolist()], int(nodes["total"].iloc[0])
    while len(levels) <= height and total > 1:
        below, total = levels[-1], -(-total // WIDTH)
        levels.append([digest("".join(below[i:i + WIDTH])) for i in range(0, len(below), WIDTH)])
    return levels


def _proofs(levels: list[list[str]], outer: str) -> list[str]:
    """The proof of each lowest node; ``outer`` is that of the superblock's top."""
    proofs = [outer]
    for nodes in reversed(levels[:-1]):
        upper, proofs = proofs, []
        for i in range(len(nodes)):
            start = i - i % WIDTH
            run = "".join([*nodes[start:i], "*", *nodes[i + 1:start + WIDTH]])
            above = upper[i // WIDTH]
            proofs.append(f"{run}/{above}" if above else run)
    return proofs


def _climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the superblocks above them, layer by layer, until each tree is one node."""
    span = WIDTH**height

    def top(block: pd.DataFrame) -> pd.DataFrame:
        node = _rebuild(block.sort_values("pos"), height)[-1][0]
        first = block.iloc[0]
        return pd.DataFrame({"tree": [first["tree"]], "pos": [first["pos"] // span], "total": [-(-first["total"] // span)], "node": [node]})

    layers, most = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while len(layers) == 1 or most > 1:
        blocks = layers[-1].select("tree", "pos", "total", "node").groupBy("tree", F.expr(f"pos div {span}"))
        layers.append(blocks.applyInPandas(top, "tree string, pos long, total long, node string").checkpoint())
        most = -(-most // span)
    return layers


def _descend(layers: list[DataFrame], outer: DataFrame, height: int) -> DataFrame:
    """Proofs of the lowest nodes of ``layers``; ``outer`` holds those of the trees' tops."""
    def finish(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        block, above = block.sort_values("pos"), known.iloc[0]
        proofs = _proofs(_rebuild(block, height), above["proof"])
        folded = [fold(node, proof) for node, proof in zip(block["claimed"], proofs, strict=True)]
        return block[["id", "tree", "pos", "node"]].assign(proof=proofs, folded=folded, subroot=above["subroot"], root=above["root"])

    for nodes in reversed(layers[:-1]):
        for name, other in (("id", F.lit(None).cast("string")), ("claimed", F.col("node"))):
            nodes = nodes if name in nodes.columns else nodes.withColumn(name, other)
        known = outer.select("tree", "pos", "proof", "subroot", "root").groupBy("tree", "pos")
        outer = nodes.groupBy("tree", F.expr(f"pos div {WIDTH**height}")).cogroup(known).applyInPandas(
            finish, "id string, tree string, pos long, node string, proof string, folded string, subroot string, root string"
        )
    return outer


def _places(leaves: DataFrame) -> DataFrame:
    """Adds each leaf's place in its tree and the tree's size.

    The leaves are sorted in ranges and checkpointed. A tree's share of a range is counted
    once, so no join key holds more than one range, however large a tree is.
    """
    ranges = leaves.orderBy("tree", "order", "node").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    whole = Window.partitionBy("tree")
    before = F.sum("rows").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shares = ranges.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(whole).alias("total")
    )
    placed = ranges.join(shares, ["tree", "part"])
    return placed.select("id", "tree", (F.col("row") + F.col("shift")).alias("pos"), "total", "node", "claimed")


def dataset_manifest(docs: DataFrame, received: str = "text", height: int = 8) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof, folded_root, verified) for every row of ``docs``
    (doc_id, source, lang, n_chars, text).

    A tree holds one source's rows by doc_id; rows without a source form the first tree. Every
    three neighbours, fewer at the end, become one node until a single one is left, the
    ``subroot``. The subroots, ordered by source, lead to ``root`` in the same way.
    ``received`` names the column with the text as a copy of the dataset has it:
    ``folded_root`` is where that row's proof leads, ``verified`` says whether this is the root.
    One task rebuilds ``height`` levels of a tree at once, so it holds up to 3**8 rows.

    NULL and empty fields give different leaves. Repeated rows are leaves of their own; among
    rows with one doc_id the smaller leaf comes first, and rows without one come before all others. Other
    columns are not read. Empty input gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    fields = [F.col(f) for f in FIELDS]
    leaves = _places(docs.select(
        F.col("doc_id").alias("order"), F.col("doc_id").cast("string").alias("id"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree"),
        leaf_digest(*fields).alias("node"), leaf_digest(*fields[:-1], F.col(received)).alias("claimed"),
    ))
    sources = _climb(leaves, height)
    subroots = numbered(sources[-1].select("tree", "node"), [F.col("tree")], "pos").select(
        F.lit("").alias("tree"), F.col("tree").alias("id"), "pos", F.lit(sources[-1].count()).cast("long").alias("total"), "node"
    )
    crown = _climb(subroots, height)
    top = crown[-1].select("tree", "pos", F.lit("").alias("proof"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    known = _descend(crown, top, height).select(F.col("id").alias("tree"), F.lit(0).cast("long").alias("pos"), "proof", F.col("node").alias("subroot"), "root")
    return _descend(sources, known, height).select(
        F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), F.col("node").alias("leaf"), "subroot", "root", "proof",
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )
