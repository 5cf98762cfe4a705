"""Near-duplicate documents by weighted minimum hashing with darts.

A document is a set of word shingles, each weighted by how often it occurs.
Pseudo-random darts are thrown at the (weight, time) plane of every shingle, the
same ones in every document. A document keeps the darts that land below its
weights, and of those, for each of ``BANDS * ROWS`` coordinates, the earliest. Two
documents agree on a coordinate with a probability equal to their weighted Jaccard
similarity. Equal runs of ``ROWS`` coordinates make candidates, and each
candidate is then compared exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eodlake.llm.components import connected_components
from eodlake.llm.hashing import U64, mix, shingle_hashes
from eodlake.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 a pair shares no band with probability (1 - 0.8**6)**32, about 6e-5.
BANDS, ROWS = 32, 6
# Shingle hashes of the texts that one task compares with each other, at most how many texts these are, and cells of its
# occurrence matrix.
BLOCK_BYTES = 8_000_000
BLOCK_TEXTS = 4_000
CELLS_AT_ONCE = 8_000_000

# Chance that a unit cell holds at most n darts (Poisson with mean 1), as 64-bit thresholds.
_AT_MOST = np.array(
    [min(2**64 - 1, int(2**64 * sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)))) for n in range(20)],
    dtype=U64,
)


def dart_signature(elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The earliest dart of each of ``size`` coordinates for a weighted set.

    ``elements`` are distinct 64-bit hashes with positive ``weights``. Only darts
    before a time chosen from the total weight are looked at, about
    ``size * (log(size) + 4)`` of them; if a coordinate stays empty the time doubles.
    """
    layers = np.ceil(weights).astype(np.int64)
    at = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(at)) - np.repeat(np.cumsum(layers) - layers, layers)
    region = mix(elements[at] + layer.astype(U64) * U64(0xD1342543DE82EF95))
    until = size * (math.log(size) + 4) / float(weights.sum())
    while True:
        steps = math.ceil(until)
        cell = mix(np.repeat(region, steps) + np.tile(np.arange(steps, dtype=U64), len(region)) * U64(0xA24BAED4963EE407))
        darts = np.searchsorted(_AT_MOST, cell, side="right")
        of = np.repeat(np.arange(len(cell)), darts)
        nth = np.arange(len(of)) - np.repeat(np.cumsum(darts) - darts, darts)
        dart = mix(cell[of] ^ ((nth + 1).astype(U64) * U64(0x9FB21C651E98DF25)))
        time = of % steps + (dart >> U64(11)) * 2.0**-53
        height = layer[of // steps] + (mix(dart + U64(1)) >> U64(11)) * 2.0**-53
        hit = np.flatnonzero((time < until) & (height < weights[at[of // steps]]))
        latest_first = hit[np.argsort(-time[hit], kind="stable")]
        coordinate = (mix(dart[latest_first] + U64(2)) % U64(size)).astype(np.int64)
        signature = np.zeros(size, dtype=U64)
        signature[coordinate] = dart[latest_first]  # the last write, the earliest dart, stays
        if np.count_nonzero(signature) == size:
            return signature
        until *= 2


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    key = np.zeros(bands, dtype=U64)
    for column in signature.reshape(bands, -1).T:
        key = mix(key * U64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, keys, bands = batch.column(1), [], []
        for value in texts:
            text = value.as_py()
            keys.append(hashlib.blake2b(text.encode(), digest_size=16).digest())
            elements, counts = np.unique(shingle_hashes(text, SHINGLE_WORDS), return_counts=True)
            bands.append(
                band_keys(dart_signature(elements, counts.astype(float), BANDS * ROWS), BANDS) if len(elements) else []
            )
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))], ["id", "same", "bands"]
        )


def _weighted_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's shingles as sorted hashes; the n-th occurrence of a shingle is an
    element of its own, so plain set overlap is the weighted one."""
    for batch in batches:
        sets = []
        for value in batch.column(1):
            found = np.sort(shingle_hashes(value.as_py(), SHINGLE_WORDS))
            first = np.searchsorted(found, found, side="left")
            sets.append(np.sort(mix(found + (np.arange(len(found)) - first).astype(U64))).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("sa"), batch.column("sb"), strict=True):
            x, y = np.frombuffer(a.as_buffer(), dtype=U64), np.frombuffer(b.as_buffer(), dtype=U64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(both >= SIMILARITY * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _joining_links(table: pa.Table) -> pa.Table:
    """Compares all texts of one block of a bucket that lie in different components.

    Overlaps are the products of an occurrence matrix over the shingles that
    several texts hold. Of the links only those that join two components are returned.
    """
    table = table.sort_by("id")
    ids, component = table["id"].to_numpy(), table["component"].to_numpy()
    sets = [np.frombuffer(s.as_buffer(), dtype=U64) for s in table["shingles"].combine_chunks()]
    sizes = np.array([len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(len(sets)), sizes), held[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shingles = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(shingles, CELLS_AT_ONCE // len(sets)))
    for start in range(0, shingles, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[row[part], column[part] - start] = 1
        both += holds @ holds.T
    linked = both >= SIMILARITY * (sizes[:, None] + sizes[None, :] - both)
    a, b = np.nonzero(np.triu(linked & (component[:, None] != component[None, :])))
    root = {c: c for c in component.tolist()}

    def top(c: int) -> int:
        while root[c] != c:
            root[c] = c = root[root[c]]
        return c

    kept = []
    for i, j in zip(a.tolist(), b.tolist(), strict=True):
        x, y = top(component[i].item()), top(component[j].item())
        if x != y:
            root[x] = y
            kept.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([k[0] for k in kept], pa.int64()), "b": pa.array([k[1] for k in kept], pa.int64())})


def _work(size: Column, main: Column) -> Column:
    """How much is compared in a bucket of ``size`` bytes, ``main`` of them in its largest component."""
    return size.cast("double") * F.when(size > BLOCK_BYTES, size - main).otherwise(size)


def _links_across(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between texts of one bucket (band, key) but of different components.

    Buckets with the same texts are looked at once. Near copies also meet in many buckets
    with almost the same texts: buckets that share their largest component become one, so
    that each text moves once and not once a band, unless they are less work apart.

    A bucket over ``BLOCK_BYTES`` is cut into blocks of about that size, those of its largest
    component first. Every two blocks meet in a group of their own, except two of the largest
    component. So one odd text in a large bucket meets each of the others once, and they do not meet again.
    """
    size, inside = F.greatest(F.length("shingles"), F.lit(BLOCK_BYTES // BLOCK_TEXTS)).cast("long"), F.col("component") == F.col("main")
    sized = placed.join(sets.select("id", size.alias("size")), "id")
    parts = sized.groupBy("band", "key", "component").agg(
        F.sum("size").alias("bytes"), F.bit_xor(F.xxhash64("id")).alias("x1"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("x2")
    )
    split = parts.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("components"), F.sum("bytes").alias("bytes"), F.max(F.struct("bytes", "component")).alias("top"),
        F.bit_xor("x1").alias("x1"), F.bit_xor("x2").alias("x2"),
    ).filter("components > 1").dropDuplicates(["x1", "x2"])
    split = split.select("band", "key", "bytes", F.col("top.bytes").alias("top"), F.col("top.component").alias("main"))
    members = sized.join(split, ["band", "key"]).checkpoint()

    apart = members.select("main", "band", "key", "bytes", "top").distinct().groupBy("main").agg(F.sum(_work(F.col("bytes"), F.col("top"))).alias("apart"))
    whole = members.select("main", "id", "component", "size").distinct().groupBy("main").agg(
        F.sum("size").alias("all"), F.sum(F.when(inside, F.col("size")).otherwise(0)).alias("all_top")
    )
    merged = whole.join(apart, "main").filter(_work(F.col("all"), F.col("all_top")) <= F.col("apart")).drop("apart").checkpoint()
    # Without "main" in the rows and with a table of its own for the other side, Spark can split the rows of a large component.
    one = F.col("all").isNotNull()
    buckets = members.join(merged, "main", "left").select(
        F.when(one, -1).otherwise(F.col("band")).alias("band"), F.when(one, F.col("main")).otherwise(F.col("key")).alias("key"), "id", "component", inside.alias("inside"),
        F.coalesce("all", "bytes").alias("bytes"), F.coalesce("all_top", "top").alias("top"),
    ).distinct()

    cut, place = F.col("bytes") > BLOCK_BYTES, F.xxhash64("id")
    blocks = buckets.select(
        "band", "key", "id", "component", (cut & F.col("inside")).alias("inside"),
        F.when(cut, F.ceil(F.col("top") / BLOCK_BYTES)).otherwise(0).cast("int").alias("first"),
        F.when(cut, F.ceil((F.col("bytes") - F.col("top")) / BLOCK_BYTES)).otherwise(1).cast("int").alias("rest"),
    )
    met = blocks.select(
        "*", F.when(F.col("inside"), F.pmod(place, "first")).otherwise(F.col("first") + F.pmod(place, "rest")).cast("int").alias("own"),
        F.explode(F.sequence(F.when(F.col("inside"), F.col("first")).otherwise(0), F.col("first") + F.col("rest") - 1)).alias("other"),
    )
    met = met.select("band", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "component")
    return met.join(sets, "id").groupBy("band", "key", "i", "j").applyInArrow(_joining_links, "a long, b long")


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb").mapInArrow(_similar, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, group_id, kept) for the ids of ``docs`` (columns doc_id and text).

    Documents are linked when their texts are equal or their weighted Jaccard
    similarity over five-word shingles is at least 0.8. A group is everything
    reachable by links; its id is its smallest doc_id, the one that is kept.

    Equal texts are one node, so copies never meet as pairs. Within a bucket every
    text is first compared with the bucket's best-connected one. Texts which that leaves
    in different groups are then compared with each other in blocks that return only
    links between groups, so no pairs of a large bucket are written and no candidate
    link between groups is lost.

    A NULL text is a group of its own; empty texts are equal. Texts under five words
    are one shingle. Repeated rows are one document. Rows without a doc_id are left
    out. Other columns of ``docs`` are not read. Empty input gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    given = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    given = given.filter("id IS NOT NULL")
    told = given.filter("text IS NOT NULL")
    signed = told.mapInArrow(_signed, "id long, same binary, bands array<long>").checkpoint()

    nodes = signed.groupBy("same").agg(F.min("id").alias("node"), F.first("bands").alias("bands"))
    rows = nodes.select(F.col("node").alias("id"), F.posexplode("bands").alias("band", "key"))
    shared = rows.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("band", "key"))).filter("n > 1").checkpoint()
    wanted = shared.groupBy("id").agg(F.sum("n").alias("degree")).checkpoint()
    sets = told.join(wanted, "id", "left_semi").dropDuplicates(["id"]).mapInArrow(_weighted_sets, "id long, shingles binary").checkpoint()

    hubs = shared.join(wanted, "id").groupBy("band", "key").agg(F.max_by("id", F.struct("degree", -F.col("id"))).alias("a"))
    spokes = shared.join(hubs, ["band", "key"]).select("a", F.col("id").alias("b")).filter("a <> b").distinct()
    links = _links(spokes, sets).checkpoint()

    labels = connected_components(links).select(F.col("node").alias("id"), "component")
    placed = shared.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    links = labels.union(_links_across(placed, sets))

    same = signed.join(nodes.select("same", "node"), "same").filter("id <> node").select("id", "node")
    groups = connected_components(same.union(links)).select(F.col("node").alias("id"), "component")
    group = F.coalesce("component", "id")
    return given.select("id").distinct().join(groups, "id", "left").select(
        F.col("id").alias("doc_id"), group.alias("group_id"), (F.col("id") == group).alias("kept")
    )
