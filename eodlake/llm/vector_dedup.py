"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut into halves, and each half has its own codebook. The pairs of nearest
centroids form a grid of cells that the vectors are filed in. Every vector visits cells
from the nearest on: a queue walks its two lists of centroids, sorted by how far the
vector would have to move to fall to each. It stops at a distance chosen so that a near copy
is in one of the visited cells with the wanted probability. The vector is then compared with
those filed there.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eodlake.llm.components import connected_components
from eodlake.session import ensure_checkpoint_dir

SIMILARITY = 0.98
# Expected share of near copies inside the visited cells, for copies that differ in a random direction.
RECALL = 0.99999
# The codebooks are fitted on at most this many vectors; every vector is indexed.
SAMPLE_ROWS = 20_000
# Distinct vectors for each cell of the grid, on average. A codebook has at most an eighth of the sample's size,
# which is enough for some three billion distinct vectors.
CELL_ROWS = 500
# Vectors that one task compares with as many others.
BLOCK_ROWS = 2_048


def fit_codebook(points: np.ndarray, size: int) -> np.ndarray:
    """Centroids of ``points`` by a few rounds of k-means from evenly spaced rows."""
    centroids = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(8):
        length = (centroids**2).sum(1)
        near = np.concatenate([np.argmin(length - 2 * points[i:i + 1024] @ centroids.T, axis=1) for i in range(0, len(points), 1024)])
        for c in np.unique(near):
            centroids[c] = points[near == c].mean(0)
    return np.unique(centroids, axis=0)


class Codebook:
    """The centroids of one half, with the distances between them."""

    def __init__(self, centroids: np.ndarray):
        self.centroids, self.length = centroids, (centroids**2).sum(1)
        self.apart = 2 * np.sqrt(np.maximum([((centroids - c) ** 2).sum(1) for c in centroids], 1e-30))

    def moves(self, points: np.ndarray, reach: float) -> list[list[tuple[float, int]]]:
        """For each point the centroids within ``reach``, nearest first, each with the squared distance that
        the point must at least move to be nearest to it: that to the farthest of the planes
        which part this centroid from the others."""
        away = self.length - 2 * points @ self.centroids.T
        home = np.argmin(away, 1)
        # The plane towards the nearest centroid alone rules most of the others out.
        least = (away - away[np.arange(len(away)), home][:, None]) / self.apart[home]
        out: list[list[tuple[float, int]]] = []
        for lengths, possible in zip(away, least**2 <= reach, strict=True):
            near = np.flatnonzero(possible)
            cost = np.maximum(0, ((lengths[near, None] - lengths) / self.apart[near]).max(1)) ** 2
            out.append(sorted((c, k) for c, k in zip(cost.tolist(), near.tolist(), strict=True) if c <= reach))
        return out


class MultiIndex:
    """The grid of cells of two codebooks."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.left, self.right = Codebook(left), Codebook(right)
        dims = left.shape[1] + right.shape[1]
        # A unit vector with this similarity lies at most so far away (squared), and only part of
        # a random difference points towards a given cell.
        part = 1 - (1 - RECALL) ** (2 / (dims - 2)) if dims > 2 else 1.0
        self.reach = (2 - 2 * SIMILARITY) * part + 1e-12

    def visits(self, unit: np.ndarray) -> list[list[int]]:
        """The cells that each vector visits, in order of distance. The first is its own."""
        half = self.left.centroids.shape[1]
        halves = self.left.moves(unit[:, :half], self.reach), self.right.moves(unit[:, half:], self.reach)
        return [self._walk(a, b) for a, b in zip(*halves, strict=True)]

    def _walk(self, a: list[tuple[float, int]], b: list[tuple[float, int]]) -> list[int]:
        cells, queue = [], [(a[0][0] + b[0][0], 0, 0)]
        while queue and queue[0][0] <= self.reach:
            _, i, j = heapq.heappop(queue)
            cells.append(a[i][1] * len(self.right.centroids) + b[j][1])
            if j + 1 < len(b):
                heapq.heappush(queue, (a[i][0] + b[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(queue, (a[i + 1][0] + b[0][0], i + 1, 0))
        return cells


def _compare(table: pa.Table) -> pa.Table:
    """Links between the visitors and the residents of one block of a cell: for each linked
    vector its number of links and the smallest id it is connected with here."""
    resident = table["resident"].to_numpy()
    ids, copies = table["node"].to_numpy(), table["copies"].to_numpy().astype(np.float64)
    unit = np.frombuffer(b"".join(table["unit"].to_pylist()), dtype=np.float64).reshape(len(ids), -1)
    q, p = np.flatnonzero(~resident), np.flatnonzero(resident)
    linked = (unit[q] @ unit[p].T >= SIMILARITY) & (ids[q][:, None] != ids[p][None, :])
    keep_q, keep_p = linked.any(1), linked.any(0)
    q, p, linked = q[keep_q], p[keep_p], linked[keep_q][:, keep_p]
    if not len(q):
        return pa.table({c: pa.array([], pa.int64()) for c in ("node", "links", "root")})
    # A resident that does not visit the visitor's own cell learns of the link here.
    homes, home = np.unique(table["home"].to_numpy()[q], return_inverse=True)
    comes = np.array([np.isin(homes, cells) for cells in table["cells"].take(p).to_pylist()])
    one_way = linked & ~comes[:, home].T
    root_q, root_p, last = ids[q], ids[p], None
    while last is None or (root_p != last).any():
        last = root_p
        root_q = np.minimum(root_q, np.where(linked, root_p, np.iinfo(np.int64).max).min(1))
        root_p = np.minimum(root_p, np.where(linked, root_q[:, None], np.iinfo(np.int64).max).min(0))
    return pa.table({
        "node": np.concatenate([ids[q], ids[p]]),
        "links": np.concatenate([linked @ copies[p], copies[q] @ one_way]).round().astype(np.int64),
        "root": np.concatenate([root_q, root_p]),
    })


def similar_vectors(vectors: DataFrame, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every vec_id of ``vectors`` (vec_id, embedding, label).

    Vectors of one label are linked when their cosine, in double precision, is at least
    0.98. ``n_links`` counts the others linked directly, ``component_id`` is the
    smallest vec_id reachable by links, and that vector is kept.

    A vector that is NULL, empty, zero or holds a NULL or non-finite component, or
    whose label is NULL, has no links. Shorter vectors are filled up with zeros.
    Equal vectors of a label are indexed once. Repeated rows count once and rows
    without a vec_id are left out. Other columns are not read. Empty input gives an empty
    result. ``cell_rows`` is the wanted number of distinct vectors for each cell.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    given = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").cast("string").alias("label"))
    given = given.filter("vec_id IS NOT NULL").dropDuplicates(["vec_id"])
    dims = max(2, given.agg(F.max(F.size("embedding"))).first()[0] or 0)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, units = [], []
            for value in batch.column(1):
                x = np.array(value.as_py() or [], dtype=np.float64)
                top = np.abs(x).max() if len(x) else 0.0
                if not np.isfinite(top) or top == 0:
                    same.append(None)
                    units.append(None)
                    continue
                x = np.pad(x / top, (0, dims - len(x)))
                units.append((x / np.linalg.norm(x) + 0.0).tobytes())
                same.append(hashlib.blake2b(units[-1], digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(same, pa.binary()), pa.array(units, pa.binary())], ["vec_id", "label", "same", "unit"]
            )

    rows = given.mapInArrow(clean, "vec_id long, label string, same binary, unit binary").checkpoint()
    told = rows.filter("same IS NOT NULL AND label IS NOT NULL")
    nodes = told.groupBy("label", "same").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit")).checkpoint()
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("unit").toPandas()["unit"]
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    points = np.frombuffer(b"".join(map(bytes, sample)), dtype=np.float64).reshape(len(sample), dims)
    size = int(np.clip(math.sqrt(nodes.count() / cell_rows), 1, max(1, len(sample) // 8)))
    books = fit_codebook(points[:, :dims // 2], size), fit_codebook(points[:, dims // 2:], size)

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = MultiIndex(*books)
        for whole in frames:
            for start in range(0, len(whole), 256):
                frame = whole.iloc[start:start + 256]
                cells = index.visits(np.frombuffer(b"".join(map(bytes, frame["unit"])), dtype=np.float64).reshape(len(frame), dims))
                yield frame.assign(home=[c[0] for c in cells], cells=cells)

    filed = nodes.drop("same").mapInPandas(visit, "label string, node long, copies long, unit binary, home long, cells array<long>")
    visits = filed.select("*", F.explode("cells").alias("cell")).checkpoint()
    sizes = visits.groupBy("label", "cell").agg(F.count(F.lit(1)).alias("v"), F.count_if(F.col("cell") == F.col("home")).alias("r")).filter("r > 0")
    sizes = sizes.select("label", "cell", *[F.ceil(F.col(c) / BLOCK_ROWS).cast("int").alias(c) for c in ("v", "r")])
    near = visits.join(sizes, ["label", "cell"])
    columns = ["label", "cell", "node", "copies", "unit", "home", "cells"]

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return df.select(*columns, F.lit(own == "r").alias("resident"), F.pmod(F.xxhash64("node"), own).cast("int").alias(f"{own}_block"),
                         F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_block"))

    met = dealt(near, "v", "r").unionByName(dealt(near.filter("cell = home"), "r", "v"))
    found = met.groupBy("label", "cell", "v_block", "r_block").applyInArrow(_compare, "node long, links long, root long").checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "root"))
    result = nodes.select("label", "same", "node", "copies").join(links, "node", "left").join(groups, "node", "left")
    result = result.select("label", "same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    return rows.select("vec_id", "label", "same").join(result, ["label", "same"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
