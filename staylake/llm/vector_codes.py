"""Compression of vectors to short codes, by Lloyd's algorithm with two trees.

Vectors are cut into parts, and each part is replaced by the number of the nearest entry
of that position's codebook.  Components are integers, so results are exact and do not
depend on how rows are spread.

For every block of vectors a tree over its parts is built once and stored: halving by
the widest component, the parts lie in the order of the tree's leaves.  In each round a
tree over the codebook's entries is walked down together with it.  Bounds on the
distance between two nodes rule out most combinations.  Where one entry is left for a
whole node, all its parts are assigned at once and the node's cached sum is added to that
entry; only the leaves that stay undecided compare single parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.graph import stored

LEAF = 8
# Beyond this a component counts as this, so that squared distances fit 64 bits.
LARGEST = 1 << 22
MOST_ENTRIES = 256
SALTS = 32


def as_integers(vectors: np.ndarray, scale: int = 256) -> np.ndarray:
    """Components as integers: times ``scale``, rounded down."""
    return np.clip(np.floor(vectors.astype(np.float64) * scale), -LARGEST, LARGEST).astype(np.int32)


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """The order of the leaves of a tree over ``points``; their number is ``leaf`` times a power of two."""
    order, size = np.arange(len(points))[None], len(points)
    while size > leaf:
        cells = points[order]
        widest = np.argmax(cells.max(axis=1) - cells.min(axis=1), axis=1)
        by = np.argsort(np.take_along_axis(cells, widest[:, None, None], axis=2)[:, :, 0], axis=1, kind="stable")
        size //= 2
        order = np.take_along_axis(order, by, axis=1).reshape(-1, size)
    return order.reshape(-1)


def padded(count: int, leaf: int) -> np.ndarray:
    """Row numbers of ``count`` rows, the last one repeated until they fill the leaves of a tree."""
    size = leaf
    while size < count:
        size *= 2
    return np.minimum(np.arange(size), count - 1)


def boxes(points: np.ndarray, nodes: int) -> tuple[np.ndarray, np.ndarray]:
    """The least and largest components in each of ``nodes`` equal runs of ordered points."""
    cells = points.reshape(nodes, -1, points.shape[1])
    return cells.min(axis=1), cells.max(axis=1)


def assign(points: np.ndarray, real: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of each ordered point, and the sum and number of ``real`` points of each entry.

    Points and entries are integers; ties go to the lower entry.
    """
    rows = padded(len(codebook), 1)
    entries = rows[tree_order(codebook[rows], 1)]
    placed, leaves = codebook[entries].astype(np.int64), len(points) // LEAF
    points = points.astype(np.int64)
    kept = points * real[:, None]
    codes = np.zeros(len(points), dtype=np.int64)
    sums, counts = np.zeros(codebook.shape, dtype=np.int64), np.zeros(len(codebook), dtype=np.int64)
    # Pairs of a node of the points' tree and a node of the entries' tree, sorted by the first.
    node, other, nodes, others = np.zeros(1, np.int64), np.zeros(1, np.int64), 1, 1
    while True:
        low, high = boxes(points, nodes)
        other_low, other_high = boxes(placed, others)
        gap = np.maximum(np.maximum(other_low[other] - high[node], low[node] - other_high[other]), 0)
        reach = np.maximum(high[node] - other_low[other], other_high[other] - low[node])
        nearest, farthest = (gap ** 2).sum(axis=1), (reach ** 2).sum(axis=1)
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        within = np.repeat(np.minimum.reduceat(farthest, starts), np.diff(starts, append=len(node))) if len(node) else nearest
        node, other = node[nearest <= within], other[nearest <= within]
        if others == len(placed):
            alone = np.bincount(node, minlength=nodes)[node] == 1
            whole, entry = node[alone], entries[other[alone]]
            codes.reshape(nodes, -1)[whole] = entry[:, None]
            np.add.at(sums, entry, kept.reshape(nodes, -1, points.shape[1]).sum(axis=1)[whole])
            np.add.at(counts, entry, real.reshape(nodes, -1).sum(axis=1)[whole])
            node, other = node[~alone], other[~alone]
        if nodes == leaves and others == len(placed):
            break
        if nodes < leaves:
            node, other, nodes = np.stack([2 * node, 2 * node + 1], axis=1).reshape(-1), np.repeat(other, 2), 2 * nodes
        if others < len(placed):
            node, other, others = np.repeat(node, 2), np.stack([2 * other, 2 * other + 1], axis=1).reshape(-1), 2 * others
        order = np.argsort(node, kind="stable")
        node, other = node[order], other[order]
    if len(node):
        cells = points.reshape(leaves, LEAF, -1)
        distances = sum((cells[node, :, i] - placed[other, i][:, None]) ** 2 for i in range(points.shape[1]))
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        best = np.minimum.reduceat(distances * MOST_ENTRIES + entries[other][:, None], starts) % MOST_ENTRIES
        codes.reshape(leaves, LEAF)[node[starts]] = best
        single = (node[starts][:, None] * LEAF + np.arange(LEAF)).reshape(-1)
        np.add.at(sums, best.reshape(-1), kept[single])
        np.add.at(counts, best.reshape(-1), real[single])
    return codes, sums, counts


def _blocks(vectors: DataFrame, length: int, parts: int) -> DataFrame:
    """Blocks of vectors, each with the trees over its parts: the order of the leaves, and the parts in that order."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                values = as_integers(np.stack(batch["vector"].to_list())).reshape(len(batch), parts, length // parts)
                rows = padded(len(batch), LEAF)
                orders = [tree_order(values[rows, p], LEAF) for p in range(parts)]
                ordered = np.stack([values[rows[o], p] for p, o in enumerate(orders)])
                yield pd.DataFrame({"keys": [batch["key"].to_list()], "labels": [batch["label"].to_list()],
                                    "orders": [np.stack(orders).astype("<i4").tobytes()], "points": [ordered.astype("<i4").tobytes()]})

    return vectors.mapInPandas(build, "keys array<string>, labels array<string>, orders binary, points binary")


def _trees(block: pd.Series, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each part of a stored block its leaf order, its points in that order, and which of them are no padding."""
    orders = np.frombuffer(block["orders"], dtype="<i4").reshape(len(codebooks), -1)
    points = np.frombuffer(block["points"], dtype="<i4").reshape(*orders.shape, codebooks.shape[2])
    for order, ordered in zip(orders, points, strict=True):
        yield order, ordered, (order < len(block["keys"])).astype(np.int64)


def improve(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the mean of the parts nearest to it, rounded down; unused ones stay."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            for _, block in batch.iterrows():
                for part, (_, points, real) in enumerate(_trees(block, codebooks)):
                    _, added, number = assign(points, real, codebooks[part])
                    sums[part] += added
                    counts[part] += number
        part, entry = np.nonzero(counts)
        yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "total": list(sums[part, entry])})

    found = blocks.select("keys", "orders", "points").mapInPandas(run, "part int, entry int, n long, total array<long>")
    totals = [F.sum(F.get("total", i)).alias(f"t{i}") for i in range(codebooks.shape[2])]
    better = codebooks.copy()
    for row in found.groupBy("part", "entry").agg(F.sum("n").alias("n"), *totals).collect():
        better[row["part"], row["entry"]] = [row[f"t{i}"] // row["n"] for i in range(codebooks.shape[2])]
    return better


def encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``(key, label, code, error)`` of every vector: its entries' numbers in hex digits and its squared distance to them."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, block in batch.iterrows():
                codes = np.zeros((len(block["keys"]), len(codebooks)), dtype=np.uint8)
                errors = np.zeros(len(codes), dtype=np.int64)
                for part, (order, points, real) in enumerate(_trees(block, codebooks)):
                    found, known = assign(points, real, codebooks[part])[0], real.astype(bool)
                    codes[order[known], part] = found[known]
                    errors[order[known]] += ((points[known] - codebooks[part][found[known]].astype(np.int64)) ** 2).sum(axis=1)
                yield pd.DataFrame({"key": block["keys"], "label": block["labels"], "code": [c.tobytes().hex() for c in codes],
                                    "error": errors})

    return blocks.mapInPandas(run, "key string, label string, code string, error long")


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_column: str = "vec_id",
                     vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """``(id, code, error, label_error, codebooks_sha256)`` for each vector.

    Codebooks start as the parts of the vectors with the smallest ids.  ``label_error``
    sums the errors of all vectors with the same label, null being one.  Vectors that are
    null, have null or infinite components or NaN, or are not as long as the one with the
    smallest id are left out, and a table without any other gives no rows.  Components of
    16,384 and more count as that.  Repeated rows are coded alike, a null id comes first,
    and other columns are not read.  Vectors must divide into ``parts``, and a codebook has up to 256 entries.
    """
    if not 0 < entries <= MOST_ENTRIES:
        raise ValueError(f"a codebook has 1 to {MOST_ENTRIES} entries, not {entries}")
    vector = vectors[vector_column].cast("array<double>")
    known = vectors.select(vectors[id_column].alias("id"), vectors[label_column].cast("string").alias("label"), vector.alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("vector") > 0))
    first = known.orderBy("id", "vector").limit(1).select(F.size("vector")).first()
    kind = vectors.schema[id_column].dataType
    if first is None:
        return vectors.select(id_column).limit(0).selectExpr(f"`{id_column}`", *(f"cast(null as {t}) as {c}" for c, t in (
            ("code", "string"), ("error", "long"), ("label_error", "long"), ("codebooks_sha256", "string"))))
    length = first[0]
    if length % parts:
        raise ValueError(f"vectors of {length} components do not divide into {parts} parts")
    known = known.where(F.size("vector") == length)
    start = [r["vector"] for r in known.orderBy("id", "vector").limit(entries).select("vector").collect()]
    codebooks = as_integers(np.array(start).reshape(-1, length)).reshape(-1, parts, length // parts).swapaxes(0, 1)
    blocks = stored(_blocks(known.select(F.col("id").cast("string").alias("key"), "label", "vector"), length, parts), "vector-blocks")
    for _ in range(rounds):
        codebooks = improve(blocks, codebooks)
    coded = stored(encode(blocks, codebooks), "vector-codes")
    # A label may cover most vectors, so its sum is dealt out with a salt.
    salt = F.pmod(F.xxhash64("key"), F.lit(SALTS))
    sums = (coded.groupBy(F.col("label").alias("name")).agg(F.sum("error").alias("label_error"))
            .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(sums, coded["label"].eqNullSafe(sums["name"]) & (salt == sums["salt"])).select(
        F.col("key").cast(kind).alias(id_column), "code", "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
