"""Compressing vectors to short codes: product quantisation whose codebooks are learned with the help of cover trees.

Vectors are cut into parts, and each part has a codebook that Lloyd's method
refines.  Tasks arrange the parts of a block of vectors in cover trees once:
a node stands for all vectors within its radius, which lie next to each other,
so running sums give the sum over any node.  In each round the triangle
inequality often shows that all vectors of a node are nearest to the same entry;
only where it doesn't are the nodes below, and at last single vectors, compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from transitlens.llm.tables import saved
from transitlens.sources.tables import read_table

#: Parts of a vector, entries of a part's codebook, and rounds of Lloyd's method.
PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are rounded down to multiples of 1 / UNIT.
UNIT = 1024
#: Vectors whose parts are arranged in one tree.
BLOCK = 1024

_PLANTED = "vec_id array<long>, label array<string>, points array<long>, orders array<long>, nodes array<long>, radii array<double>"


def tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A cover tree of ``points``: their order, its nodes (start, end, centre, depth) and the nodes' radii.

    With every level, centres may lie half as far apart; each is a member of
    the nearest centre of the level above, and remains one itself.  A node's
    points follow each other in the order.  Single points are no nodes.
    """
    norms = (points**2).sum(axis=1)
    apart = np.sqrt(np.maximum(norms[:, None] + norms - 2 * points @ points.T, 0))
    # The next centre is the point that is farthest from all so far; what is left at distance 0 are copies.
    centres, reach, closest = [0], [np.inf], apart[0].copy()
    while closest[at := int(closest.argmax())] > 0:
        centres.append(at)
        reach.append(closest[at])
        np.minimum(closest, apart[at], out=closest)
    top = reach[1] if len(reach) > 1 else 1.0
    level = np.array([0, *(1 + np.floor(np.log2(top / np.array(reach[1:])))).astype(int)])
    centres = np.array(centres)
    own = [apart[:, centres].argmin(axis=1)]
    for lowest in np.unique(level)[:0:-1]:
        above, here = np.flatnonzero(level < lowest), np.flatnonzero(level == lowest)
        parent = np.arange(len(centres))
        parent[here] = above[apart[np.ix_(centres[here], centres[above])].argmin(axis=1)]
        own.append(parent[own[-1]])
    order = np.lexsort(own)
    nodes, radii = [], []
    for depth, centre in enumerate(own[::-1]):
        centre = centre[order]
        start = np.flatnonzero(np.diff(centre, prepend=-1))
        end = np.append(start[1:], len(order))
        radius = np.maximum.reduceat(apart[order, centres[centre]], start)
        several = end - start > 1
        nodes.append(np.stack([start, end, centres[centre[start]], np.full(len(start), depth)], axis=1)[several])
        radii.append(radius[several])
    return order, np.concatenate(nodes), np.concatenate(radii)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest entry (the first if several are), its squared distance, and that of the next one."""
    far = (points**2).sum(axis=1)[:, None] + (entries**2).sum(axis=1) - 2 * points @ entries.T
    best, rows = far.argmin(axis=1), np.arange(len(points))
    least = far[rows, best]
    far[rows, best] = np.inf
    return best, least, far.min(axis=1)


def assigned(points: np.ndarray, order: np.ndarray, nodes: np.ndarray, radii: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, and the sum of each entry's points."""
    codes, sums = np.full(len(points), -1), np.zeros(entries.shape)
    upto = np.concatenate([np.zeros((1, points.shape[1])), np.cumsum(points[order], axis=0)])
    for depth in np.unique(nodes[:, 3]):
        at = np.flatnonzero((nodes[:, 3] == depth) & (codes[order[nodes[:, 0]]] < 0))
        best, least, second = nearest(points[nodes[at, 2]], entries)
        sure = (np.sqrt(least) + 2 * radii[at]) * (1 + 1e-9) < np.sqrt(second)
        start, end, best = nodes[at[sure], 0], nodes[at[sure], 1], best[sure]
        np.add.at(sums, best, upto[end] - upto[start])
        for first, last, code in zip(start, end, best):
            codes[order[first:last]] = code
    rest = np.flatnonzero(codes < 0)
    codes[rest] = nearest(points[rest], entries)[0]
    np.add.at(sums, codes[rest], points[rest])
    return codes, sums


def _plant(parts: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Blocks of vectors as whole numbers, with a tree for each part."""
    width = -(-size // parts)
    most = isqrt(2**53 // width) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (batch.slice(start, BLOCK) for batch in batches for start in range(0, len(batch), BLOCK)):
            values = np.zeros((len(block), parts * width))
            values[:, :size] = block.column("vector").flatten().to_numpy().reshape(len(block), size)
            points = np.clip(np.floor(values * UNIT), -most, most)
            trees = [tree(points[:, i * width : (i + 1) * width]) for i in range(parts)]
            nodes = np.concatenate([np.insert(found, 0, i, axis=1) for i, (_, found, _) in enumerate(trees)])
            row = {
                "vec_id": block.column("vec_id").to_pylist(), "label": block.column("label").to_pylist(), "points": points.astype(np.int64).ravel(),
                "orders": np.concatenate([order for order, _, _ in trees]), "nodes": nodes.ravel(), "radii": np.concatenate([radii for _, _, radii in trees]),
            }
            kinds = {"label": pa.string(), "radii": pa.float64()}
            yield pa.record_batch([pa.array([v], pa.list_(kinds.get(c, pa.int64()))) for c, v in row.items()], list(row))

    return run


def _blocks(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[tuple[dict, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block and part: the block, the part, its points, their codes and the entries' sums."""
    parts, _, width = codebooks.shape
    for batch in batches:
        for at in range(len(batch)):
            block = {c: batch.column(c)[at].values for c in batch.schema.names}
            points = block["points"].to_numpy().reshape(-1, parts, width).astype(float)
            orders, nodes, radii = block["orders"].to_numpy().reshape(parts, -1), block["nodes"].to_numpy().reshape(-1, 5), block["radii"].to_numpy()
            for part in range(parts):
                own = nodes[:, 0] == part
                yield block, part, points[:, part], *assigned(points[:, part], orders[part], nodes[own, 1:], radii[own], codebooks[part])


def _sum(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per task: how many points each entry has, and their sum."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
        for _, part, _, codes, sums in _blocks(batches, codebooks):
            counts[part] += np.bincount(codes, minlength=len(sums))
            totals[part] += sums.astype(np.int64)
        part, entry = np.nonzero(counts)
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(totals[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "total"])

    return run


def _encode(codebooks: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part, points, codes, _ in _blocks(batches, codebooks):
            if part == 0:
                found, error = [], np.zeros(len(points), np.int64)
            found.append(codes)
            error += ((points - codebooks[part][codes]) ** 2).sum(axis=1).astype(np.int64)
            if part == len(codebooks) - 1:
                code = [row.tobytes().hex() for row in np.stack(found, axis=1).astype(np.uint8)]
                yield pa.record_batch([block["vec_id"], block["label"], pa.array(code), pa.array(error)], ["vec_id", "label", "code", "error"])

    return run


def compressed(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes for the vectors of ``vectors`` (vec_id, label, embedding), and the codebooks that decode them.

    Returns vec_id, label (as text), code and error, with two hexadecimal
    digits a part in ``code`` and the squared distance to what it stands for in
    ``error``; and an array (part, entry, component) of whole numbers, 1,024 to
    a unit.  The codebooks start from the vectors with the smallest ids, fewer
    than ``entries`` (256 at most) if there are fewer, and are refined ``rounds`` times.

    Vectors that are null or empty or hold nulls, NaN or infinity are left
    out, as are those of another length than the first.  Repeated rows count
    each time; rows without an id come last.  If the length isn't a multiple of
    ``parts``, zeros fill the last part.  Components too large for exact
    distances (over 8,192 for parts of up to 32) are cut to the largest that
    aren't.  An empty table gives an empty result and no codebooks.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.when(finite, F.col("embedding").cast("array<double>")).alias("vector"))
    rows = rows.where(F.size("vector") > 0)
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    size = len(first[0].vector) if first else parts
    rows = rows.where(F.size("vector") == size)
    start = [r.vector + [0.0] * (-size % parts) for r in first if len(r.vector) == size]
    most = isqrt(2**53 // -(-size // parts)) // 2
    codebooks = np.clip(np.floor(np.array(start).reshape(len(start), parts, -(-size // parts)) * UNIT), -most, most).swapaxes(0, 1)
    planted = saved(rows.mapInArrow(_plant(parts, size), _PLANTED), "cover-trees")
    for _ in range(rounds if first else 0):
        sums = planted.mapInArrow(_sum(codebooks), "part long, entry long, n long, total array<long>").groupBy("part", "entry")
        codebooks = codebooks.copy()
        for part, entry, n, *total in sums.agg(F.sum("n"), *(F.sum(F.col("total")[i]) for i in range(codebooks.shape[2]))).collect():
            codebooks[part, entry] = [x // n for x in total]
    return planted.mapInArrow(_encode(codebooks), "vec_id long, label string, code string, error long"), codebooks


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings, with their own error, that of all vectors with the same label, and a digest of the codebooks."""
    codes, codebooks = compressed(read_table(spark, tables_dir, "embeddings"))
    codes = saved(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.astype(int).ravel().tolist())).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
