"""k-means over vector columns.

A fit starts from a bounded number of rows, drawn by a hash of the row: k-means
on these alone gives the first means.  Lloyd steps over all rows follow, until
the means no longer move: each row is then in the cluster of its nearest mean
(ties to the lower cluster) and each mean is the average of its rows.  Nothing
depends on how the rows are partitioned.  Several fits share their passes over
the rows.  Empty clusters are dropped and the rest renumbered 0..m-1 in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from .matrices import drawn, packed, summed
from .nearest import nearest_rows


@dataclass
class KMeansFit:
    """Final means (renumbered 0..m-1), sizes and within-cluster squared error."""

    centres: list[tuple[int, list[float]]]
    sizes: dict[int, int]
    wssse: float
    steps: int
    totals: dict[int, list[float]]

    def sums_frame(self, spark) -> DataFrame:
        """``(cluster, pos, n, total)``: the final labels' slot totals, as ``profiles.slot_sums`` returns."""
        rows = [(c, p, self.sizes[c], t) for c, tot in self.totals.items() for p, t in enumerate(tot)]
        return spark.createDataFrame(rows, "cluster int, pos int, n bigint, total double")


def cluster_sums(rows: np.ndarray, fits: Sequence[np.ndarray]) -> np.ndarray:
    """One line per centre of each fit: how many ``rows`` are nearest to it, the sum of their squared distances, and that of the rows.

    Fits share the matrix products.  Only rows that may be as near to another
    centre, within rounding, have their distances computed one by one.
    """
    centres = np.vstack(fits)
    norms, lengths = np.einsum("ij,ij->i", rows, rows), np.einsum("ij,ij->i", centres, centres)
    about, own, start = centres @ rows.T, np.empty((len(centres), len(rows))), 0
    about *= -2
    about += lengths[:, None]
    for fit in fits:
        near = about[start : start + len(fit)]
        nearest = near <= near.min(axis=0) + 1e-12 * rows.shape[1] * (norms + lengths[start : start + len(fit)].max())
        found = nearest.sum(axis=0, dtype=np.int32)
        unsure = np.flatnonzero(found != 1)
        if len(unsure):
            labels, several = near[:, unsure].argmin(axis=0), found[unsure] > 1
            if several.any():
                labels[several] = nearest_rows(rows[unsure[several]], fit)[0]
            nearest[:, unsure] = False
            nearest[labels, unsure] = True
        own[start : start + len(fit)] = nearest
        start += len(fit)
    sizes, totals = own.sum(axis=1), own @ rows
    distance = own @ norms - 2 * np.einsum("ij,ij->i", totals, centres) + sizes * lengths
    return np.column_stack([sizes, np.maximum(distance, 0), totals])


def means(sums: np.ndarray) -> np.ndarray:
    """The means of the clusters that have rows."""
    sums = sums[sums[:, 0] > 0]
    return sums[:, 2:] / sums[:, :1]


def first_means(rows: np.ndarray, k: int, seed: int, max_steps: int = 100) -> np.ndarray:
    """k-means on ``rows``: each of the first means is a row drawn in proportion to its squared distance from the others."""
    random = np.random.default_rng(seed)
    centres = rows[random.integers(len(rows))][None]
    while len(centres) < k and (upto := np.cumsum(nearest_rows(rows, centres)[1]))[-1] > 0:
        centres = np.vstack([centres, rows[np.searchsorted(upto, random.random() * upto[-1], "right")]])
    for _ in range(max_steps):
        before, centres = centres, means(cluster_sums(rows, [centres]))
        if centres.shape == before.shape and np.allclose(centres, before, rtol=1e-9, atol=1e-9):
            break
    return centres


def settled(data: DataFrame, vec: str, starts: Sequence[np.ndarray], max_steps: int = 500, rel_tol: float = 1e-9) -> list[KMeansFit]:
    """Lloyd steps over all rows from each of ``starts`` until its means stop moving; an error if one still does after ``max_steps``.

    A step is one pass over the rows, in which all fits that still move take part.
    """
    centres, fits = [np.asarray(s, float) for s in starts], [None] * len(starts)
    blocks = packed(data, vec).persist()
    try:
        for step in range(1, max_steps + 1):
            moving = [i for i, fit in enumerate(fits) if fit is None]
            now = [centres[i] for i in moving]
            sums = summed(blocks, [vec], lambda rows, now=now: cluster_sums(rows, now), (sum(map(len, now)), now[0].shape[1] + 2))
            for i, own in zip(moving, np.split(sums, np.cumsum([len(c) for c in now])[:-1])):
                before, centres[i] = centres[i], means(own)
                if centres[i].shape == before.shape and np.all(np.abs(centres[i] - before) <= rel_tol * np.maximum(1, np.abs(before))):
                    fits[i] = KMeansFit(
                        centres=list(enumerate(centres[i].tolist())), sizes=dict(enumerate(own[:, 0].astype(int).tolist())), wssse=float(own[:, 1].sum()), steps=step,
                        totals=dict(enumerate(own[:, 2:].tolist())),
                    )
            if all(fits):
                return fits
    finally:
        blocks.unpersist()
    raise RuntimeError(f"k-means has not settled after {max_steps} steps; allow more")


def fit_kmeans_for(data: DataFrame, vec: str, ks: Sequence[int], seed: int = 1, max_steps: int = 500) -> list[KMeansFit]:
    """One k-means fit for each number of clusters in ``ks``.

    ``data`` is read three times, so the caller should persist it if it is costly to make; the fits then share passes over packed vectors.
    """
    rows = drawn(data, vec, seed)
    return settled(data, vec, [first_means(rows, k, seed) for k in ks], max_steps)


def fit_kmeans(data: DataFrame, vec: str = "slots", k: int = 6, seed: int = 1, max_steps: int = 500) -> KMeansFit:
    """k-means over the array column ``vec`` of ``data``, read as in ``fit_kmeans_for``."""
    return fit_kmeans_for(data, vec, [k], seed, max_steps)[0]


def centres_frame(spark, fit: KMeansFit) -> DataFrame:
    """``(cluster, n, pos, value)`` rows of the fitted means."""
    rows = [(cid, fit.sizes[cid], p, v) for cid, vec in fit.centres for p, v in enumerate(vec)]
    return spark.createDataFrame(rows, "cluster int, n bigint, pos int, value double")
