"""Gaussian mixtures over long, sparse vectors.

A component's covariance is that of a few common factors plus a variance for
each position.  Such matrices stay regular where full ones don't: most weekly
slots are zero for most cards.  Expectation-maximisation starts from a bounded
number of rows and then passes over all of them; a pass sums the products of
all positions, weighted by the rows' memberships, from which new parameters
follow.  The likelihood never falls; a fit that hasn't settled is an error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .clustering import first_means
from .matrices import as_matrix, drawn, packed, summed
from .nearest import nearest_rows

#: Common factors of a component, and the least variance of a position around them.
FACTORS, LEAST_VARIANCE = 4, 0.01
#: Updates of the factors per pass; each only touches the summed products.
UPDATES = 10


@dataclass(frozen=True)
class Component:
    """A Gaussian with covariance ``loadings @ loadings.T + diag(noise)``."""

    weight: float
    mean: np.ndarray
    loadings: np.ndarray
    noise: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.loadings @ self.loadings.T + np.diag(self.noise)

    def log_share(self, rows: np.ndarray) -> np.ndarray:
        """The logarithm of weight times density for each row."""
        scaled = self.loadings / self.noise[:, None]
        inner = np.eye(scaled.shape[1]) + self.loadings.T @ scaled
        apart = rows - self.mean
        along = apart @ scaled
        distance = apart**2 @ (1 / self.noise) - (along * np.linalg.solve(inner, along.T).T).sum(axis=1)
        return np.log(self.weight) - 0.5 * (distance + np.linalg.slogdet(inner)[1] + np.log(2 * np.pi * self.noise).sum())


def memberships(rows: np.ndarray, parts: list[Component]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's membership in each component, and the logarithm of its likelihood."""
    shares = np.column_stack([part.log_share(rows) for part in parts])
    top = shares.max(axis=1, keepdims=True)
    likelihood = top[:, 0] + np.log(np.exp(shares - top).sum(axis=1))
    return np.exp(shares - likelihood[:, None]), likelihood


def products(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each column of ``weights`` the weighted products of all positions; position 0 is a constant 1."""
    rows = np.column_stack([np.ones(len(rows)), rows])
    return np.vstack([(rows * w[:, None]).T @ rows for w in weights.T])


def moments(sums: np.ndarray) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Weight, mean and covariance of each component from its ``products``."""
    sums = sums.reshape(-1, sums.shape[1], sums.shape[1])
    total = sums[:, 0, 0].sum()
    return [(s[0, 0] / total, mean := s[0, 1:] / s[0, 0], s[1:, 1:] / s[0, 0] - np.outer(mean, mean)) for s in sums if s[0, 0] > 0]


def updated(sums: np.ndarray, parts: list[Component] | None, least_variance: float = LEAST_VARIANCE, factors: int = FACTORS) -> list[Component]:
    """The components that fit the summed products better than ``parts``, or first ones."""
    found = []
    for i, (weight, mean, covariance) in enumerate(moments(sums)):
        if parts is None:
            values, vectors = np.linalg.eigh(covariance)
            loadings = vectors[:, -factors:] * np.sqrt(np.maximum(values[-factors:], least_variance))
            noise = np.maximum(np.diag(covariance) - (loadings**2).sum(axis=1), least_variance)
        else:
            loadings, noise = parts[i].loadings, parts[i].noise
        for _ in range(UPDATES):
            scaled = loadings / noise[:, None]
            expected = np.linalg.solve(np.eye(loadings.shape[1]) + loadings.T @ scaled, scaled.T)
            shared = covariance @ expected.T
            loadings = np.linalg.solve((np.eye(len(expected)) - expected @ loadings + expected @ shared).T, shared.T).T
            noise = np.maximum(np.diag(covariance) - (loadings * shared).sum(axis=1), least_variance)
        found.append(Component(weight, mean, loadings, noise))
    return found


def _settled(one_pass: Callable[[list[Component]], tuple[np.ndarray, float]], parts: list[Component], max_passes: int, tolerance: float) -> tuple[list[Component], list[float]]:
    """Passes until one raises the mean log-likelihood by less than ``tolerance``; also the likelihood before each update."""
    likelihoods: list[float] = []
    while len(likelihoods) < max_passes:
        sums, likelihood = one_pass(parts)
        likelihoods.append(likelihood)
        if len(likelihoods) > 1 and likelihood - likelihoods[-2] < tolerance:
            return parts, likelihoods
        parts = updated(sums, parts)
    raise RuntimeError(f"the mixture has not settled after {max_passes} passes; allow more")


def fit_mixture(data: DataFrame, vec: str, k: int = 3, seed: int = 1, max_passes: int = 300, tolerance: float = 1e-3) -> tuple[list[Component], list[float]]:
    """A mixture of ``k`` Gaussians for the array column ``vec`` of ``data``, which the caller should persist.

    Also returns the rows' mean log-likelihood in each pass over them.  Fewer
    components are returned if there are fewer different rows.
    """
    def expectation(rows: np.ndarray, parts: list[Component]) -> np.ndarray:
        weights, likelihood = memberships(rows, parts)
        last = np.zeros((1, rows.shape[1] + 1))
        last[0, :2] = likelihood.sum(), len(rows)
        return np.vstack([products(rows, weights), last])

    def over_all(parts: list[Component]) -> tuple[np.ndarray, float]:
        size = len(parts[0].mean) + 1
        sums = summed(blocks, [vec], lambda rows: expectation(rows, parts), (len(parts) * size + 1, size))
        return sums[:-1], float(sums[-1, 0] / sums[-1, 1])

    def over_drawn(parts: list[Component]) -> tuple[np.ndarray, float]:
        sums = expectation(rows, parts)
        return sums[:-1], float(sums[-1, 0] / sums[-1, 1])

    rows = drawn(data, vec, seed)
    # Groups of rows with the same direction, so that a few very long ones don't get a component to themselves.
    directions = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    labels, _ = nearest_rows(directions, centres := first_means(directions, k, seed))
    start = updated(products(rows, np.eye(len(centres))[labels]), None)
    start, _ = _settled(over_drawn, start, max_passes, tolerance)
    blocks = packed(data, vec).persist()
    try:
        return _settled(over_all, start, max_passes, tolerance)
    finally:
        blocks.unpersist()


def component_rows(spark, parts: list[tuple[float, np.ndarray, np.ndarray]]) -> DataFrame:
    """``(component, weight, mean, covariance)``."""
    rows = [(i, float(weight), mean.tolist(), covariance.tolist()) for i, (weight, mean, covariance) in enumerate(parts)]
    return spark.createDataFrame(rows, "component int, weight double, mean array<double>, covariance array<array<double>>")


def weighted_moments(data: DataFrame, vec: str, parts: list[Component]) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """Weight, mean and covariance of all rows of ``data``, weighted by their membership in each component."""
    size = len(parts[0].mean) + 1
    return moments(summed(data, [vec], lambda rows: products(rows, memberships(rows, parts)[0]), (len(parts) * size, size)))


def with_memberships(data: DataFrame, vec: str, parts: list[Component], keep: str) -> DataFrame:
    """``keep`` with each row's ``probability`` per component and its likeliest component, ``prediction``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found, _ = memberships(as_matrix(batch.column(1)), parts)
                yield pa.record_batch([batch.column(0), pa.array(list(found), pa.list_(pa.float64())), pa.array(found.argmax(axis=1).astype(np.int32))], [keep, "probability", "prediction"])

    kind = data.schema[keep].dataType.simpleString()
    return data.select(F.col(keep), F.col(vec)).mapInArrow(run, f"`{keep}` {kind}, probability array<double>, prediction int")
