"""Fits on packed vectors see exactly the rows' values. All rows are made up."""

import numpy as np
import pytest

from transitlens.operators import matrices
from transitlens.operators.cleaning import clean_export
from transitlens.operators.clustering import cluster_sums
from transitlens.operators.layout import standard_layout
from transitlens.operators.nearest import nearest_rows


def test_packed_vectors_keep_their_values(spark):
    rows = [[0.0, 3.0], [255.0, 256.0], [-1.0, 0.1], [1e300, 2.0**53]] * 700
    data = spark.createDataFrame([(r,) for r in rows], "slots array<double>").repartition(3)
    seen = matrices.summed(matrices.packed(data, "slots"), ["slots"], lambda x: np.array([[len(x), (x[:, 1] == 0.1).sum(), (x == 2.0**53).sum(), (x[:, 0] == -1).sum()]]), (1, 4))
    assert seen.tolist() == [[2800, 700, 700, 700]]


def test_fits_share_a_pass():
    rows = np.random.default_rng(2).integers(0, 4, (500, 5)).astype(float)
    fits = [rows[:2], rows[[3, 3, 9]], np.array([[0.0] * 5, [1.0] * 5, [2.0] * 5])]  # equal centres and rows halfway between two: the first counts
    for fit, sums in zip(fits, np.split(cluster_sums(rows, fits), [2, 5])):
        labels, distance = nearest_rows(rows, fit)
        for c, line in enumerate(sums):
            own = labels == c
            assert line == pytest.approx(np.concatenate([[own.sum(), distance[own].sum()], rows[own].sum(axis=0)]))


def test_cleaning_reads_all_cells_by_one_expression(spark):
    """One for each cell makes code that is too long to be compiled."""
    slots = standard_layout().column_names
    export = spark.createDataFrame([["a", *("1", " 2.5 ", None, "x", "NaN"), *["0"] * (len(slots) - 5)]], ", ".join(f"{c} string" for c in ["cardId", *slots]))
    cleaned, _ = clean_export(export)
    assert cleaned._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= 2
    assert cleaned.first().slots == [1.0, 2.5] + [0.0] * (len(slots) - 2)
