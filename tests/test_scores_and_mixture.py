"""Area risk scores against the optimum of their loss, and the laws that mixture moments keep."""

import csv
import os

import numpy as np

from transitlens.operators.cleaning import clean_export
from transitlens.plans import crime, segmentation


def _number(text):
    try:
        value = float(text.replace(",", ""))
    except ValueError:
        return 0.0
    return value if np.isfinite(value) else 0.0


def test_risk_scores_follow_from_the_optimum(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    lines = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/crime_lines.parquet").collect())[1:]
    cells = {n: (next(csv.reader([v.rstrip("\r")])) + [""] * 48)[:48] for n, v in lines if v.rstrip("\r")}
    got = {r.line_no: r for r in crime.crime_risk_scores(spark, folder).collect()}
    assert got.keys() == cells.keys()
    used = [n for n in got if got[n].label is not None]
    assert all(cells[n][47].strip() in ("0", "1") and got[n].label == float(cells[n][47]) for n in used)
    x = np.array([[_number(c) for c in cells[n][:47]] for n in used])
    x = (x - x.mean(0)) / np.where(x.std(0, ddof=1) > 0, x.std(0, ddof=1), 1)
    p, y = np.array([got[n].probability for n in used]), np.array([got[n].label for n in used])
    # At the optimum the weights of standardised fields are -gradient / penalty, and they give the log-odds.
    weights = x.T @ (y - p) / len(y) / 0.01
    odds = np.log(p / (1 - p))
    assert abs(np.mean(p - y)) < 1e-4 and np.max(np.abs(odds - odds.mean() - x @ weights)) < 0.02


def test_mixture_moments_add_up_to_the_table(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    vectors, _ = clean_export(spark.read.parquet(f"{folder}/card_week.parquet"))
    x = np.array([r.slots for r in vectors.collect()])
    parts = segmentation.mixture_slot_components(spark, folder).collect()
    weights = np.array([p.weight for p in parts])
    means, covariances = np.array([p["mean"] for p in parts]), np.array([p.covariance for p in parts])
    assert np.isclose(weights.sum(), 1) and np.allclose(weights @ means, x.mean(0), rtol=1e-6)
    products = covariances + means[:, :, None] * means[:, None, :]
    assert np.allclose(np.tensordot(weights, products, 1), x.T @ x / len(x), rtol=1e-6)
