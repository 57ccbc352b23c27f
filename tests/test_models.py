"""Model jobs checked against numpy restatements of what they promise."""

import numpy as np
import pytest

from transitlens.operators.cleaning import clean_export
from transitlens.operators import classification, mixture, nearest
from transitlens.plans import crime, features, segmentation

from .conftest import data_root


def _export_matrix(spark, base):
    return np.array([r.slots for r in clean_export(spark.read.parquet(f"{base}/card_week.parquet"))[0].collect()])


def test_sweep_fits_are_fixed_points(spark):
    base = f"{data_root()}/sf0.001"
    x = _export_matrix(spark, base)
    rows = segmentation.kmeans_sweep(spark, base).collect()
    assert sorted({r.k for r in rows}) == list(range(2, 10))
    for k in range(2, 10):
        fit = sorted((r for r in rows if r.k == k), key=lambda r: r.cluster)
        centres = np.array([r.centre for r in fit])
        assert [r.cluster for r in fit] == list(range(len(fit))) and len(fit) <= k
        d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        labels = d.argmin(axis=1)
        assert [int((labels == c).sum()) for c in range(len(fit))] == [r.n for r in fit]
        for c in range(len(fit)):
            assert np.allclose(x[labels == c].mean(axis=0), centres[c], atol=1e-9)
        assert fit[0].wssse == pytest.approx(d.min(axis=1).sum(), rel=1e-9)


def test_mixture_memberships(spark):
    base = f"{data_root()}/sf0.001"
    comps = segmentation.gmm_components(spark, base).collect()
    assert len(comps) == 3 and sum(c.weight for c in comps) == pytest.approx(1.0)
    members = segmentation.gmm_membership(spark, base).collect()
    assert len(members) == spark.read.parquet(f"{base}/card_week.parquet").count()
    for m in members:
        assert sum(m.probability) == pytest.approx(1.0) and m.prediction == int(np.argmax(m.probability))
    nonzero = segmentation.gmm_nonzero_members(spark, base).collect()
    assert len(nonzero) == sum(1 for m in members if m.prediction > 0)


def _normal(x, mean, covariance):
    """Log-densities, written out with the full covariance."""
    apart = x - mean
    return -0.5 * ((apart * np.linalg.solve(covariance, apart.T).T).sum(axis=1) + np.linalg.slogdet(2 * np.pi * covariance)[1])


def test_mixture_of_all_slots(spark):
    vectors = clean_export(spark.read.parquet(f"{data_root()}/sf0.01/card_week.parquet"))[0].persist()
    x = np.array([r.slots for r in vectors.collect()])
    parts, likelihoods = mixture.fit_mixture(vectors, "slots", k=3, tolerance=1e-2)
    assert all(b > a - 1e-9 for a, b in zip(likelihoods, likelihoods[1:]))
    assert len(parts) == 3 and all(len(p.mean) == 145 and p.weight > 0.01 for p in parts)
    shares = np.column_stack([np.log(p.weight) + _normal(x, p.mean, p.covariance) for p in parts])
    assert np.log(np.exp(shares - shares.max(axis=1, keepdims=True)).sum(axis=1)).mean() + shares.max(axis=1).mean() == pytest.approx(likelihoods[-1], abs=1e-6)
    with pytest.raises(RuntimeError):
        mixture.fit_mixture(vectors, "slots", k=3, max_passes=1)
    vectors.unpersist()


def test_slot_mixture_tells_more_than_one_gaussian(spark):
    """Carried over to daily totals, the components fit better than a single Gaussian."""
    base = f"{data_root()}/sf0.01"
    vectors, layout = clean_export(spark.read.parquet(f"{base}/card_week.parquet"))
    to_days = np.array([[float(s.day == d) for s in layout.slots] for d in range(7)])
    x = np.array([r.slots for r in vectors.collect()]) @ to_days.T
    parts = segmentation.mixture_slot_components(spark, base).collect()
    shares = np.column_stack([np.log(p.weight) + _normal(x, to_days @ p["mean"], to_days @ p.covariance @ to_days.T) for p in parts])
    assert np.logaddexp.reduce(shares, axis=1).mean() > _normal(x, x.mean(axis=0), np.cov(x.T, bias=True)).mean() + 0.5


def _gradient(x, y, b, w, lam):
    s = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(b + x @ w)))
    return np.mean(p - y), x.T @ (p - y) / len(y) + lam * w * s**2


@pytest.mark.parametrize("job,lam", [(features.feature_logreg_fit, 0.01), (features.feature_logreg_refit, 0.1)])
def test_logistic_fits_reach_the_optimum(spark, job, lam):
    base = f"{data_root()}/sf0.01"
    train = [r for r in spark.read.parquet(f"{base}/feature_rows.parquet").collect() if r.split == "train" and r.label is not None]
    x = np.array([r.features for r in train])
    y = np.array([r.label for r in train])
    coef = {r.term: r.coefficient for r in job(spark, base).collect()}
    gb, gw = _gradient(x, y, coef["intercept"], np.array([coef["w0"], coef["w1"], coef["w2"]]), lam)
    assert abs(gb) < 1e-6 and np.max(np.abs(gw)) < 1e-6


def test_crime_label_model_reaches_the_optimum(spark):
    base = f"{data_root()}/sf0.01"
    table = spark.read.parquet(f"{base}/crime_areas.parquet")
    coef = {r.term: r.coefficient for r in crime.crime_label_logreg(spark, base).collect()}
    names = [c for c in table.columns if c != "c47"]
    assert list(coef) == ["intercept", *names]
    rows, _ = crime.label_features(table)
    data = np.array([tuple(r) for r in rows.collect()])
    w = np.array([coef[n] for n in names])
    gradient, weights = _gradient(data[:, 1:], data[:, 0], coef["intercept"], w, 0.01)
    scale = np.where(data[:, 1:].std(axis=0, ddof=1) > 0, data[:, 1:].std(axis=0, ddof=1), 1)
    centred = weights - gradient * data[:, 1:].mean(axis=0)
    assert abs(gradient) < 1e-6 and np.max(np.abs(centred / scale)) < 1e-6


@pytest.mark.parametrize("labels,sign", [([1.0, 1.0], 1), ([0.0, 0.0], -1)])
def test_labels_of_one_kind(spark, labels, sign):
    fit = classification.fit_to_optimum(spark.createDataFrame([(y, [1.0, 2.0]) for y in labels], "label double, features array<double>"), 0.01)
    assert fit.intercept == sign * np.inf and not fit.coefficients.any()


def test_kmeans_centres_are_a_fixed_point(spark):
    base = f"{data_root()}/sf0.01"
    x = _export_matrix(spark, base)
    rows = segmentation.kmeans_centres(spark, base).collect()
    centres, sizes = np.zeros((max(r.cluster for r in rows) + 1, 145)), {r.cluster: r.n for r in rows}
    for r in rows:
        centres[r.cluster, r.pos] = r.value
    labels = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert len(rows) == 145 * len(centres) and all((labels == c).sum() == n and np.allclose(x[labels == c].mean(axis=0), centres[c]) for c, n in sizes.items())


def test_many_centres_label_as_brute_force_does(spark):
    random = np.random.default_rng(3)
    rows, centres = random.integers(0, 4, (300, 12)).astype(float), random.integers(0, 4, (10_000, 12)).astype(float)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, slots array<double>")
    got = sorted(tuple(r) for r in nearest.assign(table, "slots", list(enumerate(centres.tolist())), ["id"]).collect())
    far = ((rows[:, None] - centres) ** 2).sum(axis=2)
    assert got == [(i, int(f.argmin()), f.min()) for i, f in enumerate(far)]
