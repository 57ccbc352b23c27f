"""Array-valued jobs against numpy on the same cleaned rows."""

from collections import Counter

import numpy as np
import pytest

from transitlens.operators.cleaning import clean_export
from transitlens.plans import card_week, features

from .conftest import data_root


def _cleaned(spark, base):
    return [(r.card_id, tuple(r.slots)) for r in clean_export(spark.read.parquet(f"{base}/card_week.parquet"))[0].collect()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_vector_jobs(spark, folder):
    base = f"{data_root()}/{folder}"
    rows = _cleaned(spark, base)
    shares = Counter()
    for card, v in rows:
        a = np.array(v)
        norm = np.abs(a).sum()
        shares[(card, tuple(np.round(a if norm == 0 else a / norm, 12)))] += 1
    got = Counter((r.card_id, tuple(np.round(np.array(r.shares), 12))) for r in card_week.card_week_l1_shares(spark, base).collect())
    assert got == shares
    loaded = card_week.card_week_load(spark, base).collect()
    assert Counter((r.card_id, tuple(r.slots)) for r in loaded) == Counter(rows)
    assert all(r.total == pytest.approx(sum(r.slots)) for r in loaded)
    sample = Counter((r.card_id, tuple(r.slots)) for r in card_week.card_week_sample(spark, base).collect())
    assert sum(sample.values()) == min(1000, len(rows))
    source = Counter(rows)
    assert all(n <= source[k] for k, n in sample.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feature_normalisers(spark, folder):
    base = f"{data_root()}/{folder}"
    src = {r.row_id: np.array(r.features) for r in spark.read.parquet(f"{base}/feature_rows.parquet").collect()}
    for job, norm in [(features.feature_rows_l1, lambda a: np.abs(a).sum()), (features.feature_rows_linf, lambda a: np.abs(a).max())]:
        got = {r.row_id: np.array(r.normalized) for r in job(spark, base).collect()}
        assert set(got) == set(src)
        for k, a in src.items():
            n = norm(a)
            assert np.allclose(got[k], a if n == 0 else a / n, rtol=1e-12, atol=0)
