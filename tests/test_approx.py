"""Approximate jobs against brute-force exact answers."""

import math

import duckdb
import pytest

from transitlens.operators.cleaning import clean_export
from transitlens.plans import card_week, crime, segmentation

from .conftest import data_root


def _rank_ok(values, q, v):
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return bool(ranks) and any(abs(r - target) <= 0.01 * n for r in ranks)


def test_homep_quantiles_rank_error(spark):
    base = f"{data_root()}/odd"
    values = [r.home_p for r in crime.homep_values(spark.read.parquet(f"{base}/crime_areas.parquet")).collect()]
    got = crime.homep_approx_quantiles(spark, base).collect()
    assert [r.q for r in got] == list(crime.HOMEP_QUANTILES)
    assert all(_rank_ok(values, r.q, r.value) for r in got)


def test_slot_percentiles_rank_error(spark):
    base = f"{data_root()}/sf0.01"
    slots = [r.slots for r in clean_export(spark.read.parquet(f"{base}/card_week.parquet"))[0].collect()]
    got = card_week.slot_count_percentiles(spark, base).collect()
    assert len(got) == 145
    for r in got:
        column = [s[r.pos] for s in slots]
        assert _rank_ok(column, 0.5, r.p50) and _rank_ok(column, 0.9, r.p90) and _rank_ok(column, 0.99, r.p99)


def test_export_segment_slot_law(spark):
    base = f"{data_root()}/sf0.01"
    week = segmentation.weekly_segments(spark, base).collect()
    totals = {(r.day, r.hour): r.total for r in card_week.card_week_profile(spark, base).collect()}
    got = {}
    for r in week:
        got[(r.day, r.hour)] = got.get((r.day, r.hour), 0.0) + r.n * r.value
    assert all(abs(totals[k] - got.get(k, 0.0)) <= 1e-6 * max(1.0, abs(totals[k])) for k in totals)
