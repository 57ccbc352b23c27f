import datetime as dt
import os

import pytest

from transitlens.operators import taps as tap_ops
from transitlens.operators.layout import layout_from_columns
from transitlens.plans import segmentation
from transitlens.sources import sinks
from transitlens.streaming.taps import TAP_SCHEMA

from .conftest import data_root
from .fixtures import EXPORT_COLUMNS, export_frame

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)  # a Monday


def _tap(tap_id, card, minutes, direction="in", delay_min=1, line="L01"):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (tap_id, card, ts, 1, line, direction, None, "G1-A", ts + dt.timedelta(minutes=delay_min))


def test_first_received_copy(spark):
    # Made-up feed: tap 1 re-sent twice, the second copy arriving first.
    rows = [_tap(1, "100000000001", 0, delay_min=30), _tap(1, "100000000001", 0, delay_min=5), _tap(1, "100000000001", 0, delay_min=90),
            _tap(2, None, 3)]
    df = spark.createDataFrame(rows, TAP_SCHEMA)
    got = {r.tap_id: r for r in tap_ops.first_received(df).collect()}
    assert len(got) == 2
    assert got[1].received_at == T0 + dt.timedelta(minutes=5)
    assert got[2].card_id is None


def test_entry_counts_ignore_copies_and_exits(spark):
    rows = [_tap(1, "c1", 0), _tap(1, "c1", 0, delay_min=60), _tap(2, "c1", 10, direction=" IN "),
            _tap(3, "c1", 20, direction="out"), _tap(4, None, 30), _tap(5, "c2", 24 * 60 * 2 + 60, direction="In")]
    df = spark.createDataFrame(rows, TAP_SCHEMA)
    got = {(r.card_id, r.day, r.hour): r.trips for r in tap_ops.card_slot_counts(df).collect()}
    assert got == {("c1", 0, 8): 2, ("c2", 2, 9): 1}


def test_sparse_scoring_matches_dense(spark):
    lay = layout_from_columns(EXPORT_COLUMNS)
    centres = [(0, [0.0] * 145), (1, [1.0] * 145), (2, [float(i % 3) for i in range(145)])]
    rows = [_tap(i, f"c{i % 4}", i * 37) for i in range(60)] + [_tap(100, "night", 60 * 18)]
    df = spark.createDataFrame(rows, TAP_SCHEMA)
    sparse = {r.card_id: (r.cluster, r.distance) for r in tap_ops.sparse_nearest(tap_ops.card_layout_counts(df, lay), centres).collect()}
    counts = tap_ops.card_layout_counts(df, lay).collect()
    for card, (cluster, dist) in sparse.items():
        v = [0.0] * 145
        for r in counts:
            if r.card_id == card and r.pos is not None:
                v[r.pos] += r.n
        dense = sorted((sum((a - b) ** 2 for a, b in zip(v, c)), cid) for cid, c in centres)[0]
        assert cluster == dense[1] and dist == pytest.approx(dense[0])


def test_sinks_refuse_existing_folder(spark, scratch):
    lines = spark.createDataFrame([("0\t3",), ("1\t4",)], "line string")
    path = os.path.join(scratch, "sizes")
    sinks.write_single_text_file(lines, path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    with pytest.raises(Exception):
        sinks.write_single_text_file(lines, path)


def test_weekly_segments_job_files(spark, scratch):
    rows = []
    for i in range(12):
        hot = "mon_08" if i < 6 else "sat_14"
        rows.append((f"card{i}", {hot: str(10 + i % 2)}))
    out = os.path.join(scratch, "segments")
    profile = segmentation.run_weekly_segments(spark, export_frame(spark, rows), out, k=2, seed=1).collect()
    assert len(profile) == 2 * 168
    sizes = [f for f in os.listdir(os.path.join(out, "sizes")) if f.startswith("part-")]
    assert len(sizes) == 1
    with open(os.path.join(out, "sizes", sizes[0])) as fh:
        lines = sorted(fh.read().split())
    assert lines == ["0", "1", "6", "6"]
    for cluster in ("cluster=0", "cluster=1"):
        files = [f for f in os.listdir(os.path.join(out, "grids", cluster)) if f.startswith("part-")]
        assert len(files) == 1
        with open(os.path.join(out, "grids", cluster, files[0])) as fh:
            grid = [line.split("\t") for line in fh.read().splitlines()]
        assert len(grid) == 7 and all(len(line) == 24 for line in grid)
        assert float(grid[0][8]) in (0.0, 10.5) and float(grid[5][14]) in (0.0, 10.5)
    with pytest.raises(FileExistsError):
        segmentation.run_weekly_segments(spark, export_frame(spark, rows), out, k=2, seed=1)


def test_segment_sizes_add_up(spark):
    base = f"{data_root()}/sf0.01"
    week = segmentation.weekly_segments(spark, base).collect()
    sizes = {r.cluster: r.n for r in week}
    assert sum(sizes.values()) == spark.read.parquet(f"{base}/card_week.parquet").count()
    assert sorted(sizes) == list(range(len(sizes)))
