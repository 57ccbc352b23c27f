"""Streaming jobs on a few made-up taps landed in two files, with a restart in between."""

import datetime as dt
import os

from transitlens.operators.layout import standard_layout
from transitlens.streaming import taps as st

T0 = dt.datetime(2026, 3, 2, 8, 10, 0)  # a Monday


def _tap(tap_id, card, minutes, received_min, direction="in", line="L01"):
    ts = T0 + dt.timedelta(minutes=minutes)
    return (tap_id, card, ts, 1, line, direction, None, "G1-A", T0 + dt.timedelta(minutes=received_min))


def _land(spark, folder, rows):
    spark.createDataFrame(rows, st.TAP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_dedup_and_counts_survive_restart(spark, scratch):
    # Made-up feed: tap 1 re-sent later (second landing), tap 2 sent twice in one landing.
    first = [_tap(1, "c1", 0, 1), _tap(2, "c1", 5, 9), _tap(2, "c1", 5, 7), _tap(3, "c2", 20, 21, direction="out")]
    second = [_tap(1, "c1", 0, 300), _tap(4, "c2", 60 * 24, 60 * 24 + 1, direction=" IN ")]
    src, root = os.path.join(scratch, "feed"), os.path.join(scratch, "stream")
    for rows in (first, second):
        _land(spark, src, rows)
        _run(st.start_dedup(spark, src, f"{root}/clean", f"{root}/ck-clean"))
        _run(st.start_activity_counts(spark, src, f"{root}/counts"))
    clean = {r.tap_id: r for r in st.dedup_table(spark, f"{root}/clean").collect()}
    assert sorted(clean) == [1, 2, 3, 4]
    assert clean[1].received_at == T0 + dt.timedelta(minutes=1)
    assert clean[2].received_at == T0 + dt.timedelta(minutes=7)
    counts = {(r.card_id, r.day, r.hour): r.trips for r in st.activity_counts_table(spark, f"{root}/counts").collect()}
    assert counts == {("c1", 0, 8): 2, ("c2", 1, 8): 1}


def test_dedup_compares_with_the_clean_table_alone(spark, scratch):
    # Made-up feed: copies and a missing id come again in later landings; no tap is held as state beside the table.
    src, root = os.path.join(scratch, "feed-ids"), os.path.join(scratch, "ids")
    for rows in ([_tap(5, "c1", 0, 1), _tap(None, "c1", 0, 2)], [_tap(7, "c1", 0, 3), _tap(None, "c1", 0, 4)], [_tap(5, "c1", 0, 5), _tap(6, "c1", 0, 6)]):
        _land(spark, src, rows)
        _run(st.start_dedup(spark, src, f"{root}/clean", f"{root}/ck"))
    got = sorted((r.received_at - T0).seconds // 60 for r in st.dedup_table(spark, f"{root}/clean").collect())
    assert got == [1, 2, 3, 6]
    assert not os.path.exists(f"{root}/ck/state")


def test_scoring_visits_only_used_slots(spark):
    # Made-up feed: a re-sent copy, a card seen only in an hour without a slot (Monday 02:00), and one as near to both centres.
    taps = [_tap(1, "c1", 0, 1), _tap(1, "c1", 0, 9), _tap(2, "c1", 5, 6), _tap(3, "c1", 60, 61), _tap(4, "c2", -6 * 60, 2), _tap(5, "c3", 120, 121)]
    layout = standard_layout()
    by_hour = layout.pos_by_week_hour()
    low, high = [0.25] * layout.size, [0.25] * layout.size
    low[by_hour[8]], high[by_hour[9]] = 2.0, 2.0
    scored = st.segment_scoring_stream(spark.createDataFrame(taps, st.TAP_SCHEMA), layout, [(3, low), (7, high)])
    plan = scored._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("filter(") == 1 and "zip_with(" not in plan
    rest = (layout.size - 2) / 16
    got = {r.card_id: (r.cluster, r.distance) for r in scored.collect()}
    assert got == {"c1": (3, rest + 0.75**2), "c2": (3, rest + 4 + 1 / 16), "c3": (3, rest + 4 + 1 / 16 + 0.5)}
    # Centres of another length have no distance.
    short = st.segment_scoring_stream(spark.createDataFrame(taps, st.TAP_SCHEMA), layout, [(3, low[:-1]), (7, high[:-1])])
    assert {(r.cluster, r.distance) for r in short.collect()} == {(3, None)}


def _hourly(spark, src, root, batches):
    for batch in batches:
        _land(spark, src, batch)
        _run(st.start_dedup(spark, src, f"{root}/clean", f"{root}/ck-clean"))
        _run(st.start_hourly_line_entries(spark, f"{root}/clean", f"{root}/out", f"{root}/ck"))
    return sorted((r.line, r.window_start.day, r.window_start.hour, r.entries) for r in spark.read.parquet(f"{root}/out").collect())


def _later(days):
    return [_tap(-days, None, 60 * 24 * days, 60 * 24 * days, direction="out", line=None)]


def test_hourly_entries(spark, scratch):
    # Made-up feed: a late first copy (9 h) never counts, even if re-sent; later exits close the windows.
    rows = [_tap(1, "c1", 0, 2), _tap(2, None, 3, 4, line=" l01 "), _tap(4, "c2", 65, 70, line="L02"),
            _tap(3, "c1", 0, 9 * 60), _tap(3, "c1", 0, 9 * 60 + 5)]
    got = _hourly(spark, os.path.join(scratch, "feed-hourly"), os.path.join(scratch, "hourly"), (rows, _later(30), _later(31)))
    assert got == [("L01", 2, 8, 2), ("L02", 2, 9, 1)]


def test_gate_clock_days_ahead_closes_no_window(spark, scratch):
    # Made-up feed: an entry and an exit stamped three days ahead, then ordinary entries, one of them six hours late.
    ahead = 3 * 24 * 60
    batches = ([_tap(1, "c1", 0, 1), _tap(2, "c2", ahead, 2, direction="out"), _tap(3, "c3", ahead, 3)], [_tap(4, "c4", 60, 61)],
               [_tap(5, "c5", 120, 121), _tap(6, "c6", 10, 6 * 60 + 10)], [_tap(7, "c7", ahead + 5, ahead + 6)], _later(30), _later(31))
    got = _hourly(spark, os.path.join(scratch, "feed-ahead"), os.path.join(scratch, "ahead"), batches)
    assert got == [("L01", 2, 8, 2), ("L01", 2, 9, 1), ("L01", 2, 10, 1), ("L01", 5, 8, 2)]


def test_half_written_batch_is_not_seen(spark, scratch):
    # An attempt that stopped before it was moved stays invisible; the replay writes the batch once.
    from transitlens.streaming import changelog

    path = os.path.join(scratch, "half")
    rows = spark.createDataFrame([("c1", 1)], "card_id string, trips bigint")
    rows.write.parquet(os.path.join(path, "_attempts", "0-stopped"))
    changelog.write_batch_once(rows, path, 0)
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("c1", 1, 0)]


def test_replayed_batch_is_not_written_twice(spark, scratch):
    from transitlens.streaming import changelog

    path = os.path.join(scratch, "log")
    rows = spark.createDataFrame([("c1", 1)], "card_id string, trips bigint")
    changelog.write_batch_once(rows, path, 0)
    first = sorted(os.listdir(os.path.join(path, "batch_id=0")))
    changelog.write_batch_once(rows, path, 0)
    assert sorted(os.listdir(os.path.join(path, "batch_id=0"))) == first
