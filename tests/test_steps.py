"""Steps the jobs promise besides their returned rows: validation first, quarantine, command line."""

import os

import pytest

from transitlens.jobs import weekly_segments as cli
from transitlens.operators.layout import LayoutError
from transitlens.plans import card_week
from .fixtures import EXPORT_COLUMNS, SLOT_COLUMNS, export_frame


def test_load_refuses_bad_layout_before_writing(spark, scratch):
    bad = export_frame(spark, [("1", {})]).withColumnRenamed("sun_23", "sun_24")
    out = os.path.join(scratch, "load-bad")
    with pytest.raises(LayoutError):
        card_week.load_export(spark, bad, out)
    assert not os.path.exists(out)


def test_load_writes_cleaned_table(spark, scratch):
    out = os.path.join(scratch, "load-good")
    got = card_week.load_export(spark, export_frame(spark, [("1", {"mon_04": " 2 ", "sun_23": "x"})]), out).collect()
    assert os.path.isdir(out) and len(got) == 1
    assert got[0].total == 2.0 and len(got[0].slots) == 145


def test_command_line_job_on_csv(spark, scratch):
    # Made-up export written as a CSV with header.
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as fh:
        fh.write(",".join(EXPORT_COLUMNS) + "\n")
        for i in range(8):
            hot = "mon_08" if i < 4 else "sat_14"
            fh.write(",".join([f"card{i}"] + ["5" if c == hot else "0" for c in SLOT_COLUMNS]) + "\n")
    out = os.path.join(scratch, "cli-out")
    cli.main(["--input", path, "--output", out, "--k", "2", "--seed", "1"])
    assert sorted(d for d in os.listdir(os.path.join(out, "grids")) if d.startswith("cluster=")) == ["cluster=0", "cluster=1"]


def test_profile_of_an_empty_export_has_all_hours(spark, scratch):
    folder = f"{scratch}/empty-export"
    export_frame(spark, []).write.parquet(f"{folder}/card_week.parquet")
    rows = card_week.card_week_profile(spark, folder).collect()
    assert {(r.day, r.hour) for r in rows} == {(d, h) for d in range(7) for h in range(24)}
    assert all(r.total == 0 and r["mean"] is None for r in rows) and card_week.card_week_sample(spark, folder).collect() == []
