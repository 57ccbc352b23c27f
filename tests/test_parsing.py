"""Line parsers against a brute-force reading of the same lines with Python's csv module."""

import csv

import pyarrow.parquet as pq
import pytest

from transitlens.plans import crime

from .conftest import data_root


def _expected(folder):
    t = pq.read_table(f"{data_root()}/{folder}/crime_lines.parquet").to_pylist()
    t.sort(key=lambda r: r["line_no"])
    header = next(csv.reader([t[0]["value"].removesuffix("\r")]))
    out = {}
    for r in t[1:]:
        line = r["value"].removesuffix("\r")
        if line == "":
            continue
        fields = next(csv.reader([line]))
        fields = (fields + [None] * len(header))[: len(header)]
        out[r["line_no"]] = tuple(None if f in ("", None) else f for f in fields)
    return header, out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crime_csv_parse_matches_python_csv(spark, folder):
    header, expected = _expected(folder)
    df = crime.crime_csv_parse(spark, f"{data_root()}/{folder}")
    assert df.columns == ["line_no", *header]
    got = {r[0]: tuple(r[1:]) for r in df.collect()}
    assert set(got) == set(expected)
    quoted = [k for k in expected if got[k] != expected[k]]
    assert not quoted, f"{len(quoted)} lines differ, e.g. {quoted[:3]}: {got[quoted[0]][:4]} vs {expected[quoted[0]][:4]}"
