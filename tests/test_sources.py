"""File scans, literal tables and SQL over views, on small files written by the test."""

import os

from transitlens.functions.text import format_delimited, join_array
from transitlens.operators.profiles import profile_lookup
from transitlens.sources import delimited


def _write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_pipe_delimited_scan_keeps_trailing_spaces(spark, scratch):
    # Made-up contact list in the delimited shape: every line ends in two spaces, no final newline.
    path = os.path.join(scratch, "contacts.csv")
    _write(path, "id|studentName|phone|email  \n1|Åsa|1-555-010-0001|asa@example.test  \n2|Bo|1-555-010-0002|bo@example.test  ")
    df = delimited.csv_scan(spark, path, sep="|")
    assert df.columns == ["id", "studentName", "phone", "email  "]
    rows = df.collect()
    assert [r["id"] for r in rows] == ["1", "2"] and rows[0]["studentName"] == "Åsa"
    assert rows[1]["email  "] == "bo@example.test  "
    assert all(t == "string" for _, t in df.dtypes)


def test_text_scan_counts_header_and_blank_lines(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    _write(path, "KmArea,c1\n2.5,10\n\n9,\n")
    lines = delimited.text_scan(spark, path)
    assert lines.count() == 4
    assert lines.first()["value"] == "KmArea,c1"


def test_sql_over_view_and_inline_table(spark):
    t = delimited.inline_table(spark, [(0, 3), (1, 4)], "cluster int, n bigint")
    got = delimited.sql_over_view(t, "sizes_view", "SELECT cluster FROM sizes_view WHERE n > 3").collect()
    assert [r.cluster for r in got] == [1]
    line = t.select(format_delimited(["cluster", "n"]).alias("line")).orderBy("line").collect()
    assert [r.line for r in line] == ["0\t3", "1\t4"]


def test_profile_lookup_and_join_array(spark):
    v = spark.createDataFrame([(0, [1.0, 2.5]), (1, [3.0])], "cluster int, mean array<double>")
    assert profile_lookup(v, 0, 2).count() == 1 and profile_lookup(v, 1, 2).count() == 0
    assert v.select(join_array("mean").alias("l")).first().l == "1.0\t2.5"
