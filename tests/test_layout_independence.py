"""k-means doesn't depend on partitions; cells and quoted fields are read by one rule. All rows are made up."""

import random

import pytest

from transitlens.functions import numeric
from transitlens.operators.clustering import fit_kmeans, settled
from transitlens.sources.delimited import parse_csv_lines


@pytest.fixture(scope="module")
def cards(spark):
    rng = random.Random(1)
    return spark.createDataFrame([(i, [float(rng.choice((0, 0, 3, 9))) for _ in range(6)]) for i in range(300)], "card long, slots array<double>")


def test_same_clusters_from_any_number_of_partitions(cards):
    fits = [fit_kmeans(cards.repartition(n), k=4) for n in (1, 8, 64)]
    assert all(f.sizes == fits[0].sizes and f.centres == fits[0].centres and f.wssse == pytest.approx(fits[0].wssse) for f in fits)


def test_unfinished_fit_is_not_returned(cards):
    with pytest.raises(RuntimeError):
        settled(cards, "slots", [[[0.0] * 6, [1.0] * 6, [9.0] * 6]], max_steps=1)


def test_all_white_space_is_trimmed_alike(spark):
    cells = spark.createDataFrame([("\t3",), ("\t3.0",), (" 3.0\t",), ("\t",)], "cell string")
    assert [tuple(r) for r in cells.select(numeric.clean_count("cell"), numeric.is_blank("cell")).collect()] == [(3.0, False)] * 3 + [(0.0, True)]


def test_doubled_quotes_and_backslashes(spark):
    lines = spark.createDataFrame([(0, "a,b"), (1, '"a""b",c'), (2, 'x,"a\\",y')], "line_no long, value string")
    assert {tuple(r)[1:] for r in parse_csv_lines(lines, ["a", "b"]).collect()} == {('a"b', "c"), ("x", "a\\")}
