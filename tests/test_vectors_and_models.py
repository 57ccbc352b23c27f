import math

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from transitlens.functions.vectors import l1_normalize, linf_normalize
from transitlens.operators import aggregates, classification, clustering, nearest


def test_normalisers(spark):
    df = spark.createDataFrame(
        [(0, [1.0, 0.5, -1.0]), (1, [2.0, 1.0, 1.0]), (2, [4.0, 10.0, 2.0]), (3, [0.0, 0.0, 0.0])], "id int, f array<double>"
    )
    got = {r.id: (r.l1, r.li) for r in df.select("id", l1_normalize("f").alias("l1"), linf_normalize("f").alias("li")).collect()}
    assert got[0] == ([0.4, 0.2, -0.4], [1.0, 0.5, -1.0])
    assert got[1] == ([0.5, 0.25, 0.25], [1.0, 0.5, 0.5])
    assert got[2] == ([0.25, 0.625, 0.125], [0.4, 1.0, 0.2])
    assert got[3] == ([0.0, 0.0, 0.0], [0.0, 0.0, 0.0])


def test_l1_sum_is_added_up_once_per_row(spark):
    df = spark.createDataFrame([(0, [1.0, None]), (1, None), (2, []), (3, [math.nan, 1.0]), (4, [-3.0, 1.0])], "id int, f array<double>")
    shares = df.select("id", l1_normalize("f").alias("l1"))
    assert shares._jdf.queryExecution().optimizedPlan().toString().count("aggregate(") == 1
    got = {r.id: r.l1 for r in shares.collect()}
    assert (got[0], got[1], got[2], got[4]) == ([None, None], None, [], [-0.75, 0.25])
    assert all(math.isnan(x) for x in got[3])


def test_nearest_centre_ties_go_low(spark):
    df = spark.createDataFrame([([1.0, 1.0],), ([0.0, 0.0],), ([3.0, 3.0],)], "v array<double>")
    centres = [(0, [0.0, 2.0]), (1, [2.0, 0.0]), (2, [3.0, 3.0])]
    got = [(r.cluster, r.distance) for r in nearest.assign(df, "v", centres, ["v"]).collect()]
    assert got == [(0, 2.0), (0, 4.0), (2, 0.0)]


def test_too_many_centres_refused(spark):
    df = spark.createDataFrame([(i, [0.0]) for i in range(5)], "centre_id int, centre array<double>")
    with pytest.raises(ValueError):
        nearest.collect_centres(df, max_centres=4)


def test_histogram_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 4, 10]], "x double")
    h = aggregates.equal_width_histogram(df, "x", bins=5).orderBy("bin").collect()
    assert [r.n for r in h] == [2, 2, 1, 0, 1]
    assert h[0].bin_lo == 0.0 and h[4].bin_hi == 10.0
    const = spark.createDataFrame([(2.0,), (2.0,)], "x double")
    hc = aggregates.equal_width_histogram(const, "x", bins=3).orderBy("bin").collect()
    assert [(r.n, r.bin_lo, r.bin_hi) for r in hc] == [(2, 2.0, 2.0), (0, 2.0, 2.0), (0, 2.0, 2.0)]
    empty = spark.createDataFrame([(None,)], "x double")
    assert aggregates.equal_width_histogram(empty, "x", bins=3).count() == 0


def _planted(spark):
    """Three made-up rider groups of 30 cards over a 24-slot day."""
    rows = []
    for g, hours in enumerate([(8, 18), (13, 14, 15), (22,)]):
        for i in range(30):
            v = [0.0] * 24
            for h in hours:
                v[h] = 10.0 + (i % 2)
            rows.append((f"{g}-{i}", v))
    return spark.createDataFrame(rows, "card_id string, slots array<double>")


def test_kmeans_recovers_planted_groups(spark):
    df = _planted(spark).persist()
    fit = clustering.fit_kmeans(df, "slots", k=3, seed=1)
    labelled = nearest.assign(df, "slots", fit.centres, ["card_id"]).collect()
    groups = {}
    for r in labelled:
        groups.setdefault(r.card_id.split("-")[0], set()).add(r.cluster)
    assert all(len(v) == 1 for v in groups.values())
    assert len({next(iter(v)) for v in groups.values()}) == 3
    assert sorted(fit.sizes.values()) == [30, 30, 30]
    df.unpersist()


def test_kmeans_fixed_point(spark):
    df = _planted(spark).union(_planted(spark).withColumn("slots", F.transform("slots", lambda x: x * 0.5))).persist()
    fit = clustering.fit_kmeans(df, "slots", k=4, seed=1)
    rows = nearest.assign(df, "slots", fit.centres, ["slots"]).collect()
    for cid, mean in fit.centres:
        members = [r.slots for r in rows if r.cluster == cid]
        assert members, "no empty clusters"
        avg = [sum(col) / len(members) for col in zip(*members)]
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(avg, mean))
    assert sum(fit.sizes.values()) == df.count()
    df.unpersist()


def _train(spark):
    rows = [(1.0, [0.0, 1.1, 0.1]), (0.0, [2.0, 1.0, -1.0]), (0.0, [2.0, 1.3, 1.0]), (1.0, [0.0, 1.2, -0.5])]
    return spark.createDataFrame(rows, "label double, f array<double>").select("label", array_to_vector("f").alias("features"))


def test_refit_overrides_last_wins_and_leave_estimator(spark):
    train = _train(spark)
    first = classification.estimator(10, 0.01)
    m1 = first.fit(train)
    m2 = classification.refit(
        train, first, {"maxIter": 20}, {"maxIter": 30, "regParam": 0.1, "threshold": 0.55, "probabilityCol": "myProbability"}
    )
    rows = {(m, p): v for m, p, v in classification.param_rows([(1, m1), (2, m2)])}
    assert rows[(1, "maxIter")] == "10" and rows[(2, "maxIter")] == "30"
    assert rows[(2, "regParam")] == "0.1" and rows[(2, "threshold")] == "0.55"
    assert rows[(2, "probabilityCol")] == "myProbability" and rows[(1, "probabilityCol")] == "probability"
    assert rows[(1, "tol")] == "0.000001" and rows[(1, "weightCol")] == "" and rows[(1, "standardization")] == "true"
    assert first.getMaxIter() == 10 and first.getRegParam() == 0.01


def test_separable_data_is_learnt(spark):
    rows = [(1.0, [float(i), 0.0]) for i in range(5, 15)] + [(0.0, [float(-i), 0.0]) for i in range(5, 15)]
    train = spark.createDataFrame(rows, "label double, features array<double>")
    model = classification.fit_to_optimum(train, 0.01)
    assert model.coefficients[0] > 0 and model.coefficients[1] == 0
    preds = classification.score_with_coefficients(train, "features", model.intercept, model.coefficients, 0.5).select("label", "prediction").collect()
    assert all(r.label == r.prediction for r in preds)


def test_given_coefficients_scoring(spark):
    df = spark.createDataFrame([(1, [-1.0, 1.5, 1.3]), (2, [3.0, 2.0, -0.1])], "row_id int, features array<double>")
    got = {r.row_id: (r.probability, r.prediction) for r in
           classification.score_with_coefficients(df, "features", 1.5, [-1.6, 0.9, -0.3], 0.55).collect()}
    z1 = 1.5 + 1.6 + 0.9 * 1.5 - 0.3 * 1.3
    assert math.isclose(got[1][0], 1 / (1 + math.exp(-z1))) and got[1][1] == 1.0
    assert got[2][1] == 0.0
