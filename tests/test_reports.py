import pytest

from driftwatch.plans import dual


def test_majority_fixture(spark):
    # batch b, a, a, b then a, a, a, b: a tie goes to the first seen (b), then a leads
    rows = [("s", i, i // 4, lab) for i, lab in enumerate("baab" + "aaab")]
    records = spark.createDataFrame(rows, "stream string, seq long, step long, cl string")
    versions = spark.createDataFrame([("s", 0, 0), ("s", 1, 0)], "stream string, step long, model_version long")
    out = {r.step: (r.prediction, r.accuracy) for r in dual.online_majority(records, versions, "stream").collect()}
    assert out[0] == ("b", 0.5)
    assert out[1][0] == "a" and abs(out[1][1] - 0.75) < 1e-12


def test_trapezoid_fixture(spark):
    acc = spark.createDataFrame([("s", 0, 0.8), ("s", 1, 0.6), ("s", 2, 0.9)], "stream string, step long, accuracy double")
    got = [r.aupc for r in dual.trapezoid(acc, "stream").orderBy("step").collect()]
    assert got[0] == 0.0 and abs(got[-1] - 1.45) < 1e-12


def test_smoothed_sizes_fixture(spark):
    votes = spark.createDataFrame([("s", i, True, 2.0) for i in range(1, 15)], "stream string, step long, drift boolean, confidence double")
    got = [r.window_size for r in dual.replay_smoothed(votes, "stream").orderBy("step").collect()]
    assert got == [194, 187, 181, 175, 169, 163, 159, 156, 154, 152, 151, 150, 150, 150]
    one = spark.createDataFrame([("s", 1, False, None)], "stream string, step long, drift boolean, confidence double")
    assert [r.window_size for r in dual.replay_smoothed(one, "stream").collect()] == [206]
