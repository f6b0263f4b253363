"""Laws and small worked cases of the binning and divergence operators."""

import math

import pytest
from pyspark.sql import functions as F

from driftwatch.operators.histograms import (
    CUR, REF, own_range_counts, own_range_scores, shared_range_counts, shared_range_histogram, shared_range_scores,
)


def _samples(spark, ref, cur):
    rows = [("k", REF, float(x) if x is not None else None) for x in ref] + [
        ("k", CUR, float(x) if x is not None else None) for x in cur
    ]
    return spark.createDataFrame(rows, "key string, side string, x double")


def _own(spark, ref, cur, bounded=False):
    counts = own_range_counts(_samples(spark, ref, cur), ["key"], ["x"], None, bounded=bounded)
    r = own_range_scores(counts, ["key"]).collect()[0]
    return r.kl, r.hellinger


def _shared(spark, ref, cur, bounded=False):
    counts = shared_range_counts(_samples(spark, ref, cur), ["key"], ["x"], bounded=bounded)
    rows = shared_range_scores(counts, ["key"]).collect()
    return (rows[0].kl, rows[0].hellinger) if rows else None


CASES = [
    ("identical", list(range(11)), list(range(11)), (0.0, 0.0), (0.0, 0.0)),
    ("pure shift", list(range(11)), list(range(100, 111)), (0.0, 0.0), (25.423746, 0.999997)),
    ("reweighted", [0, 0, 0, 10], [0, 10, 10, 10], (0.549306, 0.366025), (0.549306, 0.366025)),
    ("same constant", [5, 5, 5], [5, 5, 5], (0.0, 0.0), (0.0, 0.0)),
    ("two constants", [5, 5, 5], [7, 7, 7], (0.0, 0.0), (24.124463, 0.999994)),
]


@pytest.mark.parametrize("name,ref,cur,own,shared", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("bounded", [False, True])
def test_worked_cases(spark, name, ref, cur, own, shared, bounded):
    kl, h = _own(spark, ref, cur, bounded)
    assert kl == pytest.approx(own[0], abs=1e-6) and h == pytest.approx(own[1], abs=1e-6)
    kl, h = _shared(spark, ref, cur, bounded)
    assert kl == pytest.approx(shared[0], abs=1e-6) and h == pytest.approx(shared[1], abs=1e-6)


def test_own_range_bins_with_nulls_and_maximum(spark):
    counts = own_range_counts(_samples(spark, [0, 5, 10, None], [1]), ["key"], ["x"], None, bounded=False)
    got = {r.bin: r.n / r.rows for r in counts.filter(F.col("side") == REF).collect()}
    assert got == {"0": 0.25, "5": 0.25, "10": 0.25, None: 0.25}


def test_shared_range_edges(spark):
    counts = shared_range_counts(_samples(spark, list(range(11)), list(range(11))), ["key"], ["x"], bounded=False)
    hist = {r.bin: r.n_ref for r in shared_range_histogram(counts, ["key"]).collect()}
    assert [hist[b] for b in range(10)] == [1, 1, 1, 1, 1, 1, 1, 1, 1, 2]
    unit = shared_range_counts(_samples(spark, [0.0, 1.0, 0.3, 0.6, 0.7], [0.5]), ["key"], ["x"], bounded=False)
    bins = {r.bin for r in unit.filter(F.col("n_ref") > 0).collect()}
    assert {2, 5, 6} <= bins


def test_categorical_pairs(spark):
    def score(p, q):
        rows = [("k", REF, c) for c, n in p for _ in range(n)] + [("k", CUR, c) for c, n in q for _ in range(n)]
        df = spark.createDataFrame(rows, "key string, side string, cl string")
        r = own_range_scores(own_range_counts(df, ["key"], [], "cl", bounded=False), ["key"]).collect()[0]
        return r.kl, r.hellinger

    assert score([("a", 2), ("b", 2)], [("a", 3), ("b", 1)]) == pytest.approx((0.143841, 0.184592), abs=1e-6)
    assert score([("a", 1), ("b", 1)], [("a", 2)]) == pytest.approx((10.819778, 0.541190), abs=1e-6)
    assert score([("a", 2)], [("a", 1), ("b", 1)]) == pytest.approx((0.693147, 0.541190), abs=1e-6)


def test_laws_on_random_samples(spark):
    import random

    rnd = random.Random(3)
    for _ in range(4):
        ref = [rnd.gauss(0, 1) for _ in range(60)]
        cur = [rnd.gauss(0.5, 2) for _ in range(50)]
        kl, h = _shared(spark, ref, cur)
        kl2, h2 = _shared(spark, cur, ref)
        assert kl >= -1e-12 and 0 <= h <= 1
        assert h == pytest.approx(h2, abs=1e-12)
        okl, oh = _own(spark, ref, [x + 1000 for x in ref])
        assert okl == pytest.approx(0, abs=1e-12) and oh == pytest.approx(0, abs=1e-12)
        skl, _ = _shared(spark, ref, [x + 1000 for x in ref])
        assert skl > 1
        assert not math.isnan(kl)


def test_shared_bins_match_numpy_histogram(spark):
    import random

    import numpy as np

    rnd = random.Random(11)
    samples = []
    for k in range(6):
        ref = [round(rnd.uniform(0, 10), rnd.choice([0, 1, 2, 6])) for _ in range(40)]
        cur = [round(rnd.uniform(2, 12), rnd.choice([0, 1, 2, 6])) for _ in range(30)]
        samples.append((f"k{k}", ref, cur))
    samples.append(("edges", [0.2, 0.5, 0.7, 1.2, 0.3], [0.6, 0.9, 1.0]))
    rows = [(key, REF, float(x)) for key, ref, _ in samples for x in ref] + [
        (key, CUR, float(x)) for key, _, cur in samples for x in cur
    ]
    df = spark.createDataFrame(rows, "key string, side string, x double")
    hist = shared_range_histogram(shared_range_counts(df, ["key"], ["x"], bounded=False), ["key"]).collect()
    got = {(r.key, r.bin): (r.n_ref, r.n_cur) for r in hist}
    for key, ref, cur in samples:
        lo, hi = min(ref + cur), max(ref + cur)
        want_ref, _ = np.histogram(ref, bins=10, range=(lo, hi))
        want_cur, _ = np.histogram(cur, bins=10, range=(lo, hi))
        assert [got[(key, b)][0] for b in range(10)] == list(want_ref), key
        assert [got[(key, b)][1] for b in range(10)] == list(want_cur), key
