import numpy as np
import pytest

from driftwatch.operators.monitors import smoothed_scores
from driftwatch.plans import benchmark
from tests.compare import assert_same, duck


def test_inject_matches_sql(spark, odd_dir):
    assert_same(benchmark.inject_drift(spark, odd_dir), duck(odd_dir).sql(benchmark.INJECT_DRIFT_SQL).df())


def test_one_planted_change_per_stream_and_scenario(spark):
    features = {f"at{i}": float(i) for i in range(1, 7)}
    rows = [{"stream": s, "record_id": 10 * k + i, "seq": i, "cl": "0", **features} for k, (s, n) in enumerate([("a", 5), ("b", 8)]) for i in range(n)]
    truth = benchmark.injected_truth(benchmark.inject(spark.createDataFrame(rows))).collect()
    assert sorted((r.stream, r.drift_type, r.change_point) for r in truth) == sorted(
        (s, shape, p) for s, p in [("a", 2), ("b", 4)] for shape in ["sudden", "gradual", "incremental", "none"]
    )


STAGES = [
    (benchmark.backtest_detector, "SELECT * FROM fired"),
    (benchmark.detection_delay, "SELECT * FROM delay_rows"),
    (benchmark.detector_comparison, benchmark.COMPARISON_SELECT),
]


@pytest.mark.parametrize("job,tail", STAGES, ids=[s[0].__name__ for s in STAGES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stages_match_sql_on_the_injected_rows(spark, data_root, job, tail, folder):
    # The later stages are checked on the very rows Spark injected: with integer-valued
    # features a planted shift of sd * k puts values exactly on bin edges, where the last
    # bit of each engine's standard deviation decides the bin.
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    con.register("injected_rows", benchmark.inject_drift(spark, tables).toPandas())
    sql = f"WITH injected AS (SELECT * FROM injected_rows),{benchmark.BACKTEST_FROM_INJECTED_CTE}\n{tail}"
    assert_same(job(spark, tables), con.sql(sql).df())


def test_full_statement_runs(odd_dir):
    assert len(duck(odd_dir).sql(benchmark.DETECTOR_COMPARISON_SQL).df()) > 0


def test_delay_fixture(spark):
    bt = spark.createDataFrame(
        [("sudden", "s", "kl", 480, True), ("sudden", "s", "kl", 520, True), ("sudden", "s", "kl", 600, False),
         ("none", "s", "kl", 480, False)],
        "scenario string, stream string, detector string, pos long, fired boolean",
    )
    truth = spark.createDataFrame([("sudden", "s", 500, 1000), ("none", "s", 500, 1000)],
                                  "scenario string, stream string, change_point long, records long")
    got = {r.scenario: (r.delay, r.false_positives, r.delay_after) for r in benchmark.delays(bt, truth).collect()}
    assert got["sudden"] == (-20, 1, 20)
    assert got["none"] == (500, 0, 500)


def test_hopping_scores_do_not_depend_on_the_blocks(spark):
    rng = np.random.default_rng(5)
    # Made-up streams: one with gaps, one constant, one without any value in a feature, one too short.
    x = {"gaps": rng.normal(size=(457, 6)), "flat": np.ones((230, 6)), "none": rng.normal(size=(151, 6)), "short": rng.normal(size=(110, 6))}
    x["gaps"][rng.random(x["gaps"].shape) < 0.3] = np.nan
    x["gaps"][100:320, 2] = np.nan
    x["none"][:, 0] = np.nan
    rows = [("s", k, i, *(None if np.isnan(v) else float(v) for v in row)) for k, values in x.items() for i, row in enumerate(values)]
    df = spark.createDataFrame(rows, "scenario string, stream string, seq long, " + ", ".join(f"at{i} double" for i in range(1, 7)))
    expected = {}
    for key, values in x.items():
        for pos in range(110, len(values), 10):
            scored = [s for f in range(6) if (s := smoothed_scores(values[pos - 110:pos - 10, f], values[pos - 100:pos, f]))]
            expected[key, pos] = np.mean(scored, axis=0)
    for block in (120, 20_000):
        found = {(r["stream"], r["pos"]): (r["kl"], r["hellinger"]) for r in benchmark.hopping_scores(df, ["scenario", "stream"], block).collect()}
        assert found.keys() == expected.keys()
        assert all(np.allclose(found[k], expected[k], atol=1e-12) for k in expected)
