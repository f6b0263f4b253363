import pytest
from pyspark.sql import functions as F

from driftwatch.plans import hybrid
from tests.compare import assert_same, duck

CASES = [
    (hybrid.weekly_table_drift, hybrid.WEEKLY_TABLE_DRIFT_SQL),
    (hybrid.feature_drift_report, hybrid.FEATURE_DRIFT_REPORT_SQL),
    (hybrid.hybrid_step_scores, hybrid.HYBRID_STEP_SCORES_SQL),
    (hybrid.hybrid_flags, hybrid.HYBRID_FLAGS_SQL),
    (hybrid.drift_type_labels, hybrid.DRIFT_TYPE_LABELS_SQL),
    (hybrid.drift_characteristics, hybrid.DRIFT_CHARACTERISTICS_SQL),
    (hybrid.resize_multiplicative, hybrid.RESIZE_MULTIPLICATIVE_SQL),
    (hybrid.warning_latch, hybrid.WARNING_LATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables).sql(sql).df())


def _flags(spark, drifts, hybrid_scores=None, warnings=None):
    n = len(drifts)
    hybrid_scores = hybrid_scores or [0.0] * n
    warnings = warnings or [False] * n
    rows = [("s", i + 1, float(hybrid_scores[i]), bool(drifts[i]), bool(warnings[i])) for i in range(n)]
    return spark.createDataFrame(rows, "stream string, step long, hybrid double, drift boolean, warning boolean")


def _sizes(df):
    return [r.window_size for r in df.orderBy("step").collect()]


def test_multiplicative_fixture(spark, monkeypatch):
    stable = [500, 550, 605, 665, 731, 804, 884, 972, 1069, 1175, 1292, 1421, 1563, 1719, 1890, 2000, 2000]
    assert _sizes(hybrid.replay_multiplicative(_flags(spark, [False] * 16), "stream")) == stable[1:]
    assert _sizes(hybrid.replay_multiplicative(_flags(spark, [True] * 6), "stream")) == [400, 320, 256, 204, 200, 200]


def test_scan_blocks_compose(spark):
    import driftwatch.operators.scan as scan

    drifts = [i % 3 == 0 or i % 7 == 0 for i in range(40)]
    flags = _flags(spark, drifts)
    whole = _sizes(hybrid.replay_multiplicative(flags, "stream"))
    series = flags.select("stream", "drift", (F.col("step") - 1).alias("pos"), "step")
    from pyspark.sql import types as T

    blocked = scan.finite_state_scan(
        series, ["stream"], "pos", ["drift", "step"], hybrid._multiplicative, hybrid.MAX_SIZE + 1,
        hybrid.INITIAL_SIZE, hybrid._emit_size, T.StructType([T.StructField("window_size", T.IntegerType())]),
        block=3,
    )
    assert [r.window_size for r in blocked.orderBy("pos").collect()] == whole


def test_latch_rules(spark):
    # drift, then a warning (latch), a second warning (grow, stays latched above 0.04), a quiet low step (release)
    flags = _flags(spark, [True, False, False, False, False], [0.9, 0.1, 0.1, 0.01, 0.1], [False, True, True, False, True])
    rows = hybrid.replay_latch(flags, "stream").orderBy("step").collect()
    assert [r.action for r in rows] == ["adapt", "train_standby", "grow", "grow", "train_standby"]
    assert [r.latched for r in rows] == [False, True, True, False, True]
    assert [r.window_size for r in rows] == [400, 400, 440, 484, 484]
