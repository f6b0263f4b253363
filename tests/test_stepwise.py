import pytest

from driftwatch.plans import stepwise
from tests.compare import assert_same, duck

CASES = [
    (stepwise.sliding_window_bounds, stepwise.SLIDING_WINDOW_BOUNDS_SQL),
    (stepwise.stepwise_kl_drift, stepwise.STEPWISE_KL_DRIFT_SQL),
    (stepwise.stepwise_hellinger_drift, stepwise.STEPWISE_HELLINGER_DRIFT_SQL),
    (stepwise.detector_vote, stepwise.DETECTOR_VOTE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_matches_sql(spark, data_root, job, sql, folder):
    tables = f"{data_root}/{folder}"
    assert_same(job(spark, tables), duck(tables).sql(sql).df())
