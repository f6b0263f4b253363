"""One key holding most rows must still spread over many tasks, with exact results."""

import re

import pytest
from pyspark.sql import functions as F

from driftwatch.operators import ordering
from driftwatch.operators.ordering import number_rows, running_total, series_position
from driftwatch.plans import hybrid, stepwise
from driftwatch.sources.archive import FEATURES


def _hot(spark, n=20000):
    # one key with almost all rows, a few small keys
    return spark.range(n).select(
        F.when(F.col("id") % 100 < 97, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 3).cast("string")))
        .alias("key"),
        ((F.col("id") * 7919) % n).alias("t"),
        F.col("id"),
    )


def test_numbering_spreads_a_hot_key(spark):
    df = _hot(spark)
    numbered = number_rows(df, ["key"], ["t", "id"], num_partitions=16)
    per_part = numbered.filter(F.col("key") == "hot").groupBy(F.spark_partition_id().alias("p")).count()
    assert per_part.count() >= 8
    expected = df.selectExpr("key", "id", "row_number() over (partition by key order by t, id) - 1 as seq")
    assert numbered.select("key", "id", "seq").exceptAll(expected).count() == 0


def test_running_total_over_blocks_is_exact(spark):
    df = _hot(spark).withColumn("one", F.lit(1))
    blocked = running_total(df, ["key"], "id", "one", "c", how="sum", block=500)
    expected = df.selectExpr("key", "id", "count(1) over (partition by key order by id) as c")
    assert blocked.select("key", "id", F.col("c").cast("long")).exceptAll(expected).count() == 0
    pos = series_position(df.select("key", "id"), ["key"], "id")
    assert pos.groupBy("key").agg(F.max("pos").alias("m"), F.count("*").alias("n")).filter("m != n - 1").count() == 0


@pytest.mark.parametrize("scores", [
    lambda rows: hybrid.step_pair_scores(rows, "stream", "cl"), lambda rows: stepwise.smoothed_step_scores(rows, "stream"),
], ids=["hybrid", "dual"])
def test_step_scoring_takes_more_tasks_for_more_rows(spark, monkeypatch, scores):
    n = F.col("id")
    rows = spark.range(1000).select(
        F.lit("made.up").alias("stream"), F.lit(6).alias("_nf"), n.alias("seq"), F.floor(n / 100).alias("step"),
        *[(n * n % (20 + i)).cast("double").alias(f) for i, f in enumerate(FEATURES)], (n % 2).alias("cl"),
    )
    expected = {r["step"]: (round(r["kl"], 9), round(r["hellinger"], 9)) for r in scores(rows).collect()}
    monkeypatch.setattr(ordering, "TASK_ROWS", 50)
    spread = scores(rows)
    assert re.search(r"hashpartitioning\([^)]*step#\d+L?, 40\), REPARTITION_BY_NUM", spread._jdf.queryExecution().executedPlan().toString())
    assert {r["step"]: (round(r["kl"], 9), round(r["hellinger"], 9)) for r in spread.collect()} == expected
