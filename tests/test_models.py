import pathlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from driftwatch.operators import forest
from driftwatch.plans import models


def test_tree_laws(spark, sf001):
    trained = {r.stream: r for r in models.tree_train(spark, sf001).collect()}
    counts = {}
    for r in models.training_rows(spark, sf001).groupBy("stream", "label").count().collect():
        counts.setdefault(r["stream"], {})[r["label"]] = r["count"]
    nodes = models.stream_trees(spark, sf001).collect()
    assert set(trained) == set(counts) == {n.stream for n in nodes}
    for stream, by_label in counts.items():
        total = sum(by_label.values())
        assert (trained[stream].n_rows, trained[stream].n_classes) == (total, len(by_label))
        assert trained[stream].accuracy >= max(by_label.values()) / total - 1e-12
        mine = {n.node: n for n in nodes if n.stream == stream}
        assert max(mine) < 2 ** (models.MAX_DEPTH + 1) and mine[1].n_rows == total
        for n in mine.values():
            assert n.prediction in by_label and (n.node == 1 or n.n_rows >= models.MIN_LEAF_ROWS)
            if n.feature is not None:
                assert mine[2 * n.node].n_rows + mine[2 * n.node + 1].n_rows == n.n_rows


@pytest.fixture(scope="module")
def groups():
    """Made-up rows: a rule of two features, pure noise, one class only, few rows, and a group with two features."""
    rng = np.random.default_rng(3)
    rows = []
    for key, n in (("rule", 900), ("noise", 300), ("single", 50), ("few", 12), ("narrow", 200)):
        for x in rng.integers(0, 25, (n, 3)).astype(float).tolist():
            label = {"rule": int(x[0] + x[1] > 20) * 2 + int(x[2] > 12), "single": 7, "narrow": int(x[1] > 9)}.get(key, int(rng.integers(0, 3)))
            rows.append((key, label, x[0], x[1], None if key == "narrow" else x[2]))
    return rows


def test_number_of_jobs_does_not_depend_on_the_number_of_groups(spark, groups):
    df = spark.createDataFrame(groups, "key string, label long, a double, b double, c double").filter("key = 'rule'")
    tracker = spark.sparkContext.statusTracker()

    def jobs(name, rows):
        spark.sparkContext.setJobGroup(name, name)
        forest.grow(rows, "key", "label", ["a", "b", "c"]).count()
        spark.sparkContext._jsc.clearJobGroup()
        return len(tracker.getJobIdsForGroup(name))

    many = df.withColumn("key", F.explode(F.transform(F.sequence(F.lit(1), F.lit(40)), lambda i: i.cast("string"))))
    assert jobs("many trees", many) <= jobs("one tree", df) * 1.2


def test_saved_trees_are_found_by_stream_and_version(spark, sf001, scratch):
    grown = models.stream_trees(spark, sf001)
    grown.withColumn("version", F.lit(3)).write.partitionBy("stream", "version").parquet(scratch + "/trees")
    stream = grown.first()["stream"]
    assert models.load_tree(spark, scratch + "/trees", stream, 3).count() == grown.filter(F.col("stream") == stream).count()
    assert models.load_tree(spark, scratch + "/trees", stream, 1).count() == 0


def test_predictions_use_training_codes(spark, sf001):
    preds = models.tree_predict_live(spark, sf001)
    codes = models.training_rows(spark, sf001).select(F.col("stream").alias("topic"), F.col("label").alias("prediction")).distinct()
    assert preds.count() > 0
    assert preds.join(codes, ["topic", "prediction"], "left_anti").count() == 0
    assert preds.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0


def test_importances_sum_to_one(spark, sf001):
    imp = models.feature_importance(spark, sf001)
    assert imp.filter(F.col("importance") < 0).count() == 0
    for r in imp.groupBy("stream").agg(F.sum("importance").alias("s")).collect():
        assert abs(r.s - 1.0) < 1e-9 or abs(r.s) < 1e-12


def test_live_accuracy_in_range(spark, sf001):
    acc = models.live_model_accuracy(spark, sf001)
    assert acc.filter((F.col("accuracy") < 0) | (F.col("accuracy") > 1)).count() == 0


def test_trees_of_many_streams_are_saved_by_many_tasks(spark, scratch):
    names = [f"made.up{i}" for i in range(60)]
    trees = spark.createDataFrame([(s, n, i) for i, s in enumerate(names) for n in (1, 2, 3)], "stream string, node int, prediction long")
    models.save_trees(trees, scratch + "/trees")
    files = list(pathlib.Path(scratch, "trees").glob("stream=*/version=1/*.parquet"))
    assert len(files) == len(names)
    assert len({f.name.split("-")[1] for f in files}) > 3
    assert {r["prediction"] for r in models.load_tree(spark, scratch + "/trees", names[7]).collect()} == {7}


def test_rows_are_complete_with_their_first_features(spark):
    rows = spark.createDataFrame(
        [(2, 1.0, 2.0, None), (3, 1.0, 2.0, None), (3, 1.0, 2.0, 3.0), (1, None, 2.0, 3.0), (None, 1.0, 2.0, 3.0)],
        "n int, at1 double, at2 double, at3 double",
    ).select("*", *(F.lit(0.0).alias(f) for f in models.FEATURES[3:]))
    assert [r["c"] for r in rows.select(F.coalesce(models.complete("n"), F.lit(False)).alias("c")).collect()] == [True, False, True, False, False]
