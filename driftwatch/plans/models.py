"""Per-stream decision trees: training on the archive, scoring the live feed.

Each stream gets its own classification tree (Gini splits, depth at most 5, at
least 10 training rows per leaf) over its N features, predicting the label
code. Training rows are the stream's archived records whose label has a code in
the label dictionary and whose N features are all present.

All streams' trees grow together (`operators.forest`) and are rows of one small
table, so training and scoring take the same few jobs for ten streams or for
thousands. The table is saved by stream and model version.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.time import utc_date
from driftwatch.operators import forest
from driftwatch.operators.joins import small_side
from driftwatch.plans.labels import dictionary
from driftwatch.session import output_dir, shared_per_session
from driftwatch.sources.archive import FEATURES, archive_table
from driftwatch.sources.feed import valid_feed
from driftwatch.sources.tables import read_table

MAX_DEPTH = 5
MIN_LEAF_ROWS = 10
MODEL_VERSION = 1
TASK_TREES = 10  # trees that one task saves, each as a file of its own


def complete(n: Column | str) -> Column:
    """Whether a row has its first `n` features."""
    count = F.col(n) if isinstance(n, str) else n
    return reduce(and_, ((count < i) | F.col(f).isNotNull() for i, f in enumerate(FEATURES, 1)), count.isNotNull())


def feature_counts(spark: SparkSession, tables_dir: str, key: str = "stream") -> DataFrame:
    return small_side(read_table(spark, tables_dir, "stream_catalog").select(F.col("stream").alias(key), "feature_count"))


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stream, feature_count, label and features of archived records that have them all; further features are null."""
    archive = archive_table(spark, tables_dir)
    codes = small_side(
        dictionary(archive, read_table(spark, tables_dir, "stream_catalog")).select("stream", F.col("label").alias("cl"), F.col("code").cast("long").alias("label"))
    )
    rows = archive.join(codes, ["stream", "cl"]).join(feature_counts(spark, tables_dir), "stream").filter(complete("feature_count"))
    features = (F.when(F.col("feature_count") >= i, F.col(f)).alias(f) for i, f in enumerate(FEATURES, 1))
    return rows.select("stream", "feature_count", "label", *features)


@shared_per_session
def stream_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One tree for each stream with training rows, as rows of `operators.forest`, saved by stream and version."""
    trees = forest.grow(training_rows(spark, tables_dir), "stream", "label", FEATURES, MAX_DEPTH, MIN_LEAF_ROWS)
    save_trees(trees, output_dir(spark, "stream_trees"))
    return trees


def save_trees(trees: DataFrame, folder: str, version: int = MODEL_VERSION) -> None:
    """Write each stream's tree as one file under its stream and version, by more tasks the more streams there are."""
    tasks = -(-trees.filter("node = 1").count() // TASK_TREES)
    trees.withColumn("version", F.lit(version)).repartition(max(1, tasks), "stream").write.partitionBy("stream", "version").parquet(folder)


def load_tree(spark: SparkSession, folder: str, stream: str, version: int = MODEL_VERSION) -> DataFrame:
    """The saved tree of one stream and version."""
    return spark.read.parquet(folder).filter((F.col("stream") == stream) & (F.col("version") == version)).drop("version")


def with_prediction(rows: DataFrame, trees: DataFrame, key: str) -> DataFrame:
    """The rows whose stream has a tree, with its `prediction`."""
    models = small_side(forest.as_models(trees, "stream").withColumnRenamed("stream", key))
    return rows.join(models, key).withColumn("prediction", forest.predict(F.col("tree"), FEATURES, MAX_DEPTH)).drop("tree")


def tree_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream: training rows, distinct classes and the tree's training accuracy."""
    scored = with_prediction(training_rows(spark, tables_dir), stream_trees(spark, tables_dir), "stream")
    return scored.groupBy("stream").agg(
        F.count("*").alias("n_rows"), F.countDistinct("label").cast("int").alias("n_classes"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )


def live_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = valid_feed(spark, tables_dir).join(feature_counts(spark, tables_dir, "topic"), "topic").filter(complete("feature_count"))
    return with_prediction(rows, stream_trees(spark, tables_dir), "topic").select("topic", "partition", "offset", "prediction", "ts", "cl")


def tree_predict_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stream's archive-trained tree's prediction for every complete live message."""
    return live_predictions(spark, tables_dir).select("topic", "partition", "offset", "prediction")


def live_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily accuracy of each stream's tree on its labelled live messages."""
    preds = live_predictions(spark, tables_dir)
    labelled = F.col("cl").isNotNull()
    return preds.groupBy(F.col("topic").alias("stream"), utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.when(labelled, 1)).alias("n_rows"),
        F.count(F.when(labelled & (F.col("prediction") == F.col("cl")), 1)).alias("_hits"),
    ).select(
        "stream", "day", "n_rows",
        F.when(F.col("n_rows") == 0, F.lit(0.0)).otherwise(F.try_divide("_hits", "n_rows")).alias("accuracy"),
    )


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feature's share of its stream tree's impurity decrease."""
    trees = stream_trees(spark, tables_dir)
    used = forest.importances(trees, "stream")
    all_features = trees.select("stream").distinct().join(feature_counts(spark, tables_dir), "stream").select(
        "stream", F.explode(F.sequence(F.lit(0), F.col("feature_count") - 1)).alias("feature")
    )
    return all_features.join(used, ["stream", "feature"], "left").select(
        "stream", F.concat(F.lit("at"), F.col("feature") + 1).alias("feature"), F.coalesce("importance", F.lit(0.0)).alias("importance")
    )
