"""One classification tree for each of many groups of rows, all grown together.

A level of all trees is one aggregation: rows are counted by group, tree node, feature,
threshold bin and label, and every node takes the split with the lowest Gini impurity.
The number of jobs and the size of their plans depend on the depth alone, not on the
number of groups, and one very large group is spread over all tasks.

Thresholds are quantiles of a group's values. Trees are rows of a table, one for each
node: the root is node 1, and the children of n are 2n (values up to the threshold)
and 2n + 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.operators.joins import small_side
from driftwatch.session import materialize

BINS = 32
QUANTILE_ACCURACY = 10_000


def thresholds(rows: DataFrame, key: str, features: Sequence[str], bins: int = BINS) -> DataFrame:
    """key, edges: for every feature, in order, the ascending values at which a tree may split."""
    shares = [i / bins for i in range(1, bins)]
    return rows.groupBy(key).agg(F.array(*(
        F.array_compact(F.array_distinct(F.coalesce(F.percentile_approx(f, shares, QUANTILE_ACCURACY), F.array().cast("array<double>"))))
        for f in features
    )).alias("edges"))


def grow(rows: DataFrame, key: str, label: str, features: Sequence[str], max_depth: int = 5, min_rows: int = 10, bins: int = BINS) -> DataFrame:
    """Trees that predict the whole-number column `label` from `features`, one for each value of `key`.

    A group need not use all features: those that are null in all its rows are left out,
    and no row may lack a feature that others of its group have. Columns: key, node,
    n_rows, prediction (the node's most common label, the smallest of equals), feature
    (number in `features`, null for a leaf), threshold, gain (fall in impurity, weighted
    by rows). Every leaf has at least `min_rows` rows unless it is the root.
    """
    edges = small_side(thresholds(rows, key, features, bins))
    # Bins count the edges below a value, so that "bin <= b" means "value <= edge b".
    binned = F.transform(
        F.arrays_zip(F.array(*features).alias("x"), F.col("edges").alias("e")),
        lambda f: F.when(f["x"].isNotNull(), F.size(F.filter(f["e"], lambda edge: edge < f["x"]))),
    )
    rows = materialize(rows.join(edges, key).select(key, F.col(label).cast("long").alias("label"), binned.alias("bins"), F.lit(1).alias("node")))
    levels = []
    for depth in range(max_depth + 1):
        level = materialize(_level(rows, key, edges, min_rows, depth < max_depth))
        levels.append(level)
        splits = level.filter(F.col("feature").isNotNull())
        if depth == max_depth or splits.isEmpty():
            break
        rows = rows.join(small_side(splits.select(key, "node", "feature", "bin")), [key, "node"])
        side = (F.get("bins", F.col("feature")) > F.col("bin")).cast("int")
        rows = rows.select(key, "label", "bins", (F.col("node") * 2 + side).alias("node"))
    found = levels[0]
    for level in levels[1:]:
        found = found.unionByName(level)
    return found.drop("bin")


def _level(rows: DataFrame, key: str, edges: DataFrame, min_rows: int, may_split: bool) -> DataFrame:
    """The nodes that hold the rows, with their best split if they have one."""
    none = {"feature": F.lit(None).cast("int"), "bin": F.lit(None).cast("int"), "threshold": F.lit(None).cast("double"), "gain": F.lit(0.0)}
    # One pass over the rows counts the labels too, as a feature of their own with the single bin 0.
    bins = F.concat(F.col("bins"), F.array(F.lit(0))) if may_split else F.array(F.lit(0))
    cells = rows.select(key, "node", "label", F.size(bins).alias("last"), F.posexplode(bins).alias("feature", "bin")).filter(F.col("bin").isNotNull())
    cells = cells.select(key, "node", "label", F.when(F.col("feature") < F.col("last") - 1, F.col("feature")).otherwise(-1).alias("feature"), "bin")
    cells = materialize(cells.groupBy(key, "node", "feature", "label", "bin").agg(F.count("*").alias("n")))
    labels = cells.filter("feature = -1").select(key, "node", "label", "n")
    nodes = labels.groupBy(key, "node").agg(
        F.sum("n").alias("n_rows"), F.max_by("label", F.struct("n", -F.col("label"))).alias("prediction"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
    )
    if not may_split:
        return nodes.drop("squares").withColumns(none)
    # A bin that moves n rows of a label to the left, where l are already, adds (l + n)^2 - l^2 to the squared counts there.
    place = [key, "node", "feature"]
    before = Window.partitionBy(*place, "label").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*place).orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    moved = cells.filter("feature >= 0").join(labels.withColumnRenamed("n", "total"), [key, "node", "label"]).repartition(*place)
    moved = moved.withColumn("l", F.coalesce(F.sum("n").over(before), F.lit(0)))
    n, left, right = F.col("n"), F.col("l"), F.col("total") - F.col("l")
    steps = moved.groupBy(*place, "bin").agg(
        F.sum("n").alias("n"), F.sum(n * (left * 2 + n)).alias("more"), F.sum(n * (right * 2 - n)).alias("less")
    )
    sums = steps.select(*place, "bin", *(F.sum(c).over(upto).alias(c) for c in ("n", "more", "less")))
    scored = sums.join(nodes.select(key, "node", "n_rows", "squares"), [key, "node"]).select(
        *place, "bin", "n_rows", "squares", F.col("n").cast("double").alias("n_left"), F.col("more").cast("double").alias("left_squares"),
        (F.col("squares") - F.col("less")).cast("double").alias("right_squares"),
    )
    n_right = F.col("n_rows") - F.col("n_left")
    # Rows times Gini impurity is n - (sum of squared counts) / n, so the fall is a sum of such shares.
    gain = F.try_divide("left_squares", "n_left") + F.try_divide("right_squares", n_right) - F.col("squares") / F.col("n_rows")
    fits = (F.col("n_left") >= min_rows) & (n_right >= min_rows)
    best = scored.filter(fits).withColumn("gain", gain).filter(F.col("gain") > 1e-9).groupBy(key, "node").agg(
        F.max(F.struct(F.round("gain", 9).alias("gain"), (-F.col("feature")).alias("f"), (-F.col("bin")).alias("b"))).alias("best")
    )
    feature, bin_ = (-F.col("best.f")).cast("int"), (-F.col("best.b")).cast("int")
    return nodes.join(best, [key, "node"], "left").join(edges, key).select(
        key, "node", "n_rows", "prediction", feature.alias("feature"), bin_.alias("bin"),
        F.get(F.get("edges", feature), bin_).alias("threshold"), F.coalesce("best.gain", F.lit(0.0)).alias("gain"),
    )


def as_models(trees: DataFrame, key: str) -> DataFrame:
    """key, tree: each tree as one array with the feature, threshold and prediction of node n at place n, for `predict`."""
    node = F.struct("node", F.struct("feature", "threshold", "prediction"))
    nodes = trees.groupBy(key).agg(F.map_from_entries(F.collect_list(node)).alias("nodes"), F.max("node").alias("last"))
    return nodes.select(key, F.transform(F.sequence(F.lit(0), F.col("last").cast("int")), lambda n: F.try_element_at("nodes", n)).alias("tree"))


def predict(tree: Column, features: Sequence[str], max_depth: int = 5) -> Column:
    """The tree's label for a row that has all the features the tree uses."""
    def down(node: Column, _: Column) -> Column:
        at = F.get(tree, node)
        further = F.get(F.array(*features), at["feature"]) > at["threshold"]
        return F.when(at["feature"].isNull(), node).otherwise(node * 2 + further.cast("int"))

    leaf = F.aggregate(F.sequence(F.lit(1), F.lit(max_depth)), F.lit(1), down)
    return F.get(tree, leaf)["prediction"]


def importances(trees: DataFrame, key: str) -> DataFrame:
    """key, feature (number), importance: the feature's share of the tree's fall in impurity."""
    gains = trees.filter(F.col("feature").isNotNull()).groupBy(key, "feature").agg(F.sum("gain").alias("gain"))
    return gains.withColumn("importance", F.col("gain") / F.sum("gain").over(Window.partitionBy(key))).drop("gain")
