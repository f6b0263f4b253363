"""Histograms of a reference side and a current side, and divergences between them.

Every builder takes *tagged rows*: grouping columns (`keys`, which include
whatever identifies one comparison, such as stream and step), a `side` column
holding "ref" or "cur", and the feature columns. A row may be tagged into
several comparisons and sides; the builders never assume a row belongs to one.

Two physical strategies exist for the per-comparison ranges:

* `bounded=True`: each comparison holds a bounded number of rows (a step
  window), so the ranges come from a window partitioned by the comparison keys.
  That is one shuffle; binning, the per-bin count and the per-column sums then
  run in the same stage on the same partitioning.
* `bounded=False`: a comparison may hold a large share of all rows (a whole
  stream, a week). Ranges are a partial-then-final aggregate, joined back to
  the rows; per-bin counts are again partial aggregates. No comparison ever
  sits in one task. With `small_ranges` (the caller has checked that the
  comparisons are few) the range table is broadcast, so the rows are never
  shuffled for the join; otherwise adaptive execution decides at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.functions.divergence import (
    MISSING_SHARE,
    N_BINS,
    hellinger_from_sum,
    hellinger_term,
    kl_term,
    own_range_bin,
    shared_range_bin,
    smoothed_share,
)

REF, CUR = "ref", "cur"


def _is(side: str) -> Column:
    return F.col("side") == F.lit(side)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# ---------------------------------------------------------------------------
# Shared-range, smoothed (dual detector)
# ---------------------------------------------------------------------------

def shared_range_counts(
    tagged: DataFrame, keys: Sequence[str], features: Sequence[str], bounded: bool, small_ranges: bool = False
) -> DataFrame:
    """Per (keys, feature, bin): n_ref, n_cur, plus the side totals and range.

    Only features with a non-null value on both sides appear (they are scored);
    nulls are dropped; bins that are empty on both sides are absent.
    """
    keys = list(keys)
    if bounded:
        w = Window.partitionBy(*keys)
        stats = []
        for f in features:
            x = F.col(f)
            stats += [
                F.min(x).over(w).alias(f"_lo_{f}"),
                F.max(x).over(w).alias(f"_hi_{f}"),
                F.count(F.when(_is(REF), x)).over(w).alias(f"_nr_{f}"),
                F.count(F.when(_is(CUR), x)).over(w).alias(f"_nc_{f}"),
            ]
        ranged = tagged.select(*keys, "side", *features, *stats)
        cells = F.explode(
            F.array(*[
                F.struct(
                    F.lit(f).alias("feature"),
                    shared_range_bin(F.col(f), F.col(f"_lo_{f}"), F.col(f"_hi_{f}")).alias("bin"),
                    F.col(f"_nr_{f}").alias("total_ref"),
                    F.col(f"_nc_{f}").alias("total_cur"),
                )
                for f in features
            ])
        ).alias("c")
        long = (
            ranged.select(*keys, "side", cells)
            .select(*keys, "side", "c.*")
            .filter(F.col("bin").isNotNull() & (F.col("total_ref") > 0) & (F.col("total_cur") > 0))
        )
        return long.groupBy(*keys, "feature", "total_ref", "total_cur", "bin").agg(
            _count_if(_is(REF)).alias("n_ref"), _count_if(_is(CUR)).alias("n_cur")
        )

    long = _long_values(tagged, keys, features).filter(F.col("x").isNotNull())
    ranges = (
        long.groupBy(*keys, "feature")
        .agg(
            F.min("x").alias("lo"), F.max("x").alias("hi"),
            _count_if(_is(REF)).alias("total_ref"), _count_if(_is(CUR)).alias("total_cur"),
        )
        .filter((F.col("total_ref") > 0) & (F.col("total_cur") > 0))
    )
    binned = long.join(F.broadcast(ranges) if small_ranges else ranges, [*keys, "feature"]).withColumn(
        "bin", shared_range_bin(F.col("x"), F.col("lo"), F.col("hi"))
    )
    return binned.groupBy(*keys, "feature", "total_ref", "total_cur", "bin").agg(
        _count_if(_is(REF)).alias("n_ref"), _count_if(_is(CUR)).alias("n_cur")
    )


def shared_range_scores(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Smoothed KL and Hellinger per (keys, feature) from `shared_range_counts`.

    Bins empty on both sides all contribute the same smoothed term, so they are
    added in closed form rather than materialised.
    """
    p = smoothed_share(F.col("n_ref"), F.col("total_ref"))
    q = smoothed_share(F.col("n_cur"), F.col("total_cur"))
    p0 = smoothed_share(F.lit(0.0), F.col("total_ref"))
    q0 = smoothed_share(F.lit(0.0), F.col("total_cur"))
    agg = counts.groupBy(*keys, "feature", "total_ref", "total_cur").agg(
        F.sum(kl_term(p, q)).alias("_kl"),
        F.sum(hellinger_term(p, q)).alias("_h2"),
        F.count(F.lit(1)).alias("_bins"),
    )
    empty = F.lit(float(N_BINS)) - F.col("_bins")
    return agg.select(
        *keys,
        "feature",
        (F.col("_kl") + empty * kl_term(p0, q0)).alias("kl"),
        hellinger_from_sum(F.col("_h2") + empty * hellinger_term(p0, q0)).alias("hellinger"),
    )


def shared_range_histogram(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """All ten bins per scored (keys, feature), empty ones included, with p and q."""
    frame = counts.select(*keys, "feature", "total_ref", "total_cur").distinct()
    grid = frame.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(N_BINS - 1))))
    full = grid.join(
        counts.select(*keys, "feature", "bin", "n_ref", "n_cur"), [*keys, "feature", "bin"], "left"
    ).fillna(0, subset=["n_ref", "n_cur"])
    return full.select(
        *keys, "feature", F.col("bin").cast("int").alias("bin"),
        F.col("n_ref").cast("long").alias("n_ref"), F.col("n_cur").cast("long").alias("n_cur"),
        smoothed_share(F.col("n_ref"), F.col("total_ref")).alias("p"),
        smoothed_share(F.col("n_cur"), F.col("total_cur")).alias("q"),
    )


# ---------------------------------------------------------------------------
# Own-range, unsmoothed (hybrid detector)
# ---------------------------------------------------------------------------

def own_range_counts(
    tagged: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str | None,
    bounded: bool,
    feature_count: str | None = None,
    small_ranges: bool = False,
) -> DataFrame:
    """Per (keys, side, column, bin): n, with `rows` = the side's row count.

    Features are binned over each side's own range (nulls form the null bin);
    the label, if given, is binned by its exact text, null included. `bin` is a
    string so numeric and label bins share one column. With `feature_count`,
    the name of a key column holding N, only the first N features count.
    """
    keys = list(keys)
    if bounded:
        w = Window.partitionBy(*keys)
        ref = _is(REF)
        stats = [
            F.count(F.when(ref, F.lit(1))).over(w).alias("_rows_ref"),
            F.count(F.when(~ref, F.lit(1))).over(w).alias("_rows_cur"),
        ]
        for f in features:
            x = F.col(f)
            stats += [
                F.min(F.when(ref, x)).over(w).alias(f"_lor_{f}"),
                F.max(F.when(ref, x)).over(w).alias(f"_hir_{f}"),
                F.min(F.when(~ref, x)).over(w).alias(f"_loc_{f}"),
                F.max(F.when(~ref, x)).over(w).alias(f"_hic_{f}"),
            ]
        extra = [label] if label else []
        ranged = tagged.select(*keys, "side", *features, *extra, *stats)

        def side_bin(f: str) -> Column:
            return F.when(
                ref, own_range_bin(F.col(f), F.col(f"_lor_{f}"), F.col(f"_hir_{f}"))
            ).otherwise(own_range_bin(F.col(f), F.col(f"_loc_{f}"), F.col(f"_hic_{f}")))

        cells = [
            F.struct(
                F.lit(f).alias("column_name"),
                F.lit(i).alias("_idx"),
                side_bin(f).cast("string").alias("bin"),
            )
            for i, f in enumerate(features, start=1)
        ]
        if label:
            cells.append(F.struct(F.lit(label).alias("column_name"), F.lit(0).alias("_idx"), F.col(label).alias("bin")))
        rows = F.when(ref, F.col("_rows_ref")).otherwise(F.col("_rows_cur")).alias("rows")
        long = ranged.select(*keys, "side", rows, F.explode(F.array(*cells)).alias("c")).select(
            *keys, "side", "rows", "c.*"
        )
        if feature_count:
            long = long.filter(F.col("_idx") <= F.col(feature_count))
        return long.groupBy(*keys, "side", "rows", "column_name", "bin").agg(F.count(F.lit(1)).alias("n"))

    sides = tagged.groupBy(*keys, "side").agg(F.count(F.lit(1)).alias("rows"))
    parts = []
    if features:
        long = _long_values(tagged, keys, features)
        if feature_count:
            long = long.filter(F.col("_idx") <= F.col(feature_count))
        ranges = long.groupBy(*keys, "side", "feature").agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
        parts.append(long.join(F.broadcast(ranges) if small_ranges else ranges, [*keys, "side", "feature"]).select(
            *keys, "side", F.col("feature").alias("column_name"),
            own_range_bin(F.col("x"), F.col("lo"), F.col("hi")).cast("string").alias("bin"),
        ))
    if label:
        parts.append(
            tagged.select(*keys, "side", F.lit(label).alias("column_name"), F.col(label).cast("string").alias("bin"))
        )
    binned = parts[0]
    for extra_part in parts[1:]:
        binned = binned.unionByName(extra_part)
    counts = binned.groupBy(*keys, "side", "column_name", "bin").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(F.broadcast(sides) if small_ranges else sides, [*keys, "side"])


def own_range_scores(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """KL and Hellinger per (keys, column_name) from `own_range_counts`.

    Bins are paired over the union of both sides' bins (null bin included); a bin
    missing on one side gets the share 1e-10 there. When either side has no rows
    both scores are 0.
    """
    pairs = counts.groupBy(*keys, "column_name", "bin").agg(
        F.max(F.when(_is(REF), F.col("n") / F.col("rows"))).alias("p"),
        F.max(F.when(_is(CUR), F.col("n") / F.col("rows"))).alias("q"),
    )
    p = F.coalesce(F.col("p"), F.lit(MISSING_SHARE))
    q = F.coalesce(F.col("q"), F.lit(MISSING_SHARE))
    agg = pairs.groupBy(*keys, "column_name").agg(
        F.sum(kl_term(p, q)).alias("_kl"),
        F.sum(hellinger_term(p, q)).alias("_h2"),
        F.count(F.col("p")).alias("_has_ref"),
        F.count(F.col("q")).alias("_has_cur"),
    )
    both = (F.col("_has_ref") > 0) & (F.col("_has_cur") > 0)
    return agg.select(
        *keys,
        "column_name",
        F.when(both, F.col("_kl")).otherwise(F.lit(0.0)).alias("kl"),
        F.when(both, hellinger_from_sum(F.col("_h2"))).otherwise(F.lit(0.0)).alias("hellinger"),
        (F.col("_has_ref") > 0).alias("has_ref"),
        (F.col("_has_cur") > 0).alias("has_cur"),
    )


def _long_values(tagged: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    cells = F.explode(
        F.array(*[
            F.struct(F.lit(f).alias("feature"), F.lit(i).alias("_idx"), F.col(f).cast("double").alias("x"))
            for i, f in enumerate(features, start=1)
        ])
    ).alias("c")
    return tagged.select(*keys, "side", cells).select(*keys, "side", "c.*")
