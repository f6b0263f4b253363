"""The hybrid monitor's scoring and decisions, run open loop over archived streams.

The hybrid detector compares two tables column by column: each feature is
binned over each side's own range, the label by its exact text, and the table's
KL and Hellinger scores are the unweighted means over the stream's N features
and its label. Step scores are min-max normalised against their recent history
and fused 0.6 KL + 0.4 Hellinger; drift is raised when the fused score exceeds
mean + 1.5 sd of the last 20 fused scores, clamped to [0.05, 0.5], and a
warning when it exceeds 0.05 without drift. The kind of drift is read off the
trend of the last ten fused scores.

Streams need a catalog row: it gives N, the number of features they carry.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.operators.histograms import CUR, REF, own_range_counts, own_range_scores
from driftwatch.operators.ordering import spread_groups
from driftwatch.operators.rolling import clamped_threshold, minmax_normalised, with_trailing
from driftwatch.operators.scan import finite_state_scan
from driftwatch.session import materialize, shared_per_session
from driftwatch.sources.archive import FEATURES, archive_table
from driftwatch.sources.tables import read_table

KL_WEIGHT = 0.6
HELLINGER_WEIGHT = 0.4
NORMALISE_HISTORY = 100
WARNING_LEVEL = 0.05
LATCH_RELEASE = 0.8  # a latched warning clears below this fraction of the warning level
TREND_WINDOW = 10
ARCHIVE_START = 1_769_904_000_000_000  # 1 February 2026 00:00 UTC in microseconds
STEP_ROWS = 100

INITIAL_SIZE, MIN_SIZE, MAX_SIZE = 500, 200, 2000
SHRINK, GROW = 0.8, 1.1


# ---------------------------------------------------------------------------
# Table scores
# ---------------------------------------------------------------------------

def table_scores(tagged: DataFrame, keys: list[str], label: str, bounded: bool, small_ranges: bool = False) -> DataFrame:
    """Per (keys, column_name): own-range KL and Hellinger; keys must include `_nf`."""
    counts = own_range_counts(tagged, keys, FEATURES, label, bounded, feature_count="_nf", small_ranges=small_ranges)
    return own_range_scores(counts, keys)


def with_feature_count(records: DataFrame, catalog: DataFrame) -> DataFrame:
    return records.join(catalog.select("stream", F.col("feature_count").alias("_nf")), "stream")


def weekly_column_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (stream, week 1..3, column): scores of week w against week w-1."""
    archive = with_feature_count(archive_table(spark, tables_dir), read_table(spark, tables_dir, "stream_catalog"))
    day = F.floor(
        (F.unix_micros("event_time") - F.lit(ARCHIVE_START)) / F.lit(86_400_000_000)
    )
    week = F.floor(day / 7).cast("int")
    rows = archive.select("stream", "_nf", week.alias("_w"), *FEATURES, "cl")
    pairs = rows.withColumn(
        "_t", F.explode(F.array(
            F.struct(F.col("_w").alias("week"), F.lit(CUR).alias("side")),
            F.struct((F.col("_w") + 1).alias("week"), F.lit(REF).alias("side")),
        ))
    ).select("stream", "_nf", "_t.week", "_t.side", *FEATURES, "cl").filter(F.col("week").between(1, 3))
    from driftwatch.plans.compare import few_per_stream_rows

    small = few_per_stream_rows(spark, tables_dir, 3 * 2 * len(FEATURES))
    return table_scores(pairs, ["stream", "_nf", "week"], "cl", bounded=False, small_ranges=small)


def weekly_table_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived stream and week 1..3: mean KL and Hellinger over features and label."""
    return weekly_column_scores(spark, tables_dir).groupBy("stream", "week").agg(
        F.avg("kl").alias("kl"), F.avg("hellinger").alias("hellinger")
    )


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form per-column scores behind weekly_table_drift: one row per detector."""
    scores = weekly_column_scores(spark, tables_dir)
    return scores.select(
        "stream", "week", "column_name",
        F.explode(F.array(
            F.struct(F.lit("kl").alias("detector"), F.col("kl").alias("score")),
            F.struct(F.lit("hellinger").alias("detector"), F.col("hellinger").alias("score")),
        )).alias("d"),
    ).select("stream", "week", "column_name", "d.detector", "d.score")


def step_pair_scores(records: DataFrame, key: str, label: str) -> DataFrame:
    """Table KL and Hellinger of each step s >= 1 against step s-1, per key.

    `records` holds key, `_nf`, step, the features and the label.
    """
    pairs = records.withColumn(
        "_t", F.explode(F.array(
            F.struct(F.col("step").alias("_pair"), F.lit(CUR).alias("side")),
            F.struct((F.col("step") + 1).alias("_pair"), F.lit(REF).alias("side")),
        ))
    ).select(key, "_nf", F.col("_t._pair").alias("step"), "_t.side", *FEATURES, F.col(label).cast("string").alias("_label"))
    pairs = spread_groups(pairs.filter(F.col("step") >= 1), [key, "step"], 2 * records.count())
    cols = table_scores(pairs, [key, "_nf", "step"], "_label", bounded=True)
    return (
        cols.groupBy(key, "step")
        .agg(F.avg("kl").alias("kl"), F.avg("hellinger").alias("hellinger"), F.max("has_cur").alias("_cur"))
        .filter(F.col("_cur"))
        .drop("_cur")
    )


def fuse(scores: DataFrame, key: str) -> DataFrame:
    """Normalise each score by its last 100 earlier values and fuse 0.6 / 0.4.

    Steps 1..L of a key are dense, so the series position is step - 1.
    """
    series = scores.withColumn("pos", F.col("step") - 1)
    normed = with_trailing(
        series, [key], "pos", NORMALISE_HISTORY,
        lambda last, earlier: {
            "kl_norm": minmax_normalised("kl", earlier, NORMALISE_HISTORY),
            "hellinger_norm": minmax_normalised("hellinger", earlier, NORMALISE_HISTORY),
        },
    )
    return normed.select(
        key, "step", "kl", "hellinger", "kl_norm", "hellinger_norm",
        (F.lit(KL_WEIGHT) * F.col("kl_norm") + F.lit(HELLINGER_WEIGHT) * F.col("hellinger_norm")).alias("hybrid"),
    )


def flag(fused: DataFrame, key: str) -> DataFrame:
    """Clamped adaptive threshold, drift and warning flags per step."""
    series = fused.select(key, "step", "hybrid", (F.col("step") - 1).alias("pos"))
    with_thr = with_trailing(
        series, [key], "pos", 19, lambda last, earlier: {"threshold": clamped_threshold("hybrid", "pos", last)}
    )
    drift = F.col("hybrid") > F.col("threshold")
    return materialize(with_thr.select(
        key, "step", "hybrid", "threshold", drift.alias("drift"),
        ((F.col("hybrid") > F.lit(WARNING_LEVEL)) & ~drift).alias("warning"),
    ))


def archive_step_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    archive = with_feature_count(archive_table(spark, tables_dir), read_table(spark, tables_dir, "stream_catalog"))
    return archive.withColumn("step", F.floor(F.col("seq") / STEP_ROWS).cast("long"))


@shared_per_session
def hybrid_step_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived stream step s >= 1: table scores against step s-1, normalised and fused."""
    return fuse(step_pair_scores(archive_step_records(spark, tables_dir), "stream", "cl"), "stream")


@shared_per_session
def hybrid_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift and warning flags on each archived stream's fused step scores."""
    return flag(hybrid_step_scores(spark, tables_dir), "stream")


# ---------------------------------------------------------------------------
# Trend of the fused score
# ---------------------------------------------------------------------------

def trend_labels(flags: DataFrame, key: str) -> DataFrame:
    series = flags.select(key, "step", "hybrid", (F.col("step") - 1).alias("pos"))

    def cols(last, earlier):
        w = last(TREND_WINDOW)
        return {
            "_n": F.count("hybrid").over(w),
            "slope": F.regr_slope("hybrid", F.col("pos").cast("double")).over(w),
            "sd": F.stddev_pop("hybrid").over(w),
            "mean_last3": F.avg("hybrid").over(last(3)),
        }

    t = with_trailing(series, [key], "pos", TREND_WINDOW - 1, cols)
    ready = F.col("_n") >= 5
    kind = (
        F.when((F.col("hybrid") > 0.3) & (F.col("slope") > 0.1), F.lit("sudden"))
        .when((F.col("mean_last3") > 0.2) & (F.col("mean_last3") <= 0.3) & (F.col("slope") > 0.05), F.lit("gradual"))
        .when((F.col("mean_last3") <= 0.15) & (F.abs("slope") < 0.01) & (F.col("sd") < 0.05), F.lit("incremental"))
        .otherwise(F.lit("unknown"))
    )
    return t.select(
        key, "step",
        F.when(ready, kind).alias("drift_type"),
        F.when(ready, F.col("slope")).alias("slope"),
        F.when(ready, F.col("sd")).alias("sd"),
        F.when(ready, F.col("mean_last3")).alias("mean_last3"),
    )


def drift_type_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sudden / gradual / incremental / unknown per archived stream step, from the score trend."""
    return trend_labels(hybrid_flags(spark, tables_dir), "stream")


def trend_characteristics(flags: DataFrame, key: str) -> DataFrame:
    series = flags.select(key, "step", "hybrid", (F.col("step") - 1).alias("pos"))

    def cols(last, earlier):
        w = last(TREND_WINDOW)
        x = F.col("pos").cast("double")
        return {
            "_n": F.count("hybrid").over(w),
            "_mean": F.avg("hybrid").over(w),
            "_max": F.max("hybrid").over(w),
            "_min": F.min("hybrid").over(w),
            "_slope": F.regr_slope("hybrid", x).over(w),
            "_cov": F.covar_pop("hybrid", x).over(w),
            "_sdx": F.stddev_pop(x).over(w),
            "_sd": F.stddev_pop("hybrid").over(w),
            "_first": F.first("hybrid").over(w),
        }

    t = with_trailing(series, [key], "pos", TREND_WINDOW - 1, cols)
    ok = F.col("_n") >= 2
    abs_r = F.when(F.col("_sd") == 0, F.lit(0.0)).otherwise(F.abs(F.col("_cov") / (F.col("_sdx") * F.col("_sd"))))
    return t.select(
        key, "step",
        F.col("_n").cast("int").alias("n"),
        F.when(ok, F.col("hybrid")).alias("current_score"),
        F.when(ok, F.col("_mean")).alias("mean_score"),
        F.when(ok, F.col("_max")).alias("max_score"),
        F.when(ok, F.col("_min")).alias("min_score"),
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, abs_r).alias("abs_r"),
        F.when(ok, F.col("_sd")).alias("sd"),
        F.when(ok, (F.col("hybrid") - F.col("_first")) / (F.col("_n") - 1)).alias("mean_diff"),
    )


def drift_characteristics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level, spread, slope, correlation and mean change of the last ten fused scores."""
    return trend_characteristics(hybrid_flags(spark, tables_dir), "stream")


# ---------------------------------------------------------------------------
# Window-size replays
# ---------------------------------------------------------------------------

def _resize(sizes: np.ndarray, drift: bool) -> np.ndarray:
    x = sizes.astype(np.float64)
    if drift:
        return np.maximum(MIN_SIZE, np.trunc(SHRINK * x)).astype(np.int64)
    return np.minimum(MAX_SIZE, np.trunc(GROW * x)).astype(np.int64)


def _multiplicative(states: np.ndarray, row: dict) -> np.ndarray:
    return _resize(states, bool(row["drift"]))


def _emit_size(before: int, after: int, row: dict) -> dict:
    return {"window_size": after}


def replay_multiplicative(flags: DataFrame, key: str) -> DataFrame:
    series = flags.select(key, "step", "drift", (F.col("step") - 1).alias("pos"))
    out = finite_state_scan(
        series, [key], "pos", ["drift", "step"], _multiplicative, MAX_SIZE + 1, INITIAL_SIZE, _emit_size,
        T.StructType([T.StructField("window_size", T.IntegerType())]),
    )
    return out.select(key, (F.col("pos") + 1).alias("step"), "window_size")


def resize_multiplicative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window size after each archived stream step: x0.8 (min 200) on drift, else x1.1 (max 2000)."""
    return replay_multiplicative(hybrid_flags(spark, tables_dir), "stream")


def _latch(states: np.ndarray, row: dict, release: float) -> np.ndarray:
    size, latched = states // 2, states % 2
    if row["drift"]:
        return _resize(size, True) * 2
    if row["warning"]:
        grown = _resize(size, False) * 2 + np.where(row["hybrid"] < release, 0, latched)
        return np.where(latched == 1, grown, size * 2 + 1)
    return _resize(size, False) * 2 + np.where(row["hybrid"] < release, 0, latched)


def _emit_latch(before: int, after: int, row: dict) -> dict:
    if row["drift"]:
        action = "adapt"
    elif row["warning"] and before % 2 == 0:
        action = "train_standby"
    else:
        action = "grow"
    return {"action": action, "latched": bool(after % 2), "window_size": after // 2}


def replay_latch(flags: DataFrame, key: str) -> DataFrame:
    series = flags.select(key, "step", "drift", "warning", "hybrid", (F.col("step") - 1).alias("pos"))
    out = finite_state_scan(
        series, [key], "pos", ["drift", "warning", "hybrid"],
        partial(_latch, release=LATCH_RELEASE * WARNING_LEVEL), 2 * (MAX_SIZE + 1), 2 * INITIAL_SIZE,
        _emit_latch,
        T.StructType([
            T.StructField("action", T.StringType()),
            T.StructField("latched", T.BooleanType()),
            T.StructField("window_size", T.IntegerType()),
        ]),
    )
    return out.select(key, (F.col("pos") + 1).alias("step"), "action", "latched", "window_size")


def warning_latch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action per archived stream step: adapt on drift, train a standby on a new warning, else grow."""
    return replay_latch(hybrid_flags(spark, tables_dir), "stream")


# ---------------------------------------------------------------------------
# DuckDB statements of the same jobs, over the raw tables, used as checks.
# ---------------------------------------------------------------------------

def _own_range_scores_sql(tagged: str, pair: str) -> str:
    """CTEs scoring `tagged` (stream, nf, <pair>, side, at1..at6, lbl) column by column."""
    unpivot = "\n        UNION ALL ".join(
        f"SELECT stream, nf, {pair}, side, '{f}' AS col, {i} AS idx, {f} AS x FROM {tagged}"
        for i, f in enumerate(FEATURES, start=1)
    )
    return f"""
sides AS (SELECT stream, {pair}, side, count(*) AS n_rows FROM {tagged} GROUP BY ALL),
long_values AS (SELECT * FROM ({unpivot}) WHERE idx <= nf),
ranges AS (SELECT stream, {pair}, side, col, min(x) AS lo, max(x) AS hi FROM long_values GROUP BY ALL),
binned AS (
    SELECT l.stream, l.{pair}, l.side, l.col,
           CASE WHEN l.x IS NULL THEN NULL WHEN r.hi = r.lo THEN '0'
                ELSE trunc((l.x - r.lo) / ((r.hi - r.lo) / 10.0::DOUBLE))::BIGINT::VARCHAR END AS bin
    FROM long_values l JOIN ranges r USING (stream, {pair}, side, col)
    UNION ALL SELECT stream, {pair}, side, 'cl' AS col, lbl AS bin FROM {tagged}
),
shares AS (
    SELECT b.stream, b.{pair}, b.side, b.col, b.bin, count(*) / any_value(s.n_rows) AS p
    FROM binned b JOIN sides s USING (stream, {pair}, side) GROUP BY b.stream, b.{pair}, b.side, b.col, b.bin
),
paired AS (
    SELECT stream, {pair}, col, bin,
           max(p) FILTER (WHERE side = 'ref') AS p, max(p) FILTER (WHERE side = 'cur') AS q
    FROM shares GROUP BY stream, {pair}, col, bin
),
column_scores AS (
    SELECT stream, {pair}, col,
           CASE WHEN count(p) > 0 AND count(q) > 0 THEN
               sum(coalesce(p, 1e-10) * ln(coalesce(p, 1e-10) / coalesce(q, 1e-10))) ELSE 0.0 END AS kl,
           CASE WHEN count(p) > 0 AND count(q) > 0 THEN
               sqrt(sum(pow(sqrt(coalesce(p, 1e-10)) - sqrt(coalesce(q, 1e-10)), 2))) / sqrt(2.0::DOUBLE)
               ELSE 0.0 END AS hellinger,
           count(q) > 0 AS has_cur
    FROM paired GROUP BY stream, {pair}, col
)"""


def _archive_cte() -> str:
    from driftwatch.sources.archive import CLEAN_ARCHIVE_CTE

    return CLEAN_ARCHIVE_CTE


WEEKLY_COLUMN_SCORES_CTE = f"""{_archive_cte()},
weekly AS (
    SELECT a.stream, c.feature_count AS nf,
           floor(floor((epoch_us(a.event_time) - epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00')) / 86400000000) / 7)::INT AS w,
           a.at1, a.at2, a.at3, a.at4, a.at5, a.at6, a.cl AS lbl
    FROM clean_archive a JOIN stream_catalog c USING (stream)
),
tagged AS (
    SELECT stream, nf, w AS week, 'cur' AS side, at1, at2, at3, at4, at5, at6, lbl FROM weekly
    UNION ALL SELECT stream, nf, w + 1 AS week, 'ref' AS side, at1, at2, at3, at4, at5, at6, lbl FROM weekly
),
tagged_weeks AS (SELECT * FROM tagged WHERE week BETWEEN 1 AND 3),
{_own_range_scores_sql("tagged_weeks", "week")}"""

WEEKLY_TABLE_DRIFT_SQL = f"""WITH {WEEKLY_COLUMN_SCORES_CTE}
SELECT stream, week, avg(kl) AS kl, avg(hellinger) AS hellinger FROM column_scores GROUP BY stream, week"""

FEATURE_DRIFT_REPORT_SQL = f"""WITH {WEEKLY_COLUMN_SCORES_CTE}
SELECT stream, week, col AS column_name, 'kl' AS detector, kl AS score FROM column_scores
UNION ALL SELECT stream, week, col, 'hellinger', hellinger FROM column_scores"""

HYBRID_STEP_SCORES_CTE = f"""{_archive_cte()},
stepped AS (
    SELECT a.stream, c.feature_count AS nf, a.seq // 100 AS step,
           a.at1, a.at2, a.at3, a.at4, a.at5, a.at6, a.cl AS lbl
    FROM clean_archive a JOIN stream_catalog c USING (stream)
),
tagged AS (
    SELECT stream, nf, step AS pair, 'cur' AS side, at1, at2, at3, at4, at5, at6, lbl FROM stepped WHERE step >= 1
    UNION ALL SELECT stream, nf, step + 1 AS pair, 'ref' AS side, at1, at2, at3, at4, at5, at6, lbl FROM stepped
),
{_own_range_scores_sql("tagged", "pair")},
step_scores AS (
    SELECT stream, pair AS step, avg(kl) AS kl, avg(hellinger) AS hellinger
    FROM column_scores GROUP BY stream, pair HAVING bool_or(has_cur)
),
normed AS (
    SELECT stream, step, kl, hellinger,
           count(kl) OVER e AS n_e,
           least(min(kl) OVER e, kl) AS kl_lo, greatest(max(kl) OVER e, kl) AS kl_hi,
           least(min(hellinger) OVER e, hellinger) AS h_lo, greatest(max(hellinger) OVER e, hellinger) AS h_hi
    FROM step_scores
    WINDOW e AS (PARTITION BY stream ORDER BY step ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING)
),
hybrid_scores AS (
    SELECT stream, step, kl, hellinger,
           CASE WHEN n_e < 2 THEN kl WHEN kl_hi = kl_lo THEN 0.5 ELSE (kl - kl_lo) / (kl_hi - kl_lo) END AS kl_norm,
           CASE WHEN n_e < 2 THEN hellinger WHEN h_hi = h_lo THEN 0.5
                ELSE (hellinger - h_lo) / (h_hi - h_lo) END AS hellinger_norm
    FROM normed
),
fused AS (SELECT *, 0.6 * kl_norm + 0.4 * hellinger_norm AS hybrid FROM hybrid_scores),
thresholds AS (
    SELECT stream, step, hybrid,
           CASE WHEN row_number() OVER (PARTITION BY stream ORDER BY step) < 5 THEN 0.1
                ELSE least(greatest(avg(hybrid) OVER t + 1.5 * stddev_pop(hybrid) OVER t, 0.05), 0.5) END AS threshold
    FROM fused
    WINDOW t AS (PARTITION BY stream ORDER BY step ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
flags AS (
    SELECT stream, step, hybrid, threshold, hybrid > threshold AS drift,
           hybrid > 0.05 AND NOT (hybrid > threshold) AS warning
    FROM thresholds
)"""

HYBRID_STEP_SCORES_SQL = f"""WITH {HYBRID_STEP_SCORES_CTE}
SELECT stream, step, kl, hellinger, kl_norm, hellinger_norm, hybrid FROM fused"""

HYBRID_FLAGS_SQL = f"""WITH {HYBRID_STEP_SCORES_CTE}
SELECT * FROM flags"""

DRIFT_TYPE_LABELS_SQL = f"""WITH {HYBRID_STEP_SCORES_CTE},
stats AS (
    SELECT stream, step, hybrid, count(hybrid) OVER w AS n,
           regr_slope(hybrid, step::DOUBLE) OVER w AS slope, stddev_pop(hybrid) OVER w AS sd,
           avg(hybrid) OVER (PARTITION BY stream ORDER BY step ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS mean_last3
    FROM flags
    WINDOW w AS (PARTITION BY stream ORDER BY step ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT stream, step,
       CASE WHEN n < 5 THEN NULL
            WHEN hybrid > 0.3 AND slope > 0.1 THEN 'sudden'
            WHEN mean_last3 > 0.2 AND mean_last3 <= 0.3 AND slope > 0.05 THEN 'gradual'
            WHEN mean_last3 <= 0.15 AND abs(slope) < 0.01 AND sd < 0.05 THEN 'incremental'
            ELSE 'unknown' END AS drift_type,
       CASE WHEN n >= 5 THEN slope END AS slope, CASE WHEN n >= 5 THEN sd END AS sd,
       CASE WHEN n >= 5 THEN mean_last3 END AS mean_last3
FROM stats"""

DRIFT_CHARACTERISTICS_SQL = f"""WITH {HYBRID_STEP_SCORES_CTE},
stats AS (
    SELECT stream, step, hybrid, count(hybrid) OVER w AS n, avg(hybrid) OVER w AS mean_score,
           max(hybrid) OVER w AS max_score, min(hybrid) OVER w AS min_score,
           regr_slope(hybrid, step::DOUBLE) OVER w AS slope,
           covar_pop(hybrid, step::DOUBLE) OVER w AS cov, stddev_pop(step::DOUBLE) OVER w AS sdx,
           stddev_pop(hybrid) OVER w AS sd, first_value(hybrid) OVER w AS first_score
    FROM flags
    WINDOW w AS (PARTITION BY stream ORDER BY step ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
)
SELECT stream, step, n::INT AS n,
       CASE WHEN n >= 2 THEN hybrid END AS current_score,
       CASE WHEN n >= 2 THEN mean_score END AS mean_score,
       CASE WHEN n >= 2 THEN max_score END AS max_score,
       CASE WHEN n >= 2 THEN min_score END AS min_score,
       CASE WHEN n >= 2 THEN slope END AS slope,
       CASE WHEN n >= 2 THEN CASE WHEN sd = 0 THEN 0.0 ELSE abs(cov / (sdx * sd)) END END AS abs_r,
       CASE WHEN n >= 2 THEN sd END AS sd,
       CASE WHEN n >= 2 THEN (hybrid - first_score) / (n - 1) END AS mean_diff
FROM stats"""

RESIZE_MULTIPLICATIVE_SQL = f"""WITH RECURSIVE {HYBRID_STEP_SCORES_CTE},
sizes(stream, step, window_size) AS (
    SELECT stream, step, CASE WHEN drift THEN greatest(200, trunc(0.8::DOUBLE * 500)::INT)
                              ELSE least(2000, trunc(1.1::DOUBLE * 500)::INT) END
    FROM flags WHERE step = 1
    UNION ALL
    SELECT f.stream, f.step, CASE WHEN f.drift THEN greatest(200, trunc(0.8::DOUBLE * s.window_size)::INT)
                                  ELSE least(2000, trunc(1.1::DOUBLE * s.window_size)::INT) END
    FROM sizes s JOIN flags f ON f.stream = s.stream AND f.step = s.step + 1
)
SELECT stream, step, window_size::INT AS window_size FROM sizes"""

WARNING_LATCH_SQL = f"""WITH RECURSIVE {HYBRID_STEP_SCORES_CTE},
latch(stream, step, action, latched, window_size) AS (
    SELECT stream, 0::BIGINT, NULL::VARCHAR, false, 500 FROM (SELECT DISTINCT stream FROM flags)
    UNION ALL
    SELECT f.stream, f.step,
           CASE WHEN f.drift THEN 'adapt' WHEN f.warning AND NOT l.latched THEN 'train_standby' ELSE 'grow' END,
           CASE WHEN f.drift THEN false WHEN f.warning AND NOT l.latched THEN true
                WHEN f.hybrid < 0.8 * 0.05 THEN false ELSE l.latched END,
           CASE WHEN f.drift THEN greatest(200, trunc(0.8::DOUBLE * l.window_size)::INT)
                WHEN f.warning AND NOT l.latched THEN l.window_size
                ELSE least(2000, trunc(1.1::DOUBLE * l.window_size)::INT) END
    FROM latch l JOIN flags f ON f.stream = l.stream AND f.step = l.step + 1
)
SELECT stream, step, action, latched, window_size::INT AS window_size FROM latch WHERE step >= 1"""
