"""The dual monitor's two detectors, run open loop over archived streams.

Each stream is cut into steps of 100 records. After step s the sliding window
holds the newest (up to) 200 records; once it holds 150 it is split into an
older reference half and a newer current half. Every feature is binned over the
two halves' shared range into ten smoothed bins and scored by KL divergence and
by Hellinger distance; a step's score is the mean over the features both halves
carry. Each detector fires when its score exceeds the mean plus one standard
deviation of its last 50 scores (0.1 during the first nine).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators.histograms import CUR, REF, shared_range_counts, shared_range_scores
from driftwatch.operators.joins import small_side
from driftwatch.operators.ordering import series_position, spread_groups
from driftwatch.operators.rolling import rolling_threshold, with_trailing
from driftwatch.session import materialize, shared_per_session
from driftwatch.sources.archive import FEATURES, archive_table

STEP_ROWS = 100
WINDOW_ROWS = 200
READY_ROWS = 150
HISTORY = 50
WARMUP = 10
SD_FACTOR = 1.0


def window_bounds(steps: DataFrame, key: str) -> DataFrame:
    """Sliding-window bounds per (key, step) given `m`, the key's record count."""
    e = F.least((F.col("step") + 1) * STEP_ROWS, F.col("m"))
    lo = F.greatest(F.lit(0), F.col("_e") - WINDOW_ROWS)
    n = F.col("_e") - F.col("_lo")
    ready = n >= READY_ROWS
    return (
        steps.withColumn("_e", e)
        .withColumn("_lo", lo)
        .select(
            key, "step",
            n.cast("long").alias("n"),
            ready.alias("ready"),
            F.when(ready, F.col("_lo")).cast("long").alias("ref_lo"),
            F.when(ready, F.col("_lo") + F.floor(n / 2)).cast("long").alias("cur_lo"),
            F.col("_e").cast("long").alias("cur_hi"),
        )
    )


def sliding_window_bounds_of(records: DataFrame, key: str) -> DataFrame:
    """One row per key and 100-row step holding records: window size, readiness, halves."""
    sizes = small_side(records.groupBy(key).agg(F.count(F.lit(1)).alias("m")))
    steps = (
        records.select(key, F.floor(F.col("seq") / STEP_ROWS).cast("long").alias("step"))
        .distinct()
        .join(sizes, key)
    )
    return window_bounds(steps, key)


def tag_window_halves(records: DataFrame, key: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """Tag each record with every ready window (step) holding it and its half there.

    A record of step t sits in the windows of steps t and t+1, and also in the
    last step's window when it is among the key's newest 200 records. `records` may
    lack a key's oldest rows; then the windows that reach into them are incomplete.
    """
    sizes = small_side(records.groupBy(key).agg((F.max("seq") + 1).alias("m")))
    rows = records.select(key, "seq", *features).join(sizes, key)
    t = F.floor(F.col("seq") / STEP_ROWS).cast("long")
    last = F.floor((F.col("m") - 1) / STEP_ROWS).cast("long")
    cand = rows.withColumn("step", F.explode(F.array_distinct(F.array(t, t + 1, last))))
    e = F.least((F.col("step") + 1) * STEP_ROWS, F.col("m"))
    lo = F.greatest(F.lit(0), e - WINDOW_ROWS)
    n = e - lo
    cur_lo = lo + F.floor(n / 2)
    return cand.filter(
        (F.col("step") <= last) & (F.col("seq") >= lo) & (F.col("seq") < e) & (n >= READY_ROWS)
    ).select(
        key, "step",
        F.when(F.col("seq") < cur_lo, F.lit(REF)).otherwise(F.lit(CUR)).alias("side"),
        *features,
    )


def smoothed_step_scores(records: DataFrame, key: str, features: Sequence[str] = FEATURES) -> DataFrame:
    """Mean smoothed KL and Hellinger over scored features, per (key, ready step)."""
    tagged = spread_groups(tag_window_halves(records, key, features), [key, "step"], 2 * records.count())
    counts = shared_range_counts(tagged, [key, "step"], features, bounded=True)
    per_feature = shared_range_scores(counts, [key, "step"])
    return per_feature.groupBy(key, "step").agg(
        F.avg("kl").alias("kl"), F.avg("hellinger").alias("hellinger")
    )


def detector_series(scores: DataFrame, key: str | list[str], score: str, order: str = "step") -> DataFrame:
    """Rolling threshold and flag for one detector's series of (keys, order, score)."""
    keys = [key] if isinstance(key, str) else list(key)
    flagged = detector_thresholds(scores, keys, [score], order)
    return flagged.select(
        *keys, order, score, F.col(f"{score}_threshold").alias("threshold"), F.col(f"{score}_drift").alias("drift")
    )


def detector_thresholds(scores: DataFrame, keys: list[str], score_cols: list[str], order: str = "step") -> DataFrame:
    """Rolling thresholds and flags for several detectors scored on the same steps, in one pass."""
    series = series_position(scores.select(*keys, order, *score_cols), keys, order, out="_pos")
    flagged = with_trailing(
        series, keys, "_pos", HISTORY - 1,
        lambda last, earlier: {
            f"{s}_threshold": rolling_threshold(s, "_pos", last, HISTORY, WARMUP, SD_FACTOR) for s in score_cols
        },
    )
    return materialize(flagged.select(
        *keys, order,
        *[c for s in score_cols for c in (F.col(s), F.col(f"{s}_threshold"), (F.col(s) > F.col(f"{s}_threshold")).alias(f"{s}_drift"))],
    ))


def vote(kl: DataFrame, hellinger: DataFrame, key: str) -> DataFrame:
    """Combine the two detectors per (key, step): any fires, first fired, most confident."""
    k = kl.select(key, "step", F.col("kl").alias("_ks"), F.col("threshold").alias("_kt"), F.col("drift").alias("_kd"))
    h = hellinger.select(
        key, "step", F.col("hellinger").alias("_hs"), F.col("threshold").alias("_ht"), F.col("drift").alias("_hd")
    )
    return _vote_columns(k.join(h, [key, "step"], "full"), key)


def vote_both(thresholds: DataFrame, key: str) -> DataFrame:
    """The vote over `detector_thresholds` output holding both detectors on the same steps."""
    both = thresholds.select(
        key, "step", F.col("kl").alias("_ks"), F.col("kl_threshold").alias("_kt"), F.col("kl_drift").alias("_kd"),
        F.col("hellinger").alias("_hs"), F.col("hellinger_threshold").alias("_ht"),
        F.col("hellinger_drift").alias("_hd"),
    )
    return _vote_columns(both, key)


def _vote_columns(both: DataFrame, key: str) -> DataFrame:
    kd = F.coalesce(F.col("_kd"), F.lit(False))
    hd = F.coalesce(F.col("_hd"), F.lit(False))
    kc = F.when(F.col("_kt") > 0, F.col("_ks") / F.col("_kt")).otherwise(F.lit(0.0))
    hc = F.when(F.col("_ht") > 0, F.col("_hs") / F.col("_ht")).otherwise(F.lit(0.0))
    first = F.when(kd, F.lit("kl")).when(hd, F.lit("hellinger"))
    primary = F.when(kd & hd, F.when(kc >= hc, F.lit("kl")).otherwise(F.lit("hellinger"))).otherwise(first)
    confidence = F.when(kd & hd, F.greatest(kc, hc)).when(kd, kc).when(hd, hc)
    return both.select(
        key, "step",
        (kd | hd).alias("drift"),
        first.alias("detector"),
        primary.alias("primary_detector"),
        confidence.cast("double").alias("confidence"),
        F.when(first == "kl", F.lit("sudden")).when(first == "hellinger", F.lit("gradual/incremental"))
        .alias("drift_type"),
    )


# ---------------------------------------------------------------------------
# Jobs over the archive
# ---------------------------------------------------------------------------

def sliding_window_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived stream and 100-row step: the sliding window and its halves as seq ranges."""
    return sliding_window_bounds_of(archive_table(spark, tables_dir), "stream")


@shared_per_session
def archive_step_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return smoothed_step_scores(archive_table(spark, tables_dir), "stream")


def stepwise_kl_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KL detector per archived stream step: (stream, step, kl, threshold, drift)."""
    return detector_series(archive_step_scores(spark, tables_dir), "stream", "kl")


def stepwise_hellinger_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Hellinger detector per archived stream step."""
    return detector_series(archive_step_scores(spark, tables_dir), "stream", "hellinger")


@shared_per_session
def detector_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both detectors combined per archived stream step."""
    scores = archive_step_scores(spark, tables_dir)
    return vote_both(detector_thresholds(scores, ["stream"], ["kl", "hellinger"]), "stream")


# ---------------------------------------------------------------------------
# DuckDB statements of the same jobs, over the raw tables, used as checks.
# ---------------------------------------------------------------------------

def _unpivot_sql(source: str, ids: str) -> str:
    return "\n        UNION ALL ".join(
        f"SELECT {ids}, '{f}' AS feature, {f} AS x FROM {source}" for f in FEATURES
    )


def _shared_bin_sql(x: str, lo: str, hi: str) -> str:
    return " + ".join(
        f"(CASE WHEN {x} >= {lo} + {i}.0::DOUBLE * (({hi} - {lo}) / 10.0::DOUBLE) THEN 1 ELSE 0 END)"
        for i in range(1, 10)
    )


def _from_archive_sql() -> str:
    from driftwatch.sources.archive import CLEAN_ARCHIVE_CTE

    return CLEAN_ARCHIVE_CTE


SMOOTHED_STEP_SCORES_CTE = f"""
sized AS (SELECT stream, count(*) AS m FROM clean_archive GROUP BY stream),
win AS (
    SELECT st.stream, st.step, least((st.step + 1) * 100, s.m) AS e,
           greatest(0, least((st.step + 1) * 100, s.m) - 200) AS lo
    FROM (SELECT DISTINCT stream, seq // 100 AS step FROM clean_archive) st JOIN sized s USING (stream)
),
halves AS (
    SELECT w.stream, w.step,
           CASE WHEN a.seq < w.lo + (w.e - w.lo) // 2 THEN 'ref' ELSE 'cur' END AS side,
           a.at1, a.at2, a.at3, a.at4, a.at5, a.at6
    FROM win w JOIN clean_archive a ON a.stream = w.stream AND a.seq >= w.lo AND a.seq < w.e
    WHERE w.e - w.lo >= 150
),
long_values AS (
    SELECT * FROM ({_unpivot_sql("halves", "stream, step, side")}) WHERE x IS NOT NULL
),
ranges AS (
    SELECT stream, step, feature, min(x) AS lo, max(x) AS hi,
           count(*) FILTER (WHERE side = 'ref') AS nr, count(*) FILTER (WHERE side = 'cur') AS nc
    FROM long_values GROUP BY stream, step, feature
    HAVING count(*) FILTER (WHERE side = 'ref') > 0 AND count(*) FILTER (WHERE side = 'cur') > 0
),
binned AS (
    SELECT l.stream, l.step, l.feature, l.side, {_shared_bin_sql("l.x", "r.lo", "r.hi")} AS bin
    FROM long_values l JOIN ranges r USING (stream, step, feature)
),
grid AS (SELECT r.*, b.range AS bin FROM ranges r CROSS JOIN range(10) b),
hist AS (
    SELECT g.stream, g.step, g.feature, g.bin, g.nr, g.nc,
           (count(b.side) FILTER (WHERE b.side = 'ref') + 1e-10::DOUBLE) / (g.nr + 1e-9::DOUBLE) AS p,
           (count(b.side) FILTER (WHERE b.side = 'cur') + 1e-10::DOUBLE) / (g.nc + 1e-9::DOUBLE) AS q
    FROM grid g LEFT JOIN binned b
      ON b.stream = g.stream AND b.step = g.step AND b.feature = g.feature AND b.bin = g.bin
    GROUP BY g.stream, g.step, g.feature, g.bin, g.nr, g.nc
),
feature_scores AS (
    SELECT stream, step, feature, sum(p * ln(p / q)) AS kl,
           sqrt(sum(pow(sqrt(p) - sqrt(q), 2))) / sqrt(2.0::DOUBLE) AS hellinger
    FROM hist GROUP BY stream, step, feature
),
step_scores AS (
    SELECT stream, step, avg(kl) AS kl, avg(hellinger) AS hellinger,
           row_number() OVER (PARTITION BY stream ORDER BY step) AS c
    FROM feature_scores GROUP BY stream, step
)"""


def _detector_sql(score: str) -> str:
    return f"""WITH {_from_archive_sql()},{SMOOTHED_STEP_SCORES_CTE}
SELECT stream, step, {score},
       CASE WHEN c < 10 THEN 0.1 ELSE
         avg({score}) OVER w + 1.0 * stddev_pop({score}) OVER w END AS threshold,
       {score} > CASE WHEN c < 10 THEN 0.1 ELSE avg({score}) OVER w + 1.0 * stddev_pop({score}) OVER w END AS drift
FROM step_scores
WINDOW w AS (PARTITION BY stream ORDER BY step ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)"""


STEPWISE_KL_DRIFT_SQL = _detector_sql("kl")
STEPWISE_HELLINGER_DRIFT_SQL = _detector_sql("hellinger")

SLIDING_WINDOW_BOUNDS_SQL = f"""WITH {_from_archive_sql()},
sized AS (SELECT stream, count(*) AS m FROM clean_archive GROUP BY stream),
win AS (
    SELECT st.stream, st.step, least((st.step + 1) * 100, s.m) AS e,
           greatest(0, least((st.step + 1) * 100, s.m) - 200) AS lo
    FROM (SELECT DISTINCT stream, seq // 100 AS step FROM clean_archive) st JOIN sized s USING (stream)
)
SELECT stream, step, (e - lo)::BIGINT AS n, e - lo >= 150 AS ready,
       CASE WHEN e - lo >= 150 THEN lo END::BIGINT AS ref_lo,
       CASE WHEN e - lo >= 150 THEN lo + (e - lo) // 2 END::BIGINT AS cur_lo,
       e::BIGINT AS cur_hi
FROM win"""

DETECTOR_VOTE_SQL = f"""WITH k AS ({STEPWISE_KL_DRIFT_SQL}), h AS ({STEPWISE_HELLINGER_DRIFT_SQL}),
j AS (
    SELECT coalesce(k.stream, h.stream) AS stream, coalesce(k.step, h.step) AS step,
           coalesce(k.drift, false) AS kd, coalesce(h.drift, false) AS hd,
           CASE WHEN k.threshold > 0 THEN k.kl / k.threshold ELSE 0.0 END AS kc,
           CASE WHEN h.threshold > 0 THEN h.hellinger / h.threshold ELSE 0.0 END AS hc
    FROM k FULL OUTER JOIN h ON k.stream = h.stream AND k.step = h.step
)
SELECT stream, step, kd OR hd AS drift,
       CASE WHEN kd THEN 'kl' WHEN hd THEN 'hellinger' END AS detector,
       CASE WHEN kd AND hd THEN CASE WHEN kc >= hc THEN 'kl' ELSE 'hellinger' END
            WHEN kd THEN 'kl' WHEN hd THEN 'hellinger' END AS primary_detector,
       CASE WHEN kd AND hd THEN greatest(kc, hc) WHEN kd THEN kc WHEN hd THEN hc END AS confidence,
       CASE WHEN kd THEN 'sudden' WHEN hd THEN 'gradual/incremental' END AS drift_type
FROM j"""
