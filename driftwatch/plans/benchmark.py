"""Benchmarking the dual detectors on real history with planted drift.

`inject_drift` shifts every stream's archived features from its midpoint in
four shapes (sudden, gradual, incremental, none), scaled by each feature's own
standard deviation, so the change point is known. `backtest_detector` replays
each injected stream in 100-record slices hopping by 10 and scores both
smoothed detectors at every position, each against its own threshold history;
`detection_delay` and `detector_comparison` measure how soon each detector
fires after the planted change and how often it fires before it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators.joins import small_side
from driftwatch.operators.monitors import hopping_divergences
from driftwatch.operators.ordering import with_halo
from driftwatch.plans.stepwise import detector_series
from driftwatch.session import materialize, output_dir, ship_package
from driftwatch.sources.archive import FEATURES, archive_table

SCENARIOS = ["sudden", "gradual", "incremental", "none"]
SUDDEN_SHIFT = 2.0
GRADUAL_SHIFT = 2.0
INCREMENT = 0.5
INCREMENT_EVERY = 100
BLOCK_ROWS = 20_000  # records of a stream that one task scores at a time
SLICE, HOP, LAG = 100, 10, 10  # current = last SLICE rows; reference = SLICE rows ending LAG earlier


def inject(archive: DataFrame) -> DataFrame:
    """Every record once per scenario, with drift planted from the stream's midpoint."""
    stats = small_side(archive.groupBy("stream").agg(
        F.count(F.lit(1)).alias("_m"), *[F.stddev_pop(f).alias(f"_sd_{f}") for f in FEATURES]
    ))
    rows = archive.join(stats, "stream").withColumn("change_point", F.floor(F.col("_m") / 2).cast("long"))
    rows = rows.withColumn("scenario", F.explode(F.array(*[F.lit(s) for s in SCENARIOS])))
    i = F.col("seq") - F.col("change_point")
    shift = (
        F.when(F.col("scenario") == "sudden", F.lit(SUDDEN_SHIFT))
        .when(F.col("scenario") == "gradual", F.lit(GRADUAL_SHIFT) * i / (F.col("_m") - F.col("change_point")))
        .when(F.col("scenario") == "incremental", F.lit(INCREMENT) * F.floor(i / INCREMENT_EVERY))
        .otherwise(F.lit(0.0))
    )
    after = i >= 0
    return rows.select(
        "scenario", "stream", "record_id", "seq", "change_point",
        *[F.when(after, F.col(f) + F.col(f"_sd_{f}") * shift).otherwise(F.col(f)).alias(f) for f in FEATURES],
        "cl",
    )


def inject_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with drift planted from each stream's midpoint, in four shapes.

    The planted changes themselves, one row per stream and scenario, are written beside
    it: to the folder `injected_truth` of the session's output folder.
    """
    injected = inject(archive_table(spark, tables_dir))
    injected_truth(injected).write.parquet(output_dir(spark, "injected_truth"))
    return injected


def injected_truth(injected: DataFrame) -> DataFrame:
    """One truth row per stream and scenario: the change point and the shape."""
    return injected.groupBy("stream", "scenario").agg(
        F.first("change_point").alias("change_point"), F.count(F.lit(1)).alias("records")
    ).withColumn("drift_type", F.col("scenario"))


def hopping_scores(records: DataFrame, keys: list[str], block: int = BLOCK_ROWS) -> DataFrame:
    """Mean smoothed KL and Hellinger at every position i (multiple of 10, 110 <= i < m) with a scored feature.

    At position i the reference is seq in [i-110, i-10) and the current slice seq in
    [i-100, i). A stream is cut into blocks that also get the 110 records before them, so
    only those are copied; each block's windows are put together from its 10-record panes.
    """
    ship_package(records.sparkSession)
    blocked = with_halo(records.select(*keys, "seq", *FEATURES), "seq", SLICE + LAG, block)
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in records.select(*keys).schema)

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("seq")
        seq = rows["seq"].to_numpy()
        at = np.flatnonzero(rows["_own"].to_numpy() & (seq % HOP == 0) & (seq >= SLICE + LAG))
        kl, hellinger = hopping_divergences(rows[FEATURES].to_numpy(np.float64), at, SLICE + LAG, SLICE)
        found = pd.DataFrame({**{k: rows[k].iloc[0] for k in keys}, "pos": seq[at], "kl": kl, "hellinger": hellinger})
        return found[~np.isnan(kl)]

    return blocked.groupBy(*keys, "_blk").applyInPandas(score, f"{kinds}, pos long, kl double, hellinger double")


def backtest(injected: DataFrame) -> DataFrame:
    keys = ["scenario", "stream"]
    scores = materialize(hopping_scores(injected, keys))
    out = []
    for detector in ("kl", "hellinger"):
        series = detector_series(scores, keys, detector, order="pos")
        out.append(series.select(
            *keys, F.lit(detector).alias("detector"), "pos", F.col(detector).alias("score"), "threshold",
            F.col("drift").alias("fired"),
        ))
    return out[0].unionByName(out[1])


def backtest_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both smoothed detectors at every hopping position of every injected stream."""
    return backtest(inject(archive_table(spark, tables_dir)))


def delays(backtests: DataFrame, truth: DataFrame) -> DataFrame:
    """Per (scenario, stream, detector): first-detection delay, false positives, first delay after."""
    t = truth.select("scenario", "stream", "change_point", "records")
    rows = backtests.join(t, ["scenario", "stream"])
    p, m = F.col("change_point"), F.col("records")
    fired = F.col("fired")
    agg = rows.groupBy("scenario", "stream", "detector", "change_point", "records").agg(
        F.min(F.when(fired, F.col("pos"))).alias("_first"),
        F.min(F.when(fired & (F.col("pos") >= p), F.col("pos"))).alias("_after"),
        F.count(F.when(fired & (F.col("pos") < p), 1)).alias("false_positives"),
    )
    return agg.select(
        "scenario", "stream", "detector",
        F.coalesce(F.col("_first") - p, m - p).cast("long").alias("delay"),
        F.col("false_positives").cast("long").alias("false_positives"),
        F.coalesce(F.col("_after") - p, m - p).cast("long").alias("delay_after"),
    )


def detection_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection delay and false positives per injected scenario, stream and detector."""
    injected = inject_drift(spark, tables_dir)
    return delays(backtest(injected), injected_truth(injected))


def comparison(delay_rows: DataFrame) -> DataFrame:
    wide = delay_rows.groupBy("stream", "scenario").pivot("detector", ["kl", "hellinger"]).agg(
        F.first("delay").alias("delay"),
        F.first("false_positives").alias("false_positives"),
        F.first("delay_after").alias("delay_after"),
    )
    return wide.select(
        "stream", "scenario",
        *[F.col(f"{d}_{c}").cast("long").alias(f"{d}_{c}")
          for d in ("kl", "hellinger") for c in ("delay", "false_positives", "delay_after")],
    )


def detector_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both detectors side by side per stream and scenario, written as a table per run."""
    path = output_dir(spark, "detector_comparison")
    comparison(detection_delay(spark, tables_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# DuckDB statements of the same jobs, used as checks.
# ---------------------------------------------------------------------------

def _archive_cte() -> str:
    from driftwatch.sources.archive import CLEAN_ARCHIVE_CTE

    return CLEAN_ARCHIVE_CTE


_SHIFTED = ", ".join(
    f"CASE WHEN a.seq >= s.p THEN a.{f} + s.sd_{f} * "
    "(CASE sc.scenario WHEN 'sudden' THEN 2.0 WHEN 'gradual' THEN 2.0 * (a.seq - s.p) / (s.m - s.p) "
    "WHEN 'incremental' THEN 0.5 * floor((a.seq - s.p) / 100) ELSE 0.0 END) "
    f"ELSE a.{f} END AS {f}"
    for f in FEATURES
)

INJECTED_CTE = f"""{_archive_cte()},
stream_stats AS (
    SELECT stream, count(*) AS m, count(*) // 2 AS p, {", ".join(f"stddev_pop({f}) AS sd_{f}" for f in FEATURES)}
    FROM clean_archive GROUP BY stream
),
injected AS (
    SELECT sc.scenario, a.stream, a.record_id, a.seq, s.p::BIGINT AS change_point, {_SHIFTED}, a.cl
    FROM clean_archive a JOIN stream_stats s USING (stream)
    CROSS JOIN (VALUES ('sudden'), ('gradual'), ('incremental'), ('none')) sc(scenario)
)"""

INJECT_DRIFT_SQL = f"WITH {INJECTED_CTE}\nSELECT * FROM injected"

_UNPIVOT = " UNION ALL ".join(
    f"SELECT scenario, stream, pos, side, '{f}' AS feature, {f} AS x FROM halves" for f in FEATURES
)
_EDGES = " + ".join(
    f"(CASE WHEN l.x >= r.lo + {i}.0::DOUBLE * ((r.hi - r.lo) / 10.0::DOUBLE) THEN 1 ELSE 0 END)" for i in range(1, 10)
)

BACKTEST_FROM_INJECTED_CTE = f"""
sizes AS (SELECT scenario, stream, count(*) AS m FROM injected GROUP BY ALL),
injected_sizes AS (
    SELECT scenario, stream, count(*) AS m, any_value(change_point) AS p FROM injected GROUP BY scenario, stream
),
positions AS (
    SELECT s.scenario, s.stream, g.range AS pos FROM sizes s, range(110, s.m, 10) g
),
halves AS (
    SELECT p.scenario, p.stream, p.pos, 'ref' AS side, i.at1, i.at2, i.at3, i.at4, i.at5, i.at6
    FROM positions p JOIN injected i ON i.scenario = p.scenario AND i.stream = p.stream
     AND i.seq >= p.pos - 110 AND i.seq < p.pos - 10
    UNION ALL
    SELECT p.scenario, p.stream, p.pos, 'cur', i.at1, i.at2, i.at3, i.at4, i.at5, i.at6
    FROM positions p JOIN injected i ON i.scenario = p.scenario AND i.stream = p.stream
     AND i.seq >= p.pos - 100 AND i.seq < p.pos
),
long_values AS (SELECT * FROM ({_UNPIVOT}) WHERE x IS NOT NULL),
ranges AS (
    SELECT scenario, stream, pos, feature, min(x) AS lo, max(x) AS hi,
           count(*) FILTER (WHERE side = 'ref') AS nr, count(*) FILTER (WHERE side = 'cur') AS nc
    FROM long_values GROUP BY ALL
    HAVING count(*) FILTER (WHERE side = 'ref') > 0 AND count(*) FILTER (WHERE side = 'cur') > 0
),
binned AS (
    SELECT l.scenario, l.stream, l.pos, l.feature, l.side, {_EDGES} AS bin
    FROM long_values l JOIN ranges r USING (scenario, stream, pos, feature)
),
grid AS (SELECT r.*, b.range AS bin FROM ranges r CROSS JOIN range(10) b),
hist AS (
    SELECT g.scenario, g.stream, g.pos, g.feature, g.bin,
           (count(b.side) FILTER (WHERE b.side = 'ref') + 1e-10::DOUBLE) / (any_value(g.nr) + 1e-9::DOUBLE) AS p,
           (count(b.side) FILTER (WHERE b.side = 'cur') + 1e-10::DOUBLE) / (any_value(g.nc) + 1e-9::DOUBLE) AS q
    FROM grid g LEFT JOIN binned b ON b.scenario = g.scenario AND b.stream = g.stream AND b.pos = g.pos
     AND b.feature = g.feature AND b.bin = g.bin
    GROUP BY g.scenario, g.stream, g.pos, g.feature, g.bin
),
feature_scores AS (
    SELECT scenario, stream, pos, feature, sum(p * ln(p / q)) AS kl,
           sqrt(sum(pow(sqrt(p) - sqrt(q), 2))) / sqrt(2.0::DOUBLE) AS hellinger
    FROM hist GROUP BY ALL
),
pos_scores AS (
    SELECT scenario, stream, pos, avg(kl) AS kl, avg(hellinger) AS hellinger,
           row_number() OVER (PARTITION BY scenario, stream ORDER BY pos) AS c
    FROM feature_scores GROUP BY scenario, stream, pos
),
backtests AS (
    SELECT scenario, stream, 'kl' AS detector, pos, kl AS score,
           CASE WHEN c < 10 THEN 0.1 ELSE avg(kl) OVER w + stddev_pop(kl) OVER w END AS threshold
    FROM pos_scores WINDOW w AS (PARTITION BY scenario, stream ORDER BY pos ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
    UNION ALL
    SELECT scenario, stream, 'hellinger', pos, hellinger,
           CASE WHEN c < 10 THEN 0.1 ELSE avg(hellinger) OVER w + stddev_pop(hellinger) OVER w END
    FROM pos_scores WINDOW w AS (PARTITION BY scenario, stream ORDER BY pos ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
),
fired AS (SELECT *, score > threshold AS fired FROM backtests),
delay_rows AS (
    SELECT f.scenario, f.stream, f.detector,
           coalesce(min(f.pos) FILTER (WHERE f.fired) - any_value(s.p), any_value(s.m) - any_value(s.p))::BIGINT AS delay,
           count(*) FILTER (WHERE f.fired AND f.pos < s.p)::BIGINT AS false_positives,
           coalesce(min(f.pos) FILTER (WHERE f.fired AND f.pos >= s.p) - any_value(s.p),
                    any_value(s.m) - any_value(s.p))::BIGINT AS delay_after
    FROM fired f JOIN injected_sizes s USING (scenario, stream)
    GROUP BY f.scenario, f.stream, f.detector
)"""

BACKTEST_CTE = f"{INJECTED_CTE},{BACKTEST_FROM_INJECTED_CTE}"

BACKTEST_DETECTOR_SQL = f"WITH {BACKTEST_CTE}\nSELECT * FROM fired"

DETECTION_DELAY_SQL = f"WITH {BACKTEST_CTE}\nSELECT * FROM delay_rows"

COMPARISON_SELECT = """SELECT stream, scenario,
       any_value(delay) FILTER (WHERE detector = 'kl') AS kl_delay,
       any_value(false_positives) FILTER (WHERE detector = 'kl') AS kl_false_positives,
       any_value(delay_after) FILTER (WHERE detector = 'kl') AS kl_delay_after,
       any_value(delay) FILTER (WHERE detector = 'hellinger') AS hellinger_delay,
       any_value(false_positives) FILTER (WHERE detector = 'hellinger') AS hellinger_false_positives,
       any_value(delay_after) FILTER (WHERE detector = 'hellinger') AS hellinger_delay_after
FROM delay_rows GROUP BY stream, scenario"""

DETECTOR_COMPARISON_SQL = f"WITH {BACKTEST_CTE}\n{COMPARISON_SELECT}"
