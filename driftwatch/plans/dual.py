"""The dual monitor's decisions and outputs over archived streams, open loop.

Built on the detector vote of `stepwise`: drift events, the smoothed window
size, the majority-class model and its versions, and the run's summary files.
Archive steps here are fixed 100-record steps (seq div 100).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.operators.ordering import running_total, series_position
from driftwatch.operators.rolling import with_trailing
from driftwatch.operators.scan import finite_state_scan
from driftwatch.plans.stepwise import detector_vote
from driftwatch.session import materialize, output_dir, shared_per_session
from driftwatch.sources.archive import archive_table

STEP_ROWS = 100
INITIAL_WINDOW, MIN_WINDOW, MAX_WINDOW = 200, 150, 500
ADAPT_RATE = 0.1
# New size = int(KEEP * old + MOVE * target); both written out, since 1 - 0.7 != 0.3 in doubles.
KEEP, MOVE = 0.7, 0.3
CANDIDATE_CONFIDENCE = 0.8
UNTRAINED_PREDICTION = "0"
AUPC_HISTORY = 100
SIZE_DOMAIN = 1024  # window sizes the scan can represent; the rule keeps them within [149, 500]


def archive_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with fixed 100-record steps."""
    return archive_table(spark, tables_dir).withColumn("step", F.floor(F.col("seq") / STEP_ROWS).cast("long"))


def steps_holding_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_steps(spark, tables_dir).groupBy("stream", "step").agg(
        F.max("event_time").alias("last_event_time")
    )


# ---------------------------------------------------------------------------
# Smoothed window size
# ---------------------------------------------------------------------------

def _smoothed(states: np.ndarray, row: dict) -> np.ndarray:
    w = states.astype(np.float64)
    if row["drift"]:
        target = np.maximum(MIN_WINDOW, np.trunc(w * (1 - ADAPT_RATE)))
    else:
        c = row["confidence"]
        c = 0.0 if c is None or (isinstance(c, float) and np.isnan(c)) else float(c)
        target = np.minimum(MAX_WINDOW, np.trunc(w * (1 + ADAPT_RATE * (1 - c))))
    return np.trunc(KEEP * w + MOVE * target).astype(np.int64)


def _emit_window(before: int, after: int, row: dict) -> dict:
    return {"window_size": after}


def replay_smoothed(votes: DataFrame, key: str) -> DataFrame:
    """Window size after each vote row: shrink a tenth on drift, else grow by (1 - confidence) tenths."""
    series = series_position(votes.select(key, "step", "drift", "confidence"), [key], "step", out="pos")
    out = finite_state_scan(
        series, [key], "pos", ["drift", "confidence", "step"], _smoothed, SIZE_DOMAIN, INITIAL_WINDOW,
        _emit_window, T.StructType([T.StructField("window_size", T.IntegerType())]),
    )
    return out.join(series.select(key, "pos", "step"), [key, "pos"]).select(key, "step", "window_size")


def resize_smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dual monitor's smoothed window size after each archived stream step's vote."""
    return replay_smoothed(detector_vote(spark, tables_dir), "stream")


# ---------------------------------------------------------------------------
# Majority-class model
# ---------------------------------------------------------------------------

def versions(steps: DataFrame, votes: DataFrame, key: str) -> DataFrame:
    """Model version per step: the number of earlier steps whose vote was drift."""
    v = votes.select(key, "step", "drift", "confidence")
    joined = steps.select(key, "step").join(v, [key, "step"], "left").withColumn(
        "_d", F.coalesce(F.col("drift"), F.lit(False)).cast("long")
    )
    counted = running_total(joined, [key], "step", "_d", "model_version", how="sum", inclusive=False)
    return materialize(counted.select(
        key, "step", F.col("model_version").cast("long").alias("model_version"),
        F.coalesce(F.col("confidence") > CANDIDATE_CONFIDENCE, F.lit(False)).alias("candidate"),
        F.coalesce(F.col("drift"), F.lit(False)).alias("promoted"),
    ))


@shared_per_session
def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority-model version per archived stream step; a new version follows every voted drift."""
    return versions(steps_holding_records(spark, tables_dir), detector_vote(spark, tables_dir), "stream")


def online_majority(records: DataFrame, version_of_step: DataFrame, key: str) -> DataFrame:
    """Train-then-test accuracy of the majority-class model per step.

    Labels are counted per (step, label) first, so the running counts work on a
    grid of steps x labels seen within a version, never on rows.
    """
    per_label = records.filter(F.col("cl").isNotNull()).groupBy(key, "step", "cl").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")
    )
    with_version = per_label.join(version_of_step.select(key, "step", "model_version"), [key, "step"])
    labels = with_version.select(key, "model_version", "cl").distinct()
    grid = version_of_step.select(key, "step", "model_version").join(labels, [key, "model_version"])
    filled = grid.join(with_version.select(key, "step", "cl", "n", "first_seq"), [key, "step", "cl"], "left")
    filled = filled.withColumn("n", F.coalesce("n", F.lit(0)))
    filled = running_total(filled, [key, "model_version", "cl"], "step", "n", "_cum", how="sum")
    filled = running_total(filled, [key, "model_version", "cl"], "step", "first_seq", "_first", how="min")
    model = (
        filled.filter(F.col("_cum") > 0)
        .groupBy(key, "step")
        .agg(F.max_by("cl", F.struct(F.col("_cum"), -F.col("_first"))).alias("prediction"))
    )
    tested = per_label.groupBy(key, "step").agg(
        F.sum("n").alias("_total"), F.collect_list(F.struct("cl", "n")).alias("_labels")
    )
    out = version_of_step.select(key, "step").join(model, [key, "step"], "left").join(tested, [key, "step"], "left")
    prediction = F.coalesce(F.col("prediction"), F.lit(UNTRAINED_PREDICTION))
    hits = F.aggregate(
        F.coalesce(F.col("_labels"), F.array().cast("array<struct<cl:string,n:bigint>>")),
        F.lit(0).cast("long"),
        lambda acc, x: acc + F.when(x["cl"] == prediction, x["n"]).otherwise(F.lit(0)),
    )
    return materialize(out.select(
        key, "step", prediction.alias("prediction"),
        F.when(F.coalesce(F.col("_total"), F.lit(0)) == 0, F.lit(1.0)).otherwise(hits / F.col("_total")).alias("accuracy"),
    ))


@shared_per_session
def majority_online_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Majority-class prediction and accuracy per archived stream step, afresh per model version."""
    return online_majority(archive_steps(spark, tables_dir), model_versions(spark, tables_dir), "stream")


def trapezoid(accuracy: DataFrame, key: str) -> DataFrame:
    """Trapezoid area under the last 100 accuracies at unit spacing (0 for one value)."""
    series = series_position(accuracy.select(key, "step", "accuracy"), [key], "step", out="pos")
    out = with_trailing(
        series, [key], "pos", AUPC_HISTORY - 1,
        lambda last, earlier: {
            "aupc": F.sum("accuracy").over(last(AUPC_HISTORY))
            - (F.first("accuracy").over(last(AUPC_HISTORY)) + F.col("accuracy")) / 2
        },
    )
    return out.select(key, "step", "aupc")


def aupc_trapezoid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under each archived stream's recent majority-model accuracy curve."""
    return trapezoid(majority_online_accuracy(spark, tables_dir), "stream")


# ---------------------------------------------------------------------------
# Drift events and run outputs
# ---------------------------------------------------------------------------

def event_log(votes: DataFrame, steps: DataFrame, key: str) -> DataFrame:
    drifts = votes.filter(F.col("drift")).select(key, "step", "drift_type", "detector")
    numbered = series_position(drifts, [key], "step", out="_n")
    return numbered.join(steps.select(key, "step", "last_event_time"), [key, "step"], "left").select(
        key, (F.col("_n") + 1).alias("drift_id"), F.col("step").alias("batch_id"), "drift_type", "detector",
        F.col("last_event_time").alias("event_time"),
    )


def drift_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per voted drift of each archived stream: id, step, type, detector, event time."""
    return event_log(detector_vote(spark, tables_dir), steps_holding_records(spark, tables_dir), "stream")


EVENTS_CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
EVENTS_CSV_SCHEMA = T.StructType([
    T.StructField("drift_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("drift_type", T.StringType()),
    T.StructField("detector", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("stream", T.StringType()),
])


def write_drift_events_csv(events: DataFrame, path: str) -> None:
    """One CSV folder per stream with a header; streams without drifts get none."""
    (
        events.select("stream", "drift_id", "batch_id", "drift_type", "detector", F.col("event_time").alias("timestamp"))
        .repartitionByRange("stream", "drift_id")
        .write.mode("errorifexists")
        .partitionBy("stream")
        .option("header", True)
        .option("timestampFormat", EVENTS_CSV_TIMESTAMP)
        .csv(path)
    )


def read_drift_events_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(EVENTS_CSV_SCHEMA)
        .option("header", True)
        .option("timestampFormat", EVENTS_CSV_TIMESTAMP)
        .csv(path)
        .select("stream", "drift_id", "batch_id", "drift_type", "detector", "timestamp")
    )


def drift_events_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each archived stream's drift events as CSV and return the files read back."""
    path = output_dir(spark, "drift_events_csv")
    write_drift_events_csv(drift_event_log(spark, tables_dir), path)
    return read_drift_events_csv(spark, path)


RUN_SUMMARY_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("batches", T.LongType()),
    T.StructField("drifts", T.LongType()),
    T.StructField("drift_rate", T.DoubleType()),
    T.StructField("sudden", T.LongType()),
    T.StructField("gradual_incremental", T.LongType()),
])


def summarise_run(votes: DataFrame, key: str) -> DataFrame:
    return votes.groupBy(key).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(F.col("drift"), 1)).alias("drifts"),
        (F.count(F.when(F.col("drift"), 1)) / F.greatest(F.lit(1), F.count(F.lit(1)))).alias("drift_rate"),
        F.count(F.when(F.col("drift") & (F.col("drift_type") == "sudden"), 1)).alias("sudden"),
        F.count(F.when(F.col("drift") & (F.col("drift_type") == "gradual/incremental"), 1)).alias(
            "gradual_incremental"
        ),
    )


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived stream summary of the open-loop dual run, written as JSON and read back."""
    path = output_dir(spark, "run_summary")
    summarise_run(detector_vote(spark, tables_dir), "stream").write.mode("errorifexists").json(path)
    return spark.read.schema(RUN_SUMMARY_SCHEMA).json(path)


RUN_METRICS_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()),
    T.StructField("total_batches", T.LongType()),
    T.StructField("final_window_size", T.IntegerType()),
    T.StructField("model_version", T.LongType()),
    T.StructField("drift_steps", T.ArrayType(T.LongType())),
])


def run_metrics(votes: DataFrame, sizes: DataFrame, key: str) -> DataFrame:
    """Batches, final window size, final model version and drift steps per key."""
    final = sizes.groupBy(key).agg(F.max_by("window_size", "step").alias("final_window_size"))
    per_key = votes.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_batches"),
        F.count(F.when(F.col("drift"), 1)).alias("model_version"),
        F.sort_array(F.collect_list(F.when(F.col("drift"), F.col("step")))).alias("drift_steps"),
    )
    return per_key.join(final, key, "left").select(
        key, "total_batches", F.col("final_window_size").cast("int").alias("final_window_size"),
        F.col("model_version").cast("long").alias("model_version"), "drift_steps",
    )


def run_metrics_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archived stream run metrics of the open-loop dual run, written as JSON and read back."""
    votes = detector_vote(spark, tables_dir)
    path = output_dir(spark, "run_metrics")
    run_metrics(votes, replay_smoothed(votes, "stream"), "stream").write.mode("errorifexists").json(path)
    return spark.read.schema(RUN_METRICS_SCHEMA).json(path)


# ---------------------------------------------------------------------------
# DuckDB statements of the same jobs, used as checks.
# ---------------------------------------------------------------------------

def _vote_sql() -> str:
    from driftwatch.plans.stepwise import DETECTOR_VOTE_SQL, _from_archive_sql

    return f"""{_from_archive_sql()},
vote AS ({DETECTOR_VOTE_SQL}),
steps AS (SELECT stream, seq // 100 AS step, max(event_time) AS last_event_time FROM clean_archive GROUP BY ALL),
versions AS (
    SELECT s.stream, s.step,
           coalesce(sum(coalesce(v.drift, false)::INT) OVER (PARTITION BY s.stream ORDER BY s.step
                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS model_version,
           coalesce(v.confidence > 0.8, false) AS candidate, coalesce(v.drift, false) AS promoted
    FROM steps s LEFT JOIN vote v USING (stream, step)
),
per_label AS (
    SELECT stream, seq // 100 AS step, cl, count(*) AS n, min(seq) AS first_seq
    FROM clean_archive WHERE cl IS NOT NULL GROUP BY ALL
),
counted AS (
    SELECT v.stream, v.step, p.cl, sum(p.n) AS cum, min(p.first_seq) AS first_seq
    FROM versions v JOIN versions pv ON pv.stream = v.stream AND pv.model_version = v.model_version AND pv.step <= v.step
    JOIN per_label p ON p.stream = pv.stream AND p.step = pv.step
    GROUP BY v.stream, v.step, p.cl
),
model AS (SELECT stream, step, arg_max(cl, (cum, -first_seq)) AS prediction FROM counted GROUP BY ALL),
majority AS (
    SELECT v.stream, v.step, coalesce(m.prediction, '0') AS prediction,
           CASE WHEN coalesce(sum(p.n), 0) = 0 THEN 1.0
                ELSE coalesce(sum(p.n) FILTER (WHERE p.cl = coalesce(m.prediction, '0')), 0) / sum(p.n) END AS accuracy
    FROM versions v LEFT JOIN model m USING (stream, step) LEFT JOIN per_label p ON p.stream = v.stream AND p.step = v.step
    GROUP BY v.stream, v.step, m.prediction
),
events AS (
    SELECT v.stream, row_number() OVER (PARTITION BY v.stream ORDER BY v.step)::BIGINT AS drift_id,
           v.step AS batch_id, v.drift_type, v.detector, s.last_event_time AS event_time
    FROM vote v LEFT JOIN steps s USING (stream, step) WHERE v.drift
),
numbered_votes AS (SELECT *, row_number() OVER (PARTITION BY stream ORDER BY step) AS rn FROM vote)"""


_SMOOTHED_SIZES_SQL = """
sizes(stream, rn, step, window_size) AS (
    SELECT stream, 0, NULL::BIGINT, 200 FROM (SELECT DISTINCT stream FROM vote)
    UNION ALL
    SELECT v.stream, v.rn, v.step,
           trunc(0.7::DOUBLE * s.window_size + 0.3::DOUBLE *
                 CASE WHEN v.drift THEN greatest(150, trunc(s.window_size * (1 - 0.1::DOUBLE)))
                      ELSE least(500, trunc(s.window_size * (1 + 0.1::DOUBLE * (1 - coalesce(v.confidence, 0.0)))))
                 END)::INT
    FROM sizes s JOIN numbered_votes v ON v.stream = s.stream AND v.rn = s.rn + 1
)"""

RESIZE_SMOOTHED_SQL = f"""WITH RECURSIVE {_vote_sql()},{_SMOOTHED_SIZES_SQL}
SELECT stream, step, window_size::INT AS window_size FROM sizes WHERE rn >= 1"""

MODEL_VERSIONS_SQL = f"WITH {_vote_sql()}\nSELECT * FROM versions"

MAJORITY_ONLINE_ACCURACY_SQL = f"WITH {_vote_sql()}\nSELECT * FROM majority"

AUPC_TRAPEZOID_SQL = f"""WITH {_vote_sql()}
SELECT stream, step,
       sum(accuracy) OVER w - (first_value(accuracy) OVER w + accuracy) / 2 AS aupc
FROM majority WINDOW w AS (PARTITION BY stream ORDER BY step ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)"""

DRIFT_EVENT_LOG_SQL = f"WITH {_vote_sql()}\nSELECT * FROM events"

DRIFT_EVENTS_CSV_SQL = f"""WITH {_vote_sql()}
SELECT stream, drift_id, batch_id, drift_type, detector, event_time AS timestamp FROM events"""

RUN_SUMMARY_SQL = f"""WITH {_vote_sql()}
SELECT stream, count(*) AS batches, count(*) FILTER (WHERE drift) AS drifts,
       count(*) FILTER (WHERE drift) / greatest(1, count(*)) AS drift_rate,
       count(*) FILTER (WHERE drift AND drift_type = 'sudden') AS sudden,
       count(*) FILTER (WHERE drift AND drift_type = 'gradual/incremental') AS gradual_incremental
FROM vote GROUP BY stream"""

RUN_METRICS_JSON_SQL = f"""WITH RECURSIVE {_vote_sql()},{_SMOOTHED_SIZES_SQL}
SELECT v.stream, count(*) AS total_batches,
       (SELECT s.window_size FROM sizes s WHERE s.stream = v.stream ORDER BY s.rn DESC LIMIT 1)::INT AS final_window_size,
       count(*) FILTER (WHERE v.drift)::BIGINT AS model_version,
       coalesce(list(v.step ORDER BY v.step) FILTER (WHERE v.drift), []) AS drift_steps
FROM vote v GROUP BY v.stream"""
