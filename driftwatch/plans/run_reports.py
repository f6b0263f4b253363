"""Reports on closed-loop monitor runs over the archive.

* `performance_summary`: one record per stream of a hybrid monitor run: drifts,
  mean delay after the true change, error rates against planted episodes,
  accuracy gain, mean seconds per step, and the per-type breakdown.
* `experiment_report`: one JSON object per stream with the settings, the
  summary, the score series, the drift steps and the accuracies around each
  adaptation.
* `dual_run_outputs`: after a dual monitor run, its drift events as CSV, its run
  summary as JSON and its run metrics as JSON.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.plans.adaptation import accuracy_gain
from driftwatch.plans.dual import read_drift_events_csv, write_drift_events_csv
from driftwatch.plans.evaluation import NAMED_TYPES, confusion, episodes, step_spans, with_delay
from driftwatch.plans.monitors import dual_archive_monitor, timed_hybrid_monitor
from driftwatch.session import output_dir
from driftwatch.sources.archive import archive_table
from driftwatch.sources.tables import read_table


def _spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return step_spans(archive_table(spark, tables_dir))


def summarise(log: DataFrame, spans: DataFrame, truth: DataFrame, gains: DataFrame) -> DataFrame:
    scored = log.filter(F.col("status") == "scored")
    drifts = scored.filter(F.col("drift")).select("stream", "step", "hybrid", "drift_type")
    delays = with_delay(drifts, spans, truth)
    named = F.col("drift_type").isin(NAMED_TYPES)
    per_type = delays.filter(named).groupBy("stream", "drift_type").agg(
        F.count(F.lit(1)).alias("n"), F.avg("hybrid").alias("mean_score"), F.avg("delay").alias("mean_delay")
    ).groupBy("stream").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "drift_type", F.struct(F.col("n").alias("count"), "mean_score", "mean_delay")
        ))).alias("by_type")
    )
    totals = delays.groupBy("stream").agg(
        F.count(F.when(named, 1)).alias("total_drifts"),
        F.count(F.when(~named | F.col("drift_type").isNull(), 1)).alias("unclassified_drifts"),
        F.avg("delay").alias("mean_delay"),
    )
    rates = confusion(scored.select("stream", "step", "drift"), spans, truth, "stream")
    gain = gains.groupBy("stream").agg(F.first("mean_gain").alias("accuracy_gain"))
    streams = scored.groupBy("stream").agg(F.avg("seconds").alias("mean_batch_seconds"))
    return (
        streams.join(totals, "stream", "left").join(rates, "stream", "left").join(gain, "stream", "left")
        .join(per_type, "stream", "left")
        .select(
            "stream",
            F.coalesce("total_drifts", F.lit(0)).cast("long").alias("total_drifts"),
            F.coalesce("unclassified_drifts", F.lit(0)).cast("long").alias("unclassified_drifts"),
            "mean_delay", "fpr", "fnr", "accuracy_gain",
            "mean_batch_seconds", "by_type",
        )
    )


def performance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per stream of the hybrid monitor's archive run."""
    return summarise(
        timed_hybrid_monitor(spark, tables_dir), _spans(spark, tables_dir), episodes(spark, tables_dir),
        accuracy_gain(spark, tables_dir),
    )


def experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one JSON report per stream of a hybrid monitor run and return the files read back."""
    log = timed_hybrid_monitor(spark, tables_dir).filter(F.col("status") == "scored")
    summary = summarise(log, _spans(spark, tables_dir), episodes(spark, tables_dir), accuracy_gain(spark, tables_dir))
    gains = accuracy_gain(spark, tables_dir)
    series = log.groupBy("stream").agg(
        F.sort_array(F.collect_list(F.struct("step", "kl", "hellinger", "hybrid", "threshold", "drift"))).alias("scores"),
        F.sort_array(F.collect_list(F.when(F.col("drift"), F.col("step")))).alias("drift_steps"),
    )
    accuracies = gains.groupBy("stream").agg(
        F.sort_array(F.collect_list(F.struct("step", "accuracy_before", "accuracy_after"))).alias("accuracies")
    )
    settings = read_table(spark, tables_dir, "stream_catalog").select(
        "stream", F.struct("preset", "feature_count", "step_rows", "window_size",
                           F.lit(0.05).alias("warning_level"), F.lit(0.6).alias("kl_weight"),
                           F.lit(0.4).alias("hellinger_weight")).alias("settings")
    )
    report = (
        series.join(settings, "stream", "left")
        .join(summary.select("stream", F.struct(*[c for c in summary.columns if c != "stream"]).alias("summary")),
              "stream", "left")
        .join(accuracies, "stream", "left")
    )
    path = output_dir(spark, "experiment_report")
    report.write.mode("errorifexists").json(path)
    return spark.read.schema(report.schema).json(path)


DUAL_RUN_SCHEMA = T.StructType([
    T.StructField("stream", T.StringType()), T.StructField("batches", T.LongType()),
    T.StructField("drifts", T.LongType()), T.StructField("drift_rate", T.DoubleType()),
    T.StructField("sudden", T.LongType()), T.StructField("gradual_incremental", T.LongType()),
])


def dual_run_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a dual monitor run: drift events CSV, run summary JSON and run metrics JSON per stream.

    Returns the run summary read back, with the final window size, model
    version and number of drift events written for each stream.
    """
    log = dual_archive_monitor(spark, tables_dir)
    base = output_dir(spark, "dual_run")
    last_times = archive_table(spark, tables_dir).groupBy("stream", "step").agg(F.max("event_time").alias("event_time"))
    drifts = log.filter(F.col("drift")).join(last_times, ["stream", "step"], "left")
    from driftwatch.operators.ordering import series_position

    events = series_position(drifts.select("stream", "step", "drift_type", "detector", "event_time"), ["stream"], "step",
                             out="_n").select(
        "stream", (F.col("_n") + 1).alias("drift_id"), F.col("step").alias("batch_id"), "drift_type", "detector",
        "event_time",
    )
    write_drift_events_csv(events, f"{base}/drift_events")
    summary = log.groupBy("stream").agg(
        F.count(F.lit(1)).alias("batches"), F.count(F.when(F.col("drift"), 1)).alias("drifts"),
        (F.count(F.when(F.col("drift"), 1)) / F.greatest(F.lit(1), F.count(F.lit(1)))).alias("drift_rate"),
        F.count(F.when(F.col("drift_type") == "sudden", 1)).alias("sudden"),
        F.count(F.when(F.col("drift_type") == "gradual/incremental", 1)).alias("gradual_incremental"),
    )
    summary.write.mode("errorifexists").json(f"{base}/run_summary")
    metrics = log.groupBy("stream").agg(
        F.count(F.lit(1)).alias("total_batches"),
        F.max_by("window_size", "step").alias("final_window_size"),
        F.max_by("model_version", "step").alias("model_version"),
        F.sort_array(F.collect_list(F.when(F.col("drift"), F.col("step")))).alias("drift_steps"),
    )
    metrics.write.mode("errorifexists").json(f"{base}/run_metrics")
    written = read_drift_events_csv(spark, f"{base}/drift_events").groupBy("stream").agg(
        F.count(F.lit(1)).alias("events_written")
    )
    back = spark.read.schema(DUAL_RUN_SCHEMA).json(f"{base}/run_summary")
    final = spark.read.json(f"{base}/run_metrics").select("stream", "final_window_size", "model_version")
    return back.join(final, "stream", "left").join(written, "stream", "left").withColumn(
        "events_written", F.coalesce("events_written", F.lit(0))
    )
