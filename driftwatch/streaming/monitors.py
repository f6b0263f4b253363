"""The closed-loop hybrid and dual monitors as Structured Streaming queries.

A drift changes what a monitor compares next, so a late row may change the state of
the monitor and with it every later step. The stream therefore saves each topic's
state before every 64th step. A trigger rolls its topics back to the last state saved
before their first changed step and replays them from there with the same transition
as the batch replay. The newest log equals the batch replay of the same rows, whatever
the triggers' sizes and the order of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators.joins import small_side
from driftwatch.plans.monitors import DUAL_DEFAULT_WINDOW, HYBRID_DEFAULT_WINDOW, replay_from
from driftwatch.session import output_dir
from driftwatch.sources.archive import DEFAULT_STEP_ROWS, FEATURES
from driftwatch.sources.feed import decode_table
from driftwatch.sources.tables import read_table
from driftwatch.streaming.revisions import Revision, read_steps, start_revising

DEFAULTS = {"hybrid": HYBRID_DEFAULT_WINDOW, "dual": DUAL_DEFAULT_WINDOW}
STATE_STEPS = 64  # a topic's state is saved before every step that this divides


def revise_monitor(kind: str, catalog: DataFrame, state_steps: int = STATE_STEPS):
    """The `kind` ("hybrid" or "dual") monitor on the changed part of each topic."""
    settings = small_side(catalog.select(
        F.col("stream").alias("topic"), F.col("feature_count").alias("_nf"), F.col("window_size").alias("_ws"),
        F.col("step_rows").alias("_step_rows"),
    ))

    def with_settings(rows: DataFrame) -> DataFrame:
        return rows.join(settings, "topic", "left").fillna({"_nf": len(FEATURES), "_ws": DEFAULTS[kind], "_step_rows": DEFAULT_STEP_ROWS})

    def revise(revision: Revision) -> None:
        changed = with_settings(revision.changed).withColumn("first", F.floor(F.col("position") / F.col("_step_rows")))
        states = revision.earlier_steps("states")
        if states is None:
            starts = changed.select("topic", F.lit(0).cast("long").alias("position"))
        else:
            states = states.join(changed.select("topic", "first"), "topic").filter(F.col("step") <= F.col("first"))
            states = states.groupBy("topic").agg(F.max_by("state", "step").alias("state"), F.max("step").alias("step"))
            starts = changed.join(states.select("topic", "step"), "topic", "left").select(
                "topic", (F.coalesce("step", F.lit(0)) * F.col("_step_rows")).cast("long").alias("position")
            )
        starts = small_side(starts)
        rows = revision.rows_from(starts).join(starts, "topic").filter(F.col("seq") >= F.col("position"))
        records = with_settings(rows).withColumn("step", F.floor(F.col("seq") / F.col("_step_rows")).cast("long"))
        log, states = replay_from(records, "topic", kind, states, state_steps)
        revision.write("states", states)
        revision.write("steps", log.drop("seconds"))

    return revise


def start_monitor_stream(
    spark: SparkSession,
    decoded_dir: str,
    catalog: DataFrame,
    result_path: str,
    checkpoint_path: str,
    kind: str,
    max_files_per_trigger: int | None = None,
    state_steps: int = STATE_STEPS,
):
    """Start the closed-loop `kind` ("hybrid" or "dual") monitor over a decoded table."""
    revise = revise_monitor(kind, catalog, state_steps)
    return start_revising(spark, decoded_dir, result_path, checkpoint_path, revise, max_files_per_trigger)


def run_monitor(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    base = output_dir(spark, f"{kind}_stream_monitor")
    decode_table(spark, tables_dir, base)
    catalog = read_table(spark, tables_dir, "stream_catalog")
    start_monitor_stream(spark, f"{base}/decoded", catalog, f"{base}/log", f"{base}/_checkpoint", kind).awaitTermination()
    return read_steps(spark, f"{base}/log")


def hybrid_stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closed-loop hybrid monitor's step log per live topic, run as a stream."""
    return run_monitor(spark, tables_dir, "hybrid")


def dual_stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closed-loop dual monitor's step log per live topic, run as a stream."""
    return run_monitor(spark, tables_dir, "dual")
