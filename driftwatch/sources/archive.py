"""The landed archive: one clean, numbered row per record.

Archived records arrive in landing order, with re-landed batches repeating
records as exact copies and features holding NaN or infinities. Every archive
job starts from the cleaned form built here:

* one row per `record_id`;
* non-finite features become null; the label text is kept exactly as landed;
* `seq`, the record's 0-based position within its stream by (event_time,
  record_id), and `step`, `seq` divided by the stream's catalog `step_rows`
  (100 for streams missing from the catalog).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators.ordering import number_rows
from driftwatch.session import ensure_checkpoint_dir, inputs_state, output_dir
from driftwatch.sources.tables import read_table

FEATURES = ["at1", "at2", "at3", "at4", "at5", "at6"]
DEFAULT_STEP_ROWS = 100

ARCHIVE_COLUMNS = [
    "record_id", "stream", "event_time", "ingested_at", "seq", "step", *FEATURES, "cl",
]


def finite_or_null(c: Column) -> Column:
    """The value when it is a finite double, else null (NaN and +-Infinity drop out)."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def clean_records(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Deduplicate, null out non-finite features, number each stream and cut steps."""
    rows = observations.select(
        "record_id", "stream", "event_time", "ingested_at",
        *[finite_or_null(F.col(f)).alias(f) for f in FEATURES], "cl",
    )
    numbered = number_rows(rows, ["stream"], ["event_time", "record_id"], out="seq", dedupe=True)
    step_rows = catalog.select("stream", F.col("step_rows").cast("long").alias("_step_rows"))
    return (
        numbered.join(step_rows, "stream", "left")
        .withColumn(
            "step",
            F.floor(F.col("seq") / F.coalesce("_step_rows", F.lit(DEFAULT_STEP_ROWS))).cast("long"),
        )
        .select(*ARCHIVE_COLUMNS)
    )


def clean_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed observations merged by record_id into the session's archive table."""
    return archive_table(spark, tables_dir)


def archive_with_fixed_steps(archive: DataFrame, step_rows: int = DEFAULT_STEP_ROWS) -> DataFrame:
    """The archive re-cut into steps of a fixed row count, ignoring the catalog."""
    return archive.withColumn("step", F.floor(F.col("seq") / F.lit(step_rows)).cast("long"))


def merge_into_archive(
    spark: SparkSession, landed: DataFrame, catalog: DataFrame, table_path: str, exists: bool
) -> DataFrame:
    """Upsert a landed batch into the archive table at `table_path`, by record_id.

    Records already in the table count once however often they are re-landed, so
    rerunning with the same input leaves the table unchanged. Positions are
    recomputed for the streams the batch touches only; the table is written
    partitioned by stream and only touched stream partitions are replaced.
    """
    ensure_checkpoint_dir(spark)
    touched = landed.select("stream").distinct()
    if exists:
        columns = landed.select("record_id", "stream", "event_time", "ingested_at", *FEATURES, "cl").schema
        old = spark.read.schema(columns).parquet(table_path).join(touched, "stream", "left_semi").select(
            "record_id", "stream", "event_time", "ingested_at", *FEATURES, "cl"
        )
        incoming = landed.select(old.columns).unionByName(old)
    else:
        incoming = landed
    merged = clean_records(incoming, catalog)
    if exists:
        merged = merged.checkpoint()  # its input is the table that the write below replaces
    (
        merged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("stream")
        .parquet(table_path)
    )
    return spark.read.schema(merged.schema).parquet(table_path).select(*ARCHIVE_COLUMNS)


# DuckDB statement of the cleaned archive over tables named as in the input
# folder, used to check the Spark plan. Other checks build on this CTE.
CLEAN_ARCHIVE_CTE = """
archive_rows AS (
    SELECT DISTINCT record_id, stream, event_time, ingested_at,
           CASE WHEN isfinite(at1) THEN at1 END AS at1,
           CASE WHEN isfinite(at2) THEN at2 END AS at2,
           CASE WHEN isfinite(at3) THEN at3 END AS at3,
           CASE WHEN isfinite(at4) THEN at4 END AS at4,
           CASE WHEN isfinite(at5) THEN at5 END AS at5,
           CASE WHEN isfinite(at6) THEN at6 END AS at6,
           cl
    FROM observations
),
clean_archive AS (
    SELECT r.record_id, r.stream, r.event_time, r.ingested_at,
           (row_number() OVER (PARTITION BY r.stream ORDER BY r.event_time, r.record_id) - 1)::BIGINT AS seq,
           ((row_number() OVER (PARTITION BY r.stream ORDER BY r.event_time, r.record_id) - 1)
               // coalesce(c.step_rows, 100))::BIGINT AS step,
           r.at1, r.at2, r.at3, r.at4, r.at5, r.at6, r.cl
    FROM archive_rows r LEFT JOIN stream_catalog c ON c.stream = r.stream
)"""

CLEAN_ARCHIVE_SQL = f"WITH {CLEAN_ARCHIVE_CTE}\nSELECT * FROM clean_archive"


_SESSION_ARCHIVES: dict[tuple[str, str], tuple[tuple, DataFrame]] = {}


def archive_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned archive of `tables_dir`: a Parquet table partitioned by stream.

    The first call of a session writes the table to a folder of its own; later calls
    read it, so that each job scans only the columns and streams it asks for. When the
    landed files have changed, a new table is written beside the old one, which jobs
    still under way may be reading.
    """
    key = (spark.sparkContext.applicationId, tables_dir.rstrip("/"))
    state = inputs_state(spark, tables_dir)
    known = _SESSION_ARCHIVES.get(key)
    if known is None or known[0] != state:
        landed = read_table(spark, tables_dir, "observations")
        catalog = read_table(spark, tables_dir, "stream_catalog")
        _SESSION_ARCHIVES[key] = state, merge_into_archive(spark, landed, catalog, output_dir(spark, "archive"), exists=False)
    return _SESSION_ARCHIVES[key][1]
