"""The live topic log: decoding, quarantine and a restartable streaming job.

Messages carry a UTF-8 JSON object `{"at1": .., .., "cl": ..}` with no id or
time of its own. Payloads are dirty: numbers sent as strings, NaN and infinity
tokens, missing fields, truncated JSON, arrays, empty values and plain text.

A message is *valid* when its value is UTF-8 text holding one JSON object.
Feature fields count when they are finite numbers or strings holding a finite
decimal; everything else is null. The label is kept when it is a whole number
(1, 1.0 and "1" all mean class 1). The log repeats some rows exactly (same
topic, partition, offset); those count once, while producer retries (the same
payload at another offset) stay separate messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.functions.numbers import finite_decimal, whole_number
from driftwatch.session import is_folder, output_dir, path_exists, shared_per_session
from driftwatch.sources.archive import FEATURES
from driftwatch.sources.tables import read_table

FEED_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Every payload field is read as text so numbers and numeric strings can be told
# apart from other values afterwards; malformed payloads land in _corrupt.
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in FEATURES]
    + [T.StructField("cl", T.StringType()), T.StructField("_corrupt", T.StringType())]
)
JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

DECODED_COLUMNS = ["topic", "partition", "offset", "ts", "valid", *FEATURES, "cl"]


def _parsed(value: F.Column) -> F.Column:
    """The payload and an empty object as one JSON array.

    The reader stops after the first value of a text. In the array it has to go on, so
    anything before or after the payload's object changes the number of items or fails.
    """
    text = F.concat(F.lit("["), value.cast("string"), F.lit(",{}]"))
    return F.from_json(text, T.ArrayType(PAYLOAD_SCHEMA), JSON_OPTIONS)


def _object_check(value: F.Column, parsed: F.Column) -> F.Column:
    starts = F.btrim(value.cast("string"), F.lit(" \t\r\n")).startswith("{")
    return F.coalesce(F.is_valid_utf8(value) & starts & (F.size(parsed) == 2), F.lit(False))


def payload_is_object(value_col: str = "value") -> F.Column:
    """True when the binary value is UTF-8 text holding exactly one JSON object."""
    value = F.col(value_col)
    return _object_check(value, _parsed(value))


def decode_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """One decoded row per distinct log position (topic, partition, offset).

    Each payload is parsed once; validity and fields come from that one parse.
    """
    if dedupe:
        messages = messages.dropDuplicates(["topic", "partition", "offset"])
    parsed = messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("ts"), "value",
        _parsed(F.col("value")).alias("_items"),
    ).withColumn("valid", _object_check(F.col("value"), F.col("_items"))).withColumn("_p", F.get("_items", F.lit(0)))
    valid = F.col("valid")
    return parsed.select(
        "topic", "partition", "offset", "ts", "valid",
        *[F.when(valid, finite_decimal(F.col("_p")[f])).alias(f) for f in FEATURES],
        F.when(valid, whole_number(F.col("_p")["cl"])).alias("cl"),
        "value",
    )


@shared_per_session
def decoded_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded log of `tables_dir`, without the raw payload, materialised once per session."""
    # Decoded rows have a fixed width, so copies are found by hashing; whole payloads would have to be sorted.
    decoded = decode_messages(read_table(spark, tables_dir, "feed_messages"), dedupe=False).select(*DECODED_COLUMNS)
    return decoded.dropDuplicates(["topic", "partition", "offset"])


def valid_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_feed(spark, tables_dir).filter(F.col("valid"))


# ---------------------------------------------------------------------------
# Streaming decode
# ---------------------------------------------------------------------------

def _land_batch(table_path: str, quarantine_path: str):
    """foreachBatch writer: idempotent per batch id, dropping positions landed before."""

    def land(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = decode_messages(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        if path_exists(spark, table_path):
            landed = spark.read.parquet(table_path).filter(F.col("batch_id") < batch_id)
            # Only the topic folders and offset ranges this batch touches are read back:
            # the small range table prunes the landed table's topic partitions.
            ranges = F.broadcast(
                batch.groupBy("topic", "partition").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
            )
            earlier = (
                landed.join(ranges, ["topic", "partition"])
                .filter(F.col("offset").between(F.col("_lo"), F.col("_hi")))
                .select("topic", "partition", "offset")
            )
            decoded = decoded.join(earlier, ["topic", "partition", "offset"], "left_anti")
        decoded = decoded.persist()
        # Ranges keep a topic's rows together: about as many files as topics and tasks, not one per topic and task.
        (
            decoded.select(*DECODED_COLUMNS)
            .repartitionByRange("topic", "partition", "offset")
            .write.mode("overwrite")
            .partitionBy("topic")
            .parquet(f"{table_path}/batch_id={batch_id}")
        )
        (
            decoded.filter(~F.col("valid"))
            .select("topic", "partition", "offset", "ts", "value")
            .write.mode("overwrite")
            .parquet(f"{quarantine_path}/batch_id={batch_id}")
        )
        decoded.unpersist()

    return land


def start_decode_stream(
    spark: SparkSession,
    source_dir: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = "*.parquet",
    kafka_options: dict[str, str] | None = None,
):
    """Decode the topic log files under `source_dir` (those matching `file_glob`, or all) as a stream.

    Decoded rows land in `table_path`, bad payloads with their raw value in
    `quarantine_path`. With `kafka_options` (`kafka.bootstrap.servers`,
    `subscribe` or `subscribePattern`, `maxOffsetsPerTrigger`, ...) the log is
    read from the brokers instead of files.

    Each micro-batch is written under its own batch id with overwrite, so a batch
    replayed after a failure replaces its own output instead of doubling it; the
    checkpoint makes a restarted query resume after the last committed batch.
    One query (one checkpoint) owns a table.
    Positions repeated across batches are dropped against what earlier batches
    landed.
    """
    if kafka_options is not None:
        stream = topic_log_stream(spark, kafka_options)
    else:
        reader = spark.readStream.schema(FEED_SCHEMA)
        if file_glob:
            reader = reader.option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(_land_batch(table_path, quarantine_path)).option(
        "checkpointLocation", checkpoint_path
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="2 seconds")
    return writer.start()


def topic_log_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """The topic log read from Kafka, with the columns of the file log."""
    return (
        spark.readStream.format("kafka").options(**options).load()
        .select("key", "value", "topic", "partition", "offset", "timestamp",
                F.col("timestampType").alias("timestamp_type"))
    )


def decode_table(spark: SparkSession, tables_dir: str, base: str):
    """Decode the table `feed_messages` of `tables_dir` as a stream, run to completion.

    The table is one file or a folder of files. Rows land in `base`/decoded and bad
    payloads in `base`/quarantine. Returns the finished query.
    """
    table = f"{tables_dir.rstrip('/')}/feed_messages.parquet"
    source, files = (table, None) if is_folder(spark, table) else (tables_dir, "feed_messages.parquet")
    query = start_decode_stream(
        spark, source, f"{base}/decoded", f"{base}/quarantine", f"{base}/_decode_checkpoint", file_glob=files
    )
    query.awaitTermination()
    return query


def decode_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the live log as a stream (run to completion) and return the landed table."""
    base = output_dir(spark, "decode_feed")
    decode_table(spark, tables_dir, base)
    return spark.read.parquet(f"{base}/decoded").select(*DECODED_COLUMNS)


# DuckDB statement of the decoded log, used to check the Spark plan.
def _field_sql(f: str) -> str:
    raw = f"json_extract_string(txt, '$.{f}')"
    kind = f"json_type(txt, '$.{f}')"
    return (
        f"CASE WHEN {kind} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR') "
        f"AND regexp_full_match({raw}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"AND isfinite(TRY_CAST({raw} AS DOUBLE)) THEN TRY_CAST({raw} AS DOUBLE) END"
    )


DECODED_FEED_CTE = f"""
feed_positions AS (
    SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp" AS ts, value
    FROM feed_messages
),
feed_text AS (
    SELECT *, try(decode(value)) AS txt0 FROM feed_positions
),
feed_checked AS (
    SELECT topic, "partition", "offset", ts, value,
           CASE WHEN txt0 IS NOT NULL AND json_valid(txt0) THEN txt0 END AS txt
    FROM feed_text
),
decoded_feed AS (
    SELECT topic, "partition", "offset", ts,
           coalesce(txt IS NOT NULL AND json_type(txt) = 'OBJECT', false) AS valid,
           {", ".join(f"CASE WHEN json_type(txt) = 'OBJECT' THEN {_field_sql(f)} END AS {f}" for f in FEATURES)},
           CASE WHEN json_type(txt) = 'OBJECT' AND ({_field_sql("cl")}) = floor({_field_sql("cl")})
                THEN ({_field_sql("cl")})::BIGINT END AS cl,
           value
    FROM feed_checked
)"""

DECODE_FEED_SQL = f"WITH {DECODED_FEED_CTE}\nSELECT topic, \"partition\", \"offset\", ts, valid, " \
    f"{', '.join(FEATURES)}, cl FROM decoded_feed"
