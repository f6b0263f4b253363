"""Writing messages to topics in order, so that a stopped run can go on where it ended.

Messages are first numbered within their topic and kept in an outbox, which fixes
their order for good. They leave it in parts of a million positions per topic. When a
part is written, a line in the manifest confirms it; a run that starts again with the
same folder skips confirmed parts. Files of a part that was never confirmed do not
count, so nothing is doubled and nothing has to be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.operators.ordering import number_rows
from driftwatch.session import path_exists

PART_ROWS = 1_000_000
_MANIFEST = "kind string, part int, path string"


def _manifest(spark: SparkSession, folder: str, kind: str) -> dict[int, str]:
    """Paths of the outbox, or of the confirmed parts by their number."""
    path = f"{folder}/manifest"
    if not path_exists(spark, path):
        return {}
    return {r["part"]: r["path"] for r in spark.read.schema(_MANIFEST).json(path).filter(F.col("kind") == kind).collect()}


def _confirm(spark: SparkSession, folder: str, kind: str, part: int, path: str) -> None:
    spark.createDataFrame([(kind, part, path)], _MANIFEST).coalesce(1).write.mode("append").json(f"{folder}/manifest")


def publish(messages: DataFrame, order: Sequence[str], folder: str, kafka: dict[str, str] | None = None, part_rows: int = PART_ROWS) -> DataFrame:
    """Write (topic, value, ...) rows to their topics, each topic in the order of the columns `order`.

    Messages have no key. Without `kafka` they become JSON lines below `folder`, which
    `read_messages` reads. `kafka` holds the connector's options; each topic then gets its
    messages in partition 0, written by one task at a time, as only a partition keeps an
    order. A part that a failure interrupts is sent to the brokers again from its start.

    `folder` belongs to one publication: a second call goes on with the messages of the
    first. Returns the messages with their `position` in the topic.
    """
    spark = messages.sparkSession
    outbox = _manifest(spark, folder, "outbox").get(0)
    if outbox is None:
        outbox = f"{folder}/outbox-{uuid.uuid4().hex}"
        numbered = number_rows(messages, ["topic"], order, out="position")
        numbered.withColumn("part", F.floor(F.col("position") / part_rows).cast("int")).write.partitionBy("part").parquet(outbox)
        _confirm(spark, folder, "outbox", 0, outbox)
    waiting = spark.read.schema(f"{_ddl(messages)}, position long, part int").parquet(outbox)
    last = waiting.agg(F.max("part")).first()[0]
    confirmed = _manifest(spark, folder, "part")
    for part in range(-1 if last is None else last + 1):
        if part not in confirmed:
            path = f"{folder}/messages-{part}-{uuid.uuid4().hex}"
            _send(waiting.filter(F.col("part") == part).drop("part"), path, kafka)
            _confirm(spark, folder, "part", part, path)
    return waiting.drop("part")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)


def _send(rows: DataFrame, path: str, kafka: dict[str, str] | None) -> None:
    if kafka is None:
        rows.sortWithinPartitions("topic", "position").select("topic", "position", "value").write.partitionBy("topic").json(path)
        return
    ordered = rows.repartition("topic").sortWithinPartitions("topic", "position")
    ordered.select("topic", F.col("value").cast("binary").alias("value"), F.lit(0).alias("partition")).write.format("kafka").options(**kafka).save()


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The confirmed messages that `publish` wrote as files: topic, position, value."""
    schema = "position long, value string, topic string"
    parts = [spark.read.schema(schema).json(path) for path in _manifest(spark, folder, "part").values()]
    found = parts[0] if parts else spark.createDataFrame([], schema)
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.select("topic", "position", "value")
