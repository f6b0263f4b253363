"""Helpers the text operators share: session set-up, folds, column names, word splitting."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.session import ensure_checkpoint_dir, shared_dir, ship_package

# Rows per Arrow batch handed to Python. Texts can be long, so batches stay small.
BATCH_ROWS = 200


def prepare(spark: SparkSession) -> None:
    """Make the package importable on executors and keep Arrow batches of texts small."""
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    if int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) > BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, what: str, compression: str | None = None) -> DataFrame:
    """Write `df` to a fresh folder of the shared checkpoint folder and read it back.

    Cuts lineage, survives lost executors, and lets later readers prune columns.
    `compression` names a Parquet codec; the session's own is used without it.
    """
    path = f"{shared_dir(df.sparkSession)}/driftwatch-llm/{what}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """Stable fold number of a row: crc32 of its id's decimal text modulo `folds`; null for a null id."""
    return F.crc32(key.cast("string")) % F.lit(folds)


def free_name(df: DataFrame, base: str) -> str:
    """`base`, lengthened until no column of `df` has that name in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
