"""Reading a dataset file into a typed DataFrame, chosen by its extension.

* `.csv`: header line, types inferred;
* `.arff`: column names and types from the `@attribute` lines, body read as a
  distributed CSV scan (`%` comments, blank lines and `@` lines skipped, `?`
  missing, quotes removed); `numeric` columns become doubles;
* `.parquet` and `.json`: read as they are.

Anything else is an error. Paths may be globs or folders of such files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwatch.sources.uploads import ARFF_ATTRIBUTE

NUMERIC_TYPES = {"numeric", "real", "integer"}


def _extension(path: str) -> str:
    name = path.rstrip("/").rsplit("/", 1)[-1].lower()
    return name.rsplit(".", 1)[-1] if "." in name else ""


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def read_arff(spark: SparkSession, path: str) -> DataFrame:
    """ARFF as a distributed scan: only the attribute declarations reach the driver."""
    lines = spark.read.text(path).select(F.regexp_replace("value", "\r$", "").alias("line"))
    attrs = (
        lines.filter(F.lower(F.trim("line")).startswith("@attribute"))
        .select(
            F.monotonically_increasing_id().alias("i"),
            F.regexp_extract("line", ARFF_ATTRIBUTE, 1).alias("name"),
            F.regexp_extract("line", ARFF_ATTRIBUTE, 2).alias("kind"),
        )
        .orderBy("i")
        .collect()
    )
    names = [a["name"].strip("'\"") for a in attrs]
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    body = lines.filter(
        (F.trim("line") != "") & ~F.trim("line").startswith("%") & ~F.trim("line").startswith("@")
    )
    parsed = body.select(
        F.from_csv("line", text_schema.simpleString(), {"nullValue": "?", "quote": "'", "ignoreLeadingWhiteSpace": "true"})
        .alias("r")
    ).select("r.*")
    typed = []
    for a, n in zip(attrs, names):
        col = F.col(f"`{n}`")
        if a["kind"].strip().lower() in NUMERIC_TYPES:
            col = col.try_cast("double")
        typed.append(col.alias(n))
    return parsed.select(*typed)


def load_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read `path` by its extension: csv, arff, parquet or json; anything else is an error."""
    ext = _extension(path)
    if ext == "csv":
        return read_csv(spark, path)
    if ext == "arff":
        return read_arff(spark, path)
    if ext == "parquet":
        return spark.read.parquet(path)
    if ext == "json":
        return spark.read.json(path)
    raise ValueError(f"unsupported dataset file type: {path!r} (expected .csv, .arff, .parquet or .json)")
