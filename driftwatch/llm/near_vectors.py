"""Near-duplicate vectors by random-hyperplane signs, exact cosines and components.

Each vector gets one bucket per table: the signs of its projections on random
hyperplanes. Vectors that share a bucket are compared exactly, in blocks, so a
crowded bucket is spread over many tasks. A pair that meets in several tables counts
in the first only. Tasks return link counts and a spanning forest of the links, never
the pairs themselves. Equal vectors are compared once and counted by their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.common import prepare, stored, table
from driftwatch.llm.components import connected_components

LEAST_COSINE = 0.95
MISSED = 1e-4  # share of links at exactly the least cosine that no table finds
BUCKET_ROWS = 500  # vectors a bucket holds on average if directions are even
BLOCK_ROWS = 1000
WITH_ITSELF = -1


def table_shape(vectors: int, least_cosine: float = LEAST_COSINE, missed: float = MISSED) -> tuple[int, int]:
    """(hyperplanes per table, tables): buckets stay small as data grow, and tables make up for the finer buckets."""
    planes = min(31, max(6, math.ceil(math.log2(max(1, vectors) / BUCKET_ROWS))))
    together = (1 - math.acos(least_cosine) / math.pi) ** planes
    return planes, math.ceil(math.log(missed) / math.log(1 - together))


def _unit(raw: list[bytes]) -> np.ndarray:
    rows = np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)
    scaled = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of very small or large numbers would leave the range
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's bytes and their digest; null for vectors that can't be compared."""
    for batch in batches:
        raw: list[bytes | None] = []
        for vector in batch.column(1).to_pylist():
            values = np.array(vector or [], np.float64) + 0.0  # turns None into NaN and -0.0 into 0.0
            raw.append(values.tobytes() if len(values) and np.isfinite(values).all() and values.any() else None)
        keys = [None if r is None else xxhash.xxh3_128_digest(r) for r in raw]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array(raw, pa.binary())], names=["vec_id", "class", "vector"])


def _signs(planes: int, tables: int, seed: int = 7):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn: dict[int, np.ndarray] = {}
        for batch in batches:
            raw = batch.column(1).to_pylist()
            out: list[bytes] = [b""] * len(raw)
            for size, group in groupby(sorted(range(len(raw)), key=lambda i: len(raw[i])), key=lambda i: len(raw[i])):
                group = list(group)
                if size not in drawn:
                    drawn[size] = np.random.default_rng(seed).standard_normal((size // 8, planes * tables))
                bits = (_unit([raw[i] for i in group]) @ drawn[size] > 0).reshape(len(group), tables, planes)
                found = (bits << np.arange(planes)).sum(axis=2).astype("<i4")
                for i, row in zip(group, found):
                    out[i] = row.tobytes()
            buckets = pa.array([np.frombuffer(b, "<i4") for b in out], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, buckets], names=["class", "vector", "copies", "buckets"])

    return sign


def _compare(least_cosine: float):
    """Links inside each block pair; rows (key, tab, side, class, vector, copies, buckets) arrive sorted by key."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(rows, key=lambda r: r[0]):
            group = list(group)  # at most two blocks
            if len(group) < 2:
                continue
            sides = np.array([r[2] for r in group])
            names = [r[3] for r in group]
            copies = np.array([r[5] for r in group])
            buckets = np.array([r[6] for r in group])[:, :group[0][1]]
            unit = _unit([r[4] for r in group])
            left, right = np.flatnonzero(sides == 0), np.flatnonzero(sides == 1)
            if sides[0] == WITH_ITSELF:
                left = right = np.arange(len(group))
            a, b = np.nonzero(unit[left] @ unit[right].T >= least_cosine)
            a, b = left[a], right[b]
            if left is right:
                a, b = a[a < b], b[a < b]
            fresh = np.ones(len(a), bool)
            for start in range(0, len(a), 100_000):
                part = slice(start, start + 100_000)
                fresh[part] = ~(buckets[a[part]] == buckets[b[part]]).any(axis=1)
            counts = np.bincount(a[fresh], copies[b[fresh]], len(group)) + np.bincount(b[fresh], copies[a[fresh]], len(group))
            above = _forest(len(group), a, b)
            hit = np.flatnonzero((counts > 0) | (above != np.arange(len(group))))
            yield pa.RecordBatch.from_arrays([
                pa.array([names[i] for i in hit], pa.binary()),
                pa.array([names[above[i]] for i in hit], pa.binary()),
                pa.array(counts[hit].astype(np.int64)),
            ], names=["class", "other", "links"])

    return compare


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n nodes the smallest node it reaches over the links (a, b)."""
    above = np.arange(n)
    while len(a):
        low = np.minimum(above[a], above[b])
        before = above.copy()
        np.minimum.at(above, a, low)
        np.minimum.at(above, b, low)
        above = above[above]
        if (above == before).all():
            break
    return above


def near_vector_groups(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link (vec_id, embedding) rows whose cosine is at least `least_cosine`; one output row per input row.

    Returns vec_id, n_links (other vectors linked directly) and component_id (the
    smallest id reachable). Vectors that are null, empty, zero or hold null or
    non-finite numbers link with nothing; vectors of different lengths never meet.
    """
    prepare(vectors.sparkSession)
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    rows = stored(vectors.mapInArrow(_classify, f"vec_id {kind}, class binary, vector binary"), "vectors")
    classes = rows.filter("class is not null").groupBy("class").agg(F.min("vector").alias("vector"), F.count(F.lit(1)).alias("copies"))
    planes, tables = table_shape(rows.count(), least_cosine)
    signed = classes.mapInArrow(_signs(planes, tables), "class binary, vector binary, copies long, buckets array<int>")
    signed = stored(signed, "signed-vectors")

    spots = signed.select("class", F.octet_length("vector").alias("size"), F.posexplode("buckets").alias("tab", "bucket"))
    crowded = spots.groupBy("size", "tab", "bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    blocks = crowded.select("size", "tab", "bucket", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = signed.select("*", F.octet_length("vector").alias("size"), F.posexplode("buckets").alias("tab", "bucket"))
    placed = placed.join(blocks, ["size", "tab", "bucket"]).withColumn("own", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    # Block i meets every block j, itself included: its rows go to each pair (i, j).
    pair = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("met")
    placed = placed.select("*", pair)
    low, high = F.least("own", "met"), F.greatest("own", "met")
    keyed = placed.select(
        F.concat_ws("/", "size", "tab", "bucket", low, high).alias("key"), "tab",
        F.when(F.col("own") == F.col("met"), WITH_ITSELF).when(F.col("own") < F.col("met"), 0).otherwise(1).alias("side"), "class", "vector", "copies", "buckets",
    )
    found = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(least_cosine), "class binary, other binary, links long")
    found = stored(found, "vector-links")
    counts = found.groupBy("class").agg(F.sum("links").alias("links"))
    group = connected_components(found.select("class", "other"))
    member = rows.filter("class is not null").groupBy("class").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    member = member.join(counts, "class", "left").join(group, F.col("class") == F.col("node"), "left")
    member = member.withColumn("component", F.coalesce("component", "class"))
    least = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    member = member.join(least, "component").select("class", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("vec_id", "class").join(member, "class", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole `embeddings` table: vec_id, n_links, component_id, kept."""
    groups = near_vector_groups(table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
