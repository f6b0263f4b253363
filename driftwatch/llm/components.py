"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.common import stored


def _local_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a batch's links by a star per local component, centred on its smallest node."""
    for batch in batches:
        above: dict = {}

        def root(x):
            while (up := above.setdefault(x, x)) != x:
                above[x] = above[up]
                x = up
            return x

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                above[max(a, b)] = min(a, b)
        pairs = [(x, root(x)) for x in list(above)]
        pairs = [p for p in pairs if p[0] != p[1]]
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[i] for p in pairs], batch.schema.field(i).type) for i in (0, 1)], names=["u", "v"]
        )


def connected_components(links: DataFrame) -> DataFrame:
    """Columns (node, component): the smallest node reachable, for every node of at least one link.

    `links` has two columns of one orderable type; direction, repeats and loops do
    not matter. Large-star and small-star passes alternate until nothing changes,
    which takes a number of passes logarithmic in the longest chain. A hub's links
    are only ever aggregated or joined, never gathered. An empty table gives an
    empty table.
    """
    a, b = links.columns
    kind = links.schema[a].dataType.simpleString()
    edges = links.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v")
    edges = stored(edges.mapInArrow(_local_forest, f"u {kind}, v {kind}").distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
