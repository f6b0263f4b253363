"""Near-copies of documents by an LSH forest of MinHash signatures.

Every text becomes its set of word shingles. Texts with equal sets form one
class, so copies are never compared. Each class gets one MinHash key per tree;
sorting a tree's keys puts classes with long common prefixes side by side. A class
is first compared with the nearest of its neighbours in these orders, which settles
most groups. Then all classes that share a region, the shortest useful prefix of a
tree's key, are compared with each other unless they are in one group already;
crowded regions are split into pairs of blocks over many tasks. Links are confirmed
on the full shingle sets and joined to components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.common import free_name, prepare, stored, table
from driftwatch.llm.components import connected_components

TREES = 16
DEPTH = 8  # MinHash values in a tree's key
LEAST_DEPTH = 3  # values two neighbours must share
NEIGHBOURS = 4  # rows of an order after each row among which its first partner is sought
BLOCK_SHINGLES = 250_000  # shingles of a region's texts that one side of a comparison holds on average
_VALUE = 4  # bytes of a MinHash value
_KEY = DEPTH * _VALUE
CACHED_WORDS = 100_000

_rng = np.random.default_rng(20240229)
_MULTIPLY = _rng.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32) | np.uint32(1)
_FLIP = _rng.integers(0, 1 << 32, TREES * DEPTH, dtype=np.uint32)


class WordHashes(dict):
    """64-bit hash of each word, remembered for frequent words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


def shingle_sets(texts: list[str | None], size: int, hashes: WordHashes) -> list[np.ndarray]:
    """Sorted distinct hashes of the `size`-word shingles of each text.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A
    text with fewer words has its whole sequence as one shingle, one without words none.
    """
    words = [(t or "").encode("utf-8", "surrogatepass").lower().split() for t in texts]
    out = []
    for own in words:
        ids = np.fromiter(map(hashes.__getitem__, own), np.uint64, len(own))
        n = min(size, len(ids))
        if not n:
            out.append(ids)
            continue
        value = np.full(len(ids) - n + 1, n, np.uint64)
        for k in range(n):
            value = (value ^ ids[k:len(ids) - n + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            value ^= value >> np.uint64(29)
        out.append(np.unique(value))
    return out


def forest_keys(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of non-empty sets, one row each, as big-endian so that bytes sort like values."""
    flat = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    out = np.empty((TREES * DEPTH, len(sets)), ">u4")
    for i in range(TREES * DEPTH):
        out[i] = np.minimum.reduceat((flat ^ _FLIP[i]) * _MULTIPLY[i], starts)
    return np.ascontiguousarray(out.T)


def _sign(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = shingle_sets(batch.column(1).to_pylist(), size, hashes)
            full = [s for s in sets if len(s)]
            keys = iter([k.tobytes() for k in forest_keys(full)] if full else [])
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.binary()),
            ], names=["doc_id", "n_shingles", "class", "trees"])

    return sign


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of classes close in a sorted order with at least LEAST_DEPTH shared leading values.

    The first and last rows of the task come out too, as `edge` rows, so that
    neighbours in adjacent tasks can be paired afterwards.
    """
    rest: list[tuple[int, bytes, bytes]] = []
    first: list[tuple[int, bytes, bytes]] | None = None
    for batch in batches:
        rows = list(zip(*(c.to_pylist() for c in batch.columns)))
        if first is None:
            first = rows[:NEIGHBOURS]
        yield _pairs(rest + rows, len(rest))
        rest = (rest + rows)[-NEIGHBOURS:]
    if first:
        rows = first + rest
        yield pa.RecordBatch.from_pydict({
            "a": pa.array([r[2] for r in rows], pa.binary()), "b": pa.array([None] * len(rows), pa.binary()),
            "depth": pa.array([r[0] for r in rows], pa.int32()), "edge": pa.array([r[1] for r in rows], pa.binary()),
        })


def _pairs(rows: list[tuple[int, bytes, bytes]], done: int) -> pa.RecordBatch:
    """Pairs of near rows of (tree, key, class) whose later row is not among the first `done`."""
    found: list[tuple[bytes, bytes, int]] = []
    if len(rows) > 1:
        keys = np.frombuffer(b"".join(r[1] for r in rows), np.uint32).reshape(len(rows), DEPTH)
        tree = np.fromiter((r[0] for r in rows), np.int32, len(rows))
        for gap in range(1, min(NEIGHBOURS, len(rows) - 1) + 1):
            same = np.cumprod(keys[gap:] == keys[:-gap], axis=1).sum(axis=1) * (tree[gap:] == tree[:-gap])
            for i in np.flatnonzero(same >= LEAST_DEPTH):
                a, b = rows[i][2], rows[i + gap][2]
                if i + gap >= done and a != b:
                    found.append((min(a, b), max(a, b), int(same[i])))
    return pa.RecordBatch.from_pydict({
        "a": pa.array([p[0] for p in found], pa.binary()), "b": pa.array([p[1] for p in found], pa.binary()),
        "depth": pa.array([p[2] for p in found], pa.int32()), "edge": pa.array([None] * len(found), pa.binary()),
    })


def candidates(classes: DataFrame) -> DataFrame:
    """Columns (a, b, depth): candidate pairs of (class, trees) rows and their summed prefix lengths."""
    tree = F.posexplode(F.array(*[F.substring("trees", t * _KEY + 1, _KEY) for t in range(TREES)])).alias("tree", "key")
    rows = classes.select(tree, "class")
    n = max(int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions")), classes.rdd.getNumPartitions())
    ordered = rows.repartitionByRange(n, "tree", "key", "class").sortWithinPartitions("tree", "key", "class")
    found = stored(ordered.mapInArrow(_neighbours, "a binary, b binary, depth int, edge binary"), "neighbours")
    # At most 2 * NEIGHBOURS rows for each task of the sort.
    edges = found.filter("edge is not null").select(F.col("depth").alias("tree"), F.col("edge").alias("key"), F.col("a").alias("class"))
    edges = edges.distinct().coalesce(1).sortWithinPartitions("tree", "key", "class")
    between = edges.mapInArrow(_neighbours, "a binary, b binary, depth int, edge binary")
    pairs = found.filter("edge is null").unionByName(between.filter("edge is null"))
    return pairs.groupBy("a", "b").agg(F.sum("depth").alias("depth"))


def _confirm(size: int, percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            left, right = (shingle_sets(batch.column(i).to_pylist(), size, hashes) for i in (2, 3))
            linked = []
            for x, y in zip(left, right):
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= percent * (len(x) + len(y) - both))
            keep = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], names=["a", "b"])

    return confirm


def _fetch(size: int):
    """Keep rows (class, text) whose text has the class's shingle set."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = shingle_sets(batch.column(1).to_pylist(), size, hashes)
            same = [xxhash.xxh3_128_digest(s) == c for s, c in zip(sets, batch.column(0).to_pylist())]
            yield batch.filter(pa.array(same, pa.bool_()))

    return fetch


def joining_links(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between different `groups` of sets that join them as the links of all pairs would."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, shingle, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(times)
    groups = np.unique(groups, return_inverse=True)[1]
    # The original of many copies holds the most common shingles. With it first, few comparisons are left.
    common = np.add.reduceat(times[shingle], starts) / sizes
    links: list[tuple[int, int]] = []
    for i in np.argsort(-common, kind="stable")[:-1]:
        if (groups == groups[i]).all():
            break
        own = shingle[starts[i]:starts[i] + sizes[i]]
        both = np.bincount(np.concatenate([holders[ends[k] - times[k]:ends[k]] for k in own]), minlength=len(sets))
        near = np.flatnonzero((100 * both >= percent * (sizes + sizes[i] - both)) & (groups != groups[i]))
        joined, first = np.unique(groups[near], return_index=True)
        links += [(int(i), int(near[j])) for j in first]
        groups[np.isin(groups, joined)] = groups[i]
    return links


def _compare(size: int, percent: int):
    """Links inside each block pair; rows (key, class, part, text) arrive sorted by key."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, group in groupby(rows, itemgetter(0)):
            names, parts, texts = zip(*(r[1:] for r in group))  # at most two blocks
            links = joining_links(shingle_sets(texts, size, hashes), np.array(parts), percent)
            if links:
                yield pa.RecordBatch.from_arrays([pa.array([names[k[i]] for k in links], pa.binary()) for i in (0, 1)], names=["a", "b"])

    return compare


def region_links(classes: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that join the components of (class, component, n_shingles, trees) rows wherever classes share a region."""
    region = [F.xxhash64(F.lit(t), F.substring("trees", t * _KEY + 1, LEAST_DEPTH * _VALUE)) for t in range(TREES)]
    spots = classes.select(F.explode(F.array(*region)).alias("region"), "class", F.xxhash64("component").alias("part"), "n_shingles")
    shared = spots.groupBy("region").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.sum("n_shingles").alias("size"),
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("class")).alias("members"),
    ).filter("low < high")
    # Trees often bring the same classes together; one of those regions is enough.
    shared = shared.groupBy("members", "n", "size").agg(F.min("region").alias("region"))
    blocks = shared.select("region", F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = spots.join(blocks, "region").withColumn("own", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
    # Block i meets every other block; the rows of a pair are compared within their blocks too.
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))
    placed = placed.select("*", F.explode(F.when(F.col("blocks") == 1, F.array("own")).otherwise(others)).alias("met"))
    keyed = placed.select(F.concat_ws("/", "region", F.least("own", "met"), F.greatest("own", "met")).alias("key"), "class", "part")
    keyed = keyed.join(texts, "class").select("key", "class", "part", "text")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(_compare(size, percent), "a binary, b binary")


def near_copy_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group (doc_id, text) rows whose shingle sets have a Jaccard similarity of at least `percent` %.

    Returns (doc_id, n_shingles, component_id), one row per input row.
    `component_id` is the smallest id reachable over links. Null and empty texts
    link with nothing. Repeated rows share a component; null ids are ignored when
    the smallest id is chosen, unless a component has no other.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = stored(docs.mapInArrow(_sign(size), f"doc_id {kind}, n_shingles long, class binary, trees binary"), "signatures")
    classes = signed.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("first_id"), F.min("trees").alias("trees"), F.min("n_shingles").alias("n_shingles")
    )
    classes = stored(classes, "classes")
    pairs = stored(candidates(classes.select("class", "trees")), "candidates")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes.select("class", "first_id"), "class")
    texts = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("first_id"))).select("class", "text")
    texts = stored(texts.mapInArrow(_fetch(size), "class binary, text string").dropDuplicates(["class"]), "candidate-texts")

    # Each class first tries its most promising partner. That settles most groups, and
    # a pair inside one component needs no further look.
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("depth", "a")).alias("a"))
    sides = best.select("a", "b").join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    links = sides.select("a", "b", "text_a", "text_b").mapInArrow(_confirm(size, percent), "a binary, b binary")
    links = stored(links, "links")
    group = connected_components(links)
    # Every class that shares a region has a neighbour in it, so `texts` holds all that can still be linked.
    near = classes.join(texts.select("class"), "class").join(group, F.col("class") == F.col("node"), "left")
    near = near.select("class", F.coalesce("component", "class").alias("component"), "n_shingles", "trees")
    group = connected_components(links.unionByName(region_links(near, texts, size, percent)))

    member = classes.join(group, F.col("class") == F.col("node"), "left").select("class", "first_id", F.coalesce("component", "class").alias("component"))
    least = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    member = member.join(least, "component").select("class", "component_id")
    return signed.select("doc_id", "n_shingles", "class").join(member, "class", "left").select(
        "doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-copy components of all documents on four-word shingles: doc_id, n_shingles, component_id, kept."""
    groups = near_copy_groups(table(spark, tables_dir, "documents"), size=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of `docs` for each group of near-copies (five-word shingles), columns unchanged.

    The smallest id of a group stays; of repeated rows with that id, one.
    """
    groups = near_copy_groups(docs)
    keep = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(F.count(F.lit(1)).alias("copies"))
    name, copies = free_name(docs, "kept_id"), free_name(docs, "kept_copies")
    keep = stored(keep.toDF(name, copies), "kept")
    joined = docs.join(keep, F.col("doc_id").eqNullSafe(F.col(name)))
    once = joined.filter(F.col(copies) == 1)
    # Null ids name no document, so their rows count as different unless their texts agree.
    repeated = joined.filter(F.col(copies) > 1).dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated).select(*docs.columns)
