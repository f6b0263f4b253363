"""Merkle-tree fingerprints of documents, in built-in expressions only.

A text splits into sections of lines, lines (paragraphs) and leaves: up to
LEAF_WORDS words of one sentence. Each level hashes the hashes below it. Equal
roots mean equal texts; where roots differ, the branches that differ lead to the
edited paragraphs, and the share of common leaves says how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.llm.common import table

LEAF_WORDS = 5
SECTION_LINES = 8


def _groups(items: Column, size: int) -> Column:
    """An array cut into arrays of `size` items."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(size)), lambda i: F.slice(items, i, size))


def _leaves(line: Column) -> Column:
    """32-bit hashes of a line's leaves."""
    sentences = F.split(line, r"(?<=[.!?]) ")
    return F.flatten(F.transform(sentences, lambda s: F.transform(_groups(F.split(s, " "), LEAF_WORDS), lambda w: F.hash(w))))


def merkle_tree(text: Column) -> Column:
    """struct(root, paragraphs: array of leaf-hash arrays) of a text; null counts as empty.

    The root is 128 bits over the section hashes and the text's own digest, so it
    separates any two texts.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(F.split(text, "\n"), _leaves)
    return F.struct(F.md5(text).alias("digest"), paragraphs.alias("paragraphs"))


def section_hashes(tree: Column) -> Column:
    """One 64-bit hash for each SECTION_LINES paragraphs, made from the paragraphs' hashes."""
    return F.transform(_groups(F.transform(tree["paragraphs"], lambda p: F.xxhash64(p)), SECTION_LINES), lambda s: F.xxhash64(s))


def root(tree: Column) -> Column:
    """32 hex digits that are equal for equal texts only."""
    return F.md5(F.concat_ws("/", tree["digest"], F.transform(section_hashes(tree), lambda h: F.hex(h))))


def fingerprint(tree: Column) -> Column:
    """The tree as text: the root, then the leaves in hex, with `/` before each paragraph."""
    word = lambda leaf: F.lpad(F.hex(leaf.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")
    return F.concat(root(tree), F.array_join(F.transform(tree["paragraphs"], lambda p: F.concat(F.lit("/"), F.array_join(F.transform(p, word), ""))), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of common leaves of two trees (Dice coefficient of their distinct leaves), 1 for equal texts only."""
    left, right = F.array_distinct(F.flatten(a["paragraphs"])), F.array_distinct(F.flatten(b["paragraphs"]))
    share = 2.0 * F.size(F.array_intersect(left, right)) / (F.size(left) + F.size(right))
    return F.when(a["digest"] == b["digest"], 1.0).otherwise(F.least(share, F.lit(0.999999)))


def edited_paragraphs(a: Column, b: Column) -> Column:
    """1-based numbers of the paragraphs that differ; sections with equal hashes are not looked into."""
    ours, theirs = section_hashes(a), section_hashes(b)
    numbers = F.sequence(F.lit(1), F.greatest(F.size(ours), F.size(theirs)))
    sections = F.filter(numbers, lambda i: ~F.get(ours, i - 1).eqNullSafe(F.get(theirs, i - 1)))
    lines = F.flatten(F.transform(sections, lambda i: F.sequence((i - 1) * SECTION_LINES + 1, i * SECTION_LINES)))
    return F.filter(lines, lambda i: ~F.get(a["paragraphs"], i - 1).eqNullSafe(F.get(b["paragraphs"], i - 1)))


def _block(bounds: list[int], key: Column) -> Column:
    """Number of the last bound not above `key`, by binary search."""
    values, steps = F.lit(bounds), [1 << k for k in reversed(range(max(1, (len(bounds) - 1).bit_length())))]
    further = lambda at, step: F.when((at + step < len(bounds)) & (F.get(values, at + step) <= key), at + step).otherwise(at)
    return F.aggregate(F.lit(steps), F.lit(0), further)


def with_next(docs: DataFrame, key: str, carried: list[str], out: str = "next") -> DataFrame:
    """Add `out`: struct of the `carried` columns of the row with the next larger `key`; the last row gets the first.

    Rows are dealt into ranges of the integer `key`. Each range starts at a key that exists, so
    the row there is also sent to the range before, and no task needs more than its
    own range. Null keys come first; ties are ordered by the carried columns.
    """
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), docs.rdd.getNumPartitions())
    cuts = docs.select(place.alias("k")).agg(
        F.min("k").alias("least"), F.percentile_approx("k", [i / parts for i in range(1, parts)] or [0.5], 100 * parts).alias("cuts")
    ).first()
    if cuts["least"] is None:
        kind = F.struct(*[F.col(c) for c in carried])
        return docs.withColumn(out, kind)
    bounds = sorted({cuts["least"], *cuts["cuts"]})
    own = F.struct(_block(bounds, place).alias("block"), F.lit(False).alias("lent"))
    before = F.struct(F.pmod(_block(bounds, place) - 1, F.lit(len(bounds))).alias("block"), F.lit(True).alias("lent"))
    homes = F.when(place.isin(bounds), F.array(own, before)).otherwise(F.array(own))
    rows = docs.select(*docs.columns, F.inline(homes))
    order = Window.partitionBy("block").orderBy("lent", place, *carried)
    rows = rows.withColumn(out, F.lead(F.struct(*carried)).over(order))
    return rows.filter(~F.col("lent")).drop("block", "lent")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it.

    The edit replaces the last quarter of a text's characters by the first as many
    of the next document's. Returns doc_id, n_chars, edited_sha256, both
    fingerprints, and how alike the fingerprint is to the edited text's
    (`near_edited`) and to the next document's (`near_next`).
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(docs.withColumn("tree", merkle_tree(F.col("text"))), "doc_id", ["text", "tree"])
    n = F.char_length("text")
    tail = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - tail), F.substring(F.col("next.text"), F.lit(1), tail))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "tree", F.col("next.tree").alias("next_tree"), edited.alias("edited"))
    rows = rows.withColumn("edited_tree", merkle_tree(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("tree")).alias("fingerprint"), fingerprint(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("tree"), F.col("edited_tree")).alias("near_edited"),
        likeness(F.col("tree"), F.col("next_tree")).alias("near_next"),
        edited_paragraphs(F.col("tree"), F.col("edited_tree")).alias("edited_paragraphs"),
    )
