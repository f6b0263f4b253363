"""Finding passages of benchmark items in documents with Wu-Manber multi-pattern search.

The patterns are all windows of `size` consecutive words of the items. The search looks
at the last words of a window's place in the text: a shift table tells from such a
block how far the place can move before any pattern fits, which skips most words of
clean texts. Where the shift is zero, a hash of the place selects the patterns to
compare, and the comparison is on the words themselves. Many stretches of a batch of
texts are searched side by side.

Benchmarks are sent to the tasks in parts of a fixed size; each part reads the
documents once, and the findings are joined per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.common import prepare, table

SIZE = 10
BLOCK = 3  # words of a shift table's key
STRETCH = 256  # places that are searched one after the other
PART_BYTES = 16 << 20  # item texts sent to every task at a time
SLICE_BYTES = 1 << 20  # text split into words at a time
MATCHES_AT_ONCE = 1 << 20
FACTOR = 0x9E3779B97F4A7C15  # odd, for multiplicative hashing

# Letters A-Z in lower case; what stands between words becomes a blank.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The lower-case words of a text, some at a time."""
    data = (text or "").encode()
    start = 0
    while start < len(data):
        some = data[start:start + SLICE_BYTES].translate(_WORD_BYTES)
        if start + SLICE_BYTES < len(data):
            cut = some.rfind(b" ") + 1
            if not cut:  # one very long word
                cut = next((i for i in range(start + SLICE_BYTES, len(data)) if _WORD_BYTES[data[i]] == 0x20), len(data)) - start
                some = data[start:start + cut].translate(_WORD_BYTES)
            some = some[:cut]
        start += len(some)
        yield some.split()


def _hash(codes: np.ndarray, at: np.ndarray, words: int) -> np.ndarray:
    """Hash of the `words` codes from each position on."""
    found = np.zeros(len(at), np.uint64)
    for i in range(words):
        found = (found ^ codes[at + i].astype(np.uint64)) * np.uint64(FACTOR)
        found ^= found >> np.uint64(29)
    return found


class Windows:
    """All windows of one length in the items' texts, and their shift table.

    `codes` holds the items' words one text after the other; `starts` are the windows'
    places in it.
    """

    def __init__(self, codes: np.ndarray, starts: np.ndarray, texts: np.ndarray, size: int):
        hashes = _hash(codes, starts, size)
        order = np.argsort(hashes, kind="stable")
        self.codes, self.size, self.block = codes, size, min(BLOCK, size)
        self.hashes, self.starts, self.texts = hashes[order], starts[order], texts[order]
        # A block that ends d words before the end of some window allows to move on by d at most.
        self.bits = np.uint64(64 - max(10, int(len(starts) * 4).bit_length()))
        self.shifts = np.full(1 << 64 - int(self.bits), size - self.block + 1, np.int64)
        for d in range(size - self.block, -1, -1):
            self.shifts[_hash(codes, starts + size - self.block - d, self.block) >> self.bits] = d

    def places(self, text: np.ndarray) -> np.ndarray:
        """Places in `text` (word codes) at which the end of a window may match."""
        at = np.arange(0, max(len(text) - self.size + 1, 0), STRETCH)
        ends = np.minimum(at + STRETCH, len(text) - self.size + 1)
        found = [at[:0]]
        while len(at):
            shift = self.shifts[_hash(text, at + self.size - self.block, self.block) >> self.bits]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, ends = at[at < ends], ends[at < ends]
        return np.concatenate(found)

    def matches(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Places at which a window occurs, each with the number of a text that has the window."""
        places = self.places(text)
        hashes = _hash(text, places, self.size)
        first, last = (np.searchsorted(self.hashes, hashes, side) for side in ("left", "right"))
        places, first, n = places[last > first], first[last > first], (last - first)[last > first]
        for some in np.split(np.arange(len(n)), np.flatnonzero(np.diff(n.cumsum() // MATCHES_AT_ONCE, prepend=0))):
            place = np.repeat(places[some], n[some])
            window = np.repeat(first[some] - n[some].cumsum() + n[some], n[some]) + np.arange(len(place))
            same = np.ones(len(place), bool)
            for i in range(self.size):
                same &= text[place + i] == self.codes[self.starts[window] + i]
            yield place[same], self.texts[window[same]]


class Patterns:
    """The windows of some items: of `size` words, and whole texts that are shorter."""

    def __init__(self, items: list[tuple], size: int):
        self.words: dict[bytes, int] = {}
        same: dict[bytes, list] = {}
        for item, text in items:
            codes = [self.words.setdefault(w, len(self.words) + 1) for some in words_of(text) for w in some]
            if codes:
                same.setdefault(np.array(codes, np.int32).tobytes(), []).append(item)
        self.items = list(same.values())  # of each distinct text
        texts = [np.frombuffer(t, np.int32) for t in same]
        codes = np.concatenate([np.zeros(0, np.int32), *texts])
        lengths = np.array([len(t) for t in texts], np.int64)
        begins = lengths.cumsum() - lengths
        self.windows = []
        for length in np.unique(np.minimum(lengths, size)).tolist():
            chosen = np.flatnonzero(np.minimum(lengths, size) == length)
            n = lengths[chosen] - length + 1
            starts = np.repeat(begins[chosen] - n.cumsum() + n, n) + np.arange(n.sum())
            self.windows.append(Windows(codes, starts, np.repeat(chosen, n), length))

    def coded(self, text: str | None) -> np.ndarray:
        """Numbers of a text's words; 0 for words of no item."""
        parts = [np.fromiter((self.words.get(w, 0) for w in some), np.int32, len(some)) for some in words_of(text)]
        return np.concatenate([np.zeros(0, np.int32), *parts])


def _search(patterns: Broadcast, kinds: list[pa.DataType]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Patterns = patterns.value
        for batch in batches:
            texts = [known.coded(t) for t in batch.column("text").to_pylist()]
            lengths = np.array([len(t) for t in texts])
            # A word of no item between two texts keeps windows inside each.
            text = np.concatenate([x for t in texts for x in (t, [0])]).astype(np.int32)
            begins = (lengths + 1).cumsum() - lengths - 1
            edges = np.zeros(len(text) + 1, np.int64)
            found: list[set[int]] = [set() for _ in texts]
            for windows in known.windows:
                for place, item in windows.matches(text):
                    np.add.at(edges, place, 1)
                    np.add.at(edges, place + windows.size, -1)
                    pairs = np.unique((np.searchsorted(begins, place, "right") - 1) * len(known.items) + item)
                    for pair in pairs.tolist():
                        found[pair // len(known.items)].add(pair % len(known.items))
            turns = np.flatnonzero(np.diff(edges.cumsum() > 0, prepend=False)).reshape(-1, 2)
            row = np.searchsorted(begins, turns[:, 0], "right") - 1
            spans: list[list[dict]] = [[] for _ in texts]
            for r, (start, end) in zip(row.tolist(), (turns - begins[row, None]).tolist()):
                spans[r].append({"start": start, "end": end})
            items = [list({i for t in f for i in known.items[t] if i is not None}) for f in found]
            columns = [pa.array(c, k) for c, k in zip((lengths, spans, items), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["doc_id", "digest", "n_words", "spans", "items"])

    return search


def find_passages(docs: DataFrame, items: DataFrame, size: int = SIZE) -> DataFrame:
    """Where (doc_id, text) rows repeat `size` consecutive words of (item_id, text) rows.

    Columns: doc_id, n_words, spans (first and past-the-end numbers of the words that lie
    in a repeated window, in order), items (ids of the items with such windows, each
    once). An item of fewer words is one window; one without words is none. Words are
    runs of ASCII letters and digits and all characters beyond ASCII, in lower case.
    Null texts have no words. Repeated rows stay; items with one id count as one; words
    repeated from items without an id are in the spans, but no item stands for them.
    """
    spark = docs.sparkSession
    prepare(spark)
    items = items.select("item_id", "text").distinct()
    bytes_ = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-bytes_ // PART_BYTES) or 1
    # Searches of several parts are joined by id and text, on which alone they depend.
    rows = docs.select("doc_id", "text", (F.md5("text") if parts > 1 else F.lit("")).alias("digest"))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    kind = items.schema["item_id"].dataType
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, digest string, n_words long, spans array<struct<start: long, end: long>>, items array<{kind.simpleString()}>"
    found = []
    for part in range(parts):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        patterns = Patterns(list(zip(*(some.column(c).to_pylist() for c in ("item_id", "text")))), size)
        search = _search(spark.sparkContext.broadcast(patterns), [pa.int64(), span, pa.list_(some.schema.field("item_id").type)])
        found.append(rows.select("doc_id", "digest", "text").mapInArrow(search, schema))
    if parts == 1:
        return found[0].drop("digest")
    others = reduce(DataFrame.unionByName, found[1:]).filter(F.size("spans") > 0)
    others = others.groupBy(F.col("doc_id").alias("id"), F.col("digest").alias("text_digest")).agg(
        F.flatten(F.collect_set("spans")).alias("more_spans"), F.flatten(F.collect_set("items")).alias("more_items")
    )
    joined = found[0].join(others, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("text_digest")), "left")
    both = lambda a, b: F.array_distinct(F.concat(a, F.coalesce(b, F.filter(a, lambda _: F.lit(False)))))
    return joined.select("doc_id", "n_words", _united(both("spans", "more_spans")).alias("spans"), both("items", "more_items").alias("items"))


def _united(spans: Column) -> Column:
    """Spans in order, those that overlap or touch made one."""
    return F.aggregate(
        F.array_sort(spans), F.filter(spans, lambda _: F.lit(False)),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"]),
            F.concat(
                F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))),
                F.array(F.struct(F.try_element_at(done, F.lit(-1))["start"].alias("start"), F.greatest(F.try_element_at(done, F.lit(-1))["end"], s["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with how much of it repeats benchmark items, ten words at a time.

    Columns: doc_id, n_words, n_hit (words in repeated windows), n_items, items_sha256 (of
    the items' ids, sorted as strings and joined by commas), contaminated.
    """
    found = find_passages(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
