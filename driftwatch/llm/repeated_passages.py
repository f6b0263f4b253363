"""Removing every byte that lies in a long string found anywhere else, by sorting suffixes.

A window is a string of `length` bytes. Each window has an anchor: the position
of the smallest hash among its GRAM-byte substrings. Equal windows have equal
anchors at equal places, so only suffixes that start at anchors need sorting, under
one in a hundred of all suffixes. Neighbouring windows with one anchor form a
block. Blocks with the same content are repeated as a whole; blocks that share
the anchor's bytes but differ elsewhere are compared by deep-shallow sorting of
what follows the anchor and of what precedes it, which gives the exact extent of
every match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.common import free_name, prepare, stored, table
from driftwatch.llm.deep_shallow import sort_strings

LENGTH = 400
GRAM = 64
PASSAGE_WORDS = 51  # a passage of so many words may stand in one place only
GRAM_WORDS = 10
_CODE = 4  # bytes that stand for a word
# Different blocks around one anchor that a task compares; larger groups are spread window by window.
GROUP_BLOCKS = 2000
_CHUNK = 1 << 19  # bytes hashed at once
_PLACE = np.uint64((1 << 24) - 1)

_rng = np.random.default_rng(20240301)
_BYTES = _rng.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0, 1, ... modulo 2 ** 64, at least n of them."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, _CHUNK + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hashes:
    """Hashes of all substrings of a text, from prefix sums."""

    def __init__(self, text: bytes):
        codes = _BYTES[np.frombuffer(text, np.uint8)]
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _power(_BASE, len(codes))[:len(codes)], out=self.sums[1:])
        self.back = _power(pow(_BASE, -1, 1 << 64), len(codes) + 1)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start])


def _least(keys: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of `width` neighbouring keys."""
    n = len(keys) - width + 1
    rows = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    rows[:len(keys)] = keys
    rows = rows.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def blocks_of(texts: list[bytes], length: int, gram: int) -> list[np.ndarray]:
    """Blocks of each text: columns first and last window start, anchor, anchor's hash, content's hash."""
    out: list[list[np.ndarray]] = [[] for _ in texts]
    pieces: list[tuple[int, int, bytes]] = []

    def flush() -> None:
        joined = b"".join(p[2] for p in pieces)
        if len(joined) < length:
            pieces.clear()
            return
        hashes = Hashes(joined)
        at = np.arange(len(joined) - gram + 1)
        grams = hashes.of(at, at + gram)
        anchor = (_least(grams & ~_PLACE | at.astype(np.uint64), length - gram + 1) & _PLACE).astype(np.int64)
        begins = np.cumsum([0, *(len(p[2]) for p in pieces)])
        for (number, moved, text), begin in zip(pieces, begins):
            if len(text) < length:
                continue
            own = anchor[begin:begin + len(text) - length + 1]
            first = np.flatnonzero(np.diff(own, prepend=-1)) + begin
            last = np.append(first[1:] - 1, begin + len(own) - 1)
            place = anchor[first]
            content = hashes.of(first, last + length) ^ _mixed((place - first).astype(np.uint64) << np.uint64(20) | (last - first).astype(np.uint64))
            shift = moved - begin
            out[number].append(np.stack([first + shift, last + shift, place + shift, grams[place].view(np.int64), content.view(np.int64)], axis=1))
        pieces.clear()

    size = 0
    for number, text in enumerate(texts):
        for start in range(0, max(1, len(text) - length + 1), _CHUNK - length + 1):
            piece = text[start:start + _CHUNK]
            if size + len(piece) > _CHUNK and pieces:
                flush()
                size = 0
            pieces.append((number, start, piece))
            size += len(piece)
    if pieces:
        flush()
    return [np.concatenate(parts) if parts else np.zeros((0, 5), np.int64) for parts in out]


_BLOCK = pa.struct([(n, pa.int64()) for n in ("first", "last", "anchor", "gram", "content")])
_BLOCK_SQL = "first long, last long, anchor long, gram long, content long"


def _find_blocks(length: int, gram: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = blocks_of(batch.column(1).to_pylist(), length, gram)
            offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = np.concatenate(found) if found else np.zeros((0, 5), np.int64)
            fields = [pa.array(np.ascontiguousarray(flat[:, i])) for i in range(5)]
            rows = pa.StructArray.from_arrays(fields, fields=list(_BLOCK))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, rows)], names=["text_key", "blocks"])

    return find


def _cut_strings(length: int):
    """The strings of the wanted blocks: rows (gram, content, group, place of the anchor, bytes)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (w["gram"], w["content"], w["group"], w["anchor"] - w["first"], text[w["first"]:w["last"] + length])
                for text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for w in wanted
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.binary() if i == 4 else pa.int64()) for i in range(5)],
                names=["gram", "content", "group", "place", "bytes"],
            )

    return cut


def repeated_starts(strings: list[bytes], places: list[int], length: int, gram: int) -> list[list[tuple[int, int]]]:
    """Ranges of window starts of each string that are windows of another string too.

    All strings hold the same `gram` bytes at their `places`, and a window may only
    match at the same distance from there.
    """
    n = len(strings)
    after, right = sort_strings([s[p:p + length] for s, p in zip(strings, places)], gram)
    before, left = sort_strings([s[:p][::-1] for s, p in zip(strings, places)])
    right, left = np.array(right), np.array(left)
    rank = np.empty(n, np.int64)
    rank[before] = np.arange(n)
    by_left = rank[after]  # place in the left order, by place in the right order
    out: list[list[tuple[int, int]]] = [[] for _ in strings]
    reach_right, reach_left = np.empty(n, np.int64), np.empty(n, np.int64)
    for i, number in enumerate(after):
        _spread(right, i, reach_right)
        _spread(left, by_left[i], reach_left)
        back = reach_left[by_left]
        # A window that starts s bytes before the anchor matches if s <= back and length - s <= reach_right.
        low, high = np.maximum(0, length - reach_right), np.minimum(back, places[number])
        low[i], high[i] = 1, 0
        fits = low <= high
        if not fits.any():
            continue
        change = np.zeros(length + 2, np.int64)
        np.add.at(change, low[fits], 1)
        np.add.at(change, high[fits] + 1, -1)
        covered = np.flatnonzero(np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0))
        last = len(strings[number]) - length
        for a, b in zip(covered[::2], covered[1::2]):
            first, end = places[number] - (b - 1), min(places[number] - a, last)
            if first <= end:
                out[number].append((int(first), int(end)))
    return out


def _spread(shared: np.ndarray, i: int, out: np.ndarray) -> None:
    """Common prefix of sorted string i with every other, from the prefixes of neighbours."""
    out[i] = 1 << 40
    if i + 1 < len(shared):
        out[i + 1:] = np.minimum.accumulate(shared[i + 1:])
    if i:
        out[:i] = np.minimum.accumulate(shared[i:0:-1])[::-1]


_FOUND = "gram long, content long, low long, high long"


def _found(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.int64()) for i in range(4)], names=["gram", "content", "low", "high"])


def _compare_groups(length: int, gram: int):
    """Compare the blocks of each anchor; rows arrive sorted by the anchor's hash."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found: list[tuple] = []
        for key, group in groupby(rows, itemgetter(0)):
            group = list(group)  # at most GROUP_BLOCKS
            for row, ranges in zip(group, repeated_starts([r[4] for r in group], [r[3] for r in group], length, gram)):
                found += [(key, row[1], low, high) for low, high in ranges]
            if len(found) > 50_000:
                yield _found(found)
                found = []
        yield _found(found)

    return compare


def _windows(length: int):
    """Every window of each block by its hash, for anchors with too many different blocks for one task."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for gram, content, _, place, text in zip(*(c.to_pylist() for c in batch.columns)):
                start = np.arange(len(text) - length + 1)
                key = Hashes(text).of(start, start + length)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(start), gram)), pa.array(np.full(len(start), content)), pa.array(start), pa.array(place - start), pa.array(key.view(np.int64))],
                    names=["gram", "content", "low", "back", "window"],
                )

    return windows


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[list[int]] = []
    for start, end in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    return [tuple(r) for r in out]


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after its last.

    Words are runs of anything but ASCII white space. Characters from U+3000 to U+9FFF
    each begin a word, as Chinese and Japanese put no blanks between words.
    """
    codes = np.frombuffer(text, np.uint8)
    blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
    after_blank = np.concatenate([[True], blank[:-1]])[:len(codes)]
    starts = np.flatnonzero(~blank & (after_blank | ((codes >= 0xE3) & (codes <= 0xE9))))
    blanks = np.append(np.flatnonzero(blank), len(codes))
    ends = np.minimum(blanks[np.searchsorted(blanks, starts)], np.append(starts[1:], len(codes))[:len(starts)])
    return starts, ends


def _word_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by the hashes of its words, _CODE bytes each."""
    for batch in batches:
        codes = [(Hashes(t).of(*word_bounds(t)) >> np.uint64(32)).astype("<u4").tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.binary())], names=["text_key", "bytes"])


def _text_runs(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The bytes of `text` that runs over its word codes stand for; words touched in part stay."""
    if not runs:
        return []
    starts, ends = word_bounds(text)
    words = [(-(-a // _CODE), min(b // _CODE, len(starts))) for a, b in runs]
    return [(int(starts[a]), int(ends[b - 1])) for a, b in words if a < b]


def _without_runs(batches: Iterator[pa.Array], by_words: bool) -> Iterator[pa.Array]:
    kind = pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            text = row["text"]
            runs = _merged([(r["start"], r["end"]) for r in row["runs"] or []])
            if by_words:
                runs = _text_runs(text, runs)
            edges = [0, *(x for r in runs for x in r), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append({"kept": kept, "n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(runs)})
        yield pa.array(out, kind)


def _remove(batches):
    return _without_runs(batches, by_words=False)


def _remove_words(batches):
    return _without_runs(batches, by_words=True)


for _function in (_remove, _remove_words):
    _function.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}


def remove_repeats(
    docs: DataFrame, out: str, length: int = LENGTH, gram: int = GRAM, group_blocks: int = GROUP_BLOCKS, by_words: bool = False
) -> DataFrame:
    """Add column `out`: struct(kept bytes, n_bytes, n_removed, n_spans) to rows with a `text`.

    A byte goes if a string of `length` bytes around it also starts anywhere else in
    the table, the same text included. Texts are compared as UTF-8 bytes as they came
    in, never across rows; nulls are empty. Every copy of a repeated row loses its
    repeated parts. `length` must exceed `gram`. Other columns pass unchanged.

    With `by_words`, `length` and `gram` count words: passages of `length` words go,
    whatever white space lies between the words.
    """
    prepare(docs.sparkSession)
    names = {n: free_name(docs, n) for n in ("text_key", "text_bytes", "runs")}
    raw = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    keyed = docs.withColumn(names["text_key"], F.unhex(F.md5(raw)))
    texts = keyed.select(F.col(names["text_key"]).alias("text_key"), raw.alias("bytes"))
    if by_words:
        length, gram = length * _CODE, gram * _CODE
        texts = texts.mapInArrow(_word_codes, "text_key binary, bytes binary")
    texts = texts.filter(F.length("bytes") >= length)
    found = texts.mapInArrow(_find_blocks(length, gram), f"text_key binary, blocks array<struct<{_BLOCK_SQL}>>")
    # Copies of a text become one row; their blocks are equal.
    found = stored(found.groupBy("text_key").agg(F.count(F.lit(1)).alias("copies"), F.first("blocks").alias("blocks")), "blocks")

    blocks = found.select("text_key", "copies", F.inline("blocks"))
    kinds = blocks.groupBy("gram", "content").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("text_key", "first", "last", "anchor")).alias("one")
    )
    groups = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("group"), F.sum("copies").alias("all")).filter("all > 1").select("gram", "group")
    kinds = stored(kinds.join(groups, "gram").select("gram", "content", "group", "copies", "one.*"), "block-kinds")

    wanted = kinds.filter("group > 1").groupBy("text_key").agg(F.collect_list(F.struct("gram", "content", "group", "first", "last", "anchor")).alias("wanted"))
    # One row of each text is enough: copies were counted above.
    sources = texts.join(wanted, "text_key").select("bytes", "wanted")
    strings = sources.mapInArrow(_cut_strings(length), "gram long, content long, group long, place long, bytes binary")
    strings = stored(strings.dropDuplicates(["gram", "content"]), "block-strings")
    few = strings.filter(F.col("group") <= group_blocks).repartition("gram").sortWithinPartitions("gram")
    ranges = few.mapInArrow(_compare_groups(length, gram), _FOUND)
    windows = strings.filter(F.col("group") > group_blocks).mapInArrow(_windows(length), "gram long, content long, low long, back long, window long")
    common = windows.groupBy("gram", "back", "window").agg(F.count(F.lit(1)).alias("times")).filter("times > 1")
    spread = windows.join(common, ["gram", "back", "window"]).select("gram", "content", "low", F.col("low").alias("high"))
    whole = kinds.filter("copies > 1").select("gram", "content", F.lit(0).cast("long").alias("low"), (F.col("last") - F.col("first")).alias("high"))
    repeated = whole.unionByName(ranges).unionByName(spread).groupBy("gram", "content").agg(F.collect_list(F.struct("low", "high")).alias("ranges"))

    hits = blocks.filter("copies = 1").select("text_key", "gram", "content", "first").join(repeated, ["gram", "content"])
    hits = hits.select("text_key", "first", F.inline("ranges"))
    run = F.struct((F.col("first") + F.col("low")).alias("start"), (F.col("first") + F.col("high") + length).alias("end"))
    runs = hits.groupBy("text_key").agg(F.collect_list(run).alias("runs"))
    copied = found.filter("copies > 1").select("text_key", F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(1 << 60).alias("end"))).alias("runs"))
    runs = stored(runs.unionByName(copied), "runs").toDF(names["text_key"], names["runs"])

    udf = F.arrow_udf(_remove_words if by_words else _remove, "kept binary, n_bytes long, n_removed long, n_spans long")
    return keyed.join(runs, names["text_key"], "left").withColumn(
        out, udf(F.struct(raw.alias("text"), F.col(names["runs"]).alias("runs")))
    ).drop(names["text_key"], names["runs"])


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without repeated 400-byte strings: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and the `text` that is left.

    The hash is that of the remaining bytes; `text` lacks characters cut in half.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, "found").select(
        "doc_id", "found.n_bytes", "found.n_removed", "found.n_spans", F.sha2("found.kept", 256).alias("kept_sha256"),
        _readable(F.col("found.kept")).alias("text"),
    )


def drop_repeats(docs: DataFrame) -> DataFrame:
    """`docs` with passages of over 50 words that also occur elsewhere cut out of `text`, other columns unchanged but for `n_chars`.

    Characters cut in half go too. Rows stay even if nothing of their text is left;
    null texts stay null.
    """
    found = free_name(docs, "found")
    cut = remove_repeats(docs, found, PASSAGE_WORDS, GRAM_WORDS, by_words=True)
    kept = F.when(F.col(f"{found}.n_removed") > 0, _readable(F.col(f"{found}.kept"))).otherwise(F.col("text"))
    cut = cut.withColumn("text", kept)
    if "n_chars" in docs.columns:
        changed = F.when(F.col(f"{found}.n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
        cut = cut.withColumn("n_chars", changed)
    return cut.select(*docs.columns)


def _readable(column):
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([b.decode("utf-8", "ignore") for b in batch.to_pylist()], pa.string())

    decode.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode, "string")(column)
