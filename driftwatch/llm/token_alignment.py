"""Aligning two tokenizers' cuts of the same texts, and how often the corpus links their ids.

Both tokenizers cut a text at byte offsets. Where both cut, a group of tokens ends.
The two sorted lists of offsets of a batch of texts are merged along the merge path:
binary searches on equally spaced diagonals cut the path into pieces of equal work,
whatever the lengths of the texts. All pieces advance side by side, each emitting the
pairs of tokens that overlap; neighbouring overlaps, also those on both sides of a
piece's edge, are then stitched into groups.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.common import prepare, stored, table

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
PIECE_STEPS = 64  # token ends that one piece of the merge path passes
LINKS_AT_ONCE = 1 << 20  # links expanded at a time
PAIRS_AT_ONCE = 4_000_000  # id pairs sent to every task at a time, 16 bytes each
TEXTS_BYTES = 1 << 20  # texts tokenised at a time, but for single longer ones
# How byte-level tokenizers split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COLUMNS = ["a", "b", "a_sizes", "b_sizes"]
SIZES = ["n_a", "n_b", "n_groups"]
SUMS = ["n_links", "n_best", "count_sum"]
ID_BITS = 20  # a row in its batch and two ids share one 64-bit key
ID, PAIR = (1 << ID_BITS) - 1, (1 << 2 * ID_BITS) - 1


# ---------------------------------------------------------------------------
# Tokenizers: ids of texts and the bytes of each id
# ---------------------------------------------------------------------------

class ByteTokens:
    """A byte-level BPE tokenizer of the tokenizers library; special tokens are plain text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        # Bytes without a printable character of their own stand for themselves from U+0100 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        other = [b for b in range(256) if b not in plain]
        value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
        special = {t["content"] for t in model["added_tokens"]}
        ranks = {bytes(value[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.texts = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.texts[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(f" {t}") for t in texts]


class PieceTokens:
    """A SentencePiece model, which puts a blank before the text by itself."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.texts = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


@cache
def _tokenizers(byte_path: str, piece_path: str) -> tuple[ByteTokens, PieceTokens]:
    """Loaded once in a Python worker."""
    return ByteTokens(byte_path), PieceTokens(piece_path)


# ---------------------------------------------------------------------------
# Merging token ends
# ---------------------------------------------------------------------------

def path_points(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of `a` are among the first d values of the merged lists, for each diagonal d; ties take `a` first."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while np.any(low < high):
        open_, middle = low < high, (low + high) // 2
        # a[middle] is among the first d values if at most d - 1 - middle of b come before it.
        inside = a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonals - 1 - middle, 0, len(b) - 1)]
        low, high = np.where(open_ & inside, middle + 1, low), np.where(open_ & ~inside, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of overlapping tokens in path order, given the tokens' ends; both lists end at the same offset."""
    total = len(a) + len(b)
    first = np.arange(0, total, steps)
    i = path_points(a, b, first)
    j = first - i
    found = np.full((2, len(first), steps), -1, np.int64)
    before = np.concatenate([[-1], a])  # the end of the token before a[i]
    ends_a, ends_b = np.append(a, a[-1] + 1), np.append(b, b[-1] + 1)
    for step in range(steps):
        if total - first[-1] == step:  # the last piece may be shorter
            first, i, j = first[:-1], i[:-1], j[:-1]
            if not len(first):
                break
        here = before[i] != ends_b[j]  # else b[j] ended where a[i] begins
        found[0, :len(i), step] = np.where(here, i, -1)
        found[1, :len(i), step] = j
        takes_a = ends_a[i] <= ends_b[j]
        i, j = i + takes_a, j + ~takes_a
    kept = found[0].ravel() >= 0
    return found[0].ravel()[kept], found[1].ravel()[kept]


def group_sizes(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each side in every group, given the tokens' ends."""
    if not len(a):
        return np.zeros((2, 0), np.int64)
    i, j = overlaps(a, b)
    fresh = np.append(True, (np.diff(i) > 0) & (np.diff(j) > 0))  # shares no token with the overlap before it
    group = np.cumsum(fresh) - 1
    first_a, first_b = np.append(True, np.diff(i) > 0), np.append(True, np.diff(j) > 0)
    return np.bincount(group[first_a], minlength=group[-1] + 1), np.bincount(group[first_b], minlength=group[-1] + 1)


def _joined(ids: np.ndarray, texts: list[bytes]) -> bytes:
    return b"".join(map(texts.__getitem__, ids.tolist()))


def _packed(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    """One binary value of so many 32-bit numbers for each of `counts`."""
    ends = pa.py_buffer(np.append(0, 4 * np.cumsum(counts)).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, ends, pa.py_buffer(values.astype("<u4"))])


def _align(byte_path: str, piece_path: str):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _tokenizers(byte_path, piece_path)
        lengths = [np.array([len(t) for t in side.texts]) for side in sides]

        def aligned(doc_ids: pa.Array, texts: list[str]) -> pa.RecordBatch:
            found = [[np.array(ids, np.int32) for ids in side.encode(texts)] for side in sides]
            for k, text in enumerate(texts):
                whole = b" " + text.encode()
                if not text or any(_joined(ids[k], side.texts) != whole for ids, side in zip(found, sides)):
                    found[0][k] = found[1][k] = np.zeros(0, np.int32)
            a, b = map(np.concatenate, found)
            a_sizes, b_sizes = group_sizes(lengths[0][a].cumsum(), lengths[1][b].cumsum())
            n_a, n_b = ([len(ids) for ids in side] for side in found)
            # Both sides cut where a text ends, so the tokens up to there tell the groups up to there.
            groups = np.diff(np.searchsorted(a_sizes.cumsum(), np.cumsum(n_a), side="right"), prepend=0)
            columns = [_packed(n_a, a), _packed(n_b, b), _packed(groups, a_sizes), _packed(groups, b_sizes)]
            return pa.RecordBatch.from_arrays([doc_ids, *columns], names=["doc_id", *COLUMNS])

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            start, size = 0, 0
            for k, text in enumerate(texts):
                size += len(text)
                if size >= TEXTS_BYTES or k == len(texts) - 1:
                    yield aligned(batch.column(0).slice(start, k + 1 - start), texts[start:k + 1])
                    start, size = k + 1, 0

    return align


def align_texts(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Tokens of both tokenizers for (doc_id, text) rows, and the groups in which they cover the same bytes.

    Columns: doc_id; a and b, the ids that the byte-level tokenizer gives for a blank
    and the text, and those of the piece model; a_sizes and b_sizes, how many of them
    each group takes in turn. All four are binary: unsigned little-endian 32-bit
    numbers. Null and empty texts, and texts that the tokens of either side do not
    spell in full, have none. Repeated rows stay, other columns go. The paths name
    files that every executor can open.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(_align(byte_tokenizer, piece_model), f"doc_id {kind}, " + ", ".join(f"{c} binary" for c in COLUMNS))


# ---------------------------------------------------------------------------
# Links between ids
# ---------------------------------------------------------------------------

def _numbers(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a packed column, and how many each row has."""
    values = batch.column(name).to_pylist()
    return np.frombuffer(b"".join(values), "<u4").astype(np.int64), np.array([len(v) // 4 for v in values], np.int64)


def links(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every pair of tokens in a common group, some at a time: row in the batch and ids as one key, and times."""
    (a, _), (b, _), (n_a, groups), (n_b, _) = (_numbers(batch, c) for c in COLUMNS)
    row = np.repeat(np.arange(batch.num_rows), groups) << 2 * ID_BITS
    from_a, from_b, pairs = n_a.cumsum() - n_a, n_b.cumsum() - n_b, n_a * n_b
    long = pairs > LINKS_AT_ONCE
    cut = np.diff(pairs.cumsum() // LINKS_AT_ONCE, prepend=0) > 0
    cut[1:] |= long[:-1]
    for first, last in pairwise([0, *np.flatnonzero(cut), len(pairs)]):
        if first == last:
            continue
        if long[first]:  # on its own: each of its ids once
            ids_a, times_a = np.unique(a[from_a[first]:from_a[first] + n_a[first]], return_counts=True)
            ids_b, times_b = np.unique(b[from_b[first]:from_b[first] + n_b[first]], return_counts=True)
            for i, times in zip(ids_a, times_a):
                yield row[first] | i << ID_BITS | ids_b, times * times_b
        else:
            group = np.repeat(np.arange(first, last), pairs[first:last])
            nth = np.arange(len(group)) - np.repeat(pairs[first:last].cumsum() - pairs[first:last], pairs[first:last])
            keys = a[from_a[group] + nth // n_b[group]] << ID_BITS | b[from_b[group] + nth % n_b[group]]
            yield row[group] | keys, np.ones(len(group), np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of this task that link each pair of ids, in one part for every PAIRS_AT_ONCE pairs."""
    keys, counts = np.zeros((2, 0), np.int64)
    for batch in batches:
        found = [np.unique(k) for k, _ in links(batch)]
        if found:
            found = np.unique(np.concatenate(found)) & PAIR
            where, inverse = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(inverse, np.concatenate([counts, np.ones(len(found))]), len(where)).astype(np.int64)
            keys = where
        if len(keys) > PAIRS_AT_ONCE:
            yield _pair_rows(keys, counts)
            keys, counts = np.zeros((2, 0), np.int64)
    yield _pair_rows(keys, counts)


def _pair_rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (keys >> ID_BITS, keys & ID, counts)], names=["a", "b", "documents"])


def pair_documents(aligned: DataFrame) -> DataFrame:
    """How many rows of `align_texts` link each pair of ids: a, b, documents, best.

    `best` says that no other id of the second side is linked with `a` in more rows.
    Tasks count their own rows first, so a common pair is shuffled once per task.
    """
    counts = aligned.select(*COLUMNS).mapInArrow(_count_pairs, "a long, b long, documents long")
    counts = counts.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def groups_text(batch: pa.RecordBatch) -> list[str]:
    """Each row's groups as ids of both sides: `a1,a2|b1;a3|b2,b3`."""
    (a, in_a), (b, in_b), (n_a, _), (n_b, _) = (_numbers(batch, c) for c in COLUMNS)
    # Tokens in the order of the text, those of a group's first side before the others.
    place_a = np.arange(len(a)) + np.repeat(n_b.cumsum() - n_b, n_a)
    place_b = np.arange(len(b)) + np.repeat(n_a.cumsum(), n_b)
    codes = np.empty(len(a) + len(b), np.int64)
    codes[place_a], codes[place_b] = a * 3, b * 3
    codes[place_a[n_a.cumsum() - 1]] += 1
    codes[place_b[n_b.cumsum() - 1]] += 2
    known, codes = np.unique(codes, return_inverse=True)
    words = [f"{k // 3}{',|;'[k % 3]}" for k in known.tolist()]
    ends = np.append(0, np.cumsum(in_a + in_b)).tolist()
    return ["".join(map(words.__getitem__, codes[i:j].tolist()))[:-1] for i, j in pairwise(ends)]


def _weigh(pairs: Broadcast, last: bool):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, documents, best = pairs.value
        for batch in batches:
            sums = np.array([batch.column(c).to_numpy() for c in SUMS])
            for found, times in links(batch):
                row, found = found >> 2 * ID_BITS, found & PAIR
                at = np.searchsorted(keys[:-1], found)
                times = times * (keys[at] == found)
                for total, values in zip(sums, (times, times * best[at], times * documents[at])):
                    total += np.bincount(row, values, batch.num_rows).astype(np.int64)
            columns = {"doc_id": batch.column("doc_id")}
            if last:
                sizes = [_numbers(batch, c)[1] for c in ("a", "b", "a_sizes")]
                columns |= dict(zip(SIZES, map(pa.array, sizes)))
            else:
                columns |= {c: batch.column(c) for c in COLUMNS}
            columns |= dict(zip(SUMS, map(pa.array, sums)))
            columns |= {"groups": pa.array(groups_text(batch), pa.string())} if last else {}
            yield pa.RecordBatch.from_pydict(columns)

    return weigh


def weigh_links(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rows of `align_texts` described, and their links weighed by `pair_documents`.

    Columns: doc_id, n_a, n_b (tokens), n_groups, n_links (pairs of tokens in a common
    group), n_best (those whose pair is a best one), count_sum (documents with the pair,
    over all links), groups (as `groups_text`). `pairs` goes to all tasks in parts of
    PAIRS_AT_ONCE; for each further part the rows are read once more.
    """
    spark = aligned.sparkSession
    parts = -(-pairs.count() // PAIRS_AT_ONCE) or 1
    found = aligned.withColumns({c: F.lit(0).cast("long") for c in SUMS})
    kind = found.schema["doc_id"].dataType.simpleString()
    described = f"doc_id {kind}, " + ", ".join(f"{c} long" for c in SIZES + SUMS) + ", groups string"
    for part in range(parts):
        some = pairs.filter(F.pmod(F.xxhash64("a", "b"), F.lit(parts)) == part).toArrow()
        a, b, documents, best = (some.column(c).to_numpy() for c in ("a", "b", "documents", "best"))
        order = np.argsort(keys := a << ID_BITS | b)
        # The last key is no pair's; it takes what is larger than all others.
        columns = np.append(keys[order], -1), np.append(documents[order], 0), np.append(best[order], False)
        last = part == parts - 1
        found = found.mapInArrow(_weigh(spark.sparkContext.broadcast(columns), last), described if last else found.schema)
        found = found if last else stored(found, "weighed", "zstd")
    return found


def default_tokenizers() -> tuple[str, str]:
    """The byte-level tokenizer and the piece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_MODEL)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' ids correspond in every whole document.

    The columns of `weigh_links`, with groups_sha256 (empty without tokens) for the groups.
    """
    aligned = stored(align_texts(table(spark, tables_dir, "documents"), *default_tokenizers()), "aligned", "zstd")
    found = weigh_links(aligned, stored(pair_documents(aligned), "pairs"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
