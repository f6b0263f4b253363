"""Packing token ids of documents into training sequences by minimum bin slack.

Documents are tokenised where they are read. Whole windows of a long document
become sequences of their own; the remainders wait in a bounded pool, grouped by
length. Each further window starts from the longest remainder and is filled by a
subset-sum search over the pool's lengths: a bitset holds every reachable total,
and walking it backwards gives how many pieces of each length to take. What little
is still free is filled by cutting one more piece.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.common import prepare, table

CAPACITY = 4096
END_ID = 2
POOL = 2048  # remainders waiting in a task before windows are packed
OUTPUT_BYTES = 16 << 20
CACHED_WORDS = 50_000  # words of each of two generations
TOKENIZER = "word_bpe_49k.json"

SCHEMA = "doc_id {}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class FastWords:
    """Ids of plain words for BPE tokenizers that lower-case text and mark the ends of words.

    The merges run in tiktoken, many words at a call; a zero byte stands for the mark. Only
    words of Latin letters, digits and signs are plain: for those, Unicode versions and
    normal forms make no difference.
    """

    PLAIN = r"^[\x21-\x7e\x{a1}-\x{24f}]+$"

    def __init__(self, model: dict):
        import regex
        import tiktoken

        vocabulary, end = model["model"]["vocab"], model["model"]["end_of_word_suffix"]
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        value = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
        ranks = {bytes(value[c] for c in t.removesuffix(end)) + b"\0" * t.endswith(end): i for t, i in vocabulary.items()}
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\x00 ]+\x00", mergeable_ranks=ranks, special_tokens={})
        self.piece = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.ends = np.array([t.endswith(b"\0") for t, _ in sorted(ranks.items(), key=lambda x: x[1])])

    @staticmethod
    def fits(model: dict) -> bool:
        """Whether the file is of the kind that this class knows: ids in the order of the merges, after 512 single bytes."""
        bpe, steps = model["model"], (model.get("normalizer") or {}).get("normalizers", [])
        merges = [m.split(" ") if isinstance(m, str) else m for m in bpe.get("merges", [])]
        return (
            bpe.get("end_of_word_suffix") is not None and [n["type"] for n in steps] == ["NFC", "Replace", "Lowercase"]
            and [p["type"] for p in model["pre_tokenizer"].get("pretokenizers", [])] == ["Split", "ByteLevel"]
            and all(bpe["vocab"].get(a + b) == 512 + i for i, (a, b) in enumerate(merges))
        )

    def encode(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that stand between blanks, one after the other, and how many each word has."""
        cut = self.piece.sub("\\g<0>\0", words.lower())
        ids = np.array(self.encoding.encode_to_numpy(cut, disallowed_special=()), "<u4")
        ends = np.append(0, np.flatnonzero(self.ends[ids]) + 1)  # of the pieces
        codes = np.frombuffer(f"{cut} ".encode(), np.uint8)
        return ids, np.diff(ends[np.cumsum(codes == 0)[codes == 32]], prepend=0)


class WordTokens(dict):
    """Little-endian 32-bit ids of each white-space separated word, for tokenizers that drop white space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        self.special = [t["content"] for t in model.get("added_tokens", [])]
        self.fast = FastWords(model) if FastWords.fits(model) else None
        self.older: dict[bytes, bytes] = {}

    def learn(self, words: set[bytes]) -> None:
        """Tokenise the words not known yet, in one call.

        A full cache becomes the older generation, from which words still in use are taken over.
        """
        if len(self) > CACHED_WORDS:
            self.older = dict(self)
            self.clear()
        for word in words.difference(self).intersection(self.older):
            self[word] = self.older[word]
        new = list(words.difference(self))
        for word, found in zip(new, self.tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)):
            self[word] = np.array(found.ids, "<u4").tobytes()

    def of_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct words in any order; where those of each word begin, and how many it has.

        Plain words are tokenised together each time, which is faster than looking them up; others are learned.
        """
        plain = np.zeros(len(words), bool)
        if self.fast:
            plain |= pc.match_substring_regex(words, self.fast.PLAIN).to_numpy(zero_copy_only=False)
            for special in self.special:
                plain &= ~pc.match_substring(words, special).to_numpy(zero_copy_only=False)
        others = [w.as_buffer().to_pybytes() for w in words.filter(pa.array(~plain))]
        self.learn(set(others))
        found = [self[w] for w in others]
        ids, size = np.frombuffer(b"".join(found), "<u4"), np.zeros(len(words), np.int64)
        size[~plain] = [len(x) // 4 for x in found]
        if plain.any():
            together = pa.scalar(words.filter(pa.array(plain)), pa.list_(words.type))
            more, size[plain] = self.fast.encode(pc.binary_join(together, " ").as_py())
            ids = np.concatenate([ids, more])
        order = np.argsort(plain, kind="stable")
        first = np.empty(len(words), np.int64)
        first[order] = np.cumsum(size[order]) - size[order]
        return ids, first, size

    def of_texts(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null has none. Each distinct word is tokenised once."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
        numbered = words.flatten().dictionary_encode()
        ids, first, size = self.of_words(numbered.dictionary)
        numbers = numbered.indices.to_numpy()
        begin = 0
        for end in ends.tolist():
            own = numbers[begin:end]
            n = size[own]
            after = np.cumsum(n)
            yield ids[np.repeat(first[own] - after + n, n) + np.arange(n.sum())].tobytes()
            begin = end


_TOKENS: dict[str, WordTokens] = {}  # kept between the tasks of a Python worker


def tokens_of(path: str) -> WordTokens:
    if path not in _TOKENS:
        _TOKENS[path] = WordTokens(path)
    return _TOKENS[path]


def fullest_window(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to take so that their total comes closest to `capacity` from below.

    `lengths` counts the pieces of each length; the longest is always taken, so
    that long pieces do not pile up.
    """
    order = sorted(filter(lengths.get, lengths), reverse=True)
    taken = {order[0]: 1}
    free = capacity - order[0]
    reach, inside, steps = 1, (1 << (free + 1)) - 1, []
    for length in order:
        for _ in range(min(lengths[length] - taken.get(length, 0) * (length == order[0]), free // length)):
            wider = (reach | reach << length) & inside
            if wider == reach:
                break
            steps.append((length, reach))
            reach = wider
        if reach >> free:
            break
    total = reach.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + 1
            total -= length
    return taken


class Packer:
    """Turns documents' ids into pieces of sequences; holds at most POOL remainders and one output block."""

    def __init__(self, first_sequence: int, capacity: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.pool: dict[int, list[tuple]] = {}
        self.lengths: dict[int, int] = {}  # how many remainders of each length wait
        self.waiting = self.total = 0  # remainders, and their ids
        self.pieces: list[tuple] = []
        self.size = 0

    def add(self, doc_id, ids: bytes) -> None:
        total = len(ids) // 4
        start = 0
        while total - start >= self.capacity:
            self._close([(doc_id, start, ids[4 * start:4 * (start + self.capacity)], total)])
            start += self.capacity
        if start < total:
            self._wait((doc_id, start, ids[4 * start:], total))

    def pack(self, leave: int) -> None:
        """Pack full windows until at most `leave` remainders wait or their total no longer fills one."""
        while self.waiting > leave and self.total >= self.capacity:
            window = []
            for length, n in fullest_window(self.lengths, self.capacity).items():
                window += [self._take(length) for _ in range(n)]
            free = self.capacity - sum(len(p[2]) // 4 for p in window)
            while free:
                piece = self._take(min((k for k in self.pool if k > free), default=max(self.pool, default=0)))
                window.append(self._cut(piece, free))
                free -= len(window[-1][2]) // 4
            self._close(window)

    def finish(self) -> None:
        """Pack everything; the last tokens go to sequences whose lengths are powers of two, which need no padding."""
        self.pack(0)
        left = self.total
        while left:
            free = 1 << (left.bit_length() - 1)
            left -= free
            window = []
            while free:
                window.append(self._cut(self._take(max(self.pool)), free))
                free -= len(window[-1][2]) // 4
            self._close(window)

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.pool.setdefault(length, []).append(piece)
        self.lengths[length] = len(self.pool[length])
        self.waiting += 1
        self.total += length

    def _take(self, length: int) -> tuple:
        pieces = self.pool[length]
        piece = pieces.pop()
        self.lengths[length] = len(pieces)
        if not pieces:
            del self.pool[length], self.lengths[length]
        self.waiting -= 1
        self.total -= length
        return piece

    def _cut(self, piece: tuple, free: int) -> tuple:
        """The first `free` ids of a piece; the others wait again."""
        doc_id, start, ids, total = piece
        if len(ids) > 4 * free:
            self._wait((doc_id, start + free, ids[4 * free:], total))
        return doc_id, start, ids[:4 * free], total

    def _close(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            self.pieces.append((doc_id, start, len(ids) // 4, ids, total, self.sequence, offset))
            offset += len(ids) // 4
            self.size += len(ids) + 64
        self.sequence += 1


def _pack(path: str, end_id: int, capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = tokens_of(path)
        end = np.array([end_id], "<u4").tobytes()
        packer = Packer(TaskContext.get().partitionId() << 33, capacity)
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        kinds = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

        def flushed() -> pa.RecordBatch:
            columns = list(zip(*packer.pieces)) or [()] * len(names)
            packer.pieces, packer.size = [], 0
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

        for batch in batches:
            kinds[0] = batch.schema.field(0).type
            ids = batch.column(0).to_pylist()
            for doc_id, found in zip(ids, tokens.of_texts(batch.column(1))):
                packer.add(doc_id, found + end)
                if packer.waiting >= POOL:
                    packer.pack(POOL // 2)
                if packer.size >= OUTPUT_BYTES:
                    yield flushed()
        packer.finish()
        if packer.pieces:
            yield flushed()

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID, capacity: int = CAPACITY) -> DataFrame:
    """Cut and pack the token ids of (doc_id, text) rows into sequences of at most `capacity` ids.

    One row per piece: doc_id, start (ids of its document before it), length,
    ids (unsigned little-endian 32-bit), doc_tokens, sequence_id, offset in the
    sequence. Every document ends with `end_id`; a null or empty text is that id
    alone. Every sequence is full but for the last few of a task, whose lengths are
    powers of two. Repeated rows are packed each for itself. `tokenizer` names a
    file of the tokenizers library that every executor can open and that ignores
    white space. Nothing is shuffled.
    """
    prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(_pack(tokenizer, end_id, capacity), SCHEMA.format(docs.schema["doc_id"].dataType.simpleString()))


def default_tokenizer() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """The pieces with the crc32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 4096 ids, with checksums of their ids."""
    return with_checksums(pack_documents(table(spark, tables_dir, "documents"), default_tokenizer()))
