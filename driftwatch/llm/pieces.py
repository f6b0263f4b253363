"""SentencePiece encoding and decoding of whole texts with a shared-prefix Viterbi search.

White space becomes the mark `▁`, and no piece reaches over the end of a marked
word, so each distinct word is encoded once. The words of a batch are sorted: that
is the depth-first order of their trie, and the forward states of a common prefix
are kept from one word to the next. A state holds the best way to cut a prefix. For
unigram models that is the largest sum of scores; for merge-based (BPE) models a
piece may follow another only if merging their joint text keeps them apart, which
leaves the one cut that merging would give.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.common import prepare, table

MARK = "▁"
CACHED_WORDS = 200_000  # words of each of two generations
CACHED_PAIRS = 500_000
MODEL = "piece_bpe_32k.model"
_MARKED = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceModel:
    """Pieces and scores of a SentencePiece model file whose normaliser keeps text as it is."""

    def __init__(self, path: str, merges: bool = True):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(model.id_to_piece(i)[1:-1], 16): i for i in range(size) if model.is_byte(i)}
        ends: dict[str, set[int]] = {}
        for piece in self.ids:
            ends.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths = {end: sorted(n, reverse=True) for end, n in ends.items()}  # lengths of the pieces with these last characters
        self.merges = merges
        self.unknown = model.unk_id()
        self.texts = [b""] * size
        for piece, i in self.ids.items():
            self.texts[i] = piece.replace(MARK, " ").encode()
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])
        self.coded = {piece: i.to_bytes(4, "little") for piece, i in self.ids.items()}
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.tails: dict[str, list[int]] = {}

    def merged(self, text: str) -> list[str]:
        """Pieces that repeated merging gives: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not scored:
                break
            at = min(scored)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two pieces as they are; an empty `before` asks for the piece alone."""
        known = self.pairs.get((before, piece))
        if known is None:
            known = self.merged(before + piece) == ([before, piece] if before else [piece])
            if len(self.pairs) > CACHED_PAIRS:
                self.pairs.clear()
            self.pairs[before, piece] = known
        return known

    def lengths_at(self, tail: str) -> list[int]:
        """Lengths of the pieces that may end in a word at these up to three characters, the longest first."""
        known = self.tails.get(tail)
        if known is None:
            known = [n for i in range(len(tail)) for n in self.lengths.get(tail[i:], ())]
            if len(self.tails) > CACHED_PAIRS:
                self.tails.clear()
            self.tails[tail] = known
        return known

    def learn(self, words: set[str]) -> None:
        """Encode the words not known yet, in sorted order with shared forward states.

        A full cache becomes the older generation, from which words still in use are taken over.
        """
        if len(self.words) > CACHED_WORDS:
            self.words, self.older = {}, self.words
        for word in words.difference(self.words).intersection(self.older):
            self.words[word] = self.older[word]
        states: list[tuple[float, int, str]] = [(0.0, 0, "")]  # by prefix length: score, start of the last piece, the piece
        last = ""
        for word in sorted(words.difference(self.words)):
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            del states[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                states.append(self._state(states, word, end))
            last = word
            self.words[word] = self._ids(word, states)

    def _state(self, states: list[tuple[float, int, str]], word: str, end: int) -> tuple[float, int, str]:
        best = None
        for length in self.lengths_at(word[max(0, end - 3):end]):
            start = end - length
            if start < 0:
                continue
            piece = word[start:end]
            score = self.scores.get(piece)
            if score is None:
                continue
            before = states[start]
            if self.merges:
                if self.may_follow(before[2], piece):
                    return before[0] + score, start, piece  # merging gives a prefix one cut only
            elif best is None or before[0] + score > best[0]:
                best = (before[0] + score, start, piece)
        # A character without a piece is spelt in bytes; nothing merges with it.
        return best or (states[end - 1][0] - 100.0, end - 1, "")

    def _ids(self, word: str, states: list[tuple[float, int, str]]) -> bytes:
        found: list[bytes] = []
        end = len(word)
        while end:
            _, start, piece = states[end]
            found.append(self.coded[piece] if piece else self._spelt(word[start:end]))
            end = start
        return b"".join(reversed(found))

    def _spelt(self, char: str) -> bytes:
        return b"".join(self.bytes.get(b, self.unknown).to_bytes(4, "little") for b in char.encode("utf-8", "surrogatepass"))

    @staticmethod
    def marked(text: str | None) -> list[str]:
        """The marked words of a text, in order."""
        return _MARKED.findall(MARK + text.replace(" ", MARK)) if text else []

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the blank that marks its start."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


_MODELS: dict[tuple[str, bool], PieceModel] = {}  # kept between the tasks of a Python worker


def _model(path: str, merges: bool) -> PieceModel:
    if (path, merges) not in _MODELS:
        _MODELS[path, merges] = PieceModel(path, merges)
    return _MODELS[path, merges]


def encode(text: Column, path: str, merges: bool = True) -> Column:
    """Piece ids (array of int) of a string column; null and empty texts have none.

    `path` names a model file that every executor can open; `merges` says that it was
    trained by merging (BPE) rather than as a unigram model.
    """
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(path, merges)
        for batch in batches:
            texts = [model.marked(t) for t in batch.to_pylist()]
            model.learn(set().union(*texts))
            found = [b"".join(map(model.words.__getitem__, words)) for words in texts]
            ends = np.cumsum([0, *(len(f) // 4 for f in found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(found), "<i4")))

    encode_batches.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(encode_batches, "array<int>")(text)


def decode(ids: Column, path: str) -> Column:
    """The texts of an array column of piece ids; bytes that form no character become the replacement character."""
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = _model(path, True)
        for batch in batches:
            flat, ends = batch.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *(n or 0 for n in batch.value_lengths().to_pylist())])
            yield pa.array([model.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())

    decode_batches.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(decode_batches, "string")(ids)


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every whole document: doc_id, n_pieces, ids, restored.

    `restored` says that decoding the ids gives the text back; only texts that hold
    the mark `▁` themselves are not restored, as it stands for a blank.
    """
    prepare(spark)
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = docs.withColumn("ids", encode(F.col("text"), default_model()))
    return found.select(
        "doc_id", F.size("ids").alias("n_pieces"), "ids", (decode(F.col("ids"), default_model()) == F.col("text")).alias("restored")
    )
