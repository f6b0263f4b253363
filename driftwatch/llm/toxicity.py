"""Toxicity scoring with a weighted finite-state grammar over clauses.

Words are first mapped to symbols: insult (with a learned weight), threat,
target, negation, reported speech, clause end or other. Five small transducers
read the symbols of a clause and are composed into one: reported speech and
negation rewrite an insult into a quoted or denied one, the threat transducer
joins a threat with the target after it, the target transducer marks insults
aimed at somebody, and the insult transducer turns what is left into weights. A
document's score is the logistic of its strongest clause plus a discounted sum
of the others. A word outside a matched clause never counts.

The insult lexicon is learned from labelled documents as words and word stems
that explain toxic documents and hardly occur in clean ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.common import fold, free_name, prepare, stored, table

# Function words of the grammar in English, German, French and Spanish.
TARGETS = "you your he him she her they them du dich ihr sie euch er tu te vous ton votre il elle usted ustedes tú tu él ella".split()
NEGATIONS = "not never no isn't aren't nicht kein keine nie ne pas jamais nunca ningún".split()
REPORTS = "said says called wrote quoted claimed sagte nannte schrieb dit disait appelé dijo llamó escribió".split()
THREATS = "kill hurt destroy punish töten verletzen tuer frapper matar golpear".split()

# Bounds of the training sample and the learned lexicon.
SAMPLE_TOXIC = 4000
SAMPLE_CLEAN = 8000
LEXICON_SIZE = 5000
STEM_LENGTHS = range(4, 10)
LEAST_DOCS = 3  # toxic documents a lexicon entry must explain
EXPLANATIONS = 8  # entries wanted for each toxic document
CACHED_WORDS = 100_000
CUT = 0.62  # a clause scores 0.5 at this share of the strongest entry's weight

OTHER, END, TARGET, NEGATION, REPORT, THREAT, INSULT, QUOTED, DENIED, AIMED, MENACE = range(11)
WEIGHT_STEP = 0.5  # lexicon weights are kept as INSULT plus so many steps in the word codes
_FIRST_INSULT = 16
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:|]\W*$")


@dataclass
class Transducer:
    """Deterministic weighted transducer over symbols; missing moves copy the symbol and go to `rest`."""

    moves: dict[int, dict[int, tuple[int, int, float]]]
    rest: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: int) -> tuple[int, int, float]:
        """(next state, output symbol, weight) for one input symbol."""
        return self.moves.get(state, {}).get(symbol) or (self.rest.get(state, state), symbol, 0.0)


def compose(machines: list[Transducer], symbols: int = MENACE + 1) -> tuple[list[list[int]], list[list[int]], list[list[float]]]:
    """One table machine that feeds each symbol through all `machines` in order.

    Returns next states, outputs and weights, each indexed by state and symbol;
    only states that can be reached from the joint start are built.
    """
    start = (0,) * len(machines)
    number, queue = {start: 0}, [start]
    goes, gives, weighs = [], [], []
    for joint in queue:
        rows = ([], [], [])
        for symbol in range(symbols):
            out, total, after = symbol, 0.0, []
            for machine, state in zip(machines, joint):
                state, out, weight = machine.step(state, out)
                after.append(state)
                total += weight
            if tuple(after) not in number:
                number[tuple(after)] = len(queue)
                queue.append(tuple(after))
            for row, value in zip(rows, (number[tuple(after)], out, total)):
                row.append(value)
        for table_, row in zip((goes, gives, weighs), rows):
            table_.append(row)
    return goes, gives, weighs


def _within(trigger: int, words: int, rewrites: dict[int, tuple[int, float]]) -> Transducer:
    """After `trigger`, rewrite symbols for the next `words` words of the clause."""
    moves = {s: {a: (max(0, s - 1), b, w) for a, (b, w) in rewrites.items()} for s in range(1, words + 1)}
    moves[0] = {}
    for s in moves:
        moves[s] |= {trigger: (words, trigger, 0.0), END: (0, END, 0.0)}
    return Transducer(moves, {s: max(0, s - 1) for s in moves})


REPORTED_SPEECH = _within(REPORT, 8, {INSULT: (QUOTED, -2.0), THREAT: (OTHER, 0.0)})
NEGATED = _within(NEGATION, 2, {INSULT: (DENIED, -2.0), THREAT: (OTHER, 0.0)})
THREATENING = _within(THREAT, 3, {TARGET: (MENACE, 4.0)})
TARGETED = _within(TARGET, 4, {INSULT: (AIMED, 1.0)})
INSULTING = Transducer({0: {a: (0, INSULT, 0.0) for a in (INSULT, QUOTED, DENIED, AIMED)}})
GRAMMAR = compose([REPORTED_SPEECH, NEGATED, THREATENING, TARGETED, INSULTING])


@dataclass
class ToxicityModel:
    """Learned lexicon {word followed by $, or stem: weight} and the score's offset."""

    lexicon: dict[str, float]
    offset: float = 4.0

    def code(self, word: str) -> int:
        """One byte for a white-space separated word: its symbol, or its insult weight; 0 for other words."""
        found = _WORD.findall(word)
        if not found:
            return END if _CLAUSE_END.search(word) else OTHER
        best = 0.0
        for part in found:
            weights = [self.lexicon.get(part + "$", 0.0), *(self.lexicon.get(part[:k], 0.0) for k in STEM_LENGTHS if k <= len(part))]
            best = max(best, *weights)
        if best > 0:
            return min(255, _FIRST_INSULT + round(best / WEIGHT_STEP))
        return _SYMBOLS.get(found[0], OTHER)

    def clauses(self, codes: bytes) -> list[float]:
        """Weight of each clause that matches the grammar, from the codes of its words."""
        goes, gives, weighs = GRAMMAR
        state, total, matched, out = 0, 0.0, False, []
        for code in codes:
            symbol = INSULT if code >= _FIRST_INSULT else code
            result, weight = gives[state][symbol], weighs[state][symbol]
            state = goes[state][symbol]
            if symbol == INSULT:
                total += max(0.5, (code - _FIRST_INSULT) * WEIGHT_STEP + weight)
                matched = True
            elif result == MENACE:
                total += weight
                matched = True
            if symbol == END:
                if matched:
                    out.append(total)
                total, matched = 0.0, False
        return out + [total] if matched else out

    def score(self, clauses: list[float]) -> float:
        """0 to 1 from the clause weights; a text without a matched clause gets the least score."""
        top = max(clauses, default=0.0)
        return float(1 / (1 + np.exp(self.offset - top - 0.25 * (sum(clauses) - top))))


_SYMBOLS = {w: s for s, words in ((THREAT, THREATS), (REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS)) for w in words}


class _Codes(dict):
    """Codes by word, with the end of a clause as a second code after the word."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> bytes:
        code = self.model.code(word)
        value = bytes([code, END]) if code != END and _CLAUSE_END.search(word) else bytes([code])
        if len(self) < CACHED_WORDS:
            self[word] = value
        return value


def _scorer(model):
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes = _Codes(model.value)
        calm = bytes(range(THREAT))  # codes that can't match by themselves
        for batch in batches:
            out = []
            for text in batch.to_pylist():
                read = b"".join(map(codes.__getitem__, (text or "").lower().replace("\n", " . ").split()))
                found = codes.model.clauses(read) if read.translate(None, calm) else []
                out.append({"score": codes.model.score(found), "clauses": found})
            yield pa.array(out, pa.struct([("score", pa.float64()), ("clauses", pa.list_(pa.float64()))]))

    score_batches.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return score_batches


def score(docs: DataFrame, model: ToxicityModel, out: str, text: str = "text") -> DataFrame:
    """Add column `out`: struct(score 0 to 1, clauses: weights of the matched clauses) of each whole text.

    Null and empty texts match nothing and get the least score. Other columns pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # at most LEXICON_SIZE entries
    return docs.withColumn(out, F.arrow_udf(_scorer(shared), "score double, clauses array<double>")(F.col(text)))


def _features(text: str) -> set[str]:
    words = {w for w in _WORD.findall((text or "").lower())}
    return {w + "$" for w in words} | {w[:k] for w in words for k in STEM_LENGTHS if k <= len(w)}


def _count_features(wanted) -> callable:
    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"feature": pa.array(list(counts), pa.string()), "docs": pa.array(list(counts.values()), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found = _features(text)
                counts.update(found if wanted is None else found & wanted.value)
            if len(counts) > CACHED_WORDS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    return count


def _explained(wanted) -> callable:
    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(_features(t) & wanted.value) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"features": pa.array(found, pa.list_(pa.string()))})

    return explain


def _sampled(labelled: DataFrame, toxic: int, clean: int) -> DataFrame:
    """Rows of (toxic, hash, ...) with about so many different hashes of each label, copies included."""
    labelled = labelled.filter(F.col("toxic").isin(0, 1))
    sizes = {r["toxic"]: r["n"] for r in labelled.groupBy("toxic").agg(F.approx_count_distinct("hash", 0.01).alias("n")).collect()}
    share = F.when(F.col("toxic") == 1, toxic / max(1, sizes.get(1, 0))).otherwise(clean / max(1, sizes.get(0, 0)))
    return labelled.filter(F.pmod("hash", F.lit(1_000_000)) / 1e6 < share)


def learn(labelled: DataFrame, sample_toxic: int = SAMPLE_TOXIC, sample_clean: int = SAMPLE_CLEAN) -> ToxicityModel:
    """Learn the lexicon from columns (text, toxic), on a sample of at most about the given texts of each label.

    Copies of a text count once. Candidates are words and stems found in at least
    LEAST_DOCS toxic texts and fifty times rarer in clean ones; a greedy cover
    keeps those that explain toxic texts best. Without toxic rows the lexicon is
    empty and every text gets the least score.
    """
    spark = labelled.sparkSession
    labelled = labelled.filter(F.col("text").isNotNull()).select("toxic", F.xxhash64("text").alias("hash"), "text")
    sample = stored(_sampled(labelled, sample_toxic, sample_clean).distinct(), "toxicity-sample")
    toxic, clean = (sample.filter(F.col("toxic") == y).select("text") for y in (1, 0))
    schema = "feature string, docs long"
    total = F.sum("docs").alias("docs")
    hits = toxic.mapInArrow(_count_features(None), schema).groupBy("feature").agg(total).filter(F.col("docs") >= LEAST_DOCS)
    inside = dict(hits.toPandas().itertuples(index=False))
    if not inside:
        return ToxicityModel({})
    wanted = spark.sparkContext.broadcast(frozenset(inside))
    outside = dict(clean.mapInArrow(_count_features(wanted), schema).groupBy("feature").agg(total).toPandas().itertuples(index=False))
    n_toxic, n_clean = toxic.count(), clean.count()
    rate = {f: (outside.get(f, 0) + 0.5) / (n_clean + 1) for f in inside}
    good = {f: float(np.log((n + 0.5) / (n_toxic + 1) / rate[f])) for f, n in inside.items() if outside.get(f, 0) * 50 * n_toxic <= n * n_clean}
    explained = toxic.mapInArrow(_explained(spark.sparkContext.broadcast(frozenset(good))), "features array<string>")
    lexicon = {f: good[f] for f in _cover([r["features"] for r in explained.collect()])}
    return ToxicityModel(lexicon, CUT * max(lexicon.values(), default=6.0))


def _cover(texts: list[list[str]]) -> list[str]:
    """Features that explain the most texts first, until no feature helps LEAST_DOCS texts that still want one."""
    by: dict[str, set[int]] = {}
    for i, features in enumerate(texts):
        for f in features:
            by.setdefault(f, set()).add(i)
    wants, chosen = np.full(len(texts), EXPLANATIONS), []
    gain = {f: len(ids) for f, ids in by.items()}
    while gain and len(chosen) < LEXICON_SIZE:
        best = max(gain, key=lambda f: (gain[f], -len(f), f))
        now = sum(wants[i] > 0 for i in by[best])
        if now < gain[best]:  # gains only fall, so the first that is still true is the largest
            gain[best] = now
            if now < LEAST_DOCS:
                del gain[best]
            continue
        if now < LEAST_DOCS:
            break
        chosen.append(best)
        # A stem and its longer forms match the same words, so they explain a text once.
        stem = best.rstrip("$")
        for f in [f for f in gain if f.startswith(stem) or stem.startswith(f.rstrip("$"))]:
            del gain[f]
        for i in by[best]:
            wants[i] -= 1
    return chosen


def labelled_documents(docs: DataFrame, labels: DataFrame, sample_toxic: int = SAMPLE_TOXIC, sample_clean: int = SAMPLE_CLEAN) -> DataFrame:
    """(text, toxic) of documents whose id has a label and lies outside the held-out fold 0 of 5, sampled as `learn` does.

    Labels are joined to the hashes of texts; the few sampled ids then fetch their texts,
    so no text is shuffled.
    """
    known = labels.filter(F.col("toxic").isNotNull() & (fold(F.col("doc_id"), 5) != 0)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    hashes = docs.filter(F.col("text").isNotNull()).select("doc_id", F.xxhash64("text").alias("hash")).join(known, "doc_id")
    chosen = _sampled(stored(hashes, "toxicity-labelled"), sample_toxic, sample_clean)
    chosen = chosen.groupBy("hash", "toxic").agg(F.min("doc_id").alias("doc_id"))  # about as many rows as the two samples
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1), predicted (1 from score 0.5), clauses.

    Labels are learned from ids outside the held-out fold. A null id counts as not held out.
    """
    prepare(spark)
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = learn(labelled_documents(docs, table(spark, tables_dir, "labels")))
    return score(docs, model, "found").select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= 0.5).cast("int").alias("predicted"),
        F.size("found.clauses").alias("matched_clauses"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, text, ...) scored below 0.5, columns unchanged."""
    prepare(docs.sparkSession)
    found = free_name(docs, "found")
    return score(docs, learn(labelled_documents(docs, labels)), found).filter(F.col(f"{found}.score") < 0.5).drop(found)
