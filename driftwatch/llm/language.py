"""Language identification with interpolated Kneser-Ney character models.

One character 5-gram model per language is learned from a bounded sample of
labelled documents. The models share sorted arrays of 64-bit n-gram hashes with
one column of log-probabilities per language, so scoring is a binary search.
A text gets the language whose model needs the fewest nats per character; texts
without letters, or further from every model than the calibration texts were,
are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.llm.common import fold, free_name, prepare, stored, table

ORDER = 5
DISCOUNT = 0.75
# Bounds of the training sample: documents per language, and distinct words per language.
SAMPLE_DOCS = 1000
SAMPLE_WORDS = 40_000
LONGEST_WORD = 64
CACHED_WORDS = 100_000
UNDETERMINED = "und"
# A text is rejected beyond the calibration texts' 99.9 % quantile plus this many nats per character.
REJECT_MARGIN = 1.0

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_PAD = "\0" * (ORDER - 2) + " "
# One odd multiplier for each distance from the predicted character.
_WEIGHTS = [np.uint64(pow(0xD6E8FEB86659FD93, k, 1 << 64)) for k in range(ORDER)]


def letters_of(word: str) -> str:
    """A lower-cased word with every run of non-letters as one space; empty without letters."""
    found = _NOT_LETTERS.sub(" ", word)
    if not found.replace(" ", "").isalpha():  # signs such as ½ are left
        found = " ".join("".join(c if c.isalpha() else " " for c in found).split())
    return found.strip()


def _grams(words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams ending at each character of each word and of their contexts, by order.

    Returns (grams, contexts, word number) with one entry per predicted
    character; the blank after a word is predicted too.
    """
    codes = np.frombuffer("".join(f"{_PAD}{w} " for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(word)) + (word + 1) * len(_PAD)
    grams, contexts = [], []
    predicted = (codes[at].astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    context = np.zeros(len(at), np.uint64)
    for k in range(ORDER):
        if k:
            context = context + (codes[at - k].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[k]
        contexts.append(_mixed(context, k))
        grams.append(_mixed(context + predicted, k + ORDER))
    return grams, contexts, word


def _mixed(x: np.ndarray, salt: int) -> np.ndarray:
    x = (x ^ np.uint64(salt * 0x2545F4914F6CDD1D & 0xFFFFFFFFFFFFFFFF)) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(32))


def _find(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Position of each wanted key in the sorted keys, -1 where missing."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


@dataclass
class LanguageModel:
    """Sorted n-gram hashes and, per language, their log-probabilities and back-off weights."""

    languages: list[str]
    grams: list[np.ndarray]
    logp: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]
    floor: np.ndarray
    reject_above: np.ndarray

    def score_words(self, words: list[str]) -> np.ndarray:
        """Summed log-probability of each word under each language."""
        grams, contexts, word = _grams(words)
        out = np.zeros((len(word), len(self.languages)), np.float32)
        open_ = np.arange(len(word))
        for k in reversed(range(ORDER)):
            at = _find(self.grams[k], grams[k][open_])
            hit = at >= 0
            out[open_[hit]] += self.logp[k][at[hit]]
            open_ = open_[~hit]
            if not len(open_):
                break
            if k:
                at = _find(self.contexts[k], contexts[k][open_])
                seen = at >= 0
                out[open_[seen]] += self.backoff[k][at[seen]]
            else:
                out[open_] += self.floor
        total = np.zeros((len(words), len(self.languages)), np.float32)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        total[word[starts]] = np.add.reduceat(out, starts, axis=0)
        return total


def train(counts: dict[str, dict[str, int]]) -> LanguageModel:
    """Fit one interpolated Kneser-Ney model per language from {language: {word: count}}.

    An n-gram seen in any language gets its full probability in all of them, so
    one lookup serves every language.
    """
    languages = sorted(counts)
    parts = []
    for language in languages:
        grams, contexts, word = _grams(list(counts[language]))
        parts.append((grams, contexts, np.fromiter(counts[language].values(), np.float64)[word]))
    alphabet = len(np.unique(np.concatenate([p[0][0] for p in parts]))) + 1
    floor = np.full(len(languages), -np.log(alphabet), np.float32)
    model = LanguageModel(languages, [], [], [], [], floor, np.full(len(languages), np.inf))
    below = None
    for k in range(ORDER):
        keys, first = np.unique(np.concatenate([p[0][k] for p in parts]), return_index=True)
        context_of = np.concatenate([p[1][k] for p in parts])[first]
        shorter = np.concatenate([p[0][k - 1] for p in parts])[first] if k else None
        contexts, context_at = np.unique(context_of, return_inverse=True)
        prob = np.zeros((len(keys), len(languages)))
        backoff = np.zeros((len(contexts), len(languages)))
        lower = np.exp(below[_find(model.grams[k - 1], shorter)]) if k else np.full(prob.shape, 1 / alphabet)
        for i, (grams, _, weight) in enumerate(parts):
            if k == ORDER - 1:
                count = np.bincount(np.searchsorted(keys, grams[k]), weight, len(keys))
            else:  # how many different characters come before it
                _, one = np.unique(grams[k + 1], return_index=True)
                count = np.bincount(np.searchsorted(keys, grams[k][one]), minlength=len(keys)).astype(float)
            total = np.bincount(context_at, count, len(contexts))
            kinds = np.bincount(context_at, count > 0, len(contexts))
            seen = total > 0
            rest = np.where(seen, DISCOUNT * kinds / np.where(seen, total, 1), 1.0)
            prob[:, i] = np.maximum(count - DISCOUNT, 0) / np.where(seen, total, 1)[context_at]
            prob[:, i] += rest[context_at] * lower[:, i]
            backoff[:, i] = np.log(rest)
        below = np.log(prob)
        model.grams.append(keys)
        model.logp.append(below.astype(np.float32))
        model.contexts.append(contexts)
        model.backoff.append(backoff.astype(np.float32))
    # A character no language has seen costs the back-off of the shortest order too.
    model.floor = floor + model.backoff[0][0]
    return model


_RESULT = pa.struct([("language", pa.string()), ("score", pa.float64()), ("nats", pa.float64()), ("rejected", pa.bool_())])


def _identifier(model):
    def identify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m: LanguageModel = model.value
        width = len(m.languages)
        cache: dict[str, int] = {}
        scores = np.zeros((1024, width + 2), np.float32)  # by word: log-probabilities, characters, has letters
        for batch in batches:
            texts = [(t or "").lower().split() for t in batch.to_pylist()]
            if len(cache) > CACHED_WORDS:
                cache.clear()
            new = list(set().union(*texts).difference(cache))
            if new:
                plain = [letters_of(w) for w in new]
                need = len(cache) + len(new)
                if need > len(scores):
                    scores = np.concatenate([scores, np.zeros((need, width + 2), np.float32)])
                rows = np.arange(len(cache), need)
                scores[rows] = 0
                lettered = np.fromiter((bool(p) for p in plain), bool, len(plain))
                known = [p for p in plain if p and width]
                for start in range(0, len(known), 50_000):
                    part = known[start:start + 50_000]
                    at = rows[lettered][start:start + 50_000]
                    scores[at, :width] = m.score_words(part)
                    scores[at, width] = [len(p) + 1 for p in part]
                    scores[at, width + 1] = 1
                cache.update(zip(new, rows.tolist()))
            out = []
            for words in texts:
                at = np.fromiter(map(cache.__getitem__, words), np.int64, len(words))
                total = scores[at].sum(axis=0, dtype=np.float64)
                if not total[-1] or not width:
                    out.append({"language": UNDETERMINED, "score": 0.0, "nats": None, "rejected": True})
                    continue
                best = int(np.argmax(total[:width]))
                nats = -total[best] / total[width]
                share = 1 / np.exp(np.maximum(total[:width] - total[best], -700)).sum()
                out.append({"language": m.languages[best], "score": float(share), "nats": float(nats), "rejected": bool(nats > m.reject_above[best])})
            yield pa.array(out, _RESULT)

    # The annotations as objects, since the function is built at run time.
    identify_batches.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return identify_batches


def identify(docs: DataFrame, model: LanguageModel, out: str, text: str = "text") -> DataFrame:
    """Add column `out`: struct(language, score 0 to 1, nats per character, rejected) of each whole text.

    Null texts, empty texts and texts without letters get language `und`, score 0
    and are rejected. Equal texts get equal results. Other columns pass unchanged.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by SAMPLE_WORDS per language
    udf = F.arrow_udf(_identifier(shared), "language string, score double, nats double, rejected boolean")
    return docs.withColumn(out, udf(F.col(text)))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from collections import Counter

    for batch in batches:
        counts: dict[str, Counter] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts.setdefault(lang, Counter()).update((text or "").lower().split())
        rows = [(lang, p[:LONGEST_WORD], n) for lang, c in counts.items() for w, n in c.items() if (p := letters_of(w))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64()))],
            ["lang", "word", "n"],
        )


def learn(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS, sample_words: int = SAMPLE_WORDS) -> LanguageModel:
    """Learn from columns (doc_id, lang, text): at most about `sample_docs` documents of each language.

    The sample is chosen by a hash of the id. Of its words the `sample_words` most
    frequent per language are kept, which bounds the model. Rows with a null
    language or text are left out; without any row the model knows no language.
    """
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], [], [], [], [], np.zeros(0), np.zeros(0))
    part = F.pmod(F.xxhash64(F.col("doc_id")), F.lit(1_000_000)) / 1e6
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_docs / n))])
    sample = stored(labelled.filter(part < share[F.col("lang")]).select("lang", "text"), "language-sample")
    words = sample.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    kept = words.withColumn("rank", rank).filter(F.col("rank") <= sample_words).select("lang", "word", "n")
    counts: dict[str, dict[str, int]] = {k: {} for k in sizes}
    for lang, word, n in kept.toPandas().itertuples(index=False):
        counts[lang][word] = n
    model = train({k: v for k, v in counts.items() if v})
    found = identify(sample, model, "found").filter(~F.col("found.rejected")).groupBy("found.language").agg(
        F.percentile_approx("found.nats", 0.999, 10_000).alias("nats")
    )
    limits = {r["language"]: r["nats"] + REJECT_MARGIN for r in found.collect()}
    model.reject_above = np.array([limits.get(k, np.inf) for k in model.languages])
    return model


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document: doc_id, held_out, lang_pred, score, nats_per_char, rejected.

    `held_out` rows (one fold in five, by id) never enter the training sample.
    A null id counts as not held out, and is not learned from either.
    """
    prepare(spark)
    docs = table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    model = learn(docs.filter(fold(F.col("doc_id"), 5) != 0))
    return identify(docs.drop("lang"), model, "found").select(
        "doc_id",
        F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False)).alias("held_out"),
        F.col("found.language").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.nats").alias("nats_per_char"),
        F.col("found.rejected").alias("rejected"),
    )


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of `docs` (doc_id, lang, text, ...) whose text is in a language its labels name.

    Columns are unchanged; texts that `identify` rejects go.
    """
    prepare(docs.sparkSession)
    found = free_name(docs, "found")
    model = learn(docs.select("doc_id", "lang", "text").filter(fold(F.col("doc_id"), 5) != 0))
    return identify(docs, model, found).filter(~F.col(f"{found}.rejected")).drop(found)
