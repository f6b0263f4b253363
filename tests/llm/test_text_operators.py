"""Text operators against brute force, exact round trips and held-out rows, on small made-up tables."""

import hashlib
import itertools
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftwatch.llm import fingerprints, language, near_copies, packing, pieces, repeated_passages, toxicity
from driftwatch.llm.deep_shallow import sort_strings

SYLLABLES = {"xa": "ka lo mi ru ta ven sor pel".split(), "xb": "che gru nto fwi zde oqu bry smi".split()}


def prose(rng, lang, words):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: near and exact copies, a shared passage, a very long text, nulls, empties, repeats, an extra column."""
    rng = random.Random(5)
    texts = [prose(rng, rng.choice(["xa", "xb"]), rng.randint(3, 160)) for _ in range(60)]
    shared = prose(rng, "xa", 90)
    texts += [f"{texts[1]} {shared} {texts[2]}", f"{texts[3]}{shared}", texts[4], texts[4]]
    long = prose(rng, "xb", 120)
    texts += [long, long.replace(" ", "  ", 3), " ".join(long.split()[:-2] + ["Zz"]), "é" * 1500, prose(rng, "xa", 9000)]
    texts += [None, "", "  \n ", "123 !?", "Ab", "ab"]
    rows = [(i, t, "xa", "extra") for i, t in enumerate(texts)] + [(5, texts[5], "xa", "extra"), (None, texts[6], None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, found string").repartition(3).persist()


@pytest.fixture(scope="module")
def rows(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.collect()]


def test_near_copy_groups_match_all_pairs(docs, rows):
    sets = near_copies.shingle_sets([t for _, t in rows], 4, near_copies.WordHashes())
    group = list(range(len(rows)))
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        both = len(np.intersect1d(a, b))
        if both and 100 * both >= 80 * (len(a) + len(b) - both):
            group = [group[i] if g == group[j] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = sorted((str(rows[i][0]), len(sets[i]), least[g]) for i, g in enumerate(group))
    found = near_copies.near_copy_groups(docs, size=4).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], r["component_id"]) for r in found) == expected
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.count() < docs.count()


@pytest.mark.parametrize("block_shingles", [250_000, 5_000])
def test_copies_that_resemble_only_their_original_join_it(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(6)
    original = [f"w{i}" for i in range(203)]
    texts = [original]
    for i in range(150):
        copy = list(original)
        for k in range(5):
            copy[40 * k + rng.randint(4, 35)] = f"changed{i}x{k}"
        texts.append(copy)
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)] + [(999, prose(rng, "xa", 100))]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: 0 for i in range(151)} | {999: 999}


@pytest.mark.parametrize("group_blocks", [2000, 1])
def test_repeated_strings_match_a_search_for_every_window(docs, rows, group_blocks):
    length, texts = 120, [t.encode() for _, t in rows]
    times = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            times[t[i:i + length]] = times.get(t[i:i + length], 0) + 1
    expected = []
    for (doc_id, _), t in zip(rows, texts):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i:i + length] = True
        expected.append((str(doc_id), len(t), int(gone.sum()), bytes(np.frombuffer(t, np.uint8)[~gone])))
    out = repeated_passages.remove_repeats(docs, "cut", length, gram=24, group_blocks=group_blocks).select("doc_id", "cut.*")
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in out.collect()) == sorted(expected)


def test_passages_of_over_fifty_words_stay_in_no_two_texts(spark):
    rng = random.Random(8)
    words = lambda n: " ".join(f"{rng.randrange(10 ** 4):x}" for _ in range(n))
    long, short = words(51), words(50)
    # Made-up texts around a passage just long enough and one just too short.
    texts = [f"a1 {long} a2", "b1 b2\n" + long.replace(" ", "  ", 3), f"c1 {short} c2", f"d1 {short} d2", words(70), None, ""]
    found = repeated_passages.drop_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r["text"] for r in found.orderBy("doc_id").collect()] == ["a1  a2", "b1 b2\n", *texts[2:]]
    bounds = zip(*repeated_passages.word_bounds("ab  漢字 é\n".encode()))
    assert ["ab  漢字 é\n".encode()[a:b].decode() for a, b in bounds] == ["ab", "漢", "字", "é"]


def test_sorting_gives_order_and_common_prefixes():
    rng = random.Random(1)
    for _ in range(200):
        strings = ["xy" + "".join(rng.choice("ab") for _ in range(rng.randint(0, 30))) for _ in range(rng.randint(1, 25))]
        strings = [s.encode() for s in strings + strings[:2]]
        order, shared = sort_strings(strings, 2, rng.choice([0, 2, 12]))
        assert [strings[i] for i in order] == sorted(strings)
        pairs = zip(order, order[1:])
        assert shared[1:] == [len(os.path.commonprefix([strings[a], strings[b]])) for a, b in pairs]


def test_packed_ids_are_those_of_the_tokenizer(docs, rows):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    expected = sorted((str(i), np.array(tokenizer.encode(t, add_special_tokens=False).ids + [2], "<u4").tobytes()) for i, t in rows)
    found = packing.pack_documents(docs, packing.default_tokenizer(), capacity=256).toPandas()
    sequences = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    assert all(sum(g["length"]) == 256 or bin(sum(g["length"])).count("1") == 1 for _, g in sequences)
    assert all((g["offset"] == g["length"].cumsum() - g["length"]).all() for _, g in sequences)
    once = found[found["doc_id"].notna() & (found["doc_id"] != 5)].sort_values(["doc_id", "start"])
    whole = sorted((str(int(i)), b"".join(g["ids"])) for i, g in once.groupby("doc_id"))
    assert whole == [e for e in expected if e[0] not in ("5", "None")]


def test_words_have_the_ids_that_the_tokenizer_gives():
    library = Tokenizer.from_file(packing.default_tokenizer())
    rng = random.Random(7)
    # Made-up words: every token of the vocabulary, mixed signs and scripts, special tokens' names in a word.
    words = [t.removesuffix("</w>") for t in library.get_vocab()] + ["".join(rng.choice("aeinrstABÉßÿİŁøſ'’.,!?-_0123½²Σσ漢\u00a0\u0301") for _ in range(rng.randint(1, 12))) for _ in range(20_000)]
    words += ["x<|endoftext|>y", "<|startoftext|>", "<|endoftext", "we'll", "'S", "\x00a", "\x1cb\x85c"]
    known = packing.WordTokens(packing.default_tokenizer())
    words = sorted({w for word in words for w in word.encode().split()})
    known.learn(set(words))
    expected = library.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
    assert known.fast and [known[w] for w in words] == [np.array(e.ids, "<u4").tobytes() for e in expected]


def test_texts_have_the_ids_that_the_tokenizer_gives():
    library = Tokenizer.from_file(packing.default_tokenizer())
    rng = random.Random(8)
    # Made-up texts: tokens of the vocabulary, mixed signs and scripts, special tokens' names in a word, odd white space.
    words = [t.removesuffix("</w>") for t in library.get_vocab() if "<|" not in t]
    words += ["".join(rng.choice("aeinrstABÉßÿİŁøſ'’.,!?-_0123½²Σσ漢\u00a0\u0301") for _ in range(rng.randint(1, 12))) for _ in range(20_000)]
    words += ["x<|endoftext|>y", "<|startoftext|>", "<|endoftext", "we'll", "'S", "\x00a", "\x1cb\x85c"] * 20
    rng.shuffle(words)
    texts = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)] + [None, "", " \t", "\n a  b\x0b\x0cc\r", "漢 字"]
    known = packing.WordTokens(packing.default_tokenizer())
    found = list(known.of_texts(pa.array(texts)))
    assert known.fast and len(known) < len(words) / 2  # most words took the fast way
    for text, ids in zip(texts, found, strict=True):
        each = library.encode_batch_fast([w.decode() for w in (text or "").encode().split()], add_special_tokens=False)
        assert ids == b"".join(np.array(e.ids, "<u4").tobytes() for e in each), text
    assert list(known.of_texts(pa.array(["a b", "漢 c", None]).slice(1))) == [*known.of_texts(pa.array(["漢 c"])), b""]
    assert list(known.of_texts(pa.array([], pa.string()))) == []


def test_fullest_window_is_the_best_subset():
    rng = random.Random(2)
    for _ in range(200):
        lengths = [rng.randint(1, 40) for _ in range(rng.randint(1, 9))]
        counts = {k: lengths.count(k) for k in lengths}
        taken = packing.fullest_window(counts, 60)
        rest = list(lengths)
        rest.remove(max(rest))
        best = max(sum(c) for n in range(len(rest) + 1) for c in itertools.combinations(rest, n) if sum(c) + max(lengths) <= 60)
        assert sum(k * n for k, n in taken.items()) == best + max(lengths)
        assert all(n <= counts[k] for k, n in taken.items())


def test_pieces_equal_the_library_and_decode_to_the_text(docs, rows):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    ids = docs.withColumn("ids", pieces.encode(F.col("text"), pieces.default_model()))
    for r in ids.withColumn("back", pieces.decode(F.col("ids"), pieces.default_model())).collect():
        assert r["ids"] == library.encode(r["text"] or "") and r["back"] == (r["text"] or "")


def test_fingerprints_see_equality_edits_and_the_next_row(docs, rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("tree", fingerprints.merkle_tree(F.col("text")))
    found = fingerprints.with_next(plain, "doc_id", ["text"]).withColumn("print", fingerprints.fingerprint(F.col("tree"))).collect()
    following = sorted((str(a[0]), a[1], b[1]) for a, b in zip(rows, rows[1:] + rows[:1]))
    assert sorted((str(r["doc_id"]), r["text"], r["next"]["text"]) for r in found) == following
    assert len({r["print"] for r in found}) == len({r["text"] for r in found}) == len({(r["text"], r["print"]) for r in found})


def test_language_is_found_for_unseen_texts(spark):
    rng = random.Random(3)
    texts = [(i, prose(rng, lang, 20), lang) for i, lang in enumerate(["xa", "xb"] * 60)]
    model = language.learn(spark.createDataFrame(texts[:80], "doc_id long, text string, lang string"))
    odd = [(900, None, "und"), (901, "", "und"), (902, "12 ?", "und")]
    found = language.identify(spark.createDataFrame(texts[80:] + odd, "doc_id long, text string, lang string"), model, "got")
    assert all(r["got"]["language"] == r["lang"] and r["got"]["rejected"] == (r["lang"] == "und") for r in found.collect())
    empty = language.learn(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["got"]["language"] for r in language.identify(found.select("text"), empty, "got").collect()} == {"und"}


def test_toxic_clauses_are_learned_and_the_grammar_weighs_them(spark):
    rng = random.Random(4)
    # Made-up insults: a word and a stem with changing endings.
    insults = ["grobnik", *("vilt" + e for e in ("a", "on", "esk"))]
    texts = [(f"{prose(rng, 'xa', 12)} {rng.choice(insults)} {prose(rng, 'xa', 5)}." if i % 3 == 0 else prose(rng, "xa", 18), int(i % 3 == 0)) for i in range(240)]
    model = toxicity.learn(spark.createDataFrame(texts[:180], "text string, toxic int"))
    found = toxicity.score(spark.createDataFrame(texts[180:] + [(None, 0), ("", 0)], "text string, toxic int"), model, "got").collect()
    assert np.mean([(r["got"]["score"] >= 0.5) == bool(r["toxic"]) for r in found]) > 0.95
    weigh = lambda text: max(toxicity.ToxicityModel({"grobnik$": 6.0}).clauses(b"".join(map(toxicity._Codes(toxicity.ToxicityModel({"grobnik$": 6.0})).__getitem__, text.split()))), default=0)
    assert weigh("you grobnik .") > weigh("a grobnik .") > weigh("not a grobnik .") > weigh("calm words .") == 0
    assert weigh("she said what a grobnik .") < weigh("what a grobnik .")
    assert weigh("kill you .") > 0 == weigh("kill time .")


def test_copies_of_toxic_texts_do_not_thin_the_sample(spark):
    rng = random.Random(9)
    # Made-up insults, each toxic text repeated a hundred times.
    toxic = [(f"{prose(rng, 'xa', 6)} grobnik {prose(rng, 'xa', 3)}", 1) for _ in range(40)]
    clean = [(prose(rng, "xa", 10), 0) for _ in range(80)]
    model = toxicity.learn(spark.createDataFrame(toxic * 100 + clean, "text string, toxic int"), sample_toxic=40)
    assert any("grobnik".startswith(f.rstrip("$")) for f in model.lexicon)


def test_number_signs_are_no_letters():
    assert [language.letters_of(w) for w in ("½", "²", "ⅷ", "x²y", "don't", "été", "12")] == ["", "", "", "x y", "don t", "été", ""]


def test_documents_come_back_without_their_repeated_strings(spark, tmp_path):
    rng = random.Random(12)
    shared, short = prose(rng, "xa", 80), prose(rng, "xb", 30)[:390]
    assert len(shared) > 400
    # Made-up documents: two share a long passage that ends within a character, two a short one, one is null.
    texts = ["Early é" + shared + "é end", "Late è" + shared + "è close", "One! " + short, "Two? " + short, None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in repeated_passages.documents_without_repeats(spark, str(tmp_path)).collect()}
    # The letters after the passage begin with the same byte, which goes with it; the half that is left goes from the text.
    assert [found[i]["text"] for i in range(5)] == ["Early é end", "Late è close", texts[2], texts[3], ""]
    assert found[0]["n_bytes"] == len(texts[0].encode()) and found[0]["n_removed"] == len(shared) + 1 and found[2]["n_removed"] == 0
