"""Repeated benchmark passages against a plain search for every window."""

import hashlib
import random
import re

import numpy as np
import pytest

from driftwatch.llm import contamination


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, size=10):
    result = []
    for doc_id, text in docs:
        doc, hit, found = words(text), set(), set()
        for item_id, item in items:
            item = words(item)
            windows = {tuple(item[i:i + size]) for i in range(max(len(item) - size, 0) + 1)} if item else set()
            n = min(size, len(item))
            places = [i for i in range(len(doc) - n + 1) if tuple(doc[i:i + n]) in windows] if item else []
            hit.update(k for i in places for k in range(i, i + n))
            found.update({item_id} - {None} if places else ())
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        result.append((doc_id, len(doc), len(hit), len(found), digest, bool(hit)))
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def tables():
    """Made-up items and documents over few words, so that windows often nearly match."""
    rng = random.Random(1)
    prose = lambda n, names="ab": " ".join(rng.choice(names) + rng.choice("xyé") for _ in range(n))
    items = [(i, prose(rng.randint(10, 40))) for i in range(12)]
    items += [(20, "Short item"), (21, "one"), (22, ""), (23, None), (24, "..."), (None, prose(15)), (3, items[3][1]), (30, items[3][1]), (3, prose(12)), (31, "漢字 " * 12)]
    pieces = [t for _, t in items if t]
    docs = [(i, f"{prose(rng.randint(0, 30))} {rng.choice(pieces).upper() if i % 2 else rng.choice(pieces)}, {prose(rng.randint(0, 30))}") for i in range(80)]
    docs += [(i, prose(rng.randint(1, 900), "abcdefghij")) for i in range(100, 140)]
    docs += [(200, None), (201, ""), (202, " .. "), (203, "short-ITEM!"), (204, "w" * 3000 + " one"), (5, docs[5][1]), (None, pieces[0]), (None, pieces[0])]
    return docs, items


@pytest.mark.parametrize("slice_bytes, part_bytes", [(1 << 20, 1 << 20), (64, 700)])
def test_every_window_is_found(spark, scratch, monkeypatch, tables, slice_bytes, part_bytes):
    monkeypatch.setattr(contamination, "PART_BYTES", part_bytes)
    docs, items = tables
    spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, items int").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = contamination.contaminated_documents(spark, scratch).collect()
    assert sorted(map(tuple, found), key=str) == expected(docs, items)
    monkeypatch.setattr(contamination, "SLICE_BYTES", slice_bytes)
    assert all([w.decode() for some in contamination.words_of(t) for w in some] == words(t) for _, t in docs)


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    nothing = spark.createDataFrame([], "item_id string, text string")
    assert sorted(tuple(r) for r in contamination.find_passages(docs, nothing).collect()) == [(1, 2, [], []), (2, 0, [], [])]
    assert contamination.find_passages(docs.filter("false"), docs.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_shifts_skip_words_but_no_match():
    rng = np.random.default_rng(2)
    items = [(i, " ".join(f"i{k}" for k in rng.integers(0, 50, 30))) for i in range(20)]
    patterns = contamination.Patterns(items, 10)
    text = patterns.coded(" ".join([*(f"x{k}" for k in range(5000)), items[4][1], *(f"i{k}" for k in rng.integers(0, 50, 5000))]))
    windows, = patterns.windows
    places = windows.places(text)
    assert set(range(5000, 5021)) <= set(places.tolist()) and len(places) < 500
