"""Aligned tokenizers against plain counting over the libraries' own tokens."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from driftwatch.llm import token_alignment as alignment

# Made up for the test: odd spacing, other scripts, spelt-out bytes, a special token's name, the piece model's own mark.
TEXTS = [
    None, "", " ", "a", "Two plain words.", "Two plain words.", "  spaces\t\tand\r\nlines \n", "ñandú — «œuvre» 漢字 🙂🙂",
    "<|endoftext|> <s> <0x41>", "marked ▁ text", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa 1234567890", "\x00\x01 odd\x7f", "The the THE " * 400,
]


def expected(texts):
    """The result by definition: groups from the cuts both have, links as all pairs in a group."""
    first = Tokenizer.from_file(alignment.default_tokenizers()[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=alignment.default_tokenizers()[1])
    plain = {chr(b) for b in [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]}
    others = iter(range(256, 512))
    value = {(chr(b) if chr(b) in plain else chr(next(others))): b for b in range(256)}
    piece = lambda i: bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    documents = []
    for text in texts:
        a = [(i, bytes(value[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            a, b = [], []
        groups, i, j = [], 0, 0
        while i < len(a):
            here, size = ([a[i][0]], [b[j][0]]), [len(a[i][1]), len(b[j][1])]
            while size[0] != size[1]:
                side = int(size[1] < size[0])
                i, j = i + (side == 0), j + (side == 1)
                token = (a[i], b[j])[side]
                here[side].append(token[0])
                size[side] += len(token[1])
            groups.append(here)
            i, j = i + 1, j + 1
        documents.append((len(a), len(b), groups, [(x, y) for g in groups for x in g[0] for y in g[1]]))
    counts = Counter(p for d in documents for p in set(d[3]))
    most = {}
    for (a, _), n in counts.items():
        most[a] = max(n, most.get(a, 0))
    written = [";".join("|".join(",".join(map(str, side)) for side in g) for g in d[2]) for d in documents]
    return [
        (n_a, n_b, len(groups), len(found), sum(counts[p] == most[p[0]] for p in found), sum(counts[p] for p in found),
         text and hashlib.sha256(text.encode()).hexdigest())
        for (n_a, n_b, groups, found), text in zip(documents, written)
    ]


@pytest.mark.parametrize("at_once", [1 << 20, 30])
def test_job_equals_the_definition(spark, scratch, monkeypatch, at_once):
    monkeypatch.setattr(alignment, "LINKS_AT_ONCE", at_once)
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    rows = [(i, t, "kept out") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, a string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    found = alignment.aligned_documents(spark, scratch).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == expected(TEXTS)


def test_repeated_rows_and_empty_tables(spark):
    some = spark.createDataFrame([(None, "Ab cd"), (1, "Ab cd"), (1, "Ab cd")], "doc_id long, text string")
    aligned = alignment.align_texts(some, *alignment.default_tokenizers())
    assert [r["documents"] for r in alignment.pair_documents(aligned).collect()] == [3] * alignment.pair_documents(aligned).count()
    nothing = alignment.align_texts(some.filter("false"), *alignment.default_tokenizers())
    assert alignment.weigh_links(nothing, alignment.pair_documents(nothing)).count() == 0


@pytest.mark.parametrize("steps", [1, 3, 64])
def test_overlaps_do_not_depend_on_the_cuts_of_the_merge_path(steps):
    rng = random.Random(steps)
    for _ in range(300):
        size = rng.randint(1, 50)
        a, b = (sorted({size, *(rng.randint(1, size) for _ in range(rng.randint(0, 30)))}) for _ in range(2))
        found = alignment.overlaps(np.array(a), np.array(b), steps)
        spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
        assert list(zip(*found)) == [(i, j) for i, x in enumerate(spans[0]) for j, y in enumerate(spans[1]) if max(x[0], y[0]) < min(x[1], y[1])]
