"""Archives, vectors and components on small made-up tables."""

import hashlib
import random

import numpy as np

from driftwatch.llm import archives, near_vectors
from driftwatch.llm.components import connected_components


def test_archives_give_back_every_page(spark, scratch):
    # Made up for the test: payloads that look like records themselves.
    fake = "a" * 150 + "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0\r\n"
    html = [fake, "", None, "b" * 150, "b" * 150, "ñWARC/1.0\r\n" * 40, "x\r\n\r\n", "ñWARC/1.0\r\n" * 40, "short", "short"]
    spark.createDataFrame([(i, None if i % 2 else f"http://x/{i}\r\nA: b", h) for i, h in enumerate(html)], "page_id long, url string, html string") \
        .write.parquet(f"{scratch}/pages.parquet")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        found = {r["page_id"]: tuple(r)[1:] for r in archives.archived_pages(spark, scratch).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    again = {4: 3, 7: 5}
    digest = lambda h: (len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest())
    assert found == {i: (*digest(h), "revisit" if i in again else "response", again.get(i)) for i, h in enumerate(html)}


def test_vector_links_match_all_cosines(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 7)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((5, 16))
    vectors = [(centres[i % 5] + rng.standard_normal(16) * 0.17).tolist() for i in range(60)] + [centres[0].tolist()] * 3
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(len(vectors))
    for _ in vectors:
        group = np.array([group[near[i]].min() for i in range(len(vectors))])
    expected = {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(len(vectors))} | {i: (0, i) for i in range(len(vectors), len(rows))}
    found = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()} == expected


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (205, 203), (203, 205)]
    random.Random(1).shuffle(links)
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long").repartition(8)).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {203: 203, 205: 203}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
