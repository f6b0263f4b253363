"""The filter audit against SQL that applies the definition to every order."""

import duckdb
import pytest
from pyspark.sql import functions as F

from driftwatch.llm import filter_audit


def by_definition(folder):
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(filter_audit.AUDITED_FILTERS_SQL)
    return [c[0] for c in result.description], sorted(result.fetchall())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_audit_equals_every_order_run_by_itself(spark, data_root, tables):
    found = filter_audit.audited_filters(spark, f"{data_root}/{tables}")
    names, expected = by_definition(f"{data_root}/{tables}")
    assert found.columns == names
    assert sorted(map(tuple, found.collect())) == expected and len(expected) % 600 == 0


def test_failures_at_their_limits(spark):
    # Made up for the test: each text sits on one side of a filter's limit.
    word = lambda n: " ".join(f"w{i}" for i in range(n))
    texts = {
        1: (word(49), "A"), 2: (word(50), ""), 3: (word(65) + " w0" * 35, ""), 4: (word(64) + " w0" * 36, "B"),
        5: (word(50) + " " * 20 + "É" * 5, ""), 6: (f"{word(50)}{'Q' * 12}", "C"), 7: (word(51) + " |", "D"), 8: (word(50), "E"),
        9: ("", "A"), 10: (None, "AE"), 11: ("\t\n \x0b\x0c\r", "A"), 12: ("a b c " + word(48), "A"),
    }
    rows = [(i, t, "x", 7) for i, (t, _) in texts.items()] + [(None, word(50) + " !", None, 7), (13, word(50) + " !", "y", 7), (13, word(50) + " !", "y", 7)]
    found = filter_audit.document_failures(spark.createDataFrame(rows, "doc_id long, text string, source string, failures int"), "source")
    letters = lambda mask: "".join(f for i, f in enumerate("ABCDE") if mask >> i & 1)
    result = sorted((r["doc_id"] or 0, r["part"], letters(r["failures"])) for r in found.collect())
    assert result == [(0, "", ""), *((i, "x", f) for i, (_, f) in texts.items()), (13, "y", "E"), (13, "y", "E")]


def test_no_documents_have_no_parts(spark):
    nothing = spark.createDataFrame([], "part string, failures int, good boolean")
    assert filter_audit.order_audit(nothing, ["good"]).count() == 0
    clean = spark.createDataFrame([("x", 0, True)], nothing.schema)
    assert filter_audit.order_audit(clean, ["good"]).agg(F.sum("removed"), F.min("kept"), F.count("*")).first()[:] == (0, 1, 600)
