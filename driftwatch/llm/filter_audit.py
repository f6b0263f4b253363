"""What each of a chain of text filters removes, in every order in which they can run.

Each document gets a mask of the filters it fails. For a coalition of filters, the
removal game's value is the number of documents that fail at least one of them. Its
Hart-Mas-Colell potential follows from those of the coalitions one filter smaller, and
a filter's Shapley value is the potential of all filters less that of the others. What
a step of some order removes is the difference of two coalitions' values, so no order
is ever run: all follow from 32 counts of each part of the table.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.llm.common import table

FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 50, 65, 5
MARKUP = "#$%&*|"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = "\t\n\x0b\x0c\r"


def text_failures(text: Column) -> Column:
    """Mask of the filters that a text fails by itself: bit 0 for A to bit 3 for D. `text` is never null.

    A: under 50 words. B: under 65 % of the words distinct. C: capitals A-Z over 5 % of
    the characters. D: a character of `#$%&*|`. Words are what white space separates.
    """
    words = F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    # One small struct, so that the words are split once.
    return F.transform(
        F.array(F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"))),
        lambda n: (n["words"] < MIN_WORDS).cast("int")
        + (100 * n["distinct"] < MIN_DISTINCT_PERCENT * n["words"]).cast("int") * 2
        + (100 * capitals > MAX_CAPITALS_PERCENT * F.length(text)).cast("int") * 4
        + (F.length(F.translate(text, MARKUP, "")) < F.length(text)).cast("int") * 8,
    )[0]


def document_failures(docs: DataFrame, part: str) -> DataFrame:
    """doc_id, part and failures of (doc_id, text, `part`) rows; bit 4 is filter E.

    E fails a document whose text a smaller doc_id has as well, in any part. Null texts
    are empty and null parts ''. Repeated rows of one doc_id do not fail each other; a
    null doc_id counts as the smallest.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        text_failures(text).alias("failures"), F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id")).alias("first"))
    # The id is part of the key, so the copies of one text are dealt over all tasks.
    first = first.select(F.col("digest").alias("first_digest"), F.col("first.doc_id").alias("first_id"))
    same = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    copy = F.when(F.col("first_digest").isNull(), 16).otherwise(0)
    return rows.join(first, same, "left").select("doc_id", "part", (F.col("failures") + copy).alias("failures"))


def _coalitions(value: Column, failures: Column, n: int) -> Column:
    """Array by coalition: the sum of `value` over the rows that fail one of its filters."""
    return F.array(*(F.sum(F.when(failures.bitwiseAND(F.lit(c)) != 0, value).otherwise(0)) for c in range(1 << n)))


def order_audit(failures: DataFrame, flags: list[str]) -> DataFrame:
    """Effects of the filters in every order, for each part of the table.

    `failures` has part, failures and a boolean column for each name in `flags`. One row
    per part, filter_order (the filters' letters, applied from left to right) and step,
    with counts within the part: kept (after the step), removed (by it), redundant
    (failing its filter but removed before), unique_fails (failing only its filter),
    <flag>_lost (flagged ones among the removed), shapley (removed by its filter, summed
    over all orders). An empty table has no parts and so no rows.
    """
    n = len(FILTERS)
    counts = failures.groupBy("part", "failures").agg(F.count("*").alias("docs"), *(F.count_if(f).alias(f) for f in flags))
    games = counts.groupBy("part").agg(F.sum("docs").alias("total"), *(_coalitions(F.col(c), F.col("failures"), n).alias(c) for c in ["docs", *flags]))
    # A coalition's potential needs those one filter smaller, so they are added size by size.
    games = games.withColumn("p0", F.lit(0).cast("long"))
    for size in range(1, n + 1):
        level = [c for c in range(1 << n) if c.bit_count() == size]
        games = games.withColumns({
            f"p{c}": F.expr(f"(docs[{c}] * {factorial(n)} + {' + '.join(f'p{c ^ 1 << i}' for i in range(n) if c >> i & 1)}) div {size}") for c in level
        })
    everyone = (1 << n) - 1
    games = games.withColumn("shapley", F.array(*(F.col(f"p{everyone}") - F.col(f"p{everyone ^ 1 << i}") for i in range(n))))
    orders = F.array(*(F.lit("".join(o)) for o in permutations(FILTERS)))
    steps = games.select("part", "total", "docs", *flags, "shapley", F.explode(orders).alias("filter_order"))
    steps = steps.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(n))))
    before = sum((F.when(F.instr("filter_order", f) < F.col("step"), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))
    steps = steps.withColumns({"before": before, "filter": F.instr(F.lit(FILTERS), F.substring("filter_order", F.col("step"), F.lit(1))) - 1})
    own = F.expr("shiftleft(1, filter)")
    steps = steps.withColumns({"own": own, "after": F.col("before") + own})
    removed = lambda c: F.get(c, F.col("after")) - F.get(c, F.col("before"))
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("docs", "after")).alias("kept"), removed("docs").alias("removed"),
        (F.get("docs", "own") - removed("docs")).alias("redundant"),
        (F.get("docs", F.lit(everyone)) - F.get("docs", F.lit(everyone) - F.col("own"))).alias("unique_fails"),
        *(removed(f).alias(f"{f}_lost") for f in flags), F.get("shapley", "filter").alias("shapley"),
    )


def audited_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five filters over all documents, by source, with the good and the toxic documents lost."""
    labels = table(spark, tables_dir, "labels").groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failures = document_failures(table(spark, tables_dir, "documents"), "source")
    return order_audit(failures.join(labels, "doc_id", "left"), ["good", "toxic"])


AUDITED_FILTERS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), failures AS (
    SELECT part, l.quality = 1 AS good, l.toxic = 1 AS toxic, {
        'A': len(words) < 50,
        'B': 100 * len(list_distinct(words)) < 65 * len(words),
        'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 5 * length(text),
        'D': regexp_matches(text, '[#$%&*|]'),
        'E': t.doc_id > min(t.doc_id) OVER (PARTITION BY text)
    } AS fails
    FROM texts t LEFT JOIN labels l ON l.doc_id = t.doc_id
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f
), orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
), steps AS (
    SELECT filter_order, step, filter_order[step] AS f, filter_order[:step - 1] AS earlier
    FROM orders, (SELECT unnest(range(1, 6))::int AS step)
), masks AS (
    SELECT part, (CASE WHEN fails.A THEN 'A' ELSE '' END) || (CASE WHEN fails.B THEN 'B' ELSE '' END)
        || (CASE WHEN fails.C THEN 'C' ELSE '' END) || (CASE WHEN fails.D THEN 'D' ELSE '' END)
        || (CASE WHEN fails.E THEN 'E' ELSE '' END) AS failed,
        count(*) AS n, count_if(good) AS good, count_if(toxic) AS toxic
    FROM failures GROUP BY ALL
), effects AS (
    SELECT part, filter_order, step, f, m.n, m.good, m.toxic, contains(failed, f) AS fails, failed = f AS alone,
           earlier <> '' AND len(list_intersect(string_split(failed, ''), string_split(earlier, ''))) > 0 AS gone
    FROM masks m, steps
), counted AS (
    SELECT part, filter_order, step, f,
           coalesce(sum(n) FILTER (NOT gone AND NOT fails), 0)::bigint AS kept,
           coalesce(sum(n) FILTER (NOT gone AND fails), 0)::bigint AS removed,
           coalesce(sum(n) FILTER (gone AND fails), 0)::bigint AS redundant,
           coalesce(sum(n) FILTER (alone), 0)::bigint AS unique_fails,
           coalesce(sum(good) FILTER (NOT gone AND fails), 0)::bigint AS good_lost,
           coalesce(sum(toxic) FILTER (NOT gone AND fails), 0)::bigint AS toxic_lost
    FROM effects GROUP BY ALL
)
SELECT * EXCLUDE (f), (sum(removed) OVER (PARTITION BY part, f))::bigint AS shapley FROM counted
"""
