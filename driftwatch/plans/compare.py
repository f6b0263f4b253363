"""Archive against live feed, per stream and feature, with both detectors' binnings.

The reference side of a stream is its cleaned archive; the current side is the
valid decoded messages of the topic named like the stream. A stream's features
are at1..atN, N being its catalog feature_count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.functions.time import utc_date
from driftwatch.operators.histograms import (
    CUR, REF, own_range_counts, own_range_scores, shared_range_counts, shared_range_histogram, shared_range_scores,
)
from driftwatch.sources.archive import FEATURES, archive_table
from driftwatch.sources.feed import valid_feed
from driftwatch.sources.tables import read_table

# Largest per-stream table (rows) that jobs broadcast instead of shuffling against.
BROADCAST_ROWS = 1_000_000


def few_per_stream_rows(spark: SparkSession, tables_dir: str, rows_per_stream: int) -> bool:
    """True when a table of `rows_per_stream` rows per catalog stream is small enough to broadcast.

    Counting the catalog is cheap; it bounds the number of streams any job sees.
    """
    return read_table(spark, tables_dir, "stream_catalog").count() * rows_per_stream <= BROADCAST_ROWS


def archive_and_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both sides, tagged, with features beyond the stream's N set to null."""
    catalog = read_table(spark, tables_dir, "stream_catalog").select("stream", F.col("feature_count").alias("_nf"))
    ref = archive_table(spark, tables_dir).select("stream", *FEATURES).withColumn("side", F.lit(REF))
    cur = valid_feed(spark, tables_dir).select(F.col("topic").alias("stream"), *FEATURES).withColumn("side", F.lit(CUR))
    both = ref.unionByName(cur).join(catalog, "stream")
    return both.select(
        "stream", "_nf", "side",
        *[F.when(F.lit(i) <= F.col("_nf"), F.col(f)).alias(f) for i, f in enumerate(FEATURES, start=1)],
    )


def _own_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    small = few_per_stream_rows(spark, tables_dir, 2 * len(FEATURES))
    return own_range_counts(
        archive_and_live(spark, tables_dir), ["stream", "_nf"], FEATURES, None, bounded=False, feature_count="_nf",
        small_ranges=small,
    )


def hist_own_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own-range histogram per stream, side (archive ref, live cur), feature and bin."""
    counts = _own_counts(spark, tables_dir)
    return counts.select(
        "stream", "side", F.col("column_name").alias("feature"), F.col("bin").cast("int").alias("bin"),
        F.col("n").cast("long").alias("n"), (F.col("n") / F.col("rows")).alias("p"),
    )


def own_range_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Own-range KL and Hellinger between archive and live per stream feature."""
    scores = own_range_scores(_own_counts(spark, tables_dir), ["stream", "_nf"])
    return scores.select("stream", F.col("column_name").alias("feature"), "kl", "hellinger")


def _shared_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    small = few_per_stream_rows(spark, tables_dir, len(FEATURES))
    return shared_range_counts(archive_and_live(spark, tables_dir), ["stream"], FEATURES, bounded=False,
                               small_ranges=small)


def hist_shared_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-range smoothed ten-bin histogram per stream, scored feature and bin."""
    return shared_range_histogram(_shared_counts(spark, tables_dir), ["stream"])


def smoothed_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-range smoothed KL and Hellinger between archive and live per stream feature."""
    return shared_range_scores(_shared_counts(spark, tables_dir), ["stream"])


def hist_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each exact label text (null included) per archived stream and UTC day."""
    archive = archive_table(spark, tables_dir)
    counts = archive.groupBy("stream", utc_date(F.col("event_time")).alias("day"), F.col("cl").alias("label")).agg(
        F.count(F.lit(1)).alias("n")
    )
    totals = counts.groupBy("stream", "day").agg(F.sum("n").alias("_rows"))
    return counts.join(totals, ["stream", "day"]).select(
        "stream", "day", "label", "n", (F.col("n") / F.col("_rows")).alias("p")
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same jobs, used as checks.
# ---------------------------------------------------------------------------

def _ctes() -> str:
    from driftwatch.sources.archive import CLEAN_ARCHIVE_CTE
    from driftwatch.sources.feed import DECODED_FEED_CTE

    return f"{CLEAN_ARCHIVE_CTE},{DECODED_FEED_CTE}"


_NULL_BEYOND_N = ", ".join(f"CASE WHEN {i} <= c.feature_count THEN {f} END AS {f}" for i, f in enumerate(FEATURES, 1))
_UNPIVOT = " UNION ALL ".join(f"SELECT stream, side, '{f}' AS feature, {i} AS idx, nf, {f} AS x FROM both_sides"
                              for i, f in enumerate(FEATURES, 1))

BOTH_SIDES_CTE = f"""{_ctes()},
sides_raw AS (
    SELECT stream, 'ref' AS side, at1, at2, at3, at4, at5, at6 FROM clean_archive
    UNION ALL SELECT topic, 'cur', at1, at2, at3, at4, at5, at6 FROM decoded_feed WHERE valid
),
both_sides AS (
    SELECT s.stream, s.side, c.feature_count AS nf, {_NULL_BEYOND_N}
    FROM sides_raw s JOIN stream_catalog c USING (stream)
),
long_values AS (SELECT * FROM ({_UNPIVOT}) WHERE idx <= nf)"""

OWN_HIST_CTE = f"""{BOTH_SIDES_CTE},
side_rows AS (SELECT stream, side, count(*) AS n_rows FROM both_sides GROUP BY ALL),
own_ranges AS (SELECT stream, side, feature, min(x) AS lo, max(x) AS hi FROM long_values GROUP BY ALL),
own_hist AS (
    SELECT l.stream, l.side, l.feature,
           CASE WHEN l.x IS NULL THEN NULL WHEN r.hi = r.lo THEN 0
                ELSE trunc((l.x - r.lo) / ((r.hi - r.lo) / 10.0::DOUBLE))::INT END AS bin,
           count(*)::BIGINT AS n, count(*) / any_value(s.n_rows) AS p
    FROM long_values l JOIN own_ranges r USING (stream, side, feature) JOIN side_rows s USING (stream, side)
    GROUP BY ALL
)"""

HIST_OWN_RANGE_SQL = f"WITH {OWN_HIST_CTE}\nSELECT * FROM own_hist"

OWN_RANGE_DIVERGENCE_SQL = f"""WITH {OWN_HIST_CTE},
paired AS (
    SELECT stream, feature, bin, max(p) FILTER (WHERE side = 'ref') AS p, max(p) FILTER (WHERE side = 'cur') AS q
    FROM own_hist GROUP BY stream, feature, bin
)
SELECT stream, feature,
       CASE WHEN count(p) > 0 AND count(q) > 0 THEN
           sum(coalesce(p, 1e-10) * ln(coalesce(p, 1e-10) / coalesce(q, 1e-10))) ELSE 0.0 END AS kl,
       CASE WHEN count(p) > 0 AND count(q) > 0 THEN
           sqrt(sum(pow(sqrt(coalesce(p, 1e-10)) - sqrt(coalesce(q, 1e-10)), 2))) / sqrt(2.0::DOUBLE) ELSE 0.0 END
           AS hellinger
FROM paired GROUP BY stream, feature"""

_EDGES = " + ".join(
    f"(CASE WHEN l.x >= r.lo + {i}.0::DOUBLE * ((r.hi - r.lo) / 10.0::DOUBLE) THEN 1 ELSE 0 END)" for i in range(1, 10)
)

SHARED_HIST_CTE = f"""{BOTH_SIDES_CTE},
present AS (SELECT * FROM long_values WHERE x IS NOT NULL),
shared_ranges AS (
    SELECT stream, feature, min(x) AS lo, max(x) AS hi,
           count(*) FILTER (WHERE side = 'ref') AS nr, count(*) FILTER (WHERE side = 'cur') AS nc
    FROM present GROUP BY stream, feature
    HAVING count(*) FILTER (WHERE side = 'ref') > 0 AND count(*) FILTER (WHERE side = 'cur') > 0
),
binned AS (SELECT l.stream, l.feature, l.side, {_EDGES} AS bin FROM present l JOIN shared_ranges r USING (stream, feature)),
grid AS (SELECT r.stream, r.feature, r.nr, r.nc, b.range AS bin FROM shared_ranges r CROSS JOIN range(10) b),
shared_hist AS (
    SELECT g.stream, g.feature, g.bin::INT AS bin,
           count(b.side) FILTER (WHERE b.side = 'ref')::BIGINT AS n_ref,
           count(b.side) FILTER (WHERE b.side = 'cur')::BIGINT AS n_cur,
           (count(b.side) FILTER (WHERE b.side = 'ref') + 1e-10::DOUBLE) / (any_value(g.nr) + 1e-9::DOUBLE) AS p,
           (count(b.side) FILTER (WHERE b.side = 'cur') + 1e-10::DOUBLE) / (any_value(g.nc) + 1e-9::DOUBLE) AS q
    FROM grid g LEFT JOIN binned b ON b.stream = g.stream AND b.feature = g.feature AND b.bin = g.bin
    GROUP BY g.stream, g.feature, g.bin
)"""

HIST_SHARED_RANGE_SQL = f"WITH {SHARED_HIST_CTE}\nSELECT * FROM shared_hist"

SMOOTHED_DIVERGENCE_SQL = f"""WITH {SHARED_HIST_CTE}
SELECT stream, feature, sum(p * ln(p / q)) AS kl, sqrt(sum(pow(sqrt(p) - sqrt(q), 2))) / sqrt(2.0::DOUBLE) AS hellinger
FROM shared_hist GROUP BY stream, feature"""

HIST_CATEGORICAL_SQL = f"""WITH {_ctes()},
counts AS (
    SELECT stream, (epoch_us(event_time) // 86400000000)::INT AS d, cl AS label, count(*)::BIGINT AS n
    FROM clean_archive GROUP BY ALL
)
SELECT stream, DATE '1970-01-01' + d AS day, label, n, n / sum(n) OVER (PARTITION BY stream, d) AS p FROM counts"""
