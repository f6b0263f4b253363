"""Exact rules for what counts as a message, a data line and a week."""

import datetime as dt

from pyspark.sql import functions as F

from driftwatch.plans import hybrid
from driftwatch.sources.feed import payload_is_object

# Made up for the test: payloads and whether each holds exactly one JSON object.
PAYLOADS = {
    '{"at1":1}': True, '{}': True, '{"at1":1}\n': True, '\t{"at1":1}': True, '{"at1":NaN}': True, '{"a":"]"}': True,
    '{"at1":1} {"at1":2}': False, '{"at1":1},{"at1":2}': False, '{"at1":1}}': False, "{'at1':1}": False,
    '{"at1":1}] {"x":1}': False, '[{"at1":1}]': False, '{"at1":': False, "heartbeat": False, "": False, "null": False,
}


def test_only_a_single_json_object_is_valid(spark):
    rows = spark.createDataFrame([(k, k.encode()) for k in PAYLOADS] + [("bytes", b'{"a":"\xff"}'), ("null", None)], "name string, value binary")
    found = {r["name"]: r["valid"] for r in rows.select("name", payload_is_object().alias("valid")).collect()}
    assert found == PAYLOADS | {"bytes": False, "null": False}


def test_archive_weeks_do_not_move_with_the_session_time_zone(spark, sf0001):
    start = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    assert hybrid.ARCHIVE_START == int(start.timestamp()) * 1_000_000
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = lambda: sorted((r["stream"], r["week"], round(r["kl"] or 0, 9)) for r in hybrid.weekly_table_drift(spark, sf0001).collect())
    expected = rows()
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert rows() == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
