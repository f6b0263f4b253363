from pyspark.sql import functions as F

from driftwatch.sources.archive import CLEAN_ARCHIVE_SQL, clean_archive, merge_into_archive
from driftwatch.sources.tables import read_table
from tests.compare import assert_same, duck


def test_clean_archive_matches_sql(spark, odd_dir):
    got = clean_archive(spark, odd_dir)
    want = duck(odd_dir).sql(CLEAN_ARCHIVE_SQL).df()
    assert_same(got, want)


def test_positions_do_not_depend_on_partitioning(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    cat = read_table(spark, sf001, "stream_catalog")
    from driftwatch.operators.ordering import number_rows

    a = number_rows(obs.dropDuplicates(["record_id"]), ["stream"], ["event_time", "record_id"], num_partitions=3)
    b = number_rows(obs.dropDuplicates(["record_id"]), ["stream"], ["event_time", "record_id"], num_partitions=29)
    diff = a.select("record_id", "seq").exceptAll(b.select("record_id", "seq"))
    assert diff.count() == 0
    per_stream = a.groupBy("stream").agg(F.count("*").alias("n"), F.max("seq").alias("mx"), F.countDistinct("seq").alias("d"))
    assert per_stream.filter((F.col("mx") != F.col("n") - 1) | (F.col("d") != F.col("n"))).count() == 0
    del cat


def test_merge_is_idempotent(spark, sf0001, scratch):
    obs = read_table(spark, sf0001, "observations")
    cat = read_table(spark, sf0001, "stream_catalog")
    path = f"{scratch}/archive"
    first_half = obs.filter(F.col("event_time") < "2026-02-15")
    merge_into_archive(spark, first_half, cat, path, exists=False)
    merge_into_archive(spark, obs, cat, path, exists=True)
    once = spark.read.parquet(path).select(clean_archive(spark, sf0001).columns)
    merge_into_archive(spark, obs, cat, path, exists=True)
    twice = spark.read.parquet(path).select(once.columns)
    expected = clean_archive(spark, sf0001)
    import os

    folders = {d for d in os.listdir(path) if d.startswith("stream=")}
    assert len(folders) == expected.select("stream").distinct().count()
    assert twice.count() == expected.count()
    assert twice.exceptAll(expected).count() == 0
    assert expected.exceptAll(twice).count() == 0


def test_a_narrow_job_scans_only_its_columns(spark, sf0001):
    plan = clean_archive(spark, sf0001).select("seq", "at1")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,at1:double>" in plan


def test_records_landed_later_are_seen_and_a_rerun_changes_nothing(spark, sf0001, scratch):
    obs = read_table(spark, sf0001, "observations")
    read_table(spark, sf0001, "stream_catalog").write.parquet(f"{scratch}/stream_catalog.parquet")
    obs.filter("event_time < '2026-02-15'").write.parquet(f"{scratch}/observations.parquet")
    before = clean_archive(spark, scratch).count()
    obs.write.mode("append").parquet(f"{scratch}/observations.parquet")
    expected = clean_archive(spark, sf0001)
    for _ in range(2):
        after = clean_archive(spark, scratch)
        assert before < after.count() == expected.count()
        assert after.exceptAll(expected).count() == 0
