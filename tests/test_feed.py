import pytest
from pyspark.sql import functions as F
from driftwatch.sources import feed as feed_source


def test_streamed_decode_equals_batch(spark, odd_dir):
    streamed = feed_source.decode_feed(spark, odd_dir)
    batch = feed_source.decoded_feed(spark, odd_dir)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_decode_stream_resumes_without_loss_or_doubles(spark, odd_dir, scratch):
    from pyspark.sql import functions as F

    log = spark.read.parquet(f"{odd_dir}/feed_messages.parquet")
    src = f"{scratch}/log"
    first = log.filter(F.col("offset") % 2 == 0)
    # the second landing repeats some rows of the first one exactly
    second = log.filter(F.col("offset") % 2 == 1).unionByName(first.filter(F.col("offset") % 10 == 0))
    first.write.parquet(src)
    paths = dict(table_path=f"{scratch}/decoded", quarantine_path=f"{scratch}/quarantine",
                 checkpoint_path=f"{scratch}/ck")
    feed_source.start_decode_stream(spark, src, **paths).awaitTermination()
    second.write.mode("append").parquet(src)
    # the same query restarted from its checkpoint picks up only the new files
    feed_source.start_decode_stream(spark, src, **paths).awaitTermination()
    landed = spark.read.parquet(paths["table_path"]).select(*feed_source.DECODED_COLUMNS)
    batch = feed_source.decoded_feed(spark, odd_dir)
    assert landed.count() == batch.count()
    assert landed.exceptAll(batch).count() == 0
    quarantined = spark.read.parquet(paths["quarantine_path"])
    assert quarantined.count() == batch.filter(~F.col("valid")).count()


def test_whole_labels_keep_every_digit(spark):
    from driftwatch.functions.numbers import whole_number

    labels = {
        "1": 1, "1.0": 1, "1e0": 1, "-3": -3, "9007199254740993": 9007199254740993, "9223372036854775807": 2 ** 63 - 1,
        "9223372036854775808": None, "1.5": None, "1e-30": None, "1e400": None, "NaN": None, "one": None, "": None,
    }
    found = spark.createDataFrame([(t,) for t in labels], "t string").select("t", whole_number(F.col("t")).alias("n"))
    assert {r["t"]: r["n"] for r in found.collect()} == labels
