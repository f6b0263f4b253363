"""Web pages as WARC archives: writing with revisit records, and a splittable, verified reader.

The reader cuts files at every occurrence of the format's magic line, so one large
archive is spread over many tasks. A payload may hold that line too. Each candidate
therefore names the offset where the next record must start, and only candidates
that a chain of such offsets reaches from the start of the file are records;
pointer jumping follows the chains in a logarithmic number of joins.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwatch.llm.common import stored, table
from driftwatch.operators.joins import small_side
from driftwatch.session import ensure_checkpoint_dir, shared_dir

MAGIC = "WARC/1.0\r\n"
END = "\r\n\r\n"
LEAST_SHARED = 100  # payload bytes from which an equal payload is stored once


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks in a value would end it and become blanks."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write (page_id, url, html) rows as WARC files below the new folder `path`.

    Of pages with equal payloads of at least LEAST_SHARED bytes the one with the
    smallest id is a response; the others are revisit records that refer to it and
    carry no payload. A null page is an empty payload; rows with a null id are
    always responses.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    # Ids and digests alone decide what is a revisit, so pages are not moved for it while the list of revisits is small.
    large = pages.filter((F.octet_length("html") >= LEAST_SHARED) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    revisits = small_side(large.join(firsts, "digest").filter("first_id < page_id").distinct())
    pages = pages.join(revisits, ["page_id", "digest"], "left")
    again = F.col("first_id").isNotNull()
    payload = F.when(again, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(MAGIC),
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.col("page_id").cast("string"), F.lit(">"))),
        _header("WARC-Refers-To", F.when(again, F.concat(F.lit("<urn:page:"), F.col("first_id").cast("string"), F.lit(">")))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("Content-Type", F.lit("text/html")),
        _header("Content-Length", F.octet_length(payload)),
        F.lit("\r\n"),
        payload,
    )
    pages.select(record.alias("value")).write.option("lineSep", END).text(path)


def _segments(spark: SparkSession, path: str) -> DataFrame:
    """What follows each magic line up to the next one, with its place: file, split and order in the split."""
    lines = spark.read.option("lineSep", MAGIC).text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("order"),
        "value",
    )


def reachable(candidates: DataFrame) -> DataFrame:
    """The (file, at) of candidates (file, at, next) that a chain of `next` offsets reaches from offset 0.

    Candidates that follow each other without a gap form a run, which a chain can only
    leave at its end. Pointer jumping goes from run to run: after k passes every entry
    within 2**k runs of the start is known. Files without false records are one run.
    """
    in_file = Window.partitionBy("file").orderBy("at")
    broken = F.coalesce(F.lag("next").over(in_file) != F.col("at"), F.lit(True)).cast("int")
    rows = candidates.select("file", "at", "next", broken.alias("broken")).withColumn("run", F.sum("broken").over(in_file))
    exits = rows.groupBy("file", "run").agg(F.max_by("next", "at").alias("exit"))
    rows = stored(rows.join(exits, ["file", "run"]).select("file", "at", "run", "exit"), "archive-runs")
    places = rows.select("file", "at", "run")
    jumps = rows.select("file", "at", "exit")
    known = places.filter("at = 0")
    count = known.count()
    while True:
        ahead = known.join(jumps, ["file", "at"]).select("file", F.col("exit").alias("at")).join(places, ["file", "at"])
        known = stored(known.unionByName(ahead).distinct(), "archive-entries")
        if (now := known.count()) == count:
            break
        count = now
        further = jumps.select("file", F.col("at").alias("exit"), F.col("exit").alias("beyond"))
        jumps = stored(jumps.join(further, ["file", "exit"]).select("file", "at", F.col("beyond").alias("exit")), "archive-jumps")
    entries = known.groupBy("file", "run").agg(F.min("at").alias("entry"))
    return places.join(entries, ["file", "run"]).filter("at >= entry").select("file", "at")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files below `path`: file, head (header lines), payload (binary).

    Files must be uncompressed. Text that looks like a record inside a payload stays
    part of that payload. A record cut off at the end of a file is returned as far as it goes.
    """
    ensure_checkpoint_dir(spark)
    place = ["file", "split", "order"]
    head = F.split_part("value", F.lit(END), F.lit(1))
    length = F.regexp_extract(head, r"(?i)(?:^|\r\n)Content-Length: *(\d{1,18})", 1).try_cast("long")
    places = _segments(spark, path).select(
        *place, F.octet_length("value").alias("bytes"), (F.octet_length(head) + len(END)).alias("head_bytes"), length.alias("length")
    )
    size = F.col("bytes") + len(MAGIC)
    in_split = Window.partitionBy("file", "split").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    places = stored(places.withColumn("before", F.coalesce(F.sum(size).over(in_split), F.lit(0))), "archive-places")
    splits = places.groupBy("file", "split").agg(F.sum(size).alias("size"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("moved"))
    # What stands before a file's first magic line is no record; it has a negative offset.
    places = places.join(splits, ["file", "split"]).withColumn("at", F.col("moved") + F.col("before") - len(MAGIC))
    after = F.col("at") + len(MAGIC) + F.col("head_bytes") + F.col("length") + len(END)
    places = places.withColumn("next", after)

    records = reachable(places.filter("at >= 0 and length is not null"))
    marked = places.join(records.withColumn("start", F.col("at")), ["file", "at"], "left")
    so_far = Window.partitionBy("file").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    owned = marked.withColumn("record", F.last("start", ignorenulls=True).over(so_far)).select(*place, "at", "record", "length")
    parts = owned.groupBy("file", "record").agg(F.count(F.lit(1)).alias("parts"))
    several = owned.join(parts.filter("record is not null and parts > 1"), ["file", "record"], "left_semi")
    outside = owned.filter("record is null and length is not null")
    # Most segments are records as they stand and stay where they are. Listed are those that share a payload with
    # others, and those that look like a record but belong to none.
    listed = small_side(several.unionByName(outside).drop("length"))

    alone = _segments(spark, path).filter(length.isNotNull()).join(listed.select(*place), place, "left_anti").select("file", "value")
    together = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda p: p["value"]), MAGIC)
    joined = _segments(spark, path).join(listed.filter("record is not null"), place).groupBy("file", "record").agg(together.alias("value"))
    whole = alone.unionByName(joined.select("file", "value"))
    start = (F.octet_length(head) + len(END) + 1).cast("int")
    payload = F.substring(F.col("value").cast("binary"), start, length.cast("int"))
    return whole.select("file", head.alias("head"), payload.alias("payload"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to archives, read them back, and report each page's record.

    Returns page_id, payload_bytes, payload_digest (SHA-256), record_type and
    refers_to. Size and digest are those of the full payload as read back; a
    revisit takes them from the record it refers to.
    """
    path = f"{shared_dir(spark)}/driftwatch-llm/archives-{uuid.uuid4().hex}"
    write_archives(table(spark, tables_dir, "pages").select("page_id", "url", "html"), path)
    field = lambda name, value: F.regexp_extract("head", rf"(?:^|\r\n){name}: {value}", 1)
    records = read_archives(spark, path).select(
        field("WARC-Record-ID", r"<urn:page:(-?\d+)>").try_cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Refers-To", r"<urn:page:(-?\d+)>").try_cast("long").alias("refers_to"),
    )
    records = stored(records, "archive-records")
    revisits = records.filter("record_type = 'revisit'")
    first = records.filter("record_type = 'response' and page_id is not null").join(
        revisits.select(F.col("refers_to").alias("page_id")).distinct(), "page_id", "left_semi"
    ).filter(F.col("payload_bytes") >= LEAST_SHARED).groupBy(F.col("page_id").alias("refers_to")).agg(
        F.min(F.struct("payload_bytes", "payload_digest")).alias("full")
    )
    resolved = revisits.select("page_id", "record_type", "refers_to").join(first, "refers_to")
    return records.filter("record_type <> 'revisit'").unionByName(
        resolved.select("page_id", "full.payload_bytes", "full.payload_digest", "record_type", "refers_to")
    )
