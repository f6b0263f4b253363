"""Order-dependent building blocks that stay parallel when one key is huge.

Spark rows have no order, and a window partitioned by a stream name puts the
whole stream in one task. A single stream may hold a third of all rows, so the
helpers here split every key across many tasks:

* `number_rows` gives each row its dense 0-based position within its key by
  range partitioning, per-partition counts and prefix sums. No task ever holds
  more than one range partition.
* `with_halo` cuts a long, densely numbered series into fixed blocks and copies
  the few rows a trailing row frame needs from the previous block, so a
  `rowsBetween(-(n-1), 0)` window can run per block instead of per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one series handled by one window task. Large enough that halo copies
# are negligible, small enough that a task's sort fits in memory.
SERIES_BLOCK = 1 << 20

# Rows that one task sorts for a window over small groups, such as the rows of a step.
TASK_ROWS = 200_000

_PART_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    out: str = "seq",
    num_partitions: int | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """Add `out`, the dense 0-based position of each row within `keys` in `order`.

    `keys` must be non-null and `order` must be a total order within a key (end it
    with a unique column). The plan is one range shuffle on (keys, order), a
    per-partition sort, a count per (key, partition) and a join with those counts'
    prefix sums; the count table has at most partitions + keys rows, and the join
    is left to adaptive execution, which broadcasts it when its measured size is
    small and sort-merges it otherwise.

    With `dedupe`, rows equal in (keys, order) are kept once; since copies land in
    the same range partition this costs no extra shuffle. `order` must then be
    plain column names.

    The range partition count is at least the input's partition count, so range
    partitions stay about the size of input splits as the data grows.

    The tagged rows are checkpointed (reliably, to the session's shared
    checkpoint folder) before they are counted and joined: the count branch and
    the row branch must see the very same range partitions, and a range
    partitioner planned twice samples twice. The checkpoint also makes the
    positions survive lost executors.
    """
    from driftwatch.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    sort_cols = [F.col(k) for k in keys] + [F.col(c) if isinstance(c, str) else c for c in order]
    n = num_partitions or max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), df.rdd.getNumPartitions()
    )
    ranged = df.repartitionByRange(n, *sort_cols)
    if dedupe:
        ranged = ranged.dropDuplicates([*keys, *order])
    tagged = (
        ranged.sortWithinPartitions(*sort_cols)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_rpart", F.shiftright(F.col("_rid"), _PART_SHIFT))
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(*keys, "_rpart").agg(
        F.count(F.lit(1)).alias("_rn"), F.min("_rid").alias("_rfirst")
    )
    before = Window.partitionBy(*keys).orderBy("_rpart").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_roffset", F.coalesce(F.sum("_rn").over(before), F.lit(0)))
    numbered = tagged.join(counts.drop("_rn"), [*keys, "_rpart"])
    return numbered.withColumn(
        out, (F.col("_roffset") + F.col("_rid") - F.col("_rfirst")).cast("long")
    ).drop("_rid", "_rpart", "_rfirst", "_roffset")


def spread_groups(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Deal out `df`, of about `rows` rows, by `keys` for a window over them, to more tasks the more rows there are.

    A shuffle has a fixed number of partitions, so without this a task's memory grows
    with the input. Tables that those partitions hold easily are left to Spark.
    """
    tasks = -(-rows // TASK_ROWS)
    fixed = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if tasks > fixed else df


def with_halo(df: DataFrame, pos: str, halo: int, block: int = SERIES_BLOCK) -> DataFrame:
    """Tag rows with `_blk` (block of `pos`) and `_own`, adding halo copies.

    Each block also receives copies (`_own` false) of the last `halo` rows of the
    block before it, so any trailing frame of up to `halo + 1` rows is complete
    inside a block. `pos` must be dense within the series. Partition windows by
    (keys, `_blk`) and keep `_own` rows afterwards.
    """
    if halo >= block:
        raise ValueError("halo must be smaller than the block")
    blk = F.floor(F.col(pos) / F.lit(block)).cast("long")
    home = df.withColumn("_blk", blk).withColumn("_own", F.lit(True))
    copies = (
        df.filter(F.pmod(F.col(pos), F.lit(block)) >= block - halo)
        .withColumn("_blk", blk + 1)
        .withColumn("_own", F.lit(False))
    )
    return home.unionByName(copies)


def trailing(keys: Sequence[str], pos: str, rows: int) -> Window:
    """Frame of the last `rows` rows up to and including the current one, per block."""
    return Window.partitionBy(*keys, "_blk").orderBy(pos).rowsBetween(-(rows - 1), 0)


def series_position(df: DataFrame, keys: Sequence[str], order: str, out: str = "pos") -> DataFrame:
    """Dense 0-based position of the rows of a per-step series within each key.

    `order` must be unique within a key. This is a block-wise running count (no
    range partitioning, no checkpoint), cheaper than `number_rows` for series
    that are already a small fraction of the data.
    """
    counted = running_total(df.withColumn("_one", F.lit(1)), keys, order, "_one", out, how="sum")
    return counted.withColumn(out, (F.col(out) - 1).cast("long")).drop("_one")


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    out: str,
    how: str = "sum",
    inclusive: bool = True,
    block: int = SERIES_BLOCK,
) -> DataFrame:
    """Add `out`: the running `how` ("sum", "min" or "max") of `value` within `keys` in `order`.

    With `inclusive=False` the current row is left out. Rows are grouped into
    blocks of `order` values; each block's total is an aggregate, a window over
    the (few) block totals of a key carries earlier blocks forward, and a window
    inside each block finishes the job. A key is never processed in one task,
    only its blocks are. `order` must be unique within a key.
    """
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    t = df.withColumn("_blk", F.floor(F.col(order) / F.lit(block)).cast("long"))
    block_total = t.groupBy(*keys, "_blk").agg(agg(value).alias("_btot"))
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = block_total.select(*keys, "_blk", agg("_btot").over(earlier_blocks).alias("_carry"))
    inside = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0 if inclusive else -1
    )
    within = agg(value).over(inside)
    combined = (
        F.coalesce(F.col("_carry"), F.lit(0)) + F.coalesce(within, F.lit(0))
        if how == "sum"
        else F.greatest(F.col("_carry"), within)
        if how == "max"
        else F.least(F.col("_carry"), within)
    )
    return t.join(carry, [*keys, "_blk"], "left").withColumn(out, combined).drop("_blk", "_carry")


def running_max_before(
    df: DataFrame, keys: Sequence[str], order: str, value: str, out: str, block: int = SERIES_BLOCK
) -> DataFrame:
    """Add `out`: the largest `value` at a strictly lower `order` within `keys`."""
    return running_total(df, keys, order, value, out, how="max", inclusive=False, block=block)
