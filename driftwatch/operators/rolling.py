"""Trailing-row statistics over per-key score series.

Every decision rule of the monitors looks at the last n scores of a series
(n = 10, 20, 50, 100). Series are numbered densely per key (`pos`), cut into
blocks with a halo of earlier rows (`with_halo`), and evaluated with row-frame
windows per block, so a key with billions of steps still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwatch.operators.ordering import with_halo

Frame = Callable[[int], Window]


def with_trailing(
    series: DataFrame,
    keys: Sequence[str],
    pos: str,
    halo: int,
    columns: Callable[[Frame, Frame], dict[str, Column]],
) -> DataFrame:
    """Add columns built from trailing frames of the series.

    `columns(last, earlier)` returns {name: expression}; `last(n)` is the frame
    of the last n rows including the current one and `earlier(n)` the n rows
    before it. `halo` must cover the longest frame used.
    """
    base = Window.partitionBy(*keys, "_blk").orderBy(pos)

    def last(n: int) -> Window:
        if n - 1 > halo:
            raise ValueError("frame longer than the halo")
        return base.rowsBetween(-(n - 1), 0)

    def earlier(n: int) -> Window:
        if n > halo:
            raise ValueError("frame longer than the halo")
        return base.rowsBetween(-n, -1)

    blocked = with_halo(series, pos, halo)
    exprs = columns(last, earlier)
    return (
        blocked.select("*", *[e.alias(name) for name, e in exprs.items()])
        .filter(F.col("_own"))
        .drop("_blk", "_own")
    )


def rolling_threshold(
    score: str, pos: str, last: Frame, window: int, warmup: int, k: float, floor_value: float = 0.1
) -> Column:
    """`floor_value` while fewer than `warmup` scores exist, else mean + k * sd of the last `window`."""
    return (
        F.when(F.col(pos) + 1 < warmup, F.lit(floor_value))
        .otherwise(F.avg(score).over(last(window)) + F.lit(k) * F.stddev_pop(score).over(last(window)))
    )


def clamped_threshold(
    score: str, pos: str, last: Frame, window: int = 20, warmup: int = 5, k: float = 1.5,
    low: float = 0.05, high: float = 0.5, floor_value: float = 0.1,
) -> Column:
    """Like `rolling_threshold`, then limited to [low, high]."""
    raw = F.avg(score).over(last(window)) + F.lit(k) * F.stddev_pop(score).over(last(window))
    return F.when(F.col(pos) + 1 < warmup, F.lit(floor_value)).otherwise(
        F.least(F.greatest(raw, F.lit(low)), F.lit(high))
    )


def minmax_normalised(score: str, earlier: Frame, history: int = 100) -> Column:
    """Min-max normalise a score by itself and up to `history` earlier scores.

    With fewer than two earlier scores the raw score is kept; a flat history
    gives 0.5.
    """
    x = F.col(score)
    n = F.count(x).over(earlier(history))
    lo = F.least(F.min(x).over(earlier(history)), x)
    hi = F.greatest(F.max(x).over(earlier(history)), x)
    return F.when(n < 2, x).when(hi == lo, F.lit(0.5)).otherwise((x - lo) / (hi - lo))
