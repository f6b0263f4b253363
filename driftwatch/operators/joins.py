"""Joining per-key summaries back to rows without shuffling the rows by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwatch.session import materialize

# Per-key tables up to this many rows are broadcast to the row side.
BROADCAST_ROWS = 1_000_000


def small_side(summary: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Materialise a per-key summary and mark it for broadcast when its size is checked small.

    A per-key summary (a count or a range per stream) joined back to the rows by
    key would otherwise shuffle the rows by key, sending a very large stream to
    one task. The summary is checkpointed first, so counting it is cheap; beyond
    `max_rows` the ordinary shuffle join is kept.
    """
    table = materialize(summary)
    return F.broadcast(table) if table.count() <= max_rows else table
