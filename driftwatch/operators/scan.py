"""Sequential rules over long step series, run in parallel.

Window sizes and warning latches follow a rule that depends on the previous
step's state with truncation, so no closed form or window function computes
them. The state space is small and finite, though (a window size between 0 and
a few thousand, maybe with a flag), so the effect of a run of steps is a map
from states to states, and maps compose associatively. The scan therefore runs
in three parallel phases:

1. per (key, block of steps): compose the block's transitions into one map,
   evaluated for every state at once with NumPy;
2. per key: walk the blocks' maps from the initial state, giving each block its
   start state (one small array per block, never the steps themselves);
3. per (key, block): replay the block's steps from its start state and emit the
   state after every step.

Blocks have a fixed number of steps, so no task ever holds more than one block
of a key, however long the key's series is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SCAN_BLOCK = 1 << 20

# transition(states, row) -> next states, vectorised over an int64 array of states
Transition = Callable[[np.ndarray, dict[str, Any]], np.ndarray]
# emit(state_before, state_after, row) -> output values for the row
Emit = Callable[[int, int, dict[str, Any]], dict[str, Any]]


def _block_maps(transition: Transition, n_states: int, pos: str, inputs: Sequence[str], keys: Sequence[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(pos)
        image = np.arange(n_states, dtype=np.int64)
        for row in pdf[list(inputs)].to_dict("records"):
            image = np.clip(transition(image, row), 0, n_states - 1)
        out = pdf.iloc[:1][[*keys, "_blk"]].copy()
        out["_map"] = [image.tolist()]
        return out

    return run


def _block_starts(init: int, keys: Sequence[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_blk")
        state = init
        starts = []
        for image in pdf["_map"]:
            starts.append(state)
            state = int(image[state])
        out = pdf[[*keys, "_blk"]].copy()
        out["_start"] = starts
        return out

    return run


def _replay(transition: Transition, emit: Emit, n_states: int, pos: str, inputs: Sequence[str],
            keys: Sequence[str], outputs: Sequence[str]):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(pos)
        state = int(pdf["_start"].iloc[0])
        rows = []
        for row in pdf[list(inputs)].to_dict("records"):
            after = int(transition(np.array([state], dtype=np.int64), row)[0])
            if not 0 <= after < n_states:
                raise ValueError(f"state {after} left the scan's domain of {n_states} states")
            rows.append(emit(state, after, row))
            state = after
        out = pdf[[*keys, pos]].reset_index(drop=True)
        emitted = pd.DataFrame(rows, columns=list(outputs))
        return pd.concat([out, emitted], axis=1)

    return run


def finite_state_scan(
    series: DataFrame,
    keys: Sequence[str],
    pos: str,
    inputs: Sequence[str],
    transition: Transition,
    n_states: int,
    init: int,
    emit: Emit,
    output_schema: T.StructType,
    block: int = SCAN_BLOCK,
) -> DataFrame:
    """Replay `transition` over each key's series in `pos` order.

    `series` holds `keys`, a dense 0-based `pos` and the `inputs` columns. The
    result holds keys, pos and the `output_schema` fields emitted per row.
    """
    from driftwatch.session import ship_package

    ship_package(series.sparkSession)
    keys = list(keys)
    blocked = series.select(*keys, pos, *inputs).withColumn(
        "_blk", F.floor(F.col(pos) / F.lit(block)).cast("long")
    )
    key_fields = [series.schema[k] for k in keys]
    map_schema = T.StructType(key_fields + [
        T.StructField("_blk", T.LongType()), T.StructField("_map", T.ArrayType(T.LongType())),
    ])
    maps = blocked.groupBy(*keys, "_blk").applyInPandas(
        _block_maps(transition, n_states, pos, inputs, keys), map_schema
    )
    start_schema = T.StructType(key_fields + [
        T.StructField("_blk", T.LongType()), T.StructField("_start", T.LongType()),
    ])
    starts = maps.groupBy(*keys).applyInPandas(_block_starts(init, keys), start_schema)
    out_schema = T.StructType(key_fields + [series.schema[pos]] + list(output_schema.fields))
    return (
        blocked.join(starts, [*keys, "_blk"])
        .groupBy(*keys, "_blk")
        .applyInPandas(
            _replay(transition, emit, n_states, pos, inputs, keys, output_schema.fieldNames()), out_schema
        )
    )
