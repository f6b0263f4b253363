"""The two closed-loop monitors as pure state transitions.

A closed-loop monitor feeds its decisions back into what it compares next: a
drift promotes the current window to reference (hybrid) or shrinks the sliding
buffer (dual). That makes the steps of one stream sequential, so each monitor is
a transition `(state, rows of one step) -> (state, step log row)` over bounded
state: at most a few thousand records per window and the last 100 scores per
series. The same transition runs in batch replays (`plans.monitors`) and in
streaming (`streaming.monitors`); streams run in parallel.

Binning and divergences here are the NumPy twins of the Spark expressions in
`functions.divergence`, written with the same double-precision operations so
that rescoring a logged window with the Spark operators gives the same scores.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

import numpy as np

from driftwatch.functions.divergence import MISSING_SHARE, N_BINS, SMOOTHING

FEATURES = ["at1", "at2", "at3", "at4", "at5", "at6"]

# Each column's own scores in a step log: they show which column moved.
COLUMN_SCORES = "array<struct<column_name: string, kl: double, hellinger: double>>"


# ---------------------------------------------------------------------------
# Scores
# ---------------------------------------------------------------------------

def _own_shares(x: np.ndarray) -> dict:
    n = len(x)
    present = x[~np.isnan(x)]
    shares: dict = {}
    if len(present):
        lo, hi = present.min(), present.max()
        if hi == lo:
            bins = np.zeros(len(present), dtype=np.int64)
        else:
            bins = ((present - lo) / ((hi - lo) / float(N_BINS))).astype(np.int64)
        values, counts = np.unique(bins, return_counts=True)
        shares = {int(v): c / n for v, c in zip(values, counts)}
    missing = n - len(present)
    if missing:
        shares[None] = missing / n
    return shares


def _label_shares(labels: list) -> dict:
    n = len(labels)
    counts: dict = {}
    for v in labels:
        counts[v] = counts.get(v, 0) + 1
    return {k: c / n for k, c in counts.items()}


def _pair(p: dict, q: dict) -> tuple[float, float]:
    if not p or not q:
        return 0.0, 0.0
    kl = 0.0
    h2 = 0.0
    for k in set(p) | set(q):
        a = p.get(k, MISSING_SHARE)
        b = q.get(k, MISSING_SHARE)
        kl += a * math.log(a / b)
        h2 += (math.sqrt(a) - math.sqrt(b)) ** 2
    return kl, math.sqrt(h2) / math.sqrt(2.0)


def table_scores(ref_x: np.ndarray, ref_y: list, cur_x: np.ndarray, cur_y: list, n_features: int):
    """Mean own-range KL and Hellinger over the first N features and the label."""
    if len(ref_y) == 0 or len(cur_y) == 0:
        return 0.0, 0.0, {}
    per = {}
    for i in range(n_features):
        per[FEATURES[i]] = _pair(_own_shares(ref_x[:, i]), _own_shares(cur_x[:, i]))
    per["cl"] = _pair(_label_shares(ref_y), _label_shares(cur_y))
    kl = float(np.mean([v[0] for v in per.values()]))
    h = float(np.mean([v[1] for v in per.values()]))
    return kl, h, per


def smoothed_scores(ref: np.ndarray, cur: np.ndarray) -> tuple[float, float] | None:
    """Shared-range, smoothed KL and Hellinger of two samples; None when a side has no value."""
    ref = ref[~np.isnan(ref)]
    cur = cur[~np.isnan(cur)]
    if len(ref) == 0 or len(cur) == 0:
        return None
    lo = min(ref.min(), cur.min())
    hi = max(ref.max(), cur.max())
    edges = lo + np.arange(1, N_BINS, dtype=np.float64) * ((hi - lo) / float(N_BINS))
    p = (np.bincount(np.searchsorted(edges, ref, side="right"), minlength=N_BINS) + SMOOTHING) / (
        len(ref) + SMOOTHING * N_BINS
    )
    q = (np.bincount(np.searchsorted(edges, cur, side="right"), minlength=N_BINS) + SMOOTHING) / (
        len(cur) + SMOOTHING * N_BINS
    )
    kl = float(np.sum(p * np.log(p / q)))
    h = float(np.sqrt(np.sum((np.sqrt(p) - np.sqrt(q)) ** 2)) / np.sqrt(2.0))
    return kl, h


def hopping_divergences(x: np.ndarray, at: np.ndarray, length: int, side: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean smoothed KL and Hellinger over the columns of `x` for windows of `length` rows that end before each of `at`.

    The first `side` rows of a window are the reference, its last `side` rows the current
    side. The scores are those of `smoothed_scores`, for all windows at once; NaN where no
    column has values on both sides.
    """
    scores = np.full((2, x.shape[1], len(at)), np.nan)
    if not len(at):
        return scores[:, 0]
    for column in range(x.shape[1]):
        windows = np.lib.stride_tricks.sliding_window_view(x[:, column], length)[at - length]
        lo, hi = np.fmin.reduce(windows, axis=1), np.fmax.reduce(windows, axis=1)
        # Values at or above each edge; the first column counts all values, the last none.
        above = np.zeros((2, len(at), N_BINS + 1))
        for i in range(N_BINS):
            inside = windows >= (lo + i * ((hi - lo) / float(N_BINS)))[:, None] if i else ~np.isnan(windows)
            above[:, :, i] = inside[:, :side].sum(axis=1), inside[:, -side:].sum(axis=1)
        p, q = (-np.diff(above) + SMOOTHING) / (above[:, :, :1] + SMOOTHING * N_BINS)
        scored = (above[:, :, 0] > 0).all(axis=0)
        scores[0, column, scored] = np.sum(p * np.log(p / q), axis=1)[scored]
        scores[1, column, scored] = (np.sqrt(np.sum((np.sqrt(p) - np.sqrt(q)) ** 2, axis=1)) / np.sqrt(2.0))[scored]
    n = (~np.isnan(scores)).sum(axis=1)
    return np.where(n > 0, np.nansum(scores, axis=1) / np.maximum(n, 1), np.nan)


def _column_scores(scores: dict) -> list[dict]:
    return [{"column_name": name, "kl": kl, "hellinger": hellinger} for name, (kl, hellinger) in scores.items()]


def _normalise(x: float, history: list[float]) -> float:
    if len(history) < 2:
        return x
    lo = min(min(history), x)
    hi = max(max(history), x)
    return 0.5 if hi == lo else (x - lo) / (hi - lo)


def _slope(values: list[float]) -> float:
    n = len(values)
    xs = np.arange(1, n + 1, dtype=np.float64)
    ys = np.asarray(values, dtype=np.float64)
    xm, ym = xs.mean(), ys.mean()
    return float(np.sum((xs - xm) * (ys - ym)) / np.sum((xs - xm) ** 2))


def drift_kind(scores: list[float]) -> str | None:
    """sudden / gradual / incremental / unknown from up to the last ten fused scores."""
    last = scores[-10:]
    if len(last) < 5:
        return None
    slope = _slope(last)
    sd = float(np.std(last))
    mean3 = float(np.mean(last[-3:]))
    if last[-1] > 0.3 and slope > 0.1:
        return "sudden"
    if 0.2 < mean3 <= 0.3 and slope > 0.05:
        return "gradual"
    if mean3 <= 0.15 and abs(slope) < 0.01 and sd < 0.05:
        return "incremental"
    return "unknown"


# ---------------------------------------------------------------------------
# Windows of records
# ---------------------------------------------------------------------------

@dataclass
class Window:
    """Contiguous records [lo, hi) of one stream with their features and labels."""

    lo: int
    hi: int
    x: np.ndarray
    y: list

    def __len__(self) -> int:
        return self.hi - self.lo

    def newest(self, n: int) -> "Window":
        if n >= len(self):
            return self
        return Window(self.hi - n, self.hi, self.x[len(self) - n:], self.y[len(self) - n:])

    def append(self, other: "Window") -> "Window":
        return Window(self.lo, other.hi, np.vstack([self.x, other.x]), self.y + other.y)

    def to_json(self) -> dict:
        return {"lo": self.lo, "hi": self.hi,
                "x": [[None if math.isnan(v) else v for v in row] for row in self.x.tolist()], "y": self.y}

    @staticmethod
    def from_json(d: dict | None) -> "Window | None":
        if d is None:
            return None
        x = np.array([[np.nan if v is None else v for v in row] for row in d["x"]], dtype=np.float64)
        return Window(d["lo"], d["hi"], x.reshape(len(d["y"]), -1), d["y"])


def batch_window(seq: np.ndarray, x: np.ndarray, y: list) -> Window:
    return Window(int(seq[0]), int(seq[-1]) + 1, x, y)


# ---------------------------------------------------------------------------
# Hybrid monitor
# ---------------------------------------------------------------------------

@dataclass
class HybridSettings:
    n_features: int = 3
    window_size: int = 500
    reference_cap: int = 1000
    min_size: int = 200
    max_size: int = 2000
    shrink: float = 0.8
    grow: float = 1.1
    warning_level: float = 0.05
    latch_release: float = 0.8
    kl_weight: float = 0.6
    hellinger_weight: float = 0.4
    history: int = 100
    threshold_window: int = 20


@dataclass
class HybridState:
    ref: Window | None = None
    cur: Window | None = None
    size: int = 500
    latched: bool = False
    kl: list = field(default_factory=list)
    hellinger: list = field(default_factory=list)
    hybrid: list = field(default_factory=list)

    def dumps(self) -> str:
        return json.dumps({
            "ref": self.ref.to_json() if self.ref else None, "cur": self.cur.to_json() if self.cur else None,
            "size": self.size, "latched": self.latched, "kl": self.kl, "hellinger": self.hellinger,
            "hybrid": self.hybrid,
        })

    @staticmethod
    def loads(text: str) -> "HybridState":
        d = json.loads(text)
        return HybridState(Window.from_json(d["ref"]), Window.from_json(d["cur"]), d["size"], d["latched"],
                           d["kl"], d["hellinger"], d["hybrid"])


HYBRID_LOG_FIELDS = [
    ("status", "string"), ("kl", "double"), ("hellinger", "double"), ("kl_norm", "double"),
    ("hellinger_norm", "double"), ("hybrid", "double"), ("threshold", "double"), ("drift", "boolean"),
    ("warning", "boolean"), ("drift_type", "string"), ("action", "string"), ("latched", "boolean"),
    ("window_size", "int"), ("n_ref", "long"), ("n_cur", "long"), ("ref_lo", "long"), ("ref_hi", "long"),
    ("cur_lo", "long"), ("cur_hi", "long"), ("column_scores", COLUMN_SCORES),
]


def _resize(size: int, drift: bool, s: HybridSettings) -> int:
    if drift:
        return max(s.min_size, int(s.shrink * size))
    return min(s.max_size, int(s.grow * size))


def hybrid_step(state: HybridState, batch: Window, s: HybridSettings) -> tuple[HybridState, dict]:
    """One batch through the hybrid monitor."""
    log = {k: None for k, _ in HYBRID_LOG_FIELDS}
    if state.ref is None:
        state.ref = batch
        log.update(status="initializing", window_size=state.size, n_ref=len(batch), n_cur=0,
                   ref_lo=batch.lo, ref_hi=batch.hi, latched=state.latched)
        return state, log
    if state.cur is None:
        state.cur = batch
    else:
        if len(state.cur) >= state.size:
            state.cur = state.cur.newest(max(state.size // 2, 1))
        state.cur = state.cur.append(batch)
    state.ref = state.ref.newest(s.reference_cap)
    state.cur = state.cur.newest(state.size)
    ref, cur = state.ref, state.cur
    kl, h, per = table_scores(ref.x, ref.y, cur.x, cur.y, s.n_features)
    kl_norm = _normalise(kl, state.kl[-s.history:])
    h_norm = _normalise(h, state.hellinger[-s.history:])
    hybrid = s.kl_weight * kl_norm + s.hellinger_weight * h_norm
    state.kl = (state.kl + [kl])[-s.history:]
    state.hellinger = (state.hellinger + [h])[-s.history:]
    state.hybrid = (state.hybrid + [hybrid])[-max(s.threshold_window, 10):]
    recent = state.hybrid[-s.threshold_window:]
    if len(recent) < 5:
        threshold = 0.1
    else:
        threshold = min(max(float(np.mean(recent)) + 1.5 * float(np.std(recent)), 0.05), 0.5)
    drift = hybrid > threshold
    warning = hybrid > s.warning_level and not drift
    log.update(status="scored", kl=kl, hellinger=h, kl_norm=kl_norm, hellinger_norm=h_norm, hybrid=hybrid,
               threshold=threshold, drift=drift, warning=warning, n_ref=len(ref), n_cur=len(cur),
               ref_lo=ref.lo, ref_hi=ref.hi, cur_lo=cur.lo, cur_hi=cur.hi, column_scores=_column_scores(per))
    if drift:
        log.update(drift_type=drift_kind(state.hybrid), action="adapt")
        state.ref, state.cur = state.cur, None
        state.size = _resize(state.size, True, s)
        state.latched = False
    elif warning and not state.latched:
        log.update(action="train_standby")
        state.latched = True
    else:
        log.update(action="grow")
        state.size = _resize(state.size, False, s)
        if hybrid < s.warning_level * s.latch_release:
            state.latched = False
    log.update(latched=state.latched, window_size=state.size)
    return state, log


# ---------------------------------------------------------------------------
# Dual monitor
# ---------------------------------------------------------------------------

@dataclass
class DualSettings:
    window_size: int = 200
    min_size: int = 150
    max_size: int = 500
    adapt_rate: float = 0.1
    keep: float = 0.7
    move: float = 0.3
    history: int = 50
    warmup: int = 10
    sd_factor: float = 1.0


@dataclass
class DualState:
    buffer: Window | None = None
    size: int = 200
    active: list | None = None
    kl: list = field(default_factory=list)
    hellinger: list = field(default_factory=list)
    counts: dict = field(default_factory=dict)
    version: int = 0

    def dumps(self) -> str:
        return json.dumps({
            "buffer": self.buffer.to_json() if self.buffer else None, "size": self.size, "active": self.active,
            "kl": self.kl, "hellinger": self.hellinger, "counts": list(self.counts.items()), "version": self.version,
        })

    @staticmethod
    def loads(text: str) -> "DualState":
        d = json.loads(text)
        return DualState(
            Window.from_json(d["buffer"]), d["size"], d["active"], d["kl"], d["hellinger"], dict(d["counts"]), d["version"]
        )


DUAL_LOG_FIELDS = [
    ("n_buffer", "long"), ("ready", "boolean"), ("kl", "double"), ("kl_threshold", "double"),
    ("kl_drift", "boolean"), ("hellinger", "double"), ("hellinger_threshold", "double"),
    ("hellinger_drift", "boolean"), ("drift", "boolean"), ("detector", "string"), ("primary_detector", "string"),
    ("confidence", "double"), ("drift_type", "string"), ("window_size", "int"), ("model_version", "long"),
    ("prediction", "string"), ("accuracy", "double"), ("ref_lo", "long"), ("cur_lo", "long"), ("cur_hi", "long"),
    ("column_scores", COLUMN_SCORES),
]


def _fit_counts(counts: dict, labels: list) -> dict:
    for y in labels:
        if y is not None:
            counts[y] = counts.get(y, 0) + 1
    return counts


def _majority(counts: dict) -> str:
    if not counts:
        return "0"
    return max(counts, key=counts.get)


def _detect(history: list, score: float | None, s: DualSettings) -> tuple[list, float, float, bool]:
    if score is None:
        return history, 0.0, 0.0, False
    history = (history + [score])[-s.history:]
    if len(history) < s.warmup:
        threshold = 0.1
    else:
        threshold = float(np.mean(history)) + s.sd_factor * float(np.std(history))
    return history, score, threshold, score > threshold


def dual_step(state: DualState, batch: Window, s: DualSettings) -> tuple[DualState, dict]:
    """One batch through the dual monitor.

    The most confident detector that fires (KL before Hellinger) shrinks the buffer
    for the next step. A confidence over 1 also starts a new, empty model.
    """
    if state.active is None:
        state.active = [f"at{i + 1}" for i in range(batch.x.shape[1]) if np.any(~np.isnan(batch.x[:, i]))]
    state.buffer = batch if state.buffer is None else state.buffer.append(batch)
    state.buffer = state.buffer.newest(state.size)
    state.counts = _fit_counts(state.counts, batch.y)
    prediction = _majority(state.counts)
    labelled = [y for y in batch.y if y is not None]
    accuracy = 1.0 if not labelled else sum(1 for y in labelled if y == prediction) / len(labelled)
    buf = state.buffer
    ready = len(buf) >= s.min_size
    half = len(buf) // 2
    per = {}
    for f in state.active if ready else ():
        i = int(f.removeprefix("at")) - 1
        scored = smoothed_scores(buf.x[:half, i], buf.x[half:, i])
        if scored is not None:
            per[f] = scored
    kl_score, h_score = np.mean(list(per.values()), axis=0).tolist() if per else (None, None)
    state.kl, kl, kl_thr, kl_fired = _detect(state.kl, kl_score, s)
    state.hellinger, h, h_thr, h_fired = _detect(state.hellinger, h_score, s)
    fired = {name: score / thr for name, on, score, thr in (("kl", kl_fired, kl, kl_thr), ("hellinger", h_fired, h, h_thr)) if on}
    detector, primary = next(iter(fired), None), max(fired, key=fired.get, default=None)
    confidence = fired.get(primary)
    if fired:
        target = max(s.min_size, int(state.size * (1 - s.adapt_rate)))
        state.size = int(s.keep * state.size + s.move * target)
        if confidence > 1:
            state.counts, state.version = {}, state.version + 1
    log = {
        "n_buffer": len(buf), "ready": ready, "kl": kl, "kl_threshold": kl_thr, "kl_drift": kl_fired,
        "hellinger": h, "hellinger_threshold": h_thr, "hellinger_drift": h_fired, "drift": bool(fired),
        "detector": detector, "primary_detector": primary, "confidence": confidence,
        "drift_type": {"kl": "sudden", "hellinger": "gradual/incremental"}.get(detector),
        "window_size": state.size, "model_version": state.version, "prediction": prediction,
        "accuracy": accuracy, "ref_lo": buf.lo if ready else None, "cur_lo": buf.lo + half if ready else None,
        "cur_hi": buf.hi, "column_scores": _column_scores(per),
    }
    return state, log
