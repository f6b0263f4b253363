"""Column expressions for binning and for the two divergences.

Both detectors compare a reference distribution p with a current one q:

* KL divergence KL(p || q) = sum p * ln(p / q), in nats;
* Hellinger distance H = sqrt(sum (sqrt p - sqrt q)^2) / sqrt 2, in [0, 1].

Two binnings exist. The hybrid detector bins each side over its *own* range
into `int((x - lo) / ((hi - lo) / 10))` (so the maximum lands in an eleventh
bin, 10) and gives a bin missing on one side the share 1e-10, unnormalised.
The dual detector bins both sides over their *shared* range into ten bins,
counting the inner edges at or below x, and smooths every bin's count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

N_BINS = 10
# Share given to a bin that one side of an own-range comparison lacks.
MISSING_SHARE = 1e-10
# Pseudo-count added to every shared-range bin; the denominator gets N_BINS of them.
SMOOTHING = 1e-10
SQRT2 = 2.0 ** 0.5


def own_range_bin(x: Column, lo: Column, hi: Column) -> Column:
    """Own-range bin of x: truncated (x - lo) / width, 0 for a constant column, null for null."""
    width = (hi - lo) / F.lit(float(N_BINS))
    return (
        F.when(x.isNull(), F.lit(None).cast("int"))
        .when(hi == lo, F.lit(0))
        .otherwise(((x - lo) / width).cast("int"))
    )


def shared_range_bin(x: Column, lo: Column, hi: Column) -> Column:
    """Shared-range bin 0..9 of x: the number of inner edges lo + i*((hi-lo)/10) at or below x.

    Counting edges (rather than flooring) reproduces half-open bins with a closed
    last bin exactly, in double precision; a constant range puts every value in bin 9.
    """
    width = (hi - lo) / F.lit(float(N_BINS))
    edges = [F.when(x >= lo + F.lit(float(i)) * width, 1).otherwise(0) for i in range(1, N_BINS)]
    total = edges[0]
    for e in edges[1:]:
        total = total + e
    return F.when(x.isNotNull(), total.cast("int"))


def smoothed_share(n: Column, total: Column) -> Column:
    """(n + 1e-10) / (total + 10 * 1e-10)."""
    return (n + F.lit(SMOOTHING)) / (total + F.lit(SMOOTHING * N_BINS))


def kl_term(p: Column, q: Column) -> Column:
    return p * F.log(p / q)


def hellinger_term(p: Column, q: Column) -> Column:
    return F.pow(F.sqrt(p) - F.sqrt(q), 2)


def hellinger_from_sum(sum_sq: Column) -> Column:
    return F.sqrt(sum_sq) / F.lit(SQRT2)
