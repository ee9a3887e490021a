"""Exact quantiles by linear interpolation, computed as a distributed selection.

The q-quantile of n sorted values is taken at zero-based position
``(n - 1) * q``: the value at ``floor`` plus the fraction times the gap to the
next value. This is the common linear definition (numpy's default and
Spark's ``percentile``), and the one the cleaning job's fences depend on.

``F.percentile`` keeps every distinct value in a single final buffer, which
does not scale to high-cardinality columns. Instead:

1. ``groupBy(value).agg(sum(weight))`` collapses repeated values with
   map-side partial aggregation, so a value that holds a third of all rows
   costs one row.
2. The distinct values are range-partitioned and sorted, and each one's
   position in the global order comes from the stored in-partition positions
   plus per-partition offsets (see ``ranking``).
3. Only the values at the target positions (two per quantile) are returned.

Only bounded summaries reach the driver. The distinct-value table is persisted
for the duration of the call and released after it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import nan_to_null
from patronage.operators.ranking import weighted_positions


def usable_values(df: DataFrame, column: str | Column,
                  weight: str | None = None) -> DataFrame:
    """Non-null, non-NaN values of ``column`` as a ``v`` table, with the
    row weight ``w`` (1 unless a weight column is given)."""
    c = F.col(column) if isinstance(column, str) else column
    v = nan_to_null(c.cast("double")).alias("v")
    w = (F.col(weight) if weight else F.lit(1)).cast("long").alias("w")
    return df.select(v, w).where(F.col("v").isNotNull())


def _positions(n: int, probs: Sequence[float]) -> list[tuple[int, int, float]]:
    out = []
    for p in probs:
        pos = (n - 1) * float(p)
        lo = int(math.floor(pos))
        hi = min(lo + 1, n - 1)
        out.append((lo, hi, pos - lo))
    return out


def exact_quantiles(df: DataFrame, column: str | Column, probs: Sequence[float],
                    weight: str | None = None) -> list[float | None]:
    """Exact interpolated quantiles of ``column`` (nulls and NaN skipped,
    repeated values counted). ``weight`` names a column of row multiplicities
    for pre-aggregated input. Returns None for each probability when the
    column has no usable value."""
    distinct = (usable_values(df, column, weight).groupBy("v")
                .agg(F.sum("w").alias("c"))
                .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return _select(distinct, probs)
    finally:
        distinct.unpersist()


def _interpolated(low: float, high: float, fraction: float) -> float:
    """Between two neighbours, rounded like Spark's ``percentile``."""
    return low if fraction == 0 or low == high else (1 - fraction) * low + fraction * high


def _select(distinct: DataFrame, probs: Sequence[float]) -> list[float | None]:
    head = distinct.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d")).first()
    n = int(head["n"] or 0)
    if n == 0:
        return [None] * len(probs)
    positions = _positions(n, probs)
    targets = sorted({k for lo, hi, _ in positions for k in (lo, hi)})
    placed = weighted_positions(distinct, ["v"], F.col("c"), descending=False, n_rows=int(head["d"])) \
        .select("v", F.col("_before").alias("lo"), (F.col("_before") + F.col("c")).alias("hi"))
    cover = None
    for k in targets:
        cond = (F.col("lo") <= k) & (F.lit(k) < F.col("hi"))
        cover = cond if cover is None else cover | cond
    rows = placed.where(cover).collect()

    def value_at(k: int) -> float:
        for r in rows:
            if r["lo"] <= k < r["hi"]:
                return float(r["v"])
        raise AssertionError(f"rank {k} not covered")

    return [_interpolated(value_at(lo), value_at(hi), frac) for lo, hi, frac in positions]


def quantiles_of_columns(df: DataFrame, columns: Sequence[str],
                         probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Exact quantiles of several columns from one pass over ``df``.

    The input is first reduced to its distinct combinations of ``columns``
    with their multiplicities, persisted while the quantiles are taken.
    """
    combos = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_mult"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return {c: exact_quantiles(combos, c, probs, "_mult") for c in columns}
    finally:
        combos.unpersist()


def approx_quantiles(df: DataFrame, column: str | Column, probs: Sequence[float],
                     accuracy: int = 100_000) -> list[float | None]:
    """Quantiles from Spark's approximate percentile, interpolated between
    neighbours like the exact ones. The rank of each neighbour is within
    ``n / accuracy`` of the exact position."""
    values = usable_values(df, column).select("v")
    n = values.count()
    if n == 0:
        return [None] * len(probs)
    positions = _positions(n, probs)
    wanted = [(k + 0.5) / n for lo, hi, _ in positions for k in (lo, hi)]
    found = values.agg(F.percentile_approx("v", wanted, accuracy).alias("q")).first()["q"]
    return [_interpolated(float(a), float(b), frac)
            for a, b, (_, _, frac) in zip(found[::2], found[1::2], positions)]
