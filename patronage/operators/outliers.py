"""Interquartile-range outlier fences and their removal.

A row is kept when ``q1 - k*IQR < value < q3 + k*IQR``, strict on both
sides, so a value on a fence is removed and an IQR of 0 removes every row.
Quartiles are computed by the distributed selection in ``quantiles``; the
fences then enter the plan as literals, so the filter reaches the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import iqr_fences
from patronage.operators.quantiles import approx_quantiles, exact_quantiles


@dataclass(frozen=True)
class Fences:
    column: str
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None

    @property
    def iqr(self) -> float | None:
        return None if self.q1 is None else self.q3 - self.q1

    def inside(self, value: Column | None = None) -> Column:
        """Strictly inside both fences; false for null values and when
        there were no values to fence."""
        v = F.col(self.column) if value is None else value
        if self.lower is None:
            return F.lit(False)
        return (v > F.lit(self.lower)) & (v < F.lit(self.upper))


def fences(df: DataFrame, column: str, k: float = 1.5,
           approximate: bool = False, accuracy: int = 100_000,
           weight: str | None = None) -> Fences:
    """Quartiles and fences of ``column`` (nulls and NaN skipped).
    ``weight`` names a multiplicity column of pre-aggregated input."""
    if approximate:
        q1, q3 = approx_quantiles(df, column, [0.25, 0.75], accuracy)
    else:
        q1, q3 = exact_quantiles(df, column, [0.25, 0.75], weight)
    if q1 is None:
        return Fences(column, None, None, None, None)
    lower, upper = iqr_fences(q1, q3, k)
    return Fences(column, q1, q3, lower, upper)


def remove_outliers(df: DataFrame, column: str, k: float = 1.5,
                    approximate: bool = False) -> DataFrame:
    """Rows of ``df`` strictly inside the IQR fences of ``column``."""
    return df.where(fences(df, column, k, approximate).inside())


def chained_fences(df: DataFrame, columns: list[str], k: float = 1.5,
                   approximate: bool = False) -> list[Fences]:
    """Fence each column in turn over the survivors of the previous ones.

    Taking all fences from the original table would be wrong: the second
    column's quartiles move once the first column's outliers go.

    With exact quartiles, one pass first reduces ``df`` to the distinct
    combinations of the fenced columns with their multiplicities (map-side
    partial aggregation); every quartile is then computed on that compact,
    persisted table instead of re-reading ``df`` for each step.
    """
    out: list[Fences] = []
    if approximate:
        current = df
        for column in columns:
            f = fences(current, column, k, approximate=True)
            out.append(f)
            current = current.where(f.inside())
        return out
    combos = (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_mult"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        current = combos
        for column in columns:
            f = fences(current, column, k, weight="_mult")
            out.append(f)
            current = current.where(f.inside())
    finally:
        combos.unpersist()
    return out


def remove_outliers_chained(df: DataFrame, columns: list[str], k: float = 1.5,
                            approximate: bool = False) -> DataFrame:
    """Successive outlier removal, each step on the previous survivors."""
    steps = chained_fences(df, columns, k, approximate)
    cond = None
    for f in steps:
        cond = f.inside() if cond is None else cond & f.inside()
    return df.where(cond) if cond is not None else df
