"""Table profiling: missing values, column summaries and box-plot numbers.

Each profile is one aggregation pass (partial aggregates per partition, one
merge); exact quartiles come from the distributed selection in ``quantiles``
and enter the pass as literals.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.columns import iqr_fences, nan_to_null
from patronage.operators.quantiles import approx_quantiles, quantiles_of_columns


def _rows(agg: DataFrame, structs: list[Column]) -> DataFrame:
    return agg.select(F.inline(F.array(*structs)))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column, nulls)``: rows where each column is null; NaN counts as
    null in floating-point columns; an empty string is not null."""
    types = dict(df.dtypes)
    columns = list(columns) if columns is not None else df.columns
    exprs = []
    for i, c in enumerate(columns):
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        exprs.append(F.count_if(missing).alias(f"_n{i}"))
    agg = df.agg(*exprs)
    return _rows(agg, [F.struct(F.lit(c).alias("column"),
                                F.col(f"_n{i}").cast("long").alias("nulls"))
                       for i, c in enumerate(columns)])


def describe_columns(df: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """Per column: count, mean, sample deviation (null below 2 values),
    minimum, exact quartiles and maximum over non-null, non-NaN values."""
    values = {name: nan_to_null((F.col(c) if isinstance(c, str) else c).cast("double"))
              for name, c in columns.items()}
    base = df.select(*[v.alias(f"_v{i}") for i, v in enumerate(values.values())])
    by_col = quantiles_of_columns(base, [f"_v{i}" for i in range(len(values))],
                                  [0.25, 0.5, 0.75])
    quarts = [by_col[f"_v{i}"] for i in range(len(values))]
    aggs = []
    for i in range(len(values)):
        v = F.col(f"_v{i}")
        aggs += [F.count(v).alias(f"_c{i}"), F.avg(v).alias(f"_m{i}"),
                 F.stddev_samp(v).alias(f"_s{i}"), F.min(v).alias(f"_lo{i}"),
                 F.max(v).alias(f"_hi{i}")]
    agg = base.agg(*aggs)
    structs = []
    for i, name in enumerate(values):
        q1, med, q3 = quarts[i]
        structs.append(F.struct(
            F.lit(name).alias("column"),
            F.col(f"_c{i}").cast("long").alias("count"),
            F.col(f"_m{i}").alias("mean"),
            F.col(f"_s{i}").alias("std"),
            F.col(f"_lo{i}").alias("min"),
            F.lit(q1).cast("double").alias("q1"),
            F.lit(med).cast("double").alias("median"),
            F.lit(q3).cast("double").alias("q3"),
            F.col(f"_hi{i}").alias("max"),
        ))
    return _rows(agg, structs)


BOXPLOT_SCHEMA = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("column", T.StringType()), ("q1", T.DoubleType()), ("median", T.DoubleType()),
        ("q3", T.DoubleType()), ("lower_fence", T.DoubleType()),
        ("upper_fence", T.DoubleType()), ("whisker_low", T.DoubleType()),
        ("whisker_high", T.DoubleType()), ("outliers", T.LongType())]])


def boxplot_stats(df: DataFrame, columns: Sequence[str], k: float = 1.5,
                  approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """The numbers behind a box plot per column: quartiles, fences at
    ``k * IQR``, whisker ends (the most extreme values on or inside the
    fences) and the number of rows strictly outside them."""
    aggs, structs = [], []
    exact = {} if approximate else quantiles_of_columns(df, list(columns), [0.25, 0.5, 0.75])
    for i, c in enumerate(columns):
        if approximate:
            q1, med, q3 = approx_quantiles(df, c, [0.25, 0.5, 0.75], accuracy)
        else:
            q1, med, q3 = exact[c]
        lower, upper = (None, None) if q1 is None else iqr_fences(q1, q3, k)
        v = nan_to_null(F.col(c).cast("double"))
        lo, hi = F.lit(lower).cast("double"), F.lit(upper).cast("double")
        aggs += [F.min(F.when(v >= lo, v)).alias(f"_wl{i}"),
                 F.max(F.when(v <= hi, v)).alias(f"_wh{i}"),
                 F.count_if((v < lo) | (v > hi)).alias(f"_o{i}")]
        structs.append(F.struct(
            F.lit(c).alias("column"), F.lit(q1).cast("double").alias("q1"),
            F.lit(med).cast("double").alias("median"), F.lit(q3).cast("double").alias("q3"),
            lo.alias("lower_fence"), hi.alias("upper_fence"),
            F.col(f"_wl{i}").alias("whisker_low"), F.col(f"_wh{i}").alias("whisker_high"),
            F.col(f"_o{i}").cast("long").alias("outliers")))
    return _rows(df.agg(*aggs), structs)
