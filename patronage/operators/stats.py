"""Global means, thresholds and mergeable (count, sum) partials.

A mean is kept as a ``(cnt, total)`` pair wherever it has to be stored or
combined: pairs from separate loads, files or days merge by addition, and the
mean is ``total / cnt`` at the end. Spark's ``avg`` already aggregates this
way (partial sums per partition, one merge), so a global mean costs one scan.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import nan_to_null, total_spend


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def global_means(df: DataFrame, columns: Mapping[str, str | Column]) -> DataFrame:
    """One row with the mean of each column; each mean skips only its own
    nulls (and NaN), and is null when it has no value."""
    return df.agg(*[F.avg(nan_to_null(_col(c).cast("double"))).alias(name)
                    for name, c in columns.items()])


def one_row(df: DataFrame) -> dict:
    """Collect a one-row aggregate as a dict (a bounded driver read).

    Whole-table statistics reach the rows this way: computed first, then
    used as literals, so that comparisons against them reach the Parquet scan
    as pushed filters."""
    row = df.first()
    return row.asDict() if row is not None else {}


def spend_thresholds(df: DataFrame, wine_factor: float = 1.5,
                     upper_factor: float = 1.5, lower_factor: float = 0.25) -> DataFrame:
    """The means and thresholds the wine ranking and the segments compare
    against, in one scan: mean wine spend and its 1.5x threshold, mean
    income, mean total spend with its upper (1.5x) and lower (0.25x) bounds."""
    means = df.agg(
        F.avg(F.col("MntWines").cast("double")).alias("mean_wine"),
        F.avg(nan_to_null("Income")).alias("mean_income"),
        F.avg(total_spend().cast("double")).alias("mean_total_spent"),
    )
    return means.select(
        "mean_wine",
        (F.col("mean_wine") * F.lit(wine_factor)).alias("wine_threshold"),
        "mean_income",
        "mean_total_spent",
        (F.col("mean_total_spent") * F.lit(upper_factor)).alias("spend_upper"),
        (F.col("mean_total_spent") * F.lit(lower_factor)).alias("spend_lower"),
    )


def partial_sum_count(df: DataFrame, value: str | Column,
                      by: Sequence[str | Column] = ()) -> DataFrame:
    """A storable ``(cnt, total)`` summary of ``value`` per group: cnt counts
    usable (non-null, non-NaN) values and total sums them (0 when none)."""
    v = nan_to_null(_col(value).cast("double"))
    return df.groupBy(*by).agg(
        F.count(v).alias("cnt"),
        F.coalesce(F.sum(v), F.lit(0.0)).alias("total"),
    )


def merge_partials(partials: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge ``(cnt, total)`` partials into a mean per group. Partials with a
    null total are left out, count included; repeated partials add each time;
    the mean is null when the merged count is 0."""
    usable = partials.where(F.col("total").isNotNull())
    merged = usable.groupBy(*by).agg(
        F.sum("cnt").cast("long").alias("cnt"),
        F.sum("total").alias("total"),
    )
    return merged.withColumn("mean", F.try_divide(F.col("total"), F.col("cnt").cast("double")))
