"""The cleaning job: raw customer table to clean table.

Steps, in order:

1. Age = ``as_of_year - Year_Birth``, in Year_Birth's place.
2. Drop the four unnamed trailing columns by name.
3. Drop every row with a null in any remaining column (a NaN Income is null).
4. Keep rows strictly inside the Income IQR fences.
5. Keep rows strictly inside the Age IQR fences, with the Age quartiles taken
   over the Income survivors.

The quartile computations are distributed selections; their results are
fences, applied as literal filters that reach the Parquet scan. The final
plan is a single filtered scan, so the cleaned table costs one more pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.columns import age_from_birth_year
from patronage.operators.outliers import Fences, chained_fences, fences
from patronage.schema import CLEAN_NAMES, EMPTY_TRAILING, RAW_NAMES

AS_OF_YEAR = 2022
FENCED = ["Income", "Age"]


def derive_age(raw: DataFrame, as_of_year: int | None = AS_OF_YEAR) -> DataFrame:
    """Replace Year_Birth by Age, keeping the column's position."""
    return raw.select(*[
        age_from_birth_year("Year_Birth", as_of_year).alias("Age") if c == "Year_Birth"
        else F.col(c) for c in raw.columns])


def complete(columns: list[str]) -> Column:
    """True when none of ``columns`` is null and Income is not NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    if "Income" in columns:
        cond = cond & ~F.isnan("Income")
    return cond


def drop_incomplete_rows(raw: DataFrame) -> DataFrame:
    """Drop the empty trailing columns, then every row with a missing value
    in the 27 named columns. Values are unchanged."""
    named = [c for c in raw.columns if c not in EMPTY_TRAILING]
    return raw.select(*named).where(complete([c for c in named if c in RAW_NAMES]))


def prepare(raw: DataFrame, as_of_year: int | None = AS_OF_YEAR) -> DataFrame:
    """Steps 1 to 3: the table the outlier fences are computed on."""
    aged = derive_age(raw, as_of_year).select(*CLEAN_NAMES)
    return aged.where(complete(CLEAN_NAMES))


def cleaning_fences(prepared: DataFrame, approximate: bool = False,
                    k: float = 1.5) -> list[Fences]:
    return chained_fences(prepared, FENCED, k, approximate)


def clean_profiles(raw: DataFrame, as_of_year: int | None = AS_OF_YEAR,
                   approximate: bool = False, k: float = 1.5,
                   fences_used: list[Fences] | None = None) -> DataFrame:
    """The clean table: one row per surviving input row, values unchanged.
    ``fences_used`` passes Income and Age fences already computed (e.g. by
    ``cleaning_fences``) so that several outputs share one computation."""
    prepared = prepare(raw, as_of_year)
    income, age = fences_used or cleaning_fences(prepared, approximate, k)
    return prepared.where(income.inside() & age.inside())


def clean_with_means(raw: DataFrame, columns: Mapping[str, Column],
                     as_of_year: int | None = AS_OF_YEAR,
                     k: float = 1.5) -> tuple[DataFrame, dict[str, float | None], int]:
    """The clean table together with the means of ``columns`` over its rows
    and its row count, without a separate scan of the clean rows.

    The pass that collapses the prepared rows to distinct ``(Income, Age)``
    pairs also sums each requested column per pair; once both fences are
    known, the means over the surviving pairs come from that small persisted
    table. The clean rows are complete, so each mean is over every clean row.
    """
    prepared = prepare(raw, as_of_year)
    aggs = [F.count(F.lit(1)).alias("_mult")]
    for i, c in enumerate(columns.values()):
        aggs.append(F.sum(c).alias(f"_s{i}"))
    combos = (prepared.groupBy(*FENCED).agg(*aggs)
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        income = fences(combos, "Income", k, weight="_mult")
        age = fences(combos.where(income.inside()), "Age", k, weight="_mult")
        kept = combos.where(income.inside() & age.inside())
        row = kept.agg(F.sum("_mult").alias("n"),
                       *[F.sum(f"_s{i}").alias(f"s{i}") for i in range(len(columns))]).first()
    finally:
        combos.unpersist()
    n = int(row["n"] or 0)
    means = {name: (None if n == 0 or row[f"s{i}"] is None else float(row[f"s{i}"]) / n)
             for i, name in enumerate(columns)}
    return prepared.where(income.inside() & age.inside()), means, n


def _stage_flags(raw: DataFrame, as_of_year: int | None, k: float,
                 fences_used: list[Fences] | None = None):
    aged = derive_age(raw, as_of_year)
    prepared = aged.select(*CLEAN_NAMES).where(complete(CLEAN_NAMES))
    income, age = fences_used or cleaning_fences(prepared, k=k)
    ok = complete(CLEAN_NAMES)
    return aged, ok, income.inside(), age.inside(), (income, age)


def cleaning_stage_counts(raw: DataFrame, as_of_year: int | None = AS_OF_YEAR,
                          k: float = 1.5) -> DataFrame:
    """Rows left after each cleaning step, in one aggregation pass."""
    aged, ok, inc, age, _ = _stage_flags(raw, as_of_year, k)
    return aged.agg(
        F.count(F.lit(1)).cast("long").alias("raw_rows"),
        F.count_if(ok).cast("long").alias("after_nulls"),
        F.count_if(ok & inc).cast("long").alias("after_income"),
        F.count_if(ok & inc & age).cast("long").alias("after_age"),
    )


def cleaning_rejects(raw: DataFrame, as_of_year: int | None = AS_OF_YEAR,
                     k: float = 1.5, fences_used: list[Fences] | None = None) -> DataFrame:
    """``(ID, stage)`` for every row cleaning removes; stage is the first
    step that removes it: 'null', 'income' or 'age'."""
    aged, ok, inc, age, _ = _stage_flags(raw, as_of_year, k, fences_used)
    stage = (F.when(~ok, F.lit("null")).when(~inc, F.lit("income"))
             .when(~age, F.lit("age")))
    return (aged.select("ID", stage.alias("stage"))
            .where(F.col("stage").isNotNull()))


FENCE_SCHEMA = T.StructType([
    T.StructField(n, t, True) for n, t in [
        ("column", T.StringType()), ("q1", T.DoubleType()), ("q3", T.DoubleType()),
        ("iqr", T.DoubleType()), ("lower", T.DoubleType()), ("upper", T.DoubleType()),
        ("rows_in", T.LongType()), ("rows_kept", T.LongType())]])


def outlier_fences_chained(raw: DataFrame, as_of_year: int | None = AS_OF_YEAR,
                           k: float = 1.5) -> DataFrame:
    """The fences cleaning applies: Income over the prepared table, Age over
    the Income survivors, with the rows tested and kept by each."""
    prepared = prepare(raw, as_of_year)
    income, age = cleaning_fences(prepared, k=k)
    agg = prepared.agg(
        F.count(F.lit(1)).alias("n0"),
        F.count_if(income.inside()).alias("n1"),
        F.count_if(income.inside() & age.inside()).alias("n2"))

    def row(f: Fences, rows_in: str, rows_kept: str) -> Column:
        return F.struct(
            F.lit(f.column).alias("column"), F.lit(f.q1).cast("double").alias("q1"),
            F.lit(f.q3).cast("double").alias("q3"), F.lit(f.iqr).cast("double").alias("iqr"),
            F.lit(f.lower).cast("double").alias("lower"),
            F.lit(f.upper).cast("double").alias("upper"),
            F.col(rows_in).cast("long").alias("rows_in"),
            F.col(rows_kept).cast("long").alias("rows_kept"))

    return agg.select(F.inline(F.array(row(income, "n0", "n1"), row(age, "n1", "n2"))))
