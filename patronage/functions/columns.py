"""Customer-level column expressions."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.schema import AMOUNTS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Treat NaN as missing. Spark orders NaN above every number, so an
    unconverted NaN income would pass ``Income > 69500``."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def age_from_birth_year(year: str | Column = "Year_Birth",
                        as_of_year: int | None = None) -> Column:
    """Age in whole years: ``as_of_year - year``, or the current year when
    ``as_of_year`` is None. Pin ``as_of_year`` for reproducible results."""
    ref = F.year(F.current_date()) if as_of_year is None else F.lit(int(as_of_year))
    return (ref - _col(year)).cast("int")


def total_spend(columns: Iterable[str] = AMOUNTS) -> Column:
    """Sum of the spend amounts; null when any amount is null."""
    cols = [F.col(c) for c in columns]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def year_token(date_text: str | Column = "Dt_Customer") -> Column:
    """Enrolment-year token: the text after the last '/', or the whole text
    when there is no '/'. Kept as text: '21', '2021' and '21 ' all differ."""
    return F.substring_index(_col(date_text), "/", -1)


def third_token(date_text: str | Column = "Dt_Customer") -> Column:
    """Third '/'-separated part of the date text, null with fewer parts."""
    return F.get(F.split(_col(date_text), "/", -1), 2)


def greater_than(df_types: dict[str, str], column: str, bound: float) -> Column:
    """``column > bound`` written in the column's own type where it is a
    whole number (``x > t`` is ``x > floor(t)`` for integers), so that the
    comparison needs no cast and reaches the Parquet scan as a pushed filter."""
    dtype = df_types.get(column)
    if dtype in ("bigint", "int", "smallint", "tinyint") and math.isfinite(bound):
        return F.col(column) > F.lit(math.floor(bound)).cast(dtype)
    return F.col(column) > F.lit(float(bound))


def iqr_fences(q1: float, q3: float, k: float = 1.5) -> tuple[float, float]:
    """Tukey fences ``(q1 - k*IQR, q3 + k*IQR)``."""
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr


def format_record(columns: Iterable[str | Column], sep: str = ", ") -> Column:
    """Join fields into one text record; a null field is written as empty
    text instead of being skipped, so positions stay fixed."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(""))
                              for c in columns])


def format_id_list(ids: str | Column = "ids", sep: str = ",") -> Column:
    """Join an array of IDs into one comma-separated text value."""
    return F.array_join(_col(ids).cast("array<string>"), sep)
