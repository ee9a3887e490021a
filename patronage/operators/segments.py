"""Value segments: Gold, Silver, Bronze and Paper.

High value: ``Income > income_floor`` and ``total_spent > high_factor *
mean_spent``. Low value: ``Income < mean_income`` and ``total_spent <=
low_factor * mean_spent`` (strict for Paper with ``strict_paper``); a high
value row is never low value. The enrolment-year token (text after the last
'/') splits each into the cohort (Gold, Bronze) and everyone else (Silver,
Paper). Rows with a null date token, income or total get no segment.

The per-row ``(ID, category)`` table is the scalable output. ID lists are a
report on top of it; they are built from sorted chunks of IDs (one partial
list per 2^20 ID range) concatenated in order, so no task sorts a whole
segment.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import nan_to_null, total_spend, year_token
from patronage.operators.stats import global_means, one_row

GOLD, SILVER, BRONZE, PAPER = "Gold", "Silver", "Bronze", "Paper"
REPORTED = (GOLD, SILVER)
ID_CHUNK_BITS = 20


@dataclass(frozen=True)
class SegmentRules:
    """The segment rule constants: the cohort's enrolment-year token ('21'),
    the income floor for high value (69500), the spend factors for high
    (1.5 x mean) and low (0.25 x mean) value, and whether Paper's spend
    bound is strict."""

    cohort: str = "21"
    income_floor: float = 69500.0
    high_factor: float = 1.5
    low_factor: float = 0.25
    strict_paper: bool = False


@dataclass(frozen=True)
class SegmentMeans:
    mean_income: float | None
    mean_spent: float | None


def segment_means(df: DataFrame) -> SegmentMeans:
    """Mean income (null and NaN skipped) and mean total spend (rows missing
    an amount skipped), over every row, in one scan."""
    row = one_row(global_means(df, {"i": "Income", "s": total_spend()}))
    return SegmentMeans(row.get("i"), row.get("s"))


def _num(x: float | None) -> Column:
    return F.lit(x).cast("double")


def segment_of(means: SegmentMeans, rules: SegmentRules = SegmentRules(),
               income: Column | None = None, total: Column | None = None,
               year: Column | None = None) -> Column:
    """The segment of each row as a column (null for no segment)."""
    income = nan_to_null("Income") if income is None else income
    total = total_spend() if total is None else total
    year = year_token() if year is None else year
    spent = means.mean_spent
    high_bound = None if spent is None else rules.high_factor * spent
    low_bound = None if spent is None else rules.low_factor * spent
    high = (income > F.lit(float(rules.income_floor))) & (total > _num(high_bound))
    poorer = income < _num(means.mean_income)
    bronze = poorer & (total <= _num(low_bound))
    paper = poorer & ((total < _num(low_bound)) if rules.strict_paper
                      else (total <= _num(low_bound)))
    cohort = year == F.lit(rules.cohort)
    return (F.when(year.isNull() | income.isNull() | total.isNull(), F.lit(None))
            .when(high & cohort, F.lit(GOLD))
            .when(high, F.lit(SILVER))
            .when(bronze & cohort, F.lit(BRONZE))
            .when(paper & ~cohort, F.lit(PAPER))
            .otherwise(F.lit(None)).cast("string"))


def classify_segments(df: DataFrame, rules: SegmentRules = SegmentRules(),
                      means: SegmentMeans | None = None) -> DataFrame:
    """One ``(ID, category)`` row per input row that gets a segment."""
    means = segment_means(df) if means is None else means
    return (df.select("ID", segment_of(means, rules).alias("category"))
            .where(F.col("category").isNotNull()))


def id_lists(pairs: DataFrame, keep: Sequence[str] = REPORTED, distinct: bool = True,
             descending: bool = False) -> DataFrame:
    """``(category, ids)`` per non-empty category in ``keep``.

    ``distinct``: each ID once (ascending by default). Otherwise every row's
    ID is kept, as often as it occurs.
    """
    rows = pairs.where(F.col("category").isin(list(keep))).select("category", "ID")
    asc = not descending
    # Every copy of an ID falls in the same chunk, so a per-chunk set removes
    # repeats (map-side as well) without a separate distinct shuffle.
    collect = F.collect_set if distinct else F.collect_list
    chunks = (rows.withColumn("_chunk", F.shiftright("ID", ID_CHUNK_BITS))
              .groupBy("category", "_chunk")
              .agg(F.sort_array(collect("ID"), asc=asc).alias("_ids")))
    lists = chunks.groupBy("category").agg(
        F.sort_array(F.collect_list(F.struct("_chunk", "_ids")), asc=asc).alias("_parts"))
    return lists.select("category",
                        F.flatten(F.transform("_parts", lambda p: p["_ids"])).alias("ids"))
