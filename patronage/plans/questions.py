"""The three standing questions, over the raw or the clean customer table.

* Education counts: customers per education level.
* Heavy wine spenders: rows whose wine spend exceeds 1.5x the mean, ranked.
* Value segments: Gold/Silver (and Bronze/Paper) ID lists.

Plus the small per-row derivations they rest on (total spend, cohort token)
and the stored summaries (thresholds, per-cohort partial sums).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.columns import (
    age_from_birth_year,
    format_id_list,
    format_record,
    greater_than,
    nan_to_null,
    third_token,
    total_spend,
    year_token,
)
from patronage.operators.ranking import number_rows, rank_by
from patronage.operators.segments import (
    BRONZE,
    PAPER,
    REPORTED,
    SegmentMeans,
    SegmentRules,
    classify_segments,
    id_lists,
    segment_means,
    segment_of,
)
from patronage.plans.cleaning import AS_OF_YEAR
from patronage.schema import RANKED_COLUMNS


def education_counts(df: DataFrame) -> DataFrame:
    """``(education_status, cnt)``: rows per distinct Education value exactly
    as stored (nulls form one group), ascending."""
    return (df.groupBy(F.col("Education").alias("education_status"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("education_status").asc_nulls_first()))


def _age(df: DataFrame, as_of_year: int | None) -> Column:
    if "Age" in df.columns:
        return F.col("Age").cast("int")
    return age_from_birth_year("Year_Birth", as_of_year)


def wine_threshold(df: DataFrame, factor: float = 1.5) -> tuple[float | None, int]:
    """``factor`` times the mean of non-null wine spend, and the row count
    (an upper bound for the ranking), in one scan."""
    row = df.agg(F.avg(F.col("MntWines").cast("double")).alias("m"),
                 F.count(F.lit(1)).alias("n")).first()
    return (None if row["m"] is None else factor * row["m"]), int(row["n"])


def _no_rows(df: DataFrame, as_of_year: int | None) -> DataFrame:
    return df.select(F.lit(None).cast("long").alias("rank"), "ID",
                     _age(df, as_of_year).alias("Age"), "Education", "Marital_Status",
                     "Income", "MntWines").limit(0)


def top_wine_spenders(df: DataFrame, as_of_year: int | None = AS_OF_YEAR,
                      factor: float = 1.5, id_as_text: bool = False,
                      threshold: float | None = None,
                      n_rows: int | None = None) -> DataFrame:
    """Rows with ``MntWines > factor * mean``, ranked by wine, income (null
    or NaN lowest) and ID, all descending; full ties share a rank.

    ``id_as_text`` compares the ID tie-break as decimal text (so 9 ranks
    ahead of 10). The threshold is a literal, so the filter reaches the scan;
    pass a stored ``threshold`` (and a bound ``n_rows`` on the rows of
    ``df``) to skip computing them.
    """
    if threshold is None:
        threshold, n_rows = wine_threshold(df, factor)
    elif n_rows is None:
        n_rows = df.count()
    if threshold is None:
        return _no_rows(df, as_of_year)
    id_key = F.col("ID").cast("string") if id_as_text else F.col("ID")
    kept = (df.where(greater_than(dict(df.dtypes), "MntWines", threshold))
            .select("ID", _age(df, as_of_year).alias("Age"), "Education",
                    "Marital_Status", "Income", "MntWines",
                    nan_to_null("Income").alias("_inc"), id_key.alias("_id")))
    ranked = rank_by(kept, ["MntWines", "_inc", "_id"], descending=True, n_rows=n_rows)
    return ranked.select(*RANKED_COLUMNS)


def top_wine_spenders_numbered(df: DataFrame, as_of_year: int | None = AS_OF_YEAR,
                               factor: float = 1.5) -> DataFrame:
    """Heavy wine spenders with ID, birth year and income present, numbered
    1..n ascending by wine, income and ID, then by the other columns, so that
    every run gives the same numbers."""
    threshold, n_rows = wine_threshold(df, factor)
    if threshold is None:
        return _no_rows(df, as_of_year)
    age = _age(df, as_of_year)
    kept = (df.where(greater_than(dict(df.dtypes), "MntWines", threshold)
                     & F.col("ID").isNotNull()
                     & age.isNotNull() & nan_to_null("Income").isNotNull())
            .select("ID", age.alias("Age"), "Education", "Marital_Status", "Income",
                    "MntWines"))
    numbered = number_rows(kept, ["MntWines", "Income", "ID", "Age", "Education", "Marital_Status"],
                           descending=False, n_rows=n_rows)
    return numbered.select(*RANKED_COLUMNS)


def customer_segments(df: DataFrame, rules: SegmentRules = SegmentRules(),
                      means: SegmentMeans | None = None) -> DataFrame:
    """Gold and Silver ``(category, ids)``: distinct IDs ascending. Pass
    stored ``means`` to skip computing them."""
    return id_lists(classify_segments(df, rules, means), REPORTED)


def segment_id_bags(df: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Gold and Silver ID lists keeping repeated IDs, descending."""
    return id_lists(classify_segments(df, rules), REPORTED, distinct=False, descending=True)


def low_value_segments(df: DataFrame, strict_paper: bool = False) -> DataFrame:
    """Bronze and Paper ``(category, ids)``: distinct IDs ascending."""
    rules = SegmentRules(strict_paper=strict_paper)
    return id_lists(classify_segments(df, rules), (BRONZE, PAPER))


def spend_totals(df: DataFrame) -> DataFrame:
    """``(ID, total_spent, year)`` per row."""
    return df.select("ID", total_spend().alias("total_spent"),
                     year_token().alias("year"))


def cohort_token_disagreements(df: DataFrame) -> DataFrame:
    """Enrolment dates whose year token is ambiguous: fewer than three
    '/'-parts, a third part that differs from the last one, or a last part
    that is not exactly two ASCII digits."""
    third, last = third_token(), year_token()
    return (df.where(F.col("Dt_Customer").isNotNull())
            .select("ID", "Dt_Customer", third.alias("third_token"),
                    last.alias("last_token"))
            .where(F.col("third_token").isNull()
                   | (F.col("third_token") != F.col("last_token"))
                   | ~F.col("last_token").rlike(r"^[0-9]{2}\z")))


def preview_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ID (a distributed top-n)."""
    return df.orderBy(F.col("ID").asc_nulls_last()).limit(n)


def spend_partials_by_cohort(df: DataFrame) -> DataFrame:
    """Storable ``(cnt, total)`` summaries of wine, income and total spend
    per enrolment-year token (null is a group of its own), three rows per
    token; summing over tokens gives the global means."""
    wine = F.col("MntWines").cast("double")
    income = nan_to_null("Income")
    total = total_spend().cast("double")
    agg = df.groupBy(year_token().alias("year")).agg(
        F.count(wine).alias("c0"), F.sum(wine).alias("s0"),
        F.count(income).alias("c1"), F.sum(income).alias("s1"),
        F.count(total).alias("c2"), F.sum(total).alias("s2"))
    metric_rows = [
        F.struct(F.lit(m).alias("metric"), F.col(f"c{i}").cast("long").alias("cnt"),
                 F.coalesce(F.col(f"s{i}"), F.lit(0.0)).alias("total"))
        for i, m in enumerate(["MntWines", "Income", "total_spent"])]
    return agg.select("year", F.inline(F.array(*metric_rows)))



def segment_sizes(df: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """``(category, rows, customers)`` per non-empty segment: the rows that
    get it and their distinct IDs. A compact summary of the ID lists that
    stays small however large the segments grow."""
    pairs = classify_segments(df, rules)
    per_id = pairs.groupBy("category", "ID").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy("category").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("customers"))


def cohort_segment_counts(df: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """``(year, category, cnt)``: rows per enrolment-year token and segment
    (null category for rows without one, null year for a missing date)."""
    means = segment_means(df)
    return (df.groupBy(year_token().alias("year"),
                       segment_of(means, rules).alias("category"))
            .agg(F.count(F.lit(1)).alias("cnt")))


CAMPAIGNS = ["AcceptedCmp1", "AcceptedCmp2", "AcceptedCmp3", "AcceptedCmp4", "AcceptedCmp5", "Response"]


def campaign_take_up_by_segment(df: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """``(category, campaign, customers, accepted, rate)``: how the rows of
    each segment, and those without one (null), answered each campaign."""
    accepted = [F.count_if(F.col(c) == 1).alias(c) for c in CAMPAIGNS]
    counts = (df.groupBy(segment_of(segment_means(df), rules).alias("category"))
              .agg(F.count(F.lit(1)).alias("customers"), *accepted))
    campaigns = F.array(*[F.struct(F.lit(c).alias("campaign"), F.col(c).alias("accepted")) for c in CAMPAIGNS])
    return (counts.select("category", "customers", F.inline(campaigns))
            .select("category", "campaign", "customers", "accepted",
                    (F.col("accepted") / F.col("customers")).alias("rate")))


def question_reports(df: DataFrame) -> DataFrame:
    """The three questions as lines of text reports: ``(report, line_no,
    line)`` for the reports 'education', 'wine' and 'segments'."""
    education = number_rows(education_counts(df), ["education_status"]).select(
        F.lit("education").alias("report"), F.col("rank").alias("line_no"),
        format_record(["education_status", "cnt"], "\t").alias("line"))
    wine = top_wine_spenders_numbered(df).select(
        F.lit("wine"), "rank", format_record(RANKED_COLUMNS))
    segments = customer_segments(df).select(
        F.lit("segments"), F.row_number().over(Window.orderBy("category")).cast("long"),  # two rows at most
        F.concat_ws("\t", "category", format_id_list("ids")))
    return education.union(wine).union(segments)


def reexported_customers(df: DataFrame) -> DataFrame:
    """IDs exported with more than one distinct record (a re-export with
    changed income, amounts or recency): ``(ID, rows, versions, min_income,
    max_income, min_recency, max_recency)``. Rows first collapse to distinct
    (ID, record) pairs with map-side partial aggregation, so an ID repeated
    very often costs one partial row per task."""
    record = F.struct(*[F.col(c) for c in df.columns if c != "ID"])
    per_record = df.groupBy("ID", record.alias("_rec")).agg(
        F.count(F.lit(1)).alias("n"))
    income = nan_to_null(F.col("_rec.Income"))
    return (per_record.groupBy("ID")
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("versions"),
                 F.min(income).alias("min_income"), F.max(income).alias("max_income"),
                 F.min("_rec.Recency").alias("min_recency"),
                 F.max("_rec.Recency").alias("max_recency"))
            .where(F.col("versions") > 1))
