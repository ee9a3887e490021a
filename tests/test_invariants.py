"""Invariants that hold whatever the data: partial means merge to the global
mean, counts add up, segments are disjoint, and repartitioning the input
changes no result."""

import pytest
from pyspark.sql import functions as F

from patronage.operators.segments import classify_segments
from patronage.operators.stats import merge_partials, partial_sum_count
from patronage.plans import questions
from patronage.plans.cleaning import clean_profiles
from patronage.sources.tables import read_table
from tests.compare import normalised


@pytest.fixture(scope="module")
def raw(spark, odd_dir):
    return read_table(spark, odd_dir, "profiles_raw")


def test_partials_merge_to_global_mean(raw):
    partials = partial_sum_count(raw.withColumn("bucket", F.pmod(F.hash("ID"), F.lit(5))),
                                 "MntWines", ["bucket"])
    merged = merge_partials(partials).first()
    assert merged["mean"] == pytest.approx(raw.agg(F.avg("MntWines")).first()[0])
    assert merged["cnt"] == raw.where(F.col("MntWines").isNotNull()).count()


def test_cohort_partials_merge_to_global_means(raw):
    parts = questions.spend_partials_by_cohort(raw)
    merged = {r["metric"]: r["mean"] for r in merge_partials(parts, ["metric"]).collect()}
    assert merged["MntWines"] == pytest.approx(raw.agg(F.avg("MntWines")).first()[0])


def test_education_counts_add_up(raw):
    assert questions.education_counts(raw).agg(F.sum("cnt")).first()[0] == raw.count()


def _python_segments(rows, strict_paper=False):
    amounts = ["MntWines", "MntFruits", "MntMeatProducts", "MntFishProducts",
               "MntSweetProducts", "MntGoldProds"]
    prepared = []
    for r in rows:
        inc = r["Income"] if r["Income"] is not None and r["Income"] == r["Income"] else None
        vals = [r[a] for a in amounts]
        total = None if any(v is None for v in vals) else sum(vals)
        year = None if r["Dt_Customer"] is None else r["Dt_Customer"].split("/")[-1]
        prepared.append((r["ID"], inc, total, year))
    incomes = [p[1] for p in prepared if p[1] is not None]
    totals = [p[2] for p in prepared if p[2] is not None]
    mi, ms = sum(incomes) / len(incomes), sum(totals) / len(totals)
    out = []
    for ident, inc, total, year in prepared:
        if inc is None or total is None or year is None:
            continue
        high = inc > 69500 and total > 1.5 * ms
        gold, silver = high and year == "21", high and year != "21"
        bronze = not high and inc < mi and total <= 0.25 * ms and year == "21"
        paper = not high and inc < mi and year != "21" and (
            total < 0.25 * ms if strict_paper else total <= 0.25 * ms)
        flags = [("Gold", gold), ("Silver", silver), ("Bronze", bronze), ("Paper", paper)]
        hits = [name for name, hit in flags if hit]
        assert len(hits) <= 1
        out += [(ident, h) for h in hits]
    return sorted(out)


def test_segments_match_a_direct_computation(raw):
    got = sorted(tuple(r) for r in classify_segments(raw).collect())
    assert got == _python_segments(raw.collect())


def test_repartitioning_changes_nothing(spark, raw):
    base = normalised(clean_profiles(raw).collect())
    shuffled = normalised(clean_profiles(raw.repartition(7)).collect())
    assert base == shuffled
    assert normalised(questions.top_wine_spenders(raw).collect()) == \
        normalised(questions.top_wine_spenders(raw.repartition(5, "ID")).collect())
