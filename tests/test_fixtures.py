"""Hand-made cases that sit exactly on each threshold, tie and boundary."""

import pytest
from pyspark.sql import functions as F

from patronage.functions.source_lines import code_line_count
from patronage.operators.outliers import fences, remove_outliers, remove_outliers_chained
from patronage.operators.segments import SegmentRules, classify_segments
from patronage.plans import questions

# Customers made up for the test. Mean wine spend 200 (threshold 300), mean
# total spend 400 (bounds 100 and 600), mean income 55000; rows sit exactly
# on each threshold.
THRESHOLD_ROWS = """\
1;33;Graduation;Divorced;25000.0;7/7/20;10;2;2;2;2;2
2;47;Graduation;Married;55000.0;8/8/21;20;2;2;2;2;2
3;61;Master;Married;90000.0;1/1/20;400;100;100;50;25;25
4;35;Master;Single;75000.0;2/2/2021;300;200;100;50;25;25
5;45;Graduation;Together;69500.0;3/3/21;200;300;100;50;25;25
6;52;Graduation;Married;70000.0;4/4/21;250;150;100;50;25;25
7;28;Basic;Single;20000.0;5/5/21;50;10;10;10;10;10
8;30;Basic;Single;20000.0;6/6/19;50;10;10;10;10;10
9;40;PhD;Single;80000.0;5/3/21;500;100;100;50;25;25
10;50;PhD;Married;80000.0;15/11/21;500;100;100;50;25;25
11;39;Master;Together;30000.0;9/9/21;20;6;6;6;6;6
12;58;Graduation;Married;45500.0;10/10/19;100;20;20;20;20;20"""

SCHEMA = ("ID long, Age int, Education string, Marital_Status string, Income double, "
          "Dt_Customer string, MntWines long, MntFruits long, MntMeatProducts long, "
          "MntFishProducts long, MntSweetProducts long, MntGoldProds long")


def _parse(v: str, t: str):
    if t in ("long", "int"):
        return int(v)
    if t == "double":
        return float(v)
    return v


@pytest.fixture(scope="module")
def customers(spark):
    types = [c.split()[1] for c in SCHEMA.split(", ")]
    rows = [tuple(_parse(v, t) for v, t in zip(line.split(";"), types))
            for line in THRESHOLD_ROWS.splitlines()]
    return spark.createDataFrame(rows, SCHEMA)


def _ids(df, category):
    return [r["ids"] for r in df.collect() if r["category"] == category]


def test_education_counts(customers):
    got = [(r["education_status"], r["cnt"]) for r in questions.education_counts(customers).collect()]
    assert got == [("Basic", 2), ("Graduation", 5), ("Master", 3), ("PhD", 2)]


def test_wine_rank_threshold_is_strict(customers):
    rows = questions.top_wine_spenders(customers).orderBy("rank").collect()
    assert [r["ID"] for r in rows] == [10, 9, 3]
    assert [r["rank"] for r in rows] == [1, 2, 3]


def test_wine_rank_text_tiebreak(customers):
    rows = questions.top_wine_spenders(customers, id_as_text=True).orderBy("rank").collect()
    assert [r["ID"] for r in rows] == [9, 10, 3]


def test_wine_numbered_ascending(customers):
    rows = questions.top_wine_spenders_numbered(customers).orderBy("rank").collect()
    assert [(r["rank"], r["ID"]) for r in rows] == [(1, 3), (2, 9), (3, 10)]


def test_segments_on_every_boundary(customers):
    pairs = {(r["ID"], r["category"]) for r in classify_segments(customers).collect()}
    assert pairs == {(9, "Gold"), (10, "Gold"), (3, "Silver"), (4, "Silver"),
                     (7, "Bronze"), (11, "Bronze"), (1, "Paper"), (8, "Paper")}
    strict = {(r["ID"], r["category"]) for r in
              classify_segments(customers, SegmentRules(strict_paper=True)).collect()}
    assert {i for i, c in strict if c == "Paper"} == {1}


def test_segment_lists(customers):
    lists = questions.customer_segments(customers)
    assert _ids(lists, "Gold") == [[9, 10]]
    assert _ids(lists, "Silver") == [[3, 4]]
    low = questions.low_value_segments(customers)
    assert _ids(low, "Bronze") == [[7, 11]]
    assert _ids(low, "Paper") == [[1, 8]]


def test_repeated_row_ties_and_lists(customers):
    doubled = customers.unionByName(customers.where("ID = 9"))
    ranks = sorted((r["ID"], r["rank"]) for r in questions.top_wine_spenders(doubled).collect())
    assert ranks == [(3, 4), (9, 2), (9, 2), (10, 1)]
    numbers = sorted(r["rank"] for r in questions.top_wine_spenders_numbered(doubled).collect())
    assert numbers == [1, 2, 3, 4]
    assert _ids(questions.customer_segments(doubled), "Gold") == [[9, 10]]
    assert _ids(questions.segment_id_bags(doubled), "Gold") == [[10, 9, 9]]


def test_no_high_value_gives_no_rows(customers):
    poor = customers.where("Income < 60000")
    assert questions.customer_segments(poor).count() == 0


def test_null_date_counts_towards_means_but_gets_no_segment(spark, customers):
    nulled = customers.withColumn(
        "Dt_Customer", F.when(F.col("ID") == 9, F.lit(None)).otherwise(F.col("Dt_Customer")))
    pairs = {(r["ID"], r["category"]) for r in classify_segments(nulled).collect()}
    assert (9, "Gold") not in pairs and (10, "Gold") in pairs


def test_missing_amount_leaves_total_out(spark, customers):
    holed = customers.withColumn(
        "MntFruits", F.when(F.col("ID") == 10, F.lit(None)).otherwise(F.col("MntFruits")))
    pairs = {r["ID"] for r in classify_segments(holed).collect()}
    assert 10 not in pairs


def test_fractional_means_and_large_sums(spark):
    df = spark.createDataFrame([(0.5,), (1.5,)], "Income double")
    assert df.agg(F.avg("Income")).first()[0] == 1.0
    big = spark.createDataFrame([(1, 2_000_000_000), (2, 2_000_000_000)], "ID long, MntWines long")
    assert big.agg(F.sum("MntWines")).first()[0] == 4_000_000_000


@pytest.mark.parametrize("values,kept", [
    ([1, 2, 3, 4, 5, 6, 7, 100], [1, 2, 3, 4, 5, 6, 7]),
    ([1, 2, 3, 4, 7], [1, 2, 3, 4]),
    ([5, 5, 5, 5, 9], []),
])
def test_outlier_fences(spark, values, kept):
    df = spark.createDataFrame([(float(v),) for v in values], "Income double")
    got = sorted(r["Income"] for r in remove_outliers(df, "Income").collect())
    assert got == [float(v) for v in kept]


def test_fence_values(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]], "x double")
    f = fences(df, "x")
    assert (f.q1, f.q3, f.lower, f.upper) == (2.75, 6.25, -2.5, 11.5)


def test_chained_fences_use_survivors(spark):
    rows = [(10.0, 30), (20.0, 31), (30.0, 32), (40.0, 33), (50.0, 37), (1000.0, 60)]
    df = spark.createDataFrame(rows, "Income double, Age int")
    got = sorted(r["Income"] for r in remove_outliers_chained(df, ["Income", "Age"]).collect())
    assert got == [10.0, 20.0, 30.0, 40.0]


@pytest.mark.parametrize("text,expected", [
    ("a\n\n// c\n-- d\nb", 2),
    ("a\n/* x\ny\n*/ z\nb", 2),
    ("a /* x */\nb", 1),
    ("a\n/* open\nb", 1),
    ("\t// c\n--i;\nx // y", 1),
    ("a */\nb", 1),
    ("*/ /*\nb", 1),
    ("a\r\nb\rc\n", 3),
    ("  \t \n\u00a0\u3000\n x", 1),
    ("", 0),
])
def test_code_line_rules(spark, text, expected):
    df = spark.createDataFrame([(text,)], "text string")
    assert df.select(code_line_count("text")).first()[0] == expected


def test_null_in_an_unqueried_column_drops_the_row(spark, sf001):
    from patronage.plans.cleaning import drop_incomplete_rows, prepare
    from patronage.sources.tables import read_table
    raw = read_table(spark, sf001, "profiles_raw").limit(200)
    first = raw.first()["ID"]
    holed = raw.withColumn(
        "NumWebVisitsMonth",
        F.when(F.col("ID") == first, F.lit(None)).otherwise(F.col("NumWebVisitsMonth")))
    assert drop_incomplete_rows(holed).where(F.col("ID") == first).count() == 0
    assert prepare(holed).where(F.col("ID") == first).count() == 0


def test_age_from_birth_year(spark):
    from patronage.plans.cleaning import derive_age
    df = spark.createDataFrame([(1, 1980, "x")], "ID long, Year_Birth int, Education string")
    aged = derive_age(df, 2022)
    assert aged.columns == ["ID", "Age", "Education"]
    assert aged.first()["Age"] == 42
