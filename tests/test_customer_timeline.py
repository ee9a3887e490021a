"""Jobs over successive exports and stored means, on made-up export lines
with the results worked out by hand."""

import datetime

from patronage.operators.response_model import response_scores
from patronage.plans import jobs, questions, runs
from patronage.plans import lines as line_jobs
from patronage.plans.customer_timeline import customer_history, segment_changes
from patronage.schema import LINES_SCHEMA, RAW_SCHEMA

FULL = "exports/full/profiles_full_snapshot.csv"
MAY, JUNE = "x/profiles_20220501_u00_f00000.csv", "x/profiles_20220601_u00_f00000.csv"


def line(customer, income, wine, year="21", recency=5):
    return f"{customer};1980;PhD;Single;{income};0;0;1/2/{year};{recency};{wine};0;0;0;0;0" + ";1" * 12 + ";;;;"


def table(spark, *rows):
    return spark.createDataFrame(list(rows), LINES_SCHEMA)


def test_history_has_a_version_per_change(spark):
    rows = customer_history(table(
        spark, (FULL, 1, line(1, "10", 5)), (MAY, 1, line(1, "99", 5)), (MAY, 2, line(1, "10.0", 5)),
        (JUNE, 1, line(1, "", 5)), (JUNE, 2, line(2, "7", 1)), (JUNE, 3, line("x", "7", 1)),
        (JUNE.replace("0601", "0701"), 1, line(1, "10", 5)))).orderBy("ID", "version").collect()
    june, july = datetime.date(2022, 6, 1), datetime.date(2022, 7, 1)
    assert [(r["ID"], r["version"], r["valid_from"], r["valid_to"], r["Income"]) for r in rows] == [
        (1, 1, None, june, 10.0), (1, 2, june, july, None), (1, 3, july, None, 10.0), (2, 1, june, None, 7.0)]


def test_history_of_repeated_early_and_odd_lines(spark):
    first, second = (f"x/profiles_{day}_u00_f00000.csv" for day in ("00000101", "00000102"))
    lines = table(spark, (FULL, 1, line(1, "10", 5)), (first, 1, line(1, "20", 5)), (second, 1, line(1, "10", 5)),
                  (second, 2, None), (second, 3, line("", "1", 1)), ("x/profiles_20221301_u.csv", 1, line(1, "30", 5)))
    rows = customer_history(lines.union(lines)).selectExpr(
        "ID", "version", "string(valid_from)", "string(valid_to)", "Income").collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == [
        (1, 1, None, "0000-01-01", 30.0), (1, 2, "0000-01-01", "0000-01-02", 20.0), (1, 3, "0000-01-02", None, 10.0)]
    assert customer_history(lines.limit(0)).count() == 0


def test_segments_change_with_later_records_and_with_the_means(spark):
    # Mean spend 80, then 266: customer 1 no longer spends 1.5 times the mean.
    before = table(spark, (MAY, 1, line(1, "70000", 200)), (MAY, 2, line(2, "10", 20)), (MAY, 3, line(3, "50000", 20)))
    after = table(spark, (JUNE, 1, line(3, "80000", 600)), (JUNE, 2, line(4, "80000", 244, "20")))
    assert sorted(map(tuple, segment_changes(before, after).collect())) == [(1, "Gold", None), (3, None, "Gold")]
    assert segment_changes(before, after.limit(0)).count() == 0


def test_lines_are_classified_by_stored_means(spark):
    partials = spark.createDataFrame([("Income", 1, 100.0), ("Income", 1, 300.0), ("total_spent", 2, 80.0)],
                                     "metric string, cnt long, total double")
    lines = table(spark, (MAY, 1, line(1, "70000", 61)), (MAY, 2, line(2, "70000", 61, "20")),
                  (MAY, 3, line(3, "199", 10)), (MAY, 4, line(4, "199", 10, "20")), (MAY, 5, line(5, "199", 9, "20")),
                  (MAY, 6, line(6, "x", 9)), (MAY, 7, "ID;Year_Birth"))
    found = line_jobs.segments_with_stored_means(lines, partials).collect()
    assert sorted((r["line_no"], r["ID"], r["category"]) for r in found) == [
        (1, 1, "Gold"), (2, 2, "Silver"), (3, 3, "Bronze"), (5, 5, "Paper")]
    assert line_jobs.segments_with_stored_means(lines, partials.limit(0)).count() == 0


def test_schema_of_each_file(spark):
    lines = table(spark, ("a", 1, "﻿ID;Income;\r"), ("a", 2, "1;NA;x\r"), ("a", 3, "2;1.5"), ("a", 4, ""),
                  ("a", 5, "ID;Other;Late;More"), ("b", 1, "99999999999999999999; ;"), ("b", 2, "7;"))
    found = line_jobs.export_schemas(lines).orderBy("file_name", "position").collect()
    assert [tuple(r) for r in found] == [
        ("a", 1, "ID", "long", 0, 0), ("a", 2, "Income", "double", 1, 0), ("a", 3, "Unnamed: 2", "string", 1, 1),
        ("a", 4, "Unnamed: 3", None, 2, 0), ("b", 1, "Unnamed: 0", "double", 0, 0),
        ("b", 2, "Unnamed: 1", None, 2, 0), ("b", 3, "Unnamed: 2", None, 2, 0)]


def test_schema_with_repeated_headers_and_lines(spark):
    # Null lines and numbers, and lines that stand there twice.
    twice = [("a", 3, "ID;Y"), ("a", 2, "ID;X;Z"), ("a", 4, "1;2")]
    lines = table(spark, *twice, *twice, ("a", 5, None), ("b", None, "ID;X"), ("b", 7, "ID;Y;Z"), ("b", 8, "1;q"), ("c", 1, "ID;"))
    found = line_jobs.export_schemas(lines).orderBy("file_name", "position").collect()
    assert [tuple(r) for r in found] == [
        ("a", 1, "ID", "long", 0, 0), ("a", 2, "X", "long", 0, 0), ("a", 3, "Z", None, 2, 0),
        ("b", 1, "Unnamed: 0", "long", 0, 0), ("b", 2, "Unnamed: 1", "string", 0, 1), ("b", 3, "Z", None, 1, 0),
        ("c", 1, "ID", None, 0, 0), ("c", 2, "Unnamed: 1", None, 0, 0)]


def customers(spark, *rows):
    blank = {f.name: 0.0 if f.dataType.typeName() == "double" else "" if f.dataType.typeName() == "string" else 0
             for f in RAW_SCHEMA.fields}
    return spark.createDataFrame([{**blank, "Year_Birth": 1980, "Dt_Customer": "1/2/21", **r} for r in rows], RAW_SCHEMA)


def test_take_up_counts_every_row_of_a_segment(spark):
    df = customers(spark, {"ID": 1, "Income": 70000.0, "MntWines": 90, "Response": 1}, {"ID": 2, "Income": 50000.0, "MntWines": 30},
                   {"ID": 1, "Income": 70000.0, "MntWines": 90}, {"ID": 3, "Income": None, "AcceptedCmp2": 1})
    rows = questions.campaign_take_up_by_segment(df).collect()
    assert len(rows) == 12
    assert {tuple(r) for r in rows if r["accepted"]} == {("Gold", "Response", 2, 1, 0.5), (None, "AcceptedCmp2", 2, 1, 0.5)}


def test_reports_are_written_in_line_order(spark, tmp_path):
    big = {"ID": 9, "Income": 1e7, "MntWines": 90}
    df = customers(spark, {**big, "Education": "b"}, {**big, "Education": None}, *[{"ID": i, "Education": "b"} for i in range(4)])
    df.write.parquet(f"{tmp_path}/in/profiles_raw.parquet")
    for _ in range(2):  # the second run replaces the first one's reports
        jobs.question_reports_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    text = {n: [r["value"] for r in spark.read.text(f"{tmp_path}/out/{n}").collect()] for n in ("education", "wine", "segments")}
    assert text == {"education": ["\t1", "b\t5"], "segments": ["Gold\t9"],
                    "wine": ["1, 9, 42, , , 1.0E7, 90", "2, 9, 42, b, , 1.0E7, 90"]}


def test_response_scores_rank_unseen_customers(spark, sf001):
    scored = runs.campaign_response_scores(spark, sf001).toPandas()
    rank, yes = scored["score"].rank(), scored["Response"] == 1
    pairs_right = (rank[yes].sum() - yes.sum() * (yes.sum() + 1) / 2) / (yes.sum() * (~yes).sum())
    assert pairs_right >= 0.68 and abs(scored["score"].mean() - yes.mean()) < 0.02


def test_response_scores_of_few_customers(spark):
    for answer in (0, 1):
        rows = response_scores(customers(spark, *[{"ID": i, "Response": answer} for i in range(9)])).collect()
        assert len(rows) == 9 and all(abs(r["score"] - answer) < 0.01 for r in rows)
    assert [r["score"] for r in response_scores(customers(spark, {"ID": 1}, {"ID": 1})).collect()] == [0.5, 0.5]
    assert response_scores(customers(spark, {"ID": 1}).limit(0)).count() == 0
