"""Changes between exports of one customer, on lines built here: copies that
differ only in line endings or number format, two versions on one day, a
missing amount, and lines that cannot be dated or carry no readable ID."""

import datetime

import duckdb
import pytest

from patronage.plans.lines import customer_changes, export_date, latest_customer_records
from patronage.plans.reference_sql import REPEAT_CUSTOMER_CHANGES
from patronage.schema import LINES_SCHEMA
from tests.compare import diff

HEADER = ("﻿ID;Year_Birth;Education;Marital_Status;Income;Kidhome;Teenhome;Dt_Customer;"
          "Recency;MntWines;MntFruits;MntMeatProducts;MntFishProducts;MntSweetProducts;"
          "MntGoldProds;NumDealsPurchases;NumWebPurchases;NumCatalogPurchases;"
          "NumStorePurchases;NumWebVisitsMonth;AcceptedCmp3;AcceptedCmp4;AcceptedCmp5;"
          "AcceptedCmp1;AcceptedCmp2;Complain;Response;;;;")


def record(customer, income, recency, amounts=(1, 2, 3, 4, 5, 6)) -> str:
    """One export line; the customers are made up for the test."""
    spent = ";".join("" if a is None else str(a) for a in amounts)
    return (f"{customer};1980;PhD;Single;{income};0;0;1/1/20;{recency};{spent};"
            "1;1;1;1;1;0;0;0;0;0;0;0;;;;")


FILES = {
    "exports/2020/01/profiles_20200110_s00_f00001.csv": [
        HEADER, record(1, 100, 10), record(2, 500, 5),
        record(3, 300, 7, (1, None, 3, 4, 5, 6)), ""],
    # Customer 1 re-sent unchanged: CRLF ending and '100.0' for 100.
    # Customer 2 twice on one day; the later line, then the later file, wins.
    "exports/2020/02/profiles_20200215_s00_f00002.csv": [
        HEADER, record(1, "100.0", 10) + "\r", record(2, 500, 6), record(2, 500, 8)],
    "exports/2020/02/profiles_20200215_s01_f00003.csv": [HEADER, record(2, 500, 9)],
    "exports/2020/03/profiles_20200320_s00_f00004.csv": [
        HEADER, record(1, 150, 10, (1, 2, 3, 4, 5, 60)), record(3, 300, 7),
        record("abc", 1, 1)],
    # Not dated, or not a calendar date: one state before all dates, by the last file name.
    "exports/full/profiles_full_snapshot.csv": [HEADER, record(1, 999, 1)],
    "exports/2019/13/profiles_20191345_s00_f00005.csv": [HEADER, record(1, 777, 1)],
}

EXPECTED = [
    (1, datetime.date(2020, 1, 10), None, ["Income", "Recency"], 999.0, 100.0, 21, 21, 1, 10),
    (1, datetime.date(2020, 3, 20), datetime.date(2020, 2, 15), ["Income", "MntGoldProds"],
     100.0, 150.0, 21, 75, 10, 10),
    (2, datetime.date(2020, 2, 15), datetime.date(2020, 1, 10), ["Recency"],
     500.0, 500.0, 21, 21, 5, 9),
    (3, datetime.date(2020, 3, 20), datetime.date(2020, 1, 10), ["MntFruits"],
     300.0, 300.0, None, 21, 7, 7),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, i + 1, text) for name, texts in FILES.items() for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def test_changes(lines):
    assert _in_order(tuple(r) for r in customer_changes(lines).collect()) == EXPECTED


def test_columns(lines):
    assert customer_changes(lines).columns == [
        "ID", "export_date", "previous_date", "changed", "income_before", "income_after",
        "spend_before", "spend_after", "recency_before", "recency_after"]


def test_export_date(spark):
    df = spark.createDataFrame(
        [("exports/2021/08/profiles_20210807_s00_f00004.csv",), ("profiles_20210230_x.csv",),
         ("exports/full/profiles_full_snapshot.csv",)], "file_name string")
    got = [r[0] for r in df.select(export_date()).collect()]
    assert got == [datetime.date(2021, 8, 7), None, None]


def test_matches_sql(spark, lines, tmp_path):
    exported = lines.toPandas()
    late = exported["file_name"].str.contains("/2020/03/")
    con = duckdb.connect()
    for name, rows in ("profile_lines", exported[~late]), ("profile_updates", exported[late]):
        path = str(tmp_path / f"{name}.parquet")
        rows.to_parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    duck = con.execute(REPEAT_CUSTOMER_CHANGES).fetchall()
    spark_rows = [tuple(r) for r in customer_changes(lines).collect()]
    assert not diff(spark_rows, duck)
    assert len(duck) == len(EXPECTED)


def _in_order(changes):
    return sorted(changes, key=lambda c: c[:2])


def _brute_force(rows):
    """The same rules in plain Python, line by line."""
    import re

    def number(text, pattern, cast):
        return cast(text) if text is not None and re.fullmatch(pattern, text) else None

    states = {}
    for name, line_no, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        text = text[1:] if text.startswith("﻿") else text
        fields = text.split(";")
        if text == "" or fields[0] == "ID":
            continue
        match = re.search(r"profiles_(\d{8})_", name)
        try:
            day = datetime.datetime.strptime(match.group(1), "%Y%m%d").date() if match else None
        except ValueError:
            day = None
        customer = number(fields[0], r"-?[0-9]+", int)
        if customer is None:
            continue
        cell = [fields[i] if i < len(fields) else None for i in range(15)]
        state = (number(cell[4], r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", float),
                 *[number(cell[i], r"-?[0-9]+", int) for i in range(9, 15)],
                 number(cell[8], r"-?[0-9]+", int))
        key = (customer, day)
        if key not in states or (name, line_no) > states[key][0]:
            states[key] = ((name, line_no), state)
    names = ["Income", "MntWines", "MntFruits", "MntMeatProducts", "MntFishProducts",
             "MntSweetProducts", "MntGoldProds", "Recency"]
    out = []
    by_customer = {}
    for (customer, day), (_, state) in states.items():
        by_customer.setdefault(customer, []).append((day, state))
    for customer, days in by_customer.items():
        days.sort(key=lambda d: d[0] or datetime.date.min)
        for (before_day, before), (day, now) in zip(days, days[1:]):
            changed = [n for n, a, b in zip(names, before, now) if a != b]
            if changed:
                spent = [None if None in s[1:7] else sum(s[1:7]) for s in (before, now)]
                out.append((customer, day, before_day, changed, before[0], now[0],
                            spent[0], spent[1], before[7], now[7]))
    return _in_order(out)


def _random_lines(seed, hot_share=0.0):
    """Random export files; with ``hot_share``, customer 1 takes about that
    share of all data lines (a hot key)."""
    import random
    rng = random.Random(seed)
    days = ["20200101", "20200102", "20200215", "20210301", "20210230", None]
    files = []
    for i in range(14):
        day = rng.choice(days)
        files.append(f"exports/x/profiles_{day}_s{i % 3:02d}_f{i:05d}.csv" if day
                     else f"exports/full/snapshot_{i}.csv")
    rows = []
    for name in files:
        lines = [HEADER]
        for _ in range(rng.randint(5, 30)):
            customer = "1" if rng.random() < hot_share else \
                rng.choice(["1", "2", "3", "4", "5", "x7", ""])
            amounts = [rng.choice([0, 5, 5, 5, None]) for _ in range(6)]
            text = record(customer, rng.choice(["100", "100.0", "250", "", "n/a"]),
                          rng.choice([1, 1, 2]), amounts)
            lines.append(text + rng.choice(["", "", "\r"]))
        lines.insert(rng.randint(1, len(lines)), "")
        rows.extend((name, i + 1, text) for i, text in enumerate(lines))
    return rows


def test_random_lines_match_brute_force(spark):
    rows = _random_lines(7)
    want = _brute_force(rows)
    got = _in_order(tuple(r) for r in
                    customer_changes(spark.createDataFrame(rows, LINES_SCHEMA)).collect())
    assert got == want
    assert len(want) > 5


def test_latest_records(lines):
    got = {r["ID"]: r for r in latest_customer_records(lines).collect()}
    assert sorted(got) == [1, 2, 3]
    assert (got[1]["Income"], got[1]["MntGoldProds"], got[1]["export_date"]) == \
        (150.0, 60, datetime.date(2020, 3, 20))
    assert got[1]["lines"] == 5
    assert (got[2]["Recency"], got[2]["file_name"], got[2]["line_no"]) == \
        (9, "exports/2020/02/profiles_20200215_s01_f00003.csv", 2)
    assert got[3]["MntFruits"] == 2


@pytest.mark.parametrize("hot_share", [0.0, 0.4])
def test_latest_records_match_brute_force(spark, hot_share):
    import re
    rows = _random_lines(11, hot_share)
    best = {}
    for name, line_no, line in rows:
        text = line[:-1] if line.endswith("\r") else line
        text = text[1:] if text.startswith("\ufeff") else text
        first = text.split(";")[0]
        if text == "" or first == "ID" or not re.fullmatch(r"-?[0-9]+", first):
            continue
        match = re.search(r"profiles_(\d{8})_", name)
        try:
            day = datetime.datetime.strptime(match.group(1), "%Y%m%d").date() if match else None
        except ValueError:
            day = None
        key = (day is not None, day or datetime.date.min, name, line_no)
        seen = best.get(int(first))
        best[int(first)] = (max(seen[0], key) if seen else key, (seen[1] if seen else 0) + 1)
    got = {r["ID"]: ((r["export_date"] is not None, r["export_date"] or datetime.date.min,
                      r["file_name"], r["line_no"]), r["lines"])
           for r in latest_customer_records(spark.createDataFrame(rows, LINES_SCHEMA)).collect()}
    assert got == best


def test_hot_customer_matches_brute_force(spark):
    rows = _random_lines(23, hot_share=0.4)
    got = _in_order(tuple(r) for r in
                    customer_changes(spark.createDataFrame(rows, LINES_SCHEMA)).collect())
    assert got == _brute_force(rows)
    assert any(r[0] == 1 for r in got)
