"""Jobs that follow customers over successive exports, against plain Python
versions that go through the exports date by date."""

import datetime
import math
import os
import re

import numpy as np
import pandas as pd
import pytest

from patronage.plans import customer_timeline, runs
from patronage.plans.lines import EXPORT_DATE_PATTERN
from patronage.schema import AMOUNTS, RAW_NAMES
from patronage.sources.exports import parse_export_lines

UNDATED = datetime.date.min


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    """All exported rows, oldest first, with missing values as None."""
    lines = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("profile_lines", "profile_updates")]
    df = pd.concat([parse_export_lines(t).toPandas().assign(late=late) for late, t in enumerate(lines)])
    digits = df["file_name"].str.extract(EXPORT_DATE_PATTERN)[0]
    df["date"] = [datetime.datetime.strptime(d, "%Y%m%d").date() if isinstance(d, str) else UNDATED for d in digits]
    df = df.sort_values(["date", "file_name", "line_no"])
    return df.astype(object).where(df.notna(), None)


def by_date(rows):
    """Per date, oldest first, each customer's (income, total, year)."""
    dates = {}
    for r in rows[rows["ID"].notna()].to_dict("records"):
        amounts = [r[a] for a in AMOUNTS]
        year = r["Dt_Customer"] and r["Dt_Customer"].split("/")[-1]
        dates.setdefault(r["date"], {})[r["ID"]] = (r["Income"], None if None in amounts else sum(amounts), year)
    return dates


def segments(records, current):
    incomes, totals = ([r[k] for r in current.values() if r[k] is not None] for k in (0, 1))
    mean_income, mean_total = np.mean(incomes or [np.nan]), np.mean(totals or [np.nan])

    def of(income, total, year):
        if None in (income, total, year):
            return None
        if income > 69500 and total > 1.5 * mean_total:
            return "Gold" if year == "21" else "Silver"
        if income < mean_income and total <= 0.25 * mean_total:
            return "Bronze" if year == "21" else "Paper"
        return None
    return {i: of(*r) for i, r in records.items()}


def test_segments_as_known_on_each_date(spark, folder, rows):
    current, want = {}, {}
    for date, records in by_date(rows).items():
        current.update(records)
        want |= {(i, None if date == UNDATED else date): s for i, s in segments(records, current).items()}
    found = runs.segment_at_export(spark, folder).collect()
    assert {(r["ID"], r["export_date"]): r["category"] for r in found} == want and len(found) == len(want)


def test_monthly_moves(spark, folder, rows):
    dates, want = by_date(rows), {}
    current = dict(dates.pop(UNDATED))
    before = segments(current, current)
    month = min(dates).replace(day=1)
    while month <= max(dates):
        for date, records in dates.items():
            if date.replace(day=1) == month:
                current.update(records)
        now = segments(current, current)
        for i, segment in now.items():
            key = month, (before[i] or "none") if i in before else "new", segment or "none"
            want[key] = want.get(key, 0) + 1
        before, month = now, (month + datetime.timedelta(days=31)).replace(day=1)
    found = runs.segment_moves_by_month(spark, folder).collect()
    assert {tuple(r)[:3]: r["customers"] for r in found} == want


def cleaned(rows):
    """What cleaning does with each customer's last record."""
    last = rows[rows["ID"].notna()].drop_duplicates("ID", keep="last").set_index("ID")
    age = 2022 - last["Year_Birth"].astype(float)
    left, outcome = last[RAW_NAMES[1:]].notna().all(axis=1), pd.Series("null", last.index)
    for name, values in (("income", last["Income"].astype(float)), ("age", age)):
        outcome[left] = name
        q1, q3 = np.quantile(values[left], [0.25, 0.75])
        left &= (values > q1 - 1.5 * (q3 - q1)) & (values < q3 + 1.5 * (q3 - q1))
    outcome[left] = "kept"
    return outcome.to_dict()


def test_clean_table_changes(spark, folder, rows):
    before, after = cleaned(rows[rows["late"] == 0]), cleaned(rows)
    want = {(i, before.get(i), s) for i, s in after.items() if before.get(i) != s}
    found = runs.clean_table_changes(spark, folder).collect()
    assert want and {tuple(r) for r in found} == want and len(found) == len(want)


def test_loads_may_come_in_any_order(spark, folder):
    lines = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("profile_lines", "profile_updates")]
    states = [customer_timeline.current_records(b, customer_timeline.current_records(a)) for a, b in (lines, lines[::-1])]
    assert states[0].exceptAll(states[1]).count() == states[1].exceptAll(states[0]).count() == 0


def test_rolling_report(spark, folder, rows):
    number = lambda d: d.year * 12 + d.month
    found = runs.rolling_export_report(spark, folder).collect()
    assert sorted(number(r["month"] or UNDATED) for r in found) == sorted({number(d) for d in rows["date"]})
    for r in found:
        last = number(r["month"] or UNDATED)
        covered = rows[[last - 12 < number(d) <= last for d in rows["date"]]]
        incomes = sorted(covered["Income"].dropna())
        assert r["lines"] == len(covered)
        assert abs(r["customers"] - covered["ID"].nunique()) <= max(3, 0.03 * covered["ID"].nunique())
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            at, off = (len(incomes) - 1) * p, 0.01 * len(incomes) + 1
            assert incomes[max(0, math.floor(at - off))] <= r[name] <= incomes[min(len(incomes) - 1, math.ceil(at + off))]
