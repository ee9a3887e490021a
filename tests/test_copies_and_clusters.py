"""Copied code, customer clusters and duplicate customers on small made-up
rows, against plain Python versions or results known beforehand."""

import os
import random
import re

import numpy as np
import pytest
from patronage.operators.clusters import customer_clusters
from patronage.operators.code_lines import code_lines_per_file
from patronage.operators.copied_lines import copied_code_lines
from patronage.plans.jobs import CLEAN_SCHEMA
from patronage.schema import AMOUNTS


def code_of(text):
    lines, in_block = [], False
    for line in re.split("\r\n|\r|\n", text):
        in_block = "*/" not in line and (in_block or "/*" in line)
        if "*/" not in line and not in_block and line.strip() and not line.strip().startswith(("//", "--")):
            lines.append(line.strip())
    return lines


def copied(texts, n):
    code = {p: code_of(t) for p, t in texts.items()}
    passages = {p: [tuple(c[i:i + n]) for i in range(len(c) - n + 1)] for p, c in code.items()}
    result = {}
    for path, own in passages.items():
        others = [[q for q in code if q != path and x in passages[q]] for x in own]
        lines = {i + k for i, o in enumerate(others) if o for k in range(n)}
        result[path] = (len(code[path]), len(lines), min((q for o in others for q in o), default=None))
    return result


@pytest.mark.parametrize("passage", [1, 3, 5])
def test_copied_code_equals_plain_version(spark, passage):
    rnd = random.Random(passage)
    pieces = ["a", "b", " a\t", "/* x", "y */", "-- no", "// no", "", " c\xa0", "x /* y */", "A"]
    texts = {f"f{i:02}": rnd.choice(["\n", "\r\n", "\r"]).join(rnd.choices(pieces[:2] * 3 + pieces, k=rnd.randrange(30))) for i in range(30)}
    texts |= {"same1": "\n".join("pqrstuv"), "same2": "\n".join("pqrstuv"), "alone": "\n".join("z" * 12)}
    files = spark.createDataFrame([*texts.items(), ("unread", None)], "path string, text string")
    found = {r["path"]: tuple(r)[1:] for r in copied_code_lines(files, passage).collect()}
    assert found == copied(texts, passage)
    assert copied_code_lines(files.limit(0)).count() == 0


def test_copied_code_counts_the_lines_of_the_count(spark, data_root):
    files = spark.read.parquet(os.path.join(data_root, "sf0.01", "source_files.parquet"))
    found = copied_code_lines(files)
    assert found.select("path", "code_lines").exceptAll(code_lines_per_file(files)).count() == 0
    assert found.where("copied_lines > code_lines or (copied_lines = 0) <> (shared_with is null)").count() == 0


def clean_rows(spark, points):
    base = dict.fromkeys(CLEAN_SCHEMA.names, None) | dict.fromkeys(AMOUNTS, 0)
    return spark.createDataFrame([{**base, "ID": i, "Age": a, "Income": float(m), "MntWines": s} for i, (a, m, s) in enumerate(points)], CLEAN_SCHEMA)


def test_clusters_of_clear_groups(spark):
    rnd = np.random.default_rng(1)
    centres = [(30, 20_000, 50), (60, 45_000, 300), (40, 70_000, 900), (70, 99_000, 1900)]
    points = [(int(a + rnd.integers(-3, 4)), m + rnd.integers(-900, 900), int(s + rnd.integers(-30, 31))) for a, m, s in centres for _ in range(60)]
    found = {r["ID"]: r["cluster"] for r in customer_clusters(clean_rows(spark, points + points[:1])).collect()}
    assert found == {**{i: i // 60 + 1 for i in range(240)}, 240: 1}


def test_clusters_of_few_points(spark):
    points = [(30, 5000, 1), (30, 9000, 1), (30, 5000, 1), (30, 7000, 1)]
    assert sorted(map(tuple, customer_clusters(clean_rows(spark, points)).collect())) == [(0, 1), (1, 3), (2, 1), (3, 2)]
    assert [tuple(r) for r in customer_clusters(clean_rows(spark, points[:1])).collect()] == [(0, 1)]
    assert customer_clusters(clean_rows(spark, points).limit(0)).count() == 0
