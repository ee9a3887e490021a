"""The scaled code paths (range-partitioned quantiles and ranks) give exactly
what a brute-force computation gives, including hot keys and ties."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from patronage.operators import ranking
from patronage.operators.quantiles import exact_quantiles
from patronage.operators.ranking import number_rows, rank_by
from patronage.sources.tables import read_table


@pytest.fixture
def small_partitions(monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_PARTITION", 50)


def _numpy_quantiles(values, probs):
    arr = np.array(sorted(values), dtype=float)
    return [float(np.quantile(arr, p, method="linear")) for p in probs]


def test_partitioned_quantiles_match_numpy(spark, sf001, small_partitions):
    raw = read_table(spark, sf001, "profiles_raw")
    values = [r[0] for r in raw.select("Income").collect()
              if r[0] is not None and r[0] == r[0]]
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = exact_quantiles(raw, "Income", probs)
    assert got == pytest.approx(_numpy_quantiles(values, probs), rel=1e-12)


def test_partitioned_quantiles_with_a_hot_value(spark, small_partitions):
    rng = random.Random(7)
    values = [1234.0] * 400 + [rng.uniform(0, 5000) for _ in range(800)] + [float("nan")] * 5
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    probs = [0.1, 0.25, 0.5, 0.75]
    clean = [v for v in values if v == v]
    assert exact_quantiles(df, "x", probs) == pytest.approx(_numpy_quantiles(clean, probs))


def test_weighted_quantiles(spark, small_partitions):
    rows = [(float(v), (v % 7) + 1) for v in range(200)]
    df = spark.createDataFrame(rows, "x double, w long")
    expanded = [v for v, w in rows for _ in range(w)]
    probs = [0.25, 0.5, 0.75]
    assert exact_quantiles(df, "x", probs, weight="w") == pytest.approx(
        _numpy_quantiles(expanded, probs))


def test_value_on_a_fence_is_an_outlier(spark, small_partitions):
    from patronage.operators.outliers import remove_outliers
    values = [10.73, 11.88, 14.31, 35.18, 39.4, 47.94, 55.18, 58.16, 78.46, 88.94, 133.6575]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert sorted(r["x"] for r in remove_outliers(df, "x").collect()) == values[:10]


def test_approximate_quantiles_of_few_values(spark):
    from patronage.operators.quantiles import approx_quantiles
    df = spark.createDataFrame([(v,) for v in (1.0, 2.0, 3.0, 4.0)], "x double")
    assert approx_quantiles(df, "x", [0.25, 0.5, 0.75]) == [1.75, 2.5, 3.25]


def test_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", [0.25, 0.75]) == [None, None]


def _ties_table(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        wine = 500 if i % 3 == 0 else rng.randint(0, 60)       # a hot leading key
        income = None if i % 17 == 0 else float(rng.choice([1000, 2000, 3000]))
        rows.append((i % 250, wine, income))
    rows += rows[:40]                                            # fully repeated rows
    return spark.createDataFrame(rows, "ID long, MntWines long, _inc double")


def test_partitioned_rank_equals_window_rank(spark, small_partitions):
    df = _ties_table(spark)
    keys = ["MntWines", "_inc", "ID"]
    got = sorted(tuple(r) for r in rank_by(df, keys, descending=True)
                 .select("ID", "MntWines", "_inc", "rank").collect())
    w = Window.orderBy(F.desc("MntWines"), F.col("_inc").desc_nulls_last(), F.desc("ID"))
    want = sorted(tuple(r) for r in df.withColumn("rank", F.rank().over(w).cast("long"))
                  .select("ID", "MntWines", "_inc", "rank").collect())
    assert got == want


def test_partitioned_numbering_is_a_permutation_in_order(spark, small_partitions):
    df = _ties_table(spark).where(F.col("_inc").isNotNull())
    keys = ["MntWines", "_inc", "ID"]
    rows = number_rows(df, keys, descending=False).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
    ordered = [tuple(r[k] for k in keys) for r in sorted(rows, key=lambda r: r["rank"])]
    assert ordered == sorted(ordered)


def test_range_partitioned_rank_matches_reference(spark, sf001, monkeypatch):
    from tests.compare import diff, duckdb_rows
    from tests.queries import REFERENCE, query
    monkeypatch.setattr(ranking, "ROWS_PER_PARTITION", 300)
    for name in ("top_wine_spenders", "top_wine_spenders_text_tiebreak"):
        got = [tuple(r) for r in query(name)(spark, sf001).collect()]
        _, want = duckdb_rows(sf001, REFERENCE[name])
        assert not diff(got, want)


SCALED_PATH_QUERIES = [
    "top_wine_spenders", "top_wine_spenders_text_tiebreak", "clean_profiles",
    "clean_then_top_wine_spenders", "clean_then_segments", "cleaning_stage_counts",
    "cleaning_rejects", "outlier_fences_chained", "describe_columns", "boxplot_stats",
    "remove_income_outliers", "exports_to_top_wine_spenders",
]


@pytest.mark.parametrize("name", SCALED_PATH_QUERIES)
def test_scaled_paths_on_odd_rows(spark, odd_dir, monkeypatch, name):
    from tests.compare import diff, duckdb_rows
    from tests.queries import REFERENCE, query
    monkeypatch.setattr(ranking, "ROWS_PER_PARTITION", 400)
    got = [tuple(r) for r in query(name)(spark, odd_dir).collect()]
    _, want = duckdb_rows(odd_dir, REFERENCE[name])
    problem = diff(got, want)
    assert not problem, problem


WORKER_SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from patronage.session import build_session, ensure_checkpoint_dir
from patronage.operators import ranking
from pyspark.sql import functions as F
spark = build_session("local[2]", shuffle_partitions=4)
ensure_checkpoint_dir(spark, lambda: {ckpt!r})
ranking.ROWS_PER_PARTITION = 20
df = spark.range(200).select((F.col("id") % 37).alias("k"), F.col("id").alias("ID"))
rows = ranking.rank_by(df, ["k", "ID"], descending=True).collect()
assert sorted(r["rank"] for r in rows) == list(range(1, 201))
print("ranked", len(rows))
"""


def test_arrow_pass_needs_only_pyarrow_on_workers(tmp_path):
    """The in-partition position pass runs on Python workers that cannot
    import this package (the driver adds it to its own path only)."""
    import os
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = tmp_path / "rank_outside.py"
    script.write_text(WORKER_SCRIPT.format(repo=repo, ckpt=str(tmp_path / "ckpt")))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, str(script)], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=600)
    assert "ranked 200" in out.stdout, out.stderr[-3000:]


@pytest.mark.parametrize("limit", [1_000_000, 7])
def test_skip_first_rows(spark, monkeypatch, limit):
    from patronage.operators.ranking import skip_first_rows
    monkeypatch.setattr(ranking, "ROWS_PER_PARTITION", limit)
    df = spark.createDataFrame([(i % 5, i) for i in range(40)], "k long, v long")
    kept = skip_first_rows(df, ["k", "v"], 3).collect()
    assert sorted((r["k"], r["v"]) for r in kept) == sorted((i % 5, i) for i in range(40))[3:]
