"""Physical plans: built-in operators only, filters reach the scan, and the
scaled paths avoid single-partition windows."""

import pytest
from pyspark.sql import functions as F

from patronage.operators import ranking
from patronage.operators.ranking import rank_by
from patronage.plans import questions, runs
from patronage.plans.cleaning import clean_profiles
from patronage.sources.tables import read_table
from tests.queries import REFERENCE, query

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df.sparkSession.conf.set("spark.sql.debug.maxToStringFields", "1000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in REFERENCE if not n.endswith("_stream")))
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(query(name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_wine_threshold_reaches_scan(spark, sf001):
    raw = read_table(spark, sf001, "profiles_raw")
    plan = _plan(questions.top_wine_spenders(raw))
    assert "PushedFilters: [IsNotNull(MntWines), GreaterThan(MntWines" in plan


def test_clean_fences_reach_scan(spark, sf001):
    plan = _plan(clean_profiles(read_table(spark, sf001, "profiles_raw")))
    assert "GreaterThan(Income," in plan and "LessThan(Income," in plan


def test_column_pruning(spark, sf001):
    plan = _plan(runs.education_counts(spark, sf001))
    assert "ReadSchema: struct<Education:string>" in plan


def test_large_rank_is_range_partitioned(spark, sf001, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_PARTITION", 100)
    raw = read_table(spark, sf001, "profiles_raw").select(
        "ID", "MntWines", F.col("Income").alias("_inc"))
    plan = _plan(rank_by(raw, ["MntWines", "_inc", "ID"]))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    assert "BroadcastExchange" in plan


def test_schema_job_does_not_sort_the_fields(spark, sf001):
    plan = _plan(runs.export_schemas(spark, sf001))
    per_field = plan[plan.rindex("Exchange"):]
    assert "Generate" in per_field and "Sort" not in per_field, per_field


def test_history_is_dealt_out_once_after_a_first_sum(spark, sf001):
    plan = _plan(runs.customer_history(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan[plan.index("Exchange"):]
