"""Rows written out by hand with the results they must give."""

import pytest

from patronage.plans import lines as line_jobs
from patronage.plans import questions
from patronage.session import ensure_checkpoint_dir


def test_year_token_before_a_line_break_is_ambiguous(spark):
    df = spark.createDataFrame([(1, "1/2/21"), (2, "1/2/21\n"), (3, "2021-02-01")], "ID long, Dt_Customer string")
    assert sorted(r["ID"] for r in questions.cohort_token_disagreements(df).collect()) == [2, 3]


def test_missing_text_leaves_a_number_column_a_number(spark, tmp_path):
    from patronage.sources.delimited import read_inferred
    (tmp_path / "x.csv").write_text("ID;Income;Name\n1;NA;ann\n2;58138.5;NA\n3;nan;bo\n")
    df = read_inferred(spark, str(tmp_path / "x.csv"))
    assert dict(df.dtypes) == {"ID": "int", "Income": "double", "Name": "string"}
    assert [tuple(r) for r in df.orderBy("ID").collect()] == [(1, None, "ann"), (2, 58138.5, None), (3, None, "bo")]


def test_inference_over_lines_counts_headers_anywhere(spark):
    text = ["1;NA", "ID;Income", "2;10", "ID;Income", "3;nan"]
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no long, line string")
    assert dict(line_jobs.infer_profile_types(df).dtypes) == {
        "file_name": "string", "line_no": "bigint", "ID": "int", "Income": "int"}


def test_a_cluster_must_name_its_checkpoint_folder():
    class Context:
        def __init__(self, master):
            self.master, self.folder = master, None

        def getCheckpointDir(self):
            return self.folder

        def setCheckpointDir(self, folder):
            self.folder = folder

    class Session:
        conf = {}

        def __init__(self, master):
            self.sparkContext = Context(master)

    assert ensure_checkpoint_dir(Session("local[2]"), lambda: "/made") == "/made"
    for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError):
            ensure_checkpoint_dir(Session(master), lambda: "/made")


def test_education_with_a_line_break_stays_one_row(spark, tmp_path):
    from pyspark.sql import functions as F

    from patronage.plans import jobs
    from patronage.schema import RAW_SCHEMA
    row = {f.name: 1 if f.dataType.typeName() in ("integer", "long") else 1.0 if f.dataType.typeName() == "double" else "x"
           for f in RAW_SCHEMA.fields if not f.name.startswith("_c")}
    rows = [{**row, "ID": i, "Year_Birth": 1970 + i, "Income": 1000.0 + i, "Education": "Ph\nD" if i == 2 else "PhD"} for i in range(5)]
    table = spark.createDataFrame(rows, RAW_SCHEMA)
    table.write.parquet(f"{tmp_path}/in/profiles_raw.parquet")
    jobs.education_job(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    kept = spark.read.parquet(f"{tmp_path}/out/clean_table")
    assert kept.where(F.col("Education") == "Ph\nD").count() == 1 and kept.count() == 5
