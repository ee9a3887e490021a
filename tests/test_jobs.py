"""The command-line jobs write their intermediate and final outputs."""

import csv
import glob
import io
import os
import tempfile

from patronage.__main__ import main
from patronage.plans import runs


def _text(folder):
    return "".join(open(p).read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_education_job(spark, sf001):
    out = tempfile.mkdtemp(prefix="patronage-job-")
    main(["education", sf001, out])
    rows = list(csv.reader(io.StringIO(_text(f"{out}/education_counts")), delimiter="\t"))
    want = sorted((r["education_status"], r["cnt"]) for r in
                  runs.clean_then_education_counts(spark, sf001).collect())
    assert [tuple(x) for x in rows] == [(k, str(v)) for k, v in want]
    assert glob.glob(f"{out}/clean/part-*") and glob.glob(f"{out}/rejects/part-*")


def test_segments_job_from_exports(spark, sf001):
    out = tempfile.mkdtemp(prefix="patronage-job-")
    main(["segments", sf001, out, "--from-exports"])
    got = dict(line.split("\t") for line in _text(f"{out}/segments").splitlines())
    want = {r["category"]: ",".join(map(str, r["ids"])) for r in
            runs.exports_to_segments(spark, sf001).collect()}
    assert got == want
    assert glob.glob(f"{out}/quarantine/part-*") and glob.glob(f"{out}/typed/*.parquet")


def test_wine_job_in_rank_order(spark, sf001):
    out = tempfile.mkdtemp(prefix="patronage-job-")
    main(["wine", sf001, out])
    ranks = [int(line.split("\t")[0]) for line in _text(f"{out}/top_wine_spenders").splitlines()]
    assert ranks == sorted(ranks) and ranks[0] == 1
    assert len(ranks) == runs.clean_then_top_wine_spenders(spark, sf001).count()
    assert spark.read.parquet(f"{out}/thresholds").count() == 1


def test_line_segments_job(spark, sf001):
    out = tempfile.mkdtemp(prefix="patronage-job-")
    main(["line-segments", sf001, out])
    got = dict(line.split("\t") for line in _text(f"{out}/line_segments").splitlines())
    want = {r["category"]: ",".join(map(str, r["ids"])) for r in
            runs.segments_from_lines(spark, sf001).collect()}
    assert got == want
    assert spark.read.parquet(f"{out}/line_means").count() == 1


def test_stream_jobs_resume(spark, sf001):
    from patronage.streaming import results
    out = tempfile.mkdtemp(prefix="patronage-job-")
    main(["counts-stream", sf001, out])
    main(["counts-stream", sf001, out])                 # a re-run finds nothing new
    got = {r["education_status"]: r["cnt"] for r in
           results.education_counts_result(spark, f"{out}/education_counts").collect()}
    want = {r["education_status"]: r["cnt"] for r in
            runs.education_counts_per_file(spark, sf001).groupBy("education_status")
            .sum("cnt").withColumnRenamed("sum(cnt)", "cnt").collect()}
    assert got == want
    main(["ingest-stream", sf001, out])
    assert spark.read.parquet(f"{out}/typed").count() == \
        runs.load_profile_exports(spark, sf001).count()


def test_run_any_job_by_name(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="patronage-job-"), "summary")
    main(["run", "export_file_summary", sf001, out])
    assert spark.read.parquet(out).count() == runs.export_file_summary(spark, sf001).count()


def test_clean_from_a_raw_csv_and_questions_from_a_clean_csv(spark, sf001):
    from patronage.plans.jobs import CLEAN_SCHEMA
    from patronage.sources.tables import read_table
    from patronage.sources.writers import read_clean_csv, write_delimited
    from tests.compare import normalised
    work = tempfile.mkdtemp(prefix="patronage-job-")
    write_delimited(read_table(spark, sf001, "profiles_raw"), f"{work}/raw_csv",
                    sep=";", header=True)
    main(["clean", "unused", f"{work}/out", "--raw-csv", f"{work}/raw_csv"])
    clean = read_clean_csv(spark, f"{work}/out/clean", CLEAN_SCHEMA)
    assert normalised(clean.collect()) == normalised(runs.clean_profiles(spark, sf001).collect())
    main(["education", "unused", f"{work}/q1", "--clean-csv", f"{work}/out/clean"])
    rows = list(csv.reader(io.StringIO(_text(f"{work}/q1/education_counts")), delimiter="\t"))
    want = sorted((r["education_status"], str(r["cnt"])) for r in
                  runs.clean_then_education_counts(spark, sf001).collect())
    assert [tuple(x) for x in rows] == want


def test_code_size_of_a_folder(spark):
    # Source files made up for the test.
    work = tempfile.mkdtemp(prefix="patronage-src-")
    files = {"a/Main.java": "class A {\n// c\n/* x\n*/\nint x;\n}\n",
             "b/q1.pig": "-- c\nA = LOAD 'x';\n\nSTORE A INTO 'y';\n",
             "b/run_pig": "echo\n", "notes.txt": "hello\n"}
    for name, text in files.items():
        os.makedirs(os.path.dirname(os.path.join(work, "src", name)), exist_ok=True)
        with open(os.path.join(work, "src", name), "w") as fh:
            fh.write(text)
    main(["code-size", f"{work}/src", f"{work}/out"])
    rows = list(csv.reader(io.StringIO(_text(f"{work}/out/per_extension")), delimiter="\t"))
    assert rows == [["ext", "code_lines"], ["java", "3"], ["pig", "3"]]


def _scratch_folders(spark):
    from patronage.session import checkpoint_root
    root = checkpoint_root(spark).removeprefix("file:")
    return set(glob.glob(f"{root}/patronage/*"))


def test_scratch_scope_removes_only_what_it_made(spark):
    from patronage.session import scratch_scope, write_scratch_table
    kept = write_scratch_table(spark.range(5), "kept-outside")
    before = _scratch_folders(spark)
    with scratch_scope(spark):
        inner = write_scratch_table(spark.range(3), "made-inside")
        assert inner.count() == 3
        assert len(_scratch_folders(spark) - before) == 1
    assert _scratch_folders(spark) == before
    assert kept.count() == 5


def test_job_leaves_no_scratch(spark, sf001):
    before = _scratch_folders(spark)
    out = os.path.join(tempfile.mkdtemp(prefix="patronage-job-"), "counts")
    main(["run", "exports_to_education_counts", sf001, out])
    assert _scratch_folders(spark) == before
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in runs.exports_to_education_counts(spark, sf001).collect())
