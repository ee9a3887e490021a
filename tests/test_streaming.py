"""Streams stopped and restarted part-way give the same final result as the
batch job over all input: nothing lost, nothing counted twice."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from patronage.plans import lines as line_jobs
from patronage.plans import questions
from patronage.sources.exports import parse_export_lines
from patronage.sources.tables import read_table
from patronage.streaming import results, streams
from tests.compare import normalised

PARTS = 6


def _split_into_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, one folder each."""
    bucketed = df.withColumn("_part", F.abs(F.hash(*df.columns)) % parts)
    paths = []
    for p in range(parts):
        path = os.path.join(folder, f"part{p}")
        bucketed.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _arrive(paths, source):
    for path in paths:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                os.link(os.path.join(path, name),
                        os.path.join(source, os.path.basename(path) + "-" + name))


@pytest.fixture(scope="module")
def staged_lines(spark, sf001):
    lines = read_table(spark, sf001, "profile_lines")
    staging = tempfile.mkdtemp(prefix="patronage-lines-")
    return lines, _split_into_files(lines, staging, PARTS)


def _run_in_two_sittings(spark, paths, start):
    source = tempfile.mkdtemp(prefix="patronage-src-")
    work = tempfile.mkdtemp(prefix="patronage-work-")
    half = len(paths) // 2
    _arrive(paths[:half], source)
    start(source, work, 1).awaitTermination()
    _arrive(paths[half:], source)
    start(source, work, 2).awaitTermination()
    return work


def test_ingest_resumes_without_loss_or_repeats(spark, staged_lines):
    lines, paths = staged_lines

    def start(source, work, _):
        return streams.ingest_exports(streams.line_stream(spark, source, 2),
                                      f"{work}/table", f"{work}/ckpt")

    work = _run_in_two_sittings(spark, paths, start)
    got = spark.read.parquet(f"{work}/table")
    want = parse_export_lines(lines)
    assert normalised(got.select(*want.columns).collect()) == normalised(want.collect())


def test_education_counts_resume(spark, staged_lines):
    lines, paths = staged_lines

    def start(source, work, _):
        return streams.running_education_counts(streams.line_stream(spark, source, 1),
                                                f"{work}/result", f"{work}/ckpt")

    work = _run_in_two_sittings(spark, paths, start)
    got = results.education_counts_result(spark, f"{work}/result").collect()
    per_file = line_jobs.education_counts_per_file(lines)
    want = per_file.groupBy("education_status").agg(F.sum("cnt").cast("long").alias("cnt"))
    assert normalised(got) == normalised(want.collect())


def test_wine_mean_resume(spark, staged_lines):
    lines, paths = staged_lines

    def start(source, work, _):
        return streams.running_wine_sum(streams.line_stream(spark, source, 1),
                                        f"{work}/result", f"{work}/ckpt")

    work = _run_in_two_sittings(spark, paths, start)
    got = results.wine_mean_result(spark, f"{work}/result").first()
    parts = line_jobs.wine_partials_by_file(lines).agg(F.sum("cnt"), F.sum("total")).first()
    assert got["cnt"] == parts[0]
    assert got["total"] == pytest.approx(parts[1])
    assert got["mean"] == pytest.approx(parts[1] / parts[0])


def test_segments_resume(spark, sf001):
    raw = read_table(spark, sf001, "profiles_raw")
    staging = tempfile.mkdtemp(prefix="patronage-raw-")
    paths = _split_into_files(raw, staging, PARTS)

    def start(source, work, _):
        return streams.running_segment_partials(streams.profile_stream(spark, source, 1),
                                                f"{work}/partials", f"{work}/ckpt")

    work = _run_in_two_sittings(spark, paths, start)
    got = results.segments_result(spark, f"{work}/partials").collect()
    want = questions.customer_segments(raw).collect()
    assert normalised(got) == normalised(want)


def test_ingest_stopped_mid_run_resumes_exactly(spark, staged_lines):
    import time
    lines, paths = staged_lines
    source = tempfile.mkdtemp(prefix="patronage-src-")
    work = tempfile.mkdtemp(prefix="patronage-work-")
    _arrive(paths, source)
    first = streams.ingest_exports(streams.line_stream(spark, source, 1),
                                   f"{work}/table", f"{work}/ckpt", available_now=False)
    deadline = time.time() + 120
    while time.time() < deadline and not (first.recentProgress and
                                          first.recentProgress[-1]["numInputRows"] > 0):
        time.sleep(0.2)
    first.stop()
    partial = spark.read.parquet(f"{work}/table").count()
    second = streams.ingest_exports(streams.line_stream(spark, source, 1),
                                    f"{work}/table", f"{work}/ckpt")
    second.awaitTermination()
    got = spark.read.parquet(f"{work}/table")
    want = parse_export_lines(lines)
    assert partial < want.count()
    assert normalised(got.select(*want.columns).collect()) == normalised(want.collect())


def test_streams_read_their_own_table_only(spark, sf001, tmp_path):
    from patronage.streaming import runs
    lines = read_table(spark, sf001, "profile_lines").limit(500)
    for name in ("profile_lines.parquet", "profile_lines.parquet_old"):
        lines.write.parquet(f"{tmp_path}/{name}")
    want = line_jobs.wine_partials_by_file(read_table(spark, str(tmp_path), "profile_lines")).agg(F.sum("cnt")).first()[0]
    assert runs.wine_mean_stream(spark, str(tmp_path)).first()["cnt"] == want


def test_missing_results_are_not_empty_results(spark, tmp_path):
    assert results.education_counts_result(spark, f"{tmp_path}/no_batch_yet").count() == 0
    (tmp_path / "broken" / "result-000000000000").mkdir(parents=True)
    with pytest.raises(FileNotFoundError):
        results.education_counts_result(spark, f"{tmp_path}/broken")


def test_segment_alerts_resume(spark, sf001):
    from patronage.plans.lines import export_date, stored_means
    from patronage.operators.segments import segment_of
    base, updates = (read_table(spark, sf001, t) for t in ("profile_lines", "profile_updates"))
    means = stored_means(read_table(spark, sf001, "mean_partials"))
    paths = _split_into_files(updates, tempfile.mkdtemp(prefix="patronage-updates-"), PARTS)
    first = tempfile.mkdtemp(prefix="patronage-base-")
    base.coalesce(1).write.mode("overwrite").parquet(first)

    def start(source, work, _):
        return streams.segment_alerts(streams.line_stream(spark, first), streams.line_stream(spark, source, 1), means, f"{work}/alerts", f"{work}/ckpt")

    work = _run_in_two_sittings(spark, paths, start)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in results.alerts_result(spark, f"{work}/alerts").collect()}

    state, fresh = {}, set()
    for late, lines in enumerate((base, updates)):
        for r in parse_export_lines(lines).where("ID is not null").select(
                "ID", export_date().cast("string").alias("date"), "file_name", "line_no", segment_of(means).alias("segment")).collect():
            key = r["ID"], r["date"] or ""
            state[key] = max(state.get(key, ()), (r["file_name"], r["line_no"], r["segment"]))
            fresh |= {key} if late else set()
    want, previous = {}, {}
    for (customer, date), (*_, segment) in sorted(state.items()):
        if (customer, date) in fresh and segment != previous.get(customer):
            want[customer, date] = (previous.get(customer), segment)
        previous[customer] = segment
    assert want and {(i, str(d or "")): v for (i, d), v in got.items()} == want


def test_batches_merge_into_few_folders(spark, tmp_path):
    from patronage.streaming.stores import BatchStore
    store = lambda: BatchStore(f"{tmp_path}/s", "k long, n long", lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")), fan_in=3)
    running = store()
    assert running.read(spark).count() == 0
    for batch in range(20):
        if batch in (7, 13):  # a restart, which runs its last batch again
            running = store()
            running.add(spark.createDataFrame([(0, 1)], "k long, n long"), batch - 1)
        running.add(spark.createDataFrame([(0, 1), (batch, 0)], "k long, n long"), batch)
        assert {r["k"]: r["n"] for r in store().read(spark).collect()} == {0: batch + 1, **dict.fromkeys(range(1, batch + 1), 0)}
    os.mkdir(f"{tmp_path}/s/batches-0-000000000099-000000000099")  # a write that never finished
    assert store().read(spark).count() == 20
    assert len(store()._ranges(spark)) <= 2 * 3  # 20 batches in threes: two of each of three levels at most

    running = BatchStore(f"{tmp_path}/unbroken", "k long, n long", store().merge, fan_in=3)
    for batch in range(20):
        running.add(spark.createDataFrame([(0, 1)], "k long, n long"), batch)
    assert running.read(spark).first()["n"] == 20
    assert len(os.listdir(f"{tmp_path}/unbroken")) <= 2 * 3 + 2 * 3  # and those replaced last, on two levels at once


def test_old_results_are_removed(spark, tmp_path):
    write = streams._store_result(f"{tmp_path}/r")
    write(spark.range(0), 1)
    write = streams._store_result(f"{tmp_path}/r")  # another run, which leaves the first one's result alone
    for batch in range(2, 9):
        write(spark.range(batch), batch)
    assert sorted(os.listdir(f"{tmp_path}/r")) == [f"result-{n:012d}" for n in (1, 6, 7, 8)]
