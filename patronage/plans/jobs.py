"""Jobs that read a data folder and write their results, as the reporting
team runs them. Each job writes its intermediate tables (typed rows, clean
table) before the final result, so a later step or a re-run can start there.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators import code_lines as code
from patronage.operators import stats
from patronage.operators.segments import SegmentMeans
from patronage.plans import cleaning, questions
from patronage.plans import lines as line_jobs
from patronage.plans.runs import AS_OF_YEAR, customer_history
from patronage.schema import CLEAN_NAMES, RANKED_COLUMNS, RAW_SCHEMA
from patronage.session import write_scratch_table
from patronage.sources.delimited import read_declared
from patronage.sources.exports import parse_export_lines
from patronage.sources.source_tree import read_source_tree
from patronage.sources.tables import read_table
from patronage.sources.writers import (
    read_clean_csv,
    write_clean_csv,
    write_delimited,
    write_id_lists,
    write_text_records,
)

CLEAN_SCHEMA = T.StructType([
    T.StructField("Age" if f.name == "Year_Birth" else f.name, f.dataType, True)
    for f in RAW_SCHEMA.fields if f.name in CLEAN_NAMES or f.name == "Year_Birth"])


def _raw_table(spark: SparkSession, data_dir: str, raw_csv: str | None):
    """The raw customer table: a ';'-separated export file or folder with a
    header (31 fields), or the ``profiles_raw`` table of ``data_dir``."""
    if raw_csv:
        return read_declared(spark, raw_csv, RAW_SCHEMA)
    return read_table(spark, data_dir, "profiles_raw")


def clean_job(spark: SparkSession, data_dir: str, out_dir: str,
              from_exports: bool = False, raw_csv: str | None = None) -> str:
    """Clean the customer table and write it to ``<out_dir>/clean`` as CSV and
    to ``<out_dir>/clean_table`` as Parquet, which later steps read, with the
    removed rows in ``<out_dir>/rejects``. From the export text, the typed
    rows go to ``<out_dir>/typed`` and the lines whose numbers do not read
    to ``<out_dir>/quarantine`` first."""
    if from_exports:
        lines = read_table(spark, data_dir, "profile_lines")
        parse_export_lines(lines).write.mode("overwrite").parquet(f"{out_dir}/typed")
        write_delimited(line_jobs.unparseable_rows(lines), f"{out_dir}/quarantine",
                        sep="\t", header=True)
        raw = spark.read.parquet(f"{out_dir}/typed")
    else:
        raw = _raw_table(spark, data_dir, raw_csv)
    fences_used = cleaning.cleaning_fences(cleaning.prepare(raw, AS_OF_YEAR))
    clean = cleaning.clean_profiles(raw, AS_OF_YEAR, fences_used=fences_used)
    rejects = cleaning.cleaning_rejects(raw, AS_OF_YEAR, fences_used=fences_used)
    clean.write.mode("overwrite").parquet(f"{out_dir}/clean_table")
    write_clean_csv(spark.read.parquet(f"{out_dir}/clean_table"), f"{out_dir}/clean")
    write_delimited(rejects, f"{out_dir}/rejects", sep=";", header=True)
    return f"{out_dir}/clean"


def _cleaned(spark: SparkSession, data_dir: str, out_dir: str, from_exports: bool,
             raw_csv: str | None, clean_csv: str | None):
    """The clean table a question reads: an existing clean CSV as given, or
    the table that ``clean_job`` stores."""
    if clean_csv:
        return read_clean_csv(spark, clean_csv, CLEAN_SCHEMA)
    clean_job(spark, data_dir, out_dir, from_exports, raw_csv)
    return spark.read.parquet(f"{out_dir}/clean_table")


def education_job(spark: SparkSession, data_dir: str, out_dir: str,
                  from_exports: bool = False, raw_csv: str | None = None,
                  clean_csv: str | None = None) -> None:
    """Question 1: clean, then write ``education_status<TAB>cnt`` lines."""
    clean = _cleaned(spark, data_dir, out_dir, from_exports, raw_csv, clean_csv)
    counts = questions.education_counts(clean)
    write_delimited(counts, f"{out_dir}/education_counts",
                    order=[F.col("education_status").asc_nulls_first()])


def _stored_thresholds(spark: SparkSession, clean, out_dir: str):
    """Write the means and thresholds as a stored result, then read them back:
    the ranking and segment steps use the stored values."""
    stats.spend_thresholds(clean).write.mode("overwrite").parquet(f"{out_dir}/thresholds")
    return spark.read.parquet(f"{out_dir}/thresholds").first()


def wine_job(spark: SparkSession, data_dir: str, out_dir: str,
             from_exports: bool = False, raw_csv: str | None = None,
             clean_csv: str | None = None, numbered: bool = False) -> None:
    """Question 2: clean, store the thresholds, then write the ranked heavy
    wine spenders."""
    clean = _cleaned(spark, data_dir, out_dir, from_exports, raw_csv, clean_csv)
    if numbered:
        ranked = questions.top_wine_spenders_numbered(clean)
        write_text_records(ranked, f"{out_dir}/top_wine_spenders", RANKED_COLUMNS,
                           order=["rank"])
    else:
        stored = _stored_thresholds(spark, clean, out_dir)
        ranked = questions.top_wine_spenders(clean, threshold=stored["wine_threshold"])
        write_delimited(ranked, f"{out_dir}/top_wine_spenders", order=["rank", "ID"])


def segments_job(spark: SparkSession, data_dir: str, out_dir: str,
                 from_exports: bool = False, raw_csv: str | None = None,
                 clean_csv: str | None = None) -> None:
    """Question 3: clean, store the means, then write one record per
    Gold/Silver segment."""
    clean = _cleaned(spark, data_dir, out_dir, from_exports, raw_csv, clean_csv)
    stored = _stored_thresholds(spark, clean, out_dir)
    means = SegmentMeans(stored["mean_income"], stored["mean_total_spent"])
    write_id_lists(questions.customer_segments(clean, means=means), f"{out_dir}/segments")


def line_segments_job(spark: SparkSession, data_dir: str, out_dir: str,
                      from_exports: bool = True) -> None:
    """Question 3 straight from the export text: store the line means, then
    write one record per Gold/Silver segment."""
    lines = read_table(spark, data_dir, "profile_lines")
    line_jobs.line_means(lines).write.mode("overwrite").parquet(f"{out_dir}/line_means")
    stored = spark.read.parquet(f"{out_dir}/line_means").first()
    means = SegmentMeans(stored["mean_income"], stored["mean_total_spent"])
    write_id_lists(line_jobs.segments_from_lines(lines, means=means), f"{out_dir}/line_segments")


def line_education_job(spark: SparkSession, data_dir: str, out_dir: str, from_exports: bool = True) -> None:
    """Question 1 straight from the export text, as tab-separated lines."""
    counts = line_jobs.education_counts_from_lines(read_table(spark, data_dir, "profile_lines"))
    write_delimited(counts, f"{out_dir}/line_education_counts",
                    order=[F.col("education_status").asc_nulls_first()])


def segments_stream_job(spark: SparkSession, data_dir: str, out_dir: str,
                        from_exports: bool = False, available_now: bool = True) -> None:
    """Keep segment candidates current in ``<out_dir>/segment_partials`` as
    customer rows arrive, resuming from its checkpoint, and write the lists."""
    from patronage.streaming import results, streams
    rows = streams.profile_stream(spark, _stream_source(data_dir, "profiles_raw"))
    streams.running_segment_partials(rows, f"{out_dir}/segment_partials", f"{out_dir}/_checkpoints/segments",
                                     available_now=available_now).awaitTermination()
    write_id_lists(results.segments_result(spark, f"{out_dir}/segment_partials"), f"{out_dir}/segments")


def question_reports_job(spark: SparkSession, data_dir: str, out_dir: str, from_exports: bool = False) -> None:
    """Answer all three questions over the table as given and write each
    report as text without a header, in line order: ``<out_dir>/education``,
    ``<out_dir>/wine`` and ``<out_dir>/segments``."""
    reports = write_scratch_table(questions.question_reports(read_table(spark, data_dir, "profiles_raw")), "reports")
    for name in ("education", "wine", "segments"):
        (reports.where(F.col("report") == name).orderBy("line_no").select("line")
         .write.mode("overwrite").text(f"{out_dir}/{name}"))


def customer_history_job(spark: SparkSession, data_dir: str, out_dir: str, from_exports: bool = True) -> None:
    """Write every version of every customer's record to
    ``<out_dir>/customer_history`` as Parquet."""
    customer_history(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/customer_history")


def _stream_source(data_dir: str, name: str) -> str:
    from patronage.streaming.runs import table_stream_path
    return table_stream_path(data_dir, name)


def ingest_stream_job(spark: SparkSession, data_dir: str, out_dir: str,
                      from_exports: bool = True, available_now: bool = True) -> None:
    """Append typed rows to ``<out_dir>/typed`` as export lines arrive; the
    checkpoint in ``<out_dir>/_checkpoints/ingest`` makes a restart resume."""
    from patronage.streaming import streams
    lines = streams.line_stream(spark, _stream_source(data_dir, "profile_lines"))
    query = streams.ingest_exports(lines, f"{out_dir}/typed",
                                   f"{out_dir}/_checkpoints/ingest", available_now)
    query.awaitTermination()


def counts_stream_job(spark: SparkSession, data_dir: str, out_dir: str,
                      from_exports: bool = True, available_now: bool = True) -> None:
    """Keep ``<out_dir>/education_counts`` and ``<out_dir>/wine_sum`` current
    as export lines arrive, each resuming from its own checkpoint."""
    from patronage.streaming import streams
    source = _stream_source(data_dir, "profile_lines")
    edu = streams.running_education_counts(
        streams.line_stream(spark, source), f"{out_dir}/education_counts",
        f"{out_dir}/_checkpoints/education", available_now)
    wine = streams.running_wine_sum(
        streams.line_stream(spark, source), f"{out_dir}/wine_sum",
        f"{out_dir}/_checkpoints/wine", available_now)
    edu.awaitTermination()
    wine.awaitTermination()


def code_size_job(spark: SparkSession, source_dir: str, out_dir: str,
                  from_exports: bool = False,
                  extensions: tuple[str, ...] = ("java", "pig")) -> None:
    """Code lines of every file below ``source_dir`` (``<out_dir>/per_file``)
    and per requested extension (``<out_dir>/per_extension``)."""
    files = read_source_tree(spark, source_dir)
    write_delimited(code.code_lines_per_file(files), f"{out_dir}/per_file",
                    header=True, order=["path"])
    write_delimited(code.code_lines_by_extension(files, extensions),
                    f"{out_dir}/per_extension", header=True, order=["ext"])


JOBS = {
    "clean": clean_job,
    "code-size": code_size_job,
    "education": education_job,
    "wine": wine_job,
    "segments": segments_job,
    "line-segments": line_segments_job,
    "line-education": line_education_job,
    "question-reports": question_reports_job,
    "customer-history": customer_history_job,
    "segments-stream": segments_stream_job,
    "ingest-stream": ingest_stream_job,
    "counts-stream": counts_stream_job,
}
