"""Runnable jobs over a data folder.

Each function takes a session and the folder holding the tables
(``profiles_raw``, ``profile_lines``, ``profile_updates``, ``source_files``, ``mean_partials`` as
``<name>.parquet``) and returns the job's result as a DataFrame. Writing a
result is a separate step (see ``patronage.sources.writers`` and
``patronage.plans.jobs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.functions.columns import total_spend
from patronage.operators.segments import SegmentMeans

from patronage.operators import code_lines as code
from patronage.operators import clusters, copied_lines, profiling, stats
from patronage.operators.outliers import remove_outliers
from patronage.operators import segments as segment_ops
from patronage.operators.response_model import response_scores
from patronage.plans import cleaning, customer_timeline, export_summaries, lines, partials, questions
from patronage.session import write_scratch_table
from patronage.sources.exports import parse_export_lines, skip_first_lines, split_export_lines
from patronage.sources.tables import read_table

AS_OF_YEAR = cleaning.AS_OF_YEAR


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profiles_raw")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_lines")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_profiles(_raw(spark, data_dir), AS_OF_YEAR)


def _typed_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every export file once into a stored typed table."""
    return write_scratch_table(
        parse_export_lines(_lines(spark, data_dir), keep_position=False), "typed-exports")


def _clean_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_profiles(_typed_exports(spark, data_dir), AS_OF_YEAR)


# Cleaning and profiling of the typed customer table.

def clean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean customer table: age derived, empty columns and incomplete rows dropped, Income then Age outliers removed."""
    return _clean(spark, data_dir)


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table without its four empty columns and without any row missing a value (NaN Income counts as missing)."""
    return cleaning.drop_incomplete_rows(_raw(spark, data_dir))


def remove_income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose Income lies strictly inside its interquartile fences."""
    return remove_outliers(_raw(spark, data_dir), "Income")


def remove_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table with approximate quartiles for the fences: one pass per fence, for very large loads."""
    return cleaning.clean_profiles(_raw(spark, data_dir), AS_OF_YEAR, approximate=True)


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after each cleaning step, to see where a load loses rows."""
    return cleaning.cleaning_stage_counts(_raw(spark, data_dir), AS_OF_YEAR)


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row cleaning removes, with the step that removed it (a quarantine beside the clean table)."""
    return cleaning.cleaning_rejects(_raw(spark, data_dir), AS_OF_YEAR)


def outlier_fences_chained(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Income and Age fences cleaning applies, with the rows each tests and keeps."""
    return cleaning.outlier_fences_chained(_raw(spark, data_dir), AS_OF_YEAR)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw table, to judge a load before cleaning."""
    return profiling.null_profile(_raw(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of Income and Age."""
    aged = cleaning.derive_age(_raw(spark, data_dir), AS_OF_YEAR)
    return profiling.describe_columns(aged, {"Income": "Income", "Age": "Age"})


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers behind the Income and Age box plots of the prepared table."""
    prepared = cleaning.prepare(_raw(spark, data_dir), AS_OF_YEAR)
    return profiling.boxplot_stats(prepared, ["Income", "Age"])


def boxplot_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers from approximate quartiles."""
    prepared = cleaning.prepare(_raw(spark, data_dir), AS_OF_YEAR)
    return profiling.boxplot_stats(prepared, ["Income", "Age"], approximate=True)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows with the smallest IDs, for a quick look at a load."""
    return questions.preview_rows(_raw(spark, data_dir), 5)


# The questions over the typed table as given.

def education_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: customers per education level, exactly as written."""
    return questions.education_counts(_raw(spark, data_dir))


def top_wine_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: rows spending more than 1.5x the mean on wine, ranked; full ties share a rank."""
    return questions.top_wine_spenders(_raw(spark, data_dir), AS_OF_YEAR)


def top_wine_spenders_numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2 numbered 1..n in ascending wine, income and ID order."""
    return questions.top_wine_spenders_numbered(_raw(spark, data_dir), AS_OF_YEAR)


def top_wine_spenders_text_tiebreak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2 with the ID tie-break compared as text."""
    return questions.top_wine_spenders(_raw(spark, data_dir), AS_OF_YEAR, id_as_text=True)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: Gold and Silver customer IDs."""
    return questions.customer_segments(_raw(spark, data_dir))


def classify_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment of every row that gets one: the per-row table behind the ID lists."""
    return segment_ops.classify_segments(_raw(spark, data_dir))


def segment_id_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold and Silver ID lists keeping repeated IDs, descending."""
    return questions.segment_id_bags(_raw(spark, data_dir))


def low_value_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze and Paper customer IDs."""
    return questions.low_value_segments(_raw(spark, data_dir))


def low_value_segments_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze and Paper IDs with a strict spend bound for Paper."""
    return questions.low_value_segments(_raw(spark, data_dir), strict_paper=True)


def segment_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct customers per segment."""
    return questions.segment_sizes(_raw(spark, data_dir))


def cohort_segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per enrolment-year token and segment."""
    return questions.cohort_segment_counts(_raw(spark, data_dir))


def reexported_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs exported with more than one distinct record, with income and recency ranges."""
    return questions.reexported_customers(_raw(spark, data_dir))


def campaign_take_up_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the customers of each segment answered each of the six campaigns."""
    return questions.campaign_take_up_by_segment(_raw(spark, data_dir))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean customers in four clusters by age, income and spend, to check the segments against."""
    return clusters.customer_clusters(_clean(spark, data_dir))


def campaign_response_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each customer is to accept the last campaign, by models that never saw that customer."""
    return response_scores(cleaning.drop_incomplete_rows(_raw(spark, data_dir)))


def question_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three questions as lines of text reports."""
    return questions.question_reports(_raw(spark, data_dir))


def spend_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The means and thresholds the questions compare against, as a stored result."""
    return stats.spend_thresholds(_raw(spark, data_dir))


def spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's total spend and enrolment-year token."""
    return questions.spend_totals(_raw(spark, data_dir))


def spend_partials_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable (count, sum) summaries of wine, income and total spend per cohort token."""
    return questions.spend_partials_by_cohort(_raw(spark, data_dir))


def cohort_token_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment dates whose year token is ambiguous."""
    return questions.cohort_token_disagreements(_raw(spark, data_dir))


# Clean first, then answer: the questions as the team runs them.

def clean_then_education_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1 over the clean table."""
    return questions.education_counts(_clean(spark, data_dir))


def _top_wine_of_clean(raw: DataFrame) -> DataFrame:
    clean, means, n = cleaning.clean_with_means(raw, {"wine": F.col("MntWines")})
    threshold = None if means["wine"] is None else 1.5 * means["wine"]
    if threshold is None:
        return questions.top_wine_spenders(clean)
    return questions.top_wine_spenders(clean, threshold=threshold, n_rows=n)


def _segments_of_clean(raw: DataFrame) -> DataFrame:
    clean, means, _ = cleaning.clean_with_means(
        raw, {"income": F.col("Income"), "spent": total_spend()})
    return questions.customer_segments(
        clean, means=SegmentMeans(means["income"], means["spent"]))


def clean_then_top_wine_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2 over the clean table."""
    return _top_wine_of_clean(_raw(spark, data_dir))


def clean_then_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3 over the clean table."""
    return _segments_of_clean(_raw(spark, data_dir))


# From the raw export text.

def load_profile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every export file in the declared layout, with file and line."""
    return parse_export_lines(_lines(spark, data_dir))


def split_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line as untyped positional fields."""
    return split_export_lines(_lines(spark, data_dir))


def skip_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line except the first of each file."""
    return skip_first_lines(_lines(spark, data_dir))


def clean_profiles_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table built from the raw export text."""
    return _clean_from_exports(spark, data_dir)


def exports_to_education_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1 from the raw export text: parse, clean, count."""
    return questions.education_counts(_clean_from_exports(spark, data_dir))


def exports_to_top_wine_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2 from the raw export text: parse, clean, rank."""
    return _top_wine_of_clean(_typed_exports(spark, data_dir))


def exports_to_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3 from the raw export text: parse, clean, segment."""
    return _segments_of_clean(_typed_exports(spark, data_dir))


def null_profile_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or unreadable values per column after parsing the exports."""
    return lines.null_profile_exports(_lines(spark, data_dir))


def unparseable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the mean and segment jobs must skip (a quarantine)."""
    return lines.unparseable_rows(_lines(spark, data_dir))


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, headers, blank lines, wrong widths, CRLF endings, byte-order mark."""
    return lines.export_file_summary(_lines(spark, data_dir))


def infer_profile_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows typed from the header names and the values' inferred types."""
    return lines.infer_profile_types(_lines(spark, data_dir))


def education_counts_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1 straight from the export text, skipping each file's first line."""
    return lines.education_counts_from_lines(_lines(spark, data_dir))


def education_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per education level within each export file."""
    return lines.education_counts_per_file(_lines(spark, data_dir))


def wine_partials_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable (count, sum) of wine spend per export file."""
    return lines.wine_partials_by_file(_lines(spark, data_dir))


def means_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wine spend, income and total spend straight from the export text."""
    return lines.line_means(_lines(spark, data_dir))


def resent_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines sent more than once across the exports."""
    return lines.resent_export_lines(_lines(spark, data_dir))


def repeat_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers re-exported with changed income, amounts or recency, in the exports and their
    updates, with the values before and after, per export date."""
    return lines.customer_changes(_all_lines(spark, data_dir))


def latest_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per customer: the last exported line, by export date, file and line."""
    return lines.latest_customer_records(_lines(spark, data_dir))


def segments_from_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3 straight from the export text, skipping lines whose numbers do not read."""
    return lines.segments_from_lines(_lines(spark, data_dir))


def segments_with_stored_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """The segment of each export line, by the means that earlier loads stored."""
    return lines.segments_with_stored_means(_lines(spark, data_dir), read_table(spark, data_dir, "mean_partials"))


def export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inferred columns and types of every export file, to find files that drift."""
    return lines.export_schemas(_lines(spark, data_dir))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every customer's record over all exports, with the dates it was valid."""
    return customer_timeline.customer_history(_all_lines(spark, data_dir))


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose segment changes once the later exports are taken in."""
    return customer_timeline.segment_changes(_lines(spark, data_dir), read_table(spark, data_dir, "profile_updates"))


def _all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).unionByName(read_table(spark, data_dir, "profile_updates"))


def segment_at_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's segment on every date they were exported, by the means of that date."""
    return customer_timeline.segment_at_export(_all_lines(spark, data_dir))


def segment_moves_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers stay in their segment, leave it or join it, month by month."""
    return customer_timeline.segment_moves_by_month(_all_lines(spark, data_dir))


def clean_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who enter or leave the clean table once the later exports are taken in."""
    before = write_scratch_table(customer_timeline.current_records(_lines(spark, data_dir)), "customer-state")
    updates = read_table(spark, data_dir, "profile_updates")
    after = write_scratch_table(customer_timeline.current_records(updates, before), "customer-state")
    return customer_timeline.clean_table_changes(before, after)


def rolling_export_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, customers and income quartiles over the last twelve months of exports, per month."""
    stored = write_scratch_table(export_summaries.month_summaries(_all_lines(spark, data_dir)), "month-summaries")
    return export_summaries.rolling_report(stored)


# Stored partial means.

def merge_partial_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored (count, sum) partials merged into one mean per metric."""
    return partials.merge_partial_means(read_table(spark, data_dir, "mean_partials"))


def partial_means_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored (count, sum) partials merged per metric and load day."""
    return partials.partial_means_by_day(read_table(spark, data_dir, "mean_partials"))


# Source tree.

def code_lines_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code lines of each source file (blank lines and comments excluded)."""
    return code.code_lines_per_file(read_table(spark, data_dir, "source_files"))


def code_lines_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code lines per file extension (java and pig by default)."""
    return code.code_lines_by_extension(read_table(spark, data_dir, "source_files"))


def copied_code_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each source file's code also stands in other files."""
    return copied_lines.copied_code_lines(read_table(spark, data_dir, "source_files"))
