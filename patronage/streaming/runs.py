"""The streams run over a data folder to completion, each in a fresh
folder below the session's checkpoint root, returning the final result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.plans.lines import stored_means
from patronage.session import scratch_path
from patronage.sources.tables import read_table, table_path
from patronage.streaming import results, streams


def table_stream_path(data_dir: str, name: str) -> str:
    """Stream source path of a table stored as ``<name>.parquet``: a pattern
    that matches this table alone, whether it is one file or a folder of parts
    (a stream takes a single file only by a pattern)."""
    return table_path(data_dir, name)[:-1] + "[t]"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.line_stream(spark, table_stream_path(data_dir, "profile_lines"))


def export_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed export rows loaded as a stream: the final table equals the batch load."""
    work = scratch_path(spark, "export-ingest")
    lines = _lines(spark, data_dir)
    streams.ingest_exports(lines, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/table")


def education_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per education level kept current as export lines arrive."""
    work = scratch_path(spark, "education-counts")
    lines = _lines(spark, data_dir)
    streams.running_education_counts(lines, f"{work}/result",
                                     f"{work}/checkpoint").awaitTermination()
    return results.education_counts_result(spark, f"{work}/result")


def wine_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count, sum and mean of wine spend as export lines arrive."""
    work = scratch_path(spark, "wine-mean")
    lines = _lines(spark, data_dir)
    streams.running_wine_sum(lines, f"{work}/result", f"{work}/checkpoint").awaitTermination()
    return results.wine_mean_result(spark, f"{work}/result")


def segments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold and Silver ID lists kept current as customer rows arrive."""
    work = scratch_path(spark, "segments")
    rows = streams.profile_stream(spark, table_stream_path(data_dir, "profiles_raw"))
    streams.running_segment_partials(rows, f"{work}/partials",
                                     f"{work}/checkpoint").awaitTermination()
    return results.segments_result(spark, f"{work}/partials")


def segment_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose segment changes as later export lines arrive, by the stored means."""
    work = scratch_path(spark, "segment-alerts")
    updates = streams.line_stream(spark, table_stream_path(data_dir, "profile_updates"))
    means = stored_means(read_table(spark, data_dir, "mean_partials"))
    streams.segment_alerts(_lines(spark, data_dir), updates, means, f"{work}/alerts",
                           f"{work}/checkpoint").awaitTermination()
    return results.alerts_result(spark, f"{work}/alerts")
