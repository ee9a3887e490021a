"""Reading the final results the streams maintain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.operators.segments import REPORTED, SegmentRules, id_lists
from patronage.streaming.stores import BatchStore, Folders

SPEND_SCHEMA = T.StructType([T.StructField("cnt", T.LongType()),
                             T.StructField("total", T.DoubleType())])
COUNT_SCHEMA = T.StructType([T.StructField("education_status", T.StringType()),
                             T.StructField("cnt", T.LongType())])


def latest_result(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """The newest complete result below ``output``, where each batch stores
    its own. No folder at all means that no batch has run yet: an empty
    result. A folder without a complete result is an error."""
    folders = Folders(output)
    if not folders.exists(spark):
        return spark.createDataFrame([], schema)
    whole = folders.complete(spark)
    if not whole:
        raise FileNotFoundError(f"no complete result in {output}")
    return spark.read.schema(schema).parquet(f"{output}/{whole[-1]}")


def segment_partials(output: str) -> BatchStore:
    """What the segment stream keeps of each batch: per segment and ID the
    largest total spend, and the (count, sum) of the totals."""
    merge = lambda rows: rows.groupBy("category", "ID").agg(
        F.max("best").alias("best"), F.sum("cnt").alias("cnt"), F.sum("total").alias("total"))
    return BatchStore(output, "category string, ID long, best long, cnt long, total double", merge)


def alert_store(output: str) -> BatchStore:
    """The alerts of each customer as of the last batch with a line of theirs."""
    merge = lambda rows: rows.groupBy("ID").agg(F.max("batch").alias("batch"), F.max_by("alerts", "batch").alias("alerts"))
    change = "struct<export_date:date,segment_before:string,segment_after:string>"
    return BatchStore(output, f"ID long, batch long, alerts array<{change}>", merge)


def alerts_result(spark: SparkSession, output: str) -> DataFrame:
    """``(ID, export_date, segment_before, segment_after)`` of all alerts."""
    return alert_store(output).read(spark).select("ID", F.inline("alerts"))


def education_counts_result(spark: SparkSession, output: str) -> DataFrame:
    return latest_result(spark, output, COUNT_SCHEMA)


def wine_mean_result(spark: SparkSession, output: str) -> DataFrame:
    sums = latest_result(spark, output, SPEND_SCHEMA)
    merged = sums.agg(F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("cnt"),
                      F.coalesce(F.sum("total"), F.lit(0.0)).alias("total"))
    return merged.withColumn("mean", F.try_divide("total", F.col("cnt").cast("double")))


def segments_result(spark: SparkSession, output: str,
                    rules: SegmentRules = SegmentRules()) -> DataFrame:
    partials = segment_partials(output).read(spark)
    merged = partials.agg(F.sum("cnt").alias("cnt"), F.sum("total").alias("total")).first()
    candidates = partials.where(F.col("category").isNotNull())
    if not merged["cnt"]:
        return id_lists(candidates.select("category", "ID").limit(0), REPORTED)
    bound = rules.high_factor * merged["total"] / merged["cnt"]
    members = candidates.where(F.col("best").cast("double") > F.lit(bound))
    return id_lists(members.select("category", "ID"), REPORTED)
