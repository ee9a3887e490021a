"""Stream builders. Each returns a started ``StreamingQuery``; pass
``available_now=True`` to process what is there and stop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronage.functions.columns import nan_to_null, total_spend, year_token
from patronage.functions.parse import INTEGER_PATTERN, field
from patronage.operators.segments import GOLD, SILVER, SegmentMeans, SegmentRules, segment_of
from patronage.plans.lines import EDUCATION_FIELD, WINE_FIELD, export_date
from patronage.schema import LINES_SCHEMA, RAW_SCHEMA
from patronage.sources.exports import export_fields, parse_export_lines
from patronage.streaming.results import alert_store, segment_partials
from patronage.streaming.stores import Folders


def read_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    """A Parquet file stream. ``path`` may be a folder or a glob pattern."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                ) -> DataFrame:
    return read_stream(spark, path, LINES_SCHEMA, max_files_per_trigger)


def profile_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                   ) -> DataFrame:
    return read_stream(spark, path, RAW_SCHEMA, max_files_per_trigger)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")


def ingest_exports(lines: DataFrame, output: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append typed export rows to a Parquet table as lines arrive."""
    typed = parse_export_lines(lines)
    writer = (typed.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def _store_result(output: str, keep: int = 3):
    """Write every batch's whole result to a folder of its own, so that readers
    always find a complete one (see ``results.latest_result``). Of the results
    written since the start, the last ``keep`` stay."""
    folders = Folders(output)

    def write(batch: DataFrame, batch_id: int) -> None:
        folders.write(batch, f"result-{batch_id:012d}")
        folders.delete_own(batch.sparkSession, folders.complete(batch.sparkSession)[:-keep])
    return write


def running_education_counts(lines: DataFrame, output: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Counts per education level (field 3 of each data line, null when
    missing or empty), kept current in the state store."""
    edu = field(F.col("fields"), EDUCATION_FIELD)
    counts = (export_fields(lines)
              .groupBy(F.when(edu != "", edu).alias("education_status"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_store_result(output)))
    return _trigger(writer, available_now).start()


def running_wine_sum(lines: DataFrame, output: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Running count and sum of usable wine spend (field 10, whole number)."""
    raw = field(F.col("fields"), WINE_FIELD)
    wine = F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("double"))
    sums = export_fields(lines).agg(F.count(wine).alias("cnt"),
                                    F.coalesce(F.sum(wine), F.lit(0.0)).alias("total"))
    writer = (sums.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_store_result(output)))
    return _trigger(writer, available_now).start()


def running_segment_partials(rows: DataFrame, output: str, checkpoint: str,
                             rules: SegmentRules = SegmentRules(),
                             available_now: bool = True) -> StreamingQuery:
    """Per micro-batch: the (count, sum) of total spend, and per ID and
    cohort side the largest total among rows above the income floor. Both
    merge across batches; membership is decided on read, against the final
    mean (see ``results.segments_result``)."""
    income = nan_to_null("Income")
    total = total_spend()
    year = year_token()
    side = F.when(year == F.lit(rules.cohort), F.lit(GOLD)).otherwise(F.lit(SILVER))
    prepared = rows.select(
        "ID", total.alias("total"),
        F.when(year.isNotNull() & (income > F.lit(float(rules.income_floor)))
               & total.isNotNull(), side).alias("category"))

    partials = segment_partials(output)
    key = F.when(F.col("category").isNotNull(), F.col("ID"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # Rows outside both sides count for the mean only, under a null ID.
        partials.add(batch.groupBy("category", key.alias("ID")).agg(
            F.max("total").alias("best"), F.count("total").alias("cnt"),
            F.coalesce(F.sum(F.col("total").cast("double")), F.lit(0.0)).alias("total")), batch_id)

    writer = (prepared.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, available_now).start()


def segment_alerts(base: DataFrame, updates: DataFrame, means: SegmentMeans, output: str, checkpoint: str,
                   rules: SegmentRules = SegmentRules(), available_now: bool = True) -> StreamingQuery:
    """Keep a table of customers whose segment changed with an export in
    ``updates``, compared with their state before it in either line stream.

    ``base`` holds the exports that are there from the start. The state store
    keeps what each customer's lines said, so a batch costs as much as it has
    customers, and a late line corrects earlier alerts. Every batch stores all
    alerts of its customers in place of their earlier ones; read them with
    ``results.alerts_result``. Clusters with many customers should keep the
    state on disk (``spark.sql.streaming.stateStore.providerClass`` set to
    RocksDB)."""
    exports = (parse_export_lines(base).withColumn("fresh", F.lit(False))
               .unionByName(parse_export_lines(updates).withColumn("fresh", F.lit(True))))
    line = F.struct(export_date().alias("date"), "file_name", "line_no", segment_of(means, rules).alias("segment"), "fresh")
    states = exports.where(F.col("ID").isNotNull()).groupBy("ID").agg(F.collect_set(line).alias("states"))
    alerts = alert_store(output)

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts.add(batch.select("ID", F.lit(batch_id).cast("long").alias("batch"), _changes("states").alias("alerts")), batch_id)

    writer = (states.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write))
    return _trigger(writer, available_now).start()


def _changes(states: str) -> Column:
    """The changes of segment among one customer's lines that fall on a date
    of the updates: the last line of each date counts, undated lines first."""
    def per_date(dates: Column, line: Column) -> Column:
        last = F.get(dates, F.size(dates) - 1)
        same = (F.size(dates) > 0) & last["date"].eqNullSafe(line["date"])
        before = F.when(same, last["before"]).otherwise(last["after"])
        now = F.struct(line["date"].alias("date"), before.alias("before"), line["segment"].alias("after"),
                       (line["fresh"] | (same & last["fresh"])).alias("fresh"))
        return F.concat(F.when(same, F.slice(dates, 1, F.size(dates) - 1)).otherwise(dates), F.array(now))

    none = F.array().cast("array<struct<date:date,before:string,after:string,fresh:boolean>>")
    dates = F.aggregate(F.sort_array(states), none, per_date)
    changed = F.filter(dates, lambda d: d["fresh"] & ~d["before"].eqNullSafe(d["after"]))
    return F.transform(changed, lambda d: F.struct(
        d["date"].alias("export_date"), d["before"].alias("segment_before"), d["after"].alias("segment_after")))
