"""What successive exports say about each customer over time.

Files carry their export date in their name. Files without one, such as the
full snapshot, are the base that the dated exports update, so they come first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.columns import age_from_birth_year, total_spend, year_token
from patronage.operators.outliers import chained_fences
from patronage.operators.segments import SegmentMeans, SegmentRules, segment_of
from patronage.plans.cleaning import AS_OF_YEAR, FENCED, complete
from patronage.plans.lines import export_date, line_customer
from patronage.schema import RAW_NAMES
from patronage.session import write_scratch_table
from patronage.sources.exports import parse_export_lines

RECORD = [c for c in RAW_NAMES if c != "ID"]
# Stands for the date of undated files: before all that a file name can carry.
UNDATED = "-0001-01-01"


def customer_history(lines: DataFrame) -> DataFrame:
    """Every version of every customer's record, with the dates it was valid.

    The state of a customer on an export date is that date's last line (by
    file name, then line number). A version starts with the first state and
    with each state that differs from the one before in any typed value, null
    being equal to null. ``valid_from`` is null for a version that starts in
    an undated file, ``valid_to`` for the current version. Lines without a
    readable ID are left out.

    The states come from one aggregation with map-side partial results, so
    the window of a customer holds at most one row per export date. Each date
    is a session of its own there: Spark brings all sessions of a customer
    together, in order, so the window needs no shuffle and no sort. Lines
    travel as text, and only the chosen ones are split and typed.
    """
    undated = F.lit(UNDATED).cast("date")
    midnight = F.coalesce(export_date(), undated).cast("timestamp_ntz")
    last = (lines.select(line_customer().alias("customer"), midnight.alias("midnight"), "file_name", "line_no", "line")
            .where(F.col("customer").isNotNull())
            .groupBy("customer", F.session_window("midnight", "1 hour").alias("exported"))
            .agg(F.max(F.struct("file_name", "line_no", "line")).alias("last"))
            .select("customer", "exported", "last.*"))
    date = F.to_date("exported.start")
    states = parse_export_lines(last, keep_position=False, also=("customer", "exported")).select(
        "customer", "exported", F.when(date > undated, date).alias("valid_from"), F.struct(*RECORD).alias("record"))
    in_time = Window.partitionBy("customer").orderBy("exported")
    starts = (states.withColumn("before", F.lag("record").over(in_time))
              .where(~F.col("record").eqNullSafe(F.col("before"))))
    return starts.select(
        F.col("customer").alias("ID"), F.row_number().over(in_time).cast("long").alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), "record.*")


def segment_changes(lines: DataFrame, updates: DataFrame,
                    rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Customers whose segment changes once ``updates`` join ``lines``:
    ``(ID, segment_before, segment_after)``, null for no segment or for a
    customer not there yet.

    On each side a customer counts with the last exported record, and the
    means are taken over that side's records. Both records of a customer come
    from one aggregation and are stored, so the exports are parsed once.
    """
    exported = (parse_export_lines(lines).withColumn("late", F.lit(False))
                .unionByName(parse_export_lines(updates).withColumn("late", F.lit(True))))
    record = F.struct(F.col("Income").alias("income"), total_spend().alias("total"), year_token().alias("year"))
    order = F.struct(export_date().alias("date"), "file_name", "line_no")
    current = write_scratch_table(
        exported.where(F.col("ID").isNotNull()).groupBy("ID").agg(
            F.max_by(record, F.when(~F.col("late"), order)).alias("before"),
            F.max_by(record, order).alias("after")), "current-records")
    sides = ("before", "after")
    means = current.agg(*[F.avg(f"{side}.{value}") for side in sides for value in ("income", "total")]).first()
    segments = [segment_of(SegmentMeans(*means[2 * i:2 * i + 2]), rules, income=F.col(f"{side}.income"),
                           total=F.col(f"{side}.total"), year=F.col(f"{side}.year")).alias(f"segment_{side}")
                for i, side in enumerate(sides)]
    return (current.select("ID", *segments)
            .where(~F.col("segment_before").eqNullSafe(F.col("segment_after"))))


def _segment_states(lines: DataFrame, period: Column) -> DataFrame:
    """``(ID, period, income, total, year)``: what the segment rules read of
    each customer's last line of each period, in one aggregation with map-side
    partial results. ``period`` is computed from the file name, null first."""
    values = F.struct(F.col("Income").alias("income"), total_spend().alias("total"), year_token().alias("year"))
    return (parse_export_lines(lines.where(line_customer().isNotNull()))
            .groupBy("ID", period.alias("period"))
            .agg(F.max_by(values, F.struct(export_date().alias("date"), "file_name", "line_no")).alias("state"))
            .select("ID", "period", "state.*"))


def _means_over_time(states: DataFrame) -> DataFrame:
    """``(period, mean_income, mean_spent)`` over the records current at the
    end of each period of ``states``: every customer's latest one.

    A state adds its values and takes back those of the customer's state
    before, so each period needs only the sum of its own changes. Sums are
    decimals: a value that comes and goes leaves no rounding error."""
    customer = Window.partitionBy("ID").orderBy(F.col("period").asc_nulls_first())
    changes = []
    for value in ("income", "total"):
        amount = F.col(value).try_cast("decimal(28,6)")
        known, before = amount.isNotNull().cast("long"), F.lag(amount).over(customer)
        changes += [(F.coalesce(amount, F.lit(0)) - F.coalesce(before, F.lit(0))).alias(f"{value}_sum"),
                    (known - F.coalesce(F.lag(known).over(customer), F.lit(0))).alias(f"{value}_count")]
    per_period = (states.select("period", *changes).groupBy("period")
                  .agg(*[F.sum(f"{v}_{k}").alias(f"{v}_{k}") for v in ("income", "total") for k in ("sum", "count")]))
    # One row per period: a window without partitions holds a few thousand at most.
    so_far = Window.orderBy(F.col("period").asc_nulls_first())
    mean = lambda v: F.try_divide(F.sum(f"{v}_sum").over(so_far).cast("double"), F.sum(f"{v}_count").over(so_far))
    return per_period.select("period", mean("income").alias("mean_income"), mean("total").alias("mean_spent"))


def _segment(state: Column | None, means: Column | None, rules: SegmentRules) -> Column:
    """The segment of a record by means that are columns too."""
    at = lambda source, name: F.col(name) if source is None else source[name]
    return segment_of(SegmentMeans(at(means, "mean_income"), at(means, "mean_spent")), rules,
                      income=at(state, "income"), total=at(state, "total"), year=at(state, "year"))


def segment_at_export(lines: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """Each customer's segment on every date they were exported, as it was
    known then: ``(ID, export_date, category)``, null for no segment and for
    the undated files, which count as one date before all others.

    A customer's state on a date is that date's last line. Both means are
    taken over the latest states of all customers up to that date, so exports
    of later dates never change a row. The states are stored and joined to one
    row of means per export date, few enough to be sent to every task."""
    states = write_scratch_table(_segment_states(lines, export_date()), "export-states")
    means = _means_over_time(states).withColumnRenamed("period", "export_date")
    return (states.join(F.broadcast(means), F.col("period").eqNullSafe(F.col("export_date")))
            .select("ID", "export_date", _segment(None, None, rules).alias("category")))


def segment_moves_by_month(lines: DataFrame, rules: SegmentRules = SegmentRules()) -> DataFrame:
    """How many customers stay in their segment, leave it or join it, month by
    month: ``(month, segment_before, segment_after, customers)``.

    Segments are those of the records current at the end of the month and of
    the month before, with the means over all records current then. 'none' is
    no segment, 'new' a customer not exported before. Undated files come
    before the first month; months without exports count too, since means and
    customers carry over.

    A record is classified for every month that it stays current in. Those
    rows are counted where they arise, so the shuffles carry one row per
    customer and month of export, and one per month and pair of segments."""
    month = F.trunc(export_date(), "month")
    states = write_scratch_table(_segment_states(lines, month), "month-states")
    first, last = states.agg(F.min("period"), F.max("period")).first()
    spark = lines.sparkSession
    if first is None:
        return spark.createDataFrame([], "month date, segment_before string, segment_after string, customers long")

    # Months are numbered from the first one; the undated files are month -1.
    number = lambda m: F.coalesce(F.months_between(m, F.lit(first)).cast("int"), F.lit(-1))
    n_last = (last.year - first.year) * 12 + last.month - first.month
    months = spark.range(-1, n_last + 1).select(F.col("id").cast("int").alias("n"))
    known = _means_over_time(states).select(number(F.col("period")).alias("n"), F.struct("mean_income", "mean_spent").alias("means"))
    by_month = Window.orderBy("n")
    means = (months.join(known, "n", "left").select("n", F.last("means", ignorenulls=True).over(by_month).alias("means"))
             .withColumn("means_before", F.lag("means").over(by_month)).where("n >= 0"))

    customer = Window.partitionBy("ID").orderBy("from")
    record = F.struct("income", "total", "year")
    spans = (states.select("ID", number(F.col("period")).alias("from"), record.alias("record"))
             .select("from", "record", F.lag("record").over(customer).alias("record_before"),
                     F.lead("from").over(customer).alias("next")))
    until = F.coalesce(F.col("next") - 1, F.lit(n_last))
    start = F.greatest("from", F.lit(0))
    current = (spans.where(until >= start).select("*", F.explode(F.sequence(start, until)).alias("n"))
               .withColumn("record_before", F.when(F.col("n") > F.col("from"), F.col("record")).otherwise(F.col("record_before"))))
    segment = lambda state, of: F.coalesce(_segment(F.col(state), F.col(of), rules), F.lit("none"))
    moves = current.join(F.broadcast(means), "n").select(
        F.add_months(F.lit(first), F.col("n")).alias("month"),
        F.when(F.col("record_before").isNull(), "new").otherwise(segment("record_before", "means_before")).alias("segment_before"),
        segment("record", "means").alias("segment_after"))
    return moves.groupBy("month", "segment_before", "segment_after").agg(F.count(F.lit(1)).alias("customers"))


PLACE = ("date", "file_name", "line_no")


def current_records(lines: DataFrame, known: DataFrame | None = None,
                    as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """The cleaning job's view of each customer's last exported record, after
    taking ``lines`` in: ``(ID, place, complete, Income, Age)``.

    ``known`` is an earlier result of this function. It holds all that later
    loads need, so old exports are never read again, and loads may come in any
    order: the place of a record in the exports decides, not its arrival."""
    new = (parse_export_lines(lines.where(line_customer().isNotNull()))
           .select("ID", F.struct(export_date().alias("date"), *PLACE[1:]).alias("place"),
                   F.coalesce(complete(RAW_NAMES), F.lit(False)).alias("complete"), "Income",
                   age_from_birth_year("Year_Birth", as_of_year).alias("Age")))
    records = new if known is None else known.unionByName(new)
    latest = F.max_by(F.struct("place", "complete", "Income", "Age"), F.col("place"))
    return records.groupBy("ID").agg(latest.alias("r")).select("ID", "r.*")


def _outcome(records: DataFrame) -> Column:
    """What cleaning does with each record: 'kept', or the step removing it."""
    income, age = chained_fences(records.where("complete").select(*FENCED), FENCED)
    return (F.when(~F.col("complete"), "null").when(~income.inside(), "income")
            .when(~age.inside(), "age").otherwise("kept"))


def clean_table_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers who enter or leave the clean table between two states of the
    exports (see ``current_records``): ``(ID, outcome_before, outcome_after)``.

    An outcome is 'kept', or the step that removes the record: 'null',
    'income' or 'age'; null for a customer not there yet. The fences are taken
    anew over each state, so customers without a new export can appear."""
    sides = [state.select("ID", _outcome(state).alias(f"outcome_{name}"))
             for name, state in (("before", before), ("after", after))]
    return (sides[0].join(sides[1], "ID", "full")
            .where(~F.col("outcome_before").eqNullSafe(F.col("outcome_after"))))
