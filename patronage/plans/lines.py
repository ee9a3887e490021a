"""Jobs that read the raw export text directly, one row per physical line.

The line table is the largest input. Every job here is a per-line projection
followed, at most, by one aggregation with map-side partial aggregation, so a
file holding a large share of all lines (the full snapshot) costs nothing
special: its lines are spread over many scan tasks and pre-aggregated there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.parse import (
    BOM,
    DECIMAL_CORE,
    DOUBLE,
    EMPTY,
    INT,
    INTEGER_CORE,
    INTEGER_PATTERN,
    LONG,
    STRING,
    as_type,
    field,
    non_empty,
    read_decimal,
    read_integer,
    type_code,
    split_fields,
    strip_bom,
    strip_cr,
)
from patronage.operators.profiling import null_profile
from patronage.operators.segments import REPORTED, SegmentMeans, SegmentRules, id_lists, segment_of
from patronage.operators.stats import merge_partials
from patronage.schema import AMOUNTS, EXPORT_WIDTH, RAW_COLUMNS, RAW_NAMES
from patronage.session import write_scratch_table
from patronage.sources.exports import HEADER_FIRST_FIELD, export_fields, parse_export_lines, typed_field

# 1-based export positions of the fields the line-level jobs read.
ID_FIELD, EDUCATION_FIELD, INCOME_FIELD, DATE_FIELD = 1, 3, 5, 8
AMOUNT_FIELDS = list(range(10, 16))
WINE_FIELD = AMOUNT_FIELDS[0]


def _fields(lines: DataFrame) -> DataFrame:
    """All lines, one trailing '\\r' removed, split with empty fields kept."""
    return lines.select("file_name", "line_no", strip_cr("line").alias("text")) \
        .withColumn("fields", split_fields("text"))


def education_counts_from_lines(lines: DataFrame) -> DataFrame:
    """Customers per education level counted straight from the text: line 1
    of every file is skipped unconditionally, field 3 is taken as
    written, and lines with fewer than 3 fields are skipped (a header further
    down counts under 'Education')."""
    body = _fields(lines.where(F.col("line_no") > 1))
    return (body.where(F.size("fields") >= EDUCATION_FIELD)
            .groupBy(field("fields", EDUCATION_FIELD).alias("education_status"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def _education_field(fields: Column) -> Column:
    value = field(fields, EDUCATION_FIELD)
    return F.when(value != "", value)


def education_counts_per_file(lines: DataFrame) -> DataFrame:
    """``(file_name, education_status, cnt)`` over data lines; a line too
    short for field 3, or with it empty, counts under null."""
    return (export_fields(lines)
            .groupBy("file_name", _education_field(F.col("fields")).alias("education_status"))
            .agg(F.count(F.lit(1)).alias("cnt")))


def wine_partials_by_file(lines: DataFrame) -> DataFrame:
    """A mergeable ``(cnt, total)`` summary of wine spend per export file;
    wine is usable when field 10 is an optional '-' and ASCII digits."""
    wine = F.when(field("fields", WINE_FIELD).rlike(INTEGER_PATTERN),
                  field("fields", WINE_FIELD).try_cast("double"))
    return (export_fields(lines).groupBy("file_name")
            .agg(F.count(wine).alias("cnt"),
                 F.coalesce(F.sum(wine), F.lit(0.0)).alias("total")))


def export_file_summary(lines: DataFrame, width: int = EXPORT_WIDTH) -> DataFrame:
    """Per file: lines, header lines, blank lines, data lines of the wrong
    width, CRLF endings, and whether line 1 starts with a byte-order mark."""
    text = strip_cr("line")
    first = strip_bom(F.substring_index(text, ";", 1))
    header = first == F.lit(HEADER_FIRST_FIELD)
    blank = text == ""
    n_fields = F.size(split_fields(text))
    return lines.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_if(header).cast("long").alias("header_lines"),
        F.count_if(blank).cast("long").alias("blank_lines"),
        F.count_if(~header & ~blank & (n_fields != width)).cast("long").alias("bad_width_lines"),
        F.count_if(F.col("line").endswith("\r")).cast("long").alias("crlf_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.col("line").startswith(BOM))),
                   F.lit(False)).alias("has_bom"),
    )


def _decimal(fields: Column, position: int) -> Column:
    return read_decimal(field(fields, position))


def _accepted_line_pattern() -> str:
    """One regex for a line the mean and segment jobs can read: an integer
    ID in field 1, a decimal Income in field 5 and decimal amounts in fields
    10 to 15, with any fields after them. No field pattern can contain ';',
    so the match is unambiguous and costs one pass over the line."""
    any_field = "[^;]*"
    fields = [INTEGER_CORE] + [any_field] * 3 + [DECIMAL_CORE] + [any_field] * 4 \
        + [DECIMAL_CORE] * len(AMOUNT_FIELDS)
    return "^" + ";".join(f"(?:{f})" for f in fields) + r"(?:;[\s\S]*)?\z"


ACCEPTED_LINE = _accepted_line_pattern()


def unparseable_rows(lines: DataFrame) -> DataFrame:
    """Quarantine: lines the mean and segment jobs skip because the ID,
    Income or an amount does not read (headers and blank lines included).
    Columns: file_name, line_no, line (after removing one trailing '\\r')."""
    text = strip_cr("line")
    return (lines.select("file_name", "line_no", text.alias("line"))
            .where(~F.col("line").rlike(ACCEPTED_LINE)))


def _amount_sum(fields: Column) -> Column:
    total = None
    for p in AMOUNT_FIELDS:
        v = _decimal(fields, p)
        total = v if total is None else total + v
    return total


def line_means(lines: DataFrame) -> DataFrame:
    """Mean wine spend, income and total spend straight from the text; each
    mean reads only its own fields and skips values that do not read."""
    f = F.col("fields")
    return _fields(lines).agg(
        F.avg(_decimal(f, WINE_FIELD)).alias("mean_wine"),
        F.avg(_decimal(f, INCOME_FIELD)).alias("mean_income"),
        F.avg(_amount_sum(f)).alias("mean_total_spent"))


def _segment_values(lines: DataFrame) -> DataFrame:
    """What the segment rules read of each line: ID, income, six-amount total
    and the third '/'-part of the date (trailing empty parts not counted),
    null where a value does not read.

    The values are stored in the shared scratch folder. Otherwise the segment
    filter would be pushed down into the parsing, and every field would be
    split and parsed again for each reference."""
    f = F.col("fields")
    parts = F.split(F.regexp_replace(field(f, DATE_FIELD), r"/+\z", ""), "/", -1)
    return write_scratch_table(_fields(lines).select(
        "file_name", "line_no",
        read_integer(field(f, ID_FIELD), "long").alias("ID"),
        _decimal(f, INCOME_FIELD).alias("income"),
        _amount_sum(f).alias("total"),
        F.when(F.size(parts) >= 3, F.get(parts, 2)).alias("year")), "line-segments")


def _classified_lines(values: DataFrame, means: SegmentMeans, rules: SegmentRules) -> DataFrame:
    """``(file_name, line_no, ID, category)`` of the lines with a readable ID."""
    category = segment_of(means, rules, income=F.col("income"), total=F.col("total"), year=F.col("year"))
    return (values.where(F.col("ID").isNotNull())
            .select("file_name", "line_no", "ID", category.alias("category")))


def segments_from_lines(lines: DataFrame, rules: SegmentRules = SegmentRules(),
                        means: SegmentMeans | None = None) -> DataFrame:
    """Gold and Silver ID lists computed straight from the export text, with
    the stored ``means`` if given; otherwise each mean is taken over the lines
    where its own value reads. A line is classified when its ID, Income, six
    amounts and enrolment year read."""
    values = _segment_values(lines)
    if means is None:
        means = SegmentMeans(*values.agg(F.avg("income"), F.avg("total")).first())
    return id_lists(_classified_lines(values, means, rules), REPORTED)


def stored_means(partials: DataFrame) -> SegmentMeans:
    """The means that earlier loads stored as ``partials`` (metrics 'Income'
    and 'total_spent')."""
    wanted = partials.where(F.col("metric").isin("Income", "total_spent"))
    means = {r["metric"]: r["mean"] for r in merge_partials(wanted, ["metric"]).collect()}
    return SegmentMeans(means.get("Income"), means.get("total_spent"))


def segments_with_stored_means(lines: DataFrame, partials: DataFrame) -> DataFrame:
    """The segment of each incoming line, by the means that earlier loads
    stored, so that a new load is classified without reading the old ones. A
    missing mean fails every comparison with it; Paper's spend bound is strict."""
    return (_classified_lines(_segment_values(lines), stored_means(partials), SegmentRules(strict_paper=True))
            .where(F.col("category").isNotNull()))


def export_schemas(lines: DataFrame) -> DataFrame:
    """The inferred schema of every export file, to find files whose columns
    or types drift: one row per file and field position, with the name in the
    file's first header, the narrowest type that reads all values (null
    without values), the values missing and those that are no number.

    Each task sums up its own lines first, so the shuffle carries one row per
    task, file, position and header name. The names are grouped by rather than
    aggregated: all that is summed up over the fields then has a fixed size,
    and Spark keeps it in a hash table instead of sorting every field."""
    text = strip_bom(strip_cr("line"))
    cells = (lines.select("file_name", "line_no", text.alias("text")).where(F.col("text") != "")
             .select("file_name", "line_no",
                     (F.substring_index("text", ";", 1) == HEADER_FIRST_FIELD).alias("header"),
                     F.posexplode(split_fields("text")).alias("at", "value"))
             .withColumn("code", F.when(~F.col("header"), type_code(F.col("value")))))
    # A name without a line number comes before all others, as null does in an order.
    numbered = F.count("line_no") == F.count(F.lit(1))
    by_name = cells.groupBy("file_name", "at", F.when(F.col("header"), F.col("value")).alias("value")).agg(
        F.when(numbered, F.min("line_no")).alias("line_no"),
        F.count("code").alias("lines"), F.count_if(F.col("code") != EMPTY).alias("values"),
        F.count_if(F.col("code") == STRING).alias("non_numeric"), F.max("code").alias("widest"))
    # Dealt by file once, for the sums over names and for the window.
    columns = by_name.repartition("file_name").groupBy("file_name", "at").agg(
        F.min(F.when(F.col("value").isNotNull(), F.struct("line_no", "value"))).alias("named"),
        *[F.sum(c).alias(c) for c in ("lines", "values", "non_numeric")], F.max("widest").alias("widest"))
    file = Window.partitionBy("file_name")
    name = F.when(F.col("named.line_no") == F.min("named.line_no").over(file), non_empty("named.value"))
    return columns.select(
        "file_name", (F.col("at") + 1).alias("position"),
        F.coalesce(name, F.concat(F.lit("Unnamed: "), "at")).alias("column_name"),
        F.when(F.col("widest").isin(INT, LONG), "long").when(F.col("widest") == DOUBLE, "double")
        .when(F.col("widest") == STRING, "string").alias("type"),
        # Every line has a first field, so position 1 counts the file's lines.
        (F.max("lines").over(file) - F.col("values")).alias("missing"), "non_numeric")


def null_profile_exports(lines: DataFrame) -> DataFrame:
    """Missing or unreadable values per column of the typed export rows."""
    return null_profile(parse_export_lines(lines, keep_position=False), RAW_NAMES)


def infer_profile_types(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Typed rows whose column names come from the export header and whose
    types are inferred from the values.

    Names: the most common header layout (first field 'ID', byte-order mark
    removed); an empty name becomes ``_c<position>``. Types: the narrowest of
    int, long, double and string that reads every value of the column, where
    empty fields and text such as 'NA' or 'nan' count as missing; a column
    with no values stays string. Inference is one
    aggregation pass (the widest type code per column) over the data lines.

    Each line is split once: the fields are stored, and the names, the types
    and the typed rows all read them there.
    """
    text = strip_bom(strip_cr("line"))
    stored = write_scratch_table(
        lines.select("file_name", "line_no", text.alias("text")).where(F.col("text") != "")
        .select("file_name", "line_no", split_fields("text", sep).alias("fields")), "line-fields")
    is_header = F.get("fields", 0) == HEADER_FIRST_FIELD
    header = (stored.where(is_header).groupBy("fields").count()
              .orderBy(F.col("count").desc(), F.length(F.concat_ws(sep, "fields")).desc(), "fields").first())
    names = list(RAW_NAMES) if header is None else [n or f"_c{i}" for i, n in enumerate(header["fields"])]
    data = stored.where(~is_header)
    cells = data.select(F.posexplode(F.slice("fields", 1, len(names))).alias("at", "value"))
    codes = dict(cells.groupBy("at").agg(F.max(type_code(F.col("value")))).collect())
    typed = [as_type(F.get("fields", i), codes.get(i)).alias(name) for i, name in enumerate(names)]
    return data.select("file_name", "line_no", *typed)


def resent_export_lines(lines: DataFrame) -> DataFrame:
    """Data lines whose exact text (after removing one trailing '\\r' and a
    leading byte-order mark) occurs more than once across the exports: a
    customer re-sent in the same or a later file. Columns: line, copies,
    files (distinct files holding it), first_file and last_file (smallest
    and largest file name).

    Lines are counted by a SHA-256 digest, pre-aggregated on the map side, so
    a line repeated very often costs one partial row per task. Only the
    repeated ones then look up their text, in the first file that holds it."""
    text = strip_bom(strip_cr("line"))
    data = (lines.select("file_name", text.alias("line"))
            .where((F.col("line") != "") & (F.substring_index("line", ";", 1)
                                            != F.lit(HEADER_FIRST_FIELD)))
            .withColumn("digest", F.unhex(F.sha2("line", 256))))
    per_file = data.groupBy("digest", "file_name").agg(F.count(F.lit(1)).alias("n"))
    repeated = (per_file.groupBy("digest")
                .agg(F.sum("n").cast("long").alias("copies"),
                     F.count(F.lit(1)).cast("long").alias("files"),
                     F.min("file_name").alias("first_file"),
                     F.max("file_name").alias("last_file"))
                .where(F.col("copies") > 1))
    texts = data.select("digest", F.col("file_name").alias("first_file"), "line")
    return (repeated.join(texts, ["digest", "first_file"]).dropDuplicates(["digest"])
            .select("line", "copies", "files", "first_file", "last_file"))


# Dated export files are named like 'profiles_20190430_s00_f00000.csv': the
# export date is the eight digits after 'profiles_'.
EXPORT_DATE_PATTERN = r"profiles_(\d{8})_"
# Fields whose change between two exports of one customer is reported.
TRACKED_FIELDS = ["Income", *AMOUNTS, "Recency"]


def export_date(file_name: str | Column = "file_name") -> Column:
    """The export date a file name carries, or null when it carries none
    (such as the full snapshot) or the digits are not a calendar date."""
    token = F.regexp_extract(file_name, EXPORT_DATE_PATTERN, 1)
    return F.when(token != "", F.try_to_date(token, "yyyyMMdd"))


def line_customer() -> Column:
    """The customer ID at the start of an export line, null where none reads.
    Filters on it run before the line is split; a filter on the parsed ID
    would split every line a second time."""
    return read_integer(F.substring_index(strip_bom(strip_cr("line")), ";", 1), "long")


def customer_changes(lines: DataFrame) -> DataFrame:
    """Customers re-exported with changed income, amounts or recency.

    Each customer's state on an export date is the record in the last line
    exported that day (largest file name, then line number). Files without an
    export date, such as the full snapshot, together give one state that
    comes before all others. Every state is compared with the same customer's
    state before it; a row is returned when any tracked field differs (null
    counts as a value). Lines without a readable ID are left out.

    Columns: ID, export_date, previous_date (null if the state before is from
    undated files), changed (the tracked fields that differ, in a fixed
    order), and income, spend (the six amounts added) and recency before and
    after.

    The day state is a map-side partial aggregate over (ID, export date),
    so copies of a hot customer collapse before any shuffle; the window per
    customer then holds at most one row per distinct export date.
    """
    rows = (parse_export_lines(lines.where(line_customer().isNotNull()))
            .select("ID", export_date().alias("export_date"), "file_name", "line_no",
                    *TRACKED_FIELDS))
    states = rows.groupBy("ID", "export_date").agg(
        F.max_by(F.struct(*TRACKED_FIELDS), F.struct("file_name", "line_no")).alias("now"))
    by_customer = Window.partitionBy("ID").orderBy(F.col("export_date").asc_nulls_first())
    paired = states.select(
        "ID", "export_date", "now",
        F.lag("export_date").over(by_customer).alias("previous_date"),
        F.lag("now").over(by_customer).alias("before"))
    changed = F.filter(
        F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c))
                  for c in TRACKED_FIELDS]),
        lambda name: name.isNotNull())

    def spend(state: str) -> Column:
        total = F.col(f"{state}.{AMOUNTS[0]}").cast("long")
        for c in AMOUNTS[1:]:
            total = total + F.col(f"{state}.{c}")
        return total

    return (paired.where(F.col("before").isNotNull())
            .select("ID", "export_date", "previous_date", changed.alias("changed"),
                    F.col("before.Income").alias("income_before"),
                    F.col("now.Income").alias("income_after"),
                    spend("before").alias("spend_before"), spend("now").alias("spend_after"),
                    F.col("before.Recency").alias("recency_before"),
                    F.col("now.Recency").alias("recency_after"))
            .where(F.size("changed") > 0))


def latest_customer_records(lines: DataFrame) -> DataFrame:
    """One current record per customer from the exports: the typed record of
    the customer's last exported line, ordered by export date, then file
    name, then line number. Lines of files without an export date rank
    below every dated line (a snapshot is the base the dated exports
    update). Lines without a readable ID are left out.

    Columns: the 27 raw fields, then export_date, file_name and line_no of
    the chosen line, and lines (how many data lines the customer had).

    One aggregation per ID with map-side partial aggregation: a customer
    exported very often costs one partial row per task. It picks lines as
    text, so only the chosen ones are split and typed.
    """
    place = ["export_date", "file_name", "line_no"]
    chosen = (lines.select(line_customer().alias("ID"), export_date().alias("export_date"),
                           "file_name", "line_no", "line")
              .where(F.col("ID").isNotNull()).groupBy("ID")
              .agg(F.max_by(F.struct(*place, "line"), F.struct(*place)).alias("r"),
                   F.count(F.lit(1)).alias("lines"))
              .select("ID", *[f"r.{c}" for c in place], "lines",
                      split_fields(strip_bom(strip_cr("r.line"))).alias("fields")))
    typed = [typed_field(F.col("fields"), i + 1, name, dtype)
             for i, (name, dtype) in enumerate(RAW_COLUMNS) if name != "ID"]
    return chosen.select("ID", *typed, *place, "lines")
