"""Code copied between source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.functions.source_lines import COUNTABLE, LINE_BREAK, WHITE_SPACE
from patronage.operators.code_lines import code_lines_per_file
from patronage.session import write_scratch_table


def code_line_texts(files: DataFrame) -> DataFrame:
    """The code lines of every file as rows ``(path, at, text)``, without the
    white space at both ends. They are the lines ``code_line_count`` counts:
    a line is in a block comment if the last line before it with a comment
    mark opened one."""
    before = Window.partitionBy("path").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    opens = F.when(F.col("line").contains("*/"), False).when(F.col("line").contains("/*"), True)
    lines = (files.select("path", F.posexplode(F.split("text", LINE_BREAK, -1)).alias("at", "line"))
             .withColumn("opens", opens)
             .withColumn("in_block", F.coalesce(F.last("opens", ignorenulls=True).over(before), F.lit(False))))
    ends = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"
    return (lines.where(F.col("opens").isNull() & ~F.col("in_block") & F.col("line").rlike(COUNTABLE))
            .select("path", "at", F.regexp_replace("line", ends, "").alias("text")))


def copied_code_lines(files: DataFrame, passage: int = 5) -> DataFrame:
    """How much of each file's code also stands in other files: ``(path,
    code_lines, copied_lines, shared_with)``.

    A passage is ``passage`` code lines in a row, whatever stands between
    them. A line is copied if it lies in a passage that another file holds
    too; ``shared_with`` is the first such file by path, null if there is
    none. Repeats within one file don't count.

    Passages are compared by digest. Of each one only the first two files are
    looked for, which every task narrows down before the shuffle, so a licence
    text that stands in most files stays cheap. Paths must be unique.
    """
    in_file = Window.partitionBy("path").orderBy("at")
    following = [F.lead("text", k).over(in_file) for k in range(passage)]
    passages = write_scratch_table(
        code_line_texts(files).select("path", F.row_number().over(in_file).alias("start"), F.array(*following).alias("lines"))
        .where(F.element_at("lines", -1).isNotNull())
        .select("path", "start", F.unhex(F.sha2(F.array_join("lines", "\n"), 256)).alias("digest")), "passages")

    holders = passages.select("digest", "path").distinct()
    by_path = Window.partitionBy("digest").orderBy("path")
    shared = (holders.withColumn("place", F.row_number().over(by_path)).where("place <= 2")
              .groupBy("digest").agg(F.min("path").alias("first"), F.max("path").alias("second"))
              .where(F.col("first") != F.col("second")))
    other = F.when(F.col("path") == F.col("first"), F.col("second")).otherwise(F.col("first"))
    copies = (passages.join(shared, "digest").groupBy("path")
              .agg(F.sort_array(F.collect_set("start")).alias("starts"), F.min(other).alias("shared_with")))
    # Each passage adds its lines up to the start of the next copied one.
    gaps = F.zip_with(F.slice("starts", 2, F.size("starts")), "starts", lambda after, at: after - at)
    covered = F.aggregate(gaps, F.lit(0).cast("long"), lambda n, gap: n + F.least(F.coalesce(gap, F.lit(passage)), F.lit(passage)))
    return (code_lines_per_file(files).join(copies.select("path", covered.alias("copied"), "shared_with"), "path", "left")
            .select("path", "code_lines", F.coalesce("copied", F.lit(0)).cast("long").alias("copied_lines"), "shared_with"))
