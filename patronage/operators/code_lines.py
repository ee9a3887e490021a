"""Code size of a source tree held as a ``(path, text)`` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.functions.source_lines import code_line_count


def code_lines_per_file(files: DataFrame) -> DataFrame:
    """``(path, code_lines)`` for every file with readable text."""
    return (files.where(F.col("text").isNotNull())
            .select("path", code_line_count("text").alias("code_lines")))


def code_lines_by_extension(files: DataFrame,
                            extensions: Sequence[str] = ("java", "pig")) -> DataFrame:
    """``(ext, code_lines)`` per requested extension: the code lines of the
    files whose path ends with the lower-cased extension (case-sensitive
    match, no dot required), 0 when none match. One aggregation pass with a
    conditional sum per extension."""
    exts: list[str] = []
    for e in extensions:
        if e.lower() not in exts:
            exts.append(e.lower())
    counted = files.select("path", F.coalesce(code_line_count("text"), F.lit(0)).alias("n"))
    agg = counted.agg(*[F.sum(F.when(F.col("path").endswith(e), F.col("n"))
                              .otherwise(F.lit(0))).alias(f"_e{i}")
                        for i, e in enumerate(exts)])
    return agg.select(F.inline(F.array(*[
        F.struct(F.lit(e).alias("ext"),
                 F.coalesce(F.col(f"_e{i}"), F.lit(0)).cast("long").alias("code_lines"))
        for i, e in enumerate(exts)])))
