"""Result writers for the delimited files the reporting jobs hand over.

Every writer replaces earlier output at its path. Text is written as is:
leading and trailing spaces are kept, since values such as ' PhD' are
distinct education levels.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.columns import format_id_list, format_record
from patronage.functions.parse import BOM

# Null marker for reading: a character no export holds, so that a quoted
# empty field reads back as an empty string and only an unquoted empty field
# reads as null.
_NEVER_WRITTEN = "\u0000"

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False,
                    order: Sequence[Column | str] | None = None,
                    mode: str = "overwrite") -> None:
    """Delimited text without an index column; with ``order`` the part files
    hold the rows in that global order. Nulls are written as nothing and
    empty strings as ``""``, so the two stay apart."""
    out = df.orderBy(*order) if order else df
    (out.write.mode(mode).options(**_KEEP_SPACES)
     .option("sep", sep).option("header", str(header).lower()).csv(path))


def write_clean_csv(df: DataFrame, path: str, bom: bool = True, sep: str = ";") -> None:
    """The clean table as ';'-separated UTF-8 with a header. With ``bom`` the
    header starts with a byte-order mark, as the downstream readers expect;
    each part file is a complete CSV file with its own header."""
    first = df.columns[0]
    named = df.withColumnRenamed(first, BOM + first) if bom else df
    write_delimited(named, path, sep=sep, header=True)


def write_text_records(df: DataFrame, path: str, columns: Sequence[str], sep: str = ", ",
                       order: Sequence[Column | str] | None = None) -> None:
    """One text line per row: the given columns joined by ``sep``."""
    out = df.orderBy(*order) if order else df
    out.select(format_record(columns, sep).alias("value")).write.mode("overwrite").text(path)


def write_id_lists(df: DataFrame, path: str, sep: str = "\t") -> None:
    """One text record per segment: its name, then its IDs joined by commas."""
    records = df.select(F.concat_ws(sep, F.col("category"), format_id_list("ids"))
                        .alias("value"), "category").orderBy("category").select("value")
    records.write.mode("overwrite").text(path)


def read_clean_csv(spark, path: str, schema) -> DataFrame:
    """Read a clean table written by ``write_clean_csv`` back with its schema;
    the header (and its byte-order mark) is skipped in every part file.

    Quoted values may hold line breaks, so a file is read as a whole: a large
    table stays parallel by its many part files."""
    return (spark.read.schema(schema).options(**_KEEP_SPACES).option("multiLine", "true")
            .option("sep", ";").option("header", "true")
            .option("nullValue", _NEVER_WRITTEN).csv(path))


def read_text_records(spark, path: str, schema, sep: str = ", ",
                      free_field: str | None = None) -> DataFrame:
    """Read back lines written by ``write_text_records``: split on ``sep`` and
    cast each field to ``schema``. An empty field is null in numeric columns
    and the empty string in text columns (the record format writes a null
    text value as empty, so the two cannot be told apart).

    Fields before ``free_field`` are read by position from the start and
    fields after it by position from the end, so that one text column (such
    as a free-form education note) may itself contain ``sep``; without
    ``free_field`` every field is read by position.
    """
    parts = F.split(F.col("value"), _regex_escape(sep), -1)
    names = [f.name for f in schema.fields]
    j = names.index(free_field) if free_field else None
    cols = []
    for i, f in enumerate(schema.fields):
        if j is None or i < j:
            raw = F.get(parts, i)
        elif i > j:
            raw = F.element_at(parts, i - len(names))
        else:
            after = len(names) - j - 1
            raw = F.array_join(F.slice(parts, j + 1, F.size(parts) - after - j), sep)
        if f.dataType.typeName() != "string":
            raw = F.when(raw != "", raw).try_cast(f.dataType)
        cols.append(raw.alias(f.name))
    return spark.read.text(path).select(*cols)


def _regex_escape(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)
