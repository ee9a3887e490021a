"""Raw export files, one row per physical line (``file_name, line_no, line``).

Export files are ';'-delimited with a header on line 1 (usually behind a
byte-order mark), sometimes a second header further down, blank lines, CRLF
endings and dirty values. These readers turn the line table into positional
fields or typed rows with column expressions only; the work is a narrow,
per-line projection that scales with the number of lines and never shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.functions.parse import (
    field,
    non_empty,
    read_decimal,
    read_integer,
    split_fields,
    strip_bom,
    strip_cr,
)
from patronage.schema import RAW_COLUMNS, TEXT_COLUMNS

HEADER_FIRST_FIELD = "ID"


def split_export_lines(lines: DataFrame, sep: str = ";") -> DataFrame:
    """Every line as untyped positional fields: one trailing '\\r' removed,
    split on every separator with empty fields kept; a byte-order mark stays
    in the first field. Columns: file_name, line_no, n_fields, fields."""
    fields = split_fields(strip_cr("line"), sep)
    return (lines.select("file_name", "line_no", fields.alias("fields"))
            .select("file_name", "line_no",
                    F.size("fields").cast("int").alias("n_fields"), "fields"))


def skip_first_lines(lines: DataFrame, n: int = 1) -> DataFrame:
    """Drop the first ``n`` lines of every file (the header position),
    whatever they hold; the filter reaches the Parquet scan."""
    return lines.where(F.col("line_no") > F.lit(n))


def export_fields(lines: DataFrame, sep: str = ";", also: tuple[str, ...] = ()) -> DataFrame:
    """Data lines of the exports with their split fields.

    One trailing '\\r' and a leading U+FEFF are removed; blank lines and
    header lines (first field ``ID``) are dropped. Columns: file_name,
    line_no, those of ``lines`` named in ``also``, fields.
    """
    text = strip_bom(strip_cr("line"))
    # The header test reads the text before the first separator instead of
    # the split array: the filter is pushed below the split, and this keeps
    # the split to one per line.
    return (lines.select("file_name", "line_no", *also, text.alias("text"))
            .where((F.col("text") != "")
                   & (F.substring_index("text", sep, 1) != F.lit(HEADER_FIRST_FIELD)))
            .select("file_name", "line_no", *also, split_fields("text", sep).alias("fields")))


def typed_field(fields: Column, position: int, name: str, dtype) -> Column:
    """Field ``position`` (1-based) read as column ``name``; empty, missing
    or unreadable values become null."""
    raw = field(fields, position)
    if name in TEXT_COLUMNS:
        value = non_empty(raw)
    elif dtype.typeName() == "double":
        value = read_decimal(raw)
    else:
        value = read_integer(raw, dtype.simpleString())
    return value.alias(name)


def parse_export_lines(lines: DataFrame, sep: str = ";",
                       keep_position: bool = True, also: tuple[str, ...] = ()) -> DataFrame:
    """Typed customer rows from export lines, in the declared raw layout.

    Fields 1 to 27 map to ID through Response; later fields are ignored.
    Whole-number columns read an optional '-' and ASCII digits, Income reads
    a decimal number, text columns keep the field unchanged (empty = null).
    Header rows never appear as data, wherever they stand. With
    ``keep_position`` the rows keep ``file_name`` and ``line_no``, and always
    the columns named in ``also``.
    """
    fields = F.col("fields")
    typed = [typed_field(fields, i + 1, name, dtype)
             for i, (name, dtype) in enumerate(RAW_COLUMNS)]
    keys = ["file_name", "line_no"] if keep_position else []
    return export_fields(lines, sep, also).select(*keys, *also, *typed)
