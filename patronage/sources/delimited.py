"""Reading ';'-delimited customer files with Spark's CSV source.

Three ways to read, as the cleaning and reporting jobs need them:

* positional: every field as text, named ``_c0``, ``_c1``...;
* declared: a fixed schema, where a value that does not fit becomes null;
* inferred: names from the header, types inferred from the values.

Leading and trailing spaces are kept (' PhD' is its own education level),
the header line is skipped in every file (a byte-order mark before it is
removed by the reader), and ``null_tokens`` turns placeholder text such as
'NA' or 'nan' into null in text columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.functions.parse import as_type, type_code

# A quoted empty field ("") reads as an empty string and only an unquoted
# empty field as null: the null marker is a character no export holds.
_OPTIONS = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
            "mode": "PERMISSIVE", "nullValue": "\u0000"}


def _null_tokens(df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    if not tokens:
        return df
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select(*[F.when(~F.col(c).isin(list(tokens)), F.col(c)).alias(c)
                       if c in text else F.col(c) for c in df.columns])


def read_positional(spark: SparkSession, path: str, sep: str = ";",
                    header: bool = False) -> DataFrame:
    """Every field as untyped text, by position."""
    return (spark.read.options(**_OPTIONS).option("sep", sep)
            .option("header", str(header).lower()).csv(path))


def read_declared(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                  header: bool = True, null_tokens: Sequence[str] = ()) -> DataFrame:
    """Fields mapped by position onto ``schema``; unreadable values are null."""
    df = (spark.read.schema(schema).options(**_OPTIONS).option("sep", sep)
          .option("header", str(header).lower()).csv(path))
    return _null_tokens(df, null_tokens)


def read_inferred(spark: SparkSession, path: str, sep: str = ";",
                  null_tokens: Sequence[str] = ()) -> DataFrame:
    """Names from the header, types inferred from the values (an extra pass
    over the input; prefer a declared schema for large inputs). Text for a
    missing value ('NA', 'nan' and the like, besides ``null_tokens``) is null
    and never makes a column of numbers text."""
    text = _null_tokens(read_positional(spark, path, sep, header=True), null_tokens)
    columns = [F.col(f"`{c}`") for c in text.columns]
    codes = text.agg(*[F.max(type_code(c)) for c in columns]).first()
    return text.select(*[as_type(c, code).alias(name) for c, code, name in zip(columns, codes, text.columns)])
