"""Code-line counting for source text.

A line counts as code when it is not blank, not inside or touching a block
comment, and not a line comment. The rules, applied line by line with an
"in block" flag that starts off for each file:

* a line containing ``/*`` turns the flag on;
* a line containing ``*/`` turns it off and is never counted (so a line with
  both markers is not counted and leaves the flag off);
* otherwise, with the flag off, the line counts when, stripped of white
  space, it is non-empty and starts with neither ``//`` nor ``--``.

Markers count anywhere on a line, even inside string literals, and an
unclosed block runs to the end of the file.

The count is one ``aggregate`` (a left fold) over the file's lines, evaluated
inside the task that reads the file: no explode, no window, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line breaks: CRLF, a lone CR, or LF.
LINE_BREAK = r"\r\n|\r|\n"

# White space as Python's str.strip() understands it: ASCII controls \t-\r,
# the separators \x1c-\x1f, space, and the Unicode spaces and line separators.
WHITE_SPACE = (r"\t\n\x0B\f\r\x1C-\x1F \u0085\u00A0\u1680\u2000-\u200A"
               r"\u2028\u2029\u202F\u205F\u3000")

# A countable line: after leading white space, a visible character that does
# not begin a '//' or '--' line comment.
COUNTABLE = rf"^[{WHITE_SPACE}]*(?!//|--)[^{WHITE_SPACE}]"


def _step(acc: Column, line: Column) -> Column:
    closes = line.contains("*/")
    opens = line.contains("/*")
    counted = acc["n"] + F.when(line.rlike(COUNTABLE), F.lit(1)).otherwise(F.lit(0))
    return (F.when(closes, F.struct(F.lit(False).alias("blk"), acc["n"].alias("n")))
            .when(acc["blk"] | opens, F.struct(F.lit(True).alias("blk"), acc["n"].alias("n")))
            .otherwise(F.struct(F.lit(False).alias("blk"), counted.alias("n"))))


def code_line_count(text: str | Column = "text") -> Column:
    """Number of code lines in a file's text; null for null text."""
    text = F.col(text) if isinstance(text, str) else text
    start = F.struct(F.lit(False).alias("blk"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(F.split(text, LINE_BREAK, -1), start, _step, lambda acc: acc["n"])
