"""Strict field parsing for raw export lines.

Export text is dirty ('12o', '1,234', 'N/A', Arabic-Indic digits, '1e3',
blanks). A value is read only when it matches the pattern exactly; anything
else becomes null instead of failing the job, and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-number field: optional minus sign and ASCII digits only.
INTEGER_CORE = r"-?[0-9]+"
# Decimal field: optional sign, digits, optional fraction, optional exponent.
DECIMAL_CORE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# Anchored at both ends; \z rather than $, which would also accept a value
# followed by a final line break.
INTEGER_PATTERN = rf"^{INTEGER_CORE}\z"
DECIMAL_PATTERN = rf"^{DECIMAL_CORE}\z"

BOM = "\ufeff"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_cr(line: str | Column) -> Column:
    """Remove one trailing carriage return (CRLF files)."""
    line = _col(line)
    return F.when(line.endswith("\r"),
                  line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_bom(line: str | Column) -> Column:
    """Remove a leading byte-order mark (U+FEFF)."""
    line = _col(line)
    return F.when(line.startswith(BOM), line.substr(F.lit(2), F.length(line))).otherwise(line)


def split_fields(line: str | Column, sep: str = ";") -> Column:
    """Split on every separator, keeping empty fields, trailing ones too."""
    return F.split(_col(line), _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)


def field(fields: str | Column, position: int) -> Column:
    """1-based field of a split line; null when the line is too short."""
    return F.get(_col(fields), position - 1)


def read_integer(value: str | Column, type_name: str = "long") -> Column:
    """Read an optional '-' and ASCII digits; null for anything else or on
    overflow of ``type_name``."""
    value = _col(value)
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast(type_name))


def read_decimal(value: str | Column) -> Column:
    """Read a plain decimal number (sign, fraction and exponent optional)."""
    value = _col(value)
    return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))


def non_empty(value: str | Column) -> Column:
    """Text field, with the empty string read as missing."""
    value = _col(value)
    return F.when(value != "", value)


# Text that exports write for a missing value.
MISSING_TEXT = ("NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")


def is_missing(value: Column) -> Column:
    """Whether a field is absent, empty, blank or text for a missing value."""
    return value.isNull() | (F.trim(value) == "") | value.isin(*MISSING_TEXT)


# Type codes for inference, from narrowest to widest.
EMPTY, INT, LONG, DOUBLE, STRING = 0, 1, 2, 3, 4


def type_code(value: Column) -> Column:
    """The narrowest type that reads a field; ``EMPTY`` for a missing one."""
    whole = value.rlike(INTEGER_PATTERN)
    # Up to 9 characters of '-' and digits always fit an int: no cast needed.
    fits_int = (F.length(value) <= 9) | value.try_cast("int").isNotNull()
    return (F.when(is_missing(value), F.lit(EMPTY))
            .when(whole & fits_int, F.lit(INT))
            .when(whole & value.try_cast("long").isNotNull(), F.lit(LONG))
            .when(value.rlike(DECIMAL_PATTERN), F.lit(DOUBLE))
            .otherwise(F.lit(STRING)))


def as_type(value: Column, code: int | None) -> Column:
    """A field read as the type that a column was found to have; text for a
    column without values."""
    if code in (INT, LONG):
        return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("int" if code == INT else "long"))
    if code == DOUBLE:
        return F.when(value.rlike(DECIMAL_PATTERN), value.try_cast("double"))
    return F.when(~is_missing(value), value)
