"""Column expressions used across the jobs. All are built-in Spark SQL
expressions, so they stay inside whole-stage code generation."""

from patronage.functions.columns import (
    age_from_birth_year,
    format_id_list,
    format_record,
    iqr_fences,
    nan_to_null,
    third_token,
    total_spend,
    year_token,
)
from patronage.functions.parse import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    field,
    read_decimal,
    read_integer,
    split_fields,
    strip_bom,
    strip_cr,
)
from patronage.functions.source_lines import code_line_count

__all__ = [
    "DECIMAL_PATTERN", "INTEGER_PATTERN", "age_from_birth_year", "code_line_count",
    "field", "format_id_list", "format_record", "iqr_fences", "nan_to_null",
    "read_decimal", "read_integer", "split_fields", "strip_bom", "strip_cr",
    "third_token", "total_spend", "year_token",
]
