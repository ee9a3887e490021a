"""Readers for the customer tables and export files, and result writers."""

from patronage.sources.tables import read_table
from patronage.sources.exports import (
    export_fields,
    parse_export_lines,
    skip_first_lines,
    split_export_lines,
)

__all__ = ["export_fields", "parse_export_lines", "read_table",
           "skip_first_lines", "split_export_lines"]
