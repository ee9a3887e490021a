"""Parquet table access. Every table is ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table. Columns and filters chosen later reach the Parquet
    scan as ``ReadSchema`` and ``PushedFilters``."""
    return spark.read.parquet(table_path(folder, name))
