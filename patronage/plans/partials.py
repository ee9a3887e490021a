"""Merging stored ``(count, sum)`` partials into means."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patronage.operators.stats import merge_partials


def merge_partial_means(partials: DataFrame) -> DataFrame:
    """``(metric, cnt, total, mean)`` per metric name exactly as stored."""
    return merge_partials(partials, ["metric"])


def partial_means_by_day(partials: DataFrame) -> DataFrame:
    """``(metric, load_date, cnt, total, mean)`` per metric and load day."""
    return merge_partials(partials, ["metric", "load_date"]).select(
        "metric", "load_date", "cnt", "total", "mean")
