"""A folder of source files as a ``(path, text)`` table.

Each file becomes one row holding its whole text (``wholetext``), read
recursively, so the code-line jobs count a source tree on disk exactly as
they count the ``source_files`` table. A file's text stays in one row, as
the code-line fold needs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_source_tree(spark: SparkSession, root: str) -> DataFrame:
    """``(path, text)`` for every file below ``root``; ``path`` is the file's
    full URI (extension tests look at its end)."""
    return (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true")
            .text(root)
            .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("text")))
