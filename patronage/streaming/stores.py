"""Tables that a stream adds to batch by batch, kept few and whole.

Each batch is a Parquet folder named by the range of batches it holds. Once
several folders of a kind have gathered, they are merged into one, so that
readers always find a small number. A folder counts when its write has
finished, and a range within a wider one no longer counts, so a reader never
sees part of a batch or a batch twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Folders:
    """Complete Parquet folders below one path, and the deletion of those that
    this object wrote itself."""

    def __init__(self, path: str):
        self.path = path
        self._made: list[str] = []

    def _files(self, spark: SparkSession, name: str = ""):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)
        return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, spark: SparkSession) -> bool:
        path, files = self._files(spark)
        return files.exists(path)

    def complete(self, spark: SparkSession) -> list[str]:
        """The names of the folders whose write has finished, in order."""
        path, files = self._files(spark)
        if not files.exists(path):
            return []
        names = [s.getPath().getName() for s in files.listStatus(path) if s.isDirectory()]
        return sorted(n for n in names if files.exists(self._files(spark, f"{n}/_SUCCESS")[0]))

    def write(self, rows: DataFrame, name: str) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}")
        self._made.append(name)

    def delete_own(self, spark: SparkSession, names: list[str]) -> None:
        """Delete the given folders, but only those written by this object."""
        for name in names:
            if name in self._made:
                path, files = self._files(spark, name)
                files.delete(path, True)
                self._made.remove(name)


class BatchStore:
    """Rows of all batches so far, merged by ``merge`` (which must give the
    same result for any order and grouping of batches)."""

    def __init__(self, path: str, schema: T.StructType | str, merge: Callable[[DataFrame], DataFrame], fan_in: int = 8):
        self.folders, self.schema, self.merge, self.fan_in = Folders(path), schema, merge, fan_in
        self._replaced: list[str] = []

    def _ranges(self, spark: SparkSession) -> list[tuple[int, int, int, str]]:
        """``(first, last, level, name)`` of the folders that count, in order."""
        found = []
        for name in self.folders.complete(spark):
            level, first, last = map(int, name.split("-")[1:])
            found.append((first, last, level, name))
        wider = lambda a, b: b[0] <= a[0] and a[1] <= b[1] and b[2] > a[2]
        return sorted(a for a in found if not any(wider(a, b) for b in found))

    def _read(self, spark: SparkSession, names: list[str]) -> DataFrame:
        if not names:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*[f"{self.folders.path}/{n}" for n in names])

    def read(self, spark: SparkSession) -> DataFrame:
        """The merged rows of all batches stored; none before the first."""
        return self.merge(self._read(spark, [name for *_, name in self._ranges(spark)]))

    def add(self, rows: DataFrame, batch: int) -> None:
        """Store a batch. One that is stored already, such as the last one
        before a restart, stays as it is."""
        spark = rows.sparkSession
        if any(first <= batch <= last for first, last, _, _ in self._ranges(spark)):
            return
        self.folders.write(rows, f"batches-0-{batch:012d}-{batch:012d}")
        replaced = []
        while names := self._merge_newest(spark):
            replaced += names
        if replaced:  # readers may still use these, but not those replaced before
            self.folders.delete_own(spark, self._replaced)
            self._replaced = replaced

    def _merge_newest(self, spark: SparkSession) -> list[str]:
        """Merge the newest folders if enough of one level have gathered;
        returns the names of those replaced."""
        newest = self._ranges(spark)[-self.fan_in:]
        level = newest[-1][2]
        if len(newest) < self.fan_in or any(other != level for _, _, other, _ in newest):
            return []
        names = [name for *_, name in newest]
        self.folders.write(self.merge(self._read(spark, names)),
                           f"batches-{level + 1}-{newest[0][0]:012d}-{newest[-1][1]:012d}")
        return names
