"""Session helpers: building a session and locating shared scratch storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "patronage",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution on and the web UI off.

    On a cluster ``master`` is left to ``spark-submit``; tests and local runs
    pass ``local[N]``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory). Jobs that need durable scratch space (stream
    checkpoints, lineage cuts) write below it, so that a lost executor never
    takes intermediate state with it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: Callable[[], str]) -> str:
    """Use the configured checkpoint folder; only when none is set, and the
    session runs in this process alone, use the folder ``fallback()`` makes.
    On a cluster the missing setting stays an error, since executors would
    each write to a disk of their own."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise
        spark.sparkContext.setCheckpointDir(fallback())
        return checkpoint_root(spark)


# Scratch folders this process has handed out, oldest first.
_MADE: list[str] = []


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    path = f"{checkpoint_root(spark)}/patronage/{purpose}-{uuid.uuid4().hex}"
    _MADE.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete, when the block ends, the scratch folders made inside it.

    Wrap a job whose results are fully written inside the block: the
    DataFrames the jobs return read their scratch tables lazily, so a
    result still to be read must not leave the block. Deletion goes through
    the file system of the checkpoint folder (HDFS, object store or local)
    and touches only folders this process handed out.
    """
    start = len(_MADE)
    try:
        yield
    finally:
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        made = _MADE[start:]
        del _MADE[start:]
        for folder in made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)


def write_scratch_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder below the checkpoint root and
    return a DataFrame reading it back.

    Used between stages of a pipeline: later steps scan a typed columnar
    table (with filter pushdown and column pruning) instead of re-running
    the upstream parsing, and a lost executor cannot take the stage with it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
