"""Global ranks and row numbers without a single-partition window.

``Window.orderBy`` with no partition key moves every row to one task. The
global order is built the way a distributed sort builds it instead, for
inputs of any size:

1. The rows are range-partitioned on the sort keys (Spark samples the keys to
   choose partition bounds and finds a row's partition by binary search) and
   sorted within each partition; partition ``p`` then holds a contiguous
   stretch of the global order.
2. One Arrow pass per partition (``mapInArrow``) records, for every row, the
   weight of the rows before it in its partition. A running total in
   partition order is not expressible with built-in operators without a
   second shuffle; Arrow keeps 64-bit keys exact.
3. The result is written to a scratch table below the checkpoint folder, so
   the partition numbers and positions are fixed from here on (a recomputed
   task cannot draw other partition bounds).
4. Per-partition totals (one row per partition, a table whose size is the
   number of partitions) give each partition's offset; they are broadcast
   and added to the in-partition positions.

* ``rank_by``: rank = 1 + rows strictly before, so rows equal in every key
  share a rank and the next rank skips. Rows first collapse to distinct keys
  with counts (map-side partial aggregation), so a key repeated by a third of
  the table is one row in the sort and the range bounds see only distinct
  keys; a hot leading value with many distinct second keys spreads over many
  partitions. Ranks are joined back to the rows; adaptive execution splits a
  skewed join partition.
* ``number_rows``: 1..n with no gaps or shared numbers; rows equal in every
  key get consecutive numbers in an arbitrary order (a per-row id breaks the
  tie, so all keys are unique and no join is needed).

Keys are compared in the requested direction with nulls lowest (last when
descending, first when ascending). NaN must be turned into null by the
caller, since Spark orders NaN above every number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from patronage.session import write_scratch_table

# Sets the number of range partitions, and nothing else.
ROWS_PER_PARTITION = 2_000_000


def _order(keys: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(k).desc_nulls_last() if descending else F.col(k).asc_nulls_first()
            for k in keys]


def weighted_positions(df: DataFrame, keys: Sequence[str], weight: Column,
                       descending: bool, n_rows: int) -> DataFrame:
    """Adds ``_before``: the total weight of rows strictly before each row in
    the global order of ``keys``. Keys of ``df`` must be unique; ``n_rows``
    bounds its row count and sets the number of range partitions."""
    def weights_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Defined here so that it is shipped to the Python workers by value
        # and needs nothing but pyarrow there.
        total = 0
        for batch in batches:
            w = batch.column("_w")
            before = pc.add(pc.subtract(pc.cumulative_sum(w), w),
                            pa.scalar(total, pa.int64()))
            total += pc.sum(w).as_py() or 0
            yield batch.append_column("_inb", before)

    n_parts = max(1, math.ceil(n_rows / ROWS_PER_PARTITION))
    order = _order(keys, descending)
    ranged = (df.withColumn("_w", weight.cast("long"))
              .repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_p", F.spark_partition_id()))
    schema = T.StructType(ranged.schema.fields + [T.StructField("_inb", T.LongType())])
    stored = write_scratch_table(ranged.mapInArrow(weights_before, schema), "rank-positions")
    totals = stored.groupBy("_p").agg(F.sum("_w").alias("_pt"))
    offsets = totals.select(
        "_p",
        F.coalesce(F.sum("_pt").over(Window.orderBy("_p").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (stored.join(F.broadcast(offsets), "_p")
            .withColumn("_before", F.col("_off") + F.col("_inb"))
            .drop("_w", "_p", "_inb", "_off"))


def rank_by(df: DataFrame, keys: Sequence[str], descending: bool = True,
            rank_col: str = "rank", n_rows: int | None = None) -> DataFrame:
    """``df`` with ``rank_col`` = 1 + number of rows strictly before the row
    in the order of ``keys`` (all ascending or all descending).

    ``n_rows`` is an upper bound on the rows of ``df`` when the caller
    already knows one; otherwise the rows are counted.
    """
    n_rows = df.count() if n_rows is None else n_rows
    distinct = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    ranked = weighted_positions(distinct, keys, F.col("_cnt"), descending, n_rows)
    renamed = ranked.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
                            (F.col("_before") + 1).cast("long").alias(rank_col))
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(renamed[f"_key{i}"])
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "inner").drop(*[f"_key{i}" for i in range(len(keys))])


def number_rows(df: DataFrame, keys: Sequence[str], descending: bool = False,
                number_col: str = "rank", n_rows: int | None = None) -> DataFrame:
    """``df`` with ``number_col`` numbering rows 1..n in the order of
    ``keys``; full ties take consecutive numbers in an arbitrary order."""
    n_rows = df.count() if n_rows is None else n_rows
    with_id = df.withColumn("_uid", F.monotonically_increasing_id())
    pos = weighted_positions(with_id, list(keys) + ["_uid"], F.lit(1), descending, n_rows)
    return pos.withColumn(number_col, (F.col("_before") + 1).cast("long")).drop("_before", "_uid")


def skip_first_rows(df: DataFrame, keys: Sequence[str], n: int = 1,
                    descending: bool = False) -> DataFrame:
    """``df`` without its first ``n`` rows in the order of ``keys`` (a
    DataFrame has no order of its own, so the caller names one). Rows tied
    on every key are cut in an arbitrary order."""
    numbered = number_rows(df, keys, descending, number_col="_row")
    return numbered.where(F.col("_row") > F.lit(n)).drop("_row")
