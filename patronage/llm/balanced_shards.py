"""Sharding a corpus into shards of nearly equal bytes, copies kept together.

Groups of equal texts are indivisible. Small ones are combined into bundles,
and bundles and large groups are dealt out together by Karmarkar-Karp
differencing: each starts as a partition of its own, and the two partial
partitions with the largest spread are combined over and over, the fullest
shard of one with the emptiest of the other.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.session import write_scratch_table

# The largest bundle is this part of a shard's bytes. Each next one is half as
# large, down to the last of these sizes: small ones even out the large.
BUNDLES_A_SHARD = 512
BUNDLE_SIZES = 6


def _merged(a: list[int], b: list[int]) -> list[int]:
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    longer.extend(shorter)
    return longer


def difference_sizes(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each indivisible size."""
    # One entry for each partial partition: the loads of the shards it uses in
    # ascending order, and the sizes gathered in each.
    heap = [(-int(size), k, np.array([size], np.int64), [[k]]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    number = len(heap)
    while len(heap) > 1:
        _, _, load, members = heapq.heappop(heap)
        _, _, other, more = heapq.heappop(heap)
        used = min(len(load) + len(other), shards)
        alone, more = used - len(load), more[::-1]
        joined = np.zeros(used, np.int64)
        joined[alone:] += load
        joined[:len(other)] += other[::-1]
        both = len(other) - alone
        gathered = more[:alone] + [_merged(a, b) for a, b in zip(members, more[alone:])] + members[both:]
        order = np.argsort(joined, kind="stable")
        joined = joined[order]
        spread = joined[-1] - (joined[0] if used == shards else 0)
        heapq.heappush(heap, (-int(spread), number, joined, [gathered[i] for i in order]))
        number += 1
    shard_of = np.zeros(len(sizes), np.int64)
    for shard, held in enumerate(heap[0][3] if heap else []):
        shard_of[held] = shard
    return shard_of


def _bundle(largest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, held = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            bundles = []
            for size in batch["bytes"].to_pylist():
                if held and held + size > largest >> bundle % BUNDLE_SIZES:
                    bundle, held = bundle + 1, 0
                held += size
                bundles.append(bundle)
            yield pa.record_batch([pa.array(bundles, pa.int64()), batch["group_key"], batch["bytes"]],
                                  ["bundle", "group_key", "bytes"])

    return run


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                    overhead: int = 8) -> DataFrame:
    """Assign every document to one of ``shards`` shards of near equal bytes.

    Returns ``id``, ``size`` (the text's UTF-8 bytes plus ``overhead``; a null
    text has none), ``text_crc32``, ``shard`` and ``slot``, which numbers a
    shard's rows from 0. Equal texts share a shard; null and empty texts count
    as equal. Repeated rows and null IDs are kept; other columns are ignored.
    Only a group of copies larger than a shard's share can upset the balance.

    Each task bundles its own groups; the driver deals out the bundles, whose
    number depends on that of shards and tasks and not on the corpus. Rows
    travel as IDs and numbers, never with their text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = write_scratch_table(
        docs.select(F.col(id_col).alias("id"), (F.octet_length(text).cast("long") + overhead).alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("group_key")),
        "shard-rows")
    groups = rows.groupBy("group_key").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    bundled = write_scratch_table(groups.mapInArrow(
        _bundle(total // (shards * BUNDLES_A_SHARD)), "bundle long, group_key long, bytes long"), "shard-groups")
    sums = bundled.groupBy("bundle").agg(F.sum("bytes").alias("bytes")).orderBy("bundle").collect()
    shard_of = difference_sizes(np.array([r["bytes"] for r in sums], np.int64), shards)
    moves = docs.sparkSession.createDataFrame(
        [(r["bundle"], shard) for r, shard in zip(sums, shard_of.tolist())], "bundle long, shard int")
    placed = bundled.join(F.broadcast(moves), "bundle").select("group_key", "shard")
    sharded = write_scratch_table(rows.join(placed, "group_key").select(
        "id", "size", "text_crc32", "shard", F.pmod(F.xxhash64("id", "text_crc32"), F.lit(1024)).alias("cell")),
        "sharded-rows")
    # A row's slot is its place in its cell, after all rows of earlier cells;
    # a shard's 1,024 cells keep any one sort small.
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (sharded.groupBy("shard", "cell").agg(F.count("*").alias("n"))
             .select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    place = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("id", "text_crc32"))
    return (sharded.withColumn("place", place).join(F.broadcast(cells), ["shard", "cell"])
            .select("id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot")))
