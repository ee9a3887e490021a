"""Exact search for the vectors of highest inner product, by M-trees.

Inner products become distances by one more coordinate, which gives all
vectors of a block the same norm. Each block of vectors is a tree of pages:
every page has a centre, a covering radius and its distance from the centre
above. A query visits the most promising page first and leaves out pages and
vectors that the triangle inequality rules out from stored distances.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.session import write_scratch_table

LEAF = 1024
CHILDREN = 8
# Slack for the rounding of distances, far below the effect of one unit of score.
SLACK = 1e-6
# Products of smaller components add up exactly as floating-point numbers.
LARGE = 1 << 20


@dataclass
class MTree:
    """A block's vectors in page order. For page p: ``centre[p]`` is the
    position of its routing vector, ``radius[p]`` covers all below it,
    ``above[p]`` is its centre's distance from the parent's centre, and
    ``first[p]:last[p]`` are its child pages, or its vectors if ``leaf[p]``.
    A leaf's vectors are ordered by ``away``, their distance from its centre."""

    ids: np.ndarray
    vectors: np.ndarray
    norm: float
    away: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    above: np.ndarray
    first: np.ndarray
    last: np.ndarray
    leaf: np.ndarray


def _halves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Split rows evenly between two far ends."""
    here = points[rows]
    one = here[((here - here[0]) ** 2).sum(1).argmax()]
    two = here[((here - one) ** 2).sum(1).argmax()]
    order = np.argsort(here @ (two - one), kind="stable")
    return [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> MTree:
    """Bulk-load a tree over integer vectors (one row each, at least one)."""
    real = vectors.astype(float)
    norms = (real ** 2).sum(1)
    points = np.column_stack([real, np.sqrt(norms.max() - norms)])
    pages: list[list] = [[np.arange(len(ids)), 0.0, 0, 0, False, 0, 0.0]]
    order: list[np.ndarray] = []
    away: list[np.ndarray] = []
    placed = at = 0
    while at < len(pages):  # breadth first, so that the children of a page are neighbours
        rows, _, _, _, _, above, _ = pages[at]
        centre = rows[((points[rows] - points[rows].mean(0)) ** 2).sum(1).argmin()]
        distance = np.sqrt(((points[rows] - points[centre]) ** 2).sum(1))
        from_parent = np.sqrt(((points[centre] - points[above]) ** 2).sum()) if at else 0.0
        if len(rows) <= LEAF:
            inward = np.argsort(distance, kind="stable")
            order.append(rows[inward])
            away.append(distance[inward])
            span = (placed, placed + len(rows))
            placed += len(rows)
        else:
            parts = [rows]
            while len(parts) < CHILDREN and max(map(len, parts)) > LEAF:
                parts = [half for part in parts for half in (_halves(points, part) if len(part) > LEAF else [part])]
            span = (len(pages), len(pages) + len(parts))
            pages += [[part, 0.0, 0, 0, False, centre, 0.0] for part in parts]
        pages[at] = [centre, distance.max(), *span, len(rows) <= LEAF, above, from_parent]
        at += 1
    rows = np.concatenate(order)
    place = np.empty(len(rows), np.int64)
    place[rows] = np.arange(len(rows))
    centre, radius, first, last, leaf, _, above = map(np.array, zip(*pages))
    return MTree(ids[rows], vectors[rows], float(norms.max()), np.concatenate(away),
                 place[centre], radius, above, first, last, leaf)


def search_tree(tree: MTree, vectors: np.ndarray, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """IDs and scores, and how many vectors were scored for them, of the ``k`` vectors of highest inner product with
    ``query``, leaving out the ID ``own``; ties go to the smaller ID.
    ``vectors`` are the tree's, as floats."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    both = float(query @ query) + tree.norm
    distance = lambda score: np.sqrt(np.maximum(both - 2 * score, 0))
    scored = 0
    reach = np.inf  # the distance of the k-th best so far
    start = float(distance(vectors[tree.centre[0]] @ query))
    heap = [(max(start - tree.radius[0], 0.0), 0, start)]
    while heap:
        bound, page, to_centre = heapq.heappop(heap)
        if bound > reach:
            break
        first, last = tree.first[page], tree.last[page]
        if not tree.leaf[page]:
            least = np.abs(to_centre - tree.above[first:last]) - tree.radius[first:last]
            children = first + np.flatnonzero(least <= reach)
            to_child = distance(vectors[tree.centre[children]] @ query)
            for child, d in zip(children.tolist(), to_child.tolist()):
                if d - tree.radius[child] <= reach:
                    heapq.heappush(heap, (max(d - tree.radius[child] - SLACK, 0.0), child, d))
            continue
        if reach < np.inf:
            low, high = np.searchsorted(tree.away[first:last], (to_centre - reach - SLACK, to_centre + reach + SLACK))
            first, last = first + low, first + high
        found = vectors[first:last] @ query
        scored += len(found)
        good = tree.ids[first:last] != own
        if len(scores) == k:
            good &= found >= scores[-1]
        if good.any():
            ids = np.concatenate([ids, tree.ids[first:last][good]])
            scores = np.concatenate([scores, found[good]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(scores) == k:
                reach = float(distance(scores[-1])) + SLACK
    return ids, scores, scored


class Block:
    """A block of vectors: a tree, and apart from it the few with components of
    ``LARGE`` or more, whose inner products need whole-number arithmetic."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        small = (np.abs(vectors.astype(float)) < LARGE).all(1)
        self.tree = build_tree(ids[small], vectors[small]) if small.any() else None
        self.large = ids[~small], vectors[~small]

    def search(self, queries: tuple[np.ndarray, np.ndarray], k: int) -> pd.DataFrame:
        """The best ``k`` of the block for each query."""
        real = self.tree.vectors.astype(float) if self.tree else None
        found = []
        for own, query in zip(*queries):
            exact, ids, scores = [self.large], np.zeros(0, np.int64), np.zeros(0, np.int64)
            if self.tree and (np.abs(query.astype(float)) < LARGE).all():
                ids, scores, _ = search_tree(self.tree, real, query.astype(float), own, k)
            elif self.tree:
                exact.append((self.tree.ids, self.tree.vectors))
            for others, vectors in exact:
                if len(others):
                    whole = np.clip(vectors.astype(object) @ query.astype(object), *LONG).astype(np.int64)
                    ids = np.concatenate([ids, others[others != own]])
                    scores = np.concatenate([scores.astype(np.int64), whole[others != own]])
            best = np.lexsort((ids, ~scores.astype(np.int64)))[:k]
            found.append(pd.DataFrame({"query_id": own, "id": ids[best], "score": scores[best].astype(np.int64)}))
        return pd.concat(found)


LONG = -2 ** 63, 2 ** 63 - 1


def _blocks(rows: DataFrame, size: int) -> tuple[Column, int]:
    count = max(1, -(-rows.count() // size))
    return F.pmod(F.xxhash64("id"), F.lit(count)), count


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int,
                       vectors_at_once: int = 20_000, queries_at_once: int = 2_000) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner product.

    Both tables have a column ``id`` (long) and ``vector`` (an array of
    integers of one length); rows with a null in either, or in the array, take
    no part. A vector with the query's own ID is left out; ties go to the
    smaller ID. Where an ID is repeated in a table, its smallest vector counts.
    Scores beyond the range of a long are its nearest end. Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``;
    fewer than ``k`` rows where there are fewer vectors, none for no vectors.

    Vectors are indexed in blocks, one tree each. Every block of queries, much
    smaller than a tree, is sent to every tree, and only the best ``k`` of each
    tree leave a task.
    """
    whole = "id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors = vectors.where(whole).select("id", F.col("vector").cast("array<long>").alias("vector"))
    queries = queries.where(whole).select("id", F.col("vector").cast("array<long>").alias("vector"))

    def packed(build):
        def of(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            if rows["id"].duplicated().any():
                rows = rows.assign(vector=rows["vector"].map(tuple)).sort_values(["id", "vector"]).drop_duplicates("id")
            rows = rows.sort_values("id")
            made = build(rows["id"].to_numpy(np.int64), np.vstack(rows["vector"].to_numpy()).astype(np.int64))
            return pd.DataFrame({"block": [key[0]], "data": [pickle.dumps(made)]})
        return of

    block, count = _blocks(vectors, vectors_at_once)
    trees = write_scratch_table(vectors.withColumn("block", block).groupBy("block").applyInPandas(
        packed(Block), "block long, data binary"), "trees").withColumnRenamed("data", "tree")
    block, _ = _blocks(queries, queries_at_once)
    asked = queries.withColumn("block", block).groupBy("block").applyInPandas(
        packed(lambda ids, rows: (ids, rows)), "block long, data binary")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    met = asked.select("data", every.alias("block")).join(trees, "block").select("tree", "data")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for tree, asked in zip(batch["tree"], batch["data"]):
                yield pickle.loads(tree).search(pickle.loads(asked), k)

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (met.mapInPandas(search, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
