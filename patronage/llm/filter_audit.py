"""What each text filter removes, in every order the filters could run in.

Rows are counted by the set of filters they fail, so the audit of any corpus
comes down to a few cells per part. A walk through all subsets of filters, one
filter switched at a time, gives the survivors of each subset; every step of
every order is then the difference of two subsets.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.session import write_scratch_table

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def surviving(masks: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """What survives each subset of filters.

    A cell holds the rows that fail exactly the filters set in its mask;
    ``counts`` has one line per cell. Line s of the result sums up the cells
    that fail no filter of subset s. The subsets are visited in Gray-code
    order: a cell leaves when its first active filter fails it and returns
    when its last one is switched off.
    """
    failures = np.zeros(len(masks), int)
    left = counts.sum(0)
    states = np.zeros((2 ** n_filters, counts.shape[1]), counts.dtype)
    states[0] = left
    active = 0
    for step in range(1, 2 ** n_filters):
        bit = step & -step
        fails = (masks & bit) > 0
        active ^= bit
        if active & bit:
            left = left - counts[fails & (failures == 0)].sum(0)
            failures[fails] += 1
        else:
            failures[fails] -= 1
            left = left + counts[fails & (failures == 0)].sum(0)
        states[active] = left
    return states


def order_steps(states: np.ndarray, filters: Sequence[str]) -> pd.DataFrame:
    """Every step of every order of the filters, from what survives each
    subset: columns filter_order, step and ``COUNTS``."""
    everything = len(states) - 1
    rows, removals = [], dict.fromkeys(range(len(filters)), 0)
    for order in permutations(range(len(filters))):
        active = 0
        for step, f in enumerate(order, 1):
            before, after = states[active], states[active | 1 << f]
            removed, good, toxic = before - after
            failing = states[0][0] - states[1 << f][0]
            alone = states[everything ^ 1 << f][0] - states[everything][0]
            removals[f] += removed
            rows.append(("".join(filters[i] for i in order), step, after[0], removed,
                         failing - removed, alone, good, toxic, f))
            active |= 1 << f
    table = pd.DataFrame(rows, columns=["filter_order", "step", *COUNTS])
    table["shapley"] = table["shapley"].map(removals)
    return table


def audit_filters(rows: DataFrame, part: Column, fails: dict[str, Column], good: Column, toxic: Column) -> DataFrame:
    """Audit filters, given by one-letter names and their failure conditions.

    Returns, per part, order and step: the rows kept after the step, removed
    by it, failing its filter but removed earlier (``redundant``), failing no
    other filter (``unique_fails``), lost though ``good``, lost and ``toxic``,
    and the filter's removals summed over all orders (``shapley``, its Shapley
    value times the number of orders). A null part is the empty string, a null
    condition false. Without rows there are no parts.
    """
    filters = list(fails)
    mask = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(fails.values())), F.lit(0))
    cells = rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(good).alias("good"), F.count_if(toxic).alias("toxic"))

    def walk(key: tuple, part_cells: pd.DataFrame) -> pd.DataFrame:
        counts = part_cells[["rows", "good", "toxic"]].to_numpy(np.int64)
        steps = order_steps(surviving(part_cells["mask"].to_numpy(), counts, len(filters)), filters)
        steps.insert(0, "part", key[0])
        return steps

    return cells.groupBy("part").applyInPandas(
        walk, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))


def mark_later_copies(rows: DataFrame, id_col: str, digest_col: str, flag: str) -> DataFrame:
    """``rows`` with a column ``flag``: whether a smaller ID has the same
    digest. Rows with a null ID are never marked.

    Each digest's smallest ID is joined back by digest and ID together, so a
    text that a large share of all rows repeat doesn't end up in one task."""
    first = (rows.where(F.col(id_col).isNotNull()).groupBy(F.col(digest_col).alias("first_digest"))
             .agg(F.min(id_col).alias("first_id")))
    same = (F.col("first_digest") == F.col(digest_col)) & (F.col("first_id") == F.col(id_col))
    return (rows.join(first, same, "left")
            .withColumn(flag, F.col("first_id").isNull() & F.col(id_col).isNotNull())
            .drop("first_digest", "first_id"))


def audit_text_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit five text filters per language: A under 100 words, B under 80%
    distinct words, C over 10% capitals A-Z, D holding any of ``#$%&*|``, E
    repeating a smaller ID's text.

    ``docs`` has doc_id, text and lang, ``labels`` doc_id, quality and toxic;
    an ID labelled twice counts as good or toxic if any of its labels says so.
    A null text is an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+", -1), lambda w: w != "")
    measured = docs.select("doc_id", "lang", text.alias("text"), words.alias("words"))
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    facts = write_scratch_table(measured.select(
        "doc_id", "lang", F.unhex(F.sha2("text", 256)).alias("digest"),
        (F.size("words") < 100).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 80 * F.size("words")).alias("B"),
        (100 * capitals > 10 * F.length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D")), "filter-facts")
    verdicts = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    judged = mark_later_copies(facts, "doc_id", "digest", "E").join(verdicts, "doc_id", "left")
    return audit_filters(judged, F.col("lang"), {f: F.col(f) for f in "ABCDE"}, F.col("good"), F.col("toxic"))
