"""Rearrange texts for training models to fill in a missing middle.

A text is cut at two random places between its words and written as prefix,
suffix, middle (``psm``) or suffix, prefix, middle (``spm``), with a marker
before each part. The rest stay as they are (``plain``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Each lane above the lowest spans so many nodes of the lane below.
SPAN = 16


def unit_widths(text: bytes) -> np.ndarray:
    """The code points of each unit of a UTF-8 text: a word with the ASCII
    white space before it, or the white space at the end."""
    codes = np.frombuffer(text, np.uint8)
    if len(codes) == 0:
        return np.zeros(0, np.int64)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    last_bytes = np.append(np.flatnonzero(~space[:-1] & space[1:]), len(codes) - 1)
    return np.diff(np.cumsum((codes & 0xC0) != 0x80)[last_bytes], prepend=0)


class UnitSkipList:
    """An indexable skip list over a text's units.

    A node stores its width in units and in code points. The lowest lane has a
    node per unit; a node of a higher lane spans ``SPAN`` nodes of the lane
    below, so a unit is found in logarithmic time.
    """

    def __init__(self, widths: np.ndarray):
        self.lanes = [np.column_stack([np.ones_like(widths), widths])]
        while len(self.lanes[-1]) > SPAN:
            lane = self.lanes[-1]
            self.lanes.append(np.add.reduceat(lane, np.arange(0, len(lane), SPAN)))

    def code_points_before(self, rank: int) -> int:
        """The code points of the first ``rank`` units."""
        node = units = points = 0
        for lane in reversed(self.lanes):
            node *= SPAN
            while node < len(lane) and units + lane[node, 0] <= rank:
                units, points, node = units + lane[node, 0], points + lane[node, 1], node + 1
        return int(points)


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    rows = []
    for text, a, b in zip(texts.to_pylist(), first.to_pylist(), second.to_pylist()):
        widths = unit_widths(text)
        units, n = UnitSkipList(widths), len(widths)
        start, end = (units.code_points_before(r) for r in sorted((a % (n + 1), b % (n + 1))))
        rows.append({"n": n, "prefix": start, "middle": end - start})
    return pa.array(rows, pa.struct([("n", pa.int64()), ("prefix", pa.int64()), ("middle", pa.int64())]))


def fill_in_middle(text: Column, doc_id: Column, seed: int = 42,
                   percent_cut: int = 50, percent_suffix_first: int = 80) -> Column:
    """A text rearranged: ``(n, form, prefix_chars, middle_chars, output)``.

    The SHA-256 digest of seed and ID decides form and cuts, so a run can be
    repeated on any split of the data. ``n`` counts the text's units. A null
    text counts as empty, a null ID as an empty one. Empty texts and those
    that hold a marker stay plain; plain texts have null lengths.
    """
    text = F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    cuts = F.arrow_udf(_cuts, "n long, prefix long, middle long")(text.cast("binary"), draws[0], draws[1])
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (draws[2] % 100 >= percent_cut), "plain")
            .when(draws[3] % 100 < percent_suffix_first, "spm").otherwise("psm"))

    def arranged(row: Column) -> Column:
        start, length = row["cuts"]["prefix"], row["cuts"]["middle"]
        prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), start))
        middle = F.concat(F.lit(MIDDLE), F.substring(text, start + 1, length))
        suffix = F.concat(F.lit(SUFFIX), F.substring(text, start + length + 1, F.length(text)))
        plain = row["form"] == "plain"
        return F.struct(
            row["cuts"]["n"].alias("n"), row["form"].alias("form"),
            F.when(~plain, start).alias("prefix_chars"), F.when(~plain, length).alias("middle_chars"),
            F.when(plain, text).when(row["form"] == "psm", F.concat(prefix, suffix, middle))
            .otherwise(F.concat(suffix, prefix, middle)).alias("output"))

    return F.transform(F.array(F.struct(cuts.alias("cuts"), form.alias("form"))), arranged)[0]


def restored_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged."""
    psm = f"(?s)^{PREFIX}(.*?){SUFFIX}(.*?){MIDDLE}(.*)$"
    spm = f"(?s)^{SUFFIX}(.*?){PREFIX}(.*?){MIDDLE}(.*)$"
    return (F.when(form == "psm", F.regexp_replace(output, psm, "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, spm, "$2$3$1")).otherwise(output))
