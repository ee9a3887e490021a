"""Near-duplicate groups of documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from patronage.llm.components import connected_components
from patronage.session import write_scratch_table

HASH_SEED = 42
BITS = 64
# Index rows compared at once; more are held only while their key is the same.
ROWS_AT_ONCE = 200_000
# The most rows of one key that are all compared with each other.
COMPARED_AT_ONCE = 64


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    with fewer words than a shingle is one shingle; a null text or one
    without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle, len(words))
    starts = [0, *(ends[:len(words) - width] + 1).tolist()]
    hashes = [xxh64_intdigest(joined[a:b], HASH_SEED)
              for a, b in zip(starts, ends[width - 1:].tolist(), strict=True)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 4096):
        part = np.array(hashes[at:at + 4096], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """``text_fingerprint`` as a column, a signed long with the same bits."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return F.arrow_udf(of, "long")(text)


def segment_cuts(max_bits: int) -> list[int]:
    """Where the bits are cut into so few segments that two fingerprints within
    ``max_bits`` differ by at most one bit in some segment."""
    segments = max_bits // 2 + 1
    return [BITS * i // segments for i in range(segments + 1)]


def variant_keys(value: Column, max_bits: int) -> Column:
    """The index keys of a fingerprint: one segment of it with one bit left out.

    Two fingerprints within ``max_bits`` differ by at most one bit in some
    segment. Leaving out each bit of each segment in turn, they then agree on
    at least one key.
    """
    cuts = segment_cuts(max_bits)
    keys = []
    for low, high in zip(cuts, cuts[1:]):
        for bit in range(low, high):
            mask = ((1 << high) - (1 << low)) & ~(1 << bit)
            mask -= (mask >> 63) << 64  # as a signed long
            keys.append(F.struct(F.lit(bit).cast("byte").alias("bit"),
                                 value.bitwiseAND(F.lit(mask)).alias("rest")))
    return F.array(*keys)


def _roots(nodes: int, left: np.ndarray, right: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Merge the components that ``roots`` gives by the links left-right."""
    while True:
        a, b = roots[left], roots[right]
        apart = a != b
        if not apart.any():
            return roots
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != (higher := roots[roots])).any():
            roots = higher


def _connect(rows: np.ndarray, groups: np.ndarray, values: np.ndarray, max_bits: int, roots: np.ndarray) -> np.ndarray:
    """Merge the components of all ``rows`` of one group within ``max_bits`` of
    each other. ``groups`` numbers the rows' groups from 0, in order."""
    if not len(rows):
        return roots
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    here = np.arange(len(rows))
    step = 0
    while True:
        step += 1
        if step & (step - 1) == 0:  # groups that are one component by now need no more comparisons
            known = roots[rows]
            apart = np.minimum.reduceat(known, starts) != np.maximum.reduceat(known, starts)
            here = here[apart[groups[here]]]
        here = here[here + step < len(rows)]
        here = here[groups[here] == groups[here + step]]
        if not len(here):
            return roots
        a, b = rows[here], rows[here + step]
        near = np.bitwise_count(values[a] ^ values[b]) <= max_bits
        if near.any():
            roots = _roots(len(roots), a[near], b[near], roots)


def _outside(values: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, int]:
    """Each value turned so that its lowest bits are those outside the segment
    of its key, and how many these are at least."""
    cuts = segment_cuts(max_bits)
    high = np.array(cuts)[np.searchsorted(cuts, bits, "right")].astype(np.uint64) % BITS
    return values >> high | values << (BITS - high) % BITS, BITS - int(np.diff(cuts).max())


def spanning_links(bits: np.ndarray, rests: np.ndarray, values: np.ndarray,
                   max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all values which share a key ``(bit, rest)`` and lie
    within ``max_bits`` of each other: at most one for each row, however large
    a group of near copies is. Rows of one key must be neighbours.

    A key of many rows is taken apart by the bits outside its segment. Cut
    into two parts more than bits may differ, near values agree on two parts
    at least, so only rows that do so are compared, for each pair of parts.
    """
    roots = np.arange(len(values))
    new = np.ones(len(values), bool)
    new[1:] = (bits[1:] != bits[:-1]) | (rests[1:] != rests[:-1])
    keys = np.cumsum(new) - 1
    many = np.bincount(keys)[keys] > COMPARED_AT_ONCE
    few, many = np.flatnonzero(~many), np.flatnonzero(many)
    roots = _connect(few, np.unique(keys[few], return_inverse=True)[1], values, max_bits, roots)
    if len(many):
        turned, width = _outside(values[many], bits[many], max_bits)
        width //= max_bits + 2
        parts = [turned >> np.uint64(width * i) & np.uint64((1 << width) - 1) for i in range(max_bits + 2)]
        for first, second in combinations(parts, 2):
            block = first << np.uint64(width) | second
            order = np.lexsort((block, keys[many]))
            rows, block = many[order], block[order]
            new = np.ones(len(rows), bool)
            new[1:] = (keys[rows[1:]] != keys[rows[:-1]]) | (block[1:] != block[:-1])
            roots = _connect(rows, np.cumsum(new) - 1, values, max_bits, roots)
    linked = np.flatnonzero((roots != np.arange(len(values))) & (values != values[roots]))
    return values[linked], values[roots[linked]]


def _link_rows(max_bits: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compared(table: pa.Table) -> pa.RecordBatch:
        bit, rest, value = (table[c].combine_chunks().to_numpy(zero_copy_only=False)
                            for c in ("bit", "rest", "value"))
        a, b = spanning_links(bit, rest, value.view(np.uint64), max_bits)
        return pa.record_batch([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            rows += batch.num_rows
            if rows < ROWS_AT_ONCE:
                continue
            table = pa.Table.from_batches(held)
            bit, rest = table["bit"].to_numpy(), table["rest"].to_numpy()
            # Rows of the last key wait for the next batch, which may go on with it.
            whole = int(np.flatnonzero((bit != bit[-1]) | (rest != rest[-1])).max(initial=-1)) + 1
            if whole:
                yield compared(table.slice(0, whole))
            held, rows = table.slice(whole).to_batches(), rows - whole
        if rows:
            yield compared(pa.Table.from_batches(held))

    return run


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (a column ``value``) that
    connect exactly those within ``max_bits`` of each other, directly or
    through others.

    The index has one row for each fingerprint and left-out bit; rows with
    equal keys meet by a shuffle and are verified bit by bit.
    """
    index = (prints.select("value", F.explode(variant_keys(F.col("value"), max_bits)).alias("key"))
             .select("key.bit", "key.rest", "value"))
    return (index.repartition("bit", "rest").sortWithinPartitions("bit", "rest", "value")
            .mapInArrow(_link_rows(max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked within ``max_bits``.

    Returns one row for each row of ``docs``: ``id``, ``fingerprint`` (long)
    and ``component``, the smallest ID of the group (null only if no ID in
    the group is set). Null and empty texts share fingerprint 0, so they form
    one group like other equal texts. Repeated rows are kept. Other columns
    are ignored, whatever their names.

    Equal fingerprints collapse before anything is compared, so exact copies
    cost one row however many there are.
    """
    prints = write_scratch_table(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")),
        "fingerprints")
    distinct = prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min("id").alias("first_id"))
    groups = connected_components(fingerprint_links(distinct, max_bits))
    labelled = (distinct.join(groups, distinct["value"] == groups["node"], "left")
                .select("value", "first_id", F.coalesce("component", "value").alias("root")))
    # Stored, so that adaptive execution can split the join at a very large group.
    smallest = write_scratch_table(labelled.groupBy("root").agg(F.min("first_id").alias("component")), "group-ids")
    members = labelled.join(smallest, "root").select("value", "component")
    return (prints.join(members, prints["fingerprint"] == members["value"], "left")
            .select("id", "fingerprint", "component"))
