"""Packing tokenized documents into sequences of one window length.

Documents longer than the window give full windows first. What is left of each
document is packed by non-negative least squares: all combinations of up to
three lengths that fill a window are enumerated, the repeat counts that best
reproduce the histogram of lengths are solved for and rounded, and the few
pieces left over are packed greedily, cut where that fills a window.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.llm.token_ids import ByteBpe

# Lengths are rounded up to a 256th of the window for the least squares.
STEPS = 256
# Tokens packed together: bounds a task's memory, whatever its input.
GROUP_TOKENS = 8_000_000
# Documents are not cut to save fewer tokens of padding than this.
LEAST_CUT = 16
TEXTS_AT_ONCE = 1000


@lru_cache(maxsize=1)
def fillings(steps: int) -> np.ndarray:
    """All combinations of one to three lengths that add up to ``steps``, in
    ascending order, zeros standing for absent lengths."""
    a, b = np.meshgrid(np.arange(steps + 1), np.arange(steps + 1), indexing="ij")
    c = steps - a - b
    keep = (a <= b) & (b <= c)
    return np.column_stack([a[keep], b[keep], c[keep]])


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray, enough: float = 0.25) -> np.ndarray:
    """The x >= 0 that minimises |columns @ x - target|, by the active-set
    method of Lawson and Hanson. It stops when no column would improve the
    fit by a slope above ``enough``."""
    x, active = np.zeros(columns.shape[1]), []
    for _ in range(4 * len(target)):
        slope = columns.T @ (target - columns @ x)
        slope[active] = 0
        best = int(slope.argmax())
        if slope[best] <= enough:
            break
        active.append(best)
        while active:
            chosen = columns[:, active]
            solved = np.linalg.solve(chosen.T @ chosen + 1e-9 * np.eye(len(active)), chosen.T @ target)
            if solved.min() > 0:
                x[:] = 0
                x[active] = solved
                break
            now = x[active]
            low = solved <= 0
            x[active] = now + (now[low] / (now[low] - solved[low])).min() * (solved - now)
            active = [k for k in active if x[k] > 1e-9]
            x[[k for k in range(len(x)) if k not in set(active)]] = 0
    return x


def repeat_counts(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths and how often to use each, never more often
    than the histogram (pieces by length, from 0 to the window) allows."""
    ways = fillings(len(histogram) - 1)
    ways = ways[((histogram[ways] > 0) | (ways == 0)).all(1)]
    if not len(ways):
        return []
    columns = np.zeros((len(histogram), len(ways)))
    np.add.at(columns, (ways.ravel(), np.repeat(np.arange(len(ways)), 3)), 1)
    columns[0] = 0
    solved = non_negative_least_squares(columns[1:], histogram[1:].astype(float))
    left, used = histogram.copy(), []
    for k in np.argsort(-solved, kind="stable"):
        way = tuple(int(x) for x in ways[k] if x)
        need = np.bincount(way, minlength=len(histogram))
        times = int(min(round(solved[k]), (left[need > 0] // need[need > 0]).min()))
        if times <= 0 and solved[k] < 0.5:
            break
        if times > 0:
            left -= times * need
            used.append((way, times))
    return used


def pack_lengths(lengths: np.ndarray, window: int) -> Iterator[list[tuple[int, int, int]]]:
    """Assign documents of the given token counts to windows.

    Yields one list for each sequence: (document, start, length) of its
    pieces in order. Every token lies in exactly one piece.
    """
    for doc in np.flatnonzero(lengths >= window):
        for start in range(0, int(lengths[doc]) - window + 1, window):
            yield [(int(doc), start, window)]
    step = -(-window // STEPS)
    steps = window // step
    by_size: list[list[tuple[int, int, int]]] = [[] for _ in range(-(-window // step) + 1)]

    def keep(piece: tuple[int, int, int]) -> None:
        by_size[-(-piece[2] // step)].append(piece)

    rest = lengths % window
    for doc in np.flatnonzero(rest):
        keep((int(doc), int(lengths[doc] - rest[doc]), int(rest[doc])))
    for way, times in repeat_counts(np.array([len(x) for x in by_size[:steps + 1]])):
        for _ in range(times):
            yield [by_size[size].pop() for size in way]
    largest = len(by_size) - 1
    while True:
        while largest and not by_size[largest]:
            largest -= 1
        if not largest:
            return
        sequence = [by_size[largest].pop()]
        gap = window - sequence[0][2]
        while gap:
            fits = next((s for s in range(min(gap // step, largest), 0, -1) if by_size[s]), 0)
            if fits:
                sequence.append(by_size[fits].pop())
                gap -= sequence[-1][2]
                continue
            longer = next((s for s in range(gap // step + 1, largest + 1) if by_size[s]), 0)
            if not longer or gap < LEAST_CUT:
                break
            doc, start, length = by_size[longer].pop()
            taken = min(gap, length)
            sequence.append((doc, start, taken))
            gap -= taken
            if length > taken:
                keep((doc, start + taken, length - taken))
        yield sequence


def _pack(path: str, window: int, end_id: int, id_type: pa.DataType):
    end = np.array([end_id], "<u4").tobytes()
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def packed(ids: list, tokens: list[bytes], number: int) -> tuple[list[pa.RecordBatch], int]:
        lengths = np.array([len(t) // 4 for t in tokens])
        rows, batches = [], []

        def flush() -> None:
            columns = list(zip(*rows)) or [()] * 7
            kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            batches.append(pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names))
            rows.clear()

        for sequence in pack_lengths(lengths, window):
            offset = 0
            for doc, start, length in sequence:
                rows.append((ids[doc], start, length, tokens[doc][4 * start:4 * (start + length)],
                             int(lengths[doc]), number, offset))
                offset += length
            number += 1
            if len(rows) >= 2000:
                flush()
        flush()
        return batches, number

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = ByteBpe(path), TaskContext.get().partitionId() << 40
        ids, tokens, size = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids += part.column(0).to_pylist()
                new = [encoder.encode(t) + end for t in part.column(1).to_pylist()]
                tokens += new
                size += sum(map(len, new)) // 4
                if size >= GROUP_TOKENS:
                    found, number = packed(ids, tokens, number)
                    yield from found
                    ids, tokens, size = [], [], 0
        if ids:
            yield from packed(ids, tokens, number)[0]

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", window: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``window`` tokens.

    ``tokenizer`` is the file of a byte-level BPE tokenizer that every task
    can read; by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR
    names. ``end_id`` follows each document, so a null or empty text is one
    token. Returns one row for each piece of a document: ``id``, ``start``
    (its document's tokens before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``
    in that sequence. Null and repeated IDs are kept as they are; other
    columns are ignored.

    Each task packs its own documents, in groups of some million tokens, so
    nothing is shuffled and only the last sequence of a group is part empty.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    kind = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = (f"id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    from pyspark.sql.pandas.types import to_arrow_type
    return rows.mapInArrow(_pack(path, window, end_id, to_arrow_type(kind)), schema)
