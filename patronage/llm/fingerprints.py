"""Document fingerprints by consistent weighted sampling.

A fingerprint is a row of samples. For each sample, every weighted term of a
text draws a number from gamma variates that belong to the term, such that the
smallest one, and the level of its weight, is shared by two texts with a
probability equal to their generalised Jaccard similarity: the sum of the
smaller weights over the sum of the larger ones. The share of equal samples
estimates it.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SAMPLES = 128
WORDS = 5
# Terms look up their variates in tables of so many rows, by two parts of
# their hash; two terms share all of theirs once in 2**28 pairs.
TABLE_ROWS = 1 << 14
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


@lru_cache(maxsize=2)
def variates(samples: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gamma(2, 1) steps, uniform shifts and the logarithms of Gamma(2, 1)
    draws: a row for each table entry, a column for each sample."""
    draw, shape = np.random.Generator(np.random.PCG64(42)), (TABLE_ROWS, samples)
    return (draw.gamma(2, 1, shape).astype(np.float32), draw.random(shape, np.float32),
            np.log(draw.gamma(2, 1, shape)).astype(np.float32))


def weighted_terms(text: str | None, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A text's terms, as hashes, and how often each occurs. There is one for
    each word: the word after up to ``words`` - 1 words before it."""
    found = np.array([xxh64_intdigest(w) for w in (text or "").encode("utf-8", "replace").split()], np.uint64)
    terms = found * _MIX[0]
    for back in range(1, min(words, len(found))):
        terms[back:] += (found[:-back] ^ (found[:-back] >> np.uint64(29))) * _MIX[back]
    terms = (terms ^ (terms >> np.uint64(32))) * _MIX[1]
    return np.unique(terms ^ (terms >> np.uint64(29)), return_counts=True)


def weighted_samples(terms: np.ndarray, weights: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """The samples of a set of weighted terms, 16 bits each; zeros for none."""
    if not len(terms):
        return np.zeros(samples, "<u2")
    steps, shifts, draws = variates(samples)
    least = np.full(samples, np.inf, np.float32)
    for at in range(0, len(terms), 512):
        part = terms[at:at + 512]
        row, other = (part % TABLE_ROWS).astype(np.intp), ((part >> np.uint64(20)) % TABLE_ROWS).astype(np.intp)
        step, shift = steps[row], shifts[row]
        size = np.log(weights[at:at + 512]).astype(np.float32)[:, None]
        level = np.floor(size / step + shift) if size.any() else np.float32(0)
        np.minimum(least, (draws[other] - step * (level - shift + 1)).min(0), out=least)
    # The smallest draw depends only on its term and level, so its bits stand for both.
    bits = least.view(np.uint32).astype(np.uint64) * _MIX[0]
    return (bits >> np.uint64(40)).astype("<u2")


def fingerprint(text: Column, samples: int = SAMPLES) -> Column:
    """The fingerprint of a text as a hexadecimal string, four digits a sample.

    Equal texts have equal fingerprints; white space between words makes no
    difference. Null and empty texts, and those of white space only, share
    the fingerprint of zeros.
    """

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([weighted_samples(*weighted_terms(t.as_py()), samples).tobytes().hex() for t in texts],
                        pa.string())

    return F.arrow_udf(of, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """The estimated similarity of two fingerprints, from 0 to 1: the share of
    samples that are equal. Null if either is null."""

    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        shares = []
        for x, y in zip(left.to_pylist(), right.to_pylist(), strict=True):
            if x is None or y is None:
                shares.append(None)
                continue
            one, two = (np.frombuffer(bytes.fromhex(s), "<u2") for s in (x, y))
            shares.append(float((one == two).mean()))
        return pa.array(shares, pa.float64())

    return F.arrow_udf(of, "double")(a, b)
