"""Quality rules for texts: counts of words, symbols and repeats, and bands
that the compression ratio of natural text stays in.

Repetitive text compresses far better than prose, random characters far
worse. How well prose compresses depends on its length, so each length has
limits of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

# From this many bytes on, the least and greatest ratio of bytes to zstandard
# bytes (level 3) that a text may have.
BANDS = (
    (0, 0.0, 2.0),
    (200, 1.1, 2.0),
    (800, 1.4, 2.2),
    (1_600, 1.5, 2.3),
    (3_200, 1.6, 2.45),
    (6_400, 1.7, 2.6),
    (12_800, 1.8, 2.8),
    (51_200, 1.8, 3.5),
)
CHUNK = 2_048

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"
INNER_BYTES = bytes(range(0x80, 0xC0))  # all but the first byte of a code point

FIELDS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
          "n_repeat_words": "long", "ratio": "double", "in_band": "boolean"}


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words lie in a window of words that occurs more than once."""
    if len(words) <= window:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words])
    key = ids
    for k in range(1, window):  # numbers the windows of k + 1 words
        key = np.unique(key[:-1] * len(seen) + ids[k:], return_inverse=True)[1]
    again = np.bincount(key)[key] > 1
    covered = np.zeros(len(words), bool)
    for k in range(window):
        covered[k:len(again) + k] |= again
    return int(covered.sum())


def repeated_lines(text: bytes) -> int:
    """How many lines with a word are equal to an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def compression_ratio(text: bytes, compressor: zstandard.ZstdCompressor) -> float:
    return len(text) / len(compressor.compress(text))


def natural(size: int, ratio: float) -> bool:
    """Whether prose of ``size`` bytes may compress this well."""
    _, least, most = max(band for band in BANDS if band[0] <= size)
    return least <= ratio <= most


def measure(text: bytes, compressor: zstandard.ZstdCompressor) -> tuple:
    """The values of ``FIELDS`` for one text."""
    words = text.split()
    ratio = compression_ratio(text, compressor)
    chunks = [text[at:at + CHUNK] for at in range(0, len(text), CHUNK)] if len(text) > CHUNK else []
    in_band = natural(len(text), ratio) and all(natural(len(c), compression_ratio(c, compressor)) for c in chunks)
    return (len(words), len(text.translate(None, SPACES + INNER_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)), repeated_lines(text),
            repeated_words(words), ratio, in_band)


def quality_measures(text: Column) -> Column:
    """Counts and compression of a whole text, as a struct of ``FIELDS``.

    Words are separated by ASCII white space. ``in_band`` tells whether the
    text as a whole and each of its chunks of ``CHUNK`` bytes compress like
    prose of their length. A null text counts as empty.
    """
    fields = pa.struct([(name, {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}[kind])
                        for name, kind in FIELDS.items()])

    def of(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=3)
        return pa.array([dict(zip(FIELDS, measure(t.as_py(), compressor))) for t in texts], fields)

    schema = ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())
    return F.arrow_udf(of, schema)(F.coalesce(text, F.lit("")).cast("binary"))


def fails_base_rules(measures: Column) -> Column:
    """Whether a text has under 50 words, or repeats over half of them."""
    return (measures["n_words"] < 50) | (100 * measures["n_repeat_words"] > 50 * measures["n_words"])
