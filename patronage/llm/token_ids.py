"""Token IDs from byte-level BPE tokenizers, computed by the faster of two
libraries."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE tokenizers split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_of_letter() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for: visible
    Latin-1 characters stand for themselves, the other bytes follow from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encodes like the ``tokenizers`` file it is made from, without special
    tokens around the text.

    The vocabulary's IDs must follow the order of its merges, as in
    ``byte_bpe_50k.json``. Texts that hold a special token's own text go
    through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = byte_of_letter()
        ranks = {bytes(letters[c] for c in token): number for token, number in vocabulary.items()
                 if token not in self.special}
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> bytes:
        """The IDs as little-endian unsigned 32-bit numbers; none for a null or
        empty text."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            found = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(found, "<u4").tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()
