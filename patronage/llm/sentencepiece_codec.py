"""Encoding and decoding with SentencePiece models through the tokenizers library.

The model file is a protobuf message. Its normaliser, white-space marker,
pieces with their scores and byte fallback are rebuilt as a tokenizer of the
other library, which encodes whole batches on as many threads as the task has
cores. Each worker compares every word it learns, or whole text where words are
not learned, with SentencePiece itself, and takes SentencePiece's IDs where the
two differ.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as messages
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

MARK = "▁"
UNIGRAM, BPE = 1, 2
# Types of pieces that texts are never encoded to.
UNKNOWN, CONTROL = 2, 3
# The type of pieces like <0x0A>, which stand for one byte.
BYTE = 6
TEXTS_AT_ONCE = 512
# Distinct words whose IDs each Python worker remembers.
REMEMBERED = 1_000_000
# New words encoded in one string, which saves most of the cost of a call.
WORDS_AT_ONCE = 32


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """The pairs of pieces that make up each longer piece, best score first."""
    number = {piece: i for i, piece in enumerate(scores)}
    found = [(-score, number[piece[:cut]], number[piece[cut:]], piece[:cut], piece[cut:])
             for piece, score in scores.items() for cut in range(1, len(piece))
             if piece[:cut] in number and piece[cut:] in number]
    return [(left, right) for *_, left, right in sorted(found)]


def words_stand_alone(model: messages.ModelProto) -> bool:
    """Whether no piece goes on across the start of a word."""
    return not any(MARK in p.piece.lstrip(MARK) for p in model.pieces)


def load_tokenizer(path: str) -> Tokenizer:
    """Rebuild the unigram or BPE model in a SentencePiece file as a tokenizer."""
    model = messages.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    trained, rules = model.trainer_spec, model.normalizer_spec
    unknown = model.pieces[trained.unk_id].piece
    if trained.model_type == BPE:
        text_pieces = {p.piece: p.score for p in model.pieces if p.type not in (UNKNOWN, CONTROL)}
        core = models.BPE(vocab={p.piece: i for i, p in enumerate(model.pieces)}, merges=_merges(text_pieces),
                          unk_token=unknown, fuse_unk=True, byte_fallback=trained.byte_fallback)
    elif trained.model_type == UNIGRAM:
        # <s> or <unk> in a text is ordinary text: those pieces get names that no text holds.
        names = [f"\U0010ffff{i}" if p.type in (UNKNOWN, CONTROL) else p.piece for i, p in enumerate(model.pieces)]
        core = models.Unigram(list(zip(names, [p.score for p in model.pieces])), trained.unk_id, trained.byte_fallback)
    else:
        raise ValueError(f"{path}: only unigram and BPE models can be rebuilt")
    built = Tokenizer(core)
    steps = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(r"\A +| +\z"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if rules.escape_whitespaces:
        steps.append(normalizers.Replace(" ", MARK))
        if rules.remove_extra_whitespaces:  # markers that the text itself ends with go, too
            steps.append(normalizers.Replace(Regex(rf"{MARK}+\z"), ""))
    built.normalizer = normalizers.Sequence(steps)
    if words_stand_alone(model):
        built.pre_tokenizer = pre_tokenizers.Split(Regex(f"{MARK}+[^{MARK}]*"), "isolated")
    return built


class Codec:
    """A rebuilt tokenizer beside SentencePiece, with the IDs of known words."""

    def __init__(self, path: str):
        self.built, self.exact = load_tokenizer(path), SentencePieceProcessor(model_file=path)
        model = messages.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        # A word then gets the same IDs alone as after a single space.
        self.by_word = words_stand_alone(model) and rules.add_dummy_prefix and rules.escape_whitespaces
        # Where nothing but a space becomes a marker, the markers tell joined words apart.
        self.joins = self.by_word and not rules.precompiled_charsmap
        self.opens = np.array([p.piece.startswith(MARK) for p in model.pieces])
        self.known: dict[str, bytes] = {}
        self.prefixed = rules.add_dummy_prefix or rules.remove_extra_whitespaces
        self.bytes_of = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE
                         else None if p.type in (UNKNOWN, CONTROL)
                         else p.piece.replace(MARK, " ").encode() for p in model.pieces]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The IDs of each text as 32-bit numbers, all new words in one batch."""
        whole = lambda t: "  " in t or MARK in t or t.startswith(" ") or t.endswith(" ")
        words = [t.split(" ") if self.by_word and not whole(t) else [t] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [w for w in set().union(*words) if w not in self.known]
        plain = [w for w in new if self.joins and w and " " not in w and MARK not in w]
        self._learn([plain[at:at + WORDS_AT_ONCE] for at in range(0, len(plain), WORDS_AT_ONCE)])
        self._learn([[w] for w in new if w not in self.known])
        return [b"".join(map(self.known.__getitem__, w)) for w in words]

    def _learn(self, groups: list[list[str]]) -> None:
        """Remember the IDs of some words, each group encoded as one string:
        SentencePiece's own for a word that it encodes differently."""
        found = self.built.encode_batch_fast([" ".join(g) for g in groups], add_special_tokens=False)
        for words, encoded in zip(groups, found):
            ids = np.array(encoded.ids, np.int32)
            data = ids.tobytes()
            if len(words) == 1:
                self.known[words[0]] = data
                continue
            ends = [*(4 * np.flatnonzero(self.opens[ids])).tolist(), len(data)]
            if len(ends) == len(words) + 1:  # otherwise the string was not cut between its words
                self.known.update(zip(words, [data[start:end] for start, end in pairwise(ends)]))
        learned = [w for g in groups for w in g]
        for word, ids in zip(learned, self.exact.encode(learned, num_threads=1)):
            expected = np.array(ids, np.int32).tobytes()
            if self.known.get(word) != expected:
                self.known[word] = expected

    def decode(self, ids: list[int]) -> str:
        """The text of some IDs. Ordinary pieces only need joining; special
        ones, broken bytes and spaces at the start are left to SentencePiece."""
        try:
            text = b"".join(map(self.bytes_of.__getitem__, ids)).decode()
        except (TypeError, UnicodeDecodeError):
            return self.exact.decode(ids)
        if not text.startswith(" "):
            return text
        usual = self.opens[ids[0]] and not text.startswith("  ")
        return text[self.prefixed:] if usual else self.exact.decode(ids)


@lru_cache(maxsize=1)
def codec(path: str) -> Codec:
    """The codec of a model file, kept by each Python worker. Its threads are
    those of the task: more would take other tasks' cores."""
    task = TaskContext.get()
    os.environ.setdefault("RAYON_NUM_THREADS", str(task.cpus() if task else os.cpu_count()))
    return Codec(path)


def model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _encoded(own: Codec, texts: list[str]) -> pa.ListArray:
    """The IDs of some texts."""
    found = own.encode(texts)
    ends = np.cumsum([0, *[len(f) // 4 for f in found]], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _restored(own: Codec, rows: pa.ListArray) -> list[str | None]:
    """The texts of some arrays of IDs."""
    flat, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_pylist()
    return [own.decode(flat[start:end].tolist()) if known else None
            for (start, end), known in zip(pairwise(ends), rows.is_valid().to_pylist())]


def _parts(texts: pa.Array) -> Iterator[list[str]]:
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        yield [t or "" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()]


def encode(text: Column, path: str | None = None) -> Column:
    """Token IDs of a text, without begin and end tokens; none for a null or
    empty text. ``path`` is a SentencePiece model that every task can read, by
    default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    path = model_path(path)

    def of(texts: pa.Array) -> pa.Array:
        own = codec(path)
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *[_encoded(own, part) for part in _parts(texts)]])

    return F.arrow_udf(of, "array<int>")(text)


def round_trip(text: Column, path: str | None = None) -> Column:
    """A struct of the token IDs of a text (``ids``, as ``encode`` gives them)
    and whether ``decode`` gives the text back (``restored``; a null text
    counts as empty). Both come from one pass: Spark would encode again for a
    decoding of the encoded column."""
    path = model_path(path)

    def of(texts: pa.Array) -> pa.Array:
        own, ids, same = codec(path), [pa.array([], pa.list_(pa.int32()))], []
        for part in _parts(texts):
            ids.append(_encoded(own, part))
            same += [a == b for a, b in zip(part, _restored(own, ids[-1]), strict=True)]
        return pa.StructArray.from_arrays([pa.concat_arrays(ids), pa.array(same, pa.bool_())], ["ids", "restored"])

    return F.arrow_udf(of, "struct<ids:array<int>,restored:boolean>")(text)


def decode(ids: Column, path: str | None = None) -> Column:
    """The text of an array of token IDs; null for null."""
    path = model_path(path)

    def of(rows: pa.Array) -> pa.Array:
        return pa.array(_restored(codec(path), rows), pa.string())

    return F.arrow_udf(of, "string")(ids)
