"""The SentencePiece codec gives SentencePiece's own IDs and texts, for the
given BPE model and for small unigram models with made-up pieces."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as messages

from patronage.llm.sentencepiece_codec import BYTE, CONTROL, UNIGRAM, UNKNOWN, Codec, _encoded, model_path

PARTS = ["a", "b", "cab", "deh", "▁", " ", "  ", "\n", "1", "23", "é", "漢", "\t", "<s>", "<unk>", "<0x41>", "\x00", " ", "🙂", " the", " and"]


def unigram_model(path, byte_fallback, strip, prefix):
    rnd, model = random.Random(1), messages.ModelProto()
    words = {("▁" if rnd.random() < 0.5 else "") + "".join(rnd.choices("abcdefgh", k=rnd.randrange(2, 5))) for _ in range(120)}
    pieces = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    pieces += [(f"<0x{i:02X}>", 0, BYTE) for i in range(256 * byte_fallback)]
    pieces += [(p, -3 - 5 * rnd.random(), 1) for p in [*"▁abcdefgh1é", *sorted(words)]]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    model.trainer_spec.model_type, model.trainer_spec.unk_id, model.trainer_spec.byte_fallback = UNIGRAM, 0, byte_fallback
    rules = model.normalizer_spec
    rules.name, rules.escape_whitespaces, rules.remove_extra_whitespaces, rules.add_dummy_prefix = "identity", True, strip, prefix
    path.write_bytes(model.SerializeToString())
    return str(path)


@pytest.mark.parametrize("kind", ["bpe", (True, True, True), (False, True, True), (True, False, True), (True, True, False), (False, False, False)])
def test_ids_and_texts_equal_sentencepiece(tmp_path, kind):
    path = model_path(None) if kind == "bpe" else unigram_model(tmp_path / "unigram.model", *kind)
    exact, own, rnd = SentencePieceProcessor(model_file=path), Codec(path), random.Random(5)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randrange(14))) for _ in range(3000)]
    ids = _encoded(own, texts).to_pylist()
    assert ids == exact.encode(texts)
    some = [[rnd.randrange(len(exact)) for _ in range(rnd.randrange(6))] for _ in range(1000)]
    assert [own.decode(i) for i in ids + some] == exact.decode(ids + some)


def test_the_rebuilt_tokenizer_seldom_needs_help(tmp_path):
    """Nearly all texts already get the right IDs without SentencePiece."""
    rnd = random.Random(6)
    for path in (model_path(None), unigram_model(tmp_path / "unigram.model", True, True, True)):
        own = Codec(path)
        texts = ["".join(rnd.choices([p for p in PARTS if "<" not in p], k=10)) for _ in range(1000)]
        right = [e.ids == ids for e, ids in zip(own.built.encode_batch_fast(texts, add_special_tokens=False), own.exact.encode(texts))]
        assert np.mean(right) > 0.98


def test_a_differing_text_gets_sentencepiece_ids_anywhere_in_a_batch():
    own = Codec(model_path(None))
    exact = own.exact

    class Other:  # stands for a model that the rebuilt tokenizer gets wrong
        def encode(self, texts, **options):
            return exact.encode([t.replace("heron", "her on") for t in texts], **options)

    own.exact = Other()
    texts = ["a text", "the heron", "another", "a  heron", "heron"]
    assert _encoded(own, texts).to_pylist() == exact.encode([t.replace("heron", "her on") for t in texts])
