"""Model files of both kinds, written here field by field, against the SentencePiece library."""

import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from squall.llm import tokens

SYMBOLS = ["<sep>", "the"]


def _field(number, value):
    """A protobuf field: a varint, a float or bytes."""
    def varint(n):
        return bytes([n & 127 | 128]) + varint(n >> 7) if n > 127 else bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def _model(kind, byte_fallback, trims):
    draw = random.Random(3)
    ordinary = [*"▁abcdethx.\n", *sorted({"".join(draw.choices("▁abcdeth", [2, *[1] * 7], k=1)) +
                                           "".join(draw.choices("abcdeth", k=draw.randint(1, 4))) for _ in range(300)})]
    listed = [("<unk>", 0.0, tokens.UNKNOWN), ("<s>", 0.0, tokens.CONTROL), ("</s>", 0.0, tokens.CONTROL),
              *((s, 0.0, tokens.USER_DEFINED) for s in SYMBOLS),
              *((f"<0x{b:02X}>", 0.0, tokens.BYTE) for b in range(256) if byte_fallback),
              *((p, -3 - i / 16, tokens.NORMAL) for i, p in enumerate(ordinary) if p not in SYMBOLS)]
    pieces = [_field(1, _field(1, p.encode()) + _field(2, score) + _field(3, type_)) for p, score, type_ in listed]
    return b"".join([*pieces, _field(2, _field(3, kind) + _field(35, int(byte_fallback))), _field(3, _field(4, int(trims)))])


@pytest.mark.parametrize("trims", [True, False])
@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("kind", [tokens.UNIGRAM, tokens.BPE])
def test_ids_equal_those_of_the_library(kind, byte_fallback, trims):
    draw = random.Random(4)
    texts = ["".join(draw.choices(["a", "b", "c", "d", "e", "t", "h", " ", "the", "<sep>", "x"], k=draw.randint(1, 60))) for _ in range(300)]
    texts += ["", " ", "a\n b", "\n a \n", " <sep> ", "<sep><sep>the", "<s> </s> <unk>", "é 漢字 🙂", "other  the", "a\x00b"]
    model = _model(kind, byte_fallback, trims)
    ids, decodes, agrees = tokens.encode(pa.array(texts), model)
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model).encode(texts)
    assert all(agrees.to_pylist())
    if byte_fallback and not trims:
        assert all(decodes.to_pylist())


def test_flags_tell_which_texts_differ():
    """In a very long text, rounding may decide between two equally good paths; the flag then says so."""
    texts = [" ".join(random.Random(i).choices(["thed", "dede", "abet", "cathe", "hadeb"], k=4000)) for i in range(20)]
    model = _model(tokens.UNIGRAM, True, True)
    ids, _, agrees = tokens.encode(pa.array(texts), model)
    wanted = SentencePieceProcessor(model_proto=model).encode(texts)
    assert agrees.to_pylist() == [a == b for a, b in zip(ids.to_pylist(), wanted)]
