"""Encode texts with a SentencePiece model through the tokenizers library.

The model file is a protobuf message.  Its pieces, scores and normaliser are
read here and rebuilt as a ``Tokenizer``, which encodes whole batches on
several threads.  Every batch is decoded again, and its ids are compared with
those of the SentencePiece library itself.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from squall.llm.rolling import pieces
from squall.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
PRIVATE = 0x100000
BATCH_BYTES = 6 << 20
UNITS_AT_ONCE = 1 << 14
THREADS = 2
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)


def fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message: integers for varints, bytes for the rest."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        if kind not in (1, 2, 5):
            raise ValueError(f"wire type {kind} is not part of a model file")
        size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
        yield tag >> 3, message[at : at + size]
        at += size


@dataclass
class Model:
    """What a SentencePiece model file says; defaults are those of the format."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_dummy_prefix: bool = True
    remove_extra_whitespaces: bool = True
    escape_whitespaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> Model:
        out = cls()
        for number, value in fields(data):
            if number == 1:
                piece = {1: b"", 2: b"\0" * 4, 3: NORMAL} | dict(fields(value))
                out.pieces.append((piece[1].decode("utf-8"), struct.unpack("<f", piece[2])[0], piece[3]))
            elif number == 2:
                spec = dict(fields(value))
                out.kind, out.byte_fallback = spec.get(3, UNIGRAM), bool(spec.get(35, 0))
            elif number == 3:
                spec = dict(fields(value))
                out.charsmap = spec.get(2, b"")
                out.add_dummy_prefix, out.remove_extra_whitespaces, out.escape_whitespaces = (
                    bool(spec.get(n, 1)) for n in (3, 4, 5))
        return out


def merges(model: Model) -> list[tuple[str, str]]:
    """Pairs of pieces in the order in which they merge: by the score of what they make, best first."""
    known = {p for p, _, kind in model.pieces if kind == NORMAL}
    made = sorted((-score, nth, p) for nth, (p, score, kind) in enumerate(model.pieces) if kind == NORMAL and len(p) > 1)
    return [(p[:i], p[i:]) for _, _, p in made for i in range(1, len(p)) if p[:i] in known and p[i:] in known]


def scores(model: Model) -> list[tuple[str, float]]:
    """The pieces of a unigram model as its search for the best path should see them.

    Symbols that the user defined cost next to nothing, so that they win over
    ordinary pieces.  Control pieces never stand for text: a space keeps them from
    matching, since texts have none left once spaces are escaped.
    """
    best = max([0.0, *(s for _, s, kind in model.pieces if kind == NORMAL)])
    hidden = " " if model.escape_whitespaces else ""
    return [(p, len(p.encode()) * best - 0.1) if kind == USER_DEFINED else
            (hidden + p, s) if kind in (UNKNOWN, CONTROL, UNUSED) else (p, s) for p, s, kind in model.pieces]


def build(model: Model) -> Tokenizer:
    """The tokenizer that a model file describes."""
    unknown = next((i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN), None)
    # In BPE, symbols that the user defined never merge or split: a private character stands for each, the longest first.
    symbols = sorted((p for p, _, kind in model.pieces if kind == USER_DEFINED and model.kind == BPE), key=len, reverse=True)
    marks = {p: chr(PRIVATE + i) for i, p in enumerate(symbols)}
    if model.kind == UNIGRAM:
        backend = models.Unigram(scores(model), unk_id=unknown, byte_fallback=model.byte_fallback)
    elif model.kind == BPE:
        backend = models.BPE({marks.get(p, p): i for i, (p, _, _) in enumerate(model.pieces)}, merges(model), fuse_unk=True,
                             unk_token=None if unknown is None else model.pieces[unknown][0], byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"model type {model.kind} is neither unigram nor BPE")
    tokenizer = Tokenizer(backend)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.remove_extra_whitespaces:
        steps += [normalizers.Replace(Regex(r"\A +| +\z"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE if model.escape_whitespaces else " "))
    if model.escape_whitespaces:
        steps.append(normalizers.Replace(" ", SPACE))
    steps += [normalizers.Replace(p, mark) for p, mark in marks.items()]
    tokenizer.normalizer = normalizers.Sequence(steps)
    ordinary = [p for p, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)]
    if model.escape_whitespaces and not any(SPACE in p.lstrip(SPACE) for p in ordinary):
        # No piece goes on past a word's end, so words can be encoded one by one and remembered.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    tail = [decoders.Strip(" ", 1, 0)] if model.add_dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([*(decoders.Replace(mark, p) for p, mark in marks.items()), decoders.Replace(SPACE, " "),
                                           decoders.ByteFallback(), decoders.Fuse(), *tail])
    return tokenizer


@lru_cache(maxsize=2)
def _backends(data: bytes) -> tuple[Tokenizer, SentencePieceProcessor, bool]:
    """The rebuilt tokenizer, the SentencePiece library's own, and whether words can be encoded apart."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
    os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
    model = Model.parse(data)
    tokenizer = build(model)
    # Unigram scores add up over a whole text, where rounding can decide between equal paths, so words alone don't tell.
    apart = model.kind == BPE and tokenizer.pre_tokenizer is not None and model.add_dummy_prefix and not model.charsmap
    return tokenizer, SentencePieceProcessor(model_proto=data), apart and not any(k == USER_DEFINED for _, _, k in model.pieces)


def encode(texts: pa.Array, data: bytes) -> tuple[pa.ListArray, pa.Array, pa.Array]:
    """Ids of each text, whether they decode to it, and whether SentencePiece gives the same.

    Where words can be encoded apart, every distinct word of the batch is
    encoded, decoded and compared once.  Texts with runs of spaces or spaces at
    their ends are encoded whole, and so are all texts of unigram models.  There SentencePiece
    adds up scores in single precision, so that in a long text it may choose another of two equally good paths.
    """
    tokenizer, library, apart = _backends(data)
    pc = pa.compute
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    whole = pa.LargeListArray.from_arrays(pa.array(range(len(texts) + 1), pa.int64()), texts)
    if apart:
        odd = pc.match_substring_regex(texts, f"^ |  | $|{SPACE}")
        split = pc.split_pattern(texts, " ").cast(whole.type)
        pick = pc.if_else(odd, pa.array(range(len(texts), 2 * len(texts)), pa.int64()), pa.array(range(len(texts)), pa.int64()))
        whole = pa.concat_arrays([split, whole]).take(pick)
    units = whole.flatten().dictionary_encode()
    ids, good, same = [], [], []
    for first in range(0, max(1, len(units.dictionary)), UNITS_AT_ONCE):
        distinct = units.dictionary.slice(first, UNITS_AT_ONCE).to_pylist()
        part = [e.ids for e in tokenizer.encode_batch_fast(distinct, add_special_tokens=False)]
        decoded = tokenizer.decode_batch(part, skip_special_tokens=False)
        ids.append(pa.array(part, pa.large_list(pa.int32())))
        good.append(pa.array([a == b for a, b in zip(decoded, distinct)], pa.bool_()))
        same.append(pa.array([a == b for a, b in zip(part, library.encode(distinct, num_threads=THREADS))], pa.bool_()))
    ids, good, same = (pa.concat_arrays(x) for x in (ids, good, same))
    per_unit = ids.take(units.indices)
    sizes = pc.list_value_length(per_unit).to_numpy(zero_copy_only=False)
    bounds = whole.offsets.to_numpy()
    bounds = bounds - bounds[0]
    totals = _running(sizes)[bounds]

    def every(flags: pa.Array) -> pa.Array:
        wrong = _running(~flags.take(units.indices).to_numpy(zero_copy_only=False))[bounds]
        return pa.array(wrong[1:] == wrong[:-1])

    return pa.ListArray.from_arrays(pa.array(totals, pa.int32()), per_unit.flatten()), every(good), every(same)


def _running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])


def encode_column(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's token ids, their number, and the two checks of ``encode``; a null text has no tokens."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", BATCH_BYTES):
            ids, decodes, agrees = encode(batch.column("text"), model)
            sizes = pa.compute.list_value_length(ids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, sizes, decodes, agrees],
                                             ["id", "token_ids", "n_tokens", "decodes", "agrees"])
            del ids, sizes
            pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>, n_tokens int, "
                               "decodes boolean, agrees boolean")
    return out.withColumnRenamed("id", id_col)


def decode_column(encoded: DataFrame, model: bytes, id_col: str = "doc_id") -> DataFrame:
    """The text of each row of token ids; null ids give an empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x or [] for x in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(_backends(model)[0].decode_batch(ids, skip_special_tokens=False), pa.string())],
                ["id", "text"])

    rows = encoded.select(F.col(id_col).alias("id"), "token_ids")
    return (rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string")
            .withColumnRenamed("id", id_col))


def read_model(folder: str | None = None, name: str = MODEL_FILE) -> bytes:
    """The bytes of a model file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of all documents."""
    return encode_column(read_table(spark, data_dir, "documents"), read_model())
