"""Score texts with an n-gram language model learned from the corpus itself.

Each word is predicted by interpolation: the maximum-likelihood estimate of the
longest n-gram is mixed with the estimate of the next shorter one, down to
smoothed single words.  How far a context is trusted depends on how often it was
seen: contexts fall into buckets by the power of two of their count, and each bucket
has its own weight.  The weights are learned by expectation-maximisation on
deleted counts, in which every document is predicted from all the others.

The texts are coded once, as places in a list of distinct words, in slices
of some megabytes.  A slice asks for the counts of its distinct n-grams; a task answers
for one range of n-gram hashes.  A slice sends one row to each task, so the rows
are few as long as slices are large.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.rolling import joined, mixed, pieces, word_hashes, word_spans
from squall.llm.store import written
from squall.sources.tables import read_table

ORDER = 2
SLICE_BYTES = 8 << 20
# N-grams that one task counts.
GRAMS_PER_TASK = 4 << 20
EM_ROUNDS = 60
# Likelihood ratios are gathered in bins of an eighth of a power of two, from 2**-64 to 2**64.
BINS_PER_OCTAVE, OCTAVES = 8, 64

_SPACE = [0x20, *range(0x09, 0x0E)]
_WORD = np.ones(256, bool)
_WORD[_SPACE] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
# Stands for the end of a text, and for what comes before its first word.
_END = np.uint64(0x5851F42D4C957F2D)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ZSTD = pa.Codec("zstd", compression_level=1)


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first all lowest bytes, then all second ones, and so on."""
    values = np.ascontiguousarray(values)
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(8, "little") + _ZSTD.compress(planes, asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    count, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(_ZSTD.decompress(data[8:], count * width, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, count).T).view(kind).ravel()


def _lists(values: pa.Array) -> pa.Array:
    """One list that holds all of ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", SLICE_BYTES):
        data, offsets = joined(batch.column("text"))
        data = _LOWER[data]
        start, end, first = word_spans(data, offsets, _WORD)
        size = np.diff(first)
        tokens = np.full(len(start) + len(size), _END)
        tokens[np.arange(len(start)) + np.repeat(np.arange(len(size)), size)] = word_hashes(data, start, end)
        words, codes = np.unique(tokens, return_inverse=True)
        yield pa.RecordBatch.from_arrays([
            _lists(batch.column("id")), _lists(batch.column("training")), pa.array([_pack(size + 1)]), pa.array([_pack(words)]),
            pa.array([_pack(codes.astype(np.uint32))]), pa.array([len(tokens)]),
        ], ["ids", "training", "sizes", "words", "codes", "n_tokens"])


@dataclass
class _Slice:
    """The tokens of some texts, and each one's n-gram of every length up to ``order``."""

    row: dict
    order: int
    grams: list[np.ndarray] = field(default_factory=list)
    places: list[np.ndarray] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.sizes = _unpack(self.row["sizes"], np.int64)
        self.training = np.array(self.row["training"], bool)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.nth = np.arange(len(self.text)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        words, codes = _unpack(self.row["words"], np.uint64), _unpack(self.row["codes"], np.uint32).astype(np.int64)
        self.grams, self.places = [words], [codes]
        tokens = np.append(words[codes], _END)  # the last one is met before the first text
        keys = tokens[:-1]
        for back in range(1, self.order):
            # An n-gram reaches back no further than to the mark before the text.
            before = np.where(self.nth >= back - 1, np.arange(len(keys)) - back, -1)
            keys = np.where(self.nth >= back - 1, mixed(keys * _STEP + tokens[before] + np.uint64(back)), keys)
            grams, places = np.unique(keys, return_inverse=True)
            self.grams.append(grams)
            self.places.append(places)

    def own(self, level: int) -> np.ndarray:
        """How often each token's n-gram stands in its own text."""
        pair = self.text * len(self.grams[level]) + self.places[level]
        _, place, count = np.unique(pair, return_inverse=True, return_counts=True)
        return count[place]

    def before(self, counts: np.ndarray, first: int | np.ndarray) -> np.ndarray:
        """For each token, the count of what stands before it, given the counts of the n-grams that end at each token."""
        return np.where(self.nth > 0, np.concatenate([[0], counts[:-1]])[: len(counts)], first)


def _ask(order: int, tasks: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                held = _Slice(row, order)
                counted = held.training[held.text]
                for level, (grams, places) in enumerate(zip(held.grams, held.places)):
                    counts = np.bincount(places[counted], minlength=len(grams)).astype(np.uint32)
                    bounds = np.searchsorted(_task_of(grams, tasks), np.arange(tasks + 1))
                    for task in np.flatnonzero(np.diff(bounds)):
                        a, b = bounds[task], bounds[task + 1]
                        yield pa.RecordBatch.from_pylist([{
                            "task": int(task), "slice": row["slice"], "level": level, "grams": _pack(grams[a:b]), "counts": _pack(counts[a:b]),
                        }], _ASKED)

    return run


def _task_of(grams: np.ndarray, tasks: int) -> np.ndarray:
    """The task that counts each n-gram; it rises with the hash."""
    return ((grams >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)).astype(np.int64)


_ASKED = pa.schema([("task", pa.int64()), ("slice", pa.int64()), ("level", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())])
_TOLD = pa.schema([("slice", pa.int64()), ("level", pa.int32()), ("task", pa.int64()), ("counts", pa.binary()), ("distinct", pa.int64()),
                   ("total", pa.int64())])
_TOLD_SQL = "slice long, level int, task long, counts binary, distinct long, total long"


def _tell(key: tuple, group: pa.Table) -> pa.Table:
    """The corpus's count of each n-gram that a slice asked for; and how many distinct ones there are, of how many in all."""
    out = []
    for level in sorted(set(group["level"].to_pylist())):
        rows = group.filter(pa.compute.equal(group["level"], level)).to_pylist()
        grams = [_unpack(r["grams"], np.uint64) for r in rows]
        known, place = np.unique(np.concatenate(grams), return_inverse=True)
        count = np.bincount(place, np.concatenate([_unpack(r["counts"], np.uint32) for r in rows]), len(known)).astype(np.int64)
        ends = np.cumsum([len(g) for g in grams])
        for row, end, own in zip(rows, ends, grams):
            out.append({"slice": row["slice"], "level": level, "task": row["task"], "counts": _pack(count[place[end - len(own) : end]])})
        out.append({"level": level, "distinct": int((count > 0).sum()), "total": int(count.sum())})
    return pa.Table.from_pylist(out, _TOLD)


@dataclass
class Mixture:
    """What all texts are scored with: the words counted in training, the distinct ones, and each level's weights by bucket."""

    tokens: int
    distinct: int
    weights: list[np.ndarray] = field(default_factory=list)

    def smoothed(self, count: np.ndarray, tokens: int | np.ndarray) -> np.ndarray:
        """The probability of single words: each counts half a time more, and so does one unseen word."""
        return (count + 0.5) / (tokens + 0.5 * (self.distinct + 1))


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for contexts that were never seen, else the number of binary digits of their count."""
    return np.where(context > 0, np.frexp(np.maximum(context, 1).astype(float))[1], 0)


def _estimates(held: _Slice, counts: list[np.ndarray], mixture: Mixture, deleted: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from 2 on: the tokens' buckets, their maximum-likelihood estimates and the mixed ones of the shorter length.

    After the lengths that have weights comes one more: its estimates are what the next weights are learned from.
    """
    own = lambda level: held.own(level) * held.training[held.text] if deleted else 0
    own_texts = held.training[held.text] * 1 if deleted else 0
    ends = counts[0][held.text.searchsorted(np.arange(len(held.sizes)), "right") - 1]  # how often a text ends
    first = np.repeat(ends, held.sizes) - own_texts
    count = counts[0] - own(0)
    below = mixture.smoothed(count, mixture.tokens - (np.repeat(held.sizes, held.sizes) * own_texts))
    for level in range(1, held.order):
        context = held.before(count, first)
        count = counts[level] - own(level)
        ratio = count / np.maximum(context, 1)
        bucket = _bucket(context)
        yield bucket, ratio, below
        if level > len(mixture.weights):
            return
        weight = mixture.weights[level - 1][bucket]
        below = weight * ratio + (1 - weight) * below
    yield np.zeros(0), np.zeros(0), below


def _counts(held: _Slice, row: dict) -> list[np.ndarray]:
    """Each token's n-gram counts in the corpus, by length."""
    parts = sorted(row["told"], key=lambda t: (t["level"], t["task"]))
    each = [np.concatenate([_unpack(t["counts"], np.int64) for t in parts if t["level"] == level]) for level in range(held.order)]
    return [count[place] for count, place in zip(each, held.places)]


def _gather(order: int, mixture: Mixture):
    """How often the training texts' tokens have each pair of bucket and likelihood ratio, for the first length without weights."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = 2 * OCTAVES * BINS_PER_OCTAVE + 2
        sums = np.zeros(65 * bins, np.int64)
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(len(batch))):
                held = _Slice(row, order)
                *_, (bucket, ratio, below) = _estimates(held, _counts(held, row), mixture, deleted=True)
                some = held.training[held.text] & (bucket > 0)
                ratio = ratio[some] / below[some]
                octave = np.clip(np.log2(np.maximum(ratio, 2.0**-OCTAVES)), -OCTAVES, OCTAVES)
                place = np.where(ratio > 0, 1 + np.rint((octave + OCTAVES) * BINS_PER_OCTAVE), 0).astype(np.int64)
                sums += np.bincount(bucket[some] * bins + place, minlength=len(sums))
        cells = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cells // bins), pa.array(cells % bins), pa.array(sums[cells])], ["bucket", "bin", "n"])

    return run


def fit_weights(bucket: np.ndarray, bin_: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Each bucket's weight for the longer estimate, by expectation-maximisation.

    A bucket without examples takes the weight of the next smaller one; contexts that were never seen have weight 0.
    """
    ratio = np.where(bin_ > 0, 2.0 ** ((bin_ - 1) / BINS_PER_OCTAVE - OCTAVES), 0.0)
    total = np.bincount(bucket, n, 65)
    weights = np.where(total > 0, 0.5, 0.0)
    for _ in range(EM_ROUNDS):
        longer = weights[bucket] * ratio
        share = longer / (longer + 1 - weights[bucket])
        weights = np.bincount(bucket, n * share, 65) / np.maximum(total, 1)
        weights = np.minimum(weights, 1 - 1e-6)  # what was never seen together stays possible
    learned = np.maximum.accumulate(np.where(total > 0, np.arange(65), 0))
    return weights[learned]


def _score(order: int, mixture: Mixture):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                held = _Slice(row, order)
                counts = _counts(held, row)
                *_, (_, _, mixed_) = _estimates(held, counts, mixture, deleted=False)
                first = np.cumsum(held.sizes) - held.sizes
                total = lambda values: pa.array(np.add.reduceat(values, first))
                yield pa.RecordBatch.from_arrays([
                    batch.column("ids")[i].values, pa.array(held.sizes), total((counts[0] > 0).astype(np.int64)),
                    total(np.log10(mixture.smoothed(counts[0], mixture.tokens))), total(np.log10(mixed_)),
                ], ["id", "n_tokens", "n_known", "word_score", "score"])

    return run


def score_texts(docs: DataFrame, training: Column, order: int = ORDER, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its log10 probability under a model of the rows for which ``training`` holds.

    Words stand between white space, with A-Z in lower case; each text closes with one more token, its end.
    Null and empty texts are that end alone.  ``n_known`` tokens occur in training, which has
    ``train_tokens`` tokens.  ``word_score`` is the log10 probability by single words, ``score`` that of the mixture
    of n-grams up to ``order`` words.  Rows keep their ids, null or repeated ones too.
    Without training rows, all words are equally likely.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    coded = rows.mapInArrow(_code, f"ids array<{kind}>, training array<boolean>, sizes binary, words binary, codes binary, n_tokens long")
    slices = written(coded.withColumn("slice", F.monotonically_increasing_id()), "coded-texts", "none")
    tokens = slices.agg(F.sum("n_tokens")).first()[0] or 0
    tasks = -(-max(1, tokens * order) // GRAMS_PER_TASK)

    asked = slices.mapInArrow(_ask(order, tasks), "task long, slice long, level int, grams binary, counts binary")
    told = written(asked.groupBy("task").applyInArrow(_tell, _TOLD_SQL), "counts", "none")
    size = told.where("slice is null and level = 0").agg(F.sum("total"), F.sum("distinct")).first()
    mixture = Mixture(size[0] or 0, size[1] or 0)
    per_slice = (told.where("slice is not null").groupBy("slice")
                 .agg(F.collect_list(F.struct("level", "task", "counts")).alias("told")))
    answered = slices.join(per_slice, "slice")

    for _ in range(1, order):
        cells = (answered.mapInArrow(_gather(order, mixture), "bucket long, bin long, n long")
                 .groupBy("bucket", "bin").agg(F.sum("n").alias("n")).toArrow())
        mixture.weights.append(fit_weights(*(cells[c].to_numpy() for c in ("bucket", "bin", "n"))))
    return (answered.mapInArrow(_score(order, mixture), f"id {kind}, n_tokens long, n_known long, word_score double, score double")
            .select(F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(mixture.tokens).cast("long").alias("train_tokens"),
                    "word_score", "score"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of all documents, by a model learned from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(read_table(spark, data_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", F.col("word_score").alias("base_score"), "score")
