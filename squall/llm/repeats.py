"""Remove passages that an earlier document has already, keeping the first copy.

Every string of ``length`` bytes belongs to the anchor in it: its n-gram with the
smallest hash.  Equal strings have equal anchors, so anchors deal the suffixes
out to tasks.  A first round finds the anchors that more than one document has.
In a second one, each task puts its share of the suffixes in order.  The nearest
suffixes of smaller documents before and after each one give its longest previous factor;
where that reaches ``length`` bytes, the string goes.

Documents are packed into slices of a few megabytes that travel as one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.rolling import gram_hashes, joined, mixed, pieces
from squall.llm.store import written
from squall.sources.tables import read_table

LENGTH = 50
GRAM = 20
SLICE_BYTES = 4 << 20
# Windows hashed at once; their arrays stay in the processor's cache.
CHUNK = 1 << 16
# Bytes of text for each task of the two rounds.
ANCHOR_BYTES, SUFFIX_BYTES = 32 << 20, 4 << 20
# An anchor that more slices have than this is dealt out anew, every
# FEW of its strings by what they have in common.
COMMON_SLICES, FEW = 64, 4

_LOW = np.uint64(0xFFFFFFFF)
_ZSTD = pa.Codec("zstd", compression_level=1)
SLICE = "ids binary, known binary, sizes binary, text binary, n_bytes long"


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes, its length ahead."""
    raw = np.ascontiguousarray(values).tobytes()
    return len(raw).to_bytes(8, "little") + _ZSTD.compress(raw, asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(_ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True), kind)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed slices of the rows' ids (and whether each is known) and texts."""
    held, size = [], 0

    def packed() -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks()
        data, offsets = joined(rows["text"].combine_chunks())
        values = [pack(rows["id"].fill_null(0).to_numpy()), pack(rows["id"].is_valid().to_numpy()),
                  pack(np.diff(offsets)), pack(data)]
        return pa.RecordBatch.from_arrays([*[pa.array([v], pa.binary()) for v in values], pa.array([len(data)], pa.int64())],
                                          ["ids", "known", "sizes", "text", "n_bytes"])

    for batch in pieces(batches, "text", SLICE_BYTES // 4):
        held.append(batch)
        size += batch.column("text").nbytes
        if size >= SLICE_BYTES:
            yield packed()
            held, size = [], 0
    if held:
        yield packed()


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def anchors(data: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings that share an anchor: its hash and place, and where the first and last string start."""
    ends = np.cumsum(sizes)
    out = []
    for begin in range(0, len(data) - length + 1, CHUNK):
        part = data[begin : begin + CHUNK + length - 1]
        hashes = gram_hashes(part, GRAM)
        place = _least((hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64), length - GRAM + 1) & _LOW
        start = np.arange(begin, begin + len(place))
        low, high = np.searchsorted(ends, [begin, begin + len(part)])
        whole = np.ones(len(place), bool)
        for end in ends[low : high + 1]:
            whole[max(0, end - length + 1 - begin) : max(0, end - begin)] = False
        place, start = place[whole].astype(np.int64), start[whole]
        if len(start):
            new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)]))
            last = np.append(new[1:], len(start)) - 1
            out.append((mixed(hashes[place[new]]), place[new] + begin, start[new], start[last]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)


def _dealt(hashes: np.ndarray, tasks: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts the hashes of one task together, and the task of each."""
    task = ((hashes >> np.uint64(32)) % np.uint64(tasks)).astype(np.int32)
    return np.argsort(task, kind="stable"), task


def _groups(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """First and end of each run of equal values."""
    if len(values):
        cuts = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(values)])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else schema.empty_table().columns, schema=schema)


ASKED = pa.schema([("task", pa.int32()), ("slice", pa.int64()), ("hashes", pa.binary()), ("several", pa.binary())])
SHARED = pa.schema([("slice", pa.int64()), ("hashes", pa.binary()), ("common", pa.binary())])
SUFFIXES = pa.schema([("task", pa.int32()), ("slice", pa.int64()), ("ids", pa.binary()), ("starts", pa.binary()),
                      ("sizes", pa.binary()), ("text", pa.binary()), ("gone", pa.binary())])
GONE = pa.schema([("slice", pa.int64()), ("gone", pa.binary())])


def _sql(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {({'int32': 'int', 'int64': 'long'}).get(str(f.type), str(f.type))}" for f in schema)


def _read(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return unpack(row["text"], np.uint8), unpack(row["sizes"], np.int64), unpack(row["ids"], np.int64), unpack(row["known"], bool)


def _anchors_of_slices(length: int, tasks: int):
    """For each slice and task: the anchors' hashes, and whether several documents of the slice have each."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                data, sizes, ids, known = _read(row)
                hashes, _, start, _ = anchors(data, sizes, length)
                owner = np.searchsorted(np.cumsum(sizes), start, "right")
                hashes, owner = hashes[known[owner]], ids[owner[known[owner]]]
                order = np.argsort(hashes, kind="stable")
                hashes, owner = hashes[order], owner[order]
                first = np.flatnonzero(np.concatenate([[len(hashes) > 0], hashes[1:] != hashes[:-1]])[: len(hashes)])
                several = np.minimum.reduceat(owner, first) != np.maximum.reduceat(owner, first) if len(first) else first > 0
                hashes = hashes[first]
                order, task = _dealt(hashes, tasks)
                short = (hashes & _LOW).astype(np.uint32)[order]
                rows = [(task[order[a]], row["slice"], pack(short[a:b]), pack(several[order[a:b]])) for a, b in _groups(task[order])]
                yield from _table(rows, ASKED).to_batches()

    return run


def _shared(key: tuple, group: pa.Table) -> pa.Table:
    """Each slice's anchors that more than one document has, and which of them are common."""
    rows = group.to_pylist()
    parts = [unpack(r["hashes"], np.uint32) for r in rows]
    several = np.concatenate([unpack(r["several"], bool) for r in rows])
    _, place, slices = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = (slices[place] > 1) | (np.bincount(place, several)[place] > 0)
    common = slices[place] > COMMON_SLICES
    out, at = [], 0
    for row, part in zip(rows, parts):
        kept = np.flatnonzero(shared[at : at + len(part)])
        if len(kept):
            codes = part[kept].astype(np.uint64) | np.uint64(key[0].as_py() << 32)
            out.append((row["slice"], pack(codes), pack(common[at + kept])))
        at += len(part)
    return _table(out, SHARED)


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after another."""
    return np.repeat(first - (np.cumsum(length) - length), length) + np.arange(length.sum())


def _split_common(hashes, place, start, last, common, data, length):
    """Cut the runs of common anchors every ``FEW`` strings, and deal each part by the bytes that all its strings have."""
    gap = place[common] - last[common]
    cuts = (place[common] - start[common]) // FEW - gap // FEW + 1
    part = np.repeat(np.flatnonzero(common), cuts)
    near = np.repeat(gap // FEW, cuts) + _ranges(np.zeros(len(cuts), np.int64), cuts)
    # Part n holds the strings that start FEW * n to FEW * n + FEW - 1 bytes before the anchor.
    first = np.maximum(place[part] - FEW * near - FEW + 1, start[part])
    end = np.minimum(place[part] - FEW * near, last[part])
    core = place[part] - FEW * near
    inner = gram_hashes_at(data, core, length - FEW + 1)
    rest = ~common
    joined_ = lambda a, b: np.concatenate([a[rest], b])
    return joined_(hashes, mixed(inner + near.astype(np.uint64))), joined_(start, first), joined_(last, end)


def gram_hashes_at(data: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes from each start on."""
    out = np.zeros(len(start), np.uint64)
    for i in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + data[np.minimum(start + i, len(data) - 1)] + np.uint64(1)
    return mixed(out)


def _suffixes_of_slices(length: int, tasks: int):
    """For each slice and task: the strings to put in order, with their documents; and what the slice itself shows to be gone."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                data, sizes, ids, known = _read(row)
                hashes, place, start, last = anchors(data, sizes, length)
                shared = np.concatenate([unpack(x, np.uint64) for x in row["hashes"]])
                common = shared[np.concatenate([unpack(x, bool) for x in row["common"]])]
                owner = np.searchsorted(np.cumsum(sizes), start, "right")
                code = (hashes >> np.uint64(32)) % np.uint64(row["anchor_tasks"]) << np.uint64(32) | hashes & _LOW
                kept = np.isin(code, shared) & known[owner]
                hashes, place, start, last, code = hashes[kept], place[kept], start[kept], last[kept], code[kept]
                hashes, start, last = _split_common(hashes, place, start, last, np.isin(code, common), data, length)
                owner = ids[np.searchsorted(np.cumsum(sizes), start, "right")]
                # Of equal runs in a slice, only the first document's travel; later ones are gone.
                ends = gram_hashes_at(data, start, length) * np.uint64(3) + gram_hashes_at(data, last, length)
                same = mixed(ends + (last - start).astype(np.uint64)) ^ hashes
                order = np.lexsort([owner, same])
                new = np.concatenate([[True], same[order[1:]] != same[order[:-1]]])[: len(order)]
                least = owner[order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]]
                later = np.zeros(len(order), bool)
                later[order] = owner[order] > least
                gone = np.stack([start[later], last[later]], 1) if later.any() else np.zeros((0, 2), np.int64)
                rows = [(row["slice"] % tasks, row["slice"], None, None, None, None, pack(gone))] if len(gone) else []
                hashes, start, last, owner = hashes[~later], start[~later], last[~later], owner[~later]
                order, task = _dealt(hashes, tasks)
                for a, b in _groups(task[order]):
                    own = np.sort(order[a:b])
                    size = last[own] - start[own] + length
                    rows.append((task[own[0]], row["slice"], pack(owner[own]), pack(start[own]), pack(size.astype(np.uint32)),
                                 pack(data[_ranges(start[own], size)]), None))
                yield from _table(rows, SUFFIXES).to_batches()

    return run


def previous_factors(suffixes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For strings in the rows of ``suffixes``: how many first bytes each shares with a string of a smaller owner, at most.

    In suffix order, the longest such string is the nearest one with a smaller owner, before or after;
    what lies between shares at least as much with both.
    """
    width = suffixes.shape[1]
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{width}").ravel(), kind="stable")
    if not len(order):
        return np.zeros(0, np.int64)
    texts, owner = suffixes[order], owner[order]
    differ = texts[1:] != texts[:-1]
    common = np.where(differ.any(1), differ.argmax(1), width)
    out = np.empty(len(order), np.int64)
    out[order] = np.maximum(_shared_before(owner, common), _shared_before(owner[::-1], common[::-1])[::-1])
    return out


def _shared_before(owner: np.ndarray, common: np.ndarray) -> np.ndarray:
    """What each string shares with the nearest one before it that has a smaller owner; 0 without one.

    ``common`` is what neighbours share.  Each string first looks at its neighbour.  If that one's owner isn't smaller, it goes on to where the neighbour
    has got to, which all strings do at once, so the steps double.
    """
    at = np.arange(-1, len(owner) - 1)
    shared = np.concatenate([[0], common])
    going = np.flatnonzero(at >= 0)
    going = going[owner[at[going]] >= owner[going]]
    while len(going):
        via = at[going]
        shared[going] = np.minimum(shared[going], shared[via])
        at[going] = at[via]
        # Nothing shared, or no string left before: the answer is 0.
        going = going[(at[going] >= 0) & (shared[going] > 0)]
        going = going[owner[at[going]] >= owner[going]]
    return np.where(at >= 0, shared, 0)


def _gone(length: int):
    def run(key: tuple, group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        out = [(r["slice"], r["gone"]) for r in rows if r["gone"] is not None]
        rows = [r for r in rows if r["gone"] is None]
        if rows:
            text = np.concatenate([unpack(r["text"], np.uint8) for r in rows])
            sizes = [unpack(r["sizes"], np.uint32).astype(np.int64) for r in rows]
            size = np.concatenate(sizes)
            strings = size - length + 1
            place = _ranges(np.cumsum(size) - size, strings)
            owner = np.repeat(np.concatenate([unpack(r["ids"], np.int64) for r in rows]), strings)
            found = previous_factors(np.lib.stride_tricks.sliding_window_view(text, length)[place], owner) == length
            start = _ranges(np.concatenate([unpack(r["starts"], np.int64) for r in rows]), strings)
            upto = np.cumsum([0, *[int((s - length + 1).sum()) for s in sizes]])
            for row, a, b in zip(rows, upto, upto[1:]):
                there = start[a:b][found[a:b]]
                if len(there):
                    new = np.flatnonzero(np.concatenate([[True], there[1:] != there[:-1] + 1]))
                    out.append((row["slice"], pack(np.stack([there[new], there[np.append(new[1:], len(there)) - 1]], 1))))
        return _table(out, GONE)

    return run


def _without(length: int):
    """The rows of each slice with the spans that go and the bytes that stay."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                data, sizes, ids, known = _read(row)
                change = np.zeros(len(data) + 1, np.int32)
                for packed in row["gone"] or []:
                    first, last = unpack(packed, np.int64).reshape(-1, 2).T
                    np.add.at(change, first, 1)
                    np.add.at(change, last + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                ends = np.cumsum(sizes)
                edge = np.zeros(len(data) + 1, bool)
                edge[ends - sizes] = edge[ends] = True
                before = np.concatenate([[False], gone[:-1]])
                opens = np.flatnonzero(gone & (~before | edge[:-1]))
                closes = np.flatnonzero(gone & (np.concatenate([~gone[1:], [True]]) | edge[1:])) + 1
                bound = np.searchsorted(opens, np.append(ends - sizes, len(data)))
                base = np.repeat(ends - sizes, np.diff(bound))
                spans = pa.StructArray.from_arrays([pa.array(opens - base), pa.array(closes - base)], ["start", "end"])
                stays = np.concatenate([[0], np.cumsum(~gone)])
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [
                    None, pa.py_buffer(stays[np.append(0, ends)].astype(np.int64)), pa.py_buffer(data[~gone])])
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64(), mask=~known), pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(bound, pa.int32()), spans), kept.cast(pa.binary()),
                ], ["id", "n_bytes", "spans", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, n_bytes, the removed spans (start and end in bytes) and the bytes kept.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a row with a
    smaller id.  Null texts are empty.  Rows with a null id have no order:
    they stay whole and remove nothing.  Rows that share an id don't remove each other's text.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    slices = written(rows.mapInArrow(_slices, SLICE).withColumn("slice", F.monotonically_increasing_id()), "slices", "none")
    total = slices.agg(F.sum("n_bytes")).first()[0] or 0
    anchor_tasks, suffix_tasks = (-(-max(1, total) // size) for size in (ANCHOR_BYTES, SUFFIX_BYTES))
    texts = slices.select("slice", "ids", "known", "sizes", "text")

    asked = texts.mapInArrow(_anchors_of_slices(length, anchor_tasks), _sql(ASKED))
    shared = written(asked.groupBy("task").applyInArrow(_shared, _sql(SHARED)), "shared-anchors", "none")
    per_slice = (shared.groupBy("slice").agg(F.collect_list("hashes").alias("hashes"), F.collect_list("common").alias("common"))
                 .withColumn("anchor_tasks", F.lit(anchor_tasks)))

    suffixes = texts.join(per_slice, "slice").mapInArrow(_suffixes_of_slices(length, suffix_tasks), _sql(SUFFIXES))
    gone = written(suffixes.groupBy("task").applyInArrow(_gone(length), _sql(GONE)), "repeats", "none")
    spans = gone.groupBy("slice").agg(F.collect_list("gone").alias("gone"))
    out = texts.join(spans, "slice", "left").mapInArrow(
        _without(length), "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    return out.withColumnRenamed("id", id_col)


def strip_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document without the passages of 50 bytes and more that earlier ones have."""
    out = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda sum_, s: sum_ + s["end"] - s["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))
