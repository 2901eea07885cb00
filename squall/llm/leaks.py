"""Find benchmark items inside documents, also with some characters changed.

A copy of an item with at most e edits shares at least m - q + 1 - q * e of
the item's m - q + 1 character q-grams, and all of these lie within e + 1
neighbouring diagonals (place in the document minus place in the item).  Shared q-grams are
counted in overlapping bands of diagonals; only bands that reach the bound
are aligned, many at a time.  Letters, digits and all characters beyond ASCII count; case, spaces and
punctuation don't.  Items shorter than a q-gram have to stand there exactly, as whole words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.llm.rolling import gram_hashes, joined, pieces
from squall.sources.tables import read_table

Q = 8
EDIT_SHARE = 0.08
BLOCK_BYTES = 8 << 20
BITS = np.uint64((1 << 22) - 1)
# Shared q-grams, and cells of alignments, that are held at once.
HITS, CELLS = 1 << 20, 1 << 18

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEPT = np.zeros(256, bool)
_KEPT[48:58] = _KEPT[65:91] = _KEPT[97:123] = _KEPT[128:] = True


@lru_cache(maxsize=1)
def _folds() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of each code point's caseless form (0 where it is its own), these forms in UTF-8, and their lengths.

    Letters go through their capitals, so that a text and its copy in capitals
    agree also where capitals tell less: ß and SS, ς and σ, ı and i.
    """
    forms, row = [b""], np.zeros(0x20000, np.int64)  # no letter beyond the first two planes has case
    for code in range(128, len(row)):
        form = "i" if code == 0x130 else chr(code).upper().casefold()
        if form != chr(code):
            row[code] = len(forms)
            forms.append(form.encode())
    size = np.array([len(f) for f in forms])
    return row, np.frombuffer(b"".join(f.ljust(size.max(), b"\0") for f in forms), np.uint8).reshape(len(forms), -1), size


def _caseless(letters: np.ndarray, where: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The letters with characters beyond ASCII in their caseless forms, and where each one's source starts and ends."""
    ends = where + 1
    rows, forms, sizes = _folds()
    lead = np.flatnonzero(letters >= 0xC2)
    first = letters[lead]
    size = 2 + (first >= 0xE0) + (first >= 0xF0)
    code, valid = first & (0x7F >> size), np.ones(len(lead), bool)
    padded = np.append(letters, np.zeros(3, np.uint8))
    for nth in (1, 2, 3):
        byte, inside = padded[lead + nth], size > nth
        code = np.where(inside, code << 6 | byte & 0x3F, code)
        valid &= ~inside | (byte & 0xC0 == 0x80)
    row = np.where(valid & (code < len(rows)), rows[np.minimum(code, len(rows) - 1)], 0)
    lead, size, row = lead[row > 0], size[row > 0], row[row > 0]
    new = sizes[row]
    if (new != size).any():
        count = np.ones(len(letters), np.int64)
        at, old = lead[new != size], size[new != size]
        count[at] = new[new != size]
        for nth in (1, 2, 3):
            count[at[old > nth] + nth] = 0
        ends[at] = ends[at + old - 1]
        source = np.repeat(np.arange(len(letters)), count)
        letters, where, ends = letters[source], where[source], ends[source]
        lead = (np.cumsum(count) - count)[lead]
    for nth in range(forms.shape[1]):
        held = new > nth
        letters[lead[held] + nth] = forms[row[held], nth]
    return letters, where, ends


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The characters that count, where each starts and ends, and the offsets of the texts in them and in bytes."""
    data, offsets = joined(texts)
    where = np.flatnonzero(_KEPT[data])
    letters, where, ends = _caseless(_LOWER[data[where]], where)
    return letters, where, ends, np.searchsorted(where, offsets), offsets


def edit_budget(length: int, q: int = Q, share: float = EDIT_SHARE) -> int:
    """The edits allowed in an item: a share of its length, as far as one shared q-gram is still certain."""
    return max(0, min(int(share * length), (length - q) // q))


def _word_starts(where: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether a word begins at each letter, and one more that is true: after the last one."""
    starts = np.ones(len(where) + 1, bool)
    # Letters of one source character, such as the two of a sharp s in capitals, share its place.
    starts[1:-1] = where[1:] > ends[:-1]
    starts[bounds] = True
    return starts


class Items:
    """The q-grams of a block of benchmark items, ready for look-up."""

    def __init__(self, ids: list, texts: pa.Array, q: int = Q, share: float = EDIT_SHARE):
        letters, where, ends, bounds, _ = _letters(texts)
        self.ids, self.letters = ids, [letters[a:b] for a, b in zip(bounds, bounds[1:])]
        size = np.diff(bounds)
        edits = np.array([edit_budget(n, q, share) for n in size], np.int64)
        self.q, self.edits, self.width = q, edits, edits + 1
        self.least = np.maximum(1, size - q + 1 - q * edits)
        grams = gram_hashes(letters, q)
        item = np.searchsorted(bounds, np.arange(len(grams)), "right") - 1
        place = np.arange(len(grams)) - bounds[item]
        inside = place + q <= size[item]
        order = np.argsort(grams[inside], kind="stable")
        self.grams, self.item, self.place = grams[inside][order], item[inside][order], place[inside][order]
        # Postings by q-gram and item, so that those of some items only can be looked up.
        self.rank = np.cumsum(np.diff(self.grams, prepend=self.grams[:1]) != 0)
        self.key = self.rank * len(ids) + self.item
        self.seen = np.zeros(int(BITS) + 1, bool)
        self.seen[self.grams & BITS] = True
        starts = _word_starts(where, ends, bounds)
        self.short = [(i, starts[a : b + 1]) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if 0 < b - a < q]

    def find_short(self, letters: np.ndarray, where: np.ndarray, ends: np.ndarray, bounds: np.ndarray, offsets: np.ndarray,
                   ) -> Iterator[tuple[int, int, int, int, int]]:
        """The places of items shorter than a q-gram: the same letters in the same words."""
        starts = _word_starts(where, ends, bounds) if self.short else None
        grams = {size: gram_hashes(letters, size) for size in {len(self.letters[i]) for i, _ in self.short}}
        for item, words in self.short:
            size = len(self.letters[item])
            at = np.flatnonzero(grams[size] == gram_hashes(self.letters[item], size)[0])
            for nth, begins in enumerate(words):
                at = at[starts[at + nth] == begins]
            row = np.searchsorted(bounds, at, "right") - 1
            inside = at + size <= bounds[row + 1]
            for r, a in zip(row[inside].tolist(), at[inside].tolist()):
                yield r, item, 0, int(where[a] - offsets[r]), int(ends[a + size - 1] - offsets[r])

    def _shared(self, at: np.ndarray, row: np.ndarray, low: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Place, row and posting of all shared q-grams, about ``HITS`` at a time; those of one row and item stay together."""
        upto = np.concatenate([[0], np.cumsum(count)])
        first = 0
        while first < len(at):
            last = int(np.searchsorted(upto, upto[first] + HITS, "right")) - 1
            last = int(np.searchsorted(row, row[last], "left")) if last < len(at) else last
            last = last if last > first else int(np.searchsorted(row, row[first], "right"))
            some = slice(first, last)
            # A row with more than that is looked up for some of the items at a time.
            parts = -(-int(upto[last] - upto[first]) // HITS)
            base = self.rank[low[some]] * len(self.ids)
            cuts = np.linspace(0, len(self.ids), parts + 1).astype(np.int64)
            for a, b in zip(cuts, cuts[1:]):
                begin = np.searchsorted(self.key, base + a)
                size = np.searchsorted(self.key, base + b) - begin
                nth = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
                yield np.repeat(at[some], size), np.repeat(row[some], size), nth
            first = last

    def _bands(self, at: np.ndarray, row: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """Row, item and band of diagonals wherever enough q-grams are shared."""
        item = self.item[nth]
        # Few hits are no copy, whatever their diagonals.
        pair = row * len(self.ids) + item
        _, back, total = np.unique(pair, return_inverse=True, return_counts=True)
        enough = total[back] >= self.least[item]
        at, row, item, nth = at[enough], row[enough], item[enough], nth[enough]
        band = (at - self.place[nth]) // self.width[item]
        keys = np.stack([np.tile(row, 2), np.tile(item, 2), np.concatenate([band, band - 1])])
        keys = keys[:, np.lexsort(keys[::-1])]
        first = np.flatnonzero(np.concatenate([[keys.shape[1] > 0], (keys[:, 1:] != keys[:, :-1]).any(0)]))
        votes = np.diff(np.append(first, keys.shape[1]))
        return keys[:, first[votes >= self.least[keys[1, first]]]]

    def _may_align(self, letters: np.ndarray, bounds: np.ndarray, row: np.ndarray, item: np.ndarray, band: np.ndarray) -> np.ndarray:
        """Which bands may hold a copy within its budget, in order; ``align`` then looks at these alone.

        All bands advance together by one letter of their items, and leave once their costs are too high.
        """
        size = np.array([len(x) for x in self.letters], np.int64)
        order, kept, first = np.argsort(size[item], kind="stable")[::-1], [np.zeros(0, np.int64)], 0
        while first < len(order):
            longest = int(size[item[order[first]]])
            # The longest item has the most diagonals.
            edits = int(self.edits[item[order[first]]])
            shifts = 4 * edits + 3
            some = order[first : first + max(1, CELLS // (longest + shifts))]
            first += len(some)
            begin = np.maximum(bounds[row[some]], band[some] * self.width[item[some]])
            kept.append(some[_affordable([self.letters[i] for i in item[some]], letters, begin, bounds[row[some] + 1],
                                         self.edits[item[some]], edits)])
        return np.sort(np.concatenate(kept))

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Row, item, distance, and first and end byte of each copy, once each."""
        letters, where, ends, bounds, offsets = _letters(texts)
        yield from self.find_short(letters, where, ends, bounds, offsets)
        grams = gram_hashes(letters, self.q)
        at = np.flatnonzero(self.seen[grams & BITS])
        low = np.searchsorted(self.grams, grams[at], "left")
        count = np.searchsorted(self.grams, grams[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        row = np.searchsorted(bounds, at, "right") - 1
        inside = at + self.q <= bounds[row + 1]
        at, row, low, count = at[inside], row[inside], low[inside], count[inside]
        bands = [self._bands(*part) for part in self._shared(at, row, low, count)]
        keys = np.concatenate([np.zeros((3, 0), np.int64), *bands], 1)
        keys = keys[:, self._may_align(letters, bounds, *keys)]
        told = set()
        for r, i, b in keys.T.tolist():
            item_letters, width = self.letters[i], int(self.width[i])
            start = max(int(bounds[r]), b * width)
            region = letters[start : min(int(bounds[r + 1]), (b + 2) * width + len(item_letters) + width)]
            found = align(item_letters, region, int(self.edits[i]), 2 * width)
            if found:
                distance, first_letter, end_letter = found
                span = (int(where[start + first_letter] - offsets[r]), int(ends[start + end_letter - 1] - offsets[r]))
                if (r, i, span) not in told:
                    told.add((r, i, span))
                    yield r, i, distance, *span


def _affordable(items: list[np.ndarray], letters: np.ndarray, begin: np.ndarray, end: np.ndarray, edits: np.ndarray,
                most: int) -> np.ndarray:
    """Places of the items that some part of ``letters`` from ``begin`` on may match with at most ``edits`` edits.

    ``most`` is the largest budget.  A column holds an item's costs by diagonal, less the diagonal's
    number, which makes skipped letters of the text free.
    """
    sizes = np.array([len(x) for x in items])
    shifts = 4 * most + 3
    wanted = np.zeros((sizes.max(), len(items)), np.uint8)
    for nth, item in enumerate(items):
        wanted[: len(item), nth] = item
    at = begin + np.arange(-most, len(wanted) + shifts - most)[:, None]
    region = np.where((at >= begin) & (at < end), letters[np.clip(at, 0, len(letters) - 1)], 0xFF)  # no letter in UTF-8
    number = np.arange(shifts)[:, None]
    shift, starts = number - most, 2 * (edits + 1)
    far = len(wanted) + shifts
    kind = np.int16 if 3 * far < 1 << 15 else np.int32
    cost = (np.where(shift < 0, far, np.maximum(0, shift - starts)) - number).astype(kind)
    number, left, found = number.astype(kind), np.arange(len(items)), []
    for i in range(len(wanted)):
        step = cost + (region[i : i + shifts] != wanted[i])
        np.minimum(step[:-1], cost[1:] + kind(2), out=step[:-1])
        cost = np.minimum.accumulate(step, 0)
        ends = sizes[left] == i + 1
        if i % 8 == 7 or ends.any():
            open_ = (cost + number).min(0) <= edits[left]
            found.append(left[open_ & ends])
            open_ &= ~ends
            if not open_.all():
                left, cost, region, wanted = left[open_], cost[:, open_], region[:, open_], wanted[:, open_]
            if not len(left):
                break
    return np.concatenate(found)


def align(item: np.ndarray, region: np.ndarray, edits: int, starts: int) -> tuple[int, int, int] | None:
    """Distance, start and end of the best copy of ``item`` in ``region`` with at most ``edits`` edits.

    Copies start within the first ``starts`` characters, so only diagonals from
    ``-edits`` to ``starts + edits`` are filled in.
    """
    exact = region.tobytes().find(item.tobytes())
    if exact >= 0:
        return 0, exact, exact + len(item)
    if not edits:
        return None
    forward = _banded(item, region, edits, starts)
    if forward is None:
        return None
    distance, end = forward
    back = _banded(item[::-1], region[:end][::-1], edits, 0)
    return distance, end - back[1] if back else max(0, end - len(item)), end


def _banded(item: np.ndarray, region: np.ndarray, edits: int, starts: int) -> tuple[int, int] | None:
    """Least distance and the end of the region's part that has it; the part starts at 0 to ``starts``."""
    far = len(item) + len(region) + 1
    shift = np.arange(-edits, starts + edits + 1)
    padded = np.concatenate([np.full(edits, 256, np.int16), region.astype(np.int16),
                             np.full(len(item) + starts + edits + 1, 256, np.int16)])
    cost = np.where((shift >= 0) & (shift <= starts), 0, np.where(shift > starts, shift - starts, far))
    for i, letter in enumerate(item):
        end = i + 1 + shift
        step = cost + (padded[i : i + len(shift)] != letter)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        step = np.where((end >= 0) & (end <= len(region)), step, far)
        cost = np.minimum.accumulate(step - shift) + shift
        cost = np.where((end >= 0) & (end <= len(region)), cost, far)
        if i % 16 == 15 and cost.min() > edits:
            return None  # costs never fall again
    best = int(np.argmin(cost))
    return (int(cost[best]), len(item) + int(shift[best])) if cost[best] <= edits else None


def _finder(items: Items) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = list(items.find(batch.column("text")))
            if found:
                row, item, *rest = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(row)), pa.array([items.ids[i] for i in item], pa.int64()),
                     *[pa.array(x, pa.int64()) for x in rest]], ["id", "item_id", "edits", "start_byte", "end_byte"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row for each copy of a benchmark item (item_id, text) in a document: id, item, edits and place in bytes.

    Null and empty texts hold nothing.  Items with fewer than ``Q`` characters that count match
    the same whole words only; items without any match nothing.  The benchmark is
    compared in blocks of bounded size, so that no task holds all of a large one.
    """
    blocks = -(-(benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // BLOCK_BYTES)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, item_id long, edits long, start_byte long, end_byte long"
    out = None
    for block in range(blocks):
        table = (benchmark.where(F.col("text").isNotNull() & (F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block))
                 .select("item_id", "text").distinct().toArrow())
        items = Items(table["item_id"].to_pylist(), table["text"].combine_chunks())
        part = rows.mapInArrow(_finder(items), schema)
        out = part if out is None else out.unionAll(part)
    return out.withColumnRenamed("id", id_col)


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every copy of a benchmark item in the documents."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
