"""Near copies and repeated passages against brute force over small tables."""

import random
import re

import numpy as np
import pytest

from squall.llm import linking, overlap, repeats


def _union(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def _shingles(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < k:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + k]) for i in range(len(words) - k + 1)}


@pytest.mark.parametrize("part_bytes", [4 << 20, 4000])
def test_near_copies_match_all_pairs(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(overlap, "PART_BYTES", part_bytes)
    monkeypatch.setattr(overlap, "PIVOTS", 3)
    draw = random.Random(4)
    word = lambda: "".join(draw.choice("abcdé") for _ in range(3))
    texts = [None, "", " \t\n", "One two", "one  TWO", "one two three", "a\x00b c\x0bd e f"]
    for size, copies in ((120, 60), (30, 20), (9, 15), (400, 5)):
        base = [word() for _ in range(size)]
        for _ in range(copies):
            changed = list(base)
            for _ in range(draw.randint(0, max(1, size // 25))):
                changed[draw.randrange(size)] = word()
            texts.append(" ".join(changed[: size - draw.randint(0, size // 10)]))
    rows = [(3 * i + 1, t, "x") for i, t in enumerate(texts)]
    got = overlap.components(spark.createDataFrame(rows, "doc_id long, text string, block string")).collect()
    sets = {i: _shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = _union(sets, links)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), root[i]) for i, s in sets.items()}


def test_components_over_several_levels(spark, monkeypatch):
    monkeypatch.setattr(linking, "EDGES_PER_TASK", 50)
    draw = random.Random(2)
    edges = [(i, i + 1) for i in range(300)] + [(draw.randrange(1000, 2000), draw.randrange(1000, 2000)) for _ in range(500)]
    draw.shuffle(edges)
    got = linking.components(spark.createDataFrame(edges, "a long, b long").repartition(20)).collect()
    nodes = {n for e in edges for n in e}
    assert len(got) == len(nodes) and {r["node"]: r["component"] for r in got} == _union(nodes, edges)


def _stripped(rows, length=50):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1 if i is not None else 0):
            first[data[p : p + length]] = min(first.get(data[p : p + length], i), i)
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1 if i is not None else 0):
            if first[data[p : p + length]] < i:
                gone[p : p + length] = b"\1" * length
        spans = [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        yield i, len(data), spans, bytes(x for x, g in zip(data, gone) if not g)


@pytest.mark.parametrize("common", [64, 2])
def test_repeats_match_brute_force(spark, monkeypatch, common):
    for name, value in (("SLICE_BYTES", 1 << 12), ("ANCHOR_BYTES", 1 << 14), ("SUFFIX_BYTES", 1 << 13), ("COMMON_SLICES", common)):
        monkeypatch.setattr(repeats, name, value)
    draw = random.Random(3)
    some = lambda n: " ".join("".join(draw.choice("abcdé") for _ in range(draw.randint(2, 7))) for _ in range(n))
    passage = some(40)
    rows = [(i, some(draw.randint(0, 30)) + passage + some(draw.randint(0, 30))) for i in range(150)]
    rows += [(5, passage * 3), (5, passage * 3), (None, passage), (700, None), (701, ""), (702, "a" * 300), (703, "a" * 200),
             (704, "\0" * 120), (705, "\0" * 119)]
    docs = spark.createDataFrame([(*r, b"x") for r in rows], "doc_id long, text string, kept binary").repartition(4)
    got = [(r["doc_id"], r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(_stripped(rows), key=str)


@pytest.mark.parametrize("letters", ["ab", "abcdefgh\0"])
def test_previous_factors_match_brute_force(letters):
    draw = random.Random(len(letters))
    for width in (1, 3, 12):
        for count in (0, 1, 2, 90):
            strings = [[ord(draw.choice(letters)) for _ in range(width)] for _ in range(count)]
            owner = [draw.randrange(12) for _ in strings]
            shared = lambda a, b: next((i for i in range(width) if a[i] != b[i]), width)
            want = [max((shared(a, b) for b, other in zip(strings, owner) if other < mine), default=0) for a, mine in zip(strings, owner)]
            got = repeats.previous_factors(np.array(strings, np.uint8).reshape(count, width), np.array(owner, np.int64))
            assert got.tolist() == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert overlap.components(docs).count() == 0
    assert repeats.remove_repeats(docs).count() == 0
