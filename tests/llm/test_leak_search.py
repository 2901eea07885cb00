"""The search for benchmark items inside texts against a plain edit distance, and on items that begin alike."""

import random

import pyarrow as pa

from squall.llm import leaks


def _words(draw, n, letters="abcdefgh"):
    return " ".join("".join(draw.choices(letters, k=draw.randint(1, 8))) for _ in range(n))


def _edited(draw, text, share):
    """``text`` with some letters replaced, lost or added."""
    return "".join(draw.choice(["", draw.choice("abcdefgh"), c + draw.choice("abcdefgh")]) if draw.random() < share else c for c in text)


def _distance(item, text):
    """Least edits that make ``item`` a part of ``text``."""
    costs = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        before, costs[0] = costs[0], i
        for j, other in enumerate(text, 1):
            before, costs[j] = costs[j], min(before + (letter != other), costs[j] + 1, costs[j - 1] + 1)
    return min(costs)


def test_found_items_are_those_within_their_budget(monkeypatch):
    monkeypatch.setattr(leaks, "HITS", 200)  # so that several parts are needed
    monkeypatch.setattr(leaks, "CELLS", 4000)
    draw = random.Random(5)
    opening = _words(draw, 6)
    items = [f"{opening} {_words(draw, 8)}" for _ in range(8)] + [_words(draw, 5) for _ in range(4)]
    texts = [f"{_words(draw, 5)} {_edited(draw, draw.choice(items), share)} {_words(draw, 5)}"
             for share in (0, 0.03, 0.06, 0.1, 0.2) for _ in range(6)] + [opening, "", None]
    found = {(r, i) for r, i, *_ in leaks.Items(list(range(len(items))), pa.array(items)).find(pa.array(texts))}
    bare = lambda text: (text or "").replace(" ", "")
    wanted = {(r, i) for r, text in enumerate(texts) for i, item in enumerate(items)
              if _distance(bare(item), bare(text)) <= leaks.edit_budget(len(bare(item)))}
    assert found == wanted and 10 < len(wanted) < 60


def test_thousands_of_items_with_one_opening():
    draw = random.Random(6)
    opening = _words(draw, 20)
    items = [f"{opening} {_words(draw, 12)}" for _ in range(3000)]
    texts = [f"{_words(draw, 50)} {opening} {_words(draw, 50)}" for _ in range(5)] + [f"so {items[7]} and", items[2999][:-3]]
    found = leaks.Items(list(range(len(items))), pa.array(items)).find(pa.array(texts))
    assert {(r, i) for r, i, *_ in found} == {(5, 7), (6, 2999)}
