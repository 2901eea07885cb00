"""Repaired conversations against a search through all edits, however the lines are spread over tasks."""

import hashlib
import heapq
import random
import re

import pytest

from squall.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, part string"
SPACE = " \t\n\x0b\x0c\r"
NAMES = {"u": "user", "a": "assistant"}


def cheapest(lines):
    """The cheapest edits, first in the alphabet, by a search over (place, roles so far) in order of cost and letters."""
    queue, seen = [(0, "", 0, "", ())], set()
    while queue:
        cost, edits, at, last, out = heapq.heappop(queue)
        if at == len(lines) and last in ("", "a"):
            return cost, edits, out
        if (at, last) in seen:
            continue
        seen.add((at, last))
        then = {"": "u", "s": "u", "u": "a", "a": "u"}[last]
        heapq.heappush(queue, (cost + 2, edits + "I", at, then, (*out, NAMES[then] + ":")))
        if at < len(lines):
            role, text, fault = lines[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, last, out))
            if fault not in ("blank", "duplicate"):
                more = fault == "truncated"
                if role[:1] == then or (role[:1], last) == ("s", ""):
                    heapq.heappush(queue, (cost + more, edits + "K", at + 1, role[:1], (*out, f"{role}:{text}")))
                heapq.heappush(queue, (cost + 2 + more, edits + "R", at + 1, then, (*out, f"{NAMES[then]}:{text}")))


def plain_audit(rows):
    rows = sorted(((t is not None, t or 0, r or " ", x if x is not None else " ") for t, r, x in rows))
    lines, seen = [], set()
    for *_, role, text in rows:
        fault = ("blank" if not text.strip(SPACE) else "duplicate" if (role, text) in seen
                 else "truncated" if text.strip(SPACE)[-1] not in ".!?" else "")
        seen.add((role, text))
        lines.append((role, text, fault))
    turns = [t for known, t, *_ in rows if known]
    cost, edits, out = cheapest(lines)
    roles = [r[:1] for r, _, _ in lines]
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *[sum(f == kind for *_, f in lines) for kind in
            ("blank", "duplicate", "truncated")], sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, edits,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def drawn(seed, conversations, longest):
    """Made-up chat lines, some blank, repeated, cut off or without a turn or a role."""
    draw = random.Random(seed)
    texts = ["Yes.", "No!", "Why", "Why?", "", " \n", None, "é .", "x" * 40 + "1.", "x" * 40 + "2", "a\nb: c."]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None]
    return [(conv, draw.choice([None, *range(longest)]) if draw.random() < 0.1 else turn, draw.choice(roles), draw.choice(texts) if draw.random() < 0.5
             else f"Line {draw.random()}" + draw.choice(["", ".", "?", "."]), "x")
            for conv in range(conversations) for turn in range(draw.randint(1, longest))]


@pytest.mark.parametrize("seed,conversations,longest,tasks", [(1, 60, 9, 8), (2, 2, 200, 8), (3, 1, 60, 30), (4, 5, 30, 1)])
def test_repairs_match_a_search_of_all_edits(spark, monkeypatch, seed, conversations, longest, tasks):
    rows = drawn(seed, conversations, longest)
    spark.conf.set("spark.sql.shuffle.partitions", str(tasks))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lines = spark.createDataFrame(rows, SCHEMA)
        ids = spark.createDataFrame([(i,) for i in [*range(conversations), 99, 99]], "conv_id long")
        got = {r["conv_id"]: tuple(r)[1:] for r in dialogue.audit(lines, ids).collect()}
        repaired = dialogue.repair(lines).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got.pop(99) == (0,) * 6 + ("", hashlib.sha256(b"").hexdigest())
    for conv in range(conversations):
        assert got[conv] == plain_audit([r[1:4] for r in rows if r[0] == conv]), conv
        initials = "".join(x["role"][0] for r in sorted(repaired, key=lambda r: r["part"]) if r["conv_id"] == conv for x in r["lines"])
        assert re.fullmatch("(s?(ua)+)?", initials)
    assert len(got) == conversations
    if tasks > 1 and conversations < 3:
        assert len(repaired) > conversations


def test_a_line_repeated_very_often(spark):
    lines = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 2, "assistant", "Yes.")], "conv_id long, turn long, role string, text string")
    lines = lines.unionByName(spark.range(100_000).selectExpr("1L conv_id", "1L turn", "'user' role", "'Hi.' text"))
    row = dialogue.audit(lines, lines).first()
    assert (row["duplicate"], row["illegal"], row["cost"], row["audit"]) == (100_000, 100_000, 300_000, "K" + "D" * 100_000 + "K")


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert dialogue.audit(none, none).count() == 0 and dialogue.repair(none).count() == 0
