"""Repair conversations so that user and assistant take turns, with the fewest edits.

A sound conversation has at most one system line, then pairs of a user and an
assistant line.  Each line is kept, given another role or deleted, and empty lines
may be inserted.  An automaton with four states follows the roles written so far;
what a line costs between two states is a small min-plus matrix.  Equal neighbours form
runs, and a run of n lines is the n-th power of its matrix, put together from cached
powers of two.  Costs are carried backward from the end; the edits are then read off forward.

Lines lie sorted by conversation and turn over many tasks.  A long conversation may
cover several of them: each task first tells the matrix of its part, so that all parts can be
repaired at the same time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from squall.session import work_root

# Costs of the edits; a truncated line that stays costs one more.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
_SPACE = " \t\n\x0b\x0c\r"
# Repeats are placed by their turn, role and the beginning of their text.
_HEAD = 32

# States by what was written last: nothing, system, user, assistant.
_STATES = range(4)
_NEVER = 1 << 50
_NEXT = (2, 2, 3, 2)
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_NAMES = {2: "user", 3: "assistant"}
# What is still missing at the end of a conversation, by state.
_END = (0, 2 * INSERT, INSERT, 0)

Vector = tuple[int, ...]
Matrix = tuple[Vector, ...]
# A line's symbol: "" if it has to go, else the initial of its role ("?" for roles that can't stay); and whether it is truncated.
Symbol = tuple[str, bool]


def _edits(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a line: the edit, its cost and the next state."""
    yield "D", DELETE, state
    if symbol[0]:
        if (state, symbol[0]) in _KEPT:
            yield "K", TRUNCATED * symbol[1], _KEPT[state, symbol[0]]
        yield "R", REROLE + TRUNCATED * symbol[1], _NEXT[state]


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(row[k] + b[k][j] for k in _STATES) for j in _STATES) for row in a)


def _through(matrix: Matrix, after: Vector) -> Vector:
    """The costs before a stretch of lines, given those after it."""
    return tuple(min(row[k] + after[k] for k in _STATES) for row in matrix)


_SAME: Matrix = tuple(tuple(0 if i == j else _NEVER for j in _STATES) for i in _STATES)


@lru_cache(maxsize=None)
def _power(symbol: Symbol, bit: int) -> Matrix:
    """The matrix of ``2 ** bit`` lines with the same symbol; lines may be inserted before each."""
    if bit:
        half = _power(symbol, bit - 1)
        return _times(half, half)
    rows = []
    for state in _STATES:
        row, paid = [_NEVER] * 4, 0
        for _ in _STATES:
            for _, cost, then in _edits(symbol, state):
                row[then] = min(row[then], paid + cost)
            state, paid = _NEXT[state], paid + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def _bits(count: int) -> list[int]:
    return [bit for bit in range(count.bit_length()) if count >> bit & 1]


def _before(symbol: Symbol, count: int, after: Vector) -> Vector:
    for bit in _bits(count):
        after = _through(_power(symbol, bit), after)
    return after


@lru_cache(maxsize=1 << 14)
def _chosen(symbol: Symbol, count: int, state: int, after: Vector) -> tuple[str, int]:
    """The edits of a run from ``state`` on and the state they end in: the cheapest, of these the first in the alphabet."""
    if count > 1:
        half = 1 << (count - 1).bit_length() - 1
        first, state = _chosen(symbol, count - half, state, _least_zero(_before(symbol, half, after)))
        second, state = _chosen(symbol, half, state, after)
        return first + second, state
    best, done = _through(_power(symbol, 0), after), ""
    while True:
        options = {edit: (cost + after[then], then) for edit, cost, then in _edits(symbol, state)}
        options["I"] = (INSERT + best[_NEXT[state]], _NEXT[state])
        edit = min(e for e, (cost, _) in options.items() if cost == best[state])
        done, state = done + edit, options[edit][1]
        if edit != "I":
            return done, state


def _least_zero(costs: Vector) -> Vector:
    """Costs less their minimum, which decides nothing, so that like cases are cached once."""
    least = min(costs)
    return tuple(c - least for c in costs)


def _walk(runs: list[tuple[Symbol, int]], state: int, after: Vector) -> tuple[list[str], int]:
    """The edits of each run and the last state."""
    costs = [after]
    for symbol, count in reversed(runs):
        costs.append(_least_zero(_before(symbol, count, costs[-1])))
    out = []
    for (symbol, count), then in zip(runs, reversed(costs[:-1])):
        edits, state = _chosen(symbol, count, state, then)
        out.append(edits)
    return out, state


# ---------------------------------------------------------------- lines in order

# Conversations that leave a task at once.
_BATCH = 256
_SKELETON = ["part", "conv_id", "role", "n", "blank", "gone", "truncated"]


def _in_order(lines: DataFrame) -> DataFrame:
    """The lines of all conversations, sorted and dealt out by range; blank lines and repeats are ``gone`` and only counted.

    Every distinct line of a conversation keeps its text once, at its first turn.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("text", "role"))
    rows = lines.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("last", F.substring(F.rtrim("text", F.lit(_SPACE)), -1, 1)).withColumn("blank", F.col("last") == "")
    first = (rows.where("not blank").groupBy("conv_id", "role", "text", "last")
             .agg(F.min("turn").alias("least"), F.count_if(F.col("turn").isNull()).alias("unnumbered"))
             .select("conv_id", F.when(F.col("unnumbered") == 0, F.col("least")).alias("turn"), "role", "text",
                     (~F.col("last").isin(*".!?")).alias("truncated")))
    place = ["conv_id", "turn", "role", F.left("text", F.lit(_HEAD)).alias("head")]
    count = lambda df, n, blank: df.select(*place, blank.alias("blank"), F.lit(n).cast("long").alias("n"))
    gone = (count(rows, 1, F.col("blank")).unionByName(count(first, -1, F.lit(False)))
            .groupBy("conv_id", "turn", "role", "head", "blank").agg(F.sum("n").alias("n")).where("n > 0")
            .withColumns({"gone": F.lit(True), "truncated": F.lit(False), "text": F.lit(None).cast("string")}))
    kept = first.select(*place, F.lit(False).alias("blank"), F.lit(1).cast("long").alias("n"), F.lit(False).alias("gone"), "truncated", "text")
    order = ["conv_id", "turn", "role", "head", "gone", "text", "blank"]
    work_root(lines.sparkSession)
    return (kept.unionByName(gone).repartitionByRange(*order).sortWithinPartitions(*order)
            .withColumn("part", F.spark_partition_id()).select(*_SKELETON, "text").checkpoint())


def _mapped(df: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterable[dict]], columns: str) -> DataFrame:
    """``df`` after a function from a task's batches to rows with these columns."""
    schema = to_arrow_schema(StructType.fromDDL(columns))

    def batches(given: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter(run(given))
        while some := list(islice(rows, _BATCH)):
            yield pa.RecordBatch.from_pylist(some, schema)

    return df.mapInArrow(batches, columns)


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, object, list[dict]]]:
    """The conversations of a task: part, id and lines."""
    lines = (line for batch in batches for line in batch.to_pylist())
    for (part, conv_id), held in groupby(lines, lambda line: (line["part"], line["conv_id"])):
        yield part, conv_id, list(held)


def _runs(lines: Iterable[dict]) -> list[tuple[Symbol, int]]:
    def symbol(line: dict) -> Symbol:
        initial = line["role"][:1]
        return ("" if line["gone"] else initial if initial in ("s", "u", "a") else "?", line["truncated"])

    return [(of, sum(line["n"] for line in run)) for of, run in groupby(lines, symbol)]


# ---------------------------------------------------------------- conversations over several tasks


@dataclass
class _Joints:
    """How conversations go on from part to part.

    ``after`` has the costs that follow a part whose last conversation goes on; ``begun`` the state and
    the last role's initial that a part's first conversation comes with.
    """

    after: dict[int, Vector] = field(default_factory=dict)
    begun: dict[int, tuple[int, str]] = field(default_factory=dict)


def _edges(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The matrices and last roles of a part's first and last conversation, which may be the same."""
    edges: list[dict] = []
    for part, conv_id, lines in _conversations(batches):
        matrix = _SAME
        for symbol, count in _runs(lines):
            for bit in _bits(count):
                matrix = _times(matrix, _power(symbol, bit))
        edges[1:] = [{"part": part, "conv_id": conv_id, "matrix": [c for row in matrix for c in row], "last": lines[-1]["role"][:1]}]
    yield from edges


def _ends(after: dict[int, Vector]):
    """For each part whose last conversation goes on: the state it ends in, for every state it may begin in."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        part, lines = None, []
        for part, _, lines in _conversations(batches):
            pass
        if part in after:
            yield {"part": part, "ends": [_walk(_runs(lines), state, after[part])[1] for state in _STATES]}

    return run


def _joints(ordered: DataFrame) -> _Joints:
    """Two rows a part come to the driver, whatever the number of lines."""
    lines = ordered.select(*_SKELETON)
    kind = ordered.schema["conv_id"].dataType.simpleString()
    edges: dict[int, list[dict]] = {}
    for edge in _mapped(lines, _edges, f"part int, conv_id {kind}, matrix array<long>, last string").toArrow().to_pylist():
        edges.setdefault(edge["part"], []).append(edge)
    parts, out = sorted(edges), _Joints()
    linked = [(a, b) for a, b in zip(parts, parts[1:]) if edges[a][-1]["conv_id"] == edges[b][0]["conv_id"]]
    for a, b in reversed(linked):
        flat = edges[b][0]["matrix"]
        matrix = tuple(tuple(flat[i : i + 4]) for i in range(0, 16, 4))
        out.after[a] = _through(matrix, out.after[b] if b in out.after and len(edges[b]) == 1 else _END)
    if linked:
        ends = {r["part"]: r["ends"] for r in _mapped(lines, _ends(out.after), "part int, ends array<int>").toArrow().to_pylist()}
        for a, b in linked:
            state = out.begun[a][0] if a in out.begun and len(edges[a]) == 1 else 0
            out.begun[b] = (ends[a][state], edges[a][-1]["last"])
    return out


# ---------------------------------------------------------------- repair

_REPAIRED = ("part int, whole boolean, edits string, cost long, blank long, duplicate long, truncated long, illegal long, "
             "lines array<struct<role:string,text:string>>")


def _repaired(lines: list[dict], begun: tuple[int, str] | None, after: Vector | None) -> dict:
    """A conversation, or the part of it that begins in a state and is followed by some costs."""
    state, before = begun or (0, None)
    runs = _runs(lines)
    edits, end = _walk(runs, state, after or _END)
    count = lambda among, of: sum(map(of.count, among))
    cost = sum(DELETE * e.count("D") + INSERT * e.count("I") + REROLE * e.count("R") + TRUNCATED * truncated * count("KR", e)
               for ((_, truncated), _), e in zip(runs, edits))
    missing = 0 if after else _END[end] // INSERT
    audit, at, out = "".join(edits) + "I" * missing, 0, []

    def write(edit: str, line: dict | None) -> None:
        nonlocal state
        state = 1 if edit == "K" and line["role"][:1] == "s" else _NEXT[state]
        out.append({"role": line["role"] if edit == "K" else _NAMES[state], "text": "" if edit == "I" else line["text"]})

    illegal = 0
    for line in lines:
        initial = line["role"][:1]
        illegal += line["n"] - 1 + (before is not None and before + initial not in ("su", "ua", "au"))
        before = initial
        if line["gone"]:
            at += line["n"]
            continue
        while audit[at] == "I":
            write("I", None)
            at += 1
        if audit[at] != "D":
            write(audit[at], line)
        at += 1
    for _ in range(missing):
        write("I", None)
    total = lambda test: sum(line["n"] for line in lines if test(line))
    return {"whole": begun is None and after is None, "edits": audit, "cost": cost + INSERT * missing, "blank": total(lambda x: x["blank"]),
            "duplicate": total(lambda x: x["gone"] and not x["blank"]), "truncated": total(lambda x: x["truncated"]), "illegal": illegal,
            "lines": out}


def repair(lines: DataFrame) -> DataFrame:
    """Repaired conversations from rows of conv_id, turn, role and text.

    Lines go by turn (nulls first), then by role and text; null roles and texts read as one space.  The first fault of a line counts: it is
    blank, repeats an earlier line of its conversation, or is truncated, that is, doesn't end in ``.``, ``!`` or ``?``.
    Blank and repeated lines go.  A system line may only come first, then user and assistant take turns.

    The result has a row per conversation; one that lay in several tasks has several (``whole`` is false), in
    order of ``part``.  ``edits`` has a letter per edit: Keep, Rerole, Delete, Insert.  ``lines`` is the repaired conversation; ``cost``, ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` (neighbours in the wrong order) describe what was given.
    """
    ordered = _in_order(lines)
    joints = _joints(ordered)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        waiting, first = None, True
        for part, conv_id, held in _conversations(batches):
            if waiting:
                yield {"conv_id": waiting[1], "part": part, **_repaired(*waiting[2:], None)}
            waiting, first = (part, conv_id, held, joints.begun.get(part) if first else None), False
        if waiting:
            yield {"conv_id": waiting[1], "part": waiting[0], **_repaired(*waiting[2:], joints.after.get(waiting[0]))}

    return _mapped(ordered, run, f"conv_id {ordered.schema['conv_id'].dataType.simpleString()}, {_REPAIRED}")


# ---------------------------------------------------------------- audit


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """The parts of each conversation put together; texts are hashed one after another and not kept."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for conv_id, parts in groupby(rows, lambda row: row["conv_id"]):
        sums, edits, digest, several = [0] * len(_SUMS), [], hashlib.sha256(), False
        for row in parts:
            sums = [a + row[c] for a, c in zip(sums, _SUMS)]
            edits.append(row["edits"])
            if row["text"] is not None:
                digest.update((b"\n" if several else b"") + row["text"].encode())
                several = True
        yield {"conv_id": conv_id, **dict(zip(_SUMS, sums)), "audit": "".join(edits),
               "repaired_sha256": row["digest"] if row["whole"] else digest.hexdigest()}


_SUMS = ["blank", "duplicate", "truncated", "illegal", "cost"]
_NOTHING = hashlib.sha256().hexdigest()


def audit(lines: DataFrame, conversations: DataFrame) -> DataFrame:
    """What the repair of ``lines`` did, for each distinct ``conv_id`` of ``conversations``.

    ``gaps`` counts the missing turns between the first and the last, ``repaired_sha256`` is the digest of the repaired
    lines as ``role:text``.  Conversations without lines have zeros, no edits and the digest of nothing.
    """
    text = F.array_join(F.transform("lines", lambda x: F.concat(x["role"], F.lit(":"), x["text"])), "\n")
    found = repair(lines).withColumn("text", F.when(F.size("lines") > 0, text))
    # Only texts that go on in another row travel; the others are digested where they are.
    found = found.select("conv_id", "part", "whole", "edits", *_SUMS, F.when(~F.col("whole"), F.col("text")).alias("text"),
                         F.when(F.col("whole"), F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"))
    kind = found.schema["conv_id"].dataType.simpleString()
    audits = _mapped(found.repartition("conv_id").sortWithinPartitions("conv_id", "part"), _joined,
                     f"conv_id {kind}, {', '.join(f'{c} long' for c in _SUMS)}, audit string, repaired_sha256 string")
    gaps = lines.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    out = conversations.select(F.col("conv_id").alias("id")).distinct()
    for side in (gaps, audits):
        out = out.join(side, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    return out.select(F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *_SUMS)],
                      F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.lit(_NOTHING)).alias("repaired_sha256"))
